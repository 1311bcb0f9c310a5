"""Quality rules with cross-document line frequency.

Navigation, notices and other boilerplate repeat as whole lines over many
documents of a host. Lines are normalised and hashed, the distinct documents
of each host that hold a line are counted, lines in too large a share of them
are removed, and a document that loses too much is rejected. Everything is a DataFrame
expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopworks.llm.common import WORD, stage, word_count

BLANK = r"[\x20\x09-\x0D]+"


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def repeated_window_words(words: Column, window: int = 3) -> Column:
    """Words covered by ``window``-word stretches that occur twice or more in the array ``words``.

    The stretches' hashes are sorted with their places; equal neighbours
    recur. Each recurring stretch then adds the words up to the next one.
    """
    def hashed(w: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.size(w) - F.lit(window - 1), F.lit(1)))
        return F.sort_array(F.transform(places, lambda i: F.struct(
            F.xxhash64(*[F.get(w, i + F.lit(k - 1)) for k in range(window)]).alias("h"), i.alias("i"))))

    def recurring(s: Column) -> Column:
        return F.sort_array(F.transform(F.filter(s, lambda x, i: (F.get(s, i - 1)["h"] == x["h"])
                                                 | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))),
                                        lambda x: x["i"]))

    def covered(p: Column) -> Column:
        steps = F.transform(p, lambda x, i: F.least(F.coalesce(F.get(p, i + 1) - x, F.lit(window)), F.lit(window)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)

    counted = bind(bind(hashed(words), recurring), covered)
    return F.when(F.size(words) > window, counted).otherwise(F.lit(0).cast("long"))


def text_measures(text: Column) -> dict[str, Column]:
    """Counts that the base rules use; a null text counts as empty.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (markup
    and table characters), ``n_dup_lines`` (lines with a word that equal an
    earlier one) and ``n_repeat_words`` (words in 3-word stretches that recur).
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\n\x0b\f\r", "")) > 0)
    return {
        "n_words": word_count(text),
        "word_chars": F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long"),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": bind(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda words: repeated_window_words(words)),
    }


def frequent_line_words(docs: DataFrame, id_column: str, text_column: str, host_column: str,
                        max_percent: float, max_documents: int) -> DataFrame:
    """(id, n_frequent_words) per id: its words in lines that more than ``max_percent`` of the
    documents of its host hold, and more than ``max_documents``.

    A line's hash ignores case, digits and white space around words. Equal
    lines of one document are counted once as a document, but each with its words.
    """
    plain = F.trim(F.regexp_replace(F.regexp_replace(F.lower("line"), r"[0-9]+", "0"), BLANK, " "))
    lines = (docs.select(F.col(id_column).alias("_id"), F.col(host_column).alias("_host"),
                         F.explode(F.split(F.col(text_column), "\n")).alias("line"))
             .withColumn("line", plain).filter("line <> ''")
             .select("_id", F.xxhash64("_host").alias("_host"), F.xxhash64("_host", "line").alias("_line"),
                     word_count(F.col("line")).alias("_words")))
    lines = stage(lines.groupBy("_id", "_line").agg(F.sum("_words").alias("_words"), F.min("_host").alias("_host")),
                  "document-lines")
    hosts = (docs.select(F.col(id_column).alias("_id"), F.xxhash64(host_column).alias("_host")).distinct()
             .groupBy("_host").agg(F.count("*").alias("_host_documents")))
    frequent = (lines.groupBy("_line").agg(F.count("*").alias("_documents"), F.min("_host").alias("_host"))
                .filter(F.col("_documents") > max_documents).join(hosts, "_host")
                .filter(100 * F.col("_documents") > max_percent * F.col("_host_documents")).select("_line"))
    removed = lines.join(frequent, "_line").groupBy("_id").agg(F.sum("_words").alias("n_frequent_words"))
    return removed


def rate_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   host_column: str = "source", min_words: int = 50, max_repeat_percent: int = 50,
                   max_percent: float = 5, max_documents: int = 5, min_left_percent: int = 50) -> DataFrame:
    """The measures of every document, ``n_frequent_words``, ``base_failed`` and ``kept``.

    The base rules fail a document with fewer than ``min_words`` words or more
    than ``max_repeat_percent`` of its words in recurring stretches. Then lines
    held by more than ``max_percent`` of the documents of the same host are
    removed, unless these are no more than ``max_documents``, which may be chance,
    and a document left with under ``min_words`` words or under
    ``min_left_percent`` of its words is rejected as depleted.

    Null and empty texts have no words and fail. A null host is a host of its
    own. Rows with the same id count as one document in the line frequencies
    and share their removed words. An empty table gives an empty table. Other
    columns are not read.
    """
    measured = docs.select(F.col(id_column).alias("_key"), *[c.alias(n) for n, c in text_measures(F.col(text_column)).items()])
    removed = frequent_line_words(docs, id_column, text_column, host_column, max_percent, max_documents)
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    left = F.col("n_words") - F.col("n_frequent_words")
    depleted = (left < min_words) | (100 * left < min_left_percent * F.col("n_words"))
    return (measured.join(removed, measured["_key"].eqNullSafe(removed["_id"]), "left")
            .withColumn("n_frequent_words", F.coalesce("n_frequent_words", F.lit(0).cast("long")))
            .withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & ~depleted)
            .select(F.col("_key").alias(id_column), *text_measures(F.lit("")), "n_frequent_words", "base_failed", "kept"))
