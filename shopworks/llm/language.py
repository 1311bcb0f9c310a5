"""Language identification by fusing several kinds of evidence.

The likelihood of a page's text under each language's byte trigrams is
combined, by Bayes' rule, with the language the markup declares and with a
prior for the host. The prior is smoothed along the address: all pages, the
address suffix, the domain, the host. Priors and the reliability of declared
languages come from grouped aggregation over the pages themselves.
"""

from __future__ import annotations

import html as markup
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopworks.llm.common import bound_batches, stage

#: Trigrams share this many counters.
COUNTERS = 1 << 15
INVISIBLE = re.compile(r"(?is)<(script|style|noscript)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>")


def visible_text(page: str | None) -> str:
    """The text of a page without scripts, styles, comments and tags."""
    return markup.unescape(INVISIBLE.sub(" ", page or ""))


def trigrams(text: str | None) -> np.ndarray:
    """Counter numbers of the text's byte trigrams, case and runs of white space ignored."""
    data = np.frombuffer(" ".join(["", *(text or "").lower().split(), ""]).encode(), np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(0, np.uint32)
    code = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    return (code * np.uint32(2654435761)) >> np.uint32(17)


def trigram_model(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and the log probability of each trigram counter in each, from all of (lang, text)."""
    bound_batches(labelled.sparkSession)

    def run(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang"), batch.column("text"), strict=True):
                counts = totals.setdefault(lang.as_py(), np.zeros(COUNTERS, np.int64))
                counts += np.bincount(trigrams(text.as_py()), minlength=COUNTERS)
        for lang, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)),
                                              pa.array(counts[used])], ["lang", "counter", "n"])

    table = (labelled.filter("lang is not null").select("lang", "text")
             .mapInArrow(run, "lang string, counter int, n bigint")
             .groupBy("lang", "counter").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(set(table["lang"].to_pylist()))
    counts = np.full((COUNTERS, len(languages)), 0.5)
    place = {lang: i for i, lang in enumerate(languages)}
    counts[table["counter"].to_numpy(), [place[x] for x in table["lang"].to_pylist()]] += table["n"].to_numpy()
    return languages, np.log(counts / counts.sum(0))


def _text_evidence(pages: DataFrame, languages: list[str], model: np.ndarray) -> DataFrame:
    """One row per page and language with ``text_log``, the text's log likelihood, and the declared language."""
    declared = re.compile(r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})")
    id_type = pages.schema["id"].dataType.simpleString()
    count = len(languages)

    def run(batches):
        for batch in batches:
            logs, said = [], []
            for page in batch.column("html"):
                page = page.as_py()
                # neighbouring trigrams share two of their three bytes
                logs.append(model[trigrams(visible_text(page))].sum(0) / 3)
                found = declared.search(page or "")
                said.append(found[1].lower() if found else None)
            each = pa.array(np.repeat(np.arange(batch.num_rows), count))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(each), batch.column("url").take(each), pa.array(said, pa.string()).take(each),
                 pa.array(languages * batch.num_rows, pa.string()), pa.array(np.concatenate(logs) if logs else np.zeros(0))],
                ["id", "url", "declared", "lang", "text_log"])

    return pages.mapInArrow(run, f"id {id_type}, url string, declared string, lang string, text_log double")


def identify_languages(pages: DataFrame, labelled: DataFrame, strength: float = 5.0, id_column: str = "page_id",
                       url_column: str = "url", html_column: str = "html") -> DataFrame:
    """(id, ``language``, ``probability``, ``text_language``, ``declared_language``, ``host``) per page.

    ``labelled`` has (lang, text) to learn the languages from. Each level of an
    address counts as ``strength`` pages against the level below it. A page is
    left out of its own prior. Pages without a text, declaration or address are
    judged by what else there is; without any, by what is frequent. Repeated
    rows are one page. Without labelled texts the result is empty.
    """
    languages, model = trigram_model(labelled)
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1))
    text = (_text_evidence(rows, languages, model).distinct()
            .withColumn("host", host).withColumn("domain", F.substring_index("host", ".", -2))
            .withColumn("suffix", F.substring_index("host", ".", -1)))
    page = ["id", "url", "declared"]
    top = Window.partitionBy(*page)
    text = stage(text.withColumn("_top", F.max("text_log").over(top))
                 .withColumn("own", F.exp(F.col("text_log") - F.col("_top")))
                 .withColumn("own", F.col("own") / F.sum("own").over(top)).drop("_top"), "language-evidence")

    # what the texts say about each level of the addresses, and about declarations
    fused = text
    for level in (None, "suffix", "domain", "host"):
        by = [level, "lang"] if level else ["lang"]
        counts = text.groupBy(*by).agg(F.sum("own").alias("_n"))
        over = Window.partitionBy(*by[:-1])
        counts = counts.withColumn("_all", F.sum("_n").over(over)).select(
            *[F.col(c).alias(f"_{c}") for c in by], "_n", "_all")
        match = F.lit(True)
        for c in by:
            match = match & (fused[c] == counts[f"_{c}"])
        parent = F.col("prior") if level else F.lit(1 / max(len(languages), 1))
        smoothed = ((F.greatest(F.col("_n") - F.col("own"), F.lit(0.0)) + strength * parent)
                    / (F.greatest(F.col("_all") - 1, F.lit(0.0)) + strength))
        fused = fused.join(counts, match).withColumn("prior", smoothed).drop("_n", "_all", *[f"_{c}" for c in by])
    said = (text.filter("declared is not null").groupBy(F.col("declared").alias("_declared"), F.col("lang").alias("_lang"))
            .agg(F.sum("own").alias("_n")).withColumn("_all", F.sum("_n").over(Window.partitionBy("_lang"))))
    agrees = (F.col("declared") == F.col("lang")).cast("double")
    reliability = ((F.coalesce("_n", F.lit(0.0)) + strength * (0.1 + 0.8 * agrees)) / (F.coalesce("_all", F.lit(0.0)) + strength))
    fused = (fused.join(said, (fused.declared == said["_declared"]) & (fused.lang == said["_lang"]), "left")
             .withColumn("score", F.col("text_log") + F.log("prior")
                         + F.when(F.col("declared").isNull(), 0.0).otherwise(F.log(reliability))))
    best = fused.groupBy(*page, "host").agg(
        F.max_by("lang", F.struct("score", "lang")).alias("language"), F.max_by("lang", F.struct("text_log", "lang")).alias("text_language"),
        F.max("score").alias("_top"), F.collect_list("score").alias("_scores"))
    total = F.aggregate(F.transform("_scores", lambda s: F.exp(s - F.col("_top"))), F.lit(0.0), lambda a, b: a + b)
    return best.select(F.col("id").alias(id_column), "language", (1 / total).alias("probability"), "text_language",
                       F.col("declared").alias("declared_language"), "host")
