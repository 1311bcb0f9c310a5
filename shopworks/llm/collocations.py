"""Collocations: word sequences that occur together far more often than their parts suggest.

Phrases are counted as stripes. Every prefix has a counter of the words that
follow it; tasks count their own texts and the stripes are added up word by
word. One structure then answers all questions: an entry is the count of a
phrase, the entries of a shorter prefix give the counts of its parts, and the
greatest entry of a stripe tells whether the prefix always continues in the
same way. After the merge a stripe is kept as one row per following word, so
that the stripe of a very common word is spread over many tasks.

Nearly all phrases are rare, and storing a counter for each would take more
room than the texts. So a first pass only adds up how often each hash of a
phrase occurs, in a fixed number of counters. Tasks then count the phrases whose
hash is frequent, and so are those of all shorter phrases within; where rare ones
share a frequent hash, a few too many are counted and dropped after the merge.

A frequent phrase stands in most parts of the texts. If every part reported it,
reports would grow with parts times phrases. So there is one task per core, and
each adds up the counts of all its texts before it hands them on.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopworks.llm.common import bound_batches, stage

#: No byte of UTF-8 text; stands for the end of a piece.
END = b"\xff"
LOWER = bytes.maketrans(b".,;:!?\n\x0b\x0c\rABCDEFGHIJKLMNOPQRSTUVWXYZ", END * 10 + b"abcdefghijklmnopqrstuvwxyz")
#: Bits of the bitmaps that tell tasks which words and phrases may be frequent: 8 and 32 MB. Phrases are counted
#: by hash, in rows of counters.
WORD_BITS, PHRASE_BITS, ROW_BITS = 1 << 26, 1 << 28, 1 << 16
#: Spark's ``bitmap_construct_agg`` makes bitmaps of this size.
BITMAP_BITS = 1 << 15
#: A longer text is split into words in parts of about this many bytes.
PART_BYTES = 4 << 20
#: A task counts about this many bytes of text at once.
COUNTED_BYTES = 16 << 20
#: A task adds up its counts until they take about this many bytes, then hands them on.
HELD_BYTES = 32 << 20


def parts(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in lower case, with ``END`` between pieces; long texts in several lists."""
    text = text.translate(LOWER)
    start = 0
    while start < len(text):
        cut = text.find(END, start + PART_BYTES)
        cut = len(text) if cut < 0 else cut
        yield text[start:cut].replace(END, b" " + END + b" ").split()
        start = cut


class Corpus:
    """The words of some texts of one language as numbers, in order."""

    def __init__(self, lang: str) -> None:
        self.lang = lang
        self.numbers: defaultdict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.chunks = [np.array([self.numbers[END]], np.int32)]

    def add(self, text: bytes) -> None:
        for words in parts(text):
            words.append(END)
            self.chunks.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))

    def count_words(self) -> pa.Table:
        """Counts of all words, after the empty prefix; the empty word stands for all words together."""
        counts = np.bincount(np.concatenate(self.chunks))
        counts[0] = counts[1:].sum()
        return self.table([b""] * len(counts), [b"", *list(self.numbers)[1:]], counts)

    def table(self, prefixes: list[bytes], following: list[bytes], counts: np.ndarray) -> pa.Table:
        return pa.table({"lang": pa.array([self.lang] * len(counts), pa.string()), "prefix": pa.array(prefixes, pa.binary()),
                         "next": pa.array(following, pa.binary()), "n": pa.array(counts, pa.int64())})

    def phrases(self, frequent_words: np.ndarray, max_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Length, places and hashes of the phrases of two words or more that have frequent words only."""
        hashes = np.array([xxhash.xxh64_intdigest(w, 42) for w in self.numbers], np.uint64)
        known = is_set(frequent_words, hashes % np.uint64(WORD_BITS))
        known[0] = False
        self.text = np.concatenate([*self.chunks, np.zeros(max_words, np.int64)])
        rare = np.cumsum(~known[self.text])
        total = np.full(len(self.text), xxhash.xxh64_intdigest(self.lang), np.uint64)
        for length in range(1, max_words + 1):
            total = (total[:len(self.text) - length + 1] ^ hashes[self.text[length - 1:]]) * np.uint64(0x9E3779B97F4A7C15)
            total ^= total >> np.uint64(29)
            if length > 1:
                at = np.flatnonzero(rare[length - 1:] == np.concatenate(([0], rare[:-length])))
                yield length, at, total[at] % np.uint64(PHRASE_BITS)

    def count_frequent(self, frequent_words: np.ndarray, frequent_phrases: np.ndarray, max_words: int) -> Iterator[pa.Table]:
        """Counts of the phrases that may be frequent, by length."""
        words = list(self.numbers)
        shorter = None
        for length, at, bits in self.phrases(frequent_words, max_words):
            if shorter is not None:
                within = shorter[at] & shorter[at + 1]
                at, bits = at[within], bits[within]
            at = at[is_set(frequent_phrases, bits)]
            shorter = np.zeros(len(self.text), bool)
            shorter[at] = True
            prefix = self.text[at]
            for i in range(1, length - 1):
                prefix = np.unique(prefix * len(words) + self.text[at + i], return_inverse=True)[1]
            _, first, counts = np.unique(prefix * len(words) + self.text[at + length - 1], return_index=True, return_counts=True)
            found = [[words[w] for w in self.text[p:p + length].tolist()] for p in at[first].tolist()]
            yield self.table([b" ".join(f[:-1]) for f in found], [f[-1] for f in found], counts)


def add_up(tables: Iterator[pa.Table], size: int) -> Iterator[pa.Table]:
    """Counts (lang, prefix, next, n) with equal phrases added up, in tables of about ``size`` bytes."""
    held = []
    for table in tables:
        held.append(table)
        if sum(t.nbytes for t in held) >= size:
            held = [total(held)]
            if held[0].nbytes >= size // 2:
                yield held.pop()
    if held:
        yield total(held)


def total(tables: list[pa.Table]) -> pa.Table:
    counts = pa.concat_tables(tables).group_by(["lang", "prefix", "next"], use_threads=False).aggregate([("n", "sum")])
    return counts.rename_columns(["lang", "prefix", "next", "n"])


def stripes(counts: pa.Table) -> pa.RecordBatch:
    """One row (lang, prefix, stripe) per prefix."""
    rows = counts.group_by(["lang", "prefix"], use_threads=False).aggregate([("next", "list"), ("n", "list")]).combine_chunks()
    lang, prefix, following, n = rows.select(["lang", "prefix", "next_list", "n_list"]).to_batches()[0].columns
    stripe = pa.MapArray.from_arrays(following.offsets, following.values.cast(pa.string()), n.values)
    return pa.RecordBatch.from_arrays([lang, prefix.cast(pa.string()), stripe], ["lang", "prefix", "stripe"])


def is_set(bitmap: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (bitmap[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def read_texts(batches: Iterator[pa.RecordBatch], size: int = 0) -> Iterator[list[Corpus]]:
    """The texts of batches (lang, text), by language; batches are taken together up to ``size`` bytes."""
    corpora, held = {}, 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()), strict=True):
            corpora.setdefault(lang, Corpus(lang)).add(text.as_py())
        held += batch.nbytes
        if held >= size:
            yield list(corpora.values())
            corpora, held = {}, 0
    yield list(corpora.values())


def count_in_tasks(texts: DataFrame, bitmaps: tuple[bytes, bytes] | None, max_words: int) -> DataFrame:
    """What each task counts in its texts: stripes (lang, prefix, stripe).

    Phrases are counted in one task per core, or as many as
    ``spark.default.parallelism`` says.
    """
    shared = texts.sparkSession.sparkContext.broadcast(bitmaps)

    def count(batches):
        if filters := shared.value:
            words, phrases = (np.frombuffer(b, np.uint8) for b in filters)
        for corpora in read_texts(batches, COUNTED_BYTES):
            for corpus in corpora:
                if filters:
                    yield from corpus.count_frequent(words, phrases, max_words)
                else:
                    yield corpus.count_words()

    def run(batches):
        return map(stripes, filter(len, add_up(count(batches), HELD_BYTES)))

    if bitmaps:
        texts = texts.coalesce(texts.sparkSession.sparkContext.defaultParallelism)
    return texts.mapInArrow(run, "lang string, prefix string, stripe map<string,bigint>")


def count_phrases(texts: DataFrame, bitmaps: tuple[bytes, bytes] | None, max_words: int) -> DataFrame:
    """Counts (lang, prefix, next, f): of all words, or given ``bitmaps`` of longer phrases that may be frequent."""
    return (count_in_tasks(texts, bitmaps, max_words).select("lang", "prefix", F.explode("stripe").alias("next", "n"))
            .groupBy("lang", "prefix", "next").agg(F.sum("n").alias("f")))


def frequent_words(words: DataFrame) -> bytes:
    """Bitmap of words (next). Its size does not depend on their number."""
    bit = F.pmod(F.xxhash64("next"), F.lit(WORD_BITS))
    rows = (words.select(bit.alias("bit")).groupBy(F.expr(f"bit div {BITMAP_BITS}").alias("row"))
            .agg(F.bitmap_construct_agg(F.col("bit") % BITMAP_BITS).alias("bits")))
    return assemble(rows, WORD_BITS, BITMAP_BITS)


def assemble(rows: DataFrame, size: int, row_size: int) -> bytes:
    bitmap = bytearray(size // 8)
    for r in rows.collect():
        bitmap[r["row"] * row_size // 8:(r["row"] + 1) * row_size // 8] = r["bits"]
    return bytes(bitmap)


def frequent_hashes(texts: DataFrame, words: bytes, max_words: int, min_count: int) -> bytes:
    """Bitmap of the phrase hashes that occur ``min_count`` times or more.

    An occurrence travels as two bytes. A batch reports none more often than
    ``min_count`` times, so a very common phrase makes no large group.
    """
    shared = texts.sparkSession.sparkContext.broadcast(words)

    def spread(batches):
        bitmap = np.frombuffer(shared.value, np.uint8)
        for corpora in read_texts(batches):
            found = [bits.astype(np.uint32) for corpus in corpora for _, _, bits in corpus.phrases(bitmap, max_words)]
            bits, counts = np.unique(np.concatenate([np.zeros(0, np.uint32), *found]), return_counts=True)
            bits = np.repeat(bits, np.minimum(counts, min_count))
            rows, starts = np.unique(bits // ROW_BITS, return_index=True)
            places = (bits % ROW_BITS).astype(np.uint16)
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int32()), pa.array([p.tobytes() for p in np.split(places, starts)[1:]],
                                                                                   pa.binary())], ["row", "places"])

    def add_up(batches):
        row, counters = None, None

        def bitmap():
            return pa.RecordBatch.from_arrays([pa.array([row], pa.int32()), pa.array(
                [np.packbits(counters >= min_count, bitorder="little").tobytes()], pa.binary())], ["row", "bits"])

        for batch in batches:
            for new, places in zip(batch.column("row").to_pylist(), batch.column("places"), strict=True):
                if new != row:
                    if row is not None:
                        yield bitmap()
                    row, counters = new, np.zeros(ROW_BITS, np.int64)
                counters += np.bincount(np.frombuffer(places.as_py(), np.uint16), minlength=ROW_BITS)
        if row is not None:
            yield bitmap()

    rows = (texts.mapInArrow(spread, "row int, places binary").repartition("row").sortWithinPartitions("row")
            .mapInArrow(add_up, "row int, bits binary"))
    return assemble(rows, PHRASE_BITS, ROW_BITS)


def frequent_phrases(texts: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """Every phrase (lang, phrase, words, f) of up to ``max_words`` words with f >= ``min_count``.

    The empty phrase has the number of all words of its language as its f.
    """
    words = stage(count_phrases(texts, None, 1).filter((F.col("f") >= min_count) | (F.col("next") == "")), "frequent-words")
    known = frequent_words(words.filter("next != ''"))
    hashes = frequent_hashes(texts, known, max_words, min_count)
    longer = stage(count_phrases(texts, (known, hashes), max_words).filter(F.col("f") >= min_count), "frequent-phrases")
    phrase = F.ltrim(F.concat_ws(" ", "prefix", "next"))
    return words.unionByName(longer).select(
        "lang", phrase.alias("phrase"), F.when(phrase == "", 0).otherwise(F.size(F.split(phrase, " "))).alias("words"), "f")


def weakest_cuts(phrases: DataFrame) -> DataFrame:
    """Each phrase of two words or more (lang, phrase, a) at its weakest cut: l, r, n and score.

    A cut's score says how many thousand times more often the two parts stand
    together than chance would have it, rounded down. Products of counts have
    up to 38 digits and are exact.
    """
    part = phrases.select("lang", "phrase", "f")
    cuts = (phrases.filter("words > 1").select("lang", "phrase", F.col("f").alias("a"), F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
            .withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("rest", F.expr("substring(phrase, length(first) + 2)")))
    return (cuts.join(part.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
            .join(part.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
            .join(phrases.filter("words = 0").select("lang", F.col("f").alias("n")), "lang")
            .withColumn("score", F.expr("""(cast(1000 * a as decimal(18, 0)) * cast(n as decimal(19, 0)))
                                           div (cast(l as decimal(18, 0)) * cast(r as decimal(19, 0)))"""))
            .groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))
            .select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score"))


def mine_collocations(docs: DataFrame, max_words: int = 5, min_count: int = 100, covered_percent: int = 100,
                      top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language (``lang``) in ``text``, best first: lang, rank, phrase, a, l, r, n, score.

    A phrase has 2 to ``max_words`` words, stands within one piece of text and
    occurs ``min_count`` times or more. It is left out if a longer one holds it
    and occurs at least ``covered_percent`` percent as often. ``a``, ``l``,
    ``r`` and ``n`` count the phrase, its two parts at the weakest cut and all
    words of the language; ties go to the more frequent, then to the smaller
    phrase.

    Null texts hold no words; a null language counts as ``und``. Repeated rows
    count each time, and all other columns are ignored. Without frequent
    phrases, or rows, the result is empty.
    """
    bound_batches(docs.sparkSession)
    texts = docs.filter("text is not null").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    phrases = frequent_phrases(texts, max_words, min_count)
    longer = (phrases.filter("words > 2")
              .select("lang", "f", F.explode(F.expr("array(substring_index(phrase, ' ', words - 1), substring(phrase, instr(phrase, ' ') + 1))"))
                      .alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("f").alias("longer")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (weakest_cuts(phrases).join(longer, ["lang", "phrase"], "left")
            .filter(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
