"""Removing long repeated passages with a family of sparse suffix arrays.

Every passage of ``min_bytes`` bytes holds an anchor: the position whose next
``min_bytes // 2`` bytes hash lowest. Equal passages have equal anchors, so it
is enough to keep the suffixes that start at anchors. A batch of documents
becomes a sorted array of such suffixes, ordered by the hash of their first
bytes, as only equality matters here. The array is scanned against every level
that the index already has, which finds all suffixes that agree with another
one, and arrays of equal rank are merged into the next rank, so that n batches
leave at most log2(n) + 1 levels. The suffixes found are then compared over
their whole surroundings, byte for byte through rolling hashes.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from shopworks.llm.common import bound_batches, release_shuffles, stage, stage_in
from shopworks.sources.sinks import remove_path

#: Multiplier of the rolling hash, its inverse modulo 2**64, and the seed of the byte values.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SEED = 7
#: Bytes hashed at once.
BLOCK = 1 << 20

_tables: dict[str | int, np.ndarray] = {}


def _powers(base: int, count: int) -> np.ndarray:
    """The first powers of ``base`` modulo 2**64, kept for the next call."""
    known = _tables.get(base)
    if known is None or len(known) < count:
        known = np.full(max(count, BLOCK + 4096), base, np.uint64)
        known[0] = 1
        _tables[base] = known = np.multiply.accumulate(known)
    return known[:count]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class RollingHash:
    """Hashes of any stretch of a byte string."""

    def __init__(self, data: np.ndarray):
        if "bytes" not in _tables:
            _tables["bytes"] = np.random.default_rng(SEED).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_tables["bytes"][data] * _powers(BASE, len(data)), out=self.sums[1:])

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Hashes of the bytes from each start to its end; equal bytes give equal hashes anywhere."""
        return _mix((self.sums[ends] - self.sums[starts]) * _powers(INVERSE, len(self.sums))[starts])


def _lowest_in_each(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    onward = np.minimum.accumulate(rows, 1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(back[:len(values) - width + 1], onward[width - 1:len(values)])


def anchored_suffixes(data: np.ndarray, edges: np.ndarray, min_bytes: int) -> tuple[np.ndarray, ...]:
    """(key, context, start, passages) of the anchors in ``data``.

    ``edges`` are the offsets at which documents begin and end in ``data``. An
    anchor serves ``passages`` passages, the first of which begins at ``start``;
    ``context`` is the hash of all bytes in them and of the anchor's place there.
    """
    head = min_bytes // 2
    rolling = RollingHash(data)
    n = len(data)
    keys = rolling.of(slice(0, n - head + 1), slice(head, n + 1))
    low = np.uint64(0xFFFFFFFF)
    anchors = _lowest_in_each((keys & ~low) | np.arange(len(keys), dtype=np.uint64), min_bytes - head + 1)
    anchors = (anchors & low).astype(np.int64)
    inside = np.zeros(n + 2, np.int32)
    for edge in edges[1:-1]:
        inside[max(0, edge - min_bytes + 1)] += 1
        inside[edge] -= 1
    starts = np.flatnonzero(np.cumsum(inside)[:len(anchors)] == 0)
    if not len(starts):
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    of = anchors[starts]
    turns = np.flatnonzero((np.diff(of) != 0) | (np.diff(starts) != 1)) + 1
    first, last = starts[np.r_[0, turns]], starts[np.r_[turns - 1, len(starts) - 1]]
    at = anchors[first]
    place = _mix((at - first).astype(np.uint64) * np.uint64(1 << 32) + (last - first).astype(np.uint64) + np.uint64(1))
    return keys[at], rolling.of(first, last + min_bytes) + place, first, last - first + 1


def _blocks(sizes: np.ndarray, min_bytes: int):
    """Groups of (document, from, to) of about BLOCK bytes; long documents come in overlapping pieces."""
    group, room = [], BLOCK
    for doc, size in enumerate(sizes):
        at = 0
        while size - at >= min_bytes:
            end = min(int(size), at + BLOCK)
            if end - at > room and group:
                yield group
                group, room = [], BLOCK
            group.append((doc, at, end))
            room -= end - at
            if end == size:
                break
            at = end - min_bytes + 1
    if group:
        yield group


def suffix_array(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Sparse suffix array of a batch (id, text): (key, context, id, start, passages), sorted by key."""
    bound_batches(docs.sparkSession)
    rows = docs.select("id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            texts, ids = [t.as_py() for t in batch.column("text")], batch.column("id")
            for group in _blocks(np.array([len(t) for t in texts]), min_bytes):
                edges = np.concatenate([[0], np.cumsum([b - a for _, a, b in group])])
                data = np.frombuffer(b"".join(texts[d][a:b] for d, a, b in group), np.uint8)
                key, context, start, passages = anchored_suffixes(data, edges, min_bytes)
                piece = np.searchsorted(edges, start, side="right") - 1
                offset = np.array([a for _, a, _ in group]) - edges[:-1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(context.view(np.int64)),
                     ids.take(pa.array(np.array([d for d, _, _ in group])[piece])),
                     pa.array((start + offset[piece]).astype(np.int32)), pa.array(passages.astype(np.int32))],
                    ["key", "context", "id", "start", "passages"])

    return rows.mapInArrow(run, f"key bigint, context bigint, id {id_type}, start int, passages int")


class SuffixIndex:
    """Logarithmic family of sparse suffix arrays.

    ``levels`` maps a rank to its array; rank r holds 2**r batches. ``found``
    has the keys at which suffixes of different places agree.
    """

    def __init__(self, min_bytes: int = 200):
        self.min_bytes = min_bytes
        self.levels: dict[int, tuple[DataFrame, str]] = {}
        self.found: list[DataFrame] = []

    def add(self, batch: DataFrame) -> None:
        """Index a batch (id, text) and record where it agrees with itself or an earlier batch."""
        new = self._sorted(suffix_array(batch, self.min_bytes))
        keys = new[0].groupBy("key").count()
        matches = keys.filter("count > 1").select("key")
        for level, _ in self.levels.values():
            matches = matches.union(level.select("key").distinct().join(keys, "key", "left_semi"))
        self.found.append(stage(matches.distinct(), "suffix-matches"))
        merged, rank = [new], 0
        while rank in self.levels:
            merged.append(self.levels.pop(rank))
            rank += 1
        if rank:
            new = self._sorted(reduce(DataFrame.union, [array for array, _ in merged]))
            for array, folder in merged:
                remove_path(array.sparkSession, folder)
        self.levels[rank] = new

    @staticmethod
    def _sorted(array: DataFrame) -> tuple[DataFrame, str]:
        return stage_in(array.repartition("key").sortWithinPartitions("key", "context"), "suffix-level")

    def matching(self) -> DataFrame:
        """All indexed suffixes that agree with another one."""
        found = reduce(DataFrame.union, self.found)
        return reduce(DataFrame.union, [array for array, _ in self.levels.values()]).join(found, "key", "left_semi")

    def drop(self) -> None:
        """Delete the arrays."""
        for array, folder in self.levels.values():
            remove_path(array.sparkSession, folder)
        self.levels = {}


def _passages_to_compare(docs: DataFrame, suffixes: DataFrame, min_bytes: int) -> DataFrame:
    """One row (passage hash, id, start) per passage of the given suffixes; id is null for mere partners."""
    wanted = suffixes.groupBy("id").agg(F.collect_list(F.struct("start", "passages", "partner")).alias("wanted"))
    wanted = wanted.select(F.col("id").alias("_id"), *[F.col(f"wanted.{c}").alias(c) for c in ("start", "passages", "partner")])
    rows = (docs.join(wanted, docs.id == wanted["_id"])
            .select("id", F.col("text").cast("binary").alias("text"), "start", "passages", "partner"))
    id_type = docs.schema["id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                text = batch.column("text")[i].as_py()
                start, count, partner = (np.array(batch.column(c)[i].values) for c in ("start", "passages", "partner"))
                hashes, places = [], []
                fits = start + count + min_bytes - 1 <= len(text or b"")
                start, count, partner = start[fits], count[fits], partner[fits]
                if not len(start):
                    continue
                for s, n in zip(start, count, strict=True):
                    rolling = RollingHash(np.frombuffer(text, np.uint8, int(n) + min_bytes - 1, int(s)))
                    hashes.append(rolling.of(slice(0, n), slice(min_bytes, min_bytes + n)))
                    places.append(np.arange(s, s + n, dtype=np.int32))
                hashes = np.concatenate(hashes)
                mere = np.repeat(partner, count)
                ids = pa.array(np.zeros(len(hashes), np.int64), mask=mere)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), batch.column("id").slice(i, 1).take(ids),
                     pa.array(np.concatenate(places))], ["passage", "id", "start"])

    return rows.mapInArrow(run, f"passage bigint, id {id_type}, start int")


def repeated_spans(docs: DataFrame, index: SuffixIndex) -> DataFrame:
    """(id, spans) with the stretches made of passages that also start elsewhere, each as start << 32 | end.

    Uses up the index.

    Suffixes whose whole surroundings recur are repeated throughout. Of the
    rest, one per distinct surrounding is compared passage by passage, so
    copies never multiply.
    """
    size = index.min_bytes
    matching, matching_folder = stage_in(index.matching(), "suffix-matching")
    index.drop()
    surroundings, surroundings_folder = stage_in(matching.groupBy("key", "context").agg(
        F.count("*").alias("places"), F.min(F.struct("id", "start", "passages")).alias("one")), "suffix-surroundings")
    whole = (matching.join(surroundings.filter("places > 1").select("key", "context"), ["key", "context"], "left_semi")
             .select("id", "start", (F.col("start") + F.col("passages") + F.lit(size - 1)).alias("end")))
    release_shuffles(docs.sparkSession, pause=1.0)
    differing = surroundings.groupBy("key").count().filter("count > 1").select("key")
    unclear = surroundings.join(differing, "key", "left_semi").select("one.*", (F.col("places") > 1).alias("partner"))
    passages = _passages_to_compare(docs, unclear, size)
    again = (passages.withColumn("n", F.count("*").over(Window.partitionBy("passage")))
             .filter("n > 1 and id is not null").select("id", "start", (F.col("start") + F.lit(size)).alias("end")))
    code = F.shiftleft(F.col("start").cast("long"), 32).bitwiseOR(F.col("end").cast("long"))
    spans = stage(whole.union(again).groupBy("id").agg(F.collect_list(code).alias("spans")), "repeated-spans")
    for folder in (matching_folder, surroundings_folder):
        remove_path(docs.sparkSession, folder)
    release_shuffles(docs.sparkSession, pause=1.0)
    return spans


def remove_repeats(docs: DataFrame, min_bytes: int = 200, batches: int = 4,
                   id_column: str = "doc_id", text_column: str = "text", as_text: bool = False,
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """Cut every byte covered by a string of ``min_bytes`` bytes that also starts anywhere else.

    Texts are UTF-8 bytes; strings never cross documents, may overlap, and are
    judged on the input. Returns the id, ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs removed) and ``kept`` (the remaining bytes, which may
    begin or end within a character; with ``as_text`` they come as a string
    without such broken characters). The documents are indexed in
    ``batches`` batches dealt by id. Null texts are empty; texts shorter than
    ``min_bytes`` stay whole. A repeated row repeats its text, so both lose it;
    rows of one id must have one text. A text without an id counts as a place
    where others recur but stays whole itself. The columns named in ``carry``
    follow the id; others are not read. An empty table gives an empty table.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    index = SuffixIndex(min_bytes)
    for i in range(batches):
        index.add(texts.filter(F.pmod(F.xxhash64("id"), F.lit(batches)) == i))
    spans = repeated_spans(texts, index).withColumnRenamed("id", "_id")
    carried = [f"_carried{i}" for i in range(len(carry))]
    rows = docs.select(F.col(id_column).alias("id"), *[F.col(c).alias(n) for c, n in zip(carry, carried, strict=True)],
                       F.coalesce(F.col(text_column).cast("binary"), F.lit(b"")).alias("text"))
    rows = rows.join(spans, rows.id == spans["_id"], "left").drop("_id")
    passed = [StructField(c, rows.schema[n].dataType) for c, n in zip((id_column, *carry), ("id", *carried), strict=True)]
    results = [StructField(c, LongType()) for c in ("n_bytes", "n_removed", "n_spans")]
    schema = StructType([*passed, *results, StructField("kept", StringType() if as_text else BinaryType())])

    def run(batches):
        for batch in batches:
            cut = [_cut(t.as_py(), np.array(s.values, np.int64) if s.is_valid else np.zeros(0, np.int64))
                   for t, s in zip(batch.column("text"), batch.column("spans"), strict=True)]
            n_bytes, removed, runs, kept = zip(*cut, strict=True) if cut else ((),) * 4
            if as_text:
                kept = [k.decode("utf-8", "ignore") for k in kept]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", *carried)), *(pa.array(c, pa.int64()) for c in (n_bytes, removed, runs)),
                 pa.array(kept, pa.string() if as_text else pa.binary())], schema.names)

    return rows.mapInArrow(run, schema)


def _cut(text: bytes, spans: np.ndarray) -> tuple[int, int, int, bytes]:
    """The text without the (start << 32 | end) spans: its size, bytes removed, runs removed, what is left."""
    if not len(spans):
        return len(text), 0, 0, text
    spans = np.sort(spans)
    start, end = spans >> 32, np.maximum.accumulate(spans & 0xFFFFFFFF)
    fresh = np.r_[True, start[1:] > end[:-1]]
    starts, ends = start[fresh], end[np.r_[np.flatnonzero(fresh)[1:] - 1, len(end) - 1]]
    kept = b"".join(text[a:b] for a, b in zip(np.r_[0, ends], np.r_[starts, len(text)], strict=True))
    return len(text), len(text) - len(kept), len(starts), kept
