"""Near-duplicate documents by SimHash and multi-index hashing.

A document's fingerprint takes the majority of each bit over the hashes of its
word shingles. Fingerprints are listed in tables by their upper and by their
lower half; each searches the small Hamming ball around its own halves there,
and complete distances are verified before linking.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopworks.llm.common import bound_batches, stage
from shopworks.llm.components import connected

BITS = 64
HALF = BITS // 2
SEED = 42
#: Hashes whose bits are counted at once.
BLOCK = 1 << 16
#: Fingerprints that may share a half before comparing them one by one costs more than their common values.
CROWD = 32


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """Majority of each bit over the shingles' 64-bit hashes, repeats included.

    Upper-case ASCII letters count as lower-case. A text with fewer words than
    a shingle is one shingle; a text without words has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b - 1], SEED) for a, b in zip(starts, ends[size - 1:], strict=False)],
                      dtype="<u8")
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), BLOCK):
        block = hashes[i:i + BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """(id, fingerprint) of every document, the fingerprint as a signed 64-bit number."""
    bound_batches(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))

    def run(batches):
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.array(values, np.uint64).view(np.int64))], ["id", "fingerprint"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint bigint")


def _within_two_bits(links: DataFrame) -> DataFrame:
    """The links (fingerprint, match) whose complete distance is one or two bits."""
    return links.filter(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("match"))).between(1, 2)).distinct()


def _flips(column: str, bits: int) -> list[Column]:
    """``column`` itself and every value that differs in one of its lowest ``bits`` bits."""
    masks = [0, *[1 << b for b in range(bits)]]
    return [F.col(column).bitwiseXOR(F.lit(m - (1 << 64) if m >> 63 else m).cast("long")) for m in masks]


def _table_keys(halves: DataFrame, upper: list[Column], lower: list[Column]) -> DataFrame:
    """(fingerprint, segment, value) for each of the given values of the upper and of the lower half."""
    keys = [F.struct(F.lit(segment).alias("segment"), value.alias("value"))
            for segment, values in enumerate((upper, lower)) for value in values]
    return halves.select("fingerprint", F.explode(F.array(*keys)).alias("key")).select("fingerprint", "key.*")


def linked_fingerprints(distinct: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links between fingerprints (column ``fingerprint``, no value twice) at most two bits apart.

    A table lists the fingerprints of every value of either half. Two of them
    within two bits have upper halves at most one bit apart or equal lower
    halves, so each fingerprint looks up the 33 values around its upper half,
    and its lower half. Lists of more than ``crowd`` fingerprints are not
    searched: two fingerprints that only such a list would bring together are
    both in one, and those are linked by ``linked_by_common_values``. Either
    way whoever is within two bits ends up in one component.
    """
    # few bytes each, but many rows to come: deal them out first
    tasks = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    halves = distinct.repartition(tasks, "fingerprint").select(
        "fingerprint", F.shiftrightunsigned("fingerprint", HALF).alias("upper"),
        F.col("fingerprint").bitwiseAND(F.lit((1 << HALF) - 1)).alias("lower"))
    table = _table_keys(halves, [F.col("upper")], [F.col("lower")])
    crowded = table.groupBy("segment", "value").count().filter(F.col("count") > crowd).drop("count")
    lists = (table.join(crowded, ["segment", "value"], "left_anti").groupBy("segment", "value")
             .agg(F.collect_list("fingerprint").alias("matches")))
    searched = _table_keys(halves, _flips("upper", HALF), [F.col("lower")])
    found = searched.join(lists, ["segment", "value"]).select("fingerprint", F.explode("matches").alias("match"))
    packed = table.join(crowded, ["segment", "value"], "left_semi").select("fingerprint").distinct()
    return _within_two_bits(found).union(linked_by_common_values(packed))


def linked_by_common_values(distinct: DataFrame) -> DataFrame:
    """Links between fingerprints at most two bits apart, without comparing pairs.

    Each fingerprint reaches itself and the 64 values one bit away. Two are
    within two bits exactly when they reach a common value, and every common
    value links them to the smallest that reaches it. At most 65 fingerprints
    reach one value, so no group grows with the data.
    """
    reached = distinct.select("fingerprint", F.explode(F.array(*_flips("fingerprint", BITS))).alias("value"))
    table = (reached.groupBy("value").agg(F.min("fingerprint").alias("match"), F.max("fingerprint").alias("last"),
                                          F.collect_set("fingerprint").alias("members"))
             .filter("match <> last"))
    return _within_two_bits(table.select(F.explode("members").alias("fingerprint"), "match"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, ``fingerprint``, ``component_id``) of every row of ``docs``.

    Documents link when their fingerprints differ in at most ``max_bits`` bits
    (0 or 2); the component id is the smallest document id reachable over
    links. Null and empty texts have fingerprint zero and link like others.
    Rows without an id take part; the component id is null only where no member
    has one. Equal texts always share a component. Other columns are not read.
    An empty table gives an empty table.
    """
    if max_bits not in (0, 2):
        raise ValueError("max_bits must be 0 or 2")
    rows = stage(fingerprints(docs, shingle_words, id_column, text_column), "fingerprints")
    classes = stage(rows.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "fingerprint-classes")
    if max_bits:
        roots = connected(linked_fingerprints(classes.select("fingerprint")))
        classes = classes.join(roots, classes.fingerprint == roots.node, "left").select(
            "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
        lowest = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
        classes = classes.join(lowest, "root").select("fingerprint", "component_id")
    else:
        classes = classes.withColumnRenamed("first_id", "component_id")
    return rows.join(classes, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")
