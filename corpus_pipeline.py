"""From raw documents to packed training batches.

Each stage takes the documents its predecessor kept, as a table written to the
shared folder, and applies one operator: toxic documents go, one document of
each group of near copies stays, long repeated passages are cut, sources are
mixed to their target weights, and what remains is packed into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopworks.llm import jobs, mixing, packing, simhash, suffixes, toxicity
from shopworks.llm.common import stage, word_count

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents more likely harmless than toxic, by a grammar learned from the labels."""
    grammar = jobs.toxicity_grammar(spark, sf_dir)
    return toxicity.score_toxicity(docs.select(*COLUMNS), grammar).filter("toxicity < 0.5").select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Texts tell rows apart that have no id, or share one; of equal rows one stays.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text"))
    found = simhash.near_duplicates(docs.select(row.alias("doc_id"), "text")).filter("doc_id <=> component_id")
    kept = found.select(F.col("doc_id").alias("_kept")).distinct()
    keyed = docs.withColumn("_row", row)
    return keyed.join(kept, keyed["_row"].eqNullSafe(kept["_kept"]), "left_semi").dropDuplicates(["_row"]).select(*COLUMNS)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that also stand elsewhere; null texts become empty."""
    cut = suffixes.remove_repeats(docs, as_text=True, carry=("lang", "source"))
    return cut.withColumnRenamed("kept", "text").withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    mixed = mixing.mix_sources(docs, word_count(F.col("text")))
    return mixing.taken_documents(mixed, COLUMNS).withColumn("n_chars", F.length("text").cast("long"))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's batch and place in it."""
    return packing.pack(docs, word_count(F.col("text")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
