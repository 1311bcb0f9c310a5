"""The training-data operators applied to the tables of a folder.

Each job takes (spark, source_dir), reads whole tables and returns one row per
document, page, query or conversation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopworks.llm import (
    archives, chat, collocations, credentials, language, mixing, neighbours, packing, quality, repair,
    simhash, suffixes, toxicity,
)
from shopworks.llm.common import stage, word_count
from shopworks.session import shared_dir


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in padded training batches, lengths counted in words."""
    return packing.pack(_table(spark, source_dir, "documents"), word_count(F.col("text")))


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words each document gives to a mix of all sources, weighted 1, 2 and 3 in turn."""
    mixed = mixing.mix_sources(_table(spark, source_dir, "documents"), word_count(F.col("text")))
    return mixed.select("doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
                        F.col("mix_target").alias("target"),
                        (F.col("mix_size") * F.col("mix_copies") + F.col("mix_part")).alias("taken"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest document id it is linked to as a near copy."""
    found = simhash.near_duplicates(_table(spark, source_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What remains of each document once passages of 200 bytes found elsewhere are cut."""
    cut = suffixes.remove_repeats(_table(spark, source_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def rated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text measures of each document and whether it passes the quality rules."""
    return quality.rate_documents(_table(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_frequent_words")


def _held_out(doc_id: str) -> Column:
    """A fifth of the documents, whose labels serve for measuring only."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def toxicity_grammar(spark: SparkSession, source_dir: str) -> toxicity.Grammar:
    """The grammar learned from the labelled documents that are not held out."""
    labels = _table(spark, source_dir, "labels").filter(~_held_out("doc_id"))
    return toxicity.learn_grammar(_table(spark, source_dir, "documents").select(F.col("doc_id").alias("id"), "text"),
                                  labels.select(F.col("doc_id").alias("id"), "toxic"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    grammar = toxicity_grammar(spark, source_dir)
    scored = toxicity.score_toxicity(_table(spark, source_dir, "documents").select("doc_id", "text"), grammar)
    return scored.select("doc_id", _held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    embeddings = _table(spark, source_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"))


def page_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every crawled page, with text models learned from all documents."""
    return language.identify_languages(_table(spark, source_dir, "pages"), _table(spark, source_dir, "documents"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every crawled page written to web archives and read back from them."""
    folder = f"{shared_dir(spark)}/training/archives-{uuid.uuid4().hex}"
    archives.write_archives(_table(spark, source_dir, "pages"), folder)

    def page(record: str) -> Column:
        return F.regexp_extract(record, r"^<urn:page:(-?\d+)-", 1).try_cast("long")

    return archives.read_pages(spark, folder).select(
        page("record_id").alias("page_id"), "payload_bytes", F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"), "problem")


def secret_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def documents_with_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The secrets in every document: each source is an owner, and each document a repository of its own."""
    found = credentials.find_secrets(_table(spark, source_dir, "documents").select("doc_id", "source", "text"), "source", "doc_id")

    def count(condition) -> Column:
        return F.size(F.filter("secrets", condition)).cast("long")

    def count_kind(kind: str) -> Column:
        return count(lambda s: s["kind"] == kind).alias(f"n_{kind}")

    return found.select(
        "doc_id", count_kind("assign"), count_kind("access"), count_kind("hex"),
        F.sha2(secret_spans(F.filter("secrets", lambda s: s["kind"] != "opaque")), 256).alias("base_sha256"),
        secret_spans(F.col("secrets")).alias("spans"), count(lambda s: s["live"]).alias("n_live"),
        count(lambda s: s["owners"] > 1).alias("n_shared"))


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return collocations.mine_collocations(_table(spark, source_dir, "documents"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Conversations formatted for training, summed up by what can be read back from the formatted text."""
    formatted = chat.format_conversations(conversations)
    turns = chat.read_turns(F.col("text"))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    reply = chat.unescape(F.substring("text", (F.col("loss_start") + 1).cast("int"),
                                      (F.col("loss_end") - F.col("loss_start")).cast("int")))
    replies = (chat.prefix_examples(formatted).select("conv_id", F.struct("target", reply.alias("reply")).alias("r"))
               .groupBy(F.col("conv_id").alias("_id"))
               .agg(F.array_join(F.sort_array(F.collect_list("r"))["reply"], "").alias("trained")))
    trained = F.coalesce("trained", F.lit(""))
    return (formatted.withColumn("turns", turns).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("text").cast("long").alias("formatted_chars"))
        .join(replies, F.col("conv_id").eqNullSafe(F.col("_id")), "left")
        .select("conv_id", "n_turns", "turns_sha256", F.length(trained).cast("long").alias("loss_chars"),
                F.sha2(trained, 256).alias("loss_sha256"), "formatted_chars"))


def repaired_conversations(conversations: DataFrame) -> DataFrame:
    """Faults of every conversation that has turns, the cheapest repair, and a digest of what it gives."""
    faults = stage(repair.find_faults(conversations), "conversation-faults")
    edits = stage(repair.repair_conversations(faults), "conversation-repairs")

    def count(condition: Column) -> Column:
        return F.count_if(condition).cast("long")

    span = F.max("turn").cast("long") - F.min("turn").cast("long") + 1
    found = faults.groupBy("conv_id").agg(
        F.coalesce(span - F.count_distinct("turn"), F.lit(0).cast("long")).alias("gaps"),
        *[count(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        count(F.col("illegal")).alias("illegal"))
    costs = edits.groupBy(F.col("conv_id").alias("_conv")).agg(F.sum("cost").alias("cost"))
    digests = repair.sum_up(edits).withColumnRenamed("conv_id", "_of")
    return (found.join(costs, found.conv_id.eqNullSafe(costs["_conv"])).join(digests, found.conv_id.eqNullSafe(digests["_of"]))
            .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
                    F.col("sha256").alias("repaired_sha256")))
