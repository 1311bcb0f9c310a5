"""Secrets in texts, told apart by who else has them.

A password in a manual is copied from owner to owner; a password that leaked
stands in the repositories of one owner only. So every candidate's hash is
counted over the whole corpus by distinct owners and repositories. Strings
that merely look like a key, without a name or known form beside them, are
reported only if hardly anybody else has them.

Only hashes of secrets are stored and shuffled, never the secrets themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopworks.llm.common import stage

#: What each kind looks like, which group holds the secret and how many characters that has at least.
#: ``opaque`` strings are looked for beside the others.
KINDS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "opaque": (r"[A-Za-z0-9+/_-]{20,}", 0, 20),
}
#: A hash with more than this share of all candidates is hot; there can be no more than 1,000 such hashes.
HOT_SHARE = 0.001


def listed_place() -> Column:
    """Place of a span's kind among ``KINDS``."""
    return F.array_position(F.array(*[F.lit(kind) for kind in KINDS]), F.col("kind"))


def looks_random(secret: Column) -> Column:
    """Letters and digits mixed, with ten or more different characters."""
    return (secret.rlike("[0-9]") & secret.rlike("[A-Za-z]")
            & (F.size(F.array_distinct(F.split(F.substring(secret, 1, 200), ""))) >= 10))


def matches(text: Column, kind: str) -> Column:
    """All matches of a kind in order, each with the number of characters since the one before."""
    pattern, group, shortest = KINDS[kind]
    pairs = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.transform(F.split(text, pattern, -1), F.length).alias("gap"))

    def describe(pair: Column, i: Column) -> Column:
        secret = F.regexp_extract(pair["match"], pattern, group) if group else pair["match"]
        return F.struct(F.lit(kind).alias("kind"), i.alias("i"), pair["gap"].alias("gap"), F.length(pair["match"]).alias("length"),
                        (F.length(secret) >= shortest).alias("long_enough"), looks_random(secret).alias("random"),
                        F.sha2(secret, 256).alias("hash"))

    found = F.transform(F.filter(pairs, lambda pair: pair["match"].isNotNull()), describe)
    return F.when(text.rlike(pattern), found).otherwise(F.array())


def place(found: DataFrame) -> DataFrame:
    """Candidates with ``start`` and ``end`` in their text; opaque strings only where no other kind matches."""
    in_kind = Window.partitionBy("_row", "kind").orderBy("i")
    spans = (found.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(in_kind))
             .withColumn("start", F.col("end") - F.col("length"))
             .filter(F.col("long_enough") & ((F.col("kind") != "opaque") | F.col("random"))))
    in_text = Window.partitionBy("_row").orderBy("start", listed_place())
    named = F.col("kind") != "opaque"
    covered = (F.max(F.when(named, F.col("end"))).over(in_text.rowsBetween(Window.unboundedPreceding, -1)) > F.col("start")) | (
        F.min(F.when(named, F.col("start"))).over(in_text.rowsBetween(1, Window.unboundedFollowing)) < F.col("end"))
    return (spans.withColumn("covered", F.coalesce(covered, F.lit(False))).filter(named | ~F.col("covered"))
            .select("_row", "_owner", "_repository", "kind", "start", "end", "random", "hash"))


def count_owners(spans: DataFrame) -> DataFrame:
    """Number of candidates, distinct owners and distinct repositories of every hash; a missing name counts as one."""
    return spans.groupBy("hash").agg(F.count("*").alias("candidates"), F.count_distinct(F.struct("_owner")).alias("owners"),
                                     F.count_distinct(F.struct("_repository")).alias("repositories"))


def with_owners(spans: DataFrame) -> DataFrame:
    """``spans`` with the number of owners and repositories of their hash.

    A widely copied example may be a large share of all spans. The few such
    hashes there can be are joined without moving the spans.
    """
    counts = stage(count_owners(spans), "secret-owners")
    total = counts.agg(F.sum("candidates")).first()[0] or 0
    hot = F.broadcast(counts.filter(F.col("candidates") > HOT_SHARE * total).drop("candidates"))
    others = counts.filter(F.col("candidates") <= HOT_SHARE * total).drop("candidates")
    return spans.join(hot, "hash").unionByName(spans.join(hot, "hash", "left_anti").join(others, "hash"))


def find_secrets(docs: DataFrame, owner: str, repository: str, text_column: str = "text", max_owners: int = 1) -> DataFrame:
    """``docs`` without their text, with ``secrets``: an array of spans, ordered by start, then as in ``KINDS``.

    ``owner`` and ``repository`` name the columns that say whose a text is. Each
    span has ``start`` and ``end`` (code points, end exclusive), ``kind``, the
    number of ``owners`` and ``repositories`` that hold the same secret, and
    ``live``: it looks random and no more than ``max_owners`` have it. Spans of
    kind ``opaque`` are reported only if they are live.

    Whole texts are searched, however long. Null and empty texts have no
    secrets. Repeated rows stay, and their secrets count once per repository
    and owner. All other columns pass through unchanged, except that an earlier
    ``secrets`` is replaced. An empty table gives an empty table.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    kept = [c for c in docs.columns if c not in ("secrets", text_column)]
    searched = stage(docs.select(*kept, F.monotonically_increasing_id().alias("_row"), F.col(owner).alias("_owner"),
                                 F.col(repository).alias("_repository"),
                                 F.concat(*[matches(text, kind) for kind in KINDS]).alias("_found")), "secret-candidates")
    spans = stage(place(searched.select("_row", "_owner", "_repository", F.inline("_found"))), "secret-spans")
    live = F.col("random") & (F.col("owners") <= max_owners)
    secrets = (with_owners(spans).withColumn("live", live).filter((F.col("kind") != "opaque") | F.col("live"))
               .groupBy("_row").agg(F.sort_array(F.collect_list(F.struct(
                   "start", listed_place().alias("place"), "end", "kind", "owners", "repositories", "live"))).alias("s")))
    ordered = F.transform("s", lambda s: F.struct(*[s[c].alias(c) for c in ("start", "end", "kind", "owners", "repositories", "live")]))
    return (searched.select(*kept, "_row").join(secrets, "_row", "left")
            .select(*kept, F.coalesce(ordered, F.array()).alias("secrets")))
