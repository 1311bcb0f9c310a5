"""Mixing sources to target weights.

Every document gets a hash-random key. Within each source the keys are range
sorted, distributed prefix sums of the sizes find the key at which the source
has given its budget, and a budget above the source's size repeats it in
whole epochs first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopworks.llm.common import preceding_sums, stage

#: Up to this many sources, the plan (one short row per source) is broadcast.
BROADCAST_SOURCES = 50_000


def random_key(id_column: str, seed: int = 17) -> Column:
    """The document's place in its source's random order; the same in every run."""
    return F.xxhash64(F.lit(seed), F.col(id_column).cast("string"))


def weigh_in_turn(sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Give the sources, in code-point order with null last, the weights in turn."""
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    choice = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.element_at(
        choice, ((F.row_number().over(turn) - 1) % len(weights) + 1).cast("int")))


def share_budget(sources: DataFrame, budget: float | None = None, max_epochs: float = 3.0) -> DataFrame:
    """Add ``target`` to (source, source_size, weight).

    The budget (by default the size of all sources together) is shared by
    weight. No source gives more than ``max_epochs`` times its size; what it
    cannot give is shared anew among the others. Sources are filled in order
    of size per weight: whoever is full before the common level is reached
    stops there, and the rest share what remains.
    """
    level_order = Window.orderBy(F.col("_full") / F.col("weight"), F.col("source").asc_nulls_last())
    before = level_order.rowsBetween(Window.unboundedPreceding, -1)
    onward = level_order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) if budget is None else F.lit(float(budget))
    levels = (sources.withColumn("_full", F.col("source_size") * F.lit(float(max_epochs)))
              .withColumn("_level", (total - F.coalesce(F.sum("_full").over(before), F.lit(0.0)))
                          / F.sum("weight").over(onward)))
    is_open = F.col("_full") / F.col("weight") > F.col("_level")
    return (levels.withColumn("_common", F.max(F.when(is_open, F.col("_level"))).over(everything))
            .withColumn("target", F.when(F.col("_common").isNull(), F.col("_full"))
                        .otherwise(F.least(F.col("_full"), F.col("_common") * F.col("weight"))))
            .drop("_full", "_level", "_common"))


def mix_sources(docs: DataFrame, size: Column, weights: DataFrame | None = None,
                budget: float | None = None, max_epochs: float = 3.0,
                id_column: str = "doc_id", source_column: str = "source") -> DataFrame:
    """``docs`` with ``mix_size``, ``mix_source_size``, ``mix_target``, ``mix_copies`` and ``mix_part``.

    The mix takes a document whole ``mix_copies`` times: once per whole epoch
    of its source, and once more if its key lies before the cut. Of the one
    document per source on which the exact budget ends it also takes the first
    ``mix_part`` units of its size (elsewhere 0), so every source meets its
    target to the unit. Documents with equal ids share a place in the order and
    share the part.

    ``weights`` has (source, weight); by default the weights 1, 2, 3 go round.
    Sources missing from it give nothing. A null source is a source like any
    other. Documents of size 0 follow their neighbours and add nothing. An
    empty table gives an empty table. Other columns pass through unchanged;
    columns with the names of the results are replaced.
    """
    sized = stage(docs.select(F.col(source_column).alias("source"), random_key(id_column).alias("_key"),
                              size.alias("_size")), "mixing-sizes")
    sources = sized.groupBy("source").agg(F.sum("_size").alias("source_size"))
    if weights is None:
        sources = weigh_in_turn(sources)
    else:
        given = weights.select(F.col("source").alias("_s"), F.col("weight").cast("double").alias("weight"))
        sources = (sources.join(given, sources.source.eqNullSafe(given["_s"]))
                   .filter("weight > 0").drop("_s"))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    plan = stage(share_budget(sources, budget, max_epochs).withColumn("epochs", epochs.cast("int")),
                 "mixing-targets")

    rest = plan.select(F.col("source").alias("_s"),
                       F.round(F.col("target") - F.col("epochs") * F.col("source_size")).alias("_rest"))
    places = (sized.filter("_size > 0").groupBy("source", "_key")
              .agg(F.sum("_size").alias("_size"), F.count("*").alias("_rows")))
    placed = preceding_sums(places, ["source"], "_key", "_size", "_before")
    cuts = (placed.join(_small(rest), placed.source.eqNullSafe(rest["_s"]))
            .filter(F.col("_before") < F.col("_rest")).groupBy("_s")
            .agg(F.max_by(F.struct(F.col("_key").alias("key"),
                                   F.floor((F.col("_rest") - F.col("_before")) / F.col("_rows")).alias("part")),
                          "_before").alias("_cut")))
    steps = stage(plan.join(cuts, plan.source.eqNullSafe(cuts["_s"]), "left").select(
        F.col("source").alias("_mix_source"), F.col("source_size").alias("mix_source_size"),
        F.col("target").alias("mix_target"), F.col("epochs").alias("_mix_epochs"), F.col("_cut").alias("_mix_cut")),
        "mixing-cuts")

    rows = docs.drop("mix_source_size", "mix_target", "mix_copies", "mix_part").withColumn("mix_size", size).withColumn("_mix_key", random_key(id_column))
    at_cut = F.coalesce(F.col("_mix_key") == F.col("_mix_cut.key"), F.lit(False))
    before_cut = F.coalesce(_unsigned(F.col("_mix_key")) < _unsigned(F.col("_mix_cut.key")), F.lit(False))
    finished = at_cut & (F.col("_mix_cut.part") >= F.col("mix_size"))
    copies = F.coalesce(F.col("_mix_epochs"), F.lit(0)) + (before_cut | finished).cast("int")
    part = F.when(at_cut & ~finished, F.col("_mix_cut.part")).otherwise(F.lit(0)).cast("long")
    return (rows.join(_small(steps), rows[source_column].eqNullSafe(steps["_mix_source"]), "left")
            .withColumn("mix_copies", copies).withColumn("mix_part", part)
            .select(*[c for c in rows.columns if c != "_mix_key"], "mix_source_size", "mix_target",
                    "mix_copies", "mix_part"))


def _small(per_source: DataFrame) -> DataFrame:
    """Marked for broadcast if its number of rows allows it."""
    return F.broadcast(per_source) if per_source.count() <= BROADCAST_SOURCES else per_source


def _unsigned(key: Column) -> Column:
    """The key moved so that signed comparison gives the unsigned order of the prefix sums."""
    return key.bitwiseXOR(F.lit(-(1 << 63)))


def taken_documents(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """The mix itself: each document as often as it is taken, always whole.

    The document within which the budget ends is taken once more if that comes
    nearer to the target than leaving it out.
    """
    copies = F.col("mix_copies") + (2 * F.col("mix_part") > F.col("mix_size")).cast("int")
    return (mixed.withColumn("_copies", copies).filter("_copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*columns))
