"""Ordered numbering, lags, running totals and look-backs that split large groups.

A plain ``Window.partitionBy(key).orderBy(...)`` sorts each key's rows in a
single task, so one customer (or the orders without a customer) holding a
large share of all rows becomes one huge task, and a window without a key
moves everything to one task. Here rows are range-partitioned on key and order
together, which cuts a large key anywhere, even within one moment. Each piece
is worked on alone, and what a piece needs from the ones before it is one row.
The results equal those of the plain window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopworks.sources.sinks import cut_lineage

#: ``monotonically_increasing_id`` holds the partition above this many bits, and the row's place in it below.
PLACE_BITS = 33


def _ascending(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in columns]


def _plus(a: Column, b: Column) -> Column:
    """Sum that is NULL only if both parts are."""
    return F.coalesce(a + b, a, b)


def sequence_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    number: str | None = None,
    lag: tuple[str, str] | None = None,
    running: tuple[str, str, str] | None = None,
    latest: tuple[str, str] | None = None,
) -> DataFrame:
    """Add values that depend on a row's place within ``keys`` in ``order`` (ascending, NULLs last).

    NULL key values form one group of their own. ``order`` must end with a
    column that is unique within a key so the order is total.

    Outputs, as requested:

    * ``number``: 1-based position of the row.
    * ``lag=(source, out)``: ``source`` of the previous row, NULL for the first.
    * ``running=(amount, peer, out)``: sum of ``amount`` over rows whose ``peer``,
      the first column of ``order``, is at most this row's (rows with equal
      ``peer`` share one total, NULL ``peer`` comes last and gets the whole
      sum); NULL only if every summed amount is NULL.
    * ``latest=(source, out)``: the last non-NULL ``source`` up to this row.
    """
    # the ranges must be the same for the rows and for what is carried between them, so they are written once
    ranged = df.repartitionByRange(*_ascending([*keys, *order])).withColumn("_piece", F.spark_partition_id())
    pieces = cut_lineage(ranged, "ordered")
    part = [*keys, "_piece"]
    rows = Window.partitionBy(*part).orderBy(*_ascending(order))
    so_far = rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # what a piece of a key passes on, and what it takes from the key's earlier pieces
    local, passed = {"_place": F.row_number().over(rows)}, [F.count(F.lit(1)).alias("_rows")]
    by_key = Window.partitionBy(*keys).orderBy("_piece")
    earlier = by_key.rowsBetween(Window.unboundedPreceding, -1)
    taken = [F.sum("_rows").over(earlier).alias("_before")]
    out = {}
    if number:
        out[number] = (F.col("_place") + F.coalesce("_before", F.lit(0))).cast("bigint")
    if lag:
        local["_lag"] = F.lag(lag[0]).over(rows)
        passed.append(F.max_by(lag[0], "_place").alias("_last"))
        taken.append(F.lag("_last").over(by_key).alias("_previous"))
        out[lag[1]] = F.when(F.col("_place") == 1, F.col("_previous")).otherwise(F.col("_lag"))
    if latest:
        local["_latest"] = F.last(latest[0], ignorenulls=True).over(so_far)
        passed.append(F.max_by("_latest", "_place").alias("_known"))
        taken.append(F.last("_known", ignorenulls=True).over(earlier).alias("_known_before"))
        out[latest[1]] = F.coalesce("_latest", "_known_before")
    if running:
        amount, peer, name = running
        peers = (Window.partitionBy(*part).orderBy(F.col(peer).asc_nulls_last())
                 .rangeBetween(Window.unboundedPreceding, Window.currentRow))
        local["_sum"] = F.sum(amount).over(peers)
        passed += [F.max_by("_sum", "_place").alias("_all"), F.min_by("_sum", "_place").alias("_head"),
                   F.min_by(peer, "_place").alias("_first_peer"), F.max_by(peer, "_place").alias("_last_peer")]
        taken += [F.sum("_all").over(earlier).alias("_sum_before"), "_head", "_first_peer", "_last_peer"]
        shared = F.col("_goes_on") & F.col(peer).eqNullSafe(F.col("_last_peer"))
        out[name] = F.when(shared, F.col("_peer_total")).otherwise(_plus(F.col("_sum"), F.col("_sum_before")))
    placed = pieces.withColumns(local)
    carried = placed.groupBy(*part).agg(*passed).select(*part, *taken)
    needed = F.col("_before").isNotNull()
    if running:
        # rows of equal peer may go on in the next pieces: their total is known where they end
        same = (Window.partitionBy(*keys, "_first_peer").orderBy("_piece")
                .rowsBetween(Window.currentRow, Window.unboundedFollowing))
        carried = (carried.withColumn("_through", F.last(_plus(F.col("_head"), F.col("_sum_before"))).over(same))
                   .withColumn("_goes_on", F.lead("_piece").over(by_key).isNotNull()
                               & F.lead("_first_peer").over(by_key).eqNullSafe(F.col("_last_peer")))
                   .withColumn("_peer_total", F.lead("_through").over(by_key))
                   .drop("_head", "_first_peer", "_through"))
        needed = needed | F.col("_goes_on")
    # only the first and the last key of a piece reach into others: at most two rows per piece
    carried = carried.filter(needed).select(*[F.col(c).alias(f"_of{i}") for i, c in enumerate(part)],
                                            *[c for c in carried.columns if c not in part])
    match = F.lit(True)
    for i, c in enumerate(part):
        match = match & placed[c].eqNullSafe(carried[f"_of{i}"])
    return placed.join(F.broadcast(carried), match, "left").withColumns(out).select(*df.columns, *out)


def global_rank(df: DataFrame, order: Sequence[str], out: str) -> DataFrame:
    """``df`` with each row's exact 1-based position in ``order`` over the whole table, NULLs last.

    The table is range-sorted and written once; a row's position is its place
    in its range plus the sizes of the ranges before it.
    """
    columns = _ascending(order)
    placed = cut_lineage(df.repartitionByRange(*columns).sortWithinPartitions(*columns)
                         .withColumn("_place", F.monotonically_increasing_id()), "ranked")
    piece = F.shiftright("_place", PLACE_BITS)
    earlier = Window.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    # one row per range
    before = (placed.groupBy(piece.alias("_piece")).agg(F.count(F.lit(1)).alias("_rows"))
              .select("_piece", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")))
    inside = F.col("_place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return (placed.join(F.broadcast(before), piece == F.col("_piece"))
            .withColumn(out, (F.col("_before") + inside + 1).cast("bigint")).select(*df.columns, out))
