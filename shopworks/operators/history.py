"""Type-2 change history (SCD2) kept from successive extracts.

History rows carry ``valid_from``, ``valid_to`` (NULL while current),
``scd_id`` and ``scd_updated_at``. Any number of extracts are applied in one
pass: the stored open rows and the new extract rows form one short sequence
per key (one row per extract the key appears in), and a window over that
sequence finds where versions start and end. The result equals applying the
extracts one at a time in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopworks.functions.columns import surrogate_key

HISTORY_COLUMNS = ["valid_from", "valid_to", "scd_id", "scd_updated_at"]


def _differs(cols: Sequence[str], prefix: str) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(c).eqNullSafe(F.col(f"{prefix}{c}"))
    return cond


def _sequence(history: DataFrame | None, extracts: DataFrame, key: str, data_cols: Sequence[str],
              as_of: str) -> DataFrame:
    """Open history rows and extract rows as one table, tagged with ``_hist``.

    Within a key the open history row sorts first (it is the state before
    the new extracts), then the extract rows by extract time.
    """
    e = extracts.select(key, *data_cols, F.col(as_of).alias("_as_of")).dropDuplicates([key, "_as_of"])
    e = e.select(key, *data_cols, "_as_of", F.lit(None).cast("timestamp").alias("valid_from"),
                 F.lit(None).cast("string").alias("scd_id"),
                 F.lit(None).cast("timestamp").alias("scd_updated_at"), F.lit(False).alias("_hist"))
    if history is None:
        return e
    h = history.filter(F.col("valid_to").isNull()).select(
        key, *data_cols, F.col("valid_from").alias("_as_of"), "valid_from", "scd_id",
        "scd_updated_at", F.lit(True).alias("_hist"))
    return h.unionByName(e)


def _assemble(history: DataFrame | None, seq: DataFrame, key: str, data_cols: Sequence[str],
              start: Column, started_at: Column) -> DataFrame:
    """Rows that start versions, closed at the next start of the same key."""
    w = Window.partitionBy(key).orderBy(F.col("_hist").desc(), "_as_of")
    following = w.rowsBetween(1, Window.unboundedFollowing)
    marked = seq.withColumn("_start", start).withColumn("_started_at", started_at)
    marked = marked.withColumn(
        "_next", F.min(F.when(F.col("_start"), F.col("_started_at"))).over(following))
    versions = marked.filter(F.col("_hist") | F.col("_start"))
    new_from = F.when(F.col("_hist"), F.col("valid_from")).otherwise(F.col("_started_at"))
    out = versions.select(
        key, *data_cols, new_from.alias("valid_from"), F.col("_next").alias("valid_to"),
        F.when(F.col("_hist"), F.col("scd_id")).otherwise(
            surrogate_key([F.col(key), new_from.cast("string")])).alias("scd_id"),
        F.when(F.col("_hist"), F.col("scd_updated_at")).otherwise(F.col("_started_at"))
        .alias("scd_updated_at"))
    if history is not None:
        closed = history.filter(F.col("valid_to").isNotNull()).select(*out.columns)
        out = closed.unionByName(out)
    return out


def snapshot_check(history: DataFrame | None, extracts: DataFrame, key: str,
                   check_cols: Sequence[str], data_cols: Sequence[str], as_of: str) -> DataFrame:
    """Apply extracts (``as_of``: extract time) with the 'check' strategy.

    A new key opens a version at the extract time. A change (NULL-safe) in
    any of ``check_cols`` against the key's open version closes it and opens
    a new one from the extract. Other changes do nothing; keys missing from
    an extract stay open. A row is skipped only when its own key's open
    version is as new, so rerunning an extract changes nothing and an extract
    may arrive in any number of pieces.
    """
    seq = _sequence(history, extracts, key, data_cols, as_of)
    if history is not None:
        applied = F.max(F.when(F.col("_hist"), F.col("scd_updated_at"))).over(Window.partitionBy(key))
        seq = (seq.withColumn("_applied", applied)
               .filter(F.col("_hist") | F.col("_applied").isNull() | (F.col("_as_of") > F.col("_applied")))
               .drop("_applied"))
    w = Window.partitionBy(key).orderBy(F.col("_hist").desc(), "_as_of")
    lagged = seq.withColumn("_has_prev", F.lag(F.lit(True)).over(w)).withColumns(
        {f"_p_{c}": F.lag(c).over(w) for c in check_cols})
    start = ~F.col("_hist") & (F.col("_has_prev").isNull() | _differs(check_cols, "_p_"))
    return _assemble(history, lagged, key, data_cols, start, F.col("_as_of"))


def snapshot_timestamp(history: DataFrame | None, extracts: DataFrame, key: str,
                       data_cols: Sequence[str], updated_at: str, as_of: str) -> DataFrame:
    """Apply extracts with the 'timestamp' strategy.

    A new key opens a version at its ``updated_at``; a strictly later
    ``updated_at`` than the open version's closes it at that time and opens a
    new version from the extract. Equal or earlier times do nothing.
    """
    seq = _sequence(history, extracts, key, data_cols, as_of)
    w = Window.partitionBy(key).orderBy(F.col("_hist").desc(), "_as_of")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    lagged = seq.withColumn("_prev_max", F.max(updated_at).over(before)).withColumn(
        "_has_prev", F.lag(F.lit(True)).over(w))
    start = ~F.col("_hist") & (F.col("_has_prev").isNull() | (F.col(updated_at) > F.col("_prev_max")))
    return _assemble(history, lagged, key, data_cols, start, F.col(updated_at))


def snapshot_as_of(history: DataFrame, at: str | Column) -> DataFrame:
    """Versions valid at ``at``: ``valid_from <= at < valid_to`` (open rows: ``valid_to`` NULL)."""
    t = F.lit(at).cast("timestamp") if isinstance(at, str) else at
    return history.filter((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))
