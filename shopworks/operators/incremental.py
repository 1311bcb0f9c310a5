"""Incremental loads as DataFrame transforms: current table + new input -> next table.

High-water marks are read as one scalar each (a single aggregate row), then
used as literal filters so they reach the Parquet scan of the source.
Upserts are an anti join of the target against the batch keys plus a union:
one shuffle of each side on the key, no nested loops.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class SchemaChangeError(ValueError):
    """Raised by the 'fail' policy when target and batch columns differ."""


def is_empty(df: DataFrame | None) -> bool:
    return df is None or df.limit(1).count() == 0


def high_water_mark(df: DataFrame, column: str):
    """Greatest value of ``column`` (None for an empty table)."""
    return df.agg(F.max(column)).first()[0]


def require_unique_keys(batch: DataFrame, keys: Sequence[str]) -> None:
    dup = batch.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).count()
    if dup:
        raise ValueError(f"batch has repeated keys {list(keys)}")


def incremental_merge(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                      check_unique: bool = True) -> DataFrame:
    """Upsert: batch rows replace target rows with the same key; unseen keys are added."""
    if check_unique:
        require_unique_keys(batch, keys)
    kept = target.join(batch.select(*keys).filter(_not_null(keys)), list(keys), "left_anti")
    return kept.select(*target.columns).unionByName(batch.select(*target.columns))


def incremental_delete_insert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop every target row whose key occurs in the batch, then add all batch rows.

    Batch keys may repeat; NULL batch keys delete nothing.
    """
    batch_keys = batch.select(*keys).filter(_not_null(keys)).distinct()
    kept = target.join(batch_keys, list(keys), "left_anti")
    return kept.select(*target.columns).unionByName(batch.select(*target.columns))


def incremental_append(target: DataFrame | None, source: DataFrame, cursor: str) -> DataFrame:
    """Source rows strictly past the target's high-water mark (all rows for an empty target)."""
    if is_empty(target):
        return source
    mark = high_water_mark(target, cursor)
    return source.filter(F.col(cursor) > F.lit(mark))


def incremental_new_keys(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Source rows (exact repeats once) whose key the target lacks; NULL keys are an error."""
    for name, df in (("target", target), ("source", source)):
        if df.filter(F.col(key).isNull()).limit(1).count():
            raise ValueError(f"{name} holds a NULL {key}")
    fresh = source.dropDuplicates().join(target.select(key).distinct(), key, "left_anti")
    return fresh.select(*target.columns)


def evolve_schema(target: DataFrame, batch: DataFrame, policy: str = "ignore") -> DataFrame:
    """Target plus batch rows under a schema-change policy.

    ``ignore`` keeps the target's columns; ``append_new_columns`` adds the
    batch's new columns (NULL in old rows); ``sync_all_columns`` makes the
    columns exactly the batch's; ``fail`` raises when the column sets differ.
    Columns match by name; target columns missing from the batch are NULL in
    appended rows.
    """
    t_cols, b_cols = list(target.columns), list(batch.columns)
    if policy == "fail":
        if set(t_cols) != set(b_cols):
            raise SchemaChangeError(f"columns differ: target {t_cols}, batch {b_cols}")
        return target.unionByName(batch)
    if policy == "ignore":
        cols = t_cols
    elif policy == "append_new_columns":
        cols = t_cols + [c for c in b_cols if c not in t_cols]
    elif policy == "sync_all_columns":
        cols = b_cols
    else:
        raise ValueError(f"unknown policy {policy!r}")
    types = {f.name: f.dataType for f in [*batch.schema.fields, *target.schema.fields]}

    def shape(df: DataFrame) -> DataFrame:
        present = set(df.columns)
        return df.select(*[F.col(c) if c in present else F.lit(None).cast(types[c]).alias(c)
                           for c in cols])
    return shape(target).unionByName(shape(batch))


def _not_null(keys: Sequence[str]):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond
