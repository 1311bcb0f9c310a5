"""Data-quality checks.

Each ``check_*`` returns the violating rows (no rows means the check passes).
``*_failures`` helpers return one-row DataFrames with a failure count, which
the reports stack into one table; counting runs on executors and only the
small report reaches the caller.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"


def check_unique(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Values (of the column tuple) that occur more than once, with their counts."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_records"))
            .filter(F.col("n_records") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Rows whose non-NULL value is outside ``values`` (exact, case-sensitive)."""
    return df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*values))


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    keys = parent.select(F.col(field_name).alias("_parent_key")).distinct()
    c = child.filter(F.col(column).isNotNull())
    return c.join(keys, c[column] == keys["_parent_key"], "left_anti")


def check_positive(df: DataFrame, column: str, where: Column | str | None = None) -> DataFrame:
    """Rows whose value is zero or negative (NULL passes), optionally within a filter."""
    if where is not None:
        df = df.filter(where)
    return df.filter(F.col(column) <= 0)


def check_between(df: DataFrame, column: str, min_value=None, max_value=None) -> DataFrame:
    """Rows whose value lies outside the inclusive bounds given (NULL passes)."""
    c = F.col(column)
    cond = F.lit(False)
    if min_value is not None:
        cond = cond | (c < F.lit(min_value))
    if max_value is not None:
        cond = cond | (c > F.lit(max_value))
    return df.filter(cond)


def check_regex(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Rows whose non-NULL value does not match ``pattern`` (Java regular expression) as a whole."""
    return df.filter(F.col(column).isNotNull() & ~F.col(column).rlike(rf"^(?:{pattern})\z"))


def parses_as(value: Column, kind: str) -> Column:
    """True when a text value is a valid ISO date ('date') or timestamp ('timestamp').

    A timestamp is 'YYYY-MM-DD HH:MM:SS' or a bare 'YYYY-MM-DD'; the value
    must also be a real calendar date and time.
    """
    if kind == "date":
        return value.rlike(ISO_DATE) & F.try_to_timestamp(value, F.lit("yyyy-MM-dd")).isNotNull()
    if kind == "timestamp":
        full = F.try_to_timestamp(value, F.lit("yyyy-MM-dd HH:mm:ss"))
        bare = F.try_to_timestamp(value, F.lit("yyyy-MM-dd"))
        return value.rlike(ISO_TIMESTAMP) & F.coalesce(full, bare).isNotNull()
    raise ValueError(f"unknown kind {kind!r}")


def check_column_type(df: DataFrame, column: str, kind: str) -> DataFrame:
    """Rows whose non-NULL text cannot be read as ``kind`` ('date', 'timestamp' or a SQL type)."""
    v = F.col(column)
    if kind in ("date", "timestamp"):
        ok = parses_as(v, kind)
    else:
        ok = v.try_cast(kind).isNotNull()
    return df.filter(v.isNotNull() & ~ok)


@dataclass
class Contract:
    """A table contract: column types, constraints and a value check."""

    columns: dict[str, str]
    not_null: list[str] = field(default_factory=list)
    unique: list[str] = field(default_factory=list)
    primary_key: list[str] = field(default_factory=list)
    checks: dict[str, str] = field(default_factory=dict)


def check_contract(df: DataFrame, contract: Contract) -> DataFrame:
    """One row (rule, column_name, failures) per broken contract rule.

    Names and types are compared on the schema (no data read); the row-level
    rules run as one aggregation pass, plus one grouping per unique column.
    """
    spark = df.sparkSession
    present = {f.name: f.dataType for f in df.schema.fields}
    broken: list[tuple[str, str, int]] = []
    for name, type_text in contract.columns.items():
        if name not in present:
            broken.append(("missing_column", name, 1))
        elif present[name].simpleString() != T._parse_datatype_string(type_text).simpleString():
            broken.append(("type", name, 1))
    schema = "rule string, column_name string, failures bigint"
    parts = [spark.createDataFrame(broken, schema)]
    aggs: list[Column] = []
    labels: list[tuple[str, str]] = []
    for c in contract.not_null:
        if c in present:
            aggs.append(F.count_if(F.col(c).isNull()))
            labels.append(("not_null", c))
    for c in contract.primary_key:
        if c in present:
            aggs.append(F.count_if(F.col(c).isNull()))
            labels.append(("_pk_nulls", c))
    for c, expr in contract.checks.items():
        if c in present:
            aggs.append(F.count_if(~F.coalesce(F.expr(expr), F.lit(True))))
            labels.append(("check", c))
    counts = None
    if aggs:
        counts = df.agg(*[a.alias(f"_c{i}") for i, a in enumerate(aggs)])
    for c in dict.fromkeys([*contract.unique, *contract.primary_key]):
        if c not in present:
            continue
        dup = (df.filter(F.col(c).isNotNull()).groupBy(c).count().filter(F.col("count") > 1)
               .agg(F.count(F.lit(1)).alias("_dups")))
        if c in contract.unique:
            parts.append(dup.select(F.lit("unique").alias("rule"), F.lit(c).alias("column_name"),
                                    F.col("_dups").cast("bigint").alias("failures")))
        if c in contract.primary_key:
            idx = labels.index(("_pk_nulls", c))
            pk = dup.crossJoin(counts.select(F.col(f"_c{idx}").alias("_nulls")))
            parts.append(pk.select(F.lit("primary_key").alias("rule"), F.lit(c).alias("column_name"),
                                   (F.col("_dups") + F.col("_nulls")).cast("bigint").alias("failures")))
    if counts is not None:
        stack = ", ".join(f"'{r}', '{c}', _c{i}" for i, (r, c) in enumerate(labels))
        parts.append(counts.selectExpr(f"stack({len(labels)}, {stack}) as (rule, column_name, failures)")
                     .filter(F.col("rule") != "_pk_nulls")
                     .withColumn("failures", F.col("failures").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("failures") > 0)


def source_freshness(df: DataFrame, loaded_at: str, as_of: str, warn_after_hours: float = 12,
                     error_after_hours: float = 24, table_name: str = "") -> DataFrame:
    """Age of the newest row in hours and pass / warn / error."""
    age = ((F.lit(as_of).cast("timestamp").cast("double") - F.col("max_loaded_at").cast("double"))
           / 3600.0)
    m = df.agg(F.max(loaded_at).alias("max_loaded_at"))
    return m.select(
        F.lit(table_name).alias("table_name"), "max_loaded_at", age.alias("age_hours"),
        F.when(age.isNull(), "error").when(age > error_after_hours, "error")
        .when(age > warn_after_hours, "warn").otherwise("pass").alias("status"))
