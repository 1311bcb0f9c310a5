"""Running library jobs and their SQL statements side by side."""

from __future__ import annotations

import datetime
import decimal
import importlib
import os

import duckdb

from shopworks.sources.schemas import OPTIONAL_SCHEMAS, RAW_SCHEMAS

JOB_MODULES = ["orders", "revenue", "customers", "products", "traffic", "quality", "history",
               "incremental", "weather", "catalog"]


def find_job(name: str):
    for m in JOB_MODULES:
        mod = importlib.import_module(f"shopworks.jobs.{m}")
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


def duckdb_rows(sql: str, source_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in (*RAW_SCHEMAS, *OPTIONAL_SCHEMAS):
        path = os.path.join(source_dir, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def make(spark, table: str, rows: list[dict]):
    """A raw table built from a few dicts; columns not given are NULL."""
    from decimal import Decimal
    schema = RAW_SCHEMAS[table]
    out = []
    for r in rows:
        vals = []
        for f in schema.fields:
            v = r.get(f.name)
            if v is not None and f.dataType.typeName() == "decimal":
                v = Decimal(str(v))
            vals.append(v)
        out.append(tuple(vals))
    return spark.createDataFrame(out, schema)


def canonical(value):
    """A comparable form of a cell: numbers rounded, times as UTC text."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, decimal.Decimal)):
        f = float(value)
        if f != f:
            return "nan"
        return round(f, 6) + 0.0
    if isinstance(value, int):
        return float(value)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat(sep=" ")
    if isinstance(value, datetime.date):
        return value.isoformat()
    return value


def canonical_rows(rows) -> list[tuple]:
    out = [tuple(canonical(v) for v in r) for r in rows]
    return sorted(out, key=repr)
