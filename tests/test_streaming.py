"""Streaming jobs: each file once across restarts, and equal to the batch results."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from helpers import canonical_rows, make
from shopworks.plans.history import customer_snapshot
from shopworks.plans.traffic import daily_sessions
from shopworks.sources.raw import read_raw
from shopworks.streaming import history as SH
from shopworks.streaming import sessions as SS


# Session rows built in these tests are made up; the others are cut from the test tables.

def _write(df, path):
    df.coalesce(1).write.mode("overwrite").parquet(path)


def test_land_sessions_once_across_restart(spark, sf_small):
    base = tempfile.mkdtemp(prefix="land-")
    s = read_raw(spark, sf_small, "website_sessions")
    months = ["2023-0", "2023-1", "2024-0", "2024-1"]
    parts = [s.filter(F.substring("session_date", 1, 6) == m) for m in months]
    for i, p in enumerate(parts[:2]):
        _write(p, f"{base}/inbox/f{i}")
    glob = f"{base}/inbox/*/*.parquet"
    SS.land_sessions(spark, glob, f"{base}/landed", f"{base}/ck", f"{base}/bad", max_files_per_trigger=1)
    for i, p in enumerate(parts[2:], start=2):
        _write(p, f"{base}/inbox/f{i}")
    # a file with an extra column is rejected, not landed
    _write(parts[0].limit(3).withColumn("extra", F.lit(1)), f"{base}/inbox/f9")
    # and so is a file whose column types differ
    _write(parts[0].limit(3).withColumn("page_views", F.col("page_views").cast("string")), f"{base}/inbox/f8")
    SS.land_sessions(spark, glob, f"{base}/landed", f"{base}/ck", f"{base}/bad", max_files_per_trigger=2)
    SS.land_sessions(spark, glob, f"{base}/landed", f"{base}/ck", f"{base}/bad")
    landed = SS.read_landed(spark, f"{base}/landed")
    expected = parts[0]
    for p in parts[1:]:
        expected = expected.unionByName(p)
    assert canonical_rows(landed.collect()) == canonical_rows(expected.collect())
    assert spark.read.parquet(f"{base}/bad").count() == 2


def test_customer_history_stream_equals_batch(spark, sf_small):
    base = tempfile.mkdtemp(prefix="hist-")
    ex = read_raw(spark, sf_small, "customer_extracts")
    dates = sorted(r[0] for r in ex.select("extract_date").distinct().collect())
    glob = f"{base}/inbox/*/*.parquet"
    for i, d in enumerate(dates[:2]):
        _write(ex.filter(F.col("extract_date") == d), f"{base}/inbox/e{i}")
    SH.stream_customer_history(spark, glob, f"{base}/history", f"{base}/ck")
    for i, d in enumerate(dates[2:], start=2):
        _write(ex.filter(F.col("extract_date") == d), f"{base}/inbox/e{i}")
    SH.stream_customer_history(spark, glob, f"{base}/history", f"{base}/ck")
    got = SH.read_history(spark, f"{base}/history").drop("scd_id")
    want = customer_snapshot(None, ex).drop("scd_id")
    assert canonical_rows(got.collect()) == canonical_rows(want.collect())


def _session(i, date, source="email"):
    return {"session_id": f"s{i}", "session_date": date, "source": source, "is_bounce": False,
            "session_duration_seconds": 5, "converted": i % 2 == 0}


def test_daily_sessions_stream_and_lateness(spark):
    base = tempfile.mkdtemp(prefix="daily-")
    first = [_session(i, f"2024-01-{10 + i % 5:02d} 10:00:00") for i in range(20)]
    first.append(_session(0, "2024-01-10 10:00:00"))  # a repeated session id
    later = [_session(100 + i, "2024-01-30 09:00:00") for i in range(5)]
    too_late = [_session(200, "2024-01-12 10:00:00", "google")]   # 18 days before the newest seen
    on_time = [_session(300, "2024-01-25 10:00:00", "google")]    # within 7 days
    glob = f"{base}/inbox/*/*.parquet"
    for i, rows in enumerate([first, later, too_late + on_time]):
        _write(make(spark, "website_sessions", rows), f"{base}/inbox/b{i}")
    SS.stream_daily_sessions(spark, glob, f"{base}/report", f"{base}/store", f"{base}/ck",
                             max_files_per_trigger=1)
    got = {r.session_day.isoformat(): r for r in SS.read_daily_report(spark, f"{base}/report").collect()}
    batch = {r.session_day.isoformat(): r
             for r in daily_sessions(make(spark, "website_sessions", first + later + on_time)).collect()}
    assert got == batch
    # a restart with no new files changes nothing
    SS.stream_daily_sessions(spark, glob, f"{base}/report", f"{base}/store", f"{base}/ck")
    again = {r.session_day.isoformat(): r for r in SS.read_daily_report(spark, f"{base}/report").collect()}
    assert again == got


def _forget_last_commit(checkpoint: str) -> None:
    """Make the next start replay the last micro-batch, as after a crash before its commit."""
    import os
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_replayed_batches_change_nothing(spark, sf_small):
    base = tempfile.mkdtemp(prefix="replay-")
    ex = read_raw(spark, sf_small, "customer_extracts")
    for i, d in enumerate(sorted(r[0] for r in ex.select("extract_date").distinct().collect())):
        _write(ex.filter(F.col("extract_date") == d), f"{base}/inbox/e{i}")
    glob = f"{base}/inbox/*/*.parquet"
    SH.stream_customer_history(spark, glob, f"{base}/history", f"{base}/ck")
    before = canonical_rows(SH.read_history(spark, f"{base}/history").collect())
    _forget_last_commit(f"{base}/ck")
    SH.stream_customer_history(spark, glob, f"{base}/history", f"{base}/ck")
    assert canonical_rows(SH.read_history(spark, f"{base}/history").collect()) == before

    s = read_raw(spark, sf_small, "website_sessions")
    _write(s.filter(F.substring("session_date", 1, 4) == "2023"), f"{base}/sessions/a")
    _write(s.filter(F.substring("session_date", 1, 4) == "2024"), f"{base}/sessions/b")
    sglob = f"{base}/sessions/*/*.parquet"
    SS.land_sessions(spark, sglob, f"{base}/landed", f"{base}/ck2", max_files_per_trigger=1)
    _forget_last_commit(f"{base}/ck2")
    SS.land_sessions(spark, sglob, f"{base}/landed", f"{base}/ck2", max_files_per_trigger=1)
    assert SS.read_landed(spark, f"{base}/landed").count() == s.count()
