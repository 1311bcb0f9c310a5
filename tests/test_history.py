"""Change history: the rules per extract, its laws, and batch-at-once equals one-by-one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import canonical_rows, make
from shopworks.plans.history import customer_history_as_of, customer_snapshot, customer_snapshot_timestamp

COLS = ["customer_id", "first_name", "country", "customer_segment", "valid_from", "valid_to"]


# The customers and extracts below are made up for the tests.

def extract(spark, date, rows):
    return make(spark, "customer_extracts", [
        {"extract_date": date, "updated_at": dt.datetime(2024, 1, 1), **r} for r in rows])


def test_check_strategy_rules(spark):
    e1 = extract(spark, "2024-01-01", [
        {"customer_id": 1, "first_name": "A", "customer_segment": "Gold", "country": "X"},
        {"customer_id": 2, "first_name": "B", "customer_segment": "Gold", "country": "X"},
        {"customer_id": 3, "first_name": "C", "customer_segment": "Gold", "country": None},
        {"customer_id": 4, "first_name": "D", "customer_segment": "Gold", "country": "X"}])
    e2 = extract(spark, "2024-02-01", [
        {"customer_id": 1, "first_name": "A", "customer_segment": "Silver", "country": "X"},
        {"customer_id": 2, "first_name": "Bee", "customer_segment": "Gold", "country": "X"},
        {"customer_id": 3, "first_name": "C", "customer_segment": "Gold", "country": "Y"},
        {"customer_id": 3, "first_name": "C", "customer_segment": "Gold", "country": "Y"}])
    h = customer_snapshot(customer_snapshot(None, e1), e2)
    per = {}
    for r in h.collect():
        per.setdefault(r.customer_id, []).append(r)
    assert len(per[1]) == 2 and len(per[2]) == 1 and len(per[3]) == 2 and len(per[4]) == 1
    assert per[2][0].first_name == "B"
    closed = [r for r in per[1] if r.valid_to is not None][0]
    assert closed.valid_to == dt.datetime(2024, 2, 1) and closed.customer_segment == "Gold"
    assert per[4][0].valid_to is None
    # rerunning an extract changes nothing
    assert canonical_rows(customer_snapshot(h, e2).collect()) == canonical_rows(h.collect())


def test_batch_equals_one_extract_at_a_time(spark, sf_small):
    from shopworks.sources.raw import read_raw
    ex = read_raw(spark, sf_small, "customer_extracts")
    dates = sorted(r[0] for r in ex.select("extract_date").distinct().collect())
    h = None
    for d in dates:
        h = customer_snapshot(h, ex.filter(F.col("extract_date") == d)).checkpoint()
    at_once = customer_snapshot(None, ex)
    assert canonical_rows(h.drop("scd_id").collect()) == canonical_rows(at_once.drop("scd_id").collect())
    # laws: one open row per customer, and versions never overlap
    assert at_once.filter("valid_to IS NULL").groupBy("customer_id").count().filter("count > 1").count() == 0
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    nxt = at_once.withColumn("next_from", F.lead("valid_from").over(w))
    assert nxt.filter("next_from IS NOT NULL AND (valid_to IS NULL OR valid_to > next_from)").count() == 0
    assert at_once.select("scd_id").distinct().count() == at_once.count()


def test_timestamp_strategy(spark):
    def ex(date, ts, seg):
        return make(spark, "customer_extracts", [{"extract_date": date, "customer_id": 1, "first_name": "A",
                                                  "customer_segment": seg, "updated_at": ts}])
    t1, t2 = dt.datetime(2024, 1, 1, 5), dt.datetime(2024, 1, 20, 7)
    h = customer_snapshot_timestamp(None, ex("2024-01-02", t1, "Gold"))
    h = customer_snapshot_timestamp(h, ex("2024-02-01", t1, "Silver"))  # same time: nothing
    assert h.count() == 1
    h = customer_snapshot_timestamp(h, ex("2024-03-01", t2, "Silver"))
    got = sorted((r.valid_from, r.valid_to, r.customer_segment) for r in h.collect())
    assert got == [(t1, t2, "Gold"), (t2, None, "Silver")]


def test_as_of_read(spark):
    e1 = extract(spark, "2024-01-01", [{"customer_id": 1, "customer_segment": "Gold", "country": "X"}])
    e2 = extract(spark, "2024-03-01", [{"customer_id": 1, "customer_segment": "Silver", "country": "X"},
                                       {"customer_id": 2, "customer_segment": "Gold", "country": "X"}])
    h = customer_snapshot(None, e1.unionByName(e2))
    at = {r.customer_id: r.customer_segment for r in customer_history_as_of(h, "2024-02-01 00:00:00").collect()}
    assert at == {1: "Gold"}
    at = {r.customer_id: r.customer_segment for r in customer_history_as_of(h, "2024-03-01 00:00:00").collect()}
    assert at == {1: "Silver", 2: "Gold"}
