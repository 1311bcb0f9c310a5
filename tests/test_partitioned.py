"""Tables of which only changed parts are written, and the nightly run that keeps them current."""

import os

import pytest
from helpers import canonical_rows
from pyspark.sql import functions as F

from shopworks.jobs import incremental, nightly
from shopworks.jobs.history import apply_extracts
from shopworks.plans.history import customer_snapshot
from shopworks.plans.incremental import orders_merge
from shopworks.plans.orders import orders_enriched
from shopworks.sources.partitioned import PartitionedTable, month_of
from shopworks.sources.raw import Raw, read_raw
from shopworks.sources.sinks import read_table, write_table

ORDERS = "order_id long, order_date string, amount double"


def files(path):
    return {name for _, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


@pytest.fixture
def table(spark, tmp_path):
    made = PartitionedTable(spark, str(tmp_path / "orders"), month_of("order_date"))
    made.replace(spark.createDataFrame([(1, "2024-01-05", 1.0), (2, "2024-02-05 10:00:00", 2.0), (3, None, 3.0), (4, "2024-03-01", 4.0)], ORDERS))
    return made


def test_moved_and_late_orders_touch_only_their_months(spark, table):
    before = table._version()["parts"]
    batch = spark.createDataFrame([(2, "2024-03-09", 20.0), (9, "2023-12-31", 9.0), (None, "2024-03-02", 0.0)], ORDERS)
    rows = {tuple(r) for r in table.replace_keys(batch, ["order_id"]).collect()}
    assert rows == {(1, "2024-01-05", 1.0), (2, "2024-03-09", 20.0), (3, None, 3.0), (4, "2024-03-01", 4.0),
                    (9, "2023-12-31", 9.0), (None, "2024-03-02", 0.0)}
    after = table._version()["parts"]
    assert after.keys() == {"2023-12", "2024-01", "2024-03", "none"}
    assert {p for p in after if after[p] == before.get(p)} == {"2024-01", "none"}
    assert len(table.superseded()) == 2


def test_stopped_or_refused_writes_change_nothing(spark, table):
    before = canonical_rows(table.read().collect())
    broken = table.read().withColumn("amount", F.when(F.col("order_id") == 4, F.raise_error(F.lit("stopped"))).otherwise(F.col("amount")))
    with pytest.raises(Exception, match="stopped"):
        table.replace(broken)
    table.replace(table.read().limit(0), accept=lambda old, new: new.count() >= old.count())
    assert canonical_rows(table.read().collect()) == before


def test_new_column_rewrites_no_file(spark, tmp_path):
    path = str(tmp_path / "t")
    write_table(spark.createDataFrame([(1, "a")], "id int, old string"), path)
    batch = spark.createDataFrame([(2, 5.0)], "id int, new double")
    incremental.append_with_policy_into(spark, path, spark.createDataFrame([(3, "b")], "id int, old string"))
    stored = files(path)
    rows = incremental.append_with_policy_into(spark, path, batch, "append_new_columns")
    assert {tuple(r) for r in rows.collect()} == {(1, "a", None), (3, "b", None), (2, None, 5.0)}
    assert stored < files(path)
    assert incremental.append_with_policy_into(spark, path, batch, "sync_all_columns").columns == ["id", "new"]
    assert read_table(spark, path).columns == ["id", "new"]


def test_history_adds_closed_versions_and_rewrites_only_its_buckets(spark, sf_tiny, tmp_path):
    path = str(tmp_path / "history")
    extracts = read_raw(spark, sf_tiny, "customer_extracts")
    days = [r[0] for r in extracts.select("extract_date").distinct().orderBy("extract_date").collect()]
    for day in [*days, days[-1]]:
        history = apply_extracts(spark, path, extracts.filter(F.col("extract_date") == day))
    assert canonical_rows(history.collect()) == canonical_rows(customer_snapshot(None, extracts).collect())
    before = PartitionedTable(spark, path)._version()["parts"]
    one = extracts.filter(F.col("extract_date") == days[-1]).limit(1).withColumns(
        {"extract_date": F.lit("2031-01-01"), "country": F.lit("Nowhere")})
    apply_extracts(spark, path, one)
    after = PartitionedTable(spark, path)._version()["parts"]
    assert len([p for p in after if after[p] != before.get(p)]) == 2


def test_nightly_runs_equal_a_full_rebuild(spark, sf_tiny, tmp_path):
    r = Raw(spark, sf_tiny)
    merged = orders_merge(r.shop_orders, r.order_updates).cache()
    middle = r.order_updates.agg(F.percentile_approx(F.unix_timestamp("updated_at"), 0.5)).first()[0]
    late = F.unix_timestamp("updated_at") > middle
    reports = []
    for name, pieces in (("whole", [r.order_updates]), ("cut", [r.order_updates.filter(~late), r.order_updates.filter(late)])):
        folder = str(tmp_path / name)
        nightly.publish_order_tables(spark, folder, sf_tiny)
        tables = nightly.open_tables(spark, folder)
        before = {n: canonical_rows(t.read().collect()) for n, t in tables.items()}
        for piece in pieces:
            report = {x.table_name: tuple(x)[1:] for x in nightly.nightly_order_update(spark, folder, sf_tiny, piece).collect()}
        reports.append(report)
        expected = {"orders_enriched": orders_enriched(merged, r.order_items, r.shipping, r.payments), **nightly._summaries(r, merged)}
        for table, rows in expected.items():
            assert canonical_rows(tables[table].read().collect()) == canonical_rows(rows.collect()), table
    hub = {row[0]: row for row in before["orders_enriched"]}
    assert reports[0]["orders_enriched"][:3] == (merged.count(), merged.count() - len(hub), 0)
    assert reports[0]["orders_enriched"][3] > 0
    again = nightly.nightly_order_update(spark, folder, sf_tiny, r.order_updates).collect()
    assert all(tuple(x)[2:] == (0, 0, 0) for x in again)
