"""Stopped, repeated and split runs lose nothing."""

import os

import pytest
from pyspark.sql import functions as F

from shopworks.functions.columns import title_case
from shopworks.jobs import catalog, incremental
from shopworks.operators.checks import check_regex
from shopworks.plans.history import CUSTOMER_DATA_COLUMNS, customer_snapshot
from shopworks.session import warehouse_dir
from shopworks.sources.raw import read_raw
from shopworks.sources.sinks import IncompleteTableError, read_table, replace_table, write_table
from shopworks.streaming import sessions


def test_stopped_replacement_keeps_the_old_table(spark, tmp_path):
    path = str(tmp_path / "t")
    write_table(spark.range(5), path)
    boom = F.raise_error(F.lit("stopped"))
    for _ in range(2):
        before = read_table(spark, path).count()
        with pytest.raises(Exception, match="stopped"):
            replace_table(read_table(spark, path).withColumn("id", F.when(F.col("id") == 3, boom).otherwise(F.col("id"))), path)
        assert read_table(spark, path).count() == before
        replace_table(read_table(spark, path).union(spark.range(5, 6)), path)
        assert read_table(spark, path).count() == before + 1


def test_table_without_marker_is_not_taken_for_missing(spark, sf_tiny, tmp_path):
    path = str(tmp_path / "lines")
    lines = read_raw(spark, sf_tiny, "order_items")
    write_table(lines, path)
    os.remove(path + "/_SUCCESS")
    with pytest.raises(IncompleteTableError):
        incremental.order_items_delete_insert_into(spark, path, lines.limit(0))
    assert spark.read.parquet(path).count() == lines.count()


def test_unfinished_load_is_redone(spark, sf_tiny):
    source = sf_tiny + "/."
    _, folder = catalog.raw_database(spark, source)
    read_raw(spark, source, "shop_orders").limit(3).write.mode("overwrite").parquet(folder + "/shop_orders")
    os.remove(folder.removeprefix("file:") + "/shop_orders/_SUCCESS")
    spark.sql(f"DROP TABLE IF EXISTS {catalog.raw_database(spark, source)[0]}.shop_orders")
    counts = {r.table_name: r.row_count for r in catalog.load_raw_tables(spark, source).collect()}
    assert counts["shop_orders"] == read_raw(spark, source, "shop_orders").count()


def test_extract_in_pieces_gives_the_same_history(spark, sf_tiny):
    extracts = read_raw(spark, sf_tiny, "customer_extracts")
    for watched in (["customer_segment", "country"], CUSTOMER_DATA_COLUMNS):
        whole = customer_snapshot(None, extracts, watched)
        history = None
        for (day,) in extracts.select("extract_date").distinct().orderBy("extract_date").collect():
            for piece in (0, 1, 0):
                part = extracts.filter((F.col("extract_date") == day) & (F.col("customer_id") % 2 == piece))
                history = customer_snapshot(history, part, watched).checkpoint()
        assert sorted(map(str, history.collect())) == sorted(map(str, whole.collect()))


def test_read_error_lands_the_file_on_the_next_run(spark, sf_tiny, tmp_path, monkeypatch):
    rows = read_raw(spark, sf_tiny, "website_sessions")
    inbox, table, state = (str(tmp_path / n) for n in ("inbox", "table", "state"))
    rows.coalesce(1).write.parquet(inbox)
    check = sessions._schema_matches

    def unreachable(*_):
        raise OSError("storage did not answer")
    monkeypatch.setattr(sessions, "_schema_matches", unreachable)
    with pytest.raises(Exception, match="storage did not answer"):
        sessions.land_sessions(spark, inbox, table, state)
    monkeypatch.setattr(sessions, "_schema_matches", check)
    sessions.land_sessions(spark, inbox, table, state)
    assert sessions.read_landed(spark, table).count() == rows.count()


def test_sessions_without_a_day_stay_one_row(spark, sf_tiny, tmp_path):
    # invented: session dates that cannot be read arrive in two files
    rows = read_raw(spark, sf_tiny, "website_sessions").limit(4).withColumn("session_date", F.lit("soon")).collect()
    inbox = str(tmp_path / "inbox")
    for i in range(2):
        spark.createDataFrame(rows[2 * i:2 * i + 2], sessions.SESSION_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
    sessions.stream_daily_sessions(spark, inbox, *(str(tmp_path / n) for n in ("report", "store", "state")), max_files_per_trigger=1)
    report = sessions.read_daily_report(spark, str(tmp_path / "report")).collect()
    assert [r.session_day for r in report] == [None]


def test_whole_value_must_match(spark):
    emails = spark.createDataFrame([("abc",), ("abc9",), ("abc\n",)], "email string")
    assert {r.email for r in check_regex(emails, "email", "[a-z]+").collect()} == {"abc9", "abc\n"}


def test_title_case_twice_is_once(spark):
    name = spark.createDataFrame([("ßen van DYCK",)], "n string")
    once = name.select(title_case("n").alias("n"))
    assert once.first().n == "Ssen Van Dyck" == once.select(title_case("n").alias("n")).first().n


def test_warehouse_does_not_depend_on_the_way_a_path_is_written(spark, sf_tiny, monkeypatch):
    name = warehouse_dir(spark, sf_tiny)
    monkeypatch.chdir("/")
    assert warehouse_dir(spark, "file:" + sf_tiny) == name == warehouse_dir(spark, sf_tiny + "/")
