"""The skew-safe sequencing operator equals plain window functions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import canonical_rows
from shopworks.operators.sequence import global_rank, sequence_within


# Orders below are random rows made up for the tests.

def _orders(spark, n=3000, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # one hot customer holds a third of the rows; some ids and dates are NULL
        cust = 7 if rng.random() < 0.34 else (None if rng.random() < 0.05 else rng.randint(1, 60))
        if rng.random() < 0.04:
            date = None
        else:
            date = f"2024-0{rng.randint(1, 3)}-{rng.randint(10, 28):02d} {rng.choice(['08', '12'])}:00:00"
        amount = None if rng.random() < 0.1 else rng.randint(-5, 500)
        rows.append((i, cust, date, amount))
    return spark.createDataFrame(rows, "order_id bigint, customer_id bigint, order_date string, amount bigint")


@pytest.fixture
def many_pieces(spark):
    """Small tables stay in many pieces, instead of being joined into one."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_sequence_matches_plain_window(spark):
    _compare_with_plain_window(_orders(spark))


def test_groups_cut_anywhere_match_plain_window(spark, many_pieces):
    _compare_with_plain_window(_orders(spark))
    # one moment of one customer goes over many pieces, before and after others
    one = spark.createDataFrame(
        [(i, 7, None if i > 900 else f"2024-01-{10 + (i > 100) + (i > 800)} 08:00:00", None if i < 80 else i)
         for i in range(1000)], "order_id bigint, customer_id bigint, order_date string, amount bigint")
    _compare_with_plain_window(one)


def _compare_with_plain_window(df):
    got = sequence_within(df, ["customer_id"], ["order_date", "order_id"],
                          number="n", lag=("order_date", "prev"),
                          running=("amount", "order_date", "run"), latest=("amount", "known"))
    w = Window.partitionBy("customer_id").orderBy(F.col("order_date").asc_nulls_last(), "order_id")
    rw = (Window.partitionBy("customer_id").orderBy(F.col("order_date").asc_nulls_last())
          .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    want = df.select("order_id", F.row_number().over(w).alias("n"), F.lag("order_date").over(w).alias("prev"),
                     F.sum("amount").over(rw).alias("run"),
                     F.last("amount", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("known"))
    cols = ["order_id", "n", "prev", "run", "known"]
    assert canonical_rows(got.select(*cols).collect()) == canonical_rows(want.select(*cols).collect())


def test_global_rank_matches_row_number(spark, many_pieces):
    rng = random.Random(5)
    rows = [(i, rng.randint(1, 4), rng.randint(-100, 100)) for i in range(5000)]
    df = spark.createDataFrame(rows, "id bigint, freq bigint, money bigint")
    got = global_rank(df, ["freq", "id"], "r")
    want = df.select("id", F.row_number().over(Window.orderBy("freq", "id")).alias("r"))
    assert canonical_rows(got.select("id", "r").collect()) == canonical_rows(want.collect())


def test_hot_customer_is_spread_over_tasks(spark, many_pieces):
    # a third of the orders belong to one customer, all in one moment
    rows = [(i, 7 if i % 3 == 0 else i, "2024-03-05 10:00:00") for i in range(6000)]
    df = spark.createDataFrame(rows, "order_id bigint, customer_id bigint, order_date string")
    out = sequence_within(df, ["customer_id"], ["order_date", "order_id"], number="n")

    # the partition id is taken after the window (whose output is used, so it
    # is not pruned) and before the filter
    def tasks(frame):
        return len(frame.withColumn("p", F.spark_partition_id()).filter("customer_id = 7")
                   .groupBy("p").agg(F.max("n")).collect())
    plain = df.withColumn("n", F.row_number().over(Window.partitionBy("customer_id").orderBy("order_date", "order_id")))
    assert tasks(plain) == 1
    assert tasks(out) >= 4
