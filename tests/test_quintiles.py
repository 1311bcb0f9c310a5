"""RFM quintile bins equal pandas' qcut of the ranks."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from shopworks.plans.customers import _quintile_bin


def test_bins_match_qcut_of_ranks(spark):
    sizes = [2, 3, 5, 7, 10, 11, 37, 100, 263]
    rows = [(n, r) for n in sizes for r in range(1, n + 1)]
    df = spark.createDataFrame(rows, "n bigint, r bigint")
    got = {(row.n, row.r): row.b for row in df.select("n", "r", _quintile_bin(F.col("r"), F.col("n")).alias("b")).collect()}
    for n in sizes:
        ranks = pd.Series(range(1, n + 1))
        want = pd.qcut(ranks, 5, labels=False) + 1
        assert [got[(n, r)] for r in range(1, n + 1)] == list(want), n
    single = spark.createDataFrame([(1, 1)], "n bigint, r bigint")
    assert single.select(_quintile_bin(F.col("r"), F.col("n"))).first()[0] == 1
