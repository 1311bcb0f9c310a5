"""Forecasts learned from the order history before a cut-off time.

Each model is fitted on earlier cut-offs, where what followed is already known,
and then applied to the current one. Nothing dated at or after it is read.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopworks.functions.columns import to_ts
from shopworks.operators.dedupe import distinct_rows

DAY = 86400
#: Length of a demand period in days, periods a forecast looks back on, and earlier periods it learns from.
PERIOD, LOOK_BACK, LESSONS = 28, 6, 6
#: Days in which a customer should order again, and earlier cut-offs to learn from.
HORIZON, CUT_OFFS = 90, 3


def _age(cut_off: str) -> Column:
    """Seconds from an order to the cut-off; at least 1 for orders before it."""
    return F.unix_timestamp(F.lit(cut_off).cast("timestamp")) - F.unix_timestamp(to_ts("order_date"))


def _solve(features: list[str], label: str, lessons: DataFrame) -> np.ndarray:
    """Least-squares weights of the features, from sums of products that one pass over the lessons gives."""
    columns = [*features, label]
    sums = lessons.agg(*[F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0)) for a in columns for b in columns]).first()
    products = np.array(sums, float).reshape(len(columns), len(columns))
    return np.linalg.lstsq(products[:-1, :-1], products[:-1, -1], rcond=1e-9)[0]


def product_demand_forecast(products: DataFrame, orders: DataFrame, items: DataFrame,
                            cut_off: str = "2024-12-03 00:00:00") -> DataFrame:
    """Units of each product in the 28 days before the cut-off, and those expected in the 28 days after it.

    A forecast weighs the product's last 28 days, its averages over three and
    six such periods, and the average product, by weights learned from earlier
    periods. Averages even out chance, and weights above one carry growth on.
    Without any history all forecasts are 0.
    """
    n = LOOK_BACK + LESSONS
    period = F.floor((_age(cut_off) - 1) / (PERIOD * DAY))
    dated = orders.select("order_id", period.alias("period")).filter(F.col("period").between(0, n - 1))
    sold = distinct_rows(items).join(dated, "order_id").groupBy("product_id").agg(
        *[F.sum(F.when(F.col("period") == p, F.col("quantity"))).alias(f"_{p}") for p in range(n)])
    units = F.array(*[F.coalesce(f"_{p}", F.lit(0)).cast("double") for p in range(n)])
    history = products.select("product_id").join(sold, "product_id", "left").select("product_id", units.alias("units"))

    def average(start: int, length: int) -> Column:
        return sum((F.col("units")[start + i] for i in range(length)), F.lit(0.0)) / length

    def seen_from(start: int) -> list[Column]:
        """What is known of a product when period ``start`` is the last one."""
        return [F.col("units")[start].alias("last"), average(start, 3).alias("quarter"), average(start, LOOK_BACK).alias("half")]

    features = ["last", "quarter", "half", "overall"]
    means = history.agg(*[F.avg(average(s, LOOK_BACK)) for s in range(LESSONS + 1)]).first()
    overall = [float(m or 0) for m in means]
    lessons = history.select(F.inline(F.array(*[
        F.struct(*seen_from(s), F.lit(overall[s]).alias("overall"), F.col("units")[s - 1].alias("followed"))
        for s in range(1, LESSONS + 1)])))
    weights = _solve(features, "followed", lessons)
    now = history.select("product_id", *seen_from(0), F.lit(overall[0]).alias("overall"))
    expected = sum((F.col(f) * float(w) for f, w in zip(features, weights, strict=True)), F.lit(0.0))
    return now.select("product_id", F.col("last").cast("bigint").alias("recent_units"),
                      F.greatest(expected, F.lit(0.0)).alias("forecast_units"))


def repurchase_prediction(orders: DataFrame, cut_off: str = "2024-10-01 00:00:00") -> DataFrame:
    """How likely each earlier customer is to order within 90 days of the cut-off, from 0 to 1.

    A logistic regression on how often, how recently and for how long a
    customer has ordered, learned from three earlier cut-offs 90 days apart.
    Customers without a dated order before the cut-off are left out. Where
    no customer ordered early enough to learn from, every score is 0.5.
    """
    dated = orders.select("customer_id", (_age(cut_off) / DAY).alias("age")).filter("customer_id is not null and age > 0")

    def known_at(back: int) -> list[Column]:
        """A customer's orders as seen ``back`` days before the cut-off."""
        age = F.when(F.col("age") > back, F.col("age") - back)
        return [F.log1p(F.count(age)).alias("orders"), F.log1p(F.count(F.when(age <= HORIZON, 1))).alias("recent_orders"),
                F.log1p(F.min(age)).alias("since_last"), F.log1p(F.max(age)).alias("since_first")]

    moments = [F.struct(*known_at(i * HORIZON), F.count(F.when((F.col("age") <= i * HORIZON) & (F.col("age") > (i - 1) * HORIZON), 1))
                        .alias("_next")) for i in range(CUT_OFFS + 1)]
    customers = dated.groupBy("customer_id").agg(F.array(*moments).alias("moments"))
    features = ["orders", "recent_orders", "since_last", "since_first"]
    assemble = VectorAssembler(inputCols=features, outputCol="features")
    now = customers.select("customer_id", F.col("moments")[0].alias("m")).select("customer_id", "m.*")
    lessons = (customers.select(F.inline(F.slice("moments", 2, CUT_OFFS))).filter("since_last is not null")
               .withColumn("label", (F.col("_next") > 0).cast("double")))
    if lessons.select("label").distinct().count() < 2:
        share = lessons.agg(F.avg("label")).first()[0]
        return now.select("customer_id", F.lit(0.5 if share is None else share).alias("score"))
    model = LogisticRegression(regParam=1e-4, family="binomial").fit(assemble.transform(lessons))
    return model.transform(assemble.transform(now)).select("customer_id", vector_to_array("probability")[1].alias("score"))
