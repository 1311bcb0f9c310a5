"""Product models: dimension, sales performance, review summary, rankings.

Line items are aggregated per ``product_id`` before they meet the product
dimension. A best-selling product with a large share of all lines is then
combined map-side into one partial row per task, and the join sees one row
per product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopworks.functions.columns import mean, money_sum, ratio, round_half_up, to_day
from shopworks.operators.dedupe import distinct_rows
from shopworks.sources.sinks import cut_lineage


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products with their category name (NULL when the category is missing)."""
    cats = categories.select("category_id", "category_name")
    j = products.join(cats, "category_id", "left")
    return j.select("product_id", "product_name", "supplier_id", "price", "cost", "sku", "status",
                    "is_featured", "category_name")


def product_performance(items: DataFrame, dim: DataFrame) -> DataFrame:
    """Units and revenue per product; lines of unknown products form one NULL row."""
    per_product = distinct_rows(items).groupBy("product_id").agg(
        F.sum("quantity").alias("_q"), F.sum("total_price").alias("_r"))
    d = dim.select(F.col("product_id").alias("_pid"), "product_name", "category_name")
    j = per_product.join(d, per_product["product_id"] == d["_pid"], "left")
    return j.groupBy(F.col("_pid").alias("product_id"), "product_name", "category_name").agg(
        F.sum("_q").cast("bigint").alias("total_quantity_sold"),
        F.sum("_r").cast("decimal(38,2)").alias("total_revenue"))


REVIEW_TIERS = ("well_reviewed", "mixed", "poorly_reviewed")


def product_review_summary(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Rating statistics and review tier per reviewed product."""
    rated = reviews.filter(F.col("rating").isNotNull())
    agg = rated.groupBy("product_id").agg(
        mean("rating").alias("_avg"),
        F.count(F.lit(1)).alias("review_count"),
        F.count_if(F.col("rating") >= 4).alias("positive_count"),
        F.count_if(F.col("rating") <= 2).alias("negative_count"),
        F.coalesce(F.sum("helpful_votes"), F.lit(0)).cast("bigint").alias("total_helpful_votes"))
    p = products.select("product_id", "product_name", "price")
    j = agg.join(p, "product_id", "left")
    avg = round_half_up("_avg", 2)
    return j.select(
        "product_id", "product_name", "price", avg.alias("avg_rating"), "review_count",
        "positive_count", "negative_count",
        round_half_up(ratio(F.col("positive_count") * 100, "review_count"), 1).alias("pct_positive"),
        "total_helpful_votes",
        F.when(avg >= 4, "well_reviewed").when(avg >= 3, "mixed").otherwise("poorly_reviewed")
        .alias("review_tier"))


def top_products(products: DataFrame, items: DataFrame, n: int = 10) -> DataFrame:
    """Products with the highest line revenue; unsold products rank last with NULL revenue."""
    per_product = distinct_rows(items).groupBy("product_id").agg(
        F.count("order_id").alias("_t"), money_sum("total_price").alias("total_revenue"))
    j = products.select("product_id", "product_name", "price").join(per_product, "product_id", "left")
    return (j.select("product_id", "product_name", "price",
                     F.coalesce(F.col("_t"), F.lit(0)).cast("bigint").alias("times_ordered"),
                     "total_revenue")
            .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("product_id").asc()).limit(n))


def products_above_price(products: DataFrame, price: float = 50) -> DataFrame:
    """Products priced strictly above ``price``, most expensive first."""
    return (products.filter(F.col("price") > F.lit(price))
            .select("product_id", "product_name", "price")
            .orderBy(F.col("price").desc(), F.col("product_id").asc()))


def category_monthly_ratings(reviews: DataFrame, dim: DataFrame) -> DataFrame:
    """Per product category and review month: reviews, mean rating and share of positive ratings.

    Reviews with a NULL rating are ignored. Reviews of unknown products, or
    of products whose category is missing, form the NULL category. Reviews
    are reduced per (product, month) before meeting the product dimension.
    """
    from shopworks.functions.columns import to_day
    rated = reviews.filter(F.col("rating").isNotNull())
    per_product = rated.groupBy("product_id", F.date_format(to_day("review_date"), "yyyy-MM")
                                .alias("review_month")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s"),
        F.count_if(F.col("rating") >= 4).alias("_p"))
    cats = dim.select("product_id", "category_name")
    j = per_product.join(cats, "product_id", "left")
    agg = j.groupBy("category_name", "review_month").agg(
        F.sum("_n").cast("bigint").alias("reviews"), F.sum("_s").alias("_s"), F.sum("_p").alias("_p"))
    return agg.select("category_name", "review_month", "reviews",
                      (F.col("_s") / F.col("reviews")).alias("avg_rating"),
                      (F.col("_p") / F.col("reviews")).alias("positive_share"))


#: Return requests that were granted.
GRANTED = ("approved", "processed")


def product_return_rate(products: DataFrame, categories: DataFrame, items: DataFrame, returns: DataFrame) -> DataFrame:
    """Returned over sold units per product, and over all products of its category.

    Sales and returns are summed per product before they meet, so a line with
    several returns counts once as sold. Rates are NULL without sales.
    """
    sold = distinct_rows(items).groupBy("product_id").agg(F.sum("quantity").alias("_sold"))
    back = (returns.filter(F.col("return_status").isin(*GRANTED)).groupBy("product_id")
            .agg(F.sum("return_quantity").alias("_back")))
    rows = (products.select("product_id", "product_name", "category_id")
            .join(sold, "product_id", "left").join(back, "product_id", "left")
            .withColumn("sold_units", F.coalesce("_sold", F.lit(0)).cast("bigint"))
            .withColumn("returned_units", F.coalesce("_back", F.lit(0)).cast("bigint")))

    def rate(part: str, whole: str):
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole))
    by_category = rows.groupBy(F.col("category_id").alias("_category")).agg(
        F.sum("sold_units").alias("_all_sold"), F.sum("returned_units").alias("_all_back"))
    names = categories.select("category_id", "category_name")
    return (rows.join(by_category, rows["category_id"].eqNullSafe(by_category["_category"]), "left")
            .join(names, "category_id", "left")
            .select("product_id", "product_name", "category_id", "category_name", "sold_units", "returned_units",
                    rate("returned_units", "sold_units").alias("return_rate"),
                    rate("_all_back", "_all_sold").alias("category_return_rate")))


def inventory_reorder_plan(inventory: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Stock at or below its reorder point, with the quantity that fills it up and what that costs."""
    low = distinct_rows(inventory).filter("current_stock <= reorder_point")
    p = products.select("product_id", "product_name", F.col("status").alias("product_status"), "cost")
    s = suppliers.select("supplier_id", "supplier_name", "lead_time_days")
    missing = F.when(F.col("max_stock").isNotNull(), F.greatest(F.col("max_stock") - F.col("current_stock"), F.lit(0)))
    return (low.join(p, "product_id", "left").join(s, "supplier_id", "left")
            .withColumn("order_quantity", missing.cast("bigint"))
            .select("product_id", "warehouse", "product_name", "product_status", "current_stock", "reorder_point",
                    "order_quantity", (F.col("order_quantity") * F.col("cost")).cast("decimal(38,2)").alias("order_cost"),
                    "supplier_id", "supplier_name", "lead_time_days"))


def monthly_category_margin(orders: DataFrame, items: DataFrame, products: DataFrame, categories: DataFrame,
                            returns: DataFrame) -> DataFrame:
    """Revenue, refunds, cost of goods and margin of completed orders per month and category.

    Refunds are summed per line first and count in the month of the order.
    """
    done = orders.filter("status = 'completed'").select(
        "order_id", F.date_format(to_day("order_date"), "yyyy-MM").alias("order_month"))
    refunds = (returns.filter(F.col("return_status").isin(*GRANTED)).groupBy("order_item_id")
               .agg(F.sum("refund_amount").alias("_refund")))
    lines = (distinct_rows(items).join(done, "order_id").join(refunds, "order_item_id", "left")
             .groupBy("order_month", "product_id").agg(
                 F.sum("total_price").alias("_revenue"), F.sum("_refund").alias("_refund"), F.sum("quantity").alias("_units")))
    p = products.select("product_id", "category_id", "cost")

    def total(value):
        return F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,2)")
    sums = lines.join(p, "product_id", "left").groupBy("order_month", "category_id").agg(
        total("_revenue").alias("net_revenue"), total("_refund").alias("refunds"),
        total(F.col("_units") * F.col("cost")).alias("cost_of_goods"),
        total(F.when(F.col("cost").isNull(), F.col("_revenue"))).alias("uncosted_revenue"))
    margin = (F.col("net_revenue") - F.col("refunds") - F.col("cost_of_goods")).cast("decimal(38,2)")
    return (sums.join(categories.select("category_id", "category_name"), "category_id", "left")
            .select("order_month", "category_id", "category_name", "net_revenue", "refunds", "cost_of_goods",
                    "uncosted_revenue", margin.alias("margin")))


def products_bought_together(items: DataFrame, products: DataFrame) -> DataFrame:
    """How many orders hold both products of each pair, and their share of either product's orders.

    Every pair that occurs is returned. Lines are reduced to one row per order
    and known product before they are paired within their order.
    """
    named = products.select("product_id", "product_name")
    baskets = (items.select("order_id", "product_id").distinct()
               .join(named.select("product_id"), "product_id", "left_semi"))
    first, second = (baskets.select("order_id", F.col("product_id").alias(f"product_id_{x}")) for x in "ab")
    pairs = (first.join(second, "order_id").filter("product_id_a < product_id_b")
             .groupBy("product_id_a", "product_id_b").agg(F.count(F.lit(1)).alias("orders_together")))
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders")).join(named, "product_id")
    for x in "ab":
        side = sold.select(F.col("product_id").alias(f"product_id_{x}"), F.col("product_name").alias(f"product_name_{x}"),
                           F.col("_orders").alias(f"_orders_{x}"))
        pairs = pairs.join(side, f"product_id_{x}")
    return pairs.select("product_id_a", "product_id_b", "product_name_a", "product_name_b", "orders_together",
                        ratio("orders_together", "_orders_a").alias("share_of_a"),
                        ratio("orders_together", "_orders_b").alias("share_of_b"))


def category_cover(categories: DataFrame) -> DataFrame:
    """(category_id, covered_id): every category with itself and each category below it, at any depth.

    Each step joins the paths found so far with each other, which doubles
    their length, so the number of steps grows with the logarithm of the
    depth. Loops end like any other path once nothing new is found.
    """
    own = categories.select("category_id", F.col("category_id").alias("covered_id"))
    below = categories.select(F.col("parent_category_id").alias("category_id"), F.col("category_id").alias("covered_id"))
    cover = cut_lineage(own.union(below.join(own.select("category_id"), "category_id", "left_semi")).distinct(), "cover")
    known, found = 0, cover.count()
    while found > known:
        onward = cover.select(F.col("category_id").alias("covered_id"), F.col("covered_id").alias("_next"))
        cover = cut_lineage(cover.join(onward, "covered_id")
                            .select("category_id", F.col("_next").alias("covered_id")).distinct(), "cover")
        known, found = found, cover.count()
    return cover


def category_sales_rollup(categories: DataFrame, products: DataFrame, items: DataFrame) -> DataFrame:
    """Products, units and revenue per category, all categories below it included.

    Sales are summed per product, then per category, before they are handed up.
    """
    sold = distinct_rows(items).groupBy("product_id").agg(F.sum("quantity").alias("_q"), F.sum("total_price").alias("_r"))
    own = (products.select("product_id", "category_id").join(sold, "product_id", "left")
           .groupBy(F.col("category_id").alias("covered_id"))
           .agg(F.count(F.lit(1)).alias("_n"), F.sum("_q").alias("_q"), F.sum("_r").alias("_r")))
    mine = F.when(F.col("category_id") == F.col("covered_id"), F.col("_r"))
    sums = category_cover(categories).join(own, "covered_id").groupBy("category_id").agg(
        F.sum("_n").alias("_n"), F.sum("_q").alias("_q"), F.sum("_r").alias("_r"), F.sum(mine).alias("_own"))

    def filled(column: str, kind: str):
        return F.coalesce(column, F.lit(0)).cast(kind)
    return (categories.select("category_id", "category_name", "parent_category_id").join(sums, "category_id", "left")
            .select("category_id", "category_name", "parent_category_id", filled("_n", "bigint").alias("product_count"),
                    filled("_q", "bigint").alias("total_quantity_sold"), filled("_own", "decimal(38,2)").alias("own_revenue"),
                    filled("_r", "decimal(38,2)").alias("total_revenue")))


def supplier_scorecard(suppliers: DataFrame, products: DataFrame, items: DataFrame, returns: DataFrame,
                       reviews: DataFrame) -> DataFrame:
    """Sales, granted returns and mean rating of each supplier's products.

    Lines, returns and reviews are each summed per product before they meet,
    so none of them multiplies another.
    """
    sold = distinct_rows(items).groupBy("product_id").agg(F.sum("quantity").alias("_q"), F.sum("total_price").alias("_r"))
    back = (returns.filter(F.col("return_status").isin(*GRANTED)).groupBy("product_id")
            .agg(F.sum("return_quantity").alias("_back")))
    rated = reviews.groupBy("product_id").agg(F.sum("rating").alias("_stars"), F.count("rating").alias("_ratings"))
    sums = (products.select("product_id", "supplier_id").filter("supplier_id is not null")
            .join(sold, "product_id", "left").join(back, "product_id", "left").join(rated, "product_id", "left")
            .groupBy("supplier_id").agg(F.count(F.lit(1)).alias("_n"),
                                        *[F.sum(c).alias(c) for c in ("_q", "_r", "_back", "_stars", "_ratings")]))

    def whole(column: str):
        return F.coalesce(column, F.lit(0)).cast("bigint")
    return (suppliers.select("supplier_id", "supplier_name", "rating", "lead_time_days").join(sums, "supplier_id", "left")
            .withColumns({"units_sold": whole("_q"), "units_returned": whole("_back")})
            .select("supplier_id", "supplier_name", "rating", "lead_time_days", whole("_n").alias("product_count"),
                    "units_sold", F.coalesce("_r", F.lit(0)).cast("decimal(38,2)").alias("revenue"), "units_returned",
                    F.when(F.col("units_sold") > 0, F.col("units_returned") / F.col("units_sold")).alias("return_rate"),
                    ratio("_stars", "_ratings").alias("avg_review_rating")))


def review_complaint_words(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """How much commoner each word is in the bad reviews of a category (rating 2 or less) than in all of them."""
    rated = (reviews.filter(F.col("review_text").isNotNull() & F.col("rating").isNotNull())
             .join(products.select("product_id", "category_id"), "product_id", "left")
             .select("category_id", (F.col("rating") <= 2).cast("int").alias("low"), "review_text"))
    per_category = rated.groupBy(F.col("category_id").alias("_category")).agg(F.count("*").alias("_reviews"), F.sum("low").alias("_low"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("review_text"), F.lit(r"\p{L}[\p{L}\p{M}]*"), F.lit(0)))
    counted = (rated.select("category_id", "low", F.explode(words).alias("word")).groupBy("category_id", "word")
               .agg(F.count("*").alias("review_count"), F.sum("low").alias("low_count")))
    lift = F.try_divide(F.col("low_count") / F.col("review_count"), F.col("_low") / F.col("_reviews"))
    return (counted.join(per_category, counted.category_id.eqNullSafe(per_category["_category"]))
            .select("category_id", "word", "review_count", "low_count", lift.alias("lift")))
