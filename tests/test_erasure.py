"""Erasing customers from stored tables. All persons are made up for the tests."""

from pyspark.sql import functions as F

from shopworks.jobs.erasure import erase_customers
from shopworks.sources.sinks import read_table, write_table


def test_only_departed_customers_lose_their_data(spark, tmp_path):
    folder = str(tmp_path)
    people = [(1, "Ann", "Ash", "ann@mail.example", "1"), (2, "Bo", None, None, "2"), (2, "Bo", None, None, "2"), (None, "Cy", "C", None, None)]
    write_table(spark.createDataFrame(people, "customer_id long, first_name string, last_name string, email string, phone string"),
                f"{folder}/shop_customers")
    extracts = [("2024-01-01", 1, "Ann"), ("2024-01-01", 2, "Bo"), ("2024-02-01", 1, "Ann"), ("2024-01-01", None, "Cy")]
    write_table(spark.createDataFrame([(*e, None, None) for e in extracts],
                                      "extract_date string, customer_id long, first_name string, last_name string, email string"),
                f"{folder}/customer_extracts")
    write_table(spark.createDataFrame([("a", 2, "10.0.0.1"), ("b", None, "10.0.0.2")], "session_id string, customer_id long, ip_address string"),
                f"{folder}/website_sessions")
    report = {(r.table_name, r.column_name): (r.erased_values, r.remaining_values) for r in erase_customers(spark, folder).collect()}
    assert len(report) == 8
    assert report["shop_customers", "first_name"] == (2, 2) and report["shop_customers", "email"] == (0, 1)
    assert report["customer_extracts", "first_name"] == (1, 3) and report["website_sessions", "ip_address"] == (1, 1)
    rows = sorted(map(str, read_table(spark, f"{folder}/shop_customers").select("customer_id", "first_name", "phone").collect()))
    assert len(rows) == 4 and rows.count("Row(customer_id=2, first_name=None, phone=None)") == 2
    assert all(r.erased_values == 0 for r in erase_customers(spark, folder).collect())


def test_rows_without_customer_are_not_gathered_in_one_task(spark, tmp_path):
    folder = str(tmp_path)
    ids = spark.createDataFrame([(1,)], "customer_id long")
    people = "customer_id long, first_name string, last_name string, email string"
    write_table(spark.createDataFrame([(1, "Ann", None, None, None)], people + ", phone string"), f"{folder}/shop_customers")
    write_table(spark.createDataFrame([(1, "Ann", None, None)], people), f"{folder}/customer_extracts")
    visits = spark.range(0, 400, 1, 4).select(F.when(F.col("id") % 2 == 0, F.col("id") % 10).alias("customer_id"), F.lit("10.0.0.1").alias("ip_address"))
    write_table(visits, f"{folder}/website_sessions")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        erase_customers(spark, folder, ids).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    # each task writes a file of its own
    anonymous = read_table(spark, f"{folder}/website_sessions").filter("customer_id is null").groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in anonymous) == 200
    assert max(r["count"] for r in anonymous) < 200
