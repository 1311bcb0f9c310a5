"""Households: customers who share a phone number or an email address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopworks.functions.columns import money_sum
from shopworks.operators.components import linked_groups


def contact_links(customers: DataFrame) -> DataFrame:
    """(customer_id, linked_id): each customer beside the smallest id with the same phone, and with the same email.

    Case and white space at either end do not count; blank values link nothing.
    """
    def contacts(column: str) -> DataFrame:
        value = F.regexp_replace(F.lower(column), r"^\s+|\s+$", "")
        return customers.select("customer_id", F.lit(column).alias("kind"), value.alias("value")).filter("value <> ''")

    known = contacts("phone").union(contacts("email"))
    shared = known.groupBy("kind", "value").agg(F.min("customer_id").alias("linked_id"), F.max("customer_id").alias("_last"))
    shared = shared.filter("linked_id < _last").drop("_last")
    return known.join(shared, ["kind", "value"]).select("customer_id", "linked_id")


def customer_households(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every customer's household, its size and its completed revenue.

    Links carry on from customer to customer, and the smallest customer id
    names the household. A customer without links is a household of one.
    """
    roots = linked_groups(contact_links(customers)).withColumnsRenamed({"node": "customer_id", "root": "household_id"})
    spent = orders.filter("status = 'completed'").groupBy("customer_id").agg(F.sum("total_amount").alias("_spent"))
    members = (customers.select("customer_id").join(roots, "customer_id", "left")
               .withColumn("household_id", F.coalesce("household_id", "customer_id")))
    totals = members.join(spent, "customer_id", "left").groupBy("household_id").agg(
        F.count("*").alias("household_size"), F.coalesce(money_sum("_spent"), F.lit(0)).cast("decimal(38,2)").alias("household_revenue"))
    return members.join(totals, "household_id").select("customer_id", "household_id", "household_size", "household_revenue")
