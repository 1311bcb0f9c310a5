"""Households and linked groups. All customers are made up for the tests."""

from shopworks.operators.components import linked_groups
from shopworks.plans.households import customer_households
from helpers import make


def test_links_carry_on_and_blanks_link_nothing(spark):
    people = [(1, " A@mail.example", "10"), (2, "a@MAIL.example ", "20"), (3, "c@mail.example", "20"), (4, "", " "), (5, None, None),
              (6, " ", ""), (7, "20", None)]
    customers = make(spark, "shop_customers", [{"customer_id": i, "email": e, "phone": p} for i, e, p in people])
    orders = make(spark, "shop_orders", [
        {"order_id": 1, "customer_id": 3, "status": "completed", "total_amount": "2.50"},
        {"order_id": 2, "customer_id": 1, "status": "completed", "total_amount": None},
        {"order_id": 3, "customer_id": 2, "status": "completed", "total_amount": "1.00"},
        {"order_id": 4, "customer_id": 2, "status": "Completed", "total_amount": "9.00"},
        {"order_id": 5, "customer_id": None, "status": "completed", "total_amount": "9.00"}])
    found = {r.customer_id: (r.household_id, r.household_size, float(r.household_revenue))
             for r in customer_households(customers, orders).collect()}
    assert found == {1: (1, 3, 3.5), 2: (1, 3, 3.5), 3: (1, 3, 3.5), **{i: (i, 1, 0.0) for i in (4, 5, 6, 7)}}
    assert customer_households(customers.limit(0), orders).count() == 0


def test_long_chain_and_popular_node(spark):
    chain = [(i, i + 1) for i in range(1, 200)]
    star = [(1000, i) for i in range(1001, 1300)] + [(1001, 1000), (1000, 1000)]
    groups = {r.node: r.root for r in linked_groups(spark.createDataFrame(chain + star, "a long, b long")).collect()}
    assert groups == {n: 1 if n <= 200 else 1000 for n in [*range(2, 201), *range(1001, 1300)]}
