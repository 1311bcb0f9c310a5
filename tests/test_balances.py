"""Open balances over several arrivals and restarts. Orders and payments are made up for the tests."""

from helpers import make
from shopworks.sources.sinks import read_table
from shopworks.streaming.balances import stream_open_balances


def test_list_follows_arrivals_in_any_order(spark, tmp_path):
    base = str(tmp_path)

    def arrive(table: str, n: int, rows: list[dict]) -> None:
        make(spark, table, rows).coalesce(1).write.parquet(f"{base}/{table}/{n}")

    def listed() -> dict:
        stream_open_balances(spark, f"{base}/shop_orders/*", f"{base}/payments/*", f"{base}/open", f"{base}/checkpoint", 1)
        return {r.order_id: (float(r.paid_amount), float(r.open_amount), r.failed_attempts) for r in read_table(spark, f"{base}/open").collect()}

    def order(i: int, total: str | None, status: str | None = "pending") -> dict:
        return {"order_id": i, "total_amount": total, "status": status}

    def payment(i: int, amount: str | None, status: str = "completed") -> dict:
        return {"order_id": i, "amount": amount, "status": status}

    arrive("shop_orders", 1, [order(1, "10.00"), order(2, "5.00", None), order(3, None), order(4, "7.00", "cancelled"), order(5, "3.00", "Refunded")])
    arrive("payments", 1, [payment(1, "4.00"), payment(1, "1.00", "failed"), payment(600000, "2.00"), payment(2, None)])
    first = {1: (4.0, 6.0, 1), 2: (0.0, 5.0, 0), 5: (0.0, 3.0, 0)}
    assert listed() == first
    assert listed() == first  # nothing new has arrived
    arrive("shop_orders", 2, [order(600000, "9.00")])
    arrive("payments", 2, [payment(1, "6.00"), payment(2, "1.50")])
    assert listed() == {2: (1.5, 3.5, 0), 5: (0.0, 3.0, 0), 600000: (2.0, 7.0, 0)}
