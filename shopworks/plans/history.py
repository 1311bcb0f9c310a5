"""Customer change history from successive customer extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopworks.operators.history import snapshot_as_of, snapshot_check, snapshot_timestamp

CUSTOMER_DATA_COLUMNS = ["first_name", "last_name", "email", "country", "customer_segment", "updated_at"]
CHECK_COLUMNS = ["customer_segment", "country"]
HISTORY_OUTPUT = ["customer_id", *CUSTOMER_DATA_COLUMNS, "valid_from", "valid_to", "scd_id",
                  "scd_updated_at"]


def with_extract_time(extracts: DataFrame) -> DataFrame:
    """Extract rows with ``extract_at``: the extract date at 00:00 UTC."""
    return extracts.withColumn("extract_at", F.to_timestamp(F.col("extract_date"), "yyyy-MM-dd"))


def customer_snapshot(history: DataFrame | None, extracts: DataFrame,
                      watched: list[str] = CHECK_COLUMNS) -> DataFrame:
    """History of changes in the watched columns after applying the extracts in date order."""
    out = snapshot_check(history, with_extract_time(extracts), "customer_id", watched,
                         CUSTOMER_DATA_COLUMNS, "extract_at")
    return out.select(*HISTORY_OUTPUT)


def customer_snapshot_timestamp(history: DataFrame | None, extracts: DataFrame) -> DataFrame:
    """History where a later source ``updated_at`` opens a new version."""
    out = snapshot_timestamp(history, with_extract_time(extracts), "customer_id",
                             CUSTOMER_DATA_COLUMNS, "updated_at", "extract_at")
    return out.select(*HISTORY_OUTPUT)


def customer_history_as_of(history: DataFrame, at: str = "2024-06-01 00:00:00") -> DataFrame:
    """Each customer's version valid at ``at``."""
    return snapshot_as_of(history, at).select("customer_id", "customer_segment", "country",
                                              "valid_from", "valid_to")
