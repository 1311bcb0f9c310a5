"""Staging views: each source's declared columns, with no cast, rename or filter.

Views are SQL views over the Parquet path, so each query re-lists the
files and sees rows appended after the view was made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopworks.sources.raw import table_path

# staging view -> (source table, selected columns)
STAGING_VIEWS: dict[str, tuple[str, list[str]]] = {
    "stg_customers": ("shop_customers", ["customer_id", "first_name", "last_name", "email", "country",
                                         "customer_segment"]),
    "stg_orders": ("shop_orders", ["order_id", "customer_id", "order_date", "status", "subtotal",
                                   "tax_amount", "shipping_cost", "discount_amount", "total_amount",
                                   "currency", "payment_method", "shipping_address_id",
                                   "billing_address_id", "coupon_code"]),
    "stg_order_items": ("order_items", ["order_item_id", "order_id", "product_id", "quantity",
                                        "unit_price", "discount_amount", "total_price"]),
    "stg_payments": ("payments", ["payment_id", "order_id", "customer_id", "payment_date",
                                  "payment_method", "amount", "currency", "status", "transaction_id",
                                  "card_last_four", "payment_processor"]),
    "stg_shipping": ("shipping", ["order_id", "carrier", "tracking_number", "shipping_method",
                                  "shipping_cost", "ship_date", "estimated_delivery", "actual_delivery",
                                  "shipping_status", "weight_kg"]),
    "stg_products": ("products", ["product_id", "product_name", "category_id", "supplier_id", "price",
                                  "cost", "weight_kg", "dimensions_cm", "description", "sku", "barcode",
                                  "status", "created_date", "is_featured"]),
    "stg_categories": ("categories", ["category_id", "category_name", "parent_category_id",
                                      "description", "is_active"]),
    "stg_reviews": ("reviews", ["review_id", "customer_id", "product_id", "order_id", "rating",
                                "review_title", "review_text", "review_date", "is_verified_purchase",
                                "helpful_votes"]),
    "stg_website_sessions": ("website_sessions", ["session_id", "customer_id", "session_date",
                                                  "device_type", "browser", "source", "landing_page",
                                                  "page_views", "session_duration_seconds",
                                                  "is_bounce", "converted", "ip_address"]),
}

# staged when their source file is present
OPTIONAL_STAGING_VIEWS: dict[str, str] = {
    "stg_suppliers": "suppliers", "stg_inventory": "inventory",
    "stg_customer_addresses": "customer_addresses", "stg_marketing_campaigns": "marketing_campaigns",
    "stg_returns": "returns",
}


def staging_frame(raw: DataFrame, view: str) -> DataFrame:
    """The staging projection of an already-read raw table."""
    return raw.select(*STAGING_VIEWS[view][1])


def register_staging_views(spark: SparkSession, source_dir: str,
                           include_optional: bool = False) -> list[str]:
    """Create or replace the nine staging views over the raw files of ``source_dir``.

    With ``include_optional``, suppliers, inventory, addresses, campaigns and
    returns are staged too where their files exist.
    """
    views = dict(STAGING_VIEWS)
    if include_optional:
        from shopworks.sources.schemas import OPTIONAL_SCHEMAS
        from shopworks.sources.sinks import path_exists
        for view, table in OPTIONAL_STAGING_VIEWS.items():
            if path_exists(spark, table_path(source_dir, table)):
                views[view] = (table, OPTIONAL_SCHEMAS[table].fieldNames())
    for view, (table, cols) in views.items():
        path = table_path(source_dir, table).replace("`", "``")
        spark.sql(f"CREATE OR REPLACE TEMP VIEW {view} AS "
                  f"SELECT {', '.join(cols)} FROM parquet.`{path}`")
    return list(views)
