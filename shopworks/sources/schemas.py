"""Declared schemas of the raw tables.

Money is ``decimal(18,2)``; text dates stay strings (ISO ``YYYY-MM-DD`` or
``YYYY-MM-DD HH:MM:SS``, UTC) and are cast where used; load times are
``timestamp``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
L, S, F, B, TS = T.LongType(), T.StringType(), T.DoubleType(), T.BooleanType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ORDER_COLUMNS = (
    ("order_id", L), ("customer_id", L), ("order_date", S), ("status", S),
    ("subtotal", MONEY), ("tax_amount", MONEY), ("shipping_cost", MONEY),
    ("discount_amount", MONEY), ("total_amount", MONEY), ("currency", S),
    ("payment_method", S), ("shipping_address_id", L), ("billing_address_id", L),
    ("coupon_code", S),
)

SESSION_COLUMNS = (
    ("session_id", S), ("customer_id", L), ("session_date", S), ("device_type", S),
    ("browser", S), ("source", S), ("landing_page", S), ("page_views", L),
    ("session_duration_seconds", L), ("is_bounce", B), ("converted", B),
    ("ip_address", S), ("received_at", TS),
)

CUSTOMER_EXTRACT_COLUMNS = (
    ("extract_date", S), ("customer_id", L), ("first_name", S), ("last_name", S),
    ("email", S), ("country", S), ("customer_segment", S), ("updated_at", TS),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "categories": _schema(
        ("category_id", L), ("category_name", S), ("parent_category_id", L),
        ("description", S), ("is_active", B)),
    "products": _schema(
        ("product_id", L), ("product_name", S), ("category_id", L), ("supplier_id", L),
        ("price", MONEY), ("cost", MONEY), ("weight_kg", F), ("dimensions_cm", S),
        ("description", S), ("sku", S), ("barcode", S), ("status", S),
        ("created_date", S), ("is_featured", B)),
    "shop_customers": _schema(
        ("customer_id", L), ("first_name", S), ("last_name", S), ("email", S),
        ("country", S), ("customer_segment", S), ("phone", S), ("signup_date", S)),
    "customer_extracts": _schema(*CUSTOMER_EXTRACT_COLUMNS),
    "shop_orders": _schema(*ORDER_COLUMNS),
    "order_updates": _schema(*ORDER_COLUMNS, ("updated_at", TS)),
    "order_items": _schema(
        ("order_item_id", L), ("order_id", L), ("product_id", L), ("quantity", L),
        ("unit_price", MONEY), ("discount_amount", MONEY), ("total_price", MONEY)),
    "payments": _schema(
        ("payment_id", L), ("order_id", L), ("customer_id", L), ("payment_date", S),
        ("payment_method", S), ("amount", MONEY), ("currency", S), ("status", S),
        ("transaction_id", S), ("card_last_four", S), ("payment_processor", S)),
    "shipping": _schema(
        ("order_id", L), ("carrier", S), ("tracking_number", S), ("shipping_method", S),
        ("shipping_cost", MONEY), ("ship_date", S), ("estimated_delivery", S),
        ("actual_delivery", S), ("shipping_status", S), ("weight_kg", F)),
    "reviews": _schema(
        ("review_id", L), ("customer_id", L), ("product_id", L), ("order_id", L),
        ("rating", L), ("review_title", S), ("review_text", S), ("review_date", S),
        ("is_verified_purchase", B), ("helpful_votes", L)),
    "website_sessions": _schema(*SESSION_COLUMNS),
    "weather_responses": _schema(
        ("response_id", L), ("location_id", L), ("kind", S), ("extracted_at", TS),
        ("payload", S)),
}


# Tables that are staged when present but are not among the regular inputs.
OPTIONAL_SCHEMAS: dict[str, T.StructType] = {
    "suppliers": _schema(
        ("supplier_id", L), ("supplier_name", S), ("contact_email", S), ("contact_phone", S),
        ("country", S), ("city", S), ("rating", F), ("lead_time_days", L), ("is_active", B),
        ("contract_start_date", S)),
    "inventory": _schema(
        ("product_id", L), ("warehouse", S), ("current_stock", L), ("reorder_point", L),
        ("max_stock", L), ("last_updated", S), ("supplier_id", L)),
    "customer_addresses": _schema(
        ("address_id", L), ("customer_id", L), ("address_type", S), ("street_address", S), ("city", S),
        ("state", S), ("postal_code", S), ("country", S), ("is_default", B)),
    "marketing_campaigns": _schema(
        ("campaign_id", L), ("campaign_name", S), ("campaign_type", S), ("channel", S),
        ("start_date", S), ("end_date", S), ("budget", MONEY), ("target_audience", S),
        ("expected_impressions", L), ("actual_impressions", L), ("clicks", L), ("conversions", L),
        ("status", S)),
    "returns": _schema(
        ("return_id", L), ("order_id", L), ("order_item_id", L), ("product_id", L), ("customer_id", L),
        ("return_date", S), ("return_reason", S), ("return_quantity", L), ("refund_amount", MONEY),
        ("return_status", S), ("processing_fee", MONEY)),
}
