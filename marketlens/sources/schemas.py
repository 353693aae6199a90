"""Declared schemas of the nine raw marketplace tables.

Declaring them avoids an inference pass over the data and pins the types the
rest of the library relies on: ids as text, times without zone, money as
decimal(18,2), review columns all text as they come from the export, and the
category map's two positional columns.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType, DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

S, L, D, TS, MONEY = StringType(), LongType(), DoubleType(), TimestampNTZType(), DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, StructType] = {
    "shop_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", TS), ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS)),
    "customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S)),
    "order_items": _schema(
        ("order_id", S), ("order_item_id", L), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", TS), ("price", MONEY), ("freight_value", MONEY)),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", L), ("payment_type", S),
        ("payment_installments", L), ("payment_value", MONEY)),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", S), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", S), ("review_answer_timestamp", S)),
    "products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", L),
        ("product_description_lenght", L), ("product_photos_qty", L), ("product_weight_g", L),
        ("product_length_cm", L), ("product_height_cm", L), ("product_width_cm", L)),
    "sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S)),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", S), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S)),
    "category_translation": _schema(("string_field_0", S), ("string_field_1", S)),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)
