"""Staging: one projection per raw table, with names fixed and a few casts.

Nothing is filtered or deduplicated here; staging only renames and types. Each
projection is SQL text, so that it serves plans and SQL views alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

REVIEW_SCORE = "try_cast(trim(review_score) AS bigint)"

# Staging table: its raw table and what it selects from it.
STAGED: dict[str, tuple[str, tuple[str, ...]]] = {
    "stg_orders": ("shop_orders", (
        "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date")),
    "stg_customers": ("customers", ("customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state")),
    "stg_order_items": ("order_items", ("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")),
    "stg_order_payments": ("order_payments", ("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value")),
    # Bad scores and dates give NULL; blanks and 'NA' comments stay text.
    "stg_order_reviews": ("order_reviews", (
        "order_id", "review_id", f"{REVIEW_SCORE} AS review_score", "review_comment_title", "review_comment_message",
        "try_cast(review_creation_date AS timestamp_ntz) AS review_creation_date",
        "try_cast(review_answer_timestamp AS timestamp_ntz) AS review_answer_timestamp")),
    # The spelling of the name length is put right; the description length keeps its own.
    "stg_products": ("products", (
        "product_id", "product_category_name", "product_name_lenght AS product_name_length", "product_description_lenght", "product_photos_qty",
        "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")),
    "stg_sellers": ("sellers", ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")),
    "stg_geolocation": ("geolocation", (
        "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state")),
    # The two columns get their names; the header row that was read as data stays.
    "stg_category_translation": ("category_translation", (
        "string_field_0 AS product_category_name", "string_field_1 AS product_category_name_english")),
}


def staged(name: str, raw: DataFrame) -> DataFrame:
    """The staging table ``name`` of its raw table."""
    return raw.selectExpr(*STAGED[name][1])


def staging_query(name: str, path: str) -> str:
    """SQL text of the staging table ``name`` over the Parquet files under ``path``."""
    return f"SELECT {', '.join(STAGED[name][1])} FROM parquet.`{path}`"
