"""Core star schema: four dimensions and four facts.

Inputs are staged tables (see ``plans.staging``). Keys are hashed surrogate
keys. Lookups that only need a parent's existence are semi-style left joins on
the parent's key column, so a missing parent yields a NULL key and the child
row is never dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.keys import surrogate_key
from marketlens.operators.analytics import latest_snapshot, stage_durations

WEEKEND = (1, 7)  # day_of_week numbers of Sunday and Saturday


def dim_dates(orders: DataFrame, ts: str = "order_purchase_timestamp") -> DataFrame:
    """One row per day from 1 January of the first purchase year to 31 December of the last.

    The bounds are one aggregate row; the calendar is at most a few thousand
    rows however large the orders are.
    """
    bounds = orders.agg(F.min(ts).alias("lo"), F.max(ts).alias("hi"))
    days = bounds.select(F.explode(F.sequence(
        F.make_date(F.year("lo"), F.lit(1), F.lit(1)),
        F.make_date(F.year("hi"), F.lit(12), F.lit(31)))).alias("date_day"))
    return calendar(days)


def calendar(days: DataFrame, day: str = "date_day") -> DataFrame:
    """Calendar attributes of a column of dates: names in English, weeks from Sunday (1)."""
    d = F.col(day)
    return days.select(
        d.alias("date_day"),
        F.year(d).cast("bigint").alias("year"),
        F.month(d).cast("bigint").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).cast("bigint").alias("quarter"),
        F.dayofweek(d).cast("bigint").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofweek(d).isin(*WEEKEND).alias("is_weekend"))


def order_buyers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order with the columns of its buyer row (NULL without a buyer row)."""
    return orders.join(customers, "customer_id", "left")


def dim_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per person with an order: latest address, first and last purchase time.

    Buyer rows pair with their order (inner join); the address comes from the
    pair with the latest purchase, ties to the highest customer_id.
    """
    pairs = customers.join(orders.select("customer_id", "order_purchase_timestamp"), "customer_id")
    snap = latest_snapshot(
        pairs, "customer_unique_id", "order_purchase_timestamp",
        ["customer_city", "customer_state", "customer_zip_code_prefix"],
        tiebreak=["customer_id"], first_name="first_order_date", last_name="last_order_date")
    return snap.select(surrogate_key("customer_unique_id").alias("customer_key"), "customer_unique_id",
                       "customer_city", "customer_state", "customer_zip_code_prefix",
                       "first_order_date", "last_order_date")


def dim_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with their English category; products without a category or translation stay.

    The category map is a fixed list of a few dozen names, so it is broadcast.
    """
    names = translation.select("product_category_name", "product_category_name_english")
    joined = products.join(F.broadcast(names), "product_category_name", "left")
    return joined.select(
        surrogate_key("product_id").alias("product_key"), "product_id", "product_category_name",
        "product_category_name_english", "product_name_length",
        F.col("product_description_lenght").alias("product_description_length"),
        "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm",
        "product_width_cm")


def dim_sellers(sellers: DataFrame) -> DataFrame:
    """Sellers with a hashed key; values unchanged."""
    return sellers.select(surrogate_key("seller_id").alias("seller_key"), "seller_id",
                          "seller_zip_code_prefix", "seller_city", "seller_state")


def person_key(person: str = "customer_unique_id") -> Column:
    """The customer dimension's key of a person; NULL when there is no person."""
    return F.when(F.col(person).isNotNull(), surrogate_key(person))


def order_purchases(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """When each order was placed, and the key of the person who did.

    The person's key needs no lookup in the customer dimension: every order
    with a buyer row is one of that dimension's pairs.
    """
    buyers = order_buyers(orders.select("order_id", "customer_id", "order_purchase_timestamp"),
                          customers.select("customer_id", "customer_unique_id"))
    return buyers.select("order_id", "order_purchase_timestamp", person_key().alias("customer_key"))


def order_lines(items: DataFrame, purchases: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """The order-line fact from lines and ``purchases``, which has the columns of ``order_purchases``.

    Product and seller keys exist only for known parents. Lines are joined on
    order_id last, so a table stored by order needs no further shuffle, and
    keys are hashed after all shuffles.
    """
    known = lambda df, id_col, name: df.select(id_col, F.lit(True).alias(name)).where(F.col(id_col).isNotNull())
    joined = (items.join(known(products, "product_id", "_product"), "product_id", "left")
              .join(known(sellers, "seller_id", "_seller"), "seller_id", "left")
              .join(purchases.select("order_id", "order_purchase_timestamp", "customer_key"), "order_id", "left"))
    return joined.select(
        surrogate_key("order_id", "order_item_id").alias("order_item_key"), "order_id", "order_item_id", "customer_key",
        F.when(F.col("_product"), surrogate_key("product_id")).alias("product_key"),
        F.when(F.col("_seller"), surrogate_key("seller_id")).alias("seller_key"),
        "order_purchase_timestamp", "price", "freight_value")


def fct_order_items(items: DataFrame, orders: DataFrame, customers: DataFrame,
                    products: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row per order line with purchase time and customer, product and seller keys."""
    return order_lines(items, order_purchases(orders, customers), products, sellers)


def order_totals(items: DataFrame) -> DataFrame:
    """Goods, freight and total value per order of the line table (partial aggregation)."""
    agg = items.groupBy("order_id").agg(F.sum("price").alias("_goods"), F.sum("freight_value").alias("_freight"))
    return agg.select("order_id",
                      F.col("_goods").cast("decimal(38,2)").alias("order_value_products"),
                      F.col("_freight").cast("decimal(38,2)").alias("delivery_value"),
                      (F.col("_goods") + F.col("_freight")).cast("decimal(38,2)").alias("total_value"))


FCT_ORDERS_COLUMNS = [
    "order_key", "order_id", "order_value_products", "delivery_value", "total_value", "customer_key",
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date", "order_status",
    "approval_time_hours", "dispatch_time_hours", "transit_time_hours", "delay_delivery_hours",
]


def fct_orders(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per order that has lines: values, status, five times, four stage durations.

    Lines are aggregated to one row per order before any join, so the joins
    run at order grain.
    """
    buyers = order_buyers(orders, customers.select("customer_id", "customer_unique_id"))
    joined = order_totals(items).where(F.col("order_id").isNotNull()).join(buyers, "order_id", "left")
    out = stage_durations(joined)
    return out.select(
        surrogate_key("order_id").alias("order_key"), "order_id", "order_value_products", "delivery_value",
        "total_value", person_key().alias("customer_key"),
        *FCT_ORDERS_COLUMNS[6:])


def orders_with_lines(items: DataFrame) -> DataFrame:
    """Distinct non-NULL order ids of the line table, with the order's hashed key."""
    return (items.select("order_id").where(F.col("order_id").isNotNull()).distinct()
            .select("order_id", surrogate_key("order_id").alias("order_key")))


def fct_order_payments(payments: DataFrame, items: DataFrame) -> DataFrame:
    """One row per payment row, keyed; order_key only when the order has lines."""
    joined = payments.join(orders_with_lines(items), "order_id", "left")
    return joined.select(surrogate_key("order_id", "payment_sequential").alias("order_payment_key"),
                         "order_id", "order_key", "payment_sequential", "payment_installments",
                         "payment_type", "payment_value")


def fct_reviews(reviews: DataFrame, items: DataFrame) -> DataFrame:
    """One row per staged review row (repeats kept), keyed; order_key only when the order has lines."""
    joined = reviews.join(orders_with_lines(items), "order_id", "left")
    return joined.select(surrogate_key("order_id", "review_id").alias("review_key"), "order_id", "review_id",
                         "order_key", "review_score", "review_comment_title", "review_comment_message",
                         "review_creation_date", "review_answer_timestamp")


STAGE_COLUMNS = list(FCT_ORDERS_COLUMNS[-4:])
