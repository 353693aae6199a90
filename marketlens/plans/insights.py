"""Reports on customers, listings, prices and reviews that rank, score or follow single entities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import hours_between, month_start
from marketlens.functions.numeric import to_money
from marketlens.functions.text import strip_accents
from marketlens.operators.tables import global_rank, histogram
from marketlens.plans.dashboard import listing_error, listing_warning
from marketlens.plans.marts import UNCATEGORIZED
from marketlens.plans.reports import line_categories
from marketlens.session import checkpointed

TS = "order_purchase_timestamp"


def hour_start(ts: Column | str) -> Column:
    """The start of a zone-free time's hour, whatever the session's time zone."""
    return F.timestamp_add("HOUR", F.hour(ts), F.to_date(ts).cast("timestamp_ntz"))


def hourly_order_activity(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders and GMV of every hour from the first purchase to the last; 0 in hours without any."""
    hours = orders.where(F.col(TS).isNotNull()).select("order_id", hour_start(TS).alias("hour_start"))
    counts = hours.groupBy("hour_start").agg(F.count("*").alias("orders_count"))
    sales = items.select("order_id", "price").join(hours, "order_id").groupBy("hour_start").agg(F.sum("price").alias("gmv"))
    ends = orders.agg(F.min(TS).alias("first"), F.max(TS).alias("last")).where("first IS NOT NULL")
    n_hours = hours_between(hour_start("first"), hour_start("last"))
    spine = (ends.select(hour_start("first").alias("first"), F.explode(F.sequence(F.lit(0).cast("long"), n_hours)).alias("n"))
             .select(F.timestamp_add("HOUR", F.col("n").cast("int"), F.col("first")).alias("hour_start")))
    return spine.join(counts, "hour_start", "left").join(sales, "hour_start", "left").select(
        "hour_start", F.coalesce("orders_count", F.lit(0)).cast("bigint").alias("orders_count"),
        to_money(F.coalesce("gmv", F.lit(0))).alias("gmv"))


def category_price_bands(items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Order lines per English category and price band of 50, with their share of the category."""
    lines = line_categories(items.select("product_id", "price"), products, translation)
    bands = histogram(lines, "price", 0, 500, 10, by=["category_name"])
    total = F.sum("lines").over(Window.partitionBy("category_name"))
    return bands.withColumn("share", F.col("lines").cast("double") / total)


def catalog_fix_priorities(catalog: DataFrame, dim_products: DataFrame, items: DataFrame) -> DataFrame:
    """Products with a listing fault, those with the most sales first, and the share of sales fixed up to each."""
    faulty = catalog.where(listing_error() | listing_warning()).select(
        "product_key", F.coalesce("product_category_name", F.lit(UNCATEGORIZED)).alias("category_name"),
        F.when(listing_error(), "error").otherwise("warning").alias("severity"))
    sales = items.groupBy("product_id").agg(F.sum("price").alias("gmv"))
    rows = (dim_products.select("product_key", "product_id").join(faulty, "product_key").join(sales, "product_id", "left")
            .select("product_id", "category_name", "severity", to_money(F.coalesce("gmv", F.lit(0))).alias("gmv")))
    ranked = global_rank(rows, [F.desc("gmv"), F.asc("product_id")], "priority", running={"gmv": "_so_far"})
    total = ranked.select(F.sum("gmv")).scalar().cast("double")
    return ranked.select("product_id", "category_name", "severity", "gmv", "priority",
                         F.try_divide(F.col("_so_far").cast("double"), total).alias("cumulative_share"))


def _address_runs(rows: DataFrame, by: list[str]) -> DataFrame:
    """Merge neighbouring rows with one address, in order of ``first`` within ``by``, and number the runs."""
    w = Window.partitionBy(*by).orderBy("first")
    moved = ~F.lag("address").over(w).eqNullSafe(F.col("address"))
    return (rows.withColumn("moved", moved.cast("int")).withColumn("version", F.sum("moved").over(w))
            .groupBy(*by, "version", "address").agg(
                F.min("first").alias("first"), F.max("last").alias("last"),
                F.max_by("customer_city", "last").alias("customer_city"), F.sum("n").alias("n")))


def customer_address_history(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every address (zip prefix and state) of a person, with the period in which they ordered from it.

    Runs of orders from one address are merged per month first, so that a
    person with very many orders does not end up in one task whole.
    """
    at = F.struct(F.col(TS).alias("ts"), "customer_id")
    pairs = customers.join(orders.select("customer_id", TS), "customer_id").select(
        "customer_unique_id", "customer_city", F.struct("customer_zip_code_prefix", "customer_state").alias("address"),
        at.alias("first"), at.alias("last"), F.lit(1).alias("n"), month_start(TS).alias("month"))
    runs = _address_runs(_address_runs(pairs, ["customer_unique_id", "month"]).drop("version"), ["customer_unique_id"])
    following = F.lead("first.ts").over(Window.partitionBy("customer_unique_id").orderBy("version"))
    return runs.withColumn("valid_to", following).select(
        "customer_unique_id", F.col("version").cast("bigint").alias("version"), "address.customer_zip_code_prefix",
        "customer_city", "address.customer_state", F.col("first.ts").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"), F.col("n").cast("bigint").alias("orders_count"))


def _fifths(persons: DataFrame, measure: str, worst_first: Column, score: str) -> DataFrame:
    """For each value of ``measure`` the score 1 to 5, by the share of persons with a strictly worse value."""
    counts = persons.groupBy(measure).agg(F.count("*").alias("persons"))
    ranked = global_rank(counts, [worst_first], "_rank", running={"persons": "_so_far"})
    everyone = ranked.select(F.sum("persons")).scalar()
    worse = F.col("_so_far") - F.col("persons")
    return ranked.select(measure, (1 + F.floor(5 * worse / everyone)).cast("bigint").alias(score))


def customer_rfm_scores(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Recency, frequency and spending of every buyer, each scored from 1 (worst) to 5 against all buyers."""
    per_order = items.groupBy("order_id").agg(F.sum("price").alias("value"))
    persons = (orders.select("order_id", "customer_id", F.to_date(TS).alias("day")).join(per_order, "order_id")
               .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
               .groupBy("customer_unique_id").agg(F.max("day").alias("day"), F.count_distinct("order_id").alias("orders_count"),
                                                  to_money(F.sum("value")).alias("gmv")).transform(checkpointed))
    latest = persons.select(F.max("day")).scalar()
    persons = persons.select("customer_unique_id", F.date_diff(latest, "day").cast("bigint").alias("recency_days"), "orders_count", "gmv")
    scores = [_fifths(persons, "recency_days", F.desc("recency_days"), "recency_score"),
              _fifths(persons, "orders_count", F.asc("orders_count"), "frequency_score"),
              _fifths(persons, "gmv", F.asc("gmv"), "monetary_score")]
    for measure, score in zip(("recency_days", "orders_count", "gmv"), scores, strict=True):
        persons = persons.join(score, measure)
    return persons.select("customer_unique_id", "recency_days", "orders_count", "gmv", "recency_score", "frequency_score", "monetary_score")


def review_terms(reviews: DataFrame) -> DataFrame:
    """For each word of the review comments, how many reviews have it and how they score.

    Case, accents and repetition within a review don't matter; reviews whose
    score is no integer are left out.
    """
    text = F.lower(F.concat_ws(" ", F.coalesce("review_comment_title", F.lit("")), F.coalesce("review_comment_message", F.lit(""))))
    scored = reviews.dropDuplicates(["order_id", "review_id"]).select(
        F.trim("review_score").try_cast("bigint").alias("score"), text.alias("text")).where("score IS NOT NULL")
    plain = F.regexp_replace(strip_accents("text"), r"\p{M}+", "")
    terms = scored.select("score", F.explode(F.array_distinct(F.regexp_extract_all(plain, F.lit(r"\p{L}+"), F.lit(0)))).alias("term"))
    return terms.groupBy("term").agg(F.count("*").alias("reviews"), F.avg("score").alias("avg_score"),
                                     F.avg((F.col("score").isin(1, 2)).cast("int")).alias("low_share"))
