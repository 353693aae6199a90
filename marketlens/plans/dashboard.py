"""Dashboard measures derived from the marts: headline KPIs, movers, scorecards, mixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.plans.marts import UNCATEGORIZED, lines_with_stages, paid_by_status, seller_stage_means


def _dec(c: Column) -> Column:
    return c.cast("decimal(24,2)")


def _cross(gmv: Column, orders: Column) -> Column:
    # These widths leave the quotient of two products 13 fractional digits.
    return gmv.cast("decimal(15,2)") * orders.cast("decimal(9,0)")


def current_kpis(summary: DataFrame, anchor: Column) -> DataFrame:
    """The reporting month's KPIs with month-on-month change, including the change in order value.

    ``summary`` is the gap-free monthly summary, so the previous row is the
    previous calendar month. aov_growth_mom compares unrounded order values.
    """
    w = Window.orderBy("month_start")
    prev_gmv, prev_orders = F.lag("gmv").over(w), F.lag("orders_count").over(w)
    ratio = F.try_divide(_cross(F.col("gmv"), prev_orders), _cross(prev_gmv, F.col("orders_count")))
    out = summary.withColumn("aov_growth_mom", F.round(ratio - 1, 4).cast("double"))
    return out.where(F.col("month_start") == anchor).select(
        "month_start", "gmv", "gmv_growth_mom", "orders_count", "orders_growth_mom", "aov", "aov_growth_mom",
        "avg_review_score", "on_time_rate", "cancelled_rate")


def category_movers(product_performance: DataFrame, anchor: Column, n: int = 5) -> DataFrame:
    """Largest, fastest-growing and most-shrinking categories of the reporting month (top ``n`` each)."""
    month = product_performance.where(F.col("month_start") == anchor).select("category_name", "gmv", "gmv_growth_mom")
    lists = [
        ("largest", F.col("gmv") > 0, F.desc("gmv")),
        ("growing", F.col("gmv_growth_mom") > 0, F.desc("gmv_growth_mom")),
        ("shrinking", F.col("gmv_growth_mom") < 0, F.asc("gmv_growth_mom")),
    ]
    parts = []
    for name, cond, order in lists:
        w = Window.orderBy(order, F.asc("category_name"))
        parts.append(month.where(cond).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
                     .select(F.lit(name).alias("list_type"), F.col("rank").cast("bigint").alias("rank"),
                             "category_name", "gmv", "gmv_growth_mom"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def listing_error() -> Column:
    """Whether a product of the catalog mart lacks its category, name, description or photos."""
    return (F.col("is_orphan") + F.col("is_no_name") + F.col("is_no_description") + F.col("is_no_photo")) > 0


def listing_warning() -> Column:
    """Whether its description is short or its photos are few."""
    return (F.col("is_too_short_descr") + F.col("is_not_enough_photo")) > 0


def catalog_scorecard(catalog: DataFrame) -> DataFrame:
    """Share of products with an error or only a warning, and a 0 / 0.5 / 1 quality score.

    One rollup pass gives the per-category rows and the overall row.
    """
    error, warning = listing_error(), listing_warning()
    flagged = catalog.select(
        F.coalesce("product_category_name", F.lit(UNCATEGORIZED)).alias("category_name"),
        error.cast("int").alias("_err"), (warning & ~error).cast("int").alias("_warn"),
        # Twice the product score, as an integer: 0 error, 1 warning only, 2 clean.
        F.when(error, 0).when(warning, 1).otherwise(2).alias("_score2"))
    rolled = flagged.rollup("category_name").agg(
        F.count("*").alias("products"), F.sum("_err").alias("_errs"), F.sum("_warn").alias("_warns"),
        F.sum("_score2").alias("_score2"), F.grouping_id().alias("_g"))
    n = _dec(F.col("products"))
    return rolled.select(
        F.when(F.col("_g") == 0, F.col("category_name")).alias("category_name"),
        (F.col("_g") == 1).alias("is_overall"), F.col("products").cast("bigint").alias("products"),
        F.round(F.try_divide(_dec(F.col("_errs")), n), 4).cast("double").alias("error_share"),
        F.round(F.try_divide(_dec(F.col("_warns")), n), 4).cast("double").alias("warning_share"),
        F.round(F.try_divide(_dec(F.col("_score2")), n * 2), 4).cast("double").alias("quality_score"))


STAGE_NAMES = (("dispatch", "dispatch_time_hours"), ("transit", "transit_time_hours"), ("delay", "delay_delivery_hours"))


def seller_stage_benchmark(fct_order_items: DataFrame, fct_orders: DataFrame, dim_sellers: DataFrame) -> DataFrame:
    """Each seller's dispatch, transit and delay hours against the unweighted mean of its state's sellers."""
    sums = seller_stage_means(lines_with_stages(fct_order_items, fct_orders))
    stacked = sums.select("seller_key", F.explode(F.array(*[
        F.struct(F.lit(stage).alias("stage"),
                 F.try_divide(F.col(f"_{col}_sum").cast("decimal(24,0)"),
                              F.col(f"_{col}_n").cast("decimal(24,0)")).cast("decimal(30,12)").alias("mean"))
        for stage, col in STAGE_NAMES])).alias("s")).select("seller_key", "s.stage", "s.mean")
    stacked = stacked.join(dim_sellers.select("seller_key", "seller_state"), "seller_key", "left")
    state = (stacked.where(F.col("seller_state").isNotNull())
             .groupBy("seller_state", "stage").agg(F.avg("mean").alias("state_mean")))
    out = stacked.join(state, ["seller_state", "stage"], "left")
    verdict = (F.when(F.col("mean").isNull() | F.col("state_mean").isNull(), F.lit(None))
               .when(F.col("mean") < F.col("state_mean"), F.lit("better"))
               .when(F.col("mean") > F.col("state_mean"), F.lit("worse")).otherwise(F.lit("equal")))
    return out.select("seller_key", "seller_state", "stage",
                      F.round("mean", 1).cast("double").alias("seller_hours"),
                      F.round("state_mean", 1).cast("double").alias("state_hours"), verdict.alias("verdict"))


def customer_distribution(customer_analysis: DataFrame) -> DataFrame:
    """Customer counts and shares by state and by status, in one grouping-sets pass."""
    total = customer_analysis.select(F.count("*")).scalar()
    sets = customer_analysis.groupingSets([["customer_state"], ["customer_status"]],
                                          "customer_state", "customer_status").agg(
        F.count("*").alias("customers"), F.grouping_id().alias("_g"))
    by_state = F.col("_g") == 1
    return sets.select(
        F.when(by_state, F.lit("state")).otherwise(F.lit("status")).alias("dimension"),
        F.when(by_state, F.col("customer_state")).otherwise(F.col("customer_status")).alias("value"),
        F.col("customers").cast("bigint").alias("customers"),
        F.round(F.try_divide(_dec(F.col("customers")), _dec(total)), 4).cast("double").alias("share"))


def payment_mix(fct_order_payments: DataFrame, fct_orders: DataFrame, customer_analysis: DataFrame) -> DataFrame:
    """Payment-type mix within each customer status, mean installments and mean paid per order."""
    paid = paid_by_status(fct_order_payments, fct_orders, customer_analysis)
    agg = paid.groupBy("customer_status", "payment_type").agg(
        F.count("*").alias("payments"), F.avg("payment_installments").alias("avg_installments"),
        F.count_distinct("order_id").alias("orders"), F.sum("payment_value").alias("_paid"))
    # One row per (status, type): the window over a status holds only its payment types.
    status_rows = F.sum("payments").over(Window.partitionBy("customer_status"))
    return agg.select(
        "customer_status", "payment_type", F.col("payments").cast("bigint").alias("payments"),
        F.try_divide(F.col("payments").cast("double"), status_rows.cast("double")).alias("share"),
        "avg_installments", F.col("orders").cast("bigint").alias("orders"),
        F.try_divide(F.col("_paid").cast("double"), F.col("orders").cast("double")).alias("avg_paid_per_order"))
