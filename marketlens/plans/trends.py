"""Series over time: unusual months, reasons for changes in sales, and waiting orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import month_start
from marketlens.functions.numeric import to_money
from marketlens.operators.tables import date_spine
from marketlens.plans.marts import UNCATEGORIZED, category_of


def _median(values: Column) -> Column:
    """Median of an array without its nulls; the mean of the middle two of an even count."""
    known = F.array_sort(F.filter(values, lambda x: x.isNotNull()))
    middle = lambda shift: F.get(known, F.floor((F.size(known) - shift) / 2).cast("int"))
    return F.when(F.size(known) > 0, (middle(1) + middle(0)) / 2)


def unusual_category_months(performance: DataFrame, reach: int = 6, limit: float = 3.5) -> DataFrame:
    """Months in which a category sold more or less than its trend and season suggest.

    ``performance`` has one row per ``category_name`` and ``month_start``
    without gaps, and its ``gmv``. The trend is the median of the months up to
    ``reach`` before and after, the season the median ratio to it in the
    months of one name. ``score`` measures what is left in units of the
    category's usual deviation, so a peak that returns every December is not
    unusual, and neither prices nor single outliers shift the scale.
    """
    category = Window.partitionBy("category_name")
    near = category.orderBy("month_start").rowsBetween(-reach, reach)
    value = F.col("gmv").cast("double")
    level = performance.select("category_name", "month_start", "gmv", _median(F.collect_list(value).over(near)).alias("level"))
    ratio = level.withColumn("ratio", F.try_divide(value, "level"))
    season = ratio.withColumn("season", _median(F.collect_list("ratio").over(Window.partitionBy("category_name", F.month("month_start")))))
    left = season.withColumn("residual", F.col("ratio") - F.col("season"))
    usual = left.withColumn("usual", _median(F.collect_list(F.when(F.col("residual") != 0, F.abs("residual"))).over(category)))
    score = F.round(F.lit(0.6745) * F.col("residual") / F.col("usual"), 4)
    return usual.select("category_name", "month_start", "gmv", (F.col("level") * F.col("season")).alias("expected_gmv"), score.alias("score"),
                        F.coalesce(F.abs(score) > limit, F.lit(False)).alias("is_unusual"))


def gmv_change_drivers(fct_order_items: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Why GMV changed against the month before: more orders, larger baskets, other prices or another mix of categories.

    The effects add up to ``gmv_change`` but for rounding. They are NULL if
    either month had no sales. The first month has no row, a later one without
    sales has. Lines of unknown orders have no month and don't count.

    Months and their categories are summed in one pass over the lines.
    """
    bought = "order_purchase_timestamp"
    lines = (fct_order_items.where(F.col(bought).isNotNull()).select("order_id", "product_key", "price", month_start(bought).alias("month"))
             .join(category_of(dim_products), "product_key", "left").withColumn("category", F.coalesce("category_name", F.lit(UNCATEGORIZED))))
    sums = lines.groupingSets([["month"], ["month", "category"]], "month", "category").agg(
        (F.grouping("category") == 1).alias("is_total"), F.coalesce(F.sum("price"), F.lit(0)).alias("gmv"), F.count("*").alias("lines"),
        F.count_distinct("order_id").alias("orders"))
    series = Window.partitionBy("is_total", "category").orderBy("month")
    pairs = sums.withColumns({f"last_{name}": F.lag(name).over(series) for name in ("month", "gmv", "lines", "orders")}).where("last_month IS NOT NULL")
    follows = F.col("last_month") == F.add_months("month", -1)
    price, last_price = F.col("gmv").cast("double") / F.col("lines"), F.col("last_gmv").cast("double") / F.col("last_lines")
    of_total = lambda name: F.max(F.when(F.col("is_total"), F.col(name))).alias(name)
    months = pairs.groupBy("month").agg(
        *(of_total(name) for name in ("gmv", "lines", "orders", "last_month", "last_gmv", "last_lines", "last_orders")),
        F.coalesce(F.sum(F.when(~F.col("is_total") & follows, F.col("lines") * (price - last_price))), F.lit(0.0)).alias("price_effect"))

    # A month without sales appears between its neighbours.
    every = months.withColumn("month_start", F.explode(F.sequence(F.add_months("last_month", 1), F.col("month"), F.expr("INTERVAL 1 MONTH"))))
    now = F.when(F.col("month_start") == F.col("month"), F.col("gmv")).otherwise(0)
    before = F.when(F.col("month_start") == F.add_months("last_month", 1), F.col("last_gmv")).otherwise(0)
    last_gmv = F.col("last_gmv").cast("double")
    orders = (F.col("orders") - F.col("last_orders")) * last_gmv / F.col("last_orders")
    basket = (F.col("lines") / F.col("orders") - F.col("last_lines") / F.col("last_orders")) * F.col("orders") * last_gmv / F.col("last_lines")
    change = every.select("month_start", to_money(now - before).alias("gmv_change"), follows.alias("follows"), orders.alias("orders_effect"),
                          basket.alias("basket_effect"), "price_effect")
    mix = F.col("gmv_change").cast("double") - F.col("orders_effect") - F.col("basket_effect") - F.col("price_effect")
    effects = {"orders_effect": F.col("orders_effect"), "basket_effect": F.col("basket_effect"), "mix_effect": mix, "price_effect": F.col("price_effect")}
    return change.select("month_start", "gmv_change", *(F.when(F.col("follows"), F.round(effect, 2)).alias(name) for name, effect in effects.items()))


def order_backlog(orders: DataFrame, unit: str = "day", start: date | None = None, end: date | None = None) -> DataFrame:
    """Orders waiting at each stage at the end of every ``unit`` (day, week or month) from ``start`` to before ``end``.

    By default the whole time of the purchases. An order is in the furthest
    stage that it has a time for, even if times of earlier stages are missing
    or later ones precede it. Canceled and unavailable orders, and delivered
    ones without a delivery time, are left out: nothing says when they closed.

    Each order enters and leaves a stage once. These moves are counted per
    period and added up over time, so the work does not grow with how long
    orders wait.
    """
    bounds = orders.agg(F.to_date(F.min("order_purchase_timestamp")).alias("lo"), F.date_add(F.to_date(F.max("order_purchase_timestamp")), 1).alias("hi"))
    if start is None or end is None:
        found = bounds.first()
        start, end = start or found.lo or date.today(), end or found.hi or date.today()  # without purchases there is no period
    bought, approved, sent, arrived, due = (F.col(name) for name in (
        "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"))
    never = F.lit("9999-12-31").cast("timestamp_ntz")
    leaves = lambda *times: F.least(never, *times)
    stays = {"awaiting_approval": (bought, leaves(approved, sent, arrived)), "awaiting_dispatch": (F.greatest(bought, approved), leaves(sent, arrived)),
             "in_transit": (F.greatest(bought, sent), leaves(arrived)), "overdue": (F.greatest(bought, due), leaves(arrived))}
    needs = {"awaiting_dispatch": approved, "in_transit": sent, "overdue": due}
    moves = F.array(*(F.struct(F.lit(stage).alias("stage"), at.alias("at"), F.when(needs.get(stage, bought).isNotNull() & (enters < exits), change).otherwise(0).alias("change"))
                      for stage, (enters, exits) in stays.items() for at, change in ((enters, 1), (exits, -1))))
    closed = F.coalesce(F.col("order_status"), F.lit("")).isin("canceled", "unavailable") | (F.coalesce(F.col("order_status") == "delivered", F.lit(False)) & arrived.isNull())
    if unit == "month" and start.day > 28:
        raise ValueError("months must start on a day that every month has")
    day = F.greatest(F.lit(start), F.to_date("m.at"))
    days = F.date_diff(day, F.lit(start))
    months = 12 * (F.year(day) - start.year) + F.month(day) - start.month - F.when(F.dayofmonth(day) < start.day, 1).otherwise(0)
    period = {"day": day, "week": F.date_sub(day, days % 7), "month": F.add_months(F.lit(start), months)}[unit]
    move = orders.where(~closed & bought.isNotNull()).select(F.explode(moves).alias("m")).where((F.col("m.change") != 0) & (F.col("m.at") < F.lit(end).cast("timestamp_ntz")))
    counts = move.groupBy(period.alias("period_start")).agg(*(F.sum(F.when(F.col("m.stage") == stage, F.col("m.change")).otherwise(0)).alias(stage) for stage in stays))
    spine = date_spine(orders.sparkSession, unit, start, end, "period_start")
    so_far = Window.orderBy("period_start")  # one row per period
    return spine.join(counts, "period_start", "left").select(
        "period_start", *(F.coalesce(F.sum(stage).over(so_far), F.lit(0)).alias(stage) for stage in stays))
