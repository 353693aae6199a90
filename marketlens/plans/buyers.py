"""How often and how soon buyers return."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import month_start


def customer_months(fct_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Who bought in which month: ``customer_key``, ``customer_state``, ``month_start`` and ``months_since``.

    ``months_since`` counts the months since the person's last month with a
    purchase before, null in the first. Stored once, this table answers any
    question about returning buyers: somebody returns within n months exactly
    if it is n or less.
    """
    months = (fct_orders.select("customer_key", month_start("order_purchase_timestamp").alias("month_start"))
              .where("customer_key IS NOT NULL AND month_start IS NOT NULL").distinct())
    before = F.lag("month_start").over(Window.partitionBy("customer_key").orderBy("month_start"))
    since = F.months_between("month_start", before).cast("int")
    return (months.withColumn("months_since", since).join(dim_customers.select("customer_key", "customer_state"), "customer_key", "left")
            .select("customer_key", "customer_state", "month_start", "months_since"))


def group_retention(months: DataFrame, longest: int = 12, states: Collection[str] | None = None) -> DataFrame:
    """Share of each month's buyers who also bought in one of the 1 to ``longest`` months before.

    ``months`` is what ``customer_months`` returns, or the part of it that
    belongs to any group of persons. One row per month, look-back and state,
    and one with a null state for all persons together; with ``states``, only
    persons of these are counted.
    """
    chosen = months if states is None else months.where(F.col("customer_state").isin(list(states)))
    counts = chosen.groupBy("month_start", F.col("customer_state").alias("state"), "months_since").agg(F.count("*").alias("n"))
    both = counts.select("month_start", F.explode(F.array(F.struct(F.lit(True).alias("everybody"), F.lit(None).cast("string").alias("state")),
                                                          F.struct(F.lit(False).alias("everybody"), F.col("state")))).alias("g"), "months_since", "n")
    rows = both.where("g.everybody OR g.state IS NOT NULL").withColumn("look_back", F.explode(F.sequence(F.lit(1), F.lit(longest))))
    found = rows.groupBy("month_start", F.col("g.state").alias("customer_state"), F.col("look_back").cast("bigint").alias("look_back")).agg(
        F.sum("n").alias("active_customers"), F.coalesce(F.sum(F.when(F.col("months_since") <= F.col("look_back"), F.col("n"))), F.lit(0)).alias("returning_customers"))
    return found.withColumn("retention_rate", F.col("returning_customers").cast("double") / F.col("active_customers"))


def time_to_next_purchase(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of how long buyers wait between one purchase and the next.

    The wait after a person's last purchase is still open and counts for as
    long as it has lasted until the latest purchase date of all. One row per
    number of the purchase that started the wait and length at which waits
    ended: waits ``at_risk`` (that lasted so long at least), ``returned``
    (ended then) and ``share_waiting`` (longer than that).

    Purchases are first counted per person and day, so that a person has at
    most one row per day, however much they buy.
    """
    pairs = orders.select("customer_id", F.to_date("order_purchase_timestamp").alias("day")).join(
        customers.select("customer_id", F.col("customer_unique_id").alias("person")), "customer_id").where("person IS NOT NULL AND day IS NOT NULL")
    days = pairs.groupBy("person", "day").agg(F.count("*").alias("n"))
    person = Window.partitionBy("person").orderBy("day")
    last = pairs.select(F.max("day")).scalar()
    waits = days.select("n", (F.sum("n").over(person) - F.col("n")).alias("earlier"), F.lead("day").over(person).isNotNull().alias("ended"),
                        F.date_diff(F.coalesce(F.lead("day").over(person), last), "day").alias("days"))
    # All purchases of a day but its last are followed by another on the same day. Two steps keep the arrays short.
    blocks = waits.withColumn("from", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1, F.lit(1000).cast("bigint"))))
    each = blocks.withColumn("i", F.explode(F.sequence(F.col("from") + 1, F.least("n", F.col("from") + 1000))))
    same_day = F.col("i") < F.col("n")
    counts = each.select((F.col("earlier") + F.col("i")).alias("purchase_number"), F.when(same_day, 0).otherwise(F.col("days")).cast("bigint").alias("days"),
                         (same_day | F.col("ended")).alias("ended")).groupBy("purchase_number", "days").agg(
        F.count("*").alias("waits"), F.count_if("ended").alias("returned"))
    number = Window.partitionBy("purchase_number")
    risk = counts.withColumn("at_risk", F.sum("waits").over(number.orderBy(F.desc("days")))).where("returned > 0")
    # A product as a sum of logarithms; the last wait of a number can end it at exactly 0.
    share = F.when(F.col("returned") == F.col("at_risk"), 0.0).otherwise(F.exp(F.sum(F.log1p(-F.col("returned") / F.col("at_risk"))).over(number.orderBy("days"))))
    return risk.select("purchase_number", "days", "at_risk", "returned", share.alias("share_waiting"))
