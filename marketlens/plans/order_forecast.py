"""Weekly orders to expect in every buyer state."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

YEAR = 52


def expected_weeks(sold: Mapping[int, int], ahead: int, recent: int) -> list[float]:
    """Orders to expect in the next ``ahead`` weeks, by those of past weeks (-1 is the last one).

    The mean of the ``recent`` last weeks is scaled as the same weeks of
    earlier years stood to the weeks before them, on average over the years
    that the history covers. That takes in both the season and the growth.
    """
    def level(years: int) -> float:
        return sum(sold.get(-YEAR * years - back, 0) for back in range(1, recent + 1)) / recent

    first = min(sold, default=0)
    years = [year for year in range(1, -first // YEAR + 1) if first < -YEAR * year - recent and level(year)]
    season = lambda week: sum(sold.get(week % YEAR - YEAR * year, 0) / level(year) for year in years) / len(years) if years else 1.0
    return [level(0) * season(week) for week in range(ahead)]


def order_forecast(orders: DataFrame, customers: DataFrame, cut: date, ahead: int = 13, recent: int = 13) -> DataFrame:
    """``expected_orders`` of every buyer state in each of the ``ahead`` weeks from ``cut`` on, by the orders before it.

    Season and growth are taken from all states together, as single ones sell
    too little to tell them from chance; each gets its share of the last
    year's orders. Orders count whatever their status, those of unknown
    buyers or states do not. Only one number a week reaches the driver.
    """
    bought = F.col("order_purchase_timestamp")
    week = F.floor(F.date_diff(F.to_date(bought), F.lit(cut)) / 7)
    states = customers.where("customer_state IS NOT NULL").select("customer_id", "customer_state")
    counts = (orders.where(bought < F.lit(cut).cast("timestamp_ntz")).select("customer_id", week.alias("week"))
              .join(states, "customer_id").groupBy("customer_state", "week").agg(F.count("*").alias("n")))
    sold = {row["week"]: row["n"] for row in counts.groupBy("week").agg(F.sum("n").alias("n")).collect()}
    last_year = sum(n for past, n in sold.items() if past >= -YEAR)
    weeks = F.array(*(F.struct(F.lit(cut + timedelta(weeks=i)).alias("week_start"), F.lit(expected / max(last_year, 1)).alias("part"))
                      for i, expected in enumerate(expected_weeks(sold, ahead, recent))))
    of_state = counts.groupBy("customer_state").agg(F.sum(F.when(F.col("week") >= -YEAR, F.col("n")).otherwise(0)).alias("n"))
    return of_state.select("customer_state", "n", F.inline(weeks)).select("customer_state", "week_start", (F.col("n") * F.col("part")).alias("expected_orders"))
