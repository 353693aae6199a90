"""Approximate aggregates for very large volumes: distinct counts, quantiles, heavy hitters.

All of them aggregate partially on the map side with bounded state per group
(a HyperLogLog++ sketch, a quantile summary, a counter), so one hot group
never gathers its rows in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, by: Sequence[str], col: str, rsd: float = 0.01,
                    name: str = "est_distinct") -> DataFrame:
    """HyperLogLog++ estimate of distinct ``col`` per group; ``rsd`` is the relative standard deviation."""
    return df.groupBy(*by).agg(F.approx_count_distinct(col, rsd).cast("double").alias(name))


def approx_quantiles(df: DataFrame, by: Sequence[str], col: str, probabilities: Sequence[float],
                     names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Quantiles per group whose rank error is at most 1 / ``accuracy`` of the group's rows.

    Each returned value is a value of the group. Adds the exact count of
    non-NULL values as ``lines``.
    """
    q = F.percentile_approx(F.col(col).cast("double"), list(probabilities), accuracy)
    out = df.where(F.col(col).isNotNull()).groupBy(*by).agg(F.count("*").alias("lines"), q.alias("_q"))
    return out.select(*by, F.col("lines").cast("bigint").alias("lines"),
                      *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, col: str, min_share: float) -> DataFrame:
    """Values holding at least ``min_share`` of the non-NULL rows, with counts and shares.

    Counting per value is a partial aggregation (one counter per value per
    task), and the total enters as a scalar subquery, so the result is exact
    at the cost of one pass; hot values cost nothing extra.
    """
    present = df.where(F.col(col).isNotNull())
    total = present.select(F.count("*")).scalar()
    counts = present.groupBy(col).agg(F.count("*").alias("_n"))
    return counts.where(F.col("_n") >= F.lit(min_share) * total).select(
        col, F.col("_n").cast("double").alias("est_lines"),
        (F.col("_n").cast("double") / total.cast("double")).alias("est_share"))
