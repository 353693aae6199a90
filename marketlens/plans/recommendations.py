"""Products that the same people buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import checkpointed

BLOCK = 100
COUNTERS = 1 << 20


def baskets(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct (person, product) over all orders with a buyer row."""
    buyers = orders.select("order_id", "customer_id").join(customers.select("customer_id", F.col("customer_unique_id").alias("person")), "customer_id")
    lines = items.select("order_id", F.col("product_id").alias("product")).join(buyers, "order_id")
    return lines.where("person IS NOT NULL AND product IS NOT NULL").select("person", "product").distinct()


def product_pairs(bought: DataFrame, block: int = BLOCK) -> DataFrame:
    """Every pair (product_a < product_b) of each person of ``bought``, one row per person and pair.

    A person's products are dealt into blocks of about ``block``, and each two
    blocks meet in a row of their own. So the pairs of somebody who bought very
    many products come from many tasks, and no row holds more than two blocks.
    """
    blocks = bought.groupBy("person").agg(F.ceil(F.count("*") / block).alias("blocks")).where(F.col("blocks") > 1)
    own = F.pmod(F.xxhash64("product"), F.coalesce("blocks", F.lit(1)))
    dealt = (bought.join(blocks, "person", "left").select("person", "product", own.alias("own"), F.coalesce("blocks", F.lit(1)).alias("blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    low, high = F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    met = dealt.groupBy("person", low, high).agg(F.collect_list(F.when(F.col("own") == F.least("own", "other"), F.col("product"))).alias("left"),
                                                 F.collect_list(F.when(F.col("own") == F.greatest("own", "other"), F.col("product"))).alias("right"))
    pairs = met.select("low", "high", "right", F.explode("left").alias("x")).select("low", "high", "x", F.explode("right").alias("y"))
    return pairs.where("low < high OR x < y").select(F.least("x", "y").alias("product_a"), F.greatest("x", "y").alias("product_b"))


def products_bought_together(items: DataFrame, orders: DataFrame, customers: DataFrame, min_buyers: int = 2) -> DataFrame:
    """Pairs of products that at least ``min_buyers`` people both bought, in one order or several.

    ``buyers`` bought both, ``buyers_a`` and ``buyers_b`` each one; ``lift``
    says how many times more people bought both than if the two purchases had
    nothing to do with each other. All orders count, whatever their status.

    Most pairs are bought by one person only. Products with too few buyers go
    first. Then every pair is counted under its hash, in a fixed number of
    counters that each task adds up by itself, and only pairs whose counter
    reaches ``min_buyers`` are shuffled and counted exactly.
    """
    bought = checkpointed(baskets(items, orders, customers))
    people = bought.select(F.count_distinct("person")).scalar()
    popular = checkpointed(bought.groupBy("product").agg(F.count("*").alias("buyers")).where(F.col("buyers") >= min_buyers))
    pairs = product_pairs(bought.join(popular.select("product"), "product", "left_semi")).withColumn(
        "counter", F.pmod(F.xxhash64("product_a", "product_b"), F.lit(COUNTERS)))
    frequent = pairs.groupBy("counter").count().where(F.col("count") >= min_buyers).select("counter")  # COUNTERS rows at most
    exact = (pairs.join(F.broadcast(frequent), "counter", "left_semi").groupBy("product_a", "product_b").agg(F.count("*").alias("buyers"))
             .where(F.col("buyers") >= min_buyers))
    for side in "ab":
        exact = exact.join(popular.select(F.col("product").alias(f"product_{side}"), F.col("buyers").alias(f"buyers_{side}")), f"product_{side}")
    lift = (F.col("buyers") * people).cast("double") / (F.col("buyers_a") * F.col("buyers_b"))
    return exact.select("product_a", "product_b", "buyers", "buyers_a", "buyers_b", lift.alias("lift"))
