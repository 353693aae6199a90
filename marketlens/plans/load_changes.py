"""What differs between two loads of the raw tables, by key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.sources.tables import Sources

# Columns that tell a table's rows apart; none named: the first column does.
KEYS: dict[str, tuple[str, ...]] = {
    "shop_orders": (),
    "customers": (),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id", "order_id"),
    "products": (),
    "sellers": (),
    "category_translation": (),
}


def changed_keys(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key whose rows differ: ``row_key``, ``change`` and ``changed_columns``.

    Nulls equal each other, and neither order nor repetition of rows counts.
    If a key has several rows, those that both loads have are set aside, and
    the values of the others are compared column by column. If these have the
    same values in other combinations, ``changed_columns`` is empty.

    Only counts and extremes are kept per key, so that a key may have any number of rows.
    """
    sides = old.withColumn("_side", F.lit(0)).unionByName(new.withColumn("_side", F.lit(1)))
    rows = sides.groupBy(*old.columns).agg(F.min("_side").alias("_first"), F.max("_side").alias("_last"))
    only_old, only_new = F.col("_last") == 0, F.col("_first") == 1

    def differs(name: str) -> Column:
        before, after = F.when(only_old, F.col(name)), F.when(only_new, F.col(name))
        value = F.xxhash64(name).cast("decimal(20,0)")
        balance = F.sum(F.when(only_old, value).when(only_new, -value).otherwise(0))
        return ~(F.min(before).eqNullSafe(F.min(after)) & F.max(before).eqNullSafe(F.max(after)) & (balance == 0))

    others = [name for name in old.columns if name not in keys]
    compared = rows.groupBy(*keys).agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.bool_or(only_old | only_new).alias("_differs"),
        F.concat_ws(",", *(F.when(differs(name), F.lit(name)) for name in others)).alias("_names"))
    change = F.when(only_new, "added").when(only_old, "removed").otherwise("changed")
    return compared.where("_differs").select(
        F.concat_ws("|", *(F.coalesce(F.col(key).cast("string"), F.lit("")) for key in keys)).alias("row_key"),
        change.alias("change"), F.when(change == "changed", F.col("_names")).alias("changed_columns"))


def load_changes(old: Sources, new: Sources, keys: Mapping[str, Sequence[str]] = KEYS) -> DataFrame:
    """Rows added, removed and corrected between two loads, for every table in ``keys``.

    Feeds refreshes with what is new and reveals corrections that nobody announced.
    """
    found = [changed_keys(old.table(name), new.table(name), key or new.table(name).columns[:1]).select(F.lit(name).alias("table_name"), "*")
             for name, key in keys.items()]
    return reduce(DataFrame.unionAll, found)
