"""Differences between two loads, and the reasons why sales changed from month to month."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from marketlens.plans.load_changes import changed_keys, load_changes
from marketlens.plans.refresh import Batch
from marketlens.plans.trends import gmv_change_drivers
from marketlens.sources.tables import Sources
from tests.conftest import data_dir
from tests.helpers import money, ts

ROW = "id string, part int, name string, size int"


def _changes(spark, old, new):
    found = changed_keys(spark.createDataFrame(old, ROW), spark.createDataFrame(new, ROW), ["id", "part"])
    return {row.row_key: (row.change, row.changed_columns) for row in found.collect()}


def test_added_removed_and_corrected_rows(spark):
    old = [("a", 1, "x", 1), ("a", 2, "x", 1), ("b", 1, None, 1), ("c", 1, "x", None), ("d", 1, "x", 1), (None, 1, "x", 1), ("e", 1, "", 1)]
    new = [("a", 1, "x", 1), ("a", 1, "x", 1), ("b", 1, None, 1), ("c", 1, "X", 0), ("d", 1, "x ", 1), (None, 1, "x", 2), ("e", 1, None, 1), ("f", 1, "x", 1)]
    assert _changes(spark, old, new) == {"a|2": ("removed", None), "c|1": ("changed", "name,size"), "d|1": ("changed", "name"), "|1": ("changed", "size"),
                                         "e|1": ("changed", "name"), "f|1": ("added", None)}
    assert _changes(spark, old, old[::-1] * 2) == {} and _changes(spark, [], []) == {}


def test_keys_with_several_rows(spark):
    """Rows that both loads have are set aside, and the middle one of three values is compared as well."""
    old = [("a", 1, "x", 1), ("a", 1, "y", 2), ("b", 1, "x", 1), ("b", 1, "x", 5), ("b", 1, "x", 9), ("c", 1, "x", 1), ("c", 1, "y", 2)]
    new = [("a", 1, "x", 1), ("a", 1, "y", 3), ("b", 1, "x", 1), ("b", 1, "x", 6), ("b", 1, "x", 9), ("c", 1, "x", 2), ("c", 1, "y", 1)]
    assert _changes(spark, old, new) == {"a|1": ("changed", "size"), "b|1": ("changed", "size"), "c|1": ("changed", "")}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_changes_of_whole_loads(spark, scale):
    raw = Sources(spark, data_dir(scale))
    assert load_changes(raw, raw).isEmpty()
    lines = raw.table("order_items")
    chosen = F.col("order_id") < "8"
    old, new = (Batch(spark, {"order_items": table}) for table in (lines, lines.where(chosen)))
    found = load_changes(old, new, {"order_items": ("order_id", "order_item_id")})
    wanted = {f"{row.order_id or ''}|{'' if row.order_item_id is None else row.order_item_id}" for row in lines.where(~F.coalesce(chosen, F.lit(False))).collect()}
    assert {row.row_key for row in found.collect()} == wanted and {row.change for row in found.collect()} == {"removed"}


def test_effects_add_up_and_quiet_months_have_none(spark):
    """February sells one order more, and toys cost 2 more; nothing is sold in March and April."""
    sold = [("o1", "t", "10.00", 1), ("o1", "b", "20.00", 1), ("o2", "t", "12.00", 2), ("o2", "b", "20.00", 2), ("o3", "t", "12.00", 2), ("o4", None, "5.00", 5),
            ("lost", "t", "99.00", None)]
    lines = spark.createDataFrame([(order, product, money(price), month and ts(f"2024-0{month}-15 00:00:00")) for order, product, price, month in sold],
                                  "order_id string, product_key string, price decimal(18,2), order_purchase_timestamp timestamp_ntz")
    products = spark.createDataFrame([("t", "toys"), ("b", "books")], "product_key string, product_category_name_english string")
    found = {row.month_start: tuple(row)[1:] for row in gmv_change_drivers(lines, products).collect()}
    # 1 order more at 30; 1.5 lines an order, not 2, at 15 a line; 2 toys at 2 more; the rest is the mix.
    assert found == {date(2024, 2, 1): (money("14.00"), 30.0, -15.0, -5.0, 4.0), date(2024, 3, 1): (money("-44.00"), None, None, None, None),
                     date(2024, 4, 1): (money("0.00"), None, None, None, None), date(2024, 5, 1): (money("5.00"), None, None, None, None)}
