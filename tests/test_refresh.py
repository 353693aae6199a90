"""A refreshed warehouse equals one built anew, and a refresh touches only what its batch can change."""

from __future__ import annotations

import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from marketlens.plans import refresh
from marketlens.plans.refresh import FACTS, REFRESHED, Batch, refresh_warehouse, refreshed_table
from marketlens.plans.warehouse import Warehouse
from marketlens.sources.parts import PART, PartedTable
from marketlens.sources.tables import Sources
from tests.conftest import data_dir
from tests.helpers import customer, item, order, table

ORDER_TABLES = ("shop_orders", "order_items", "order_payments", "order_reviews")


def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _split(raw, chosen):
    """The raw tables without the orders for which ``chosen`` holds, and with these only."""
    new = raw.table("shop_orders").where(chosen)
    whole = {name: raw.table(name) for name in ("products", "sellers", "category_translation")}
    return [Batch(raw.spark, whole | {name: raw.table(name).join(new.select("order_id"), "order_id", how) for name in ORDER_TABLES}
                  | {"customers": raw.table("customers").join(new.select("customer_id"), "customer_id", how)}) for how in ("left_anti", "left_semi")]


def _assert_built_anew(spark, folder, raw):
    built = Warehouse(raw)
    for name in REFRESHED:
        found, wanted = refreshed_table(spark, folder, name), getattr(built, name)
        assert found.columns == wanted.columns
        assert found.exceptAll(wanted).count() == wanted.exceptAll(found).count() == 0, name


def _versions(spark, folder):
    return {name: PartedTable(spark, f"{folder}/{name}").parts() for name in REFRESHED}


def test_late_orders_renew_few_months_and_a_stop_is_made_good(spark, monkeypatch):
    raw, folder = Sources(spark, data_dir("sf0.001")), _folder()
    late = F.col("order_purchase_timestamp").between(datetime(2023, 5, 1), datetime(2023, 5, 31)) & (F.col("order_id") < "8")
    old, new = _split(raw, late)
    refresh_warehouse(spark, folder, old)
    _assert_built_anew(spark, folder, old)
    before = _versions(spark, folder)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(refresh.marts, "mart_executive_summary", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh_warehouse(spark, folder, new)
    refresh_warehouse(spark, folder, new)
    _assert_built_anew(spark, folder, raw)
    after = _versions(spark, folder)
    changed = {name: {part for part in after[name] if after[name][part] != before[name].get(part)} for name in REFRESHED}
    assert all(changed[name] == {"m2023-05"} for name in FACTS)
    assert changed["mart_executive_summary"] == {"m2023-05", "m2023-06", "m2023-07", "m2023-08"}
    assert changed["mart_product_performance"] == {"m2023-05", "m2023-06"}
    assert not any(refresh_warehouse(spark, folder, new).values()) and _versions(spark, folder) == after


def _small(spark, orders, items, customers):
    names = ("order_payments", "order_reviews", "products", "sellers", "category_translation")
    return Batch(spark, {"shop_orders": table(spark, "shop_orders", orders), "order_items": table(spark, "order_items", items),
                         "customers": table(spark, "customers", customers)} | {name: table(spark, name, []) for name in names})


def test_batches_before_and_behind_the_stored_months(spark):
    """Empty months in between appear, a line that came before its order finds its month, and a changed order is replaced."""
    orders = [order("o1", "c1", "2024-03-05 10:00:00"), order("o2", "c2", "2023-12-31 23:59:59"), order("o3", "c3", "2024-06-01 00:00:00")]
    customers = [customer(f"c{i}", "one person", city=f"city {i}") for i in (1, 2, 3)]
    items = [item("o1", 1), item("o1", 2), item("o2", 1, price="7.00"), item("o3", 1)]
    folder = _folder()
    refresh_warehouse(spark, folder, _small(spark, [], [], []))
    refresh_warehouse(spark, folder, _small(spark, orders[:1], [*items[:2], items[3]], customers[:1]))
    assert "none" in PartedTable(spark, f"{folder}/fct_order_items").parts()
    refresh_warehouse(spark, folder, _small(spark, orders[1:], items[2:], customers[1:]))
    _assert_built_anew(spark, folder, _small(spark, orders, items, customers))
    refresh_warehouse(spark, folder, _small(spark, orders[:1], items[:1], customers[:1]))
    _assert_built_anew(spark, folder, _small(spark, orders, [items[0], *items[2:]], customers))


def test_a_small_batch_rewrites_few_parts(spark):
    stored = PartedTable(spark, _folder())
    rows = spark.range(1000).select("id", F.lit("old").alias("state"), F.concat(F.lit("b"), (F.col("id") % 50).cast("string")).alias(PART))
    stored.fold(rows, ["id"])
    few = rows.where("id < 10").withColumn("state", F.lit("new"))
    assert stored.fold(few, ["id"]) == sorted(f"b{i}" for i in range(10)) and stored.fold(few, ["id"]) == []
    assert {(row.state, row["count"]) for row in stored.read().groupBy("state").count().collect()} == {("new", 10), ("old", 990)}
    assert sorted(stored.parts().values()) == [1] * 40 + [2] * 10 and stored.read(["b3"]).count() == 20


def test_an_unfinished_write_is_not_seen(spark):
    stored = PartedTable(spark, _folder())
    assert stored.read() is None and stored.parts() == {}
    rows = spark.createDataFrame([(1, "b1")], f"id long, {PART} string")
    stored.replace(rows, ["b1"])
    rows.withColumn("id", F.lit(2)).write.partitionBy(PART).parquet(f"{stored.folder}/data/v=00000002")  # data without a manifest
    assert [row.id for row in stored.read().collect()] == [1]
    stored.replace(rows.where("false"), ["b1"])
    assert stored.read().collect() == [] and stored.read().columns == ["id", PART]
    with pytest.raises(ValueError, match="other parts"):
        stored.replace(rows, ["b2"])


def test_a_first_write_makes_no_copy_of_the_rows(spark, tmp_path, monkeypatch):
    def copied(table):
        raise AssertionError("rows were stored twice")
    monkeypatch.setattr("marketlens.sources.parts.landed", copied)
    table = PartedTable(spark, str(tmp_path / "t"))
    assert table.fold(spark.createDataFrame([(1, "a"), (2, "b")], "k int, part string"), ["k"], also=["c"]) == ["a", "b", "c"]
    assert {tuple(row) for row in table.read().collect()} == {(1, "a"), (2, "b")}
