"""Hand-worked cases for the semantic traps of the marts and core tables (made-up rows)."""

from __future__ import annotations

import hashlib
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.plans import core, marts, staging
from marketlens.plans.dashboard import catalog_scorecard
from tests.helpers import customer, item, order, table


def _core(spark, orders, items, customers, reviews=(), products=(), sellers=()):
    o = staging.staged("stg_orders", table(spark, "shop_orders", list(orders)))
    i = staging.staged("stg_order_items", table(spark, "order_items", list(items)))
    c = staging.staged("stg_customers", table(spark, "customers", list(customers)))
    r = staging.staged("stg_order_reviews", table(spark, "order_reviews", list(reviews)))
    p = staging.staged("stg_products", table(spark, "products", list(products)))
    s = staging.staged("stg_sellers", table(spark, "sellers", list(sellers)))
    t = staging.staged("stg_category_translation", table(spark, "category_translation", [("cat_a", "Alpha")]))
    fo = core.fct_orders(i, o, c)
    return dict(o=o, i=i, c=c, r=r, p=p, s=s, t=t, fo=fo,
                fi=core.fct_order_items(i, o, c, p, s), fr=core.fct_reviews(r, i),
                dc=core.dim_customers(c, o), dp=core.dim_products(p, t))


def test_growth_after_an_empty_month(spark):
    orders = [order("o1", "c1", "2024-01-05 10:00:00"), order("o3", "c3", "2024-03-05 10:00:00")]
    items = [item("o1", 1, price="100.00"), item("o3", 1, price="50.00")]
    custs = [customer("c1", "u1"), customer("c3", "u3")]
    t = _core(spark, orders, items, custs)
    rows = marts.mart_executive_summary(t["fo"], t["fi"], t["fr"]).orderBy("month_start").collect()
    assert [r.month_start for r in rows] == [date(2024, 1, 1), date(2024, 2, 1), date(2024, 3, 1)]
    assert [r.gmv_growth_mom for r in rows] == [None, -1.0, None]
    feb = rows[1]
    assert feb.orders_count == 0 and feb.gmv == 0 and feb.aov is None and feb.cancelled_rate is None


def test_retention_looks_back_three_months(spark):
    orders = [order("a1", "ca1", "2024-01-10 00:00:00"), order("a2", "ca2", "2024-04-10 00:00:00"),
              order("b1", "cb1", "2024-01-10 00:00:00"), order("b2", "cb2", "2024-05-10 00:00:00")]
    items = [item(o, 1) for o in ("a1", "a2", "b1", "b2")]
    custs = [customer("ca1", "A"), customer("ca2", "A"), customer("cb1", "B"), customer("cb2", "B")]
    t = _core(spark, orders, items, custs)
    got = {r.month_start: (r.active_customers, r.returning_customers) for r in marts.monthly_retention(t["fo"]).collect()}
    assert got[date(2024, 4, 1)] == (1, 1)
    assert got[date(2024, 5, 1)] == (1, 0)


def test_delay_hours_cut_toward_zero_and_on_time_rate(spark):
    est = "2024-01-10 00:00:00"
    orders = [order("o1", "c1", "2024-01-01 00:00:00", delivered="2024-01-10 00:59:00", estimate=est),
              order("o2", "c2", "2024-01-01 00:00:00", delivered="2024-01-10 01:00:00", estimate=est),
              order("o3", "c3", "2024-01-01 00:00:00", delivered="2024-01-09 22:30:00", estimate=est),
              order("o4", "c4", "2024-01-01 00:00:00", status="shipped", estimate=est)]
    items = [item(o, 1) for o in ("o1", "o2", "o3", "o4")]
    t = _core(spark, orders, items, [customer(f"c{k}", f"u{k}") for k in range(1, 5)])
    delays = {r.order_id: r.delay_delivery_hours for r in t["fo"].collect()}
    assert delays == {"o1": 0, "o2": 1, "o3": -1, "o4": None}
    row = marts.mart_executive_summary(t["fo"], t["fi"], t["fr"]).collect()[0]
    assert row.on_time_rate == 0.6667


def test_rounding_is_half_away_from_zero_on_exact_ties(spark):
    # 41 / 40 = 1.025 exactly; binary floating point would round it down.
    reviews = [("r%d" % k, "o1", "1" if k < 19 else "2", "", "", "2024-01-02 00:00:00", "2024-01-02 00:00:00")
               for k in range(40)]
    t = _core(spark, [order("o1", "c1", "2024-01-01 00:00:00")], [item("o1", 1)], [customer("c1", "u1")], reviews)
    assert sum(int(r[2]) for r in reviews) == 61  # 61 / 40 = 1.525
    row = marts.mart_executive_summary(t["fo"], t["fi"], t["fr"]).collect()[0]
    assert row.avg_review_score == 1.53


def test_order_without_lines_gives_null_keys(spark):
    orders = [order("o1", "c1", "2024-01-01 00:00:00"), order("o2", "c1", "2024-01-02 00:00:00")]
    t = _core(spark, orders, [item("o1", 1)], [customer("c1", "u1")],
              reviews=[("r1", "o2", "5", "", "", "2024-01-03 00:00:00", "2024-01-03 00:00:00")])
    assert [r.order_id for r in t["fo"].collect()] == ["o1"]
    assert t["fr"].collect()[0].order_key is None


def test_unknown_parents_give_null_keys_and_keep_the_line(spark):
    t = _core(spark, [order("o1", "c9", "2024-01-01 00:00:00")], [item("o1", 1, pid="nope", sid="nope")], [],
              products=[("p1", "cat_a", 10, 100, 3, 1, 1, 1, 1)], sellers=[("s1", "01000", "x", "SP")])
    row = t["fi"].collect()[0]
    assert (row.customer_key, row.product_key, row.seller_key) == (None, None, None)
    perf = marts.mart_product_performance(t["fi"], t["fo"], t["dp"]).collect()
    assert {r.category_name for r in perf} == {"Alpha"}  # the unknown product's line falls outside the spine


def test_latest_address_with_tie_to_highest_customer_id(spark):
    same = "2024-02-01 10:00:00"
    orders = [order("o1", "c1", "2024-01-01 00:00:00"), order("o2", "c2", same), order("o3", "c3", same)]
    custs = [customer("c1", "u", state="RJ"), customer("c2", "u", state="MG"), customer("c3", "u", state="BA")]
    t = _core(spark, orders, [item(o, 1) for o in ("o1", "o2", "o3")], custs)
    row = t["dc"].collect()[0]
    assert row.customer_state == "BA" and str(row.first_order_date) == "2024-01-01 00:00:00"


def _months(spark, counts):
    orders, items, custs = [], [], []
    for month, n in counts.items():
        for k in range(n):
            oid = f"{month}-{k}"
            orders.append(order(oid, f"c{oid}", f"2024-{month:02d}-15 00:00:00"))
            items.append(item(oid, 1))
            custs.append(customer(f"c{oid}", f"u{oid}"))
    return _core(spark, orders, items, custs)


def test_anchor_is_latest_month_with_enough_orders(spark):
    t = _months(spark, {6: 100, 7: 99, 8: 1})
    assert marts.reporting_month(t["fo"]).collect()[0].month_start == date(2024, 6, 1)
    statuses = {r.customer_status for r in marts.mart_customer_analysis(t["dc"], t["fo"]).where(
        F.month("first_order_date") > 6).collect()}
    assert statuses == {"active"}


def test_no_reporting_month_gives_empty_customer_marts(spark):
    t = _months(spark, {6: 5})
    assert marts.mart_customer_analysis(t["dc"], t["fo"]).count() == 0
    top = marts.mart_top_performers(t["fi"], t["fo"], t["dp"], t["dc"]).collect()
    assert {r.period_type for r in top} == {"all_time"}


def test_catalog_flags_for_null_and_zero(spark):
    products = [("n", "cat_a", 10, 100, None, 1, 1, 1, 1), ("z", "cat_a", 10, 100, 0, 1, 1, 1, 1),
                ("two", "cat_a", 10, 100, 2, 1, 1, 1, 1), ("three", "cat_a", 10, 100, 3, 1, 1, 1, 1),
                ("untranslated", "cat_b", 10, 100, 3, 1, 1, 1, 1)]
    t = _core(spark, [], [], [], products=products)
    flags = {r.product_key: r for r in marts.mart_catalog_quality(t["dp"]).collect()}
    by_id = {p[0]: flags[hashlib.md5(p[0].encode()).hexdigest()] for p in products}
    assert [by_id[p].is_no_photo for p in ("n", "z", "two", "three")] == [1, 1, 0, 0]
    assert [by_id[p].is_not_enough_photo for p in ("n", "z", "two", "three")] == [0, 1, 1, 0]
    u = by_id["untranslated"]
    assert (u.is_orphan, u.missing_translation, u.product_category_name) == (0, 1, None)
    score = {r.category_name: r for r in catalog_scorecard(marts.mart_catalog_quality(t["dp"])).collect()}
    assert score[None].is_overall and score[None].products == 5


def test_seller_review_score_credits_only_single_seller_orders(spark):
    orders = [order(o, "c1", "2024-01-01 00:00:00") for o in ("two", "one", "shared")]
    items = [item("two", 1, sid="s1"), item("two", 2, sid="s1"), item("one", 1, sid="s1"),
             item("shared", 1, sid="s1"), item("shared", 2, sid="s2")]
    reviews = [("r1", "two", "5", "", "", "2024-01-02 00:00:00", "2024-01-02 00:00:00"),
               ("r2", "one", "2", "", "", "2024-01-02 00:00:00", "2024-01-02 00:00:00"),
               ("r3", "shared", "1", "", "", "2024-01-02 00:00:00", "2024-01-02 00:00:00")]
    sellers = [("s1", "01000", "x", "SP"), ("s2", "01000", "x", "SP")]
    t = _core(spark, orders, items, [customer("c1", "u1")], reviews, sellers=sellers)
    perf = marts.mart_seller_performance(t["fi"], t["fo"], t["fr"], core.dim_sellers(t["s"]),
                                         marts.mart_catalog_quality(t["dp"]))
    by_key = {r.seller_key: r.avg_review_score for r in perf.collect()}
    assert by_key[hashlib.md5(b"s1").hexdigest()] == 4.0
    assert by_key[hashlib.md5(b"s2").hexdigest()] is None


@pytest.mark.parametrize("partitions", [1, 7])
def test_results_do_not_depend_on_partitioning(spark, partitions):
    t = _months(spark, {1: 30, 2: 20})
    fo = t["fo"].repartition(partitions)
    rows = marts.mart_executive_summary(fo, t["fi"].repartition(partitions), t["fr"]).orderBy("month_start").collect()
    assert [r.orders_count for r in rows] == [30, 20]


@pytest.mark.parametrize("name", ["fct_orders", "mart_executive_summary", "check_exclusive_ranges",
                                  "repeat_purchase_interval"])
def test_results_do_not_depend_on_the_session_time_zone(spark, name):
    import os

    from marketlens import jobs
    from tests.compare import assert_same_rows

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    utc = getattr(jobs, name)(spark, folder)
    utc_rows = utc.collect()
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        other = getattr(jobs, name)(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(other, utc.columns, utc_rows, utc.columns)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_hours_and_thresholds_ignore_clock_changes(spark, zone):
    from datetime import datetime

    from marketlens.functions.dates import hours_between
    from marketlens.operators.checks import recency

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = spark.sql("SELECT timestamp_ntz'2024-03-10 01:50:00' a, timestamp_ntz'2024-03-10 02:55:00' b, timestamp_ntz'2024-03-12 01:00:00' c")
        assert tuple(row.select(hours_between("a", "b"), hours_between("a", "c"), hours_between("c", "a")).first()) == (1, 47, -47)
        assert recency(row, "a", datetime(2024, 3, 17, 2, 30), "day", 7).first().threshold == datetime(2024, 3, 10, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_ranks_of_a_large_table_with_more_columns(spark):
    from marketlens.operators.tables import global_rank

    rows = spark.range(400_000).selectExpr("hash(id) AS a", "id AS b", "id % 7 AS other").repartition(8)
    ranked = global_rank(rows, [F.col("a"), F.col("b")]).agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(ranked) == (400_000, 1, 400_000)


def test_growth_of_order_value_is_rounded_once(spark):
    from marketlens.plans.dashboard import current_kpis

    rest = ", ".join(f"0D AS {name}" for name in ("gmv_growth_mom", "orders_growth_mom", "aov", "avg_review_score", "on_time_rate", "cancelled_rate"))
    months = spark.sql(f"SELECT date'2024-01-01' month_start, 1000000.00BD gmv, 1000L orders_count, {rest} "
                       f"UNION ALL SELECT date'2024-02-01', 1123449.96BD, 1000L, {rest}")
    assert current_kpis(months, F.lit("2024-02-01").cast("date")).first().aov_growth_mom == 0.1234


def test_top_performers_with_ties_and_missing_keys(spark):
    from marketlens.plans.marts import mart_top_performers

    jan, feb = datetime(2024, 1, 5), datetime(2024, 2, 5)
    lines = spark.createDataFrame(
        [("o1", "p2", "s1", "c1", Decimal("10.00"), jan), ("o2", "p1", "s1", "c2", Decimal("10.00"), feb),
         ("o3", None, "s2", "c3", Decimal("7.00"), feb)],
        "order_id string, product_key string, seller_key string, customer_key string, price decimal(10,2), order_purchase_timestamp timestamp_ntz")
    orders = lines.select("order_id", "order_purchase_timestamp")
    products = spark.createDataFrame([("p1", "toys"), ("p2", None)], "product_key string, product_category_name_english string")
    people = spark.createDataFrame([("c1", "SP"), ("c2", "RJ"), ("c3", None)], "customer_key string, customer_state string")
    found = {(r.entity_type, r.period_type, r.direction, r["rank"], r.entity_id, r.entity_name, float(r.gmv))
             for r in mart_top_performers(lines, orders, products, people, n=1, min_orders=1).collect()}
    assert found == {
        ("product", "all_time", "top", 1, "p1", "toys", 10.0), ("product", "all_time", "bottom", 1, "p1", "toys", 10.0),
        ("product", "current_month", "top", 1, "p1", "toys", 10.0), ("product", "current_month", "bottom", 1, "p1", "toys", 10.0),
        ("seller", "all_time", "top", 1, "s1", "s1", 20.0), ("seller", "all_time", "bottom", 1, "s2", "s2", 7.0),
        ("seller", "current_month", "top", 1, "s1", "s1", 10.0), ("seller", "current_month", "bottom", 1, "s2", "s2", 7.0),
        ("region", "all_time", "top", 1, "RJ", "RJ", 10.0), ("region", "all_time", "bottom", 1, "RJ", "RJ", 10.0),
        ("region", "current_month", "top", 1, "RJ", "RJ", 10.0), ("region", "current_month", "bottom", 1, "RJ", "RJ", 10.0)}
