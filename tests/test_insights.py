"""Reports on single customers, listings and hours, with expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from marketlens.operators.checks import sequential_violations
from marketlens.plans import insights, reports
from marketlens.plans.staging import staging_query
from marketlens.sources.tables import load_csv, publish_queries
from tests.helpers import customer, item, order, table, ts


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_every_hour_counts_even_one_skipped_by_clock_changes(spark, new_york):
    orders = table(spark, "shop_orders", [order("a", "c1", "2024-03-10 01:59:59"), order("b", "c2", "2024-03-10 04:00:00"), order("c", "c3", "2024-03-10 02:30:00")])
    items = table(spark, "order_items", [item("a", 1, price="5.00"), item("a", 2, price="1.50"), item("c", 1, price="2.00"), item("unknown", 1)])
    rows = sorted(tuple(map(str, row)) for row in insights.hourly_order_activity(orders, items).collect())
    assert rows == [("2024-03-10 01:00:00", "1", "6.50"), ("2024-03-10 02:00:00", "1", "2.00"),
                    ("2024-03-10 03:00:00", "0", "0.00"), ("2024-03-10 04:00:00", "1", "0.00")]
    assert insights.hourly_order_activity(orders.limit(0), items).count() == 0


def test_moving_back_starts_a_new_address_and_another_city_spelling_does_not(spark):
    moves = [("2024-01-01", "z1", "a"), ("2024-01-05", "z1", "b"), ("2024-02-01", "z1", "c"), ("2024-02-02", "z2", "d"), ("2024-03-01", "z1", "e")]
    customers = table(spark, "customers", [customer(f"c{i}", "p", city=city, zip_=zip_) for i, (_, zip_, city) in enumerate(moves)] + [customer("idle", "q")])
    orders = table(spark, "shop_orders", [order(f"o{i}", f"c{i}", day) for i, (day, _, _) in enumerate(moves)])
    rows = sorted(insights.customer_address_history(customers, orders).collect(), key=lambda row: row.version)
    first, second, third = (ts(day) for day in ("2024-01-01", "2024-02-02", "2024-03-01"))
    assert [tuple(row) for row in rows] == [
        ("p", 1, "z1", "c", "SP", first, second, False, 3), ("p", 2, "z2", "d", "SP", second, third, False, 1), ("p", 3, "z1", "e", "SP", third, None, True, 1)]


def test_equal_values_share_a_score(spark):
    days = ["2024-01-01", "2024-01-01", "2024-01-03", "2024-01-04", "2024-01-05"]
    orders = table(spark, "shop_orders", [order(f"o{i}", f"c{i}", day) for i, day in enumerate(days)])
    customers = table(spark, "customers", [customer(f"c{i}", f"p{i}") for i in range(5)])
    items = table(spark, "order_items", [item(f"o{i}", 1, price=price) for i, price in enumerate(["1.00", "9.00", "9.00", "9.00", "2.00"])])
    rows = sorted(insights.customer_rfm_scores(orders, customers, items).collect())
    assert [(row.recency_days, row.recency_score, row.frequency_score, row.monetary_score) for row in rows] == [
        (4, 1, 1, 1), (4, 1, 1, 3), (2, 3, 1, 3), (1, 4, 1, 3), (0, 5, 1, 2)]


def test_words_ignore_case_accents_and_copies(spark):
    row = lambda review, score, title, text: (review, "o", score, title, text, None, None)
    reviews = table(spark, "order_reviews", [row("r1", "1", "Não", "NÃO chegou!"), row("r1", "1", "Não", "NÃO chegou!"), row("r2", "5", None, "nao2x"), row("r3", "?", "nao", None)])
    assert {tuple(row) for row in insights.review_terms(reviews).collect()} == {("nao", 2, 3.0, 0.5), ("chegou", 1, 1.0, 1.0), ("x", 1, 5.0, 0.0)}


def test_sequences_in_time_units(spark, new_york):
    times = spark.createDataFrame([("a", ts(f"2024-03-10 0{hour}:00:00")) for hour in (1, 2, 3, 5)], "k string, t timestamp_ntz")
    assert [(row.t.hour, row.previous_value.hour) for row in sequential_violations(times, "t", ["k"], unit="hour").collect()] == [(5, 3)]
    months = spark.createDataFrame([(dt.date(2024, month, 1),) for month in (1, 2, 3, 6)], "m date")
    assert [tuple(row) for row in sequential_violations(months, "m", unit="month").collect()] == [(dt.date(2024, 6, 1), dt.date(2024, 3, 1))]


def test_csv_keeps_text_and_rejects_what_does_not_fit(spark, tmp_path):
    (tmp_path / "good.csv").write_bytes(b'n,s,d\n1," a ""b"",\r\nc ",1.50\n,"",\n2,,3\n')
    schema = "n bigint, s string, d decimal(18,2)"
    rows = load_csv(spark, f"file://{tmp_path}/good.csv", schema).collect()
    assert [tuple(row) for row in rows] == [(1, ' a "b",\r\nc ', Decimal("1.50")), (None, "", None), (2, None, Decimal("3.00"))]
    bad = (("type", b"x,a,1\n", "n is no bigint: x"), ("short", b"1,a\n", "Malformed CSV record"), ("rounded", b"1,a,1.505\n", "d is no decimal.18,2.: 1.505"))
    for name, line, message in bad:
        (tmp_path / f"{name}.csv").write_bytes(b"n,s,d\n" + line)
        with pytest.raises(Exception, match=message):
            load_csv(spark, f"file://{tmp_path}/{name}.csv", schema).collect()


@pytest.mark.parametrize(("kind", "fits", "misfits"), [
    ("timestamp_ntz", ["2024-03-10 02:30:00", "2024-03-10T02:30:00.120000"], ["2024-03-10 02:30:00+05:00", "2024-03-10 02:30:00Z", "2024-03-10 02:30:00.1234567"]),
    ("double", ["1.5", "-1e300", "Infinity", "NaN"], ["1e400", "-1e400"]), ("decimal(18,2)", ["1.5000", "-3", "9999999999999999.99"], ["1e-3", "99999999999999999"]),
    ("date", ["2024-03-10"], ["2024-03-10 02:30:00"])])
def test_csv_values_are_never_changed(spark, tmp_path, kind, fits, misfits):
    load = lambda name, value: (tmp_path / name).write_text(f"v\n{value}\n") and load_csv(spark, f"file://{tmp_path}/{name}", f"v {kind}").collect()
    for i, value in enumerate(fits):
        assert load(f"fits{i}.csv", value)[0].v is not None
    for i, value in enumerate(misfits):
        with pytest.raises(Exception, match="v is no"):
            load(f"misfits{i}.csv", value)


def test_durations_do_not_depend_on_the_time_zone(spark, new_york):
    """Both spans cross the hour that clocks in New York skip."""
    orders = table(spark, "shop_orders", [order("a", "c1", "2024-03-10 01:10:00"), order("b", "c2", "2024-03-10 03:30:00")])
    assert [row.avg_gap_days for row in reports.repeat_purchase_interval(orders, table(spark, "customers", [customer("c1", "p"), customer("c2", "p")])).collect()] == [8400 / 86400]
    reviews = table(spark, "order_reviews", [("r", "a", "5", "", "", "2024-03-10 01:30:00", "2024-03-10 03:40:00")])
    assert [row.avg_lag_hours for row in reports.review_answer_lag(reviews).collect()] == [2.0]
    hours = insights.hourly_order_activity(orders.where("order_id = 'a'").union(table(spark, "shop_orders", [order("c", "c3", "2024-03-10 02:30:00")])), table(spark, "order_items", []))
    assert sorted(row.hour_start.hour for row in hours.collect()) == [1, 2]


def test_staging_views_show_files_that_arrive_later(spark, tmp_path):
    customers = table(spark, "customers", [customer("c1", "a")])
    customers.write.parquet(f"{tmp_path}/customers.parquet")
    publish_queries(spark, {"late_view": staging_query("stg_customers", f"{tmp_path}/customers.parquet")})
    assert spark.table("late_view").count() == 1
    customers.write.mode("append").parquet(f"{tmp_path}/customers.parquet")
    assert spark.sql("SELECT count(*) FROM late_view").first()[0] == 2
