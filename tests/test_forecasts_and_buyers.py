"""Delivery promises, products bought together, returning buyers, waiting orders and city names.

Expected rows are worked out by hand or by a plain search over the same rows.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans import buyers, cities, order_forecast, recommendations, trends
from marketlens.plans.delivery_promise import delivery_promise
from marketlens.sources.tables import Sources
from tests.conftest import data_dir
from tests.helpers import customer, item, order, table

CUT = datetime(2024, 7, 1)


def test_nine_in_ten_orders_arrive_as_promised(spark):
    raw = Sources(spark, data_dir("sf0.1"))
    arrived = raw.orders.where("order_delivered_customer_date IS NOT NULL").select("order_id", "order_purchase_timestamp", "order_delivered_customer_date")
    rows = jobs.delivery_promise(spark, data_dir("sf0.1")).join(arrived, "order_id").toPandas()
    promised, took = (rows[name] - rows["order_purchase_timestamp"] for name in ("promised_at", "order_delivered_customer_date"))
    share = (took <= promised).mean()
    assert len(rows) >= 1000 and 0.86 <= share <= 0.94
    assert promised.mean() <= 1.1 * took.quantile(share, interpolation="higher")


def test_promises_use_nothing_that_happens_later(spark):
    raw = Sources(spark, data_dir("sf0.01"))
    later = lambda name: F.when(F.col(name) < F.lit(CUT), F.col(name)).alias(name)
    blind = raw.orders.select("order_id", "customer_id", F.lit("?").alias("order_status"), "order_purchase_timestamp", later("order_delivered_customer_date"))
    first, second = (sorted(delivery_promise(orders, raw.items, raw.customers, raw.sellers, CUT).collect()) for orders in (raw.orders, blind))
    assert first == second and len(first) == raw.orders.where(F.col("order_purchase_timestamp") >= F.lit(CUT)).count() == len({row.order_id for row in first})


def test_promise_by_route_then_buyer_state_then_all(spark):
    """Two deliveries are enough for a group here; the first order has two senders and gets the longer time."""
    past = [("SP", "RJ", 10), ("SP", "RJ", 10), ("SP", "MG", 90), ("BA", "RJ", 50)]
    new = [("n1", "SP"), ("n2", "SP"), ("n3", "BA"), ("n4", "XX")]
    orders = [order(f"p{i}", f"p{i}", "2024-01-01 00:00:00", delivered=str(datetime(2024, 1, 1 + hours // 24, hours % 24))) for i, (_, _, hours) in enumerate(past)]
    customers = [customer(f"p{i}", "x", state=buyer) for i, (buyer, _, _) in enumerate(past)] + [customer(name, "x", state=state) for name, state in new[:3]]
    items = [item(f"p{i}", 1, sid=sender) for i, (_, sender, _) in enumerate(past)] + [item("n1", 1, sid="RJ"), item("n1", 2, sid="MG"), item("n2", 1, sid="RJ")]
    tables = (table(spark, "shop_orders", orders + [order(name, name, "2024-07-01 00:00:00") for name, _ in new]), table(spark, "order_items", items),
              table(spark, "customers", customers), table(spark, "sellers", [(state, "0", "city", state) for state in ("RJ", "MG")]))
    hours = lambda *given, **settings: {row.order_id: (row.promised_at - CUT).total_seconds() / 3600 for row in delivery_promise(*given, CUT, share=1.0, **settings).collect()}
    assert hours(*tables, least=2) == {"n1": 91, "n2": 11, "n3": 91, "n4": 91}
    untried = (tables[0].where("order_id LIKE 'n%'"), *tables[1:])
    assert set(hours(*untried).values()) == {30 * 24 + 1}


@pytest.mark.parametrize("block", [3, 100])
def test_pairs_of_somebody_who_bought_very_many_products(spark, block):
    bought = {"much": range(60), "some": range(50, 64), "one": [7], "two": [1, 100]}
    rows = spark.createDataFrame([(person, f"{product:03d}") for person, products in bought.items() for product in products], "person string, product string")
    wanted = Counter(pair for products in bought.values() for pair in combinations([f"{product:03d}" for product in products], 2))
    pairs = recommendations.product_pairs(rows, block).groupBy("product_a", "product_b").count()
    assert {(row.product_a, row.product_b): row["count"] for row in pairs.collect()} == wanted


def test_repeated_purchases_count_once(spark):
    orders = table(spark, "shop_orders", [order(f"o{i}", f"c{i}", "2024-01-01 00:00:00") for i in range(5)])
    customers = table(spark, "customers", [customer("c0", "a"), customer("c1", "a"), customer("c2", "b"), customer("c3", "c")])
    items = table(spark, "order_items", [item("o0", 1, "x"), item("o0", 2, "x"), item("o1", 1, "y"), item("o2", 1, "y"), item("o2", 2, "x"), item("o3", 1, "y"),
                                         item("o4", 1, "x"), item("lost", 1, "y")])
    found = recommendations.products_bought_together(items, orders, customers)
    assert [tuple(row) for row in found.collect()] == [("x", "y", 2, 2, 3, 1.0)]
    assert recommendations.products_bought_together(items, orders, customers, 3).collect() == []


def test_buyers_who_have_not_returned_count_as_waiting(spark):
    """Person a waits 0 and 10 days, b waits 10 days, c is still waiting after 5 and d after 20."""
    bought = [("a", "2024-01-01 08:00:00"), ("a", "2024-01-01 09:00:00"), ("a", "2024-01-11 00:00:00"), ("b", "2024-01-01 23:00:00"), ("b", "2024-01-11 01:00:00"),
              ("c", "2024-01-16 00:00:00"), ("d", "2024-01-01 00:00:00"), ("e", "2024-01-21 12:00:00")]
    orders = table(spark, "shop_orders", [order(f"o{i}", f"c{i}", ts) for i, (_, ts) in enumerate(bought)])
    customers = table(spark, "customers", [customer(f"c{i}", person) for i, (person, _) in enumerate(bought)])
    rows = sorted(tuple(row) for row in buyers.time_to_next_purchase(orders, customers).collect())
    assert [row[:4] for row in rows] == [(1, 0, 5, 1), (1, 10, 2, 1), (2, 10, 2, 1)]
    assert [row[4] for row in rows] == pytest.approx([0.8, 0.4, 0.5])


def test_retention_of_chosen_states_comes_from_the_stored_table(spark):
    months = spark.createDataFrame([("a", "SP", date(2024, 1, 1), None), ("a", "SP", date(2024, 4, 1), 3), ("b", "RJ", date(2024, 4, 1), None), ("c", None, date(2024, 4, 1), 1)],
                                   "customer_key string, customer_state string, month_start date, months_since int")
    april = lambda found: {(row.customer_state, row.look_back): (row.active_customers, row.returning_customers) for row in found.collect() if row.month_start.month == 4}
    assert april(buyers.group_retention(months, 3)) == {("SP", 1): (1, 0), ("SP", 2): (1, 0), ("SP", 3): (1, 1), ("RJ", 1): (1, 0), ("RJ", 2): (1, 0), ("RJ", 3): (1, 0),
                                                        (None, 1): (3, 1), (None, 2): (3, 1), (None, 3): (3, 2)}
    assert april(buyers.group_retention(months, 1, ["SP", "RJ"]))[None, 1] == (2, 0)


def test_a_regular_peak_is_not_unusual_but_an_outlier_is(spark):
    months = [(year, month) for year in (2021, 2022, 2023, 2024) for month in range(1, 13)]
    sales = {(year, month): 100 + (year * 7 + month * 5) % 9 + (400 if month == 12 else 0) for year, month in months} | {(2023, 5): 900}
    rows = [("toys", date(*key, 1), value * factor) for factor in (1,) for key, value in sales.items()] + [("none", date(*key, 1), 0) for key in months]
    performance = spark.createDataFrame(rows, "category_name string, month_start date, gmv long").withColumn("gmv", F.col("gmv").cast("decimal(38,2)"))
    found = trends.unusual_category_months(performance).collect()
    assert [(row.category_name, row.month_start) for row in found if row.is_unusual] == [("toys", date(2023, 5, 1))]
    assert all(row.score is None and row.expected_gmv is None for row in found if row.category_name == "none")


@pytest.mark.parametrize(("unit", "wanted"), [
    ("day", {3: (0, 0, 0, 0), 4: (1, 0, 0, 0), 5: (0, 1, 1, 0), 6: (0, 1, 1, 1), 7: (0, 0, 1, 1), 8: (0, 0, 1, 1)}), ("week", {3: (0, 0, 1, 1)})])
def test_backlog(spark, unit, wanted):
    """Order a passes all stages from the 4th to the 7th; b has no approval and never arrives; canceled orders do not count."""
    orders = table(spark, "shop_orders", [
        order("a", "a", "2024-03-04 10:00:00", approved="2024-03-05 00:00:00", carrier="2024-03-07 01:00:00", delivered="2024-03-07 20:00:00", estimate="2024-03-20 00:00:00"),
        order("b", "b", "2024-03-05 01:00:00", "shipped", carrier="2024-03-05 02:00:00", estimate="2024-03-06 00:00:00"),
        order("c", "c", "2024-03-04 10:00:00", "canceled"), order("d", "d", "2024-03-04 10:00:00", "delivered")])
    found = trends.order_backlog(orders, unit, date(2024, 3, 3), date(2024, 3, 9)).collect()
    assert {row.period_start.day: tuple(row[1:]) for row in found} == wanted


def test_months_of_backlog_need_a_day_that_all_have(spark):
    with pytest.raises(ValueError, match="every month"):
        trends.order_backlog(table(spark, "shop_orders", []), "month", date(2024, 1, 31), date(2024, 5, 1))


def _plain_city_names(rows, times=20):
    """Compare every name with every other."""
    def name(text):
        if all(ord(c) < 256 for c in text):
            try:
                text = text.encode("latin-1").decode()
            except UnicodeDecodeError:
                pass
        text = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c)).lower().strip(" ")
        return " ".join(part for part in text.split(" ") if part)

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        first = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
        return a != b and (a[first:] == b[first + 1 :] or (len(a) == len(b) and a[first + 1 :] == b[first + 1 :]))

    raw = Counter((state, city) for state, city in rows if state is not None and city is not None and name(city))
    counts = Counter()
    for (state, city), n in raw.items():
        counts[state, name(city)] += n
    better = {}
    for (state, own), n in counts.items():
        found = [(-m, other) for (where, other), m in counts.items() if where == state and m >= times * n and near(own, other)]
        if found:
            better[state, own] = min(found)[1]

    def final(state, own):
        return final(state, better[state, own]) if (state, own) in better else own
    return {(state, city): (n, final(state, name(city))) for (state, city), n in raw.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "made up"])
def test_city_names_equal_a_plain_search(spark, folder):
    if folder == "made up":
        # Invented spellings: a misspelling of a misspelling, wrongly decoded letters, ties, and names that must stay apart.
        texts = {"recife": 900, "recifs": 40, "recis": 2, "recifes": 1, "são paulo": 500, "SÃ£o  Paulo": 3, "sao pulo": 1, "xxao paulo": 1, " ": 4, "Ã": 1, "bata": 20, "bato": 20, "batu": 1,
                 "漢字": 2, "a": 30, "": 1}
        places = [spark.createDataFrame([("PE", text) for text, n in texts.items() for _ in range(n)] + [("SP", "recifs"), (None, "x"), ("SP", None)], "s string, c string")]
    else:
        raw = Sources(spark, data_dir(folder))
        places = [raw.customers.select("customer_state", "customer_city"), raw.sellers.select("seller_state", "seller_city"),
                  raw.geolocation.select("geolocation_state", "geolocation_city")]
    rows = [tuple(row) for place in places for row in place.collect()]
    found = cities.city_names(places).collect()
    assert {(row.state, row.raw_city): (row.rows, row.city) for row in found} == _plain_city_names(rows) and len(found) == len({row[:2] for row in found})


def test_expected_weeks_follow_season_and_growth():
    """The year before, the second week sold three times as much as the weeks before the first; sales have doubled since."""
    year = {week: 10 for week in range(-60, 0)} | {-51: 30} | {week: 20 for week in range(-4, 0)}
    assert order_forecast.expected_weeks(year, 3, 4) == [20.0, 60.0, 20.0]
    assert order_forecast.expected_weeks({-1: 8, -2: 4}, 2, 4) == [3.0, 3.0] and order_forecast.expected_weeks({}, 1, 4) == [0.0]


def test_forecast_beats_last_year_and_sees_no_later_order(spark):
    raw, cut = Sources(spark, data_dir("sf0.1")), date(2024, 10, 1)
    orders, customers = raw.table("shop_orders"), raw.table("customers")
    rows = order_forecast.order_forecast(orders, customers, cut).collect()
    expected = {(row.customer_state, row.week_start): row.expected_orders for row in rows}
    weekly = Counter()
    for row in orders.join(customers, "customer_id").select("customer_state", F.to_date("order_purchase_timestamp").alias("day")).where("day IS NOT NULL").collect():
        weekly[row.customer_state, cut + timedelta(days=(row.day - cut).days // 7 * 7)] += 1
    assert len(rows) == len(expected) == 13 * len({state for state, week in weekly if week < cut}) and min(expected.values()) >= 0
    error = sum(abs(value - weekly[key]) for key, value in expected.items())
    assert error <= 0.7 * sum(abs(weekly[state, week - timedelta(days=364)] - weekly[state, week]) for state, week in expected)
    earlier = orders.where(F.col("order_purchase_timestamp") < F.lit(cut).cast("timestamp_ntz"))
    assert {(row.customer_state, row.week_start): row.expected_orders for row in order_forecast.order_forecast(earlier, customers, cut).collect()} == expected
