"""Approximate operators and text rules against brute-force answers computed in plain Python."""

from __future__ import annotations

import os
import re
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from marketlens import jobs
from marketlens.plans.reports import url_breakdown


def _rows(folder, name, cols):
    return pq.read_table(os.path.join(folder, f"{name}.parquet"), columns=cols).to_pylist()


def test_approx_monthly_active_customers_within_five_percent(spark, dataset):
    folder, con = dataset
    exact = dict(con.execute(
        "SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE), count(DISTINCT c.customer_unique_id) "
        "FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id GROUP BY 1").fetchall())
    got = {r.month_start: r.est_persons for r in jobs.approx_monthly_active_customers(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_approx_price_quantiles_rank_error(spark, dataset):
    folder, con = dataset
    prices = defaultdict(list)
    for cat, price in con.execute(
            "SELECT coalesce(t.string_field_1, 'Uncategorized'), CAST(i.price AS DOUBLE) FROM order_items i "
            "LEFT JOIN products p ON p.product_id = i.product_id "
            "LEFT JOIN category_translation t ON t.string_field_0 = p.product_category_name "
            "WHERE i.price IS NOT NULL").fetchall():
        prices[cat].append(price)
    for r in jobs.approx_price_quantiles(spark, folder).collect():
        values = sorted(prices[r.category_name])
        n = len(values)
        assert r.lines == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [k + 1 for k, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n) + 1


def test_approx_top_sellers_heavy_hitters(spark, dataset):
    folder, _ = dataset
    counts = Counter(r["seller_id"] for r in _rows(folder, "order_items", ["seller_id"]) if r["seller_id"] is not None)
    n = sum(counts.values())
    got = {r.seller_id: r.est_lines for r in jobs.approx_top_sellers(spark, folder).collect()}
    assert {s for s, c in counts.items() if c >= 0.01 * n} <= got.keys()
    assert all(counts[s] >= 0.009 * n and abs(got[s] - counts[s]) <= 0.001 * n for s in got)


def test_zip_city_resolution_against_python(spark, dataset):
    folder, _ = dataset
    per_zip = defaultdict(Counter)
    raw = defaultdict(set)
    for r in _rows(folder, "geolocation", ["geolocation_zip_code_prefix", "geolocation_city"]):
        city = r["geolocation_city"]
        if city is None:
            continue
        norm = _norm_collapse(city)
        if norm == "":
            continue
        per_zip[r["geolocation_zip_code_prefix"]][norm] += 1
        raw[r["geolocation_zip_code_prefix"]].add(city)
    got = {r.zip_code_prefix: r for r in jobs.zip_city_resolution(spark, folder).collect()}
    assert got.keys() == per_zip.keys()
    for z, counts in per_zip.items():
        best = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
        assert (got[z].city, got[z].spellings, got[z].rows) == (best, len(raw[z]), sum(counts.values()))


def _norm_collapse(text):
    stripped = "".join(ch for ch in unicodedata.normalize("NFD", text) if not unicodedata.combining(ch))
    return re.sub(" +", " ", stripped.lower().strip())


def test_url_rules_on_made_up_urls(spark):
    # Made-up URLs covering ports, fragments, missing paths and look-alike parameters.
    urls = [("https://shop.example:8080/a/b?utm_source=news&x=1",), ("http://shop.example/a#frag",),
            ("shop.example?utm_source=ads",), ("https://shop.example/p?xutm_source=no&utm_source=",),
            ("https://shop.example/p?a=1&utm_source=mail",)]
    pages = spark.createDataFrame(urls, "url string")
    got = {(r.host, r.path, r.source) for r in url_breakdown(pages).collect()}
    assert got == {("shop.example:8080", "a/b", "news"), ("shop.example", "a#frag", None),
                   ("shop.example", "", "ads"), ("shop.example", "p", None), ("shop.example", "p", "mail")}
