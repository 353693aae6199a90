"""Public operators that the jobs do not exercise directly, on small made-up tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from marketlens.functions.keys import surrogate_key
from marketlens.operators import analytics as an
from marketlens.operators import tables as tb
from marketlens.sources.tables import publish_views


def test_fill_month_gaps_zero_fills_additive_measures_only(spark):
    measured = spark.createDataFrame([("a", date(2024, 1, 1), 5, 0.5), ("a", date(2024, 3, 1), 2, 0.1)],
                                     "k string, month_start date, n int, rate double")
    spine = an.member_month_spine(spark.createDataFrame([("a",)], "k string"), ["k"],
                                  F.lit(date(2024, 1, 1)), F.lit(date(2024, 3, 1)))
    rows = an.fill_month_gaps(measured, "month_start", spine, ["k"], zero=["n"]).orderBy("month_start").collect()
    assert [(r.n, r.rate) for r in rows] == [(5, 0.5), (0, None), (2, 0.1)]


def test_latest_snapshot_and_dedupe(spark):
    d = spark.createDataFrame([("u", datetime(2024, 1, 1), "x", "c1"), ("u", datetime(2024, 2, 1), "y", "c2"),
                               ("u", datetime(2024, 2, 1), "z", "c3"), ("v", datetime(2024, 1, 5), "w", "c4")],
                              "k string, ts timestamp_ntz, city string, cid string")
    snap = {r.k: r for r in an.latest_snapshot(d, "k", "ts", ["city"], ["cid"]).collect()}
    assert snap["u"].city == "z" and snap["u"].first_seen == datetime(2024, 1, 1)
    first = tb.deduplicate(d, ["k"], [F.asc("ts"), F.asc("cid")]).orderBy("k").collect()
    assert [r.cid for r in first] == ["c1", "c4"]
    latest = tb.latest_per_key(d, ["k"], ["ts", "cid"]).orderBy("k").collect()
    assert [r.cid for r in latest] == ["c3", "c4"]


def test_date_spine_excludes_the_end_and_series_starts_at_one(spark):
    days = [r.date_day for r in tb.date_spine(spark, "day", "2024-02-27", "2024-03-01").orderBy("date_day").collect()]
    assert days == [date(2024, 2, 27), date(2024, 2, 28), date(2024, 2, 29)]
    months = tb.date_spine(spark, "month", "2024-01-01", "2024-04-01", "m").count()
    assert months == 3
    hours = [r.h for r in tb.date_spine(spark, "hour", "2024-03-10 01:00", datetime(2024, 3, 10, 4), "h").orderBy("h").collect()]
    assert hours == [datetime(2024, 3, 10, h) for h in (1, 2, 3)]
    assert [r.generated_number for r in tb.generate_series(spark, 3).collect()] == [1, 2, 3]


def test_activity_flag_and_peer_benchmark(spark):
    d = spark.createDataFrame([("s1", datetime(2024, 5, 3), "SP", 10.0), ("s2", datetime(2024, 1, 3), "SP", 20.0),
                               ("s3", datetime(2024, 5, 9), None, 5.0)], "s string, ts timestamp_ntz, st string, h double")
    flags = {r.s: r.is_active for r in an.activity_flag(d, "s", "ts", F.lit(date(2024, 6, 15)), 3).collect()}
    assert flags == {"s1": True, "s2": False, "s3": True}
    peer = {r.s: r.h_peer_mean for r in an.peer_benchmark(d, "st", ["h"]).collect()}
    assert peer == {"s1": 15.0, "s2": 15.0, "s3": None}


def test_surrogate_key_null_parts_and_views(spark):
    d = spark.createDataFrame([("a", None), ("a", "b")], "x string, y string")
    keys = [r.k for r in d.select(surrogate_key("x", "y").alias("k")).collect()]
    assert len(set(keys)) == 2 and all(len(k) == 32 for k in keys)
    assert publish_views({"tiny_view": d}) == ["tiny_view"]
    assert spark.sql("SELECT count(*) AS n FROM tiny_view").collect()[0].n == 2


def test_pivot_unpivot_round_trip(spark):
    d = spark.createDataFrame([("m1", "a"), ("m1", "b"), ("m1", "a"), ("m2", "c")], "m string, s string")
    wide = tb.pivot_table(d, ["m"], "s", ["a", "b"]).orderBy("m").collect()
    assert [(r.m, r.a, r.b) for r in wide] == [("m1", 2, 1), ("m2", 0, 0)]
    long = tb.unpivot_table(tb.pivot_table(d, ["m"], "s", ["a", "b"]), ["m"], cast_to="bigint")
    assert long.where("m = 'm2'").agg(F.sum("value")).collect()[0][0] == 0


def test_surrogate_key_matches_python_md5(spark):
    import hashlib

    from hypothesis import given, settings
    from hypothesis import strategies as st

    from marketlens.functions.keys import NULL_KEY_PART

    part = st.one_of(st.none(), st.text(max_size=12))

    @settings(max_examples=25, deadline=None)
    @given(st.lists(st.tuples(part, part), min_size=1, max_size=8))
    def check(rows):
        d = spark.createDataFrame(rows, "a string, b string")
        got = [r.k for r in d.select(surrogate_key("a", "b").alias("k")).collect()]
        want = [hashlib.md5("-".join(NULL_KEY_PART if v is None else v for v in row).encode()).hexdigest()
                for row in rows]
        assert got == want

    check()


def test_sole_owner_orders(spark):
    lines = spark.createDataFrame([("o1", "s1"), ("o1", "s1"), ("o2", "s1"), ("o2", "s2"), ("o3", None), ("o4", "s3"),
                                   ("o4", None)], "o string, s string")
    assert sorted(r.o for r in an.sole_owner_orders(lines, "o", "s").collect()) == ["o1", "o4"]
