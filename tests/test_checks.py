"""Generic checks on clean and deliberately broken made-up input: each must pass the first and catch the second."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from marketlens.operators import checks as chk


def df(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_unique_and_not_null(spark):
    good = df(spark, [("a",), ("b",), (None,)], "k string")
    bad = df(spark, [("a",), ("a",), ("b",)], "k string")
    assert chk.unique_violations(good, "k").count() == 0
    assert [(r.value, r.occurrences) for r in chk.unique_violations(bad, "k").collect()] == [("a", 2)]
    assert chk.not_null_violations(good, "k").count() == 1


def test_accepted_and_denied_values(spark):
    d = df(spark, [("x",), ("y",), ("y",), (None,)], "v string")
    assert {r.value: r.occurrences for r in chk.accepted_values_violations(d, "v", ["x"]).collect()} == {"y": 2}
    assert chk.accepted_values_violations(d, "v", ["x", "y"]).count() == 0
    assert {r.value for r in chk.not_accepted_values_violations(d, "v", ["y"]).collect()} == {"y"}


def test_relationships_with_and_without_filters(spark):
    child = df(spark, [("a", 1), ("b", 1), ("z", 2), (None, 1)], "k string, f int")
    parent = df(spark, [("a", "ok"), ("b", "no")], "k string, s string")
    assert [(r.value, r.child_rows) for r in chk.relationship_violations(child, "k", parent, "k").collect()] == [("z", 1)]
    bad = chk.relationships_where_violations(child, "k", parent, "k", F.col("f") == 1, F.col("s") == "ok")
    assert sorted(r.k for r in bad.collect()) == ["b"]


def test_ranges_and_expressions(spark):
    d = df(spark, [(0.0,), (5.0,), (11.0,), (None,)], "x double")
    assert chk.accepted_range_violations(d, "x", 0, 10).count() == 1
    assert chk.accepted_range_violations(d, "x", 0, 10, inclusive=False).count() == 2
    assert chk.expression_violations(d, F.col("x") < 6).count() == 1


def test_combination_cardinality_rowcounts(spark):
    a = df(spark, [("a", None), ("a", None), ("b", 1)], "k string, n int")
    assert chk.unique_combination_violations(a, ["k", "n"]).count() == 1
    b = df(spark, [("a",), ("b",), ("b",)], "k string")
    got = {(r.side, r.value, r.frequency) for r in chk.cardinality_equality_violations(a, "k", b, "k").collect()}
    assert got == {("a", "a", 2), ("a", "b", 1), ("b", "a", 1), ("b", "b", 2)}
    assert chk.equal_rowcount(a, b).collect()[0].passed
    fewer = {r.k: r.failures for r in chk.fewer_rows_than(a, b, ["k"]).collect()}
    assert fewer == {"a": 1, "b": 0}


def test_equality_and_not_constant_and_empty_strings(spark):
    a = df(spark, [("x",), ("y",)], "k string")
    b = df(spark, [("y",), ("z",), ("z",)], "k string")
    assert {(r.side, r.k) for r in chk.equality_violations(a, b).collect()} == {("a_only", "x"), ("b_only", "z")}
    c = df(spark, [("g", 1), ("g", 1), ("h", 1), ("h", 2), ("n", None)], "g string, v int")
    assert [r.g for r in chk.not_constant_violations(c, "v", ["g"]).collect()] == ["g"]
    s = df(spark, [("  ",), ("",), ("x",), (None,)], "c string")
    assert chk.not_empty_string_violations(s, "c").count() == 2
    assert chk.not_empty_string_violations(s, "c", trim=False).count() == 1


def test_exclusive_ranges_and_sequences(spark):
    t = datetime.fromisoformat
    r = df(spark, [("p", "o1", t("2024-01-01"), t("2024-01-10")), ("p", "o2", t("2024-01-05"), t("2024-01-20")),
                   ("p", "o3", t("2024-02-01"), t("2024-01-30")), ("q", "o4", t("2024-01-01"), None)],
           "p string, id string, lo timestamp_ntz, hi timestamp_ntz")
    got = {(x.id, x.violation) for x in chk.exclusive_range_violations(r, "lo", "hi", ["p"], ["id"]).collect()}
    assert got == {("o1", "overlap"), ("o3", "inverted"), ("o4", "null_bound")}
    s = df(spark, [("a", 1), ("a", 2), ("a", 4), ("a", 4), ("b", 7)], "k string, n long")
    assert sorted((x.n, x.previous_value) for x in chk.sequential_violations(s, "n", ["k"]).collect()) == [(4, 2), (4, 4)]


def test_proportion_recency_and_reconcile(spark):
    d = df(spark, [(1, "a"), (1, None), (2, "b")], "g int, c string")
    assert {r.g: r.passed for r in chk.not_null_proportion(d, "c", 0.95, 1.0, ["g"]).collect()} == {1: False, 2: True}
    t = df(spark, [(datetime(2025, 3, 30),), (None,)], "ts timestamp_ntz")
    assert chk.recency(t, "ts", datetime(2025, 4, 1), "day", 7).collect()[0].passed
    assert not chk.recency(t, "ts", datetime(2025, 6, 1), "day", 7).collect()[0].passed
    m = df(spark, [("1.00",), ("2.50",)], "v string").select(F.col("v").cast("decimal(18,2)").alias("v"))
    out = chk.reconcile_totals(m, F.col("v"), m.limit(1), F.col("v")).collect()[0]
    assert not out.passed and float(out.difference) == -2.5
    empty = m.where(F.lit(False))
    assert chk.reconcile_totals(empty, F.col("v"), empty, F.col("v")).collect()[0].passed


def test_fused_key_checks_equal_separate_ones(spark):
    d = df(spark, [("a", 1, None), ("a", 1, None), ("b", None, 2), ("b", None, 2), (None, 3, 3), (None, 4, 4)],
           "k string, n int, m int")
    specs = [("k", ["k"], False), ("kn", ["k", "n"], True), ("nm", ["n", "m"], True), ("m", ["m"], False)]
    fused = {r.check_name: r.failures for r in chk.key_check_failures(d, specs).collect()}
    separate = {"k": chk.unique_violations(d, "k").count(),
                "kn": chk.unique_combination_violations(d, ["k", "n"]).count(),
                "nm": chk.unique_combination_violations(d, ["n", "m"]).count(),
                "m": chk.unique_violations(d, "m").count()}
    assert fused == separate == {"k": 2, "kn": 2, "nm": 2, "m": 1}


def test_bucketed_neighbours_equal_plain_windows(spark):
    import random

    from pyspark.sql import Window

    from marketlens.operators.analytics import neighbour_in_order

    rnd = random.Random(7)
    # Made-up rows: a few groups, one of them hot, values spread over many small buckets, some NULLs.
    rows = [(rnd.choice(["hot"] * 8 + ["a", "b", None]), rnd.choice([None] + list(range(40))), k) for k in range(400)]
    d = df(spark, rows, "g string, v int, id int")
    bucket = F.floor(F.col("v") / 3)
    for direction, fn in (("prev", F.lag), ("next", F.lead)):
        got = neighbour_in_order(d, ["g"], ["v", "id"], bucket, direction, "_got")
        w = Window.partitionBy("g").orderBy(F.col("v").asc_nulls_first(), F.col("id").asc_nulls_first())
        want = got.withColumn("_want", fn(F.struct("v", "id")).over(w))
        bad = want.where(~F.col("_got").eqNullSafe(F.col("_want"))).count()
        assert bad == 0, direction
    seq = chk.sequential_violations(d, "v", ["g"], bucket_width=2)
    w = Window.partitionBy("g").orderBy("v", "id")
    plain = (d.where(F.col("v").isNotNull()).withColumn("previous_value", F.lag("v").over(w))
             .where(F.col("previous_value").isNotNull() & (F.col("v") != F.col("previous_value") + 1)))
    assert sorted((str(tuple(r)) for r in seq.select("g", "v", "previous_value").collect())) == \
        sorted((str(tuple(r)) for r in plain.select("g", "v", "previous_value").collect()))


def test_global_rank_matches_a_single_window(spark):
    from pyspark.sql import Window

    from marketlens.operators.tables import column_values, global_rank

    d = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 1000).alias("v"), "id")
    ranked = global_rank(d, [F.desc("v"), F.asc("id")])
    want = d.withColumn("want", F.row_number().over(Window.orderBy(F.desc("v"), F.asc("id"))))
    assert ranked.join(want, ["v", "id"]).where(F.col("rank") != F.col("want")).count() == 0
    assert ranked.count() == 5000
    vals = df(spark, [("x",), ("y",), ("y",), ("z",), ("z",), (None,)], "s string")
    assert [(r.value, r.occurrences, r.rank) for r in column_values(vals, "s").orderBy("rank").collect()] == \
        [("y", 2, 1), ("z", 2, 2), ("x", 1, 3)]
    assert [r.value for r in column_values(vals, "s", limit=1).collect()] == ["y"]


def test_union_of_tables_picked_by_pattern(spark):
    from marketlens.operators.tables import tables_like, union_tables

    df(spark, [(1, "a")], "id int, name string").createOrReplaceTempView("part_one")
    df(spark, [(2, 3.5)], "id int, score double").createOrReplaceTempView("part_two")
    df(spark, [(9,)], "id int").createOrReplaceTempView("other")
    picked = tables_like(spark, "part%")
    assert list(picked) == ["part_one", "part_two"]
    stacked = union_tables(picked, source_column="src").orderBy("id").collect()
    assert [(r.src, r.id, r.name, r.score) for r in stacked] == [("part_one", 1, "a", None), ("part_two", 2, None, 3.5)]


def test_declared_checks_with_row_filter_and_thresholds(spark):
    from marketlens.plans.quality import Check, run_checks

    t = df(spark, [(1, None), (1, None), (2, None), (3, "a")], "k int, v string")
    checks = [Check("raw", "t", "not_null", ("v",), name="all"),
              Check("raw", "t", "not_null", ("v",), name="filtered", where="k = 3"),
              Check("raw", "t", "not_null", ("v",), name="few", error_above=3),
              Check("raw", "t", "not_null", ("v",), name="allowed", warn_above=3, error_above=3),
              Check("raw", "t", "not_null", ("v",), "warn", name="warned", error_above=1),
              Check("raw", "t", "unique", ("k",), name="key"),
              Check("raw", "t", "unique", ("k",), name="filtered_key", where="k > 1")]
    found = {r.check_name: (r.failures, r.status) for r in run_checks(spark, {"t": t}, checks).collect()}
    assert found == {"all": (3, "error"), "filtered": (0, "pass"), "few": (3, "warn"), "allowed": (3, "pass"),
                     "warned": (3, "warn"), "key": (1, "error"), "filtered_key": (0, "pass")}
    with pytest.raises(ValueError, match="row filter"):
        Check("raw", "t", "reconcile", ("k",), where="k = 1")
