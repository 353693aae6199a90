"""Stored builds, incremental maintenance and streams: reruns and restarts leave the same tables."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans import incremental
from marketlens.plans.end_to_end import run_pipeline
from marketlens.sources.ingest import RowCountGateError, require_complete
from marketlens.plans.quality import declared_checks
from marketlens.plans.warehouse import BUILD_ORDER, Warehouse, build_warehouse, store_table, store_warehouse
from marketlens.sources.tables import Sources, load_csv
from marketlens.streaming.monthly_gmv import monthly_gmv, start_monthly_gmv
from marketlens.streaming.order_ingest import ingested_orders, start_order_ingest
from tests.compare import assert_same_rows


def _dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _same(a, b):
    assert_same_rows(a.collect(), a.columns, b.collect(), b.columns)


def test_build_twice_gives_identical_tables(spark):
    raw, target = Sources(spark, _folder("sf0.001")), _dir()
    first = {r.table_name: r.row_count for r in build_warehouse(spark, raw, target).collect()}
    snapshot = {n: spark.read.parquet(f"{target}/{n}").collect() for n in ("fct_orders", "mart_executive_summary")}
    second = {r.table_name: r.row_count for r in build_warehouse(spark, raw, target).collect()}
    assert first == second and set(first) == set(BUILD_ORDER)
    for name, rows in snapshot.items():
        again = spark.read.parquet(f"{target}/{name}")
        assert_same_rows(again.collect(), again.columns, rows, again.columns)


def test_stored_tables_equal_the_lazy_plans(spark):
    folder = _folder("odd")
    stored = store_warehouse(spark, Sources(spark, folder), _dir())
    lazy = jobs.warehouse(spark, folder)
    for name in ("dim_customers", "fct_order_items", "mart_seller_performance", "mart_payment_preferences"):
        _same(getattr(stored, name), getattr(lazy, name))


def test_quality_report_has_every_declared_check(spark):
    report = jobs.quality_report(spark, _folder("odd"), target=_dir())
    rows = report.collect()
    assert len(rows) == len(declared_checks()) == 150
    assert {r.status for r in rows} <= {"pass", "warn", "error"}
    by_name = {r.check_name: r for r in rows}
    assert by_name["reconcile_item_price"].status == "pass"
    assert by_name["unique_combination_fct_reviews_order_id__review_id"].failures > 0


def test_raw_ingest_lands_identical_copies(spark):
    target = _dir()
    report = jobs.raw_ingest(spark, _folder("odd"), target)
    assert all(r.passed for r in report.collect())
    again = jobs.raw_ingest(spark, _folder("odd"), target)
    assert {r.table_name: r.written_count for r in again.collect()} == {r.table_name: r.row_count for r in report.collect()}
    src = Sources(spark, _folder("odd")).items
    landed = spark.read.parquet(f"{target}/order_items")
    assert landed.exceptAll(src).count() == 0 and src.exceptAll(landed).count() == 0


def test_merge_equals_rebuild_and_is_idempotent(spark):
    wh = jobs.warehouse(spark, _folder("odd"))
    pairs = incremental.buyer_order_pairs(wh.orders, wh.customers)
    cut = F.col("order_purchase_timestamp") < F.lit(datetime(2023, 6, 1))
    folder = _dir()
    incremental.merge_dim_customers(spark, folder, pairs.where(cut))
    once = incremental.merge_dim_customers(spark, folder, pairs.where(~cut))
    twice = incremental.merge_dim_customers(spark, folder, pairs.where(~cut))
    _same(once, wh.dim_customers)
    _same(twice, wh.dim_customers)


def test_upsert_replaces_by_key(spark):
    wh = jobs.warehouse(spark, _folder("odd"))
    folder = _dir()
    full = wh.fct_orders
    stale = full.withColumn("order_status", F.lit("processing"))
    incremental.upsert_fct_orders(spark, folder, stale.where(F.col("order_id") < "8"))
    incremental.upsert_fct_orders(spark, folder, full.where(F.col("order_id") >= "4"))
    final = incremental.upsert_fct_orders(spark, folder, full.where(F.col("order_id") < "4"))
    _same(final, full)


def _land(df, landing, parts):
    ordered = df.withColumn("_pos", F.monotonically_increasing_id())
    ordered.repartitionByRange(parts, "_pos").drop("_pos").write.mode("overwrite").parquet(landing)


def test_order_stream_survives_restart(spark):
    raw = Sources(spark, _folder("odd")).orders
    base = _dir()
    landing, valid, bad, ckpt = (f"{base}/landing", f"{base}/valid", f"{base}/bad", f"{base}/ckpt")
    _land(raw, landing, 6)
    start_order_ingest(spark, landing, valid, bad, ckpt, max_files_per_trigger=2).awaitTermination()
    start_order_ingest(spark, landing, valid, bad, ckpt, max_files_per_trigger=2).awaitTermination()
    got = ingested_orders(spark, valid)
    ok = raw.where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()
                   & F.col("order_purchase_timestamp").isNotNull()
                   & F.col("order_status").isin("delivered", "shipped", "canceled", "unavailable", "invoiced",
                                                "processing", "created", "approved"))
    assert got.exceptAll(ok).count() == 0 and ok.exceptAll(got).count() == 0
    assert spark.read.parquet(bad).count() == raw.count() - ok.count()


def test_gmv_stream_counts_each_line_once(spark):
    wh = jobs.warehouse(spark, _folder("odd"))
    base = _dir()
    _land(wh.raw.items, f"{base}/landing", 5)
    for _ in range(2):
        start_monthly_gmv(spark, f"{base}/landing", wh.orders, f"{base}/months", f"{base}/ckpt",
                          max_files_per_trigger=2).awaitTermination()
    got = monthly_gmv(spark, f"{base}/months")
    lines = wh.items.join(wh.orders.select("order_id", F.trunc("order_purchase_timestamp", "month").alias("month_start")),
                          "order_id")
    want = lines.groupBy("month_start").agg(F.sum("price").cast("decimal(38,2)").alias("gmv"),
                                            F.count("*").alias("lines"), F.count_distinct("order_id").alias("orders_count"))
    _same(got, want)


def test_pipeline_runs_end_to_end_and_stops_at_the_gate(spark):
    folder, target = _folder("sf0.001"), _dir()
    report = run_pipeline(spark, folder, target).collect()
    assert len(report) == 150
    counts = {r.table_name: r.row_count for r in jobs.table_row_counts(spark, folder).collect()}
    short = {**counts, "order_items": counts["order_items"] * 2}
    with pytest.raises(RowCountGateError, match="order_items"):
        run_pipeline(spark, folder, _dir(), expected_counts=short)


def test_csv_loader_with_declared_and_positional_columns(spark):
    base = _dir()
    with open(f"{base}/t.csv", "w") as fh:
        fh.write("a,b\n1,x\n2,y\n")
    typed = load_csv(spark, f"{base}/t.csv", schema="n int, s string")
    assert [tuple(r) for r in typed.collect()] == [(1, "x"), (2, "y")]


@pytest.mark.parametrize("name", ["mart_seller_performance", "mart_top_performers", "current_kpis", "payment_mix"])
def test_marts_over_stored_facts_equal_reference_sql(spark, name):
    from pathlib import Path

    from tests.conftest import duck_views

    folder = _folder("odd")
    df = getattr(jobs, name)(spark, folder, store=_dir())
    rows = df.collect()
    sql = (Path(jobs.__file__).resolve().parent / "plans" / "sql" / f"{name}.sql").read_text()
    result = duck_views(folder).execute(sql)
    assert_same_rows(rows, df.columns, result.fetchall(), [d[0] for d in result.description])


def _separate_failures(check, tables):
    """One declared check run on its own with the plain check functions (no fusing)."""
    from marketlens.operators import checks as chk
    from marketlens.plans import quality as q

    df = tables[check.table]
    col = check.columns[0]
    if check.kind == "not_null":
        return chk.not_null_violations(df, col).count()
    if check.kind == "unique":
        return chk.unique_violations(df, col).count()
    if check.kind == "unique_combination":
        return chk.unique_combination_violations(df, list(check.columns)).count()
    if check.kind == "accepted_values":
        return chk.accepted_values_violations(df, col, check.args["values"]).count()
    if check.kind == "range":
        a = check.args
        return chk.accepted_range_violations(df, col, a["min"], a["max"], a["inclusive"]).count()
    if check.kind == "expression":
        return chk.expression_violations(df, F.expr(check.args["predicate"])).count()
    if check.kind == "relationships":
        bad = chk.relationship_violations(df, col, tables[check.args["parent"]], check.args["field"])
        return bad.agg(F.coalesce(F.sum("child_rows"), F.lit(0))).collect()[0][0]
    rec = {"item_price": lambda: q.reconcile_item_price(tables["stg_order_items"], tables["fct_order_items"]),
           "order_total": lambda: q.reconcile_order_total(tables["stg_order_items"], tables["fct_orders"]),
           "payment_value": lambda: q.reconcile_payment_value(tables["stg_order_payments"], tables["fct_order_payments"])}
    return 0 if rec[check.args["fn"]]().collect()[0].passed else 1


def test_quality_report_equals_each_check_run_alone(spark):
    from marketlens.plans.quality import declared_checks, warehouse_tables

    folder = _folder("odd")
    stored = store_warehouse(spark, Sources(spark, folder), _dir())
    report = {r.check_name: r.failures for r in jobs.quality.quality_report(spark, stored).collect()}
    tables = warehouse_tables(stored)
    expected = {ck.check_name: _separate_failures(ck, tables) for ck in declared_checks()}
    assert report == expected


def test_build_counts_equal_the_lazy_tables(spark):
    folder = _folder("odd")
    spark.catalog.dropTempView("stg_order_items")
    built = {r.table_name: r.row_count for r in jobs.warehouse_build(spark, folder, target=_dir()).collect()}
    lazy = jobs.warehouse(spark, folder)
    assert spark.sql("SELECT count(price) AS n FROM stg_order_items").first().n == lazy.items.where("price IS NOT NULL").count()
    assert built == {name: getattr(lazy, name).count() for name in BUILD_ORDER}


def test_messy_csv_keeps_text_and_sets_bad_lines_aside(spark):
    from marketlens.sources.review_text import REVIEW_COLUMNS, load_messy_csv

    base = _dir()
    # Made-up review export: a quoted line break, doubled quotes, a blank, 'NA', then one line with an
    # extra field and one with a missing field.
    lines = [
        ",".join(REVIEW_COLUMNS),
        'r1,o1,5,"",\"line one\nline two\",2024-01-01 00:00:00,2024-01-02 00:00:00',
        'r2,o2,4,NA,"she said ""great"", really",2024-01-01 00:00:00,2024-01-02 00:00:00',
        'r3,o3,1,,"",2024-01-01 00:00:00,2024-01-02 00:00:00',
        'r4,o4,3,t,m,2024-01-01 00:00:00,2024-01-02 00:00:00,extra',
        'r5,o5,2,t,2024-01-01 00:00:00,2024-01-02 00:00:00',
    ]
    with open(f"{base}/reviews.csv", "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    good = load_messy_csv(spark, f"{base}/reviews.csv", REVIEW_COLUMNS, f"{base}/good", f"{base}/bad",
                          f"{base}/parsed")
    rows = {r.review_id: r for r in good.collect()}
    assert sorted(rows) == ["r1", "r2", "r3"]
    assert rows["r1"].review_comment_message == "line one\nline two" and rows["r1"].review_comment_title == ""
    assert rows["r2"].review_comment_title == "NA" and rows["r2"].review_comment_message == 'she said "great", really'
    assert rows["r3"].review_comment_title is None and rows["r3"].review_comment_message == ""
    rejects = [r.raw_text for r in spark.read.parquet(f"{base}/bad").collect()]
    assert len(rejects) == 2 and any("extra" in t for t in rejects)


def test_messy_csv_reads_one_file_in_many_tasks(spark, tmp_path):
    from marketlens.sources.review_text import load_messy_csv

    # Made-up comments with line breaks, quotes and commas wherever a split may fall, and a stray quote.
    comments = ["plain", 'two\nlines, "quoted"', '\n\n"\n', "a,\n" * 40, '","', "", '"\r\n,"']
    rows = [(str(i), comments[i % 7], "end") for i in range(300)]
    quoted = ["id,comment,last", *(",".join('"' + field.replace('"', '""') + '"' for field in row) for row in rows), '300,5" wide,end', "301,short"]
    (tmp_path / "one.csv").write_bytes("\n".join(quoted).encode() + b"\n")
    settings = {"spark.sql.files.maxPartitionBytes": "97", "spark.sql.files.openCostInBytes": "1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        load_messy_csv(spark, str(tmp_path / "one.csv"), ["id", "comment", "last"], *(str(tmp_path / name) for name in ("good", "bad", "parsed")))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(list((tmp_path / "parsed").glob("*.parquet"))) > 1
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "good")).collect())) == sorted([*rows, ("300", '5" wide', "end")])
    assert [row.raw_text for row in spark.read.parquet(str(tmp_path / "bad")).collect()] == ["301,short"]


@pytest.mark.parametrize("name", ["raw_ingest", "warehouse_build", "quality_report"])
def test_a_later_run_leaves_earlier_results_readable(spark, name):
    first = getattr(jobs, name)(spark, _folder("sf0.001"))
    second = getattr(jobs, name)(spark, _folder("sf0.001"))
    assert sorted(map(str, second.collect())) == sorted(map(str, first.collect()))


def test_loading_stops_when_a_table_is_not_written_whole(spark):
    report = spark.createDataFrame([("orders", True), ("sellers", False), ("products", False)], "table_name string, passed boolean")
    with pytest.raises(RuntimeError, match="products, sellers"):
        require_complete(report)
    assert require_complete(report.where("passed")).count() == 1


def test_other_facts_start_from_the_stored_order_fact(spark, tmp_path):
    wh = Warehouse(Sources(spark, _folder("sf0.001")), store=str(tmp_path / "wh"), keep=frozenset({"fct_orders"}))
    read = {name: " ".join(wh.plan(name).inputFiles()) for name in ("fct_order_items", "fct_order_payments", "fct_reviews")}
    assert all("/fct_orders/" in files for files in read.values())
    assert not any(f"/{raw}.parquet" in files for files in read.values() for raw in ("shop_orders", "customers"))
    lazy = Warehouse(Sources(spark, _folder("sf0.001")))
    for name in read:
        assert wh.plan(name).exceptAll(lazy.plan(name)).isEmpty() and lazy.plan(name).exceptAll(wh.plan(name)).isEmpty()


def test_stored_tables_pack_ids(spark, tmp_path):
    rows = spark.range(2000).select(F.md5(F.col("id").cast("string")).alias("id"))
    store_table(rows.coalesce(1), str(tmp_path / "t"))
    assert sum(file.stat().st_size for file in (tmp_path / "t").glob("*.parquet")) < 0.8 * 32 * 2000
