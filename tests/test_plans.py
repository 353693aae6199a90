"""Plan properties of every job: no cross products, Python only where intended, pruned Parquet reads."""

from __future__ import annotations

import os
import re

import pytest

from marketlens import jobs
from marketlens.__main__ import job_names

STORING = {"raw_ingest", "warehouse_build", "quality_report"}
PYTHON_ALLOWED = {"zip_city_resolution", "review_terms"}  # both strip accents, which Spark has no function for
NAMES = [n for n in job_names() if n not in STORING]


def _plan(spark, name):
    df = getattr(jobs, name)(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_no_cross_products_and_no_stray_python(spark, name):
    plan = _plan(spark, name)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if name not in PYTHON_ALLOWED:
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize("name", ["fct_orders", "mart_executive_summary", "seller_monthly_gmv", "price_histogram"])
def test_line_table_reads_only_needed_columns(spark, name):
    plan = _plan(spark, name)
    schemas = re.findall(r"order_items\.parquet\], PartitionFilters: \[[^\]]*\], PushedFilters: \[[^\]]*\], "
                         r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas, "no scan of the line table found"
    for schema in schemas:
        assert "shipping_limit_date" not in schema


def test_filters_reach_the_scan(spark):
    plan = _plan(spark, "check_not_accepted_values")
    assert re.search(r"PushedFilters: \[[^\]]*(In|EqualTo)\(payment_type", plan)


def test_library_source_avoids_forbidden_constructs():
    from pathlib import Path

    root = Path(jobs.__file__).resolve().parent
    text = "\n".join(p.read_text() for p in root.rglob("*.py"))
    for banned in ("localCheckpoint", "crossJoin", ".rdd.", "@udf", "F.udf(", "toPandas("):
        assert banned not in text, banned
