"""Every query that has reference SQL returns the same rows as that SQL run by DuckDB."""

from __future__ import annotations

from pathlib import Path

import pytest

from marketlens import jobs
from tests.compare import assert_same_rows

SQL_DIR = Path(jobs.__file__).resolve().parent / "plans" / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, dataset, name):
    folder, con = dataset
    df = getattr(jobs, name)(spark, folder)
    rows = df.collect()
    result = con.execute((SQL_DIR / f"{name}.sql").read_text())
    duck_cols = [d[0] for d in result.description]
    assert_same_rows(rows, df.columns, result.fetchall(), duck_cols)
