"""Every job with reference SQL returns the same rows as DuckDB running that SQL.

Runs on the smallest scale and on the odd-rows copy (NULLs, repeated rows and
repeated keys).
"""

from __future__ import annotations

from pathlib import Path

import pytest

from compare import SQL_DIR, diff, duck, run_sql
from ledgerlens import jobs, maintenance

SQL_FILES = sorted(SQL_DIR.glob("*.sql"))
DATASETS = ("sf0.001", "odd")


def _job(name: str):
    fn = getattr(jobs, name, None) or getattr(maintenance, name, None)
    assert fn is not None, f"no job named {name}"
    return fn


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
def test_job_matches_sql(spark, data_root, sql_file: Path, dataset: str):
    data_dir = str(data_root / dataset)
    df = _job(sql_file.stem)(spark, data_dir)
    cols, expected = run_sql(duck(data_dir), sql_file.read_text())
    assert list(df.columns) == cols
    got = [tuple(r) for r in df.collect()]
    assert diff(got, expected) == []
