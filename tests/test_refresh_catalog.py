"""Every catalogued derived table: a backfill equals the job over all rows, and a
second refresh (which re-reads only its lookback window) changes nothing."""

from __future__ import annotations

import datetime as dt
import inspect

import pytest

from pyspark.sql import functions as F

from compare import diff
from ledgerlens import jobs
from ledgerlens.operators.refresh import read_target

NOW = dt.datetime(2024, 7, 1)


def _rows(df, cols):
    # A partitioned write of no rows leaves no files; such a table reads as empty.
    return [] if df is None else [tuple(r) for r in df.select(*cols).collect()]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(jobs.TABLES))
def test_backfill_then_refresh_is_stable(spark, data_root, tmp_path, name, dataset):
    data_dir = str(data_root / dataset)
    path = str(tmp_path / name)
    job = getattr(jobs, name)
    # Reloads describe the day of the run.
    as_of = {"as_of": NOW.date()} if "as_of" in inspect.signature(job).parameters else {}
    expected = job(spark, data_dir, **as_of)
    cols = expected.columns
    jobs.refresh_table(spark, name, data_dir, path, now=NOW)
    first = _rows(read_target(spark, path), cols)
    assert diff(first, _rows(expected, cols)) == []
    jobs.refresh_table(spark, name, data_dir, path, now=NOW)
    second = _rows(read_target(spark, path), cols)
    assert diff(second, first) == []


def test_refresh_rewrites_only_recent_day_folders(spark, data_root, tmp_path):
    path = tmp_path / "sales_with_royalty"
    data_dir = str(data_root / "sf0.001")
    jobs.refresh_table(spark, "sales_with_royalty", data_dir, str(path), now=NOW)
    folders = sorted(p for p in path.iterdir() if p.name.startswith("day="))
    before = {p.name: sorted(f.name for f in p.iterdir()) for p in folders}
    jobs.refresh_table(spark, "sales_with_royalty", data_dir, str(path), now=NOW)
    after = {p.name: sorted(f.name for f in p.iterdir()) for p in sorted(path.iterdir()) if p.name.startswith("day=")}
    assert before.keys() == after.keys()
    assert after[folders[0].name] == before[folders[0].name]      # an old day is left as written
    assert after[folders[-1].name] != before[folders[-1].name]    # the last days are re-read and rewritten


def test_refresh_all_feeds_downstream_jobs_from_stored_tables(spark, data_root, tmp_path):
    from ledgerlens.maintenance import refresh_all

    data_dir = str(data_root / "sf0.001")
    root = str(tmp_path / "catalog")
    downstream = ["first_touch_qualification", "first_activity", "top_projects", "score_distribution",
                  "cohort_daily_tx", "cohort_ledger_funded", "cohort_ledger_activity", "capital_in_action",
                  "capital_in_action_activity", "project_daily_stats", "score_spread"]
    refresh_all(spark, data_dir, root, names=downstream, now=NOW)
    for name in downstream:
        expected = getattr(jobs, name)(spark, data_dir)
        cols = expected.columns
        assert diff(_rows(read_target(spark, f"{root}/{name}"), cols), _rows(expected, cols)) == [], name
    # An upstream folder whose stored first-activity table is emptied (altered for the test):
    # a job given that folder must read it, so its ledger has no member rows.
    altered = str(tmp_path / "altered")
    read_target(spark, f"{root}/first_activity").where(F.lit(False)).write.parquet(f"{altered}/first_activity")
    assert jobs.cohort_ledger_activity(spark, data_dir).count() > 0
    assert jobs.cohort_ledger_activity(spark, data_dir, upstream=altered).count() == 0
    spread = jobs.score_spread(spark, data_dir, upstream=root)
    plan = spark._jvm.PythonSQLUtils.explainString(spread._jdf.queryExecution(), "formatted")
    assert f"{root}/score_distribution" in plan and "wallet_scores" not in plan


def test_jobs_on_stored_upstream_tables_match_full_jobs(spark, data_root, tmp_path):
    from ledgerlens.maintenance import refresh_all

    data_dir = str(data_root / "sf0.001")
    root = str(tmp_path / "catalog")
    refresh_all(spark, data_dir, root, names=["zero_address_supply", "authorized_supply", "token_first_seen",
                                              "first_touch_qualification", "cohort_ledger_funded"], now=NOW)
    for name in ("circulating_supply", "authorized_circulation", "supply_calendar_fill", "new_tokens_monthly",
                 "estimated_balances", "negative_balances"):
        job = getattr(jobs, name)
        expected = job(spark, data_dir)
        cols = expected.columns
        assert diff(_rows(job(spark, data_dir, upstream=root), cols), _rows(expected, cols)) == [], name


def test_sales_with_a_repeated_key_refresh_as_the_job_returns_them(spark, data_root, tmp_path):
    # the odd-rows copy holds two sale records with one receipt and token
    data_dir = str(data_root / "odd")
    path = str(tmp_path / "sales")
    expected = jobs.sales_with_royalty(spark, data_dir)
    cols = expected.columns
    for _ in range(2):
        jobs.refresh_table(spark, "sales_with_royalty", data_dir, path, now=NOW)
        assert diff(_rows(read_target(spark, path), cols), _rows(expected, cols)) == []
