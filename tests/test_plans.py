"""Physical plans: no cartesian joins, no Python operators, filters and columns pushed to the scan."""

from __future__ import annotations

import datetime as dt
import inspect
import re

import pytest

from ledgerlens import jobs

JOBS = sorted(n for n, spec in jobs.TABLES.items()) + [
    "top_wallet_profiles", "volume_in_numeraire", "estimated_balances", "relay_cohort", "budget_opcode_tags",
    "priority_fee_split", "program_fee_attribution", "first_transfer_rows", "token_transfer_summary",
]


def _plan(df) -> str:
    """The formatted plan, which lists every pushed filter in full."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", sorted(set(JOBS)))
def test_no_cartesian_join_or_python(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, str(data_root / "sf0.001")))
    assert not re.search(r"CartesianProduct|BroadcastNestedLoopJoin", plan)
    assert not re.search(r"ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas|MapInPandas", plan)


@pytest.mark.parametrize("name", ["daily_tx_stats", "daily_tx_fees", "exchange_flows", "bridge_flows_by_platform", "nft_platform_daily"])
def test_refresh_bound_reaches_the_scan(spark, data_root, name):
    assert "since" in inspect.signature(getattr(jobs, name)).parameters
    plan = _plan(getattr(jobs, name)(spark, str(data_root / "sf0.001"), since=dt.datetime(2024, 6, 1)))
    pushed = re.findall(r"PushedFilters: ([^\n]*)", plan)
    assert pushed
    assert any("GreaterThanOrEqual(block_timestamp,2024-06-01" in p for p in pushed)


def test_scan_reads_only_used_columns(spark, data_root):
    plan = _plan(jobs.daily_active_signers(spark, str(data_root / "sf0.001")))
    schemas = re.findall(r"ReadSchema: ([^\n]*)", plan)
    assert len(schemas) == 1
    assert "signers" in schemas[0] and "block_timestamp" in schemas[0]
    assert "log_messages" not in schemas[0] and "instructions" not in schemas[0] and "fee" not in schemas[0]


def test_label_filter_reaches_the_scan(spark, data_root):
    plan = _plan(jobs.exchange_flows(spark, str(data_root / "sf0.001")))
    scans = re.findall(r"\(\d+\) Scan parquet[^\n]*\nOutput[^\n]*\nBatched[^\n]*\nLocation: [^\n]*\n(?:PartitionFilters[^\n]*\n)?PushedFilters: ([^\n]*)", plan)
    assert any("EqualTo(label_type,cex)" in p for p in scans)


def test_day_folders_are_pruned_by_the_refresh_bound(spark, data_root, tmp_path):
    from ledgerlens.operators.refresh import write_clustered
    from ledgerlens.sources.tables import read_table

    src = str(data_root / "sf0.001")
    txs = read_table(spark, src, "svm_txs")
    write_clustered(txs.withColumn("day", txs["block_timestamp"].cast("date")), str(tmp_path / "svm_txs.parquet"), "day", ["block_timestamp"])
    since = dt.datetime(2024, 6, 1, 12)
    got = jobs.daily_tx_stats(spark, str(tmp_path), since=since)
    assert re.search(r"PartitionFilters: \[[^\n]*day[^\n]*>= 2024-06-01", _plan(got))
    want = jobs.daily_tx_stats(spark, src, since=since)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
