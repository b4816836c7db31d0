"""Stream maintenance: replayed or reordered micro-batches leave the batch job's result."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import diff
from ledgerlens import jobs
from ledgerlens.operators.refresh import read_target
from ledgerlens.plans import activity
from ledgerlens.sources.tables import read_table
from ledgerlens.streaming import refresh_stream

# Rows loaded before this time arrive in the first batch, the rest in a later one.
CUT = dt.datetime(2024, 5, 1)


RAW = {"time_col": "block_timestamp", "compute": activity.daily_tx_stats}
TALLIED = {"time_col": "day", "compute": lambda t: activity.tx_stats(activity.merged_tallies(t)), "reduce": activity.tx_tallies}


@pytest.mark.parametrize("way", [RAW, TALLIED], ids=["raw rows", "tallies"])
def test_daily_stats_batches_replayed_and_late(spark, data_root, tmp_path, way):
    txs = read_table(spark, str(data_root / "sf0.001"), "svm_txs")
    cut = CUT
    early, late = txs.where(txs["inserted_at"] < cut), txs.where(txs["inserted_at"] >= cut)
    run = refresh_stream.periodic_table_batch(jobs.TABLES["daily_tx_stats"], str(tmp_path / "target"), str(tmp_path / "landed"), **way)
    run(early, 0)
    run(early, 0)   # a replay of a batch that ran but was not committed
    run(late, 1)
    run(late, 1)
    cols = activity.daily_tx_stats(txs).columns
    got = [tuple(r) for r in read_target(spark, str(tmp_path / "target")).select(*cols).collect()]
    want = [tuple(r) for r in activity.daily_tx_stats(txs).collect()]
    assert diff(got, want) == []
    # Later batches can only read what was landed: no transaction, where tallies are kept.
    assert ("tx_id" in spark.read.parquet(str(tmp_path / "landed")).columns) == (way is RAW)


def test_first_seen_batches_keep_the_earliest(spark, data_root, tmp_path):
    txs = read_table(spark, str(data_root / "sf0.001"), "near_txs")
    cut = CUT

    def compute(batch):
        return batch.groupBy("signer_id").agg({"block_timestamp": "min"}).withColumnRenamed("min(block_timestamp)", "first_ts")

    run = refresh_stream.first_seen_batch(("signer_id",), "first_ts", str(tmp_path / "first"), compute)
    run(txs.where(txs["inserted_at"] >= cut), 0)   # later arrivals first
    run(txs.where(txs["inserted_at"] < cut), 1)
    run(txs.where(txs["inserted_at"] < cut), 1)
    got = [tuple(r) for r in read_target(spark, str(tmp_path / "first")).select("signer_id", "first_ts").collect()]
    assert diff(got, [tuple(r) for r in compute(txs).collect()]) == []


def test_a_landed_period_has_one_small_file_however_many_tasks_made_its_rows(spark, tmp_path):
    days = [dt.datetime(2024, 5, 1 + i % 3, 12) for i in range(90)]
    batch = spark.createDataFrame([(i, t) for i, t in enumerate(days)], "tx_id long, block_timestamp timestamp").repartition(6)
    land = tmp_path / "landed"
    refresh_stream.land_batch(batch, 0, str(land), "block_timestamp")
    assert [len(list(folder.rglob("*.parquet"))) for folder in land.glob("_period=*")] == [1, 1, 1]
    assert sorted(r.tx_id for r in spark.read.parquet(str(land)).collect()) == list(range(90))
