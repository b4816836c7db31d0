"""Refreshes over all history, several run dates, lagging groups, failures and restarted streams."""

from __future__ import annotations

import datetime as dt
import os
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.operators import refresh as ops
from ledgerlens.plans import activity
from ledgerlens.sources.tables import SCHEMAS, Ledger
from ledgerlens.streaming import refresh_stream

FACTS = ("svm_txs", "svm_instrs", "svm_transfers", "near_txs")


def rows(df) -> list[str]:
    return sorted(str(r) for r in df.collect())


@pytest.fixture(scope="module")
def moved(spark, data_root, tmp_path_factory):
    """The ledger with its facts 400 days earlier; the shift is made for the test."""
    folder = str(tmp_path_factory.mktemp("moved"))
    for name in FACTS:
        df = spark.read.schema(SCHEMAS[name]).parquet(str(data_root / "sf0.001" / f"{name}.parquet"))
        df.withColumn("block_timestamp", F.expr("block_timestamp - interval 400 days")).write.parquet(f"{folder}/{name}.parquet")
    os.symlink(data_root / "sf0.001" / "addr_labels.parquet", f"{folder}/addr_labels.parquet")
    return folder


@pytest.mark.parametrize("name", ["signer_first_tx", "daily_tx_stats", "relay_usage", "monthly_active_signers"])
def test_backfill_covers_all_history(spark, moved, name):
    path = ops.new_table_path(spark, name)
    jobs.refresh_table(spark, name, moved, path)
    full = getattr(jobs, name)(spark, moved)
    assert full.count() > 0
    assert rows(ops.read_target(spark, path).select(*full.columns)) == rows(full)


def test_backfill_from_a_given_start(spark, data_root):
    path, start = ops.new_table_path(spark, "late"), dt.datetime(2024, 6, 1)
    jobs.refresh_table(spark, "daily_tx_fees", str(data_root / "sf0.001"), path, start=start)
    assert ops.read_target(spark, path).agg(F.min("day")).first()[0] >= start.date()


@pytest.mark.parametrize("name", ["signer_lifetime_summary", "dex_stats", "program_fee_attribution"])
def test_reloads_follow_the_run_date(spark, data_root, name):
    folder, path = str(data_root / "sf0.001"), ops.new_table_path(spark, name)
    for day in (dt.date(2024, 5, 1), dt.date(2024, 6, 20)):
        jobs.refresh_table(spark, name, folder, path, now=dt.datetime.combine(day, dt.time(12)))
        assert rows(ops.read_target(spark, path)) == rows(getattr(jobs, name)(spark, folder, as_of=day))


def test_time_bounds_ignore_the_process_time_zone(spark, data_root, monkeypatch):
    since = dt.datetime(2024, 5, 1)
    count = lambda: Ledger(spark, str(data_root / "sf0.01"), since).near_txs.count()
    expected = Ledger(spark, str(data_root / "sf0.01")).near_txs.where("block_timestamp >= timestamp_ntz'2024-05-01'").count()
    for zone in ("America/Los_Angeles", "Asia/Tokyo", "UTC"):
        monkeypatch.setenv("TZ", zone)
        time.tzset()
        assert count() == expected
    monkeypatch.undo()
    time.tzset()


def test_new_and_lagging_groups_load_in_full(spark, data_root):
    folder, path = str(data_root / "sf0.001"), ops.new_table_path(spark, "scores")
    full = jobs.score_distribution(spark, folder)
    chains = [r[0] for r in full.select("chain").distinct().orderBy("chain").collect()]
    part = full.where((F.col("chain") == chains[0]) | ((F.col("chain") == chains[1]) & (F.col("score_date") < "2024-05-10")))
    ops.merge_into(spark, jobs.TABLES["score_distribution"], path, part)
    jobs.refresh_table(spark, "score_distribution", folder, path)
    assert rows(ops.read_target(spark, path).select(*full.columns)) == rows(full)


def test_every_group_is_read_again_from_its_own_bound(spark):
    spec = ops.TableSpec("scores", ("chain", "day"), "day", 2, partition_by="day", group_col="chain")
    day = lambda n: dt.date(2024, 5, n)
    schema = "chain string, day date, n int"
    stored = [("live", day(1), 0), ("live", day(20), 0), ("stopped", day(3), 0), (None, day(10), 0)]
    path = ops.new_table_path(spark, "groups")
    ops.merge_into(spark, spec, path, spark.createDataFrame(stored, schema))
    now = [("live", day(1), 1), ("live", day(17), 1), ("live", day(18), 1), ("live", day(20), 1), ("stopped", day(1), 1),
           (None, day(7), 1), (None, day(8), 1), ("new", day(1), 1)]
    source = spark.createDataFrame(now, schema)
    bounds = ops.group_bounds(ops.read_target(spark, path), spec)
    assert {g: b.day for g, b in bounds.items()} == {"live": 18, "stopped": 1, None: 8}
    read = [("live", day(18), 1), ("live", day(20), 1), ("stopped", day(1), 1), (None, day(8), 1), ("new", day(1), 1)]
    assert rows(ops.due_rows(source, spec, bounds)) == rows(spark.createDataFrame(read, schema))
    # Without a stored NULL group, rows without a group are all read.
    del bounds[None]
    assert ops.due_rows(source, spec, bounds).where("chain IS NULL").count() == 2
    assert ops.refresh(spark, spec, path, lambda bound: source).day == 1
    kept = [("live", day(1), 0), ("stopped", day(3), 0), (None, day(10), 0)]
    assert rows(ops.read_target(spark, path).select("chain", "day", "n")) == rows(spark.createDataFrame(read + kept, schema))


def test_group_bounds_reach_the_scan(spark, data_root):
    spec = jobs.TABLES["score_distribution"]
    full = jobs.score_distribution(spark, str(data_root / "sf0.001"))
    due = ops.due_rows(full, spec, {"near": dt.datetime(2024, 6, 10), "base": dt.datetime(2024, 5, 6)})
    plan = spark._jvm.PythonSQLUtils.explainString(due._jdf.queryExecution(), "formatted")
    pushed = next(line for line in plan.splitlines() if "PushedFilters" in line)
    assert "2024-06-10" in pushed and "2024-05-06" in pushed


def test_months_are_counted_from_stored_days(spark, data_root, tmp_path):
    folder, root = str(data_root / "sf0.001"), str(tmp_path)
    full = jobs.monthly_active_signers(spark, folder)
    for _ in range(2):
        for name in ("daily_signers", "monthly_active_signers"):
            jobs.refresh_table(spark, name, folder, f"{root}/{name}", upstream=root)
        assert rows(ops.read_target(spark, f"{root}/monthly_active_signers").select(*full.columns)) == rows(full)
    since = jobs.monthly_active_signers(spark, folder, since=dt.datetime(2024, 5, 1), upstream=root)
    plan = spark._jvm.PythonSQLUtils.explainString(since._jdf.queryExecution(), "formatted")
    assert "near_txs" not in plan and "PartitionFilters: [isnotnull(day" in plan
    assert rows(since) == rows(full.where("month >= '2024-05-01'"))


def test_a_failed_publish_keeps_the_old_rows(spark, monkeypatch):
    path = ops.new_table_path(spark, "reload")
    old, new = (spark.createDataFrame([(k,)], "k string") for k in "ab")
    assert ops.guarded_reload(spark, path, old)

    def failing(spark, path, version):
        raise OSError("made to fail")

    monkeypatch.setattr(ops, "list_version", failing)
    with pytest.raises(OSError, match="made to fail"):
        ops.guarded_reload(spark, path, new)
    assert rows(ops.read_target(spark, path)) == rows(old)
    with pytest.raises(Exception, match="broken"):
        ops.guarded_reload(spark, path, new.select(F.raise_error(F.lit("broken")).cast("string").alias("k")))
    assert rows(ops.read_target(spark, path)) == rows(old)


def test_readers_find_a_whole_table_while_it_is_reloaded(spark):
    path = ops.new_table_path(spark, "reload")
    version = lambda n: spark.range(1_000).select(F.lit(n).alias("version"))
    ops.guarded_reload(spark, path, version(0))
    begun, seen, done = ops.read_target(spark, path), [], threading.Event()

    def read() -> None:
        while not done.is_set() or len(seen) < 2:
            seen.append(tuple(ops.read_target(spark, path).agg(F.min("version"), F.max("version"), F.count("*")).first()))

    with ThreadPoolExecutor(1) as pool:
        reader = pool.submit(read)
        for n in range(1, 4):
            ops.guarded_reload(spark, path, version(n))
        done.set()
        reader.result()
    assert all(low == high and n == 1_000 for low, high, n in seen)
    assert [low for low, _, _ in seen] == sorted(low for low, _, _ in seen)
    assert begun.distinct().collect()[0][0] == 0 and ops.read_target(spark, path).distinct().collect()[0][0] == 3
    assert not ops.guarded_reload(spark, path, version(4).limit(0))
    assert ops.read_target(spark, path).distinct().collect()[0][0] == 3


def test_first_seen_merges_open_only_their_key_folders(spark):
    path = ops.new_table_path(spark, "first")
    rows = lambda ids, day: spark.createDataFrame([(f"k{i}", dt.datetime(2024, 5, day)) for i in ids], "k string, t timestamp_ntz")
    times = lambda: {r["k"]: r["t"].day for r in ops.read_target(spark, path).collect()}
    ops.merge_earliest(spark, path, None, rows(range(300), 9), ["k"], "t")
    files = {p: p.stat().st_mtime_ns for p in Path(path.removeprefix("file:")).rglob("*.parquet")}
    assert len({p.parent for p in files}) == ops.KEY_BUCKETS
    batch = rows([5, 6, 1000], 20).unionByName(rows([7], 2))
    ops.merge_earliest(spark, path, ops.read_target(spark, path), batch, ["k"], "t")
    assert times() == {f"k{i}": 9 for i in range(300)} | {"k1000": 20, "k7": 2}
    changed = {p.parent for p in Path(path.removeprefix("file:")).rglob("*.parquet") if files.get(p) != p.stat().st_mtime_ns}
    assert 1 <= len(changed) <= 2  # the folder of the new key and that of the lowered one
    stored = ops.read_target(spark, path)
    plan = ops.in_buckets(stored, stored.where("k in ('k5', 'k6')"))._jdf.queryExecution().executedPlan().toString()
    assert "key_bucket" in plan.split("PartitionFilters")[1].split("]")[0]


def test_merge_reads_only_folders_between_touched_days(spark):
    path = ops.new_table_path(spark, "days")
    spark.range(20).select(F.expr("date_add(date'2024-01-01', int(id))").alias("day"), "id").write.partitionBy("day").parquet(path)
    touched = spark.createDataFrame([(dt.date(2024, 1, 18),), (dt.date(2024, 1, 20),)], "day date")
    kept = ops.in_touched_partitions(spark.read.parquet(path), touched, "day")
    assert sorted(r["id"] for r in kept.collect()) == [17, 19]
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "2024-01-18" in plan.split("PartitionFilters")[1].split("]")[0]


def test_a_new_checkpoint_neither_loses_nor_doubles_rows(spark, data_root, tmp_path):
    txs = spark.read.schema(SCHEMAS["svm_txs"]).parquet(str(data_root / "sf0.001" / "svm_txs.parquet"))
    source, target, land = str(tmp_path / "in"), str(tmp_path / "stats"), str(tmp_path / "land")
    batch = refresh_stream.periodic_table_batch(jobs.TABLES["daily_tx_stats"], target, land, "block_timestamp", activity.daily_tx_stats, ["tx_id"])
    for turn in (0, 1):
        txs.where(F.crc32("tx_id") % 2 == turn).write.mode("append").parquet(source)
        arrivals = spark.readStream.schema(SCHEMAS["svm_txs"]).parquet(source)
        refresh_stream.start(arrivals, batch, str(tmp_path / f"checkpoint-{turn}")).awaitTermination()
    expected = activity.daily_tx_stats(txs)
    assert rows(ops.read_target(spark, target).select(*expected.columns)) == rows(expected)
