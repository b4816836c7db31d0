"""Refreshes for successive run dates equal the jobs over the rows seen, also where a cohort has grown."""

from __future__ import annotations

import datetime as dt
import inspect

import pytest
from pyspark.sql import functions as F

from compare import diff
from ledgerlens import jobs
from ledgerlens.jobs import restated
from ledgerlens.maintenance import DATED_TABLES, dated_refresh
from ledgerlens.operators.refresh import new_table_path, read_target
from ledgerlens.sources.tables import Ledger, SeenUntil

DATES = [dt.date(2024, 5, 1), dt.date(2024, 6, 10)]


def stored(spark, path, cols):
    df = read_target(spark, path)
    return [] if df is None else [tuple(r) for r in df.select(*cols).collect()]


def expected(spark, name, folder, day):
    job = getattr(jobs, name)
    as_of = {"as_of": day} if "as_of" in inspect.signature(job).parameters else {}
    return job(spark, SeenUntil(folder, dt.datetime.combine(day, dt.time())), **as_of)


def test_a_folder_seen_until_a_time_bounds_all_facts(spark, data_root):
    seen = Ledger(spark, SeenUntil(str(data_root / "sf0.001"), dt.datetime(2024, 5, 1)), dt.datetime(2024, 4, 1))
    low, high = seen.near_txs.agg(F.min("block_timestamp"), F.max("block_timestamp")).first()
    assert dt.datetime(2024, 4, 1) <= low and high < dt.datetime(2024, 5, 1)
    assert seen.full.near_txs.agg(F.min("block_timestamp")).first()[0] < dt.datetime(2024, 4, 1)


def test_dated_tables_equal_their_jobs(spark, data_root):
    folder, root = str(data_root / "sf0.01"), new_table_path(spark, "dated")
    report = {(r["run_date"], r["table_name"]): (r["n_rows"], r["total"]) for r in dated_refresh(spark, folder, DATES, root).collect()}
    assert set(report) == {(d, n) for d in DATES for n in DATED_TABLES}
    for name, column in DATED_TABLES.items():
        for day in DATES:
            rows = expected(spark, name, folder, day)
            n, total = rows.agg(F.count("*"), F.sum(F.col(column).cast("double"))).first()
            assert report[day, name] == (n, pytest.approx(total or 0.0)), (name, day)
        assert diff(stored(spark, f"{root}/{name}", rows.columns), [tuple(r) for r in rows.collect()]) == [], name
    again = {(r["run_date"], r["table_name"]): (r["n_rows"], pytest.approx(r["total"])) for r in dated_refresh(spark, folder, DATES[1:], root).collect()}
    assert again == {k: v for k, v in report.items() if k[0] == DATES[1]}


@pytest.mark.parametrize("name", ["cohort_ledger_activity", "cohort_ledger_relay", "capital_in_action_activity"])
def test_members_that_join_later_get_their_old_days(spark, data_root, name):
    folder, path = str(data_root / "sf0.01"), new_table_path(spark, name)
    for day in DATES:
        seen = SeenUntil(folder, dt.datetime.combine(day, dt.time()))
        jobs.refresh_table(spark, name, seen, path)
        rows = getattr(jobs, name)(spark, seen)
        assert diff(stored(spark, path, rows.columns), [tuple(r) for r in rows.collect()]) == []


@pytest.mark.parametrize("joined", [["new"], ["idle"]])
def test_old_days_of_new_members_come_with_the_later_rows_in_one_pass(spark, joined):
    day = lambda d: d and dt.date(2024, 5, d)
    rows = [(1, "old"), (2, "new"), (2, "old"), (2, "old"), (3, "old"), (9, "new"), (9, "old"), (10, "old"), (None, "new"), (2, None)]
    facts = spark.createDataFrame([(day(d), user) for d, user in rows], "day date, user string")
    passes = []

    def run(since=None, members=None):
        passes.append(since)
        seen = facts if since is None else facts.where(F.col("day") >= F.lit(since.date()))
        return (seen if members is None else seen.join(members, "user", "left_semi")).groupBy("day").agg(F.count("user").alias("n"))

    got = restated(run, spark.createDataFrame([(j,) for j in joined], "user string"), dt.datetime(2024, 5, 9), per_member=False)
    later = [(day(9), 2), (day(10), 1)]
    assert sorted(map(tuple, got.collect())) == ([(day(2), 3)] if joined == ["new"] else []) + later
    assert passes == [None, dt.datetime(2024, 5, 2 if joined == ["new"] else 9)]
