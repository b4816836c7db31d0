"""Merge, insert-only, keep-earliest, audited and guarded-reload operators on small tables."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlens.operators.refresh import (
    TableSpec,
    assert_unique_keys,
    audited_upsert,
    guarded_reload,
    insert_missing,
    keep_earliest,
    merge_into,
    new_table_path,
    read_target,
    refresh,
    refresh_bound,
    upsert,
)

D = dt.datetime


def _rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_upsert_updates_inserts_and_keeps(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    source = spark.createDataFrame([("b", 20), ("c", 30), (None, 33)], "k string, v int")
    out = upsert(target, source, ["k"])
    assert _rows(out, "k", "v") == sorted([("a", 1), ("b", 20), ("c", 30), (None, 33)], key=repr)


def test_duplicate_source_keys_rejected(spark):
    source = spark.createDataFrame([("a", 1), ("a", 2)], "k string, v int")
    with pytest.raises(ValueError):
        assert_unique_keys(source, ["k"])
    nulls = spark.createDataFrame([(None, 1), (None, 2)], "k string, v int")
    with pytest.raises(ValueError):
        assert_unique_keys(nulls, ["k"])


def test_insert_missing_never_changes_stored(spark):
    target = spark.createDataFrame([("a", D(2024, 3, 5))], "k string, t timestamp_ntz")
    source = spark.createDataFrame([("a", D(2024, 3, 1)), ("b", D(2024, 3, 2))], "k string, t timestamp_ntz")
    assert _rows(insert_missing(target, source, ["k"]), "k", "t") == [("b", D(2024, 3, 2))]


def test_keep_earliest_takes_min(spark):
    target = spark.createDataFrame([("a", D(2024, 3, 5)), ("b", D(2024, 3, 1))], "k string, t timestamp_ntz")
    source = spark.createDataFrame([("a", D(2024, 3, 2)), ("b", D(2024, 3, 9)), ("c", D(2024, 4, 1))], "k string, t timestamp_ntz")
    out = keep_earliest(target, source, ["k"], "t")
    assert _rows(out, "k", "t") == [("a", D(2024, 3, 2)), ("b", D(2024, 3, 1)), ("c", D(2024, 4, 1))]


def test_audited_upsert_stamps(spark):
    now1, now2 = D(2024, 5, 1), D(2024, 7, 1)
    first = audited_upsert(None, spark.createDataFrame([("a", 1.0)], "k string, v double"), ["k"], now1)
    second = audited_upsert(first, spark.createDataFrame([("a", 2.0), ("b", 3.0)], "k string, v double"), ["k"], now2)
    assert _rows(second, "k", "v", "created_at", "updated_at") == [("a", 2.0, now1, now2), ("b", 3.0, now2, now2)]


def test_merge_twice_is_idempotent_with_null_keys(spark):
    spec = TableSpec(name="t", keys=("day", "name"), period_col="day")
    path = new_table_path(spark, "idem")
    src = spark.createDataFrame(
        [(dt.date(2024, 3, 1), "x", 1.0), (dt.date(2024, 3, 1), None, 2.0), (dt.date(2024, 3, 2), "x", 3.0)],
        "day date, name string, v double",
    )
    merge_into(spark, spec, path, src)
    merge_into(spark, spec, path, src)
    assert _rows(read_target(spark, path), "day", "name", "v") == _rows(src, "day", "name", "v")


def test_partitioned_merge_leaves_untouched_partitions(spark):
    spec = TableSpec(name="t", keys=("day", "k"), period_col="day", partition_by="day")
    path = new_table_path(spark, "parts")
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    merge_into(spark, spec, path, spark.createDataFrame([(d1, "a", 1), (d2, "a", 2)], "day date, k string, v int"))
    merge_into(spark, spec, path, spark.createDataFrame([(d2, "a", 20), (d2, "b", 21)], "day date, k string, v int"))
    got = _rows(read_target(spark, path), "day", "k", "v")
    assert got == [(d1, "a", 1), (d2, "a", 20), (d2, "b", 21)]


def test_guarded_reload_keeps_rows_when_empty(spark):
    path = new_table_path(spark, "reload")
    full = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    assert guarded_reload(spark, path, full)
    assert not guarded_reload(spark, path, full.where("false"))
    assert _rows(read_target(spark, path), "k", "v") == [("a", 1), ("b", 2)]
    assert guarded_reload(spark, path, spark.createDataFrame([("c", 3)], "k string, v int"))
    assert _rows(read_target(spark, path), "k", "v") == [("c", 3)]


def test_refresh_bound_steps_back_from_latest(spark):
    spec = TableSpec(name="t", keys=("day",), period_col="day", lookback=2, default_start=D(2024, 3, 1))
    assert refresh_bound(None, spec) == D(2024, 3, 1)
    stored = spark.createDataFrame([(dt.date(2024, 4, 10),), (dt.date(2024, 4, 12),)], "day date")
    assert refresh_bound(stored, spec) == D(2024, 4, 10)


def test_refresh_restates_only_lookback_days(spark):
    spec = TableSpec(name="t", keys=("day",), period_col="day", lookback=1, default_start=D(2024, 3, 1))
    path = new_table_path(spark, "restate")
    facts = spark.createDataFrame(
        [(D(2024, 3, 1, 5), 1), (D(2024, 3, 2, 5), 1), (D(2024, 3, 3, 5), 1)], "ts timestamp_ntz, n int"
    )

    def compute(data):
        return lambda bound: (
            data.where(data.ts >= bound).groupBy(data.ts.cast("date").alias("day")).count()
        )

    refresh(spark, spec, path, compute(facts))
    # Late rows: one for 2024-03-01 (outside the one-day lookback), one for 2024-03-02.
    late = facts.unionByName(spark.createDataFrame([(D(2024, 3, 1, 9), 1), (D(2024, 3, 2, 9), 1)], "ts timestamp_ntz, n int"))
    bound = refresh(spark, spec, path, compute(late))
    assert bound == D(2024, 3, 2)
    got = _rows(read_target(spark, path), "day", "count")
    assert got == [(dt.date(2024, 3, 1), 1), (dt.date(2024, 3, 2), 2), (dt.date(2024, 3, 3), 1)]


def test_merge_earliest_appends_new_keys_and_rewrites_on_a_lowered_time(spark, tmp_path):
    import datetime as dt

    from ledgerlens.operators.refresh import merge_earliest, read_target

    path = str(tmp_path / "first_seen")
    schema = "k string, t timestamp_ntz"
    d = dt.datetime
    merge_earliest(spark, path, None, spark.createDataFrame([("a", d(2024, 5, 2)), (None, d(2024, 5, 3))], schema), ["k"], "t")
    files = sorted(p.name for p in (tmp_path / "first_seen").rglob("*.parquet"))
    # only new keys (b) and later times (a, NULL): an append, the first files stay
    later = spark.createDataFrame([("a", d(2024, 5, 9)), ("b", d(2024, 5, 4)), (None, d(2024, 5, 8))], schema)
    merge_earliest(spark, path, read_target(spark, path), later, ["k"], "t")
    after = sorted(p.name for p in (tmp_path / "first_seen").rglob("*.parquet"))
    assert set(files) < set(after)
    rows = {r.k: r.t for r in read_target(spark, path).collect()}
    assert rows == {"a": d(2024, 5, 2), "b": d(2024, 5, 4), None: d(2024, 5, 3)}
    # a late, earlier row for a: the table is rewritten with the minimum
    earlier = spark.createDataFrame([("a", d(2024, 5, 1)), ("c", d(2024, 5, 5))], schema)
    merge_earliest(spark, path, read_target(spark, path), earlier, ["k"], "t")
    rows = [(r.k, r.t) for r in read_target(spark, path).collect()]
    assert sorted(rows, key=str) == sorted(
        [("a", d(2024, 5, 1)), ("b", d(2024, 5, 4)), ("c", d(2024, 5, 5)), (None, d(2024, 5, 3))], key=str
    )
