"""Incremental maintenance of derived Parquet tables.

A derived table is recomputed over a trailing window and merged into its stored
rows by key. The pieces:

* ``refresh_bound`` reads the table's own latest period (one small aggregate) and
  turns it into a literal lower bound, so the source filter reaches the scan.
* ``upsert``, ``insert_missing``, ``keep_earliest`` and ``audited_upsert`` are pure
  ``DataFrame -> DataFrame`` merges; keys compare NULL-safe, so a NULL key is
  stored once instead of being inserted again on every run.
* ``merge_earliest`` keeps first-seen tables in folders by a hash of the key, opens only those a batch has keys in,
  appends new keys and rewrites a folder only when one of its stored times is lowered.
* ``write_merged`` publishes a merge. The merged rows are checkpointed to the
  session's checkpoint folder first, which cuts their lineage off the files
  about to be replaced; a partitioned table then overwrites only the partitions
  the source touched.
* ``guarded_reload`` writes a full reload as a new version of the table and lists it only when it is non-empty and
  complete. Readers take the last listed version, so they find a whole table at any time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ledgerlens.functions.scalar import moment

from ledgerlens.operators.joins import null_safe_on


@dataclass(frozen=True)
class TableSpec:
    """How a derived table is keyed and kept current.

    ``period_col`` is the target column whose latest value sets the refresh bound;
    ``lookback`` counts ``unit`` periods (day, week or month) before it.
    ``mode`` is one of upsert, insert_missing, keep_earliest or reload.
    ``partition_by`` names the layout column whose touched partitions are
    rewritten; without it a merge rewrites the whole table. ``partition_from``
    names a timestamp column whose UTC date fills ``partition_by`` when rows
    are stored, for tables keyed by an entity whose time never changes (a
    transaction, a sale): each key then always lands in the same folder, and a
    refresh rewrites only the days it re-read.
    ``group_col`` keeps one high-water mark per group (for example per chain),
    so a lagging group is not skipped by a leading one. ``repeated_keys``
    accepts a source that repeats a key (two records of one sale): all source
    rows of a key then replace its stored rows, which stays idempotent.
    """

    name: str
    keys: tuple[str, ...]
    period_col: str | None = None
    lookback: int = 2
    unit: str = "day"
    mode: str = "upsert"
    partition_by: str | None = None
    partition_from: str | None = None
    default_start: dt.datetime = dt.datetime(1970, 1, 1)
    group_col: str | None = None
    time_col: str | None = None
    audit: bool = False
    repeated_keys: bool = False
    extra: Mapping[str, object] = field(default_factory=dict)


# ---------------------------------------------------------------- state


def _as_datetime(v: object) -> dt.datetime:
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    raise TypeError(f"not a time value: {v!r}")


def step_back(value: dt.datetime, n: int, unit: str) -> dt.datetime:
    """``value`` less ``n`` units, floored to the start of that unit.

    ``day_exact`` steps back whole days without flooring, for tables keyed by
    an exact first-seen time.
    """
    if unit == "day_exact":
        return value - dt.timedelta(days=n)
    if unit == "day":
        d = value.date() - dt.timedelta(days=n)
        return dt.datetime(d.year, d.month, d.day)
    if unit == "week":
        d = value.date() - dt.timedelta(days=7 * n)
        d = d - dt.timedelta(days=d.weekday())
        return dt.datetime(d.year, d.month, d.day)
    if unit == "month":
        months = value.year * 12 + (value.month - 1) - n
        return dt.datetime(months // 12, months % 12 + 1, 1)
    if unit == "hour":
        return value.replace(minute=0, second=0, microsecond=0) - dt.timedelta(hours=n)
    raise ValueError(unit)


def latest_value(target: DataFrame | None, col: str):
    """The target's greatest ``col``, or None for a missing or empty target."""
    if target is None:
        return None
    return target.agg(F.max(col)).first()[0]


def refresh_bound(target: DataFrame | None, spec: TableSpec, start: dt.datetime | None = None) -> dt.datetime:
    """Lower time bound of the rows a refresh must re-read.

    The stored latest period less the lookback, floored to the period start so
    that a re-read bucket is always complete. An empty target is backfilled from
    ``start``, by default from the table's ``default_start``.
    """
    latest = None if spec.period_col is None else latest_value(target, spec.period_col)
    if latest is None:
        return start or spec.default_start
    return step_back(_as_datetime(latest), spec.lookback, spec.unit)


def group_bounds(target: DataFrame, spec: TableSpec) -> dict[object, dt.datetime]:
    """The lower time bound of every stored group, such as a chain; one without any period has none."""
    latest = target.groupBy(spec.group_col).agg(F.max(spec.period_col)).collect()
    return {group: step_back(_as_datetime(at), spec.lookback, spec.unit) for group, at in latest if at is not None}


def due_rows(source: DataFrame, spec: TableSpec, bounds: Mapping[object, dt.datetime]) -> DataFrame:
    """Rows of ``source`` from their own group's bound on, and all rows of groups without one.

    Plain comparisons on grouping columns, so that Catalyst moves them below the aggregate and into the scan.
    """
    group, period = F.col(spec.group_col), F.col(spec.period_col)
    is_date = dict(source.dtypes)[spec.period_col] == "date"
    due = ~group.isin([g for g in bounds if g is not None])
    if None not in bounds:
        due = due | group.isNull()
    for name, bound in bounds.items():
        own = group.isNull() if name is None else group == F.lit(name)
        due = due | (own & (period >= (F.lit(bound.date()) if is_date else moment(bound))))
    return source.where(due)


# ---------------------------------------------------------------- merges


def assert_unique_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Raise when ``source`` holds a key twice; a merge would then be ambiguous."""
    dup = source.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"source has duplicate keys {list(keys)}: {dup[0].asDict()}")


def upsert(target: DataFrame | None, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows whose key is not in ``source``, plus all of ``source``.

    Matching keys are updated, new keys inserted, and nothing is deleted.
    """
    if target is None:
        return source
    kept = target.join(source, null_safe_on(target, source, keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def insert_missing(target: DataFrame | None, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``source`` whose key is not stored yet; stored rows never change."""
    if target is None:
        return source
    return source.join(target, null_safe_on(source, target, keys), "left_anti")


def keep_earliest(
    target: DataFrame | None, source: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Merge keeping, per key, the smaller of the stored and the new time."""
    if target is None:
        return source
    both = target.select(*keys, time_col).unionByName(source.select(*keys, time_col))
    return both.groupBy(*keys).agg(F.min(time_col).alias(time_col))


def audited_upsert(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    now: dt.datetime,
    created_col: str = "created_at",
    updated_col: str = "updated_at",
) -> DataFrame:
    """Upsert stamping ``created_col`` on insert and ``updated_col`` on every write."""
    now_lit = moment(now)
    if target is None:
        return source.withColumns({created_col: now_lit, updated_col: now_lit})
    stored = target.select(*keys, F.col(created_col).alias("_created"))
    stamped = (
        source.alias("s")
        .join(stored.alias("t"), null_safe_on(source, stored, keys), "left")
        .select(
            *[F.col(f"s.{c}") for c in source.columns],
            F.coalesce(F.col("t._created"), now_lit).alias(created_col),
            now_lit.alias(updated_col),
        )
    )
    kept = target.join(source, null_safe_on(target, source, keys), "left_anti")
    return kept.unionByName(stamped.select(*target.columns))


def conform(df: DataFrame, schema: T.StructType, defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Cast ``df`` to ``schema``; columns it lacks take their default (or NULL)."""
    defaults = defaults or {}
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


# ---------------------------------------------------------------- storage


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Derived tables of the maintenance jobs live below it when the caller gives
    no path. It must be set (``spark.checkpoint.dir``); no local default is
    guessed, since a machine-local folder is invisible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running maintenance jobs")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's table, below the checkpoint folder."""
    return f"{work_root(spark)}/ledgerlens/{name}-{uuid.uuid4().hex[:12]}"


def read_target(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table at ``path``, or None when nothing was published yet.

    Of a reloaded table this is the last listed version.
    """
    versions = listed_versions(spark, path)
    try:
        return spark.read.parquet(f"{path.rstrip('/')}/{_VERSIONS}/{versions[-1]}" if versions else path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used for a derived set (a cohort, a list of swap transactions) that one job
    joins several times: Catalyst re-plans each use with different pushed
    filters, so the exchanges are not reused and every use would re-read the
    fact tables. The checkpoint files live in the session's checkpoint folder,
    so the result survives the loss of the executors that computed it.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_merged(
    spark: SparkSession,
    path: str,
    merged: DataFrame,
    partition_by: str | None = None,
    touched_only: bool = True,
) -> None:
    """Publish merged rows to ``path``.

    With ``partition_by``, only the partitions present in ``merged`` are
    replaced (dynamic partition overwrite); the rest of the table is untouched.
    """
    if partition_by:
        # Rebalance on the partition column: rows of a folder meet in few tasks, so
        # each folder gets few files, while adaptive execution splits a large
        # folder over several tasks and merges small ones.
        merged = merged.hint("rebalance", partition_by)
    merged = materialize(merged)
    writer = merged.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
        if touched_only:
            writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


#: First-seen tables lie in so many folders, by a hash of their key.
KEY_BUCKETS = 64
_BUCKET = "key_bucket"


def merge_earliest(
    spark: SparkSession,
    path: str,
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    time_col: str,
) -> None:
    """Publish a keep-earliest merge that reads and writes only the folders which ``source`` has keys in.

    Source keys are matched with the stored ones of their folders (NULL-safe). Keys not stored yet are appended as
    new files, which is the usual refresh: first-seen tables mostly gain keys. Only folders in which a
    stored time is lowered (a late, earlier row) are rewritten, with the least time per key.
    """
    source = source.select(*keys, time_col).withColumn(_BUCKET, F.pmod(F.xxhash64(*keys), F.lit(KEY_BUCKETS)).cast("int"))
    if target is None or _BUCKET not in target.columns:
        # A new table, or one that isn't laid out by key yet.
        whole = keep_earliest(target, source, [*keys], time_col) if target is not None else source.drop(_BUCKET)
        whole = whole.withColumn(_BUCKET, F.pmod(F.xxhash64(*keys), F.lit(KEY_BUCKETS)).cast("int"))
        write_merged(spark, path, whole, _BUCKET, touched_only=False)
        return
    source = materialize(source)
    stored = in_buckets(target, source).select(*keys, time_col, _BUCKET)
    old = stored.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col(time_col).alias("_old"), F.lit(True).alias("_stored"))
    cond = F.lit(True)
    for k in keys:
        cond = cond & source[k].eqNullSafe(old[f"_k_{k}"])
    matched = materialize(source.join(old, cond, "left").select(*keys, time_col, _BUCKET, "_old", "_stored"))
    lowered = matched.where(F.col(time_col) < F.col("_old")).select(_BUCKET).distinct()
    new = matched.where(F.col("_stored").isNull()).select(*keys, time_col, _BUCKET)
    append_rows(path, new.join(lowered, _BUCKET, "left_anti").select(*new.columns), _BUCKET)
    changed = in_buckets(stored, lowered)
    again = keep_earliest(changed, source.join(lowered, _BUCKET, "left_semi"), [*keys, _BUCKET], time_col)
    if not lowered.isEmpty():
        write_merged(spark, path, again, _BUCKET)


def in_buckets(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows of ``stored`` in the key folders that ``rows`` fall into; the scan opens no others."""
    return stored.where(F.col(_BUCKET).isin([r[0] for r in rows.select(_BUCKET).distinct().collect()]))


def append_rows(path: str, rows: DataFrame, partition_by: str | None = None) -> None:
    writer = (rows.hint("rebalance", partition_by) if partition_by else rows).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def refresh(
    spark: SparkSession,
    spec: TableSpec,
    path: str,
    compute: Callable[[dt.datetime], DataFrame],
    now: dt.datetime | None = None,
    start: dt.datetime | None = None,
) -> dt.datetime:
    """Run one refresh of the table at ``path``; returns the bound it used.

    ``compute(bound)`` builds the table's rows from sources filtered to
    ``time >= bound``. The result is merged by ``spec.mode`` and published.
    With ``group_col`` every group is re-read from its own bound, groups that are not stored yet are backfilled,
    and the least bound is returned.
    """
    target = read_target(spark, path)
    if spec.group_col and target is not None:
        bounds, begin = group_bounds(target, spec), start or spec.default_start
        bound = min(bounds.values(), default=begin)
        source = due_rows(compute(begin), spec, bounds)
    else:
        bound = refresh_bound(target, spec, start)
        source = compute(bound)
    merge_into(spark, spec, path, source, now=now, target=target)
    return bound


def merge_into(
    spark: SparkSession,
    spec: TableSpec,
    path: str,
    source: DataFrame,
    now: dt.datetime | None = None,
    target: DataFrame | None = None,
) -> None:
    """Merge ``source`` into the table at ``path`` by ``spec.mode`` and publish it.

    ``target`` is the stored table when the caller already read it.
    """
    if target is None:
        target = read_target(spark, path)
    keys = list(spec.keys)
    if spec.mode == "reload":
        guarded_reload(spark, path, source)
        return
    if spec.partition_from:
        source = source.withColumn(spec.partition_by, F.to_date(F.col(spec.partition_from)))
    if spec.mode == "insert_missing":
        new_rows = insert_missing(target, source, keys)
        append_rows(path, new_rows.select(*(target.columns if target is not None else source.columns)))
        return
    # The key check, the touched partitions and the merge all read the source:
    # compute it once rather than re-reading its fact window three times.
    source = materialize(source)
    if not spec.repeated_keys:
        assert_unique_keys(source, keys)
    if spec.mode == "keep_earliest":
        merge_earliest(spark, path, target, source, keys, spec.time_col)
        return
    if spec.partition_by and target is not None:
        # Only stored rows of the partitions the source rewrites take part.
        target = in_touched_partitions(target, source.select(spec.partition_by), spec.partition_by)
    if spec.audit:
        if now is None:
            raise ValueError("an audited upsert needs the run time 'now'")
        merged = audited_upsert(target, source, keys, now)
    else:
        merged = upsert(target, source, keys)
    write_merged(spark, path, merged, spec.partition_by)


def in_touched_partitions(stored: DataFrame, touched: DataFrame, column: str) -> DataFrame:
    """Rows of ``stored`` whose partition ``column`` occurs in ``touched``.

    The least and greatest value become literals, so that the scan lists only
    the folders between them; the semi join leaves out those in the gaps.
    """
    low, high = touched.agg(F.min(column), F.max(column)).first()
    if low is None:
        return stored.where(F.lit(False))
    return stored.where(F.col(column).between(F.lit(low), F.lit(high))).join(touched.distinct(), column, "left_semi")


#: Folders inside a reloaded table: its versions, and an empty file named like each version that is complete.
_VERSIONS, _LISTED = "_versions", "_listed"


def _file_system(spark: SparkSession, path: str):
    """The Hadoop path of ``path`` and the storage it lies on."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsc.hadoopConfiguration())


def listed_versions(spark: SparkSession, path: str) -> list[str]:
    """The complete versions of a reloaded table, oldest first; none for a table that is stored as it is."""
    place, system = _file_system(spark, f"{path.rstrip('/')}/{_LISTED}")
    return sorted(f.getPath().getName() for f in system.listStatus(place)) if system.exists(place) else []


def list_version(spark: SparkSession, path: str, version: str) -> None:
    """Make a complete version the current one: one new, empty file, which any storage creates at once or not at all."""
    place, system = _file_system(spark, f"{path.rstrip('/')}/{_LISTED}/{version}")
    system.create(place, False).close()


def guarded_reload(spark: SparkSession, path: str, result: DataFrame) -> bool:
    """Replace all rows of ``path`` with ``result`` unless it is empty.

    The result is written in full as a new version inside the table's folder and then listed. A write that fails
    raises and leaves the listed versions as they are. Nothing is renamed or overwritten: a reader that has begun on
    an earlier version finishes on it. Returns whether the table was replaced. Earlier versions stay.
    """
    versions = listed_versions(spark, path)
    number = int(versions[-1].partition("-")[0]) + 1 if versions else 1
    version = f"{number:08d}-{uuid.uuid4().hex[:12]}"
    staging = f"{path.rstrip('/')}/{_VERSIONS}/{version}"
    result.write.mode("error").parquet(staging)
    if spark.read.parquet(staging).isEmpty():
        return False
    list_version(spark, path, version)
    return True


def write_clustered(
    df: DataFrame, path: str, partition_by: str, sort_by: Sequence[str], mode: str = "overwrite"
) -> None:
    """Lay a table out by ``partition_by`` folders, sorted inside each file.

    Rows are range-partitioned on the partition column and then the sort
    columns, so a busy day is split over several tasks (each writing one file
    of contiguous key ranges) instead of landing in one task, and every file
    covers a narrow range of the sort keys. Sorting within each task then
    gives Parquet min/max statistics that prune row groups on those columns.
    """
    (
        df.repartitionByRange(partition_by, *sort_by)
        .sortWithinPartitions(partition_by, *sort_by)
        .write.mode(mode)
        .partitionBy(partition_by)
        .parquet(path)
    )


def freshness(tables: Mapping[str, DataFrame], col: str = "day") -> DataFrame:
    """One row per table name with its greatest ``col``."""
    parts = [df.agg(F.max(col).alias("latest")).select(F.lit(name).alias("table_name"), "latest") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
