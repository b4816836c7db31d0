"""Table maintenance jobs: schema conformance, clustered layout, freshness, validated ingest.

Jobs that store tables write below the folder given as ``root``; without one
they take a fresh folder under the session's checkpoint folder (see
``operators.refresh.work_root``), which a cluster names as shared storage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens import jobs
from ledgerlens.operators.refresh import conform, freshness, new_table_path, read_target, refresh, write_clustered
from ledgerlens.sources.tables import SCHEMAS, SeenUntil, table_path

# Declared schema of the stored monthly active signer table; loaded_at defaults to the run time.
MONTHLY_SIGNERS_SCHEMA = T.StructType(
    [
        T.StructField("month", T.DateType()),
        T.StructField("n_accounts", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)


def conform_target_schema(spark: SparkSession, data_dir: str, now: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    """Monthly active signers cast to the stored table's schema, loaded_at defaulting to ``now``."""
    return conform(jobs.monthly_active_signers(spark, data_dir), MONTHLY_SIGNERS_SCHEMA, {"loaded_at": now})


def clustered_ledger_write(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write token transfers partitioned by day, sorted by contract and time; return the stored rows."""
    path = path or new_table_path(spark, "ft_transfers_by_day")
    t = jobs.Ledger(spark, data_dir).ft_transfers.select(
        "tx_hash", "block_timestamp", "from_address", "to_address", "contract_address", "amount",
        F.to_date("block_timestamp").alias("day"),
    )
    write_clustered(t, path, "day", ["contract_address", "block_timestamp"])
    return spark.read.parquet(path).select(*t.columns)


FRESHNESS_TABLES = ("daily_tx_stats", "daily_tx_fees", "nft_platform_daily")


def table_freshness(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish the daily tables (refreshing each once) and report the latest stored day of each."""
    root = root or new_table_path(spark, "daily")
    stored = {}
    for name in FRESHNESS_TABLES:
        path = f"{root}/{name}"
        jobs.refresh_table(spark, name, data_dir, path)
        stored[name] = read_target(spark, path)
    return freshness(stored, "day")


# Reasons a raw transfer row is quarantined, checked in order: (reason, column that is bad).
def transfer_rules() -> list[tuple[str, Column]]:
    return [
        ("missing tx_hash", F.col("tx_hash").isNull()),
        ("missing block_timestamp", F.col("block_timestamp").isNull()),
        ("missing from_address", F.col("from_address").isNull()),
        ("missing to_address", F.col("to_address").isNull()),
        ("missing contract_address", F.col("contract_address").isNull()),
        ("unknown transfer_type", ~F.coalesce(F.col("transfer_type").isin("native", "nep141"), F.lit(False))),
        ("negative or missing amount", ~F.coalesce(F.col("amount") >= 0, F.lit(False))),
    ]


TRANSFER_COLUMNS = (
    "tx_hash", "block_id", "block_timestamp", "from_address", "to_address", "contract_address",
    "symbol", "transfer_type", "amount", "amount_usd",
)


def transfer_ingest(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw transfers into valid rows and quarantined rows with the first failed rule."""
    reason = F.lit(None).cast("string")
    for name, bad in reversed(transfer_rules()):
        reason = F.when(bad, F.lit(name)).otherwise(reason)
    tagged = raw.withColumn("_reason", reason)
    valid = tagged.where(F.col("_reason").isNull()).select(*TRANSFER_COLUMNS)
    quarantined = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return valid, quarantined


def transfer_ingest_validation(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load raw transfers under the declared schema; store valid and quarantined rows; return the valid ones."""
    root = root or new_table_path(spark, "ingest")
    raw = spark.read.schema(SCHEMAS["ft_transfers"]).parquet(table_path(data_dir, "ft_transfers"))
    valid, quarantined = transfer_ingest(raw)
    quarantined.write.mode("overwrite").parquet(f"{root}/ft_transfers_quarantine")
    valid.write.mode("overwrite").parquet(f"{root}/ft_transfers")
    return spark.read.parquet(f"{root}/ft_transfers")


def refresh_all(spark: SparkSession, data_dir: str, root: str, names=None, now: dt.datetime | None = None, start: dt.datetime | None = None) -> dict:
    """Refresh every catalogued table (or ``names``) under ``root``; returns the bound used per table.

    The catalog lists upstream tables before the tables derived from them, so
    each downstream job reads its freshly refreshed upstream tables from ``root``.
    Tables not stored yet are backfilled over all history, or from ``start``.
    """
    out = {}
    for name in names or jobs.TABLES:
        out[name] = jobs.refresh_table(spark, name, data_dir, f"{root}/{name}", now=now, upstream=root, start=start)
    return out


#: Tables that the dated refresh stores, upstream first, with the column that its report sums up.
DATED_TABLES = {
    "relay_usage": "block_id",
    "welcome_transfers": "amount",
    "first_touch_qualification": "qualified",
    "signer_lifetime_summary": "avg_days_since_first",
    "priority_fee_split": "priority_fees",
    "dex_stats": "amount_usd",
    "cohort_daily_tx": "total_tx",
    "cohort_ledger_funded": "fees",
    "capital_in_action": "in_action",
}


def dated_refresh(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[dt.date] = (dt.date(2024, 5, 31), dt.date(2024, 6, 30)),
    root: str | None = None,
    tables: Mapping[str, str] = DATED_TABLES,
) -> DataFrame:
    """Bring the stored tables up to date for each run date in turn, and report how they stood after each.

    A run sees the facts before its date, however old. The first one fills empty tables; later ones read the days
    since, and older days only where a cohort has grown. Tables that don't read each other are refreshed side by
    side. A refresh that fails leaves its table as it was and ends the run. Returns run_date, table_name, n_rows and
    the total of the table's reported column.
    """
    root = root or new_table_path(spark, "dated")
    report = []
    for run_date in sorted(run_dates):
        at = dt.datetime.combine(run_date, dt.time())

        def store(name: str) -> None:
            jobs.refresh_table(spark, name, SeenUntil(data_dir, at), f"{root}/{name}", now=at, upstream=root)

        with ThreadPoolExecutor(4) as pool:
            for group in ([n for n in tables if n not in jobs.COHORTS], [n for n in tables if n in jobs.COHORTS]):
                list(pool.map(store, group))
        for name, column in tables.items():
            stored = read_target(spark, f"{root}/{name}")
            n_rows, total = (0, None) if stored is None else stored.agg(F.count(F.lit(1)), F.sum(F.col(column).cast("double"))).first()
            report.append((run_date, name, n_rows, total or 0.0))
    return spark.createDataFrame(report, "run_date date, table_name string, n_rows long, total double")


__all__ = [
    "dated_refresh",
    "conform_target_schema",
    "clustered_ledger_write",
    "table_freshness",
    "transfer_ingest",
    "transfer_ingest_validation",
    "refresh_all",
    "refresh",
]
