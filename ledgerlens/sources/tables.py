"""Typed readers for the ledger tables.

Each table is read with its declared schema, so no footer inference runs on the
driver and a file with a drifted type fails at read time instead of deep inside
a job. Column pruning and predicate pushdown are left to Catalyst: callers select
and filter on the returned DataFrame and the Parquet scan only reads what is used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.scalar import moment

RAW = T.DecimalType(38, 0)
TS = T.TimestampNTZType()

_INSTRUCTION = T.StructType(
    [T.StructField("program_id", T.StringType()), T.StructField("data", T.StringType())]
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()

SCHEMAS: dict[str, T.StructType] = {
    "svm_txs": _schema(
        ("tx_id", S), ("block_id", L), ("block_timestamp", TS), ("inserted_at", TS),
        ("signers", T.ArrayType(S)), ("succeeded", B), ("fee", RAW),
        ("units_consumed", L), ("units_limit", L), ("log_messages", T.ArrayType(S)),
        ("instructions", T.ArrayType(_INSTRUCTION)),
    ),
    "svm_instrs": _schema(
        ("tx_id", S), ("block_timestamp", TS), ("index", I), ("inner_index", I),
        ("program_id", S), ("outer_program_id", S), ("signer", S), ("succeeded", B),
        ("data", S),
    ),
    "svm_transfers": _schema(
        ("tx_id", S), ("block_timestamp", TS), ("index", I), ("inner_index", I),
        ("mint", S), ("amount", RAW), ("decimal", I), ("tx_from", S), ("tx_to", S),
    ),
    "near_txs": _schema(
        ("tx_hash", S), ("block_id", L), ("block_timestamp", TS), ("inserted_at", TS),
        ("signer_id", S), ("receiver_id", S), ("nonce", L), ("fee", RAW),
        ("gas_used", L), ("succeeded", B),
    ),
    "near_actions": _schema(
        ("action_id", S), ("tx_hash", S), ("receipt_id", S), ("block_id", L),
        ("block_timestamp", TS), ("inserted_at", TS), ("action_name", S),
        ("signer_id", S), ("predecessor_id", S), ("receiver_id", S),
        ("method_name", S), ("args", S), ("deposit", RAW), ("succeeded", B),
    ),
    "ft_transfers": _schema(
        ("tx_hash", S), ("block_id", L), ("block_timestamp", TS), ("inserted_at", TS),
        ("from_address", S), ("to_address", S), ("origin_from_address", S),
        ("contract_address", S), ("symbol", S), ("transfer_type", S),
        ("amount", D), ("amount_usd", D),
    ),
    "dex_trades": _schema(
        ("tx_hash", S), ("block_timestamp", TS), ("inserted_at", TS), ("swap_index", I),
        ("platform", S), ("trader", S), ("token_in_contract", S),
        ("token_out_contract", S), ("symbol_in", S), ("symbol_out", S),
        ("amount_in", D), ("amount_out", D), ("amount_in_usd", D), ("amount_out_usd", D),
    ),
    "bridge_moves": _schema(
        ("tx_hash", S), ("block_id", L), ("block_timestamp", TS), ("inserted_at", TS),
        ("platform", S), ("bridge_address", S), ("token_address", S), ("symbol", S),
        ("direction", S), ("source_chain", S), ("destination_chain", S),
        ("source_address", S), ("destination_address", S), ("amount", D),
        ("amount_usd", D), ("succeeded", B),
    ),
    "nft_trades": _schema(
        ("tx_hash", S), ("receipt_id", S), ("block_id", L), ("block_timestamp", TS),
        ("inserted_at", TS), ("platform_name", S), ("nft_address", S), ("token_id", S),
        ("buyer_address", S), ("seller_address", S), ("affiliate_id", S),
        ("affiliate_amount", D), ("platform_fee", D), ("price", D),
        ("royalties", T.MapType(S, S)),
    ),
    "wallet_scores": _schema(
        ("blockchain", S), ("user_address", S), ("score_date", T.DateType()),
        ("total_score", I),
    ),
    "chain_txs": _schema(
        ("tx_hash", S), ("blockchain", S), ("block_timestamp", TS), ("inserted_at", TS),
        ("from_address", S), ("to_address", S), ("nonce", L), ("fee", D), ("succeeded", B),
    ),
    "chain_transfers": _schema(
        ("tx_hash", S), ("blockchain", S), ("block_timestamp", TS), ("inserted_at", TS),
        ("from_address", S), ("to_address", S), ("origin_from_address", S), ("transfer_type", S),
        ("contract_address", S), ("symbol", S), ("amount", D), ("amount_usd", D),
    ),
    "msg_attributes": _schema(
        ("tx_id", S), ("block_timestamp", TS), ("inserted_at", TS), ("msg_index", I),
        ("msg_type", S), ("attribute_key", S), ("attribute_value", S),
    ),
    "hourly_prices": _schema(
        ("hour", TS), ("blockchain", S), ("token_address", S), ("symbol", S),
        ("is_native", B), ("price", D),
    ),
    "addr_labels": _schema(
        ("address", S), ("blockchain", S), ("address_name", S), ("project_name", S),
        ("label_type", S), ("label_subtype", S),
    ),
}


# A fact table stored in day folders (as ``write_clustered`` lays it out) has this
# partition column, holding the UTC date of its block_timestamp.
DAY_PARTITION = "day"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one ledger table of ``data_dir`` under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class SeenUntil(str):
    """A data folder as it stood at a time: every fact table ends before ``until``.

    It goes wherever a folder's name goes, so any job can be run as of an earlier date.
    """

    until: dt.datetime

    def __new__(cls, data_dir: str, until: dt.datetime) -> SeenUntil:
        made = super().__new__(cls, data_dir)
        made.until = until
        return made


class Ledger:
    """The ledger tables of one data folder, read lazily by name.

    With ``since``, every fact table (one with a ``block_timestamp``) is cut to
    ``block_timestamp >= since``; the literal bound is pushed to the Parquet
    scan, and a table stored in day folders is also cut on its folder column,
    so whole folders are skipped. A folder given as ``SeenUntil`` bounds them from above in the same way.
    Dimension tables are never cut. ``full`` gives the uncut tables, for
    inputs that must cover all history (cohorts, first-seen times).

    Each table is read once per instance: later uses get the same DataFrame, so
    a job that reads a table several times lists its files once and its plans
    share one relation.
    """

    def __init__(self, spark: SparkSession, data_dir: str, since=None):
        self.spark = spark
        self.data_dir = data_dir
        self.since = since
        self._tables: dict[str, DataFrame] = {}

    @property
    def full(self) -> "Ledger":
        return Ledger(self.spark, self.data_dir) if self.since is not None else self

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._tables:
            df = read_table(self.spark, self.data_dir, name)
            if "block_timestamp" in SCHEMAS[name].fieldNames():
                # Stored in day folders: the same bounds on the folder column skip whole folders.
                by_day = DAY_PARTITION in df.columns
                until = getattr(self.data_dir, "until", None)
                if self.since is not None:
                    df = df.where(F.col("block_timestamp") >= moment(self.since))
                    df = df.where(F.col(DAY_PARTITION) >= F.to_date(moment(self.since))) if by_day else df
                if until is not None:
                    df = df.where(F.col("block_timestamp") < moment(until))
                    df = df.where(F.col(DAY_PARTITION) <= F.to_date(moment(until))) if by_day else df
            self._tables[name] = df
        return self._tables[name]
