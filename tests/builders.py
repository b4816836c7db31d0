"""Small typed inputs for tests: rows given as dicts, missing columns NULL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlens.sources.tables import SCHEMAS


def frame(spark, table: str, rows: list[dict]):
    schema = SCHEMAS[table]
    names = schema.fieldNames()
    for r in rows:
        unknown = set(r) - set(names)
        assert not unknown, f"{table} has no columns {unknown}"
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def ts(day: int, hour: int = 0, minute: int = 0, month: int = 5) -> dt.datetime:
    return dt.datetime(2024, month, day, hour, minute)


def raw(n: int | float) -> Decimal:
    return Decimal(int(n))
