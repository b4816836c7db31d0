"""Join helpers: size-checked broadcast and one-label-per-address lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Row bound under which a lookup side is broadcast. Address labels, hourly
# prices and token lists are fixed dimensions far below it; a side that grows
# past it is joined with a shuffle instead.
BROADCAST_MAX_ROWS = 2_000_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1`` of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only if it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows of the (already filtered and
    projected) lookup side. Beyond the bound the frame is returned unhinted, so
    the join falls back to a shuffle join that AQE may still convert at runtime.
    """
    if fits_broadcast(df, max_rows):
        return F.broadcast(df)
    return df


def null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition equating ``keys`` with NULL matching NULL."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def label_lookup(
    labels: DataFrame,
    name_col: str | Column,
    where: Column | None = None,
    lower_address: bool = False,
    out_address: str = "address",
    out_name: str = "name",
) -> DataFrame:
    """One name per address: the smallest qualifying label name.

    Labels may repeat an address (two labels, or two casings of an SVM id); the
    aggregation makes the lookup unique so a join never multiplies fact rows.
    """
    df = labels if where is None else labels.where(where)
    addr = F.lower("address") if lower_address else F.col("address")
    name = F.col(name_col) if isinstance(name_col, str) else name_col
    return (
        df.select(addr.alias(out_address), name.alias(out_name))
        .where(F.col(out_name).isNotNull())
        .groupBy(out_address)
        .agg(F.min(out_name).alias(out_name))
    )
