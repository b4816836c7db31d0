"""As-of join: the last known value at or before each row's time, however old."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.joins import bounded_broadcast
from ledgerlens.operators.refresh import materialize


def last_known(
    rows: DataFrame, points: DataFrame, keys: Sequence[str], time_col: str, value_col: str, out: str, rows_time: str, unit: str = "day"
) -> DataFrame:
    """``rows`` with ``out``: the ``value_col`` of their keys' latest point at or before ``rows_time``.

    Of several points at one time the lowest value counts. A row without an earlier point, or with a NULL key or
    time, gets NULL; no row is added or lost.

    Time is cut into pieces of one ``unit``. For every piece that has points or rows, a lookup row holds the value
    carried in from before and the piece's own points, so rows meet theirs in an equi-join on keys and piece. A key
    that most rows share is thereby spread over as many join keys as there are pieces, and rows are never paired
    with points that don't apply.
    """
    keys = list(keys)
    piece = lambda c: F.date_trunc(unit, F.col(c)).cast("timestamp_ntz").alias("_piece")
    known = points.where(F.col(value_col).isNotNull() & F.col(time_col).isNotNull()).groupBy(*keys, F.col(time_col).alias("_at")).agg(F.min(value_col).alias("_value"))
    point = F.struct("_at", "_value")
    own = known.groupBy(*keys, piece("_at")).agg(F.sort_array(F.collect_list(point), asc=False).alias("_own"))
    asked = rows.select(*keys, piece(rows_time)).dropna().distinct().withColumn("_own", F.lit(None).cast(dict(own.dtypes)["_own"]))
    pieces = own.unionByName(asked).groupBy(*keys, "_piece").agg(F.first("_own", ignorenulls=True).alias("_own"))
    carried = F.expr(
        f"last(_own[0]) ignore nulls over (partition by {', '.join(f'`{k}`' for k in keys)} order by _piece rows between unbounded preceding and 1 preceding)"
    )
    # Newest first, so the first point that is not later than the row is the one in force.
    lookup = pieces.withColumn("_carried", carried).select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        F.col("_piece").alias("_k_piece"),
        F.array_compact(F.concat(F.coalesce("_own", F.array().cast(dict(own.dtypes)["_own"])), F.array("_carried"))).alias("_points"),
    )
    same = F.col("_k_piece") == F.col("_piece")
    for k in keys:
        same = same & (F.col(f"_k_{k}") == rows[k])
    # Stored once, since counting it and joining it would each read the points again.
    lookup = bounded_broadcast(materialize(lookup.where(F.size("_points") > 0)))
    joined = rows.withColumn("_piece", piece(rows_time)).join(lookup, same, "left")
    in_force = F.get(F.filter("_points", lambda p: p["_at"] <= F.col(rows_time)), 0)["_value"]
    return joined.select(*[F.col(c) for c in rows.columns], in_force.alias(out))
