"""Derived tables kept current by Structured Streaming.

A stream of fact rows (any source Spark can read as a stream) drives
``foreachBatch``. Each micro-batch:

1. lands its rows in a raw table partitioned by (period, stream, batch id), overwriting
   exactly its own partitions, so a replayed batch replaces itself instead of
   adding its rows twice;
2. recomputes the periods the batch touched from everything landed so far (the
   period partitions prune the read), never adding batch results together, so
   a non-additive measure such as a distinct count or a median stays exact;
3. merges the recomputed periods into the target with the table's merge mode.

A table whose rows follow from partial aggregates that merge (counts per distinct value, say) lands those instead
of raw rows: a batch then never reads the facts of earlier batches, only their tallies.

Progress lives in the query's checkpoint folder; a restarted query resumes
after the last committed batch, and the idempotent steps above make a batch
that ran but was not committed harmless to run again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.scalar import utc_day
from ledgerlens.operators.refresh import TableSpec, in_touched_partitions, merge_earliest, merge_into, read_target

RUN_COL = "_run"
BATCH_COL = "_batch"
PERIOD_COL = "_period"


def land_batch(batch: DataFrame, batch_id: int, land_path: str, time_col: str) -> None:
    """Write one micro-batch to the landing table, replacing only its own partitions.

    Batch ids start again with every new checkpoint, so the stream's id, which
    lives in its checkpoint, is part of the partition. The rows of a period meet
    in few tasks, so that each folder gets few files however many tasks made them.
    """
    run = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "direct"
    (
        batch.withColumn(PERIOD_COL, utc_day(time_col))
        .withColumn(RUN_COL, F.lit(run))
        .withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
        .hint("rebalance", PERIOD_COL)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PERIOD_COL, RUN_COL, BATCH_COL)
        .parquet(land_path)
    )


def recompute_touched_periods(
    spark: SparkSession,
    batch: DataFrame,
    land_path: str,
    time_col: str,
    compute: Callable[[DataFrame], DataFrame],
    row_keys: Sequence[str] = (),
) -> DataFrame:
    """The derived rows of every period the batch touched, from all landed rows."""
    touched = batch.select(utc_day(time_col).alias(PERIOD_COL))
    landed = in_touched_partitions(spark.read.parquet(land_path), touched, PERIOD_COL)
    landed = landed.drop(PERIOD_COL, RUN_COL, BATCH_COL)
    return compute(landed.dropDuplicates(list(row_keys)) if row_keys else landed)


def periodic_table_batch(
    spec: TableSpec,
    target_path: str,
    land_path: str,
    time_col: str,
    compute: Callable[[DataFrame], DataFrame],
    row_keys: Sequence[str] = (),
    reduce: Callable[[DataFrame], DataFrame] | None = None,
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function keeping a period-keyed table (for example daily stats).

    With ``reduce``, a batch is first turned into partial aggregates; these are landed, ``time_col`` is their period
    and ``compute`` gets those of all batches of the touched periods.

    A stream restarted with a new checkpoint adds to what earlier ones landed.
    If it reads its source again from the beginning, ``row_keys`` must name the
    columns that identify a fact, so that each counts once.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = (reduce(batch) if reduce else batch).persist()
        try:
            if batch.isEmpty():
                return
            land_batch(batch, batch_id, land_path, time_col)
            fresh = recompute_touched_periods(spark, batch, land_path, time_col, compute, row_keys)
            merge_into(spark, spec, target_path, fresh)
        finally:
            batch.unpersist()

    return run


def first_seen_batch(
    keys: tuple[str, ...], time_col: str, target_path: str, compute: Callable[[DataFrame], DataFrame]
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function keeping a first-seen table by ``min``.

    ``min`` is idempotent, so a replayed batch leaves the table unchanged and no
    landing table is needed. New keys are appended; the table is rewritten only
    when a batch lowers a stored time.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = compute(batch)
        target = read_target(spark, target_path)
        merge_earliest(spark, target_path, target, fresh, list(keys), time_col)

    return run


def start(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the maintenance query; ``available_now`` drains what is there and stops."""
    writer = stream.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
