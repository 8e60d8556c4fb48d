"""Replay historical data through a streaming job in arrival order to backfill or rebuild its tables."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from studypace.frames import get_shuffle_partitions, union_all
from studypace.sources.tables import ARRIVAL_COLUMNS, load_table
from studypace.sources.workspace import Folder
from studypace.streaming.runtime import StreamingJob

_ROWS_PER_STATE_PARTITION = 1_000_000


def split_by_arrival_time(
    spark: SparkSession, data_dir: str, table_names: Sequence[str], num_batches: int = 3
) -> list[dict[str, DataFrame]]:
    """Split all tables into ``num_batches`` batches at the first table's approximate arrival time quantiles."""
    tables = {name: load_table(spark, data_dir, name) for name in table_names}
    quantiles = percentile_approx(
        ARRIVAL_COLUMNS[table_names[0]],
        [i / num_batches for i in range(num_batches)],
        100,
    )
    timestamps = (
        tables[table_names[0]].agg(quantiles.cast("array<string>")).first()[0] or []
    )
    boundaries = [lit(timestamp).cast("timestamp_ntz") for timestamp in timestamps[1:]]
    batches = []
    for lower, upper in pairwise([None, *boundaries, None]):
        batch = dict(tables)
        for name in table_names:
            arrival_time = col(ARRIVAL_COLUMNS[name])
            if lower is not None:
                batch[name] = batch[name].filter(arrival_time >= lower)
            if upper is not None:
                batch[name] = batch[name].filter(arrival_time < upper)
        batches.append(batch)
    return batches


def deliver_batch(
    job: StreamingJob, tables: Mapping[str, DataFrame], batch_name: str
) -> None:
    """Stage a batch and move it into the job's inbox, so each table's rows become visible to the stream atomically."""
    _stage_batch(job, tables, batch_name)
    _publish_batch(job, batch_name)


def replay(job: StreamingJob, batches: Sequence[Mapping[str, DataFrame]]) -> None:
    """Run the job on the batches in order and stop it once all are processed.

    Each batch is staged while the job is still processing the previous one.
    """
    deliver_batch(job, batches[0], "replay0")
    query = job.start(
        _choose_state_partition_count(batches[0]) if job.state_settings else None
    )
    try:
        for index, batch in enumerate(batches[1:], start=1):
            _stage_batch(job, batch, f"replay{index}")
            query.processAllAvailable()
            _publish_batch(job, f"replay{index}")
        query.processAllAvailable()
    finally:
        query.stop()


def _choose_state_partition_count(batch: Mapping[str, DataFrame]) -> int:
    """Choose the state partition count from the core and row counts, capped at the shuffle partition count.

    Every micro-batch opens and commits one state store per partition, so extra partitions add overhead.
    """
    df = union_all(*batch.values())
    partitions = get_shuffle_partitions(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        partitions
        if partitions <= cores
        else min(partitions, max(cores, df.count() // _ROWS_PER_STATE_PARTITION))
    )


def _stage_batch(
    job: StreamingJob, tables: Mapping[str, DataFrame], batch_name: str
) -> None:
    for name, df in tables.items():
        df.select(*job.inputs[name]).write.parquet(
            f"{job.inbox}/_staged/{batch_name}/{name}"
        )
        Folder(job.spark, f"{job.inbox}/{name}").create()


def _publish_batch(job: StreamingJob, batch_name: str) -> None:
    staging_dir = Folder(job.spark, f"{job.inbox}/_staged/{batch_name}")
    for name in staging_dir.names():
        staging_dir.move(name, f"{job.inbox}/{name}/{batch_name}")
