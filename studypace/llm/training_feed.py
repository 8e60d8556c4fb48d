"""Storage for packed sequences, sorted in the order that training workers read them.

The schedule is computed from lengths only. Token ids are then shuffled into files that each cover a contiguous
(worker, step) range, so a worker that starts or resumes reads only its own data.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_prepend,
    array_repeat,
    call_function,
    col,
    concat,
    count,
    flatten,
    inline,
    lit,
    sequence,
    transform,
)

from studypace.frames import (
    broadcast_if_small,
    repartition_by_index,
    get_shuffle_partitions,
)
from studypace.llm.packing import CONTEXTS, balance_steps, interleave_steps
from studypace.llm.rows import MAX_BROADCAST_KEYS
from studypace.sources.storage import Table
from studypace.sources.workspace import drafts


class TrainingFeed:
    """The sequences of one training run, stored at ``path``. Each write is an atomic overwrite."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path)

    def write(
        self,
        sequences: DataFrame,
        workers: int = 8,
        worker_tokens: int = 2 * max(CONTEXTS),
        seed: int = 0,
    ) -> DataFrame:
        """Write the output of ``pack_documents``, adding ``cost``, ``step`` and ``worker`` to each sequence.

        Steps are balanced and then interleaved using ``seed``. Token ids are shuffled once if the schedule is small
        enough to broadcast, and twice otherwise. Extra columns are dropped, and empty input produces an empty feed.
        """
        if workers < 1:
            raise ValueError("A training run has at least one worker")
        with drafts(sequences.sparkSession) as materialize:
            sequences = materialize(
                sequences.select("sequence_id", "context", "token_ids", "pieces"),
                "sequences",
            )
            steps = interleave_steps(
                balance_steps(sequences.drop("token_ids"), workers, worker_tokens), seed
            )
            schedule = materialize(
                steps.select("sequence_id", "cost", "step", "worker"), "schedule"
            )
            num_steps = (schedule.agg(F.max("step")).first()[0] or 0) + 1
            num_files = get_shuffle_partitions(schedule)

            sort_key = col("worker").cast("long") * num_steps + col("step")
            file_index = call_function(
                "div", sort_key, lit(math.ceil(workers * num_steps / num_files))
            ).cast("int")
            scheduled = sequences.join(
                broadcast_if_small(schedule, MAX_BROADCAST_KEYS), "sequence_id"
            )
            partitioned = repartition_by_index(
                scheduled.withColumn("file", file_index), "file", num_files
            ).drop("file")
            return self._table.write(
                partitioned.sortWithinPartitions("worker", "step", "sequence_id")
            )

    def read(self, worker: int | None = None, first_step: int = 0) -> DataFrame:
        """Read the sequences from ``first_step`` onwards, optionally filtered to one ``worker``."""
        remaining = self._table.read().filter(col("step") >= first_step)
        return (
            remaining if worker is None else remaining.filter(col("worker") == worker)
        )

    def locate(self, documents: DataFrame) -> DataFrame:
        """Look up documents in the feed by ``doc_id``, for example to trace leaks found by a search.

        Returns each matching piece once, with its ``step``, ``worker`` and ``sequence_id``. Token ids are not read, and
        null ids never match.
        """
        pieces = self.read().select("step", "worker", "sequence_id", inline("pieces"))
        return pieces.join(
            documents.select(col("doc_id").cast("long")).distinct(),
            "doc_id",
            "left_semi",
        )

    def summary(self) -> DataFrame:
        """Return ``steps``, ``sequences``, ``tokens``, ``padding`` and ``idle_share`` for each ``context``.

        A step's duration is set by its highest-cost worker. ``idle_share`` is the fraction of worker time spent waiting
        for that straggler, excluding workers that have no sequences in a partial final step.
        """
        token_count = aggregate(
            "pieces", lit(0).cast("long"), lambda acc, piece: acc + piece["length"]
        )
        workloads = self.read().select(
            "context", "step", "worker", "cost", token_count.alias("tokens")
        )
        sums = [F.sum(name).alias(name) for name in ("sequences", "tokens", "cost")]
        workloads = (
            workloads.withColumn("sequences", lit(1))
            .groupBy("context", "step", "worker")
            .agg(*sums)
        )
        by_step = workloads.groupBy("context", "step").agg(
            *sums, (F.max("cost") * count("*")).alias("time")
        )
        by_context = by_step.groupBy("context").agg(
            count("*").alias("steps"), *sums, F.sum("time").alias("time")
        )
        padding = (col("sequences") * col("context") - col("tokens")).alias("padding")
        idle_share = (1 - col("cost") / col("time")).alias("idle_share")
        return by_context.select(
            "context", "steps", "sequences", "tokens", padding, idle_share
        )


def with_attention_inputs(sequences: DataFrame) -> DataFrame:
    """Add the columns that isolate packed documents during training, replacing any with the same names.

    ``boundaries`` holds each piece's start offset and the last piece's end, as expected by variable-length attention.
    ``position_ids`` restart from 0 in each piece. ``loss_mask`` marks the tokens that can be predicted, which excludes
    the first of each piece. Padding has position 0 and is masked out of the loss.
    """

    def get_positions(piece: Column) -> Column:
        return sequence(lit(0), piece["length"].cast("int") - 1)

    ends = transform(
        "pieces", lambda piece: (piece["offset"] + piece["length"]).cast("int")
    )
    padding = array_repeat(lit(0), col("context") - array_max(ends))
    position_ids = concat(flatten(transform("pieces", get_positions)), padding)
    with_positions = sequences.withColumns(
        {"boundaries": array_prepend(ends, 0), "position_ids": position_ids}
    )
    return with_positions.withColumn(
        "loss_mask", transform("position_ids", lambda position: position > 0)
    )
