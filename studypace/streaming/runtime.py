"""Shared runtime for streaming jobs: file source, checkpointing and idempotent micro-batch handling.

``inbox`` is a landing directory with one subdirectory per table. Parquet files or directories are moved into it
atomically. A job stores its checkpoint and tables under ``output``, and resumes when restarted with the same paths.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from studypace.session import scoped_settings
from studypace.sources.tables import SCHEMAS

# Keep state off-heap in RocksDB, and merge session windows before the shuffle.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

_AQE_ENABLED_CONF = "spark.sql.adaptive.enabled"


class StreamingJob(ABC):
    """Base class for jobs that stream from ``inbox`` and update the tables under ``output`` in micro-batches."""

    # Input tables and their required columns. Column pruning in a batch handler does not reach the source scan.
    inputs: ClassVar[Mapping[str, Sequence[str]]]
    output_mode: ClassVar[str] = "append"
    # Default Spark settings for stateful jobs. Values set on the session take precedence.
    state_settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, spark: SparkSession, inbox: str, output: str):
        self.spark = spark
        self.inbox = inbox
        self.output = output

    def stream(self) -> DataFrame:
        """Return the streaming DataFrame to process. Defaults to the job's single input table."""
        (table_name,) = self.inputs
        return self.deliveries(table_name)

    @abstractmethod
    def handle(self, df: DataFrame, batch: str) -> None:
        """Process and write one micro-batch.

        Must be idempotent: after a restart, Spark retries the uncommitted batch under the same name.
        """

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self, num_partitions: int | None = None, **trigger: object
    ) -> StreamingQuery:
        """Start or resume the query. ``trigger`` is passed to ``DataStreamWriter.trigger``, e.g. ``availableNow=True``.

        ``num_partitions`` overrides the session's shuffle partition count. The checkpoint fixes it on the first start.
        """
        writer = (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        settings = {
            key: value
            for key, value in self.state_settings.items()
            if self.spark.conf.get(key, None) is None
        }
        if num_partitions is not None:
            settings["spark.sql.shuffle.partitions"] = str(num_partitions)
        with scoped_settings(self.spark, settings):
            return writer.start(checkpointLocation=f"{self.output}/checkpoint")

    def close(self) -> None:
        """Flush pending records after the inputs have ended and the stream has drained. A no-op by default."""

    def deliveries(self, table_name: str) -> DataFrame:
        """Read the inbox directory for ``table_name`` as a streaming DataFrame."""
        reader = self.spark.readStream.schema(SCHEMAS[table_name]).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(f"{self.inbox}/{table_name}").select(
            *self.inputs[table_name]
        )

    def _run_batch(self, df: DataFrame, batch_id: int) -> None:
        # Streaming queries disable AQE, but the handler's joins run as batch queries and need its skew handling.
        with scoped_settings(
            df.sparkSession, {_AQE_ENABLED_CONF: self.spark.conf.get(_AQE_ENABLED_CONF)}
        ):
            self.handle(df, f"batch{batch_id}")
