"""Spark session builders for the CLI and local runs. The package also works with any other session."""

import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.app.name": "studypace",
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # A shared account can hold a third of the log; splitting its skewed partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Use the parallel GC with a small young generation, pre-touched at startup so queries do not stall on page faults.
LOCAL_JAVA_OPTIONS = "-XX:+UseParallelGC -Xms1g -Xmn768m -XX:+AlwaysPreTouch -XX:+UseTransparentHugePages -XX:MetaspaceSize=512m"

LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.defaultJavaOptions": LOCAL_JAVA_OPTIONS,
    # Every sort and aggregation allocates at least one page, and the default is sized for far larger partitions.
    "spark.buffer.pageSize": "2m",
    "spark.ui.showConsoleProgress": "false",
    # Lets a table of a few megabytes be read by all cores.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Log rows expand to about 20 times their compressed size in a sort or a hash table.
TASK_INPUT_BYTES = 16 << 20

_TASK_SIZES = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_BROADCAST_BY_ESTIMATE = "spark.sql.autoBroadcastJoinThreshold"
_BROADCAST_BY_SIZE = "spark.sql.adaptive.autoBroadcastJoinThreshold"


def create_job_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the master configured by ``spark-submit``."""
    return SparkSession.builder.config(
        map={**SETTINGS, **(settings or {})}
    ).getOrCreate()


def local_session(
    cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core."""
    parallelism = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return create_job_session({**LOCAL_SETTINGS, **parallelism, **(settings or {})})


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A streaming query started inside the block keeps its own copy."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_task_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap task input size, so a larger log produces more tasks rather than larger ones.

    Spark sizes tasks and chooses broadcast joins by compressed size, which is a poor estimate of memory use for narrow
    rows. File splits and coalesced shuffle partitions are therefore capped at ``TASK_INPUT_BYTES``, and a table without
    a hint is broadcast only once its runtime size is known.
    """
    settings = {
        key: str(min(_parse_byte_size(spark.conf.get(key)), TASK_INPUT_BYTES))
        for key in _TASK_SIZES
    }
    settings[_BROADCAST_BY_SIZE] = spark.conf.get(
        _BROADCAST_BY_SIZE, None
    ) or spark.conf.get(_BROADCAST_BY_ESTIMATE)
    return scoped_settings(spark, {**settings, _BROADCAST_BY_ESTIMATE: "-1"})


def _parse_byte_size(size: str) -> int:
    """Convert a Spark size string, such as ``64m`` or ``1024b``, to bytes."""
    number, unit = re.fullmatch(r"([0-9]+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")
