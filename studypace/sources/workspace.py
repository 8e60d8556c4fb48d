"""Scratch directories and materialization helpers on the cluster's shared storage."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from studypace.frames import get_shuffle_partitions

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_TEMPORARY_FOLDER: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


class Materializer(Protocol):
    """A callable that writes rows to a path named after ``purpose`` and reads them back, like :func:`stored_copy`."""

    def __call__(
        self, rows: DataFrame, purpose: str, bucketed_by: str | None = None
    ) -> DataFrame: ...


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back on a temporary folder."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="studypace-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path on shared storage."""
    parent_dir = _TEMPORARY_FOLDER.get() or f"{get_checkpoint_dir(spark)}/studypace"
    return f"{parent_dir}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows to shared storage and read them back.

    This truncates the lineage in a way that survives executor loss, freezes partition-dependent values, and gives
    the optimizer accurate size statistics.
    """
    return stored_copy(rows, new_scratch_path(rows.sparkSession, purpose))


def stored_copy(
    rows: DataFrame, path: str, bucketed_by: str | None = None
) -> DataFrame:
    """Write rows to a new path as Parquet and read them back.

    With ``bucketed_by``, the result can be grouped and joined on that column without a shuffle. Each task writes one
    file per non-empty bucket, so bucketing is best for a small number of large rows. Spark reads bucketing metadata
    from the catalog, so the table is registered only until the returned DataFrame is resolved.
    """
    spark = rows.sparkSession
    if bucketed_by is None:
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)
    table_name = f"studypace_{uuid.uuid4().hex}"
    rows.write.bucketBy(get_shuffle_partitions(rows), bucketed_by).saveAsTable(
        table_name, "parquet", path=path
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint rows. Unlike :func:`materialize`, this preserves their exact partitioning and order."""
    sc = rows.sparkSession.sparkContext
    checkpoint_dir = get_checkpoint_dir(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._as_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._as_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        root = self._as_path(self.path)
        if not self._files.exists(root):
            return []
        # Concatenate in the JVM: a streaming table has thousands of paths, and fetching them one by one takes seconds.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(root)
        )
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def contains(self, name: str) -> bool:
        return self._files.exists(self._as_path(f"{self.path}/{name}"))

    def create(self) -> None:
        self._files.mkdirs(self._as_path(self.path))

    def move(self, name: str, destination: str) -> None:
        """Move one entry to a new path on the same file system."""
        if not self._files.rename(
            self._as_path(f"{self.path}/{name}"), self._as_path(destination)
        ):
            raise OSError(f"Could not move {self.path}/{name} to {destination}")


class NewFolder(Folder):
    """A directory that must not exist yet. Only these can be removed, so a run deletes only what it created."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self._files.exists(self._as_path(self.path)):
            raise FileExistsError(f"{self.path} exists already")

    def remove(self) -> None:
        self._files.delete(self._as_path(self.path), True)


class ScratchFolder(NewFolder):
    """A context manager that creates a directory on shared storage, returns its path and deletes it on exit."""

    def __init__(self, spark: SparkSession, purpose: str = "scratch"):
        super().__init__(spark, new_scratch_path(spark, purpose))

    def __enter__(self) -> str:
        self.create()
        return self.path

    def __exit__(self, *exc_info: object) -> None:
        self.remove()


class IterationState:
    """The state of an iterative job, stored like :func:`materialize` output. Only the latest version is retained."""

    def __init__(self, purpose: str):
        self._purpose = purpose
        self._made_in = copy_context()
        self._folder: ScratchFolder | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialize the new state before deleting the previous one, which it may depend on."""
        previous, self._folder = self._folder, self._made_in.run(
            ScratchFolder, rows.sparkSession, self._purpose
        )
        state_df = stored_copy(rows, self._folder.path)
        if previous is not None:
            previous.remove()
        return state_df


@contextmanager
def temporary_copies(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything materialized by operators called inside the block.

    Operators cannot know how long their results are needed. To keep a result, write it inside the block to your own
    table or to an :class:`IterationState` created before the block.
    """
    with ScratchFolder(spark, "temporary") as scratch_dir:
        token = _TEMPORARY_FOLDER.set(scratch_dir)
        try:
            yield
        finally:
            _TEMPORARY_FOLDER.reset(token)


@contextmanager
def drafts(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a :class:`Materializer` for a long job's intermediate results, which are deleted on exit.

    Inside the block, each result's shuffle files are cleaned up as soon as the result is written.
    """
    cleanup_was_disabled = spark.conf.get(_RELEASE_SHUFFLES) != "true"
    if cleanup_was_disabled:
        spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        with ScratchFolder(spark, "drafts") as scratch_dir:

            def materialize_intermediate(
                rows: DataFrame, purpose: str, bucketed_by: str | None = None
            ) -> DataFrame:
                return stored_copy(
                    rows, f"{scratch_dir}/{purpose}-{uuid.uuid4().hex}", bucketed_by
                )

            yield materialize_intermediate
    finally:
        if cleanup_was_disabled:
            spark.conf.set(_RELEASE_SHUFFLES, "false")
