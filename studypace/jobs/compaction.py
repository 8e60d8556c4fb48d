"""An activity table that receives small appends and is compacted into a few files per month of study."""

import math
from collections.abc import Iterable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    date_format,
    isnull,
    lit,
    pmod,
    to_date,
    xxhash64,
)

from studypace.functions.dates import is_in_period, month_start, week_start
from studypace.functions.measures import total
from studypace.operators.activity import with_log_date
from studypace.periods import Period
from studypace.sources.storage import Table
from studypace.sources.tables import SCHEMAS

TARGET_FILE_BYTES = 128 << 20

_ROWS = f"{SCHEMAS['study_log']}, date date"
_RECEIPT = (
    "month_start date, log_rows bigint, entries bigint, arrival_weeks bigint, actual decimal(28,4), "
    "target decimal(28,4), files_before bigint, files_after bigint, month string, compaction string"
)
_UNDATED = "undated"
# Maximum factor by which a month's file count may be above or below the target for its size.
_TOLERANCE = 1.5


class CompactionMismatchError(RuntimeError):
    """Raised when the compacted rows do not match the source rows. The compaction is not committed."""


def compact_activity(
    spark: SparkSession, location: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the :class:`MonthlyActivity` stored at ``location`` and return its compaction report."""
    table = MonthlyActivity(spark, location)
    table.compact(target_file_bytes)
    return table.receipt()


class MonthlyActivity:
    """A table of all ingested log rows with their ``date``. Undated rows are compacted into a separate partition.

    Each compaction is named after the last batch it includes. Its report also serves as a manifest that maps each
    month to the compaction holding it, and is committed atomically with the new files. Replaced files stay on disk.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._appends = Table(spark, f"{location}/appends")
        self._compactions = Table(spark, f"{location}/compactions")

    def append(self, log: DataFrame, batch: str) -> None:
        """Append log rows, partitioned by arrival week. A batch that is already stored is skipped."""
        if batch not in self._appends.parts():
            folder = self._appends.next_folder(batch)
            rows = with_log_date(log).withColumn("arrival_week", _arrival_week())
            rows.hint("rebalance", "arrival_week").write.partitionBy(
                "arrival_week"
            ).parquet(f"{folder}/rows")
            self._appends.finish(folder)

    def read(self, period: Period | None = None) -> DataFrame:
        """Read all rows, or only those in ``period``. Compacted partitions outside the period are pruned."""
        month_folders = self._month_folders()
        if period is None:
            return self._load([*month_folders.values(), *self._loose().values()])
        first_month, last_month = (
            day.isoformat()[:7] for day in (period.first, period.last)
        )
        period_folders = [
            folder
            for month, folder in month_folders.items()
            if first_month <= month <= last_month
        ]
        return self._load([*period_folders, *self._loose().values()]).filter(
            is_in_period("date", period)
        )

    def receipt(self) -> DataFrame:
        """Return each month's counts and sums read back from its latest compaction, with before/after file counts."""
        return self._listing().drop("month", "compaction")

    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Rewrite each month with new rows into as few files as the target size allows, never more than it has now.

        Small files inflate the size estimate. If the output shows that it was off, the files are rewritten once more.
        """
        uncompacted = self._loose()
        changed_months = [
            month
            for (month,) in self._load(list(uncompacted.values()))
            .select(_month_key())
            .distinct()
            .collect()
        ]
        if not changed_months:
            return
        compacted = self._month_folders()
        last_batch = list(uncompacted)[-1]
        rows = self._load(
            [
                *uncompacted.values(),
                *(compacted[month] for month in changed_months if month in compacted),
            ]
        )
        source_stats = latest_stats = _collect_month_stats(rows)

        def target_file_count(month: str) -> int:
            return min(
                math.ceil(latest_stats[month].bytes / target_file_bytes),
                source_stats[month].files,
            )

        for _ in range(2):
            folder = self._compactions.next_folder(last_batch)
            _write_months(
                rows,
                {month: target_file_count(month) for month in source_stats},
                f"{folder}/rows",
            )
            written = self._load([f"{folder}/rows"])
            latest_stats = _collect_month_stats(written)
            if _counts_and_checksums(latest_stats) != _counts_and_checksums(
                source_stats
            ):
                raise CompactionMismatchError(
                    f"The rows in {folder} differ from those of the table"
                )
            if all(
                1 / _TOLERANCE
                <= latest_stats[month].files / target_file_count(month)
                <= _TOLERANCE
                for month in source_stats
            ):
                break

        unchanged_months = self._listing().join(
            _create_monthly_df(self._spark, source_stats), "month", "left_anti"
        )
        _build_compaction_report(
            written, source_stats, latest_stats, last_batch
        ).unionByName(unchanged_months).write.parquet(f"{folder}/receipt")
        self._compactions.finish(folder)

    def _loose(self) -> dict[str, str]:
        """Return the folder of each batch appended since the latest compaction."""
        batches = self._appends.parts()
        compactions = list(self._compactions.parts())
        num_compacted = list(batches).index(compactions[-1]) + 1 if compactions else 0
        return {
            batch: f"{folder}/rows"
            for batch, folder in list(batches.items())[num_compacted:]
        }

    def _listing(self) -> DataFrame:
        latest = list(self._compactions.parts().values())[-1:]
        return self._spark.read.schema(_RECEIPT).parquet(
            *(f"{folder}/receipt" for folder in latest)
        )

    def _month_folders(self) -> dict[str, str]:
        """Map each month to its folder. Collecting is safe because four-digit years allow at most 120,000 months."""
        folders = self._compactions.parts()
        months = self._listing().select("month", "compaction").collect()
        return {
            month: f"{folders[compaction]}/rows/month={month}"
            for month, compaction in months
        }

    def _load(self, folders: list[str]) -> DataFrame:
        return (
            self._spark.read.schema(_ROWS)
            .option("recursiveFileLookup", True)
            .parquet(*folders)
        )


def _collect_month_stats(rows: DataFrame) -> dict[str, Row]:
    """Collect each month's ``rows`` and ``files`` counts, row ``checksum`` and prorated file size in ``bytes``."""
    row_hash = xxhash64(*rows.columns, *map(isnull, rows.columns)).cast("decimal(20,0)")
    file_stats = rows.select(
        _month_key(),
        "_metadata.file_path",
        "_metadata.file_size",
        row_hash.alias("digest"),
    )
    file_stats = file_stats.groupBy("month", "file_path", "file_size")
    file_stats = file_stats.agg(
        count("*").alias("rows"), F.sum("digest").alias("checksum")
    )
    row_fraction = col("rows") / F.sum("rows").over(Window.partitionBy("file_path"))
    by_month = file_stats.withColumn("bytes", col("file_size") * row_fraction).groupBy(
        "month"
    )
    sums = (F.sum(name).alias(name) for name in ("rows", "checksum", "bytes"))
    return {
        row.month: row
        for row in by_month.agg(*sums, count("*").alias("files")).collect()
    }


def _counts_and_checksums(month_stats: dict[str, Row]) -> dict[str, tuple]:
    return {month: (row.rows, row.checksum) for month, row in month_stats.items()}


def _write_months(rows: DataFrame, files: dict[str, int], folder: str) -> None:
    """Write rows partitioned by month, with one task per output file so that large months are written in parallel."""
    file_counts = list(files.values())
    offsets = list(accumulate(file_counts, initial=0))
    file_layout = _create_monthly_df(
        rows.sparkSession, files, first_file=offsets[:-1], files=file_counts
    )
    salted = rows.select(
        "*",
        _month_key(),
        xxhash64("_metadata.file_path", "_metadata.row_index").alias("draw"),
    )
    partition_id = (col("first_file") + pmod("draw", "files")).cast("int")
    assigned = salted.join(broadcast(file_layout), "month").select(
        *rows.columns, "month", partition_id.alias("file")
    )
    repartitioned = assigned.repartitionById(offsets[-1], "file").drop("file")
    repartitioned.sortWithinPartitions("month", "date", "learner_id").write.partitionBy(
        "month"
    ).parquet(folder)


def _build_compaction_report(
    written: DataFrame, before: dict[str, Row], after: dict[str, Row], compaction: str
) -> DataFrame:
    monthly_totals = written.groupBy(
        month_start("date").alias("month_start"), _month_key()
    ).agg(
        count("*").alias("log_rows"),
        count_distinct("entry_id").alias("entries"),
        count_distinct(_arrival_week()).alias("arrival_weeks"),
        *(total(name).alias(name) for name in ("actual", "target")),
    )
    files_before, files_after = (
        [stats[month].files for month in before] for stats in (before, after)
    )
    file_counts = _create_monthly_df(
        written.sparkSession, before, files_before=files_before, files_after=files_after
    )
    return monthly_totals.join(file_counts, "month").withColumn(
        "compaction", lit(compaction)
    )


def _create_monthly_df(
    spark: SparkSession, months: Iterable[str], **columns: list[int]
) -> DataFrame:
    return spark.createDataFrame(pa.table({"month": list(months), **columns}))


def _month_key() -> Column:
    return coalesce(date_format("date", "yyyy-MM"), lit(_UNDATED)).alias("month")


def _arrival_week() -> Column:
    return week_start(to_date("received_at"))
