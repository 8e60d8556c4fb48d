"""The typed activity table, loaded one date range at a time."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from studypace.frames import union_all
from studypace.functions.dates import is_in_period
from studypace.operators.activity import (
    ACTIVITY_COLUMNS,
    undated_entries,
    with_log_date,
    with_week,
)
from studypace.periods import ALL_DAYS, Period
from studypace.session import scoped_settings
from studypace.sources.storage import DatePartitionedTable, Quarantine
from studypace.sources.workspace import NewFolder

_DATED_PARTITION_PATH = "rows/undated=false"
# Spark sorts a task's rows by the partition column unless it may open more writers than there are partition values.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def prepare_activity(log: DataFrame, period: Period, output: str) -> DataFrame:
    """Overwrite the period in ``output/activity`` with its log rows and return them.

    Rows with an unparseable date belong to no period and go to ``output/quarantine``. The log is read and parsed once,
    in a staging write partitioned into dated and undated rows. The dated files are published without a rewrite, so
    they retain the ``raw`` column, which holds the original record for undated rows and is null for dated ones.
    """
    spark = log.sparkSession
    is_undated = col("date").isNull()
    raw = when(is_undated, struct(*log.columns)).alias("raw")
    rows = with_week(
        with_log_date(log).filter(is_undated | is_in_period("date", period))
    )
    typed = rows.select(*ACTIVITY_COLUMNS)
    flagged = rows.select(*ACTIVITY_COLUMNS, raw, is_undated.alias("undated"))
    table = DatePartitionedTable(spark, f"{output}/activity", typed.schema)
    staging = NewFolder(spark, f"{output}/activity/_loading-{uuid.uuid4().hex}")
    try:
        with scoped_settings(spark, _UNSORTED_WRITE_CONF):
            flagged.write.partitionBy("undated").parquet(f"{staging.path}/rows")
        staged = spark.read.schema(flagged.schema).parquet(f"{staging.path}/rows")
        Quarantine(spark, output).write(
            undated_entries(staged.filter("undated").select("raw.*"))
        )
        if not staging.contains(_DATED_PARTITION_PATH):
            return table.write_days(typed.limit(0), period)
        target_dir = table.next_folder(table.part_name(period, "days"))
        staging.move(_DATED_PARTITION_PATH, target_dir)
        table.finish(target_dir)
        return table.load([target_dir])
    finally:
        staging.remove()


def read_activity(
    spark: SparkSession, output: str, period: Period = ALL_DAYS
) -> DataFrame:
    """Read the period's rows, pruning other date ranges. Each day's rows come from the latest load that covered it."""
    table = DatePartitionedTable(spark, f"{output}/activity")
    part_dfs = []
    date_filter = is_in_period("date", period)
    for part, part_period in reversed(table.parts_within(period).items()):
        part_dfs.append(table.read(part).filter(date_filter))
        date_filter = date_filter & ~is_in_period("date", part_period)
    return (
        union_all(*part_dfs) if part_dfs else table.read().filter(lit(False))
    ).select(*ACTIVITY_COLUMNS)
