"""Cross-batch deduplication for a source that may resend exact duplicates at any later time."""

from datetime import date
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from studypace.functions.dates import is_in_period
from studypace.periods import Period
from studypace.sources.storage import DatePartitionedTable, SortedTable


class BatchBounds(NamedTuple):
    """The ID range and arrival date range of a batch. Uses the study log's columns by default."""

    id_column: str
    time_column: str
    lowest_id: int | None
    highest_id: int | None
    days: Period

    @classmethod
    def of(
        cls,
        df: DataFrame,
        id_column: str = "entry_id",
        time_column: str = "received_at",
    ) -> Self:
        date_bounds = (to_date(agg_func(time_column)) for agg_func in (F.min, F.max))
        *id_bounds, min_date, max_date = df.agg(
            F.min(id_column), F.max(id_column), *date_bounds
        ).first()
        return cls(
            id_column,
            time_column,
            *id_bounds,
            Period(min_date or date.max, max_date or date.min)
        )

    def covers(self) -> Column:
        return col(self.id_column).between(
            self.lowest_id, self.highest_id
        ) & is_in_period(self.time_column, self.days)


class AppendOnceTable(DatePartitionedTable, SortedTable):
    """An append-only table that stores each entry or edit once, regardless of duplicate or late delivery.

    Duplicates have the same ID and timestamp as the original, so the lookup is pruned to the parts within the batch's
    date range and the Parquet pages near its IDs. This needs no watermark, so late data is never dropped, and no
    streaming state that grows with the log.
    """

    def __init__(self, spark: SparkSession, path: str, id_column: str = "entry_id"):
        super().__init__(spark, path, [id_column], ranged=False)

    def append_new(self, df: DataFrame, bounds: BatchBounds, batch: str) -> DataFrame:
        """Append and return the distinct rows not written by another batch. Retrying a batch returns the same rows."""
        new_df = df.distinct()
        other_parts = [
            part
            for part in self.parts_within(bounds.days)
            if part != self.part_name(bounds.days, batch)
        ]
        if other_parts:
            existing_df = self.read(*other_parts).filter(
                bounds.covers() & self.near(df)
            )
            new_df = new_df.join(existing_df, bounds.id_column, "left_anti").select(
                df.columns
            )
        return self.append_days(new_df, bounds.days, batch)
