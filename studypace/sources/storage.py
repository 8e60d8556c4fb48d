"""Output tables with atomic writes.

Every write is an ordinary Spark write to a new numbered folder, such as ``reports/000002-all``, and is committed once
Spark creates its ``_SUCCESS`` marker. Nothing is modified in place, so a failed job leaves the previous version
readable, and a job can read a table while writing its next version. A table supports only one writer at a time.
"""

import logging
import re
from collections.abc import Callable, Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from studypace.frames import join_null_safe, split_by_key_bitmap, union_all
from studypace.functions.dates import is_in_period
from studypace.periods import Period
from studypace.sources.key_filters import build_key_filter, enable_in_filter_pushdown
from studypace.sources.workspace import Folder, NewFolder

# Standard CSV: quotes are doubled, whitespace is preserved, null is an empty field and an empty string is "".
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_LOG = logging.getLogger(__name__)
_WRITE_NAME_PATTERN = re.compile(r"([0-9]+)-([\w.-]+)")
# A compacted part's name encodes its compaction level and the number of the first write it covers.
_COMPACTION_NAME_PATTERN = re.compile(r"fold([0-9]+)\.([0-9]+)")


class _Write(NamedTuple):
    number: int
    part: str
    folder: str

    @property
    def level(self) -> int:
        match = _COMPACTION_NAME_PATTERN.match(self.part)
        return int(match[1]) if match else 0

    @property
    def first_number(self) -> int:
        match = _COMPACTION_NAME_PATTERN.match(self.part)
        return int(match[2]) if match else self.number


class Table:
    """A table made of named parts, such as fiscal years or micro-batches. Writing a part again replaces it."""

    PARTS_PER_FOLD = 16

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self._spark = spark
        self._root = Folder(spark, path)
        self._schema = schema
        self._known_finished: set[str] = set()

    def write(self, df: DataFrame, part: str = "all") -> DataFrame:
        """Publish ``df`` as ``part`` and return the stored rows."""
        folder = self.next_folder(part)
        self._save(
            df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"),
            folder,
        )
        _LOG.info("Published %s", folder)
        self._schema = self._schema or df.schema
        return self.load([folder])

    def next_folder(self, part: str = "all") -> str:
        """Return the output folder for the next write, assuming it writes ``part``."""
        name = f"{self.next_number():06d}-{part}"
        if not _WRITE_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"A part is named with letters, digits, dots and dashes, not {part!r}"
            )
        return f"{self._root.path}/{name}"

    def finish(self, folder: str) -> None:
        """Atomically commit everything the caller has written and validated in subfolders of :meth:`next_folder`."""
        Folder(self._spark, f"{folder}/_SUCCESS").create()
        _LOG.info("Published %s", folder)

    def append(self, df: DataFrame, part: str) -> DataFrame:
        """Write a streaming micro-batch with :meth:`write`. Assumes that only the latest part is ever replayed.

        Earlier parts are compacted into one whenever enough accumulate at the same level, so the number of folders
        a reader opens grows logarithmically with the number of batches.
        """
        while part not in self.parts():
            current = self._current()
            retained, to_compact = (
                current[: -self.PARTS_PER_FOLD],
                current[-self.PARTS_PER_FOLD :],
            )
            if (
                len(to_compact) < self.PARTS_PER_FOLD
                or to_compact[0].level != to_compact[-1].level
            ):
                break
            parts = [write.part for write in to_compact]
            name = self._fold_name(
                f"fold{to_compact[0].level + 1}.{retained[-1].number + 1 if retained else 0}",
                parts,
            )
            self.write(self._folded(self.read(*parts)), name)
        return self.write(df, part)

    def read(self, *parts: str) -> DataFrame:
        """Read the current rows of the given parts, or of all parts if none are given."""
        current = self.parts()
        missing = [part for part in parts if part not in current]
        if missing or not current:
            raise FileNotFoundError(
                f"{self._root.path} has no finished write of {', '.join(missing) or 'any part'}"
            )
        return self.load([current[part] for part in parts or current])

    def parts(self) -> dict[str, str]:
        """Map each part to the folder that holds its current files, oldest first."""
        return {write.part: write.folder for write in self._current()}

    def folders(self) -> list[str]:
        """List the folders of all writes, including superseded and uncommitted ones, oldest first."""
        return [write.folder for write in self._writes()]

    def obsolete_folders(self) -> list[str]:
        """List superseded and abandoned writes, which a retention job may delete once their readers are done."""
        current = set(self.parts().values())
        return [folder for folder in self.folders()[:-1] if folder not in current]

    def next_number(self) -> int:
        return max((write.number for write in self._writes()), default=0) + 1

    def _writes(self) -> list[_Write]:
        matches = filter(None, map(_WRITE_NAME_PATTERN.fullmatch, self._root.names()))
        return sorted(
            _Write(int(match[1]), match[2], f"{self._root.path}/{match[0]}")
            for match in matches
        )

    def _current(self) -> list[_Write]:
        """Return the latest committed write of each part, oldest first.

        Writes covered by a compaction are skipped without opening their folders.
        """
        latest, compacted_from = {}, float("inf")
        for write in reversed(self._writes()):
            if (
                write.number < compacted_from
                and write.part not in latest
                and self._is_finished(write)
            ):
                latest[write.part], compacted_from = write, write.first_number
        return sorted(latest.values())

    def _is_finished(self, write: _Write) -> bool:
        name = write.folder.rpartition("/")[2]
        if name not in self._known_finished and self._root.contains(f"{name}/_SUCCESS"):
            self._known_finished.add(name)
        return name in self._known_finished

    def _fold_name(self, label: str, parts: Sequence[str]) -> str:
        return label

    def _folded(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance")

    def _save(self, writer: DataFrameWriter, folder: str) -> None:
        writer.parquet(folder)

    def load(self, folders: list[str]) -> DataFrame:
        return self._spark.read.load(folders, "parquet", self._schema)


class DocumentTable(Table):
    """A table with one whole file per row. Small row groups keep readers from loading thousands of files at once."""

    def _save(self, writer: DataFrameWriter, folder: str) -> None:
        writer.option("parquet.block.row.count.limit", 256).parquet(folder)


class SelfCleaningTable(Table):
    """A table that cleans up when its ``with`` block exits. Only writes made inside the block are ever deleted.

    On success, superseded writes are deleted. On error, all of the block's writes are deleted, rolling the table back.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._made: list[NewFolder] = []

    def __enter__(self) -> Self:
        self._made = []
        return self

    def __exit__(
        self, exc_type: type[BaseException] | None, *exc_details: object
    ) -> None:
        retained_folders = () if exc_type else self.parts().values()
        for folder in self._made:
            if folder.path not in retained_folders:
                folder.remove()

    def _save(self, writer: DataFrameWriter, folder: str) -> None:
        self._made.append(NewFolder(self._spark, folder))
        super()._save(writer, folder)


class _CsvWrites(Table):
    def _save(self, writer: DataFrameWriter, folder: str) -> None:
        writer.options(**CSV_OPTIONS, maxRecordsPerFile=CsvTable.ROWS_PER_FILE).csv(
            folder
        )

    def load(self, folders: list[str]) -> DataFrame:
        # The reader maps an empty field to nullValue. With the default nullValue, "" would also be read as null.
        reader = self._spark.read.options(**CSV_OPTIONS)
        return reader.csv(folders, self._schema, multiLine=True, nullValue="\N{NULL}")


class CsvTable:
    """An export of UTF-8 CSV files with headers, published to a stable ``current`` folder for other tools.

    New files are staged under ``_writes``, which readers skip, and replace ``current`` once they are complete.
    The previous export is moved to ``_writes``.
    """

    # Fields may contain line breaks, so the files are not splittable. This limits the input size of each read task.
    ROWS_PER_FILE = 1_000_000
    _MARK = "_export"

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self._spark = spark
        self._root = Folder(spark, path)
        self._writes = _CsvWrites(spark, f"{self._root.path}/_writes", schema)
        self.folder = f"{self._root.path}/current"

    def write(self, df: DataFrame) -> DataFrame:
        """Publish ``df`` and return the stored rows."""
        current_exists = self._root.contains("current")
        if current_exists and not self._root.contains(f"current/{self._MARK}"):
            raise FileExistsError(
                f"{self.folder} is not an earlier export, and is left as it is"
            )
        self._writes.write(df, "new")
        staging_folder = self._writes.parts()["new"]
        Folder(self._spark, f"{staging_folder}/{self._MARK}").create()
        if current_exists:
            self._root.move("current", staging_folder.removesuffix("new") + "replaced")
        self._root.move(staging_folder.removeprefix(f"{self._root.path}/"), self.folder)
        _LOG.info("Exported %s", self.folder)
        return self.read()

    def read(self) -> DataFrame:
        return self._writes.load([self.folder])


class SortedTable(Table):
    """A table whose files are sorted by the first key column and use small pages, so lookups can skip most pages.

    A ``ranged`` table is also range-partitioned by key. This adds a shuffle to each write, but a key lookup then reads
    one page per write instead of one per file. Compacted parts are always range-partitioned.
    """

    PAGE_ROWS = 512

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], ranged: bool = True
    ):
        super().__init__(spark, path)
        self._keys = list(keys)
        self._ranged = ranged

    def write(self, df: DataFrame, part: str = "all") -> DataFrame:
        partitioned = df.repartitionByRange(*self._keys) if self._ranged else df
        return super().write(partitioned.sortWithinPartitions(self._keys[0]), part)

    def near(self, batch: DataFrame) -> Column:
        """Build a pushdown filter on the first key column that skips pages containing none of the batch's keys."""
        enable_in_filter_pushdown(self._spark)
        return build_key_filter(batch, self._keys[0])

    def _folded(self, df: DataFrame) -> DataFrame:
        return df.repartitionByRange(*self._keys)

    def _save(self, writer: DataFrameWriter, folder: str) -> None:
        writer.option("parquet.page.row.count.limit", self.PAGE_ROWS).parquet(folder)


class MergeOnReadTable(SortedTable):
    """A table that appends batches without reading existing data and merges the rows for each key later.

    ``merge_fn`` merges a key's rows, for example by summing them or keeping the latest, and must be associative and
    commutative. Each appended part must already be merged. Rows from different parts are merged on compaction or read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        merge_fn: Callable,
        ranged: bool = True,
    ):
        super().__init__(spark, path, keys, ranged)
        self._resolve = merge_fn

    def resolved(
        self, matching: DataFrame | None = None, bitmap_only: bool = False
    ) -> DataFrame:
        """Return the current merged rows, optionally restricted to the keys in ``matching``.

        The oldest part is the largest, so only its keys that reappear in later parts are shuffled and merged again.
        With ``bitmap_only``, the key bitmap's false positives are merged too, which gives the same result and saves
        a scan and two joins.
        """
        if matching is not None:
            lookup_keys = matching.select(*self._keys).distinct()
            candidates, _ = split_by_key_bitmap(
                self.read().filter(self.near(matching)), matching, self._keys
            )
            return self._resolve(
                join_null_safe(candidates, lookup_keys, self._keys, "left_semi")
            )
        parts = list(self.parts())
        if len(parts) <= 1:
            return self.read()
        base = self.read(parts[0])
        changes = self.read(*parts[1:])
        candidates, unchanged = split_by_key_bitmap(base, changes, self._keys)
        if bitmap_only:
            return unchanged.unionByName(self.combined(candidates, changes))
        changed_keys = changes.select(*self._keys).distinct()
        unmatched, matched = (
            join_null_safe(candidates, changed_keys, self._keys, how)
            for how in ("left_anti", "left_semi")
        )
        return unchanged.union(unmatched).unionByName(
            self._resolve(matched.unionByName(changes))
        )

    def combined(self, *parts: DataFrame) -> DataFrame:
        """Merge rows from several parts. Keys are unique within each part, so map-side aggregation is skipped."""
        return self._resolve(union_all(*parts).repartition(*self._keys))

    def _folded(self, df: DataFrame) -> DataFrame:
        return self._resolve(df)


class Quarantine(Table):
    """A table of the rows a job rejects, stored under its ``output`` folder."""

    def __init__(self, spark: SparkSession, output: str, name: str = "quarantine"):
        super().__init__(spark, f"{output}/{name}")

    def write(self, df: DataFrame, part: str = "all") -> DataFrame:
        # Rebalance to avoid small files: each split of a large input contributes only a few rejected rows.
        return super().write(df.hint("rebalance"), part)


class DatePartitionedTable(Table):
    """A table whose part names encode their date ranges, so reads can prune parts by date."""

    def write_days(
        self, df: DataFrame, period: Period, label: str = "days"
    ) -> DataFrame:
        return self.write(df, self.part_name(period, label))

    def append_days(self, df: DataFrame, period: Period, batch: str) -> DataFrame:
        return self.append(df, self.part_name(period, batch))

    def read_days(self, period: Period, column: str) -> DataFrame:
        """Read the rows whose ``column`` falls within ``period``."""
        parts = self.parts_within(period)
        if not parts:
            return self.read(*list(self.parts())[-1:]).limit(0)
        return self.read(*parts).filter(is_in_period(column, period))

    def parts_within(self, period: Period) -> dict[str, Period]:
        """Map each part that overlaps ``period`` to its full date range, oldest first."""
        part_periods = {part: Period.from_name(part) for part in self.parts()}
        return {
            part: part_period
            for part, part_period in part_periods.items()
            if part_period.overlaps(period)
        }

    @staticmethod
    def part_name(period: Period, label: str) -> str:
        return f"{label}_{period.name}"

    def _fold_name(self, label: str, parts: Sequence[str]) -> str:
        periods = [Period.from_name(part) for part in parts]
        return self.part_name(
            Period(min(p.first for p in periods), max(p.last for p in periods)), label
        )


class KeyedTable:
    """A table that supports upserts: a merge writes only changed rows, and a read returns each key's latest version.

    A key may have many rows, such as all days of one learner; they are replaced together. Merges are compacted into
    one part once ``compact_after`` have accumulated. The whole table is rewritten only when the changes reach a quarter
    of the base row count, which limits write amplification from small batches. ``ranged`` works as in
    :class:`SortedTable` and can be disabled if keys are never looked up.
    """

    _SNAPSHOT = "snapshot"
    _FOLDED = "folded"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_after: int = 16,
        ranged: bool = True,
    ):
        self._table = SortedTable(spark, path, keys, ranged)
        self._keys = list(keys)
        self._compact_after = compact_after

    def merge(
        self, df: DataFrame, batch: str, removed: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``df`` by key and delete the keys in ``removed`` that are not in ``df``.

        ``batch`` names the merge. Returns the upserted rows as stored.
        """
        if len(self._live_parts()) > self._compact_after:
            self._compact()
        version = self._table.next_number()
        changes = _add_merge_metadata(df, version)
        if removed is not None:
            changes = union_all(
                changes,
                _add_merge_metadata(removed.select(*self._keys), version, removed=True),
            )
        return _drop_tombstones_and_metadata(
            self._table.write(changes, f"{batch}.{version}")
        )

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined with ``matching`` on all of its columns.

        ``matching`` must include the first key column. Files are sorted by that column, so a small batch reads only
        the pages that may contain its keys and shuffles only the rows it finds.
        """
        parts = self._live_parts()
        key_filter = lit(True) if matching is None else self._table.near(matching)
        df = self._table.read(*parts).filter(key_filter)
        if matching is not None:
            candidates, _ = split_by_key_bitmap(df, matching, matching.columns)
            df = join_null_safe(
                candidates, matching.distinct(), matching.columns, "left_semi"
            )
        return _drop_tombstones_and_metadata(
            self._not_replaced_in(parts[1:], df, key_filter)
        )

    def exists(self) -> bool:
        return bool(self._table.parts())

    def last_batch(self) -> str | None:
        """Return the name of the latest committed merge, so a restarted stream can detect an already applied batch."""
        merges = self._merges()
        return merges[-1].rpartition(".")[0] if merges else None

    def version(self) -> int:
        """Return the table version, which increases with every committed merge."""
        return max(
            (int(merge.rpartition(".")[2]) for merge in self._merges()), default=0
        )

    def obsolete_folders(self) -> list[str]:
        """List writes that were superseded by compaction or never committed; see :meth:`Table.obsolete_folders`."""
        required_parts = self._live_parts() + self._merges()[-1:]
        superseded_folders = [
            folder
            for part, folder in self._table.parts().items()
            if part not in required_parts
        ]
        return sorted(superseded_folders + self._table.obsolete_folders())

    def _merges(self) -> list[str]:
        return [
            part
            for part in self._table.parts()
            if part not in (self._SNAPSHOT, self._FOLDED)
        ]

    def _live_parts(self) -> list[str]:
        """Return the base part (the first merge or the latest snapshot), followed by its delta parts."""
        parts = list(self._table.parts())
        if self._SNAPSHOT in parts:
            parts = parts[parts.index(self._SNAPSHOT) :]
        if self._FOLDED in parts:
            parts = parts[:1] + parts[parts.index(self._FOLDED) :]
        return parts

    def _not_replaced_in(
        self, parts: Sequence[str], df: DataFrame, key_filter: Column
    ) -> DataFrame:
        if not parts:
            return df
        return self._outliving(df, self._table.read(*parts).filter(key_filter))

    def _outliving(self, df: DataFrame, changes: DataFrame) -> DataFrame:
        latest_versions = changes.groupBy(*self._keys).agg(
            F.max("_version").alias("_latest")
        )
        return join_null_safe(
            df,
            latest_versions,
            self._keys,
            "left_anti",
            col("_version") < col("_latest"),
        )

    def _compact(self) -> None:
        base_part, *delta_parts = self._live_parts()
        changes = self._table.read(*delta_parts)
        if 4 * changes.count() < self._table.read(base_part).count():
            self._table.write(
                self._not_replaced_in(delta_parts, changes, lit(True)), self._FOLDED
            )
        else:
            self._table.write(
                _add_merge_metadata(
                    self.read().orderBy(*self._keys), self._table.next_number()
                ),
                self._SNAPSHOT,
            )


class AppendMostlyTable(KeyedTable):
    """A keyed table whose merges mostly insert new keys. A merge must list the keys it replaces in ``removed``.

    Reads then only need to check keys with tombstones and avoid shuffling the other rows.
    """

    def _outliving(self, df: DataFrame, changes: DataFrame) -> DataFrame:
        tombstones = changes.filter("_removed")
        candidates, unchanged = split_by_key_bitmap(df, tombstones, self._keys)
        return unchanged.union(super()._outliving(candidates, tombstones))


def _add_merge_metadata(
    df: DataFrame, version: int, removed: bool = False
) -> DataFrame:
    return df.withColumns({"_version": lit(version), "_removed": lit(removed)})


def _drop_tombstones_and_metadata(df: DataFrame) -> DataFrame:
    return df.filter(~col("_removed")).drop("_version", "_removed")
