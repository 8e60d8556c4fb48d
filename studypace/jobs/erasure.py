"""Erase the stored data of closed accounts and produce a per-table audit report."""

from collections.abc import Mapping
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit

from studypace.frames import union_all
from studypace.sources.storage import SelfCleaningTable, Table
from studypace.sources.workspace import drafts

PERSONAL_TABLES = (
    "study_log",
    "log_edits",
    "study_files",
    "schedule_changes",
    "subject_schedules",
    "schedule_files",
    "report_requests",
)


class StaleVersionsError(RuntimeError):
    """Raised when the current tables are clean but ``folders`` written by other runs may still hold erased rows."""

    def __init__(self, folders: list[str]):
        super().__init__(
            f"Remove these earlier versions and run again to get the receipt: {', '.join(folders)}"
        )
        self.folders = folders


def erase_closed_accounts(
    tables: Mapping[str, DataFrame], learners: DataFrame, output: str
) -> DataFrame:
    """Delete the rows of accounts not in ``learners`` from each ``output/NAME`` table and return the audit report.

    A missing table is first written in full from ``tables``. Rows with a null ``learner_id`` are retained, and a
    table with nothing to erase is not rewritten. The report in ``output/receipt`` describes each table's latest
    erasure, so a rerun returns the same report.

    The run deletes the versions it wrote and then replaced and, on error, those it wrote for the table in progress.
    It never deletes versions written by other runs: while any remain, it raises :class:`StaleVersionsError`
    instead of returning a report.

    Before any table changes, the report is cleared and ``output/pending`` lists each ``folder`` that holds, or is
    about to hold, rows to erase. No report is therefore current while such a folder exists, even after a failure.
    A completed run narrows the list to the folders that still remain.
    """
    spark = learners.sparkSession
    erasure_counts, pending, audit_report = (
        Table(spark, f"{output}/{name}") for name in ("tallies", "pending", "receipt")
    )
    target_tables = {
        name: SelfCleaningTable(spark, f"{output}/{name}") for name in tables
    }
    with drafts(spark) as materialize:
        open_accounts = materialize(learners.select("learner_id"), "open-accounts")

        @cache
        def get_closed_accounts(name: str) -> DataFrame:
            return materialize(
                _find_closed_accounts(target_tables[name].read(), open_accounts),
                "closed-accounts",
            )

        def list_folders_to_delete(name: str) -> list[str]:
            if not target_tables[name].parts():
                return [
                    *target_tables[name].folders(),
                    target_tables[name].next_folder(),
                ]
            return (
                target_tables[name].obsolete_folders()
                if get_closed_accounts(name).isEmpty()
                else target_tables[name].folders()
            )

        folders_to_delete = {name: list_folders_to_delete(name) for name in tables}
        if any(folders_to_delete.values()):
            if audit_report.parts():
                audit_report.write(audit_report.read().limit(0))
            pending.write(_listing(spark, folders_to_delete))

        for name, source in tables.items():
            with target_tables[name] as table:
                rows = table.read() if table.parts() else table.write(source)
                closed_accounts = get_closed_accounts(name)
                needs_erasure = not closed_accounts.isEmpty()
                # Write the counts first, because a rerun cannot count rows that are already deleted.
                if needs_erasure or name not in erasure_counts.parts():
                    erasure_counts.write(
                        _summarize_erased_rows(name, rows.count(), closed_accounts),
                        name,
                    )
                if needs_erasure:
                    table.write(
                        rows.join(closed_accounts, "learner_id", "left_anti").select(
                            *rows.columns
                        )
                    )

    stale_folders = {
        name: table.obsolete_folders() for name, table in target_tables.items()
    }
    pending.write(_listing(spark, stale_folders))
    if any(stale_folders.values()):
        raise StaleVersionsError(
            [folder for folders in stale_folders.values() for folder in folders]
        )
    retained_counts = union_all(
        *(
            _summarize_retained_rows(name, table.read())
            for name, table in target_tables.items()
        )
    )
    return audit_report.write(
        erasure_counts.read(*tables).join(retained_counts, "table_name")
    )


def _listing(
    spark: SparkSession, folders_by_table: Mapping[str, list[str]]
) -> DataFrame:
    rows = [
        {"table_name": name, "folder": folder}
        for name, folders in folders_by_table.items()
        for folder in folders
    ]
    schema = pa.schema({"table_name": pa.string(), "folder": pa.string()})
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema)).coalesce(1)


def _find_closed_accounts(rows: DataFrame, open_accounts: DataFrame) -> DataFrame:
    """Return each closed account with its row ``count``. Aggregates before the join to avoid skew from hot keys."""
    account_counts = rows.dropna(subset="learner_id").groupBy("learner_id").count()
    return account_counts.join(open_accounts, "learner_id", "left_anti")


def _summarize_erased_rows(
    table_name: str, rows_before: int, closed_accounts: DataFrame
) -> DataFrame:
    return closed_accounts.agg(
        lit(table_name).alias("table_name"),
        lit(rows_before).cast("long").alias("rows_before"),
        coalesce(F.sum("count"), lit(0)).alias("rows_erased"),
        count("*").alias("accounts_erased"),
    )


def _summarize_retained_rows(table_name: str, rows: DataFrame) -> DataFrame:
    counts = count("*").alias("rows_kept"), count_distinct("learner_id").alias(
        "accounts_kept"
    )
    return rows.agg(lit(table_name).alias("table_name"), *counts)
