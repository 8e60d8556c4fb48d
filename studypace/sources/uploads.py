"""CSV readers for study logs and schedules, covering batches of untrusted uploads and trusted files of any size."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    get,
    lit,
    monotonically_increasing_id,
    nullif,
    posexplode,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    when,
)

from studypace.frames import union_all, with_column_evaluated_once
from studypace.functions.dates import parse_iso_date, parse_log_date
from studypace.functions.measures import HOURS_TYPE
from studypace.sources.storage import CSV_OPTIONS
from studypace.sources.tables import is_parquet_table, read_table
from studypace.vocabulary import BYTE_ORDER_MARK, SCHEDULE_HEADER, STUDY_HEADER

# One CSV field, quoted or unquoted. The quantifiers are possessive so that a long field cannot overflow the stack.
_CSV_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
# Values that fit in decimal(18,4) without rounding.
_HOURS_PATTERN = r"\A-?[0-9]{1,14}(?:\.[0-9]{1,4})?\z"
_UPLOAD_PATH_PATTERN = r"/([0-9]+)/([0-9]+)\.csv\z"


@dataclass(frozen=True)
class CsvLayout:
    """The layout of a CSV file: a date column, followed by free-text columns, then hours columns."""

    table: str
    header: str
    date_column: str
    parse_date: Callable[..., Column]
    text_columns: tuple[str, ...]
    hours_columns: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.date_column, *self.text_columns, *self.hours_columns)


STUDY_LAYOUT = CsvLayout(
    "study_files",
    STUDY_HEADER,
    "date",
    parse_log_date,
    ("category",),
    ("actual", "target"),
)
SCHEDULE_LAYOUT = CsvLayout(
    "schedule_files",
    SCHEDULE_HEADER,
    "apply_start_dt",
    parse_iso_date,
    (),
    ("weekday_time", "holiday_time"),
)


def read_csv(spark: SparkSession, path: str, layout: CsvLayout) -> DataFrame:
    """Read trusted CSV files into typed rows with Spark's splittable reader, failing on an invalid header or value."""
    types = ["string"] * (1 + len(layout.text_columns)) + [HOURS_TYPE] * len(
        layout.hours_columns
    )
    schema = ", ".join(
        f"`{name}` {data_type}"
        for name, data_type in zip(layout.header.split(","), types)
    )
    df = spark.read.options(**CSV_OPTIONS).csv(
        path, schema, enforceSchema=False, mode="FAILFAST"
    )
    renamed = df.withColumnsRenamed(dict(zip(layout.header.split(","), layout.columns)))
    return with_column_evaluated_once(
        renamed, layout.date_column, layout.parse_date(layout.date_column, strict=True)
    )


def read_uploads(spark: SparkSession, location: str, layout: CsvLayout) -> DataFrame:
    """Read one row per uploaded file from a Parquet table, a folder of raw files, or a single ``.csv`` file.

    A folder holds ``LEARNER_ID/FILE_ID.csv``; a single file that does not match this pattern gets 0 for both IDs.
    The file's modification time is used as its upload time.
    """
    if is_parquet_table(location):
        return read_table(spark, location, layout.table)
    files = spark.read.load(
        location, format="binaryFile", pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    invalid_path_error = raise_error(
        concat(lit("Expected LEARNER_ID/FILE_ID.csv, not "), "path")
    )
    fallback = lit(0) if location.endswith(".csv") else invalid_path_error

    def extract_id_from_path(group: int) -> Column:
        parsed_id = regexp_extract("path", _UPLOAD_PATH_PATTERN, group).cast("bigint")
        return when(col("path").rlike(_UPLOAD_PATH_PATTERN), parsed_id).otherwise(
            fallback
        )

    return files.select(
        extract_id_from_path(2).alias("file_id"),
        extract_id_from_path(1).alias("learner_id"),
        col("modificationTime").cast("timestamp_ntz").alias("uploaded_at"),
        col("content").cast("string").alias("csv_text"),
    )


def has_header(layout: CsvLayout) -> Column:
    """Check that the first line of ``csv_text``, after an optional byte order mark, is exactly the layout's header."""
    text = col("csv_text")
    headers = [layout.header, BYTE_ORDER_MARK + layout.header]
    header_matches = text.isin(headers)
    for header in headers:
        header_matches = (
            header_matches
            | text.startswith(header + "\n")
            | text.startswith(header + "\r\n")
        )
    return coalesce(header_matches, lit(False))


def file_rejection_reason(layout: CsvLayout) -> Column:
    """Return a file's rejection reason, ``empty`` or ``bad_header``, or null if the file can be parsed."""
    return when(coalesce("csv_text", lit("")) == "", "empty").when(
        ~has_header(layout), "bad_header"
    )


def parse_lines(files: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse each file with a valid header into one row per non-empty data line, keeping the file's other columns.

    ``status`` is ``ok`` or the first validation failure: ``bad_shape``, ``bad_date`` or ``bad_hours``. Valid lines
    populate the layout's typed columns; invalid lines populate ``bad_text`` instead. Records never span lines, so an
    unclosed quote invalidates only its own line. No shuffle is required.
    """
    passthrough_columns = [name for name in files.columns if name != "csv_text"]
    lines = (
        files.filter(has_header(layout))
        .select(
            *passthrough_columns,
            posexplode(split("csv_text", r"\r?\n")).alias("position", "line"),
        )
        .filter((col("position") > 0) & (col("line") != ""))
    )
    return _select_typed_columns(
        lines, layout, *passthrough_columns, (col("position") + 1).alias("line_no")
    )


def parse_large_file(spark: SparkSession, path: str, layout: CsvLayout) -> DataFrame:
    """Parse one file of any size like :func:`parse_lines`. It is read in splits, so line numbers are unavailable."""
    lines = spark.read.text(path, lineSep="\n").select(
        regexp_replace("value", r"\r\z", "").alias("line"),
        (col("_metadata.file_block_start") == 0).alias("opens"),
    )
    first_row = lines.filter("opens").first()
    if (
        first_row is None
        or first_row.line.removeprefix(BYTE_ORDER_MARK) != layout.header
    ):
        raise ValueError(f"{path} does not begin with the header {layout.header}")
    # The lower 33 bits of monotonically_increasing_id() are the row index within the partition.
    is_header = col("opens") & (col("place") % (1 << 33) == 0)
    data_lines = lines.withColumn("place", monotonically_increasing_id()).filter(
        ~is_header & (col("line") != "")
    )
    return _select_typed_columns(data_lines, layout)


def _select_typed_columns(
    lines: DataFrame, layout: CsvLayout, *passthrough_columns: Column | str
) -> DataFrame:
    num_fields = len(layout.columns)
    fields = {
        name: nullif(get("fields", index), lit(""))
        for index, name in enumerate(layout.columns)
    }
    hours_valid = reduce(
        and_,
        (
            fields[name].isNull() | fields[name].rlike(_HOURS_PATTERN)
            for name in layout.hours_columns
        ),
    )
    status = (
        when(~array_size("fields").eqNullSafe(num_fields), "bad_shape")
        .when(col("day").isNull(), "bad_date")
        .when(~hours_valid, "bad_hours")
        .otherwise("ok")
    )
    lines = with_column_evaluated_once(
        lines, "fields", _split_fields(col("line"), num_fields)
    )
    lines = with_column_evaluated_once(
        lines, "day", layout.parse_date(get("fields", 0))
    )
    lines = with_column_evaluated_once(lines, "status", status)
    typed_values = {
        layout.date_column: col("day"),
        **{name: fields[name] for name in layout.text_columns},
        **{name: fields[name].try_cast(HOURS_TYPE) for name in layout.hours_columns},
    }
    return lines.select(
        *passthrough_columns,
        "status",
        when(col("status") != "ok", col("line")).alias("bad_text"),
        *(
            when(col("status") == "ok", value).alias(name)
            for name, value in typed_values.items()
        ),
    )


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(col("status") == "ok").drop("bad_text", "status")


def build_quarantine_rows(
    files: DataFrame, lines: DataFrame, layout: CsvLayout
) -> DataFrame:
    """Build quarantine rows for invalid ``files`` and ``lines``, with their source, rejection reason and raw text."""
    invalid_lines = lines.filter(col("status") != "ok").select(
        "file_id",
        "learner_id",
        "line_no",
        col("status").alias("reason"),
        col("bad_text").alias("text"),
    )
    invalid_files = files.filter(~has_header(layout)).select(
        "file_id",
        "learner_id",
        file_rejection_reason(layout).alias("reason"),
        col("csv_text").alias("text"),
    )
    return union_all(invalid_lines, invalid_files)


def _split_fields(line: Column, num_fields: int) -> Column:
    """Split a CSV line into fields, or return null if it has quotes but not ``num_fields`` well-formed fields.

    Only the few lines that contain quotes need the full regex.
    """
    pattern = r"\A" + ",".join([_CSV_FIELD_PATTERN] * num_fields) + r"\z"
    raw_fields = (
        regexp_extract(line, pattern, group + 1) for group in range(num_fields)
    )
    unquoted = (
        replace(regexp_replace(field, r'\A"|"\z', ""), lit('""'), lit('"'))
        for field in raw_fields
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(pattern), array(*unquoted)
    )
