"""Read and parse landed responses from the holiday service, which returns one JSON document per calendar year."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    json_array_length,
    lit,
    posexplode,
    raise_error,
    regexp_extract,
    try_parse_json,
    when,
)

from studypace.functions.dates import parse_iso_date
from studypace.sources.tables import is_parquet_table, read_table

HTTP_OK = 200

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_RESPONSE_PATH_PATTERN = r"/([0-9]{4})(?:-([0-9]+))?\.json\z"


def read_holiday_responses(spark: SparkSession, location: str) -> DataFrame:
    """Read one row per response from a Parquet table or a folder of saved response bodies.

    A folder holds successful responses as ``YEAR.json`` or, if a year was fetched several times, as
    ``YEAR-FETCH_ID.json``.
    """
    if is_parquet_table(location):
        return read_table(spark, location, "holiday_payloads")
    files = spark.read.load(location, format="binaryFile", pathGlobFilter="*.json")
    invalid_path_error = raise_error(
        concat(lit("Expected YEAR.json or YEAR-FETCH_ID.json, not "), "path")
    )
    path = when(col("path").rlike(_RESPONSE_PATH_PATTERN), col("path")).otherwise(
        invalid_path_error
    )
    return files.select(
        coalesce(
            regexp_extract(path, _RESPONSE_PATH_PATTERN, 2).try_cast("bigint"), lit(0)
        ).alias("fetch_id"),
        regexp_extract(path, _RESPONSE_PATH_PATTERN, 1)
        .cast("int")
        .alias("source_year"),
        lit(HTTP_OK).alias("status_code"),
        col("modificationTime").cast("timestamp_ntz").alias("fetched_at"),
        col("content").cast("string").alias("json_text"),
    )


def filter_successful_responses(responses: DataFrame) -> DataFrame:
    return responses.filter(col("status_code") == HTTP_OK)


def parse_holiday_entries(responses: DataFrame) -> DataFrame:
    """Explode the ``holidays`` array of each successful response into one row per entry, numbered from 0.

    A body that is not a single complete JSON object yields no rows. Entries without a parseable date are kept.
    """
    entry = from_json("element", "date string, name string", _STRICT_JSON_OPTIONS)
    return (
        filter_successful_responses(responses)
        .filter(_is_single_json_value())
        .select(
            "fetch_id",
            "source_year",
            posexplode(_extract_raw_entries()).alias("entry_no", "element"),
        )
        .select(
            "fetch_id",
            "entry_no",
            "source_year",
            parse_iso_date(entry["date"]).alias("date"),
            entry["name"].alias("holiday_name"),
        )
    )


def body_status() -> Column:
    """Classify a response body as ``broken`` (not a single complete JSON object), ``empty`` (no entries) or ``ok``."""
    is_object = (
        _is_single_json_value()
        & col("json_text").rlike(r"\A\s*\{")
        & try_parse_json("json_text").isNotNull()
    )
    return when(
        is_object, when(array_size(_extract_raw_entries()) > 0, "ok").otherwise("empty")
    ).otherwise("broken")


def _is_single_json_value() -> Column:
    """Check that the body is exactly one JSON value.

    The parser stops after the first value, so the body is wrapped in a two-element array to detect trailing text.
    """
    return json_array_length(concat(lit("["), "json_text", lit(",0]"))) == 2


def _extract_raw_entries() -> Column:
    """Extract entries as strings to parse individually, so one malformed entry does not invalidate the array."""
    return from_json("json_text", "holidays array<string>", _STRICT_JSON_OPTIONS)[
        "holidays"
    ]
