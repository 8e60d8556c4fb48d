"""Row struct and join key helpers for tables whose IDs may be null or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from studypace.frames import join_null_safe

# Maximum number of keys to broadcast (about 50 MB).
MAX_BROADCAST_KEYS = 1 << 19


def row_struct() -> Column:
    """Pack all columns into a struct to avoid name collisions with temporary ones. Unpack with ``select("row.*")``."""
    return struct("*").alias("row")


def document_join_key() -> Column:
    """Build a join key that matches rows with the same ID and text. The key sorts by ID, nulls last."""
    doc_id = col("doc_id").cast("long")
    fields = (
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )
    return struct(*fields).alias("identity")


def split_by_document_keys(
    documents: DataFrame, digest: Column, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into matched and unmatched rows, given materialized, distinct ``(doc_id, digest)`` keys.

    All columns are preserved. Text is not shuffled if ``keys`` is small enough to broadcast. Otherwise each result
    shuffles it once, without sorting.
    """
    df = documents.select(
        col("doc_id").cast("long"), digest.alias("digest"), row_struct()
    )
    keys = keys.hint(
        "broadcast" if keys.count() <= MAX_BROADCAST_KEYS else "shuffle_hash"
    )
    matched, unmatched = (
        join_null_safe(df, keys, ["doc_id", "digest"], how)
        for how in ("left_semi", "left_anti")
    )
    return matched.select("row.*"), unmatched.select("row.*")
