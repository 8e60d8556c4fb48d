"""Schemas and loader for the Parquet tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from studypace.sources.tables import table_path

COLUMNS = {
    "documents": {
        "doc_id": "long",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "long",
    },
    "benchmark": {"item_id": "long", "text": "string"},
    "labels": {"doc_id": "long", "quality": "int"},
    "embeddings": {"vec_id": "long", "embedding": None},
    "pages": {"page_id": "long", "url": "string"},
    "conversations": {
        "conv_id": "long",
        "turn": "long",
        "role": "string",
        "text": "string",
    },
}


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the columns of ``<name>.parquet`` listed in ``COLUMNS`` and cast them. Embeddings keep their precision."""
    columns = (
        col(column).cast(dtype) if dtype else col(column)
        for column, dtype in COLUMNS[name].items()
    )
    return spark.read.parquet(table_path(data_dir, name)).select(*columns)
