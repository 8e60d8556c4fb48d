"""Small synthetic corpora and pure Python reference implementations of the operators' shared logic."""

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_arrow_table, create_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string",
    "conversations": "conv_id long, turn long, role string, text string",
}
# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "identity",
        "node",
        "size",
        "spans",
        "taken",
        "views",
        "vector",
        "number",
        "host",
        "a.b",
    ),
    *("cluster", "term", "score", "pool", "draw", "key", "part"),
)

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = [consonant + vowel for consonant in "bdgklmnprst" for vowel in "aeiouü"]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE))


def generate_words(chance: random.Random, count: int) -> list[str]:
    return [
        "".join(chance.choices(_SYLLABLES, k=chance.randint(1, 3)))
        for _ in range(count)
    ]


def prose(chance: random.Random, count: int) -> str:
    return " ".join(
        word + chance.choice(["", "", "", "", "", ",", "."])
        for word in generate_words(chance, count)
    )


def junk(chance: random.Random, count: int) -> str:
    """Generate deliberately low-quality text: all caps, symbol-heavy, or a single repeated word."""
    words = generate_words(chance, count)
    return chance.choice(
        ["!! ".join(words).upper(), "### ".join(words), " ".join(words[:1] * count)]
    )


def clustered_vectors(clusters: int, size: int) -> np.ndarray:
    """Generate 64-dimensional unit vectors with a within-cluster cosine similarity of about 0.94."""
    rng = np.random.default_rng(64)
    vectors = rng.normal(np.repeat(rng.normal(size=(clusters, 64)), size, axis=0), 0.25)
    return rng.permutation(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    ).astype(np.float32)


def make_document(
    doc_id: int | None,
    text: str | None,
    source: str | None = "web",
    lang: str | None = "en",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def create_corpus_df(
    spark: SparkSession, table_name: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns whose names collide with the operators' columns."""
    extra_columns = (
        lit(f"extra {column}").alias(column) for column in CONFLICTING_COLUMNS
    )
    return create_df(spark, SCHEMAS[table_name], rows).select("*", *extra_columns)


def assert_extra_columns_preserved(df: DataFrame, rows: list) -> None:
    assert df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        *CONFLICTING_COLUMNS,
    ]
    assert {tuple(row)[5:] for row in rows} == {
        tuple(f"extra {column}" for column in CONFLICTING_COLUMNS)
    }


def write_corpus(output_dir: Path, **tables: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def connected_component_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum ID in each row's connected component. Edges are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for row in merged:
                components[row] = merged
    return [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]
