"""Tests that the corpus queries match their brute-force reference SQL on full tables."""

import zlib

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from studypace.llm import queries, queries_sql
from studypace.llm.tables import COLUMNS, load_corpus_table
from studypace.sources.tables import table_path
from tests.support import assert_same_rows


def site_rule_verdicts(spark, data_dir: str) -> DataFrame:
    verdict = when(col("rule").isNotNull(), col("verdict"))
    return queries.url_verdicts(spark, data_dir).withColumn("verdict", verdict)


def chat_digests(spark, data_dir: str) -> DataFrame:
    return queries.chat_audit(load_corpus_table(spark, data_dir, "conversations"))


REFERENCE_SQL = {
    queries.embedding_near_dedup: queries_sql.EMBEDDING_NEAR_DEDUP,
    queries.exact_top_k: queries_sql.EXACT_TOP_K,
    queries.ngram_jaccard_join: queries_sql.NGRAM_JACCARD_JOIN,
    queries.centroid_clusters: queries_sql.CENTROID_CLUSTERS,
    queries.benchmark_search: queries_sql.BENCHMARK_SEARCH,
    site_rule_verdicts: queries_sql.SITE_RULE_VERDICTS,
    queries.language_model_scores: queries_sql.UNIGRAM_SCORES,
    chat_digests: queries_sql.CHAT_DIGESTS,
    queries.source_mix: queries_sql.SOURCE_SIZES,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_corpus_query_matches_reference_sql(spark, medium_dir, query):
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["TEXT"], "BIGINT"
        )
        for name in COLUMNS:
            connection.sql(
                f"CREATE VIEW {name} AS FROM read_parquet('{table_path(medium_dir, name)}')"
            )
        expected = connection.sql(REFERENCE_SQL[query])
        assert_same_rows(
            query(spark, medium_dir).select(*expected.columns).collect(),
            expected.fetchall(),
        )
