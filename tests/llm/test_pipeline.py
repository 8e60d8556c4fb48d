"""Tests that each pipeline stage consumes the previous stage's output and that every query handles empty tables."""

import os
import random
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from studypace.llm import quality, queries
from studypace.llm import rows as row_lists
from studypace.llm.tables import load_corpus_table
from studypace.sources.workspace import materialize
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_corpus_df,
    make_document,
    junk,
    prose,
    write_corpus,
)
from tests.support import sort_rows, rows_of, settings, stopped_at_write


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rng = random.Random(5)
    sources = ["books", "news", "web", None]
    clean = [
        make_document(doc_id, prose(rng, rng.randint(100, 200)), sources[doc_id % 4])
        for doc_id in range(80)
    ]
    injected = [
        make_document(100, clean[0][1]),
        make_document(101, clean[1][1] + " end"),
    ]
    # The email address is synthetic.
    injected.append(make_document(102, f"{prose(rng, 150)} a@b.co"))
    low_quality = [
        make_document(doc_id, junk(rng, 150), sources[doc_id % 4])
        for doc_id in range(200, 260)
    ]
    edge_cases = [
        clean[2],
        make_document(None, clean[3][1], None, None),
        make_document(300, None),
        make_document(301, ""),
    ]
    labels = [
        (doc_id, int(doc_id < 200)) for doc_id, *_ in clean[:50] + low_quality[:40]
    ]
    corpus_dir = write_corpus(tmp_path, labels=labels)

    docs_df = create_corpus_df(
        spark, "documents", clean + injected + low_quality + edge_cases
    )
    results = []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, corpus_dir), name)
        results.append(docs_df.collect())
        if stage is not corpus_pipeline.tokenize:
            assert_extra_columns_preserved(docs_df, results[-1])

    filtered, deduped, masked, mixed, encoded = (
        Counter(row.doc_id for row in rows) for rows in results
    )
    assert filtered == Counter([*range(80), 100, 101, 102, 2, None])
    assert deduped == masked == Counter([*range(80), 102])
    texts = {row.doc_id: row.text for row in results[2]}
    assert texts == {row[0]: row[1] for row in clean} | {
        102: injected[2][1].replace("a@b.co", "[EMAIL]")
    }
    assert encoded == mixed and {mixed[doc_id] for doc_id in range(0, 80, 4)} == {2}
    assert {mixed[doc_id] for doc_id in range(2, 80, 4)} == {0, 1}
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    for row in results[-1]:
        assert (
            np.frombuffer(row.token_ids, "<u4").tolist()
            == tokenizer.encode(texts[row.doc_id]).ids
        )


LONG_TEXT = prose(random.Random(6), 150_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (None, "no id"),
    (5, "twice"),
    (5, "twice"),
    (6, LONG_TEXT),
]
EXPECTED_EDGE_CASE_ROWS = {
    corpus_pipeline.drop_low_quality: EDGE_CASE_ROWS[3:],
    corpus_pipeline.drop_near_copies: set(EDGE_CASE_ROWS),
    corpus_pipeline.mask_identifiers: EDGE_CASE_ROWS,
    # The short texts hit the repeat cap, and the long text's target is just under 1.5 copies.
    corpus_pipeline.mix_sources: [*EDGE_CASE_ROWS[3:], *EDGE_CASE_ROWS[3:-1]],
}


def edge_case_documents(spark):
    sources = {6: "long"}
    return create_corpus_df(
        spark,
        "documents",
        [make_document(*row, sources.get(row[0]), None) for row in EDGE_CASE_ROWS],
    )


@pytest.mark.parametrize("stage", EXPECTED_EDGE_CASE_ROWS)
def test_stage_handles_null_blank_duplicate_and_very_long_texts(spark, tmp_path, stage):
    result_df = stage(spark, edge_case_documents(spark), write_corpus(tmp_path))
    assert rows_of(result_df, "doc_id", "text") == sort_rows(
        EXPECTED_EDGE_CASE_ROWS[stage]
    )


def test_tokenize_handles_null_blank_duplicate_and_very_long_texts(spark, tmp_path):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    expected = [
        (doc_id, len(tokenizer.encode(text or "", add_special_tokens=False)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    encoded_df = corpus_pipeline.tokenize(
        spark, edge_case_documents(spark), str(tmp_path)
    )
    assert rows_of(encoded_df, "doc_id", "n_tokens") == sort_rows(expected)


def test_features_are_computed_once(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path,
        documents=[make_document(1, "a b c"), make_document(2, "#")],
        labels=[(1, 1), (2, 0)],
    )
    with mock.patch.object(
        quality, "_described", wraps=quality._described
    ) as features_spy:
        filtered_df = corpus_pipeline.drop_low_quality(
            spark, load_corpus_table(spark, corpus_dir, "documents"), corpus_dir
        )
    assert features_spy.call_count == 1
    assert not re.search(
        "Exchange hash|Python",
        filtered_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_duplicates_over_broadcast_limit_shuffle_texts_once_without_sorting(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(row_lists, "MAX_BROADCAST_KEYS", 0)
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            make_document(1, "same"),
            make_document(2, "same"),
            make_document(3, "other"),
        ],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = corpus_pipeline.drop_near_copies(
            spark, load_corpus_table(spark, corpus_dir, "documents"), corpus_dir
        )
        plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    # One exchange shuffles the texts; the other shuffles the keys of the duplicates to drop.
    assert plan.count("Exchange") == 2 and "Sort" not in plan
    assert rows_of(deduped_df, "doc_id") == [(1,), (3,)]


def test_empty_tables_give_empty_results(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path)
    query_fns = [
        *(
            corpus_pipeline.run,
            queries.ngram_jaccard_join,
            queries.embedding_near_dedup,
            queries.personal_data_spans,
        ),
        *(
            queries.source_mix,
            queries.exact_top_k,
            queries.language_model_scores,
            queries.quality_scores,
        ),
        *(queries.bpe_round_trip, queries.url_verdicts),
        *(queries.centroid_clusters, queries.benchmark_search, queries.packed_pieces),
        lambda spark, corpus_dir: queries.chat_audit(
            load_corpus_table(spark, corpus_dir, "conversations")
        ),
    ]
    with ThreadPoolExecutor(4) as pool:
        assert list(
            pool.map(lambda query: query(spark, corpus_dir).collect(), query_fns)
        ) == [[]] * len(query_fns)


def test_restart_runs_only_missing_or_stale_stages(spark, tmp_path, monkeypatch):
    executed_stages = []

    def make_append_stage(letter: str):
        def stage(spark, docs, sf_dir):
            executed_stages.append(letter)
            return docs.selectExpr(
                f"concat(text, '{letter}') AS text", f"1 AS {letter}"
            )

        return letter, stage

    def run_pipeline(**options) -> tuple[list[tuple], str]:
        executed_stages.clear()
        return rows_of(
            corpus_pipeline.publish(spark, str(tmp_path), f"{tmp_path}/out", **options)
        ), "".join(executed_stages)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_append_stage(letter) for letter in "abc"]
    )
    write_corpus(tmp_path, documents=[make_document(1, "old ")])
    with stopped_at_write(3):
        run_pipeline()
    assert run_pipeline() == ([("old abc", 1)], "c")
    assert run_pipeline() == ([("old abc", 1)], "")

    write_corpus(tmp_path, documents=[make_document(1, "new ")])
    with stopped_at_write(2):
        run_pipeline(rebuild=True)
    assert run_pipeline() == ([("new abc", 1)], "bc")
