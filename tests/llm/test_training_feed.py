"""Tests that the training feed stores each token once, sorts files by worker and step, and marks document boundaries."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest

from studypace.llm import training_feed
from studypace.llm.packing import pack_documents
from studypace.llm.training_feed import TrainingFeed, with_attention_inputs
from tests.llm.corpora import create_corpus_df, make_document, prose
from tests.support import create_df, rows_of, settings

END = 1
WORKERS = 4
CONTEXTS = (16, 32, 128)


def pack_texts(spark, texts: list[tuple[int | None, str | None]], contexts=CONTEXTS):
    documents = create_corpus_df(
        spark, "documents", [make_document(*row) for row in texts]
    )
    return pack_documents(
        documents, lambda text: list(text.encode()), END, contexts, pool_bytes=8000
    )


@pytest.fixture(scope="module")
def texts() -> dict[int | None, str | None]:
    rng = random.Random(0)
    regular_texts = {
        doc_id: prose(rng, rng.choice([1, 2, 3, 4, 20])) for doc_id in range(600)
    }
    return regular_texts | {600: None, 601: "", 602: prose(rng, 2000), None: "nameless"}


@pytest.fixture(scope="module")
def feed(spark, texts, tmp_path_factory) -> TrainingFeed:
    feed = TrainingFeed(spark, str(tmp_path_factory.mktemp("feed")))
    feed.write(pack_texts(spark, list(texts.items())), WORKERS, worker_tokens=256)
    return feed


def test_each_document_is_read_exactly_once_across_workers(feed, texts):
    pieces_by_doc = defaultdict(list)
    for row in (
        row for worker in range(WORKERS) for row in feed.read(worker).collect()
    ):
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        for piece in row.pieces:
            pieces_by_doc[piece.doc_id].append(
                (piece.start, ids[piece.offset : piece.offset + piece.length])
            )
    tokens_by_doc = {
        doc_id: [token for _, ids in sorted(pieces) for token in ids]
        for doc_id, pieces in pieces_by_doc.items()
    }
    assert tokens_by_doc == {
        doc_id: [*(text or "").encode(), END] for doc_id, text in texts.items()
    }


def test_files_hold_sorted_disjoint_ranges_and_resume_filters_are_pushed_down(
    feed, capsys
):
    tables = [
        pq.read_table(file, columns=["worker", "step"]).to_pydict()
        for file in feed.read().inputFiles()
    ]
    keys_per_file = sorted(
        list(zip(table["worker"], table["step"])) for table in tables
    )
    assert len(keys_per_file) > 1 and all(
        keys == sorted(keys) for keys in keys_per_file
    )
    assert all(earlier[-1] < later[0] for earlier, later in pairwise(keys_per_file))

    resumed_df = feed.read(worker=2, first_step=5)
    remaining = [
        (worker, step)
        for keys in keys_per_file
        for worker, step in keys
        if worker == 2 and step >= 5
    ]
    assert remaining and rows_of(resumed_df, "worker", "step") == remaining
    resumed_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(step,5)" in plan and "EqualTo(worker,2)" in plan


def test_feed_is_identical_when_schedule_exceeds_broadcast_limit(
    spark, feed, texts, tmp_path, monkeypatch
):
    monkeypatch.setattr(training_feed, "MAX_BROADCAST_KEYS", 0)
    sequences = pack_texts(spark, list(reversed(texts.items()))).selectExpr(
        "*", "'extra' AS step", "'extra' AS file"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        written_df = TrainingFeed(spark, str(tmp_path)).write(
            sequences, WORKERS, worker_tokens=256
        )
    assert rows_of(written_df) == rows_of(feed.read())


def test_locate_returns_all_pieces_of_requested_documents(spark, feed, texts):
    pieces = feed.locate(
        create_df(spark, "doc_id long", [(602,), (602,), (600,), (None,), (9999,)])
    ).collect()
    token_counts = Counter(
        piece.doc_id for piece in pieces for _ in range(piece.length)
    )
    assert token_counts == {600: 1, 602: len(texts[602].encode()) + 1}
    locations = set(rows_of(feed.read(), "sequence_id", "step", "worker"))
    assert {
        (piece.sequence_id, piece.step, piece.worker) for piece in pieces
    } <= locations


def test_summary_matches_reference_aggregates(feed):
    rows = feed.read().collect()
    tiers = feed.summary().collect()
    assert {tier.context for tier in tiers} == {row.context for row in rows}
    for tier in tiers:
        tier_rows, costs = [
            row for row in rows if row.context == tier.context
        ], defaultdict(Counter)
        for row in tier_rows:
            costs[row.step][row.worker] += sum(piece.length**2 for piece in row.pieces)
        num_tokens = sum(piece.length for row in tier_rows for piece in row.pieces)
        worker_time = sum(max(step.values()) * len(step) for step in costs.values())
        idle_ratio = 1 - sum(step.total() for step in costs.values()) / worker_time
        assert tuple(tier)[1:] == (
            len(costs),
            len(tier_rows),
            num_tokens,
            len(tier_rows) * tier.context - num_tokens,
            pytest.approx(idle_ratio),
        )


def test_empty_feed_overwrites_existing_feed(spark, tmp_path):
    feed = TrainingFeed(spark, str(tmp_path))
    assert feed.write(pack_texts(spark, [(1, "one")])).count() == 1
    feed.write(pack_texts(spark, []))
    assert feed.read().isEmpty() and feed.summary().isEmpty()
    with pytest.raises(ValueError, match="at least one worker"):
        feed.write(feed.read(), workers=0)


def test_position_ids_reset_per_piece_and_loss_mask_excludes_padding(spark):
    (row,) = with_attention_inputs(
        pack_texts(spark, [(1, "ab"), (1, "ab"), (2, None)], contexts=[9])
    ).collect()
    assert row.boundaries == [0, 3, 6, 7]
    assert row.position_ids == [0, 1, 2, 0, 1, 2, 0, 0, 0]
    assert row.loss_mask == [False, True, True, False, True, True, False, False, False]
