"""Tests that packed sequences round-trip to their documents, need little padding and form cost-balanced steps."""

import json
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from studypace.llm.packing import (
    CONTEXTS,
    balance_steps,
    interleave_steps,
    pack_documents,
)
from studypace.llm.queries import packed_pieces
from studypace.llm.tiers import pack_pool
from studypace.llm.token_ids import ByteLevelEncoder
from studypace.sources.tables import table_path
from tests.llm.corpora import create_corpus_df, make_document, prose

END = 1
SMALL_CONTEXTS = (16, 32, 128)
FRAGMENTS = st.sampled_from(
    [
        "<|endoftext|>",
        "'s",
        "'LL",
        "  ",
        "\n\n",
        "\r\n",
        "\xa0",
        "12345",
        " the",
        "é",
        "😀",
    ]
)


def vocabulary(filename: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(vocabulary())


@pytest.fixture(scope="module")
def encoder() -> ByteLevelEncoder:
    return ByteLevelEncoder.from_file(vocabulary())


@settings(max_examples=500, deadline=None)
@given(text=st.lists(FRAGMENTS | st.text(max_size=8)).map("".join))
def test_token_ids_match_reference_tokenizer(encoder, library, text):
    assert encoder(text).tolist() == library.encode(text, add_special_tokens=False).ids


@settings(max_examples=500, deadline=None)
@given(
    texts=st.lists(
        st.none()
        | st.lists(FRAGMENTS | st.text("a1.' \n") | st.text(max_size=4)).map("".join)
    )
)
def test_batch_encoding_matches_reference_tokenizer(encoder, library, texts):
    expected = [
        library.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids.tolist() for ids in encoder.encode_all(pa.array(texts, pa.string()))
    ] == expected


def test_special_token_with_spaces_is_not_split(library):
    config = json.loads(library.to_str())
    added_tokens = config["added_tokens"]
    added_tokens.append(
        added_tokens[-1] | {"id": library.get_vocab_size(), "content": "<end of turn>"}
    )
    text = "one <end of turn> two <end of turn> three"
    config_json = json.dumps(config)
    (ids,) = ByteLevelEncoder(config_json).encode_all(pa.array([text]))
    assert (
        ids.tolist()
        == Tokenizer.from_str(config_json).encode(text, add_special_tokens=False).ids
    )


def test_encodes_long_whitespace_run_and_rejects_non_byte_level_vocabulary(
    encoder, library
):
    text = " " * 1_100_000 + "end"
    assert encoder(text).tolist() == library.encode(text, add_special_tokens=False).ids
    with pytest.raises(ValueError, match="Only byte-level"):
        ByteLevelEncoder.from_file(vocabulary("word_bpe_49k.json"))


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.integers(1, 70), max_size=40),
    st.sets(st.integers(1, 32), min_size=1, max_size=4),
)
def test_every_token_is_packed_once_and_only_last_window_needs_padding(
    lengths, contexts
):
    windows = list(pack_pool(lengths, list(contexts)))
    sizes = [sum(segment.length for segment in window) for window in windows]
    assert set(sizes[:-1]) <= contexts and all(
        0 < size <= max(contexts) for size in sizes
    )
    packed = [
        (doc_index, start + i)
        for window in windows
        for doc_index, start, size in window
        for i in range(size)
    ]
    assert sorted(packed) == [
        (doc_index, i)
        for doc_index, length in enumerate(lengths)
        for i in range(length)
    ]


def test_gaps_are_filled_from_shorter_tiers_and_remaining_documents_keep_their_tier():
    windows = pack_pool([100, 20, 8, 30, 2, 16, 300], (16, 32, 128))
    lengths = [[segment.length for segment in window] for window in windows]
    assert lengths[:3] == [[128], [128], [100, 20, 8]] and lengths[3][0] == 44
    assert [
        [segment.length for segment in window]
        for window in pack_pool([30, 2, 16], (16, 32, 128))
    ] == [[30, 2], [16]]


def test_documents_that_fit_a_window_are_rarely_split():
    lengths = (
        np.random.default_rng(0)
        .lognormal(6.3, 1, 3000)
        .astype(int)
        .clip(1, 2048)
        .tolist()
    )
    windows = list(pack_pool(lengths, CONTEXTS))
    assert sum(map(len, windows)) < 1.1 * len(lengths)
    assert (
        len({sum(segment.length for segment in window) for window in windows[:-1]}) > 1
    )


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(13)
    rows = [
        make_document(doc_id, prose(rng, int(rng.lognormvariate(1.5, 1))))
        for doc_id in range(900)
    ]
    edge_cases = [
        make_document(1000, None),
        make_document(None, "no id"),
        make_document(1001, "long " * 100_000),
        make_document(3, "other"),
    ]
    return [
        *rows,
        *edge_cases,
        rows[0],
        *[make_document(1002, "one text, over and over")] * 500,
    ]


@pytest.fixture(scope="module")
def sequences(spark, corpus, encoder):
    return pack_documents(
        create_corpus_df(spark, "documents", corpus),
        encoder,
        END,
        SMALL_CONTEXTS,
        30_000,
    ).cache()


def test_sequences_round_trip_to_documents(sequences, corpus, library):
    rows, packed = sequences.collect(), Counter()
    for row in rows:
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        *offsets, num_tokens = accumulate(
            (segment.length for segment in row.pieces), initial=0
        )
        assert len(ids) == row.context and offsets == [
            segment.offset for segment in row.pieces
        ]
        assert (
            num_tokens == row.context
            or row.context == 128
            and set(ids[num_tokens:]) == {END}
        )
        for doc_id, start, length, doc_length, offset in row.pieces:
            packed.update(
                (doc_id, doc_length, *token)
                for token in enumerate(ids[offset : offset + length], start)
            )
    documents = [
        (doc_id, [*library.encode(text or "").ids, END]) for doc_id, text, *_ in corpus
    ]
    assert packed == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in documents
        for token in enumerate(ids)
    )
    assert {row.context for row in rows} == set(SMALL_CONTEXTS) and len(
        {row.sequence_id for row in rows}
    ) == len(rows)


def test_heavily_duplicated_row_is_distributed_across_pools(sequences):
    segments_df = sequences.selectExpr(
        "shiftright(sequence_id, 32) AS pool", "inline(pieces)"
    )
    pool_counts = Counter(
        row.pool for row in segments_df.filter("doc_id = 1002 AND start = 0").collect()
    )
    assert pool_counts.total() == 500 and max(pool_counts.values()) < 30


def test_packing_is_independent_of_row_order_and_partitioning(
    spark, sequences, corpus, encoder
):
    docs_df = create_corpus_df(spark, "documents", corpus[::-1]).repartition(7)
    repacked_df = pack_documents(docs_df, encoder, END, SMALL_CONTEXTS, 30_000)
    assert sorted(repacked_df.collect()) == sorted(sequences.collect())


def test_steps_have_one_context_length_and_balanced_worker_costs(sequences):
    steps = defaultdict(list)
    for row in balance_steps(
        sequences.drop("token_ids"), workers=4, worker_tokens=256
    ).collect():
        assert row.cost == sum(segment.length**2 for segment in row.pieces)
        steps[row.step].append(row)
    assert sorted(steps) == list(range(len(steps)))
    assert all(len({row.context for row in rows}) == 1 for rows in steps.values())

    def sum_by_worker(rows: list, column: str) -> list[int]:
        return [
            sum(row[column] for row in rows if row.worker == worker)
            for worker in range(4)
        ]

    full_steps = [
        rows for rows in steps.values() if sum_by_worker(rows, "context") == [256] * 4
    ]
    assert len(full_steps) >= len(steps) - len(SMALL_CONTEXTS)
    assert all(
        np.ptp(sum_by_worker(rows, "cost")) <= np.ptp([row.cost for row in rows])
        for rows in full_steps
    )
    costs = np.array([sum_by_worker(rows, "cost") for rows in full_steps])
    assert costs.max(axis=1).sum() < 1.01 * costs.mean(axis=1).sum()


@pytest.mark.parametrize("count", [0, 1, 2, 1000, 2310])
def test_interleaving_keeps_steps_intact_and_spreads_context_lengths_evenly(
    spark, count
):
    steps_df = spark.range(2 * count).selectExpr(
        "id DIV 2 AS step", "id DIV 2 AS sorted_step"
    )
    rows = sorted(set(interleave_steps(steps_df, seed=4).collect()))
    assert (
        [row.step for row in rows]
        == sorted(row.sorted_step for row in rows)
        == list(range(count))
    )
    is_long = [row.sorted_step < 0.3 * count for row in rows]
    assert all(
        abs(sum(is_long[start : start + 50]) - 15) <= 3 for start in range(count - 50)
    )
    assert (
        count <= 2 or sorted(set(interleave_steps(steps_df, seed=5).collect())) != rows
    )


def test_query_covers_every_token_with_minimal_padding(spark, medium_dir, library):
    texts = pq.read_table(
        table_path(medium_dir, "documents"), columns=["doc_id", "text"]
    ).to_pydict()
    encodings = library.encode_batch(
        [text or "" for text in texts["text"]], add_special_tokens=False
    )
    documents = {
        doc_id: np.array([*encoding.ids, END], "<u4")
        for doc_id, encoding in zip(texts["doc_id"], encodings)
    }
    tokens_per_doc = Counter()
    tokens_per_sequence = Counter()
    for row in packed_pieces(spark, medium_dir).orderBy("start").collect():
        ids = documents[row.doc_id]
        assert (row.start, row.doc_tokens) == (tokens_per_doc[row.doc_id], len(ids))
        assert row.ids_crc32 == zlib.crc32(ids[row.start : row.start + row.length])
        tokens_per_doc[row.doc_id] += row.length
        tokens_per_sequence[row.sequence_id] += row.length
    assert tokens_per_doc == {doc_id: len(ids) for doc_id, ids in documents.items()}
    assert (
        max(tokens_per_sequence.values()) == 2048
        and sum(size not in CONTEXTS for size in tokens_per_sequence.values()) <= 1
    )
