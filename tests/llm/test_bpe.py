"""Test that BPE encoding and decoding match the tokenizers library."""

import hashlib
import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from studypace.llm.bpe import (
    BpeTokenizer,
    PartitionEncoder,
    decode_documents,
    encode_documents,
)
from studypace.llm.queries import bpe_round_trip
from studypace.sources.tables import table_path
from tests.llm.corpora import create_corpus_df, make_document
from tests.support import rows_of

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85  　́'.,sa1ΣİßÜ漢😀<",
    "  ",
    "'ll",
    "aaa",
    "<|endoftext|>",
    "<|startoftext|>",
]
TEXTS = st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request) -> tuple[BpeTokenizer, Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return BpeTokenizer.from_file(path), Tokenizer.from_file(path)


def assert_matches_reference(
    reference: Tokenizer, text: str | None, packed_ids: bytes, decoded: str
) -> None:
    ids = reference.encode(text or "", add_special_tokens=False).ids
    assert np.frombuffer(packed_ids, "<u4").tolist() == ids
    assert decoded == reference.decode(ids, skip_special_tokens=False)


def assert_batches_match_reference(
    tokenizer: BpeTokenizer, reference: Tokenizer, batches: list[list[str | None]]
) -> None:
    encoder = PartitionEncoder(tokenizer)
    for texts in batches:
        packed_ids = encoder.encode(pa.array(texts, pa.string()))
        for row in zip(
            texts,
            packed_ids.to_pylist(),
            tokenizer.decode(packed_ids).to_pylist(),
            strict=True,
        ):
            assert_matches_reference(reference, *row)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(TEXTS, min_size=1, max_size=6), min_size=1, max_size=2))
def test_matches_reference_on_arbitrary_text(both, batches):
    assert_batches_match_reference(*both, batches)


def test_matches_reference_on_corpus_and_all_bmp_characters(both, small_dir):
    texts = pq.read_table(f"{small_dir}/documents.parquet")["text"].to_pylist()
    bmp_text = "".join(
        f"a  {chr(code)}" for code in range(0x10000) if not 0xD800 <= code < 0xE000
    )
    assert_batches_match_reference(*both, [texts[:100], texts[100:], [bmp_text]])


def test_encodes_and_decodes_every_dataframe_row(spark, both):
    tokenizer, reference = both
    texts = {
        1: "It's a test.",
        2: None,
        3: "",
        4: "a" * 100_001,
        5: "many words " * 150_000,
        None: "no id",
    }
    rows = [make_document(*row) for row in (*texts.items(), (1, texts[1]))]
    encoded_df = encode_documents(create_corpus_df(spark, "documents", rows), tokenizer)
    encoded_rows = encoded_df.collect()
    decoded_by_id = dict(decode_documents(encoded_df, tokenizer).collect())
    assert len(encoded_rows) == len(rows)
    for doc_id, n_tokens, packed_ids in encoded_rows:
        assert n_tokens == len(packed_ids) // 4
        assert_matches_reference(
            reference, texts[doc_id], packed_ids, decoded_by_id[doc_id]
        )


def test_decode_matches_reference_on_unknown_ids_and_invalid_utf8(both):
    ids = [127, 3_000_000, 500, 158]
    decoded = both[0].decode(pa.array([np.array(ids, "<u4").tobytes(), None]))
    assert decoded.to_pylist() == [both[1].decode(ids, skip_special_tokens=False), ""]


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text("utf-8")
    )
    config["pre_tokenizer"]["use_regex"] = False
    with pytest.raises(ValueError, match="reach across"):
        BpeTokenizer(config)


def test_round_trip_query_hashes_match_reference(spark, small_dir):
    reference = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    expected = []
    for row in pq.read_table(table_path(small_dir, "documents")).to_pylist():
        ids = reference.encode(row["text"] or "", add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert rows_of(bpe_round_trip(spark, small_dir)) == sorted(expected)
