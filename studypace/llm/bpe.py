"""Encode and decode text with a byte-level BPE vocabulary in the JSON format of the tokenizers library.

Each task splits its texts into segments, mostly single words, at boundaries that no token can cross. The segments are
deduplicated and BPE merges are applied in bulk, in rank order, by a :class:`~studypace.llm.pair_index.PairIndex`. Only
Unicode normalization and pre-tokenization are delegated to the library, because they depend on its Unicode tables.

Ids are stored in ``token_ids`` as little-endian unsigned 32-bit integers, readable by ``numpy.frombuffer(ids, "<u4")``.
Rows are processed independently, even with null or duplicate ids. Nulls are treated as empty, other columns are
ignored, and empty input gives an empty result. A very long text is encoded in full by one task and never truncated.
When occurrences of a pair overlap, the leftmost is merged first.
"""

import json
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from studypace.llm.arrays import (
    to_utf8_buffers,
    split_batches_by_bytes,
    list_array,
    lookup_indices,
    counts_to_offsets,
)
from studypace.llm.pair_index import MergeTable, PairIndex

_MAX_INDEX_BYTES = 6 << 20
_MAX_OUTPUT_BYTES = 1 << 20
_MAX_CACHE_BYTES = 32 << 20
_SPLIT_PROBE = "It's  12345 words,\n\n\tor so.\nA b...  (c) \n d, e\r\n"


class BpeTokenizer:
    """A byte-level BPE tokenizer. Raises ``ValueError`` if the definition's encoding cannot be reproduced exactly."""

    def __init__(self, definition: dict):
        model = definition["model"]
        added_tokens = definition.get("added_tokens", [])
        _require_supported(definition)
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        id_to_token = {
            token_id: token
            for token, token_id in (vocabulary | self._special_ids).items()
        }
        tokens = [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self._merges = MergeTable(merges, len(tokens))

        byte_decoder = build_byte_decoder()
        self._letter_ids = np.zeros((2, ord(max(byte_decoder)) + 1), np.int32)
        for char in byte_decoder:
            self._letter_ids[:, ord(char)] = vocabulary[char], vocabulary[char + suffix]
        self._joins_bytes = definition.get("decoder") is not None
        to_bytes = (
            (lambda token: _token_to_bytes(token, byte_decoder))
            if self._joins_bytes
            else str.encode
        )
        self._spellings = pa.array(
            [token and to_bytes(token) for token in tokens], pa.large_binary()
        )

        stripped_definition = definition | {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        splitter = tokenizers.Tokenizer.from_str(json.dumps(stripped_definition))
        self._normalizer = splitter.normalizer
        self._pre_tokenizer = splitter.pre_tokenizer
        segments = _split_segments(pa.array([_SPLIT_PROBE]))[0].to_pylist()
        if self._words(_SPLIT_PROBE) != list(
            chain.from_iterable(map(self._words, segments))
        ):
            raise ValueError(
                "The tokenizer's words reach across white space or punctuation"
            )

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Load a tokenizer definition on the driver; executors do not need access to the file."""
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def encode_stretches(self, segments: pa.Array) -> pa.ListArray:
        """Return the token ids of each segment. Text matching a special token is encoded as that token."""
        symbols, lengths, words_per_segment = self._symbols(segments)
        ids, tokens_per_word = PairIndex(self._merges, symbols, lengths).merge_all()
        return list_array(
            np.diff(
                counts_to_offsets(tokens_per_word)[counts_to_offsets(words_per_segment)]
            ),
            ids,
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each packed sequence to text, keeping special tokens and skipping out-of-vocabulary ids."""
        data, offsets = to_utf8_buffers(token_ids)
        ids = data.view("<u4")
        token_bytes = self._spellings.take(
            pa.array(ids, mask=ids >= len(self._spellings))
        )
        token_offsets = offsets // ids.itemsize
        if token_bytes.null_count:
            token_offsets = counts_to_offsets(
                token_bytes.is_valid().to_numpy(zero_copy_only=False)
            )[token_offsets]
        separator = pa.scalar(b"" if self._joins_bytes else b" ", pa.large_binary())
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(token_offsets, token_bytes.drop_null()),
            separator,
        )
        if self._joins_bytes:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()],
                pa.string(),
            )
        return joined.cast(pa.string())

    def _symbols(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray, list[int]]:
        """Return the unmerged symbols of all words, the symbol count per word, and the word count per segment."""
        words, word_counts, special_ids = [], [], {}
        for segment in segments.to_numpy(zero_copy_only=False):
            segment_start = len(words)
            for index, part in enumerate(
                self._specials.split(segment.decode(errors="replace"))
            ):
                if index % 2:
                    # Use a one-character word as a placeholder for the special token.
                    special_ids[len(words)] = self._special_ids[part]
                    words.append("!")
                else:
                    words += self._words(part)
            word_counts.append(len(words) - segment_start)

        lengths = np.fromiter(map(len, words), np.int64, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        symbols = self._letter_ids[0, code_points]
        ends = counts_to_offsets(lengths)[1:] - 1
        symbols[ends] = self._letter_ids[1, code_points[ends]]
        symbols[ends[list(special_ids)]] = list(special_ids.values())
        return symbols, lengths, word_counts

    def _words(self, text: str) -> list[str]:
        normalized = (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )
        return [word for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)]


class PartitionEncoder:
    """Encodes successive batches of texts, sharing a size-bounded cache of encoded segments across them."""

    def __init__(self, tokenizer: BpeTokenizer):
        self._tokenizer = tokenizer
        self._forget()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        if self._known.nbytes + self._known_ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        segments, segment_offsets = _split_segments(texts)
        encoded = segments.cast(pa.large_binary()).dictionary_encode()
        cache_indices = lookup_indices(self._known, encoded.dictionary).copy()
        cache_misses = encoded.dictionary.filter(pa.array(cache_indices < 0))
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        self._known = pa.concat_arrays([self._known, cache_misses])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._tokenizer.encode_stretches(cache_misses)]
        )

        ids = self._known_ids.take(cache_indices[encoded.indices.to_numpy()])
        packed = ids.flatten().to_numpy().astype("<u4")
        offsets = (
            ids.offsets.to_numpy()[segment_offsets].astype(np.int64) * packed.itemsize
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(packed)]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), buffers).cast(
            pa.binary()
        )

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))


def encode_documents(
    documents_df: DataFrame, tokenizer: BpeTokenizer, decoded: bool = False
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens`` and ``token_ids``, and optionally ``decoded`` text, in one pass."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PartitionEncoder(tokenizer)
        for batch in split_batches_by_bytes(batches, _MAX_INDEX_BYTES):
            encoded = batch.append_column("token_ids", encoder.encode(batch["text"]))
            for chunk in split_batches_by_bytes([encoded], _MAX_OUTPUT_BYTES):
                n_tokens = (
                    pc.binary_length(chunk["token_ids"]).to_numpy().astype(np.int64)
                    // 4
                )
                columns = {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": n_tokens,
                    "token_ids": chunk["token_ids"],
                }
                yield pa.record_batch(
                    columns
                    | (
                        {"decoded": tokenizer.decode(chunk["token_ids"])}
                        if decoded
                        else {}
                    )
                )
            pa.default_memory_pool().release_unused()

    schema = "doc_id long, n_tokens long, token_ids binary" + (
        ", decoded string" if decoded else ""
    )
    return documents_df.select(col("doc_id").cast("long"), "text").mapInArrow(
        encode, schema
    )


def decode_documents(encoded_df: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Return each row's ``doc_id`` and the text ``decoded`` from its ``token_ids``."""

    @arrow_udf("string")
    def decode(token_ids: pa.Array) -> pa.Array:
        return tokenizer.decode(token_ids)

    return encoded_df.select("doc_id", decode("token_ids").alias("decoded"))


def _split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of segments, and return it with each text's offset into that array.

    A text is split before whitespace that follows a visible ASCII character, before a space that is not followed by
    whitespace, and between an ASCII letter and a period or comma.
    """
    data, offsets = to_utf8_buffers(texts)
    is_visible = (data > 32) & (data < 127)
    is_space = data == 32
    # In UTF-8, non-ASCII whitespace always has the lead byte C2, E1, E2 or E3.
    begins_word = is_visible | (data > 0xC2) & (data - np.uint8(0xE1) > 2)
    is_letter = (data | 32) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (is_space | (data - np.uint8(9) < 5))[1:]
    is_boundary[1:-1] |= is_letter[:-1] & ((data == ord(".")) | (data == ord(",")))[1:]
    is_boundary[:-2] |= is_space[:-1] & begins_word[1:]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    segments = pa.Array.from_buffers(
        pa.large_string(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )
    return segments, np.searchsorted(bounds, offsets)


def _require_supported(definition: dict) -> None:
    model = definition["model"]
    decoder = definition.get("decoder") or {"type": "ByteLevel"}
    if model["type"] != "BPE" or any(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    ):
        raise ValueError("Only plain BPE models are supported")
    if (
        '"ByteLevel"' not in json.dumps(definition.get("pre_tokenizer"))
        or decoder["type"] != "ByteLevel"
    ):
        raise ValueError("Only byte-level vocabularies are supported")
    for token in definition.get("added_tokens", []):
        is_split = len(
            _split_segments(pa.array([token["content"]]))[0]
        ) > 1 or re.search(r"\s", token["content"])
        if is_split or any(
            map(token.get, ("single_word", "lstrip", "rstrip", "normalized"))
        ):
            raise ValueError(
                f"The added token {token['content']!r} must be matched as it is, within one word"
            )


def build_byte_decoder() -> dict[str, int]:
    """Build the character-to-byte map. Visible Latin-1 bytes keep their code point; the rest start at U+0100."""
    remapped = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return {
        chr(256 + remapped.index(byte) if byte in remapped else byte): byte
        for byte in range(256)
    }


def _token_to_bytes(token: str, byte_decoder: dict[str, int]) -> bytes:
    return (
        bytes(map(byte_decoder.get, token))
        if byte_decoder.keys() >= set(token)
        else token.encode()
    )
