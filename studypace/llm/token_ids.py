"""Byte-level BPE encoding that produces the same token ids as the tokenizers library, several times faster."""

import json
from functools import cached_property
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers

from studypace.llm.arrays import (
    binary_array,
    to_utf8_buffers,
    list_array,
    counts_to_offsets,
    parent_indices,
)
from studypace.llm.bpe import build_byte_decoder

# The regex that the byte-level pre-tokenizer uses to split text into words.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class ByteLevelEncoder:
    """Encodes text as token ids. Special tokens in the text are recognized, but none are added.

    Merging is delegated to tiktoken, which merges the adjacent pair that yields the lowest id. This is equivalent to
    applying the merge list if ids increase in merge order and every token's characters merge back into that token.
    Raises ``ValueError`` if that cannot be verified for the vocabulary.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        byte_decoder = build_byte_decoder()
        self._definition = definition
        self._special_ids = {
            token["content"]: token["id"] for token in config.get("added_tokens", [])
        }
        _require_byte_level_bpe(config)
        vocab = {
            token: token_id
            for token, token_id in model["vocab"].items()
            if token not in self._special_ids
        }
        merged_ids = [
            vocab["".join(merge).replace(" ", "")] for merge in model["merges"]
        ]
        bpe_model = tokenizers.Tokenizer.from_str(definition).model
        if merged_ids != sorted(merged_ids) or any(
            len(bpe_model.tokenize(token)) != 1 for token in vocab
        ):
            raise ValueError(
                "The ids must follow the merges, and every token must be what its letters merge into"
            )
        self._ranks = {
            bytes(map(byte_decoder.get, token)): token_id
            for token, token_id in vocab.items()
        }

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Load a tokenizer definition on the driver; executors do not need access to the file."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def __call__(self, text: str) -> np.ndarray:
        try:
            return self._encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # Fall back to tokenizers: the pre-tokenizer regex fails on a run of about a million whitespace characters.
            return np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
            )

    def encode_all(self, texts: pa.Array) -> list[np.ndarray]:
        """Encode each text, treating null as empty. Each distinct word between split points is encoded only once."""
        data, offsets = to_utf8_buffers(texts)
        splits = self._seams(data)
        split_offsets = np.searchsorted(splits, offsets)
        split_counts = np.diff(split_offsets)
        words = (
            binary_array(splits, data)
            if len(splits)
            else pa.array([], pa.large_binary())
        )
        encoded_words = self._merged_once(
            words.filter(np.diff(parent_indices(split_counts)) == 0)
        )
        ends = encoded_words.offsets.to_numpy()[
            np.cumsum(np.maximum(split_counts - 1, 0))
        ]

        def encode_span(start: int, end: int) -> np.ndarray:
            return self(data[start:end].tobytes().decode())

        def encode_text(i: int, middle_ids: np.ndarray) -> np.ndarray:
            text_splits, (start, end) = (
                splits[split_offsets[i] : split_offsets[i + 1]],
                offsets[i : i + 2],
            )
            if not len(text_splits):
                return encode_span(start, end)
            return np.concatenate(
                [
                    encode_span(start, text_splits[0]),
                    middle_ids,
                    encode_span(text_splits[-1], end),
                ]
            )

        return [
            encode_text(*item)
            for item in enumerate(np.split(encoded_words.values.to_numpy(), ends)[:-1])
        ]

    def _seams(self, data: np.ndarray) -> np.ndarray:
        """Find split points, where both sides can be encoded independently: spaces after a visible ASCII character."""
        if any(" " in token for token in self._special_ids):
            return np.empty(0, np.int64)
        return (
            np.flatnonzero(
                (data[1:] == ord(" "))
                & (data[:-1] > ord(" "))
                & (data[:-1] <= ord("~"))
            )
            + 1
        )

    def _merged_once(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, encoding all distinct words as a single text.

        The words start and end at split points, so concatenating them in any order preserves their tokenization.
        """
        dict_encoded = words.dictionary_encode()
        data, offsets = to_utf8_buffers(dict_encoded.dictionary.view(pa.large_string()))
        ids = self(data.tobytes().decode())
        token_offsets = np.searchsorted(
            counts_to_offsets(self._token_bytes[ids]), offsets
        )
        return list_array(np.diff(token_offsets), ids).take(dict_encoded.indices)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocab = [
            *self._ranks.items(),
            *(
                (token.encode(), token_id)
                for token, token_id in self._special_ids.items()
            ),
        ]
        return np.bincount(
            [token_id for _, token_id in vocab], [len(token) for token, _ in vocab]
        ).astype(np.int64)

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "own",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=self._special_ids,
        )

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _require_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = [
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        config.get("normalizer") or pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
    ]
    for token in config.get("added_tokens", []):
        unsupported += map(token.get, ("single_word", "lstrip", "rstrip"))
    if any(unsupported):
        raise ValueError(
            "Only byte-level BPE without a normalizer, prefixes or suffixes is supported"
        )
