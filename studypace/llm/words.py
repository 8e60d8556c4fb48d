"""Word tokenization: split on ASCII whitespace and lowercase ASCII letters."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from studypace.llm.arrays import to_utf8_buffers

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Count the words in the text, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("long")


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: the distinct words, the dictionary index at each position, and per-text word counts."""

    spellings: pa.Array
    sequence: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        encoded = self.spellings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        ).view(np.int64)

    def last_bytes(self) -> np.ndarray:
        data, offsets = to_utf8_buffers(self.spellings)
        return data[offsets[1:] - 1].astype(np.int32)


def split_words(texts: pa.Array) -> EncodedWords:
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    counts = word_lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), counts)
