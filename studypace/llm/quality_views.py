"""Feature extraction for the two co-training views of a document: text content and page metadata."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

from studypace.llm.arrays import to_utf8_buffers, parent_indices, run_starts
from studypace.llm.words import split_words

_WORD_BUCKETS = 96
_SOURCE_BUCKETS = 32
_LANGUAGE_BUCKETS = 8
# Byte groups for the frequency features. All other bytes, such as those of non-ASCII letters, form one extra group.
_BYTE_GROUPS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    *string.punctuation,
)
# Scale up numeric features relative to hashed features so that the ridge penalty shrinks them less.
_FEATURE_SCALE = 4


def content_view(texts: pa.Array) -> np.ndarray:
    """Extract word and bigram repetition rates, word length ratios, byte group frequencies and a hashed bag of words."""
    words, n_docs = split_words(texts), len(texts)
    doc_indices = parent_indices(words.counts)
    word_counts = np.maximum(words.counts, 1)
    hashes = words.hashes()[words.sequence]
    bag_of_words = np.bincount(
        doc_indices * _WORD_BUCKETS + hashes % _WORD_BUCKETS,
        minlength=n_docs * _WORD_BUCKETS,
    )

    def word_fraction(row_indices: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, minlength=n_docs) / word_counts

    def duplicate_fraction(
        ngram_hashes: np.ndarray, row_indices: np.ndarray
    ) -> np.ndarray:
        keys = np.sort(row_indices << 40 | (ngram_hashes >> 24) & ((1 << 40) - 1))
        return word_fraction(row_indices) - word_fraction(keys[run_starts(keys)] >> 40)

    bigram_starts = np.flatnonzero(doc_indices[1:] == doc_indices[:-1])
    word_lengths = pc.binary_length(words.spellings).to_numpy()[words.sequence]
    word_features = [
        duplicate_fraction(hashes, doc_indices),
        duplicate_fraction(
            3 * hashes[bigram_starts] + hashes[bigram_starts + 1],
            doc_indices[bigram_starts],
        ),
        word_fraction(
            doc_indices[
                bigram_starts[hashes[bigram_starts] == hashes[bigram_starts + 1]]
            ]
        ),
        word_fraction(doc_indices[word_lengths <= 3]),
        word_fraction(doc_indices[word_lengths >= 20]),
    ]
    scaled = _FEATURE_SCALE * np.column_stack(
        [*word_features, np.sqrt(_byte_group_frequencies(texts))]
    )
    return np.hstack(
        [scaled, np.sqrt(bag_of_words.reshape(n_docs, -1) / word_counts[:, None])]
    )


def metadata_view(pages: pa.RecordBatch) -> np.ndarray:
    """Extract features from ``source``, ``lang``, reported ``n_chars``, byte size, compression ratio and line count."""
    data, offsets = to_utf8_buffers(pages["text"])
    sizes = np.diff(offsets)
    compressor = zstandard.ZstdCompressor(level=1)
    compression_ratios = np.array(
        [len(compressor.compress(text)) for text in np.split(data, offsets[1:-1])]
    ) / np.maximum(sizes, 1)
    reported_chars = pages["n_chars"].fill_null(0).to_numpy().clip(min=0)
    line_counts = 1 + pc.count_substring(pages["text"], "\n").fill_null(0).to_numpy()
    log_features = (
        np.log1p(
            np.column_stack([sizes, reported_chars, line_counts, sizes / line_counts])
        )
        / 10
    )
    clipped_ratios = [
        np.minimum(compression_ratios, limit)
        for limit in (0.2, 0.3, 0.4, 0.5, 0.7, 1.0)
    ]
    size_decays = [np.exp(-sizes / scale) for scale in (100, 400, 1600)]
    scaled = _FEATURE_SCALE * np.column_stack(
        [log_features, *clipped_ratios, *size_decays]
    )
    return np.hstack(
        [
            scaled,
            _one_hot(pages["source"], _SOURCE_BUCKETS),
            _one_hot(pages["lang"], _LANGUAGE_BUCKETS),
        ]
    )


def _byte_group_frequencies(texts: pa.Array) -> np.ndarray:
    byte_to_group = np.full(256, len(_BYTE_GROUPS))
    for group_id, chars in enumerate(_BYTE_GROUPS):
        byte_to_group[list(chars.encode())] = group_id
    data, offsets = to_utf8_buffers(texts)
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])],
        float,
    )
    return (
        byte_counts
        @ np.eye(len(_BYTE_GROUPS) + 1)[byte_to_group]
        / np.maximum(np.diff(offsets), 1)[:, None]
    )


def _one_hot(categories: pa.Array, n_buckets: int) -> np.ndarray:
    encoded = (
        categories.fill_null("").cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    return (
        np.eye(n_buckets)[
            [xxhash.xxh3_64_intdigest(category) % n_buckets for category in encoded]
        ]
        / _FEATURE_SCALE
    )
