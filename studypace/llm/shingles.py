"""Build the word n-gram (shingle) sets of a corpus, sorted in a global order with the rarest shingles first.

A shingle's ``rank`` is its sort key: a document frequency band in the top byte, followed by a 56-bit hash. Shingles
are compared by this hash. A fragment is a range of ranks, and a segment is the part of a set within one fragment.

Most sets have too many unshared shingles to match any other set. Checking a set's ``probe``, the sample of its shingles
below a hash threshold, is usually enough to prove this, so only sets that pass the check are fully ranked. This pruning
introduces no false negatives.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count,
    explode,
    lit,
    min_by,
    shiftright,
    when,
    xxhash64,
)

from studypace.frames import get_shuffle_partitions
from studypace.llm.arrays import (
    binary_array,
    to_utf8_buffers,
    split_batches_by_bytes,
    list_array,
    lookup_indices,
    counts_to_offsets,
    parent_indices,
    element_positions,
    run_starts,
)
from studypace.llm.rows import document_join_key
from studypace.llm.words import split_words
from studypace.sources.workspace import Materializer

FRAGMENT_SHIFT = 55
SKETCH_WORDS = 8

_HASH_BITS = 56
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSTINGS_PER_GROUP = 1 << 20
# A shingle is a hot key if it accounts for more than 1/N of all postings, so there are at most N hot shingles.
_CROWDED_ONE_IN = 1 << 21
_HOLDERS_PER_TALLY = 8
# Approximate ratio of the probe size to the maximum number of unshared shingles a set can have and still match.
_PROBE_MARGIN = 1.75
_SETS_PER_BITMAP_WORD = 4
_MAX_BITMAP_WORDS = 1 << 21
_PARCELS = "destination long, postings binary"

_Shingler = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class RankedSets(NamedTuple):
    """Input tables for a similarity join.

    - ``members``: one row per input row, with its ``identity`` and the ``size`` and ``fingerprint`` of its set.
    - ``classes``: one row per distinct set, with its ``fingerprint``, ``node`` ID and minimum identity (``first``).
    - ``contenders``: candidate sets that share enough shingles with the rest of the corpus to possibly match. Columns
      are ``node``, ``size``, ``private`` (the number of shingles not shared with any potential match), ``segments``
      (the shared ranks), ``prefix`` (the leading shared ranks, which any similar set must intersect) and ``sketch``
      (a parity sketch of the shared ranks).
    """

    members: DataFrame
    classes: DataFrame
    contenders: DataFrame


def build_ranked_sets(
    documents: DataFrame, width: int, percent: int, materialize: Materializer
) -> RankedSets:
    """Rank the shingles of all candidate sets. Shuffles postings (about 8 bytes each) rather than text."""
    nodes_df = _with_node_id(documents, materialize)
    set_stats = materialize(_describe_sets(nodes_df, width, percent), "sets")
    class_aggs = (
        F.min("node").alias("node"),
        F.min("identity").alias("first"),
        min_by("lot", "node").alias("lot"),
    )
    classes = materialize(
        set_stats.groupBy("fingerprint", "size", "probed").agg(*class_aggs), "classes"
    )
    hot_ranks = documents.sparkSession.sparkContext.broadcast(
        _find_hot_shingle_ranks(set_stats)
    )

    filtered = _cogroup_shared_postings(
        classes, "probed", set_stats, "probe", _unpack_probes, hot_ranks
    ).applyInArrow(
        lambda postings, sets: _filter_by_probes(postings, sets, percent),
        "node long, lot long, size long, probed long",
    )
    candidates = _cogroup_shared_postings(
        materialize(filtered, "passed"),
        "size",
        nodes_df,
        "text",
        lambda texts: shingle_sets(texts, width),
        hot_ranks,
    ).applyInArrow(
        lambda postings, sets: _build_candidate_sets(postings, sets, percent),
        "node long, size long, private long, segments array<array<long>>, prefix array<long>, sketch array<long>",
    )
    members = set_stats.select("identity", "size", "fingerprint")
    return RankedSets(
        members,
        classes.select("fingerprint", "node", "first"),
        materialize(candidates, "contenders"),
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and the shingle count per text."""
    words = split_words(texts)
    # Zero-pad each text so that one with fewer than ``width`` words still produces a shingle.
    starts = counts_to_offsets(words.counts + width - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[np.repeat(starts[:-1], words.counts) + element_positions(words.counts)] = (
        words.hashes()[words.sequence]
    )
    rolling = padded[: len(padded) - width + 1]
    for step in range(1, width):
        rolling = rolling * _ODD_MULTIPLIER + padded[step : step + len(rolling)]
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    hashes = (
        rolling[np.repeat(starts[:-1], counts) + element_positions(counts)]
        >> (64 - _HASH_BITS)
    ).view(np.int64)
    for start, end in pairwise(counts_to_offsets(counts).tolist()):
        hashes[start:end].sort()
    text_idx = parent_indices(counts)
    distinct_idx = run_starts(text_idx, hashes)
    return hashes[distinct_idx], np.bincount(
        text_idx[distinct_idx], minlength=len(texts)
    )


def _with_node_id(documents: DataFrame, materialize: Materializer) -> DataFrame:
    """Add a node ID: ``doc_id``, which compresses well, or a hash if ``doc_id`` is null or maps to multiple texts."""
    df = documents.select(col("doc_id").cast("long"), document_join_key(), "text")
    id_flags = df.groupBy("doc_id").agg(
        (F.min("identity.text_hash") < F.max("identity.text_hash")).alias("reused")
    )
    flagged = df.join(
        materialize(id_flags.where("reused"), "reused-ids"), "doc_id", "left"
    )
    node = when(col("doc_id").isNull() | col("reused"), xxhash64("identity")).otherwise(
        col("doc_id")
    )
    return flagged.select("identity", node.alias("node"), "text")


def _describe_sets(nodes_df: DataFrame, width: int, percent: int) -> DataFrame:
    """Compute each set's size, fingerprint, ``probe`` and probe size (``probed``).

    The last row of each batch also stores ``tallies``, a sample of the batch's frequent shingles.
    """
    probe_threshold = int((1 << _HASH_BITS) * _PROBE_MARGIN * (101 - percent) / 100)

    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            nodes = batch["node"].to_numpy()
            hashes, sizes = shingle_sets(batch["text"], width)
            # Empty sets must not match each other, so use the node ID as their fingerprint.
            fingerprints = [
                (
                    xxhash.xxh3_128_digest(hashes[start:end])
                    if end > start
                    else node.tobytes()
                )
                for node, (start, end) in zip(
                    nodes, pairwise(counts_to_offsets(sizes).tolist())
                )
            ]
            sampled_hashes = np.sort(hashes)[::_HOLDERS_PER_TALLY]
            frequent_hashes = sampled_hashes[1:][
                sampled_hashes[1:] == sampled_hashes[:-1]
            ]
            probe_idx = np.flatnonzero(hashes < probe_threshold)
            probe_offsets = np.searchsorted(probe_idx, counts_to_offsets(sizes))
            yield pa.record_batch(
                {
                    "identity": batch["identity"],
                    "node": nodes,
                    "lot": _hash_nodes(nodes),
                    "size": sizes,
                    "fingerprint": pa.array(fingerprints, pa.binary()),
                    "probed": np.diff(probe_offsets),
                    "probe": binary_array(
                        probe_offsets * hashes.itemsize, hashes[probe_idx]
                    ).cast(pa.binary()),
                    "tallies": list_array(
                        np.append(np.zeros(len(nodes) - 1, int), len(frequent_hashes)),
                        frequent_hashes,
                    ),
                }
            )

    identity_type = nodes_df.schema["identity"].dataType.simpleString()
    stats_schema = (
        "size long, fingerprint binary, probed long, probe binary, tallies array<long>"
    )
    return nodes_df.mapInArrow(
        compute_stats, f"identity {identity_type}, node long, lot long, {stats_schema}"
    )


def _unpack_probes(probes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize probes into the format returned by :func:`shingle_sets`."""
    data, offsets = to_utf8_buffers(probes)
    hashes = data.copy().view(np.int64)
    return hashes, np.diff(offsets) // hashes.itemsize


def _find_hot_shingle_ranks(set_stats: DataFrame) -> np.ndarray:
    """Return the ranks of shingles too frequent to count in one partition (at most ``_CROWDED_ONE_IN`` of them)."""
    n_postings = set_stats.agg(F.sum("size")).first()[0] or 0
    by_shingle = set_stats.select(explode("tallies").alias("shingle")).groupBy(
        "shingle"
    )
    estimates = by_shingle.agg((count("*") * _HOLDERS_PER_TALLY).alias("holders"))
    hot_shingles = estimates.where(
        col("holders") > n_postings // _CROWDED_ONE_IN
    ).toArrow()
    return _ranks(
        hot_shingles["shingle"].to_numpy(), hot_shingles["holders"].to_numpy()
    )


def _cogroup_shared_postings(
    sets: DataFrame,
    length: str,
    source_df: DataFrame,
    content: str,
    shingle_fn: _Shingler,
    hot_ranks: Broadcast,
) -> PandasCogroupedOps:
    """Cogroup the materialized ``sets`` with the postings of their shared shingles.

    ``content`` is the ``source_df`` column to read shingles from, and ``length`` is the ``sets`` column counting them.
    """
    n_sets, n_postings = sets.agg(count("*"), F.sum(length)).first()
    n_buckets = max(
        (n_postings or 0) // _POSTINGS_PER_GROUP, get_shuffle_partitions(sets)
    )
    node_bitmap = sets.sparkSession.sparkContext.broadcast(
        _build_node_bitmap(sets, n_sets)
    )
    postings = _shared_postings(
        source_df, content, shingle_fn, n_buckets, node_bitmap, hot_ranks
    )
    bucketed_sets = sets.select(
        "node", "lot", "size", "probed", (col("lot") % n_buckets).alias("destination")
    )
    return postings.groupBy("destination").cogroup(bucketed_sets.groupBy("destination"))


def _build_node_bitmap(sets: DataFrame, n_sets: int) -> np.ndarray:
    """Build a bounded-size bitmap (a single-hash Bloom filter) for selecting the rows of ``sets`` without a shuffle.

    False positives are safe: they can only make an unshared shingle appear shared.
    """
    bitmap = np.zeros(
        min(n_sets // _SETS_PER_BITMAP_WORD + 1, _MAX_BITMAP_WORDS), np.int64
    )
    word_idx = (shiftright("lot", 6) % len(bitmap)).alias("word")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), (col("lot") % 64).cast("int")
    )
    bitmap_words = sets.groupBy(word_idx).agg(bit_or(bit_mask).alias("bits")).toArrow()
    bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return bitmap


def _shared_postings(
    df: DataFrame,
    content: str,
    shingle_fn: _Shingler,
    n_buckets: int,
    node_bitmap: Broadcast,
    hot_ranks: Broadcast,
) -> DataFrame:
    """Compute shingle document frequencies within each hash bucket, then re-bucket the shared postings by node."""

    def filter_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        node_hashes = _hash_nodes(batch["node"].to_numpy())
        bitmap = node_bitmap.value
        return batch.filter(
            (bitmap[(node_hashes >> 6) % len(bitmap)] >> (node_hashes & 63) & 1).astype(
                bool
            )
        )

    def bucket_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_hashes = hot_ranks.value & ((1 << _HASH_BITS) - 1)
        for batch in split_batches_by_bytes(map(filter_batch, batches)):
            distinct_nodes, first_idx = np.unique(
                batch["node"].to_numpy(), return_index=True
            )
            hashes, sizes = shingle_fn(batch["text"].take(first_idx))
            nodes = np.repeat(distinct_nodes, sizes)
            bucket_ids = ((hashes & ((1 << 31) - 1)) * n_buckets) >> 31
            # Hot shingles are already ranked, so their postings do not need to be co-located.
            hot_idx = lookup_indices(hot_hashes, hashes)
            is_hot = hot_idx >= 0
            hashes[is_hot] = hot_ranks.value[hot_idx[is_hot]]
            bucket_ids[is_hot] = _hash_nodes(nodes[is_hot]) % n_buckets
            yield _pack_postings(bucket_ids, hashes, nodes)

    def rank_postings(packed_postings: pa.Table) -> pa.Table:
        hashes, nodes = _unpack_postings(packed_postings)
        doc_freqs = _occurrences(hashes)
        is_ranked = hashes >> _HASH_BITS > 0
        shared = is_ranked | (doc_freqs > 1)
        ranks = np.where(
            is_ranked[shared], hashes[shared], _ranks(hashes[shared], doc_freqs[shared])
        )
        return pa.Table.from_batches(
            [
                _pack_postings(
                    _hash_nodes(nodes[shared]) % n_buckets, ranks, nodes[shared]
                )
            ]
        )

    bucketed = df.select("node", col(content).alias("text")).mapInArrow(
        bucket_postings, _PARCELS
    )
    return bucketed.groupBy("destination").applyInArrow(rank_postings, _PARCELS)


def _filter_by_probes(
    packed_postings: pa.Table, sets: pa.Table, percent: int
) -> pa.Table:
    """Keep the sets that could meet the similarity threshold if all their shingles outside the probe were shared."""
    sizes = sets["size"].to_numpy()
    set_idx = lookup_indices(
        sets["node"].to_numpy(), _unpack_postings(packed_postings)[1]
    )
    n_unshared = sets["probed"].to_numpy() - np.bincount(
        set_idx[set_idx >= 0], minlength=len(sets)
    )
    return sets.drop_columns("destination").filter(
        (sizes > 0) & (100 * (sizes - n_unshared) >= percent * sizes)
    )


def _build_candidate_sets(
    packed_postings: pa.Table, sets: pa.Table, percent: int
) -> pa.Table:
    nodes = sets["node"].to_numpy()
    sizes = sets["size"].to_numpy()
    min_overlap = -(-percent * sizes // 100)
    ranks, posting_nodes = _unpack_postings(packed_postings)
    set_idx = lookup_indices(nodes, posting_nodes)
    is_candidate = np.bincount(
        set_idx[set_idx >= 0], minlength=len(nodes)
    ) >= np.maximum(min_overlap, 1)
    nodes = nodes[is_candidate]
    sizes = sizes[is_candidate]
    min_overlap = min_overlap[is_candidate]

    set_idx = lookup_indices(nodes, posting_nodes)
    order = np.flatnonzero(set_idx >= 0)
    order = order[np.lexsort((ranks[order], set_idx[order]))]
    order = order[run_starts(set_idx[order], ranks[order])]
    ranks, set_idx = ranks[order], set_idx[order]
    n_shared = np.bincount(set_idx, minlength=len(nodes))

    segment_starts = run_starts(set_idx, ranks >> FRAGMENT_SHIFT)
    segments = list_array(np.diff(segment_starts, append=len(ranks)), ranks)
    prefix_sizes = n_shared - min_overlap + 1
    sketches = np.zeros((len(nodes), SKETCH_WORDS), np.int64)
    np.bitwise_xor.at(
        sketches.reshape(-1),
        set_idx * SKETCH_WORDS + (ranks >> 6) % SKETCH_WORDS,
        1 << (ranks & 63),
    )
    return pa.table(
        {
            "node": nodes,
            "size": sizes,
            "private": sizes - n_shared,
            "segments": list_array(
                np.bincount(set_idx[segment_starts], minlength=len(nodes)), segments
            ),
            "prefix": list_array(
                prefix_sizes, ranks[element_positions(n_shared) < prefix_sizes[set_idx]]
            ),
            "sketch": list_array(np.full(len(nodes), SKETCH_WORDS), sketches.ravel()),
        }
    )


def _occurrences(values: np.ndarray) -> np.ndarray:
    """Return each element's frequency. Most values are unique, so sorting uses far less memory than a hash table."""
    order = np.argsort(values)
    run_lengths = np.diff(run_starts(values[order]), append=len(values)).astype(
        np.int32
    )
    occurrences = np.empty(len(values), np.int32)
    occurrences[order] = np.repeat(run_lengths, run_lengths)
    return occurrences


def _ranks(hashes: np.ndarray, holders: np.ndarray) -> np.ndarray:
    """Prefix each hash with the band of its document frequency (``holders``). Band limits grow by a factor of 4."""
    return np.ceil(np.log2(holders) / 2).astype(np.int64) << _HASH_BITS | hashes


def _hash_nodes(nodes: np.ndarray) -> np.ndarray:
    """Hash node IDs to evenly distributed values, regardless of patterns in the IDs."""
    return (nodes.view(np.uint64) * _ODD_MULTIPLIER >> 32).view(np.int64)


def _pack_postings(
    bucket_ids: np.ndarray, shingles: np.ndarray, nodes: np.ndarray
) -> pa.RecordBatch:
    """Serialize postings into one row per bucket. Bytes are grouped by significance so IDs compress in the shuffle."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    postings = np.stack([shingles[order], nodes[order]], axis=1).view(np.uint8)
    starts = run_starts(bucket_ids[order])
    payloads = [
        postings[start:end].T.copy().tobytes()
        for start, end in pairwise([*starts.tolist(), len(order)])
    ]
    return pa.record_batch(
        {
            "destination": bucket_ids[order[starts]],
            "postings": pa.array(payloads, pa.binary()),
        }
    )


def _unpack_postings(packed_postings: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize postings into shingle and node arrays, copying each payload directly into the output buffer."""
    offsets = counts_to_offsets(
        pc.binary_length(packed_postings["postings"]).to_numpy() // 16
    ).tolist()
    postings = np.empty((2, offsets[-1], 8), np.uint8)
    for payload, (start, end) in zip(packed_postings["postings"], pairwise(offsets)):
        postings[:, start:end] = (
            np.frombuffer(payload.as_buffer(), np.uint8)
            .reshape(2, 8, -1)
            .transpose(0, 2, 1)
        )
    shingles, nodes = postings.view(np.int64)[:, :, 0]
    return shingles, nodes
