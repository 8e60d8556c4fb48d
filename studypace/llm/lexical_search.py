"""Ranked keyword search over an inverted index, using integer BM25 scores so that rankings are deterministic.

Each input partition is split into shards of bounded size, and each shard stores its own posting list for each term.
This avoids shuffling text and bounds every posting list by the shard size, even for very common terms. Corpus
statistics are aggregated across shards. A search groups the matching posting lists into tiles, one per shard and query
block, selects candidates in each tile with :func:`~studypace.llm.list_merging.collect_top_k`, and ranks them globally.

Terms are split on ASCII whitespace, punctuation and control characters, and only A to Z are lowercased. Texts are never
truncated. A null text has no terms, and documents without terms are neither counted nor returned. Every row is a
document, even if its id is null or duplicated. Other columns are ignored, and an empty table yields no results.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    floor,
    lit,
    log,
    octet_length,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    struct,
    translate,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from studypace.frames import get_shuffle_partitions, spread, union_all
from studypace.llm.arrays import (
    binary_array,
    to_utf8_buffers,
    split_batches_by_bytes,
    list_array,
    counts_to_offsets,
    parent_indices,
    run_starts,
)
from studypace.llm.list_merging import TopKHeap, Postings, collect_top_k
from studypace.llm.words import EncodedWords, split_words
from studypace.sources.storage import Table
from studypace.sources.workspace import drafts, materialize

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_TERM_BYTES = bytes(
    byte if re.match(TERM, chr(byte)) else ord(" ") for byte in range(256)
)
_PLACE = np.dtype("<u2")
_PLACE_BITS = 8 * _PLACE.itemsize
# Broadcast threshold for query terms. Each term's size is estimated as its byte length plus a fixed overhead.
_BROADCAST_BYTES = 32 << 20
_BYTES_PER_TERM = 96
# Tie-break sentinel that ranks a null doc_id last among documents with the same score.
_NO_ID = -(1 << 63)
_INDEX = (
    "shard long, term string, holders long, places binary, times binary, "
    "documents long, terms long, doc_ids array<long>, lengths array<long>"
)


class Bm25(NamedTuple):
    """BM25 parameters: term frequency saturation (``k1``, in tenths) and length normalization (``b``, in percent)."""

    k1_tenths: int = 12
    b_percent: int = 25


class LexicalIndex:
    """A sharded inverted index over rows of ``doc_id`` and ``text``. ``shard_bytes`` only affects performance."""

    def __init__(self, documents: DataFrame, shard_bytes: int = 16 << 20):
        schema = StructType.fromDDL(_INDEX)
        arrow_schema = to_arrow_schema(schema)

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shard_batches = split_batches_by_bytes(
                batches, shard_bytes, max_rows=1 << _PLACE_BITS
            )
            for shard_id, batch in enumerate(
                shard_batches, TaskContext.get().partitionId() << 32
            ):
                yield from (
                    _to_padded_batch(columns, shard_id, arrow_schema)
                    for columns in _build_inverted_index(batch)
                )

        texts = documents.select(col("doc_id").cast("long"), "text")
        self._open(
            materialize(texts.mapInArrow(index_partition, schema), "lexical-index")
        )

    def save(self, path: str, delivery: str = "all") -> None:
        """Save the index for one ``delivery`` of a corpus, overwriting any index already saved under that name."""
        Table(self._stored.sparkSession, path).write(self._stored, delivery)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load all deliveries saved in ``path`` as a single index. Raises ``FileNotFoundError`` if there are none.

        Shards store raw counts rather than weights, so rankings are identical to indexing all the documents together.
        """
        table = Table(spark, path, _INDEX)
        deliveries = [table.load([folder]) for folder in table.parts().values()]
        if not deliveries:
            raise FileNotFoundError(f"No index has been saved in {path}")
        base_shard_id = col("shard") * len(deliveries)
        index = cls.__new__(cls)
        index._open(
            union_all(
                *(
                    df.withColumn("shard", base_shard_id + i)
                    for i, df in enumerate(deliveries)
                )
            )
        )
        return index

    def _open(self, index_df: DataFrame) -> None:
        self._stored = index_df
        self._postings = index_df.where(col("term").isNotNull()).select(
            "shard", "term", "holders", "places", "times"
        )
        self._shards = index_df.where(col("documents") > 0)
        counts = self._shards.agg(
            F.count("*"), F.sum("documents"), F.sum("terms")
        ).first()
        self._shard_count, self.documents, self.terms = (count or 0 for count in counts)

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        scoring: Bm25 = Bm25(),
        long_share: float = 0.1,
        block_rows: int = 1024,
    ) -> DataFrame:
        """Return the top ``k`` documents for each query as ``item_id``, ``rank``, ``doc_id`` and ``score``.

        Let N be the document count, L the total term count, df a term's document frequency, and tf its frequency in a
        document of n terms. The term's IDF weight is floor(1000 ln((2N + 2) / (2df + 1))). Each occurrence in the query
        adds that weight times 10^9 tf div (1000 tf + k1 (100 - b + b n N div L)) to the document's score. Only positive
        scores are returned, and ties are broken by ``doc_id``, nulls last.

        ``queries`` is deduplicated on ``item_id`` and ``text``. Different texts with the same id, including null, are
        ranked separately. A posting list is treated as long if its term occurs in more than ``long_share`` of all
        documents. ``long_share`` and ``block_rows`` only affect performance.
        """
        if k < 1:
            raise ValueError("k is at least 1")
        query_key = struct("item_id", xxhash64("text").alias("wording")).alias("query")
        lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
        terms = queries.select(col("item_id").cast("long"), "text").distinct()
        terms = terms.select(
            query_key,
            explode(regexp_extract_all(lowercased, lit(TERM), 0)).alias("term"),
        )

        with drafts(queries.sparkSession) as store:
            terms = store(terms.groupBy("query", "term").count(), "query-terms")
            size = F.sum(octet_length("term") + _BYTES_PER_TERM)
            query_count, query_bytes = (
                count or 0 for count in terms.agg(count_distinct("query"), size).first()
            )
            num_blocks = max(1, math.ceil(query_count / block_rows))
            can_broadcast = query_bytes <= _BROADCAST_BYTES

            postings = self._lists_of(terms.select("term").distinct(), can_broadcast)
            term_stats = terms.join(
                postings.groupBy("term").agg(F.sum("holders").alias("df")), "term"
            )
            weight = floor(
                1000 * log((2 * self.documents + 2) / (2 * col("df") + 1))
            ) * col("count")
            block = pmod(xxhash64("query"), lit(num_blocks)).cast("int").alias("block")
            is_long = (col("df") > long_share * self.documents).alias("is_long")
            query_weights = collect_list(
                col("query").withField("weight", weight)
            ).alias("askers")
            block_terms = store(
                term_stats.where(weight > 0)
                .groupBy("term", block, is_long)
                .agg(query_weights),
                "asked-terms",
            )

            hits = self._search_tiles(
                self._lists_of(block_terms, can_broadcast), num_blocks, k, scoring
            )
            window = Window.partitionBy("item_id", "wording").orderBy(
                desc("score"), asc_nulls_last("doc_id")
            )
            ranked = hits.select(
                "item_id", row_number().over(window).alias("rank"), "doc_id", "score"
            )
            return materialize(ranked.where(col("rank") <= k), "search-results")

    def _lists_of(self, terms: DataFrame, can_broadcast: bool) -> DataFrame:
        """Join terms to their posting lists in all shards. Shuffle joins are salted by shard to spread common terms."""
        if can_broadcast:
            return self._postings.join(broadcast(terms), "term")
        num_salts = max(1, min(self._shard_count, get_shuffle_partitions(terms)))
        salted = self._postings.withColumn(
            "salt", pmod(xxhash64("shard"), lit(num_salts)).cast("int")
        )
        all_salts = explode(sequence(lit(0), lit(num_salts - 1)))
        return salted.join(terms.withColumn("salt", all_salts), ["term", "salt"])

    def _search_tiles(
        self, postings: DataFrame, num_blocks: int, k: int, scoring: Bm25
    ) -> DataFrame:
        searcher = _TileSearcher(k, scoring, self.documents, self.terms)
        all_blocks = explode(sequence(lit(0), lit(num_blocks - 1))).alias("for_block")
        shards = self._shards.select(
            all_blocks, col("shard").alias("of_shard"), "doc_ids", "lengths"
        )
        postings = postings.select(
            "block", "shard", "is_long", "askers", "places", "times"
        )
        tiles = spread(postings, "block", "shard").groupBy("block", "shard")
        return tiles.cogroup(
            spread(shards, "for_block", "of_shard").groupBy("for_block", "of_shard")
        ).applyInArrow(
            lambda tile, shard: searcher.search(tile, shard),
            "item_id long, wording long, doc_id long, score long",
        )


class _TileSearcher:
    """Searches a task's tiles in sequence, using each query's hits from earlier shards as its pruning threshold."""

    def __init__(self, k: int, scoring: Bm25, documents: int, terms: int):
        self._k = k
        self._scoring = scoring
        self._documents = documents
        self._terms = terms
        self._block: int | None = None
        self._leaders: dict[tuple, TopKHeap] = {}

    def search(self, tile: pa.Table, shard: pa.Table) -> pa.Table:
        ((block, shard_id, doc_ids, lengths),) = (
            row.values() for row in shard.to_pylist()
        )
        if block != self._block:
            self._block, self._leaders = block, {}
        doc_keys = [
            (_NO_ID if doc_id is None else -doc_id, shard_id, i)
            for i, doc_id in enumerate(doc_ids)
        ]
        hits = []
        for query, terms in self._terms_by_query(tile, lengths).items():
            short_lists, long_lists = [], []
            for weight, is_long, (doc_indices, scores) in terms:
                (long_lists if is_long else short_lists).append(
                    Postings(doc_indices, weight * scores)
                )
            top_k = self._leaders.setdefault(query, TopKHeap(self._k))
            collect_top_k(short_lists, long_lists, doc_keys, top_k)
            hits += [
                (*query, doc_ids[i], score)
                for score, (_, hit_shard, i) in top_k.entries
                if hit_shard == shard_id
            ]
        columns = [
            pa.array([hit[column] for hit in hits], pa.int64()) for column in range(4)
        ]
        return pa.table(columns, ["item_id", "wording", "doc_id", "score"])

    def _terms_by_query(
        self, tile: pa.Table, lengths: list[int]
    ) -> dict[tuple, list[tuple[int, bool, Postings]]]:
        """Map each query to a ``(weight, is_long, postings)`` tuple per term. Posting scores are not yet weighted."""
        k1, b = self._scoring
        length_norms = np.array(
            [
                k1 * (100 - b + b * length * self._documents // self._terms)
                for length in lengths
            ]
        )
        by_query = defaultdict(list)
        for term in tile.select(["is_long", "askers", "places", "times"]).to_pylist():
            doc_indices = np.frombuffer(term["places"], _PLACE).astype(np.int64)
            term_freqs = np.frombuffer(
                term["times"], f"<u{len(term['times']) // len(doc_indices)}"
            ).astype(np.int64)
            postings = Postings(
                doc_indices,
                10**9 * term_freqs // (1000 * term_freqs + length_norms[doc_indices]),
            )
            for query in term["askers"]:
                by_query[query["item_id"], query["wording"]].append(
                    (query["weight"], term["is_long"], postings)
                )
        return by_query


def _split_terms(texts: pa.Array) -> EncodedWords:
    data, offsets = to_utf8_buffers(texts)
    return split_words(
        binary_array(offsets, data.tobytes().translate(_TERM_BYTES)).view(
            pa.large_string()
        )
    )


def _build_inverted_index(documents: pa.RecordBatch) -> tuple[dict, dict]:
    """Index one shard, returning the columns for its metadata row and for its posting lists (one row per term)."""
    terms = _split_terms(documents["text"])
    occurrences = terms.sequence.astype(np.int64) << _PLACE_BITS | parent_indices(
        terms.counts
    )
    occurrences.sort()
    starts = run_starts(occurrences)
    term_freqs = np.diff(starts, append=len(occurrences))
    pairs = occurrences[starts]
    term_freqs = term_freqs.astype(np.min_scalar_type(term_freqs.max(initial=0)))
    doc_indices = pairs.astype(_PLACE)
    doc_freqs = np.bincount(pairs >> _PLACE_BITS)
    offsets = counts_to_offsets(doc_freqs)
    row_counts = np.array([len(documents)])
    shard_columns = {
        "documents": [np.count_nonzero(terms.counts)],
        "terms": [len(occurrences)],
        "doc_ids": list_array(row_counts, documents["doc_id"]),
        "lengths": list_array(row_counts, terms.counts),
    }
    posting_columns = {
        "term": terms.spellings,
        "holders": doc_freqs,
        "places": binary_array(offsets * doc_indices.itemsize, doc_indices),
        "times": binary_array(offsets * term_freqs.itemsize, term_freqs),
    }
    return shard_columns, posting_columns


def _to_padded_batch(columns: dict, shard_id: int, schema: pa.Schema) -> pa.RecordBatch:
    batch = pa.record_batch(columns)
    batch = batch.append_column("shard", pa.array(np.full(len(batch), shard_id)))
    all_columns = [
        batch[name] if name in batch.schema.names else pa.nulls(len(batch))
        for name in schema.names
    ]
    return pa.record_batch(all_columns, schema.names).cast(schema)
