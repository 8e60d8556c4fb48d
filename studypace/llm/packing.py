"""Pack documents into training sequences of several context lengths, and group the sequences into balanced steps.

A single shuffle randomly distributes the texts into pools of bounded size, which also separates adjacent rows from the
same file or source. Each pool is tokenized and packed by :func:`~studypace.llm.tiers.pack_pool` in the same task, so
token ids are never shuffled. Steps are then formed across all pools using only the lengths.
"""

import math
import random
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from studypace.frames import repartition_by_index, join_null_safe
from studypace.llm.arrays import (
    binary_array,
    list_array,
    counts_to_offsets,
    parent_indices,
)
from studypace.llm.broadcasts import broadcast_with_cloudpickle
from studypace.llm.tiers import pack_pool
from studypace.operators.large_groups import number_sorted_rows
from studypace.sources.workspace import drafts, materialize

CONTEXTS = (256, 512, 1024, 2048)

# Per-row overhead added to the text size, so that pools of empty texts are also bounded.
_ROW_BYTES = 64
_GOLDEN_RATIO = (1 + math.sqrt(5)) / 2
_SEQUENCE_SCHEMA = (
    "sequence_id long, context int, token_ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)


def pack_documents(
    documents: DataFrame,
    encode: Callable[[str], Sequence[int]],
    end_id: int,
    context_lengths: Sequence[int] = CONTEXTS,
    pool_bytes: int = 8 << 20,
    seed: int = 0,
) -> DataFrame:
    """Pack ``doc_id`` and ``text`` rows into sequences: ``sequence_id``, ``context``, ``token_ids`` and ``pieces``.

    Each document is tokenized in full and terminated with ``end_id``, and every token belongs to exactly one piece. A
    piece records its ``doc_id``, its ``start`` within the document's ``doc_tokens``, its ``length`` and its ``offset``
    in the sequence. ``token_ids`` holds ``context`` little-endian unsigned 32-bit integers. At most one sequence per
    pool (about ``pool_bytes`` of text) is incomplete, and it is padded with ``end_id`` to the longest context length.

    Null text is treated as empty, and long texts span as many sequences as needed. Every row is a document, even if its
    id is null or duplicated. Documents of equal length are ordered by a hash derived from ``seed``, so the result does
    not depend on row order or partitioning. Other columns are ignored, and empty input yields no sequences.

    If ``encode`` has an ``encode_all`` method, it is called once per pool with the texts as an Arrow array.
    """
    if min(context_lengths, default=0) < 1:
        raise ValueError("Packing needs a context, and each holds at least one token")
    encoder = broadcast_with_cloudpickle(documents.sparkSession, encode)
    eos = np.array([end_id], "<u4")

    def encode_and_pack(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("draw", "ascending"), ("doc_id", "ascending")])
        encoded = [
            np.append(np.asarray(ids, eos.dtype), eos)
            for ids in _encode_texts(pool["text"], encoder.value)
        ]
        indices = parent_indices(pool["copies"].to_numpy())
        sequences = _build_sequences(
            [encoded[i] for i in indices],
            pool["doc_id"].take(indices),
            context_lengths,
            end_id,
        )
        first_id = pool["pool"][0].as_py() << 32
        return sequences.add_column(
            0, "sequence_id", pa.array(first_id + np.arange(len(sequences)))
        )

    texts = documents.select(col("doc_id").cast("long"), "text")
    return (
        _assign_pools(texts, pool_bytes, seed)
        .groupBy("pool")
        .applyInArrow(encode_and_pack, _SEQUENCE_SCHEMA)
    )


def balance_steps(
    sequences: DataFrame, workers: int = 8, worker_tokens: int = 2 * max(CONTEXTS)
) -> DataFrame:
    """Add ``cost``, ``step`` and ``worker`` columns to rows of ``sequence_id``, ``context`` and ``pieces``.

    The cost models attention within each piece, as the sum of squared piece lengths. A step contains sequences of the
    same context length and similar cost, with ``worker_tokens`` tokens per worker, assigned in snake order to avoid
    stragglers. Only the last step of each context length can be incomplete. Steps are numbered from 0 by descending
    context length and cost, with ties broken by ``sequence_id``; :func:`interleave_steps` reorders them for training.
    All columns pass through the sort, so drop ``token_ids`` first to make it cheaper.
    """
    cost = aggregate(
        "pieces",
        lit(0).cast("long"),
        lambda acc, piece: acc + piece["length"] * piece["length"],
    )
    with drafts(sequences.sparkSession) as store:
        with_cost = store(sequences.withColumn("cost", cost), "sequences")
        tiers = sorted(with_cost.groupBy("context").count().collect(), reverse=True)
        numbered = number_sorted_rows(
            with_cost.orderBy(desc("context"), desc("cost"), "sequence_id"), "step"
        )

    def integer_divide(dividend: Column, divisor: int) -> Column:
        return call_function("div", dividend, lit(divisor))

    step = slot = lit(None).cast("long")
    sequence_offset = step_offset = 0
    for context, count in tiers:
        batch_size = workers * max(1, worker_tokens // context)
        index_in_tier = col("step") - (sequence_offset + 1)
        in_tier = col("context") == context
        step = when(
            in_tier, step_offset + integer_divide(index_in_tier, batch_size)
        ).otherwise(step)
        slot = when(in_tier, index_in_tier % batch_size).otherwise(slot)
        sequence_offset = sequence_offset + count
        step_offset = step_offset + math.ceil(count / batch_size)
    worker = when(integer_divide(slot, workers) % 2 == 0, slot % workers).otherwise(
        workers - 1 - slot % workers
    )
    return numbered.withColumns({"step": step, "worker": worker.cast("int")})


def interleave_steps(steps: DataFrame, seed: int = 0) -> DataFrame:
    """Renumber the output of :func:`balance_steps` so that context lengths are evenly mixed throughout training.

    The sorted steps are visited cyclically with a fixed stride, from a start determined by ``seed``. A stride near the
    step count divided by the golden ratio spreads consecutive visits evenly across tiers and costs. Steps stay intact,
    no rows are shuffled, and an empty table stays empty.
    """
    num_steps = (steps.agg(F.max("step")).first()[0] or 0) + 1
    start = random.Random(seed).randrange(num_steps)
    inverse_stride = pow(_low_discrepancy_stride(num_steps), -1, num_steps)
    return steps.withColumn(
        "step",
        pmod(
            (col("step") - start).cast("decimal(19,0)") * inverse_stride, num_steps
        ).cast("long"),
    )


def _low_discrepancy_stride(num_steps: int) -> int:
    """Return a stride coprime to ``num_steps`` that visits every index once per cycle, with evenly spread visits.

    Smaller quotients in the Euclidean algorithm on ``num_steps`` and the stride give more uniform gaps.
    """

    def sum_quotients(stride: int, modulus: int = num_steps) -> int:
        return (
            modulus // stride + sum_quotients(modulus % stride, stride) if stride else 0
        )

    golden_stride = round(num_steps / _GOLDEN_RATIO)
    candidates = range(max(1, golden_stride - 1000), golden_stride + 1000)
    return min(
        (stride for stride in candidates if math.gcd(stride, num_steps) == 1),
        key=sum_quotients,
    )


def _assign_pools(texts: DataFrame, pool_bytes: int, seed: int) -> DataFrame:
    """Partition rows by a seeded hash (``draw``), adding each row's ``pool`` and how many ``copies`` it represents.

    To avoid skew, rows with enough duplicates to fill a pool are aggregated first and their copies split across pools.
    """
    hashed = texts.withColumn("draw", xxhash64(lit(seed), "doc_id", "text"))
    size = F.sum(
        coalesce(octet_length("text"), lit(0)).cast("long") + _ROW_BYTES
    ).alias("size")
    with drafts(texts.sparkSession) as store:
        key_stats = store(
            hashed.groupBy("draw").agg(size, F.count("*").alias("copies")), "draws"
        )
        num_pools = max(
            1, math.ceil((key_stats.agg(F.sum("size")).first()[0] or 0) / pool_bytes)
        )
        hot_keys = key_stats.filter(
            (col("copies") > 1) & (col("size") > pool_bytes)
        ).select("draw")
        hot_keys = None if hot_keys.isEmpty() else materialize(hot_keys, "crowded-rows")

    salted = hashed.withColumns({"share": lit(0), "copies": lit(1)})
    if hot_keys is not None:
        duplicate_counts = (
            join_null_safe(hashed, hot_keys, ["draw"], "left_semi")
            .groupBy(*hashed.columns)
            .count()
        )
        num_salts = least("count", lit(num_pools))
        exploded = duplicate_counts.withColumn(
            "share", explode(F.sequence(lit(0), num_salts - 1))
        )
        copies = call_function("div", col("count") + col("share"), num_salts)
        salted = join_null_safe(salted, hot_keys, ["draw"], "left_anti")
        salted = salted.unionByName(exploded.withColumn("copies", copies).drop("count"))
    pool_id = pmod(col("draw") % num_pools + col("share"), lit(num_pools)).cast("int")
    return repartition_by_index(
        salted.withColumn("pool", pool_id).drop("share"), "pool", num_pools
    )


def _encode_texts(
    texts: pa.ChunkedArray, encode: Callable[[str], Sequence[int]]
) -> Iterable[Sequence[int]]:
    if hasattr(encode, "encode_all"):
        return encode.encode_all(texts.cast(pa.large_string()).combine_chunks())
    return (encode(text.as_py() or "") for text in texts)


def _build_sequences(
    documents: list[np.ndarray],
    doc_ids: pa.ChunkedArray,
    context_lengths: Sequence[int],
    pad_id: int,
) -> pa.Table:
    doc_tokens = np.array([len(ids) for ids in documents])
    sequences = list(pack_pool(doc_tokens.tolist(), context_lengths))
    piece_counts = np.array([len(sequence) for sequence in sequences])
    doc_indices, starts, lengths = np.array(
        [piece for sequence in sequences for piece in sequence]
    ).T

    piece_offsets = counts_to_offsets(lengths)
    sequence_offsets = piece_offsets[counts_to_offsets(piece_counts)]
    if sequence_offsets[-1] - sequence_offsets[-2] not in context_lengths:
        sequence_offsets[-1] = sequence_offsets[-2] + max(context_lengths)
    chunks = [
        documents[i][start : start + length]
        for sequence in sequences
        for i, start, length in sequence
    ]
    token_ids = np.concatenate(
        [*chunks, np.full(sequence_offsets[-1] - piece_offsets[-1], pad_id, "<u4")]
    )

    pieces = {
        "doc_id": doc_ids.take(doc_indices).combine_chunks(),
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_tokens[doc_indices],
        "offset": piece_offsets[:-1] - np.repeat(sequence_offsets[:-1], piece_counts),
    }
    return pa.table(
        {
            "context": np.diff(sequence_offsets).astype(np.int32),
            "token_ids": binary_array(
                sequence_offsets * token_ids.itemsize, token_ids
            ).cast(pa.binary()),
            "pieces": list_array(
                piece_counts, pa.record_batch(pieces).to_struct_array()
            ),
        }
    )
