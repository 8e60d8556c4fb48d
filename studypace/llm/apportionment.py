"""Sainte-Laguë apportionment of fixed-size blocks to sources for each shard, using only built-in Spark functions.

A source's successive blocks have the quotients target / 1, target / 3, target / 5, ..., and blocks are allocated in
descending quotient order. Only a source's final block may be shorter. Its quotient uses its actual length, so even a
source smaller than one block is included.

The quotients are never fully enumerated. The number of a source's quotients at or above a divisor has a closed form
and is within one block of its proportional share. This directly bounds each shard's cutoff divisor, and only the few
quotients per source between the bounds are sorted to find it (jump-and-step; Pukelsheim, Proportional Representation,
2017). The cost scales with the number of shards and sources, not the number of blocks.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from studypace.operators.large_groups import with_running_total
from studypace.sources.workspace import drafts, materialize


def shard_quotas(
    sources: DataFrame, block_words: int, blocks_per_shard: int
) -> DataFrame:
    """Compute how many ``blocks`` each ``shard`` takes from each ``origin``, starting at offset ``first_block``.

    Each source has an ``origin``, a ``target`` word count and at least that many available words (``on_offer``). Blocks
    are allocated until every source meets its target to the nearest block. Ties are broken by ascending ``origin``.
    """
    sources = sources.filter(col("target") > 0)
    min_divisor = lit(block_words / 2)
    totals = sources.agg(
        count("*"),
        F.sum("target"),
        F.sum(_count_bids_at_least(min_divisor, block_words)),
    ).first()
    num_sources, word_budget, num_blocks = (total or 0 for total in totals)
    num_shards = max(1, math.ceil(num_blocks / blocks_per_shard))
    cumulative_blocks = least((col("shard") + 1) * blocks_per_shard, lit(num_blocks))

    def estimate_allocation(block_count: Column) -> Column:
        divisor = greatest(word_budget / (2 * block_count), min_divisor)
        return when(
            block_count > 0, _count_bids_at_least(divisor, block_words)
        ).otherwise(0)

    with drafts(sources.sparkSession) as materialize_temp:
        by_shard = sources.withColumn(
            "shard", explode(sequence(lit(0).cast("long"), lit(num_shards - 1)))
        )
        bound_columns = {
            "fewest": estimate_allocation(cumulative_blocks - num_sources - 1),
            "most": estimate_allocation(cumulative_blocks + num_sources),
        }
        bounds = materialize_temp(by_shard.withColumns(bound_columns), "brackets")

        block_index = explode(sequence("fewest", col("most") - 1))
        candidates = bounds.filter("fewest < most").withColumn("block", block_index)
        candidates = candidates.select(
            "shard", "origin", _quotient(col("block"), block_words).alias("quotient")
        )
        candidates = with_running_total(
            candidates, "place", lit(1), ["shard"], [desc("quotient"), "origin"]
        )
        lower_bound_totals = bounds.groupBy("shard").agg(
            F.sum("fewest").alias("settled")
        )
        selected = candidates.join(lower_bound_totals, "shard").filter(
            col("settled") + col("place") <= cumulative_blocks
        )
        allocations = bounds.selectExpr("shard", "origin", "fewest AS won").union(
            selected.select("shard", "origin", lit(1))
        )

        # A source's cumulative allocation at the end of one shard is its start offset in the next.
        end_offsets = allocations.selectExpr(
            "shard", "origin", "0L AS first_block", "won AS blocks"
        )
        start_offsets = allocations.selectExpr("shard + 1", "origin", "won", "-won")
        sums = (F.sum(name).alias(name) for name in ("first_block", "blocks"))
        return materialize(
            end_offsets.union(start_offsets)
            .groupBy("shard", "origin")
            .agg(*sums)
            .filter("blocks > 0"),
            "quotas",
        )


def _quotient(block_index: Column, block_words: int) -> Column:
    """Return the quotient of a source's block at the zero-based index, or null if the index is past its last block."""
    length = least(col("on_offer") - block_index * block_words, lit(block_words))
    return when(length > 0, col("target") / (2 * block_index + length / block_words))


def _count_bids_at_least(divisor: Column, block_words: int) -> Column:
    """Count a source's quotients that are at least ``divisor``.

    Quotients near the estimate are evaluated directly, so rounding cannot make the count disagree with the sort order.
    """
    lower_bound = greatest(floor(col("target") / (2 * divisor)) - 1, lit(0))
    return lower_bound + sum(
        when(_quotient(lower_bound + offset, block_words) >= divisor, 1).otherwise(0)
        for offset in range(3)
    )
