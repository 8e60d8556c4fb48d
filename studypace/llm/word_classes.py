"""Exchange clustering of words into classes (Kneser and Ney, 1993), distributed as in Uszkoreit and Brants (ACL 2008).

The clustered items are units with integer IDs. Unit 0 marks the end of a text and is the only member of class 0. Class
assignments are stored in a table with one row per block of units. In each round, every tile of bigram counts is
cogrouped with the assignments of its two bands, without shuffling the tiles, to count the classes that precede and
follow its units. Blocks in alternating bands then use these profiles to reassign their units, one at a time, to the
class that most increases the likelihood of the class bigram model.

Only class transition counts are collected to the driver and sent to all tasks. Data that grows with the vocabulary
stays distributed.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_union,
    col,
    explode,
    floor,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from studypace.frames import spread
from studypace.llm.arrays import list_array
from studypace.llm.bigram_tiles import TileGrid, pack_counts, unpack_counts
from studypace.sources.workspace import Materializer, drafts

_UNITS_PER_BLOCK = 1 << 12
# Log-likelihood gains below this threshold are treated as rounding error.
_MIN_GAIN = 1e-6
# Values of a profile's side field: successor classes, predecessor classes, and the unit's self-loop count.
_AFTER, _BEFORE, _ITSELF = range(3)
_PROFILES_SCHEMA = "transitions array<long>, profiles array<struct<block: int, side: int, gaps: binary, times: binary>>"


class Clustering(NamedTuple):
    """A DataFrame mapping each ``unit`` to its ``word_class``, and the matrix of class transition counts."""

    classes: DataFrame
    transitions: np.ndarray


def exchange_clustering(
    partial_counts: DataFrame,
    grid: TileGrid,
    initial_class: Callable[[Column], Column],
    num_classes: int,
    num_rounds: int,
    store: Materializer,
) -> Clustering:
    """Refine the assignments given by ``initial_class`` using the bigram counts from :meth:`TileGrid.count`.

    Return the clustering with the highest likelihood, breaking ties by the earliest round.
    """
    tiles = store(grid.sum_into_tiles(partial_counts), "bigrams", bucketed_by="tile")
    blocks = _initial_blocks(partial_counts.sparkSession, grid, initial_class)
    candidates = []
    for round_index in range(num_rounds + 1):
        with drafts(partial_counts.sparkSession) as store_for_round:
            active_bands = (
                range(round_index % 2, grid.bands, 2)
                if round_index < num_rounds
                else range(0)
            )
            tile_profiles = store_for_round(
                _compute_tile_profiles(tiles, blocks, grid, num_classes, active_bands),
                "profiles",
            )
            transitions = _sum_transitions(tile_profiles, num_classes)
            candidates.append((blocks, transitions))
            if active_bands:
                blocks = store(
                    _reassign_classes(blocks, tile_profiles, transitions), "classes"
                )
    blocks, transitions = max(
        candidates, key=lambda candidate: log_likelihood(candidate[1])
    )
    units = blocks.select("block", posexplode("classes").alias("place", "word_class"))
    return Clustering(
        units.select(_unit_id(grid, col("place")).alias("unit"), "word_class"),
        transitions,
    )


def log_likelihood(transitions: np.ndarray) -> float:
    """Return the class-dependent part of the training text's log-likelihood."""
    return _x_log_x(transitions).sum() - 2 * _x_log_x(transitions.sum(axis=1)).sum()


def _block_offset(grid: TileGrid) -> Column:
    """Return the block's start offset within its band. Block b is chunk ``b // bands`` of band ``b % bands``."""
    return floor(col("block") / grid.bands) * _UNITS_PER_BLOCK


def _unit_id(grid: TileGrid, position_in_block: Column) -> Column:
    return (_block_offset(grid) + position_in_block) * grid.bands + col(
        "block"
    ) % grid.bands


def _initial_blocks(
    spark: SparkSession, grid: TileGrid, initial_class: Callable[[Column], Column]
) -> DataFrame:
    num_blocks = grid.bands * math.ceil(grid.places / _UNITS_PER_BLOCK)
    blocks = spark.range(num_blocks).select(col("id").cast("int").alias("block"))
    positions = sequence(
        lit(0), least(grid.places - _block_offset(grid), lit(_UNITS_PER_BLOCK)) - 1
    )
    return blocks.withColumn(
        "classes",
        transform(
            positions, lambda pos: initial_class(_unit_id(grid, pos)).cast("short")
        ),
    )


def _compute_tile_profiles(
    tiles: DataFrame,
    blocks: DataFrame,
    grid: TileGrid,
    num_classes: int,
    active_bands: range,
) -> DataFrame:
    """Compute each tile's class transition counts and its partial profiles for the units in ``active_bands``."""
    schema = StructType.fromDDL(_PROFILES_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def pack_block_profiles(
        band: int, side: int, cells: np.ndarray, counts: np.ndarray
    ) -> Iterator[dict]:
        cell_counts = np.bincount(cells, counts)
        for chunk_index, offset in enumerate(
            range(0, len(cell_counts), _UNITS_PER_BLOCK * num_classes)
        ):
            block_counts = cell_counts[offset : offset + _UNITS_PER_BLOCK * num_classes]
            (nonzero,) = (block_counts > 0).nonzero()
            yield {
                "block": chunk_index * grid.bands + band,
                "side": side,
            } | pack_counts(nonzero, block_counts[nonzero])

    def profile_tile(tile: pa.Table, tile_blocks: pa.Table) -> pa.Table:
        if not len(tile):
            return arrow_schema.empty_table()
        (tile_record,), tile_blocks = tile.to_pylist(), tile_blocks.sort_by("block")
        row_band, column_band = divmod(tile_record["tile"], grid.bands)
        left, right, counts = grid.bigrams(tile_record)
        bands = tile_blocks["block"].to_numpy() % grid.bands
        assignments = tile_blocks["classes"].to_numpy()
        left_class = np.concatenate(assignments[bands == row_band]).astype(np.int32)[
            left
        ]
        right_class = np.concatenate(assignments[bands == column_band])[right]
        transitions = np.bincount(
            left_class * num_classes + right_class, counts
        ).astype(np.int64)

        self_loops = np.flatnonzero((left == right) & (row_band == column_band))
        profiles = []
        if row_band in active_bands:
            profiles += pack_block_profiles(
                row_band, _ITSELF, left[self_loops] * num_classes, counts[self_loops]
            )
        counts[self_loops] = 0
        if row_band in active_bands:
            profiles += pack_block_profiles(
                row_band, _AFTER, left * num_classes + right_class, counts
            )
        if column_band in active_bands:
            profiles += pack_block_profiles(
                column_band, _BEFORE, right * num_classes + left_class, counts
            )
        return pa.Table.from_pylist(
            [{"transitions": transitions, "profiles": profiles}], arrow_schema
        )

    band = col("block").cast("long") % grid.bands
    all_bands = sequence(lit(0), lit(grid.bands - 1))
    row_tile_ids = transform(
        all_bands, lambda other_band: band * grid.bands + other_band
    )
    column_tile_ids = transform(
        all_bands, lambda other_band: other_band.cast("long") * grid.bands + band
    )
    replicated_blocks = blocks.withColumn(
        "for_tile", explode(array_union(row_tile_ids, column_tile_ids))
    )
    return (
        tiles.groupBy("tile")
        .cogroup(replicated_blocks.groupBy("for_tile"))
        .applyInArrow(profile_tile, schema)
    )


def _sum_transitions(tile_profiles: DataFrame, num_classes: int) -> np.ndarray:
    totals = (
        tile_profiles.select(posexplode("transitions").alias("cell", "times"))
        .groupBy("cell")
        .sum("times")
    )
    cells, counts = (column.to_numpy() for column in totals.toArrow().columns)
    return (
        np.bincount(cells, counts, num_classes**2)
        .astype(np.int64)
        .reshape(num_classes, num_classes)
    )


def _reassign_classes(
    blocks: DataFrame, tile_profiles: DataFrame, transitions: np.ndarray
) -> DataFrame:
    """Return the blocks after reassigning the units that have a profile. Each block sees only its own updates."""

    def reassign_block(block: pa.Table, partial_profiles: pa.Table) -> pa.Table:
        assignments = block["classes"][0].values.to_numpy().copy()
        local_transitions = transitions.astype(float)
        profiles = np.zeros((3, len(assignments), len(local_transitions)))
        for partial_profile in partial_profiles.to_pylist():
            cells, counts = unpack_counts(partial_profile)
            profiles[partial_profile["side"]].reshape(-1)[cells] += counts
        for pos in np.flatnonzero(profiles.any(axis=(0, 2)) & (assignments > 0)):
            next_counts, prev_counts, self_loops = profiles[:, pos]
            assignments[pos] = move_to_best_class(
                local_transitions,
                int(assignments[pos]),
                next_counts,
                prev_counts,
                self_loops[0],
            )
        return pa.table(
            {
                "block": block["block"],
                "classes": list_array(np.array([len(assignments)]), assignments),
            }
        )

    partial_profiles = tile_profiles.select(inline("profiles"))
    grouped_blocks, grouped_profiles = (
        spread(df, "block").groupBy("block") for df in (blocks, partial_profiles)
    )
    return grouped_blocks.cogroup(grouped_profiles).applyInArrow(
        reassign_block, "block int, classes array<short>"
    )


def move_to_best_class(
    transitions: np.ndarray,
    current_class: int,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_loops: float,
) -> int:
    """Move a unit to the class with the highest likelihood gain and return that class. Updates ``transitions`` in place.

    A unit moves only on a strict improvement; otherwise concurrent blocks would keep filling the same empty class with
    different words. Ties between better classes are broken by the lowest class ID.
    """

    def update_transitions(target_class: int, sign: int) -> None:
        transitions[target_class, :] += sign * next_counts
        transitions[:, target_class] += sign * prev_counts
        transitions[target_class, target_class] += sign * self_loops

    update_transitions(current_class, -1)
    # Only counts involving the unit's successor or predecessor classes can change.
    (successors,), (predecessors,) = next_counts.nonzero(), prev_counts.nonzero()
    affected_counts = np.concatenate(
        [transitions.T[successors], transitions[predecessors]]
    )
    cross_class_gains = _x_log_x(
        affected_counts
        + np.concatenate([next_counts[successors], prev_counts[predecessors]])[:, None]
    ) - _x_log_x(affected_counts)
    cross_class_gains[
        np.arange(len(affected_counts)), np.concatenate([successors, predecessors])
    ] = 0
    totals = transitions.sum(axis=1)
    diagonal = transitions.diagonal()
    terms = _x_log_x(
        np.array(
            [
                diagonal + next_counts + prev_counts + self_loops,
                diagonal,
                totals + (next_counts.sum() + self_loops),
                totals,
            ]
        )
    )
    gains = (
        cross_class_gains.sum(axis=0)
        + (terms[0] - terms[1])
        - 2 * (terms[2] - terms[3])
    )
    best_class = (
        1 + int(gains[1:].argmax())
        if gains[1:].max() > gains[current_class] + _MIN_GAIN
        else current_class
    )
    update_transitions(best_class, 1)
    return best_class


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
