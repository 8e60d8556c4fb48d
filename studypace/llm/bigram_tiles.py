"""Aggregate bigram counts into the tiles of a square, block-partitioned matrix.

Vocabulary ids are assigned to bands round-robin, and a tile holds the bigrams from one band to another. Each bigram is
therefore stored once, and the contexts of the most frequent word are spread over a whole row and column of tiles.

Counts reach their tile through a multi-stage aggregation. Each task sums its counts and splits them into at most
``FAN_OUT`` packed blocks, each covering a range of tiles, and every stage narrows the ranges by that factor. A larger
corpus needs more stages, but a text batch never emits more or smaller blocks, and no task reads one from every batch.
"""

import math
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from studypace.llm.arrays import pack_integers, run_starts, unpack_integers

FAN_OUT = 64
# A block covers a tile range starting at ``tile``. ``lot`` is a salt: the next stage sums blocks that share both.
PACKED_COUNTS_SCHEMA = "tile long, lot long, gaps binary, times binary"

_MIN_BANDS = 8
_TILE_BIGRAMS = 1 << 21
_BAND_CELLS = 1 << 23


class TileGrid(NamedTuple):
    """Tile layout: id u is at offset ``u // bands`` in band ``u % bands``, and each band has ``places`` slots."""

    bands: int
    places: int

    @classmethod
    def of(cls, vocab_size: int, num_tokens: int, num_classes: int) -> Self:
        """Size the grid so that a task can hold one tile's bigrams and the per-class counts of every id in a band."""
        max_bigrams = min(num_tokens, vocab_size**2)
        bands = math.ceil(
            max(
                _MIN_BANDS,
                math.sqrt(max_bigrams / _TILE_BIGRAMS),
                vocab_size * num_classes / _BAND_CELLS,
            )
        )
        if (vocab_size + bands) ** 2 >= 1 << 63:
            raise ValueError(
                f"The pairs of {vocab_size} units cannot be numbered in 64 bits"
            )
        return cls(bands, math.ceil(vocab_size / bands))

    @property
    def first_span(self) -> int:
        """The number of tiles covered by each block that a text batch emits."""
        return math.ceil(self.bands**2 / FAN_OUT)

    def count(self, vocab_ids: np.ndarray, tokens: np.ndarray, salt: int) -> pa.Table:
        """Count the bigrams in a circular sequence of ``tokens``, each given as an index into ``vocab_ids``.

        The result has the schema ``PACKED_COUNTS_SCHEMA``.
        """
        offsets, bands = np.divmod(vocab_ids, self.bands)
        keys = ((bands * self.bands * self.places + offsets) * self.places)[
            np.roll(tokens, 1)
        ]
        keys += (bands * self.places**2 + offsets)[tokens]
        keys.sort()
        starts = run_starts(keys)
        return self._parcels(
            keys[starts], np.diff(starts, append=len(keys)), self.first_span, salt
        )

    def sum_into_tiles(self, blocks_df: DataFrame) -> DataFrame:
        """Aggregate partial counts into one block per non-empty tile."""
        span = self.first_span
        while True:
            grouped = blocks_df.withColumn(
                "lot", pmod(xxhash64("lot"), lit(span))
            ).groupBy("tile", "lot")
            blocks_df = grouped.applyInArrow(
                self._summing(math.ceil(span / FAN_OUT)), PACKED_COUNTS_SCHEMA
            )
            if span == 1:
                return blocks_df
            span = math.ceil(span / FAN_OUT)

    def bigrams(self, tile: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unpack a tile into the within-band offsets of each bigram's left and right ids, and the bigram counts."""
        keys, counts = unpack_counts(tile)
        left = keys // self.places
        return left, keys - left * self.places, counts

    def _summing(self, next_span: int) -> Callable[[pa.Table], pa.Table]:
        def merge_blocks(blocks: pa.Table) -> pa.Table:
            keys, counts = map(
                np.concatenate, zip(*map(unpack_counts, blocks.to_pylist()))
            )
            order = np.argsort(keys, kind="stable")
            keys = keys[order] + blocks["tile"][0].as_py() * self.places**2
            starts = run_starts(keys)
            salt = blocks["lot"][0].as_py()
            return self._parcels(
                keys[starts], np.add.reduceat(counts[order], starts), next_span, salt
            )

        return merge_blocks

    def _parcels(
        self, keys: np.ndarray, counts: np.ndarray, span: int, salt: int
    ) -> pa.Table:
        tiles = keys // (span * self.places**2) * span
        blocks = []
        for start, end in pairwise([*run_starts(tiles), len(keys)]):
            packed = pack_counts(
                keys[start:end] - tiles[start] * self.places**2, counts[start:end]
            )
            blocks.append({"tile": tiles[start], "lot": salt} | packed)
        return pa.Table.from_pylist(blocks)


def pack_counts(keys: np.ndarray, counts: np.ndarray) -> dict[str, bytes]:
    """Compress ascending keys into delta-encoded ``gaps``, and their counts into ``times``."""
    return {
        "gaps": pack_integers(np.diff(keys, prepend=0)),
        "times": pack_integers(counts),
    }


def unpack_counts(packed: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.cumsum(unpack_integers(packed["gaps"])), unpack_integers(packed["times"])
