"""Apply byte-pair encoding (BPE) merges to a batch of words, using an index from each pair to its positions."""

import heapq
from itertools import pairwise

import numpy as np

from studypace.llm.arrays import counts_to_offsets, element_positions, run_starts

_NO_RANK = -1


class MergeTable:
    """BPE merge rules indexed by rank: the ids of the ``left`` and ``right`` tokens and of the ``merged`` token."""

    def __init__(self, merges: list[tuple[int, int, int]], vocabulary_size: int):
        self.left, self.right, self.merged = (
            np.array(merges, np.int64).reshape(-1, 3).T.copy()
        )
        # Sentinel id that separates words and is never merged.
        self.gap = vocabulary_size
        ranks = np.arange(len(merges))
        token_ranks = np.full(vocabulary_size, _NO_RANK)
        token_ranks[self.merged] = ranks
        if (token_ranks[self.merged] != ranks).any() or (
            np.maximum(token_ranks[self.left], token_ranks[self.right]) > ranks
        ).any():
            raise ValueError(
                "Each token must come from one merge, which ranks before the merges that use it"
            )
        pair_keys = self.left * (self.gap + 1) + self.right
        order = np.argsort(pair_keys)
        self._pairs = np.append(pair_keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_RANK).astype(np.int32)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) * (self.gap + 1) + right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._ranks[indices], _NO_RANK
        )


class PairIndex:
    """Stores words as one doubly linked list of symbols and indexes the start positions of each mergeable pair.

    A pair only appears when the later of its two tokens is created, so its position list is complete before its rank is
    processed. Entries invalidated by earlier merges are removed lazily, when the list is consumed.
    """

    def __init__(self, merges: MergeTable, symbols: np.ndarray, lengths: np.ndarray):
        self._merges = merges
        self._symbols = np.insert(
            symbols.astype(np.int32), counts_to_offsets(lengths), merges.gap
        )
        positions = np.arange(len(self._symbols), dtype=np.int32)
        self._next = positions + 1
        self._previous = positions - 1
        self._rank_at = np.full(len(positions), _NO_RANK, np.int32)
        self._occurrences: dict[int, np.ndarray] = {}
        self._active: list[int] = []
        self._list_pairs_at(positions[:-1])

    def merge_all(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply pending merges in ascending rank order. Return the flattened token ids and the token count per word."""
        while self._active:
            self._merge(heapq.heappop(self._active))
        remaining = self._symbols[self._symbols >= 0]
        is_separator = remaining == self._merges.gap
        return remaining[~is_separator], np.diff(np.flatnonzero(is_separator)) - 1

    def _merge(self, rank: int) -> None:
        starts = self._occurrences.pop(rank)
        starts = starts[self._rank_at[starts] == rank]
        if not len(starts):
            return
        if self._merges.left[rank] == self._merges.right[rank]:
            starts = self._without_overlaps(starts)
        token = self._merges.merged[rank]
        right_positions = self._next[starts]
        next_positions = self._next[right_positions]
        (
            self._symbols[starts],
            self._symbols[right_positions],
            self._rank_at[right_positions],
        ) = (token, -1, _NO_RANK)
        self._next[starts], self._previous[next_positions] = next_positions, starts
        prev_positions = self._previous[starts]
        self._list_pairs_at(
            np.concatenate(
                [prev_positions[self._symbols[prev_positions] != token], starts]
            )
        )

    def _without_overlaps(self, starts: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of the same symbol by keeping every other pair, starting from the left."""
        run_offsets = np.flatnonzero(
            np.append(True, self._next[starts[:-1]] != starts[1:])
        )
        return starts[
            element_positions(np.diff(run_offsets, append=len(starts))) % 2 == 0
        ]

    def _list_pairs_at(self, starts: np.ndarray) -> None:
        ranks = self._merges.ranks_of(
            self._symbols[starts], self._symbols[self._next[starts]]
        )
        self._rank_at[starts] = ranks
        entries = np.sort((ranks.astype(np.int64) << 32 | starts)[ranks != _NO_RANK])
        ranks = entries >> 32
        starts = entries.astype(np.int32)
        for group_start, group_end in pairwise(
            [*run_starts(ranks).tolist(), len(ranks)]
        ):
            rank = int(ranks[group_start])
            self._occurrences[rank] = starts[group_start:group_end]
            heapq.heappush(self._active, rank)
