"""Top-k retrieval for one query in one shard, using hybrid evaluation (Fontoura et al., VLDB 2011).

Short posting lists are evaluated term-at-a-time into score accumulators. The accumulators form one extra posting list,
whose maximum score is its upper bound and whose k-th highest score is an initial pruning threshold. That list and the
long lists are then evaluated document-at-a-time, as in MaxScore (Turtle and Flood, 1995). Lists whose combined upper
bounds fall below the threshold are non-essential and generate no candidates. They are only probed for candidates from
the essential lists, and only while the candidate can still reach the threshold.
"""

import heapq
from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np

_END = np.iinfo(np.int32).max


class Postings(NamedTuple):
    """A term's posting list: ascending document indices (``places``) and their score contributions (``gains``)."""

    places: np.ndarray
    gains: np.ndarray


class TopKHeap:
    """A min-heap of the ``k`` largest entries seen so far. Each entry starts with its score, which must be positive."""

    def __init__(self, k: int):
        self.k = k
        self.entries: list[tuple] = []

    @property
    def floor(self) -> int:
        """The minimum score that can still enter the heap, possibly by winning a tie-break."""
        return self.entries[0][0] if len(self.entries) == self.k else 1

    def offer(self, entry: tuple) -> None:
        (heapq.heappushpop if len(self.entries) == self.k else heapq.heappush)(
            self.entries, entry
        )


class _Cursor:
    __slots__ = ("place", "_places", "_gains", "_at")

    def __init__(self, places: np.ndarray, scores: np.ndarray):
        self._places = memoryview(np.append(places, _END))
        self._gains = memoryview(scores)
        self._at = 0
        self.place = self._places[0]

    def take(self, doc_index: int) -> int:
        """Advance past ``doc_index`` and return its score contribution, or 0 if it is not in this posting list."""
        if self.place < doc_index:
            self._at = bisect_left(self._places, doc_index, self._at)
            self.place = self._places[self._at]
        if self.place > doc_index:
            return 0
        self._at += 1
        self.place = self._places[self._at]
        return self._gains[self._at - 1]


def collect_top_k(
    short_lists: Sequence[Postings],
    long_lists: Sequence[Postings],
    doc_keys: Sequence,
    top_k: TopKHeap,
) -> int:
    """Offer ``(score, doc_key)`` to ``top_k`` for every competitive document. Return the number of documents visited."""
    accumulated = _accumulate_scores(short_lists, len(doc_keys))
    threshold = top_k.floor
    if len(accumulated.gains) >= top_k.k:
        threshold = max(
            threshold, int(np.partition(accumulated.gains, -top_k.k)[-top_k.k])
        )

    lists_by_bound = sorted(
        ((int(p.gains.max(initial=0)), p) for p in (accumulated, *long_lists)),
        key=lambda pair: pair[0],
    )
    cumulative_bounds = list(
        accumulate(upper_bound for upper_bound, _ in lists_by_bound)
    )
    cursors = []
    for upper_bound, (doc_indices, scores) in lists_by_bound:
        # Postings below this score cannot reach the threshold, even with the upper bounds of all other lists added.
        min_score = threshold - (cumulative_bounds[-1] - upper_bound)
        competitive = scores >= min_score if min_score > 0 else slice(None)
        cursors.append(_Cursor(doc_indices[competitive], scores[competitive]))

    num_visited = 0
    while (num_nonessential := bisect_left(cumulative_bounds, threshold)) < len(
        cursors
    ):
        essential_cursors = cursors[num_nonessential:]
        doc_index = min([cursor.place for cursor in essential_cursors])
        if doc_index == _END:
            break
        num_visited += 1
        score = sum([cursor.take(doc_index) for cursor in essential_cursors])
        while (
            num_nonessential
            and score + cumulative_bounds[num_nonessential - 1] >= threshold
        ):
            num_nonessential -= 1
            score += cursors[num_nonessential].take(doc_index)
        if score >= threshold:
            top_k.offer((score, doc_keys[doc_index]))
            threshold = max(threshold, top_k.floor)
    return num_visited


def _accumulate_scores(
    posting_lists: Sequence[Postings], num_documents: int
) -> Postings:
    totals = np.zeros(num_documents, np.int64)
    for doc_indices, scores in posting_lists:
        totals[doc_indices] += scores
    (doc_indices,) = totals.nonzero()
    return Postings(doc_indices, totals[doc_indices])
