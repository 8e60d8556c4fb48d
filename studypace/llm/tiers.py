"""Pack documents into context windows of several sizes (based on Yao et al., Hierarchical Balance Packing, 2025).

Each document fills as many full windows of the longest context length as possible. The remainder is assigned to the
tier with the shortest context length that fits it. Tiers are packed from longest to shortest using best-fit decreasing,
and leftover space is filled from shorter tiers. Whole pieces that fit exactly are preferred to limit document splits.
"""

from bisect import bisect_left, bisect_right, insort
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple, Self


class Piece(NamedTuple):
    """A span of ``length`` tokens at offset ``start``. ``document`` is the document's index in the pool."""

    document: int
    start: int
    length: int

    def cut_every(self, length: int) -> list[Self]:
        end = self.start + self.length
        return [
            self._replace(start=start, length=min(length, end - start))
            for start in range(self.start, end, length)
        ]


def pack_pool(
    doc_lengths: Iterable[int], context_lengths: Sequence[int]
) -> Iterator[list[Piece]]:
    """Yield windows that cover each token once. All but possibly the last exactly fill one of ``context_lengths``."""
    unassigned = _UnassignedPieces()
    unassigned.add(
        Piece(doc_idx, 0, length)
        for doc_idx, length in enumerate(doc_lengths)
        if length
    )
    for capacity, next_capacity in pairwise(
        sorted({0, *context_lengths}, reverse=True)
    ):
        for piece in unassigned.take_longer_than(capacity):
            unassigned.add(piece.cut_every(capacity))
        windows = _best_fit(unassigned.take_longer_than(next_capacity), capacity)
        while windows or unassigned and not next_capacity:
            gap, _, window = windows.popleft() if windows else (capacity, 0, [])
            while gap and (unassigned or windows):
                if not unassigned:
                    # The shorter tiers are exhausted, so redistribute the pieces of the least-filled window.
                    unassigned.add(windows.pop()[-1])
                window.append(unassigned.take_for(gap))
                gap -= window[-1].length
            yield window


def _best_fit(
    pieces_desc: Iterable[Piece], capacity: int
) -> deque[tuple[int, int, list[Piece]]]:
    """Assign pieces, given longest first, to the fullest window that fits.

    Return a ``(gap, window_id, pieces)`` tuple per window, sorted by ``gap`` (remaining capacity).
    """
    windows = []
    for piece in pieces_desc:
        index = bisect_left(windows, (piece.length,))
        gap, window_id, pieces = (
            windows.pop(index) if index < len(windows) else (capacity, len(windows), [])
        )
        pieces.append(piece)
        insort(windows, (gap - piece.length, window_id, pieces))
    return deque(windows)


class _UnassignedPieces:
    """Pieces not yet assigned to a window, indexed by length."""

    def __init__(self) -> None:
        self._pieces: dict[int, list[Piece]] = {}
        self._lengths: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._lengths)

    def add(self, pieces: Iterable[Piece]) -> None:
        for piece in pieces:
            if piece.length not in self._pieces:
                insort(self._lengths, piece.length)
            self._pieces.setdefault(piece.length, []).append(piece)

    def take_longer_than(self, limit: int) -> list[Piece]:
        """Remove and return all pieces longer than ``limit``, longest first."""
        index = bisect_right(self._lengths, limit)
        self._lengths, removed_lengths = self._lengths[:index], self._lengths[index:]
        return [
            piece
            for length in reversed(removed_lengths)
            for piece in self._pieces.pop(length)
        ]

    def take_for(self, gap: int) -> Piece:
        """Remove and return a piece that fills ``gap`` exactly, either alone or paired with another.

        Prefer the pair closest in length, which reserves very short pieces for very small gaps. If there is no exact
        fit, fall back to the longest piece, splitting it if needed.
        """
        if gap in self._pieces:
            return self._take(gap)
        for length in self._lengths[
            bisect_left(self._lengths, gap / 2) : bisect_left(self._lengths, gap)
        ]:
            if len(self._pieces.get(gap - length, ())) > (2 * length == gap):
                return self._take(length)
        piece = self._take(self._lengths[-1])
        if piece.length > gap:
            self.add(
                [piece._replace(start=piece.start + gap, length=piece.length - gap)]
            )
        return piece._replace(length=min(piece.length, gap))

    def _take(self, length: int) -> Piece:
        piece = self._pieces[length].pop()
        if not self._pieces[length]:
            del self._pieces[length], self._lengths[bisect_left(self._lengths, length)]
        return piece
