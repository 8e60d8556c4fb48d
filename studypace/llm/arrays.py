"""NumPy and Arrow helpers for ragged arrays: many short sequences stored contiguously in one flat array."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

MAX_BATCH_TEXT_BYTES = 4 << 20


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def element_positions(counts: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its sequence."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of every row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def list_array(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def binary_array(offsets: np.ndarray, data: np.ndarray | bytes) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array from ``data`` and the given offsets."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def pack_integers(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress non-negative integers, dropping the high-order bytes that no value uses."""
    width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    planes = (
        np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8)[:, :width].T
    )
    return bytes([width]) + zstandard.compress(planes.ravel(), 1)


def unpack_integers(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view("<i8").ravel()


def lookup_indices(
    keys: np.ndarray | pa.Array, values: np.ndarray | pa.Array
) -> np.ndarray:
    """Return the index of each value in ``keys``, or -1 if it is missing."""
    return pc.index_in(values, value_set=pa.array(keys)).fill_null(-1).to_numpy()


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets. Nulls are treated as empty strings."""
    binary = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int = MAX_BATCH_TEXT_BYTES,
    max_rows: int = 1 << 31,
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``target_bytes`` of ``text`` each, to bound a task's memory use.

    Workers are reused across tasks, so unused Arrow memory is released to the OS after each batch.
    """
    for batch in batches:
        byte_offsets = counts_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        chunk_starts = run_starts(
            byte_offsets // target_bytes, np.arange(len(batch)) // max_rows
        )
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def rebatch_by_rows(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``batch_size`` rows. The last table may be smaller."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        remainder_start = len(table) - len(table) % batch_size
        yield from (
            table.slice(start, batch_size)
            for start in range(0, remainder_start, batch_size)
        )
        pending = table.slice(remainder_start).to_batches()
    if any(map(len, pending)):
        yield pa.Table.from_batches(pending)
