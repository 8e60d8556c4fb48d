"""Column expressions that find and replace text spans in near-linear time, regardless of the number of spans."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    concat,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

_CHUNK_SIZE = 1024


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inlined in a lambda, it would be evaluated per element."""
    return get(transform(array(value), func), 0)


def find_matches(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping matches as structs of ``value``, ``start``, ``end``, ``before`` and ``after``.

    Offsets are in code points. The ``before`` and ``after`` contexts extend to the adjacent matches.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, index: Column) -> Column:
            return struct(
                values[index].alias("value"),
                (end - length(values[index])).alias("start"),
                end.alias("end"),
                gaps[index].alias("before"),
                gaps[index + 1].alias("after"),
            )

        end_deltas = transform(
            values, lambda value, index: length(gaps[index]) + length(value)
        )
        return transform(_prefix_scan(end_deltas, add), build_match)

    def with_context(values: Column) -> Column:
        return bind(
            when(size(values) > 0, split(text, pattern)),
            lambda gaps: build_matches(values, gaps),
        )

    return bind(regexp_extract_all(text, lit(pattern), 0), with_context)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace ``spans``, which must be sorted by ``start``. Overlapping spans merge and use the first's replacement."""

    def rebuild_text(chunks: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            sliced = F.slice(
                chunks,
                (start / _CHUNK_SIZE).cast("int") + 1,
                ((end - start) / _CHUNK_SIZE).cast("int") + 2,
            )
            return substring(
                array_join(sliced, ""), start % _CHUNK_SIZE + 1, end - start
            )

        def render_span(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(max_ends, index - 1), lit(0))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), replacement(span)),
            )

        tail = slice_text(coalesce(array_max(max_ends), lit(0)), length(text))
        return concat(array_join(transform(spans, render_span), ""), tail)

    # Seeking to a character offset scans from the start of the string, so split the text into short chunks first.
    chunks_expr = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_SIZE}}}+"), 0)
    max_ends_expr = _prefix_scan(transform(spans, lambda span: span["end"]), greatest)
    return bind(
        chunks_expr,
        lambda chunks: bind(
            max_ends_expr, lambda max_ends: rebuild_text(chunks, max_ends)
        ),
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of non-negative integers, doubling the stride on each pass."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(initial: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(initial) + 1).cast("int")), initial, scan_step
        )

    return bind(values, scan)
