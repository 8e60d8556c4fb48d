"""Mix sources to target weights by Sainte-Laguë apportionment, using only built-in Spark functions.

1. A word budget is divided among the sources by weight. Each target is capped at ``max_repeats`` times the source's
   size, and any excess is redistributed among the other sources by weight.
2. The mix consists of fixed-size blocks of words, which :mod:`~studypace.llm.apportionment` allocates to sources by
   highest quotient. Shards are filled in that order, so every shard has integer quotas and every prefix of the shards
   is itself a fair apportionment. Each source ends up within half a block of its target.
3. Each source's documents are arranged in a seeded random order to form a stream, which is split into blocks and wraps
   around when exhausted. Each quota consumes the next blocks of that stream. Documents continue across adjacent
   blocks, so at most one document per source is partially sampled.

Null is treated as a regular source, and sources without a positive weight are not sampled. Every row is a document,
even if its id is null or duplicated. Documents without words are never sampled. Long documents are counted in full and
may span many blocks and shards. Ties between quotients go to the source that sorts first. An empty table yields empty
results. The output depends on the seed, but not on row order or partitioning.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from studypace.frames import get_shuffle_partitions
from studypace.llm.apportionment import shard_quotas
from studypace.llm.rows import row_struct
from studypace.llm.words import word_count
from studypace.operators.large_groups import number_sorted_rows
from studypace.sources.workspace import materialize


@dataclass(frozen=True)
class Recipe:
    """Size and layout settings for a mix. ``share`` is the word budget as a multiple of the corpus word count."""

    share: float = 1.0
    max_repeats: int = 2
    block_words: int = 16
    blocks_per_shard: int = 1 << 20
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.share < 0
            or min(self.max_repeats, self.block_words, self.blocks_per_shard) < 1
        ):
            raise ValueError(
                "A recipe needs a share of 0 or more, and counts of 1 or more"
            )


class Mix:
    """Apportions rows of ``doc_id``, ``source`` and ``size`` according to a table of ``source`` and ``weight``."""

    def __init__(self, sizes: DataFrame, weights: DataFrame, recipe: Recipe = Recipe()):
        self._recipe = recipe
        self._sizes = sizes.select(
            "doc_id", "source", coalesce(col("size").cast("long"), lit(0)).alias("size")
        )
        # Compute each stream's running total in slices so that no task has to sort an entire source.
        self._slice_shift = 63 - (4 * get_shuffle_partitions(sizes)).bit_length()
        slices = materialize(_slices(self._shuffled(self._sizes)), "slices")

        source_weights = weights.groupBy(_source_join_key()).agg(
            F.sum(col("weight").cast("double")).alias("weight")
        )
        sources = (
            slices.select("origin", "source_size")
            .distinct()
            .join(source_weights, "origin", "left")
        )
        sources = materialize(
            sources.withColumn("weight", greatest("weight", lit(0.0))), "sources"
        )
        budget = recipe.share * (sources.agg(F.sum("source_size")).first()[0] or 0)
        sources = sources.withColumn(
            "target", _capped_targets(sources, budget, recipe.max_repeats)
        )

        self._slices = slices.join(sources.select("origin", "target"), "origin")
        targets = sources.select(
            "origin",
            "target",
            (col("source_size") * recipe.max_repeats).alias("on_offer"),
        )
        self._quotas = shard_quotas(
            targets, recipe.block_words, recipe.blocks_per_shard
        )

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` allocated to each ``source`` in each ``shard``."""
        return self._quotas.select("shard", "origin.source", "blocks")

    def takes(self) -> DataFrame:
        """Return each row with ``source_size``, the source's ``target`` and the words ``taken``, including repeats."""
        return self._place(self._sizes).select(
            *self._sizes.columns, "source_size", "target", "taken"
        )

    def contents(self) -> DataFrame:
        """Return the document spans per ``shard`` and ``source``, each as a ``first_word`` and a length in ``words``.

        ``place`` is the span's offset in the source's stream, where blocks start at multiples of ``block_words``.
        """
        size = col("size")
        block_words = self._recipe.block_words
        repeats = sequence(lit(0), _integer_divide(col("taken") - 1, size))
        copies = (
            self._place(self._sizes)
            .filter("taken > 0")
            .withColumn("repeat", explode(repeats))
        )
        copy_start = col("repeat") * col("source_size") + col("offset")
        copy_end = copy_start + least(size, col("taken") - col("repeat") * size)
        quota_start = col("first_block") * block_words
        quota_end = (col("first_block") + col("blocks")) * block_words

        # Binned range join of document copies to quotas, using each source's largest quota as its bin size.
        bin_sizes = self._quotas.groupBy("origin").agg(
            (F.max("blocks") * block_words).alias("cell_words")
        )

        def explode_bins(df: DataFrame, start: Column, stop: Column) -> DataFrame:
            bins = sequence(
                _integer_divide(start, col("cell_words")),
                _integer_divide(stop - 1, col("cell_words")),
            )
            return df.join(bin_sizes, "origin").withColumn("cell", explode(bins))

        joined = explode_bins(copies, copy_start, copy_end).join(
            explode_bins(self._quotas, quota_start, quota_end),
            ["origin", "cell_words", "cell"],
        )
        span_start = greatest(copy_start, quota_start)
        span_end = least(copy_end, quota_end)
        spans = joined.filter(
            (span_start < span_end)
            & (_integer_divide(span_start, col("cell_words")) == col("cell"))
        )
        span_columns = (span_start - copy_start).alias("first_word"), (
            span_end - span_start
        ).alias("words")
        return spans.select(
            "shard", "source", span_start.alias("place"), "doc_id", *span_columns
        )

    def with_copies(self, df: DataFrame, *tie_breakers: Column) -> DataFrame:
        """Add the number of whole ``copies`` sampled to each row of this mix, without sorting payload columns.

        Within a slice, the copy count drops at most once, and only by one. Sorting the sizes is enough to find that
        cutoff, and each row's random sort key (``draw``) is then compared with it. A slice is only sorted again if its
        cutoff falls between rows with the same key.
        """
        rounded_copies = F.round(col("taken") / greatest("size", lit(1))).cast("int")
        cutoff_key = when(
            col("size") > 0, struct(rounded_copies.alias("copies"), "draw")
        )
        max_key = F.max(cutoff_key)
        min_key = F.min(cutoff_key)
        is_tied = ~max_key.eqNullSafe(min_key) & (max_key["draw"] == min_key["draw"])
        slices = self._place(self._sizes).groupBy("origin", "slice")
        cutoffs = materialize(
            slices.agg(max_key.alias("cut"), is_tied.alias("is_tied")), "cuts"
        )

        with_cutoffs = self._shuffled(df).join(cutoffs, ["origin", "slice"])
        copies_from_cutoff = col("cut.copies") - (col("draw") > col("cut.draw")).cast(
            "int"
        )
        copies = when(col("size") > 0, copies_from_cutoff).otherwise(0)
        untied = with_cutoffs.filter("NOT is_tied").select(
            *df.columns, copies.alias("copies")
        )
        if cutoffs.filter("is_tied").isEmpty():
            return untied
        tied = self._place(
            with_cutoffs.filter("is_tied").select(*df.columns), *tie_breakers
        )
        return untied.union(tied.select(*df.columns, rounded_copies))

    def _place(self, df: DataFrame, *tie_breakers: Column) -> DataFrame:
        """Add each row's ``offset`` in its source's stream and its words ``taken``, preserving any payload columns."""
        allocations = self._quotas.groupBy("origin").agg(
            (F.sum("blocks") * self._recipe.block_words).alias("allotted")
        )
        slices = self._slices.join(allocations, "origin", "left").fillna(
            {"allotted": 0}
        )
        window = Window.partitionBy("origin", "slice").orderBy(
            "draw", "doc_id", "size", *tie_breakers
        )
        offset_in_slice = F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("size")
        with_offsets = (
            self._shuffled(df)
            .join(slices, ["origin", "slice"])
            .withColumn("offset", col("start") + offset_in_slice)
        )
        stream_size = greatest("source_size", lit(1))
        allotted = least("allotted", col("source_size") * self._recipe.max_repeats)
        last_pass_words = least(
            greatest(allotted % stream_size - col("offset"), lit(0)), "size"
        )
        return with_offsets.withColumn(
            "taken",
            _integer_divide(allotted, stream_size) * col("size") + last_pass_words,
        )

    def _shuffled(self, df: DataFrame) -> DataFrame:
        sort_key = shiftrightunsigned(
            xxhash64(lit(self._recipe.seed), "doc_id", "size"), 1
        )
        return df.withColumns(
            {
                "origin": _source_join_key(),
                "draw": sort_key,
                "slice": shiftright(sort_key, self._slice_shift),
            }
        )


def document_sizes(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``source`` and ``size`` in words, materialized to avoid rescanning the text."""
    return materialize(
        documents.select("doc_id", "source", word_count(col("text")).alias("size")),
        "sizes",
    )


def cyclic_weights(documents: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Assign the weights in ``cycle`` to sources round-robin, in code point order with nulls last."""
    sources = number_sorted_rows(
        documents.select("source").distinct().orderBy(asc_nulls_last("source")),
        "number",
    )
    weight = get(
        lit([float(value) for value in cycle]),
        ((col("number") - 1) % len(cycle)).cast("int"),
    )
    return sources.select("source", weight.alias("weight"))


def mix_documents(
    documents: DataFrame, weights: DataFrame, recipe: Recipe = Recipe()
) -> DataFrame:
    """Return one row per sampled copy of each document, with all columns. Partial copies round to zero or one.

    Documents are joined to a materialized table with one row per slice, so the text is only shuffled if that table is
    too large to broadcast.
    """
    rows = documents.select(
        "doc_id", "source", word_count(col("text")).alias("size"), row_struct()
    )
    with_counts = Mix(document_sizes(documents), weights, recipe).with_copies(
        rows, xxhash64("row.text")
    )
    return with_counts.select("row", explode(array_repeat(lit(0), "copies"))).select(
        "row.*"
    )


def _slices(shuffled: DataFrame) -> DataFrame:
    """Return each slice's size in ``words``, its ``start`` offset in the source's stream, and the ``source_size``."""
    source_window = Window.partitionBy("origin")
    return (
        shuffled.groupBy("origin", "slice")
        .agg(F.sum("size").alias("words"))
        .withColumn(
            "start", F.sum("words").over(source_window.orderBy("slice")) - col("words")
        )
        .withColumn("source_size", F.sum("words").over(source_window))
    )


def _capped_targets(sources: DataFrame, budget: float, max_repeats: int) -> Column:
    """Compute targets by water-filling: raise the words per unit of weight until uncapped sources absorb the excess."""
    cap = col("source_size") * max_repeats
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight > cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, col("weight")))
        ).first()
        next_words_per_weight = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return least(col("weight") * words_per_weight, cap.cast("double"))
        words_per_weight = next_words_per_weight


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct for use as a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("origin")


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
