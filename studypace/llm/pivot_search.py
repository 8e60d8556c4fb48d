"""Exact top-k inner product search over a pivot-distance index (Jagadish et al., TODS 2005).

Vectors are sorted by norm band, nearest pivot and distance to that pivot, then split into pages (see
:mod:`~studypace.llm.pivot_pages`). A vector with an outlying norm gets its own band, so it does not loosen other bounds.

Queries are grouped by nearest pivot and searched iteratively: each group first probes one page at its pivot, then a
growing number of the pages with the highest score upper bounds. After each iteration, a query's k-th best score becomes
its threshold, and the search stops when no remaining page has an upper bound that meets a threshold. Groups are shuffled
in blocks, so neither queries nor pages are broadcast. Pruning is weak when the vectors are not clustered.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    cos,
    desc,
    floor,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)

from studypace.frames import get_shuffle_partitions, spread
from studypace.llm.arrays import rebatch_by_rows
from studypace.llm.pivot_pages import (
    KEY_SCHEMA,
    MARGIN,
    MAX_SCORE,
    PAGE_SCHEMA,
    compute_pivot_angles,
    as_page,
    fit_pivots,
    compute_index_keys,
    search_page,
)
from studypace.llm.vectors import as_matrix, is_finite, sample_matrix, quantize_vector
from studypace.operators.large_groups import number_sorted_rows
from studypace.sources.workspace import Materializer, drafts, materialize

_PAGE_ROWS = range(256, 8193)
_SAMPLE_ROWS_PER_PIVOT = 16
_WAVE_GROWTH = 16
_GROUP_KEYS = ["block", "home"]


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each ``embedding`` with :func:`~studypace.llm.vectors.quantize_vector`.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped.
    """
    valid_df = embeddings.filter(
        col("vec_id").isNotNull() & is_finite(col("embedding"))
    )
    return valid_df.select(
        col("vec_id").cast("long"),
        quantize_vector(col("embedding"), scale).alias("vector"),
    )


class PivotIndex:
    """An index over rows of ``vec_id`` and integer ``vector``, as returned by :func:`quantize`.

    Pivots are fitted on at most ``sample_rows`` vectors. By default, the number of ``pivots`` and ``page_rows`` are
    derived from the row count. All three parameters affect only performance, not results.
    """

    def __init__(
        self,
        vectors: DataFrame,
        pivots: int | None = None,
        page_rows: int | None = None,
        sample_rows: int = 8192,
    ):
        spark = vectors.sparkSession
        with drafts(spark) as materialize_temp:
            vectors = materialize_temp(
                vectors.select(
                    "vec_id", "vector", monotonically_increasing_id().alias("row")
                ),
                "vectors",
            )
            row_count = vectors.count()
            pivots = pivots or max(
                1, min(math.isqrt(row_count), sample_rows // _SAMPLE_ROWS_PER_PIVOT)
            )
            page_rows = page_rows or max(
                _PAGE_ROWS[0],
                min(row_count // (4 * get_shuffle_partitions(vectors)), _PAGE_ROWS[-1]),
            )
            self._pivots = spark.sparkContext.broadcast(
                fit_pivots(sample_matrix(vectors, row_count, sample_rows), pivots)
            )

            def build_pages(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                return map(as_page, rebatch_by_rows(batches, page_rows))

            pages = (
                self._keyed(vectors)
                .orderBy("band", "pivot", "angle", "vec_id", "row")
                .mapInArrow(build_pages, PAGE_SCHEMA)
            )
            self._pages = materialize(
                pages.withColumn("page", monotonically_increasing_id()), "pages"
            )
        self._annuli = materialize(
            _bounding_annuli(
                self._pages.select("page", inline("annuli")), "page", "band"
            ),
            "annuli",
        )
        self._around_pivots = materialize(_bounding_annuli(self._annuli), "pivots")

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        block_rows: int = 4096,
        scored: Accumulator | None = None,
    ) -> DataFrame:
        """Return each query's top ``k`` by inner product: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        Queries have the same schema as the indexed vectors. Rows with the query's own id are excluded, ties go to the
        smaller id, and a query with fewer than ``k`` candidates returns them all. Duplicate indexed rows are separate
        candidates, while duplicate queries are deduplicated; different queries with the same id share one ranking. An
        empty index or query set produces an empty result. Scores that overflow 64 bits are clamped to +/-(2^63 - 1)
        before ranking. The ``scored`` accumulator counts the inner products computed.
        """
        if k < 1:
            raise ValueError("k is at least 1")
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        with drafts(queries.sparkSession) as materialize_temp:
            queries = self._in_groups(queries, block_rows, materialize_temp)
            angles = materialize_temp(self._angles_of_groups(queries), "angles")
            top_k = queries.selectExpr(
                "query_id", "0 AS rank", "0L AS vec_id", "0L AS score"
            ).limit(0)
            visited = queries.selectExpr(*_GROUP_KEYS, "0L AS page").limit(0)
            active_angles, probe_limit = angles.filter("pivot = home"), 1
            while True:
                groups = materialize_temp(
                    _groups_with_thresholds(queries, top_k.filter(col("rank") == k)),
                    "groups",
                )
                probes = materialize_temp(
                    self._next_visits(groups, active_angles, visited, probe_limit),
                    "visits",
                )
                max_probe_count = probes.agg(F.max("turn")).first()[0] or 0
                if max_probe_count:
                    candidates = top_k.drop("rank").union(
                        self._hits(groups, probes, k, scored)
                    )
                    ranked = candidates.select(
                        "query_id", rank.alias("rank"), "vec_id", "score"
                    )
                    top_k = materialize_temp(ranked.filter(col("rank") <= k), "best")
                if active_angles is angles and max_probe_count < probe_limit:
                    return materialize(top_k, "top-scores")
                visited, active_angles, probe_limit = (
                    visited.union(probes.drop("turn")),
                    angles,
                    probe_limit * _WAVE_GROWTH,
                )

    def _keyed(self, vectors: DataFrame) -> DataFrame:
        pivots = self._pivots

        @arrow_udf(KEY_SCHEMA)
        def compute_keys(batch: pa.Array) -> pa.Array:
            return compute_index_keys(as_matrix(batch), pivots.value)

        return vectors.withColumn("key", compute_keys("vector")).select(
            "key.*", *vectors.columns
        )

    def _in_groups(
        self, queries: DataFrame, block_rows: int, materialize_temp: Materializer
    ) -> DataFrame:
        """Deduplicate the queries, sort them by index key and split them into blocks.

        Queries with the same ``block`` and nearest pivot (``home``) form a group.
        """
        deduplicated = queries.select(
            col("vec_id").alias("query_id"), "vector"
        ).distinct()
        numbered = number_sorted_rows(
            self._keyed(deduplicated).orderBy("pivot", "angle", "query_id"), "number"
        )
        block = floor((col("number") - 1) / block_rows).alias("block")
        return materialize_temp(
            numbered.select(
                block, col("pivot").alias("home"), "query_id", "vector", "length"
            ),
            "queries",
        )

    def _angles_of_groups(self, queries: DataFrame) -> DataFrame:
        """Compute each query group's minimum (``nearest``) and maximum (``farthest``) angle to each ``pivot``."""
        pivots = self._pivots

        def compute_angle_ranges(group: pa.Table) -> pa.Table:
            angles = compute_pivot_angles(pivots.value, as_matrix(group["vector"]))
            pivot_ids = np.arange(len(pivots.value), dtype=np.int32)
            angle_ranges = {
                "pivot": pivot_ids,
                "nearest": angles.min(axis=0),
                "farthest": angles.max(axis=0),
            }
            return pa.table(
                {
                    name: pa.repeat(group[name][0], len(pivot_ids))
                    for name in _GROUP_KEYS
                }
                | angle_ranges
            )

        schema = "block long, home int, pivot int, nearest double, farthest double"
        return (
            queries.select(*_GROUP_KEYS, "vector")
            .groupBy(*_GROUP_KEYS)
            .applyInArrow(compute_angle_ranges, schema)
        )

    def _next_visits(
        self, groups: DataFrame, angles: DataFrame, visited: DataFrame, probe_limit: int
    ) -> DataFrame:
        """Select up to ``probe_limit`` unvisited pages per group whose upper bounds meet the group's threshold.

        The ``turn`` column ranks each group's pages by descending upper bound.
        """
        angle_gap = greatest(
            col("inner") - col("farthest"), col("nearest") - col("outer"), lit(0.0)
        )
        cosine = cos(angle_gap) + MARGIN
        upper_bound = cosine * when(cosine > 0, col("longest")).otherwise(
            col("shortest")
        )
        meets_threshold = upper_bound >= col("lowest_floor")

        group_bounds = angles.join(
            groups.select(*_GROUP_KEYS, "lowest_floor"), _GROUP_KEYS
        )
        candidate_pivots = (
            group_bounds.join(broadcast(self._around_pivots), "pivot")
            .filter(meets_threshold)
            .select(*group_bounds.columns)
        )
        annuli = candidate_pivots.join(self._annuli, "pivot").filter(meets_threshold)
        pages = annuli.groupBy(*_GROUP_KEYS, "page").agg(
            F.max(upper_bound).alias("ceiling")
        )
        rank = row_number().over(
            Window.partitionBy(*_GROUP_KEYS).orderBy(desc("ceiling"), "page")
        )
        unvisited = pages.join(visited, [*_GROUP_KEYS, "page"], "left_anti").select(
            *_GROUP_KEYS, "page", rank.alias("turn")
        )
        return unvisited.filter(col("turn") <= probe_limit)

    def _hits(
        self, groups: DataFrame, probes: DataFrame, k: int, scored: Accumulator | None
    ) -> DataFrame:
        """Cogroup each page with the query groups that probe it, per block, and return the matches in that page."""
        pivots = self._pivots

        def search_cogroup(query_groups: pa.Table, page: pa.Table) -> pa.Table:
            hits, pair_count = search_page(
                query_groups["queries"].combine_chunks().flatten(),
                page,
                pivots.value,
                k,
            )
            if scored is not None:
                scored.add(pair_count)
            return hits

        query_groups = spread(
            probes.join(groups, _GROUP_KEYS).select("block", "page", "queries"),
            "block",
            "page",
        )
        pages = self._pages.join(probes.select("block", "page").distinct(), "page")
        pages = spread(
            pages.withColumnsRenamed({"block": "for_block", "page": "of_page"}),
            "for_block",
            "of_page",
        )
        cogrouped = query_groups.groupBy("block", "page").cogroup(
            pages.groupBy("for_block", "of_page")
        )
        return cogrouped.applyInArrow(
            search_cogroup, "query_id long, vec_id long, score long"
        )


def _bounding_annuli(annuli: DataFrame, *keys: str) -> DataFrame:
    """Merge the annuli into one bounding annulus per pivot and ``keys``."""
    min_cols = ("inner", "shortest")
    max_cols = ("outer", "longest")
    bounds = *(F.min(name).alias(name) for name in min_cols), *(
        F.max(name).alias(name) for name in max_cols
    )
    return annuli.groupBy("pivot", *keys).agg(*bounds)


def _groups_with_thresholds(queries: DataFrame, kth_matches: DataFrame) -> DataFrame:
    """Collect each group's ``queries`` with their score thresholds.

    ``lowest_floor`` is the group's minimum ratio of threshold to query norm.
    """
    threshold = coalesce("score", lit(-MAX_SCORE))
    threshold_id = coalesce("vec_id", lit(MAX_SCORE))
    query = struct(
        "query_id", "vector", threshold.alias("floor"), threshold_id.alias("floor_id")
    )
    normalized_threshold = when(
        (threshold > -MAX_SCORE) & (col("length") > 0), threshold / col("length")
    ).otherwise(-math.inf)
    grouped = queries.join(kth_matches, "query_id", "left").groupBy(*_GROUP_KEYS)
    return grouped.agg(
        collect_list(query).alias("queries"),
        F.min(normalized_threshold).alias("lowest_floor"),
    )
