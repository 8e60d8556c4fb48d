"""K-means clustering of embeddings (Lloyd's algorithm), using exact arithmetic for deterministic results.

Each iteration builds a vantage-point tree over the centroids and broadcasts it. Every task looks up its vectors in the
tree and sums them by cluster, so the vectors are never shuffled and each task emits only one partial sum per cluster.

Every row is a separate vector, even with a null or duplicate id. Ties between equidistant centroids go to the lowest
cluster id. Other columns are ignored, and empty input gives no centroids and empty results.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    lit,
    posexplode,
    sha2,
    size,
)

from studypace.llm.arrays import list_array, run_starts
from studypace.llm.broadcasts import broadcast_with_cloudpickle
from studypace.llm.vantage_tree import VantageTree
from studypace.llm.vectors import is_finite, quantize_vector
from studypace.sources.storage import Table
from studypace.sources.workspace import drafts, materialize

# The centroids are collected on the driver and broadcast to every task, at eight bytes per component.
MAX_COMPONENTS = 1 << 22

_EXACT_SUM_TYPE = "decimal(38,0)"


def quantize_embeddings(
    embeddings_df: DataFrame, dimensions: int, scale: int = 1024
) -> DataFrame:
    """Return ``vec_id`` and ``vector``, applying :func:`~studypace.llm.vectors.quantize_vector` to each ``embedding``.

    Embeddings are dropped if they are null, have the wrong dimension, or contain a null or non-finite component.
    """
    valid_df = embeddings_df.filter(
        (size("embedding") == dimensions) & is_finite(col("embedding"))
    )
    return valid_df.select(
        col("vec_id").cast("long"),
        quantize_vector(col("embedding"), scale).alias("vector"),
    )


class CentroidClustering:
    """Fits k-means ``centroids`` to rows of ``vec_id`` and integer ``vector``; ``members`` holds the assignments.

    The initial centroids are the vectors with the smallest SHA-256 of ``SEED:ID``, null ids last. There are fewer than
    ``clusters`` only if there are too few vectors. Each iteration updates a centroid to the mean of its vectors,
    rounded down; an empty cluster keeps its centroid. Fitting stops after ``rounds`` iterations or on convergence.

    ``clusters`` may also be an array of initial centroids, such as one from :func:`load_centroids`. Cluster ids are
    then preserved, even for empty input, and ``rounds=0`` assigns the vectors without updating the centroids.
    """

    def __init__(
        self,
        vectors: DataFrame,
        clusters: int | np.ndarray,
        rounds: int = 10,
        seed: int = 0,
    ):
        warm_start = isinstance(clusters, np.ndarray)
        if (len(clusters) if warm_start else clusters) < 1:
            raise ValueError("There is at least one cluster")
        with drafts(vectors.sparkSession) as checkpoint:
            vectors = checkpoint(vectors.select("vec_id", "vector"), "vectors")
            self.centroids = (
                _validate_centroids(vectors, clusters)
                if warm_start
                else _init_centroids(vectors, clusters, seed)
            )
            for _ in range(rounds if len(self.centroids) else 0):
                previous_centroids, self.centroids = self.centroids, _update_centroids(
                    vectors, self.centroids
                )
                if (previous_centroids == self.centroids).all():
                    break
            self.members = materialize(self.assign(vectors), "cluster-members")

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Return each row's ``vec_id``, nearest ``cluster`` and squared ``distance`` (null on int64 overflow)."""
        if not len(self.centroids):
            return vectors.selectExpr(
                "vec_id", "int(NULL) AS cluster", "bigint(NULL) AS distance"
            )
        tree = broadcast_with_cloudpickle(
            vectors.sparkSession, VantageTree(self.centroids)
        )

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cluster, distance, _ = tree.value.nearest(_to_matrix(batch["vector"]))
                overflow_mask = distance > np.iinfo(np.int64).max
                distance = pa.array(
                    np.where(overflow_mask, 0, distance).astype(np.int64),
                    mask=overflow_mask,
                )
                yield pa.record_batch(
                    {
                        "vec_id": batch["vec_id"],
                        "cluster": cluster,
                        "distance": distance,
                    }
                )

        return vectors.select("vec_id", "vector").mapInArrow(
            assign, "vec_id long, cluster int, distance long"
        )

    def summary(self) -> DataFrame:
        """Return each ``cluster`` with its ``centroid``, ``size``, ``cluster_inertia`` and the overall ``inertia``.

        Both inertia columns are sums of squared distances, and are null on int64 overflow.
        """
        num_clusters, dim = self.centroids.shape
        columns = [
            np.arange(num_clusters, dtype=np.int32),
            list_array(np.full(num_clusters, dim), self.centroids.ravel()),
        ]
        centroids_df = self.members.sparkSession.createDataFrame(
            pa.table(columns, ["cluster", "centroid"])
        )
        distance = coalesce(
            col("distance").cast(_EXACT_SUM_TYPE),
            lit(str(1 << 63)).cast(_EXACT_SUM_TYPE),
        )
        stats_df = self.members.groupBy("cluster").agg(
            count("*").alias("size"), F.sum(distance).alias("summed")
        )
        cluster_inertia = coalesce("summed", lit(0))
        return centroids_df.join(stats_df, "cluster", "left").select(
            "cluster",
            "centroid",
            coalesce("size", lit(0)).alias("size"),
            cluster_inertia.try_cast("long").alias("cluster_inertia"),
            F.sum(cluster_inertia)
            .over(Window.partitionBy())
            .try_cast("long")
            .alias("inertia"),
        )

    def save(self, path: str) -> None:
        """Write the :meth:`summary` to ``path``, overwriting any previous one."""
        Table(self.members.sparkSession, path).write(self.summary())


def load_centroids(spark: SparkSession, path: str) -> np.ndarray:
    """Load the centroids saved at ``path``, ordered by cluster id. Raise ``FileNotFoundError`` if nothing was saved."""
    centroids_df = Table(spark, path).read().select("cluster", "centroid")
    _validate_component_count(centroids_df.agg(F.sum(size("centroid"))).first()[0] or 0)
    return np.array(
        [centroid for _, centroid in sorted(centroids_df.collect())], np.int64
    )


def _validate_component_count(num_components: int) -> None:
    if num_components > MAX_COMPONENTS:
        raise ValueError(f"The centroids may have {MAX_COMPONENTS} components in all")


def _validate_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    _validate_component_count(centroids.size)
    if any(
        centroids.shape[1:] != (len(vector),)
        for (vector,) in vectors.select("vector").take(1)
    ):
        raise ValueError("The centroids must have as many components as the vectors")
    return centroids.astype(np.int64, casting="safe")


def _init_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    dims = [len(vector) for (vector,) in vectors.select("vector").take(1)]
    _validate_component_count(clusters * sum(dims))
    id_hash = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    sample_df = (
        vectors.select(id_hash.alias("draw"), "vector")
        .orderBy(asc_nulls_last("draw"), "vector")
        .limit(clusters)
    )
    rows = [row.vector for row in sample_df.collect()]
    return np.array(rows, np.int64).reshape(len(rows), sum(dims))


def _update_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    tree = broadcast_with_cloudpickle(vectors.sparkSession, VantageTree(centroids))
    num_clusters, dim = centroids.shape

    def sum_by_cluster(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra last column holds each cluster's vector count.
        totals = np.zeros((num_clusters, dim + 1), object)
        for batch in batches:
            matrix = _to_matrix(batch["vector"])
            cluster, distance, _ = tree.value.nearest(matrix)
            order = np.argsort(cluster)
            starts = run_starts(cluster[order])
            padded = np.pad(matrix[order], ((0, 0), (0, 1)), constant_values=1).astype(
                distance.dtype, copy=False
            )
            totals[cluster[order[starts]]] += np.add.reduceat(padded, starts)
        (nonempty,) = totals[:, dim].nonzero()
        exact_totals = pa.array(totals[nonempty].ravel().tolist(), pa.decimal128(38))
        yield pa.record_batch(
            {
                "cluster": nonempty,
                "totals": list_array(np.full(len(nonempty), dim + 1), exact_totals),
            }
        )

    partial_df = vectors.select("vector").mapInArrow(
        sum_by_cluster, f"cluster long, totals array<{_EXACT_SUM_TYPE}>"
    )
    by_axis = partial_df.select(
        "cluster", posexplode("totals").alias("axis", "total")
    ).groupBy("cluster", "axis")
    cluster, axis, total = by_axis.sum("total").toArrow().columns
    tree.unpersist()
    totals = np.zeros((num_clusters, dim + 1), object)
    totals[cluster.to_numpy(), axis.to_numpy()] = np.array(
        list(map(int, total.to_pylist())), object
    )
    sums, sizes = totals[:, :dim], totals[:, dim:]
    return np.where(sizes > 0, sums // np.maximum(sizes, 1), centroids).astype(np.int64)


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
