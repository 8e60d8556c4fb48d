"""Approximate nearest neighbour search over learners' subject and weekday profiles, avoiding a cross join."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    map_from_entries,
    pandas_udf,
    posexplode,
    row_number,
    sequence,
    sqrt,
    struct,
    transform,
    weekday,
    xxhash64,
)

from studypace.frames import get_shuffle_partitions
from studypace.functions.labels import category_rank
from studypace.functions.measures import total
from studypace.sources.workspace import materialize
from studypace.vocabulary import SUBJECTS

DIMENSIONS = 7 * len(SUBJECTS)
_CODE_BITS = 48
_NUM_LANDMARKS = 500
_ORDERINGS_PER_DOUBLING = 2


def study_profiles(activity: DataFrame) -> DataFrame:
    """Build each learner's ``profile``: an L2-normalized vector of hours per core subject and weekday."""
    core_activity = activity.where(
        (col("actual") > 0) & col("category").isin(*SUBJECTS)
    )
    feature_index = ((category_rank() - 1) * 7 + weekday("date")).alias("slot")
    learners = (
        core_activity.groupBy("learner_id", feature_index)
        .agg(total("actual").cast("double").alias("hours"))
        .groupBy("learner_id")
        .agg(
            map_from_entries(collect_list(struct("slot", "hours"))).alias("slots"),
            sqrt(F.sum(col("hours") * col("hours"))).alias("length"),
        )
    )
    indices = sequence(lit(0), lit(DIMENSIONS - 1))
    profile = transform(
        indices, lambda index: coalesce(col("slots")[index], lit(0.0)) / col("length")
    )
    return learners.select("learner_id", profile.alias("profile"))


def similar_learners(
    profiles: DataFrame, k: int = 5, block_size: int = 512, seed: int = 0
) -> DataFrame:
    """Find each learner's approximate ``k`` nearest neighbours, with exact cosine ``similarity`` and rank (``place``).

    Sorting by a random-projection LSH signature places similar profiles close together. Each of several such orderings
    is split into equal-sized blocks, and a block emits only the top ``k`` matches per learner, even when many profiles
    are identical. A single ordering separates true neighbours more often as the dataset grows, so the number of
    orderings scales logarithmically with the number of learners.
    """
    if block_size <= k:
        raise ValueError("A block must hold more learners than the peers asked for")
    profiles = materialize(profiles, "profiles")
    num_profiles = profiles.count()
    num_orderings = _ORDERINGS_PER_DOUBLING * max(
        1, (num_profiles // block_size).bit_length()
    )
    signatures = _lsh_signatures(profiles, num_orderings, seed)
    # Size partitions to hold several blocks each, so that none has too few candidate neighbours.
    num_partitions = max(
        1,
        min(
            get_shuffle_partitions(profiles),
            num_profiles * num_orderings // (4 * block_size),
        ),
    )
    sort_key = ("ordering", "code", xxhash64("ordering", "learner_id"))
    candidates = (
        profiles.select("*", posexplode(signatures).alias("ordering", "code"))
        .repartitionByRange(num_partitions, *sort_key)
        .sortWithinPartitions(*sort_key)
        .mapInPandas(
            _nearest_in_blocks(k, block_size),
            "learner_id bigint, peer_id bigint, similarity double",
        )
    )
    rank_window = Window.partitionBy("learner_id").orderBy(
        desc("similarity"), "peer_id"
    )
    return (
        candidates.repartition("learner_id")
        .groupBy("learner_id", "peer_id")
        .agg(F.max("similarity").alias("similarity"))
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= k)
    )


def _lsh_signatures(profiles: DataFrame, num_orderings: int, seed: int) -> Column:
    """Compute one LSH signature per ordering. Each bit records which side of a hyperplane the ``profile`` lies on.

    The hyperplanes are random linear combinations of sampled landmark profiles and pass through their centroid, so
    they split the data along the directions in which learners vary.
    """
    sampled_rows = profiles.orderBy(xxhash64("learner_id"), "learner_id").take(
        _NUM_LANDMARKS
    )
    landmarks = np.array(
        [row.profile for row in sampled_rows] or [np.zeros(DIMENSIONS)]
    )
    centroid = landmarks.mean(axis=0)
    planes = (landmarks - centroid).T @ np.random.default_rng(seed).standard_normal(
        (num_orderings, len(landmarks), _CODE_BITS)
    )
    bit_values = 1 << np.arange(_CODE_BITS)[::-1]

    @pandas_udf("array<bigint>")
    def compute_signatures(batch: pd.Series) -> pd.Series:
        centred = np.stack(batch) - centroid
        return pd.Series(
            list(
                np.column_stack(
                    [(centred @ plane > 0) @ bit_values for plane in planes]
                )
            )
        )

    return compute_signatures("profile")


def _nearest_in_blocks(
    k: int, block_size: int
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Build a ``mapInPandas`` function that finds each learner's top ``k`` peers per block of a sorted partition."""

    def find_top_k(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates("learner_id")
        ids = block["learner_id"].to_numpy()
        vectors = np.stack(block["profile"])
        similarity_matrix = vectors @ vectors.T
        np.fill_diagonal(similarity_matrix, -np.inf)
        block_k = min(k, len(ids) - 1)
        top_k = np.argpartition(-similarity_matrix, block_k, axis=1)[:, :block_k]
        scores = np.take_along_axis(similarity_matrix, top_k, axis=1).round(14).ravel()
        return pd.DataFrame(
            {
                "learner_id": ids.repeat(block_k),
                "peer_id": ids[top_k].ravel(),
                "similarity": scores,
            }
        )

    def search_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = None
        for batch in batches:
            buffer = pd.concat([buffer, batch], ignore_index=True)
            # Merge the remainder into the last block to avoid a block that is too small to search.
            while len(buffer) >= 2 * block_size:
                yield find_top_k(buffer.iloc[:block_size])
                buffer = buffer.iloc[block_size:]
        if buffer is not None:
            yield find_top_k(buffer)

    return search_partition
