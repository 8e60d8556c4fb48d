"""Clustering of learners by their day-of-week study pattern."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    broadcast,
    col,
    dayofmonth,
    lit,
    sqrt,
    weekday,
    when,
)

from studypace.functions.dates import day_bitmask, month_index
from studypace.functions.measures import HOURS_PER_DAY, safe_divide, total
from studypace.sources.workspace import materialize

_WEEKDAYS = range(7)


def weekday_shares(activity: DataFrame, min_days: int = 14) -> DataFrame:
    """Compute Monday-to-Sunday ``shares`` of valid hours for each learner with at least ``min_days`` study days."""
    # Daily hours fit in a low-precision decimal, which Spark sums as longs.
    hours = [
        total(when(weekday("date") == day, col("actual").cast("decimal(8,4)")))
        for day in _WEEKDAYS
    ]
    months = (
        activity.filter((col("actual") > 0) & (col("actual") <= HOURS_PER_DAY))
        .groupBy("learner_id", month_index("date"))
        .agg(
            bit_count(day_bitmask(dayofmonth("date"))).alias("days"),
            array(*hours).alias("hours"),
        )
    )
    weekday_totals = [F.sum(col("hours")[day]) for day in _WEEKDAYS]
    total_hours = sum(weekday_totals)
    shares = array(
        *(safe_divide(weekday_total, total_hours) for weekday_total in weekday_totals)
    )
    learners = months.groupBy("learner_id").agg(
        F.sum("days").alias("days"), shares.alias("shares")
    )
    return learners.filter(col("days") >= min_days).drop("days")


def study_rhythm_clusters(
    activity: DataFrame, num_clusters: int = 4, num_restarts: int = 3
) -> DataFrame:
    """Return each learner's weekday ``shares``, k-means ``cluster`` and ``distance`` from the cluster centroid.

    K-means can converge to a poor local optimum, so the lowest-cost model of several seeded runs is used. It requires
    at least two distinct points; otherwise all learners are assigned to cluster 0.
    """
    shares = materialize(weekday_shares(activity), "weekday-shares")
    if shares.agg(F.min("shares").eqNullSafe(F.max("shares"))).first()[0]:
        return shares.withColumns({"cluster": lit(0), "distance": lit(0.0)})
    shares = shares.withColumn("features", array_to_vector("shares"))
    kmeans = KMeans(predictionCol="cluster", k=num_clusters, maxIter=50, tol=1e-4)
    models = [kmeans.setSeed(seed).fit(shares) for seed in range(num_restarts)]
    if all(len(model.clusterCenters()) < num_clusters for model in models):
        # Each initialization step samples points far from the current centres, so the default two can miss a close one.
        models.append(kmeans.setInitSteps(2 * num_clusters).fit(shares))
    assigned = min(models, key=lambda model: model.summary.trainingCost).transform(
        shares
    )
    means = assigned.groupBy("cluster").agg(
        array(*(avg(col("shares")[day]) for day in _WEEKDAYS)).alias("mean")
    )
    distance = sqrt(
        sum((col("shares")[day] - col("mean")[day]) ** 2 for day in _WEEKDAYS)
    )
    joined = assigned.join(broadcast(means), "cluster")
    return joined.select("learner_id", "shares", "cluster", distance.alias("distance"))
