"""Segment visits by clustering checks on their mix of product types."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import aliased_columns
from tillroll.scale.parallel import run_concurrently
from tillroll.scale.scratch import checkpointed, staged
from tillroll.vocabulary import PRODUCT_TYPES

# K-means can converge to a poor local optimum, so it runs once with each of these seeds.
SEEDS = (1, 2, 3)

MIXES_PER_TASK = 200_000


def segment_checks(checks: DataFrame, segments: int = 6) -> DataFrame:
    """Return ``(check_id, mix, segment)`` for each check with a positive count of any product type.

    There are far fewer distinct mixes than checks, so k-means runs on those, weighted by count.
    They are repartitioned and sorted by value first, so the result is independent of the input
    partitioning.
    """
    counts = [f"greatest({name}, 0D)" for name in PRODUCT_TYPES]
    shares = ", ".join(f"{count} / units" for count in counts)
    mixes = staged(
        checks.selectExpr("*", f"{' + '.join(counts)} AS units")
        .filter("units > 0")
        .selectExpr("check_id", f"array({shares}) AS mix")
    )
    distinct_mixes = checkpointed(mixes.groupBy("mix").count())
    distinct_count = distinct_mixes.count()
    if distinct_count < 2:
        return mixes.selectExpr("*", "0 AS segment")

    features = array_to_vector(F.col("mix"))
    partitioned = distinct_mixes.repartition(
        distinct_count // MIXES_PER_TASK + 1, "mix"
    )
    points = checkpointed(partitioned.sortWithinPartitions("mix")).withColumn(
        "features", features
    )
    k = min(segments, distinct_count)
    kmeans = partial(
        KMeans, k=k, initSteps=k, weightCol="count", predictionCol="segment", tol=1e-3
    )
    fit_tasks = [partial(kmeans(seed=seed, maxIter=100).fit, points) for seed in SEEDS]
    models = run_concurrently(checks.sparkSession, fit_tasks)
    # Round off floating-point noise in the cost, so equivalent solutions resolve to the first seed.
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
    )
    return best_model.transform(mixes.withColumn("features", features)).drop("features")


def segment_centres(segmented: DataFrame) -> DataFrame:
    """Return each segment's check count and mean share of every product type."""
    means = {name: f"avg(mix[{index}])" for index, name in enumerate(PRODUCT_TYPES)}
    return segmented.groupBy("segment").agg(
        *aliased_columns(check_count="count(*)", **means)
    )
