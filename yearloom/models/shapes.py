"""Cluster labels by the shape of their trend, independent of magnitude."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearloom.frames import has_rows, create_small_df
from yearloom.functions.numbers import row_mean
from yearloom.functions.once import add_columns_once
from yearloom.models.levels import compute_row_levels
from yearloom.sources.sheets import Sheet
from yearloom.sources.storage import materialize, scratch_folder


def compute_trend_shapes(sheet: Sheet) -> DataFrame:
    """Return each label's mean level per year, centered on its average across years.

    Only labels with counts in every year are included.
    """
    year_cols = sheet.year_names
    by_label = compute_row_levels(sheet).filter(F.col("label") != "").groupBy("label")
    means = by_label.agg(*(F.avg(name).alias(name) for name in year_cols)).dropna()
    centered = {name: F.col(name) - F.col("average") for name in year_cols}
    return (
        add_columns_once(means, average=row_mean(year_cols))
        .withColumns(centered)
        .drop("average")
    )


def cluster_shapes(sheet: Sheet, clusters: int = 5, seed: int = 0) -> DataFrame:
    """Cluster trend shapes with k-means; return ``label, cluster_no, distance`` to the centroid."""
    with scratch_folder(sheet.frame.sparkSession) as scratch_dir:
        shapes = materialize(compute_trend_shapes(sheet), scratch_dir)
        return materialize(_run_kmeans(shapes, sheet.year_names, clusters, seed))


def _run_kmeans(
    shapes: DataFrame, year_cols: list[str], clusters: int, seed: int
) -> DataFrame:
    if not has_rows(shapes):
        return create_small_df(
            shapes.sparkSession, [], "label string, cluster_no int, distance double"
        )
    features_df = shapes.withColumn("features", array_to_vector(F.array(*year_cols)))
    kmeans = KMeans(
        k=clusters, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster_no"
    )
    predictions = kmeans.fit(features_df).transform(features_df)

    # The fitted centroids lag one iteration behind the final assignment, so recompute them.
    centroids = dict(
        predictions.groupBy("cluster_no").agg(F.array(*map(F.avg, year_cols))).collect()
    )
    centroid_map = F.map_from_arrays(
        F.lit(list(centroids)), F.lit(list(centroids.values()))
    )
    with_centroid = predictions.withColumn("centre", centroid_map[F.col("cluster_no")])
    squared_distance = sum(
        (F.col(name) - F.get("centre", index)) ** 2
        for index, name in enumerate(year_cols)
    )
    return with_centroid.select(
        "label", "cluster_no", F.sqrt(squared_distance).alias("distance")
    )
