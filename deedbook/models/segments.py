"""Cluster outcodes into market segments using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop, struct

from deedbook.functions.keys import has_usable_outcode
from deedbook.sources.scratch import materialise

FEATURES = {
    # Sum as decimals so that identical markets get identical features regardless of row order.
    "mean_log_price": "double(avg(CAST(ln(price) AS DECIMAL(18, 15))))",
    "flat_share": "count_if(ptype = 'F') / count(*)",
    "detached_share": "count_if(ptype = 'D') / count(*)",
    "new_build_share": "count_if(old_new = 'Y') / count(*)",
}

_MAX_ITERATIONS = 500

Point = list[float]


def _with_scaled_features(markets: DataFrame) -> DataFrame:
    """Add `point`, the features scaled to unit variance. Constant features are set to 0."""
    stddevs = markets.agg(*(stddev_pop(name) for name in FEATURES)).first()
    scaled = [
        col(name) / stddev if (stddev or 0) > 1e-12 else lit(0.0)
        for name, stddev in zip(FEATURES, stddevs)
    ]
    return markets.withColumn("point", array(*scaled))


def _assign_clusters(points: DataFrame, centroids: list[Point]) -> DataFrame:
    """Add the 1-based `segment_no` of the nearest centroid and the squared `distance` to it."""
    candidates = []
    for segment_no, centroid in enumerate(centroids, start=1):
        distance = " + ".join(
            f"pow(point[{n}] - {value!r}D, 2)" for n, value in enumerate(centroid)
        )
        candidates.append(f"struct({distance} AS distance, {segment_no} AS segment_no)")
    nearest = F.expr(f"array_min(array({', '.join(candidates)}))")
    return points.withColumn("nearest", nearest).select(*points.columns, "nearest.*")


def _refine_centroids(points: DataFrame, centroids: list[Point], k: int) -> list[Point]:
    """Run Lloyd's algorithm until `k` centroids converge, and return them by ascending price.

    MLlib may stop early or leave a cluster empty. Empty clusters are reseeded at the farthest point.
    """
    mean = array(*(avg(col("point")[n]) for n in range(len(FEATURES))))
    for _ in range(_MAX_ITERATIONS):
        segments = (
            _assign_clusters(points, centroids)
            .groupBy("segment_no")
            .agg(
                mean.alias("mean"), F.max(struct("distance", "point")).alias("farthest")
            )
            .collect()
        )
        max_shift = max(
            abs(a - b)
            for s in segments
            for a, b in zip(s.mean, centroids[s.segment_no - 1])
        )
        if len(segments) == k and max_shift < 1e-9:
            return sorted(centroids)
        centroids = [segment.mean for segment in segments]
        if len(centroids) < k:
            centroids.append(max(segment.farthest for segment in segments).point)
    raise RuntimeError(f"the segments did not settle in {_MAX_ITERATIONS} moves")


def segment_outcodes(sales: DataFrame, k: int = 5, min_sales: int = 10) -> DataFrame:
    """Cluster outcodes with at least `min_sales` sales into up to `k` segments, numbered by price."""
    markets = materialise(
        sales.filter(has_usable_outcode())
        .groupBy("outcode")
        .agg(
            count("*").alias("sale_count"),
            *(F.expr(expr).alias(name) for name, expr in FEATURES.items()),
        )
        .filter(col("sale_count") >= min_sales)
    )
    points = _with_scaled_features(markets)
    centroids = sorted(
        row.point for row in points.select("point").distinct().take(k + 1)
    )
    if not centroids:
        return markets.withColumn("segment_no", lit(1))
    if len(centroids) > k:
        vectors = points.select(array_to_vector(col("point")).alias("features"))
        model = KMeans(k=k, seed=1, maxIter=300, tol=1e-10).fit(vectors)
        centroids = _refine_centroids(
            points, [centroid.tolist() for centroid in model.clusterCenters()], k
        )
    return _assign_clusters(points, centroids).select(*markets.columns, "segment_no")
