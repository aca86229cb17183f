"""K-means segmentation of cities by network size, DC fast share and ports per station."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_set,
    get,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from chargeatlas.session import run_together
from chargeatlas.storage.scratch import checkpoint, materialize

_FEATURES = {
    "log_stations": "ln(total_stations)",
    "dc_fast_share": "stations_with_dc_fast / total_stations",
    "l2_per_station": "total_level2_ports / total_stations",
}

_PROFILES_PER_TASK = 200_000

# K-means can converge to a poor local optimum, so try several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def _standardize_features(cities_df: DataFrame) -> tuple[Column, int]:
    """Return the z-scored feature vector and the number of distinct feature profiles."""
    # Cast to single precision to drop floating-point noise that varies with row order.
    stat_exprs = [
        f"array(float(avg({name})), float(stddev_pop({name})))" for name in _FEATURES
    ]
    profile_count, *feature_stats = cities_df.selectExpr(
        f"count(DISTINCT {', '.join(_FEATURES)})", *stat_exprs
    ).first()
    scaled_features = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(_FEATURES, feature_stats, strict=True)
    ]
    return array_to_vector(array(*scaled_features)), profile_count


def _fit_best_model(profiles_df: DataFrame, num_segments: int) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, weightCol="count", seed=seed, maxIter=50, tol=0.01
        ).fit(profiles_df)

    models = run_together(
        profiles_df.sparkSession, [partial(fit, seed) for seed in _SEEDS]
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def segment_cities(city_measures_df: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each named city with its features and segment, numbered by increasing network size.

    The model is fitted on distinct feature profiles, weighted by city count. Profiles are
    partitioned and sorted by value because k-means initialization depends on row position.
    This keeps the segments deterministic regardless of input partitioning.
    """
    feature_exprs = [
        f"{expression} AS {name}" for name, expression in _FEATURES.items()
    ]
    cities_df = materialize(
        city_measures_df.filter("city != ''").selectExpr(
            "state", "city", *feature_exprs
        )
    )
    feature_vector, profile_count = _standardize_features(cities_df)
    if profile_count <= num_segments:
        profile = struct(*_FEATURES)
        sorted_profiles = cities_df.agg(sort_array(collect_set(profile))).scalar()
        return cities_df.withColumn(
            "segment", array_position(sorted_profiles, profile).cast("int")
        )

    profiles_df = checkpoint(
        cities_df.groupBy(*_FEATURES)
        .count()
        .repartition(1 + profile_count // _PROFILES_PER_TASK, xxhash64(*_FEATURES))
        .sortWithinPartitions(*_FEATURES)
        .withColumn("features", feature_vector)
    )
    model = _fit_best_model(profiles_df, num_segments)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_by_cluster = lit(
        [1 + sorted(centroids).index(centroid) for centroid in centroids]
    )
    return model.transform(cities_df.withColumn("features", feature_vector)).select(
        *cities_df.columns, get(segment_by_cluster, "prediction").alias("segment")
    )
