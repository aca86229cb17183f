"""Models that predict a station's equipment from its name, which often includes operator and venue.

Stations whose ID is divisible by 5 form the holdout set used for evaluation.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    sqrt,
    std,
)

from chargeatlas.storage.scratch import materialize

logger = logging.getLogger(__name__)

_SPLIT_EXPR = "if(station_id % 5 = 0, 'holdout', 'train')"
# Size of the hashed feature space. Feature hashing avoids storing a vocabulary.
FEATURE_COUNT = 1 << 18
# L2 regularization strength, as an equivalent number of stations regardless of dataset size.
_PORT_PRIOR_STATIONS = 4.0
_FLAG_PRIOR_STATIONS = 2.0
_MAX_ITERATIONS = 20

# Round predictions to this many decimals to remove floating-point noise from summation order.
_DECIMALS = 6


@dataclass(frozen=True)
class Predictions:
    """Scored stations and the model's holdout metrics, which are None for an empty holdout."""

    rows: DataFrame
    quality: dict[str, float | None]


def _extract_terms(port_columns: Sequence[str]) -> Column:
    """Tokenize the full station name and add a log2 bucket term for each port count."""
    name_tokens = expr(
        r"regexp_extract_all(lower(coalesce(station_name, '')), r'[\p{L}\p{N}]+', 0)"
    )
    port_terms = [
        expr(f"concat('{c}=', int(log2(greatest({c}, 0) + 1D)))") for c in port_columns
    ]
    return array_union(name_tokens, array(*port_terms)).alias("terms")


def _with_features(stations_df: DataFrame, feature_count: int) -> DataFrame:
    """Hash ``terms`` into ``features`` and materialize the result for reuse across passes."""
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=feature_count
    )
    return materialize(hashing_tf.transform(stations_df).drop("terms"))


def _build_predictions(
    model_name: str, predictions_df: DataFrame, metrics_df: DataFrame
) -> Predictions:
    predictions = Predictions(predictions_df, metrics_df.first().asDict())
    logger.info("Holdout quality of the %s model: %s", model_name, predictions.quality)
    return predictions


def impute_dc_ports(
    stations_df: DataFrame, feature_count: int = FEATURE_COUNT
) -> Predictions:
    """Estimate the DC port count of every DC fast station using ridge regression.

    The model is trained on stations that report a positive count. Metrics include the holdout
    RMSE of the model and of a baseline that predicts the training mean.
    """
    dc_fast_df = stations_df.filter(
        "station_id IS NOT NULL AND (has_dc_fast OR dc_fast_ports > 0)"
    ).select(
        "station_id",
        "state",
        expr(f"if(dc_fast_ports > 0, {_SPLIT_EXPR}, 'impute') AS data_role"),
        expr("if(dc_fast_ports > 0, dc_fast_ports, NULL) AS reported_ports"),
        _extract_terms(["level1_ports", "level2_ports"]),
    )
    features_df = _with_features(dc_fast_df, feature_count)
    train_df = features_df.filter("data_role = 'train'")
    train_count, mean, stddev = train_df.agg(
        *[f("reported_ports") for f in (count, avg, std)]
    ).first()
    if not stddev:
        scored_df = features_df.withColumn("prediction", lit(mean or 1.0))
    else:
        ridge = LinearRegression(
            labelCol="reported_ports",
            regParam=_PORT_PRIOR_STATIONS * stddev / train_count,
            standardization=False,
            solver="l-bfgs",
            maxIter=_MAX_ITERATIONS,
        )
        scored_df = ridge.fit(train_df).transform(features_df)

    predicted_ports = F.round(greatest("prediction", lit(1.0)), _DECIMALS).alias(
        "predicted_ports"
    )
    predictions_df = scored_df.select(
        "station_id", "state", "data_role", "reported_ports", predicted_ports
    )

    def rmse(prediction: Column) -> Column:
        return sqrt(avg((prediction - col("reported_ports")) ** 2))

    metrics_df = predictions_df.filter("data_role = 'holdout'").agg(
        count("*").alias("holdout_rows"),
        rmse(col("predicted_ports")).alias("rmse"),
        rmse(lit(mean)).alias("train_mean_rmse"),
    )
    return _build_predictions("DC port", predictions_df, metrics_df)


def area_under_roc(df: DataFrame, score_column: str, label_column: str) -> DataFrame:
    """Return one row with the exact ROC ``auc``, or null unless both classes are present.

    Ties count as half. Rows are aggregated by score first, so the window only processes one
    row per distinct score.
    """
    score_counts_df = df.groupBy(score_column).agg(
        count_if(label_column).cast("double").alias("yes"),
        count_if(~col(label_column)).alias("no"),
    )
    negatives_below = F.sum("no").over(Window.orderBy(score_column)) - col("no") / 2
    return score_counts_df.withColumn("outranked", negatives_below).selectExpr(
        "try_divide(sum(yes * outranked), sum(yes) * sum(no)) AS auc"
    )


def predict_dc_fast(
    stations_df: DataFrame, feature_count: int = FEATURE_COUNT
) -> Predictions:
    """Predict the probability that each station offers DC fast charging, without connector data.

    A high score on an unflagged station suggests a missing or incorrect connector list.
    """
    labeled_df = stations_df.filter("station_id IS NOT NULL").select(
        "station_id",
        expr(f"{_SPLIT_EXPR} AS data_role"),
        "has_dc_fast",
        col("has_dc_fast").cast("double").alias("label"),
        _extract_terms(["level1_ports", "level2_ports", "dc_fast_ports"]),
    )
    features_df = _with_features(labeled_df, feature_count)
    train_df = features_df.filter("data_role = 'train'")
    train_count, positive_rate = train_df.agg(count("label"), avg("label")).first()
    if positive_rate in (None, 0, 1):
        scored_df = features_df.withColumn("score", lit(positive_rate or 0.0))
    else:
        classifier = LogisticRegression(
            regParam=_FLAG_PRIOR_STATIONS / train_count,
            standardization=False,
            maxIter=_MAX_ITERATIONS,
        )
        scored_df = classifier.fit(train_df).transform(features_df)
        scored_df = scored_df.withColumn("score", vector_to_array("probability")[1])

    score = F.round("score", _DECIMALS).alias("dc_fast_score")
    predictions_df = scored_df.select("station_id", "data_role", "has_dc_fast", score)
    holdout_df = predictions_df.filter("data_role = 'holdout'")
    return _build_predictions(
        "DC fast",
        predictions_df,
        area_under_roc(holdout_df, "dc_fast_score", "has_dc_fast"),
    )
