import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from chargeatlas.learning import equipment
from chargeatlas.learning.segments import segment_cities
from chargeatlas.learning.trends import fit_adoption_density_trend
from chargeatlas.models.queries import stations_by_city, stg_stations
from tests.support import assert_rows, make_df, collect_rows, run_statement

_IS_HOLDOUT = "station_id % 5 = 0"
_CITY_SCHEMA = (
    "state string, city string, total_stations long, stations_with_dc_fast long,"
    " total_level2_ports long"
)


@pytest.fixture
def stations(spark, data_dir):
    return stg_stations(spark, data_dir)


def test_port_imputation_beats_mean_baseline_without_holdout_leakage(stations):
    predictions = equipment.impute_dc_ports(stations)
    pdf = predictions.rows.toPandas()
    train, holdout = (pdf[pdf.data_role == role] for role in ("train", "holdout"))
    rmse, baseline_rmse = (
        np.sqrt(((predicted - holdout.reported_ports) ** 2).mean())
        for predicted in (holdout.predicted_ports, train.reported_ports.mean())
    )
    assert len(holdout) >= 100
    assert rmse <= 0.8 * baseline_rmse
    assert predictions.quality == pytest.approx(
        {"holdout_rows": len(holdout), "rmse": rmse, "train_mean_rmse": baseline_rmse}
    )

    inflated_ports = expr(f"dc_fast_ports * if({_IS_HOLDOUT}, 9, 1)")
    perturbed_df = stations.withColumn("dc_fast_ports", inflated_ports)
    rerun_df = equipment.impute_dc_ports(perturbed_df.repartition(3)).rows
    columns = ("station_id", "predicted_ports")
    assert collect_rows(rerun_df, *columns) == collect_rows(predictions.rows, *columns)


def test_dc_fast_scores_meet_auc_threshold_without_holdout_leakage(stations):
    predictions = equipment.predict_dc_fast(stations)
    holdout = predictions.rows.where("data_role = 'holdout'").toPandas()
    pos_scores, neg_scores = (
        holdout.dc_fast_score[holdout.has_dc_fast == v].to_numpy()
        for v in (True, False)
    )
    auc = (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2
    assert auc >= 0.85
    assert predictions.quality["auc"] == pytest.approx(auc)

    perturbed_df = stations.withColumn(
        "has_dc_fast", expr(f"has_dc_fast != ({_IS_HOLDOUT})")
    )
    rerun_df = equipment.predict_dc_fast(perturbed_df.repartition(3)).rows
    columns = ("station_id", "dc_fast_score")
    assert collect_rows(rerun_df, *columns) == collect_rows(predictions.rows, *columns)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_every_station_with_an_id_gets_a_valid_prediction(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows_with_id = [
        row
        for row in run_statement("stg_stations", folder)
        if row["station_id"] is not None
    ]
    roles = {
        row["station_id"]: "train" if row["station_id"] % 5 else "holdout"
        for row in rows_with_id
    }

    scores = equipment.predict_dc_fast(stg_stations(spark, folder)).rows
    valid_df = scores.where("dc_fast_score BETWEEN 0 AND 1").select(
        "station_id", "data_role"
    )
    assert_rows(valid_df, roles.items())

    ports = equipment.impute_dc_ports(stg_stations(spark, folder)).rows
    valid_df = ports.where("predicted_ports BETWEEN 1 AND 100").select(
        "station_id", "data_role"
    )
    expected = [
        (
            row["station_id"],
            roles[row["station_id"]] if row["dc_fast_ports"] > 0 else "impute",
        )
        for row in rows_with_id
        if row["has_dc_fast"] or row["dc_fast_ports"] > 0
    ]
    assert_rows(valid_df, expected)


def test_predictions_are_constant_for_empty_or_single_class_training_data(stations):
    ports = equipment.impute_dc_ports(stations.where(_IS_HOLDOUT)).rows
    assert set(collect_rows(ports, "predicted_ports")) == {(1.0,)}
    scores = equipment.predict_dc_fast(
        stations.where(f"{_IS_HOLDOUT} OR has_dc_fast")
    ).rows
    assert set(collect_rows(scores, "dc_fast_score")) == {(1.0,)}


def test_uses_features_that_occur_in_only_one_station(spark, stations):
    sample = [
        {"station_id": 1, "has_dc_fast": True, "dc_fast_ports": 2},
        {"station_id": 2, "has_dc_fast": False, "dc_fast_ports": 6},
    ]
    sample = make_df(spark, stations.schema.toNullable(), sample)
    assert collect_rows(equipment.impute_dc_ports(sample).rows, "predicted_ports") == [
        (4.0,),
        (4.0,),
    ]
    scores = dict(
        collect_rows(
            equipment.predict_dc_fast(sample).rows, "station_id", "dc_fast_score"
        )
    )
    assert scores[1] > 0.5 > scores[2]


def test_models_handle_high_cardinality_operator_names(spark):
    stations = spark.range(60_000).selectExpr(
        "id AS station_id",
        "id div 20 AS operator",
        "concat('Operator', operator, ' Plaza') AS station_name",
        "'AA' AS state",
        "0 AS level1_ports",
        "0 AS level2_ports",
        "hash(operator) % 2 = 0 AS has_dc_fast",
    )
    predictions = equipment.predict_dc_fast(
        stations.withColumn("dc_fast_ports", lit(0))
    )
    assert predictions.quality["auc"] >= 0.85
    ports = expr("1L + pmod(hash(operator, 1), 12)")
    metrics = equipment.impute_dc_ports(
        stations.withColumn("dc_fast_ports", ports)
    ).quality
    assert metrics["rmse"] <= 0.8 * metrics["train_mean_rmse"]


def test_segments_are_compact_and_deterministic(spark, data_dir):
    by_city = stations_by_city(spark, data_dir)
    result = segment_cities(by_city)
    cities = result.toPandas()
    features = cities[["log_stations", "dc_fast_share", "l2_per_station"]]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(cities.segment).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(2)
    assigned_distances = distances[np.arange(len(cities)), cities.segment - 1]

    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert centroids.log_stations.idxmax() == 5
    assert (assigned_distances <= distances.min(1)).mean() >= 0.9
    assert assigned_distances.sum() <= 0.55 * (scaled.to_numpy() ** 2).sum()
    assert collect_rows(segment_cities(by_city.repartition(7))) == collect_rows(result)


@pytest.mark.parametrize(
    ("sizes", "segments"),
    [([], []), ([3], [1]), ([3, 3, 3], [1, 1, 1]), ([9, 2, 9], [2, 1, 2])],
)
def test_segmentation_with_fewer_cities_than_clusters(spark, sizes, segments):
    cities = [("AA", f"CITY {n}", size, 0, size) for n, size in enumerate(sizes)]
    unnamed = [("AA", "", 1, 1, 1), ("AA", None, 1, 1, 1)]
    result = collect_rows(
        segment_cities(make_df(spark, _CITY_SCHEMA, cities + unnamed)),
        "city",
        "segment",
    )
    assert [segment for _, segment in result] == segments


@pytest.mark.parametrize(
    ("points", "fit"),
    [
        ([(0.1, 1.0), (0.1, 2.0), (0.1, 4.0)], (None, None, None)),
        ([(1.0, 0.1), (2.0, 0.1), (4.0, 0.1)], (0.0, None, False)),
        ([(1.0, 0.3), (2.0, 0.6), (3.0, 0.9)], (0.3, 1.0, False)),
    ],
)
def test_degenerate_trends(spark, points, fit):
    states = make_df(
        spark, "ev_adoption_rate double, stations_per_100k double, state string", points
    )
    trend = fit_adoption_density_trend(states)
    assert_rows(trend.select("slope", "r_squared", "underserved"), [fit] * 3)
