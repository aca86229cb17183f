"""Tests for building, checking and publishing models, individually and in scheduled pipelines."""

import json
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest

from chargeatlas import schemas
from chargeatlas.models.checks import ModelCheckError, check_models
from chargeatlas.models.graph import MARTS, resolve_dependencies
from chargeatlas.plans import chains, queries
from chargeatlas.plans.ingest import bootstrap_warehouse
from chargeatlas.plans.transform import build_models
from chargeatlas.storage.warehouse import ANALYTICS, CURATED, Warehouse
from tests import by_hand
from tests.support import (
    SimulatedCrash,
    assert_matches_statement,
    assert_rows,
    make_df,
    collect_rows,
    stopping_at,
    read_table_rows,
    write_tables,
)

_REFERENCE_LOADERS = {
    "ev_stations": by_hand.stations_after_load,
    "ev_registrations": by_hand.registrations_after_load,
    "census_population": by_hand.population_after_load,
}


@pytest.fixture
def after_loading(tmp_path_factory):
    """Return a factory that writes the raw tables expected after loading the named tables."""

    def make_expected_dir(data_dir, *names, from_empty=False):
        tables = {name: read_table_rows(data_dir, name) for name in schemas.RAW_TABLES}
        for name in names:
            tables[name] = _REFERENCE_LOADERS[name](
                data_dir, [] if from_empty else tables[name]
            )
        return write_tables(tmp_path_factory.mktemp("loaded"), **tables)

    return make_expected_dir


@pytest.fixture
def site(tmp_path):
    return str(tmp_path / "site")


def published(site):
    return {path.name: json.loads(path.read_text()) for path in Path(site).iterdir()}


def file_identities(site):
    stats = {path.name: path.stat() for path in Path(site).iterdir()}
    return {name: (stat.st_ino, stat.st_mtime_ns) for name, stat in stats.items()}


def test_dependencies_resolve_in_topological_order():
    assert resolve_dependencies(["ev_density"]) == [
        "stg_stations",
        "stg_population",
        "stations_by_state",
        "ev_density",
    ]
    with pytest.raises(ValueError, match="no_such_model"):
        resolve_dependencies(["no_such_model"])


def test_selected_models_are_published_as_views_and_tables(
    spark, warehouse, awkward_dir
):
    built = build_models(
        bootstrap_warehouse(warehouse, awkward_dir), ["stations_by_city"]
    )
    assert collect_rows(built, "model") == [("stations_by_city",), ("stg_stations",)]
    assert (
        spark.catalog.getTable(warehouse.name(CURATED, "stg_stations")).tableType
        == "VIEW"
    )
    assert not spark.catalog.tableExists(warehouse.name(ANALYTICS, "stations_by_state"))
    assert_matches_statement(
        warehouse.read(CURATED, "stg_stations"), "stg_stations", awkward_dir
    )


def test_mart_builds_in_new_catalog_without_rebuilding_inputs(
    spark, warehouse, awkward_dir
):
    build_models(bootstrap_warehouse(warehouse, awkward_dir), ["stations_by_state"])
    upstream_version = warehouse.table(ANALYTICS, "stations_by_state").current()

    reopened = Warehouse(spark, warehouse.root, f"{warehouse.prefix}_again").create()
    build_models(reopened, ["ev_density"], rebuild_inputs=False)
    assert reopened.table(ANALYTICS, "stations_by_state").current() == upstream_version
    assert_matches_statement(
        reopened.read(ANALYTICS, "ev_density"), "ev_density", awkward_dir
    )


@pytest.mark.parametrize(
    ("broken", "complaint"),
    [
        (("ev_density", 10, 1), "repeats 1 of its keys"),
        (("stations_by_city", 9, 0), "totals differ"),
        (("stations_over_time", 11, 0), "more stations"),
    ],
)
def test_model_checks(spark, broken, complaint):
    schema = "model string, station_total long, repeated_keys long"
    valid_rows = [
        ("stg_stations", 10, 0),
        ("stations_by_region", 8, 0),
        ("stg_population", None, 0),
    ]
    check_models(make_df(spark, schema, valid_rows))
    with pytest.raises(ModelCheckError, match=complaint):
        check_models(make_df(spark, schema, [*valid_rows, broken]))


def test_failed_model_check_blocks_export(warehouse, awkward_dir, site, monkeypatch):
    original = MARTS["stations_by_city"]
    lossy = replace(
        original, function=lambda stations: original.function(stations.dropna())
    )
    monkeypatch.setitem(MARTS, "stations_by_city", lossy)
    with pytest.raises(ModelCheckError):
        chains.first_load(warehouse, awkward_dir, site)
    assert not Path(site).exists()


def test_duplicate_keys_in_published_view_block_export(
    warehouse, awkward_dir, site, monkeypatch
):
    publish = warehouse.publish_view

    def publish_with_duplicates(layer, view, query):
        publish(
            layer,
            view,
            f"({query}) UNION ALL ({query})" if view == "stg_stations" else query,
        )

    monkeypatch.setattr(warehouse, "publish_view", publish_with_duplicates)
    with pytest.raises(ModelCheckError, match="stg_stations repeats"):
        chains.first_load(warehouse, awkward_dir, site)
    assert not Path(site).exists()


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_exported_json_fields_match_reference(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    expected = [
        (
            name,
            record_number,
            field,
            *((None, value) if isinstance(value, str) else (value, None)),
        )
        for name, content in by_hand.expected_dashboard_files(input_dir).items()
        for record_number, record in enumerate(
            [content] if name == "kpis.json" else content, 1
        )
        for field, value in record.items()
    ]
    assert_rows(queries.export_dashboard_json(spark, input_dir), expected)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_only_changed_files_are_republished(spark, request, after_loading, tables):
    input_dir = request.getfixturevalue(tables)
    expected, previous = [], {}
    for run, raw_dir in enumerate(
        [input_dir, input_dir, after_loading(input_dir, "ev_registrations")], 1
    ):
        for name, content in by_hand.expected_dashboard_files(raw_dir).items():
            records = Counter(
                map(json.dumps, [content] if name == "kpis.json" else content)
            )
            old_records = previous.get(name, Counter())
            changes = (records - old_records).total(), (old_records - records).total()
            expected.append(
                (run, name, records.total(), *changes, previous.get(name) != records)
            )
            previous[name] = records
    assert_rows(queries.publish_changed_exports(spark, input_dir), expected)


@pytest.mark.parametrize(
    ("query", "mart", "loaded"),
    [
        (
            queries.first_load_end_to_end,
            "adoption_vs_infrastructure",
            [*_REFERENCE_LOADERS],
        ),
        (queries.daily_refresh_end_to_end, "stations_by_city", ["ev_stations"]),
        (
            queries.annual_refresh_end_to_end,
            "stations_by_region",
            [*_REFERENCE_LOADERS][1:],
        ),
    ],
)
def test_pipelines_build_marts_from_loaded_data(
    spark, data_dir, after_loading, query, mart, loaded
):
    raw_dir = after_loading(
        data_dir, *loaded, from_empty=query is queries.first_load_end_to_end
    )
    assert_matches_statement(query(spark, data_dir), mart, raw_dir)


def test_first_load_can_be_retried_after_crash(
    warehouse, awkward_dir, site, after_loading
):
    with stopping_at(chains, "build_models"), pytest.raises(SimulatedCrash):
        chains.first_load(warehouse, awkward_dir, site)
    chains.first_load(warehouse, awkward_dir, site)

    raw_dir = after_loading(awkward_dir, *_REFERENCE_LOADERS, from_empty=True)
    assert published(site) == by_hand.expected_dashboard_files(raw_dir)
    assert_rows(
        warehouse.registrations.read(), read_table_rows(raw_dir, "ev_registrations")
    )
    assert not chains.daily_refresh(warehouse, awkward_dir, site)


@pytest.mark.parametrize("step", ["build_models", "publish_changes"])
def test_daily_refresh_resumes_after_crash(
    warehouse, awkward_dir, site, after_loading, step
):
    bootstrap_warehouse(warehouse, awkward_dir)
    with stopping_at(chains, step), pytest.raises(SimulatedCrash):
        chains.daily_refresh(warehouse, awkward_dir, site)
    loaded_version = warehouse.stations.current()

    assert chains.daily_refresh(warehouse, awkward_dir, site)
    assert warehouse.stations.current() == loaded_version
    assert published(site) == by_hand.expected_dashboard_files(
        after_loading(awkward_dir, "ev_stations")
    )
    assert not chains.daily_refresh(warehouse, awkward_dir, site)


def test_daily_refresh_is_noop_without_new_data(
    warehouse, awkward_dir, empty_dir, site
):
    bootstrap_warehouse(warehouse, awkward_dir, ["ev_stations"])
    assert not chains.daily_refresh(warehouse, empty_dir, site)
    assert warehouse.table(ANALYTICS, "stations_by_state").current() is None
    assert not Path(site).exists()


def test_annual_refresh_rerun_does_not_rewrite_files(
    warehouse, awkward_dir, site, after_loading
):
    chains.annual_refresh(
        bootstrap_warehouse(warehouse, awkward_dir), awkward_dir, site
    )
    identities = file_identities(site)
    chains.annual_refresh(warehouse, awkward_dir, site)
    assert file_identities(site) == identities
    raw_dir = after_loading(awkward_dir, "ev_registrations", "census_population")
    assert published(site) == by_hand.expected_dashboard_files(raw_dir)
