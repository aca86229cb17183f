import json
import os
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import asc, asc_nulls_last, desc, raise_error, rand, when

from chargeatlas.plans.ingest import bootstrap_warehouse
from chargeatlas.session import session_settings
from chargeatlas.storage import json_files, scratch
from chargeatlas.storage.files import Folder
from chargeatlas.storage.warehouse import CURATED, RAW, Warehouse
from tests.support import at, make_df, collect_rows, read_table_rows


def with_failing_column(rows, column):
    error_expr = when(rand() < 2, raise_error("made-up failure"))
    return rows.withColumn(column, error_expr.cast("long"))


def test_table_can_be_overwritten_with_data_derived_from_itself(spark, warehouse):
    table = warehouse.table(CURATED, "numbers")
    table.replace(spark.range(2))
    previous_df = table.read()
    table.replace(previous_df.selectExpr("id + 10 AS id"), label="second")
    assert collect_rows(warehouse.read(CURATED, "numbers")) == [(10,), (11,)]
    assert collect_rows(previous_df) == [(0,), (1,)]
    assert table.current().label == "second"
    assert [Path(version_dir).name for version_dir in table.superseded()] == ["v000001"]


def test_failed_overwrite_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table(CURATED, "numbers")
    table.replace(spark.range(2), label="good")
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(with_failing_column(spark.range(5), "id"), label="bad")
    assert (table.current().label, collect_rows(table.read())) == ("good", [(0,), (1,)])
    table.replace(spark.range(1))
    assert collect_rows(table.read()) == [(0,)]


def test_overwrite_allows_schema_change(spark, warehouse):
    table = warehouse.table(CURATED, "numbers")
    table.replace(spark.range(1))
    table.replace(spark.range(1).selectExpr("id", "'new' AS note"))
    assert collect_rows(table.read()) == [(0, "new")]


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(LookupError):
        warehouse.table(CURATED, "absent").read()


def test_overwrites_only_partitions_present_in_input(spark, warehouse):
    table = warehouse.population

    def make_population_df(population, *years):
        return make_df(
            spark,
            table.schema,
            [("01", "A", year, population, at(1)) for year in years],
        )

    table.replace_partitions(make_population_df(1, 2020, 2021, 2022, None))
    table.replace_partitions(make_population_df(2, 2021))
    table.empty_partition(2022)
    table.empty_partition(1990)
    with pytest.raises(Exception, match="made-up failure"):
        table.replace_partitions(
            with_failing_column(
                make_population_df(3, 2020).repartition(2), "population"
            )
        )
    assert collect_rows(table.read(), "year", "population") == [
        (2020, 1),
        (2021, 2),
        (None, 1),
    ]


def test_existing_data_is_readable_under_new_catalog_prefix(spark, warehouse):
    warehouse.population.replace_partitions(
        make_df(spark, warehouse.population.schema, [{"year": 2020}, {"population": 5}])
    )
    warehouse.stations.replace(
        make_df(spark, warehouse.stations.read().schema, [{"station_id": 7}])
    )
    warehouse.table(CURATED, "numbers").replace(spark.range(1))

    reopened = Warehouse(
        spark, warehouse.root, prefix=f"{warehouse.prefix}_again"
    ).create()
    assert collect_rows(reopened.population.read(), "year", "population") == [
        (2020, None),
        (None, 5),
    ]
    assert collect_rows(reopened.read(RAW, "ev_stations"), "station_id") == [(7,)]
    assert collect_rows(reopened.table(CURATED, "numbers").read()) == [(0,)]


def test_root_path_supports_spaces_and_quotes(spark, tmp_path):
    table = (
        Warehouse(spark, str(tmp_path / "team's data"))
        .create()
        .table(CURATED, "numbers")
    )
    table.replace(spark.range(1))
    table.replace(spark.range(2))
    assert table.read().count() == 2


def test_relative_paths_resolve_against_working_directory(spark, tmp_path, awkward_dir):
    warehouse = Warehouse(spark, os.path.relpath(tmp_path)).create()
    bootstrap_warehouse(warehouse, os.path.relpath(awkward_dir))
    warehouse.table(CURATED, "numbers").replace(spark.range(2))
    assert warehouse.read(CURATED, "numbers").count() == 2
    assert warehouse.stations.read().count() == len(
        read_table_rows(awkward_dir, "ev_stations")
    )
    assert (tmp_path / RAW / "census_population" / "year=2020").is_dir()


def test_rejects_prefix_used_by_another_warehouse(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="another prefix"):
        Warehouse(spark, str(tmp_path / "other"), warehouse.prefix).create()


@pytest.fixture(params=[True, False], ids=["storage joins", "task joins"])
def either_storage(request, monkeypatch):
    """Run a test with and without filesystem support for concatenating files."""
    monkeypatch.setattr(Folder, "can_join_files", lambda _: request.param)
    if not request.param:
        monkeypatch.delattr(Folder, "join_files")


@pytest.mark.usefixtures("either_storage")
def test_json_value_serialization(spark, tmp_path):
    df = make_df(
        spark,
        "Name string, day date, rate double, exact decimal(9,6)",
        [
            ('"é"\n}', date(2020, 1, 5), 1.23456, Decimal("2.5")),
            (None, None, None, None),
        ],
    )
    output_dir = Folder(spark, str(tmp_path))
    json_files.write_json_array(df, [asc_nulls_last("day")], output_dir, "rows.json")
    assert json.loads((tmp_path / "rows.json").read_text()) == [
        {"name": '"é"\n}', "day": "2020-01-05", "rate": 1.2346, "exact": 2.5},
        {"name": None, "day": None, "rate": None, "exact": None},
    ]
    json_files.write_json_array(df.limit(0), [asc("day")], output_dir, "rows.json")
    assert json.loads((tmp_path / "rows.json").read_text()) == []
    assert [path.name for path in tmp_path.iterdir()] == ["rows.json"]


@pytest.mark.usefixtures("either_storage")
def test_json_array_preserves_order_across_part_files_and_splits(spark, tmp_path):
    small_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "4096",
    }
    with session_settings(spark, small_partition_conf):
        output_dir = Folder(spark, str(tmp_path))
        json_files.write_json_array(
            spark.range(3_000), [desc("id")], output_dir, "ids.json"
        )
        fields_df = json_files.read_json_fields(spark, [str(tmp_path / "ids.json")])
        positions = collect_rows(fields_df, "record_no", "number_value")
    records = json.loads((tmp_path / "ids.json").read_text())
    assert records[::-1] == [{"id": n} for n in range(3_000)]
    assert positions == [(n, 3_000 - n) for n in range(1, 3_001)]


@pytest.mark.usefixtures("either_storage")
def test_failed_export_preserves_published_file_and_removes_temp_files(spark, tmp_path):
    output_dir = Folder(spark, str(tmp_path))
    json_files.write_json_object(spark.range(1), output_dir, "one.json")
    with pytest.raises(Exception, match="made-up failure"):
        json_files.write_json_object(
            with_failing_column(spark.range(1), "id"), output_dir, "one.json"
        )
    assert (output_dir.names(), json.loads(output_dir.read_note("one.json"))) == (
        ["one.json"],
        {"id": 0},
    )


def test_rename_overwrites_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_note("new", "new text")
    folder.write_note("old", "old text")
    folder._rename_over(folder._at("new"), folder._at("old"))
    assert (folder.names(), folder.read_note("old")) == (["old"], "new text")


def test_materialized_writes_to_scratch_root_and_cleans_up_on_exit(spark):
    with scratch.materialized(spark.range(3)) as df:
        file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert file.is_relative_to(
            scratch.get_scratch_root(spark).path.removeprefix("file:")
        )
        assert df.count() == 3
    assert not file.exists()


def test_scratch_root_requires_shared_directory_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def _input_files_exist(rows):
    return all(Path(file.removeprefix("file:")).exists() for file in rows.inputFiles())


def test_each_iteration_deletes_previous_scratch_table(spark):
    with scratch.successive_tables() as materialize:
        first_df = materialize(spark.range(3))
        second_df = materialize(first_df.filter("id > 0"))
        assert (
            _input_files_exist(first_df),
            _input_files_exist(second_df),
            second_df.count(),
        ) == (False, True, 2)
    assert not _input_files_exist(second_df)


def test_all_scratch_tables_are_deleted_on_exit(spark):
    with scratch.scratch_tables() as materialize:
        scratch_dfs = [materialize(spark.range(size)) for size in (1, 2)]
        assert all(map(_input_files_exist, scratch_dfs))
    assert not any(map(_input_files_exist, scratch_dfs))
