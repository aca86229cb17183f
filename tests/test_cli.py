import json
import re
from pathlib import Path

import pytest

from chargeatlas.cli import main
from chargeatlas.queries import all_queries
from chargeatlas.sources.stations import CSV_HEADERS

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def run(tmp_path):
    """Return a CLI runner that uses an isolated warehouse for each test."""
    warehouse_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--prefix",
        tmp_path.name,
    ]
    return lambda *args: main([*map(str, args), *warehouse_args])


def test_builds_dashboard_from_source_files(run, tmp_path):
    files = {
        "geography.csv": "state,state_name,state_fips,region,area_sq_miles\nAA,Alpha,01,W,100\n",
        "stations.csv": "ID,State,Open Date\n1,AA,2020-01-01\n2,AA,2031-01-01\n2,AA,2031-01-01\n",
        "evs.csv": "state,state_name,year,ev_count,vehicle_type\nAA,Alpha,2029,75,ALL\n",
        "census.json": '[["NAME", "B01003_001E", "state"], ["Alpha", "50000", "1"]]',
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)

    run("setup")
    run("load-geography", tmp_path / "geography.csv")
    run("load-stations", tmp_path / "stations.csv")
    run("load-registrations", tmp_path / "evs.csv")
    run("load-census", "--vintage", 2028, tmp_path / "census.json")
    run("build", "--as-of", "2030-06-01", "--registration-year", 2029)
    run("export", "--site", tmp_path / "site")

    exports = {
        path.stem: json.loads(path.read_text())
        for path in (tmp_path / "site").iterdir()
    }
    assert exports["kpis"]["avg_evs_per_station"] == 37.5
    assert exports["ev_density"][0]["stations_per_100k"] == 4.0
    assert [point["year"] for point in exports["stations_over_time"]] == [2020]


def test_missing_file_exits_with_error(run, tmp_path):
    with pytest.raises(SystemExit, match="rejected"):
        run("load-registrations", tmp_path / "absent.csv")


def test_commands_on_bootstrapped_warehouse(spark, run, tmp_path, awkward_dir, capsys):
    run("adopt", "--data", awkward_dir)
    run("validate")
    run("history", "--data", awkward_dir)
    run("stream", "arrivals", "--data", awkward_dir)
    output_tables = (
        "raw.quarantined_stations",
        "curated.station_versions",
        "analytics.feed_arrivals",
    )
    for table in output_tables:
        assert not spark.table(f"{tmp_path.name}_{table}").isEmpty()

    capsys.readouterr()
    run("superseded")
    superseded_dirs = capsys.readouterr().out.splitlines()
    assert f"{tmp_path}/warehouse/raw/ev_stations/v000000" in superseded_dirs
    assert f"{tmp_path}/warehouse/raw/ev_stations/v000001" not in superseded_dirs


def test_preview_fails_when_download_looks_truncated(run, small_data_dir, empty_dir):
    run("adopt", "--data", small_data_dir)
    run("preview", "--data", small_data_dir)
    with pytest.raises(SystemExit, match="cut off"):
        run("preview", "--data", empty_dir)


def test_audit_reports_only_files_with_schema_drift(tmp_path, capsys):
    (tmp_path / "sound.csv").write_text(",".join(CSV_HEADERS))
    (tmp_path / "narrow.csv").write_text("ID,City\n1\n")
    main(["audit", str(tmp_path)])
    assert re.findall(r"\w+\.csv", capsys.readouterr().out) == ["narrow.csv"]


def test_every_query_is_documented():
    page = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert set(re.findall(r"^\| `(\w+)`", page, re.MULTILINE)) == all_queries().keys()


def test_lists_and_runs_queries(spark, small_data_dir, tmp_path, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())
    main(
        [
            "query",
            "top_states",
            "--data",
            small_data_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 15


def test_query_respects_reporting_period_options(spark, awkward_dir, tmp_path):
    options = [
        "--data",
        awkward_dir,
        "--as-of",
        "2017-05-01",
        "--registration-year",
        "2019",
    ]
    for query in ("stations_over_time", "adoption_vs_infrastructure"):
        main(["query", query, *options, "--output", str(tmp_path / query)])

    def read_max(query, column):
        return spark.read.parquet(str(tmp_path / query)).agg({column: "max"}).first()[0]

    assert read_max("stations_over_time", "year") == 2015
    assert read_max("adoption_vs_infrastructure", "registration_year") == 2019
