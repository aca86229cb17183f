import csv
import io
import json
import re
import uuid

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chargeatlas import schemas
from chargeatlas.session import session_settings
from chargeatlas.sources import queries
from chargeatlas.sources.csv_text import read_documents
from chargeatlas.sources.documents import land_files
from chargeatlas.sources.geography import read_geography_csv
from chargeatlas.sources.stations import read_station_download
from tests import by_hand
from tests.awkward import csv_text
from tests.support import (
    assert_rows,
    make_df,
    physical_plan,
    collect_rows,
    read_table_rows,
    write_tables,
)


def read(spark, texts, **options):
    documents_df = make_df(spark, "n long, csv_text string", list(enumerate(texts)))
    return read_documents(documents_df, {"A": "a", "B": "b"}, ["n"], **options)


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_station_csv_parsing_matches_csv_module(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    expected = by_hand.station_records(read_table_rows(input_dir, "station_files"))
    assert_rows(queries.read_station_csv(spark, input_dir), expected)


_CELL = st.text('ab ,"\r\n\\\té東\U0001f50c\u2028', max_size=6)
_DOCUMENT = st.tuples(
    st.lists(st.tuples(_CELL, _CELL), max_size=5),
    st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
    st.sampled_from(["\n", "\r\n"]),
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(_DOCUMENT, min_size=30, max_size=30))
def test_csv_round_trip_preserves_values(spark, documents):
    texts = [
        csv_text([("B", "A"), *records], quoting=quoting, line_end=line_end)
        for records, quoting, line_end in documents
    ]
    expected = [
        (n, a, b) for n, (records, *_) in enumerate(documents) for b, a in records
    ]
    assert_rows(read(spark, texts, share_out=True), expected)


def test_long_fields_and_wide_records_are_not_truncated(spark):
    long_field = 'a "b",\n' * 100_000
    wide_csv = "A," + "x," * 20_000 + "B\n1," + '"",' * 20_000 + "2"
    texts = [csv_text([("A", "B"), (long_field, "z" * 500_000)]), wide_csv]
    assert collect_rows(read(spark, texts)) == [
        (0, long_field, "z" * 500_000),
        (1, "1", "2"),
    ]


def test_station_csv_is_scanned_once_without_shuffle(spark, awkward_dir):
    df = queries.read_station_csv(spark, awkward_dir)
    assert re.findall("FileScan|Exchange", physical_plan(df)) == ["FileScan"]
    assert_rows(
        df, by_hand.station_records(read_table_rows(awkward_dir, "station_files"))
    )


def test_quote_in_unquoted_field_is_literal(spark):
    text = 'A,B\n12" post,1\n7" post,2\n'
    expected = [(0, *record) for record in list(csv.reader(io.StringIO(text)))[1:]]
    assert_rows(read(spark, [text]), expected)


def test_station_download_maps_columns_by_header(spark, tmp_path):
    path = tmp_path / "stations.csv"
    path.write_text(
        'ZIP,Extra,ID,Station Name,City,Open Date\n00501,x,7,"A ""B"",\nC",,\n'
    )
    result = read_station_download(spark, str(path))
    assert tuple(result.columns) == schemas.STATION_FIELDS
    values = collect_rows(
        result, "station_id", "zip", "station_name", "city", "state", "open_date"
    )
    assert values == [("7", "00501", 'A "B",\nC', "", None, None)]


@pytest.mark.parametrize("multi_line", [True, False])
def test_directory_read_maps_columns_by_each_file_header(spark, tmp_path, multi_line):
    csv_body = "".join(f"AA,{n},Oak\n" for n in range(10, 2_000))
    (tmp_path / "one.csv").write_text(f"\nState,ID,City\n{csv_body}")
    (tmp_path / "two.csv").write_text(
        '\ufeffID,City,State\r\n1,"Elm, East",\r\n\r\n2,Ash'
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        result = read_station_download(spark, str(tmp_path), multi_line)
        values = collect_rows(result.selectExpr("int(station_id)", "city", "state"))
    assert values[:2] == [(1, "Elm, East", ""), (2, "Ash", None)]
    assert values[2:] == [(n, "Oak", "AA") for n in range(10, 2_000)]


@pytest.fixture(params=["mounted", "hadoop"])
def storage(spark, tmp_path, request):
    """Yield the temp directory as a local path or as a ViewFS URI that only Hadoop can open."""
    mount_table = uuid.uuid4().hex
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./store"
    spark.conf.set(link_key, tmp_path.as_uri())
    yield (
        str(tmp_path) if request.param == "mounted" else f"viewfs://{mount_table}/store"
    )
    spark.conf.unset(link_key)


def test_landed_files_share_directories_and_preserve_ids(spark, tmp_path, storage):
    parallelism = spark.sparkContext.defaultParallelism
    ids = [None, 7, 7, *[(-1) ** n * n * 10**12 for n in range(20 * parallelism)]]
    rows = [(file_id, f'A,B\r\n{n},"東\n"\n') for n, file_id in enumerate(ids)]
    files_df = make_df(spark, "file_id long, csv_text string", rows).repartition(3)
    assert_rows(land_files(files_df, f"{storage}/landed"), rows)
    part_files = list(tmp_path.glob("landed/*/part*"))
    assert len({path.parent for path in part_files}) <= parallelism
    assert sorted(path.read_bytes() for path in part_files) == sorted(
        t.encode() for _, t in rows
    )


def test_missing_landed_file_raises_on_read(spark, tmp_path):
    files_df = make_df(spark, "file_id long, csv_text string", [(1, "A\n"), (2, "B\n")])
    with session_settings(spark, {"spark.sql.files.ignoreMissingFiles": "true"}):
        landed_df = land_files(files_df, str(tmp_path / "landed"))
        next(tmp_path.glob("landed/*/part*")).unlink()
        with pytest.raises(Exception, match="is missing"):
            landed_df.collect()


def test_connector_arrays_round_trip_through_json(spark, tmp_path):
    arrays = [
        None,
        [],
        [None],
        ["CCS", None, "CCS"],
        ["ccs", ' "a"\\\n', "", "東\U0001f50c"],
    ]
    stations = [
        {"station_id": n, "ev_connector_types": tokens}
        for n, tokens in enumerate(arrays)
    ]
    input_dir = write_tables(tmp_path, ev_stations=stations)
    result = collect_rows(queries.station_connectors_json(spark, input_dir))
    assert [json.loads(row[2]) for row in result] == [tokens or [] for tokens in arrays]
    assert [row[3:] for row in result] == [
        (0, "", False),
        (0, "", False),
        (1, "", False),
        (3, "CCS CCS", True),
        (4, 'ccs  "a"\\\n  東\U0001f50c', False),
    ]


def test_geography_maps_columns_by_header_and_preserves_leading_zeros(spark, tmp_path):
    path = tmp_path / "geography.csv"
    header = b"region,note,state_fips,area_sq_miles,state,state_name\r\n"
    path.write_bytes(header + b'"",x,01,,AA, A \r\n')
    result = read_geography_csv(spark, str(path))
    assert result.schema == schemas.DIM_GEOGRAPHY
    assert collect_rows(result) == [("AA", " A ", "01", None, None)]


def test_geography_with_malformed_area_raises(spark, tmp_path):
    path = tmp_path / "geography.csv"
    path.write_text(
        "state,state_name,state_fips,region,area_sq_miles\nAA,A,01,W,vast\n"
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_geography_csv(spark, str(path)).collect()
