"""Shared test helpers for building input data and comparing results."""

import math
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chargeatlas.schemas import INPUT_TABLES
from chargeatlas.sources.tables import table_path
from chargeatlas.statements import load_statement


def at(day, hour=0, minute=0, second=0):
    """Return a UTC timestamp in March 2026."""
    return datetime(2026, 3, day, hour, minute, second, tzinfo=UTC)


def _to_arrow_table(schema, rows):
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_parquet(path, schema, rows):
    pq.write_table(_to_arrow_table(schema, rows), path)


def write_tables(directory, **tables):
    """Write all input tables to a directory and return its path. Omitted tables are empty."""
    for name, schema in INPUT_TABLES.items():
        write_parquet(table_path(str(directory), name), schema, tables.get(name, []))
    return str(directory)


def _sort_key(row):
    def value_key(value):
        if isinstance(value, float):
            return (1, 0) if math.isnan(value) else (0, round(value, 6))
        return (2, 0) if value is None else (0, value)

    return [value_key(value) for value in row]


def _sorted_rows(table):
    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=_sort_key)


def collect_rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, with nulls last."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def run_sql(sql, data_dir):
    """Run DuckDB SQL against the input tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        return conn.sql(sql).to_arrow_table()


def run_statement(name, data_dir):
    """Run a named SQL statement and return its rows as dicts."""
    return run_sql(load_statement(name), data_dir).to_pylist()


def read_table_rows(data_dir, name):
    """Read an input table as a list of dicts."""
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def _assert_rows_equal(actual, expected):
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_statement(df, name, data_dir):
    """Check a DataFrame's column names, types and rows against the named SQL statement."""
    actual = df.toArrow()
    expected = run_sql(load_statement(name), data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    _assert_rows_equal(_sorted_rows(actual), _sorted_rows(expected))


def assert_rows(df, expected):
    """Check a DataFrame against tuples or dicts keyed by column name, ignoring row order."""
    columns = df.columns
    rows = [
        tuple(row[c] for c in columns) if isinstance(row, dict) else row
        for row in expected
    ]
    assert all(len(row) == len(columns) for row in rows)
    _assert_rows_equal(collect_rows(df), sorted(rows, key=_sort_key))


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(target, attribute, after_calls=0):
    """Patch a function or method to raise ``SimulatedCrash`` after ``after_calls`` calls."""
    original = getattr(target, attribute)
    call_counter = count()

    def call_or_crash(*args, **kwargs):
        if next(call_counter) >= after_calls:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with patch.object(target, attribute, call_or_crash):
        yield


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
