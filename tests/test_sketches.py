"""Compare the approximate, sketch-based queries with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from math import ceil

import pytest

from chargeatlas import schemas
from chargeatlas.analysis import sketches
from chargeatlas.sources.tables import read_table
from tests.support import make_df, collect_rows, run_statement


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir"])
def feed_and_records(spark, request):
    input_dir = request.getfixturevalue(request.param)
    records = run_statement("typed_feed", input_dir)
    for record in records:
        record["city"] = (record["city"] or "").strip(" ").upper()
    return read_table(spark, input_dir, "station_feed"), records


@pytest.fixture
def wide_feed(spark):
    """A feed exceeding sketch capacity: 40 cities with 0.25% of rows each, the rest unique."""
    df = spark.range(120_000, numPartitions=6).selectExpr(
        "string(id) AS station_id",
        "string(if(id % 10 = 0, id % 400, id)) AS city",
        "string(id div 2) AS zip",
        "'AA' AS state",
        "'ELEC' AS fuel_type_code",
        "'US' AS country",
        "timestamp_seconds(0) AS snapshot_at",
    )
    return make_df(spark, schemas.STATION_FEED, []).unionByName(
        df, allowMissingColumns=True
    )


def test_distinct_counts(feed_and_records):
    feed_df, records = feed_and_records
    groups = defaultdict(list, {("nation", None): records})
    for record in records:
        groups["state", record["state"]].append(record)

    result = collect_rows(sketches.estimate_distinct_by_state(feed_df))
    assert len(result) == len(groups)
    for scope, state, count, *estimates in result:
        rows = groups[scope, state]
        exact_counts = [
            len({row["station_id"] for row in rows} - {None}),
            len({(row["state"], row["city"]) for row in rows if row["city"]}),
            len({row["zip"] for row in rows if row["zip"]}),
        ]
        assert count == len(rows)
        assert estimates == pytest.approx(exact_counts, rel=0.05)


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(
    wide_feed,
):
    columns = ["approx_stations", "approx_cities", "approx_zips"]
    baseline = collect_rows(
        sketches.estimate_distinct_by_state(wide_feed.coalesce(1)), *columns
    )
    duplicated_df = wide_feed.union(wide_feed).repartition(5)
    assert baseline[0] == pytest.approx((120_000, 108_040, 60_000), rel=0.05)
    assert (
        collect_rows(sketches.estimate_distinct_by_state(duplicated_df), *columns)
        == baseline
    )


def test_age_quantiles(feed_and_records):
    feed_df, records = feed_and_records
    groups = defaultdict(list)
    for record in records:
        if record["updated_at"]:
            age = (record["snapshot_at"] - record["updated_at"]) // timedelta(seconds=1)
            groups[record["snapshot_at"], record["state"]].append(age)

    result = collect_rows(sketches.estimate_record_age_quantiles(feed_df))
    assert len(result) == len(groups)
    for snapshot_at, state, count, *quantiles, max_age in result:
        ages = sorted(groups[snapshot_at, state])
        assert (count, max_age) == (len(ages), ages[-1])
        assert quantiles == sorted(quantiles)
        for probability, age in zip((0.5, 0.9, 0.99), quantiles):
            assert age in ages
            assert bisect_left(ages, age) <= (probability + 0.005) * count + 1
            assert bisect_right(ages, age) >= (probability - 0.005) * count - 1


def test_frequent_cities(feed_and_records):
    feed_df, records = feed_and_records
    counts = Counter(
        (r["snapshot_at"], r["state"], r["city"]) for r in records if r["city"]
    )
    totals = Counter(record["snapshot_at"] for record in records if record["city"])

    result = {
        row[:3]: row[3:] for row in collect_rows(sketches.find_frequent_cities(feed_df))
    }
    assert result.keys() >= {
        key for key, n in counts.items() if n >= 0.002 * totals[key[0]]
    }
    for key, (estimate, total) in result.items():
        assert total == totals[key[0]]
        assert counts[key] >= 0.001 * total
        assert abs(estimate - counts[key]) <= ceil(0.0005 * total)


def test_frequent_cities_exclude_long_tail(wide_feed):
    result = dict(
        collect_rows(sketches.find_frequent_cities(wide_feed), "city", "approx_records")
    )
    assert result == pytest.approx(
        {str(city): 300 for city in range(0, 400, 10)}, abs=60
    )
