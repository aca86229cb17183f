import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from chargeatlas.operators.components import connected_components
from chargeatlas.operators.diff import compare_rows
from chargeatlas.operators.joins import as_of_join, broadcast_if_few, skew_safe_join
from chargeatlas.operators.revision import recompute_changed_keys
from chargeatlas.session import session_settings
from tests.support import make_df, physical_plan, collect_rows


def test_skew_safe_join_is_null_safe(spark):
    df = make_df(spark, "k long, j string", [(1, None), (None, "x"), (2, "x")])
    lookup_df = make_df(
        spark, "k long, j string, v long", [(1, None, 10), (None, "x", 20)]
    )
    result = collect_rows(skew_safe_join(df, lookup_df, ["k", "j"]))
    assert result == [(1, None, 10), (2, "x", None), (None, "x", 20)]


def test_skew_safe_join_lets_aqe_split_skewed_partitions(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "id"
    )
    counts = df.groupBy("k").agg(count("*").alias("n"))
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "50",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    with session_settings(spark, skew_join_settings):
        joined = skew_safe_join(df, counts, ["k"])
        assert joined.toArrow().num_rows == 60_000
        assert "skew=true" in physical_plan(joined)


@pytest.mark.parametrize(("most_keys", "untouched_total"), [(3, -1), (2, 10)])
def test_recompute_is_incremental_only_within_broadcast_key_limit(
    spark, most_keys, untouched_total
):
    def sum_by_key(df):
        return df.groupBy("k").agg(F.sum("v").alias("v"))

    # The stored total for key 1 is deliberately wrong, to reveal whether it was recomputed.
    stored = make_df(spark, "k long, v long", [(1, -1), (2, 20)])
    inputs = make_df(
        spark, "k long, v long", [(1, 10), (2, 20), (2, 1), (2, 2), (3, 30)]
    )
    changed_keys = make_df(spark, "k long", [(2,), (2,), (3,)])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        recomputed = recompute_changed_keys(
            stored, inputs, sum_by_key, changed_keys, most_keys
        )
        assert collect_rows(recomputed) == [(1, untouched_total), (2, 23), (3, 30)]
        assert ("Broadcast" in physical_plan(recomputed)) == (most_keys == 3)


def test_as_of_join(spark):
    series = [
        ("a", 2, "two"),
        ("a", 5, None),
        ("a", None, "undated"),
        ("b", 1, "other"),
    ]
    targets = [("a", 1), ("a", 2), ("a", 4), ("a", 4), ("a", 9), ("a", None), ("c", 9)]
    joined = as_of_join(
        make_df(spark, "k string, t int", targets),
        make_df(spark, "k string, t int, v string", series),
        time="t",
        key=["k"],
        name="found",
    )
    assert collect_rows(joined, "k", "t", "found.t", "found.v") == [
        ("a", 1, None, None),
        ("a", 2, 2, "two"),
        ("a", 4, 2, "two"),
        ("a", 4, 2, "two"),
        ("a", 9, 5, None),
        ("a", None, None, None),
        ("c", 9, None, None),
    ]


def test_rows_are_compared_as_multisets(spark):
    new = make_df(spark, "v string", [("a",), ("a",), ("a",), (None,)])
    old = make_df(spark, "v string", [(None,), ("a",), ("b",)])
    assert collect_rows(compare_rows(new, old)) == [
        ("a", 3, 2, 0),
        ("b", 0, 0, 1),
        (None, 1, 0, 0),
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_components(spark, seed):
    ids = random.Random(seed).sample(range(-1_000, 1_000), 700)
    chain = ids[:400]
    star = ids[400:690]
    ring = ids[690:699]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], leaf) for leaf in star] * 2,
        *zip(ring, ring[1:] + ring[:1]),
        (ids[-1], ids[-1]),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, ring, ids[-1:])
        for node in component
    ]
    result = connected_components(make_df(spark, "a long, b long", edges))
    assert collect_rows(result) == sorted(expected)


def test_empty_graph_has_no_components(spark):
    assert (
        collect_rows(connected_components(make_df(spark, "a long, b long", []))) == []
    )


@pytest.mark.parametrize(("most_rows", "is_broadcast"), [(10, True), (9, False)])
def test_broadcasts_only_within_row_limit(spark, most_rows, is_broadcast):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = spark.range(100).join(
            broadcast_if_few(spark.range(10), most_rows), "id"
        )
        assert ("Broadcast" in physical_plan(joined)) == is_broadcast
        assert joined.count() == 10
