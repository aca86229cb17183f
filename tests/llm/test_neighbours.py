import math
from collections import defaultdict

import numpy as np
import pytest

from chargeatlas.llm import neighbours, queries
from tests.support import assert_rows, make_df, collect_rows, read_table_rows

SCHEMA = "vec_id long, embedding array<double>, score string, block string"


def validate_and_compute_recall(result, vectors, query_ids, k):
    """Validate every score and rank, then return recall@k against an exact search."""
    results_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in collect_rows(result):
        assert score == pytest.approx(
            vectors[query_id] @ vectors[vec_id], rel=1e-12, abs=1e-12
        )
        assert rank == len(results_by_query[query_id]) + 1
        results_by_query[query_id].append((-score, vec_id))
    assert list(results_by_query) == list(query_ids)
    assert all(
        len(top_k) == k and top_k == sorted(top_k)
        for top_k in results_by_query.values()
    )

    hits = 0
    for query_id, top_k in results_by_query.items():
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        hits += len(set(np.argsort(-scores)[:k]) & {vec_id for _, vec_id in top_k})
    return hits / (k * len(results_by_query))


def test_recall_on_embeddings_table(spark, large_data_dir):
    rows = sorted(
        read_table_rows(large_data_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    result = queries.nearest_embeddings(spark, large_data_dir)
    assert result.columns == ["query_id", "rank", "vec_id", "score"]
    assert [data_type for _, data_type in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert (
        validate_and_compute_recall(result, vectors, range(0, len(vectors), 20), 20)
        >= 0.99
    )


def test_recall_across_blocks_with_nonzero_mean_and_varying_norms(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((1_500, 24)) + 2) * rng.lognormal(size=(1_500, 1))
    df = make_df(spark, SCHEMA, enumerate(vectors.tolist()))
    index = neighbours.build_index(df, block_values=20_000)
    result = neighbours.search(
        index, df.filter("vec_id % 10 = 0"), 10, batch_values=3_000
    )
    assert index.block_count == 5
    assert validate_and_compute_recall(result, vectors, range(0, 1_500, 10), 10) >= 0.99


def test_estimates_are_unbiased_and_error_bounds_prune_most_vectors():
    rng = np.random.default_rng(3)
    quantizer = neighbours.Quantizer()
    vectors = rng.standard_normal((4_000, 64))
    query_vectors = rng.standard_normal((30, 64))
    codes, corrections = quantizer.encode(vectors, vectors.mean(0))
    estimates, errors = quantizer.estimator(codes, corrections, vectors.mean(0))(
        query_vectors
    )
    exact_scores = query_vectors @ vectors.T

    assert codes.shape == (4_000, 256 // 8)
    assert ((estimates - exact_scores) / errors).mean() == pytest.approx(0, abs=0.02)
    assert ((estimates - exact_scores) / errors).std() == pytest.approx(1, abs=0.1)
    top_k_thresholds = np.sort(exact_scores)[:, [-20]]
    assert (estimates + neighbours.CONFIDENCE * errors >= top_k_thresholds).mean() < 0.1


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (1, [-1.0, 0.0]),
        (1, [5.0, 5.0]),
        (4, [1.0, 1.0, 1.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, 10),
    ]
    df = make_df(spark, SCHEMA, rows)
    result = neighbours.search(
        neighbours.build_index(df), df.filter("vec_id % 2 = 0"), 5
    )
    assert_rows(
        result,
        [
            *[(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)],
            *[(2, 1, 3, 5.0), (2, 2, 0, 2.0), (2, 3, 1, -2.0)],
        ],
    )


def test_identical_vectors_are_ranked_by_id(spark):
    df = make_df(spark, SCHEMA, [(n, [0.1, 0.7, 0.3]) for n in range(400)])
    index = neighbours.build_index(df, block_values=8_000)
    result = neighbours.search(index, df.filter("vec_id = 1"), 3)
    assert collect_rows(result, "rank", "vec_id") == [(1, 0), (2, 2), (3, 3)]


def test_empty_index_or_queries_return_no_rows(spark):
    non_empty_df, empty_df = (
        make_df(spark, SCHEMA, rows) for rows in ([(1, [1.0])], [])
    )
    assert neighbours.search(
        neighbours.build_index(empty_df), non_empty_df, 3
    ).isEmpty()
    assert neighbours.search(
        neighbours.build_index(non_empty_df), empty_df, 3
    ).isEmpty()
