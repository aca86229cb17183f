import zlib

import numpy as np
import pytest

from chargeatlas.llm import quality, queries
from chargeatlas.llm.tables import QUALITY
from tests.llm.support import EDGE_CASE_ROWS, area_under_roc, documents, prose
from tests.support import make_df, collect_rows, read_table_rows

# Synthetic clean text, plus three kinds of low-quality text.
HIGH_QUALITY_ROWS = [(n, prose(n) + ".") for n in range(30)]
LOW_QUALITY_ROWS = [
    (30 + n, prose(n).replace(" ", ("$$$ ", " | ", "!! ")[n % 3])) for n in range(12)
]


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id long, label int", rows)


def test_classifies_held_out_documents(spark, data_dir):
    result = queries.quality_scores(spark, data_dir)
    assert result.dtypes[:4] == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    rows = result.collect()
    assert len(rows) == len(read_table_rows(data_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )

    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(data_dir, "labels")
    }
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    y_true = [labels[row.doc_id] for row in eval_rows]
    assert area_under_roc([row.score for row in eval_rows], y_true) >= 0.99
    assert np.mean(np.equal([row.predicted for row in eval_rows], y_true)) >= 0.97


def test_training_labels_exclude_held_out_documents(spark, data_dir):
    ids = [
        doc_id
        for (doc_id,) in collect_rows(
            QUALITY.training_labels(spark, data_dir), "doc_id"
        )
    ]
    assert {zlib.crc32(b"%d" % doc_id) % 3 for doc_id in ids} == {0, 2}


def test_recovers_true_weights_from_noisy_preferences(spark):
    rng = np.random.default_rng(1)
    features = rng.random((300, len(quality.FEATURES)))
    true_weights = np.linspace(-2, 2, len(quality.FEATURES))
    pairs = rng.integers(300, size=(15_000, 2))
    margin = (features[pairs[:, 0]] - features[pairs[:, 1]]) @ true_weights
    second_wins = rng.random(len(pairs)) > 1 / (1 + np.exp(-margin))
    pairs[second_wins] = pairs[second_wins, ::-1]

    features_df = make_df(
        spark, "doc_id long, features array<float>", enumerate(features.tolist())
    )
    preferences = make_df(
        spark, "winner long, loser long", [*pairs.tolist(), (None, 1), (999, 1)]
    )
    assert quality.fit_weights(features_df, preferences) == pytest.approx(
        true_weights, abs=0.3
    )


@pytest.mark.parametrize(
    ("quantile", "kept"), [(0, 5), (0.2, 4), (0.4, 4), (0.6, 2), (1, 0)]
)
def test_threshold_is_exact_quantile_and_does_not_split_ties(spark, quantile, kept):
    strengths = make_df(
        spark, "strength double", [(-3.0,), (0.5,), (0.5,), (0.51,), (9.0,)]
    )
    assert (
        quality.score_against_quantile(strengths, quantile)
        .filter("score >= 0.5")
        .count()
        == kept
    )


def test_edge_case_scores_depend_only_on_text(spark):
    label_rows = [(n, 1) for n, _ in HIGH_QUALITY_ROWS[:20]] + [
        (n, 0) for n, _ in LOW_QUALITY_ROWS[:9]
    ]
    labels = make_labels_df(
        spark, [*label_rows, *label_rows[:2], (None, 0), (25, None), (777, 0)]
    )
    rows = [
        *HIGH_QUALITY_ROWS,
        *LOW_QUALITY_ROWS,
        *EDGE_CASE_ROWS,
        (908, HIGH_QUALITY_ROWS[0][1]),
    ]
    scored = collect_rows(
        quality.score_quality(documents(spark, rows), labels), "doc_id", "score"
    )
    scores = dict(scored)

    assert len(scored) == len(rows)
    assert all(0 <= score <= 1 for _, score in scored)
    assert [scores[n] >= 0.5 for n, _ in HIGH_QUALITY_ROWS + LOW_QUALITY_ROWS] == [
        True
    ] * 30 + [False] * 12
    assert scores[901] == scores[902] == scores[903]
    assert scores[908] == scores[0]
    reordered = quality.score_quality(documents(spark, rows[::-1]), labels)
    assert collect_rows(reordered, "doc_id", "score") == scored


@pytest.mark.parametrize("rows", [[], HIGH_QUALITY_ROWS[:3]])
def test_all_documents_pass_without_labels(spark, rows):
    scored = quality.score_quality(documents(spark, rows), make_labels_df(spark, []))
    assert scored.filter("score >= 0.5").count() == len(rows)
