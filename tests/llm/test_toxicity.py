import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from chargeatlas.llm import queries, toxicity
from chargeatlas.llm.kneser_ney import ClassModels, discount
from tests.llm.support import (
    EDGE_CASE_ROWS,
    TRAINING_ROWS,
    area_under_roc,
    assert_documents_retained,
    documents,
    prose,
    toxic_text,
)
from tests.support import make_df, physical_plan, collect_rows, read_table_rows


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [
        *[(n, int(n % 4 == 0)) for n, _ in TRAINING_ROWS],
        (None, 1),
        (905, None),
        (901, 0),
    ]
    labels = make_df(spark, "doc_id long, label int", label_rows)
    return toxicity.fit_toxicity(
        documents(spark, TRAINING_ROWS + EDGE_CASE_ROWS), labels
    )


def test_classifies_held_out_documents(spark, large_data_dir):
    result = queries.toxicity_scores(spark, large_data_dir)
    rows = result.collect()
    assert result.columns[:4] == ["doc_id", "held_out", "score", "predicted"]
    assert len(rows) == len(read_table_rows(large_data_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert "Exchange" not in physical_plan(result)

    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(large_data_dir, "labels")
    }
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    scores, y_true = np.array([(row.score, labels[row.doc_id]) for row in eval_rows]).T
    assert area_under_roc(scores, y_true) >= 0.95
    assert (scores[y_true == 1] >= 0.5).mean() >= 0.9
    assert (scores[y_true == 0] >= 0.5).mean() <= 0.01


def test_backoff_weight_equals_discounted_probability_mass():
    counts = np.array([[3.0, 0.2], [1.0, 5.0], [0.5, 2.0]])
    probs, backoff_weights = discount(counts, np.array([0, 0, 1]))
    assert probs[:, 0] == pytest.approx([2.25 / 4, 0.25 / 4, 0])
    assert np.stack([probs[:2].sum(0), probs[2]]) + backoff_weights == pytest.approx(
        np.ones((2, 2))
    )


def test_classes_with_identical_texts_match_standard_kneser_ney():
    texts = ["walked walking to it", "to it it walked", "it walks"] * 2
    bigrams = Counter(
        bigram for text in texts for bigram in zip(["", *text.split()], text.split())
    )
    continuations = Counter(word for _, word in bigrams)
    stems = Counter(word[:5] for word in continuations)

    def smooth(counts, token, backoff_prob):
        if not counts:
            return backoff_prob
        return (
            max(counts[token] - 0.75, 0) + 0.75 * len(counts) * backoff_prob
        ) / counts.total()

    def probability(context, word):
        successors = Counter(
            {second: n for (first, second), n in bigrams.items() if first == context}
        )
        return smooth(
            successors,
            word,
            smooth(continuations, word, smooth(stems, word[:5], 1e-6) / 1e3),
        )

    tokens = "it walked to walker new it".split()
    expected = np.mean(
        [math.log(probability(*bigram)) for bigram in zip(["", *tokens], tokens)]
    )
    models = ClassModels(pa.array(texts), np.repeat([0, 1], 3))
    assert models.log_likelihoods(pa.array([" ".join(tokens)]))[0] == pytest.approx(
        [expected] * 2
    )


def test_toxic_near_duplicates_do_not_make_neutral_words_toxic():
    shared_text = " ".join(f"rare{letter}" for letter in "abcdefgh")
    near_duplicates = [f"{shared_text} grumbug w{n}x" for n in range(100)]
    texts = pa.array([text for _, text in TRAINING_ROWS] + near_duplicates)
    models = ClassModels(
        texts, np.array([n % 4 == 0 for n, _ in TRAINING_ROWS] + [True] * 100, int)
    )
    clean_loglik, toxic_loglik = models.log_likelihoods(
        pa.array([f"{prose(999)} rarec"])
    )[0]
    assert toxic_loglik < clean_loglik


def test_generalizes_to_unseen_texts_and_word_forms(spark, model):
    clean = [*EDGE_CASE_ROWS, *[(n, prose(n)) for n in range(300, 330)]]
    toxic = [
        (906, toxic_text(1_000)),
        (None, toxic_text(1_001)),
        (1, prose(1_002, 20) + " SNARFED!"),
    ]
    assert_documents_retained(
        toxicity.drop_toxic(documents(spark, clean + toxic), model), clean
    )


def test_scores_are_length_normalized_and_blank_texts_get_class_prior(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (1, toxic_text(500)),
        (2, " ".join([toxic_text(500)] * 1_000)),
    ]
    scored = collect_rows(toxicity.score_toxicity(documents(spark, rows), model))
    by_id = {doc_id: values for doc_id, *values in scored}
    assert len(scored) == len(rows)
    assert by_id[901] == by_id[902] == by_id[903] == [0, pytest.approx(0.25, abs=0.01)]
    assert by_id[2][0] == pytest.approx(by_id[1][0], abs=0.02)


def test_training_sample_respects_size_limits(spark):
    labels = make_df(
        spark, "doc_id long, label int", [(n, n % 2) for n, _ in TRAINING_ROWS]
    )
    docs = documents(spark, TRAINING_ROWS)
    assert len(toxicity._sample_training_texts(docs, labels, 7, 10**6)) == 14
    assert len(toxicity._sample_training_texts(docs, labels, 100, 1_000)) == 4


def test_training_sample_deduplicates_doc_ids_deterministically(spark):
    labels = make_df(spark, "doc_id long, label int", [(1, 0), (2, 1)])
    docs = documents(spark, [*[(1, prose(n)) for n in range(300)], (2, toxic_text(2))])
    sample = toxicity._sample_training_texts(docs, labels, 5, 10**6)
    assert sample["label"].to_pylist() == [0, 1]
    assert sample == toxicity._sample_training_texts(
        docs.repartition(7), labels, 5, 10**6
    )


@pytest.mark.parametrize("rows", [[], TRAINING_ROWS[:3]], ids=["none", "one class"])
def test_keeps_all_documents_without_toxic_examples(spark, rows):
    docs = documents(spark, rows)
    labels = make_df(spark, "doc_id long, label int", [(n, 0) for n, _ in rows])
    assert_documents_retained(
        toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels)), rows
    )
