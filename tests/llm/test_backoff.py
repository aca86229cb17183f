import math
from collections import Counter

import pytest
import regex

from chargeatlas.llm import queries
from chargeatlas.llm.backoff import score_documents
from tests.llm.support import EDGE_CASE_ROWS, assert_matches_sql, documents, prose
from tests.support import assert_rows

ROWS = [(n, prose(n, n % 40, vocabulary=6 + n)) for n in range(60)]


def words_of(text):
    return tuple(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))


def reference_counts(texts, order):
    counts = Counter()
    for words in map(words_of, texts):
        counts[()] += len(words)
        for n in range(1, order + 1):
            counts.update(words[i : i + n] for i in range(len(words) - n + 1))
    return counts


def reference_score(text, counts, order):
    words = words_of(text)
    log_score = 0.0
    matched_orders = []
    for end in range(1, len(words) + 1):
        ngram = words[max(end - order, 0) : end]
        backoff_factor = 1.0
        while ngram and not counts[ngram]:
            ngram = ngram[1:]
            backoff_factor = backoff_factor * 0.4
        probability = (
            counts[ngram] / counts[ngram[:-1]] if ngram else 1 / (counts[()] + 1)
        )
        log_score += math.log10(backoff_factor * probability)
        matched_orders.append(len(ngram))
    perplexity = 10 ** (-log_score / len(words)) if words else None
    return (
        len(words),
        matched_orders.count(0),
        matched_orders.count(order),
        log_score,
        perplexity,
    )


def leave_one_out_scores(rows, order):
    counts = reference_counts([text for _, text in rows], order)
    return [
        (
            doc_id,
            *reference_score(text, counts - reference_counts([text], order), order),
        )
        for doc_id, text in rows
    ]


def test_score_matches_manual_calculation(spark):
    corpus = documents(spark, [(1, "a b c"), (2, "A b, d!")])
    # P(a) = 2/6; P(b | a) = 2/2; P(c | a b) = 1/2; b backs off twice; x is out of vocabulary.
    expected_score = math.log10(2 / 6 * 1 * 1 / 2 * (0.4**2 * 2 / 6) * (0.4**3 / 7))
    scores_df = score_documents(documents(spark, [(7, "a b c b x")]), corpus)
    assert_rows(scores_df, [(7, 5, 1, 1, expected_score, 10 ** (-expected_score / 5))])


@pytest.mark.parametrize("order", [1, 4])
def test_scores_are_independent_of_block_and_partition_size(spark, order):
    docs = documents(spark, ROWS)
    scores_df = score_documents(docs, order=order, block_bytes=300, partition_words=100)
    assert_rows(scores_df, leave_one_out_scores(ROWS, order))


@pytest.mark.parametrize(
    "rows",
    [
        [],
        EDGE_CASE_ROWS[:3],
        [*EDGE_CASE_ROWS, (1, "hot " * 30_000), (2, "hot hot hot")],
    ],
    ids=["none", "wordless", "odd"],
)
def test_edge_case_scores_match_reference(spark, rows):
    assert_rows(score_documents(documents(spark, rows)), leave_one_out_scores(rows, 3))


def test_fluency_scores_match_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.fluency_scores(spark, data_dir), "fluency_scores", data_dir
    )
