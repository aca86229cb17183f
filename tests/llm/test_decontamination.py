import random
import re

import pytest

from chargeatlas.llm import decontamination, queries
from chargeatlas.session import session_settings
from chargeatlas.storage.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_words,
    assert_documents_retained,
    assert_matches_sql,
    documents,
    prose,
)
from tests.support import assert_rows, make_df, physical_plan

BENCHMARK_ITEMS = [
    (10, prose("item", 14)),
    (9, prose("item", 11)),
    (9, prose("item", 11)),
    (2, "Short, and rare!"),
    (3, "la " * 12),
    (None, "nameless item"),
    (4, None),
    (5, " ... "),
]
CONTAMINATION_ROWS = [
    (1, "Before " + prose("item", 14).upper().replace(" ", ",\n") + " after"),
    (2, prose("item", 9)),
    (3, "short and rare, short AND rare; short and not so rare"),
    (4, "la " * 5_000),
    (None, "a nameless item"),
    (906, prose("item", 10)),
    (5, prose("long", 60_000) + " short and rare"),
]


def benchmark(spark, items):
    return make_df(spark, "item_id long, text string, words string, start long", items)


def reference_matches(words, phrase, slop):
    """Yield the first and last word positions of each phrase match, using brute-force search."""
    for first in (pos for pos, word in enumerate(words) if word == phrase[0]):
        remaining = iter(enumerate(words[first : first + len(phrase) + slop], first))
        positions = [
            next((pos for pos, word in remaining if word == term), None)
            for term in phrase
        ]
        if None not in positions:
            yield first, positions[-1]


def reference_contamination(text, items, slop):
    words = ascii_words(text)
    exact_positions = set()
    proximity_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = ascii_words(item)
        for start in range(max(len(item) - 9, bool(item))):
            ngram = item[start : start + 10]
            for first, last in reference_matches(words, ngram, slop):
                proximity_positions.update(range(first, last + 1))
                if last - first + 1 == len(ngram):
                    exact_positions.update(range(first, last + 1))
                    matched_ids.add(item_id)
    return (
        len(words),
        len(exact_positions),
        len(proximity_positions),
        sorted(matched_ids - {None}),
    )


@pytest.mark.parametrize(("slop", "lists"), [(0, 1), (0, 3), (2, 2)])
def test_phrase_and_proximity_matches_in_repetitive_text(
    spark, monkeypatch, slop, lists
):
    rng = random.Random(slop + lists)
    texts = [
        rng.choices("abcde", [9, 5, 3, 1, 1], k=rng.randrange(60)) for _ in range(30)
    ]
    phrases = {tuple(rng.choices("abcdef", k=rng.randint(1, 4))) for _ in range(40)}
    expected = [
        (n, list(phrase), first, last, last - first + 1 == len(phrase))
        for n, words in enumerate(texts)
        for phrase in phrases
        for first, last in reference_matches(words, phrase, slop)
    ]
    docs = documents(spark, [(n, " ".join(words)) for n, words in enumerate(texts)])
    phrases_df = make_df(
        spark, "phrase array<string>", [(list(phrase),) for phrase in phrases]
    )
    monkeypatch.setattr(decontamination, "broadcast_if_few", lambda df: df)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        index = materialize(decontamination.build_postings(docs))
        matches_df = decontamination.find_phrases(docs, index, phrases_df, slop, lists)
    assert_rows(
        matches_df.selectExpr("document.doc_id", "* EXCEPT (document)"), expected
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [
        (EDGE_CASE_ROWS + CONTAMINATION_ROWS, BENCHMARK_ITEMS),
        (CONTAMINATION_ROWS[:3], []),
        ([], BENCHMARK_ITEMS),
    ],
    ids=["odd", "no items", "no documents"],
)
def test_edge_case_contamination_matches_reference(spark, rows, items):
    result = decontamination.measure_contamination(
        documents(spark, rows), benchmark(spark, items), slop=2
    )
    assert_rows(
        result,
        [(doc_id, *reference_contamination(text, items, 2)) for doc_id, text in rows],
    )


def test_only_contaminated_rows_are_dropped(spark):
    docs = documents(spark, EDGE_CASE_ROWS + CONTAMINATION_ROWS)
    clean_df = decontamination.drop_contaminated(
        docs, benchmark(spark, BENCHMARK_ITEMS)
    )
    assert_documents_retained(clean_df, [*EDGE_CASE_ROWS, (2, prose("item", 9))])


def test_overlap_matches_reference_sql_without_python_udfs(
    spark, data_dir, written_plans
):
    overlap_df = queries.benchmark_overlap(spark, data_dir)
    assert_matches_sql(overlap_df, "exact_benchmark_overlap", data_dir)
    assert not overlap_df.where("contaminated").isEmpty()
    plans = "".join([*written_plans, physical_plan(overlap_df)])
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", plans)


def test_long_text_with_dense_matches_runs_in_linear_time(spark):
    docs = documents(spark, [(1, "short and rare or not " * 100_000)])
    result = decontamination.measure_contamination(
        docs, benchmark(spark, BENCHMARK_ITEMS)
    )
    assert_rows(result, [(1, 500_000, 300_000, 300_000, [2])])
