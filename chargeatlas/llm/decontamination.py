"""Detect benchmark passages in training documents using a positional inverted index.

The index holds a posting for every word of every document. For each test phrase, the posting lists
of its rarest terms are shifted by the terms' offsets and intersected, and the remaining candidates
are verified word by word. This avoids joining on common words. Everything runs in Spark SQL.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    get,
    inline,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    translate,
    xxhash64,
)

from chargeatlas.llm.documents import document_key, join_documents, sanitize_text
from chargeatlas.operators.joins import broadcast_if_few, skew_safe_join
from chargeatlas.storage.scratch import Materializer, materialize, scratch_tables

WINDOW_WORDS = 10
INTERSECTED_LISTS = 2

_WORD = r"[\p{Alnum}\P{ASCII}]+"


def _words() -> Column:
    """Extract words made of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    lowered = translate(sanitize_text(), string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowered, lit(_WORD), 0)


def _posting_doc_hash() -> Column:
    """Hash the document id and text. Collisions only add candidates to verify."""
    return xxhash64("doc_id", "text").alias("doc")


def build_postings(docs: DataFrame) -> DataFrame:
    """Build the inverted index: hashed ``term`` and ``doc`` and zero-based ``position`` per word.

    The index is document-partitioned, with each partition holding a shard of every posting list,
    so it needs no shuffle and has no hot keys. Materialize it to reuse it across benchmarks.
    """
    return (
        docs.select(_posting_doc_hash(), "text")
        .select("doc", posexplode(_words()).alias("position", "word"))
        .select(xxhash64("word").alias("term"), "doc", "position")
    )


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each sliding-window ``phrase`` per ``item_id``; a shorter item yields one phrase."""
    starts = f"sequence(1, greatest(size(words) - {window_words - 1}, 1))"
    return (
        benchmark.select("item_id", _words().alias("words"))
        .filter("size(words) > 0")
        .selectExpr("item_id", "words", f"explode({starts}) AS start")
        .selectExpr("item_id", f"slice(words, start, {window_words}) AS phrase")
        .distinct()
    )


def _select_rarest_terms(
    index: DataFrame, phrases: DataFrame, num_lists: int, keep: Materializer
) -> DataFrame:
    """Return each ``phrase_id`` with its ``length`` and its ``rarest`` terms and their offsets."""
    terms = phrases.selectExpr("phrase_id", "posexplode(phrase) AS (offset, word)")
    terms = terms.select("phrase_id", "offset", xxhash64("word").alias("term"))
    query_terms = broadcast_if_few(keep(terms.select("term").distinct()))
    frequencies = index.join(query_terms, "term", "semi").groupBy("term").count()
    by_frequency = sort_array(collect_list(struct("count", "offset", "term")))
    return (
        skew_safe_join(terms, frequencies, ["term"])
        .groupBy("phrase_id")
        .agg(
            count("*").alias("length"),
            F.slice(by_frequency, 1, num_lists).alias("rarest"),
        )
    )


def _intersect_postings(
    index: DataFrame, plans: DataFrame, slop: int, num_lists: int
) -> DataFrame:
    """Find candidate (doc, start) pairs where a phrase's rarest terms align within ``slop``."""
    slop_positions = expr(f"explode(sequence(position - {slop}, position))")
    candidates = (
        index.join(
            broadcast_if_few(plans.withColumn("term", expr("rarest[0].term"))), "term"
        )
        .withColumn("position", slop_positions)
        .withColumn("start", expr("position - rarest[0].offset"))
        .filter("start >= 0")
    )
    for rank in range(1, num_lists):
        probe = coalesce(get("rarest", rank), col("rarest")[0])
        query_terms = broadcast_if_few(plans.select(probe["term"].alias("term")))
        postings = index.join(query_terms, "term", "semi").withColumn(
            "position", slop_positions
        )
        expected = {"term": probe["term"], "position": col("start") + probe["offset"]}
        candidates = candidates.withColumns(expected).join(
            postings, ["doc", "position", "term"], "semi"
        )
    return candidates.select("phrase_id", "length", "doc", "start").distinct()


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, phrases: DataFrame, slop: int
) -> DataFrame:
    """Verify each candidate against the text, tokenizing only documents that have candidates."""
    candidate_docs = docs.select(_posting_doc_hash(), "doc_id", "text").join(
        broadcast_if_few(candidates.select("doc").distinct()), "doc", "semi"
    )
    spans_by_doc = candidates.groupBy("doc").agg(
        collect_set(struct("start", "length")).alias("spots")
    )
    passages = (
        skew_safe_join(candidate_docs, spans_by_doc, ["doc"], "inner")
        .select(document_key(), "doc", "spots", _words().alias("words"))
        .select("document", "doc", "words", inline("spots"))
        .withColumn("words", expr(f"slice(words, start + 1, length + {slop})"))
    )
    subsequence_sql = """aggregate(words, (0 AS found, 0 AS used), (so_far, word) -> if(
        so_far.found = size(phrase),
        so_far,
        (so_far.found + int(word = phrase[so_far.found]) AS found, so_far.used + 1 AS used)))"""
    return (
        passages.join(
            skew_safe_join(candidates, phrases, ["phrase_id"], "inner"),
            ["doc", "start", "length"],
        )
        .withColumn("walk", expr(subsequence_sql))
        .filter("get(words, 0) = phrase[0] AND walk.found = size(phrase)")
        .selectExpr(
            "document",
            "phrase",
            "start AS first_word",
            "start + walk.used - 1 AS last_word",
            "walk.used = size(phrase) AS is_exact",
        )
        .distinct()
    )


def find_phrases(
    docs: DataFrame,
    index: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    num_lists: int = INTERSECTED_LISTS,
) -> DataFrame:
    """Find all matches of each ``phrase`` (word array) in a materialized ``build_postings`` index.

    A match has the words in order, with at most ``slop`` other words inserted. Returns one row
    per ``document``, ``phrase`` and ``first_word``, with the earliest ``last_word`` and an
    ``is_exact`` flag. ``num_lists``, the number of posting lists to intersect, affects only speed.
    """
    with scratch_tables() as keep:
        phrases = keep(
            phrases.selectExpr("phrase", "xxhash64(phrase) AS phrase_id").distinct()
        )
        plans = keep(_select_rarest_terms(index, phrases, num_lists, keep))
        candidates = keep(_intersect_postings(index, plans, slop, num_lists))
        return materialize(_verify_candidates(docs, candidates, phrases, slop))


def _find_window_matches(docs: DataFrame, windows: DataFrame, slop: int) -> DataFrame:
    with scratch_tables() as keep:
        return find_phrases(docs, keep(build_postings(docs)), windows, slop)


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Measure the overlap of each row's full text with a benchmark of (item_id, text) rows.

    Alongside ``doc_id`` and ``n_words``, ``n_hit`` counts the words covered by an exact window
    match and ``item_ids`` lists the matching items, sorted and deduplicated. ``n_near`` also
    counts the words covered by matches with up to ``slop`` words inserted.

    Null and empty texts have no words, in both documents and items. Items with a null id count
    toward hits but are not listed. Each row is evaluated on its own text even if its id is null or
    not unique, and duplicate rows are preserved. Other columns are ignored. An empty benchmark
    produces no hits, and empty ``docs`` returns no rows.
    """
    windows = materialize(build_benchmark_windows(benchmark, window_words))
    matches = _find_window_matches(docs, windows, slop)
    hits = (
        matches.select(
            "document", "is_exact", explode(sequence("first_word", "last_word"))
        )
        .groupBy("document", "col")
        .agg(F.max("is_exact").alias("is_exact"))
        .groupBy("document")
        .agg(count_if("is_exact").alias("n_hit"), count("*").alias("n_near"))
    )
    exact_matches = matches.filter("is_exact").select("document", "phrase").distinct()
    items = (
        skew_safe_join(exact_matches, windows, ["phrase"], "inner")
        .groupBy("document")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    n_words = regexp_count(sanitize_text(), lit(_WORD)).cast("long").alias("n_words")
    word_counts = docs.select(document_key(), n_words)
    return skew_safe_join(
        word_counts, hits.join(items, "document", "left"), ["document"]
    ).selectExpr(
        "document.doc_id",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(n_near, 0) AS n_near",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop rows with an exact or near hit (see ``measure_contamination``), keeping all columns."""
    matches = _find_window_matches(
        docs, build_benchmark_windows(benchmark, window_words), slop
    )
    return join_documents(docs, matches.select("document").distinct(), "anti").select(
        "row.*"
    )
