import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import size

from chargeatlas.llm import bk_trees, queries, simhash
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_documents_retained,
    documents,
    prose,
)
from tests.support import assert_rows, make_df, collect_rows, read_table_rows


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints, radius=4):
    """Return the indices in each fingerprint's connected component, computed by brute force."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= radius
    labels, sentinel = np.arange(len(fingerprints)), len(fingerprints)
    while (
        (min_labels := np.where(adjacency, labels, sentinel).min(1, initial=sentinel))
        < labels
    ).any():
        labels = min_labels
    return [np.flatnonzero(labels == label) for label in labels]


def reference_result(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    for (doc_id, _), bits, component in zip(
        rows, fingerprints, reference_components(fingerprints)
    ):
        ids = {rows[member][0] for member in component} - {None}
        yield doc_id, f"{bits:016x}", min(ids, default=None), len(component)


def clustered_fingerprints():
    """Generate a dense cluster, a chain, a cluster varying in only 14 bits, and singletons."""
    rng = random.Random(3)

    def flip_bits(bits, count):
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(60):
        chain.append(flip_bits(chain[-1], 4))
    cluster = [flip_bits(centre, rng.randrange(7)) for _ in range(500)]
    low_entropy = [rng.getrandbits(14) << 20 for _ in range(300)]
    return sorted(
        {*cluster, *chain, *low_entropy, *(rng.getrandbits(64) for _ in range(200))}
    )


def signed(values):
    return np.array(values, np.uint64).view(np.int64).tolist()


def make_nodes_df(spark, values):
    return make_df(
        spark, "fingerprint long", [(fingerprint,) for fingerprint in signed(values)]
    )


def reference_component_roots(values):
    fingerprints = np.array(signed(values))
    return zip(
        fingerprints,
        [fingerprints[component].min() for component in reference_components(values)],
    )


def test_bk_trees_match_brute_force_and_key_children_by_distance():
    values = clustered_fingerprints()
    shards = [values[:700], values[700:701], values[701:]]
    column = pa.array(map(signed, shards), pa.list_(pa.int64()))
    parents = bk_trees.grow_trees(column)
    for nodes, parent_indices in zip(shards, parents.to_pylist()):
        edges = [
            (p, (nodes[p] ^ node).bit_count())
            for node, p in zip(nodes[1:], parent_indices[1:])
        ]
        assert len(set(edges)) == len(edges)

    matches = bk_trees.BKForest(column, parents).within(column, 4)
    pairs = sorted((values[a], values[b]) for batch in matches for a, b in zip(*batch))
    assert pairs == [
        (a, b)
        for shard in shards
        for a in shard
        for b in shard
        if (a ^ b).bit_count() <= 4
    ]


def test_bk_tree_search_prunes_most_nodes(monkeypatch):
    rng = random.Random(1)
    column = pa.array([signed([rng.getrandbits(64) for _ in range(1_000)])])
    forest = bk_trees.BKForest(column, bk_trees.grow_trees(column))
    popcount, visits = np.bitwise_count, []
    monkeypatch.setattr(
        np, "bitwise_count", lambda bits: visits.append(len(bits)) or popcount(bits)
    )
    list(forest.within(column, 2))
    assert sum(visits) < 0.1 * 1_000**2


@pytest.mark.parametrize(("capacity", "most_broadcast"), [(1_024, 10**6), (40, 0)])
def test_components_are_exact_across_tree_capacities_and_join_strategies(
    spark, written_plans, capacity, most_broadcast
):
    values = clustered_fingerprints()
    components = simhash.group_fingerprints(
        make_nodes_df(spark, values), 4, capacity, most_broadcast
    )
    assert_rows(components, reference_component_roots(values))
    search_plans = [
        plan.split("MapInArrow")[1] for plan in written_plans if "MapInArrow" in plan
    ]
    joins = [re.search(r"\w+Join", plan)[0] for plan in search_plans]
    assert joins == (["BroadcastHashJoin"] if most_broadcast else ["SortMergeJoin"] * 2)


def test_skewed_shard_of_dissimilar_fingerprints_splits_without_losing_edges(
    spark, monkeypatch
):
    rng = random.Random(4)
    band_mask = sum(1 << bit for bit in range(0, 64, 5))
    band_collisions = [rng.getrandbits(64) & ~band_mask for _ in range(300)]
    values = [*band_collisions, *[bits ^ 0b11110 for bits in band_collisions]]
    original_links = simhash._FingerprintSearch.links
    sizes = []

    def links_spy(self, trees, queries):
        sizes.extend(
            collect_rows(trees, size("parents"))
            + collect_rows(queries, size("queries"))
        )
        return original_links(self, trees, queries)

    monkeypatch.setattr(simhash._FingerprintSearch, "links", links_spy)
    assert_rows(
        simhash.group_fingerprints(make_nodes_df(spark, values), 4, 40),
        reference_component_roots(values),
    )
    assert max(sizes) <= (2 * 40,)


def test_near_duplicate_components_match_brute_force(spark, data_dir):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(data_dir, "documents")
    ]
    assert_rows(
        queries.near_duplicate_components(spark, data_dir), reference_result(rows)
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["none", "odd"])
def test_edge_cases_match_reference(spark, rows):
    rows = rows and [
        *rows,
        *enumerate(["one", "A b\vC", "a B c", "a b c d e", "É", "é"]),
    ]
    result = simhash.near_duplicates(documents(spark, rows))
    hex_df = result.withColumn("fingerprint", simhash.as_hex(result.fingerprint))
    assert_rows(hex_df, reference_result(rows))


def test_deduplication_keeps_one_row_per_component(spark):
    text = prose("copied", 3_000)
    duplicates = [(7, text), (3, text.upper()), (5, text + " more"), (None, text)]
    deduplicated = simhash.drop_near_duplicates(
        documents(spark, [*EDGE_CASE_ROWS, *duplicates])
    )
    non_blank_rows = {row for row in EDGE_CASE_ROWS if (row[1] or "").strip()}
    assert_documents_retained(
        deduplicated, [*non_blank_rows, (901, None), (3, text.upper())]
    )
