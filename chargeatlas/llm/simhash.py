"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and BK-trees.

Fingerprints are deduplicated first, so exact copies share one node. They are then partitioned
into shards such that any two within the search radius share a shard. Each shard is indexed in
BK-trees of bounded size, and the matching pairs are grouped into connected components.

An oversized shard has several trees, so a second pass finds the edges between them. By then
most members of a dense cluster are in one group, and only the few outside it are used as queries.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    lower,
    lpad,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from chargeatlas.llm.batches import apply_text_udf
from chargeatlas.llm.bk_trees import find_links, grow_trees
from chargeatlas.llm.documents import document_key, join_documents
from chargeatlas.operators.components import connected_components
from chargeatlas.operators.joins import MAX_BROADCAST_ROWS, skew_safe_join
from chargeatlas.operators.ranking import first_per_key
from chargeatlas.operators.reshape import union_all
from chargeatlas.storage.scratch import Materializer, materialize, scratch_tables

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TREE_CAPACITY = 1_024

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash: the bits set in over half of the XXH64 shingle hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Text shorter than a
    shingle is treated as one shingle; text with no words has fingerprint 0.
    """
    words = text.encode().lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    votes = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        columns = [
            words[start + i : start + i + _SHINGLE_BATCH_SIZE] for i in range(width)
        ]
        digests = b"".join(
            [xxhash.xxh64_digest(b" ".join(s), _SEED) for s in zip(*columns)]
        )
        votes += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
    return int.from_bytes(np.packbits(2 * votes > n_shingles).tobytes(), signed=True)


def _split_shards(members: DataFrame, radius: int) -> DataFrame:
    """Assign each ``fingerprint`` to ``radius + 1`` sub-shards keyed on additional bits.

    The bits outside the shard's ``mask`` are split into ``radius + 1`` bands. Two fingerprints
    within the radius must match on at least one band, so they still share a sub-shard.
    """
    band_bits = f"filter(free, (bit, place) -> place % {radius + 1} = band)"
    extended_mask = (
        f"aggregate({band_bits}, mask, (fixed, bit) -> fixed | shiftleft(1L, bit))"
    )
    return (
        members.withColumn(
            "free", expr("filter(sequence(0, 63), b -> bit_get(mask, b) = 0)")
        )
        .withColumn("band", explode(sequence(lit(0), lit(radius))))
        .withColumn("mask", expr(extended_mask))
        .withColumn("shard", expr("xxhash64(shard, mask, fingerprint & mask)"))
        .select(members.columns)
    )


def _with_groups(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each ``fingerprint``'s component as ``group``, defaulting to the fingerprint itself."""
    grouped = df.join(components.toDF("fingerprint", "group"), "fingerprint", "left")
    return grouped.withColumn("group", coalesce("group", "fingerprint"))


@dataclass(frozen=True)
class _FingerprintSearch:
    """Stages of a fingerprint search; ``keep`` materializes their results for its duration."""

    radius: int
    capacity: int
    most_broadcast_nodes: int
    keep: Materializer

    def trees(self, members: DataFrame) -> DataFrame:
        """Build one BK-tree per ``shard``, or several if its ``count`` exceeds the capacity."""
        tree_id = f"pmod(xxhash64(shard, fingerprint), ceil(coalesce(count, 1) / {self.capacity}))"
        return self.keep(
            members.groupBy("shard", "count", expr(tree_id).alias("tree"))
            .agg(sort_array(collect_set("fingerprint")).alias("fingerprints"))
            .filter("size(fingerprints) > 1 OR count > 1")
            .withColumn("parents", arrow_udf(grow_trees, "array<int>")("fingerprints"))
        )

    def links(self, trees: DataFrame, queries: DataFrame) -> DataFrame:
        """Search each tree with its list of ``queries`` and return the distinct edges found.

        The trees are broadcast if their total node count is within the limit; otherwise a
        sort-merge join is used. The search is CPU-heavy relative to its input size, so the
        partition count is set explicitly to prevent coalescing.
        """
        (n_nodes,) = trees.agg(F.sum(size("parents"))).first()
        hinted = trees.hint(
            "broadcast" if (n_nodes or 0) <= self.most_broadcast_nodes else "merge"
        )
        n_partitions = int(trees.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        joined = queries.repartition(n_partitions, "shard", "tree").join(
            hinted, ["shard", "tree"]
        )
        return joined.mapInArrow(
            partial(find_links, radius=self.radius), "a long, b long"
        ).distinct()

    def undecided(self, members: DataFrame) -> DataFrame:
        """Return the members of multi-group shards, with each shard's ``largest`` group.

        Any edge that merges groups has an endpoint outside the largest group, so only those
        members are needed as queries. Shards are split until their query count is within capacity.
        """
        is_oversized = col("askers") > self.capacity
        parts = []
        while True:
            members = self.keep(members)
            group_sizes = members.groupBy("shard", "group").agg(
                count("*").alias("size")
            )
            shard_stats = group_sizes.groupBy("shard").agg(
                expr("sum(size) AS count"),
                expr("sum(size) - max(size) AS askers"),
                expr("max(struct(size, group)).group AS largest"),
            )
            multi_group_shards = self.keep(shard_stats.filter("askers > 0"))
            parts.append(
                members.join(multi_group_shards.filter(~is_oversized), "shard")
            )
            if (oversized := multi_group_shards.filter(is_oversized)).isEmpty():
                return union_all(parts)
            members = _split_shards(
                members.join(oversized, "shard", "semi"), self.radius
            )


def group_fingerprints(
    nodes: DataFrame,
    max_distance: int = MAX_DISTANCE,
    capacity: int = TREE_CAPACITY,
    max_broadcast_nodes: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add ``group``, the minimum fingerprint in each node's connected component.

    ``nodes`` must be materialized and unique on ``fingerprint``. Each tree holds at most roughly
    ``capacity`` nodes, and the same bound applies to its queries. The result is exact: the
    capacity and broadcast limit affect only performance.
    """
    if capacity < 2**max_distance:
        raise ValueError("A tree must be able to hold 2 ** max_distance fingerprints")
    with scratch_tables() as checkpoint:
        search = _FingerprintSearch(
            max_distance, capacity, max_broadcast_nodes, checkpoint
        )
        root_shard = nodes.selectExpr("fingerprint", "0L AS shard", "0L AS mask")
        members = checkpoint(_split_shards(root_shard, max_distance))
        oversized = checkpoint(
            members.groupBy("shard").count().filter(col("count") > capacity)
        )

        trees = search.trees(members.join(oversized, "shard", "left"))
        queries = trees.selectExpr("shard", "tree", "fingerprints AS queries")
        components = connected_components(checkpoint(search.links(trees, queries)))
        if not oversized.isEmpty():
            unresolved = search.undecided(
                _with_groups(members.join(oversized, "shard", "semi"), components)
            )
            query_list = collect_list("fingerprint").alias("queries")
            shard_queries = (
                unresolved.filter("group != largest").groupBy("shard").agg(query_list)
            )
            trees = search.trees(unresolved)
            queries = skew_safe_join(
                trees.select("shard", "tree"), shard_queries, ["shard"], "inner"
            )
            components = connected_components(
                checkpoint(search.links(trees, queries).union(components))
            )
    return _with_groups(nodes, components)


def _group_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's document key, fingerprint, group, component ID and group size."""
    simhash_col = apply_text_udf(
        lambda text: fingerprint(text, shingle_words), "long", "text"
    )
    fingerprints = materialize(
        docs.select(document_key(), simhash_col.alias("fingerprint"))
    )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("document.doc_id").alias("least_id"), count("*").alias("copies")
        )
    )
    grouped = group_fingerprints(nodes, max_distance)
    group_stats = grouped.groupBy("group").agg(
        F.min("least_id").alias("component_id"), F.sum("copies").alias("group_size")
    )
    components = skew_safe_join(
        grouped.select("fingerprint", "group"), group_stats, ["group"]
    )
    return skew_safe_join(fingerprints, components, ["fingerprint"])


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id`` and ``group_size``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and each connected
    component is identified by its minimum document ID. Null and blank texts have fingerprint 0
    and are matched like any other; long texts are not truncated. ``component_id`` is null only
    if every ID in the component is null. Duplicate rows are preserved, extra columns are
    ignored, and empty input produces empty output.
    """
    grouped = _group_documents(docs, shingle_words, max_distance)
    return grouped.select(
        "document.doc_id", "fingerprint", "component_id", "group_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one row per ``near_duplicates`` group, preserving all columns.

    The row with the lowest ID is kept, with nulls last. Ties are broken by a hash of the row.
    """
    grouped = _group_documents(docs, shingle_words, max_distance)
    duplicates = materialize(
        grouped.filter("group_size > 1").select("document", "group").distinct()
    )
    singletons = join_documents(docs, duplicates, "anti")
    order_by = [asc_nulls_last("row.doc_id"), xxhash64(col("row").cast("string"))]
    representatives = first_per_key(
        join_documents(docs, duplicates, "inner"), ["group"], order_by
    )
    return singletons.select("row").union(representatives.select("row")).select("row.*")


def as_hex(fingerprints: Column) -> Column:
    """Format fingerprints as 16 lowercase hex digits."""
    return lower(lpad(F.hex(fingerprints), 16, "0"))
