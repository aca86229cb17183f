"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from chargeatlas.operators.joins import skew_safe_join
from chargeatlas.storage.scratch import materialize, scratch_tables, successive_tables


def _assign_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each ``id`` a ``leader`` by following lowest-hash neighbours for two hops.

    The leader is whichever of the two nodes reached has the lower hash. The second hop contracts
    a star in one iteration, regardless of the hash of its centre.
    """
    hops = (
        edges.selectExpr("inline(array((a AS id, b AS other), (b AS id, a AS other)))")
        .groupBy("id")
        .agg(expr(f"min_by(other, xxhash64(other, {seed})) AS near"))
    )
    return skew_safe_join(hops, hops.toDF("near", "far"), ["near"], "inner").selectExpr(
        "id", f"if(xxhash64(near, {seed}) < xxhash64(far, {seed}), near, far) AS leader"
    )


def _contract(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        edges = skew_safe_join(
            edges, leaders.toDF(endpoint, "leader"), [endpoint], "inner"
        )
        edges = edges.withColumn(endpoint, col("leader")).drop("leader")
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``id`` in the undirected edges ``(a, b)`` with its ``component``'s minimum ID.

    Each iteration merges nodes that share a leader, shrinking the graph by a constant factor on
    average, until no edges remain. Even a path graph therefore takes only O(log n) iterations,
    each cheaper than the last. The hashes affect only performance. ``edges`` is evaluated more
    than once.
    """
    with scratch_tables() as checkpoint, successive_tables() as replace_checkpoint:
        leader_maps = [checkpoint(_assign_leaders(edges, seed=0))]
        while not (
            edges := replace_checkpoint(_contract(edges, leader_maps[-1]))
        ).isEmpty():
            leader_maps.append(
                checkpoint(_assign_leaders(edges, seed=len(leader_maps)))
            )

        labels = leader_maps.pop().toDF("id", "component")
        for leaders in reversed(leader_maps):
            joined = skew_safe_join(
                leaders, labels.toDF("leader", "component"), ["leader"]
            )
            labels = joined.selectExpr("id", "coalesce(component, leader) AS component")
        min_ids = labels.groupBy("component").agg(F.min("id").alias("least"))
        components = skew_safe_join(labels, min_ids, ["component"]).selectExpr(
            "id", "least AS component"
        )
        return materialize(components)
