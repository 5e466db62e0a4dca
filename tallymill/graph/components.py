"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of the longest path, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.graph.cast_graph import CastGraph
from tallymill.operators.joins import HotKeys
from tallymill.runtime.workspace import Workspace


def components(graph: CastGraph) -> DataFrame:
    """Return each actor's component, identified by its smallest actor id, and the component size."""
    min_actor_per_movie = graph.roles.groupBy("movie_id").agg(
        F.min("actor_id").alias("lead")
    )
    edges = graph.join_movies(graph.roles, min_actor_per_movie).select(
        "actor_id", "lead"
    )
    non_root_members = find_component_roots(edges).toDF("actor_id", "component_id")
    sizes = non_root_members.groupBy("component_id").agg(
        (F.count("*") + 1).alias("component_size")
    )
    members = (
        graph.roles.select("actor_id")
        .distinct()
        .join(non_root_members, "actor_id", "left")
        .select(
            "actor_id", F.coalesce("component_id", "actor_id").alias("component_id")
        )
    )
    hot_keys = HotKeys.from_counts(sizes, "component_id", "component_size")
    return hot_keys.join(members, sizes, "left").select(
        "actor_id",
        "component_id",
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
    )


def find_component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest reachable node.

    Nodes that are their own root are omitted. Edges may be duplicated and have either direction.
    """
    workspace = Workspace(edge_list.sparkSession, "components")
    oriented_edges = edge_list.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = workspace.store("links", oriented_edges.filter("high > low").distinct())
    while True:
        nodes = workspace.store("nodes", _summarize_neighbours(edges))
        if nodes.filter("below > 1 OR (below = 1 AND above > 0)").isEmpty():
            # Converged: every component is a star graph centred on its smallest node.
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        hot_keys = HotKeys.from_counts(
            nodes.withColumn("all", F.expr("below + above")), "node", "all"
        )
        edges = workspace.store("links", _contract_edges(edges, nodes, hot_keys))


def _summarize_neighbours(edges: DataFrame) -> DataFrame:
    """Count each node's neighbours with smaller (``below``) and larger (``above``) ids.

    ``parent`` is the minimum of the smaller neighbours, or null if there are none.
    """
    endpoints = F.array(
        F.struct(F.col("high").alias("node"), F.col("low").alias("lower")),
        F.struct(F.col("low").alias("node"), F.lit(None).alias("lower")),
    )
    return (
        edges.select(F.inline(endpoints))
        .groupBy("node")
        .agg(
            F.min("lower").alias("parent"),
            F.count("lower").alias("below"),
            F.count_if(F.isnull("lower")).alias("above"),
        )
    )


def _contract_edges(edges: DataFrame, nodes: DataFrame, hot_keys: HotKeys) -> DataFrame:
    # Large-star: reconnect each node's larger neighbours to its parent.
    parents = nodes.dropna(subset=["parent"]).select(
        F.col("node").alias("low"), "parent"
    )
    large_star_edges = hot_keys.named("low").join(edges, parents, "left")
    large_star_edges = large_star_edges.select(
        "high", F.coalesce("parent", "low").alias("low")
    )

    # Small-star: connect each node and its other smaller neighbours to its minimum neighbour.
    min_neighbours = large_star_edges.groupBy("high").agg(F.min("low").alias("lowest"))
    other_endpoint = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    edges_with_min = hot_keys.named("high").join(large_star_edges, min_neighbours)
    return edges_with_min.select(
        other_endpoint.alias("high"), F.col("lowest").alias("low")
    ).distinct()
