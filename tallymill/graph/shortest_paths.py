"""Single-source shortest paths for high-diameter graphs, in far fewer iterations than hops.

Each level contracts an independent set of low-degree nodes, replacing them with shortcut edges
between their neighbours, weighted by the length of the path through the contracted node. Distances
between the other nodes are preserved, and chains, ladders, cycles and trees lose a constant
fraction of their nodes per level. The remaining core is solved by iterative edge relaxation. The
levels are then expanded in reverse order, and each contracted node derives its distance from its
former neighbours.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallymill.operators.joins import HotKeys, skew_safe_join, repeated_joins
from tallymill.runtime.workspace import Workspace

# Contracting a node adds an edge per pair of its neighbours. The limit does not affect the result.
MAX_CONTRACTION_DEGREE = 12
# A level costs about this many relaxation iterations, and saves at most one per contracted node.
_MIN_NODES_PER_LEVEL = 5


def shortest_paths(edges: DataFrame, source: Column, workspace: Workspace) -> DataFrame:
    """Return the ``distance`` of every ``node`` reachable from the literal ``source``.

    ``edges`` has two node columns and a column of positive integer lengths. Edges are undirected
    and may be duplicated; self-loops and edges containing a null are ignored. The first level uses
    the nodes' natural order, so if one side of a bipartite graph sorts first, it is contracted in
    a single step. The result is backed by tables in ``workspace``.
    """
    edges = workspace.store_new(_deduplicate_edges(edges.dropna()))
    levels = []
    for level in count():
        directed_edges = _orient_edges(edges, source, level)
        observation = Observation()
        nodes = _find_contractible_nodes(directed_edges).observe(
            observation, F.count("*").alias("nodes")
        )
        nodes = workspace.store("bypassable", nodes)
        if level and observation.get["nodes"] < _MIN_NODES_PER_LEVEL:
            break
        flagged = skew_safe_join(
            directed_edges, nodes.withColumn("gone", F.lit(True)), "tail", "left"
        )
        contracted = flagged.filter("gone")
        retained = flagged.filter("gone IS NULL").drop("gone")
        remaining = _deduplicate_edges(
            retained.union(_build_shortcut_edges(contracted))
        ).withColumn("gone", F.lit(False))
        level_edges = workspace.store_new(remaining.union(contracted))
        edges = level_edges.filter("NOT gone").drop("gone")
        levels.append(level_edges.filter("gone").withColumnRenamed("head", "node"))

    distances = _relax_core_distances(edges, source, workspace)
    for contracted in reversed(levels[1:]):
        distances = workspace.store(
            "known", _add_contracted_distances(distances, contracted)
        )
    return _add_contracted_distances(distances, levels[0])


def _add_contracted_distances(
    distances: DataFrame, contracted_edges: DataFrame
) -> DataFrame:
    paths_by_node = skew_safe_join(contracted_edges, distances, "node").groupBy("tail")
    return distances.union(paths_by_node.agg(F.expr("min(distance + length)")))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Keep the shortest edge for each pair of distinct nodes."""
    endpoints = F.least("a", "b").alias("tail"), F.greatest("a", "b").alias("head")
    pairs = edges.toDF("a", "b", "length").filter("a != b").groupBy(*endpoints)
    return pairs.agg(F.min("length").cast("bigint").alias("length"))


def _orient_edges(edges: DataFrame, source: Column, level: int) -> DataFrame:
    """Orient edges by a node ordering that changes at each level and puts the source last."""

    def build_sort_key(endpoint: str) -> Column:
        is_source = F.col(endpoint) == source
        priority = F.xxhash64(F.lit(level), endpoint) if level else F.lit(0)
        return F.struct(
            is_source.alias("last"),
            priority.alias("lot"),
            F.col(endpoint).alias("node"),
        )

    sort_keys = build_sort_key("tail"), build_sort_key("head")
    tail = F.least(*sort_keys)["node"]
    head = F.greatest(*sort_keys)["node"]
    return edges.select(tail.alias("tail"), head.alias("head"), "length")


def _find_contractible_nodes(directed_edges: DataFrame) -> DataFrame:
    """Return the low-degree nodes with only outgoing edges, which form an independent set."""
    endpoints = directed_edges.selectExpr(
        "stack(2, tail, true, head, false) AS (tail, leaves)"
    )
    is_contractible = F.bool_and("leaves") & (F.count("*") <= MAX_CONTRACTION_DEGREE)
    return (
        endpoints.groupBy("tail")
        .agg(is_contractible.alias("fits"))
        .filter("fits")
        .select("tail")
    )


def _build_shortcut_edges(contracted_edges: DataFrame) -> DataFrame:
    """Build a shortcut edge between every pair of neighbours of each contracted ``tail``."""
    adjacency = contracted_edges.groupBy("tail").agg(
        F.collect_list(F.struct("head", "length")).alias("around")
    )
    return (
        adjacency.selectExpr("around", "posexplode(around) AS (place, a)")
        .selectExpr("a", "explode(slice(around, 1, place)) AS b")
        .selectExpr("a.head AS tail", "b.head", "a.length + b.length AS length")
    )


def _relax_core_distances(
    edges: DataFrame, source: Column, workspace: Workspace
) -> DataFrame:
    """Relax the edges of nodes whose distance just improved, until convergence (Bellman-Ford)."""
    arcs = edges.selectExpr(
        "stack(2, tail, head, head, tail) AS (node, next)", "length"
    )
    source_row = edges.sparkSession.range(1, numPartitions=1).select(source, "id")
    neighbours = arcs.filter(F.col("node") == source).drop("node")
    distances = (
        source_row.union(neighbours)
        .toDF("node", "distance")
        .withColumn("new", F.lit(True))
    )
    with repeated_joins(arcs, HotKeys.find(arcs, "node")) as join_arcs:
        while True:
            candidates = join_arcs(distances.filter("new")).selectExpr(
                "next node", "distance + length offer"
            )
            observation = Observation()
            relaxed = (
                distances.unionByName(candidates, allowMissingColumns=True)
                .groupBy("node")
                .agg(F.min("distance").alias("before"), F.min("offer").alias("offer"))
                .withColumn("distance", F.least("before", "offer"))
                .selectExpr("node", "distance", "NOT distance <=> before AS new")
                .observe(observation, F.count_if("new").alias("nodes"))
            )
            distances = workspace.store("known", relaxed)
            if not observation.get["nodes"]:
                return distances.drop("new")
