"""Degrees of separation using breadth-first search (BFS), with graph contraction for long paths.

Each iteration stores only the newly visited actors. A search that exceeds typical small-world depth
is advancing slowly through a long, narrow part of the graph, so ``shortest_paths`` handles the rest.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallymill.graph.cast_graph import CastGraph, RoleJoiner
from tallymill.graph.shortest_paths import shortest_paths
from tallymill.runtime.workspace import Workspace, stored
from tallymill.schemas import create_local_df, create_empty_df

DISTANCES_SCHEMA = {
    "actor_id": "bigint",
    "source_id": "bigint",
    "hops": "int",
    "via_id": "bigint",
}
# Maximum BFS depth before switching to contraction. This does not affect the results.
MAX_BFS_HOPS = 12

# Actor nodes sort first and so are contracted first, which merges actors linking the same few movies.
_ACTOR, _MOVIE, _FRONTIER = range(3)


def distances(graph: CastGraph, source_id: int | None = None) -> DataFrame:
    """Return each actor's ``hops`` from the source and the smallest co-star id one hop closer.

    The source defaults to the actor with the most movies. Unreachable actors get nulls.
    """
    actors = graph.movie_counts()
    if source_id is None:
        top_actor = actors.orderBy(F.desc("movies"), "actor_id").first()
        if top_actor is None:
            return create_empty_df(graph.spark, DISTANCES_SCHEMA)
        source_id = top_actor.actor_id
    with Workspace(graph.spark, "search") as workspace, graph.relay() as joiner:
        actor_hops = _breadth_first_search(graph, joiner, workspace, source_id)
        nearest_per_cast = _min_value_per_cast(
            joiner, actor_hops, F.struct("hops", "actor_id")
        )
        predecessors = stored(
            nearest_per_cast.groupBy("actor_id").agg(F.min("least").alias("least")),
            "nearest",
        )
    is_source = F.col("actor_id") == source_id
    return actors.join(predecessors, "actor_id", "left").select(
        "actor_id",
        F.lit(source_id).cast("bigint").alias("source_id"),
        F.when(is_source, 0).otherwise(F.col("least.hops") + 1).alias("hops"),
        F.when(~is_source, F.col("least.actor_id")).alias("via_id"),
    )


def _breadth_first_search(
    graph: CastGraph, joiner: RoleJoiner, workspace: Workspace, source_id: int
) -> DataFrame:
    """Return ``hops`` for every actor reachable from the source."""
    frontiers = [
        create_local_df(graph.spark, [(source_id, 0)], "actor_id bigint, hops int")
    ]
    for hops in range(1, MAX_BFS_HOPS + 1):
        costars = _min_value_per_cast(joiner, frontiers[-1], F.col("hops") + 1)
        observation = Observation()
        # A previously visited co-star can only be in one of the last two frontiers.
        candidates = reduce(DataFrame.union, [*frontiers[-2:], costars])
        min_hops = candidates.groupBy("actor_id").agg(F.min("hops").alias("hops"))
        next_frontier = min_hops.filter(F.col("hops") == hops).observe(
            observation, F.count("*").alias("actors")
        )
        frontiers.append(workspace.store_new(next_frontier))
        if not observation.get["actors"]:
            return reduce(DataFrame.union, frontiers)
    visited = reduce(DataFrame.union, frontiers)
    return visited.union(_compute_remaining_hops(graph, visited, workspace))


def _compute_remaining_hops(
    graph: CastGraph, visited: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return ``hops`` for the reachable actors beyond the BFS depth limit.

    The last frontier is collapsed into a single source node, and each role counts as half a hop.
    """

    def make_node(kind: int, node_id: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), node_id.cast("bigint").alias("id"))

    frontier_node = make_node(_FRONTIER, F.lit(0))
    movie_node = make_node(_MOVIE, F.col("movie_id"))
    actor_node = F.when(
        F.isnull("hops"), make_node(_ACTOR, F.col("actor_id"))
    ).otherwise(frontier_node)
    roles = graph.join_actors(graph.roles, visited, "left")
    edges = roles.filter(f"hops IS NULL OR hops = {MAX_BFS_HOPS}").select(
        actor_node, movie_node, F.lit(1)
    )
    actor_distances = shortest_paths(edges, frontier_node, workspace).filter(
        F.col("node.kind") == _ACTOR
    )
    return actor_distances.selectExpr(
        "node.id", f"int({MAX_BFS_HOPS} + distance DIV 2)"
    )


def _min_value_per_cast(
    joiner: RoleJoiner, actors: DataFrame, value: Column
) -> DataFrame:
    """Send each movie's minimum ``value`` among ``actors`` to its entire cast as ``least``."""
    min_value = F.min("least").alias("least")
    roles = joiner.from_actors(actors.select("actor_id", value.alias("least")))
    return joiner.from_movies(roles.groupBy("movie_id").agg(min_value)).select(
        "actor_id", "least"
    )
