"""Exact set-similarity joins: actors by their movies, and movies by their casts.

A naive self-join on movie or actor is quadratic in the size of the largest group. Both algorithms
avoid generating candidate pairs from very large casts or high-degree actors.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.graph.cast_graph import CastGraph
from tallymill.operators.joins import skew_safe_join, fan_out_join
from tallymill.operators.ranking import running_sums
from tallymill.runtime.workspace import Workspace, stored


def repeated_costars(graph: CastGraph) -> DataFrame:
    """Return actor pairs sharing at least two movies, with their Jaccard similarity as ``overlap``.

    Two such actors and two of their movies form a 4-cycle, and therefore two wedges with the same
    endpoints (see ``find_wedges``). Only actors on such cycles are paired.
    """
    workspace = Workspace(graph.spark, "costars")
    endpoint_cols = ["via_actor", "high", "low"]
    wedges = workspace.store_new(find_wedges(graph))
    repeated_endpoints = wedges.groupBy(*endpoint_cols).count().filter("count > 1")
    cycle_wedges = workspace.store_new(
        skew_safe_join(wedges, repeated_endpoints, endpoint_cols)
    )

    costar_groups = workspace.store_new(
        _find_costar_groups(cycle_wedges.filter("via_actor"))
    )
    partners = costar_groups.withColumnRenamed("actor_id", "partner_id")
    self_joined = fan_out_join(costar_groups, partners, ["movie_id", "troupe"])
    group_pairs = self_joined.filter("actor_id < partner_id")
    sorted_endpoints = "least(high, low)", "greatest(high, low)"
    direct_pairs = cycle_wedges.filter("NOT via_actor").selectExpr(
        *sorted_endpoints, "via"
    )
    cooccurrences = (
        group_pairs.select("actor_id", "partner_id", "movie_id")
        .union(direct_pairs)
        .distinct()
    )
    pairs = (
        cooccurrences.toDF("actor_a", "actor_b", "movie_id")
        .groupBy("actor_a", "actor_b")
        .count()
    )

    pairs = workspace.store_new(pairs.filter("count > 1"))
    movie_counts = graph.movie_counts()
    for side in "ab":
        pairs = pairs.join(
            movie_counts.toDF(f"actor_{side}", f"movies_{side}"), f"actor_{side}"
        )
    jaccard_expr = "count / (movies_a + movies_b - count) AS overlap"
    return pairs.selectExpr(
        "actor_a", "actor_b", "count AS shared_movies", jaccard_expr
    )


def find_wedges(graph: CastGraph) -> DataFrame:
    """Return the two-edge paths ``high``, ``via``, ``low`` in which ``high`` has the highest degree.

    ``via`` is an actor between two movies or a movie between two actors. Every 4-cycle has two such
    paths from its highest-degree node, and the cost per role is only the smaller of its endpoints'
    degrees (Chiba and Nishizeki, "Arboricity and Subgraph Listing Algorithms", 1985).
    """
    with_cast_sizes = graph.join_movies(graph.roles, graph.cast_sizes())
    with_degrees = graph.join_actors(with_cast_sizes, graph.movie_counts())
    actor_node = "struct(movies AS roles, true AS is_actor, actor_id AS id)"
    movie_node = "struct(cast_size AS roles, false AS is_actor, movie_id AS id)"
    both_directions = f"stack(2, {actor_node}, {movie_node}, {movie_node}, {actor_node}) AS (via, low)"
    edges = stored(
        with_degrees.filter("movies > 1 AND cast_size > 1").selectExpr(both_directions),
        "steps",
    )
    ascending_edges = edges.filter("low > via").selectExpr(
        "via.is_actor", "via.id", "low AS high"
    )
    return (
        fan_out_join(
            ascending_edges,
            edges.select("via.is_actor", "via.id", "low"),
            ["is_actor", "id"],
        )
        .filter("low < high")
        .selectExpr(
            "is_actor AS via_actor", "high.id AS high", "id AS via", "low.id AS low"
        )
    )


def _find_costar_groups(cycle_wedges: DataFrame) -> DataFrame:
    """Group the actors in each cast by another movie they share, whose id is stored in ``troupe``.

    A cast's groups are merged if they overlap so much that self-joining one group is cheaper.
    """
    both_directions = "stack(2, high, low, low, high) AS (movie_id, troupe)"
    members = cycle_wedges.selectExpr(both_directions, "via AS actor_id", "count")
    should_merge = F.sum("count") > F.count_distinct("actor_id") ** 2
    movies_to_merge = (
        members.groupBy("movie_id").agg(should_merge.alias("as_one")).filter("as_one")
    )
    flagged_members = skew_safe_join(members, movies_to_merge, "movie_id", "left")
    group_id_expr = "if(as_one, movie_id, troupe) AS troupe"
    return flagged_members.selectExpr("movie_id", group_id_expr, "actor_id").distinct()


def similar_casts(
    graph: CastGraph, min_similarity: float = 0.6, min_cast: int = 3
) -> DataFrame:
    """Return all movie pairs whose casts have a Jaccard similarity of at least ``min_similarity``.

    Uses prefix filtering (Chaudhuri et al. 2006; Xiao et al. 2008): sort each cast by ascending
    actor frequency. Two casts that share k members must then share one before their last k - 1,
    and the high-degree actors sort last.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"the similarity must be above 0 and at most 1, not {min_similarity}"
        )
    threshold = Fraction(str(min_similarity))
    workspace = Workspace(graph.spark, "similar-casts")
    prefixes = workspace.store(
        "prefixes", _build_cast_prefixes(graph, threshold, min_cast)
    )

    # The smaller cast of a pair must share a larger fraction of its members, so its prefix is shorter.
    size = F.col("cast_size")
    short_prefixes = prefixes.filter(
        _meets_similarity_threshold(F.col("remaining"), size, size, threshold)
    )
    small_side = short_prefixes.toDF(
        "actor_id", "small_id", "small_size", "small_remaining"
    )
    large_side = prefixes.toDF("actor_id", "large_id", "large_size", "large_remaining")
    sizes = F.col("small_size"), F.col("large_size")
    pair_cols = ["small_id", "large_id", "small_size", "large_size"]
    prefix_matches = (
        fan_out_join(large_side, small_side, "actor_id")
        .filter(F.array("small_size", "small_id") < F.array("large_size", "large_id"))
        .filter(
            _meets_similarity_threshold(
                F.least("small_remaining", "large_remaining"), *sizes, threshold
            )
        )
    )
    candidates = workspace.store(
        "candidates", prefix_matches.select(*pair_cols).distinct()
    )

    shared_count = F.col("count")
    return (
        fan_out_join(graph.roles.toDF("small_id", "actor_id"), candidates, "small_id")
        .join(graph.roles.toDF("large_id", "actor_id"), ["large_id", "actor_id"])
        .groupBy(*pair_cols)
        .count()
        .filter(_meets_similarity_threshold(shared_count, *sizes, threshold))
        .select(
            F.least("small_id", "large_id").alias("movie_a"),
            F.greatest("small_id", "large_id").alias("movie_b"),
            shared_count.alias("shared_actors"),
            (shared_count / (sum(sizes) - shared_count)).alias("similarity"),
        )
    )


def _build_cast_prefixes(
    graph: CastGraph, threshold: Fraction, min_cast: int
) -> DataFrame:
    """Return each cast's prefix: the members who could be the rarest one shared with a similar cast.

    ``remaining`` is the suffix length: the member plus the more frequent members of the cast.
    """
    members = running_sums(
        graph.join_actors(graph.roles, graph.movie_counts()),
        [F.desc("movies"), F.desc("actor_id")],
        {"remaining": F.lit(1)},
        keys=["movie_id"],
    ).withColumnRenamed("remaining_total", "cast_size")
    remaining = F.col("remaining")
    size = F.col("cast_size")
    prefixes = members.filter(
        (size >= min_cast)
        & (F.col("movies") > 1)
        & (remaining * threshold.denominator >= size * threshold.numerator)
        & _meets_similarity_threshold(remaining, size, F.lit(min_cast), threshold)
    )
    return prefixes.select("actor_id", "movie_id", "cast_size", "remaining")


def _meets_similarity_threshold(
    shared_count: Column, size: Column, other_size: Column, threshold: Fraction
) -> Column:
    """Check whether the Jaccard similarity reaches ``threshold``, using exact integer arithmetic."""
    return (
        shared_count * threshold.denominator
        >= (size + other_size - shared_count) * threshold.numerator
    )
