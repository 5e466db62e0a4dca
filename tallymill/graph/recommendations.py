"""Recommend additional actors for a movie based on the communities of its cast.

The score is the probability that an actor is cast next under a mixture model: usually sample from
the community of a random cast member, and otherwise sample from all actors. In both cases actors
are weighted by their movie count.

Within one community, and within the global ranking, the score is therefore monotonic in the movie
count. The top k are among the first k actors of those rankings who are not already in the cast,
so the exact result needs no cross join of movies and actors. Movies are joined to the rankings in
blocks of candidates, and actors who cannot reach the top k are pruned before the final ranking.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.numbers import sum_or_zero
from tallymill.graph.cast_graph import CastGraph
from tallymill.graph.communities import circle_labels
from tallymill.operators.joins import skew_safe_join
from tallymill.operators.ranking import number_rows, top_per_group
from tallymill.runtime.session import task_count
from tallymill.runtime.workspace import materialize, stored

COMMUNITY_WEIGHT = 0.8
# Number of ranked candidates packed into one row. Does not affect the result.
CANDIDATE_BLOCK_SIZE = 32
# Sentinel above every real score, marking an actor who is already in the cast.
_ALREADY_CAST_SCORE = float("inf")


def recommend_actors(
    roles: DataFrame, movies: DataFrame, actors: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` additional actors for each movie, with ``slot`` (rank) and ``score``.

    Only actors in ``actors`` with a role in one of ``movies`` are recommended. A movie without a
    cast gets the actors with the most movies.
    """
    movie_ids = movies.select("movie_id").dropna().distinct()
    matched_roles = skew_safe_join(roles, movie_ids, "movie_id", "semi")
    actor_ids = actors.select("actor_id").distinct()
    graph = CastGraph(skew_safe_join(matched_roles, actor_ids, "actor_id", "semi"))
    labels = circle_labels(graph)
    actor_count, role_count = labels.agg(F.count("*"), sum_or_zero("movies")).first()

    # All rankings share one position index (`seat`): the global ranking first, then each community.
    popularity_order = [F.desc("movies"), "actor_id"]
    global_ranking = number_rows(labels, popularity_order, "seat", start=0)
    community_rankings = number_rows(
        labels, ["label", *popularity_order], "seat", start=actor_count
    )
    members = stored(_add_community_stats(community_rankings), "rosters")
    global_affinities = movie_ids.join(graph.cast_sizes(), "movie_id", "left").select(
        "movie_id",
        F.lit(0).alias("first_seat"),
        F.lit(max(actor_count, 1)).alias("seats"),
        F.coalesce("cast_size", F.lit(0)).alias("hired"),
        F.lit(0.0).alias("pull"),
    )
    affinities = materialize(
        global_affinities.unionByName(_compute_community_affinity(graph, members))
    )
    rankings = global_ranking.withColumn("first_seat", F.lit(0)).unionByName(
        members.drop("seats", "roles")
    )
    scored = _filter_top_candidates(
        graph, _score_candidate_blocks(affinities, rankings, role_count, k)
    )
    top_k = top_per_group(scored, ["movie_id"], [F.desc("score"), "actor_id"], k)
    return top_k.select("movie_id", "slot", "actor_id", "score")


def _score_candidate_blocks(
    affinities: DataFrame, rankings: DataFrame, role_count: int, k: int
) -> DataFrame:
    """Return the scored candidates (``offers``) for each affinity row and candidate block.

    Where set, ``floor`` is a score threshold that at least k actors outside the cast reach.
    """
    block_start = (
        F.col("seat") - (F.col("seat") - F.col("first_seat")) % CANDIDATE_BLOCK_SIZE
    ).alias("bench")
    sorted_actors = F.sort_array(F.collect_list(F.struct("seat", "actor_id", "movies")))
    blocks = rankings.groupBy(block_start).agg(sorted_actors.alias("actors"))

    required_count = F.greatest(F.col("hired") + k, F.lit(1))
    last_position = F.col("first_seat") + F.least("seats", required_count) - 1
    block_starts = F.explode(
        F.sequence("first_seat", last_position, F.lit(CANDIDATE_BLOCK_SIZE))
    )
    remaining_count = (last_position - F.col("bench") + 1).cast("int")
    role_weight = COMMUNITY_WEIGHT * F.col("pull") + (1 - COMMUNITY_WEIGHT) / max(
        role_count, 1
    )
    candidates = F.transform(
        F.slice("actors", 1, remaining_count),
        lambda a: F.struct(
            a.actor_id.alias("actor_id"), (a.movies * role_weight).alias("score")
        ),
    )
    threshold = F.when(
        F.col("seats") >= required_count,
        F.get("actors", remaining_count - 1).movies * role_weight,
    )
    joined = skew_safe_join(
        affinities.withColumn("bench", block_starts), blocks, "bench"
    )
    return joined.select(
        "movie_id", candidates.alias("offers"), threshold.alias("floor")
    )


def _filter_top_candidates(graph: CastGraph, scored_blocks: DataFrame) -> DataFrame:
    """Return the max ``score`` of each non-cast actor who meets the movie's highest threshold."""
    cast_sentinel = F.array(
        F.struct("actor_id", F.lit(_ALREADY_CAST_SCORE).alias("score"))
    )
    return (
        scored_blocks.union(graph.roles.select("movie_id", cast_sentinel, F.lit(None)))
        # A fixed partition count stops AQE from sizing partitions by the not yet exploded rows.
        .repartition(task_count(graph.spark), "movie_id")
        .withColumn("floor", F.max("floor").over(Window.partitionBy("movie_id")))
        .select("movie_id", "floor", F.inline("offers"))
        .filter("floor IS NULL OR score >= floor")
        .groupBy("movie_id", "actor_id")
        .agg(F.max("score").alias("score"))
        .filter(F.col("score") < _ALREADY_CAST_SCORE)
    )


def _add_community_stats(community_rankings: DataFrame) -> DataFrame:
    """Add each community's offset (``first_seat``), size (``seats``) and role count (``roles``)."""
    community_stats = community_rankings.groupBy("label").agg(
        F.min("seat").alias("first_seat"),
        F.count("*").alias("seats"),
        F.sum("movies").alias("roles"),
    )
    return skew_safe_join(community_rankings, community_stats, "label")


def _compute_community_affinity(graph: CastGraph, members: DataFrame) -> DataFrame:
    """Return one row per movie and community represented in its cast.

    Each row has the community's offset and size, the number of its members in the cast
    (``hired``) and its affinity weight (``pull``).
    """
    return (
        graph.join_actors(graph.join_movies(graph.roles, graph.cast_sizes()), members)
        .groupBy("movie_id", "cast_size", "first_seat", "seats", "roles")
        .agg(F.count("*").alias("hired"))
        .withColumn("pull", F.col("hired") / F.col("cast_size") / F.col("roles"))
        .drop("cast_size", "roles")
    )
