"""Community detection on the co-star graph using label propagation.

Movie and actor labels are updated alternately. A movie takes the top-voted label of its cast. An
actor takes the label with the most support from their movies. Each movie is weighted by its top
label's vote share (``unity``), so a large cast of unrelated actors has almost no effect. Label
propagation alone often splits a community in two, so between votes a community may be merged into
a larger one to which it is strongly connected.

The labels cannot oscillate. A vote moves an actor either to a label that increases agreement within
casts or, on a tie, to the label with the higher hash, and a merge reduces the number of labels.

Most communities converge in a few iterations, but the slowest take longer as the graph grows, so
the vote aggregates are maintained incrementally. Once few actors change label, only their movies
are recomputed: the old contributions are subtracted and the new ones added. The result is identical
to a full recomputation.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.graph.cast_graph import CastGraph, RoleJoiner
from tallymill.operators.joins import HotKeys, skew_safe_join
from tallymill.runtime.session import can_broadcast
from tallymill.runtime.workspace import Workspace

# Actors with more movies than this are down-weighted, so hubs do not merge all communities.
FULL_WEIGHT_MOVIES = 20
# Merge a community into another if their edge weight exceeds chance by this share of its volume.
MERGE_THRESHOLD = 0.08
MAX_TURNS = 500
# Recompute all movies if the actors whose label changed hold more than this share of the roles.
RECOUNT_SHARE = 0.05
# Maximum number of incremental updates to accumulate before compacting them into one table.
_MAX_INCREMENTAL_UPDATES = 8
# Votes are scaled to integers so that ties and results do not depend on summation order.
_VOTE_SCALE = 10_000


def circle_labels(graph: CastGraph) -> DataFrame:
    """Run label propagation until no label changes and return each actor's ``movies`` and ``label``."""
    workspace = Workspace(graph.spark, "circles")
    singletons = graph.movie_counts().withColumn("label", F.col("actor_id"))
    with graph.relay() as joiner:
        initial_labels = workspace.store(
            "labels",
            _update_actor_labels(
                workspace, singletons, _compute_label_support(joiner, singletons)
            ),
        )
        for labels in islice(
            _iterate_label_propagation(graph, joiner, workspace, initial_labels),
            MAX_TURNS,
        ):
            if labels.filter("label != before").isEmpty():
                return labels.drop("before")
    raise RuntimeError(f"the circles did not settle in {MAX_TURNS} turns")


def run_propagation_step(
    graph: CastGraph, joiner: RoleJoiner, workspace: Workspace, labels: DataFrame
) -> DataFrame:
    """Merge communities, then vote once. Each actor's previous label is returned in ``before``."""
    return next(_iterate_label_propagation(graph, joiner, workspace, labels))


def communities(graph: CastGraph) -> DataFrame:
    """Return each actor's community, identified by its smallest actor id, and the community size.

    ``inside_share`` is the fraction of the actor's co-star edges that stay within the community;
    it is null for an actor without co-stars.
    """
    labels = circle_labels(graph).drop("movies")
    community_stats = labels.groupBy("label").agg(
        F.min("actor_id").alias("community_id"), F.count("*").alias("community_size")
    )
    roles = graph.join_actors(
        graph.join_movies(graph.roles, graph.cast_sizes()), labels
    )
    cast_label_counts = roles.groupBy("movie_id", "label").agg(
        F.count("*").alias("party_size")
    )
    inside_share = F.try_divide(
        F.sum(F.col("party_size") - 1), F.sum(F.col("cast_size") - 1)
    )
    roles_by_actor = skew_safe_join(
        roles, cast_label_counts, ["movie_id", "label"]
    ).groupBy("actor_id")
    members = skew_safe_join(labels, community_stats, "label").drop("label")
    return members.join(
        roles_by_actor.agg(inside_share.alias("inside_share")), "actor_id"
    )


def _iterate_label_propagation(
    graph: CastGraph, joiner: RoleJoiner, workspace: Workspace, labels: DataFrame
) -> Iterator[DataFrame]:
    """Yield the labels after each iteration.

    Invariants: ``edges`` holds the community edges for the labels in the ``before`` column, and
    ``support_tables`` sums to the label support for the labels in the ``voted`` column.
    """
    edges = workspace.store("ties", _compute_community_edges(graph, joiner, labels))
    support_tables = []
    (total_votes,) = edges.agg(F.sum("votes")).first()
    while True:
        merged = _merge_communities(
            workspace, labels.withColumn("before", F.col("label")), edges, total_votes
        )
        changed_votes = (
            _get_changed_votes(graph, joiner, workspace, merged, "voted")
            if support_tables
            else None
        )
        labels = merged.withColumn("voted", F.col("label"))
        if changed_votes is None:
            support = workspace.store(
                "backing-0", _compute_label_support(joiner, merged)
            )
            support_tables = [support]
        else:
            if len(support_tables) > _MAX_INCREMENTAL_UPDATES:
                support_tables = [
                    workspace.store(
                        "backing-0", reduce(DataFrame.union, support_tables)
                    )
                ]
            support_tables.append(
                workspace.store(
                    f"backing-{len(support_tables)}",
                    _compute_label_support_delta(changed_votes),
                )
            )
            affected_support = reduce(DataFrame.union, support_tables).join(
                support_tables[-1], "actor_id", "semi"
            )
            support = _sum_nonzero_by_key(affected_support, "actor_id", "label")
            # Actors whose support is unchanged keep the label they chose in the previous vote.
            labels = labels.withColumn("label", F.col("before"))
        labels = workspace.store(
            "labels", _update_actor_labels(workspace, labels, support)
        )
        yield labels.drop("voted")

        changed_votes = _get_changed_votes(graph, joiner, workspace, labels, "before")
        if changed_votes is None:
            edges = workspace.store(
                "ties", _compute_community_edges(graph, joiner, labels)
            )
        else:
            edges = workspace.store(
                "ties",
                _sum_nonzero_by_key(
                    edges.union(_compute_edge_weight_delta(changed_votes)),
                    "label",
                    "winner",
                ),
            )


def _get_changed_votes(
    graph: CastGraph,
    joiner: RoleJoiner,
    workspace: Workspace,
    labels: DataFrame,
    previous_label_col: str,
) -> DataFrame | None:
    """Return the roles of movies with a changed label, or None if a full recomputation is needed.

    Each role appears twice with its movie's ``winner`` and ``unity``: with ``sign`` -1 for the
    labels in ``previous_label_col``, and with ``sign`` 1 for the current labels.
    """
    label_changed = F.col("label") != F.col(previous_label_col)
    within_threshold = F.sum(
        F.col("movies") * label_changed.cast("int")
    ) <= RECOUNT_SHARE * F.sum("movies")
    if graph.has_huge_casts() or not labels.agg(within_threshold).first()[0]:
        return None
    affected_movies = joiner.from_actors(
        labels.filter(label_changed).select("actor_id")
    ).select("movie_id")
    casts = workspace.store("casts", joiner.from_movies(affected_movies.distinct()))
    is_broadcastable = can_broadcast(casts)
    roles = (
        casts.join(labels, "actor_id")
        if is_broadcastable
        else graph.join_actors(casts, labels)
    )
    signed_labels = F.expr(
        f"stack(2, -1, {previous_label_col}, 1, label) AS (sign, label)"
    )
    cast_window = Window.partitionBy("movie_id", "sign")
    vote_stats = {
        "winner": F.max_by("label", _votes_with_tiebreak()).over(cast_window),
        "unity": F.max("votes").over(cast_window) / F.sum("vote").over(cast_window),
        "voters": F.count("*").over(cast_window),
    }
    return (
        roles.select("movie_id", "actor_id", _vote_weight(), signed_labels)
        .repartition("movie_id")
        .withColumn(
            "votes", F.sum("vote").over(Window.partitionBy("movie_id", "sign", "label"))
        )
        .withColumns(vote_stats)
        .filter(F.col("voters") > 1)
    )


def _compute_label_support_delta(changed_votes: DataFrame) -> DataFrame:
    signed_votes = F.col("sign") * F.ceil(_VOTE_SCALE * F.col("unity"))
    deltas = changed_votes.select("actor_id", "winner", signed_votes, "sign")
    return _sum_nonzero_by_key(
        deltas.toDF("actor_id", "label", "votes", "voters"), "actor_id", "label"
    )


def _compute_edge_weight_delta(changed_votes: DataFrame) -> DataFrame:
    return (
        changed_votes.groupBy("movie_id", "sign", "label", "winner", "votes")
        .agg(
            F.count("*").alias("roles"),
            F.ceil(F.col("votes") * F.max("unity")).alias("ties"),
        )
        .selectExpr("label", "winner", "sign * votes", "sign * roles", "sign * ties")
    )


def _sum_nonzero_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Sum all non-key columns per key, dropping rows in which every sum is zero."""
    value_cols = [name for name in df.columns if name not in keys]
    sums = df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in value_cols))
    return sums.filter(" OR ".join(f"{name} != 0" for name in value_cols))


def _compute_label_support(joiner: RoleJoiner, labels: DataFrame) -> DataFrame:
    """Sum the votes that each actor's movies give to each label."""
    movie_labels = _select_top_label(_cast_votes(joiner, labels), "movie_id").filter(
        F.col("voters") > 1
    )
    movie_votes = movie_labels.select(
        "movie_id",
        F.col("winner").alias("label"),
        F.ceil(_VOTE_SCALE * F.col("unity")).alias("vote"),
    )
    return _aggregate_votes(joiner.from_movies(movie_votes), "actor_id")


def _update_actor_labels(
    workspace: Workspace, labels: DataFrame, support: DataFrame
) -> DataFrame:
    # Materializing gives Spark the table's size, so a small update is broadcast without a shuffle.
    top_labels = workspace.store(
        "chosen", _select_top_label(support, "actor_id").select("actor_id", "winner")
    )
    new_label = F.coalesce("winner", "label")
    updated = labels.join(top_labels, "actor_id", "left").withColumn("label", new_label)
    return updated.select(*labels.columns)


def _compute_community_edges(
    graph: CastGraph, joiner: RoleJoiner, labels: DataFrame
) -> DataFrame:
    """Compute edge weights between communities from the roles each has in movies won by the other."""
    votes = _cast_votes(joiner, labels)
    movie_labels = (
        _select_top_label(votes, "movie_id").filter(F.col("voters") > 1).drop("voters")
    )
    return (
        graph.join_movies(votes, movie_labels)
        .groupBy("label", "winner")
        .agg(
            F.sum("votes").alias("votes"),
            F.sum("voters").alias("roles"),
            F.sum(F.ceil(F.col("votes") * F.col("unity"))).alias("ties"),
        )
    )


def _merge_communities(
    workspace: Workspace, labels: DataFrame, edges: DataFrame, total_votes: int | None
) -> DataFrame:
    """Merge each community into the larger one whose edge weight to it most exceeds chance.

    A merge happens only if the normalized excess is at least ``MERGE_THRESHOLD``.
    """
    community_stats = edges.groupBy("label").agg(
        F.sum("votes").alias("volume"), F.sum("roles").alias("roles")
    )
    hot_keys = HotKeys.from_counts(community_stats, "label", "roles")
    volumes = community_stats.drop("roles")

    cross_edges = hot_keys.join(edges.filter("label != winner"), volumes).select(
        F.struct("volume", "label").alias("guest"),
        F.col("winner").alias("label"),
        "ties",
    )
    target = F.struct("volume", "label")
    expected_share = F.col("large.volume") / (total_votes or 1)
    merges = (
        hot_keys.join(cross_edges, volumes)
        .groupBy(
            F.least("guest", target).alias("small"),
            F.greatest("guest", target).alias("large"),
        )
        .agg((F.sum("ties") / F.col("small.volume") - expected_share).alias("excess"))
        .filter(F.col("excess") >= MERGE_THRESHOLD)
        .groupBy(F.col("small.label").alias("label"))
        .agg(F.max(F.struct("excess", "large.label"))["label"].alias("joins"))
    )
    merges = workspace.store("merges", merges)
    if merges.isEmpty():
        return labels
    merged = hot_keys.join(labels, merges, "left").withColumn(
        "label", F.coalesce("joins", "label")
    )
    return workspace.store("labels", merged.select(*labels.columns))


def _vote_weight() -> Column:
    weight = F.least(F.lit(1.0), FULL_WEIGHT_MOVIES / F.col("movies"))
    return F.ceil(_VOTE_SCALE * weight).alias("vote")


def _cast_votes(joiner: RoleJoiner, labels: DataFrame) -> DataFrame:
    actor_votes = labels.select("actor_id", "label", _vote_weight())
    return _aggregate_votes(joiner.from_actors(actor_votes), "movie_id")


def _aggregate_votes(votes: DataFrame, key: str) -> DataFrame:
    aggregates = [F.sum("vote").alias("votes"), F.count("*").alias("voters")]
    return votes.groupBy(key, "label").agg(*aggregates)


def _votes_with_tiebreak() -> Column:
    # The hash term is under half a vote. A numeric key, unlike a struct, avoids a sort aggregate.
    return F.col("votes") + F.xxhash64("label") / 2.0**65


def _select_top_label(vote_totals: DataFrame, key: str) -> DataFrame:
    """Return each key's top label (``winner``) and its vote share. Break ties by hash to avoid bias."""
    return vote_totals.groupBy(key).agg(
        F.max_by("label", _votes_with_tiebreak()).alias("winner"),
        (F.max("votes") / F.sum("votes")).alias("unity"),
        F.sum("voters").alias("voters"),
    )
