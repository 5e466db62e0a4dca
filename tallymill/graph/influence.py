"""PageRank of actors, with edges weighted by the number of shared movies.

Scaled so that an actor without co-stars has rank 1, the ranks solve ``rank = 1 + d·P·rank``,
where ``P`` is the transition matrix of the co-star graph. The graph is undirected, so ``P`` has
real eigenvalues, and Chebyshev iteration needs a third of the steps of power iteration.
"""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numbers import sum_or_zero
from tallymill.graph.cast_graph import CastGraph, RoleJoiner
from tallymill.runtime.workspace import Workspace

MAX_ITERATIONS = 500


def influence(
    graph: CastGraph, damping: float = 0.85, tolerance: float = 9e-4
) -> DataFrame:
    """Return each actor's PageRank ``score``.

    Scores sum to 1, and each has a relative error of at most ``tolerance``.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie between 0 and 1, not {damping}")
    degrees = (
        graph.join_movies(graph.roles, graph.cast_sizes())
        .groupBy("actor_id")
        .agg(F.count("*").alias("movies"), F.sum(F.col("cast_size") - 1).alias("links"))
    )
    workspace = Workspace(graph.spark, "influence")
    actors = workspace.store("degrees", degrees)
    actor_count, connected_count, total_degree = actors.agg(
        F.count("*"), F.count_if(F.col("links") > 0), sum_or_zero("links")
    ).first()

    # The initial ranks already have the correct sum, and every iteration preserves it.
    propagated_rank = connected_count * damping / (1 - damping)
    initial_rank = 1 + F.col("links") * (propagated_rank / max(total_degree, 1))
    state = actors.withColumns({"rank": initial_rank, "previous": initial_rank})
    # Each convergence check costs a pass, so defer them until the known rate predicts convergence.
    convergence_rate = damping / (1 + math.sqrt(1 - damping**2))
    first_check_step = math.log(tolerance / 4, convergence_rate) if total_degree else 0
    with graph.relay() as joiner:
        for step, weight in enumerate(_chebyshev_weights(damping), start=1):
            state = workspace.store(
                "ranks", _run_pagerank_step(joiner, state, damping, weight)
            )
            if (
                step >= first_check_step
                and _compute_error_bound(state, damping) <= tolerance
            ):
                score = F.col("improved") / (actor_count + propagated_rank)
                return state.select("actor_id", score.alias("score"))
    raise RuntimeError(
        f"the ranks did not come within {tolerance} in {MAX_ITERATIONS} steps"
    )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    for _ in range(MAX_ITERATIONS - 1):
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight


def _run_pagerank_step(
    joiner: RoleJoiner, state: DataFrame, damping: float, weight: float
) -> DataFrame:
    """Run one iteration: sum rank contributions per movie, then per actor, excluding their own."""
    contribution = F.coalesce(F.try_divide("rank", "links"), F.lit(0.0))
    role_contributions = joiner.from_actors(
        state.select("actor_id", contribution.alias("share"))
    )
    movie_totals = role_contributions.groupBy("movie_id").agg(
        F.sum("share").alias("pot")
    )
    actor_totals = (
        joiner.from_movies(movie_totals)
        .groupBy("actor_id")
        .agg(F.sum("pot").alias("got"))
    )
    updated_rank = 1 + damping * (F.col("got") - F.col("movies") * contribution)
    return state.join(actor_totals, "actor_id").select(
        "actor_id",
        "movies",
        "links",
        updated_rank.alias("improved"),
        (F.col("previous") + weight * (updated_rank - F.col("previous"))).alias("rank"),
        F.col("rank").alias("previous"),
    )


def _compute_error_bound(state: DataFrame, damping: float) -> float:
    """Return an upper bound on the relative error of every ``improved`` rank.

    A residual of at most ``e`` at every node causes a relative error of at most ``e``. So does a
    residual of at most ``e·(1-d)·c·links``, where ``c`` is the minimum rank per edge, because ``P``
    leaves the degree vector unchanged. Combining both bounds keeps the large residual of a
    high-degree actor from forcing extra iterations.
    """
    (min_rank_per_edge,) = state.agg(F.min(F.try_divide("improved", "links"))).first()
    residual_scale = 1 + (1 - damping) * max(min_rank_per_edge or 0.0, 0.0) * F.col(
        "links"
    )
    (max_residual,) = state.agg(
        F.max(F.abs(F.col("improved") - F.col("previous")) / residual_scale)
    ).first()
    return 2 * (max_residual or 0.0)
