"""Test the co-star graph algorithms against brute-force results on explicit actor pairs."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymill.graph.cast_graph import CastGraph
from tallymill.graph.communities import (
    _cast_votes,
    circle_labels,
    communities,
    run_propagation_step,
)
from tallymill.graph.components import components
from tallymill.graph.distance import distances
from tallymill.graph.influence import influence
from tallymill.graph.overlap import repeated_costars, similar_casts, find_wedges
from tallymill.graph.recommendations import COMMUNITY_WEIGHT, recommend_actors
from tallymill.graph.shortest_paths import shortest_paths
from tallymill.operators.ranking import top_per_group
from tallymill.runtime.workspace import Workspace
from tallymill.schemas import ROLES
from tallymill.sources.tables import read_table
from tests.comparison import assert_rows, collect_rows

HUB_ACTOR_ID = 500


def make_edge_case_roles():
    """Build roles that cover the graph edge cases.

    Includes a hub actor, two large casts, near-duplicate casts, a chain, a disconnected
    component, an isolated actor, duplicate rows and nulls.
    """
    rng = random.Random(3)
    casts = [
        rng.sample(range(60), rng.randint(1, 6)) + [HUB_ACTOR_ID] * (n % 2)
        for n in range(50)
    ]
    casts += [cast + rng.sample(range(60), rng.randint(0, 2)) for cast in casts[:15]]
    casts += [range(30), range(10, 34), [59, 104], [104, 101], [101, 103]]
    casts += [[-7, 200], [200, 2**62], [300]]
    roles = [(movie - 5, actor) for movie, cast in enumerate(casts) for actor in cast]
    return [*roles, *roles[:9], (None, 1), (1, None), (None, None)]


def make_community_roles(num_communities=8, community_size=12, movies_per_community=25):
    """Build planted communities with few edges between them and a hub actor linked to all."""
    rng, casts = random.Random(5), []
    for community in range(num_communities):
        for _ in range(movies_per_community):
            cast = set(
                rng.sample(
                    range(community * community_size, (community + 1) * community_size),
                    5,
                )
            )
            cast |= (
                {rng.randrange(num_communities * community_size)}
                if rng.random() < 0.1
                else set()
            )
            casts.append(cast | ({HUB_ACTOR_ID} if rng.random() < 0.5 else set()))
    return [
        (movie, actor) for movie, cast in enumerate(casts) for actor in sorted(cast)
    ]


def group_into_sets(roles, key_index):
    groups = defaultdict(set)
    for role in roles:
        if None not in role:
            groups[role[key_index]].add(role[1 - key_index])
    return groups


def compute_edge_weights(roles):
    return Counter(
        pair
        for cast in group_into_sets(roles, 0).values()
        for pair in permutations(cast, 2)
    )


def search(roles, source):
    edges, visited, hops = compute_edge_weights(roles), {source: (0, None)}, 0
    while frontier_edges := [
        (a, b) for a, b in edges if a in visited and b not in visited
    ]:
        hops += 1
        visited |= {b: (hops, a) for a, b in sorted(frontier_edges, reverse=True)}
    return visited


def compute_pairwise_overlaps(sets):
    return [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    ]


@pytest.fixture
def graph(table):
    return lambda roles: CastGraph(table(roles, ROLES))


@pytest.mark.usefixtures("as_if_large")
def test_repeated_costars(graph):
    roles = make_edge_case_roles()
    expected = [
        pair
        for pair in compute_pairwise_overlaps(group_into_sets(roles, 1))
        if pair[2] >= 2
    ]
    assert_rows(repeated_costars(graph(roles)), expected)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("similarity", "min_cast"), [(0.6, 3), (0.25, 1), (1.0, 2)])
def test_similar_casts(graph, similarity, min_cast):
    roles = make_edge_case_roles()
    casts = {
        movie: cast
        for movie, cast in group_into_sets(roles, 0).items()
        if len(cast) >= min_cast
    }
    expected = [
        pair for pair in compute_pairwise_overlaps(casts) if pair[3] >= similarity
    ]
    assert expected
    assert_rows(similar_casts(graph(roles), similarity, min_cast), expected)


def test_skewed_movie_and_actor_avoid_pair_explosion(spark, table):
    """A self-join on either hot key would produce billions of rows."""
    ids_df = spark.range(1, 60_001)
    large_cast_df = ids_df.selectExpr("0L", "id")
    hub_actor_df = ids_df.selectExpr("id", "0L")
    other_roles_df = ids_df.selectExpr("id", "explode(array(id, -id))")
    duplicate_cast_df = table([(-1, 0), (-1, 7), (-1, -7)], ROLES)
    skewed_graph = CastGraph(
        duplicate_cast_df.union(large_cast_df).union(hub_actor_df).union(other_roles_df)
    )
    assert_rows(
        repeated_costars(skewed_graph).drop("overlap"),
        [(-7, 0, 2), (-7, 7, 2), (0, 7, 2)],
    )
    assert_rows(similar_casts(skewed_graph), [(-1, 7, 3, 1.0)])


def test_wedge_count_is_linear_in_roles_for_grid_of_large_casts(spark, table):
    """Each actor is in one row cast and one column cast of a 200x200 grid; only 7 and -7 share both."""
    grid_df = spark.range(40_000).selectExpr(
        "explode(array(id % 200, 200 + id DIV 200))", "id"
    )
    graph = CastGraph(table([(7, -7), (200, -7)], ROLES).union(grid_df))
    assert find_wedges(graph).count() == 40_001
    assert_rows(repeated_costars(graph), [(-7, 7, 2, 1.0)])


@pytest.mark.usefixtures("as_if_large")
def test_components(graph):
    chain = random.Random(1).sample(range(1_000, 1_040), 40)
    roles = make_edge_case_roles() + [
        (1_000 + n, a) for n in range(39) for a in chain[n : n + 2]
    ]
    expected = {}
    for actor in group_into_sets(roles, 1):
        if actor not in expected:
            members = search(roles, actor)
            expected |= {
                member: (member, min(members), len(members)) for member in members
            }
    assert_rows(components(graph(roles)), list(expected.values()))


@pytest.mark.usefixtures("as_if_large")
def test_distances_default_to_actor_with_most_movies(graph):
    roles = make_edge_case_roles()
    bfs_tree = search(roles, HUB_ACTOR_ID)
    expected = [
        (actor, HUB_ACTOR_ID, *bfs_tree.get(actor, (None, None)))
        for actor in group_into_sets(roles, 1)
    ]
    assert_rows(distances(graph(roles)), expected)


def test_distances_from_explicit_source_in_cycle_graph(graph):
    cycle_roles = [
        (movie, actor % 9) for movie in range(9) for actor in (movie, movie + 1)
    ]
    expected = [
        (actor, 4, *hops_and_parent)
        for actor, hops_and_parent in search(cycle_roles, 4).items()
    ]
    assert_rows(distances(graph(cycle_roles), source_id=4), expected)


def test_distances_on_long_chains_converge_in_few_iterations(graph, monkeypatch):
    """Cover a chain with side actors, a longer detour, a branch ending in a cycle and an unreachable cycle."""
    ids = random.Random(2).sample(range(10_000), 900)
    paths = [
        ids[:501],
        [ids[40], *ids[501:700], ids[180]],
        [ids[300], *ids[700:800], ids[750]],
    ]
    edges = [
        edge for path in [*paths, [*ids[800:], ids[800]]] for edge in pairwise(path)
    ]
    casts = [
        [*edge, -movie - 1][: 2 + (movie % 9 == 0)] for movie, edge in enumerate(edges)
    ]
    roles = [(movie, actor) for movie, cast in enumerate(casts) for actor in cast]
    writes, original_store = [], Workspace.store
    monkeypatch.setattr(
        Workspace, "store", lambda *args: writes.append(1) or original_store(*args)
    )
    bfs_tree = search(roles, ids[0])
    expected = [
        (actor, ids[0], *bfs_tree.get(actor, (None, None)))
        for actor in group_into_sets(roles, 1)
    ]
    assert_rows(distances(graph(roles), source_id=ids[0]), expected)
    assert bfs_tree[ids[500]][0] == 500 and len(writes) < 60


def test_distances_on_long_ladder_graph_converge_in_few_iterations(graph, monkeypatch):
    """Cover a ladder graph, followed by casts that overlap by half, followed by one large cast."""
    ids = random.Random(4).sample(range(10_000), 1_000)
    ladder_sides = (ids[:201], ids[201:402])
    series_actors = ids[401:802]
    large_cast = ids[801:]
    casts = [
        *pairwise(ladder_sides[0]),
        *pairwise(ladder_sides[1]),
        *zip(*ladder_sides, strict=True),
        large_cast,
    ]
    casts += [
        series_actors[start : start + 8] for start in range(0, len(series_actors), 4)
    ]
    roles = [(movie, actor) for movie, cast in enumerate(casts) for actor in cast]
    writes, original_store = [], Workspace.store
    monkeypatch.setattr(
        Workspace, "store", lambda *args: writes.append(1) or original_store(*args)
    )
    bfs_tree = search(roles, ids[0])
    expected = [
        (actor, ids[0], *hops_and_parent) for actor, hops_and_parent in bfs_tree.items()
    ]
    assert_rows(distances(graph(roles), source_id=ids[0]), expected)
    assert bfs_tree[ids[-1]][0] > 300 and len(writes) < 100


@pytest.mark.usefixtures("as_if_large")
def test_shortest_paths_with_hub_tolerate_executor_loss(spark, table, losses):
    rng = random.Random(6)
    edges = [
        (n, rng.randrange(max(n - 3, 0), n), rng.randint(1, 9)) for n in range(1, 36)
    ]
    edges += [(0, n, 40) for n in range(10, 30)] + [(50, 51, 1), (7, 7, 1), (1, 0, 2)]
    expected = {3: 0}
    for a, b, length in edges * len(edges):
        for src, dst in ((a, b), (b, a)):
            if src in expected:
                expected[dst] = min(expected.get(dst, 10**9), expected[src] + length)
    edges_df = table([*edges, (None, 3, 1), (3, 35, None)], "a int, b int, length int")
    with Workspace(spark, "paths") as workspace:
        assert_rows(
            shortest_paths(edges_df, F.lit(3), workspace), list(expected.items())
        )
        assert_rows(
            shortest_paths(edges_df.filter("a < 0"), F.lit(3), workspace), [(3, 0)]
        )
    assert losses


@pytest.mark.usefixtures("as_if_large")
def test_influence_matches_exact_pagerank(graph):
    roles = make_edge_case_roles()
    actors = sorted(group_into_sets(roles, 1))
    weights = compute_edge_weights(roles)
    transitions = np.array(
        [[weights[a, b] for b in actors] for a in actors], dtype=float
    )
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(actors), 0.15 / len(actors))
    expected = np.linalg.solve(np.eye(len(actors)) - 0.85 * transitions.T, teleport)
    scores = dict(collect_rows(influence(graph(roles))))
    assert scores == pytest.approx(dict(zip(actors, expected, strict=True)), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1, abs=1e-12)


def test_detects_planted_communities_despite_hub_actor(graph):
    roles = [*make_community_roles(), (-1, 999)]
    actual = {actor: rest for actor, *rest in collect_rows(communities(graph(roles)))}
    assert [actual[actor][0] for actor in range(96)] == [
        actor // 12 * 12 for actor in range(96)
    ]
    assert actual[999] == [999, 1, None]
    neighbour_weights = {
        b: weight for (a, b), weight in compute_edge_weights(roles).items() if a == 0
    }
    internal_weight = sum(
        weight for b, weight in neighbour_weights.items() if actual[b][0] == 0
    )
    assert actual[0][2] == pytest.approx(
        internal_weight / sum(neighbour_weights.values())
    )


def test_label_propagation_reaches_fixed_point_or_raises(
    spark, medium_dir, monkeypatch
):
    graph = CastGraph(read_table(spark, medium_dir, "movie_actors"))
    labels_df = circle_labels(graph)
    with graph.relay() as relay, Workspace(spark, "turn") as workspace:
        assert_rows(
            run_propagation_step(graph, relay, workspace, labels_df).drop("before"),
            collect_rows(labels_df),
        )
    monkeypatch.setattr("tallymill.graph.communities.MAX_TURNS", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        circle_labels(graph)


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_late_iterations_recount_only_changed_movies(
    spark, graph, monkeypatch, request, broadcast_bytes
):
    """Many disjoint casts converge immediately; a dense subgraph and a chain need several iterations."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    request.addfinalizer(
        lambda: spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    )
    chain_roles = [
        (1_000 + movie, 1_000 + movie + offset)
        for movie in range(30)
        for offset in range(3)
    ]
    disjoint_roles = [(10_000 + actor // 3, 10_000 + actor) for actor in range(15_000)]
    cast_graph = graph(make_edge_case_roles() + chain_roles + disjoint_roles)
    full_recounts = []
    monkeypatch.setattr(
        "tallymill.graph.communities._cast_votes",
        lambda *args: full_recounts.append(1) or _cast_votes(*args),
    )
    labels = collect_rows(circle_labels(cast_graph))
    assert len(full_recounts) == 3
    monkeypatch.setattr("tallymill.graph.communities.RECOUNT_SHARE", -1)
    assert_rows(circle_labels(cast_graph), labels)
    assert len(full_recounts) >= 3 + 7


def test_recommendations_match_exact_top_k_and_recall_held_out_actors(graph, table):
    roles = make_community_roles()
    held_out = [role for role in roles[::23] if role[1] != HUB_ACTOR_ID]
    train_roles = sorted(set(roles) - set(held_out))
    casts = group_into_sets(train_roles, 0) | {-1: set()}
    movies_by_actor = group_into_sets(train_roles, 1)
    movies_df = table([(movie,) for movie in [*casts, 0]], "movie_id bigint")
    actors_df = table([(actor,) for actor in movies_by_actor], "actor_id bigint")
    orphan_roles = [(0, 777), (777, 0)]
    actual = collect_rows(
        recommend_actors(table(train_roles + orphan_roles, ROLES), movies_df, actors_df)
    )

    labels = {
        actor: label
        for actor, _, label in collect_rows(circle_labels(graph(train_roles)))
    }
    community_volume = Counter(labels[actor] for _, actor in train_roles)

    def score(cast, actor):
        share = sum(labels[member] == labels[actor] for member in cast) / max(
            len(cast), 1
        )
        per_movie = COMMUNITY_WEIGHT * share / community_volume[labels[actor]] + (
            1 - COMMUNITY_WEIGHT
        ) / len(train_roles)
        return len(movies_by_actor[actor]) * per_movie

    assert len(actual) == 10 * len(casts)
    for movie, cast in casts.items():
        top_scores = sorted(
            (score(cast, actor) for actor in movies_by_actor.keys() - cast),
            reverse=True,
        )[:10]
        movie_rows = sorted(row for row in actual if row[0] == movie)
        assert [row[3] for row in movie_rows] == pytest.approx(top_scores)
        assert [
            score(cast, row[2]) for row in movie_rows if row[2] not in cast
        ] == pytest.approx(top_scores)
    recommended = {(movie, actor) for movie, _, actor, _ in actual}
    assert len(recommended.intersection(held_out)) >= 0.8 * len(held_out)


@pytest.mark.usefixtures("as_if_large")
def test_candidates_are_pruned_before_ranking_regardless_of_cast_size(
    table, monkeypatch
):
    """Use three communities of 70 actors, one of two, and a cast covering most of two communities."""
    rng, candidate_counts = random.Random(7), []
    casts = [*(rng.sample(range(212), 6) for _ in range(400)), range(3, 138), []]
    roles = [(movie, actor) for movie, cast in enumerate(casts) for actor in cast]
    movie_counts = Counter(a for _, a in roles)
    community_volume = Counter(a // 70 for _, a in roles)
    monkeypatch.setattr(
        "tallymill.graph.recommendations.circle_labels",
        lambda graph: graph.movie_counts().withColumn(
            "label", F.expr("actor_id DIV 70")
        ),
    )
    monkeypatch.setattr(
        "tallymill.graph.recommendations.top_per_group",
        lambda df, *args: candidate_counts.append(df.count())
        or top_per_group(df, *args),
    )
    expected = []
    for movie, cast in enumerate(casts):
        member_counts, baseline = Counter(actor // 70 for actor in cast), (
            1 - COMMUNITY_WEIGHT
        ) / len(roles)
        affinity = {
            label: member_counts[label] / max(len(cast), 1) / community_volume[label]
            for label in community_volume
        }
        scores = {
            a: n * (COMMUNITY_WEIGHT * affinity[a // 70] + baseline)
            for a, n in movie_counts.items()
        }
        top_actors = sorted(
            scores.keys() - set(cast), key=lambda actor: (-scores[actor], actor)
        )[:10]
        expected += [
            (movie, rank, actor, scores[actor])
            for rank, actor in enumerate(top_actors, 1)
        ]
    movies_df = table([(movie,) for movie in range(len(casts))], "movie_id bigint")
    actors_df = table([(actor,) for actor in movie_counts], "actor_id bigint")
    assert_rows(recommend_actors(table(roles, ROLES), movies_df, actors_df), expected)
    assert candidate_counts[0] < 2 * len(expected)


@pytest.mark.parametrize(
    "algorithm",
    [repeated_costars, similar_casts, components, distances, influence, communities],
)
def test_empty_graph_returns_no_rows(graph, algorithm):
    assert algorithm(graph([(None, 1)])).isEmpty()
