"""Find near-duplicate vectors using cross-polytope LSH and exact cosine verification.

The number of pairs in a cluster is quadratic, so links are counted without materializing all pairs:

1. Identical vectors collapse into one weighted point, and large groups of near-duplicates into one
   bounding ball.
2. Each point or ball is assigned to its home and probe buckets in every table. In small buckets, a
   sketch prefilter drops entries with no candidate match, so their vectors are not shuffled there.
3. Points in oversized buckets are rehashed with one more hash per key and searched among themselves,
   recursively, for as long as this measurably reduces the work.
4. The remaining buckets are verified in tiles of bounded size, regardless of bucket size.
5. If a ball's radius makes a match inconclusive, its members are verified in the same way.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.binding import column_named
from tallymill.graph.components import find_component_roots
from tallymill.llm.arrays import matrix_to_list_array
from tallymill.llm.cross_polytope import SKETCH_BITS, SKETCH_WORDS, choose_family
from tallymill.llm.tasks import Batches, Columns, map_batches, slice_batches
from tallymill.llm.vector_balls import Balls, find_balls
from tallymill.llm.vector_tiles import (
    group_by_dimension,
    large_rooms,
    verify_candidates,
)
from tallymill.operators.joins import HotKeys, skew_safe_join, fan_out_join
from tallymill.runtime.workspace import stored

# Tolerance above the expected sketch Hamming distance, in bits: at least four standard deviations.
_SKETCH_MARGIN = 32
_SKETCH_COLUMNS = [f"sketch_{word}" for word in range(SKETCH_WORDS)]
# Oversized buckets are rehashed only if at most this fraction of their work would remain.
_REFINEMENT_THRESHOLD = 0.75


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold and tuning parameters for the near-duplicate search.

    ``recall`` is the probability of finding a pair at exactly ``min_cosine``. Hash and table counts
    are derived from it and the input size, so recall is the same at any scale. A task compares
    about ``tile_size`` by ``tile_size`` vectors at a time; buckets are never truncated.
    """

    min_cosine: float = 0.95
    recall: float = 0.999
    probes: int = 4
    bucket_size: int = 16
    tile_size: int = 4_096
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.min_cosine <= 1 and 0 < self.recall < 1 and self.tile_size >= 32
        ):
            raise ValueError(
                "min_cosine must be in (0, 1], recall in (0, 1), tile_size from 32 on"
            )

    @property
    def crowd_size(self) -> int:
        """The number of entries above which a bucket is oversized."""
        return self.tile_size // 4

    @property
    def ball_size(self) -> int:
        """The number of near-duplicates needed to form a ball."""
        return self.tile_size // 16


def find_near_duplicate_vectors(
    df: DataFrame, config: SearchConfig = SearchConfig(), vector_col: str = "embedding"
) -> DataFrame:
    """Return ``vec_id``, ``n_links`` to other rows, ``component_id`` and ``kept`` for each row.

    Pairs below ``min_cosine`` in double precision are never linked. Each connected component is
    labelled with its smallest id, and that row is kept. Vectors that are null, empty or zero, or
    contain a null or non-finite element, have no links. Vectors of different lengths never link.
    Duplicate rows are preserved and link to each other. A null id labels a component only if it has
    no other id. Other columns are ignored regardless of name, and empty input gives empty output.
    """
    df = df.select("vec_id", column_named(vector_col).alias("vector"))
    if df.dtypes[1][1] != "array<float>":
        df = df.withColumn("vector", F.col("vector").cast("array<double>"))
    is_valid = F.coalesce(_is_finite_nonzero(F.col("vector")), F.lit(False))
    points_df = stored(
        _link_distinct_vectors(df.filter(is_valid), df.count(), config), "linked-points"
    )

    components_df = points_df.groupBy("root").agg(
        F.min("first_id").alias("name"), F.count("*").alias("size")
    )
    components_df = stored(components_df.filter("size > 1"), "vector-components")
    labelled_df = HotKeys.from_counts(components_df, "root", "size").join(
        points_df, components_df, "left"
    )
    labelled_df = labelled_df.selectExpr(
        "digest", "n_links", "coalesce(name, first_id) AS component_id"
    )
    digests_df = df.filter(is_valid).select("vec_id", _vector_digest(F.col("vector")))
    linked_df = HotKeys.from_counts(points_df, "digest", "weight").join(
        digests_df, labelled_df
    )
    invalid_df = df.filter(~is_valid).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    result_df = linked_df.select(*invalid_df.columns).union(invalid_df)
    return result_df.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def _is_finite_nonzero(vector: Column) -> Column:
    """Check that a vector is finite and nonzero.

    Never true if an element is null, as ``array_contains`` then returns null unless it finds NaN.
    """
    extremes = (
        F.abs(array_fn(vector).cast("double"))
        for array_fn in (F.array_min, F.array_max)
    )
    max_abs = F.greatest(*extremes)
    has_no_missing = ~F.array_contains(vector, F.lit(math.nan).cast("float"))
    return has_no_missing & (max_abs > 0) & (max_abs < math.inf)


def _vector_digest(vector: Column) -> Column:
    """Return a 128-bit hash to use as a join key, which avoids shuffling the vector itself."""
    return F.array(*(F.xxhash64(F.lit(seed), vector) for seed in range(2))).alias(
        "digest"
    )


def _link_distinct_vectors(
    df: DataFrame, row_count: int, config: SearchConfig
) -> DataFrame:
    """Return ``digest``, ``weight``, ``first_id``, ``n_links`` and ``root`` per distinct vector."""
    num_buckets = row_count // config.bucket_size + 1
    max_angle = math.acos(config.min_cosine)
    aggregations = F.count("*").alias("weight"), F.min("vec_id").alias("first_id")
    distinct_df = df.groupBy("vector").agg(*aggregations)
    points_df = _compute_lsh_keys(
        distinct_df.withColumn("point", F.monotonically_increasing_id()),
        num_buckets,
        config,
    )
    balls = find_balls(
        points_df.withColumn("site", F.col("keys")[0]), max_angle, config.ball_size
    )
    if balls:
        points_df = points_df.join(balls.members, "point", "left")
        points_df = stored(
            points_df.withColumn("node", F.coalesce("node", "point")), "points"
        )
    else:
        points_df = points_df.withColumn("node", F.col("point"))

    links_df = reduce(
        DataFrame.union, _search_levels(_Level(points_df, balls, config), num_buckets)
    )
    if balls:
        links_df = stored(
            _expand_ball_links(links_df, points_df, balls, config), "point-links"
        )
    link_counts_df = links_df.groupBy(F.col("node").alias("point")).agg(
        F.sum("links").alias("links")
    )
    roots_df = find_component_roots(links_df.select("node", "other")).toDF(
        "point", "root"
    )
    return (
        points_df.select("point", _vector_digest(F.col("vector")), "weight", "first_id")
        .join(link_counts_df, "point", "left")
        .join(roots_df, "point", "left")
        .withColumn("n_links", F.expr("weight - 1 + zeroifnull(links)"))
        .withColumn("root", F.coalesce("root", "point"))
    )


def _compute_lsh_keys(
    points_df: DataFrame, num_buckets: int, config: SearchConfig, extra_hashes: int = 0
) -> DataFrame:
    """Materialize the points with their sketch and ``keys`` (per table: home key, then probes)."""
    family_args = (
        num_buckets,
        config.min_cosine,
        config.recall,
        config.probes,
        config.seed,
        extra_hashes,
    )

    def add_keys(batches: Batches) -> Iterator[Columns]:
        for batch, unit_vectors in group_by_dimension(slice_batches(batches, "vector")):
            family = choose_family(unit_vectors.shape[1], *family_args)
            keys = family.buckets(unit_vectors).reshape(len(unit_vectors), -1)
            yield [
                *batch.columns,
                matrix_to_list_array(keys),
                *family.sketches(unit_vectors).T,
            ]

    new_fields = ["keys array<long>", *(f"{word} long" for word in _SKETCH_COLUMNS)]
    schema = ", ".join([*map(" ".join, points_df.dtypes), *new_fields])
    return stored(map_batches(points_df, add_keys, schema), "points")


class _Level:
    """Points bucketed by one hash family. A ball is assigned to the buckets of all its members.

    In bucket entries, ``room`` is the bucket key and ``host`` marks the node's home bucket.
    """

    def __init__(
        self,
        points_df: DataFrame,
        balls: Balls | None,
        config: SearchConfig,
        depth: int = 0,
    ):
        self.points = points_df
        self.balls = balls
        self.search = config
        self.depth = depth
        self._seats = self._seats_of(points_df.withColumn("postponed", F.lit(False)))
        self._crowded = large_rooms(self._seats, config.crowd_size)
        self.work = (
            self._crowded.selectExpr("sum(double(hosts) * guests)").first()[0] or 0
        )
        self._hot = HotKeys.from_counts(self._crowded, "room", "size")

    def finer(self, num_buckets: int) -> "_Level | None":
        """Rehash nodes in oversized buckets with one more hash; return None if it saves too little."""
        if not self.work:
            return None
        hot_nodes_df = (
            self._hot.join(self._seats, self._crowded, "semi").select("node").distinct()
        )
        points_df = skew_safe_join(
            self.points, stored(hot_nodes_df, "crowd"), "node", "semi"
        )
        # An entry outside the oversized buckets costs at most one comparison per entry in its bucket.
        num_entries = points_df.select(F.sum(F.size("keys"))).first()[0]
        work_budget = (
            _REFINEMENT_THRESHOLD * self.work
            - num_entries * self.search.crowd_size / self.search.probes
        )
        if work_budget <= 0:
            return None
        points_df = points_df.select("node", "vector", "weight")
        depth = self.depth + 1
        next_level = _Level(
            _compute_lsh_keys(points_df, num_buckets, self.search, depth),
            self.balls,
            self.search,
            depth,
        )
        return next_level if next_level.work <= work_budget else None

    def links(self, next_level: "_Level | None") -> DataFrame:
        """Run ``verify_candidates`` on all pairs except those with both nodes in ``next_level``."""
        entries_df = self._seats
        if next_level:
            deferred_df = next_level.points.select(
                "node", F.lit(True).alias("postponed")
            ).distinct()
            flagged_df = skew_safe_join(
                self.points, stored(deferred_df, "postponed"), "node", "left"
            )
            entries_df = self._seats_of(flagged_df.fillna({"postponed": False}))
        candidates_df = self._screened(
            self._hot.join(entries_df, self._crowded, "anti")
        )
        if self.work and not next_level:
            candidates_df = candidates_df.unionByName(
                self._hot.join(entries_df, self._crowded, "semi")
            )
        return verify_candidates(
            candidates_df, self._nodes(), self.search.min_cosine, self.search.tile_size
        )

    def _seats_of(self, points_df: DataFrame) -> DataFrame:
        probes = self.search.probes
        entry_columns = ["room", "node", "table", "postponed"]
        exploded_df = points_df.select(
            "*", F.posexplode("keys").alias("slot", "room")
        ).withColumns(
            {
                "table": F.expr(f"int(slot DIV {probes})"),
                "host": F.col("slot") % probes == 0,
            }
        )
        entries_df = exploded_df.filter("node >= 0").select(
            *entry_columns, "host", *_SKETCH_COLUMNS
        )
        if self.balls:
            ball_entries_df = (
                exploded_df.filter("node < 0")
                .groupBy(*entry_columns)
                .agg(F.bool_or("host").alias("host"))
            )
            entries_df = entries_df.unionByName(
                ball_entries_df, allowMissingColumns=True
            )
        return entries_df.withColumn("guest", F.lit(True))

    def _screened(self, entries_df: DataFrame) -> DataFrame:
        """Keep entries that share a bucket with a ball or with a point whose sketch is similar."""
        max_hamming = (
            math.acos(self.search.min_cosine) / math.pi * SKETCH_BITS + _SKETCH_MARGIN
        )
        hamming_expr = " + ".join(
            f"bit_count(x.{word} ^ y.{word})" for word in _SKETCH_COLUMNS
        )
        join_condition = f"""
            x.room = y.room AND x.node != y.node AND (x.host OR y.host)
            AND NOT (x.postponed AND y.postponed) AND ({hamming_expr} <= {int(max_hamming)}) IS NOT FALSE
        """
        return entries_df.alias("x").join(
            entries_df.alias("y"), F.expr(join_condition), "semi"
        )

    def _nodes(self) -> DataFrame:
        # The upper 32 bits of a key suffice to detect pairs that have already collided.
        keys_expr = f"""transform(sequence(1, size(keys), {self.search.probes}), home ->
            transform(slice(keys, home, {self.search.probes}), key -> int(shiftright(key, 32))))"""
        nodes_df = self.points.filter("node >= 0")
        nodes_df = nodes_df.selectExpr(
            "node", "vector", "weight", "0D AS radius", f"{keys_expr} AS keys"
        )
        if self.balls:
            nodes_df = nodes_df.unionByName(self.balls.nodes, allowMissingColumns=True)
        return nodes_df


def _search_levels(level: _Level | None, num_buckets: int) -> Iterator[DataFrame]:
    while level:
        next_level = level.finer(num_buckets)
        yield level.links(next_level)
        level = next_level


def _expand_ball_links(
    links_df: DataFrame, points_df: DataFrame, balls: Balls, config: SearchConfig
) -> DataFrame:
    """Propagate each ball's links to its members and verify inconclusive links point by point."""
    has_ball = F.least("node", "other") < 0
    ball_links_df = stored(links_df.filter(has_ball).distinct(), "ball-links")
    confirmed_df = links_df.filter(~has_ball).union(
        ball_links_df.filter("links IS NOT NULL")
    )
    link_counts_df = (
        confirmed_df.filter("node < 0")
        .drop("other")
        .union(balls.nodes.select("node", "weight"))
    )
    totals_df = stored(
        link_counts_df.groupBy("node").agg(F.sum("links").alias("total")), "ball-totals"
    )
    members_df = points_df.filter("node < 0").select("point", "node", "weight")
    members_df = skew_safe_join(members_df, totals_df, "node")
    confirmed_df = confirmed_df.union(
        members_df.selectExpr("point", "node", "total - weight")
    )

    unresolved_df = ball_links_df.filter("links IS NULL AND node > other").selectExpr(
        "node", "other AS room"
    )
    if unresolved_df.isEmpty():
        return confirmed_df
    unresolved_balls_df = unresolved_df.select("room").distinct()
    build_df = skew_safe_join(
        balls.members.toDF("point", "room"), unresolved_balls_df, "room"
    )
    probe_df = fan_out_join(points_df.select("point", "node"), unresolved_df, "node")
    common_exprs = "room", "point AS node", "-1 AS table", "false AS postponed"
    entries_df = build_df.selectExpr(*common_exprs, "true AS host", "false AS guest")
    entries_df = entries_df.union(probe_df.selectExpr(*common_exprs, "false", "true"))
    null_keys_expr = "CAST(NULL AS array<array<int>>) AS keys"
    nodes_df = points_df.selectExpr(
        "point AS node", "vector", "weight", "0D AS radius", null_keys_expr
    )
    return confirmed_df.union(
        verify_candidates(entries_df, nodes_df, config.min_cosine, config.tile_size)
    )
