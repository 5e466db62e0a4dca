"""Cluster near-duplicate vectors into balls so their edges are counted without pairwise comparison.

By the triangle inequality, vectors within half the threshold angle of a centre are all connected.
Candidate centres are chosen from a sample of each large bucket, and every vector in that bucket is
then compared with them. Sampling affects only performance: a vector outside every ball is searched
individually.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.arrays import matrix_to_list_array
from tallymill.llm.tasks import Batches, Columns, rebatch_by_key, map_batches
from tallymill.llm.vector_tiles import ANGLE_MARGIN, group_by_dimension, to_unit_vectors
from tallymill.operators.joins import HotKeys
from tallymill.operators.ranking import top_per_group
from tallymill.runtime.workspace import stored

_SAMPLE_SIZE = 256
# A centre must cover this fraction of its bucket's sample, which bounds the centres per bucket.
_MIN_SHARE = 1 / 32


class Balls(NamedTuple):
    """Balls and their member points.

    ``nodes`` has a negative ``node`` id, the centre as ``vector``, ``weight`` and ``radius``.
    ``members`` maps each ``point`` that lies in a ball to that ball's ``node``.
    """

    nodes: DataFrame
    members: DataFrame


def find_balls(points_df: DataFrame, angle: float, min_size: int) -> Balls | None:
    """Find balls of at least ``min_size`` points sharing a ``site``, or return None if none exist."""
    large_buckets_df = stored(
        points_df.groupBy("site").count().filter(F.col("count") >= min_size), "sites"
    )
    if large_buckets_df.isEmpty():
        return None
    points_df = points_df.select("site", "point", "vector", "weight")
    hot_keys = HotKeys.from_counts(large_buckets_df, "site", "count")
    candidates_df = hot_keys.join(points_df, large_buckets_df, "semi")
    vector_type = dict(points_df.dtypes)["vector"]
    samples_df = top_per_group(
        candidates_df, ["site"], [F.xxhash64("vector")], _SAMPLE_SIZE
    )
    samples_df = samples_df.sortWithinPartitions("site")
    propose_fn = partial(_propose_centres, angle=angle)
    centres_df = map_batches(samples_df, propose_fn, f"site long, centre {vector_type}")
    centres_df = stored(
        centres_df.withColumn("node", -1 - F.monotonically_increasing_id()), "centres"
    )

    assign_fn = partial(_assign_members, radius=angle / 2 - ANGLE_MARGIN)
    member_schema = "point long, weight long, node long, apart double"
    members_df = (
        map_batches(hot_keys.join(points_df, centres_df), assign_fn, member_schema)
        .groupBy("point", "weight")
        .agg(F.min_by("node", "apart").alias("node"), F.min("apart").alias("apart"))
    )
    members_df = stored(members_df, "ball-members")
    agg_exprs = (
        F.count("*").alias("size"),
        F.sum("weight").alias("weight"),
        F.max("apart"),
    )
    balls_df = (
        members_df.groupBy("node").agg(*agg_exprs).filter(F.col("size") >= min_size)
    )
    select_exprs = "centre AS vector", "weight", "`max(apart)` AS radius"
    balls_df = stored(
        balls_df.join(centres_df, "node").selectExpr("node", *select_exprs, "size"),
        "balls",
    )
    if balls_df.isEmpty():
        return None
    members_df = HotKeys.from_counts(balls_df, "node", "size").join(
        members_df, balls_df, "semi"
    )
    return Balls(balls_df.drop("size"), members_df.select("point", "node"))


def _propose_centres(batches: Batches, angle: float) -> Iterator[Columns]:
    """Greedily choose centres, each the mean of the densest remaining neighbourhood in a sample."""
    for sample, unit_vectors in group_by_dimension(rebatch_by_key(batches, "site")):
        # Two vectors on the surface of a ball are typically sqrt(2) * radius apart.
        adjacency = unit_vectors @ unit_vectors.T >= math.cos(angle / math.sqrt(2))
        centres = []
        while (neighbour_counts := adjacency.sum(1)).max() >= max(
            2, _MIN_SHARE * len(unit_vectors)
        ):
            cluster_mask = adjacency[neighbour_counts.argmax()].copy()
            centres.append(unit_vectors[cluster_mask].mean(0))
            adjacency[cluster_mask] = adjacency[:, cluster_mask] = False
        if centres:
            yield [
                sample["site"][: len(centres)],
                matrix_to_list_array(np.array(centres)),
            ]


def _assign_members(batches: Batches, radius: float) -> Iterator[Columns]:
    for batch, unit_vectors in group_by_dimension(batches):
        distances = np.arccos(
            np.vecdot(unit_vectors, to_unit_vectors(batch["centre"])).clip(-1, 1)
        )
        members = batch.filter(distances <= radius)
        yield [
            members["point"],
            members["weight"],
            members["node"],
            distances[distances <= radius],
        ]
