"""Verify candidate vectors in each bucket by matrix multiplication, without materializing pairs.

An assignment maps a ``node`` to a ``room`` (usually an LSH bucket) as a ``host`` (index side), a
``guest`` (probe side) or both. Every host is compared with every guest. Large buckets are split
into a grid of tiles, so a vector is shuffled once per grid row or column and no task holds more
than one tile. Two vectors may share many buckets; the pair is counted only in the first, which
each task can determine from their bucket keys.

A negative node ID denotes a bounding ball: a set of vectors represented by a centre and a radius.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.arrays import union_components
from tallymill.llm.cross_polytope import normalize_rows
from tallymill.llm.tasks import Batches, Columns, rebatch_by_key, map_batches
from tallymill.operators.joins import HotKeys
from tallymill.runtime.session import task_count
from tallymill.runtime.workspace import stored

# Tolerance that exceeds the rounding error of an angle computed from a cosine.
ANGLE_MARGIN = 1e-6

# Small tiles are batched into one matrix multiplication; large tiles are multiplied in chunks.
_SEATS_AT_ONCE = 256
_COSINES_AT_ONCE = 1 << 20
_PLACES_IN_GRID = """if(
    rows IS NULL,
    array((room AS tile, host AS as_host, guest AS as_guest)),
    concat(
        transform(array_repeat(0, if(host, columns, 0)), (_, column) -> (
            xxhash64(room, pmod(hash(node), rows), column) AS tile,
            true AS as_host, false AS as_guest)),
        transform(array_repeat(0, if(guest, rows, 0)), (_, row) -> (
            xxhash64(room, row, pmod(hash(node), columns)) AS tile,
            false AS as_host, true AS as_guest)))
)"""


def large_rooms(assignments: DataFrame, limit: int) -> DataFrame:
    """Materialize the buckets (``room``) whose ``hosts`` or ``guests`` count exceeds ``limit``."""
    role_counts = (F.count_if(role).alias(f"{role}s") for role in ("host", "guest"))
    bucket_sizes = assignments.groupBy("room").agg(
        *role_counts, F.count("*").alias("size")
    )
    return stored(
        bucket_sizes.filter(F.greatest("hosts", "guests") > limit), "large-rooms"
    )


def verify_candidates(
    assignments: DataFrame, nodes: DataFrame, min_cosine: float, tile_size: int
) -> DataFrame:
    """Return edges from ``node`` to ``other``, with the node's weighted match count in ``links``.

    ``assignments`` must also have the bucket's hash ``table`` (-1 if its pairs occur in no other
    bucket) and a ``postponed`` flag; two postponed nodes are not compared. ``nodes`` must have
    ``vector``, ``weight``, ``radius`` and ``keys``, indexed by table and probe. Each tile emits at
    most one row per vector, and these rows form a spanning forest. Pairs involving a ball are
    emitted in both directions on every collision, with null ``links`` if the radius makes the
    match uncertain.
    """
    assignments = stored(
        assignments.select("room", "node", "host", "guest", "table", "postponed"),
        "seats",
    )
    large_buckets = large_rooms(assignments, tile_size)
    grid_dims = (
        F.ceil(F.col(count_col) / tile_size).cast("int")
        for count_col in ("hosts", "guests")
    )
    grids = large_buckets.select("room", *grid_dims).toDF("room", "rows", "columns")
    tiles = (
        HotKeys.from_counts(large_buckets, "room", "size")
        .join(assignments, grids, "left")
        .join(nodes, "node")
        .selectExpr(f"inline({_PLACES_IN_GRID})", "table", "postponed", *nodes.columns)
        .repartition(task_count(assignments.sparkSession), "tile")
        .sortWithinPartitions("tile")
    )
    verify = partial(_verify_tiles, min_cosine=min_cosine)
    return stored(
        map_batches(tiles, verify, "node long, other long, links long"), "vector-links"
    )


def group_by_dimension(batches: Batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Split each batch by ``vector`` dimension, yielding the rows and their unit vectors."""
    for batch in batches:
        dims = pc.list_value_length(batch["vector"]).to_numpy()
        for dim in np.unique(dims):
            group = batch.filter(dims == dim)
            yield group, to_unit_vectors(group["vector"])


def to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    """Convert a column of equal-dimension vectors to a matrix of L2-normalized rows."""
    return normalize_rows(
        vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    )


def _verify_tiles(batches: Batches, min_cosine: float) -> Iterator[Columns]:
    for batch, unit_vectors in group_by_dimension(
        rebatch_by_key(batches, "tile", _SEATS_AT_ONCE)
    ):
        column_names = (
            "tile",
            "as_host",
            "as_guest",
            "table",
            "postponed",
            "node",
            "weight",
            "radius",
        )
        tile, as_host, as_guest, table, postponed, node, weight, radius = (
            batch[name].to_numpy(zero_copy_only=False) for name in column_names
        )
        is_ball = node < 0
        guests = np.flatnonzero(as_guest)
        keys = _unpack_bucket_keys(batch["keys"])
        links = np.zeros(len(node), np.int64)
        root = np.arange(len(node))
        guest_matrix = unit_vectors[guests].T
        num_chunks = as_host.sum() * len(guests) // _COSINES_AT_ONCE + 1
        for hosts in np.array_split(np.flatnonzero(as_host), num_chunks):
            cosines = unit_vectors[hosts] @ guest_matrix
            is_candidate = cosines >= min_cosine
            is_candidate[is_ball[hosts]] = is_candidate[:, is_ball[guests]] = True
            flat_indices = np.flatnonzero(is_candidate)
            a = hosts[flat_indices // max(len(guests), 1)]
            b = guests[flat_indices % max(len(guests), 1)]
            eligible = (
                (tile[a] == tile[b])
                & (node[a] != node[b])
                & ~(postponed[a] & postponed[b])
            )
            has_ball = is_ball[a] | is_ball[b]
            if (ball_mask := eligible & has_ball).any():
                pairs = np.array([a[ball_mask], b[ball_mask]])
                pair_cosines = cosines.take(flat_indices[ball_mask])
                yield _ball_links(
                    node[pairs], weight[pairs], radius[pairs], pair_cosines, min_cosine
                )
            a, b = _deduplicate_pairs(
                a[eligible & ~has_ball], b[eligible & ~has_ball], keys, table, node
            )
            np.add.at(links, a, weight[b])
            np.add.at(links, b, weight[a])
            root = union_components(root, a, b)
        if (has_links := links > 0).any():
            yield [node[has_links], node[root[has_links]], links[has_links]]


def _unpack_bucket_keys(column: pa.Array) -> np.ndarray:
    """Return bucket keys indexed by (table, probe, row). Balls have no keys and are zero-filled."""
    has_keys = column.is_valid().to_numpy(zero_copy_only=False)
    tables = column.flatten()
    if not len(tables):
        return np.empty((0, 0, len(column)), np.int32)
    non_null_keys = (
        tables.flatten().to_numpy().reshape(has_keys.sum(), -1, len(tables[0]))
    )
    keys = np.zeros((*non_null_keys.shape[1:], len(column)), np.int32)
    keys[..., has_keys] = non_null_keys.transpose(1, 2, 0)
    return keys


def _deduplicate_pairs(
    host: np.ndarray,
    guest: np.ndarray,
    keys: np.ndarray,
    table: np.ndarray,
    node: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that already collided in an earlier hash table.

    If a pair collides in both directions, keep the one whose host has the lower node ID.
    """
    for table_idx, probes in enumerate(keys[: table[host].max(initial=-1) + 1]):
        host_keys = probes.take(host, axis=1)
        guest_keys = probes.take(guest, axis=1)
        pair_table = table[host]
        forward_hit = (guest_keys == host_keys[0]).any(0)
        reverse_hit = (host_keys == guest_keys[0]).any(0)
        is_mirrored = (
            (pair_table == table_idx) & reverse_hit & (node[host] > node[guest])
        )
        is_first = ~(
            is_mirrored | (pair_table > table_idx) & (forward_hit | reverse_hit)
        )
        host, guest = host[is_first], guest[is_first]
    return host, guest


def _ball_links(
    nodes: np.ndarray,
    weights: np.ndarray,
    radii: np.ndarray,
    cosines: np.ndarray,
    min_cosine: float,
) -> Columns:
    """Return edges in both directions for pairs that may match, with null links if uncertain.

    By the triangle inequality, the angle between any vectors of two nodes differs from the angle
    between their centres by at most the sum of their radii.
    """
    angle_slack = math.acos(min_cosine) - np.arccos(cosines.clip(-1, 1))
    error_bound = radii.sum(0) + ANGLE_MARGIN
    may_match = angle_slack >= -error_bound
    is_uncertain = angle_slack < error_bound
    links = pa.array(
        weights[::-1, may_match].ravel(), mask=np.tile(is_uncertain[may_match], 2)
    )
    return [nodes[:, may_match].ravel(), nodes[::-1, may_match].ravel(), links]
