"""Hamming-radius similarity search over fingerprints, with one BK-tree per shard.

If the bits are split into radius + 1 blocks, two fingerprints within the radius match on at least
one block (pigeonhole principle). Fingerprints that match on a block form a bucket, and buckets are
hash-partitioned into shards, so a fingerprint only has to search the trees of its own few shards.
Oversized buckets are split recursively on their remaining bits, which bounds the bucket size
without losing any edge.

The trees are built on the executors and then broadcast in size-bounded batches called waves. Each
wave's probe rows are streamed through the tasks, and each row queries the tree of its shard.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.binding import nested_literal
from tallymill.llm.arrays import (
    from_lists,
    union_components,
    lengths_to_offsets,
    ragged_to_list_array,
)
from tallymill.llm.bk_tree import FINGERPRINT_BITS, BkForest, BkTree
from tallymill.llm.tasks import Batches, Columns, map_batches
from tallymill.operators.joins import HotKeys
from tallymill.operators.ranking import running_sums
from tallymill.runtime import filesystem
from tallymill.runtime.concurrency import map_concurrently
from tallymill.runtime.workspace import Workspace, stored

SHARD_SIZE = 1_024
MAX_BUCKET_SIZE = 8_192
# Number of tree nodes per broadcast, at 20 bytes each.
PROBE_BATCH_SIZE = 1 << 21

_PROBE_CHUNK_SIZE = 512
_MAX_PENDING_PAIRS = 1 << 20
_BUCKET_KEYS = ["free", "agreed"]
_TREE_SCHEMA = "shard long, values array<long>, edges array<long>"


def find_connecting_edges(
    fingerprints: DataFrame,
    radius: int,
    shard_size: int = SHARD_SIZE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
    wave_size: int = PROBE_BATCH_SIZE,
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all pairs within ``radius``.

    ``fingerprints`` must be materialized and have distinct values in ``fingerprint``. Each task
    returns a spanning forest of the pairs it finds, so the edge count scales with the number of
    fingerprints rather than pairs. A wave has at most ``wave_size`` nodes plus one tree. The size
    parameters do not affect the components.
    """
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(f"the radius must be between 0 and {FINGERPRINT_BITS - 1}")
    num_shards = (radius + 1) * fingerprints.count() // shard_size + 1
    shard = F.pmod(F.xxhash64(*_BUCKET_KEYS), F.lit(num_shards)).alias("shard")
    buckets = _assign_bounded_buckets(
        fingerprints, radius, max(max_bucket_size, 2**radius)
    )
    probes = buckets.select(shard, "fingerprint")
    shard_values = probes.groupBy("shard").agg(
        F.collect_list("fingerprint").alias("values")
    )
    trees = stored(map_batches(shard_values, _build_trees, _TREE_SCHEMA), "bk-trees")

    tree_sizes = trees.select("shard", F.size("values").alias("nodes"))
    cumulative = running_sums(tree_sizes, ["shard"], {"end": F.col("nodes")})
    waves = stored(
        cumulative.selectExpr("shard", f"(end - nodes) DIV {wave_size} AS wave"),
        "waves",
    )
    spark = trees.sparkSession
    scratch = Workspace(trees.sparkSession, "hamming-search")
    # Partition both tables by wave so that each wave reads only its own directory.
    for name, df in {"trees": trees, "probes": probes}.items():
        by_wave = df.join(waves, "shard").hint("rebalance", "wave")
        by_wave.write.partitionBy("wave").parquet(scratch.path(name))
    wave_dirs = [
        entry.name for entry in filesystem.list_folder(spark, scratch.path("trees"))
    ]
    filesystem.make_folder(spark, scratch.path("links"))
    map_concurrently(spark, partial(_search_probe_batch, scratch, radius), wave_dirs)
    edges_path = filesystem.escape_glob(scratch.path("links"))
    return spark.read.schema("a long, b long").parquet(edges_path).select("a", "b")


def _assign_bounded_buckets(
    fingerprints: DataFrame, radius: int, max_size: int
) -> DataFrame:
    """Return one row per fingerprint and bucket, splitting buckets larger than ``max_size``.

    A bucket is keyed by ``free``, the mask of unconstrained bits, and ``agreed``, the values of the
    other bits.
    """
    entries = fingerprints.select("fingerprint", F.lit(-1).cast("long").alias("free"))
    masks, bounded_dfs = {-1}, []
    while True:
        submasks = {
            str(mask): _leave_one_block_out_masks(mask, radius + 1) for mask in masks
        }
        next_masks = nested_literal(submasks, "map<string, array<long>>")[
            F.col("free").cast("string")
        ]
        entries = entries.select("fingerprint", F.explode(next_masks).alias("free"))
        entries = entries.withColumn("agreed", F.expr("fingerprint & ~free"))
        oversized = (
            entries.groupBy(*_BUCKET_KEYS).count().filter(F.col("count") > max_size)
        )
        oversized = stored(oversized, "crowded-buckets")
        if oversized.count() == 0:
            return reduce(DataFrame.unionByName, bounded_dfs, entries)
        hot_keys = HotKeys.from_counts(oversized, _BUCKET_KEYS, "count")
        flagged = stored(hot_keys.join(entries, oversized, "left"), "buckets")
        bounded_dfs.append(flagged.filter("count IS NULL").drop("count"))
        entries = flagged.filter("count IS NOT NULL")
        masks = {mask for children in submasks.values() for mask in children}


def _leave_one_block_out_masks(mask: int, num_blocks: int) -> list[int]:
    """Split a signed mask's bits round-robin into blocks and return the mask without each block."""
    bits = [
        1 << position for position in range(FINGERPRINT_BITS) if mask >> position & 1
    ]
    submasks = np.array(
        [sum(bits) - sum(bits[block::num_blocks]) for block in range(num_blocks)],
        np.uint64,
    )
    return submasks.view(np.int64).tolist()


def _build_trees(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        trees = [BkTree.build(_to_uint64(values)) for values in batch["values"]]
        offsets = lengths_to_offsets(np.array([len(tree.values) for tree in trees]))
        arrays = (
            np.concatenate(parts).view(np.int64) for parts in zip(*trees, strict=True)
        )
        yield [
            batch["shard"],
            *(ragged_to_list_array(array, offsets) for array in arrays),
        ]


def _search_probe_batch(scratch: Workspace, radius: int, wave: str) -> None:
    trees, probes = (
        scratch.spark.read.parquet(filesystem.escape_glob(scratch.path(name, wave)))
        for name in ("trees", "probes")
    )
    shards, *arrays = (
        c.combine_chunks() for c in trees.toArrow().sort_by("shard").columns
    )
    (values, offsets), (tree_edges, _) = map(from_lists, arrays)
    forest = BkForest.of(values.view(np.uint64), tree_edges.view(np.uint64), offsets)
    forest_bc = scratch.spark.sparkContext.broadcast(
        (forest, shards.to_numpy(), offsets)
    )
    edges = map_batches(
        probes, partial(_query_trees, wave=forest_bc, radius=radius), "a long, b long"
    )
    edges.write.parquet(scratch.path("links", wave))
    forest_bc.destroy()


def _query_trees(batches: Batches, wave: Broadcast, radius: int) -> Iterator[Columns]:
    forest, shards, offsets = wave.value
    pending = [np.empty((2, 0), np.uint64)]
    num_pending = 0
    for batch in batches:
        probes = batch["fingerprint"].to_numpy().view(np.uint64)
        roots = offsets[np.searchsorted(shards, batch["shard"].to_numpy())]
        for chunk in np.array_split(
            np.argsort(roots), len(roots) // _PROBE_CHUNK_SIZE + 1
        ):
            pairs = np.array(forest.search(probes[chunk], roots[chunk], radius))
            # Each pair is found in both directions, so keep only one.
            pending.append(pairs[:, pairs[0] > pairs[1]])
            if (num_pending := num_pending + pending[-1].shape[1]) > _MAX_PENDING_PAIRS:
                pending = [_build_spanning_forest(np.hstack(pending))]
                num_pending = 0
    yield list(_build_spanning_forest(np.hstack(pending)).view(np.int64))


def _build_spanning_forest(pairs: np.ndarray) -> np.ndarray:
    """Link each node to the smallest node in its component. Each column of ``pairs`` is an edge."""
    nodes, endpoints = np.unique(pairs, return_inverse=True)
    roots = union_components(np.arange(len(nodes)), *endpoints.reshape(2, -1))
    return np.array([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def _to_uint64(values: pa.ListScalar) -> np.ndarray:
    return values.values.to_numpy().view(np.uint64)
