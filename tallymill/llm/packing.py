"""Best-fit packing of documents into training sequences, planned on a histogram of lengths.

Pieces of equal length are interchangeable, and so are sequences with equal free space. Best-fit
decreasing therefore runs on counts, at a cost that depends on the capacity and not the corpus size.
Each piece is then joined to its planned slot by its rank among the pieces of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.functions.binding import column_named, nested_literal
from tallymill.llm.arrays import lengths_to_offsets, owners
from tallymill.llm.bpe import ENCODING_SLICE_BYTES, Vocabulary
from tallymill.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    slice_batches,
    text_column,
    drop_columns,
)
from tallymill.llm.texts import Texts
from tallymill.runtime.session import task_count
from tallymill.runtime.workspace import stored

CAPACITY = 2_048
ID_TYPE = np.dtype("<u4")

_GROUPS_PER_TASK = 4


class SlotRange(NamedTuple):
    """The slots assigned to pieces of one length with ranks in ``range(first_rank, end_rank)``.

    The pieces fill consecutive sequences, ``per_sequence`` in each, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def chunk_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = CAPACITY,
    end_id: int = 0,
    text: str = "text",
) -> DataFrame:
    """Encode each text, append ``end_id``, and split only documents longer than ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``, with the token ids packed as
    little-endian 32-bit integers. Every piece except a document's first has ``capacity`` tokens. A
    null or empty text produces one piece containing only ``end_id``. Duplicate rows and null ids
    are processed normally. Other columns are ignored, and empty input returns no rows. See
    ``bpe.encode`` for the memory required per task.
    """
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_and_chunk(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text", ENCODING_SLICE_BYTES):
            ids, offsets = vocabulary_bc.value.encode(Texts.of(batch["text"]))
            ids = np.insert(ids, offsets[1:], end_id).astype(ID_TYPE)
            doc_lengths = np.diff(offsets) + 1
            piece_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
            doc_idx = owners(piece_offsets)
            piece_idx = np.arange(len(doc_idx)) - piece_offsets[doc_idx]
            end = (doc_lengths[doc_idx] - 1) % capacity + 1 + piece_idx * capacity
            length = np.minimum(end, capacity)
            packed_ids = Texts(
                ids.view(np.uint8), ID_TYPE.itemsize * lengths_to_offsets(length)
            )
            yield [
                batch["doc_id"].take(doc_idx),
                piece_idx,
                end - length,
                length,
                packed_ids.to_arrow(),
            ]

    texts = docs.select("doc_id", text_column(text))
    piece_schema = StructType.fromDDL("piece int, start long, length long, ids binary")
    return map_batches(
        texts,
        encode_and_chunk,
        StructType([texts.schema.fields[0], *piece_schema.fields]),
    )


def pack(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    key: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each row a ``sequence_id`` and a contiguous ``offset`` based on its ``length``.

    Every row is assigned, even if its key is null or duplicated. Pieces of equal length are ordered
    by a hash of ``key``, so the assignment is independent of partitioning. Existing ``sequence_id``
    and ``offset`` columns are replaced. Raises ``ValueError`` if a length is null or not between 1
    and ``capacity``. Empty input returns no rows.
    """
    rows = drop_columns(pieces, "sequence_id", "offset").select(
        F.struct("*").alias("row"),
        F.col("length").cast("long").alias("length"),
        F.shiftrightunsigned(F.xxhash64(*map(column_named, key)), 1).alias("draw"),
    )
    rows = stored(rows, "pieces")
    histogram = _collect_length_histogram(rows, capacity)
    plan = np.array(list(plan_slots(histogram, capacity)), np.int64).reshape(
        -1, len(SlotRange._fields)
    )
    slots = pieces.sparkSession.createDataFrame(
        pa.table(list(plan.T), SlotRange._fields)
    )
    return (
        _rank_within_length(rows, histogram)
        .join(F.broadcast(slots), "length")
        .filter("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its total ``length`` and concatenated ``ids``.

    Takes the output of ``pack`` and holds one sequence in memory at a time. If any piece has null
    ``ids``, the sequence's ``ids`` is null. Other columns are ignored, and empty input returns no
    rows.
    """
    ordered_ids = F.array_sort(F.collect_list(F.struct("offset", "ids")))["ids"]
    concatenated = F.aggregate(
        ordered_ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), concatenated.alias("ids")
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> Iterator[SlotRange]:
    """Run best-fit decreasing bin packing on the piece counts per length.

    Open sequences are tracked as runs of consecutive ids with equal free space. Each length
    starts or splits at most three runs, and a sequence holds fewer than sqrt(2 * capacity)
    distinct lengths, so the plan's size is bounded by the capacity alone.
    """
    runs: list[tuple[int, int, int]] = []
    next_id = 0
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            best_fit = bisect_left(runs, (length,))
            if best_fit < len(runs):
                free_space, first_id, run_size = runs.pop(best_fit)
            else:
                free_space = capacity
                first_id = next_id
                run_size = -((rank - count) // (capacity // length))
                next_id += run_size
            per_sequence = min(free_space // length, count - rank)
            num_used = min(run_size, (count - rank) // per_sequence)
            yield SlotRange(
                length,
                rank,
                rank + num_used * per_sequence,
                first_id,
                per_sequence,
                capacity - free_space,
            )
            rank += num_used * per_sequence
            if free_space > per_sequence * length:
                insort(runs, (free_space - per_sequence * length, first_id, num_used))
            if num_used < run_size:
                insort(runs, (free_space, first_id + num_used, run_size - num_used))


def _collect_length_histogram(rows: DataFrame, capacity: int) -> dict[int, int]:
    length = F.col("length")
    histogram = dict(
        rows.groupBy(F.when(length.between(1, capacity), length)).count().collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    return histogram


def _rank_within_length(rows: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Assign a zero-based rank within each length, ordered by the ``draw`` hash.

    Frequent lengths are split into hash ranges to avoid skew. There is at most one group per
    length plus a few per task, so the group sizes are small enough to broadcast.
    """
    group_size = (
        sum(histogram.values()) // (_GROUPS_PER_TASK * task_count(rows.sparkSession))
        + 1
    )
    split_counts = [
        histogram.get(n, 0) // group_size + 1
        for n in range(max(histogram, default=0) + 1)
    ]
    scaled_hash = (
        F.shiftright("draw", 32)
        * nested_literal(split_counts, "array<long>")[F.col("length")]
    )
    grouped = rows.withColumn("part", F.shiftright(scaled_hash, 31))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("part"))
    group_offsets = (
        grouped.groupBy("length", "part")
        .count()
        .withColumn("before", running_count - F.col("count"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "part").orderBy("draw")
    )
    return (
        grouped.withColumn("place", row_number)
        .join(F.broadcast(group_offsets), ["length", "part"])
        .selectExpr("row", "length", "before + place - 1 AS rank")
    )
