"""Tests for histogram-based packing, compared with per-piece best-fit decreasing."""

import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import packing, queries
from tests.comparison import assert_rows, collect_rows
from tests.llm.samples import DOCS_SCHEMA, make_edge_case_docs, make_prose

PIECES_SCHEMA = "doc_id bigint, piece int, length int"


def best_fit_decreasing(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in bin_loads if load + length <= capacity]
        if candidates:
            bin_loads.remove(max(candidates))
        bin_loads.append(max(candidates, default=0) + length)
    return sorted(bin_loads)


def get_sequence_lengths(placements):
    """Assert that each sequence's pieces are contiguous and return the sorted sequence lengths."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in placements:
        sequences[sequence_id].append((offset, length))
    sequence_lengths = []
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces), strict=True)
        *starts, total = accumulate(lengths, initial=0)
        assert list(offsets) == starts
        sequence_lengths.append(total)
    return sorted(sequence_lengths)


def collect_placements(packed_df):
    return collect_rows(packed_df.select("sequence_id", "offset", "length"))


def as_bytes(token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_plan_matches_best_fit_decreasing(histogram):
    placements = [
        (first_sequence + n // per_sequence, offset + n % per_sequence * length, length)
        for length, first_rank, end_rank, first_sequence, per_sequence, offset in packing.plan_slots(
            histogram, 24
        )
        for n in range(end_rank - first_rank)
    ]
    assert get_sequence_lengths(placements) == best_fit_decreasing(
        Counter(histogram).elements(), 24
    )


def test_plan_stays_small_for_trillions_of_pieces():
    rng = random.Random(1)
    histogram = {length: rng.randrange(1, 10**10) for length in range(1, 2_049)}
    plan = list(packing.plan_slots(histogram, 2_048))
    assert sum(slots.end_rank - slots.first_rank for slots in plan) == sum(
        histogram.values()
    )
    assert len(plan) < 20_000


def test_chunks_and_packs_edge_case_documents(spark, data_dir, ids_of):
    boundary_docs = [(100 + n, " the" * n) for n in (2_046, 2_047, 2_048, 4_095)]
    docs = (
        make_edge_case_docs()
        + boundary_docs
        + [(n, make_prose(n, 9 * n)) for n in range(20, 90)]
    )
    expected = []
    for doc_id, text in docs:
        token_ids = [*ids_of(text), 0]
        for piece, end in enumerate(range(len(token_ids), 0, -2_048)[::-1]):
            chunk = token_ids[max(end - 2_048, 0) : end]
            expected.append(
                (
                    doc_id,
                    piece,
                    end - len(chunk),
                    len(chunk),
                    zlib.crc32(as_bytes(chunk)),
                )
            )
    packed_df = queries.packed_pieces(spark, data_dir(documents=(docs, DOCS_SCHEMA)))
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert get_sequence_lengths(collect_placements(packed_df)) == best_fit_decreasing(
        [row[3] for row in expected], 2_048
    )


@pytest.mark.usefixtures("as_if_large")
def test_packing_skewed_lengths_is_independent_of_partitioning(table, monkeypatch):
    rows = [(n, 0, 7 if n % 2 else n % 19 + 1) for n in range(600)]
    packed_df = packing.pack(table(rows, PIECES_SCHEMA), capacity=20)
    assert get_sequence_lengths(collect_placements(packed_df)) == best_fit_decreasing(
        [row[2] for row in rows], 20
    )
    monkeypatch.setattr(packing, "_GROUPS_PER_TASK", 30)
    assert_rows(
        packing.pack(table(rows[::-1], PIECES_SCHEMA).repartition(5), 20),
        collect_rows(packed_df),
    )


def test_assembled_sequences_concatenate_piece_token_ids(table, vocabulary, ids_of):
    docs_df = table(
        [(1, "one two three", 0), (2, "four", 0)], f"{DOCS_SCHEMA}, length int"
    )
    pieces_df = packing.chunk_documents(docs_df, vocabulary, capacity=6, end_id=50256)
    token_ids = [*ids_of("one two three"), 50256, *ids_of("four"), 50256]
    assert collect_rows(packing.assemble_sequences(packing.pack(pieces_df, 6))) == [
        (0, 6, as_bytes(token_ids))
    ]


def test_preserves_extra_columns_that_collide_with_internal_names(table):
    pieces_df = table(
        [(1, 0, 5, 6, 7, 8, 9)],
        f"{PIECES_SCHEMA}, rank int, row int, draw int, offset int",
    )
    assert collect_rows(packing.pack(pieces_df)) == [(1, 0, 5, 6, 7, 8, 0, 0)]


@pytest.mark.parametrize("length", [None, 0, 2_049])
def test_rejects_invalid_piece_length(table, length):
    with pytest.raises(ValueError, match="between 1 and 2048"):
        packing.pack(table([(1, 0, length)], PIECES_SCHEMA))
