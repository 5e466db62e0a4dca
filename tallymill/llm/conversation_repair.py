"""Repair conversation structure with minimum-cost edits and record an audit trail.

Turns are shuffled once, sorted, and streamed through a Viterbi search that buffers only the turns
whose edits are still undecided. Long conversations are split into segments, and tasks compute each
segment's transitions from every possible start state. The same search, with one segment per step,
then selects the boundary states, and each segment is repaired between its boundaries. The result is
identical to a single search over the whole conversation.
"""

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm import turn_edits
from tallymill.llm.survivors import Transition
from tallymill.llm.tasks import map_rows
from tallymill.llm.turn_edits import (
    DELETE,
    END,
    FAULTS,
    INSERT,
    START,
    EditCosts,
    Edit,
    Turn,
)
from tallymill.operators.joins import HotKeys, join_null_safe
from tallymill.operators.ranking import running_sums
from tallymill.runtime.session import task_count
from tallymill.runtime.workspace import stored

TURNS_PER_SEGMENT = 20_000

_TURN_SORT_COLUMNS = ["turn", "role", "text"]
_SEGMENT_KEYS = ["conv_id", "segment"]
_EDITS_SCHEMA = """
    segment long, place int,
    edit string, turn long, old_role string, role string, text binary, fault string, cost long
"""
_REPORT_SCHEMA = """
    gaps long, blank long, duplicate long, truncated long, illegal long, cost long,
    audit string, repaired_sha256 string
"""


@dataclass(frozen=True)
class RepairResult:
    """Edits for conversations processed in one task (``whole``) or in segments (``split``)."""

    whole: DataFrame
    split: DataFrame | None

    def edits(self) -> DataFrame:
        """Return one ``Edit`` row per turn or insertion, sequenced by ``segment`` and ``place``."""
        edits_df = self.whole if self.split is None else self.whole.union(self.split)
        return edits_df.withColumn("text", F.col("text").cast("string"))

    def turns(self) -> DataFrame:
        """Return the repaired turns: ``conv_id``, ``turn`` renumbered from 0, ``role``, ``text``."""
        retained_df = self.edits().filter(F.col("edit") != DELETE)
        retained_df = stored(
            retained_df.select(*_SEGMENT_KEYS, "place", "role", "text"),
            "repaired-turns",
        )
        numbered_df = running_sums(
            retained_df, ["segment", "place"], {"n": F.lit(1)}, ["conv_id"]
        )
        return numbered_df.selectExpr("conv_id", "n - 1 AS turn", "role", "text")

    def reports(self) -> DataFrame:
        """Return one summary row per non-empty conversation.

        Counts ``gaps`` in turn numbers, each fault type, and ``illegal`` pairs of adjacent roles,
        all before repair. ``audit`` concatenates the one-letter edit codes, and ``repaired_sha256``
        hashes the ``role:text`` lines. Partial digests cannot be merged, so each conversation's
        edits stream through a single task, which buffers only the audit string.
        """
        edits_df = self.whole
        if self.split is not None:
            edits_df = edits_df.union(
                _repartition_and_sort(self.split, ["conv_id"], ["segment", "place"])
            )

        def summarize_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            for conv_id, group in groupby(rows, itemgetter(0)):
                yield conv_id, *_summarize_edits(Edit(*row[3:]) for row in group)

        return map_rows(edits_df, summarize_partition, _keyed(edits_df, _REPORT_SCHEMA))


def repair_conversations(
    turns_df: DataFrame,
    costs: EditCosts = EditCosts(),
    segment_turns: int = TURNS_PER_SEGMENT,
) -> RepairResult:
    """Find the minimum-cost edits that give each ``conv_id`` a valid sequence of roles.

    Turns are ordered by ``turn``, ``role`` and ``text``, nulls first. Blank turns and duplicates of
    an earlier role and text are always deleted. Cost ties go to the repair whose edit codes sort
    first. Null text counts as blank, a null role is never valid, and a null ``conv_id`` is treated
    as a regular conversation. Other columns are ignored, and empty input gives empty output. A task
    buffers the text of at most ``segment_turns`` turns, usually only a few; this setting does not
    affect results.
    """
    text_expr = "binary(string(text)) AS text"
    df = turns_df.selectExpr(
        "conv_id", "bigint(turn) AS turn", "string(role) AS role", text_expr
    )
    turn_counts_df = df.groupBy("conv_id").count()
    long_convs_df = stored(
        turn_counts_df.filter(F.col("count") > segment_turns).toDF("id", "n"),
        "long-conversations",
    )
    split_edits_df = None
    if not long_convs_df.isEmpty():
        join_condition = F.expr("conv_id <=> id")
        segments_df = _assign_segments(
            df.join(long_convs_df, join_condition, "semi"), segment_turns
        )
        with_states_df = join_null_safe(
            segments_df,
            _resolve_boundary_states(segments_df, costs),
            _SEGMENT_KEYS,
            "inner",
        )
        df = df.join(long_convs_df, join_condition, "anti")
        split_edits_df = _compute_edits(with_states_df, costs)
    segment_defaults = {"segment": 0, "source": START, "target": END, "seen": False}
    unsplit_df = df.withColumns(
        {name: F.lit(value) for name, value in segment_defaults.items()}
    )
    return RepairResult(_compute_edits(unsplit_df, costs), split_edits_df)


def _assign_segments(df: DataFrame, segment_size: int) -> DataFrame:
    """Add ``segment``, ``is_last`` (final segment) and ``seen`` (occurs in an earlier segment)."""
    # Add a unique tiebreaker so a range boundary can fall between otherwise identical rows.
    with_id_df = df.withColumn("copy", F.monotonically_increasing_id())
    numbered_df = running_sums(
        with_id_df, [*_TURN_SORT_COLUMNS, "copy"], {"n": F.lit(1)}, ["conv_id"]
    ).selectExpr(
        "conv_id",
        f"(n - 1) DIV {segment_size} AS segment",
        f"(n - 1) DIV {segment_size} = (n_total - 1) DIV {segment_size} AS is_last",
        *_TURN_SORT_COLUMNS,
        "struct(conv_id, role, sha2(text, 256) AS digest) AS content",
    )
    numbered_df = stored(numbered_df, "segments")
    occurrences_df = numbered_df.groupBy("content").agg(
        F.min("segment").alias("first"), F.count("*").alias("n")
    )
    duplicates_df = stored(occurrences_df.filter("n > 1"), "repeated-turns")
    joined_df = HotKeys.from_counts(duplicates_df, "content", "n").join(
        numbered_df, duplicates_df, "left"
    )
    return joined_df.selectExpr(
        *_SEGMENT_KEYS,
        "is_last",
        *_TURN_SORT_COLUMNS,
        "(first < segment) IS TRUE AS seen",
    )


def _resolve_boundary_states(segments_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Return each segment's ``source`` and ``target`` state on its conversation's optimal path."""

    def compute_transitions(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (*segment_key, is_last), group in groupby(rows, itemgetter(0, 1, 2)):
            turns = (Turn(*row[3:]) for row in group)
            yield from (
                (*segment_key, *transition)
                for transition in turn_edits.find_segment_transitions(
                    turns, costs, is_last
                )
            )

    def select_best_path(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, group in groupby(rows, itemgetter(0)):
            search, steps = costs.survivors(START), groupby(group, itemgetter(1))
            path = (
                t
                for _, step in steps
                for t in search.advance(Transition(*r[2:]) for r in step)
            )
            yield from (
                (conv_id, segment, t.source, t.target) for segment, t in enumerate(path)
            )

    states_schema = _keyed(segments_df, "segment long, source int, target int")
    transitions_df = map_rows(
        _repartition_and_sort(segments_df, _SEGMENT_KEYS, _TURN_SORT_COLUMNS),
        compute_transitions,
        f"{states_schema}, cost long, rank int",
    )
    states_df = map_rows(
        _repartition_and_sort(transitions_df, ["conv_id"], ["segment"]),
        select_best_path,
        states_schema,
    )
    return stored(states_df, "segment-states")


def _compute_edits(segments_df: DataFrame, costs: EditCosts) -> DataFrame:
    def repair_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (*segment_key, source, target), group in groupby(
            rows, itemgetter(0, 1, 2, 3)
        ):
            edits = turn_edits.find_min_cost_edits(
                (Turn(*r[4:]) for r in group), costs, source, target
            )
            yield from (
                (*segment_key, position, *edit) for position, edit in enumerate(edits)
            )

    df = segments_df.select(*_SEGMENT_KEYS, "source", "target", *Turn._fields)
    return map_rows(
        _repartition_and_sort(df, _SEGMENT_KEYS, _TURN_SORT_COLUMNS),
        repair_partition,
        _keyed(df, _EDITS_SCHEMA),
    )


def _summarize_edits(edits: Iterable[Edit]) -> tuple:
    counts = Counter()
    audit = bytearray()
    hasher = hashlib.sha256()
    prev_turn = None
    prev_initial = None
    separator = b""
    for edit in edits:
        audit += edit.edit.encode()
        counts["cost"] += edit.cost
        if edit.edit != DELETE:
            hasher.update(b"%b%b:%b" % (separator, edit.role.encode(), edit.text))
            separator = b"\n"
        if edit.edit != INSERT:
            initial = turn_edits.role_initial(edit.old_role)
            counts[edit.fault] += 1
            if prev_initial is not None:
                counts["illegal"] += (
                    prev_initial + initial not in turn_edits.LEGAL_PAIRS
                )
            if prev_turn is not None:
                counts["gaps"] += max(edit.turn - prev_turn - 1, 0)
            prev_turn, prev_initial = edit.turn, initial
    metrics = (counts[name] for name in ("gaps", *FAULTS, "illegal", "cost"))
    return *metrics, audit.decode(), hasher.hexdigest()


def _repartition_and_sort(
    df: DataFrame, partition_keys: list[str], sort_columns: list[str]
) -> DataFrame:
    partitioned_df = df.repartition(task_count(df.sparkSession), *partition_keys)
    return partitioned_df.sortWithinPartitions(*partition_keys, *sort_columns)


def _keyed(df: DataFrame, schema: str) -> str:
    return f"conv_id {dict(df.dtypes)['conv_id']}, {schema}"
