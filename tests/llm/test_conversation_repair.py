"""Test conversation repair against exhaustive search. All chat turns are synthetic."""

import hashlib
import heapq
import random
import re
from itertools import pairwise, product

import pytest

from tallymill.llm import queries, turn_edits
from tallymill.llm.conversation_repair import repair_conversations
from tallymill.llm.survivors import ViterbiSearch
from tallymill.llm.turn_edits import (
    EditCosts,
    Turn,
    find_min_cost_edits,
    find_segment_transitions,
)
from tests.comparison import assert_rows, collect_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = ["user", "assistant", "system", "tool"]


def find_violations(turns):
    violations = []
    for index, (role, text) in enumerate(turns):
        non_whitespace = re.findall(r"[^\x20\x09-\x0d]", text or "")
        if not non_whitespace:
            violations.append("blank")
        elif (role, text) in turns[:index]:
            violations.append("duplicate")
        else:
            violations.append(None if non_whitespace[-1] in ".!?" else "truncated")
    return violations


def find_optimal_repair(turns, costs=EditCosts()):
    """Find the minimum-cost edit script with Dijkstra's algorithm, allowing any insertion anywhere."""
    violations = find_violations(turns)
    queue = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, edit_script, position, repaired = heapq.heappop(queue)
        role_initials = "".join(role[0] for role, _ in repaired)
        if (position, role_initials[-1:]) in visited or not re.fullmatch(
            "s?(ua)*u?", role_initials
        ):
            continue
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, edit_script, repaired
        visited.add((position, role_initials[-1:]))
        candidates = [(costs.insert, "I", [(role, "")]) for role in ROLES[:2]]
        if position < len(turns):
            (role, text), penalty = turns[position], (
                costs.truncated if violations[position] else 0
            )
            candidates.append((costs.delete, "D", []))
            if violations[position] in (None, "truncated"):
                candidates += [(penalty, "K", [(role, text)])] if role else []
                candidates += [
                    (costs.rerole + penalty, "R", [(new_role, text)])
                    for new_role in ROLES[:2]
                ]
        for edit_cost, edit, new_turns in candidates:
            next_state = (
                cost + edit_cost,
                edit_script + edit,
                position + (edit != "I"),
                (*repaired, *new_turns),
            )
            heapq.heappush(queue, next_state)


def sort_turns(rows):
    """Sort rows by turn, role and text, with nulls first."""
    return sorted(rows, key=lambda row: [(cell is not None, cell) for cell in row])


def report(rows):
    turns = [(role, text) for _, role, text in sort_turns(rows)]
    turn_numbers = {row[0] for row in rows} - {None}
    violations = find_violations(turns)
    role_pairs = pairwise((role or "")[:1] for role, _ in turns)
    cost, edit_script, repaired = find_optimal_repair(turns)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(violations.count, ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in role_pairs),
        cost,
        edit_script,
        hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )


def random_conversation(rng, length):
    texts = [None, "", " \t\x0b", "\xa0", "Again.", "Again.", "Cut off", "Ёж? \n"]
    return [
        (
            rng.choice([None, *range(length + 2)]),
            rng.choice([*ROLES[:2] * 5, *ROLES, None, "", "User", "ai"]),
            (
                rng.choice(texts)
                if rng.random() < 0.3
                else f"Turn {n}" + rng.choice("...!x")
            ),
        )
        for n in range(length)
    ]


def as_turns(pairs):
    return (Turn(0, role, text.encode()) for role, text in pairs)


@pytest.mark.parametrize(
    "costs",
    [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(2, 7, 1, 5), EditCosts(9, 2, 4)],
)
def test_short_conversations_get_min_cost_edits_with_lexicographic_tie_break(costs):
    turn_types = [*product(ROLES, ".x"), ("user", None)]
    for pattern in (
        pattern for length in range(5) for pattern in product(turn_types, repeat=length)
    ):
        turns = [
            (role, f"{n}{suffix}" if suffix else "")
            for n, (role, suffix) in enumerate(pattern)
        ]
        edits = list(find_min_cost_edits(as_turns(turns), costs))
        actual = sum(edit.cost for edit in edits), "".join(edit.edit for edit in edits)
        assert actual == find_optimal_repair(turns, costs)[:2], turns


def test_streams_edits_with_bounded_lookahead():
    consumed = []
    turns = (
        (ROLES[n % 2], consumed.append(n) or f"{n}." * (n % 50 > 0))
        for n in range(5_000)
    )
    edits = (
        edit
        for edit in find_min_cost_edits(as_turns(turns), EditCosts())
        if edit.edit != "I"
    )
    assert max(len(consumed) - num_emitted for num_emitted, _ in enumerate(edits)) <= 6


@pytest.mark.parametrize("length", [200, 201])
def test_tie_resolved_by_last_turn_determines_first_edits(length):
    turns = [("user", f"{n}.") for n in range(length)]
    edit_script = "".join(
        edit.edit for edit in find_min_cost_edits(as_turns(turns), EditCosts())
    )
    assert edit_script == find_optimal_repair(turns)[1] and edit_script[:2] == (
        "KI" if length % 2 else "KR"
    )


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(2, 7, 1, 5)]
)
def test_merging_searches_preserves_segment_transitions(monkeypatch, costs):
    rng = random.Random(2)
    chats = (random_conversation(rng, 1 + n % 40) for n in range(400))
    segments = [[(role, text or "") for _, role, text in chat] for chat in chats]

    def compute_transitions():
        return [
            sorted(find_segment_transitions(as_turns(s), costs, n % 3 == 0))
            for n, s in enumerate(segments)
        ]

    merged_transitions = compute_transitions()
    monkeypatch.setattr(turn_edits, "_merged", lambda searches: searches)
    assert merged_transitions == compute_transitions()


def test_segment_search_processes_most_turns_once(monkeypatch):
    calls = []
    original_advance = ViterbiSearch.advance
    monkeypatch.setattr(
        ViterbiSearch,
        "advance",
        lambda *args: calls.append(1) or original_advance(*args),
    )
    chat = random_conversation(random.Random(3), 1_000)
    assert list(
        find_segment_transitions(
            as_turns((role, text or "") for _, role, text in chat), EditCosts(), False
        )
    )
    assert len(calls) < 1.1 * len(chat)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("segment_turns", [3, 1_000])
def test_repairs_edge_case_and_skewed_conversations_at_any_segment_size(
    table, losses, segment_turns
):
    rng = random.Random(1)
    chats = {n: random_conversation(rng, 1 + n % 12) for n in range(150)}
    chats[None] = random_conversation(rng, 400) + [(5, "user", "Again.")] * 60
    chats[-1] = [(n, "user", f"{n}.") for n in range(31)] + [
        (40, "user", "long " * 400_000)
    ]
    rows = [(conv_id, *row, 0, "x") for conv_id, chat in chats.items() for row in chat]
    turns_df = table(
        rng.sample(rows, len(rows)), f"{TURNS_SCHEMA}, segment int, cost string"
    )
    repaired = repair_conversations(turns_df, segment_turns=segment_turns)
    assert_rows(
        repaired.reports(),
        [(conv_id, *report(chat)) for conv_id, chat in chats.items()],
    )
    segment_sizes_df = (
        repaired.edits().filter("edit != 'I'").groupBy("conv_id", "segment").count()
    )
    assert (
        segment_sizes_df.groupBy().max("count").first()[0] == min(segment_turns, 460)
        and losses
    )


def test_repaired_turns_match_worked_example(spark, data_dir):
    turns = [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("user", "Hello."),
    ]
    rows = [
        (7, n, *turn)
        for n, turn in enumerate([*turns, ("assistant", " "), ("user", "Bye?")])
    ]
    repaired_df = queries.repaired_conversations(
        spark, data_dir(conversations=(rows, TURNS_SCHEMA))
    )
    # KKDIKDR and KKDRDKI both cost 14; the lexicographic tie-break picks the former.
    expected = [
        *turns[:2],
        ("assistant", ""),
        ("user", "Hello."),
        ("assistant", "Bye?"),
    ]
    assert sorted(collect_rows(repaired_df)) == [
        (7, n, *turn) for n, turn in enumerate(expected)
    ]


def test_rejects_zero_cost_edits():
    with pytest.raises(ValueError, match="must cost"):
        EditCosts(insert=0)
