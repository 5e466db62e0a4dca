"""Detect faulty chat turns and find the minimum-cost edits that make a conversation valid.

A conversation is valid if it is empty, or if it has an optional system turn followed by one or more
user/assistant turn pairs. Roles are matched by their first letter.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from hashlib import blake2b
from itertools import product
from typing import NamedTuple

from tallymill.llm.survivors import Transition, ViterbiSearch

BLANK, DUPLICATE, TRUNCATED = FAULTS = "blank", "duplicate", "truncated"
DELETE, INSERT, KEEP, REROLE = "DIKR"
LEGAL_PAIRS = ("su", "ua", "au")
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)

_SENTENCE_ENDS = (b".", b"!", b"?")


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit and the penalty for retaining a truncated turn. ``KEEP`` costs 0."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) <= 0 or self.truncated < 0:
            raise ValueError(
                "edits must cost something, and the surcharge cannot be negative"
            )

    def survivors(self, start: int) -> ViterbiSearch:
        """Create a Viterbi search from ``start`` with pruning margins derived from these costs."""
        assistant_margins = {
            START: self.delete,
            AFTER_SYSTEM: 0,
            AFTER_USER: self.insert,
        }
        user_margins = {START: self.delete, AFTER_SYSTEM: 0, AFTER_ASSISTANT: 0}
        margins = {
            (state, AFTER_ASSISTANT): margin
            for state, margin in assistant_margins.items()
        }
        margins |= {
            (state, AFTER_USER): self.insert + margin
            for state, margin in user_margins.items()
        }
        return ViterbiSearch(start, margins)


class Turn(NamedTuple):
    """One conversation turn. ``seen`` is true if an earlier segment has the same role and text."""

    turn: int | None
    role: str | None
    text: bytes | None
    seen: bool = False


class Edit(NamedTuple):
    """The edit applied to a turn. For inserted turns, ``turn`` and ``old_role`` are None."""

    edit: str
    turn: int | None
    old_role: str | None
    role: str | None
    text: bytes | None
    fault: str | None
    cost: int


def with_faults(turns: Iterable[Turn]) -> Iterator[tuple[Turn, str | None]]:
    """Yield each turn with its first matching fault in ``FAULTS``, or None if it has none."""
    seen_keys = set()
    for turn in turns:
        trimmed = (turn.text or b"").rstrip()
        dedup_key = turn.role, blake2b(turn.text or b"", digest_size=16).digest()
        if not trimmed:
            yield turn, BLANK
        elif turn.seen or dedup_key in seen_keys:
            yield turn, DUPLICATE
        else:
            yield turn, None if trimmed.endswith(_SENTENCE_ENDS) else TRUNCATED
        seen_keys.add(dedup_key)


def find_min_cost_edits(
    turns: Iterable[Turn], costs: EditCosts, source: int = START, target: int = END
) -> Iterator[Edit]:
    """Yield the minimum-cost edits from ``source`` to ``target``, each as soon as it is final."""
    search, pending = costs.survivors(source), deque()
    for turn, fault in with_faults(turns):
        pending.append((turn, fault))
        for transition in search.advance(
            _turn_transitions(role_initial(turn.role), fault, costs)
        ):
            yield from _expand_edits(transition, *pending.popleft(), costs)
    *remaining, last = search.advance(
        _final_transitions(costs) if target == END else [Transition(target, END, 0, "")]
    )
    for transition in remaining:
        yield from _expand_edits(transition, *pending.popleft(), costs)
    yield from _expand_edits(last, None, None, costs)


def find_segment_transitions(
    turns: Iterable[Turn], costs: EditCosts, is_last: bool
) -> Iterator[Transition]:
    """Yield the best path through a segment per state pair, labeled with the rank of its edits.

    One search starts from each state. Searches that converge to the same ranking and relative costs
    are merged, keeping a cost offset per source state, so most of a segment is processed only once.
    """
    searches = {costs.survivors(source): {source: 0} for source in range(END)}
    for turn, fault in with_faults(turns):
        for search in searches:
            search.advance(_turn_transitions(role_initial(turn.role), fault, costs))
        if len(searches) > 1:
            searches = _merged(searches)
    for search, cost_offsets in searches.items():
        if is_last:
            search.advance(_final_transitions(costs))
        for (source, offset), (target, path) in product(
            cost_offsets.items(), search.by_state.items()
        ):
            yield Transition(source, target, path.cost + offset, path.rank)


def role_initial(role: str | None) -> str:
    """Return the first letter of a role, or an empty string if the role is null or empty."""
    return (role or "")[:1]


def _merged(
    searches: dict[ViterbiSearch, dict[int, int]],
) -> dict[ViterbiSearch, dict[int, int]]:
    representatives, merged = {}, defaultdict(dict)
    for search, cost_offsets in searches.items():
        min_cost, relative_costs = search.standing()
        representative, base_cost = representatives.setdefault(
            relative_costs, (search, min_cost)
        )
        merged[representative] |= {
            source: offset + min_cost - base_cost
            for source, offset in cost_offsets.items()
        }
    return merged


def _next_expected_role(state: int) -> tuple[str, int]:
    """Return the role expected next and the state after that turn."""
    return (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )


@cache
def _turn_transitions(
    letter: str, fault: str | None, costs: EditCosts
) -> list[Transition]:
    """Return the candidate transitions for one turn.

    Consecutive insertions and an insertion before a deletion are never optimal, so they are omitted.
    """
    transitions = [
        Transition(state, state, costs.delete, DELETE) for state in range(END)
    ]
    if fault in (BLANK, DUPLICATE):
        return transitions
    penalty = costs.truncated if fault else 0
    if letter == "s":
        transitions.append(Transition(START, AFTER_SYSTEM, penalty, KEEP))
    for source in range(END):
        for prefix, state in (("", source), (INSERT, _next_expected_role(source)[1])):
            role, target = _next_expected_role(state)
            edit, cost = (KEEP, 0) if letter == role[0] else (REROLE, costs.rerole)
            cost += penalty + len(prefix) * costs.insert
            transitions.append(Transition(source, target, cost, prefix + edit))
    return transitions


@cache
def _final_transitions(costs: EditCosts) -> list[Transition]:
    missing_turns = {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}
    return [
        Transition(state, END, n * costs.insert, n * INSERT)
        for state, n in missing_turns.items()
    ]


def _expand_edits(
    transition: Transition, turn: Turn | None, fault: str | None, costs: EditCosts
) -> Iterator[Edit]:
    state = transition.source
    remaining_cost = transition.cost
    for edit in transition.label:
        role, state = _next_expected_role(state)
        if edit == INSERT:
            remaining_cost -= costs.insert
            yield Edit(edit, None, None, role, b"", None, costs.insert)
        else:
            role = role if edit == REROLE else turn.role
            yield Edit(
                edit, turn.turn, turn.role, role, turn.text, fault, remaining_cost
            )
