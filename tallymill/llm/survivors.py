"""Online Viterbi search that emits each transition as soon as all survivor paths agree on it.

Each state keeps one survivor path, the lowest-cost path that reaches it. The backpointers form a
reference-counted tree, so a branch is freed when its last survivor is pruned. Once the oldest level
has a single node, all survivors descend from it, so its transition is emitted and the node removed.

Cost ties are broken by the lexicographic order of the path labels. Survivors share the emitted
prefix and differ only in their unresolved suffixes. Each stores the rank of its whole suffix among
the others, so tied suffixes of any length can be compared in constant time.
"""

from collections import deque
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple


class Transition(NamedTuple):
    """A weighted edge between states. Labels must be unique per source state within a step."""

    source: int
    target: int
    cost: int
    label: Any


@dataclass(eq=False, slots=True)
class _Node:
    move: Transition | None
    parent: "_Node | None"
    level: set["_Node"]
    references: int = 1


class Survivor(NamedTuple):
    """The best path to a state: its cost, its lexicographic rank by labels, and its last node."""

    cost: int
    rank: int
    node: _Node


class ViterbiSearch:
    """Tracks the best path from ``start`` to each state in ``by_state``.

    ``margins[a, b]`` is an upper bound on the extra cost of taking any continuation of state ``a``
    from state ``b`` instead. A survivor at ``a`` that trails ``b`` by more than this is pruned, so
    that it does not delay output.
    """

    def __init__(self, start: int, margins: Mapping[tuple[int, int], int]):
        self.by_state = {start: Survivor(0, 0, _Node(None, None, set()))}
        self._margins = margins
        self._levels: deque[set[_Node]] = deque()

    def standing(self) -> tuple[int, tuple]:
        """Return the minimum cost and the ``(state, cost above minimum)`` pairs in rank order.

        Searches with equal pairs take the same transitions from this point on.
        """
        min_cost = min(path.cost for path in self.by_state.values())
        return min_cost, tuple(
            (state, path.cost - min_cost) for state, path in self.by_state.items()
        )

    def advance(self, transitions: Iterable[Transition]) -> list[Transition]:
        """Advance one step using ``transitions`` and return the newly finalized transitions."""
        best_by_target: dict[int, tuple] = {}
        for transition in transitions:
            if path := self.by_state.get(transition.source):
                candidate = (
                    path.cost + transition.cost,
                    path.rank,
                    transition.label,
                    transition,
                )
                if (
                    transition.target not in best_by_target
                    or candidate < best_by_target[transition.target]
                ):
                    best_by_target[transition.target] = candidate
        for (state, other_state), margin in self._margins.items():
            if (
                state in best_by_target
                and other_state in best_by_target
                and best_by_target[state][0] > best_by_target[other_state][0] + margin
            ):
                del best_by_target[state]

        previous, self.by_state, level = self.by_state, {}, set()
        for rank, (cost, _, _, transition) in enumerate(
            sorted(best_by_target.values(), key=lambda x: x[1:3])
        ):
            node = _Node(transition, previous[transition.source].node, level)
            node.parent.references += 1
            level.add(node)
            self.by_state[transition.target] = Survivor(cost, rank, node)
        self._levels.append(level)
        for path in previous.values():
            _release(path.node)

        finalized = []
        while self._levels and len(self._levels[0]) == 1:
            ancestor = self._levels.popleft().pop()
            ancestor.parent = None
            finalized.append(ancestor.move)
        return finalized


def _release(node: _Node | None) -> None:
    while node is not None:
        node.references -= 1
        if node.references:
            return
        node.level.discard(node)
        node = node.parent
