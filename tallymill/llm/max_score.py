"""MaxScore top-k retrieval over one shard's posting lists, with upper bounds for term pairs.

Lists are processed in descending order of maximum score contribution. Once the remaining lists
cannot raise an unseen document to the threshold, they are only probed for the remaining candidates
(Turtle and Flood, "Query Evaluation: Strategies and Optimizations", 1995). Two terms rarely reach
their maximum in the same document, so the largest sum over the intersection of their lists gives a
tighter bound than their individual maxima and prunes more postings. Results are exact.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

UNPAIRED = -1

# Sentinel for a missing posting: any sum that includes it is negative.
_ABSENT = -(1 << 61)
_DOCS_AT_ONCE = 4_096
# Updating the threshold scans the whole shard, so it only pays off before a list longer than the
# shard size divided by this ratio.
_SHORT_LIST_RATIO = 32


class Postings(NamedTuple):
    """A term's posting list: ascending ``docs``, each scored as ``weight`` times its impact.

    ``top`` is the maximum score contribution, and ``slot`` is the index among the paired terms.
    """

    top: int
    weight: int
    slot: int
    docs: np.ndarray
    impacts: np.ndarray

    def contributions(self, positions: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the term's score contributions at the given list positions (all by default)."""
        return self.impacts[positions] * np.int64(self.weight)


class Hits(NamedTuple):
    """The top ``docs`` with their ``scores``, and the number of postings ``read`` or probed."""

    docs: np.ndarray
    scores: np.ndarray
    read: int


def compute_pairwise_max_scores(
    posting_lists: Sequence[Postings], slots: int, size: int
) -> np.ndarray:
    """Return the maximum combined score per pair of slots over the intersection of their lists.

    An empty intersection scores 0. The pair ``a > b`` is at index ``a * (a - 1) // 2 + b``.
    """
    pair_max_scores = np.zeros((slots, slots), np.int64)
    for start in range(0, size, _DOCS_AT_ONCE):
        score_matrix = np.full((min(_DOCS_AT_ONCE, size - start), slots), _ABSENT)
        for term in sorted(posting_lists, key=lambda term: term.slot):
            positions = slice(
                *np.searchsorted(term.docs, [start, start + _DOCS_AT_ONCE])
            )
            rows = term.docs[positions] - start
            term_scores = term.contributions(positions)
            score_matrix[rows, term.slot], maxima = (
                term_scores,
                pair_max_scores[term.slot, : term.slot],
            )
            np.maximum(
                maxima,
                (score_matrix[rows, : term.slot] + term_scores[:, None]).max(
                    0, initial=0
                ),
                out=maxima,
            )
    return pair_max_scores[np.tril_indices(slots, -1)]


def compute_suffix_upper_bounds(
    posting_lists: Sequence[Postings], pair_max_scores: np.ndarray
) -> list[int]:
    """Return a score upper bound for each suffix of ``posting_lists``, including the empty one.

    Each bound is the minimum sum over all ways to bound adjacent lists individually or in pairs.
    """
    bounds = [0] * (len(posting_lists) + 1)
    for i in reversed(range(len(posting_lists))):
        bounds[i] = posting_lists[i].top + bounds[i + 1]
        if i + 1 < len(posting_lists):
            first, second = posting_lists[i : i + 2]
            b, a = sorted((first.slot, second.slot))
            if b != UNPAIRED:
                pair_bound = max(
                    first.top, second.top, int(pair_max_scores[a * (a - 1) // 2 + b])
                )
                bounds[i] = min(bounds[i], pair_bound + bounds[i + 2])
    return bounds


def find_top_k_documents(
    posting_lists: Sequence[Postings],
    pair_max_scores: np.ndarray,
    size: int,
    k: int,
    threshold: int = 1,
) -> Hits:
    """Return the top ``k`` of ``size`` documents that score at least ``threshold``.

    Ties are broken by ascending document index.
    """
    posting_lists = sorted(posting_lists, key=lambda term: -term.top)
    bounds = compute_suffix_upper_bounds(posting_lists, pair_max_scores)
    scores = np.zeros(size, np.int64)
    num_read = num_essential = 0
    for term, bound in zip(posting_lists, bounds, strict=False):
        if len(term.docs) * _SHORT_LIST_RATIO > size:
            threshold = max(threshold, kth_largest(scores[scores >= threshold], k))
        if bound < threshold:
            break
        scores[term.docs] += term.contributions()
        num_read = num_read + len(term.docs)
        num_essential = num_essential + 1

    docs = np.flatnonzero(scores >= threshold - bounds[num_essential])
    scores = scores[docs]
    for term, bound in zip(
        posting_lists[num_essential:], bounds[num_essential + 1 :], strict=True
    ):
        if not len(docs):
            break
        positions = np.searchsorted(term.docs[:-1], docs.astype(term.docs.dtype))
        scores += term.contributions(positions) * (term.docs[positions] == docs)
        num_read = num_read + len(docs)
        threshold = max(threshold, kth_largest(scores, k))
        is_candidate = scores >= threshold - bound
        docs = docs[is_candidate]
        scores = scores[is_candidate]
    top_k = np.argsort(-scores, kind="stable")[:k]
    return Hits(docs[top_k], scores[top_k], num_read)


def kth_largest(scores: np.ndarray, k: int) -> int:
    """Return the ``k``-th largest score, or 0 if there are fewer than ``k`` scores."""
    return int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0
