"""Brute-force connected components over an adjacency matrix."""

import numpy as np


def min_reachable_indices(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest reachable node index for each node."""
    adjacency, labels = adjacency | np.eye(len(adjacency), dtype=bool), np.arange(
        len(adjacency)
    )
    while True:
        min_labels = np.where(adjacency, labels, len(labels)).min(1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]


def component_ids(ids: list[int | None], adjacency: np.ndarray) -> list[int | None]:
    """Return the smallest non-null id in each node's component, or None if there is none."""
    labels = min_reachable_indices(adjacency)
    min_id_by_label = {}
    for label, node_id in zip(labels, ids, strict=True):
        if node_id is not None:
            min_id_by_label[label] = min(min_id_by_label.get(label, node_id), node_id)
    return [min_id_by_label.get(label) for label in labels]
