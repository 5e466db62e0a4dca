"""Algorithms on the co-star graph, which connects actors through the movies they share."""
