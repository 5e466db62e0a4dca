"""Operators that prepare a text corpus for training language models.

Unlike the rest of the library, they run NumPy and Arrow code on the executors. Nothing outside
this package depends on it.
"""
