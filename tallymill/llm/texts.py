"""Batches of texts stored in one contiguous UTF-8 buffer, with vectorized word splitting."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tallymill.llm.arrays import factorize, lengths_to_offsets, owners, row_histograms

SPACE, NEWLINE = ord(" "), ord("\n")


@dataclass(frozen=True)
class Texts:
    """Concatenated byte strings, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of a string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        """Return a zero-copy view of the texts as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lower(self) -> "Texts":
        """Lowercase ASCII letters, leaving all other bytes unchanged."""
        is_upper = (self.data - np.uint8(ord("A"))) < 26
        return Texts(self.data | (is_upper.view(np.uint8) << 5), self.offsets)

    def cut_before(self, split_mask: np.ndarray) -> "Parts":
        """Split each text before every byte where ``split_mask`` is true."""
        split_mask = np.append(split_mask, True)
        split_mask[self.offsets] = True
        split_offsets = np.flatnonzero(split_mask)
        return Parts(
            Texts(self.data, split_offsets),
            np.searchsorted(split_offsets, self.offsets),
        )

    def split_at(self, separator_mask: np.ndarray) -> "Parts":
        """Split each text on the bytes where ``separator_mask`` is true, dropping empty parts."""
        is_content = ~separator_mask
        is_boundary = np.ones(len(self.data) + 1, bool)
        is_boundary[1:-1] = separator_mask[:-1] | separator_mask[1:]
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_content & is_boundary[:-1])
        inclusive_ends = np.flatnonzero(is_content & is_boundary[1:])
        parts = Texts(
            self.data[is_content], lengths_to_offsets(inclusive_ends + 1 - starts)
        )
        return Parts(parts, np.searchsorted(starts, self.offsets))

    @cached_property
    def blanks(self) -> np.ndarray:
        """Boolean mask of ASCII whitespace bytes: space, and tab through carriage return."""
        return (self.data == SPACE) | ((self.data - np.uint8(ord("\t"))) < 5)

    @cached_property
    def words(self) -> "Parts":
        """The whitespace-delimited words of each text."""
        return self.split_at(self.blanks)

    @cached_property
    def lower_words(self) -> "Parts":
        """The words of each text, with ASCII letters lowercased."""
        return self.lower().words

    @cached_property
    def byte_counts(self) -> np.ndarray:
        """Per-text histogram of the 256 byte values."""
        return row_histograms(owners(self.offsets), self.data, (len(self), 256))


@dataclass(frozen=True)
class Parts:
    """Words, lines or fragments, where text ``i`` has parts ``offsets[i]:offsets[i + 1]``."""

    texts: Texts
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of parts in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each part belongs to."""
        return owners(self.offsets)

    @cached_property
    def factorized(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary encoding of the parts: one code per part, and the distinct values."""
        return factorize(self.texts.to_arrow())

    def spaced(self) -> Texts:
        """Return the parts with a single space appended to each."""
        offsets = self.texts.offsets + np.arange(len(self.texts) + 1)
        is_content = np.ones(offsets[-1], bool)
        is_content[offsets[1:] - 1] = False
        data = np.full(offsets[-1], SPACE, np.uint8)
        data[is_content] = self.texts.data
        return Texts(data, offsets)
