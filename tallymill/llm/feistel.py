"""Keyed permutations over arbitrary finite domains, using a Feistel network with cycle walking.

Follows Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002).
"""

import hashlib
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

ROUNDS = 10
MIN_KEY_BYTES = 16


class KeyedPermutation:
    """A pseudorandom permutation of ``range(size)`` determined by the key and the tweak."""

    def __init__(self, key: bytes, tweak: str, size: int):
        self.size = size
        self._side = math.isqrt(size - 1) + 1
        self._width = self._side.bit_length() // 8 + 1
        context = f"{size:x} {tweak};".encode()
        self._keyed = hashlib.shake_256(hashlib.sha256(key).digest() + context)

    def encrypt(self, value: int) -> int:
        """Return the index of ``value`` in the permutation."""
        while True:
            left, right = divmod(value, self._side)
            for round_index in range(ROUNDS):
                left, right = right, (left + self._mix(round_index, right)) % self._side
            if (value := left * self._side + right) < self.size:
                return value

    def decrypt(self, index: int) -> int:
        """Return the value at ``index`` in the permutation."""
        while True:
            left, right = divmod(index, self._side)
            for round_index in reversed(range(ROUNDS)):
                left, right = (right - self._mix(round_index, left)) % self._side, left
            if (index := left * self._side + right) < self.size:
                return index

    def _mix(self, round_index: int, half: int) -> int:
        hasher = self._keyed.copy()
        hasher.update(bytes([round_index]) + half.to_bytes(self._width))
        # The 16 extra bytes make modulo bias negligible.
        return int.from_bytes(hasher.digest(self._width + 16))


@dataclass(frozen=True)
class FormatPreservingCipher:
    """Maps a value to its successor in a keyed permutation of all values of the same format.

    Unlike plain encryption, this never maps a value to itself, even in small domains.
    Use ``step=-1`` to invert the mapping.
    """

    key: bytes = field(repr=False)
    step: int = 1

    def __post_init__(self) -> None:
        if len(self.key) < MIN_KEY_BYTES:
            raise ValueError(f"the key needs at least {MIN_KEY_BYTES} bytes")

    def replace(
        self,
        tweak: str,
        symbols: Sequence,
        alphabets: Sequence[Sequence],
        is_valid: Callable[[list], bool] = lambda _: True,
    ) -> list:
        """Map a valid symbol sequence to another valid one, using each position's alphabet."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        permutation = KeyedPermutation(self.key, tweak, math.prod(map(len, alphabets)))
        index = permutation.encrypt(value)
        while True:
            index = (index + self.step) % permutation.size
            value, result = permutation.decrypt(index), []
            for alphabet in reversed(alphabets):
                value, digit = divmod(value, len(alphabet))
                result.insert(0, alphabet[digit])
            if is_valid(result):
                return result
