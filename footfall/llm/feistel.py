"""Keyed permutations over integer domains of any size, built on a Feistel network."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

FEISTEL_STEPS = 10


class Cipher:
    """Format-preserving cipher that encrypts values, or decrypts them if ``backwards`` is set."""

    def __init__(self, key: bytes, backwards: bool = False):
        if not key:
            raise ValueError("The key must not be empty")
        self._key = hashlib.sha256(key).digest()
        self._direction = -1 if backwards else 1

    def number(
        self,
        value: int,
        domain_size: int,
        tweak: str,
        is_valid: Callable[[int], bool] = lambda _: True,
    ) -> int:
        """Encrypt or decrypt a valid ``value`` below ``domain_size``. Each ``tweak`` gives an independent permutation.

        The Feistel network defines a secret ordering of all integers of sufficient bit width, and each value maps to
        the next valid one in that ordering. A value therefore never maps to itself unless it is the only valid one.
        """
        half_bits = max((domain_size - 1).bit_length() + 1, 2) // 2
        keyed_hash = hashlib.shake_256(self._key + f"{tweak}/{domain_size}/".encode())
        n_bytes = half_bits // 8 + 1
        mask = (1 << half_bits) - 1

        def apply_rounds(block: int, rounds: range) -> int:
            left, right = block >> half_bits, block & mask
            for round_index in rounds:
                round_hash = keyed_hash.copy()
                round_hash.update(bytes([round_index]) + right.to_bytes(n_bytes))
                left, right = right, left ^ (
                    int.from_bytes(round_hash.digest(n_bytes)) & mask
                )
            return right << half_bits | left

        position = apply_rounds(value, range(FEISTEL_STEPS))
        while True:
            position = (position + self._direction) % (1 << 2 * half_bits)
            value = apply_rounds(position, range(FEISTEL_STEPS - 1, -1, -1))
            if value < domain_size and is_valid(value):
                return value

    def symbols(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Encrypt or decrypt a sequence of symbols, keeping each within its own alphabet."""
        value, domain_size = 0, 1
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value + domain_size * alphabet.index(symbol)
            domain_size = domain_size * len(alphabet)
        value = self.number(value, domain_size, tweak)
        result = []
        for alphabet in alphabets:
            value, index = divmod(value, len(alphabet))
            result.append(alphabet[index])
        return result
