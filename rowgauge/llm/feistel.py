"""Keyed permutations of arbitrary integer ranges, using a Feistel network with cycle walking
(Black and Rogaway, 2002).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np

_ROUNDS = 12
# Encoding symbols as a single integer takes quadratic time, so longer sequences are permuted directly.
_SYMBOLS_PER_NUMBER = 512


class FeistelCipher:
    """A keyed family of permutations, one per ``tweak`` and domain size. Set ``inverse`` to decrypt with the same key."""

    def __init__(self, key: bytes, inverse: bool = False) -> None:
        if not key:
            raise ValueError("the key must not be empty")
        self._key = hashlib.sha3_256(key).digest()
        self.inverse = inverse

    def number(self, value: int, domain_size: int, tweak: str) -> int:
        """Map ``value`` to a different integer in ``[0, domain_size)``, unless the domain has only one.

        The key orders the domain into a single cycle and each value maps to the next, so there are no fixed points.
        """
        return next(self.ring(value, domain_size, tweak))

    def ring(self, value: int, domain_size: int, tweak: str) -> Iterator[int]:
        """Yield the successors of ``value`` in the cycle. Taking the first one in a subset permutes that subset."""
        position = self._walk(value, domain_size, tweak, backwards=False)
        for offset in count(1):
            yield self._walk(
                (position + (-offset if self.inverse else offset)) % domain_size,
                domain_size,
                tweak,
                backwards=True,
            )

    def symbols(
        self, values: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Map ``values`` to another sequence of one symbol per alphabet. Each output symbol depends on the whole input."""
        if len(values) > _SYMBOLS_PER_NUMBER:
            digits = np.array(
                [
                    alphabet.index(value)
                    for value, alphabet in zip(values, alphabets, strict=True)
                ]
            )
            self._mix(
                digits, np.array([len(alphabet) for alphabet in alphabets]), tweak
            )
            return [
                alphabet[digit] for digit, alphabet in zip(digits.tolist(), alphabets)
            ]
        encoded, domain_size = 0, 1
        for value, alphabet in zip(values, alphabets, strict=True):
            encoded = encoded + domain_size * alphabet.index(value)
            domain_size = domain_size * len(alphabet)
        encoded = self.number(encoded, domain_size, tweak)
        result = []
        for alphabet in alphabets:
            encoded, digit = divmod(encoded, len(alphabet))
            result.append(alphabet[digit])
        return result

    def _mix(self, digits: np.ndarray, radices: np.ndarray, tweak: str) -> None:
        """Apply the Feistel network to ``digits`` in place. Each round adds a keyed hash of one half to the other."""
        key_prefix = self._key + f"{tweak}\0{len(digits)} symbols\0".encode()
        for round_idx in reversed(range(_ROUNDS)) if self.inverse else range(_ROUNDS):
            target = slice(round_idx % 2, None, 2)
            source = slice(1 - round_idx % 2, None, 2)
            stream = hashlib.shake_256(
                key_prefix + bytes([round_idx]) + digits[source].astype("<u4").tobytes()
            )
            round_output = np.frombuffer(
                stream.digest(4 * len(radices[target])), "<u4"
            ).astype(np.int64)
            digits[target] = (
                digits[target] + (-round_output if self.inverse else round_output)
            ) % radices[target]

    def _walk(self, value: int, domain_size: int, tweak: str, backwards: bool) -> int:
        """Cycle-walk: apply the network over the next even power of two until the value is back in the domain."""
        half_bits = (domain_size.bit_length() + 1) // 2
        modulus = 2**half_bits
        half_bytes = (half_bits + 7) // 8
        key_prefix = self._key + f"{tweak}\0{domain_size:x}\0".encode()
        while True:
            left, right = divmod(value, modulus)
            for round_idx in reversed(range(_ROUNDS)) if backwards else range(_ROUNDS):
                round_output = hashlib.shake_256(
                    key_prefix + bytes([round_idx]) + right.to_bytes(half_bytes)
                ).digest(half_bytes)
                left, right = right, left ^ int.from_bytes(round_output) % modulus
            if (value := right * modulus + left) < domain_size:
                return value
