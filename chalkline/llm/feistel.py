"""A keyed pseudorandom permutation of the integers in ``[0, bound)``, for any bound."""

import hashlib
import math

_ROUNDS = 10


class FeistelCipher:
    """A balanced Feistel network over pairs of integers below the square root of the bound.

    Out-of-range results are permuted again until they are in range (cycle walking; Black and
    Rogaway, "Ciphers with Arbitrary Finite Domains", 2002). The round function is keyed
    SHAKE-256, and each combination of ``tweak`` and bound selects its own permutation.
    """

    def __init__(self, key: str):
        if not key:
            raise ValueError("the key may not be empty")
        self._key = hashlib.sha256(key.encode()).digest()

    def permute(
        self, value: int, bound: int, tweak: str = "", inverse: bool = False
    ) -> int:
        """Apply the permutation to ``value``, or the inverse permutation if ``inverse`` is set."""
        modulus = math.isqrt(bound - 1) + 1
        n_bytes = modulus.bit_length() // 8 + 9
        prefix = self._key + f"{tweak}:{bound:x}:".encode()

        def round_function(round_index: int, half: int) -> int:
            return int.from_bytes(
                hashlib.shake_256(prefix + b"%d:%x" % (round_index, half)).digest(
                    n_bytes
                ),
                "big",
            )

        while True:
            left, right = divmod(value, modulus)
            if inverse:
                for round_index in reversed(range(_ROUNDS)):
                    left, right = (
                        right - round_function(round_index, left)
                    ) % modulus, left
            else:
                for round_index in range(_ROUNDS):
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            value = left * modulus + right
            if value < bound:
                return value
