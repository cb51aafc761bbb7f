"""A keyed permutation of any finite range, for format-preserving pseudonymisation."""

import hmac
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A Feistel network over a grid (FE1 of Bellare et al. 2009), with HMAC-SHA-512 rounds.

    Each combination of `tweak` and domain size has its own permutation. Set `inverse` to decrypt.
    """

    key: bytes = field(repr=False)
    inverse: bool = False

    def number(
        self,
        value: int,
        size: int,
        tweak: str,
        is_valid: Callable[[int], bool] = lambda _: True,
    ) -> int:
        """Permute `value` within the valid integers in `range(size)` using cycle walking."""
        if not (0 <= value < size and is_valid(value)):
            raise ValueError("the value is outside the range to permute")
        height = math.isqrt(size - 1) + 1
        width = -(-size // height)

        def round_function(index: int, half: int) -> int:
            message = f"{tweak}|{size:x}|{index}|{half:x}".encode()
            return int.from_bytes(hmac.digest(self.key, message, "sha512"))

        while True:
            if self.inverse:
                for index in reversed(range(ROUNDS)):
                    right, masked = divmod(value, height)
                    value = (
                        masked - round_function(index, right)
                    ) % height * width + right
            else:
                for index in range(ROUNDS):
                    left, right = divmod(value, width)
                    value = (
                        right * height + (left + round_function(index, right)) % height
                    )
            if value < size and is_valid(value):
                return value

    def digits(
        self, text: str, tweak: str, is_valid: Callable[[str], bool] = lambda _: True
    ) -> str:
        """Permute `text` within the valid digit strings of the same length."""

        def zero_pad(value: int) -> str:
            return str(value).zfill(len(text))

        return zero_pad(
            self.number(
                int(text), 10 ** len(text), tweak, lambda n: is_valid(zero_pad(n))
            )
        )

    def symbols(
        self,
        symbols: Sequence[str],
        get_alphabet: Callable[[str], Sequence[str]],
        tweak: str,
    ) -> list[str]:
        """Permute a sequence as one mixed-radix number; each symbol stays in its own alphabet."""
        alphabets = [get_alphabet(symbol) for symbol in symbols]
        value = 0
        for symbol, alphabet in zip(symbols, alphabets):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.number(value, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            value, index = divmod(value, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]
