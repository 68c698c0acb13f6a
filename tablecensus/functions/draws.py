"""Deterministic random values derived from a seed and a row key.

``rand()`` depends on partitioning, so its output can change with a retry or a different cluster size. A hash
of (seed, label, key) is stable, and draws with different labels are independent of each other.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, get, lit, unhex

ALPHABET_SIZE = 26

# Eight letters fill a 64-bit integer, and 26**8 is so far below the hash range that modulo bias is negligible.
LETTERS_PER_DRAW = 8


def _to_base26(sql_expr: str, zero_chars: str) -> Column:
    """Encode a SQL expression as base-26 letters; ``zero_chars`` gives the letter for 0 at each position.

    Character codes are packed into the bytes of one integer to avoid creating a string per letter.
    """
    digits = (
        f"{sql_expr} div {ALPHABET_SIZE**pos} % {ALPHABET_SIZE} * {256**pos}"
        for pos in range(len(zero_chars))
    )
    codes = expr(" + ".join(digits)) + int.from_bytes(zero_chars.encode())
    return unhex(F.hex(codes)).cast("string")


@dataclass(frozen=True)
class RandomGenerator:
    """Generator of deterministic, uniformly distributed values for each row, identified by the ``key`` column."""

    seed: int
    key: str

    def _draw(self, label: str) -> str:
        return f"shiftrightunsigned(xxhash64('{self.seed:d}:{label}', {self.key}), 1)"

    def bits(self, label: str) -> Column:
        """Return a random non-negative 63-bit integer."""
        return expr(self._draw(label))

    def integer(self, label: str, low: int, high: int) -> Column:
        """Return a random integer between ``low`` and ``high``, inclusive."""
        return self.bits(label) % (high - low + 1) + low

    def choice(self, label: str, options: Sequence[str]) -> Column:
        return get(
            lit(list(options)), self.integer(label, 0, len(options) - 1).cast("int")
        )

    def letters(self, label: str, length: int, capitalized: bool = False) -> Column:
        """Return a random string of the letters a-z, optionally capitalized."""
        zero_chars = ("a" * length).capitalize() if capitalized else "a" * length
        starts = range(0, length, LETTERS_PER_DRAW)
        return concat(
            *(
                _to_base26(
                    self._draw(f"{label}:{i}"), zero_chars[i : i + LETTERS_PER_DRAW]
                )
                for i in starts
            )
        )
