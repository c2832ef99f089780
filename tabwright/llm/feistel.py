"""A keyed permutation of mixed-radix numbers, implemented with native Spark expressions.

Uses an alternating Feistel network with digit-wise modular addition: each round adds a keyed SHA-256 hash of
the digits at odd positions to those at even positions, or vice versa. This follows the FFX construction
but is not a certified cipher such as FF1.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabwright.llm.frames import let

ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """Format-preserving permutations for a ``key``, or their inverses. Each ``tweak`` gives unrelated permutations."""

    key: str = field(repr=False)
    tweak: str
    inverse: bool = False

    def digits(self, digits: Column, radices: Column) -> Column:
        """Apply the permutation to an array of digits, each less than the radix at the same position."""
        derived_key = F.lit(
            hashlib.sha256(f"{self.tweak}:{self.key}".encode()).hexdigest()
        )
        rounds = (
            F.sequence(F.lit(ROUNDS - 1), F.lit(0))
            if self.inverse
            else F.sequence(F.lit(0), F.lit(ROUNDS - 1))
        )

        def apply_rounds(moduli: Column) -> Column:
            def apply_round(state: Column, round_index: Column) -> Column:
                fixed_half = F.filter(
                    state, lambda _, position: position % 2 != round_index % 2
                )
                digest = F.sha2(
                    F.concat_ws(
                        ":",
                        derived_key,
                        round_index,
                        moduli.cast("string"),
                        fixed_half.cast("string"),
                    ),
                    256,
                )
                return let(
                    digest,
                    lambda seed: F.transform(
                        state, self._shift(seed, round_index, moduli)
                    ),
                )

            return F.aggregate(rounds, digits.cast("array<bigint>"), apply_round)

        return let(radices, apply_rounds).cast("array<int>")

    def number(self, value: Column, domain_size: int) -> Column:
        """Permute the integers in [0, ``domain_size``) by encoding them as two digits and cycle walking.

        A cycle visits each out-of-range value at most once, which bounds the number of iterations.
        """
        low_radix = math.isqrt(domain_size)
        high_radix = -(-domain_size // low_radix)

        def permute_once(current: Column) -> Column:
            permuted = self.digits(
                F.array(F.floor(current / low_radix), current % low_radix),
                F.lit([high_radix, low_radix]),
            )
            return let(permuted, lambda pair: pair[0] * low_radix + pair[1])

        def cycle_walk(current: Column, iteration: Column) -> Column:
            return F.when(
                (iteration == 0) | (current >= domain_size), permute_once(current)
            ).otherwise(current)

        return F.aggregate(
            F.sequence(F.lit(0), F.lit(high_radix * low_radix - domain_size)),
            value.cast("int"),
            cycle_walk,
        )

    def text(self, value: Column, alphabets: Sequence[str]) -> Column:
        """Map each character in ``alphabets`` to one from the same alphabet, leaving other characters unchanged.

        Other characters do not affect the mapping, so a number maps to the same digits regardless of punctuation.
        Alphabets must contain only letters and digits.
        """
        symbols = "".join(alphabets)
        alphabet_starts = F.lit([symbols.index(alphabet) + 1 for alphabet in alphabets])
        alphabet_sizes = F.lit([len(alphabet) for alphabet in alphabets])

        def encode_character(character: Column) -> Column:
            position = F.position(character, F.lit(symbols))
            alphabet_index = (
                F.size(F.filter(alphabet_starts, lambda start: start <= position)) - 1
            )
            start = alphabet_starts[alphabet_index]
            return F.struct(
                start.alias("first"),
                (position - start).alias("digit"),
                alphabet_sizes[alphabet_index].alias("radix"),
            )

        def permute(encoded: Column) -> Column:
            digits = self.digits(encoded["digit"], encoded["radix"])
            return F.zip_with(
                encoded["first"],
                digits,
                lambda start, digit: F.substring(F.lit(symbols), start + digit, 1),
            )

        characters = F.regexp_extract_all(value, F.lit(f"[{symbols}]"), 0)
        return interleave(
            F.split(value, f"[{symbols}]"),
            let(F.transform(characters, encode_character), permute),
        )

    def _shift(self, seed: Column, round_index: Column, radices: Column):
        def shift_digit(digit: Column, position: Column) -> Column:
            offset = F.conv(
                F.substring(F.sha2(F.concat(seed, position), 256), 1, 15), 16, 10
            ).cast("bigint")
            shifted = F.pmod(
                digit - offset if self.inverse else digit + offset, radices[position]
            )
            return F.when(position % 2 == round_index % 2, shifted).otherwise(digit)

        return shift_digit


def interleave(parts: Column, values: Column) -> Column:
    """Join the ``parts`` of a split string with ``values`` inserted between them."""
    return F.array_join(
        F.zip_with(parts, values, lambda part, value: F.concat_ws("", part, value)), ""
    )
