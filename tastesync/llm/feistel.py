"""A keyed, format-preserving permutation of digit strings, implemented as column expressions.

Uses an alternating Feistel network (Black and Rogaway, 2002) with a separate radix per position.
Each round adds a keyed hash of one half of the positions to the other half, modulo the radix, so
rounds are invertible and every digit stays within its range.
"""

import hashlib
from string import ascii_lowercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastesync.llm.expressions import bind_once, find_all, replace_matches

NUM_ROUNDS = 10

# A character is always replaced by one from the same alphabet, preserving case.
ALPHABETS = (
    digits,
    ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
)
_PERMUTABLE_CHAR_PATTERN = f"[{''.join(ALPHABETS)}{''.join(ALPHABETS).upper()}]"


class FeistelCipher:
    """A permutation keyed by ``secret`` and the ``kind`` of value. Set ``inverse`` to decrypt."""

    def __init__(self, secret: str, kind: str, inverse: bool = False):
        self._key = hashlib.sha256(f"{kind}:{secret}".encode()).hexdigest()
        self._direction = -1 if inverse else 1

    def permute(self, values: Column, radices: Column) -> Column:
        """Permute an array of integers, where ``0 <= values[i] < radices[i]``."""
        rounds = F.lit(list(range(NUM_ROUNDS))[:: self._direction])
        return bind_once(
            radices,
            lambda bound_radices: F.aggregate(
                rounds,
                values.cast("array<int>"),
                lambda state, n: self._pass(state, bound_radices, n),
            ),
        )

    def permute_characters(self, text: Column) -> Column:
        """Permute the letters and digits of a text, independently of its case and punctuation."""

        def substitute(characters: Column, alphabets: Column) -> Column:
            indices = F.zip_with(
                characters, alphabets, lambda c, a: F.position(F.lower(c), a) - 1
            )
            permuted = self.permute(
                indices, F.transform(alphabets, lambda a: F.length(a))
            )
            lowercase = F.zip_with(
                alphabets, permuted, lambda a, index: a.substr(index + 1, F.lit(1))
            )
            return F.zip_with(characters, lowercase, _match_case)

        replacements = bind_once(
            find_all(text, _PERMUTABLE_CHAR_PATTERN),
            lambda matches: bind_once(
                F.transform(matches, _alphabet), lambda a: substitute(matches, a)
            ),
        )
        return replace_matches(text, _PERMUTABLE_CHAR_PATTERN, replacements)

    def _pass(self, state: Column, radices: Column, round_index: Column) -> Column:
        fixed_half = F.filter(state, lambda _, i: (i + round_index) % 2 == 1).cast(
            "array<string>"
        )
        message = F.concat_ws(
            ",", F.lit(self._key), round_index, F.size(state), fixed_half
        )

        def shift_digit(digest: Column, value: Column, i: Column) -> Column:
            shift = self._direction * F.pmod(F.xxhash64(digest, i), radices[i])
            shifted = F.pmod(value + shift, radices[i]).cast("int")
            return F.when((i + round_index) % 2 == 0, shifted).otherwise(value)

        return bind_once(
            F.sha2(message, 256),
            lambda digest: F.transform(
                state, lambda value, i: shift_digit(digest, value, i)
            ),
        )


def _alphabet(character: Column) -> Column:
    return F.filter(F.lit(list(ALPHABETS)), lambda a: a.contains(F.lower(character)))[0]


def _match_case(model: Column, character: Column) -> Column:
    return F.when(model == F.lower(model), character).otherwise(F.upper(character))
