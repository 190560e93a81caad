"""Column expressions for text and word arrays. All of them run in the JVM."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastesync.functions import ColumnOrName, as_column

# Matches a token delimited by ASCII whitespace.
WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches a run of ASCII letters, digits and non-ASCII characters.
BARE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def null_to_empty(text: ColumnOrName) -> Column:
    return F.coalesce(as_column(text), F.lit(""))


def bare_words(text: ColumnOrName) -> Column:
    """Extract the words matching ``BARE_WORD_PATTERN``, with ASCII letters lowercased.

    This is faster than applying the pattern itself.
    """
    separators = "".join(
        character for character in map(chr, range(128)) if not character.isalnum()
    )
    replacements = ascii_lowercase + " " * len(separators)
    normalized = F.translate(
        null_to_empty(text), ascii_uppercase + separators, replacements
    )
    return F.array_remove(F.split(normalized, " "), "")


def find_all(text: ColumnOrName, pattern: str) -> Column:
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0)


def count_matches(text: ColumnOrName, pattern: str) -> Column:
    return F.size(find_all(text, pattern)).cast("long")


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of ``pattern`` with the n-th element of ``replacements``."""
    pieces = F.zip_with(
        F.split(text, pattern),
        replacements,
        lambda gap, replacement: F.concat(gap, null_to_empty(replacement)),
    )
    return F.array_join(pieces, "")


def total(
    values: Column, func: Callable[[Column], Column] = lambda value: value
) -> Column:
    """Sum ``func`` over the elements of an array."""
    return F.aggregate(
        values, F.lit(0).cast("long"), lambda acc, value: acc + func(value)
    )


def map_sliding_windows(
    values: Column, width: int, combine: Callable[..., Column]
) -> Column:
    """Apply ``combine(*window)`` to each sliding window of ``width`` elements in an array."""

    def map_windows(array: Column) -> Column:
        first_elements = F.slice(
            array, 1, F.greatest(F.size(array) - width + 1, F.lit(0))
        )
        return F.transform(
            first_elements,
            lambda first, i: combine(first, *(array[i + n] for n in range(1, width))),
        )

    return bind_once(values, map_windows)


def count_covered_positions(ranges: Column) -> Column:
    """Count the positions covered by the union of an array of ``(start, stop)`` ranges."""

    def merge_range(acc: Column, next_range: Column) -> Column:
        max_stop = F.greatest(acc["reach"], next_range["stop"])
        newly_covered = max_stop - F.greatest(acc["reach"], next_range["start"])
        return F.struct(
            (acc["count"] + newly_covered).alias("count"), max_stop.alias("reach")
        )

    zero = F.lit(0).cast("long")
    initial = F.struct(zero.alias("count"), zero.alias("reach"))
    return F.aggregate(F.sort_array(ranges), initial, merge_range)["count"]
