"""Whitespace tokenization of text columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastesync.functions import ColumnOrName

# A word is a run of characters other than Unicode whitespace and the separators U+001C to U+001F,
# which matches the behaviour of Python's str.split().
WORD_PATTERN = (
    r"[^\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"
)


def words(text: ColumnOrName) -> Column:
    """Split text into an ordered array of words. Returns null for null input."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: ColumnOrName) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN))
