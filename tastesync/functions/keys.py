"""Column expressions for validating, generating and encoding keys."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastesync.functions import ColumnOrName, as_column

# List the hex digits explicitly: Java regex uses a lookup table for those but tests ranges in turn.
_UUID_PATTERN = r"\Ax{8}-x{4}-x{4}-x{4}-x{12}\z".replace("x", "[0123456789abcdef]")
_UUID_GROUPS = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))
_UUID_BYTES = 16

# Appended to an ID that could otherwise be mistaken for a packed UUID or an escaped ID.
_ESCAPE_BYTE = b"\x00"


def all_non_empty(*columns: ColumnOrName) -> Column:
    """Return true if every column is non-null and non-empty. Never null, so safe to negate."""
    return reduce(and_, (c.isNotNull() & (c != "") for c in map(as_column, columns)))


def null_if_empty(column: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(as_column(column), F.lit(""))


def deterministic_id(kind: str, *columns: ColumnOrName) -> Column:
    """Return a 128-bit ID that depends only on the given values, so it is stable across retries.

    Every value is length-prefixed, which distinguishes ``("1", "23")`` from ``("12", "3")`` and
    null from the empty string.
    """
    strings = (as_column(column).cast("string") for column in columns)
    parts = (
        F.coalesce(F.concat(F.length(s), F.lit(":"), s), F.lit("-")) for s in strings
    )
    return F.left(F.sha2(F.concat_ws("|", F.lit(kind), *parts), 256), F.lit(32))


def pack_id(column: ColumnOrName) -> Column:
    """Encode a string ID as binary for a shuffle. Preserves equality but not sort order.

    Random hex digits do not benefit from shuffle compression, so a lowercase UUID is packed into
    16 bytes. Other IDs keep their bytes, escaped if ambiguous. ``unpack_id`` decodes both forms.
    """
    text = as_column(column)
    raw_bytes = text.cast("binary")
    is_ambiguous = (F.length(raw_bytes) == _UUID_BYTES) | _has_escape_suffix(raw_bytes)
    return (
        F.when(text.rlike(_UUID_PATTERN), F.unhex(F.replace(text, F.lit("-"))))
        .when(is_ambiguous, F.concat(raw_bytes, F.lit(_ESCAPE_BYTE)))
        .otherwise(raw_bytes)
    )


def unpack_id(column: ColumnOrName) -> Column:
    packed = as_column(column)
    hex_digits = F.hex(packed)
    uuid = F.lower(
        F.concat_ws("-", *(F.substring(hex_digits, *group) for group in _UUID_GROUPS))
    )
    unescaped = F.substring(packed, F.lit(1), F.length(packed) - 1)
    text = (
        F.when(_has_escape_suffix(packed), unescaped).otherwise(packed).cast("string")
    )
    return F.when(F.length(packed) == _UUID_BYTES, uuid).otherwise(text)


def fingerprint(*columns: ColumnOrName) -> Column:
    """Return a 128-bit hash to use as a compact grouping key for wide values, such as vectors."""
    return F.struct(
        *(F.xxhash64(F.lit(half), *columns).alias(half) for half in ("high", "low"))
    )


def lot(*columns: ColumnOrName) -> Column:
    """Hash the values to a number in [0, 1], for sampling that is independent of partitioning."""
    return F.abs(F.xxhash64(F.lit("lot"), *columns) / 2.0**63)


def _has_escape_suffix(packed: Column) -> Column:
    return (F.length(packed) > _UUID_BYTES) & (
        F.substring(packed, -1, 1) == F.lit(_ESCAPE_BYTE)
    )
