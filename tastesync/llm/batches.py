"""Helpers for processing Arrow batches of text in bounded memory."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tastesync.functions import ColumnOrName
from tastesync.llm.expressions import null_to_empty

SLICE_BYTES = 2 << 20


def sanitize_utf8(text: ColumnOrName) -> Column:
    """Make text safe for Python UDFs by converting null to empty and replacing invalid UTF-8."""
    return F.make_valid_utf8(null_to_empty(text))


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based value offsets of an array that has no nulls."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(
    values: pa.Array, offsets: np.ndarray, target_size: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of whole values, split where ``offsets`` cross a multiple of ``target_size``."""
    split_indices = np.flatnonzero(np.diff(offsets[:-1] // target_size)) + 1
    for start, stop in pairwise([0, *split_indices, len(values)]):
        yield values[start:stop]


def map_texts(
    text: ColumnOrName,
    func: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, in slices of a few megabytes."""

    @F.arrow_udf(return_type)
    def map_texts_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, slices(texts, raw_bytes(texts)[1]))

    return map_texts_udf(sanitize_utf8(text))
