"""Batch model inputs by size, within a memory budget.

A model pads every input in a batch to the largest one, so a batch costs its input count times its
maximum input size. With a fixed batch size, one long text inflates the whole batch, and a few
large photos exhaust memory. Each task therefore sorts its inputs by size, one buffered window at
a time, and splits them into batches by padded cost.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastesync.functions import ColumnOrName
from tastesync.functions.images import ppm_height, ppm_width
from tastesync.functions.text import word_count
from tastesync.operators.matrices import to_lists
from tastesync.operators.spread import repartition_if_few_splits
from tastesync.sources.schemas import COUNT, EMBEDDING, build_struct

# Context length of the text models, in words. Longer texts are truncated.
MAX_CONTEXT_WORDS = 77

# A batch ends early if its padding would exceed this fraction of its unpadded size.
MAX_PADDING_RATIO = 0.1

# A task emits a partial batch whenever input sizes grow by that ratio, a few dozen times in total.
# With this much work per task, partial batches increase the batch count by less than 20%.
_BUDGETS_PER_TASK = 512

# Bytes of input that a task buffers and sorts at a time.
WINDOW_BYTES = 64 << 20

EncodeFn = Callable[[list], np.ndarray]


@dataclass(frozen=True)
class Budgets:
    """Maximum padded cost of a multi-input batch, in ``text_size`` and ``image_size`` units."""

    texts: int = 4096
    images: int = 16 << 20


def text_size(text: ColumnOrName) -> Column:
    """Return the word count, capped at the context length. An empty text counts as one word."""
    return F.least(
        F.greatest(word_count(text), F.lit(1)), F.lit(MAX_CONTEXT_WORDS)
    ).cast("long")


def image_size(content: ColumnOrName) -> Column:
    """Return the pixel count of a PPM image, or the byte length for any other format."""
    return F.coalesce(
        ppm_width(content).cast("long") * ppm_height(content), F.length(content)
    )


def batch_starts(sizes: Sequence[int], budget: int) -> list[int]:
    """Return batch start offsets for ascending ``sizes``. Over-budget inputs get their own batch."""
    offsets, unpadded_size = [0], 0
    for index, size in enumerate(sizes):
        padded_size = (index - offsets[-1] + 1) * size
        if unpadded_size and padded_size > min(
            budget, (unpadded_size + size) * (1 + MAX_PADDING_RATIO)
        ):
            offsets.append(index)
            unpadded_size = 0
        unpadded_size += size
    return offsets


def in_full_tasks(df: DataFrame, budget: int) -> DataFrame:
    """Partition ``df`` so that each task has enough input to fill most of its batches.

    Scans the required ``size`` column once. Shuffles only if the input has too few partitions.
    """
    total_size = df.agg(F.sum("size")).first()[0] or 0
    max_partitions = max(total_size // (_BUDGETS_PER_TASK * budget), 1)
    return repartition_if_few_splits(df, max_partitions).coalesce(max_partitions)


def embed_in_batches(
    df: DataFrame,
    column: str,
    load_encode_fn: Callable[[], EncodeFn],
    budget: int,
    window_bytes: int = WINDOW_BYTES,
) -> DataFrame:
    """Replace ``column`` with its ``embedding``, which is null where the model returns NaN.

    Requires a ``size`` column. Adds a ``batch_id`` that identifies one call to the function
    returned by ``load_encode_fn``. Null inputs skip the model and get a null batch ID and embedding.

    Rows are never shuffled or spilled to disk. About ``window_bytes`` of them are sorted at a time,
    so the input can be streamed directly from a download of any size.
    """
    schema = build_struct(df.drop(column).schema, batch_id=COUNT, embedding=EMBEDDING)

    def build_output_batch(
        inputs: pa.RecordBatch, ids: pa.Array, embeddings: pa.Array
    ) -> pa.RecordBatch:
        passthrough_columns = inputs.drop_columns(column).columns
        return pa.record_batch([*passthrough_columns, ids, embeddings], schema.names)

    def embed_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_ids = count(TaskContext.get().partitionId() << 32)
        for window in _windows(batches, window_bytes):
            if null_count := window[column].null_count:
                nan_embeddings = to_lists(np.full((null_count, 1), np.nan, np.float32))
                null_rows = window.filter(window[column].is_null())
                yield build_output_batch(
                    null_rows, pa.nulls(null_count, pa.int64()), nan_embeddings
                )
            for inputs in _batch_by_size(
                window.filter(window[column].is_valid()), budget
            ):
                embeddings = np.asarray(
                    load_encode_fn()(inputs[column].to_pylist()), np.float32
                )
                ids = pa.repeat(next(batch_ids), len(inputs))
                yield build_output_batch(inputs, ids, to_lists(embeddings))

    embedding = F.col("embedding")
    embedded_df = df.mapInArrow(embed_partition, schema)
    return embedded_df.withColumn(
        "embedding", F.when(~F.isnan(F.get(embedding, 0)), embedding)
    )


def _windows(
    batches: Iterator[pa.RecordBatch], window_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= window_bytes:
            window = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield window
    if buffer:
        yield pa.concat_batches(buffer)


def _batch_by_size(rows: pa.RecordBatch, budget: int) -> Iterator[pa.RecordBatch]:
    """Split ``rows`` into one batch per model call, in ascending order of input size."""
    sizes = rows["size"].to_numpy()
    sorted_indices = sizes.argsort(kind="stable")
    batch_indices = np.split(
        sorted_indices, batch_starts(sizes[sorted_indices].tolist(), budget)
    )
    return (rows.take(indices) for indices in batch_indices if len(indices))
