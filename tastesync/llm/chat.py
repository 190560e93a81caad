"""Format conversations as training texts with a loss mask, and parse those texts back.

Formatting is vectorized per batch. Cumulative segment lengths give the offsets and scatter indices
used to copy every marker, role and message into a single Arrow buffer.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tastesync.llm.batches import SLICE_BYTES, raw_bytes, sanitize_utf8
from tastesync.llm.conversations import colocate_and_sort_parts, split_by_size

_PART_KEY = ["conv_id", "part"]
_TURN_ORDER = ("turn", "role", "text")
_ROWS_PER_BATCH = 4096

_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``opening``, role, ``divider``, text, ``closing`` and ``spacer``.

    Within roles and texts, backslashes are doubled and markers are escaped with a backslash before
    their last character. This prevents turn injection and keeps the formatting reversible.
    """

    opening: str = "### "
    divider: str = ": "
    closing: str = "</turn>"
    spacer: str = "\n"
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        for marker in (self.opening, self.divider, self.closing):
            overlaps_itself = any(
                marker.endswith(marker[:n]) for n in range(1, len(marker))
            )
            if len(marker) < 2 or "\\" in marker or overlaps_itself:
                raise ValueError(f"the marker {marker!r} cannot be escaped")

    def turns(self, formatted_text: str) -> Iterator[tuple[str, str]]:
        """Parse a formatted text and yield the unescaped role and text of each turn."""
        for turn in formatted_text.split(self.closing + self.spacer)[:-1]:
            role, _, text = turn.removeprefix(self.opening).partition(self.divider)
            yield unescape(role), unescape(text)


def unescape(text: str) -> str:
    return re.sub(r"(?s)\\(.)", r"\1", text)


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_bytes: int = 8 << 20
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    Returns ``conv_id``, ``part``, ``text``, ``loss_spans`` and ``whole``. The spans are the
    ``(start, stop)`` character offsets of the messages from the template's ``loss_roles``.

    Part ``n`` (zero-based) holds the turns that start in the conversation's ``n``-th chunk of
    ``part_bytes``, measured before escaping. ``whole`` is true if it fits in a single chunk.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text. Duplicate rows are
    kept as separate turns. A null role or text is treated as empty, and rows with a null
    ``conv_id`` form one conversation. Turns are never split, and empty input produces no rows.
    """
    sanitized_turns = turns.select(
        F.col("conv_id").cast("long"),
        "turn",
        *(F.make_valid_utf8(name).alias(name) for name in ("role", "text")),
    )
    markers = template.opening + template.divider + template.closing + template.spacer
    turn_bytes = F.octet_length(F.concat_ws("", "role", "text")) + len(markers)
    sort_order = [F.asc_nulls_last(name) for name in _TURN_ORDER]

    def format_parts(parts: DataFrame, whole: bool) -> DataFrame:
        sorted_turns = parts.repartition(*_PART_KEY).sortWithinPartitions(
            *_PART_KEY, *sort_order
        )
        escaped = sorted_turns.select(
            *_PART_KEY,
            _escape_markers(
                "role", (template.opening, template.closing, template.divider)
            ),
            _escape_markers("text", (template.opening, template.closing)),
            sanitize_utf8("role").isin(*template.loss_roles).alias("in_loss"),
        )
        format_partition = partial(_format_batches, template=template)
        texts = escaped.mapInArrow(
            format_partition, from_arrow_schema(_FORMATTED_SCHEMA)
        )
        # Use a literal so a filter on this column can prune the other branch without formatting it.
        return texts.withColumn("whole", F.lit(whole))

    short_df, long_df = split_by_size(
        sanitized_turns, turn_bytes, sort_order, part_bytes
    )
    result = format_parts(
        short_df.withColumn("part", F.lit(0).cast("long")), whole=True
    )
    return (
        result if long_df is None else result.union(format_parts(long_df, whole=False))
    )


def conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted texts and compute per-conversation checksums to validate against the source.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` over each newline-terminated role and text,
    ``loss_chars`` and ``loss_sha256`` over the unescaped text in the loss spans, and
    ``formatted_chars``. Hashing is sequential, so all parts of a split conversation are streamed
    through a single task in order.
    """
    digest_partition = partial(_digest_batches, template=template)
    return colocate_and_sort_parts(formatted_df).mapInArrow(
        digest_partition, from_arrow_schema(_DIGEST_SCHEMA)
    )


def _escape_markers(column_name: str, markers: Sequence[str]) -> Column:
    text = F.replace(sanitize_utf8(column_name), F.lit("\\"), F.lit("\\\\"))
    for marker in markers:
        text = F.replace(text, F.lit(marker), F.lit(f"{marker[:-1]}\\{marker[-1]}"))
    return text.alias(column_name)


def _first_rows(turns: pa.RecordBatch) -> np.ndarray:
    """Return the index of the first row of each ``(conv_id, part)`` group."""
    conv_codes = pc.dictionary_encode(
        turns["conv_id"], null_encoding="encode"
    ).indices.to_numpy()
    return np.flatnonzero(
        np.diff([conv_codes, turns["part"].to_numpy()], prepend=-1).any(axis=0)
    )


def _align_batches_to_parts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows so that no part spans two batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*buffered, batch])
        last_part_start = _first_rows(batch)[-1]
        buffered = [batch[last_part_start:]]
        if last_part_start:
            yield batch[:last_part_start]
    yield from buffered


def _format_batches(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    for turns in _align_batches_to_parts(batches):
        yield _format_batch(turns, template)


def _format_batch(turns: pa.RecordBatch, template: ChatTemplate) -> pa.RecordBatch:
    opening, divider, closing = (
        pa.repeat(marker, len(turns))
        for marker in (
            template.opening,
            template.divider,
            template.closing + template.spacer,
        )
    )
    segments = [opening, turns["role"], divider, turns["text"], closing]
    part_starts = _first_rows(turns)

    byte_offsets, total_bytes = _compute_segment_offsets(
        pc.binary_length(segment) for segment in segments
    )
    buffer = pa.allocate_buffer(total_bytes)
    for segment, target_offsets in zip(segments, byte_offsets.T):
        _scatter(segment, target_offsets, np.frombuffer(buffer, np.uint8))
    text_offsets = pa.py_buffer(np.append(byte_offsets[part_starts, 0], total_bytes))
    texts = pa.LargeStringArray.from_buffers(
        len(part_starts), text_offsets, buffer
    ).cast(pa.string())

    char_offsets, _ = _compute_segment_offsets(
        pc.utf8_length(segment) for segment in segments
    )
    part_boundaries = np.append(part_starts, len(turns))
    char_offsets -= np.repeat(
        char_offsets[part_starts, :1], np.diff(part_boundaries), axis=0
    )
    loss_indices = np.flatnonzero(turns["in_loss"].to_numpy(zero_copy_only=False))
    *_, text_starts, text_stops = char_offsets[loss_indices].T
    loss_spans = pa.ListArray.from_arrays(
        loss_indices.searchsorted(part_boundaries).astype(np.int32),
        pa.StructArray.from_arrays([text_starts, text_stops], ["start", "stop"]),
    )
    keys = turns.select(_PART_KEY).take(part_starts)
    return pa.record_batch([*keys.columns, texts, loss_spans], schema=_FORMATTED_SCHEMA)


def _compute_segment_offsets(lengths: Iterable[pa.Array]) -> tuple[np.ndarray, int]:
    """Return the start offset of each turn's segments once concatenated, and the total length."""
    length_matrix = np.column_stack([column.to_numpy() for column in lengths])
    ends = length_matrix.cumsum(dtype=np.int64).reshape(length_matrix.shape)
    return ends - length_matrix, int(ends[-1, -1])


def _scatter(values: pa.Array, target_offsets: np.ndarray, output: np.ndarray) -> None:
    """Copy each value to its target offset, in chunks because indices take 8x the data's memory."""
    data, offsets = raw_bytes(values)
    shifts = target_offsets - offsets[:-1]
    for start in range(0, len(data), SLICE_BYTES):
        stop = min(start + SLICE_BYTES, len(data))
        byte_shifts = np.repeat(shifts, np.diff(offsets.clip(start, stop)))
        output[np.arange(start, stop) + byte_shifts] = data[start:stop]


def _digest_batches(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    conversations = groupby(rows, key=lambda row: row["conv_id"])
    digests = (
        (conv_id, *_digest_conversation(parts, template))
        for conv_id, parts in conversations
    )
    for chunk in batched(digests, _ROWS_PER_BATCH):
        yield pa.record_batch(list(zip(*chunk)), schema=_DIGEST_SCHEMA)


def _digest_conversation(
    parts: Iterable[dict], template: ChatTemplate
) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in template.turns(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["stop"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
