"""Repair conversations so that user and assistant alternate after an optional system turn.

Turn text stays in the JVM. The Python UDF receives one byte per turn and returns the edits to apply.

Splitting a conversation into parts does not change its repair. Each part is first summarized as
its edit costs between pairs of grammar states. These small summaries determine the state at every
part boundary, after which each part is edited independently.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tastesync.llm import edit_paths
from tastesync.llm.batches import raw_bytes, sanitize_utf8, slices
from tastesync.llm.conversations import colocate_and_sort_parts, split_by_size
from tastesync.llm.edit_paths import CLOSED, START, EditGraph
from tastesync.llm.expressions import map_sliding_windows, total
from tastesync.llm.part_borders import part_borders, summarize_part
from tastesync.operators.joins import lookup
from tastesync.scratch import materialize

FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

_WHITESPACE = " \t\n\x0b\x0c\r"
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_STATE_AFTER_ROLE = {
    "s": edit_paths.AFTER_SYSTEM,
    "u": edit_paths.AFTER_USER,
    "a": edit_paths.AFTER_ASSISTANT,
}

# Per-turn overhead added to the size of the role and text. It bounds the number of turns per part.
_TURN_BYTES = 128
_TURNS_PER_BATCH = 1 << 15
_REPORTS_PER_BATCH = 4096

_PLAN_SCHEMA = "cost long, audit string, steps array<struct<place int, role string>>"
_REPORT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        **dict.fromkeys(COUNT_COLUMNS, pa.int64()),
        "audit": pa.string(),
        "repaired_sha256": pa.string(),
    }
)


def repair_conversations(turns: DataFrame, part_bytes: int = 1 << 20) -> DataFrame:
    """Repair rows of ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    Returns ``conv_id``, ``part``, ``whole``, the repaired ``turns`` with ``role`` and ``text``,
    an ``audit`` string with the first letter of each edit, and these counts, which can be summed
    across parts:

    - ``gaps``: turn numbers missing between the minimum and the maximum;
    - ``blank``, ``duplicate``, ``truncated``: turns that contain only whitespace, repeat an earlier
      role and text, or do not end in one of ``.!?``. Only a turn's first fault is counted;
    - ``illegal``: invalid role transitions between adjacent turns, based on each role's first letter;
    - ``cost``: 0 to Keep a turn, 2 to Rerole it as user or assistant, 2 to Insert an empty one and
      3 to Delete one. Blank and duplicate turns must be deleted. A retained truncated turn adds 1.

    The minimum-cost edit sequence is chosen, with ties going to the audit that sorts first. A
    conversation of up to ``part_bytes`` is returned as one ``whole`` row; the edits do not depend
    on that size.

    Turns are ordered by ``turn`` (nulls first), then role and text, so a repeated row counts as a
    duplicate. A null role or text is treated as empty, and all rows with a null ``conv_id`` form
    one conversation. A turn is never split, and empty input gives an empty result.
    """
    normalized_df = turns.select(
        *(F.col(name).cast("long") for name in ("conv_id", "turn")),
        *(sanitize_utf8(name).alias(name) for name in ("role", "text")),
    )
    turn_size = F.octet_length("role") + F.octet_length("text") + _TURN_BYTES
    sort_cols = [F.col(name) for name in ("turn", "role", "text")]
    short_df, long_df = split_by_size(normalized_df, turn_size, sort_cols, part_bytes)
    parts = _whole_conversations(short_df)
    if long_df is not None:
        parts = parts.unionByName(_with_borders(_split_long_conversations(long_df)))

    plan = F.arrow_udf(_plans, _PLAN_SCHEMA)(_as_bytes("turns"), "entry", "exit")
    return parts.withColumn("plan", plan).select(
        "conv_id",
        "part",
        "whole",
        F.transform("plan.steps", _apply_edit_step).alias("turns"),
        "plan.audit",
        _over_neighbours(_count_missing_turns).alias("gaps"),
        *(_count_faults(fault_type).alias(fault_type) for fault_type in FAULT_TYPES),
        _over_neighbours(_is_illegal_transition).alias("illegal"),
        "plan.cost",
    )


def build_repair_report(
    repaired_df: DataFrame, expected_df: DataFrame | None = None
) -> DataFrame:
    """Return one row per conversation with ``COUNT_COLUMNS``, ``audit`` and ``repaired_sha256``.

    The digest covers the repaired turns as newline-separated ``role:text`` lines. It must be
    computed sequentially, so the parts of a long conversation are streamed through a single task
    in order. A ``conv_id`` in ``expected_df`` that has no turns gets zero counts, an empty audit
    and the digest of the empty string.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat_ws(":", turn["role"], turn["text"])
    )
    parts = repaired_df.withColumn("turns", F.array_join(lines, "\n").cast("binary"))
    report = colocate_and_sort_parts(parts).mapInArrow(
        _reports, from_arrow_schema(_REPORT_SCHEMA)
    )
    if expected_df is None:
        return report
    expected_ids = expected_df.select(
        F.col("conv_id").cast("long").alias("expected_id")
    ).distinct()
    defaults = dict(
        dict.fromkeys(COUNT_COLUMNS, 0),
        audit="",
        repaired_sha256=hashlib.sha256().hexdigest(),
    )
    joined_df = report.join(
        expected_ids, F.col("conv_id").eqNullSafe(F.col("expected_id")), "full"
    )
    full_report = joined_df.withColumn("conv_id", F.coalesce("conv_id", "expected_id"))
    return full_report.drop("expected_id").fillna(defaults)


def _judged_turns(is_duplicate: Column) -> Column:
    """Aggregate a part's turns into a sorted array, tagging each with its first ``fault``."""
    last_char = F.right(F.rtrim("text", F.lit(_WHITESPACE)), F.lit(1))
    fault = (
        F.when(last_char == "", "blank")
        .when(is_duplicate, "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )
    turn = F.struct(
        "turn", "role", "text", is_duplicate.alias("is_repeat"), fault.alias("fault")
    )
    return F.sort_array(F.collect_list(turn)).alias("turns")


def _whole_conversations(df: DataFrame) -> DataFrame:
    duplicate_window = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    numbered_df = df.repartition("conv_id").withColumn(
        "copy_no", F.row_number().over(duplicate_window)
    )
    return numbered_df.groupBy("conv_id").agg(
        _judged_turns(F.col("copy_no") > 1),
        F.lit(0).cast("long").alias("part"),
        F.lit(True).alias("whole"),
        F.lit(START).alias("entry"),
        F.lit(CLOSED).alias("exit"),
        F.lit(None).cast("struct<turn long, role string>").alias("before"),
    )


def _split_long_conversations(df: DataFrame) -> DataFrame:
    """Group long conversations into parts, using an aggregation to find duplicates across parts."""
    digests = (F.unhex(F.sha2(name, 256)).alias(name) for name in ("role", "text"))
    keyed_df = materialize(df.withColumn("words", F.struct("conv_id", *digests)))
    first_offsets = keyed_df.groupBy("words").agg(F.min("offset").alias("first_offset"))
    parts = lookup(keyed_df, first_offsets, ["words"]).groupBy("conv_id", "part")
    return materialize(
        parts.agg(_judged_turns(F.col("offset") > F.col("first_offset")))
    )


def _with_borders(parts: DataFrame) -> DataFrame:
    """Add each part's ``entry`` and ``exit`` states, and the preceding turn as ``before``."""
    last_turn = _turn_summary(F.element_at("turns", -1)).alias("last")
    summary = summarize_part(_as_bytes("turns")).alias("summary")
    boundaries = part_borders(parts.select("conv_id", "part", summary, last_turn))
    keyed_df = parts.withColumns(
        {"key": F.struct("conv_id", "part"), "whole": F.lit(False)}
    )
    return keyed_df.join(boundaries, "key").drop("key")


def _as_bytes(turns: str) -> Column:
    def encode_turn(turn: Column) -> Column:
        role_initial = F.left(turn["role"], F.lit(1))
        state = F.coalesce(
            *(F.when(role_initial == i, s) for i, s in _STATE_AFTER_ROLE.items()),
            F.lit(0),
        )
        fault_flag = (
            F.when(turn["fault"].isNull(), 0)
            .when(turn["fault"] == "truncated", edit_paths.TRUNCATED)
            .otherwise(edit_paths.MUST_GO)
        )
        return F.char(state + fault_flag)

    return F.array_join(F.transform(turns, encode_turn), "").cast("binary")


def _apply_edit_step(step: Column) -> Column:
    source = F.get("turns", step["place"])
    role = F.coalesce(step["role"], source["role"])
    text = F.coalesce(source["text"], F.lit(""))
    return F.struct(role.alias("role"), text.alias("text"))


def _count_faults(fault_type: str) -> Column:
    return F.size(F.filter("turns.fault", lambda fault: fault == fault_type)).cast(
        "long"
    )


def _turn_summary(turn: Column) -> Column:
    return F.struct(
        turn["turn"].alias("turn"), F.left(turn["role"], F.lit(1)).alias("role")
    )


def _over_neighbours(pair_fn) -> Column:
    """Sum ``pair_fn`` over adjacent turn pairs, including the pair that crosses into this part."""
    summaries = F.array_compact(
        F.array_prepend(F.transform("turns", _turn_summary), F.col("before"))
    )
    return total(map_sliding_windows(summaries, 2, pair_fn))


def _count_missing_turns(earlier: Column, later: Column) -> Column:
    return F.greatest(later["turn"] - earlier["turn"] - 1, F.lit(0))


def _is_illegal_transition(earlier: Column, later: Column) -> Column:
    return (
        ~F.concat(earlier["role"], later["role"]).isin(*_VALID_ROLE_TRANSITIONS)
    ).cast("long")


def _plans(turns: pa.Array, entries: pa.Array, exits: pa.Array) -> pa.Array:
    parts = pa.record_batch({"turns": turns, "entry": entries, "exit": exits})
    chunks = slices(parts, raw_bytes(turns)[1], _TURNS_PER_BATCH)
    return pa.concat_arrays([_plan_repair_batch(chunk) for chunk in chunks])


def _plan_repair_batch(parts: pa.RecordBatch) -> pa.Array:
    """Compute the minimum-cost edit plan for each part in a batch.

    Each step describes one output turn: ``place`` is the index of its source turn (null if
    inserted) and ``role`` is its new role (null if unchanged).
    """
    graph = EditGraph(*raw_bytes(parts["turns"]), parts["exit"].to_numpy())
    entry_states = parts["entry"].to_numpy()
    offsets, edits, positions, states = graph.paths(entry_states)
    buffers = map(
        pa.py_buffer, (offsets.astype(np.int32), edit_paths.EDIT_CODES[edits])
    )
    roles = pa.array(["assistant", "user"]).take(
        pa.array(
            (states == edit_paths.AFTER_USER).astype(np.int8),
            mask=edits == edit_paths.KEEP,
        )
    )
    source_indices = pa.array(
        positions.astype(np.int32), mask=edits == edit_paths.INSERT
    )
    retained_indices = np.flatnonzero(edits != edit_paths.DELETE)
    steps = pa.StructArray.from_arrays([source_indices, roles], ["place", "role"]).take(
        retained_indices
    )
    columns = {
        "cost": graph.costs()[np.arange(len(parts)), entry_states].astype(np.int64),
        "audit": pa.StringArray.from_buffers(len(parts), *buffers),
        "steps": pa.ListArray.from_arrays(
            retained_indices.searchsorted(offsets).astype(np.int32), steps
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (
        part
        for batch in batches
        for chunk in slices(batch, raw_bytes(batch["turns"])[1])
        for part in chunk.to_pylist()
    )
    conversations = groupby(parts, itemgetter("conv_id"))
    report_rows = (
        (conv_id, *_build_report_row(conv_parts))
        for conv_id, conv_parts in conversations
    )
    for rows in batched(report_rows, _REPORTS_PER_BATCH):
        yield pa.record_batch(list(zip(*rows)), schema=_REPORT_SCHEMA)


def _build_report_row(parts: Iterable[dict]) -> tuple:
    counts, audits, digest, separator = (
        [0] * len(COUNT_COLUMNS),
        [],
        hashlib.sha256(),
        b"",
    )
    for part in parts:
        counts = [count + part[name] for count, name in zip(counts, COUNT_COLUMNS)]
        audits.append(part["audit"])
        if part["turns"]:
            digest.update(separator + part["turns"])
            separator = b"\n"
    return *counts, "".join(audits), digest.hexdigest()
