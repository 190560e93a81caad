"""Compute the grammar state at every boundary between the parts of long conversations.

Each part is reduced to a small fixed-size summary. Blocks of consecutive summaries are merged
recursively until each conversation is a single block. The states are then propagated back down,
level by level. No task holds more than one block, regardless of conversation length.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastesync.llm import edit_paths
from tastesync.llm.edit_paths import CLOSED, EXITS, START, STATES, SegmentSummary
from tastesync.operators.matrices import to_lists, to_matrix
from tastesync.scratch import materialize

BLOCK_PARTS = 1024


def summarize_part(turn_bytes: Column) -> Column:
    """Compute the summary of a part encoded as one byte per turn."""

    @F.arrow_udf("costs array<double>, ranks array<long>")
    def summarize_batch(parts: pa.Array) -> pa.Array:
        segments = (np.frombuffer(part.as_buffer(), np.uint8) for part in parts)
        return _summaries_to_arrow(list(map(edit_paths.summarize, segments)))

    return summarize_batch(turn_bytes)


def part_borders(parts: DataFrame) -> DataFrame:
    """Resolve the entry and exit state of each part.

    The input has ``conv_id``, ``part``, ``summary`` and ``last``, which describes the part's last
    turn. Part numbers may have gaps.

    Returns each part's ``key`` (a struct of ``conv_id`` and ``part``), its ``entry`` and ``exit``
    states, and ``before``, the ``last`` value of the preceding part.
    """
    parts = materialize(parts)
    block_id = F.call_function("div", F.col("part"), F.lit(BLOCK_PARTS))
    keyed_parts = parts.withColumn("key", F.struct("conv_id", block_id.alias("part")))
    if (parts.agg(F.max("part")).first()[0] or 0) < BLOCK_PARTS:
        null_last = F.lit(None).cast(parts.schema["last"].dataType)
        with_block_states = keyed_parts.withColumns(
            dict(entry=F.lit(START), exit=F.lit(CLOSED), before=null_last)
        )
    else:
        blocks = parts.withColumn("block", block_id).groupBy("conv_id", "block")
        with_block_states = keyed_parts.join(
            part_borders(blocks.applyInArrow(_merge_block_parts, parts.schema)), "key"
        )

    boundary_schema = with_block_states.select(
        "conv_id", "part", "entry", "exit", "before"
    ).schema
    blocks = (
        with_block_states.drop("key")
        .withColumn("block", block_id)
        .groupBy("conv_id", "block")
    )
    boundaries = blocks.applyInArrow(_inner_borders, boundary_schema)
    return boundaries.select(
        F.struct("conv_id", "part").alias("key"), "entry", "exit", "before"
    )


def _merge_block_parts(block: pa.Table) -> pa.Table:
    block = block.sort_by("part")
    summary = _summaries_to_arrow([edit_paths.merge_summaries(_stacked(block))])
    last_row = block.take([len(block) - 1])
    columns = last_row["conv_id"], last_row["block"], summary, last_row["last"]
    return pa.table(list(columns), ["conv_id", "part", "summary", "last"])


def _inner_borders(block: pa.Table) -> pa.Table:
    block = block.sort_by("part")
    entry_state, exit_state = (block[name][0].as_py() for name in ("entry", "exit"))
    states = edit_paths.border_states(_stacked(block), entry_state, exit_state)
    before = pa.concat_arrays([*block["before"][:1].chunks, *block["last"][:-1].chunks])
    columns = block["conv_id"], block["part"], states[:-1], states[1:], before
    return pa.table(list(columns), ["conv_id", "part", "entry", "exit", "before"])


def _stacked(block: pa.Table) -> SegmentSummary:
    shape = len(block), len(EXITS), len(STATES)
    return SegmentSummary(
        *(to_matrix(column).reshape(shape) for column in block["summary"].flatten())
    )


def _summaries_to_arrow(summaries: list[SegmentSummary]) -> pa.Array:
    costs, ranks = (
        np.reshape(matrices, (len(summaries), -1)) for matrices in zip(*summaries)
    )
    columns = to_lists(costs), to_lists(ranks.astype(np.int64))
    return pa.StructArray.from_arrays(columns, SegmentSummary._fields)
