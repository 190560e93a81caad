"""Split conversations into size-bounded parts so that no task has to hold an entire conversation.

The same rule applies at every size: part ``n`` (zero-based) contains the turns that start within
the ``n``-th ``part_bytes`` range of their conversation. Almost all conversations fit in part 0.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastesync.operators.joins import lookup
from tastesync.operators.ordered import running_totals
from tastesync.scratch import materialize


def split_by_size(
    turns: DataFrame, size: Column, order: list[Column], part_bytes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the turns of single-part conversations and those of oversized ones (None if absent).

    Turns of oversized conversations get two extra columns: ``part``, and ``offset``, the total
    ``size`` of the preceding turns in ``order``. They are scanned in ranges, across as many tasks
    as needed. Rows with a null id are treated as one conversation.
    """
    if part_bytes < 1:
        raise ValueError("a part holds at least one byte")
    keyed = turns.withColumn("conversation", F.struct("conv_id"))
    sizes = keyed.groupBy("conversation").agg(F.sum(size).alias("size"))
    oversized_keys = materialize(sizes.filter(F.col("size") > part_bytes).drop("size"))
    if oversized_keys.isEmpty():
        return turns, None

    single_part_turns = lookup(
        keyed, oversized_keys, ["conversation"], "left_anti"
    ).select(*turns.columns)
    # Tied turns can be in any order, so use the input partition id to spread them across ranges.
    salted = keyed.withColumn("split", F.spark_partition_id())
    oversized_turns = lookup(salted, oversized_keys, ["conversation"], "left_semi")
    with_totals = running_totals(
        oversized_turns, ["conv_id"], [*order, "split"], end=size.cast("long")
    )
    offset = F.col("end") - size
    part = F.call_function("div", offset, F.lit(part_bytes))
    return single_part_turns, with_totals.select(
        *turns.columns, offset.alias("offset"), part.alias("part")
    )


def colocate_and_sort_parts(parts: DataFrame) -> DataFrame:
    """Place each conversation's parts in one partition, contiguous and in order.

    ``parts`` must have ``conv_id``, ``part`` and ``whole`` columns. This is needed for digests,
    which can only be computed sequentially. Single-part conversations are not shuffled.
    """
    multi_part = parts.filter(~F.col("whole")).repartition("conv_id")
    return parts.filter("whole").union(
        multi_part.sortWithinPartitions("conv_id", "part")
    )
