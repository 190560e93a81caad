"""Load a batch into a keyed table, either all-or-nothing or by inserting only the valid rows."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastesync.functions.keys import all_non_empty
from tastesync.operators.joins import flag_members, lookup, anti_join
from tastesync.operators.ranking import first_per_key
from tastesync.scratch import materialize
from tastesync.sources.calls import RetryPolicy
from tastesync.sources.row_store import ConnectRows, load_rows
from tastesync.sources.schemas import USER_ITEM_KEY, SERVING
from tastesync.sources.tables import BatchRejectedError, Table
from tastesync.sync.sinks import reject

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The number of rows written by a load, and the action or outcome for each input row."""

    rows_written: int
    decisions: DataFrame


def bulk_upsert(
    table: Table, batch: DataFrame, required_cols: Sequence[str] = ()
) -> LoadResult:
    """Upsert ``batch``, replacing all existing rows with matching keys.

    Raises ``BatchRejectedError`` on a null or duplicate key, or a null or empty value in
    ``required_cols``. The result's ``decisions`` holds the batch rows with an ``action`` column:
    ``inserted`` or ``replaced``.
    """
    action = F.when(F.col("existed"), "replaced").otherwise("inserted")
    flagged = flag_members(batch, table.read(), table.key, "existed", hot=True)
    decisions = materialize(flagged.select(*batch.columns, action.alias("action")))
    is_complete = all_non_empty(*required_cols) if required_cols else F.lit(True)
    n_rows, n_keys, n_complete = decisions.agg(
        F.count("*"), F.count_distinct(*table.key), F.count_if(is_complete)
    ).first()
    if not n_rows == n_keys == n_complete:
        raise BatchRejectedError(
            f"{n_rows} rows have {n_keys} keys, and {n_complete} are complete"
        )

    table.upsert(decisions)
    logger.info("upserted %d rows", n_rows)
    return LoadResult(n_rows, decisions)


def with_actions(table: Table, result: LoadResult) -> DataFrame:
    """Return the table's rows after an upsert with their ``action`` (``kept`` if untouched)."""
    actions = result.decisions.select(*table.key, "action")
    return lookup(table.read(), actions, table.key, "left").fillna({"action": "kept"})


def merged(existing: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge a batch with unique keys into ``existing`` and return all rows with their ``action``."""
    action = F.when(F.col("existed"), "replaced").otherwise("inserted")
    upserted = flag_members(batch, existing, key, "existed").select(
        *existing.columns, action.alias("action")
    )
    return (
        anti_join(existing, batch, key)
        .withColumn("action", F.lit("kept"))
        .unionByName(upserted)
    )


def load_through_client(
    batch: DataFrame,
    connect: ConnectRows,
    rejects: Table,
    retry_policy: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Load one row per user and item via the serving store client, using ``load_rows``.

    Returns every row with its ``outcome``. Rejected rows go to ``rejects`` with the store's reason.
    """
    outcomes = load_rows(
        batch.select(*SERVING.names), USER_ITEM_KEY, connect, retries=retry_policy
    )
    reject(
        rejects, "serving", outcomes.filter(F.col("reason").isNotNull()).drop("outcome")
    )
    return outcomes.drop("reason")


def count_rows_written_per_user(outcomes: DataFrame) -> DataFrame:
    """Count submitted and written rows per user in the output of ``load_through_client``."""
    return outcomes.groupBy("user_id").agg(
        F.count("*").alias("n_offered"),
        F.count_if(F.col("outcome").isin("upserted", "inserted")).alias("n_written"),
    )


def insert_valid_rows(
    serving: Table, batch: DataFrame, order_by: Sequence[str], rejects: Table
) -> LoadResult:
    """Insert valid rows into the serving table, as if one at a time in ``order_by`` order.

    The result's ``decisions`` holds the batch rows with an ``outcome`` column: ``missing_field``,
    ``exists``, ``repeated`` or ``inserted``. Rows that are not inserted go to ``rejects``.
    """
    # Materialize a stable row id so that exactly one of several identical rows is inserted.
    flagged = materialize(
        flag_members(
            batch, serving.read(), USER_ITEM_KEY, "exists", hot=True
        ).withColumn("offer_no", F.monotonically_increasing_id())
    )
    is_complete = all_non_empty(*SERVING.names)
    first_rows = first_per_key(
        flagged.filter(is_complete & ~F.col("exists")),
        USER_ITEM_KEY,
        [*order_by, "offer_no"],
    )
    outcome = (
        F.when(~is_complete, "missing_field")
        .when(F.col("exists"), "exists")
        .when(F.col("is_first"), "inserted")
        .otherwise("repeated")
    )
    with_first_flag = flag_members(flagged, first_rows, ["offer_no"], "is_first")
    decisions = materialize(
        with_first_flag.select(*batch.columns, outcome.alias("outcome"))
    )

    is_inserted = F.col("outcome") == "inserted"
    rejected = decisions.filter(~is_inserted).withColumnRenamed("outcome", "reason")
    reject(rejects, "serving", rejected)
    inserted = decisions.filter(is_inserted).select(*SERVING.names)
    serving.append(inserted)
    n_inserted = inserted.count()
    logger.info("salvaged %d rows", n_inserted)
    return LoadResult(n_inserted, decisions)


def load_serving(serving: Table, batch: DataFrame, rejects: Table) -> int:
    """Bulk upsert ``batch``, or insert its valid rows if rejected. Return the written row count."""
    try:
        return bulk_upsert(serving, batch, SERVING.names).rows_written
    except BatchRejectedError as exc:
        logger.warning("bulk load refused, salvaging: %s", exc)
        return insert_valid_rows(serving, batch, ["point_id"], rejects).rows_written
