"""The commands that load, repair and purge live sinks. Run them while no sync is running."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import datetime
from pkgutil import resolve_name
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from tastesync.cli import options
from tastesync.functions.time import timestamp_ntz_lit, utc_now
from tastesync.loads.exchange import export_item_vectors, load_ledger_lines
from tastesync.loads.upserts import load_serving
from tastesync.maintenance import collections, faulty_runs, ledger, rebuild
from tastesync.plans.interactions import read_interaction_log
from tastesync.sources.inputs import Inputs
from tastesync.sources.shards import ShardedVectors
from tastesync.sync.publisher import Publisher
from tastesync.sync.sinks import SINK_NAMES, Sinks


class Run(NamedTuple):
    """What a task works with."""

    sinks: Sinks
    inputs: Inputs
    arguments: Namespace


Task = Callable[[Run], dict | None]


def add_commands(commands: Any) -> None:
    parser = commands.add_parser("maintain", help="Load, repair or purge the sinks.")
    tasks = parser.add_subparsers(required=True, metavar="TASK")
    for task in (
        import_sinks,
        merge_changes,
        upsert_serving,
        repair_serving,
        compact_ledger,
        backfill_listings,
        remove_duplicates,
        refresh_copies,
        restore_vectors,
        repair_mix_ups,
        purge_retired,
    ):
        _add_task_parser(tasks, task)
    _add_task_parser(tasks, purge_inactive).add_argument(
        "--active-since", type=datetime.fromisoformat, required=True
    )
    _add_task_parser(tasks, roll_back).add_argument(
        "--since", type=datetime.fromisoformat, required=True
    )
    options.add_model_options(_add_task_parser(tasks, reencode_queries))
    _add_task_parser(tasks, export_vectors).add_argument(
        "--to", metavar="DIR", required=True
    )
    load = _add_task_parser(tasks, load_ledger)
    load.add_argument("--lines", metavar="DIR", required=True)
    load.add_argument("--label", help="a name for the delivery; it is loaded only once")
    shard = _add_task_parser(tasks, shard_vectors)
    shard.add_argument("--to", metavar="DIR", required=True)
    shard.add_argument(
        "--id-buckets", type=int, default=256, help="per category, for a new DIR"
    )
    _add_task_parser(tasks, rebuild_collections).add_argument(
        "--vector-client",
        metavar="MODULE:FUNCTION",
        type=resolve_name,
        required=True,
        help="`with FUNCTION()` gives an object that can upsert and delete vectors",
    )


def import_sinks(run: Run) -> dict:
    """Fill the sinks that are still empty from the input tables of the same names."""
    empty = [name for name in SINK_NAMES if getattr(run.sinks, name).read().isEmpty()]
    for name in empty:
        getattr(run.sinks, name).replace(run.inputs[name])
    return {"imported": empty}


def merge_changes(run: Run) -> None:
    """Rewrite each sink in full, so that its newest folder is a plain Parquet table."""
    for table in (getattr(run.sinks, name) for name in SINK_NAMES):
        table.replace(table.read())


def upsert_serving(run: Run) -> dict:
    """Upsert the input table serving into the sink, row by row if the bulk load is refused."""
    written = load_serving(run.sinks.serving, run.inputs["serving"], run.sinks.rejects)
    return {"rows_written": written}


def load_ledger(run: Run) -> None:
    """Append ledger records delivered as JSON lines, setting broken lines aside."""
    load_ledger_lines(run.arguments.lines, run.sinks, run.arguments.label)


def export_vectors(run: Run) -> None:
    """Write users' item vectors as JSON lines."""
    export_item_vectors(run.sinks.user_vectors.read(), run.arguments.to)


def shard_vectors(run: Run) -> dict:
    """Add the input table item_vectors, all or only the new ones, to a sharded index."""
    shards = ShardedVectors(run.sinks.spark, run.arguments.to, run.arguments.id_buckets)
    return {"vectors_added": shards.add(run.inputs["item_vectors"]).count()}


def rebuild_collections(run: Run) -> dict:
    """Rebuild the item collections from the full logs, and send the store only what differs."""
    vectors = run.inputs.read("item_vectors", keep_extra=True)
    pairs = rebuild.rebuilt_pairs(
        read_interaction_log(run.inputs), run.inputs["item_catalog"], vectors
    )
    changes = rebuild.record_changes(run.sinks, pairs, vectors)
    rebuild.apply_rebuild(
        run.sinks,
        pairs,
        changes,
        run.arguments.vector_client,
        timestamp_ntz_lit(utc_now()),
    )
    return dict(sorted(changes.groupBy("action").count().collect()))


def repair_serving(run: Run) -> dict:
    """Serve the pairs that have a ledger row and a vector but no serving row."""
    return {"rows_added": ledger.repair_serving(run.sinks).count()}


def compact_ledger(run: Run) -> dict:
    """Fold retried ledger appends together."""
    ledger.compact_ledger(run.sinks)
    return {"rows_left": run.sinks.ledger.read().count()}


def backfill_listings(run: Run) -> dict:
    """Fill in the listing id on old ledger rows."""
    filled = ledger.backfill_listings(run.sinks, run.inputs["item_vectors"])
    return {"rows_filled": filled.dropna(subset="filled_from").count()}


def remove_duplicates(run: Run) -> dict:
    """Keep one vector per user and listing."""
    return {"vectors_deleted": collections.remove_duplicate_listings(run.sinks).count()}


def refresh_copies(run: Run) -> dict:
    """Carry edits of item vectors into users' copies."""
    refreshed = collections.refresh_stale_copies(run.sinks, run.inputs["item_vectors"])
    return {"vectors_refreshed": refreshed.count()}


def reencode_queries(run: Run) -> dict:
    """Embed users' query texts again after a change of model."""
    encoder = options.build_encoder(run.inputs, run.arguments)
    return {
        "vectors_changed": collections.reencode_query_texts(run.sinks, encoder).count()
    }


def restore_vectors(run: Run) -> dict:
    """Copy again the item vectors that the ledger records but the collections lack."""
    catalog = run.inputs.read("item_catalog", "id", "category_type")
    restored = collections.restore_lost_vectors(
        run.sinks, catalog, run.inputs["item_vectors"]
    )
    return {"vectors_restored": restored.count()}


def repair_mix_ups(run: Run) -> dict:
    """Correct the rows that carry another row's item id or vector."""
    log = read_interaction_log(run.inputs)
    changed = faulty_runs.repair_mix_ups(run.sinks, log, run.inputs["item_vectors"])
    return {"rows_changed": changed.count()}


def roll_back(run: Run) -> dict:
    """Undo what was published from a given time on, so that the next sync publishes it afresh."""
    return {
        "users_affected": faulty_runs.roll_back(run.sinks, run.arguments.since).count()
    }


def purge_retired(run: Run) -> dict:
    """Delete the vectors and serving rows of items that have left the catalog."""
    report = collections.purge_retired_items(
        run.sinks, run.inputs.read("item_catalog", "id")
    )
    return {"users_affected": report.count()}


def purge_inactive(run: Run) -> dict:
    """Delete the users who have gone quiet from all sinks."""
    logs = [
        run.inputs.read(name, "user_id", "received_at")
        for name in collections.ACTIVITY_LOG_TABLES
    ]
    report = collections.purge_inactive_users(
        run.sinks, logs, run.arguments.active_since
    )
    return {"users_deleted": report.count()}


def _add_task_parser(tasks: Any, task: Task) -> ArgumentParser:
    def command(spark: SparkSession, arguments: Namespace) -> None:
        sinks = options.build_sinks(spark, arguments)
        Publisher(sinks).finish_pending()
        run = Run(sinks, options.build_inputs(spark, arguments), arguments)
        print(json.dumps(task(run) or {}))

    parser = options.add_command(
        tasks, task.__name__.replace("_", "-"), command, task.__doc__
    )
    options.add_input_options(parser)
    options.add_sink_options(parser)
    return parser
