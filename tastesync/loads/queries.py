"""Bulk load jobs over a directory of input tables.

Output goes to ``out_dir`` (default: a new directory on shared storage). Inputs are never modified.
"""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastesync.functions.images import is_ppm
from tastesync.functions.keys import all_non_empty
from tastesync.functions.metadata import metadata_field
from tastesync.loads.exchange import EXPORTED_VECTOR_SCHEMA, export_item_vectors
from tastesync.loads.upserts import (
    bulk_upsert,
    load_through_client,
    merged,
    count_rows_written_per_user,
    insert_valid_rows,
    with_actions,
)
from tastesync.operators.ranking import first_per_key
from tastesync.plans.batches import vector_records
from tastesync.plans.datasets import with_point_vector
from tastesync.plans.interactions import (
    read_interaction_log,
    wanted_vector_keys,
    with_ids,
)
from tastesync.scratch import keep, new_scratch_path
from tastesync.sources.crawl import crawl, download, store_photos
from tastesync.sources.images import (
    Fetcher,
    ImageValidator,
    fetch_images,
    table_fetcher,
)
from tastesync.sources.inputs import Inputs
from tastesync.sources.json_lines import read_json_lines
from tastesync.sources.pacing import Fetch, Politeness, RateLimit
from tastesync.sources.photo_formats import parse_photo_header
from tastesync.sources.row_store import ConnectRows
from tastesync.sources.schemas import (
    USER_ITEM_KEY,
    SERVING,
    TEXT,
    USER_POINT_KEY,
    USER_VECTORS_SINK,
    VECTOR_KEY,
    build_struct,
)
from tastesync.sources.store_scan import ListingClientFactory, scan_store
from tastesync.sources.tables import FolderTable
from tastesync.sources.vector_store import (
    WriterFactory,
    Lookup,
    fetch_vectors,
    build_upload_report,
    upload_vectors,
)
from tastesync.sync.sinks import Sinks

ReadBack = Callable[[SparkSession], DataFrame]

_MAX_CATEGORIES = 100_000


def user_vector_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each saved point's vector into its user's namespace and write the merged table."""
    inputs = Inputs(spark, data_dir)
    saves = (
        with_ids(inputs["saved"])
        .groupBy(*USER_POINT_KEY)
        .agg(F.min("item_id").alias("item_id"))
    )
    batch = vector_records(with_point_vector(saves, inputs["item_vectors"]))
    # Storing the action avoids joining it back later. Readers of the sink ignore the extra column.
    schema = build_struct(USER_VECTORS_SINK, action=TEXT)
    path = f"{out_dir or new_scratch_path(spark, 'sinks')}/user_vectors"
    table = FolderTable(spark, path, schema, VECTOR_KEY, inputs["user_vectors"])
    merged_rows = merged(
        table.read().drop("action"), batch.to(USER_VECTORS_SINK), VECTOR_KEY
    )
    return table.replace(merged_rows).select(
        *VECTOR_KEY, "embedding", "metadata.item_id", "metadata.listing_id", "action"
    )


def serving_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest save per user and item into the serving table and write the result."""
    inputs = Inputs(spark, data_dir)
    table = Sinks.copied(inputs, out_dir, "serving").serving
    valid_saves = inputs["saved"].filter(all_non_empty(*SERVING.names))
    latest = first_per_key(
        valid_saves, USER_ITEM_KEY, [F.desc("received_at"), F.desc("point_id")]
    )
    result = bulk_upsert(table, latest.select(*SERVING.names), SERVING.names)
    table.replace(table.read())
    return with_actions(table, result)


def serving_salvage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Try to insert every save into the serving table and return each row's outcome."""
    inputs = Inputs(spark, data_dir)
    sinks = Sinks.copied(inputs, out_dir, "serving")
    saves = inputs["saved"].select(*SERVING.names, "received_at")
    return insert_valid_rows(
        sinks.serving, saves, ["received_at", "point_id"], sinks.rejects
    ).decisions


def vector_json_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export users' item vectors as JSON Lines and return each line with its parsed fields."""
    path = f"{out_dir or new_scratch_path(spark, 'export')}/vectors"
    export_item_vectors(Inputs(spark, data_dir)["user_vectors"], path)
    return read_json_lines(spark, path, EXPORTED_VECTOR_SCHEMA).select(
        "record.namespace",
        "record.id",
        F.col("record.values").alias("embedding"),
        *(
            f"record.metadata.{name}"
            for name in ("item_id", "title", "created_at", "updated_at")
        ),
        F.col("line").alias("record"),
    )


def image_fetch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fetcher: Fetcher | None = None,
    is_image: ImageValidator = is_ppm,
) -> DataFrame:
    """Download every referenced image, writing valid images and failures to separate tables.

    Pass ``tastesync.sources.photo_formats:is_whole_photo`` to accept JPEG and PNG as well.
    """
    inputs = Inputs(spark, data_dir)
    urls = referenced_urls(inputs)
    images = fetch_images(
        urls, fetcher or table_fetcher(inputs["image_files"]), is_image
    )

    base_dir = out_dir or new_scratch_path(spark, "images")
    is_ok = F.col("outcome") == "ok"
    images.filter(is_ok).select("url", "content").write.parquet(f"{base_dir}/images")
    failures = images.filter(~is_ok).select("url", F.col("outcome").alias("reason"))
    failures.write.parquet(f"{base_dir}/failures")
    return images.select(
        "url",
        "outcome",
        F.inline(F.array(parse_photo_header("content"))),
        F.length("content").cast("long").alias("n_bytes"),
    ).drop("format")


def image_crawl_paced(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fetch: Fetch = download,
    per_second: float = 10.0,
    burst: int = 10,
) -> DataFrame:
    """Crawl referenced photos with per-host rate limits and retries, and return the request log."""
    policy = Politeness(RateLimit(per_second, burst))
    attempts = crawl(referenced_urls(Inputs(spark, data_dir)), fetch, politeness=policy)
    return store_photos(attempts, out_dir).requests


def serving_client_load(
    spark: SparkSession,
    data_dir: str,
    connect: ConnectRows,
    read_back: ReadBack,
    out_dir: str | None = None,
) -> DataFrame:
    """Load clicked or saved user-item pairs via the serving store client and return their outcomes.

    Each pair uses the point id of its earliest received row. A rejected bulk call falls back to
    single-row inserts. ``read_back(spark)`` returns the store's rows after the load. Rejected rows
    and per-user counts are written under ``out_dir``.
    """
    base_dir = out_dir or new_scratch_path(spark, "load")
    interactions = with_ids(read_interaction_log(Inputs(spark, data_dir)))
    batch = first_per_key(
        interactions, USER_ITEM_KEY, ["received_at", F.asc_nulls_last("point_id")]
    )
    outcomes = load_through_client(batch, connect, Sinks.at(spark, base_dir).rejects)
    keep(count_rows_written_per_user(outcomes), base_dir, "rows_written")
    stored = (
        read_back(spark)
        .groupBy(*USER_ITEM_KEY)
        .agg(F.min("point_id").alias("stored_point_id"))
    )
    return outcomes.join(stored, list(USER_ITEM_KEY), "left")


def hosted_index_backup(
    spark: SparkSession,
    data_dir: str,
    connect: ListingClientFactory,
    out_dir: str | None = None,
) -> DataFrame:
    """Back up a hosted item index to a table and return the copied vectors.

    Only namespaces that match a catalog category are queried.
    """
    categories = (
        Inputs(spark, data_dir)["item_catalog"]
        .select("category_type")
        .dropna()
        .distinct()
    )
    namespaces = [name for (name,) in categories.limit(_MAX_CATEGORIES + 1).collect()]
    if len(namespaces) > _MAX_CATEGORIES:
        raise ValueError(f"the catalog has more than {_MAX_CATEGORIES} categories")
    vectors = scan_store(spark, connect, F.col("namespace").isin(namespaces))
    backup = keep(vectors, out_dir, "item_vectors")
    listing_id = metadata_field(backup, "listing_id").alias("listing_id")
    return backup.select(*VECTOR_KEY, "embedding", listing_id)


def vector_fetch_custom(
    spark: SparkSession,
    data_dir: str,
    store_lookup: Lookup,
    arguments: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Fetch candidate vectors for the interactions via a store client, in batches of 100 ids."""
    inputs = Inputs(spark, data_dir)
    candidate_keys = wanted_vector_keys(
        read_interaction_log(inputs), inputs["item_catalog"]
    )
    results = fetch_vectors(candidate_keys, store_lookup, arguments)
    listing_id = metadata_field(results, "listing_id").alias("listing_id")
    return results.select(*VECTOR_KEY, "found", "embedding", listing_id)


def vector_upload_custom(
    spark: SparkSession, data_dir: str, connect: WriterFactory
) -> DataFrame:
    """Upload all collections via a store client and return stored and rejected counts per user."""
    return build_upload_report(
        upload_vectors(Inputs(spark, data_dir)["user_vectors"], connect)
    )


def referenced_urls(inputs: Inputs) -> DataFrame:
    """Return the distinct, non-empty image URLs in the input tables as a ``url`` column."""
    return (
        inputs["image_rows"]
        .select(F.col("image_location").alias("url"))
        .union(inputs["item_catalog"].select("image_location"))
        .union(inputs["search_queries"].select("image_url"))
        .filter(all_non_empty("url"))
        .distinct()
    )
