"""Feed, dataset and run report jobs over a directory of input tables. None writes to a sink."""

from pyspark.sql import DataFrame, SparkSession

from tastesync.functions.images import is_ppm
from tastesync.functions.keys import all_non_empty
from tastesync.operators.joins import distinct_keys
from tastesync.operators.ranking import page
from tastesync.plans import batches, datasets, interactions, reports, searches
from tastesync.plans.interactions import read_interaction_log, with_ids
from tastesync.scratch import keep, materialize
from tastesync.sources.images import Fetcher, ImageValidator, table_fetcher
from tastesync.sources.inputs import Inputs
from tastesync.sources.schemas import USER_ITEM_KEY, VECTOR_KEY


def interactions_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct clicks and saves that have a point id, tagged with their source log."""
    return interactions.distinct_interactions(
        read_interaction_log(Inputs(spark, data_dir))
    )


def seen_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct user-item pairs already in the serving table."""
    return distinct_keys(Inputs(spark, data_dir)["serving"], USER_ITEM_KEY)


def pending_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's clicked or saved items that are not in the ledger, before id validation."""
    inputs = Inputs(spark, data_dir)
    return interactions.pending_pairs(
        read_interaction_log(inputs), inputs["item_catalog"], inputs["ledger"]
    )


def pending_interaction_page(
    spark: SparkSession, data_dir: str, page_size: int | None = 100, page_no: int = 2
) -> DataFrame:
    """Return one page of pending pairs by user and item, or all pairs if ``page_size`` is None."""
    return page(
        read_pending_pairs(Inputs(spark, data_dir), "ledger"),
        USER_ITEM_KEY,
        page_size,
        page_no,
    )


def interaction_log_page(
    spark: SparkSession, data_dir: str, page_size: int = 100, share: float = 0.5
) -> DataFrame:
    """Return the page at the fractional offset ``share`` into the logs, in arrival order.

    Useful for inspecting a load from the middle of the logs. Duplicate rows are counted once.
    """
    sort_columns = (
        "received_at",
        "interaction_type",
        *USER_ITEM_KEY,
        "point_id",
        "created_at",
    )
    log = read_interaction_log(Inputs(spark, data_dir)).select(*sort_columns).distinct()
    return page(log, sort_columns, page_size, int(log.count() * share) // page_size)


def pending_user_bundles(
    spark: SparkSession, data_dir: str, size: int = 100
) -> DataFrame:
    """Return the pending pairs in bundles, for a consumer that handles one user at a time."""
    return interactions.user_bundles(
        read_pending_pairs(Inputs(spark, data_dir), "ledger"), size
    )


def namespace_requests(
    spark: SparkSession, data_dir: str, size: int = 100
) -> DataFrame:
    """Return a run's vector lookup requests: the point ids to fetch per user and category."""
    unserved = read_pending_pairs(Inputs(spark, data_dir), "ledger", "serving")
    return interactions.lookup_requests(unserved, size)


def pending_search_queries(
    spark: SparkSession, data_dir: str, page_size: int | None = None, page_no: int = 0
) -> DataFrame:
    """Return the latest unprocessed search per user, uploaded image and text, optionally paged."""
    inputs = Inputs(spark, data_dir)
    log = inputs.read("search_queries", keep_extra=True)
    pending = searches.pending_queries(log, inputs["ledger"], "image_url")
    return page(pending, searches.page_order(), page_size, page_no)


def pending_pin_queries(
    spark: SparkSession, data_dir: str, page_size: int | None = None, page_no: int = 0
) -> DataFrame:
    """Return the latest unprocessed pin query per user, pin and text, optionally paged."""
    inputs = Inputs(spark, data_dir)
    log = inputs.read("pin_queries", keep_extra=True)
    pending = searches.pending_queries(log, inputs["ledger"], "pin_id")
    return page(pending, searches.page_order(), page_size, page_no)


def pending_query_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, page_size: int = 50
) -> DataFrame:
    """Snapshot the pending searches as numbered pages that stay stable after later ledger writes."""
    pages = searches.paged_queries(pending_search_queries(spark, data_dir), page_size)
    return keep(pages, out_dir, "query_pages")


def query_backlog_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run that would process each unprocessed pin query while draining the backlog."""
    inputs = Inputs(spark, data_dir)
    queries_with_user = inputs["pin_queries"].filter(all_non_empty("user_id"))
    return searches.build_drain_schedule(queries_with_user, inputs["ledger"], "pin_id")


def vector_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item vectors referenced by interactions, read by key from the vector table."""
    inputs = Inputs(spark, data_dir)
    candidate_keys = interactions.wanted_vector_keys(
        read_interaction_log(inputs), inputs["item_catalog"]
    )
    return inputs["item_vectors"].join(candidate_keys, list(VECTOR_KEY), "left_semi")


def vector_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending, unserved pairs with their stored embedding and their ids added to metadata."""
    inputs = Inputs(spark, data_dir)
    unserved = read_pending_pairs(inputs, "ledger", "serving")
    dataset = datasets.with_stored_vector(unserved, inputs["item_vectors"])
    return dataset.select(*USER_ITEM_KEY, "point_id", "embedding", "metadata")


def text_dataset(
    spark: SparkSession, data_dir: str, word_threshold: int = 3
) -> DataFrame:
    """Return searches long enough to embed, with a new point id and the source row as metadata."""
    points = datasets.text_points(
        Inputs(spark, data_dir)["search_queries"], word_threshold
    )
    return points.select("user_id", "point_id", "text", "n_words", "metadata")


def image_dataset(
    spark: SparkSession,
    data_dir: str,
    fetcher: Fetcher | None = None,
    is_image: ImageValidator = is_ppm,
) -> DataFrame:
    """Return every unserved user-item row whose image can be downloaded, with the image content.

    Pass ``tastesync.sources.photo_formats:is_whole_photo`` to accept JPEG and PNG as well.
    """
    inputs = Inputs(spark, data_dir)
    fetcher = fetcher or table_fetcher(inputs["image_files"])
    points = datasets.image_points(
        inputs["image_rows"], inputs["serving"], fetcher, is_image
    )
    return points.select(
        *USER_ITEM_KEY, "image_location", "listing_id", "point_id", "content"
    )


def user_vector_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the item sync and return the vector records that it would write."""
    inputs = Inputs(spark, data_dir)
    selected_pairs = materialize(_read_choices(inputs).filter("publish"))
    return batches.vector_records(
        batches.build_item_batch(selected_pairs, inputs["item_vectors"])
    )


def sync_user_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-user counts of pending, fetched and inserted items for the next item sync."""
    return reports.build_user_report(_read_choices(Inputs(spark, data_dir)))


def sync_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the next item sync: users attempted and succeeded, rows inserted, success rate."""
    return reports.build_run_summary(sync_user_report(spark, data_dir))


def sync_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next item sync's progress log, with running totals after each user."""
    return reports.run_progress(sync_user_report(spark, data_dir))


def read_pending_pairs(inputs: Inputs, *exclude_tables: str) -> DataFrame:
    """Return the pairs with valid ids that are in none of the tables named in ``exclude_tables``."""
    tables = (inputs[name] for name in exclude_tables)
    return interactions.pending_pairs(
        with_ids(read_interaction_log(inputs)), inputs["item_catalog"], *tables
    )


def read_facts(inputs: Inputs) -> DataFrame:
    """Return the facts that determine whether the next item sync publishes each pair."""
    return batches.pair_facts(
        read_interaction_log(inputs),
        inputs["item_catalog"],
        inputs["item_vectors"],
        inputs["ledger"],
        inputs["serving"],
    )


def _read_choices(inputs: Inputs) -> DataFrame:
    return batches.listing_choices(read_facts(inputs), inputs["ledger"])
