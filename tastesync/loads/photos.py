"""Validate and ingest downloaded photos."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastesync.scratch import keep
from tastesync.sources.photo_formats import parse_photo_header


def take_in_photos(downloads: DataFrame, out_dir: str) -> DataFrame:
    """Split ``url`` and ``content`` rows into two new tables, based only on the file contents.

    Complete JPEG, PNG and PPM files are written unchanged to ``photos`` with their ``format``,
    ``width`` and ``height``. The URLs of all other files, including truncated or empty ones, are
    written to ``rejects``. Returns one row per download, read back from those tables, with the
    format set to ``unreadable`` for rejects.
    """
    parsed = downloads.select(
        "url", "content", F.inline(F.array(parse_photo_header("content")))
    )
    photos = keep(parsed.filter(F.col("format").isNotNull()), out_dir, "photos")
    rejected_urls = downloads.select("url").exceptAll(photos.select("url"))
    unreadable = rejected_urls.withColumn("reason", F.lit("unreadable"))
    rejects = keep(unreadable, out_dir, "rejects").withColumnRenamed("reason", "format")
    return photos.drop("content").unionByName(rejects, allowMissingColumns=True)
