"""Import and export sink rows as JSON Lines for exchange with external systems."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastesync.functions.keys import all_non_empty
from tastesync.functions.metadata import (
    VARIANT_METADATA_TYPE,
    json_number,
    json_type,
    metadata_field,
    undeclared_entries,
)
from tastesync.scratch import keep
from tastesync.sources import schemas
from tastesync.sources.json_lines import read_json_lines, write_json_lines
from tastesync.sources.schemas import EMBEDDING, TEXT, TIME, VECTOR_KEY, build_struct
from tastesync.sync.sinks import Sinks

EXPORTED_VECTOR_SCHEMA = build_struct(
    namespace=TEXT,
    id=TEXT,
    values=EMBEDDING,
    metadata=build_struct(schemas.USER_METADATA, created_at=TEXT, updated_at=TEXT),
)

# Metadata fields promoted to top-level columns on import.
IMPORTED_METADATA_SCHEMA = build_struct(
    listing_id=TEXT, created_at=TIME, updated_at=TIME
)


def import_item_vectors(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Load a vector store's JSON Lines dump into a new ``item_vectors`` table and return it.

    Metadata that has no column, or does not match its column's type, is stored by name in
    ``extra`` as ``text``, ``number`` or ``flag``. Nested values are stored as JSON strings. Lines
    that are not valid vector records are written unchanged to ``rejects``.
    """
    lines = read_json_lines(
        spark,
        path,
        build_struct(EXPORTED_VECTOR_SCHEMA, metadata=VARIANT_METADATA_TYPE),
    )
    is_valid = F.least(
        *(F.isnotnull(f"record.{name}") for name in (*VECTOR_KEY, "values"))
    )
    keep(lines.filter(~is_valid).select("line"), out_dir, "rejects")

    def to_typed_entry(name: Column, value: Column) -> Column:
        value_type = json_type(value)
        return F.struct(
            name.alias("name"),
            F.when(value_type.isin("text", "other"), value.cast("string")).alias(
                "text"
            ),
            json_number(value).alias("number"),
            F.when(value_type == "flag", value.try_cast("boolean")).alias("flag"),
        )

    records = lines.filter(is_valid).select("record.*")
    extra = F.map_values(
        F.transform_values(
            undeclared_entries(records, IMPORTED_METADATA_SCHEMA), to_typed_entry
        )
    )
    vectors = records.select(
        *VECTOR_KEY,
        F.col("values").alias("embedding"),
        *(
            metadata_field(records, f.name, f.dataType).alias(f.name)
            for f in IMPORTED_METADATA_SCHEMA
        ),
        F.coalesce(F.sort_array(extra), F.array()).alias("extra"),
    )
    return keep(vectors, out_dir, "item_vectors")


def export_item_vectors(user_vectors: DataFrame, path: str) -> None:
    """Export vectors with a non-empty ``item_id`` as JSON Lines that a vector store can import."""
    items = user_vectors.filter(all_non_empty(metadata_field(user_vectors, "item_id")))
    records = items.select(*VECTOR_KEY, F.col("embedding").alias("values"), "metadata")
    write_json_lines(records, path)


def load_ledger_lines(path: str, sinks: Sinks, label: str | None = None) -> None:
    """Append the ledger records under ``path``, routing malformed lines unchanged to rejects.

    Keys are not checked. Pass a ``label`` to make the load idempotent.
    """
    lines = read_json_lines(sinks.spark, path, schemas.LEDGER)
    malformed = lines.filter(F.col("record").isNull()).select(
        F.lit("ledger").alias("source"),
        F.lit("broken_json").alias("reason"),
        F.col("line").alias("record"),
    )
    sinks.rejects.append(malformed, label)
    sinks.ledger.append(
        lines.filter(F.col("record").isNotNull()).select("record.*"), label
    )
