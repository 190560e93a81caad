"""Read, update and serialize a vector's ``metadata`` column.

The column is a struct or a map. Map values may be variants, for example when parsed from JSON.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from tastesync.functions.time import from_instant, format_iso_8601, parse_iso_8601

VARIANT_METADATA_TYPE = MapType(StringType(), VariantType())


def metadata_field(
    vectors: DataFrame, name: str, as_type: DataType = StringType()
) -> Column:
    """Return a metadata entry as ``as_type``, or null if it is missing or cannot be cast.

    A ``listing_id`` may be numeric, in which case 0 is treated as null.
    """
    value, source_type = _get_metadata_entry(vectors, name)
    if isinstance(source_type, TimestampType):
        value = from_instant(value)
    elif isinstance(as_type, TimestampNTZType) and source_type != as_type:
        return parse_iso_8601(value.cast("string"))
    elif name == "listing_id" and source_type != StringType():
        variant = value.cast("variant")
        is_valid_id = (json_type(variant) == "text") | (json_number(variant) != 0)
        value = F.when(is_valid_id, value)
    return value.try_cast(as_type)


def undeclared_entries(vectors: DataFrame, declared_schema: StructType) -> Column:
    """Return a variant map of entries that are not in ``declared_schema`` or cannot be cast to it."""
    metadata_type = vectors.schema["metadata"].dataType
    metadata = F.col("metadata")
    if isinstance(metadata_type, StructType):
        declared_types = {field.name: field.dataType for field in declared_schema}
        mismatched_fields = [
            field
            for field in metadata_type
            if field.dataType != declared_types.get(field.name)
        ]
        if not mismatched_fields:
            return F.lit(None).cast(VARIANT_METADATA_TYPE)
        metadata = _with_text_times(metadata, StructType(mismatched_fields))
    if metadata_type != VARIANT_METADATA_TYPE:
        metadata = F.from_json(F.to_json(metadata), VARIANT_METADATA_TYPE)

    def is_extra_entry(key: Column, value: Column) -> Column:
        is_extra = F.lit(True)
        for field in declared_schema:
            is_parsed = metadata_field(vectors, field.name, field.dataType).isNotNull()
            if field.name == "listing_id":
                is_parsed |= json_number(value).isNotNull()
            is_extra &= (key != field.name) | ~(
                is_parsed | value.cast("string").isNull()
            )
        return is_extra

    return F.map_filter(metadata, is_extra_entry)


def conform_metadata(vectors: DataFrame, schema: StructType) -> Column:
    """Conform the metadata to ``schema``, storing the remaining entries in ``extra`` as JSON."""
    declared_schema = StructType([field for field in schema if field.name != "extra"])
    fields = (
        metadata_field(vectors, f.name, f.dataType).alias(f.name)
        for f in declared_schema
    )
    extra = F.nullif(
        F.to_json(undeclared_entries(vectors, declared_schema)), F.lit("{}")
    )
    return F.struct(*fields, extra.alias("extra"))


def json_type(value: Column) -> Column:
    """Classify a variant as ``text``, ``number``, ``flag`` (boolean) or ``other``."""
    variant_type = F.schema_of_variant(value)
    return (
        F.when(variant_type == "STRING", "text")
        .when(variant_type == "BOOLEAN", "flag")
        .when(variant_type.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), "number")
        .otherwise("other")
    )


def json_number(value: Column) -> Column:
    """Return a numeric variant as a double, or null for any other type."""
    return F.when(json_type(value) == "number", value.try_cast("double"))


def metadata_to_json(vectors: DataFrame) -> Column:
    """Serialize the metadata as a JSON object with ISO-8601 timestamps, omitting null fields."""
    return F.to_json(
        _with_text_times(F.col("metadata"), vectors.schema["metadata"].dataType)
    )


def upsert_metadata_entries(vectors: DataFrame, **entries: Column) -> Column:
    """Return the metadata with ``entries`` added or overwritten. Null metadata counts as empty."""
    metadata_type = vectors.schema["metadata"].dataType
    if isinstance(metadata_type, MapType):
        pairs = [
            (F.lit(name), value.cast(metadata_type.valueType))
            for name, value in entries.items()
        ]
        updates = F.create_map(*(part for pair in pairs for part in pair))
        unchanged_entries = F.map_filter("metadata", lambda key, _: ~key.isin(*entries))
        return F.coalesce(F.map_concat(unchanged_entries, updates), updates)
    fields = {name: F.col("metadata")[name] for name in metadata_type.names} | entries
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def record_to_json(schema: StructType) -> Column:
    """Serialize the columns in ``schema`` as JSON, with explicit nulls and ISO-8601 timestamps."""
    fields = (_with_text_times(F.col(f.name), f.dataType).alias(f.name) for f in schema)
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def _get_metadata_entry(vectors: DataFrame, name: str) -> tuple[Column, DataType]:
    metadata_type = vectors.schema["metadata"].dataType
    if isinstance(metadata_type, MapType):
        return F.col("metadata")[name], metadata_type.valueType
    if name in metadata_type.names:
        return F.col("metadata")[name], metadata_type[name].dataType
    return F.lit(None).cast("string"), StringType()


def _with_text_times(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, TimestampNTZType):
        return format_iso_8601(value)
    if isinstance(data_type, TimestampType):
        return F.concat(format_iso_8601(from_instant(value)), F.lit("+00:00"))
    if isinstance(data_type, StructType):
        fields = (
            _with_text_times(value[f.name], f.dataType).alias(f.name) for f in data_type
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    return value
