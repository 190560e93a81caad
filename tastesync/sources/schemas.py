"""Declared schemas for all tables. Timestamps are timezone-naive and interpreted as UTC."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TIME = TimestampNTZType()
COUNT = LongType()
EMBEDDING = ArrayType(FloatType())


def build_struct(base: StructType | None = None, /, **fields: DataType) -> StructType:
    """Build a struct of nullable fields from ``base``, overridden or extended by ``fields``."""
    inherited = {field.name: field.dataType for field in base or []}
    return StructType(
        [StructField(name, dtype) for name, dtype in (inherited | fields).items()]
    )


def query_log_schema(pin_column: str) -> StructType:
    """Return a query log schema in which ``pin_column`` identifies the search's source image."""
    return build_struct(
        id=TEXT,
        user_id=TEXT,
        **{pin_column: TEXT},
        text=TEXT,
        created_at=TIME,
        received_at=TIME,
    )


USER_ITEM_KEY = ("user_id", "item_id")
USER_LISTING_KEY = ("user_id", "listing_id")
USER_POINT_KEY = ("user_id", "point_id")
USER_QUERY_KEY = ("user_id", "query_id")
VECTOR_KEY = ("namespace", "id")

INTERACTIONS = build_struct(
    user_id=TEXT, item_id=TEXT, point_id=TEXT, created_at=TIME, received_at=TIME
)
ITEM_CATALOG = build_struct(
    id=TEXT,
    category_type=TEXT,
    listing_id=TEXT,
    title=TEXT,
    brand=TEXT,
    price=DoubleType(),
    image_location=TEXT,
    created_at=TIME,
)
ITEM_METADATA = build_struct(
    listing_id=TEXT,
    title=TEXT,
    brand=TEXT,
    price=DoubleType(),
    created_at=TIME,
    updated_at=TIME,
)
ITEM_VECTORS = build_struct(
    namespace=TEXT, id=TEXT, embedding=EMBEDDING, metadata=ITEM_METADATA
)
USER_METADATA = build_struct(
    ITEM_METADATA, user_id=TEXT, item_id=TEXT, query_id=TEXT, text=TEXT
)
USER_VECTORS = build_struct(ITEM_VECTORS, metadata=USER_METADATA)
LEDGER = build_struct(
    id=TEXT, created_at=TIME, user_id=TEXT, item_id=TEXT, query_id=TEXT, listing_id=TEXT
)
SERVING = build_struct(user_id=TEXT, item_id=TEXT, point_id=TEXT)
IMAGE_ROWS = build_struct(
    user_id=TEXT, item_id=TEXT, image_location=TEXT, listing_id=TEXT
)
IMAGE_FILES = build_struct(url=TEXT, status=IntegerType(), content=BinaryType())
ENCODER_WEIGHTS = build_struct(token=TEXT, weights=EMBEDDING)

INPUT_SCHEMAS = {
    "click_out": INTERACTIONS,
    "saved": INTERACTIONS,
    "search_queries": query_log_schema("image_url"),
    "pin_queries": query_log_schema("pin_id"),
    "item_catalog": ITEM_CATALOG,
    "item_vectors": ITEM_VECTORS,
    "user_vectors": USER_VECTORS,
    "ledger": LEDGER,
    "serving": SERVING,
    "image_rows": IMAGE_ROWS,
    "image_files": IMAGE_FILES,
    "encoder_weights": ENCODER_WEIGHTS,
}

# The subset of the item vector schema that the item sync needs.
VECTOR_LISTINGS = build_struct(ITEM_VECTORS, metadata=build_struct(listing_id=TEXT))

# The vector table's sink schema covers every column of a query row or an image row. Metadata
# without a dedicated field is stored in extra as a JSON object.
SINK_METADATA = build_struct(
    USER_METADATA,
    image_url=TEXT,
    pin_id=TEXT,
    image_location=TEXT,
    received_at=TIME,
    extra=TEXT,
)
USER_VECTORS_SINK = build_struct(USER_VECTORS, metadata=SINK_METADATA)

# n_appends is null until compaction deduplicates retried appends into one row.
LEDGER_SINK = build_struct(LEDGER, n_appends=COUNT)

# record is the rejected row, serialized as JSON.
REJECTS = build_struct(source=TEXT, reason=TEXT, record=TEXT)

# One row per item or query to publish. The embedding is null if another row stores the point.
BATCH = build_struct(
    user_id=TEXT,
    item_id=TEXT,
    query_id=TEXT,
    point_id=TEXT,
    listing_id=TEXT,
    embedding=EMBEDDING,
    metadata=SINK_METADATA,
    created_at=TIME,
)
