"""Vector operations on embeddings stored as array columns. Results are in double precision."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastesync.functions import ColumnOrName, as_column

DEFAULT_DIMENSION = 64


def infer_dimension(vectors: DataFrame, column: str = "embedding") -> int:
    """Infer the embedding dimension from the first row, or use the default if there are no rows."""
    row = vectors.select(F.size(column)).first()
    return row[0] if row else DEFAULT_DIMENSION


def vector_sum(column: str, dimension: int) -> Column:
    """Return an aggregate expression for the element-wise sum of a group's vectors.

    Using one built-in ``sum`` per element allows partial aggregation before the shuffle, so a large
    group is never collected in one task. A dimension mismatch, e.g. a vector from another model,
    raises an error.
    """
    sums = F.expr(
        f"array({', '.join(f'sum(get(`{column}`, {i}))' for i in range(dimension))})"
    )
    has_mismatch = F.bool_or(F.array_size(column) != dimension)
    error = F.raise_error(f"not every vector in {column} has {dimension} values")
    return F.when(has_mismatch, error).otherwise(sums)


def divide_vector(vector: ColumnOrName, divisor: ColumnOrName) -> Column:
    return F.transform(vector, lambda value: value / as_column(divisor))


def is_nonzero(vector: ColumnOrName) -> Column:
    return (F.array_max(vector) != 0) | (F.array_min(vector) != 0)


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def length(vector: ColumnOrName) -> Column:
    """Return the Euclidean (L2) norm."""
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Euclidean distance."""
    return length(F.zip_with(left, right, lambda a, b: a.cast("double") - b))


def cosine(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the cosine similarity, or null if either vector is null or all zeros."""
    return F.try_divide(dot(left, right), length(left) * length(right))
