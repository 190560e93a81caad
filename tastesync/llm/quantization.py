"""Product quantization (Jégou et al., 2011): compress vectors to one byte per subvector.

The codebooks are trained on all rows. Each iteration is a single pass that checkpoints every
vector's codes and distance bounds to shared storage. Vectors are never shuffled, and only the
per-centroid sums are collected to the driver.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastesync.functions import ColumnOrName, as_column
from tastesync.llm.batches import raw_bytes, slices
from tastesync.llm.codebooks import CodebookHistory, subvector_record_dtype
from tastesync.operators.matrices import to_lists
from tastesync.scratch import Generations

_CODEBOOK_ENTRY_SCHEMA = "part int, entry int, components array<long>, scale long"


@dataclass(frozen=True)
class QuantizationConfig:
    """Product quantization settings.

    Each component ``x`` is converted to ``floor(scale * x)``, and each vector is split into
    ``parts`` subvectors of equal length. Each subspace has a codebook of ``entries`` centroids,
    trained for ``rounds`` k-means iterations.
    """

    parts: int = 8
    entries: int = 16
    rounds: int = 6
    scale: int = 4096

    def __post_init__(self):
        if min(self.parts, self.scale) < 1 or not 1 <= self.entries <= 256:
            raise ValueError(
                "parts and scale must be positive, and entries be from 1 to 256"
            )
        if not 0 <= self.rounds <= 255:
            raise ValueError("there can be up to 255 rounds")


@dataclass(frozen=True)
class Codebooks:
    """Trained integer centroids, indexed by (part, entry, component), and their scale factor."""

    entries: np.ndarray
    scale: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Codebooks":
        """Load codebooks written by ``save``. Collects at most 256 rows per part."""
        rows = sorted(spark.read.schema(_CODEBOOK_ENTRY_SCHEMA).parquet(path).collect())
        entries = np.array([row.components for row in rows], np.int64)
        return cls(
            entries.reshape(rows[-1].part + 1, rows[-1].entry + 1, -1), rows[-1].scale
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write a new Parquet table of ``part``, ``entry``, ``components`` and ``scale``."""
        self._require_entries()
        indices = np.ndindex(self.entries.shape[:2])
        rows = [(*index, self.entries[index].tolist(), self.scale) for index in indices]
        spark.createDataFrame(rows, _CODEBOOK_ENTRY_SCHEMA).coalesce(1).write.parquet(
            path
        )

    def encode(self, df: DataFrame, vector_col: str = "embedding") -> DataFrame:
        """Encode new rows without retraining, so their codes are compatible with existing ones.

        Invalid and short vectors are handled as in ``compress_vectors``.
        """
        return compress_vectors(
            df, None, vector_col, QuantizationConfig(rounds=0), start=self
        )[0]

    def decode(self, code: ColumnOrName) -> Column:
        """Reconstruct a vector from its code, or return null for a null or wrong-length code."""
        n_parts = len(self.entries)
        # Components were floored, so add half a step to get the midpoint of the quantization bin.
        vectors = ((self.entries + 0.5) / self.scale).astype(np.float32)

        @F.arrow_udf("array<float>")
        def reconstruct(codes: pa.Array) -> pa.Array:
            indexes = raw_bytes(codes)[0].reshape(-1, n_parts)
            return to_lists(
                vectors[np.arange(n_parts), indexes].reshape(len(codes), -1)
            )

        is_valid = F.length(code) == n_parts
        return F.when(
            is_valid,
            reconstruct(F.when(is_valid, as_column(code)).otherwise(bytes(n_parts))),
        )

    def sha256(self) -> str:
        """Return the SHA-256 digest of all components, in order, as comma-separated decimals."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.flat)).encode()
        ).hexdigest()

    def _require_entries(self) -> None:
        if not self.entries.size:
            raise ValueError("these codebooks were trained on no vectors")


def compress_vectors(
    df: DataFrame,
    key_col: str | None = "vec_id",
    vector_col: str = "embedding",
    quantization: QuantizationConfig = QuantizationConfig(),
    start: Codebooks | None = None,
) -> tuple[DataFrame, Codebooks]:
    """Replace ``vector_col`` with ``code`` and ``error``, and return the rows and the codebooks.

    ``code`` holds one byte per subvector: the index of its nearest centroid, with ties going to
    the lower index. ``error`` is the squared reconstruction error, in scaled units. Centroids are
    initialized from the vectors with the smallest keys (nulls last, ties broken by vector). Each
    iteration moves a centroid to the floored mean of its points, or leaves it if it has none.

    If ``start`` is given, training resumes from those codebooks. They then determine the parts,
    entries and scale, ``key_col`` is not needed, and a vector that exceeds their dimension raises
    ``ValueError``.

    Rows whose vector is null or has a null or non-finite component are dropped. Vectors are
    zero-padded to a common length divisible by ``parts``, so an empty vector becomes all zeros.
    Duplicate rows each count, and other columns pass through. With fewer vectors than ``entries``
    the codebooks are smaller, and with no vectors the result is empty. Components large enough
    for the error to overflow 64 bits raise ``ValueError``.
    """
    is_finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    passthrough_cols = df.drop(vector_col, "code", "error").columns
    valid_df = df.filter(is_finite).select(
        F.struct(*(df[f"`{name}`"] for name in passthrough_cols)).alias("row"),
        F.col(vector_col).alias("vector"),
    )
    if start:
        start._require_entries()
        quantization = replace(
            quantization, parts=len(start.entries), scale=start.scale
        )
    n_rows, width, component_dtype = _infer_shape_and_dtype(
        valid_df, quantization, start.entries.shape[2] if start else None
    )
    record_dtype = subvector_record_dtype(width, component_dtype)
    to_subvectors = partial(_points, quantization=quantization, width=width)

    if start:
        history = [start.entries]
    else:
        sorted_df = valid_df.orderBy(F.col("row")[key_col].asc_nulls_last(), "vector")
        seeds = (
            sorted_df.limit(quantization.entries).select("vector").toArrow()["vector"]
        )
        history = [to_subvectors(seeds.combine_chunks()).transpose(1, 0, 2)]

    def assign_centroids(
        state_df: DataFrame, build_columns: Callable[..., dict], output_ddl: str
    ) -> DataFrame:
        codebooks = CodebookHistory(history)

        def assign_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for passthrough, records in _records(
                batches, to_subvectors, record_dtype, quantization.parts
            ):
                codebooks.assign(records)
                yield pa.record_batch(
                    {"row": passthrough, **build_columns(records, codebooks)}
                )

        schema = StructType([valid_df.schema["row"], *StructType.fromDDL(output_ddl)])
        return state_df.drop("totals").mapInArrow(assign_batches, schema)

    state_df, checkpoints = valid_df, Generations()
    for _ in range(quantization.rounds if n_rows else 0):
        state_df = checkpoints.advance(
            assign_centroids(
                state_df, _build_state_columns, "records binary, totals array<long>"
            )
        )
        history.append(_means(state_df, history[-1]))
    codes_df = checkpoints.advance(
        assign_centroids(state_df, _codes, "code binary, error long")
    )
    return codes_df.select("row.*", "code", "error"), Codebooks(
        history[-1], quantization.scale
    )


def _infer_shape_and_dtype(
    df: DataFrame, quantization: QuantizationConfig, width: int | None
) -> tuple[int, int, np.dtype]:
    """Return the row count, subvector width (inferred if None) and smallest component dtype."""
    magnitude = F.greatest(F.array_max("vector"), -F.array_min("vector")).cast("double")
    agg_exprs = F.count("*"), F.zeroifnull(F.max(F.size("vector"))), F.max(magnitude)
    n_rows, max_length, max_magnitude = df.agg(*agg_exprs).first()
    width = width or max(math.ceil(max_length / quantization.parts), 1)
    if max_length > width * quantization.parts:
        raise ValueError(
            f"a vector of {max_length} components is longer than the codebooks' vectors"
        )
    scaled_bound = (max_magnitude or 0) * quantization.scale + 1
    if 2 * scaled_bound >= math.sqrt(2**63 / (width * quantization.parts)):
        raise ValueError(f"a component of {max_magnitude} needs a smaller scale")
    return n_rows, width, np.min_scalar_type(-math.ceil(scaled_bound))


def _points(
    vectors: pa.Array, quantization: QuantizationConfig, width: int
) -> np.ndarray:
    """Scale, floor and zero-pad vectors into an integer array of shape (vectors, parts, width)."""
    lengths = vectors.value_lengths().to_numpy()
    padded = np.zeros((len(vectors), quantization.parts * width), np.int64)
    values = vectors.flatten().to_numpy().astype(np.float64)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = np.floor(
        values * quantization.scale
    )
    return padded.reshape(len(vectors), quantization.parts, width)


def _records(
    batches: Iterator[pa.RecordBatch],
    to_subvectors: Callable[[pa.Array], np.ndarray],
    record_dtype: np.dtype,
    n_parts: int,
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield passthrough columns and subvector records from raw vectors or checkpointed state."""
    for batch in batches:
        if "vector" in batch.schema.names:
            for chunk in slices(batch, batch["vector"].offsets.to_numpy()):
                records = np.zeros((len(chunk), n_parts), record_dtype)
                records["point"] = to_subvectors(chunk["vector"])
                yield chunk["row"], records
        else:
            for chunk in slices(batch, raw_bytes(batch["records"])[1]):
                stored_records = raw_bytes(chunk["records"])[0].view(record_dtype)
                yield chunk["row"], stored_records.reshape(-1, n_parts).copy()


def _build_state_columns(
    records: np.ndarray, codebooks: CodebookHistory
) -> dict[str, pa.Array]:
    """Serialize the records, with the batch totals on the first row only to keep summing cheap."""
    totals = pa.array([codebooks.totals(records).ravel()])
    padding = pa.nulls(len(records) - 1, totals.type)
    return {
        "records": _to_binary_array(records),
        "totals": pa.concat_arrays([totals, padding]),
    }


def _codes(records: np.ndarray, codebooks: CodebookHistory) -> dict[str, pa.Array]:
    return {
        "code": _to_binary_array(records["code"]),
        "error": pa.array(codebooks.errors(records)),
    }


def _to_binary_array(matrix: np.ndarray) -> pa.Array:
    arrow_type = pa.binary(matrix[0].nbytes)
    buffers = [None, pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(arrow_type, len(matrix), buffers).cast(pa.binary())


def _means(state_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    totals_df = (
        state_df.select(F.posexplode("totals").alias("slot", "total"))
        .groupBy("slot")
        .agg(F.sum(F.col("total").cast("decimal(28, 0)")))
    )
    totals = np.array([int(total) for _, total in sorted(totals_df.collect())], object)
    sums, counts = np.split(totals.reshape(*centroids.shape[:2], -1), [-1], axis=2)
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids).astype(
        np.int64
    )
