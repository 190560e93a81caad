"""Principal component analysis (PCA) of the item embeddings."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastesync.functions.vectors import infer_dimension, vector_sum
from tastesync.operators.matrices import to_lists, to_matrix
from tastesync.sources.schemas import VECTOR_KEY

_REDUCED_SCHEMA = "namespace string, id string, reduced array<double>, kept_length double, lost_length double"


@dataclass(frozen=True)
class Projection:
    """A PCA model: the mean and the orthonormal components as rows, by descending variance."""

    mean: np.ndarray
    directions: np.ndarray

    @classmethod
    def fit(cls, vectors: DataFrame, n_components: int) -> "Projection":
        """Fit PCA by aggregating the scatter matrix on executors and collecting only the result."""
        dimension = infer_dimension(vectors)
        n_vectors, total = vectors.agg(
            F.count("*"), vector_sum("embedding", dimension)
        ).first()
        if not n_vectors:
            return cls(np.zeros(dimension), np.eye(n_components, dimension))
        mean = np.array(total) / n_vectors

        def compute_partition_scatter(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            scatter = np.zeros((dimension, dimension))
            for batch in batches:
                centered = to_matrix(batch["embedding"]) - mean
                scatter += centered.T @ centered
            yield pa.record_batch(
                {"row": np.arange(dimension), "values": to_lists(scatter)}
            )

        scatter_rows = (
            vectors.select("embedding")
            .mapInArrow(compute_partition_scatter, "row long, values array<double>")
            .groupBy("row")
            .agg(vector_sum("values", dimension))
            .collect()
        )
        _, eigenvectors_asc = np.linalg.eigh(
            [values for _, values in sorted(scatter_rows)]
        )
        return cls(mean, eigenvectors_asc.T[::-1][:n_components])

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame, with the mean in row 0 and the components from row 1."""
        matrix = np.vstack([self.mean, self.directions])
        return spark.createDataFrame(
            pa.table({"component": np.arange(len(matrix)), "values": to_lists(matrix)})
        )

    def apply(self, vectors: DataFrame) -> DataFrame:
        """Return each vector's ``reduced`` coordinates, their norm, and the residual norm."""

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                centered = to_matrix(batch["embedding"]) - self.mean
                reduced = centered @ self.directions.T
                residual = centered - reduced @ self.directions
                yield pa.record_batch(
                    {
                        **{name: batch[name] for name in VECTOR_KEY},
                        "reduced": to_lists(reduced),
                        "kept_length": np.linalg.norm(reduced, axis=1),
                        "lost_length": np.linalg.norm(residual, axis=1),
                    }
                )

        return vectors.select(*VECTOR_KEY, "embedding").mapInArrow(
            project, _REDUCED_SCHEMA
        )
