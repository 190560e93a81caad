"""Run every job on all-null tables, where batches have empty data buffers."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tastesync.llm import queries
from tastesync.llm.__main__ import JOBS


@pytest.fixture(scope="module")
def blank_dir(corpus_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("blank")
    for name in (
        "documents",
        "pages",
        "benchmark",
        "labels",
        "conversations",
        "embeddings",
    ):
        schema = pq.read_schema(f"{corpus_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist([{}, {}], schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("job", JOBS)
def test_job_handles_all_null_rows(spark, blank_dir, job):
    # Both turns belong to one conversation, and null vectors cannot be compressed.
    expected_counts = {
        queries.formatted_conversations: 1,
        queries.repaired_conversations: 1,
        queries.vector_codes: 0,
        queries.compressed_vectors: 0,
    }
    assert len(job(spark, blank_dir).collect()) == expected_counts.get(job, 2)
