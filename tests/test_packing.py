import random
from collections import defaultdict
from itertools import batched, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tastesync.encoders import queries, sql
from tastesync.encoders.base import ModelEncoder
from tastesync.encoders.embedding import embed_stored_images, embed_urls
from tastesync.encoders.packing import Budgets, batch_starts, embed_in_batches
from tastesync.encoders.token_table import TokenTableModel
from tastesync.sources.images import web_fetcher
from tastesync.sources.inputs import Inputs
from tests.support.compare import assert_matches_sql, assert_rows, get_executed_plan
from tests.support.doubles import CallLog, LengthModel
from tests.support.tables import embedding, ppm, write_tables


def cost(batches):
    return sum(len(sizes) * max(sizes) for sizes in batches)


def fewest_batches(sizes, budget):
    remaining, count = sorted(sizes), 0
    while remaining:
        del remaining[-max(budget // remaining[-1], 1) :]
        count += 1
    return count


def assert_within_bounds(batches, budget):
    sizes = [size for batch in batches for size in batch]
    assert all(len(batch) == 1 or cost([batch]) <= budget for batch in batches)
    assert cost(batches) <= 1.1 * sum(sizes) + 1e-6
    assert len(batches) <= 1.25 * fewest_batches(sizes, budget) + 100


def assert_well_packed(spark, data_dir, out_dir):
    batches = {"text": defaultdict(list), "image": defaultdict(list)}
    for row in queries.encoder_batch_packing(spark, data_dir, out_dir).collect():
        batches[row.kind][row.batch_id].append(row.size)
    assert_within_bounds(batches["text"].values(), 1024)
    assert_within_bounds(batches["image"].values(), 16384)
    expected_sql = f"""
        SELECT 'text' AS kind, text AS source, least(greatest(n_words, 1), 77)::BIGINT AS size,
               embedding
        FROM ({sql.QUERY_TEXT_EMBEDDINGS})
        UNION ALL SELECT 'image', url, width * height, embedding FROM ({sql.IMAGE_EMBEDDINGS})
    """
    written = spark.read.parquet(f"{out_dir}/embeddings")
    assert_matches_sql(written.drop("batch_id"), expected_sql, data_dir)


def test_packing_respects_bounds_and_preserves_embeddings(spark, any_dir, tmp_path):
    assert_well_packed(spark, any_dir, str(tmp_path))


@given(
    st.lists(st.integers(1, 20_000), min_size=1, max_size=400), st.integers(1, 16_384)
)
def test_batch_offsets_respect_bounds_for_arbitrary_sizes(sizes, budget):
    sizes.sort()
    bounds = pairwise([*batch_starts(sizes, budget), len(sizes)])
    assert_within_bounds([sizes[start:stop] for start, stop in bounds], budget)


def test_packing_calls_model_once_per_batch_and_reduces_padding(
    spark, settings, tmp_path
):
    rng, log = random.Random(1), CallLog(tmp_path)
    sizes = [min(int(rng.paretovariate(1.2)), 77) for _ in range(2000)]
    texts = [" ".join([str(n)] * size) for n, size in enumerate(sizes)]

    class SpyModel:
        def encode_texts(self, inputs):
            log.note(*sorted(inputs))
            return np.ones((len(inputs), 2))

    data_dir = write_tables(
        tmp_path / "inputs", pin_queries=[dict(text=text) for text in texts]
    )
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    packed = queries.encoder_batch_packing(
        spark, data_dir, load_model=SpyModel, text_budget=256
    )
    batches = packed.groupBy("batch_id").agg(
        F.sort_array(F.collect_list("source")).alias("texts")
    )
    assert_rows(batches.select("texts"), [(list(call),) for call in log.read()])
    sizes_per_call = [[len(text.split()) for text in call] for call in log.read()]
    assert max(map(len, sizes_per_call)) == 256
    assert cost(sizes_per_call) < 1.1 * sum(sizes) < cost(batched(sizes, 64)) / 5


@pytest.mark.parametrize(("n_files", "shuffled"), [(1, True), (9, False)])
def test_image_bytes_are_shuffled_only_if_the_scan_has_too_few_splits(
    spark, awkward_dir, tmp_path, n_files, shuffled
):
    Inputs(spark, awkward_dir)["image_files"].repartition(n_files).write.parquet(
        f"{tmp_path}/t"
    )
    encoder = ModelEncoder(LengthModel, Budgets(images=10))
    embedded = embed_stored_images(spark.read.parquet(f"{tmp_path}/t"), encoder)
    assert ("Exchange" in get_executed_plan(embedded)) == shuffled


def test_token_table_exceeding_max_tokens_is_rejected(spark, awkward_dir):
    with pytest.raises(ValueError, match="more than 3 tokens"):
        TokenTableModel(Inputs(spark, awkward_dir)["encoder_weights"], max_tokens=3)


@pytest.mark.parametrize("window_bytes", [1, 2000, 1 << 20])
def test_embed_in_batches_keeps_all_rows_and_never_encodes_nulls(
    spark, settings, window_bytes
):
    def encode_lengths(texts):
        assert len(texts) * max(map(len, texts)) <= 60
        return np.array([[len(text)] for text in texts])

    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    texts = [None if n < 20 or n % 5 == 0 else "x" * (1 + n % 23) for n in range(300)]
    df = spark.createDataFrame(list(enumerate(texts)), "n long, text string")
    sized_df = df.withColumn("size", F.length("text"))
    embedded = embed_in_batches(
        sized_df, "text", lambda: encode_lengths, 60, window_bytes
    )
    expected = [
        (n, text and [float(len(text))], text is None) for n, text in enumerate(texts)
    ]
    assert_rows(embedded.select("n", "embedding", F.isnull("batch_id")), expected)


def test_embed_urls_downloads_once_and_never_persists_image_bytes(
    spark, tmp_path, monkeypatch
):
    log = CallLog(tmp_path)
    original_parquet = DataFrameWriter.parquet
    written_dtypes = set()
    responses = {
        "good": (200, ppm(1, 1, b"abc")),
        "undecodable": (200, ppm(1, 1, b"ab\0")),
        "page": (200, b"<html>"),
        "denied": (403, None),
    }

    def fake_get(url):
        log.note(url)
        return responses[url]

    def spy_parquet(writer, path):
        written_dtypes.update(dtype for _, dtype in writer._df.dtypes)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    urls = spark.createDataFrame(
        [(url,) for url in [*responses, "gone"] * 2], "photo string"
    )
    assert_rows(
        embed_urls(urls, web_fetcher(fake_get), ModelEncoder(LengthModel)),
        [
            ("good", "ok", embedding(14)),
            ("undecodable", "bad_image", None),
            ("page", "bad_image", None),
            ("denied", "http_error", None),
            ("gone", "unreachable", None),
        ],
    )
    assert sorted(log.read()) == sorted((url,) for url in [*responses, "gone"])
    assert written_dtypes and "binary" not in written_dtypes
