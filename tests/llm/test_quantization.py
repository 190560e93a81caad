import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tastesync.llm import queries
from tastesync.llm.__main__ import main
from tastesync.llm.codebooks import CodebookHistory, subvector_record_dtype
from tastesync.llm.quantization import Codebooks, QuantizationConfig, compress_vectors
from tests.llm.support import assert_conflicting_columns_preserved, table, with_clashes
from tests.support.compare import assert_rows, to_sorted_rows

SCHEMA = "vec_id long, embedding array<float>, label int"


def squared_distance(point, centroid):
    return sum((a - b) ** 2 for a, b in zip(point, centroid))


def brute_force_quantize(rows, config=QuantizationConfig()):
    """Return ``(vec_id, label, code, error)`` rows and the codebooks, using exhaustive search."""
    valid_rows = [
        r for r in rows if r[1] is not None and all(x is not None for x in r[1])
    ]
    valid_rows = [row for row in valid_rows if all(map(math.isfinite, row[1]))]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    width = max(math.ceil(len(row[1]) / config.parts) for row in valid_rows)
    padded = [
        [math.floor(config.scale * x) for x in row[1]] + [0] * width * config.parts
        for row in valid_rows
    ]
    codes, errors, codebooks = [b""] * len(valid_rows), [0] * len(valid_rows), []
    for subspace in range(config.parts):
        points = [
            values[subspace * width : (subspace + 1) * width] for values in padded
        ]
        codebook = points[: config.entries]
        for iteration in range(config.rounds + 1):
            nearest = [
                min(
                    (squared_distance(p, centroid), n)
                    for n, centroid in enumerate(codebook)
                )
                for p in points
            ]
            for n in {n for _, n in nearest} if iteration < config.rounds else ():
                members = [
                    p for p, (_, cluster_id) in zip(points, nearest) if cluster_id == n
                ]
                codebook[n] = [sum(column) // len(members) for column in zip(*members)]
        codebooks.append(codebook)
        codes = [code + bytes([n]) for code, (_, n) in zip(codes, nearest)]
        errors = [error + distance for error, (distance, _) in zip(errors, nearest)]
    return [
        (r[0], r[2], code, error) for r, code, error in zip(valid_rows, codes, errors)
    ], codebooks


def assert_report_matches_reference(spark, data_dir):
    embeddings = pq.read_table(
        f"{data_dir}/embeddings.parquet", columns=["vec_id", "embedding", "label"]
    )
    rows, codebooks = brute_force_quantize(
        [tuple(row.values()) for row in embeddings.to_pylist()]
    )
    digest = hashlib.sha256(
        ",".join(
            str(x) for codebook in codebooks for centroid in codebook for x in centroid
        ).encode()
    )
    error_by_label = Counter()
    for _, label, _, error in rows:
        error_by_label[label] += error
    expected = [
        (n, code.hex(), error, error_by_label[label]) for n, label, code, error in rows
    ]
    assert_rows(
        queries.vector_codes(spark, data_dir),
        [(*r, digest.hexdigest()) for r in expected],
    )


def odd_vectors():
    """Generate low-cardinality vectors to force ties. A third of the rows share one vector."""
    rng = random.Random(5)
    levels = [-2.5 / 4096, -1 / 4096, 0.0, 1.5 / 4096, 3 / 4096]
    rows = [
        (
            rng.choice([None, *range(-5, 60)]),
            rng.choices(levels, k=16),
            rng.choice([None, 1, 2]),
        )
        for _ in range(200)
    ]
    invalid = [None, [math.nan] * 16, [0.0] * 15 + [-math.inf], [None] + [0.0] * 15]
    ragged = [[], [0.25] * 3, [-900.0] * 19]
    return rows + rows[:1] * 100 + [(-9, vector, None) for vector in invalid + ragged]


def test_sample_vector_codes_match_brute_force(spark, data_root):
    assert_report_matches_reference(spark, str(data_root / "sf0.01"))


def test_handles_ties_nulls_duplicates_and_ragged_vectors(spark, settings, tmp_path):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    vectors = with_clashes(table(spark, SCHEMA, odd_vectors()))
    vectors.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_report_matches_reference(spark, str(tmp_path))


@pytest.mark.parametrize("n_rows", [1, 5, 200])
def test_handles_custom_config_small_inputs_and_extra_columns(spark, n_rows):
    config = QuantizationConfig(parts=3, entries=7, rounds=2, scale=10_000)
    rows = odd_vectors()[:n_rows]
    input_df = with_clashes(table(spark, SCHEMA, rows))
    input_df = input_df.withColumns(
        {name: F.lit("mine") for name in ("row", "vector", "totals", "code")}
    )
    codes, codebooks = compress_vectors(input_df, quantization=config)
    expected, expected_codebooks = brute_force_quantize(rows, config)
    assert_rows(codes.select("vec_id", "label", "code", "error"), expected)
    assert codebooks.entries.tolist() == expected_codebooks
    assert_conflicting_columns_preserved(codes.toArrow())
    assert codes.select("row", "vector", "totals").distinct().collect() == [
        ("mine",) * 3
    ]


def test_reconstruction_error_matches_reported_error(spark, corpus_dir):
    vectors = queries.read_table(spark, corpus_dir, "embeddings")
    input_df = vectors.withColumn("original", F.col("embedding"))
    codes, codebooks = compress_vectors(
        input_df, quantization=QuantizationConfig(rounds=1)
    )
    decoded_df = codes.select("original", codebooks.decode("code"), "error")
    for original, decoded, error in decoded_df.collect():
        assert math.dist(original, decoded) == pytest.approx(
            math.sqrt(error) / 4096, abs=1e-3
        )
    assert codes.select(codebooks.decode(F.lit(b"\0"))).first() == (None,)


def test_empty_input_returns_no_rows_and_out_of_range_values_raise(spark):
    assert compress_vectors(table(spark, SCHEMA, []))[0].collect() == []
    with pytest.raises(ValueError, match="smaller scale"):
        compress_vectors(table(spark, SCHEMA, [(1, [1e30], 0)]))


def test_resuming_from_saved_codebooks_matches_uninterrupted_training(spark, tmp_path):
    rows = odd_vectors()
    config_kwargs = dict(parts=3, entries=5, scale=10_000)
    vectors = table(spark, SCHEMA, rows)
    _, checkpoint = compress_vectors(
        vectors, quantization=QuantizationConfig(rounds=1, **config_kwargs)
    )
    checkpoint.save(spark, f"{tmp_path}/books")
    restored = Codebooks.load(spark, f"{tmp_path}/books")
    codes, codebooks = compress_vectors(
        vectors, quantization=QuantizationConfig(rounds=1), start=restored
    )
    expected, expected_codebooks = brute_force_quantize(
        rows, QuantizationConfig(rounds=2, **config_kwargs)
    )
    assert_rows(codes, expected)
    assert (codebooks.entries.tolist(), codebooks.scale) == (expected_codebooks, 10_000)


def test_encode_assigns_nearest_centroids_without_retraining(spark):
    codebooks = Codebooks(np.array([[[0], [1000]], [[-4], [4]]]), scale=1)
    rows = [(1, [900.5, 0.0], 7), (1, [], None), (None, [3.0, 1e6], 7), (4, None, 7)]
    expected = [
        (1, 7, b"\1\0", 10_016),
        (1, None, b"\0\0", 16),
        (None, 7, b"\0\1", 9 + 999_996**2),
    ]
    assert_rows(codebooks.encode(table(spark, SCHEMA, rows)), expected)
    assert codebooks.encode(table(spark, SCHEMA, [])).collect() == []
    with pytest.raises(ValueError, match="longer than"):
        codebooks.encode(table(spark, SCHEMA, [(1, [0.0] * 3, 0)]))
    with pytest.raises(ValueError, match="no vectors"):
        Codebooks(codebooks.entries[:, :0], 1).encode(table(spark, SCHEMA, rows))


def test_cli_trains_once_and_reuses_saved_codebooks(spark, tmp_path):
    vectors = table(spark, SCHEMA, odd_vectors())
    for run_name, df in (("first", vectors), ("second", vectors.filter("label = 1"))):
        df.write.parquet(f"{tmp_path}/{run_name}/embeddings.parquet")
        path_args = [
            "--data",
            f"{tmp_path}/{run_name}",
            "--result",
            f"{tmp_path}/{run_name}/codes",
        ]
        main(["compressed_vectors", *path_args, "--codebooks", f"{tmp_path}/books"])
    first, second = (
        spark.read.parquet(f"{tmp_path}/{run_name}/codes")
        for run_name in ("first", "second")
    )
    assert_rows(second, to_sorted_rows(first.filter("label = 1")))


def test_oscillating_centroid_does_not_trigger_rescan():
    records = np.zeros((2, 1), subvector_record_dtype(1, np.int16))
    records["point"] = [[[1]], [[99]]]
    initial = np.array([[[0], [100]]])
    shifted = np.array([[[30], [100]]])
    history, rescans = [], []
    # Cumulative drift is 240, well above each point's margin of 98 over its second-nearest centroid.
    for codebook in [initial, shifted] * 4 + [initial, np.array([[[99], [100]]])]:
        history.append(codebook)
        rescans.append(CodebookHistory(history).assign(records))
    assert rescans == [2] + [0] * 8 + [1]
    assert records["code"].ravel().tolist() == [0, 0]


def test_distance_bounds_skip_most_rescans_without_changing_codes():
    rng = np.random.default_rng(3)
    records = np.zeros((3000, 2), subvector_record_dtype(3, np.int16))
    records["point"] = rng.integers(-40, 40, records["point"].shape)
    history = [rng.integers(-40, 40, (2, 8, 3))]
    rescans = 0
    for _ in range(30):
        history.append(history[-1] + rng.integers(-1, 2, history[-1].shape))
        rescans += CodebookHistory(history).assign(records)
        squared_distances = ((records["point"][:, :, None] - history[-1]) ** 2).sum(
            axis=-1
        )
        assert (records["code"] == squared_distances.argmin(axis=-1)).all()
    assert rescans < 0.4 * 30 * records.size
