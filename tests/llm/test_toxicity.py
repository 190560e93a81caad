import math
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tastesync.llm.queries import toxicity_scores
from tastesync.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    _features,
    train_toxicity_model,
)
from tests.llm.support import documents, random_text, table, with_clashes

LABEL_SCHEMA = "doc_id long, toxic int"
FAST_TRAINING = TrainingConfig(epochs=2, shards=2)


def scores(spark, model, texts):
    rows = (
        documents(spark, enumerate(texts))
        .select("doc_id", model.score("text"))
        .collect()
    )
    return [score for _, score in sorted(rows)]


@pytest.fixture(scope="module")
def examples():
    """Synthetic texts whose label depends only on the order of two words with one word between."""
    phrases = ["fool {} you", "you {} fool"]
    return [
        (n, f"{random_text(n, 5)} {phrases[n % 2].format(random_text(-n, 2)[-6:])}")
        for n in range(600)
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    labels = table(spark, LABEL_SCHEMA, [(n, n % 2) for n, _ in examples])
    return train_toxicity_model(documents(spark, examples), labels, FAST_TRAINING)


def test_learns_skip_grams_with_sparse_weights(spark, model):
    toxic, clean, unrelated = scores(
        spark, model, ["YOU old fool!", "fool on you", random_text(1, 50_000)]
    )
    assert toxic > 0.8 > 0.2 > clean and 0 <= unrelated <= 1
    assert len(model.slots) < 20


def test_model_is_invariant_to_row_order_duplicates_nulls_and_extra_columns(
    spark, examples, model
):
    rows = [
        *examples[::-1],
        *examples[:50],
        (None, "you old fool"),
        (900, "unlabelled"),
    ]
    labels = [(n, n % 2) for n, _ in examples] + [
        (1, 0),
        (2, 0),
        (None, 1),
        (900, None),
    ]
    docs = with_clashes(documents(spark, rows)).repartition(5)
    retrained = train_toxicity_model(
        docs, table(spark, LABEL_SCHEMA, labels), FAST_TRAINING
    )
    assert np.array_equal(retrained.slots, model.slots) and np.allclose(
        retrained.weights, model.weights
    )


def test_reloaded_model_gives_same_scores_and_handles_empty_texts(
    spark, model, tmp_path
):
    model.save(spark, path := str(tmp_path / "model"))
    texts = [None, "", "?!", "you old fool"]
    actual = scores(spark, ToxicityModel.load(spark, path), texts)
    assert actual == scores(spark, model, texts) and actual[0] == actual[1] == actual[2]


def test_single_shard_matches_reference_ftrl(spark, examples):
    config = TrainingConfig(l1=0.2, l2=0.5, epochs=2, shards=1)
    docs = documents(spark, [*examples[:60], (60, None), (61, "")])
    model = train_toxicity_model(
        docs, table(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(62)]), config
    )
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(slot):
        thresholded = math.copysign(max(abs(z[slot]) - config.l1, 0), z[slot])
        return -thresholded / (
            (config.beta + math.sqrt(n[slot])) / config.alpha + config.l2
        )

    ordered_rows = docs.fillna("").orderBy(F.xxhash64("doc_id", "text")).collect()
    for doc_id, text, _ in ordered_rows * config.epochs:
        terms = [
            (slot, float(value), compute_weight(slot))
            for slot, value in zip(*_features(text))
        ]
        predicted = 1 / (1 + math.exp(-sum(value * w for _, value, w in terms)))
        for slot, value, w in terms:
            gradient = (predicted - doc_id % 2) * value
            sigma = (
                math.sqrt(n[slot] + gradient**2) - math.sqrt(n[slot])
            ) / config.alpha
            z[slot] += gradient - sigma * w
            n[slot] += gradient**2
    learned_weights = defaultdict(float, zip(model.slots, model.weights))
    assert len(learned_weights) > 10 and learned_weights.keys() <= z.keys()
    assert [learned_weights[slot] for slot in z] == pytest.approx(
        [compute_weight(slot) for slot in z], abs=1e-4
    )


def test_held_out_labels_do_not_affect_scores(spark, corpus_dir, tmp_path):
    labels = pq.read_table(f"{corpus_dir}/labels.parquet").to_pandas()
    held_out = [zlib.crc32(b"%d" % n) % 4 == 2 for n in labels.doc_id]
    labels.loc[held_out, "toxic"] = 1 - labels.toxic[held_out]
    labels.to_parquet(tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{corpus_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    flipped, baseline = (
        toxicity_scores(spark, path).collect() for path in (str(tmp_path), corpus_dir)
    )
    assert any(held_out) and sorted(flipped) == sorted(baseline)


def test_empty_training_set_gives_neutral_score(spark):
    empty_model = train_toxicity_model(
        documents(spark, []), table(spark, LABEL_SCHEMA, []), FAST_TRAINING
    )
    assert scores(spark, empty_model, ["anything"]) == [0.5]
    assert scores(spark, empty_model, []) == []


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, data_root):
    data_dir = data_root / "sf0.1"
    labels = pq.read_table(data_dir / "labels.parquet").to_pandas()
    scored = toxicity_scores(spark, str(data_dir)).toArrow().to_pandas()
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in scored.doc_id
    ]
    positive_rate = (
        scored[scored.held_out].merge(labels).groupby("toxic").predicted.mean()
    )
    assert positive_rate[1] > 0.8 and positive_rate[0] < 0.02
