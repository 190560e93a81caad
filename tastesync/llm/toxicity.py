"""A toxicity classifier: logistic regression trained by FTRL-proximal (McMahan et al., 2013).

Features are hashed unigrams, bigrams, and skip-grams that skip one or two words. Each feature has
its own learning rate, and L1 regularization sets uninformative weights to exactly zero, so the
model is sparse and small enough to serialize with the scoring tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastesync.functions import ColumnOrName
from tastesync.llm.batches import map_texts, sanitize_utf8

# Words use a separate hash range to avoid collisions with the far more numerous word pairs.
_WORD_BITS, _PAIR_BITS = 20, 18
_BIAS_SLOT = (1 << _WORD_BITS) + (1 << _PAIR_BITS)
N_SLOTS = _BIAS_SLOT + 1

_PAIR_DISTANCES = (1, 2, 3)
_PAIR_VALUE = 0.25
_UNDAMPED_WORDS = 100
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_WORD_BYTE_TABLE = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    The per-feature learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``, and
    ``l1`` and ``l2`` are the regularization strengths. At most ``max_examples`` labelled documents
    are sampled uniformly by id hash. They are split into ``shards`` partitions that train in
    parallel, and the updates are merged after each of the ``epochs``.
    """

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.0
    epochs: int = 5
    shards: int = 8
    max_examples: int = 200_000


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A sparse model holding at most ``N_SLOTS`` nonzero weights and their feature indices."""

    slots: np.ndarray
    weights: np.ndarray

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that a text is toxic, using the full text regardless of length.

        The score is independent of other columns and rows. Null or empty text uses only the bias.
        """
        return map_texts(text, self._score_all, "double")

    def save(self, spark: SparkSession, path: str) -> None:
        table = pa.table({"slot": self.slots, "weight": self.weights})
        spark.createDataFrame(table).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        table = spark.read.parquet(path).toArrow()
        return cls(table["slot"].to_numpy(), table["weight"].to_numpy())

    def _score_all(self, texts: pa.Array) -> pa.Array:
        dense_weights = np.zeros(N_SLOTS, np.float32)
        dense_weights[self.slots] = self.weights
        features = map(_features, texts.to_pylist())
        return pa.array(
            [_predict_probability(dense_weights[s], values) for s, values in features],
            pa.float64(),
        )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the ``docs`` that have a row in ``labels`` (``doc_id``, ``toxic``).

    Rows with a null id or label are ignored, duplicate rows count once, and a document with
    conflicting labels is treated as toxic. Null or empty text updates only the bias. With no
    examples, the model scores every text 0.5. The result is independent of input ordering and
    partitioning.
    """
    example_hash = F.xxhash64("doc_id", "text")
    examples = (
        docs.select("doc_id", sanitize_utf8("text").alias("text"))
        .join(F.broadcast(_sample_labels(labels, training.max_examples)), "doc_id")
        .select(example_hash.alias("lot"), "text", "toxic")
        .distinct()
        .repartitionById(
            training.shards, F.pmod("lot", F.lit(training.shards)).cast("int")
        )
        .sortWithinPartitions("lot")
        .persist()
    )
    state = np.zeros((2, N_SLOTS), np.float32)
    try:
        for _ in range(training.epochs):
            broadcast_state = docs.sparkSession.sparkContext.broadcast(state)
            train_fn = partial(_train_shard, shared=broadcast_state, training=training)
            updates = examples.mapInArrow(train_fn, "change binary").toArrow()["change"]
            state = _merge_shard_updates(state, updates, training)
            broadcast_state.destroy()
    finally:
        examples.unpersist()
    weights = _weights(*state, training)
    return ToxicityModel(slots := np.flatnonzero(weights), weights[slots])


def _sample_labels(labels: DataFrame, max_examples: int) -> DataFrame:
    valid_labels = (
        labels.select("doc_id", F.col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    # Downsample first so the final sort and limit stay cheap regardless of the number of labels.
    sample_modulus = max(valid_labels.count() // (2 * max_examples), 1)
    sampled = valid_labels.filter(F.pmod(F.hash("doc_id"), F.lit(sample_modulus)) == 0)
    return sampled.orderBy(F.xxhash64("doc_id")).limit(max_examples)


def _features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct feature indices and their values, scaled down gradually for long texts."""
    words = text.lower().encode().translate(_WORD_BYTE_TABLE).split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    pairs = np.concatenate(
        [hashes[:-n] * _GOLDEN_RATIO + hashes[n:] + n for n in _PAIR_DISTANCES]
    )
    word_slots = hashes >> (64 - _WORD_BITS)
    pair_slots = (pairs * _GOLDEN_RATIO >> (64 - _PAIR_BITS)) + (1 << _WORD_BITS)

    slots = np.sort(np.concatenate([word_slots, pair_slots]).astype(np.int32))
    slots = slots[np.diff(slots, prepend=-1) != 0]
    damping = (_UNDAMPED_WORDS / max(len(words), _UNDAMPED_WORDS)) ** 0.25
    values = np.where(slots < 1 << _WORD_BITS, damping, damping * _PAIR_VALUE)
    return np.append(slots, _BIAS_SLOT), np.append(values, 1).astype(np.float32)


def _predict_probability(weights: np.ndarray, values: np.ndarray) -> float:
    return 0.5 + 0.5 * math.tanh(float((weights * values).sum()) / 2)


def _weights(z: np.ndarray, sqrt_n: np.ndarray, training: TrainingConfig) -> np.ndarray:
    """Compute the closed-form weights that minimize the cumulative regularized loss."""
    thresholded_z = z - np.clip(z, -training.l1, training.l1)
    return -thresholded_z / ((training.beta + sqrt_n) / training.alpha + training.l2)


def _merge_shard_updates(
    state: np.ndarray, updates: pa.ChunkedArray, training: TrainingConfig
) -> np.ndarray:
    """Merge the per-shard updates and return the new optimizer state.

    Updates to frequently seen features are redundant across shards, so they are averaged. Updates
    to rarely seen features are independent evidence, so they are summed. The accumulated gradient
    magnitude ``sqrt_n`` interpolates between the two.
    """
    summed = np.zeros_like(state)
    n_shards = np.zeros(N_SLOTS, np.float32)
    for packed in updates:
        update = np.frombuffer(packed.as_buffer(), np.float32).reshape(summed.shape)
        summed += update
        n_shards += update.any(axis=0)
    n_shards = np.maximum(n_shards, 1)
    sqrt_n = state[1] + summed[1] / n_shards
    return state + summed / (1 + (n_shards - 1) * sqrt_n / (training.beta + sqrt_n))


def _train_shard(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, training: TrainingConfig
) -> Iterator[pa.RecordBatch]:
    """Run one online training pass over a shard and yield its update to the optimizer state.

    For each feature, the state holds ``z``, the accumulated gradients and proximal terms, and
    ``sqrt_n``, the square root of the sum of squared gradients.
    """
    state = shared.value.copy()
    z, sqrt_n = state
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
            slots, values = _features(text.as_py())
            old_z, old_sqrt_n = z[slots], sqrt_n[slots]
            weights = _weights(old_z, old_sqrt_n, training)
            gradient = (_predict_probability(weights, values) - toxic) * values
            sqrt_n[slots] = new_sqrt_n = np.sqrt(old_sqrt_n**2 + gradient**2)
            z[slots] = (
                old_z + gradient - (new_sqrt_n - old_sqrt_n) / training.alpha * weights
            )
    yield pa.record_batch({"change": [(state - shared.value).tobytes()]})
