"""Find 64-bit fingerprints within a small Hamming distance using a Gray-order hierarchical index.

Neighbors in Gray order share most of their bits, so each run of fingerprints is summarized by a
node holding the common bits, each run of nodes by a parent node, and so on (Tang et al., 2015). A
search accumulates distance as it descends and prunes a subtree once the threshold is exceeded.

The tree is split at fixed-size blocks. The upper levels are DataFrames, traversed with joins to
find candidate block pairs. Below that, each block is a small in-memory tree within a single task.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastesync.operators.ordered import chunks
from tastesync.operators.spread import target_partition_count
from tastesync.scratch import materialize

BLOCK_SIZE = 16_384

_UPPER_FANOUT = 16
_LOWER_FANOUT = 4
_PROBE_BATCH_SIZE = 1024


def near_links(
    fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return ``(left, right)`` edges connecting near-duplicate values of column ``fingerprint``.

    Two values are in the same connected component if and only if a chain of values joins them,
    with each step differing in at most ``max_distance`` bits. Redundant edges are omitted.
    """
    distinct = fingerprints.select("fingerprint").distinct()
    ranked = distinct.withColumn("rank", gray_rank(F.col("fingerprint")))
    blocks = materialize(
        chunks(ranked, [], ["rank"], "fingerprint", block_size).select(
            F.col("chunk_no").cast("long").alias("node"),
            _common_bits(F.col("entries")).alias("ones"),
            _common_bits(
                F.transform("entries", lambda bits: F.bitwise_not(bits))
            ).alias("zeros"),
            "entries",
        )
    )

    def is_candidate(bits: Column) -> Column:
        return _differences(bits, F.bitwise_not(bits), F.col("right")) <= max_distance

    probes = (
        _close_blocks(blocks, max_distance)
        .join(blocks, F.col("left.node") == F.col("node"))
        .select(
            "right.node",
            F.lit(True).alias("probing"),
            F.filter("entries", is_candidate),
        )
    )
    return (
        blocks.select("node", F.lit(False).alias("probing"), "entries")
        .union(probes)
        .repartition(target_partition_count(blocks), "node")
        .sortWithinPartitions("node", "probing")
        .mapInArrow(
            partial(_search_blocks, max_distance=max_distance), "left long, right long"
        )
    )


def gray_rank(bits: Column) -> Column:
    """Return the position of a bit pattern in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits


class BlockTree:
    """In-memory index for one block. Each node checks only the bits not fixed by its parent."""

    def __init__(self, fingerprints: np.ndarray):
        self._fingerprints = fingerprints
        self._levels: list[tuple[np.ndarray, np.ndarray, int]] = []
        bits, mask = fingerprints, ~np.zeros_like(fingerprints)
        while len(bits) > 1:
            size = len(bits)
            bits, mask = (
                np.pad(level, (0, -size % _LOWER_FANOUT), "edge").reshape(
                    -1, _LOWER_FANOUT
                )
                for level in (bits, mask)
            )
            shared_mask = np.bitwise_and.reduce(mask & ~(bits ^ bits[:, :1]), axis=1)
            self._levels.append((bits, mask & ~shared_mask[:, None], size))
            bits, mask = bits[:, 0], shared_mask
        self._levels.append((bits[:, None], mask[:, None], 1))

    def search(self, probes: np.ndarray, max_distance: int) -> np.ndarray:
        """Return all (probe, fingerprint) pairs within ``max_distance``, as a 2 x n array."""
        node = np.zeros(len(probes), np.intp)
        distance = np.zeros(len(probes), np.uint8)
        for bits, mask, size in reversed(self._levels):
            distance = distance[:, None] + np.bitwise_count(
                (probes[:, None] ^ bits[node]) & mask[node]
            )
            row, child = np.nonzero(distance <= max_distance)
            node = node[row] * _LOWER_FANOUT + child
            in_bounds = node < size
            probes = probes[row[in_bounds]]
            node = node[in_bounds]
            distance = distance[row, child][in_bounds]
        return np.stack([probes, self._fingerprints[node]])


def _common_bits(values: Column) -> Column:
    return F.aggregate(values, F.lit(-1).cast("long"), lambda acc, x: acc.bitwiseAND(x))


def _differences(ones: Column, zeros: Column, node: Column) -> Column:
    """Return a lower bound on the Hamming distance from a pattern to any value under ``node``."""
    return F.bit_count(
        ones.bitwiseAND(node["zeros"]).bitwiseOR(zeros.bitwiseAND(node["ones"]))
    )


def _close_blocks(blocks: DataFrame, max_distance: int) -> DataFrame:
    """Return each unordered pair of blocks whose common bits do not rule out a match."""
    node = F.struct("node", "ones", "zeros")
    parent = F.floor(F.col("node") / _UPPER_FANOUT)
    common_bit_aggs = [F.bit_and(name).alias(name) for name in ("ones", "zeros")]
    levels, n_blocks = [blocks], blocks.count()
    while _UPPER_FANOUT ** (len(levels) - 1) < n_blocks:
        levels.append(levels[-1].groupBy(parent.alias("node")).agg(*common_bit_aggs))

    left, right = F.col("left"), F.col("right")
    is_candidate = _differences(left["ones"], left["zeros"], right) <= max_distance
    pairs = levels.pop().select(node.alias("left"), node.alias("right"))
    for level in reversed(levels):
        children = level.select(parent.alias("parent"), node.alias("child"))
        for side in ("left", "right"):
            pairs = pairs.join(children, F.col(side)["node"] == F.col("parent"))
            pairs = (
                pairs.withColumn(side, F.col("child"))
                .select(left, right)
                .filter(is_candidate)
            )
        pairs = pairs.filter(left["node"] <= right["node"])
    return pairs


def _search_blocks(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Index each block and yield edges for its probes. A block's row must precede its probes."""
    for batch in batches:
        for is_probe, entries in zip(batch["probing"].to_pylist(), batch["entries"]):
            values = entries.values.to_numpy().view(np.uint64)
            if not is_probe:
                tree = BlockTree(values)
                continue
            edges = np.empty((2, 0), np.uint64)
            for start in range(0, len(values), _PROBE_BATCH_SIZE):
                matches = tree.search(
                    values[start : start + _PROBE_BATCH_SIZE], max_distance
                )
                edges = _as_stars(np.hstack([edges, matches]))
            yield pa.record_batch(list(edges.view(np.int64)), names=["left", "right"])


def _as_stars(edges: np.ndarray) -> np.ndarray:
    """Reduce edges to a minimal set that links each value to its connected component's minimum."""
    values, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(values))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        endpoints = root[endpoints]
    return np.stack([values[root], values])[:, root != np.arange(len(values))].copy(
        order="C"
    )
