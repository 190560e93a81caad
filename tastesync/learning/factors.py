"""Matrix factorization for implicit feedback using alternating least squares (Hu et al., 2008).

Users and items are hash-partitioned into blocks of bounded size. Each block is solved in one task,
which receives each neighbor's factors once, regardless of how many pairs use them. Skewed keys,
such as shared accounts or promoted items, are salted across blocks, and their partial normal
equations are merged before solving. The model is therefore independent of the partitioning.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastesync.functions.keys import lot
from tastesync.operators.joins import lookup
from tastesync.operators.matrices import to_lists, to_matrix
from tastesync.scratch import materialize

NUM_FACTORS = 16
CONFIDENCE = 5.0
REGULARIZATION = 0.5
PAIRS_PER_PART = 10_000
PAIRS_PER_BLOCK = 2_000_000

_PAIRS_PER_CHUNK = 8192
_SOLUTION_SCHEMA = (
    "number long, n_pairs long, factors array<double>, equations array<double>"
)
_OPPOSITE_SIDE = {"item_id": "user_id", "user_id": "item_id"}


def factorize(
    pairs: DataFrame, iterations: int = 6, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Fit ALS on distinct pairs and return ``factors`` and ``n_pairs`` per user and per item."""
    id_maps = {
        side: materialize(_assign_surrogate_ids(pairs, side)) for side in _OPPOSITE_SIDE
    }
    for side, id_map in id_maps.items():
        pairs = lookup(
            pairs, id_map.toDF(side, f"{side}_no", f"{side}_parts"), [side]
        ).drop(side)
    pairs = materialize(pairs)
    parallelism = pairs.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(pairs.count() / PAIRS_PER_BLOCK), parallelism)
    links = {
        side: materialize(_links(pairs, side, n_blocks)) for side in _OPPOSITE_SIDE
    }
    has_skew = {
        side: not id_maps[side].filter("number < 0").isEmpty()
        for side in _OPPOSITE_SIDE
    }

    initial_factors = F.array(
        *(lot(F.lit(seed), F.lit(n), "user_id") - 0.5 for n in range(NUM_FACTORS))
    )
    factors = {"user_id": id_maps["user_id"].withColumn("factors", initial_factors)}
    for _ in range(iterations):
        for side, other_side in _OPPOSITE_SIDE.items():
            factors[side] = _solve_factors(
                links[side], factors[other_side], has_skew[side]
            )
    users, items = (
        id_maps[side].join(factors[side], "number").select(side, "n_pairs", "factors")
        for side in ("user_id", "item_id")
    )
    return materialize(users), materialize(items)


def _assign_surrogate_ids(pairs: DataFrame, side: str) -> DataFrame:
    """Map each id to a surrogate key, ``number``, which is negative for ids that need salting."""
    n_parts = F.ceil(F.count("*") / PAIRS_PER_PART).alias("n_parts")
    part_counts = pairs.dropna(subset=list(_OPPOSITE_SIDE)).groupBy(side).agg(n_parts)
    surrogate_id = (F.monotonically_increasing_id() + 1) * F.when(
        F.col("n_parts") > 1, -1
    ).otherwise(1)
    return part_counts.select(side, surrogate_id.alias("number"), "n_parts")


def _links(pairs: DataFrame, side: str, n_blocks: int) -> DataFrame:
    """Collect this side's ids (``owners``) per opposite-side id (``partner``) and ``block``."""
    owner_id = F.col(f"{side}_no")
    partner_id = F.col(f"{_OPPOSITE_SIDE[side]}_no")
    salt = F.pmod(F.xxhash64(partner_id), f"{side}_parts")
    block = F.pmod(F.xxhash64(owner_id, salt), F.lit(n_blocks))
    grouped = pairs.groupBy(partner_id.alias("partner"), block.alias("block"))
    return grouped.agg(F.collect_list(owner_id).alias("owners"))


def _solve_factors(
    links: DataFrame, fixed_factors: DataFrame, has_skew: bool
) -> DataFrame:
    """Solve for one side's factors while holding the other side's factors fixed."""
    gram = _gram_matrix(fixed_factors)
    joined = lookup(
        links,
        fixed_factors.select(F.col("number").alias("partner"), "factors"),
        ["partner"],
    )
    block_results = joined.groupBy("block").applyInArrow(
        lambda block: _solve_block(block, gram), _SOLUTION_SCHEMA
    )
    block_results = materialize(block_results)
    unsalted = block_results.filter("number > 0").drop("equations")
    if not has_skew:
        return unsalted

    def merge_and_solve(partial_sums: pa.Array, n_pairs: pa.Array) -> pa.Array:
        sums = np.add.reduceat(to_matrix(partial_sums.flatten()), _starts(partial_sums))
        return to_lists(_solutions(sums, n_pairs.to_numpy(), gram))

    factors = F.arrow_udf(merge_and_solve, "array<double>")("parts", "n_pairs")
    merged = (
        block_results.filter("number < 0")
        .groupBy("number")
        .agg(
            F.collect_list("equations").alias("parts"),
            F.sum("n_pairs").alias("n_pairs"),
        )
        .select("number", "n_pairs", factors.alias("factors"))
    )
    return unsalted.unionByName(materialize(merged))


def _solve_block(block: pa.Table, gram: np.ndarray) -> pa.Table:
    """Return ``factors`` for a block's unsalted ids and partial ``equations`` for salted ids."""
    block = block.sort_by("partner")
    factors = to_matrix(block["factors"])
    owner_lists = block["owners"].combine_chunks()
    owner_ids = owner_lists.flatten().to_numpy()
    order = owner_ids.argsort(kind="stable")
    partner_indices = pc.list_parent_indices(owner_lists).to_numpy()[order]
    unique_ids, starts, degrees = np.unique(
        owner_ids[order], return_index=True, return_counts=True
    )

    # Stack ids with the same number of pairs so they share one batched matrix multiplication.
    signed_degrees = degrees * np.sign(unique_ids)
    results = []
    for signed_degree in np.unique(signed_degrees):
        indices = np.flatnonzero(signed_degrees == signed_degree)
        chunk_size = max(_PAIRS_PER_CHUNK // abs(signed_degree), 1)
        for chunk in np.split(indices, range(chunk_size, len(indices), chunk_size)):
            sums = _equations(
                factors[
                    partner_indices[starts[chunk, None] + np.arange(abs(signed_degree))]
                ]
            )
            values = to_lists(
                _solutions(sums, degrees[chunk], gram) if signed_degree > 0 else sums
            )
            nulls = pa.nulls(len(chunk), values.type)
            solutions, partial_sums = (
                (values, nulls) if signed_degree > 0 else (nulls, values)
            )
            columns = dict(
                number=unique_ids[chunk], n_pairs=degrees[chunk], factors=solutions
            )
            results.append(pa.table(columns | {"equations": partial_sums}))
    return pa.concat_tables(results).combine_chunks()


def _gram_matrix(fixed_factors: DataFrame) -> np.ndarray:
    """Compute the Gram matrix (sum of factor outer products), which covers unobserved pairs."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (to_matrix(batch["factors"]) for batch in batches)
        total = sum(
            (matrix.T @ matrix for matrix in matrices),
            np.zeros((NUM_FACTORS, NUM_FACTORS)),
        )
        yield pa.record_batch({"entry": np.arange(total.size), "value": total.ravel()})

    entries = fixed_factors.select("factors").mapInArrow(
        compute_partial_gram, "entry long, value double"
    )
    totals = dict(entries.groupBy("entry").sum("value").collect())
    return np.array([totals.get(n, 0.0) for n in range(NUM_FACTORS**2)]).reshape(
        NUM_FACTORS, NUM_FACTORS
    )


def _equations(partner_factors: np.ndarray) -> np.ndarray:
    """Return each factor matrix's flattened sum of outer products, followed by its factor sum."""
    products = partner_factors.transpose(0, 2, 1) @ partner_factors
    return np.hstack(
        [products.reshape(len(partner_factors), -1), partner_factors.sum(axis=1)]
    )


def _solutions(sums: np.ndarray, n_pairs: np.ndarray, gram: np.ndarray) -> np.ndarray:
    sums = sums.reshape(-1, NUM_FACTORS + 1, NUM_FACTORS)
    ridge = REGULARIZATION * n_pairs[:, None, None] * np.eye(NUM_FACTORS)
    lhs = gram + CONFIDENCE * sums[:, :-1] + ridge
    rhs = (1 + CONFIDENCE) * sums[:, -1]
    return np.linalg.solve(lhs, rhs[..., None])[..., 0]


def _starts(list_array: pa.Array) -> np.ndarray:
    offsets = list_array.offsets.to_numpy()
    return offsets[:-1] - offsets[0]
