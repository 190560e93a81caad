import random
import re
from itertools import product

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tastesync.llm.gray_index import BlockTree, gray_rank, near_links
from tastesync.llm.queries import simhash_groups
from tastesync.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    components,
    documents,
    random_text,
    table,
    with_clashes,
)
from tests.support.compare import assert_rows, get_executed_plan


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def expected_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    labels = components(fingerprints, 2)
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        ids = [
            i
            for (i, _), fp in zip(rows, fingerprints)
            if labels[fp] == labels[fingerprint] and i is not None
        ]
        yield doc_id, fingerprint, min(ids, default=None)


def clustered_values(count):
    """Generate random fingerprints, plus random walks from them that flip 1-4 bits per step."""
    rng = random.Random(3)
    values = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(count // 4))]
    while len(values) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        values.append(rng.choice(values[-40:]) ^ flip_mask)
    return np.unique(np.array(values, np.uint64))


@pytest.fixture(scope="module")
def odd_rows():
    long_text = random_text(1, 3000)
    return [
        (9, long_text),
        (4, long_text + " again"),
        (5, long_text.upper().replace(" ", "\t\x0b")),
        (6, "É two"),
        (6, "é two"),
        (7, None),
        (8, " \n"),
        *[(10, random_text(2, 30))] * 5,
        (None, random_text(2, 30)),
        *[(None, "alone here")] * 2,
    ]


def test_gray_rank_inverts_gray_code(spark):
    number = F.xxhash64("id")
    gray_code = number.bitwiseXOR(F.shiftrightunsigned(number, 1))
    assert spark.range(200).filter(gray_rank(gray_code) != number).count() == 0


@pytest.mark.parametrize("size", [1, 2, 5, 300])
@pytest.mark.parametrize("distance", [0, 2, 5])
def test_block_tree_finds_exactly_the_values_within_hamming_distance(size, distance):
    probes = clustered_values(400)
    block = probes[:size]
    pairs = product(probes.tolist(), block.tolist())
    expected = [(p, v) for p, v in pairs if (p ^ v).bit_count() <= distance]
    assert sorted(zip(*BlockTree(block).search(probes, distance).tolist())) == expected


def test_edges_across_blocks_yield_same_components_as_all_pairs(spark):
    values = clustered_values(900).view(np.int64).tolist()
    fingerprints_df = table(
        spark, "fingerprint long", [(value,) for value in values * 2]
    )
    edges = near_links(fingerprints_df, 2, block_size=24).collect()
    labels = {value: value for value in values}
    while unmerged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for left, right in unmerged_edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    assert labels == components(values, 2)


def test_edge_case_groups_match_brute_force(spark, odd_rows):
    result = near_duplicate_groups(
        with_clashes(documents(spark, odd_rows)), block_size=2
    ).collect()
    unsigned = [
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in result
    ]
    assert sorted(unsigned, key=repr) == sorted(expected_groups(odd_rows), key=repr)


def test_keeps_one_row_per_group(spark, odd_rows):
    result = drop_near_duplicates(with_clashes(documents(spark, odd_rows)))
    # Expect one shuffle for the texts and one for the retained keys.
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(\S*key_#", get_executed_plan(result)
            )
        )
        == 2
    )
    deduplicated = result.toArrow()
    assert deduplicated.sort_by("doc_id")["doc_id"].to_pylist() == [
        4,
        6,
        6,
        7,
        10,
        None,
    ]
    assert_conflicting_columns_preserved(deduplicated)


def test_sample_corpus_matches_brute_force(spark, corpus_dir, corpus):
    expected = (
        (i, f"{fingerprint:016x}", c)
        for i, fingerprint, c in expected_groups(list(corpus.items()))
    )
    assert_rows(simhash_groups(spark, corpus_dir), expected)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
