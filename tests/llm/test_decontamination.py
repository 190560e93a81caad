import random
import re

import pytest

from tastesync.llm import sql
from tastesync.llm.decontamination import (
    MatchConfig,
    build_contamination_report,
    drop_contaminated,
)
from tastesync.llm.queries import benchmark_overlap
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    assert_equals_sql,
    assert_no_python_udfs,
    documents,
    random_text,
    table,
    with_clashes,
)
from tests.support.compare import assert_rows

ITEM_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_report(doc_id, text, items, config):
    """Build a document's report row by comparing every benchmark window at every offset."""
    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in ((item_id, tokenize(text)) for item_id, text in items):
        window_size = min(len(item_words), config.window_words)
        shingle_size = min(window_size, config.shingle_words)
        for item_start in range(len(item_words) - window_size + 1 if item_words else 0):
            for doc_start in range(len(words) - window_size + 1):
                word_matches = [
                    words[doc_start + n] == item_words[item_start + n]
                    for n in range(window_size)
                ]
                shingle_matches = [
                    all(word_matches[n : n + shingle_size])
                    for n in range(window_size - shingle_size + 1)
                ]
                if 100 * sum(shingle_matches) >= config.min_percent * len(
                    shingle_matches
                ):
                    matched_positions.update(range(doc_start, doc_start + window_size))
                    matched_item_ids.add(item_id)
    return (
        doc_id,
        len(words),
        len(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


@pytest.mark.parametrize(
    "matching",
    [
        MatchConfig(),
        MatchConfig(
            window_words=8, shingle_words=2, min_percent=70, max_broadcast_bytes=0
        ),
    ],
)
def test_report_matches_brute_force(spark, matching):
    rng = random.Random(8)

    def generate_text(n_words):
        return "".join(
            rng.choice("aAbB") + rng.choice([" ", ", ", "_\n"]) for _ in range(n_words)
        )

    items = [
        (n, generate_text(size))
        for n, size in enumerate([25, 14, 11, 10, 9, 7], start=7)
    ]
    items += [items[0], (20, items[1][1]), (21, "É"), (22, "x y")]
    items += [(None, "z z z"), (23, "?"), (24, None)]
    rows = [(n, generate_text(rng.randrange(70))) for n in range(40)]
    rows += [
        (50, "É é X-y z z z"),
        (50, "x"),
        (53, "\0x\x7f`y\x85"),
        (51, None),
        (52, ""),
    ]
    rows += [(None, items[1][1])] * 2
    docs_df = with_clashes(documents(spark, rows))
    benchmark_df = with_clashes(table(spark, ITEM_SCHEMA, items))
    expected = [reference_report(*row, items, matching) for row in rows]
    assert sum(n_matched > 0 for _, _, n_matched, _ in expected) > 15
    assert_rows(build_contamination_report(docs_df, benchmark_df, matching), expected)


def test_drops_only_documents_with_full_window_match(spark):
    rows = [
        (1, f"{random_text(2, 40_000)} {random_text(1, 10)}"),
        (2, random_text(1, 9)),
        (3, None),
        (3, None),
    ]
    benchmark_df = table(spark, ITEM_SCHEMA, [(1, random_text(1, 30))])
    result = drop_contaminated(with_clashes(documents(spark, rows)), benchmark_df)
    assert_no_python_udfs(result)
    result = result.toArrow()
    assert sorted(result["doc_id"].to_pylist()) == [2, 3, 3]
    assert_conflicting_columns_preserved(result)


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_handles_empty_documents_or_benchmark(spark, rows, items):
    report_df = build_contamination_report(
        documents(spark, rows), table(spark, ITEM_SCHEMA, items)
    )
    assert_rows(report_df, [(1, 2, 0, [])] * len(rows))


def test_sample_corpus_matches_reference_sql(spark, corpus_dir):
    assert_equals_sql(
        benchmark_overlap(spark, corpus_dir), sql.BENCHMARK_OVERLAP, corpus_dir
    )
