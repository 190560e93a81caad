import random

import pytest

from tastesync.llm.queries import repeated_spans
from tastesync.llm.spans import SpanRule, remove_repeated_spans
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    with_clashes,
)


def sentences(seed, count, n_words=10):
    return " ".join(f"{random_text(1000 * seed + n, n_words)}." for n in range(count))


def expected_retained_sentences(corpus, rule):
    """Yield the sentences of each document that are outside every repeated span.

    Checks spans of every length. A span counts if it was seen before and meets the rule's thresholds.
    """
    seen = set()
    for document in corpus:
        removed_indices = set()
        for start in range(len(document)):
            for stop in range(start + 1, len(document) + 1):
                span = tuple(document[start:stop])
                n_bytes = len(" ".join(span).encode()) + 1
                meets_minimums = (
                    len(span) >= rule.sentences and n_bytes >= rule.min_bytes
                )
                if span in seen and (meets_minimums or n_bytes >= rule.ample_bytes):
                    removed_indices.update(range(start, stop))
                seen.add(span)
        yield [
            sentence for n, sentence in enumerate(document) if n not in removed_indices
        ]


@pytest.mark.parametrize("batch_size", ["1", "10000"])
def test_removal_matches_brute_force_for_any_batch_size(spark, settings, batch_size):
    rng = random.Random(9)
    sentence_pool = [
        "No.",
        "Yés, sir!",
        "Is it so?",
        "It is.",
        "This one is long enough by itself.",
    ]
    corpus = [
        rng.choices(sentence_pool, [9, 9, 9, 9, 1], k=rng.randrange(14))
        for _ in range(40)
    ]
    separators = [" ", "\n", " \n\n"]
    rows = [
        (n, "".join(s + rng.choice(separators) for s in d))
        for n, d in enumerate(corpus)
    ]
    docs = documents(spark, rng.sample(rows, len(rows)))
    rule = SpanRule(sentences=3, min_bytes=25, ample_bytes=35)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size})
    result = sorted(remove_repeated_spans(docs, rule).collect())
    assert [row["text"].split() for row in result] == [
        " ".join(document).split()
        for document in expected_retained_sentences(corpus, rule)
    ]
    for row, (_, text) in zip(result, rows):
        removed_offsets = {
            n for start, stop in row["removed"] for n in range(start, stop)
        }
        assert row["text"] == "".join(
            c for n, c in enumerate(text) if n not in removed_offsets
        )


def test_handles_edge_case_rows(spark):
    passage = sentences(1, 5)
    long_text = sentences(9, 5000)
    cases = [
        (1, f"{sentences(2, 1)} {passage}", f"{sentences(2, 1)} {passage}"),
        (1, f"{sentences(2, 1)} {passage}", f"{sentences(2, 1)} {passage}"),
        (2, f"Own start. {passage}\nOwn end", "Own start.\nOwn end"),
        (3, f"{long_text}\n{passage}\nLast.", f"{long_text}\nLast."),
        (4, sentences(1, 2), sentences(1, 2)),
        (5, None, None),
        (6, "", ""),
        (7, " \n", " \n"),
        (None, passage, ""),
    ]
    docs = with_clashes(documents(spark, [case[:2] for case in reversed(cases)]))
    result = remove_repeated_spans(docs).toArrow().sort_by("doc_id")
    assert result["text"].to_pylist() == [expected for *_, expected in cases]
    assert_conflicting_columns_preserved(result)


def test_removes_shared_passage_from_only_one_of_two_texts_with_same_id(spark):
    passage = sentences(1, 5)
    rows = [(1, f"First start. {passage}"), (1, f"A second start. {passage}")]
    unchanged, trimmed = sorted(
        remove_repeated_spans(documents(spark, rows)).collect(), key=lambda r: r[-1]
    )
    assert passage in unchanged["text"] and trimmed["text"] in (
        "First start.",
        "A second start.",
    )


def test_detects_unpunctuated_passage_at_any_offset(spark):
    passages = [random_text(n, 51) for n in range(30)]
    rows = [
        (
            n,
            f"{random_text(100 + n, n % 17)} {passages[n % 30]} {random_text(200 + n, n % 13)}",
        )
        for n in range(60)
    ]
    result = sorted(remove_repeated_spans(documents(spark, rows)).collect())
    assert [row["text"] for row in result[:30]] == [text for _, text in rows[:30]]
    for row, (_, text), passage in zip(result[30:], rows[30:], passages):
        ((start, stop),) = row["removed"]
        assert text[start:stop].strip() in passage
        assert len(text[start:stop].split()) > 51 - 2 * SpanRule().piece_words


@pytest.mark.parametrize("batch_size", ["1", "10000"])
def test_removes_passage_that_starts_and_ends_mid_sentence(spark, settings, batch_size):
    rng = random.Random(51)
    originals = [
        sentences(n, 20, 7 + n % 34).replace("e", "é😀") for n in range(1, 121)
    ]
    passages, copies = [], []
    for n, original in enumerate(originals):
        passages.append(original.split()[rng.randrange(1, 7) :][: 51 + n % 30])
        spaced = "".join(
            word + rng.choice([" ", "  ", "\u3000"]) for word in passages[-1]
        )
        copies.append(
            f"{random_text(n, n % 17)} {spaced}{random_text(200 + n, n % 13)}"
        )
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size})
    docs = documents(spark, enumerate(originals + copies))
    result = sorted(remove_repeated_spans(docs).collect())
    assert [row["text"] for row in result[:120]] == originals
    margin = SpanRule().piece_words - 1
    for row, copy, passage in zip(result[120:], copies, passages):
        removed_words = [
            word for start, stop in row["removed"] for word in copy[start:stop].split()
        ]
        assert len(removed_words) >= 40 and set(passage[margin:-margin]) <= set(
            removed_words
        ) <= set(passage)
        assert row["text"].split() == [
            word for word in copy.split() if word not in removed_words
        ]


def test_word_span_is_not_a_duplicate_of_its_own_sentences(spark):
    text = sentences(1, 200, 20)
    assert remove_repeated_spans(documents(spark, [(1, text)])).first()["text"] == text


def test_period_followed_by_markup_is_a_sentence_boundary(spark):
    passage = sentences(1, 3).replace(".", ".**")
    rows = [(1, f"First.** {passage} Own end"), (2, f"Second.** {passage} Other end")]
    result = sorted(remove_repeated_spans(documents(spark, rows)).collect())
    assert [row["text"] for row in result] == [rows[0][1], "Second.** Other end"]


def test_removes_repetitions_of_one_word_as_single_span(spark):
    (row,) = remove_repeated_spans(documents(spark, [(1, "again " * 20_000)])).collect()
    assert row["text"].split() == ["again"] and len(row["removed"]) == 1


def test_later_duplicates_in_sample_corpus_are_emptied(spark, corpus_dir, corpus):
    first_id_by_text = {
        text: doc_id for doc_id, text in sorted(corpus.items(), reverse=True)
    }
    duplicate_ids = {
        n
        for n, text in corpus.items()
        if first_id_by_text[text] != n and len(text) > 240
    }
    result = repeated_spans(spark, corpus_dir).collect()
    assert duplicate_ids and all(
        row["text"] == "" for row in result if row["doc_id"] in duplicate_ids
    )
    assert all(
        len(corpus[r["doc_id"]]) == len(r["text"]) + r["n_removed_chars"]
        for r in result
    )
    assert sum(row["n_removed_spans"] == 0 for row in result) > 0.7 * len(corpus)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []


def test_custom_output_name_preserves_existing_removed_column(spark):
    docs = documents(spark, [(1, "Short.", "mine")]).withColumnRenamed(
        "source", "removed"
    )
    assert remove_repeated_spans(docs, name="cuts").first() == (1, "Short.", "mine", [])
