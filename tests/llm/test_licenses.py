import random
import re
from itertools import combinations_with_replacement, product

from tastesync.llm.licenses import LICENSE_NOTICES, scan_licenses
from tastesync.llm.queries import BASE_NOTICES, license_notices
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    with_clashes,
)
from tests.support.compare import assert_rows

# Words that must match exactly, because editing them would identify a different license.
LICENSE_IDENTIFIER_PATTERN = re.compile(r"\b(?:\d|mit|bsd|cc0?|by|sa|nd|nc|all)\b")


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[-1] + 1))
    return row[-1]


def reference_scan(text):
    """Match every notice against every word span, resolving overlaps by lowest edit distance."""
    words = list(re.finditer(r"\S+", text))
    candidates = []
    matches = []
    for (first, last), notice in product(
        combinations_with_replacement(words, 2), LICENSE_NOTICES
    ):
        span_text = text[first.start() : last.end()]
        max_edits = len(notice) // 10
        has_identifiers = set(LICENSE_IDENTIFIER_PATTERN.findall(notice)) <= set(
            span_text.split()
        )
        if has_identifiers and abs(len(span_text) - len(notice)) <= max_edits:
            if (edits := edit_distance(span_text, notice)) <= max_edits:
                candidates.append((edits, first.start(), last.end(), notice))
    for edits, start, stop, notice in sorted(candidates):
        if not edits or all(stop <= other[0] or other[1] <= start for other in matches):
            matches.append((start, stop, edits, LICENSE_NOTICES[notice]))
    return sorted(matches)


def scan(spark, texts):
    result = scan_licenses(with_clashes(documents(spark, enumerate(texts)))).toArrow()
    assert_conflicting_columns_preserved(result)
    return result.sort_by("doc_id")["licenses"].to_pylist()


def test_reports_notices_with_spans_and_edit_distances(spark):
    # The misspellings are intentional.
    cases = {
        "Héllo 😀, released UNDER the\nMIT-License.": [
            ("mit", "UNDER the\nMIT-License", 0)
        ],
        "Apache Licence, Verson 2.0": [("apache-2", "Apache Licence, Verson 2", 2)],
        "cc by nc cc by nc": [("cc-by-nc", "cc by nc", 0)] * 2,
        "GNU Lesser General Public License": [
            ("lgpl", "GNU Lesser General Public License", 0)
        ],
        f"{random_text(1, 50_000)} Mozila Public License": [
            ("mpl", "Mozila Public License", 1)
        ],
        "Apache License, Version 1.1; acc by nc; under the bsd license": [],
        "Released under the MPL license, under the site license, under the main license": [],
        "": [],
        None: [],
    }
    for (text, expected), result in zip(cases.items(), scan(spark, cases)):
        actual = [
            (m["label"], text[m["start"] : m["stop"]], m["edits"])
            for m in result["found"]
        ]
        assert actual == expected


def test_seed_filter_finds_every_notice_within_max_edits(spark):
    rng = random.Random(6)
    notices = [
        notice for notice in LICENSE_NOTICES if not re.search(r"\d", notice)
    ] * 40
    texts = []
    for notice in notices:
        mutated = notice
        for _ in range(len(notice) // 10):
            masked = LICENSE_IDENTIFIER_PATTERN.sub(
                lambda match: " " * len(match[0]), mutated
            )
            pos = rng.choice(
                [n for n, character in enumerate(masked) if character != " "]
            )
            mutated = (
                mutated[:pos]
                + rng.choice(["", "q", mutated[pos] + "q"])
                + mutated[pos + 1 :]
            )
        texts.append(
            f"{random_text(1, rng.randrange(3))} {mutated} {random_text(2, rng.randrange(3))}"
        )
    for notice, text, result in zip(notices, texts, scan(spark, texts)):
        assert [match["notice"] for match in result["found"]] == [notice], text


def test_labels_and_spans_match_reference_scan(spark):
    rng, texts = random.Random(9), []
    for notice in [*LICENSE_NOTICES] * 20:
        for _ in range(rng.randrange(len(notice) // 10 + 3)):
            pos = rng.randrange(len(notice))
            notice = (
                notice[:pos]
                + rng.choice(["", "s", " ", notice[pos] + "l"])
                + notice[pos + 1 :]
            )
        texts.append(" ".join(f"a {notice} {rng.choice(['', 's', '2'])}".split()))
    for text, result in zip(texts, scan(spark, texts)):
        actual = [
            (m["start"], m["stop"], m["edits"], m["label"]) for m in result["found"]
        ]
        assert actual == reference_scan(text), text


def test_custom_output_name_preserves_existing_licenses_column(spark):
    docs_df = documents(spark, [(1, "cc by nc", "mine")]).withColumnRenamed(
        "source", "licenses"
    )
    result = scan_licenses(docs_df, name="scan").first()
    assert (result["licenses"], result["scan"]["n_words"]) == ("mine", 3)


def test_base_notice_counts_match_brute_force(spark, tmp_path, corpus):
    edge_cases = [
        (-1, None),
        (-2, "_CC_by_NC é under the mit license under the mit licenses"),
    ]
    rows = [
        *corpus.items(),
        *edge_cases,
        *[(None, "apache license version 2 cc by ncé")] * 2,
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    def build_expected_row(doc_id, text):
        lowered = (text or "").encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        labels_by_pos = {
            n: LICENSE_NOTICES[notice]
            for notice in BASE_NOTICES
            for n in range(len(words))
            if words[n : n + len(notice.split())] == notice.split()
        }
        bounds = min(labels_by_pos, default=None), max(labels_by_pos, default=None)
        return (
            doc_id,
            len(words),
            len(labels_by_pos),
            *bounds,
            ",".join(sorted(set(labels_by_pos.values()))),
        )

    report_df = license_notices(spark, str(tmp_path))
    assert_rows(
        report_df.select(report_df.columns[:6]),
        (build_expected_row(*row) for row in rows),
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
