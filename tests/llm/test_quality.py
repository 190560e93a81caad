import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tastesync.llm import sql
from tastesync.llm.quality import QualityRules, apply_quality_rules, text_statistics
from tastesync.llm.queries import quality_verdicts
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    assert_equals_sql,
    assert_no_python_udfs,
    documents,
    random_text,
    with_clashes,
)
from tests.support.compare import assert_rows


def plain_statistics(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_statistics_match_brute_force(spark):
    rng = random.Random(4)
    fragments = ["a ", "a ", "a ", "b\n", "\n", " \t", "#é😀| ", "\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(200)]
    texts += [
        None,
        "",
        "w " * 8,
        "w " * 9,
        f"{random_text(1, 30_000)} {random_text(1, 500)}",
    ]
    stats_df = documents(spark, enumerate(texts)).withColumn(
        "s", text_statistics(F.col("text"))
    )
    expected = ((n, *plain_statistics(text or "")) for n, text in enumerate(texts))
    assert_rows(stats_df.select("doc_id", "s.*"), expected)


def test_removes_boilerplate_per_host_and_rejects_mostly_boilerplate_documents(spark):
    footer = "Page {} - Accept Cookies!"
    terms = random_text(99, 100)
    rows = [
        *(
            (n, f"{random_text(n, 60)}\n{footer.format(n)}\n---\n{terms}", None)
            for n in range(4)
        ),
        (4, f"PAGE accept cookies\n{random_text(4, 18)}", None),
        *[(5, f"{terms}\n{random_text(5, 25)}", None)] * 2,
        (6, f"{terms}\n{random_text(6, 25)}", "elsewhere"),
        *((n, random_text(7, 30), "mirror") for n in range(7, 12)),
        (12, None, "mirror"),
        (None, "", "mirror"),
    ]
    docs = with_clashes(documents(spark, rows)).withColumn("quality", F.lit(0))
    result = apply_quality_rules(docs, rules=QualityRules(max_line_documents=3))
    assert_no_python_udfs(result)
    result = result.toArrow().sort_by("doc_id")
    assert_conflicting_columns_preserved(result)

    verdicts = result["quality"].to_pylist()
    assert [(v["kept"], v["base_failed"], v["n_removed_words"]) for v in verdicts] == [
        (True, False, 0),
        *[(True, False, 105)] * 3,
        (False, False, 3),
        *[(False, False, 100)] * 2,
        *[(True, False, 0)] * 6,
        *[(False, True, 0)] * 2,
    ]
    texts = result["text"].to_pylist()
    assert texts[:2] == [rows[0][1], f"{random_text(1, 60)}\n---"]
    assert texts[7:] == [text for _, text, _ in rows[7:]]


@pytest.mark.parametrize("n_copies", [10, 11, 1000])
def test_article_is_retained_regardless_of_near_duplicate_count(spark, n_copies):
    rows = [
        (n, f"{random_text(1, 40)}\n{random_text(2, 40)}\nviews {n}", "news")
        for n in range(n_copies)
    ]
    retained_df = apply_quality_rules(documents(spark, rows)).filter("quality.kept")
    assert_rows(retained_df.drop("quality"), rows if n_copies == 10 else rows[:1])


def test_template_verdict_is_same_for_small_and_hot_hosts(spark, tmp_path):
    template = random_text(5000, 100)
    quotation = random_text(5001, 100)
    footers = [template] * 11 + [quotation] * 10 + ["é" * 50] * 11 + ["é"] * 11
    rows = [
        (first_id + n, "\n".join([random_text(n, 25), *footers[n : n + 1]]), host)
        for first_id, size, host in [(0, 50, "small"), (1000, 3000, "hot")]
        for n in range(size)
    ]
    docs = documents(spark, rows).toArrow()
    for name in ("documents", "pages", "benchmark", "conversations"):
        pq.write_table(docs, tmp_path / f"{name}.parquet")
    result = quality_verdicts(spark, str(tmp_path))
    assert_rows(
        result.filter("n_removed_lines > 0 OR NOT kept").select(
            "doc_id", "kept", "n_removed_words"
        ),
        [
            *(
                (first_id + n, False, 100)
                for first_id in (0, 1000)
                for n in range(1, 11)
            ),
            *(
                (first_id + n, True, 1)
                for first_id in (0, 1000)
                for n in range(22, 43)
                if n != 32
            ),
        ],
    )
    assert_equals_sql(result, sql.QUALITY_VERDICTS, str(tmp_path))


def test_scales_to_text_with_many_lines(spark):
    text = random_text(1, 300_000).replace(" ", "\n")
    verdict = apply_quality_rules(documents(spark, [(1, text)])).first()["quality"]
    assert verdict["kept"] and verdict["n_words"] == 300_000


def test_sample_corpus_matches_reference_sql(spark, corpus_dir):
    assert_equals_sql(
        quality_verdicts(spark, corpus_dir), sql.QUALITY_VERDICTS, corpus_dir
    )


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []
