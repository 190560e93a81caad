import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from tastesync.llm.queries import MERGE_ORDER_CONF_KEY
from tastesync.scratch import materialize
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    table,
    with_clashes,
)
from tests.support.compare import assert_rows

# Synthetic email address.
EMAIL_ADDRESS = "ann.lee@mail.example.org"


@pytest.fixture
def folder(spark, tmp_path):
    benchmark = table(spark, "item_id long, text string", [(1, random_text(100, 15))])
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder, model_path):
    rows = [
        *((n, f"{random_text(n, 40)}\nAccept cookies", "shop") for n in range(12)),
        (20, "too short", None),
        (21, None, None),
        (22, "again and " * 30, None),
        (30, random_text(3, 40), "mirror"),
        *[(31, random_text(31, 30_000), None)] * 2,
        (None, random_text(31, 30_000) + " more", None),
        (40, f"{random_text(40, 30)} {random_text(100, 12)}", None),
        (50, f"{random_text(50, 30)} {EMAIL_ADDRESS}", None),
    ]
    docs = with_clashes(documents(spark, rows)).withColumns(
        {
            "n_chars": F.length("text").cast("long"),
            "quality": F.lit(1),
            "pii_kinds": F.lit(2),
        }
    )
    input_dtypes, stage_outputs = docs.dtypes, []
    *filters, (_, encode) = corpus_pipeline.STAGES
    for _, stage in filters:
        docs = materialize(stage(spark, docs, folder))
        assert docs.dtypes == input_dtypes
        stage_outputs.append(docs.toArrow().sort_by("doc_id"))
    assert [output["doc_id"].to_pylist()[12:] for output in stage_outputs] == [
        [30, 31, 31, 40, 50, None],
        [31, 40, 50],
        [31, 50],
        [31, 50],
    ]

    assert_conflicting_columns_preserved(stage_outputs[-1])
    texts = stage_outputs[-1]["text"].to_pylist()
    assert texts[:12] == [rows[0][1], *(random_text(n, 40) for n in range(1, 12))]
    assert EMAIL_ADDRESS not in texts[-1] and texts[-1].endswith(".org")
    assert stage_outputs[-1]["n_chars"].to_pylist() == [len(text) for text in texts]
    ids = encode(spark, docs, folder).toArrow().sort_by("doc_id")["ids"].to_pylist()
    assert (
        sentencepiece.SentencePieceProcessor(model_file=model_path).decode(ids) == texts
    )


def test_keeps_one_copy_of_article_with_many_near_duplicates(spark, folder):
    rows = [
        (size + n, f"{random_text(size, 60)}\nviews {n}", "news")
        for size in (11, 1000)
        for n in range(size)
    ]
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    assert sorted(
        row.doc_id for row in corpus_pipeline.run(spark, folder).collect()
    ) == [11, 1000]


def test_downstream_stages_handle_null_and_empty_texts(spark, folder):
    docs = documents(
        spark, rows := [(1, None, None), (2, "", None), (None, None, None)]
    )
    assert_rows(corpus_pipeline.deduplicate(spark, docs, folder), rows[:1])
    assert_rows(corpus_pipeline.decontaminate(spark, docs, folder), rows)
    assert_rows(corpus_pipeline.protect_personal_data(spark, docs, folder), rows)


def test_round_trip_failures_are_flagged_and_retained(
    spark, settings, folder, model_path
):
    settings({MERGE_ORDER_CONF_KEY: "true"})
    # Synthetic data: the second text contains SentencePiece's whitespace marker (U+2581).
    texts = ["plain words", "marked\u2581words", "", None]
    result = sorted(
        corpus_pipeline.tokenize(
            spark, documents(spark, enumerate(texts)), folder
        ).collect()
    )
    assert [row["round_trip"] for row in result] == [True, False, True, True]
    reference_tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_path)
    assert [row["ids"] for row in result] == reference_tokenizer.encode(
        [text or "" for text in texts]
    )
    assert all(row["n_tokens"] == len(row["ids"]) for row in result)


def test_empty_corpus_returns_empty_result(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert (
        result.columns == ["doc_id", "ids", "n_tokens", "round_trip"]
        and result.collect() == []
    )
