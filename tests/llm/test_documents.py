from pyspark.sql import functions as F

from tastesync.llm import documents
from tastesync.llm.documents import choose_document_key, split_by_keys


def test_split_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, unmatched_df = split_by_keys(
        spark.range(30_000), F.col("id"), spark.range(0, 30_000, 10)
    )
    candidate_ids, unmatched_ids = (
        {row.id for row in df.collect()} for df in (candidates_df, unmatched_df)
    )
    assert candidate_ids >= set(range(0, 30_000, 10)) and len(candidate_ids) < 4500
    assert sorted([*candidate_ids, *unmatched_ids]) == list(range(30_000))


def test_filter_at_max_size_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(documents, "_MAX_BITMAPS", 1)
    _, unmatched_df = split_by_keys(
        spark.range(90_000), F.col("id"), spark.range(80_000)
    )
    assert unmatched_df.agg(F.min("id")).first()[0] >= 80_000


def test_key_includes_text_hash_only_when_ids_are_duplicated(spark):
    def collect_keys(*ids):
        rows = [(doc_id, f"text {n}") for n, doc_id in enumerate(ids)]
        docs_df = spark.createDataFrame(rows, "doc_id long, text string")
        return {
            key for (key,) in docs_df.select(choose_document_key(docs_df)).collect()
        }

    assert collect_keys(1, 2, None) == {(False, 1, 0), (False, 2, 0), (True, None, 0)}
    assert len(collect_keys(1, 1, 2)) == len(collect_keys(1, None, None)) == 3
