"""Convert raw documents to token ids: filter, deduplicate, decontaminate, pseudonymize, encode.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input directory.
All stages except the last preserve the input columns. Null and empty texts fail the quality
rules, duplicate rows are removed, and empty input produces empty output at every stage. No stage
truncates long texts or depends on row order.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastesync.llm.decontamination import drop_contaminated
from tastesync.llm.documents import unique_column_name
from tastesync.llm.pii import pseudonymize
from tastesync.llm.quality import apply_quality_rules
from tastesync.llm.queries import (
    get_pseudonym_secret,
    load_tokenizer,
    read_table,
    require_secret,
)
from tastesync.llm.simhash import drop_near_duplicates
from tastesync.scratch import materialize
from tastesync.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines and drop documents that are short, repetitive or lose too much text."""
    quality_col = unique_column_name(docs, "quality")
    evaluated_df = apply_quality_rules(docs, name=quality_col)
    return _refresh_n_chars(
        evaluated_df.filter(F.col(quality_col)["kept"]).drop(quality_col)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each group of near duplicates.

    Ties are broken by text hash, then by the other columns. Null and empty texts form one group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with a benchmark item. Texts with no words never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def protect_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms. No rows are dropped, and null texts stay null."""
    pii_kinds_col = unique_column_name(docs, "pii_kinds")
    return _refresh_n_chars(
        pseudonymize(docs, get_pseudonym_secret(spark), name=pii_kinds_col).drop(
            pii_kinds_col
        )
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if the ids decode to the original text. A null or empty text has no ids.
    """
    encoded = load_tokenizer(spark).encode_checked("text").alias("encoded")
    encoded_df = docs.select("doc_id", encoded)
    n_tokens = F.size("encoded.ids").cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", "encoded.ids", n_tokens, "encoded.round_trip")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_pseudonyms", protect_personal_data),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the text if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    require_secret(session := build_session())
    run(session, arguments.data_dir).write.parquet(arguments.output)
