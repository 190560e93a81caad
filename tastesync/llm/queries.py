"""Jobs that run the text operators on a directory of Parquet tables.

The directory contains ``documents``, ``pages``, ``benchmark``, ``labels``, ``conversations`` and
``embeddings``, each stored as ``NAME.parquet``.
"""

import logging
import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastesync.files import Folder
from tastesync.llm.byte_pairs import BytePairTokenizer
from tastesync.llm.chat import format_conversations
from tastesync.llm.decontamination import build_contamination_report
from tastesync.llm.expressions import null_to_empty
from tastesync.llm.licenses import scan_licenses
from tastesync.llm.pieces import SentencePieceTokenizer
from tastesync.llm.pii import pseudonymize
from tastesync.llm.quality import apply_quality_rules
from tastesync.llm.quantization import Codebooks, compress_vectors
from tastesync.llm.repair import repair_conversations
from tastesync.llm.simhash import near_duplicate_groups
from tastesync.llm.spans import remove_repeated_spans
from tastesync.llm.toxicity import train_toxicity_model
from tastesync.llm.warc import (
    pages_to_captures,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tastesync.operators.joins import lookup
from tastesync.scratch import new_scratch_path

logger = logging.getLogger(__name__)

SECRET_CONF_KEY = "spark.tastesync.pii.secret"
TOKENIZER_CONF_KEY = "spark.tastesync.tokenizer"
MERGE_ORDER_CONF_KEY = "spark.tastesync.tokenizer.mergeOrder"
BYTE_TOKENIZER_CONF_KEY = "spark.tastesync.byteTokenizer"

# The license report counts exact matches of these notices.
BASE_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")

_DEMO_SECRET = "public secret for trial runs"
_DEFAULT_MODELS = {
    TOKENIZER_CONF_KEY: "piece_bpe_32k.model",
    BYTE_TOKENIZER_CONF_KEY: "byte_bpe_50k.json",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the configured pseudonymization secret, or warn and return the public demo secret."""
    secret = spark.conf.get(SECRET_CONF_KEY, None)
    if not secret:
        logger.warning(
            "%s is not set: anybody can undo these pseudonyms", SECRET_CONF_KEY
        )
    return secret or _DEMO_SECRET


def require_secret(spark: SparkSession) -> None:
    """Exit if no pseudonymization secret is configured on the session."""
    if not spark.conf.get(SECRET_CONF_KEY, None):
        raise SystemExit(
            f"set {SECRET_CONF_KEY}: without it anybody could undo the pseudonyms"
        )


def load_tokenizer(
    spark: SparkSession, path: str | None = None
) -> SentencePieceTokenizer:
    """Load the model at ``path``, falling back to the session config and then TOKENIZER_DIR."""
    merge_order = spark.conf.get(MERGE_ORDER_CONF_KEY, "false").lower() == "true"
    return SentencePieceTokenizer(
        spark, path or _default_model_path(spark, TOKENIZER_CONF_KEY), merge_order
    )


def pii_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text, with the count and kinds of PII replaced."""
    docs = pseudonymize(
        read_table(spark, data_dir, "documents"), get_pseudonym_secret(spark)
    )
    return docs.select(
        "doc_id",
        "text",
        F.size("pii_kinds").cast("long").alias("n_replaced"),
        _listed(F.col("pii_kinds")).alias("kinds"),
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text with a loss mask."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, boilerplate and quality filter result."""
    docs = apply_quality_rules(read_table(spark, data_dir, "documents"))
    return docs.select("doc_id", "quality.*")


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to deduplicated WARC files, then read them back and return the records."""
    archive_dir = out_dir or new_scratch_path(spark, "archives")
    write_archives(
        pages_to_captures(read_table(spark, data_dir, "pages"), datetime.now(UTC)),
        archive_dir,
    )
    records = resolve_revisits(read_archives(spark, archive_dir, payloads=False))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, best match score and base notice positions."""
    matches = F.col("licenses.found")
    base_matches = F.filter(
        matches, lambda m: m["notice"].isin(*BASE_NOTICES) & (m["edits"] == 0)
    )
    spans = F.transform(
        matches, lambda m: F.concat_ws(":", m["label"], m["start"], m["stop"])
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "licenses.n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["word"]).alias("first_word"),
        F.array_max(base_matches["word"]).alias("last_word"),
        _listed(base_matches["label"]).alias("base_labels"),
        _listed(matches["label"]).alias("labels"),
        F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
        F.array_join(spans, ",").alias("spans"),
    )


def piece_ids(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to the text."""
    encoded = load_tokenizer(spark, model).encode_checked("text").alias("encoded")
    docs = read_table(spark, data_dir, "documents").select("doc_id", encoded)
    n_tokens = F.size("encoded.ids").cast("long").alias("n_tokens")
    return docs.select("doc_id", "encoded.ids", n_tokens, "encoded.round_trip")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contaminated word count and a summary of matched benchmark items."""
    report = build_contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen spans from each document and count the removed spans and chars."""
    docs = read_table(spark, data_dir, "documents")
    docs_with_length = docs.select(
        "doc_id", "text", F.length(null_to_empty("text")).alias("length")
    )
    return remove_repeated_spans(docs_with_length).select(
        "doc_id",
        "text",
        F.size("removed").cast("long").alias("n_removed_spans"),
        (F.col("length") - F.length(null_to_empty("text")))
        .cast("long")
        .alias("n_removed_chars"),
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document's toxicity with a model trained without the 25% holdout's labels."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's hex code, error and per-label error, plus the codebook digest."""
    embeddings = read_table(spark, data_dir, "embeddings")
    # Wrap the label in a struct to make the join key null-safe.
    labelled_df = embeddings.select(
        "vec_id", "embedding", F.struct("label").alias("group")
    )
    codes_df, codebooks = compress_vectors(labelled_df)
    label_errors = codes_df.groupBy("group").agg(F.sum("error").alias("label_error"))
    return lookup(codes_df, label_errors, ["group"]).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def compressed_vectors(
    spark: SparkSession, data_dir: str, codebooks: str | None = None
) -> DataFrame:
    """Quantize the embeddings. The first run with any vectors saves its codebooks for reuse."""
    embeddings = read_table(spark, data_dir, "embeddings")
    codebooks_dir = codebooks or new_scratch_path(spark, "codebooks")
    if Folder(spark, codebooks_dir).exists():
        return Codebooks.load(spark, codebooks_dir).encode(embeddings)
    codes_df, trained_codebooks = compress_vectors(embeddings)
    if trained_codebooks.entries.size:
        trained_codebooks.save(spark, codebooks_dir)
        logger.info("wrote %s", codebooks_dir)
    return codes_df


def byte_pair_ids(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token ids."""
    tokenizer = BytePairTokenizer(
        spark, model or _default_model_path(spark, BYTE_TOKENIZER_CONF_KEY)
    )
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", tokenizer.encode("text").alias("ids"))


def byte_pair_digests(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    tokenizer = BytePairTokenizer(
        spark, model or _default_model_path(spark, BYTE_TOKENIZER_CONF_KEY)
    )
    docs = read_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", tokenizer.encode_packed("text").alias("tokens")
    ).select(
        "doc_id",
        (F.length("tokens.packed") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens.packed", 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation repaired so roles alternate, with its fault counts and edits."""
    return repair_conversations(read_table(spark, data_dir, "conversations"))


def _default_model_path(spark: SparkSession, conf_key: str) -> str:
    if path := spark.conf.get(conf_key, None):
        return path
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"name the tokenizer's file in {conf_key}")
    return f"file://{os.environ['TOKENIZER_DIR']}/{_DEFAULT_MODELS[conf_key]}"


def _listed(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
