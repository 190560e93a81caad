import random
from pathlib import Path

import pytest
import sentencepiece

from tastesync.llm.pieces import SentencePieceTokenizer
from tastesync.llm.queries import MERGE_ORDER_CONF_KEY, piece_ids
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    table,
    with_clashes,
)
from tests.support.compare import assert_rows


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    fragments = [
        *"aeinst -=.\n\t01",
        "  ",
        "the",
        "ing",
        "Üß",
        "漢字",
        "😀",
        "\U000e0041",
        "\0",
        "<s>",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(500)
    ]
    repeated_chars = [character * size for character in " -a" for size in range(1, 40)]
    return [*random_texts, *repeated_chars, None, "", "a" * 50_000, "word " * 500_000]


def encoded(spark, tokenizer, texts):
    docs_df = with_clashes(documents(spark, enumerate(texts)))
    docs_df = docs_df.withColumn("ids", tokenizer.encode("text"))
    result = (
        docs_df.withColumn("decoded", tokenizer.decode("ids"))
        .toArrow()
        .sort_by("doc_id")
    )
    assert_conflicting_columns_preserved(result)
    return result["ids"].to_pylist(), result["decoded"].to_pylist()


def test_viterbi_finds_highest_scoring_segmentation(spark, model_path):
    reference = sentencepiece.SentencePieceProcessor(model_file=model_path)

    def iter_segmentation_scores(suffix):
        if not suffix:
            yield 0
        for size in range(1, len(suffix) + 1):
            if piece_id := reference.piece_to_id(suffix[:size]):
                yield from (
                    reference.get_score(piece_id) + score
                    for score in iter_segmentation_scores(suffix[size:])
                )

    rng = random.Random(3)
    texts = ["".join(rng.choices([*"aeinst ", "the", "ing"], k=7)) for _ in range(300)]
    ids, decoded = encoded(spark, SentencePieceTokenizer(spark, model_path), texts)
    best_scores = [
        max(iter_segmentation_scores(reference.normalize(text))) for text in texts
    ]
    assert [sum(map(reference.get_score, row)) for row in ids] == best_scores
    assert decoded == texts and ids != reference.encode(texts)


def test_viterbi_encoding_round_trips(spark, model_path, texts):
    _, decoded = encoded(spark, SentencePieceTokenizer(spark, model_path), texts)
    assert decoded == [text or "" for text in texts]


def test_merge_order_encoding_matches_sentencepiece_and_round_trips(
    spark, model_path, texts
):
    ids, decoded = encoded(
        spark, SentencePieceTokenizer(spark, model_path, merge_order=True), texts
    )
    non_null_texts = [text or "" for text in texts]
    assert ids == sentencepiece.SentencePieceProcessor(model_file=model_path).encode(
        non_null_texts
    )
    assert decoded == non_null_texts


def test_unigram_model_without_byte_fallback_matches_sentencepiece(
    spark, tmp_path, texts
):
    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, piece_type=1):
        score = b"\x15" + random.Random(text).randbytes(3) + b"\xc0"
        return encode_field(
            1, encode_field(1, text.encode()) + score + bytes([0x18, piece_type])
        )

    # A synthetic vocabulary with arbitrary scores, serialized as a SentencePiece model protobuf.
    vocabulary = [
        *"▁aeinsthg",
        "▁t",
        "th",
        "the",
        "he",
        "in",
        "ing",
        "ng",
        "aa",
        "aaa",
        "st",
        "▁a",
    ]
    model = (
        encode_piece("<unk>", 2)
        + b"".join(map(encode_piece, vocabulary))
        + encode_field(2, b"\x18\x01")
    )
    Path(path := tmp_path / "unigram.model").write_bytes(model)
    reference = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids, decoded = encoded(spark, SentencePieceTokenizer(spark, str(path)), texts[:500])
    for text, actual, expected in zip(texts, ids, reference.encode(texts[:500])):
        # Pieces within a run of one repeated letter score the same in any order.
        assert actual == expected or (
            "aaa" in text and sorted(actual) == sorted(expected)
        )
    assert [text.strip() for text in decoded] == [
        reference.decode(row).strip() for row in ids
    ]


def test_decode_handles_null_special_and_invalid_ids(spark, model_path):
    tokenizer = SentencePieceTokenizer(spark, model_path)
    hello_ids = sentencepiece.SentencePieceProcessor(model_file=model_path).encode(
        "hello"
    )
    id_lists = [None, [], [1, *hello_ids, 2], [32_000], [-1], [None], [3 + 0xFF]]
    ids_df = table(spark, "n long, ids array<int>", enumerate(id_lists))
    expected = [None, "", "hello", None, None, None, "�"]
    assert_rows(ids_df.select("n", tokenizer.decode("ids")), enumerate(expected))
    assert documents(spark, []).select(tokenizer.encode("text")).collect() == []


def test_sample_corpus_matches_sentencepiece(
    spark, settings, corpus_dir, corpus, model_path
):
    settings({MERGE_ORDER_CONF_KEY: "true"})
    reference = sentencepiece.SentencePieceProcessor(model_file=model_path)
    expected = zip(corpus, reference.encode(list(corpus.values())))
    assert_rows(
        piece_ids(spark, corpus_dir),
        ((doc_id, ids, len(ids), True) for doc_id, ids in expected),
    )
