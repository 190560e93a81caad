import base64
import hashlib
import os
import random
import struct
from itertools import pairwise, product
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tastesync.llm import queries
from tastesync.llm.byte_merges import MergeRules
from tastesync.llm.byte_pairs import BytePairCodec, BytePairTokenizer
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    table,
    with_clashes,
)
from tests.support.compare import assert_rows

# Synthetic fragments that, when concatenated, cover every kind of word boundary.
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　​",
    *(
        "'",
        "'s",
        "'S",
        "'t",
        "'re",
        "'r",
        "'ve",
        "'ll",
        "'l",
        "'d",
        "'m",
        "s",
        "e",
        "l",
    ),
    *("the", "aaa", "é", "é", "中文", "😀", "12", "½", "Ⅻ", "...", "-", "\0", "�"),
    *("<|endoftext|>", "<|endof", "text|>", "՘", "\U00011de0"),
]

# GPT-2's pre-tokenization regex.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def path():
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def codec(path):
    return BytePairCodec(Path(path).read_bytes())


def library_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def reference_bpe_merge(word, merges):
    symbols = [bytes([byte]) for byte in word]
    while candidates := [
        (merges.index(p), pos) for pos, p in enumerate(pairwise(symbols)) if p in merges
    ]:
        pos = min(candidates)[1]
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return symbols


@pytest.mark.parametrize("seed", range(20))
def test_trie_matches_reference_bpe_for_all_short_words(seed):
    rng = random.Random(seed)
    tokens = [bytes([byte]) for byte in range(256)]
    merges = []
    while len(merges) < 14:
        pair = tuple(rng.choices([b"a", b"b", *tokens[256:]], k=2))
        if len(merged := b"".join(pair)) < 7 and merged not in tokens:
            tokens.append(merged)
            merges.append(pair)
    words = [
        bytes(letters) for n in range(1, 10) for letters in product(b"ab", repeat=n)
    ]
    rules = MergeRules({token: n for n, token in enumerate(tokens)}, merges)
    encoded = dict(rules.encode_all(rng.sample(words, len(words))))
    assert {word: [tokens[n] for n in ids] for word, ids in encoded.items()} == {
        word: reference_bpe_merge(word, merges) for word in words
    }


def test_shared_prefix_is_encoded_once(monkeypatch):
    rules = MergeRules({bytes([byte]): byte for byte in range(256)}, [])
    calls = []
    monkeypatch.setattr(
        rules, "_last_token", lambda _, byte: calls.append(byte) or byte
    )
    words = [b"interest", b"internal", b"inter", b"internet", b"in", b"out"]
    assert len(list(rules.encode_all(words))) == len(words)
    assert len(calls) == len(
        {word[: n + 1] for word in words for n in range(len(word))}
    )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_arbitrary_text_matches_huggingface_ids(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == library_ids(library, texts)
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_corpus_digests_match_huggingface(spark, corpus_dir, corpus, library):
    expected = [
        (
            doc_id,
            len(ids),
            hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            hashlib.sha256(
                library.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )
        for doc_id, ids in zip(corpus, library_ids(library, corpus.values()))
    ]
    assert_rows(queries.byte_pair_digests(spark, corpus_dir), expected)


def test_edge_case_rows_round_trip_without_truncation(spark, path, library):
    rng = random.Random(1)
    long_word = "".join(rng.choices("abcdefg", k=200_000))
    texts = [
        None,
        "",
        " ",
        "same",
        "same",
        long_word,
        "".join(rng.choices(TEXT_FRAGMENTS, k=800_000)),
    ]
    docs_df = with_clashes(
        documents(spark, [(n or None, t, None) for n, t in enumerate(texts)])
    )
    tokenizer = BytePairTokenizer(spark, path)
    encoded_df = docs_df.withColumn("ids", tokenizer.encode("text"))
    result = (
        encoded_df.withColumn("text", tokenizer.decode("ids"))
        .orderBy("doc_id")
        .toArrow()
    )
    assert result["ids"].to_pylist() == library_ids(library, texts)
    assert result["text"].to_pylist() == [text or "" for text in texts]
    assert_conflicting_columns_preserved(result)
    assert documents(spark, []).select(tokenizer.encode_packed("text")).collect() == []


def test_decoding_partial_utf8_sequences_matches_huggingface(spark, path, library):
    rng = random.Random(2)
    id_lists = [rng.choices([*range(256), 50256], k=12) for _ in range(300)]
    ids_df = table(
        spark,
        "ids array<int>",
        [(ids,) for ids in [*id_lists, None, [None], [-1], [50257]]],
    )
    decoded_df = ids_df.select(BytePairTokenizer(spark, path).decode(F.col("ids")))
    expected = [(library.decode(ids, skip_special_tokens=False),) for ids in id_lists]
    assert_rows(decoded_df, expected + [(None,)] * 4)


def test_rejects_unsupported_tokenizers(spark):
    with pytest.raises(ValueError, match="only byte-level"):
        BytePairTokenizer(spark, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    with pytest.raises(ValueError, match="earlier ones"):
        MergeRules({}, [(b"ab", b"c"), (b"a", b"b")])


@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
def test_rank_files_match_tiktoken_ids(spark, corpus, name):
    rank_file = Path(os.environ["TOKENIZER_DIR"], f"{name}.tiktoken")
    special_tokens = {"<|endoftext|>": 50300}
    lines = map(bytes.split, rank_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        name,
        pat_str=PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )

    # Cover the whole vocabulary by concatenating all tokens in random order.
    rng = random.Random(3)
    vocab_text = b"".join(rng.sample(list(ranks), len(ranks))).decode(errors="ignore")
    texts = [
        *corpus.values(),
        vocab_text,
        "".join(rng.choices(TEXT_FRAGMENTS, k=20_000)),
        "",
    ]
    tokenizer = BytePairTokenizer(spark, str(rank_file), special_tokens)
    docs_df = documents(spark, [(n, text, None) for n, text in enumerate(texts)])
    encoded_df = docs_df.withColumn("ids", tokenizer.encode("text"))
    result = (
        encoded_df.withColumn("text", tokenizer.decode("ids"))
        .toArrow()
        .sort_by("doc_id")
    )
    assert result["ids"].to_pylist() == reference.encode_batch(
        texts, allowed_special="all"
    )
    assert result["text"].to_pylist() == texts


def test_rejects_invalid_ranks_and_conflicting_special_tokens(path, model_path):
    with pytest.raises(ValueError, match="not made of two"):
        MergeRules.from_ranks(
            {bytes([byte]): byte for byte in range(256)} | {b"abc": 256}
        )
    with pytest.raises(ValueError, match="every byte"):
        MergeRules.from_ranks({b"a": 0})
    with pytest.raises(ValueError, match="neither"):
        BytePairCodec(Path(model_path).read_bytes())
    with pytest.raises(ValueError, match="no other token"):
        BytePairCodec(Path(path).read_bytes(), {"<|pad|>": 7})
