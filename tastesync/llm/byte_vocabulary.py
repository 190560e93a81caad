"""Parsers for the two byte-level BPE vocabulary file formats.

A ``tokenizers`` file is JSON with an explicit merge list. A ``tiktoken`` rank file has one line per
token: its Base64-encoded bytes and a rank that serves as both token id and merge priority.
"""

import base64
import json
from typing import NamedTuple

from tastesync.llm.byte_merges import MergeRules

# Tokenizer files store printable bytes as is and map the rest to consecutive code points starting
# at U+0100.
_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
]
_CODE_POINT_TO_BYTE = dict(
    enumerate((byte for byte in range(256) if byte not in _PRINTABLE_BYTES), 0x100)
)


class Vocabulary(NamedTuple):
    """BPE token ``ids``, their merge ``rules``, and ``added`` tokens that are never split."""

    ids: dict[bytes, int]
    rules: MergeRules
    added: dict[bytes, int]


def read_vocabulary(serialized: bytes) -> Vocabulary:
    """Parse either file format. Raise ``ValueError`` for other formats or unsupported models."""
    if serialized.lstrip().startswith(b"{"):
        return _parse_json_vocabulary(json.loads(serialized))
    lines = filter(None, map(bytes.split, serialized.splitlines()))
    try:
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    except ValueError as error:
        raise ValueError("this is neither a tokenizers file nor a rank file") from error
    return Vocabulary(ranks, MergeRules.from_ranks(ranks), {})


def _parse_json_vocabulary(config: dict) -> Vocabulary:
    _check_supported(config)
    model = config["model"]
    ids = {_token_bytes(token): token_id for token, token_id in model["vocab"].items()}
    merge_pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    rules = MergeRules(ids, [tuple(map(_token_bytes, pair)) for pair in merge_pairs])
    added_tokens = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    return Vocabulary(ids, rules, added_tokens)


def _token_bytes(token: str) -> bytes:
    return token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    )
    if not is_supported:
        raise ValueError(
            "only byte-level BPE without normalizer, prefix space or dropout is read"
        )
