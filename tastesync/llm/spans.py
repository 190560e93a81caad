"""Passage-level corpus deduplication using sliding windows of sentences and words."""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastesync.llm.batches import sanitize_utf8
from tastesync.llm.documents import (
    choose_document_key,
    unique_column_name,
    with_findings,
)

# A sentence ends at a line break or terminal punctuation, and includes any trailing quotes,
# markup and whitespace.
_SENTENCE_END = re.compile(r"[.!?…][^\w\s.!?…。！？]*+\s+|[。！？\n]\s*")
_WORD = re.compile(r"\S+")
# Indexed by code point. U+3000 is the last whitespace, so higher values clip to the entry after it.
_IS_SPACE = np.array([chr(point).isspace() for point in range(0x3002)])

# These rows dominate the shuffle, so they are laid out to compress well: ``place`` encodes a range
# as ``stop * stop + start``, which has few significant bytes, and the varying fields are adjacent.
_SPAN_SCHEMA = "high long, low long, place long, doc_id long, content long"
_RANGES_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
_CUT_RESULT_TYPE = pa.struct([("text", pa.string()), ("removed", _RANGES_TYPE)])


@dataclass(frozen=True)
class SpanRule:
    """Length thresholds that distinguish duplicate spans from coincidental matches.

    A span needs at least ``sentences`` sentences and ``min_bytes`` bytes, or ``ample_bytes`` bytes
    regardless of sentence count. The default byte thresholds are roughly 20 and 40 words.

    Text with no sentence boundary for more than ``max_words`` words, such as a transcript, is
    split into chunks of at most ``piece_words`` words, each treated as a sentence.

    A duplicate passage of at least ``passage_words`` words is detected regardless of sentence
    boundaries, leaving fewer than ``piece_words`` of its words at either end.
    """

    sentences: int = 3
    min_bytes: int = 120
    ample_bytes: int = 240
    max_words: int = 40
    piece_words: int = 12
    passage_words: int = 51

    def __post_init__(self):
        if min(self.sentences, self.min_bytes, self.ample_bytes) < 1:
            raise ValueError("a span cannot be empty")
        if not 1 <= self.piece_words <= self.max_words:
            raise ValueError("a piece has from 1 to max_words words")
        if self.passage_words < 2 * self.piece_words:
            raise ValueError("a passage has room for two pieces at least")


def remove_repeated_spans(
    docs: DataFrame, rule: SpanRule = SpanRule(), name: str = "removed"
) -> DataFrame:
    """Remove duplicate sentence and word spans from ``text``, keeping the first occurrence.

    Spans are compared by 128-bit hash after normalizing whitespace. Occurrences are ordered by
    ``doc_id``, then position, so duplicates within a document are also removed. Different texts
    that share an id are ordered by content hash. The added column ``name`` lists the removed
    ``(start, stop)`` character ranges of the original text. No rows are dropped, but a later
    copy of a text becomes empty.

    Null ids sort last. Rows with the same id and text count as one document and are not
    deduplicated against each other. Null and empty texts and all other columns pass through
    unchanged. Empty input produces empty output.
    """
    key = choose_document_key(docs)
    keyed_docs = docs.select(key.alias("key"), sanitize_utf8("text").alias("text"))
    spans = keyed_docs.select("key.doc_id", "key.content", "text").mapInArrow(
        partial(_hash_spans, rule=rule), _SPAN_SCHEMA
    )

    sort_keys = (F.asc_nulls_last("doc_id"), "content", "place")
    occurrence = F.rank().over(Window.partitionBy("high", "low").orderBy(*sort_keys))
    duplicates = (
        spans.withColumn("occurrence", occurrence)
        .filter(F.isnull("low") | (F.col("occurrence") > 1))
        .groupBy("doc_id", "content")
        .agg(F.collect_set("place").alias("spans"))
        .select(
            F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "content").alias(
                "key"
            ),
            "spans",
        )
    )

    temp_name = unique_column_name(docs, "repeats")
    temp_col = F.col(temp_name)
    remove_udf = F.arrow_udf(
        _remove_spans_batch, "text string, removed array<struct<start: int, stop: int>>"
    )
    return (
        with_findings(docs, key, duplicates, temp_name)
        .withColumn(
            temp_name,
            remove_udf(
                F.when(temp_col.isNotNull(), sanitize_utf8("text")), temp_col["spans"]
            ),
        )
        .withColumns(
            {"text": F.coalesce(temp_col["text"], "text"), name: temp_col["removed"]}
        )
        .drop(temp_name)
    )


def _sentences(text: str, rule: SpanRule) -> Iterator[tuple[int, bytes]]:
    """Yield each sentence's start offset and its whitespace-normalized UTF-8 bytes."""
    text_start = len(text) - len(text.lstrip())
    ends = (match.end() for match in _SENTENCE_END.finditer(text, text_start))
    for start, stop in pairwise(dict.fromkeys([text_start, *ends, len(text)])):
        words = text[start:stop].split()
        if len(words) <= rule.max_words:
            yield start, " ".join(words).encode()
            continue
        word_starts = [word.start() for word in _WORD.finditer(text, start, stop)]
        for begin, end in pairwise(_piece_borders(words, rule.piece_words)):
            yield word_starts[begin], " ".join(words[begin:end]).encode()


def _piece_borders(words: list[str], width: int) -> list[int]:
    return list(dict.fromkeys([0, *_breaks(words, width).tolist(), len(words)]))


def _breaks(words: list[str], width: int) -> np.ndarray:
    """Return the index of each window's minimum-hash word (winnowing; Schleimer et al., 2003).

    Breakpoints depend only on nearby words, so a passage splits the same way wherever it appears.
    """
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, words)), np.uint64
    )
    min_indices = sliding_window_view(hashes, width).argmin(axis=1)
    return np.bincount(min_indices + np.arange(len(min_indices))).nonzero()[0]


def _extract_spans(text: str, rule: SpanRule) -> tuple[np.ndarray, bytes]:
    """Return the character ranges and hashes of all sentence and word spans, sorted by start."""
    ranges, hashes = zip(_sentence_spans(text, rule), _word_spans(text, rule))
    ranges = np.concatenate(ranges)
    hashes = np.frombuffer(b"".join(hashes), "V16")
    order = ranges[:, 0].argsort(kind="stable")
    return ranges[order], hashes[order].tobytes()


def _word_spans(text: str, rule: SpanRule) -> tuple[np.ndarray, bytes]:
    """Return the character ranges and hashes of the word n-grams starting at each breakpoint.

    N-grams may cross sentence boundaries. Every passage has a breakpoint within its first
    ``piece_words`` words, and the n-gram length is the longest guaranteed to end in the passage.
    """
    words = text.split()
    if len(words) < rule.passage_words:
        return np.empty((0, 2), np.int32), b""
    ngram_size = rule.passage_words - rule.piece_words + 1
    word_ranges = _breaks(words[: len(words) - ngram_size + 1], rule.piece_words)[
        :, None
    ] + [0, ngram_size]

    is_space = _IS_SPACE.take(
        np.frombuffer(f" {text}".encode("utf-32-le"), "<u4"), mode="clip"
    )
    boundaries = np.append((is_space[:-1] & ~is_space[1:]).nonzero()[0], len(text))
    # The leading space prevents a word span from matching a sentence span over the same text.
    joined = f" {' '.join(words)} ".encode()
    offsets = (np.frombuffer(joined, np.uint8) == ord(" ")).nonzero()[0]
    hashes = (
        xxhash.xxh3_128_digest(joined[start:stop])
        for start, stop in offsets[word_ranges].tolist()
    )
    return boundaries[word_ranges].astype(np.int32), b"".join(hashes)


def _sentence_spans(text: str, rule: SpanRule) -> tuple[np.ndarray, bytes]:
    """Return character ranges and hashes of the shortest spans starting or ending at each sentence.

    Together, these spans cover every sentence of any longer duplicate passage.
    """
    sentences_by_start = dict(_sentences(text, rule))
    boundaries = [*sentences_by_start, len(text)]
    sentences = sentences_by_start.values()
    offsets = np.cumsum([0, *(len(sentence) + 1 for sentence in sentences)])

    def find_shortest_spans(offsets: np.ndarray) -> np.ndarray:
        begin = np.arange(len(offsets))
        default_end = np.maximum(
            begin + rule.sentences, offsets.searchsorted(offsets + rule.min_bytes)
        )
        end = np.minimum(default_end, offsets.searchsorted(offsets + rule.ample_bytes))
        return np.stack([begin, end])[:, end < len(offsets)]

    forward = find_shortest_spans(offsets)
    backward = len(sentences) - find_shortest_spans(-offsets[::-1])[::-1]
    begin, end = np.hstack([forward, backward])
    sentence_ranges = np.column_stack(
        np.divmod(np.unique(begin * len(offsets) + end), len(offsets))
    )
    joined = b" ".join(sentences) + b" "
    hashes = (
        xxhash.xxh3_128_digest(joined[start:stop])
        for start, stop in offsets[sentence_ranges].tolist()
    )
    return np.array(boundaries, np.int32)[sentence_ranges], b"".join(hashes)


def _hash_spans(
    batches: Iterator[pa.RecordBatch], rule: SpanRule
) -> Iterator[pa.RecordBatch]:
    """Emit one row per span, with a null ``low`` hash for duplicates within the same batch.

    These known duplicates need no further comparison, so their keys are salted to avoid skew.
    Even a span found in most documents sends only one row per batch to its hash partition.
    Overlapping known duplicates are merged, so a later copy of a text shuffles a single row.
    """
    for batch in batches:
        keys = batch.select(["doc_id", "content"])
        order = pc.sort_indices(
            keys, [(name, "ascending") for name in keys.column_names]
        )
        sorted_keys = zip(*keys.take(order).to_pydict().values())
        unique_rows = list(dict(zip(sorted_keys, order.to_pylist())).values())
        ranges, hashes = zip(
            *(_extract_spans(batch["text"][row].as_py(), rule) for row in unique_rows)
        )

        doc_indices = np.repeat(
            np.arange(len(unique_rows)), [len(doc_ranges) for doc_ranges in ranges]
        )
        doc_keys = keys.take(np.array(unique_rows)[doc_indices])
        hashes = b"".join(hashes)
        is_dup = np.ones(len(doc_keys), bool)
        is_dup[np.unique(np.frombuffer(hashes, "V16"), return_index=True)[1]] = False
        start, stop = np.concatenate(ranges, dtype=np.int64).T
        high, low = np.frombuffer(hashes, np.int64).reshape(-1, 2).T
        emit_mask = ~is_dup
        emit_mask[is_dup], stop[is_dup] = _stretches(
            doc_indices[is_dup], start[is_dup], stop[is_dup]
        )
        high = np.where(is_dup, high ^ np.arange(len(high)), high)
        low = pa.array(low, mask=is_dup)
        yield pa.record_batch(
            [high, low, stop * stop + start, *doc_keys.columns],
            names=["high", "low", "place", *doc_keys.column_names],
        ).filter(pa.array(emit_mask))


def _stretches(
    doc_indices: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Given sorted spans, return whether each starts a merged interval, and that interval's end."""
    doc_offset = doc_indices << 32
    max_stop = np.maximum.accumulate(doc_offset + stop)
    is_first = doc_offset + start > np.append(-1, max_stop)[:-1]
    return (
        is_first,
        (max_stop - doc_offset)[np.roll(is_first, -1)][is_first.cumsum() - 1],
    )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = (
        (
            _remove_spans(text.as_py(), doc_spans.as_py())
            if doc_spans.is_valid
            else (None, [])
        )
        for text, doc_spans in zip(texts, spans)
    )
    return pa.array(results, _CUT_RESULT_TYPE, size=len(texts))


def _decode_range(place: int) -> tuple[int, int]:
    stop = math.isqrt(place)
    return place - stop * stop, stop


def _remove_spans(
    text: str, encoded_ranges: list[int]
) -> tuple[str, list[tuple[int, int]]]:
    merged: list[list[int]] = []
    for start, stop in sorted(map(_decode_range, encoded_ranges)):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])

    segments, removed, position = [], [], 0
    for start, stop in merged:
        prefix = text[position:start]
        passage = text[start:stop]
        # Mid-line, remove the leading rather than trailing whitespace to preserve the line break.
        if prefix.strip() and "\n" not in prefix[len(prefix.rstrip()) :]:
            start, stop = position + len(prefix.rstrip()), start + len(passage.rstrip())
        segments.append(text[position:start])
        removed.append((start, stop))
        position = stop
    return "".join(segments) + text[position:], removed
