"""Detect benchmark passages in documents with a prefix-filtered set join, entirely in the JVM.

Each benchmark item is split into windows, and each window is represented as a set of shingles with
their offsets. A passage that contains all but k of those shingles must contain at least one of any
k + 1, so only each window's k + 1 rarest shingles (its prefix) are joined to the corpus (Chaudhuri
et al., 2006). Each joined pair gives a candidate start position, which is kept if the window fits
within the document and is then verified word by word. The corpus is shingled twice: once to count
frequencies and once to join the prefixes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastesync.llm.documents import (
    document_key,
    unique_column_name,
    with_expensive_column,
    with_findings,
)
from tastesync.llm.expressions import (
    bare_words,
    bind_once,
    count_covered_positions,
    map_sliding_windows,
    total,
)
from tastesync.operators.joins import broadcast_if_small, lookup
from tastesync.operators.ranking import top_n_per_key
from tastesync.scratch import materialize

_ROW_BYTES = 64


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark passages.

    A window is ``window_words`` consecutive words of an item, or the entire item if it is shorter.
    It matches wherever at least ``min_percent`` of its shingles appear at their expected offsets;
    100 requires an exact match. Tables derived from the benchmark are broadcast up to
    ``max_broadcast_bytes`` and shuffle-joined above that size, with identical results.
    """

    window_words: int = 10
    shingle_words: int = 3
    min_percent: int = 100
    max_broadcast_bytes: int = 256 << 20

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= self.window_words and 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "shingles must fit into windows, and min_percent be from 1 to 100"
            )


def mark_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    output_col: str = "passages",
) -> DataFrame:
    """Add ``output_col``, an array of all window matches as ``(start, stop, window)`` structs.

    Positions are zero-based word offsets. ``benchmark`` must have ``item_id`` and ``text`` columns.
    Matching ignores ASCII case, punctuation and whitespace. Documents and items with no words
    never match.
    """
    return _mark_matches(docs, _windows(benchmark, config), config, output_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows that match any benchmark window, regardless of text length, keeping all columns.

    Null and empty texts are kept. Duplicate rows and null ids get no special treatment. An empty
    benchmark drops nothing, and empty input produces empty output.
    """
    passages_col = unique_column_name(docs, "passages")
    marked = mark_benchmark_passages(docs, benchmark, config, passages_col)
    return marked.filter(F.size(passages_col) == 0).drop(passages_col)


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return only ``doc_id``, ``n_words``, ``n_hit`` and ``items`` for each input row.

    ``n_hit`` is the number of words covered by any match. ``items`` lists the distinct ids of the
    matched items, sorted as strings. An item with a null id counts toward ``n_hit`` but is not
    listed. A null text has zero words. Duplicate rows each produce an output row, and empty input
    produces empty output.
    """
    windows = _windows(benchmark, config)
    marked = materialize(
        _mark_matches(
            docs.select("doc_id", "text"), windows, config, "passages"
        ).select(
            document_key().alias("key"),
            F.size(bare_words("text")).cast("long").alias("n_words"),
            count_covered_positions(F.col("passages")).alias("n_hit"),
            F.array_distinct("passages.window").alias("windows"),
        )
    )
    matched_items = (
        lookup(
            marked.select("key", F.explode("windows").alias("window")),
            windows,
            ["window"],
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    )
    return lookup(marked, matched_items, ["key"], "left").select(
        "key.doc_id", "n_words", "n_hit", F.coalesce("items", F.array()).alias("items")
    )


def _windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return distinct ``(item_id, window)`` rows, with each window's words joined by spaces."""

    def to_windows(words: Column) -> Column:
        full_windows = map_sliding_windows(
            words, config.window_words, lambda *ngram: F.concat_ws(" ", *ngram)
        )
        single_window = F.array(F.array_join(words, " "))
        return F.when(F.size(words) < config.window_words, single_window).otherwise(
            full_windows
        )

    windows = benchmark.select(
        F.col("item_id").cast("string"),
        F.explode(bind_once(bare_words("text"), to_windows)).alias("window"),
    )
    return materialize(windows.filter(F.col("window") != "").distinct())


def _shingles(values: Column, config: MatchConfig) -> Column:
    """Return a window's shingles as arrays. A window shorter than a shingle yields one shingle."""
    ngrams = map_sliding_windows(values, config.shingle_words, F.array)
    return F.when(F.size(values) < config.shingle_words, F.array(values)).otherwise(
        ngrams
    )


def _allowed_misses(window: Column, config: MatchConfig) -> Column:
    n_shingles = F.greatest(
        F.size(F.split(window, " ")) - config.shingle_words + 1, F.lit(1)
    )
    return F.floor(n_shingles * (100 - config.min_percent) / 100)


def _mark_matches(
    docs: DataFrame, windows: DataFrame, config: MatchConfig, output_col: str
) -> DataFrame:
    shingles = _shingles(F.split("window", " "), config)
    tokens = materialize(
        windows.select("window")
        .distinct()
        .select("window", F.posexplode(shingles).alias("offset", "shingle"))
        .select(
            "window",
            "offset",
            F.xxhash64("shingle").alias("token"),
            F.size("shingle").alias("width"),
        )
    )
    corpus = _corpus_shingles(docs, tokens, config)
    candidates = _candidates(corpus, _prefixes(tokens, corpus, config))
    candidates_col = unique_column_name(docs, f"suspected_{output_col}")
    joined = with_findings(docs, document_key(), candidates, candidates_col)
    verified = _verify_candidates(F.col(candidates_col)["places"], config)
    return with_expensive_column(joined, output_col, verified).drop(candidates_col)


def _corpus_shingles(
    docs: DataFrame, tokens: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the ``token`` at each corpus ``position``. Rows are streamed, never materialized."""
    widths = tokens.agg(F.collect_set("width")).first()[0] or [config.shingle_words]
    # Hashing an array equals hashing its elements in order, so skip building an array per shingle.
    hashes_by_width = F.array(
        *(
            map_sliding_windows(F.col("words"), width, F.xxhash64)
            for width in sorted(widths)
        )
    )
    keyed = docs.select(document_key().alias("key"), "text")
    return (
        with_expensive_column(keyed, "words", bare_words("text"))
        .select(
            "key",
            F.size("words").alias("n_words"),
            F.explode(hashes_by_width).alias("tokens"),
        )
        .select("key", "n_words", F.posexplode("tokens").alias("position", "token"))
    )


def _prefixes(tokens: DataFrame, corpus: DataFrame, config: MatchConfig) -> DataFrame:
    """Select each window's rarest shingles, then drop those that do not occur in the corpus."""
    benchmark_tokens = broadcast_if_small(
        tokens.select("token").distinct(), F.lit(_ROW_BYTES), config.max_broadcast_bytes
    )
    occurrences = lookup(
        corpus.select("token"), benchmark_tokens, ["token"], "left_semi"
    )
    frequencies = occurrences.groupBy("token").agg(F.count("*").alias("frequency"))
    ranked = top_n_per_key(
        lookup(tokens, frequencies, ["token"], "left"),
        ["window"],
        [F.asc_nulls_first("frequency"), "token", "offset"],
        config.window_words,
        "rank",
    )
    in_prefix = F.col("rank") <= _allowed_misses(F.col("window"), config) + 1
    window_size = F.size(F.split("window", " ")).alias("size")
    prefixes = ranked.filter(in_prefix & F.col("frequency").isNotNull())
    return broadcast_if_small(
        materialize(prefixes.select("token", "offset", "window", window_size)),
        F.octet_length("window") + _ROW_BYTES,
        config.max_broadcast_bytes,
    )


def _candidates(corpus: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Collect the candidate match spans for each document ``key`` into ``places``."""
    start = F.col("position") - F.col("offset")
    stop = start + F.col("size")
    span = F.struct(start.alias("start"), stop.alias("stop"), "window")
    return (
        lookup(corpus, prefixes, ["token"])
        .filter((start >= 0) & (stop <= F.col("n_words")))
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(span)).alias("places"))
    )


def _verify_candidates(spans: Column, config: MatchConfig) -> Column:
    """Keep the candidate spans where the document's words actually match the window."""

    def count_misses(word_matches: Column) -> Column:
        return total(
            _shingles(word_matches, config),
            lambda shingle: (~F.array_min(shingle)).cast("int"),
        )

    def is_match(words: Column, span: Column) -> Column:
        word_matches = F.transform(
            F.split(span["window"], " "),
            lambda word, i: word == words[span["start"] + i],
        )
        return bind_once(word_matches, count_misses) <= _allowed_misses(
            span["window"], config
        )

    verified = bind_once(
        bare_words("text"), lambda words: F.filter(spans, lambda s: is_match(words, s))
    )
    return F.when(spans.isNotNull(), verified).otherwise(F.array())
