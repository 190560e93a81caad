"""Quality rules: repetition within a document, and boilerplate lines across a host's documents.

Everything runs in the JVM, and only line hashes are shuffled to count line frequencies.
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
    WHITESPACE_TOKEN_PATTERN,
    bind_once,
    count_matches,
    count_covered_positions,
    find_all,
    null_to_empty,
    map_sliding_windows,
    total,
)
from tastesync.operators.joins import lookup
from tastesync.scratch import materialize

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for ``apply_quality_rules``.

    A line is boilerplate on a host if it appears in more than ``max_line_documents`` of the host's
    documents, regardless of the size of the host or the length of the line.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_line_documents: int = 10
    min_left_percent: int = 30


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    rules: QualityRules = QualityRules(),
    name: str = "quality",
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and add the struct column ``name``.

    The struct holds the ``text_statistics`` of the original text, plus:

    - ``base_failed``: the text has too few words, or too many repeated words;
    - ``n_removed_lines``, ``n_removed_words``: the amount of boilerplate removed;
    - ``kept``: not ``base_failed``, and both the count and share of remaining words are sufficient.

    Lines are compared by their lowercased letters, so a line without letters is never removed.
    Exact duplicates of a text count as one document, and a line is retained in the first document
    that contains it, ordered by id and then by text hash. An article with many exact or near
    duplicates is therefore deduplicated rather than removed entirely.

    A null host is treated like any other host. Null or empty text has no words and fails, and long
    text is measured in full. Every row is returned with its other columns, including duplicate
    rows and rows with a null id. Empty input stays empty.
    """
    key = document_key(host)
    stats_col = unique_column_name(docs, "measured")
    boilerplate_col = unique_column_name(docs, "boilerplate")
    with_boilerplate = with_findings(
        docs, key, _boilerplate_lines(docs, key, host, rules), boilerplate_col
    )
    with_stats = with_expensive_column(
        with_boilerplate, stats_col, text_statistics(F.col("text"))
    )
    removed_lines = F.coalesce(F.col(boilerplate_col)["lines"], F.array())
    return with_stats.withColumns(
        {
            "text": _without_lines(F.col("text"), removed_lines["number"]),
            name: _build_verdict(F.col(stats_col), removed_lines, rules),
        }
    ).drop(stats_col, boilerplate_col)


def text_statistics(text: Column) -> Column:
    """Return a struct of text statistics, with words split on ASCII whitespace.

    - ``n_words``: the number of words;
    - ``word_chars``: the number of characters in words;
    - ``n_symbols``: the number of symbol characters;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by an 8-gram that occurs more than once.
    """
    lines = F.filter(
        F.split(null_to_empty(text), "\n"),
        lambda line: line.rlike(WHITESPACE_TOKEN_PATTERN),
    )
    return bind_once(
        find_all(text, WHITESPACE_TOKEN_PATTERN),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            count_matches(text, _SYMBOL_PATTERN).alias("n_symbols"),
            bind_once(lines, _surplus).cast("long").alias("n_dup_lines"),
            _repeated_words(words).alias("n_repeat_words"),
        ),
    )


def _surplus(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    A cheap hash check rules out most texts. For the rest, sorting makes equal n-grams adjacent.
    """
    ngram_hashes = map_sliding_windows(
        F.transform(words, lambda word: F.xxhash64(word)), _REPEAT_WINDOW, F.xxhash64
    )
    ngrams = F.transform(
        map_sliding_windows(
            words, _REPEAT_WINDOW, lambda *tokens: F.concat_ws(" ", *tokens)
        ),
        lambda ngram, i: F.struct(
            ngram.alias("words"),
            F.struct(i.alias("start"), (i + _REPEAT_WINDOW).alias("stop")).alias(
                "range"
            ),
        ),
    )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                *(F.get(sorted_ngrams, i + offset)["words"] for offset in (-1, 1))
            )

        return count_covered_positions(F.filter(sorted_ngrams, is_duplicate)["range"])

    return F.when(
        bind_once(ngram_hashes, _surplus) > 0,
        bind_once(F.sort_array(ngrams), count_covered_words),
    ).otherwise(0)


def _boilerplate_lines(
    docs: DataFrame, key: Column, host: str, rules: QualityRules
) -> DataFrame:
    """Return ``key`` and the ``lines`` to remove, as ``(number, n_words)``, per affected document."""
    letters = F.regexp_replace(F.lower("line"), r"\P{L}+", "")
    # Compute the key first: in the same select as the explode, it would rehash the text per line.
    keyed_docs = docs.select(key.alias("key"), F.xxhash64(host).alias("host"), "text")
    exploded = keyed_docs.select(
        "key", "host", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    lines = materialize(
        exploded.withColumn("letters", letters)
        .withColumns(
            {
                "n_words": count_matches("line", WHITESPACE_TOKEN_PATTERN),
                "line": F.when(F.col("letters") != "", F.xxhash64("letters")),
            }
        )
        .drop("letters")
    )

    frequent_lines = (
        lines.filter(F.col("line").isNotNull())
        .groupBy("host", "line", "key.content")
        .agg(F.min("key.doc_id").alias("doc_id"))
        .groupBy("host", "line")
        .agg(
            F.count("*").alias("n_documents"),
            F.min(F.struct(F.isnull("doc_id"), "doc_id", "content"))["content"].alias(
                "first"
            ),
        )
        .filter(F.col("n_documents") > rules.max_line_documents)
    )
    return (
        lookup(lines, materialize(frequent_lines), ["host", "line"])
        .filter(F.col("key.content") != F.col("first"))
        .groupBy("key")
        .agg(F.collect_set(F.struct("number", "n_words")).alias("lines"))
    )


def _without_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_numbers, lambda number: lines[number]), "\n"
        )

    return F.when(
        F.size(line_numbers) > 0, bind_once(F.split(text, "\n"), join_remaining)
    ).otherwise(text)


def _build_verdict(stats: Column, removed_lines: Column, rules: QualityRules) -> Column:
    n_words = stats["n_words"]
    n_removed = total(removed_lines["n_words"])
    is_repetitive = 100 * stats["n_repeat_words"] > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    n_remaining = n_words - n_removed
    too_few_remaining = (n_remaining < rules.min_words) | (
        100 * n_remaining < rules.min_left_percent * n_words
    )
    return (
        stats.withField("base_failed", base_failed)
        .withField("kept", ~base_failed & ~too_few_remaining)
        .withField("n_removed_lines", F.size(removed_lines).cast("long"))
        .withField("n_removed_words", n_removed)
    )
