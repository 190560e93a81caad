"""Detect license notices in documents, using fuzzy matching to tolerate misspellings.

A notice that allows k edits is split into k + 1 seeds, at least one of which must appear unchanged.
A single exact search for all seeds locates the candidates, and bounded edit-distance matching then
verifies only a small window around each one.
"""

from collections.abc import Iterator, Mapping
from functools import partial
from itertools import combinations, islice, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from tastesync.llm.batches import map_texts
from tastesync.llm.expressions import BARE_WORD_PATTERN
from tastesync.workers import get_or_create_per_worker

# Maps the text of common short notices to their license labels.
LICENSE_NOTICES = {
    "under the mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "spdx license identifier mit": "mit",
    "apache license version 2": "apache-2",
    "spdx license identifier apache 2": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "bsd 2 clause license": "bsd",
    "bsd 3 clause license": "bsd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "cc by 4": "cc-by",
    "creative commons attribution 4": "cc-by",
    "cc by sa": "cc-by-sa",
    "creative commons attribution sharealike": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution noderivatives": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc0 1 0 universal": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

_MAX_ABBREVIATION_LENGTH = 4

# Lowercases ASCII letters and maps every non-word byte to a space.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()

_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "notice": pa.string(),
        "word": pa.int64(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "edits": pa.int32(),
        "score": pa.float64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "found": pa.list_(_MATCH_TYPE)})


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, str] = LICENSE_NOTICES,
    characters_per_edit: int = 10,
    name: str = "licenses",
) -> DataFrame:
    """Add struct column ``name`` with the text's ``n_words`` and the notices ``found``, in order.

    Each match has a ``label`` and ``notice``, the index of its first ``word``, its ``start`` and
    ``stop`` character offsets in the text, the number of ``edits``, and a ``score`` equal to 1
    minus the edits per character. All positions are zero-based.

    Matching is on whole words and ignores ASCII case and punctuation. One edit is allowed per
    ``characters_per_edit`` characters, but numbers and short words from the label, such as "mit",
    must match exactly because an edit would identify a different license. A fuzzy match is dropped
    if it overlaps a closer match.

    A null or empty text has no words and no matches. Each row is scanned independently and in full,
    so duplicate rows, null ids and other columns pass through, and empty input produces empty
    output.
    """
    notices = tuple(
        (_normalize_text(notice), label) for notice, label in notices.items()
    )
    if (
        characters_per_edit < 2
        or not notices
        or not all(notice for notice, _ in notices)
    ):
        raise ValueError(
            "give notices with words, and at least two characters per edit"
        )
    scan = partial(
        _scan_batch, notices=notices, characters_per_edit=characters_per_edit
    )
    return docs.withColumn(
        name, map_texts("text", scan, from_arrow_type(_SCAN_RESULT_TYPE))
    )


class _NoticeMatch(NamedTuple):
    """A notice match, with offsets into text normalized by ``_normalize_text``."""

    start: int
    stop: int
    edits: int
    notice: str


class _LicenseScanner:
    def __init__(self, notices: Mapping[str, str], characters_per_edit: int):
        self._labels = notices
        self._edits = {notice: len(notice) // characters_per_edit for notice in notices}
        self._patterns = {
            notice: regex.compile(
                rf"(?b) (?:{regex.escape(notice)}){{e<={max_edits}}} "
            )
            for notice, max_edits in self._edits.items()
        }
        self._fixed_words = {
            notice: _fixed_words(notice, notices[notice]) for notice in notices
        }
        self._seeds = ahocorasick.Automaton()
        for notice, max_edits in self._edits.items():
            for start, stop in pairwise(
                len(notice) * n // (max_edits + 1) for n in range(max_edits + 2)
            ):
                seed = notice[start:stop]
                self._seeds.add_word(seed, [*self._seeds.get(seed, []), (notice, stop)])
        self._seeds.make_automaton()

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        normalized = f" {_normalize_text(text)} "
        n_words = normalized.count(" ") - 1 if normalized.strip(" ") else 0
        candidates = {
            (notice, end_index + 1 - seed_stop)
            for end_index, seed_entries in self._seeds.iter(normalized)
            for notice, seed_stop in seed_entries
        }
        matches = {
            match
            for candidate in candidates
            for match in self._verify(normalized, *candidate)
        }
        return n_words, (
            list(self._located(text, normalized, _select_best_matches(matches)))
            if matches
            else []
        )

    def _verify(
        self, normalized: str, notice: str, start: int
    ) -> Iterator[_NoticeMatch]:
        """Yield the word spans near ``start`` that match the notice within its edit limit."""
        if start > 0 and normalized.startswith(f" {notice} ", start - 1):
            yield _NoticeMatch(start, start + len(notice), 0, notice)
            return
        pattern = self._patterns[notice]
        margin = self._edits[notice] + 1
        window = range(
            max(start - margin, 0), min(start + len(notice) + margin, len(normalized))
        )
        if not pattern.search(normalized, window.start, window.stop):
            return
        for left_space, right_space in combinations(
            [i for i in window if normalized[i] == " "], 2
        ):
            if self._fixed_words[notice].issubset(
                normalized[left_space:right_space].split(" ")
            ):
                if match := pattern.fullmatch(normalized, left_space, right_space + 1):
                    yield _NoticeMatch(
                        left_space + 1, right_space, sum(match.fuzzy_counts), notice
                    )

    def _located(
        self, text: str, normalized: str, matches: list[_NoticeMatch]
    ) -> Iterator[tuple]:
        """Map offsets in the normalized text to word and character offsets in the original."""
        space_offsets = np.flatnonzero(
            np.frombuffer(normalized.encode("utf-32-le"), "<u4") == ord(" ")
        )
        word_ranges = (
            space_offsets.searchsorted([(m.start, m.stop) for m in matches]) - 1
        ).tolist()
        n_words_needed = max(last for _, last in word_ranges) + 1
        word_spans = [
            word.span()
            for word in islice(regex.finditer(BARE_WORD_PATTERN, text), n_words_needed)
        ]
        for (_, _, edits, notice), (first, last) in zip(matches, word_ranges):
            score = 1 - edits / len(notice)
            yield self._labels[notice], notice, first, word_spans[first][0], word_spans[
                last
            ][1], edits, score


def _normalize_text(text: str) -> str:
    return b" ".join(text.encode().translate(_NORMALIZATION_TABLE).split()).decode()


def _fixed_words(notice: str, label: str) -> set[str]:
    abbreviations = {
        word
        for word in _normalize_text(label).split()
        if len(word) <= _MAX_ABBREVIATION_LENGTH
    }
    return {word for word in notice.split() if word.isdigit() or word in abbreviations}


def _select_best_matches(matches: set[_NoticeMatch]) -> list[_NoticeMatch]:
    covered = np.zeros(max(match.stop for match in matches), bool)
    selected = []
    for match in sorted(matches, key=lambda match: (match.edits, match)):
        if match.edits == 0 or not covered[match.start : match.stop].any():
            covered[match.start : match.stop] = True
            selected.append(match)
    return sorted(selected)


def _scan_batch(
    texts: pa.Array, notices: tuple[tuple[str, str], ...], characters_per_edit: int
) -> pa.Array:
    scanner = get_or_create_per_worker(
        (notices, characters_per_edit),
        lambda: _LicenseScanner(dict(notices), characters_per_edit),
    )
    return pa.array(
        [scanner.scan(text) for text in texts.to_pylist()], _SCAN_RESULT_TYPE
    )
