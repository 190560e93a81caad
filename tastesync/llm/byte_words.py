"""Pre-tokenization: split UTF-8 text into the words that byte-level BPE encodes independently.

A word is an English contraction suffix; a run of letters, numbers or other symbols with at most
one leading space; or the remaining whitespace between those.
"""

import re
from collections.abc import Collection, Iterator
from itertools import pairwise

import numpy as np
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

# Suffixes that form a contraction when they follow a word-initial apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_UNSEEN, _LETTER, _NUMBER, _BLANK, _SIGN = range(5)
_CHAR_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _BLANK: r"\s"}
_N_CODE_POINTS = 0x110000


class PreTokenizer:
    """Finds word boundaries in a batch of texts. Each ``added`` token is treated as one word."""

    def __init__(self, added: Collection[bytes]):
        longest_first = sorted(added, key=len, reverse=True)
        self._added = re.compile(b"|".join(map(re.escape, longest_first)) or rb"(?!)")
        self._kinds = np.full(_N_CODE_POINTS, _UNSEEN, np.uint8)
        self._kinds_of(np.arange(256))

    def cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of word boundaries in the texts starting at ``text_offsets``."""
        added_spans = list(self._added_spans(data, text_offsets))
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[text_offsets] = is_hard_boundary[
            np.array(added_spans, int)
        ] = True

        char_classes = self._kinds_by_byte(data)
        is_boundary = is_hard_boundary.copy()
        is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

        # Split off the last whitespace character before a word; a space is attached to that word.
        is_whitespace = char_classes == _BLANK
        last_whitespace = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:-1]
        )
        is_boundary[last_whitespace + 1] = data[last_whitespace] != ord(" ")
        while (is_continuation_byte := data[last_whitespace] & 0xC0 == 0x80).any():
            last_whitespace -= is_continuation_byte
        is_boundary[last_whitespace] = True

        apostrophes = np.flatnonzero(is_boundary[:-1] & (data == ord("'")))
        for suffix in _CONTRACTIONS:
            starts = apostrophes
            for offset, letter in enumerate(suffix, 1):
                starts = starts[~is_hard_boundary[starts + offset]]
                starts = starts[data[starts + offset] == letter]
            is_boundary[starts + 1], is_boundary[starts + 1 + len(suffix)] = False, True

        for start, stop in added_spans:
            is_boundary[start + 1 : stop] = False
        return np.flatnonzero(is_boundary)

    def _added_spans(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        for start, stop in pairwise(text_offsets.tolist()):
            yield from (
                match.span() for match in self._added.finditer(data.data, start, stop)
            )

    def _kinds_by_byte(self, data: np.ndarray) -> np.ndarray:
        char_classes = self._kinds[data]
        is_non_ascii = data > 127
        characters = data[is_non_ascii].tobytes().decode()
        code_points = np.frombuffer(characters.encode("utf-32-le"), "<u4")
        byte_lengths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
        char_classes[is_non_ascii] = np.repeat(
            self._kinds_of(code_points), byte_lengths
        )
        return char_classes

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points using ``tokenizers``, since classes vary by Unicode version."""
        unclassified = np.unique(code_points[self._kinds[code_points] == _UNSEEN])
        if characters := "".join(map(chr, unclassified)):
            self._kinds[unclassified] = _SIGN
            for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
                runs = Split(Regex(f"[^{pattern}]+"), "removed").pre_tokenize_str(
                    characters
                )
                self._kinds[[ord(char) for run, _ in runs for char in run]] = char_class
        return self._kinds[code_points]
