"""Load a SentencePiece vocabulary and tokenize text with Viterbi segmentation."""

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, pairwise

import ahocorasick
import numpy as np
import sentencepiece

SPACE_MARKER = "▁"

# Protobuf field numbers and enum values used in the model file.
_PIECE_FIELD, _TRAINER_FIELD, _TYPE_FIELD = 1, 2, 3
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6

_UNKNOWN_TEXT = " ⁇ "
_PAIR_CACHE_SIZE = 1 << 17


class SentencePieceModel:
    """A unigram or BPE model, loaded from the bytes of its ``.model`` file.

    Text is tokenized in one Viterbi pass. An Aho-Corasick automaton scans it once and, through its
    output links, reports every piece that ends at each position; each match relaxes the best score
    at that position. The path with the highest total score is chosen, with ties broken by the
    longest last piece. For a unigram model this matches the SentencePiece library.

    For a BPE model the library applies merges instead. Its result is the only path on which every
    adjacent pair of pieces is unchanged when BPE-encoded in isolation. Setting ``merge_order``
    disallows all other transitions.
    """

    def __init__(self, serialized: bytes, merge_order: bool = False):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=serialized)
        fields = list(_fields(serialized))
        piece_types = [
            _get_message_type(value)
            for field_number, value in fields
            if field_number == _PIECE_FIELD
        ]
        algorithm = _get_message_type(dict(fields)[_TRAINER_FIELD])
        if algorithm not in (_UNIGRAM, _BPE) or set(piece_types) - {
            _NORMAL,
            _UNKNOWN,
            _CONTROL,
            _BYTE,
        }:
            raise ValueError(
                "only unigram and BPE models without user-defined pieces are read"
            )

        pieces = [
            self._processor.id_to_piece(piece_id)
            for piece_id in range(len(piece_types))
        ]
        self.surfaces = [
            _piece_surface(piece, piece_type)
            for piece, piece_type in zip(pieces, piece_types)
        ]
        self.adds_leading_space = self.normalize("a").startswith(SPACE_MARKER)
        self._ids = {
            piece: i for i, piece in enumerate(pieces) if piece_types[i] == _NORMAL
        }
        self._byte_ids = {
            self.surfaces[i][0]: i
            for i, piece_type in enumerate(piece_types)
            if piece_type == _BYTE
        }
        self._scores = {
            piece: self._processor.get_score(i) for piece, i in self._ids.items()
        }
        self._alphabet = frozenset("".join(self._ids))
        if not self._alphabet <= self._ids.keys():
            raise ValueError("every character of a piece must be a piece itself")
        self.unknown_id = self._processor.unk_id()
        self.inseparable = _inseparable_bytes(self._ids)

        use_merge_order = merge_order and algorithm == _BPE
        self._may_follow = (
            lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart) if use_merge_order else None
        )
        self._automaton = ahocorasick.Automaton()
        for piece, score in self._scores.items():
            self._automaton.add_word(piece, (piece, len(piece), score))
        self._automaton.make_automaton()

    def normalize(self, text: str) -> str:
        """Apply the model's character map and whitespace rules."""
        return self._processor.normalize(text)

    def spell(self, text: str) -> list[int]:
        """Encode normalized text as ids. Unknown characters use byte fallback if available."""
        if self._alphabet.issuperset(text):
            return self._best_path(text)
        ids = []
        for is_known, characters in groupby(text, self._alphabet.__contains__):
            run = "".join(characters)
            if is_known:
                ids += self._best_path(run)
            elif self._byte_ids:
                ids += map(self._byte_ids.get, run.encode())
            else:
                ids.append(self.unknown_id)
        return ids

    def _best_path(self, text: str) -> list[int]:
        best_scores = [0.0] + [-math.inf] * len(text)
        last_pieces = [""] * len(best_scores)
        may_follow = self._may_follow
        for position, (piece, length, score) in self._automaton.iter(text):
            end = position + 1
            if may_follow and (
                last_pieces[end] or not may_follow(last_pieces[end - length], piece)
            ):
                continue
            if (path_score := best_scores[end - length] + score) > best_scores[end]:
                best_scores[end], last_pieces[end] = path_score, piece

        ids, end = [], len(text)
        while end:
            ids.append(self._ids[last_pieces[end]])
            end -= len(last_pieces[end])
        return ids[::-1]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether BPE-encoding the concatenation of two pieces yields the same two pieces.

        Merges are applied by highest score, leftmost first.
        """
        symbols = list(left + right)
        while len(symbols) > 1:
            scores = [self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)]
            if (max_score := max(scores)) == -math.inf:
                break
            index = scores.index(max_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == ([left, right] if left else [right])


def _piece_surface(piece: str, piece_type: int) -> bytes:
    """Return the bytes that a piece decodes to."""
    if piece_type == _BYTE:
        return bytes([int(piece.strip("<>"), 16)])
    text = {_CONTROL: "", _UNKNOWN: _UNKNOWN_TEXT}.get(piece_type, piece)
    return text.replace(SPACE_MARKER, " ").encode()


def _inseparable_bytes(pieces: dict[str, int]) -> np.ndarray:
    """Build a lookup table of the byte pairs that must not be split.

    Entry ``256 * a + b`` is true if byte ``b`` can follow ``a`` within a piece or UTF-8 character.
    """
    table = np.zeros((256, 256), bool)
    table[:, 0x80:0xC0] = True
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        table[pair] = True
    return table.ravel()


def _get_message_type(message: bytes) -> int:
    """Return the type of a piece or model. Both default to the first value of their enum."""
    return dict(_fields(message)).get(_TYPE_FIELD, 1)


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[position : (position := position + size)]
