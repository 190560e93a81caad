"""Batch byte-level BPE encoding using a single depth-first traversal of a trie of words.

Removing the last token from an encoding leaves the encoding of the remaining prefix. It is
therefore enough to know the last token of every prefix, which can be derived from the last tokens
of shorter prefixes. Each trie node is a prefix, computed once for all words that share it.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence


class MergeRules:
    """BPE merge rules, built from a bytes-to-id vocabulary and its ``merges`` in priority order."""

    def __init__(
        self, vocabulary: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
    ):
        # Internal token indices follow creation order: the 256 bytes first, then one per merge.
        token_indices = {bytes([byte]): byte for byte in range(256)}
        self._merged: dict[tuple[int, int], int] = {}
        self._right_part = [0] * 256
        self._lengths = [1] * 256
        self._ids = list(map(vocabulary.get, token_indices))
        for left, right in merges:
            if (
                (merged := left + right) in token_indices
                or left not in token_indices
                or right not in token_indices
            ):
                raise ValueError(
                    "every merge must make a new token out of two earlier ones"
                )
            token_indices[merged] = self._add(
                token_indices[left], token_indices[right], vocabulary.get(merged)
            )
        if None in self._ids:
            raise ValueError(
                "the vocabulary must hold every byte and the result of every merge"
            )

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> "MergeRules":
        """Infer the rules for a vocabulary that has no merge list and uses ids as merge priorities.

        Encoding a token's bytes with the earlier merges yields two tokens, which form its merge.
        """
        rules = cls(ranks, [])
        for token in sorted(
            (token for token in ranks if len(token) > 1), key=ranks.get
        ):
            last_tokens = [0]
            for byte in token:
                last_tokens.append(rules._last_token(last_tokens, byte))
            split_index = len(token) - rules._lengths[last_tokens[-1]]
            if rules._lengths[last_tokens[split_index]] != split_index:
                raise ValueError(f"the token {token!r} is not made of two earlier ones")
            rules._add(last_tokens[split_index], last_tokens[-1], ranks[token])
        return rules

    def encode_all(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """Yield each distinct non-empty word with its token ids."""
        # The last token of each prefix of the current trie path, indexed by prefix length.
        last_tokens = [0]
        stack = [(0, node) for node in _build_trie(words).children.values()]
        while stack:
            depth, node = stack.pop()
            del last_tokens[depth + 1 :]
            for byte in node.label:
                last_tokens.append(self._last_token(last_tokens, byte))
            if node.word:
                yield node.word, self._traced_back(last_tokens)
            depth += len(node.label)
            stack += [(depth, child) for child in node.children.values()]

    def _add(self, left: int, right: int, vocab_id: int) -> int:
        token = self._merged[left, right] = len(self._ids)
        self._right_part.append(right)
        self._lengths.append(self._lengths[left] + self._lengths[right])
        self._ids.append(vocab_id)
        return token

    def _last_token(self, last_tokens: list[int], token: int) -> int:
        """Return the last token of the current path after appending the byte ``token``.

        Until a merge crosses the start of the last token, the preceding text is merged
        independently. The token's candidate left neighbors, latest first, are therefore the last
        token of that text, its right part, the right part of that, and so on. The token merges
        with the earliest candidate that has not already been consumed by a higher-priority merge.
        """
        get_merged = self._merged.get
        right_part = self._right_part
        lengths = self._lengths
        end = len(last_tokens)
        while start := end - lengths[token]:
            neighbor = last_tokens[start]
            consumed_by = math.inf
            best_merge = None
            while True:
                if (merged := get_merged((neighbor, token))) and merged < consumed_by:
                    best_merge = merged
                if neighbor < 256 or neighbor <= token:
                    break
                neighbor, consumed_by = right_part[neighbor], neighbor
            if not best_merge:
                break
            token = best_merge
        return token

    def _traced_back(self, last_tokens: list[int]) -> list[int]:
        ids, end = [], len(last_tokens) - 1
        while end:
            ids.append(self._ids[token := last_tokens[end]])
            end -= self._lengths[token]
        return ids[::-1]


class _TrieNode:
    """A radix trie node. Path compression means inserting any word adds at most two nodes."""

    __slots__ = ("label", "word", "children")

    def __init__(self, label: bytes):
        self.label = label
        self.word: bytes | None = None
        self.children: dict[int, _TrieNode] = {}


def _build_trie(words: Iterable[bytes]) -> _TrieNode:
    root = _TrieNode(b"")
    for word in words:
        node, depth = root, 0
        while depth < len(word):
            parent, node = node, node.children.get(first_byte := word[depth])
            if node is None:
                node = parent.children[first_byte] = _TrieNode(word[depth:])
            elif not word.startswith(node.label, depth):
                node = parent.children[first_byte] = _split_node(node, word[depth:])
            depth += len(node.label)
        node.word = word
    return root


def _split_node(node: _TrieNode, suffix: bytes) -> _TrieNode:
    """Move the common prefix of ``node.label`` and ``suffix`` into a new parent and return it."""
    prefix_length = 1
    while (
        prefix_length < len(suffix)
        and suffix[prefix_length] == node.label[prefix_length]
    ):
        prefix_length += 1
    parent, node.label = (
        _TrieNode(node.label[:prefix_length]),
        node.label[prefix_length:],
    )
    parent.children[node.label[0]] = node
    return parent
