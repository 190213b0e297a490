"""Byte-pair encode a batch of words in a single trie traversal.

Every prefix of a valid BPE encoding is itself valid, and a token sequence is valid if and only if
each adjacent pair is. A prefix's encoding is therefore determined by its last token: the only token
that is a suffix of the prefix and is compatible with the last token of the preceding text. A
depth-first traversal computes that token once per trie node and reuses it for the whole subtree.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

_WORD_KEY = None  # Key under which a terminal trie node stores its word.


class TrieEncoder:
    """Encodes words by applying BPE merges in rank order.

    Each token must be produced by only one merge, ranked after the merges that produce its two
    parts, as BPE training emits them. ``end_of_word_suffix`` is appended to a word's last character.
    """

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Iterable[Sequence[str]],
        end_of_word_suffix: str = "",
    ):
        self._word_end = end_of_word_suffix
        self._ranks: dict[tuple[int, int], int] = {}
        self._origins: dict[int, tuple[int, int, int]] = {}
        unreachable: set[int] = set()
        for rank, (left, right) in enumerate(merges):
            token, pair = vocabulary[left + right], (
                vocabulary[left],
                vocabulary[right],
            )
            if token in self._origins:
                raise ValueError(
                    f"the token {left + right!r} comes from several merges"
                )
            if unreachable.intersection(pair) or not self._stay_apart(*pair):
                unreachable.add(token)
            self._ranks[pair], self._origins[token] = rank, (rank, *pair)
        self._tokens = {
            text: token
            for text, token in vocabulary.items()
            if token not in unreachable
            and (
                token in self._origins
                or len(text.removesuffix(end_of_word_suffix)) == 1
            )
        }
        self._unfinished = {text[:n] for text in self._tokens for n in range(len(text))}
        self._extend = lru_cache(maxsize=1 << 16)(self._endings)
        self._may_follow = lru_cache(maxsize=1 << 17)(self._stay_apart)

    def encode(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Return the token ids for each distinct word. Words must not be empty.

        Words with different first characters share no trie nodes, so only the subtree for one
        first character is held in memory at a time.
        """
        encodings = {}
        for _, group in groupby(sorted(words, key=itemgetter(0)), itemgetter(0)):
            encodings |= self._walk(group)
        return encodings

    def _walk(self, words: Iterable[str]) -> dict[str, list[int]]:
        root: dict = {}
        for word in words:
            node = root
            for character in word[:-1]:
                node = node.setdefault(character, {})
            node.setdefault(word[-1] + self._word_end, {})[_WORD_KEY] = word

        encodings = {}
        # One (last token, start offset of that token) entry per prefix of the current path.
        states: list[tuple[int, int]] = []
        stack = [(0, "", symbol, child) for symbol, child in root.items()]
        while stack:
            depth, parent_suffix, symbol, node = stack.pop()
            del states[depth:]
            suffix, candidates = self._extend(parent_suffix, symbol)
            for token, start in candidates:
                start += depth
                if start == 0 or self._may_follow(states[start - 1][0], token):
                    break
            else:
                raise ValueError(f"the vocabulary has no token for {symbol!r}")
            states.append((token, start))
            for key, child in node.items():
                if key is _WORD_KEY:
                    encodings[child] = _backtrack_tokens(states)
                else:
                    stack.append((depth + 1, suffix, key, child))
        return encodings

    def _endings(
        self, suffix: str, symbol: str
    ) -> tuple[str, tuple[tuple[int, int], ...]]:
        """Append a symbol to ``suffix``, the path's longest suffix that is a proper token prefix.

        Return the new suffix and the tokens ending here, with start offsets relative to the symbol.
        """
        suffixes = [
            (suffix[i:] + symbol, i - len(suffix)) for i in range(len(suffix) + 1)
        ]
        return (
            next((text for text, _ in suffixes if text in self._unfinished), ""),
            tuple(
                (self._tokens[text], start)
                for text, start in suffixes
                if text in self._tokens
            ),
        )

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenated text of two tokens encodes to the same two tokens.

        Their merges are undone in reverse rank order. The pair is valid unless, at some step, the
        two subtokens at the boundary would have merged before either one's next merge. Ties go to
        the leftmost merge, hence the 0.5 added to the right rank.
        """
        next_rank = math.inf
        while self._ranks.get((left, right), math.inf) >= next_rank:
            left_rank, _, left_inner = self._origins.get(left, (-1, left, left))
            right_rank, right_inner, _ = self._origins.get(right, (-1, right, right))
            if left_rank > right_rank:
                next_rank, left = left_rank, left_inner
            elif right_rank >= 0:
                next_rank, right = right_rank + 0.5, right_inner
            else:
                return True
        return False


def _backtrack_tokens(states: list[tuple[int, int]]) -> list[int]:
    tokens, end = [], len(states)
    while end:
        token, end = states[end - 1]
        tokens.append(token)
    return tokens[::-1]
