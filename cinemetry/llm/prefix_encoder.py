"""Byte-pair encoding (BPE) of one text by dynamic programming over its prefixes.

A token sequence is a valid encoding if and only if every adjacent pair is (Berglund and van der Merwe,
2023). So exactly one of the tokens that end a prefix is compatible with the last token of the text before
it. A table of these last tokens, one per byte, gives the encoding of every prefix by backtracking. No entry
depends on later bytes, so appending or editing text leaves the earlier entries valid.
"""

import math
from array import array
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from itertools import repeat, takewhile
from operator import add

import ahocorasick
import regex

_NO_TOKEN = -1
_SINGLE_BYTES = [bytes([byte]) for byte in range(256)]

# About 100 MB for the piece cache and 60 MB for the token pair cache.
_MAX_CACHE_ENTRIES = 650_000
_MAX_CACHE_KEY_LENGTH = 48


class _BoundedCache(dict):
    """A memoization cache for a function of short strings or tuples. It is cleared when full."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key: Hashable):
        value = self._compute(key)
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            self[key] = value
        return value


class PrefixEncoder:
    """A BPE encoder. ``ranks`` must include every single byte; ``pattern`` pre-tokenizes text into pieces."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str):
        self._ranks = ranks
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._split = regex.compile(pattern).findall
        self._longest = max(map(len, ranks))
        self._endings = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._endings.add_word(token.decode("latin-1"), (rank, len(token)))
        self._endings.make_automaton()
        self._fits = _BoundedCache(self._is_encoding)
        self._packed_ids = _BoundedCache(
            lambda piece: array(
                "i", self.ids(self._piece_table(piece.encode()))
            ).tobytes()
        )

    def encode(self, text: str) -> bytes:
        """Return the token ids of ``text`` as packed 32-bit integers."""
        return b"".join(
            map(self._packed_ids.__getitem__, self._split(text, concurrent=False))
        )

    def encode_fragments(self, fragments: Iterable[str]) -> list[bytes]:
        """Encode many short texts. Assumes the pattern does not split a piece further when matched in isolation."""
        get_cached = self._packed_ids.get
        return [get_cached(fragment) or self.encode(fragment) for fragment in fragments]

    def table(
        self, text: str, previous_text: str = "", previous_table: Sequence[int] = ()
    ) -> list[int]:
        """Return, for each byte of ``text``, the last token of its piece up to that byte.

        Given a previous version and its table, only the entries from the first changed byte to the end of
        the last changed piece are recomputed.
        """
        old, new = (
            [piece.encode() for piece in self._split(version)]
            for version in (previous_text, text)
        )
        prefix_len = _common_prefix_length(old, new)
        suffix_len = _common_prefix_length(
            old[prefix_len:][::-1], new[prefix_len:][::-1]
        )
        table = list(previous_table[: sum(map(len, old[:prefix_len]))])
        reused_entries = []
        if prefix_len < min(len(old), len(new)):
            num_reusable = _common_prefix_length(old[prefix_len][:-1], new[prefix_len])
            reused_entries = previous_table[len(table) : len(table) + num_reusable]
        for piece in new[prefix_len : len(new) - suffix_len]:
            table += self._piece_table(piece, reused_entries)
            reused_entries = []
        return table + list(
            previous_table[sum(map(len, old[: len(old) - suffix_len])) :]
        )

    def ids(self, table: Sequence[int]) -> list[int]:
        """Recover the token ids by backtracking through a last-token table."""
        token_ids, end = [], len(table)
        while end:
            token_ids.append(table[end - 1])
            end -= len(self._bytes[token_ids[-1]])
        return token_ids[::-1]

    def _piece_table(
        self, piece: bytes, reused_entries: Sequence[int] = ()
    ) -> list[int]:
        last_tokens = [_NO_TOKEN, *reused_entries]
        is_valid_pair = self._fits
        next_pos = len(reused_entries)
        for end_pos, (token, size) in self._endings.iter(
            piece.decode("latin-1"), max(0, next_pos - self._longest)
        ):
            if end_pos == next_pos and is_valid_pair[last_tokens[-size], token]:
                last_tokens.append(token)
                next_pos += 1
        # By convention a piece that is a token is encoded as that token, even if no merges lead to it.
        last_tokens[-1] = self._ranks.get(piece, last_tokens[-1])
        return last_tokens[1:]

    def _is_encoding(self, tokens: tuple[int, int]) -> bool:
        """Return whether merging the bytes of ``tokens``, lowest rank and leftmost first, reproduces them."""
        expected = [self._bytes[token] for token in tokens if token != _NO_TOKEN]
        parts = [_SINGLE_BYTES[byte] for token in expected for byte in token]
        while True:
            ranks = list(
                map(self._ranks.get, map(add, parts, parts[1:]), repeat(math.inf))
            )
            min_rank = min(ranks, default=math.inf)
            if min_rank == math.inf:
                return parts == expected
            index = ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]


def _common_prefix_length(left: Sequence, right: Sequence) -> int:
    return sum(
        1
        for _ in takewhile(
            lambda pair: pair[0] == pair[1], zip(left, right, strict=False)
        )
    )
