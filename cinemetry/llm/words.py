"""The words of a batch of texts as flat arrays, on which the operators' tasks compute."""

from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

# Odd multipliers with well-spread bits, those of the SplitMix64 generator.
_HASH_COMBINE_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


class Words:
    """The words of some texts, one text after the other.

    ``flat`` holds them all. Those of text ``i`` stand from ``offsets[i]`` up to ``offsets[i + 1]``.
    """

    def __init__(self, texts: pa.Array):
        trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
        lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        self.flat = lists.flatten()
        self.counts = (
            pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)
        )
        self.offsets = counts_to_offsets(self.counts)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.flat.dictionary_encode()

    @property
    def distinct(self) -> pa.Array:
        """Each word once."""
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """Per word, where it stands in ``distinct``."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def owners(self) -> np.ndarray:
        """Per word, the number of its text."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Add up one value per word."""
        sums = np.bincount(self.owners, values, len(self.counts))
        return sums.astype(np.float64 if values.dtype.kind == "f" else np.int64)

    def window_starts(self, width: int) -> np.ndarray:
        """The positions from which ``width`` words lie within one text."""
        last_owners = self.owners[width - 1 :]
        return np.flatnonzero(self.owners[: len(last_owners)] == last_owners)

    def window_hashes(self, width: int, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of the ``width`` words from each position, built by doubling the width."""
        hashes = xxh64(self.distinct, seed)[self.codes]
        span = 1
        while span < width:
            step = min(span, width - span)
            hashes = hashes[:-step] * _HASH_COMBINE_MULTIPLIER + hashes[step:]
            hashes ^= hashes >> np.uint64(31)
            hashes *= _HASH_MIX_MULTIPLIER
            span += step
        return hashes

    def covered(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Per word, whether it is among the ``width`` positions from one of ``starts``."""
        size = len(self.flat)
        opened = np.bincount(starts.clip(0, size), minlength=size + 1)
        closed = np.bincount((starts + width).clip(0, size), minlength=size + 1)
        return np.cumsum(opened - closed)[:size] > 0


def xxh64(strings: pa.Array, seed: int) -> np.ndarray:
    """The unsigned XXH64 of each string's UTF-8."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh64_intdigest, encoded, repeat(seed)), np.uint64, len(encoded)
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs of ``counts`` items starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
