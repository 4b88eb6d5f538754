"""Compact MinHash fingerprints for estimating the Jaccard similarity of documents.

Each shingle is hashed once and assigned to a bin, which keeps its minimum hash (Li, Owen and Zhang,
"One permutation hashing", 2012). Each empty bin probes the others in its own random order and
copies the first non-empty one (Shrivastava, "Optimal densification for fast and accurate
minwise hashing", 2017). Only a few low-order bits per bin are stored, and the estimate is corrected
for random collisions (Li and König, "b-bit minwise hashing", 2010).
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_count,
    greatest,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    transform,
    zip_with,
)

from starmart.functions.columns import ColumnOrName
from starmart.llm.frames import AliasedFrame, make_arrow_udf, to_utf8
from starmart.llm.words import shingle_hashes

_WORD_BITS = 64
_MAX_BINS = 2048


@dataclass(frozen=True)
class MinHasher:
    """Computes and compares fingerprints of `bins` values with `bits` bits each.

    The defaults use 128 bytes and estimate Jaccard similarity with a standard error below 0.04.
    """

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8, 16) or self.bins * self.bits % _WORD_BITS:
            raise ValueError(
                "bits must be 1, 2, 4, 8 or 16, and all bins must fill 64-bit words"
            )
        if not 0 < self.bins <= _MAX_BINS or self.shingle_words < 1:
            raise ValueError(
                f"there must be 1 to {_MAX_BINS} bins, and a word in each shingle"
            )

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Return the fingerprint of the full text, packed into an array of 64-bit words.

        Ignores ASCII case and whitespace differences. A text shorter than a shingle counts as one
        shingle. Nulls and texts with no words share a fingerprint that differs from all others.
        """
        return make_arrow_udf(self.sketch, "array<bigint>")(to_utf8(text))

    def likeness(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints."""
        mismatches = aggregate(zip_with(left, right, self._differing), lit(0), _add)
        # Bins with different minima still collide with probability 2 ** -bits.
        return greatest(lit(0.0), 1 - mismatches / (self.bins * (1 - 2.0**-self.bits)))

    def sketch(self, text: bytes) -> np.ndarray:
        """Compute the packed fingerprint of one UTF-8 text."""
        hashes = shingle_hashes(text, self.shingle_words)
        minima = self._bin_minima(hashes if len(hashes) else np.zeros(1, np.uint64))
        # Rehash with the bin index so that bins sharing a copied value collide independently.
        values = _splitmix64(minima + np.arange(self.bins, dtype=np.uint64)) & (
            2**self.bits - 1
        )
        shifts = np.arange(0, _WORD_BITS, self.bits, dtype=np.uint64)
        return (values.reshape(-1, len(shifts)) << shifts).sum(axis=1).view(np.int64)

    def _bin_minima(self, hashes: np.ndarray) -> np.ndarray:
        hashes = np.sort(hashes)
        bin_ids = ((hashes >> 32) * self.bins >> 32).astype(np.intp)
        min_indices = np.flatnonzero(np.diff(bin_ids, prepend=-1))
        return hashes[min_indices][
            self._probe_turns[:, bin_ids[min_indices]].argmin(axis=1)
        ]

    @cached_property
    def _probe_turns(self) -> np.ndarray:
        """Entry (i, j) is the rank of bin j in bin i's probe order; a bin probes itself first."""
        sort_keys = _splitmix64(np.arange(self.bins**2, dtype=np.uint64)).reshape(
            self.bins, -1
        )
        np.fill_diagonal(sort_keys, 0)
        return sort_keys.argsort(axis=1).argsort(axis=1).astype(np.uint16)

    def _differing(self, left: Column, right: Column) -> Column:
        """Count the bins that differ between two packed words."""
        xor = mismatch_bits = left.bitwiseXOR(right)
        for shift in range(1, self.bits):
            mismatch_bits = mismatch_bits.bitwiseOR(shiftrightunsigned(xor, shift))
        if self.bits > 1:
            mismatch_bits = mismatch_bits.bitwiseAND(
                sum(1 << i for i in range(0, _WORD_BITS, self.bits))
            )
        return bit_count(mismatch_bits)


def with_fingerprints(
    docs: DataFrame, hasher: MinHasher = MinHasher(), text: str = "text"
) -> DataFrame:
    """Add a MinHash `fingerprint` column. Identical texts get identical fingerprints."""
    aliased = AliasedFrame(docs, text=text)
    return aliased.restore(aliased.rows, fingerprint=hasher.fingerprint("text"))


def as_hex(fingerprint: ColumnOrName) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    hex_words = transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0"))
    return lower(array_join(hex_words, ""))


def _add(left: Column, right: Column) -> Column:
    return left + right


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function, using its published constants."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
