"""Word n-gram sets, with MinHash LSH banding and exact intersection sizes."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from yearloom.llm.words import (
    TextBuffer,
    TokenizedWords,
    counts_to_offsets,
    mix64,
    concat_ranges,
)

_COLUMNS_PER_PRODUCT = 2048


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters. Two sets are candidates if all ``rows`` hashes match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> LshBanding:
        """Return the most selective banding that achieves ``recall`` for pairs at the threshold."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        required_hashes = math.ceil(math.log1p(-recall) / math.log1p(-threshold))
        raise ValueError(
            f"this recall needs {required_hashes} hashes, not {max_hashes}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share a band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH search settings for linking documents.

    A pair exactly at ``threshold`` shares a band with probability ``recall``, and more similar
    pairs with higher probability. The last three fields only tune performance. A bucket is
    oversized if it has more than ``crowd_nodes`` members, and a block holds about ``block_nodes``
    short texts or ``block_grams`` n-grams.
    """

    gram_words: int = 5
    threshold: float = 0.8
    recall: float = 0.99999
    max_hashes: int = 160
    seed: int = 0
    crowd_nodes: int = 32
    block_nodes: int = 256
    block_grams: int = 1 << 20

    @property
    def banding(self) -> LshBanding:
        """The LSH band and row counts that achieve the target recall."""
        return LshBanding.for_recall(self.threshold, self.recall, self.max_hashes)


@dataclass(frozen=True)
class NgramSets:
    """Non-empty sets of 64-bit n-gram hashes, concatenated into one flat array."""

    grams: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, ngram_size: int) -> NgramSets:
        """Build the n-gram set of each text. Empty or too-short texts produce a single n-gram."""
        words = TokenizedWords.of(TextBuffer.of(texts, lower=True))
        lengths = np.minimum(words.counts, ngram_size)
        counts = np.maximum(words.gram_counts(ngram_size), 1)
        offsets = counts_to_offsets(counts)
        grams = np.ones(offsets[-1], np.uint64)
        for length in np.unique(lengths[lengths > 0]).tolist():
            mask = lengths == length
            hashes = words.grams(length)[1][np.repeat(mask, words.gram_counts(length))]
            grams[np.repeat(mask, counts)] = hashes
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            grams[start:end].sort()
        is_first = np.concatenate(([True], grams[1:] != grams[:-1]))
        is_first[offsets[:-1]] = True
        return cls(
            grams[is_first], np.add.reduceat(is_first, offsets[:-1], dtype=np.int64)
        )

    @classmethod
    def from_lists(cls, lists: pa.ChunkedArray) -> NgramSets:
        """Build the sets from an Arrow list column."""
        lists = lists.combine_chunks()
        return cls(lists.flatten().to_numpy(), lists.value_lengths().to_numpy())

    def prefixes(
        self, frequencies: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the set and n-gram indices of each set's rarest n-grams, for prefix filtering.

        Two sets that meet the threshold must share at least one of these n-grams.
        """
        set_indices = np.repeat(np.arange(len(self.sizes)), self.sizes)
        rarity_order = np.lexsort((self.grams, frequencies, set_indices))
        prefix_lengths = (
            self.sizes - np.ceil(threshold * self.sizes - 1e-6).astype(int).clip(1) + 1
        )
        prefix_indices = rarity_order[
            concat_ranges(counts_to_offsets(self.sizes)[:-1], prefix_lengths)
        ]
        return set_indices[prefix_indices], prefix_indices

    def digests(self) -> pa.Array:
        """Return a 16-byte fingerprint of each set, for testing set equality."""
        starts = counts_to_offsets(self.sizes)[:-1]
        sums = [
            np.add.reduceat(values, starts)
            for values in (self.grams, mix64(self.grams))
        ]
        return pa.array([pair.tobytes() for pair in np.column_stack(sums)], pa.binary())

    def band_hashes(self, banding: LshBanding, seed: int) -> np.ndarray:
        """Return the LSH hashes as a matrix with one row per set and one column per band."""
        rng = np.random.default_rng(seed)
        starts = counts_to_offsets(self.sizes)[:-1]
        # The n-grams are already hashed, so multiplying by an odd number is a sufficient permutation.
        multipliers = (
            rng.integers(1 << 32, size=(banding.rows, banding.bands), dtype=np.uint32)
            | 1
        )
        grams32 = self.grams.astype(np.uint32) | 1
        hashes = np.tile(
            mix64(np.arange(banding.bands, dtype=np.uint64)), (len(starts), 1)
        )
        for row in multipliers:
            minhashes = [
                np.minimum.reduceat(grams32 * multiplier, starts) for multiplier in row
            ]
            hashes = mix64(hashes + np.column_stack(minhashes))
        return hashes.view(np.int64)

    def intersections(self, left: slice, right: slice) -> np.ndarray:
        """Return the intersection size of each set in ``left`` with each set in ``right``.

        Computed as a product of incidence matrices. N-grams found in only one set are skipped, and
        those found in exactly the same sets are merged into one weighted column, so near-duplicates
        need few columns.
        """
        num_sets = len(self.sizes)
        order = np.argsort(self.grams, kind="stable")
        grams = self.grams[order]
        set_indices = np.repeat(np.arange(num_sets), self.sizes)[order]
        starts = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
        doc_freqs = np.diff(starts, append=len(grams))
        membership_hashes = np.add.reduceat(
            mix64(np.arange(1, num_sets + 1, dtype=np.uint64))[set_indices], starts
        )
        shared = np.flatnonzero(doc_freqs > 1)
        _, unique_indices, weights = np.unique(
            membership_hashes[shared], return_index=True, return_counts=True
        )

        sizes = np.zeros((len(self.sizes[left]), len(self.sizes[right])))
        for offset in range(0, len(unique_indices), _COLUMNS_PER_PRODUCT):
            batch = slice(offset, offset + _COLUMNS_PER_PRODUCT)
            gram_indices = shared[unique_indices[batch]]
            incidence = np.zeros((num_sets, len(gram_indices)))
            columns = np.repeat(np.arange(len(gram_indices)), doc_freqs[gram_indices])
            incidence[
                set_indices[
                    concat_ranges(starts[gram_indices], doc_freqs[gram_indices])
                ],
                columns,
            ] = 1
            sizes += (incidence[left] * weights[batch]) @ incidence[right].T
        return sizes
