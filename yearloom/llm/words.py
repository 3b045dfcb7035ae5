"""Extract words and word n-grams from text batches as NumPy arrays of offsets and 64-bit hashes.

Operating directly on a batch's UTF-8 bytes avoids allocating a Python object per word, which lets a
task process tens of megabytes per second.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for the working arrays to stay in the CPU cache.
CHUNK_BYTES = 1 << 20

_PADDING = bytes(16)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def build_byte_class_table(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


NOT_SPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_class_table(rb"[0-9A-Za-z\x80-\xFF]")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each pair of start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def to_list_array(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split ``values`` into consecutive lists with the lengths given by ``counts``."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def slice_by_size(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive slices whose sizes sum to about ``limit``. Items are never split."""
    starts = np.flatnonzero(
        np.diff(counts_to_offsets(sizes)[:-1] // limit, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Return slices that split an array into chunks of whole texts of about :data:`CHUNK_BYTES`."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy() + 1)


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by the byte size of their ``text`` column."""
    for batch in batches:
        yield from (batch[row_slice] for row_slice in iter_text_slices(batch["text"]))


@dataclass(frozen=True)
class TextBuffer:
    """A contiguous buffer of newline-terminated texts. Null texts are treated as empty."""

    raw: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> TextBuffer:
        """Build a buffer from ``texts``, lowercasing ASCII letters if ``lower`` is set."""
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        offsets = counts_to_offsets(pc.binary_length(terminated).to_numpy())
        raw = terminated.buffers()[2][: offsets[-1]].to_pybytes() + _PADDING
        return cls(raw.lower() if lower else raw, offsets)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def flags(self, byte_class: bytes) -> np.ndarray:
        """Return a mask of the bytes in ``byte_class`` (see :func:`build_byte_class_table`)."""
        return np.frombuffer(self.raw.translate(byte_class), bool, self.bounds[-1])

    def count(self, byte_class: bytes) -> np.ndarray:
        """Count each text's bytes in ``byte_class``, which must exclude the newline."""
        return np.add.reduceat(self.flags(byte_class), self.bounds[:-1], dtype=np.int64)

    def packed(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Pack up to the first eight bytes of each span into a 64-bit integer."""
        uint64_view = np.ndarray((len(self.raw) - 7,), "<u8", self.raw, strides=(1,))
        return uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each span's full contents."""
        lengths = ends - starts
        hashes = (
            mix64(self.packed(starts, lengths))
            + lengths.astype(np.uint64) * _HASH_MULTIPLIER
        )
        long_spans = np.flatnonzero(lengths > 8)
        tail_blocks = (lengths[long_spans] - 1) // 8
        span_indices = np.repeat(long_spans, tail_blocks)
        offsets = 8 * concat_ranges(np.ones_like(tail_blocks), tail_blocks)
        tail_hashes = mix64(
            self.packed(starts[span_indices] + offsets, lengths[span_indices] - offsets)
        )
        tail_hashes = mix64(tail_hashes + offsets.astype(np.uint64) * _HASH_MULTIPLIER)
        hashes[long_spans] += np.add.reduceat(
            tail_hashes, counts_to_offsets(tail_blocks)[:-1]
        )
        return hashes

    def strings(self, starts: np.ndarray, ends: np.ndarray) -> pa.StringArray:
        """Return the spans as strings. Spans must align with UTF-8 character boundaries."""
        lengths = ends - starts
        data = np.frombuffer(self.raw, np.uint8)[concat_ranges(starts, lengths)]
        offsets = counts_to_offsets(lengths).astype(np.int32)
        return pa.StringArray.from_buffers(
            len(starts), pa.py_buffer(offsets), pa.py_buffer(data)
        )


@dataclass(frozen=True)
class TokenizedWords:
    """The words in a batch of texts, in order; ``bounds`` has each text's first word index."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: TextBuffer, byte_class: bytes = NOT_SPACE) -> TokenizedWords:
        """Tokenize into maximal runs of bytes in ``byte_class``, which must exclude the newline."""
        boundaries = np.flatnonzero(np.diff(texts.flags(byte_class), prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            starts,
            ends,
            texts.hashes(starts, ends),
            np.searchsorted(starts, texts.bounds),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def gram_counts(self, n: int) -> np.ndarray:
        """Return the number of word n-grams in each text."""
        return np.maximum(self.counts - n + 1, 0)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of each n-gram. N-grams never span texts."""
        start_indices = concat_ranges(self.bounds[:-1], self.gram_counts(n))
        rolling_hashes = self.hashes + np.uint64(n)
        for offset in range(1, n):
            rolling_hashes = (
                rolling_hashes[:-1] * _HASH_MULTIPLIER + self.hashes[offset:]
            )
        return start_indices, mix64(rolling_hashes[start_indices])
