"""Encoding batches of text with a tokenizer of the ``tokenizers`` library, each word only once.

The library spends most of its time on words that it has met before. A byte-level tokenizer never
lets a token cross certain places, such as the space before a word. Texts are cut there, and the
library sees only the pieces that a cache of fixed size lacks. The cache's key is the piece itself,
so the ids are exactly those of the whole text. Other kinds of tokenizer get whole texts.
"""

from __future__ import annotations

import itertools
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from yearloom.llm.words import (
    TextBuffer,
    counts_to_offsets,
    build_byte_class_table,
    mix64,
    concat_ranges,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_WHITESPACE = build_byte_class_table(rb"[\x20\x09-\x0D]")
_CONTROL_WHITESPACE = build_byte_class_table(rb"[\x09-\x0D]")
# First bytes of characters that cannot be white space.
_NON_WHITESPACE = build_byte_class_table(rb"[\x21-\x7E\xC3-\xE0\xE4-\xF4]")
_ALPHANUMERIC = build_byte_class_table(rb"[0-9A-Za-z]")
_PUNCTUATION = build_byte_class_table(rb"[\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E]")

# A key is two 64-bit numbers: up to 15 bytes of the piece, and its length.
_KEY_BYTES = 15


def read_tokenizer(path: str | None = None) -> str:
    """The JSON of a tokenizer; by default of the byte-level one in the folder ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "name a tokenizer file, or set TOKENIZER_DIR to the folder that holds it"
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


def get_vocab_size(tokenizer: Tokenizer) -> int:
    """One more than the highest id."""
    return max(tokenizer.get_vocab().values()) + 1


class Encoder:
    """Encodes texts without adding special tokens.

    With ``plain`` the strings of special tokens are ordinary text; otherwise they give their ids,
    as they do by default in the library. The cache takes 24 bytes for each of its slots.
    """

    def __init__(
        self, definition: str, plain: bool = False, cache_slots: int = 1 << 21
    ) -> None:
        # A task has one core, whereas the library would start a thread for each of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = plain
        splitter = tokenizer.pre_tokenizer
        self._may_cut = (
            isinstance(splitter, pre_tokenizers.ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
            and tokenizer.normalizer is None
        )
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        # Each slot has a key, and the place (start and count) of the piece's ids in the pool.
        self._slots = np.zeros((cache_slots, 3), np.uint64)
        self._pool = np.zeros(4 * cache_slots, np.uint32)
        self._used = 0

    def encode(self, array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and the number for each text. Null has none."""
        if self._used > 3 * len(self._slots):
            self._slots[:], self._used = 0, 0
        texts = TextBuffer.of(array)
        starts = np.flatnonzero(self._cuts(texts, array))
        places = self._places(texts, starts, np.diff(starts, append=texts.bounds[-1]))
        firsts, counts = places >> 32, places & 0xFFFFFFFF
        bounds = np.searchsorted(starts, texts.bounds)
        counts[bounds[1:] - 1] = 0  # The line feed after each text is not part of it.
        return self._pool[concat_ranges(firsts, counts)], np.add.reduceat(
            counts, bounds[:-1]
        )

    def _cuts(self, texts: TextBuffer, array: pa.Array) -> np.ndarray:
        """For each byte, whether a piece starts there."""
        cuts = np.zeros(texts.bounds[-1], bool)
        if self._may_cut:
            solid = texts.flags(_NON_WHITESPACE)[1:]
            cuts[:-1] = texts.flags(_WHITESPACE)[:-1] & solid
            cuts[1:] |= texts.flags(_CONTROL_WHITESPACE)[:-1] & solid
            cuts[1:] |= texts.flags(_ALPHANUMERIC)[:-1] & texts.flags(_PUNCTUATION)[1:]
            for token in self._added:
                if token.encode() in texts.raw:
                    whole = pc.match_substring(array, token).fill_null(False)
                    cuts &= ~np.repeat(
                        whole.to_numpy(zero_copy_only=False), np.diff(texts.bounds)
                    )
        cuts[texts.bounds[:-1]] = cuts[texts.bounds[1:] - 1] = True
        return cuts

    def _places(
        self, texts: TextBuffer, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Where the pool has the ids of each piece, after encoding the pieces that it lacks."""
        head = texts.packed(starts, lengths)
        tail = texts.packed(starts + 8, np.minimum(lengths, _KEY_BYTES) - 8)
        tail |= np.minimum(lengths, _KEY_BYTES + 1).astype(np.uint64) << np.uint64(56)
        slot = (mix64(mix64(head) ^ tail) % np.uint64(len(self._slots))).view(np.int64)
        held = self._slots.take(slot, axis=0)
        places = held[:, 2].copy()

        missed = np.flatnonzero((held[:, 0] != head) | (held[:, 1] != tail))
        pieces = texts.strings(
            starts[missed], starts[missed] + lengths[missed]
        ).dictionary_encode()
        places[missed] = self._pooled(pieces.dictionary.to_pylist())[
            pieces.indices.to_numpy()
        ]
        short = missed[lengths[missed] <= _KEY_BYTES]
        short = short[np.unique(slot[short], return_index=True)[1]]
        self._slots[slot[short]] = np.column_stack(
            (head[short], tail[short], places[short])
        )
        return places.view(np.int64)

    def _pooled(self, pieces: list[str]) -> np.ndarray:
        encodings = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        lists = [encoding.ids for encoding in encodings]
        counts = np.fromiter(map(len, lists), np.int64, len(lists))
        bounds = self._used + counts_to_offsets(counts)
        if bounds[-1] > len(self._pool):
            self._pool = np.resize(self._pool, bounds[-1])
        self._pool[bounds[0] : bounds[-1]] = list(itertools.chain.from_iterable(lists))
        self._used = bounds[-1]
        return (bounds[:-1] << 32 | counts).view(np.uint64)
