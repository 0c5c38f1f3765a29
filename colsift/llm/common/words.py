"""Vectorized word tokenization and 64-bit fingerprints of words and word n-grams."""

from __future__ import annotations

from functools import cached_property
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from colsift.llm.common.arrays import (
    lengths_to_offsets,
    packed,
    get_positions_in_row,
    get_row_indices,
    splitmix64,
    unpack_binary,
)

# A word is a sequence of characters other than ASCII whitespace.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


class Words:
    """A column of non-null texts, tokenized into words.

    Attributes:
        data: The concatenated bytes of all texts, each padded with eight trailing spaces.
        starts, ends: The start and end offsets of each word in ``data``.
        bounds: Word offsets per text; text ``i`` spans words ``bounds[i]`` to ``bounds[i + 1]``.
        text_starts: The start offset of each text in ``data``.
    """

    def __init__(self, texts: pa.Array) -> None:
        padded = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" " * 8)
        self.data, self.text_starts = unpack_binary(padded)
        self._in_word = self._is_word_byte(self.data)
        boundaries = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    @staticmethod
    def _is_word_byte(data: np.ndarray) -> np.ndarray:
        return (data != 0x20) & ((data < 0x09) | (data > 0x0D))

    def strings(self) -> pa.StringArray:
        """Return all words in order as a flat string array."""
        return packed(
            self.data[self._in_word],
            lengths_to_offsets(self.ends - self.starts),
            pa.string(),
        )

    @cached_property
    def fingerprints(self) -> np.ndarray:
        """The fingerprint of each word."""
        return self.head_fingerprints(self.ends - self.starts)

    def head_fingerprints(self, lengths: np.ndarray) -> np.ndarray:
        """Return the fingerprint of the first ``lengths`` bytes of each word."""
        uint64_view = np.ndarray(
            max(len(self.data) - 7, 0), "<u8", self.data, strides=(1,)
        )
        hashes = lengths.astype(np.uint64) * _HASH_MULTIPLIER
        pending = np.arange(len(lengths))
        for offset in range(0, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            block = (
                uint64_view[self.starts[pending] + offset]
                & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = splitmix64(hashes[pending] ^ block)
            pending = pending[remaining > 8]
        for i in pending:
            word_bytes = self.data[self.starts[i] : self.starts[i] + lengths[i]]
            hashes[i] = int.from_bytes(blake2b(word_bytes, digest_size=8).digest())
        return hashes

    def windows(
        self, width: int, short_texts: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints of all ``width``-word windows, in order, and per-text offsets.

        If ``short_texts`` is set, a non-empty text with fewer than ``width`` words is one window.
        """
        n_words = np.diff(self.bounds)
        offsets = lengths_to_offsets(
            np.maximum(n_words - width + 1, (n_words > 0) & short_texts)
        )
        # Zero-pad each text so that a short window does not extend into the next text.
        padded = np.zeros(self.bounds[-1] + width * len(self.bounds), np.uint64)
        padded[np.arange(self.bounds[-1]) + width * get_row_indices(self.bounds)] = (
            self.fingerprints
        )
        rolling_hashes = padded[:-width].copy()
        for i in range(1, width):
            rolling_hashes *= _HASH_MULTIPLIER
            rolling_hashes += padded[i : i - width]
        padded_starts = self.bounds[:-1] + width * np.arange(len(n_words))
        window_hashes = rolling_hashes[
            np.repeat(padded_starts, np.diff(offsets)) + get_positions_in_row(offsets)
        ]
        return splitmix64(window_hashes).view(np.int64), offsets
