"""Tokenise a batch of texts and hash the words without allocating a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from costlane.llm.arrays import (
    to_binary_array,
    to_list_array,
    concat_ranges,
    mix64,
    to_byte_buffer,
    find_true_runs,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """Tokenised texts: ``starts`` and ``ends`` index the UTF-8 ``data``, and ``bounds`` holds per-text word offsets."""

    def __init__(self, texts: pa.Array, lower_ascii: bool = False):
        data, text_offsets = to_byte_buffer(texts)
        if lower_ascii:
            data = data + ((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(
                ord("a") - ord("A")
            )
        self.data = data
        self.starts, self.ends, self.bounds = find_true_runs(
            (data != 0x20) & ((data < 0x09) | (data > 0x0D)), text_offsets
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word, computed in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)

        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunks)
        offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
        chunks = (
            uint64_view[self.starts[word_indices] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        )
        np.add.at(hashes, word_indices, mix64(chunks ^ mix64(offsets)))
        return mix64(hashes)

    def joined(self, mask: np.ndarray) -> pa.StringArray:
        """Join the words selected by ``mask`` with single spaces, returning one string per text."""
        word_indices = np.flatnonzero(mask)
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words = to_binary_array(self.data, offsets).take(2 * word_indices)
        return pc.binary_join(
            to_list_array(words, np.searchsorted(word_indices, self.bounds)), b" "
        ).view(pa.string())
