"""Word offsets for a batch of texts, used to hash and remove word spans."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from boreline.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    mix64,
)

_HASH_BASE = 0x9E3779B97F4A7C15
_SPACE = np.uint8(ord(" "))


class WordSpans:
    """A batch of texts tokenised on ASCII whitespace, with words indexed across the whole batch.

    ``counts`` holds each text's word count and ``firsts`` the index of its first word.
    """

    def __init__(self, texts: pa.Array):
        terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        self._text_offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
        self._bytes = np.frombuffer(
            terminated.buffers()[2], np.uint8, self._text_offsets[-1]
        )
        self._in_word = (self._bytes != _SPACE) & (
            (self._bytes < 0x09) | (self._bytes > 0x0D)
        )
        self._begins, self._ends = (
            np.flatnonzero(np.diff(self._in_word, prepend=False)).reshape(-1, 2).T
        )
        bounds = np.searchsorted(self._begins, self._text_offsets)
        self.firsts = bounds[:-1]
        self.counts = np.diff(bounds)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start position within that text of every ``length``-word n-gram."""
        counts = np.maximum(self.counts - length + 1, 0)
        return lengths_to_parent_indices(counts), concat_ranges(
            np.zeros_like(counts), counts
        )

    def rolling_hashes(
        self, text_indices: np.ndarray, starts: np.ndarray, length: int
    ) -> np.ndarray:
        """Compute a 64-bit polynomial hash of each word span from two prefix sums."""
        content, begins, ends = self._spans(text_indices, starts, length)
        powers = np.cumprod(np.full(len(content) + 1, _HASH_BASE, np.uint64))
        prefix_sums = np.zeros(len(content) + 1, np.uint64)
        np.cumsum(content * powers[:-1], out=prefix_sums[1:])
        shift_factors = powers[len(content) - begins] * np.uint64(
            pow(_HASH_BASE, -len(content), 1 << 64)
        )
        return mix64((prefix_sums[ends] - prefix_sums[begins]) * shift_factors)

    def joined(
        self, text_indices: np.ndarray, starts: np.ndarray, length: int | np.ndarray
    ) -> Iterator[bytes]:
        """Return each span's words joined by single spaces."""
        content, begins, ends = self._spans(text_indices, starts, length)
        data = content.tobytes()
        return (
            data[begin:end]
            for begin, end in zip(begins.tolist(), (ends - 1).tolist(), strict=True)
        )

    def digests(
        self, text_indices: np.ndarray, starts: np.ndarray, length: int
    ) -> np.ndarray:
        """Return 128-bit digests of the word spans as two rows of 64-bit halves."""
        digest_bytes = b"".join(
            map(xxhash.xxh3_128_digest, self.joined(text_indices, starts, length))
        )
        return np.frombuffer(digest_bytes, "<u8").reshape(-1, 2).T

    def without(
        self, text_indices: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> pa.Array:
        """Return the texts with the given disjoint word spans and their trailing whitespace removed."""
        start_words = self.firsts[text_indices] + starts
        terminators = self._text_offsets[1:] - 1
        next_begins = np.append(self._begins, len(self._bytes))[start_words + lengths]
        sizes = (
            np.minimum(next_begins, terminators[text_indices])
            - self._begins[start_words]
        )
        keep_mask = np.ones(len(self._bytes), bool)
        keep_mask[concat_ranges(self._begins[start_words], sizes)] = keep_mask[
            terminators
        ] = False
        new_sizes = (
            np.diff(self._text_offsets)
            - 1
            - np.bincount(text_indices, sizes, len(self.counts)).astype(np.int64)
        )
        offsets = pa.py_buffer(lengths_to_offsets(new_sizes).astype(np.int32))
        return pa.StringArray.from_buffers(
            len(new_sizes), offsets, pa.py_buffer(self._bytes[keep_mask])
        )

    def _spans(
        self, text_indices: np.ndarray, starts: np.ndarray, length: int | np.ndarray
    ) -> tuple[np.ndarray, ...]:
        content, word_offsets = self._single_spaced()
        start_words = self.firsts[text_indices] + starts
        return content, word_offsets[start_words], word_offsets[start_words + length]

    def _single_spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes of all words, each followed by one space, and their byte offsets."""
        keep_mask = self._in_word.copy()
        keep_mask[self._ends] = True
        content = self._bytes[keep_mask]
        word_offsets = lengths_to_offsets(self._ends - self._begins + 1)
        content[word_offsets[1:] - 1] = _SPACE
        return content, word_offsets
