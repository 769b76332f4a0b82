"""Tokenisation of text batches into flat arrays, and 64-bit hashes of words and phrases."""

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wayleave.kernels.arrays import expand_counts

# The increment and the two multipliers of the SplitMix64 generator.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def _build_byte_class_table(*patterns: bytes) -> bytes:
    """Map each byte to the 1-based index of the first pattern it matches, or 0 if none match."""
    numbered = list(enumerate(patterns, 1))
    return bytes(
        next((n for n, pattern in numbered if re.match(pattern, bytes([b]))), 0)
        for b in range(256)
    )


# A word is a maximal run of bytes of the same class; bytes without a class are delimiters.
NON_SPACE = _build_byte_class_table(rb"[^\x20\x09-\x0d]")
LETTERS = _build_byte_class_table(rb"[0-9A-Za-z\x80-\xff]")
LETTERS_DIGITS_MARKS = _build_byte_class_table(
    rb"[A-Za-z\x80-\xff]", rb"[0-9]", rb"\n", rb"[^\x20\x09-\x0d]"
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(_HASH_MULTIPLIER)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def load_bytes(data: np.ndarray, start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Read up to eight bytes at each start offset as one integer. `data` must end in eight padding bytes."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    return uint64_view[start] & _LOW_BYTE_MASKS[np.minimum(count, 8)]


@dataclass
class Words:
    """Tokenised texts. Word i is `data[start[i]:end[i]]`; text t starts at word `first[t]` and byte `offsets[t]`."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, class_table: bytes = NON_SPACE, lower: bool = False
    ) -> "Words":
        """Tokenise a string or binary array. Nulls yield no words; `lower` affects only A-Z."""
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        offsets = np.frombuffer(
            texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
        )
        raw = (
            texts.buffers()[2][offsets[0] : offsets[-1]].to_pybytes()
            if offsets[-1] > offsets[0]
            else b""
        )
        offsets = offsets - offsets[0]
        byte_classes = np.frombuffer(
            b"\0" + raw.translate(class_table) + b"\0", np.uint8
        )
        is_boundary = byte_classes[1:] != byte_classes[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        start_idx = np.flatnonzero(byte_classes[1:][boundaries])
        start = boundaries[start_idx]
        data = np.frombuffer((raw.lower() if lower else raw) + bytes(8), np.uint8)
        return cls(
            data,
            offsets,
            start,
            boundaries[start_idx + 1],
            np.searchsorted(start, offsets),
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all its bytes."""
        length = self.end - self.start
        word_hashes = mix64(load_bytes(self.data, self.start, length)) + length.astype(
            np.uint64
        )
        long_words = np.flatnonzero(length > 8)
        if len(long_words):
            word_idx, chunk_idx = expand_counts((length[long_words] - 1) // 8)
            offset = self.start[long_words][word_idx] + 8 * (chunk_idx + 1)
            chunk_hashes = mix64(
                load_bytes(self.data, offset, self.end[long_words][word_idx] - offset)
                ^ mix64(chunk_idx)
            )
            word_hashes[long_words] += np.add.reduceat(
                chunk_hashes, np.flatnonzero(chunk_idx == 0)
            )
        return mix64(word_hashes)

    def phrase_hashes(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Return a rolling hash of the `length` words beginning at each word index in `start`."""
        size = len(self.start) + 1
        powers = np.cumprod(np.full(size, _HASH_MULTIPLIER, np.uint64))
        inverse_powers = np.cumprod(
            np.full(size, pow(_HASH_MULTIPLIER, -1, 1 << 64), np.uint64)
        )
        prefix_sums = np.zeros(size, np.uint64)
        np.cumsum(self.hashes * powers[:-1], out=prefix_sums[1:])
        return mix64(
            (prefix_sums[start + length] - prefix_sums[start]) * inverse_powers[start]
        )

    def phrases(self, start: np.ndarray, length: np.ndarray | int) -> pa.Array:
        """Return the `length` words beginning at each word index in `start`, joined by spaces."""
        bounds = np.append(np.column_stack([self.start, self.end]), self.offsets[-1])
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(bounds) - 1, buffers
        )
        length = np.broadcast_to(length, start.shape)
        phrase_idx, offset = expand_counts(length)
        phrase_words = words_and_gaps.take(2 * (start[phrase_idx] + offset))
        grouped = pa.LargeListArray.from_arrays(
            np.append(0, np.cumsum(length)), phrase_words
        )
        return pc.binary_join(grouped, pa.scalar(b" ", pa.large_binary()))
