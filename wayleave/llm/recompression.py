"""Recompression of word sequences, and selection of an anchor symbol for each window.

Following Jeż, "Recompression: a Simple and Powerful Technique for Word Equations" (2016), each round
replaces every run of a repeated symbol with a new symbol, then does the same for every adjacent
(left, right) pair. A symbol's name and side are derived by hashing its parts, so all tasks assign the
same names without sharing a dictionary.

Each symbol tracks its context: the span of words that determined its creation. A symbol is interior to a
window that contains its whole context, so it appears in every copy of that window regardless of surrounding text.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from wayleave.kernels.arrays import run_bounds, run_starts
from wayleave.llm.words import mix64

MAX_WINDOW_SIZE = 255


class Symbols(NamedTuple):
    """Symbols covering the word ranges [`start`, `end`), with context ranges [`low`, `high`)."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(values[indices] for values in self))


def recompress(word_hashes: np.ndarray, max_width: int) -> Iterator[Symbols]:
    """Yield the new symbols from each compression step whose context spans at most `max_width` words."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, positions, positions + 1, positions, positions + 1)
    round_number = 0
    while (symbols.high - symbols.low < max_width).any():
        round_number += 1
        symbols, is_new = _compress_runs(symbols, word_hashes)
        yield symbols.take(
            np.flatnonzero(is_new & (symbols.high - symbols.low <= max_width))
        )
        symbols, is_new = _compress_pairs(symbols, round_number, len(word_hashes))
        yield symbols.take(
            np.flatnonzero(is_new & (symbols.high - symbols.low <= max_width))
        )
        if len(symbols.name) == 1:
            return


def window_anchors(
    word_hashes: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of the anchor's context for the window starting at each word.

    The anchor is an interior symbol that depends only on the window's words, so identical windows have
    identical anchors. A context of half a window is preferred: it is wide enough to be selective and
    narrow enough to be shared with neighbouring windows. A window without interior symbols, such as
    one inside a long run, is its own anchor.
    """
    ranks_by_width = np.zeros((window_size + 1, len(word_hashes)), np.uint64)
    for symbols in recompress(word_hashes, window_size):
        width = symbols.high - symbols.low
        priority = np.where(
            width < window_size // 2, width, window_size + window_size // 2 - width
        ).astype(np.uint64)
        # Pack a sort key that orders by priority, then name, and also encodes the context's width and start.
        rank = (
            priority << 56
            | symbols.name >> 48 << 40
            | width.astype(np.uint64) << 32
            | symbols.low.astype(np.uint64)
        )
        np.maximum.at(
            ranks_by_width.reshape(-1),
            width.astype(np.int64) * len(word_hashes) + symbols.low,
            rank,
        )
    best_ranks = ranks_by_width[1]
    for wider_ranks in ranks_by_width[2:]:
        np.maximum(wider_ranks, best_ranks, out=wider_ranks)
        np.maximum(wider_ranks[:-1], best_ranks[1:], out=wider_ranks[:-1])
        best_ranks = wider_ranks
    low = (best_ranks & 0xFFFFFFFF).astype(np.int64)
    width = (best_ranks >> 32 & 0xFF).astype(np.int64)
    return np.where(best_ranks > 0, low, np.arange(len(word_hashes))), np.where(
        best_ranks > 0, width, window_size
    )


def _compress_runs(
    symbols: Symbols, word_hashes: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    first, last = run_bounds(run_starts(symbols.name))
    name = symbols.name[first]
    start = symbols.start[first]
    end = symbols.end[last]
    is_run = last > first
    name[is_run] = mix64(mix64(name[is_run]) ^ (last - first)[is_run].astype(np.uint64))
    low = np.minimum(np.minimum.reduceat(symbols.low, first), start - 1)
    high = np.maximum(np.maximum.reduceat(symbols.high, first), end + 1)
    # One differing word confirms a run boundary. Otherwise, include the neighbouring symbol's whole context.
    ambiguous_starts = (
        np.flatnonzero(word_hashes[end[:-1] - 1] == word_hashes[end[1:] - 1]) + 1
    )
    ambiguous_ends = np.flatnonzero(word_hashes[start[:-1]] == word_hashes[start[1:]])
    for ambiguous, neighbour in (
        (ambiguous_starts, first[ambiguous_starts] - 1),
        (ambiguous_ends, last[ambiguous_ends] + 1),
    ):
        low[ambiguous] = np.minimum(low[ambiguous], symbols.low[neighbour])
        high[ambiguous] = np.maximum(high[ambiguous], symbols.high[neighbour])
    return Symbols(name, start, end, low, high), is_run


def _compress_pairs(
    symbols: Symbols, round_number: int, num_words: int
) -> tuple[Symbols, np.ndarray]:
    is_left = (symbols.name >> round_number % 64 & 1).astype(bool)
    is_pair_end = np.append(False, is_left[:-1] & ~is_left[1:])
    first, last = run_bounds(~is_pair_end)
    is_pair = last > first
    name = symbols.name[first]
    name[is_pair] = mix64(mix64(name[is_pair]) + symbols.name[last[is_pair]])
    # Paired or not, a left symbol depends on the next symbol and a right symbol on the previous one.
    neighbour = first + 2 * is_left[first]
    low = np.minimum(
        symbols.low[first], np.pad(symbols.low, 1, constant_values=-1)[neighbour]
    )
    high = np.maximum(
        symbols.high[first],
        np.pad(symbols.high, 1, constant_values=num_words + 1)[neighbour],
    )
    return Symbols(name, symbols.start[first], symbols.end[last], low, high), is_pair
