"""Group sliding windows of text by their anchor (minimizer): the minimum n-gram hash within the window.

Identical windows have the same anchor regardless of position, and adjacent windows usually share one (Schleimer
et al., "Winnowing", SIGMOD 2003). A run of windows can therefore be shuffled as one short substring.
"""

from typing import NamedTuple

import numpy as np

from chartmill.llm.arrays import concat_ranges

MAX_RUN_LENGTH = 256

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Runs(NamedTuple):
    """Runs of windows that share an anchor, with each run's text index, offset in the full buffer and window count."""

    anchors: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def select(self, indexer: np.ndarray | slice) -> "Runs":
        """Return the runs selected by an index array, boolean mask or slice."""
        return Runs(*(field[indexer] for field in self))


def find_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int, ngram_size: int
) -> Runs:
    """Group all windows that lie within a single text into runs of at most `MAX_RUN_LENGTH`.

    Two identical windows in one run would make it periodic, with the anchor n-gram sliding out of the window
    while a copy remains inside. The run is split where that first happens, so a run that contains duplicate
    windows is never the only one with its anchor.
    """
    if len(data) < window_size:
        return Runs(*np.zeros((4, 0), np.int64))
    hashes = _hash_ngrams(data, ngram_size)
    anchors = _sliding_minimum(hashes, window_size - ngram_size + 1)
    is_start = np.append(True, anchors[1:] != anchors[:-1])
    is_start[offsets[offsets < len(anchors)]] = True
    anchor_repeats = 1 + np.flatnonzero(
        (hashes[: len(anchors) - 1] == anchors[1:]) & ~is_start[1:]
    )
    is_start[
        anchor_repeats[
            np.diff(
                np.searchsorted(np.flatnonzero(is_start), anchor_repeats), prepend=-1
            )
            > 0
        ]
    ] = True
    starts = np.flatnonzero(is_start)
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(anchors)), offsets[text_indices + 1] - window_size + 1
    )

    chunk_counts = np.maximum(0, ends - starts + MAX_RUN_LENGTH - 1) // MAX_RUN_LENGTH
    starts = np.repeat(starts, chunk_counts) + MAX_RUN_LENGTH * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    sizes = np.minimum(np.repeat(ends, chunk_counts) - starts, MAX_RUN_LENGTH)
    return Runs(
        anchors[starts].view(np.int64),
        np.repeat(text_indices, chunk_counts),
        starts,
        sizes,
    )


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the `ngram_size` bytes at each offset by repeatedly doubling the hashed width."""
    width = 8 if ngram_size >= 8 else 1
    hashes = _mix_hashes(
        np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,)).astype(
            np.uint64
        )
    )
    while step := min(width, ngram_size - width):
        hashes = _mix_hashes(hashes[:-step] * _HASH_MULTIPLIER + hashes[step:])
        width += step
    return hashes


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values *= _HASH_MULTIPLIER
    values ^= values >> 29
    return values


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    width = 1
    while step := min(width, window_size - width):
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values
