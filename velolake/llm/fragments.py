"""Split texts into content-defined fragments so that identical windows can be grouped together.

A window's *anchor* is its minimizer (Roberts et al., 2004): the substring of length `anchor_bytes` with the
smallest hash, taking the leftmost on ties. Identical windows have the same anchor at the same offset. A *fragment*
is a run of consecutive windows that share one occurrence of an anchor. Every window therefore belongs to exactly
one fragment, and duplicate windows belong to fragments with equal anchors.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from velolake.llm.batches import concat_ranges

# Small enough for the intermediate arrays to fit in the CPU cache.
_WINDOWS_PER_BATCH = 1 << 15
_POSITION_MASK = np.uint64((1 << 17) - 1)
# 2^64 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Fragments(NamedTuple):
    """Each fragment's `anchor` hash, its `start` and `length` in the data, and the anchor's offset within it (`lead`)."""

    anchor: np.ndarray
    start: np.ndarray
    length: np.ndarray
    lead: np.ndarray


def iter_fragments(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int, anchor_bytes: int
) -> Iterator[Fragments]:
    """Yield the fragments of concatenated texts in batches. Windows never cross a text boundary."""
    crosses_boundary = np.zeros(len(data), bool)
    tail_lengths = np.minimum(np.diff(offsets), window_bytes - 1)
    crosses_boundary[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = True

    batch_start = 0
    n_windows = len(data) - window_bytes + 1
    while batch_start < n_windows:
        batch_size = min(_WINDOWS_PER_BATCH + window_bytes, n_windows - batch_start)
        hashes = _rolling_hashes(
            data[batch_start : batch_start + batch_size + window_bytes - 1],
            anchor_bytes,
        )
        anchors = _minimizer_positions(hashes, window_bytes - anchor_bytes + 1)
        anchors[crosses_boundary[batch_start : batch_start + batch_size]] = -1
        boundaries = np.concatenate(
            [[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, [batch_size]]
        )
        if batch_start + batch_size < n_windows and anchors[-1] >= 0:
            # The last fragment may extend past this batch, so defer it to the next one.
            boundaries = boundaries[:-1]
        starts, sizes = (
            values[anchors[boundaries[:-1]] >= 0]
            for values in (boundaries[:-1], np.diff(boundaries))
        )
        anchor_positions = anchors[starts]
        yield Fragments(
            hashes[anchor_positions].view(np.int64),
            batch_start + starts,
            sizes + window_bytes - 1,
            anchor_positions - starts,
        )
        batch_start += int(boundaries[-1])


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the increments that grow a window from size 1 to `width`, at most doubling it each time."""
    covered = 1
    while covered < width:
        yield min(covered, width - covered)
        covered *= 2


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    hashes = data * np.uint64(_HASH_MULTIPLIER)
    for level, step in enumerate(_doubling_steps(width)):
        scaled = hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER, 2**level, 2**64))
        hashes = np.add(scaled, hashes[step:], out=scaled)
    return hashes


def _minimizer_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum in each sliding window of `width` hashes. Positions replace the low bits."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(width):
        minima = np.minimum(minima[:-step], minima[step:])
    return (minima & _POSITION_MASK).view(np.int64)
