"""Simple-8b encoding of token ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

The low 4 bits of each 64-bit word select how the other 60 are divided into equal-width slots. A slot stores
id + 1. Zero is an escape code meaning that the id is stored in a separate array, so that one wide id does not
force wide slots on its narrow neighbours. The two zero-width selectors encode runs of id 0.

Ids are encoded in blocks of `IDS_PER_BLOCK`, and no word crosses a block boundary. Offsets record where each block's
words and escapes start, so any range of blocks can be decoded independently, vectorized over all its words.
"""

from typing import NamedTuple

import numpy as np

from velolake.llm.batches import sizes_to_offsets

IDS_PER_BLOCK = 1024

# Slots per word and bits per slot, indexed by selector.
SLOTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

_SLOTS_BY_WIDTH = SLOTS[np.searchsorted(WIDTHS, np.arange(61))].astype(np.int16)


class Blocks(NamedTuple):
    """Encoded blocks. Each offset array holds one start offset per block, followed by the total length."""

    words: np.ndarray
    escapes: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray


def encode(ids: np.ndarray, escape_type: str = "<u4") -> Blocks:
    """Encode ids, which must fit in `escape_type`. Words are packed greedily; only the last block may be partial."""
    values = ids.astype(np.uint64) + 1
    widths = np.frexp(values)[1].astype(np.uint8)
    widths[ids == 0] = 0
    escaped = np.flatnonzero(_should_escape(widths, 8 * np.dtype(escape_type).itemsize))
    values[escaped], widths[escaped] = 0, 1

    selectors = _choose_selectors(widths)
    starts = _word_starts(selectors)
    selectors = selectors[starts]
    words = selectors.astype("<u8")
    for selector in np.unique(selectors[WIDTHS[selectors] > 0]):
        word_indices = np.flatnonzero(selectors == selector)
        slots = values[starts[word_indices] + np.arange(SLOTS[selector])[:, None]]
        words[word_indices] |= np.bitwise_or.reduce(slots << _shifts(selector))

    bounds = np.append(np.arange(0, len(ids), IDS_PER_BLOCK), len(ids))
    return Blocks(
        words,
        ids[escaped].astype(escape_type),
        starts.searchsorted(bounds),
        escaped.searchsorted(bounds),
    )


def decode(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """Decode the words and escapes of consecutive blocks into little-endian uint32 ids."""
    selectors = (words & 15).astype(np.uint8)
    starts = sizes_to_offsets(SLOTS[selectors])
    values = np.ones(starts[-1], np.uint64)
    for selector in np.unique(selectors[WIDTHS[selectors] > 0]):
        word_indices = np.flatnonzero(selectors == selector)
        slots = words[word_indices] >> _shifts(selector) & np.uint64(
            (1 << WIDTHS[selector]) - 1
        )
        values[starts[word_indices] + np.arange(SLOTS[selector])[:, None]] = slots
    ids = (values - 1).astype("<u4")
    ids[values == 0] = escapes
    return ids


def _should_escape(widths: np.ndarray, escape_bits: int) -> np.ndarray:
    """Return a mask of ids that cost fewer bits to escape than to pack inline by widening their neighbours' slots."""
    slots = _SLOTS_BY_WIDTH[widths]
    neighbour_slots = np.minimum(slots[:-2], slots[2:])
    escape_mask = np.zeros(len(widths), bool)
    escape_mask[1:-1] = (
        64 * (neighbour_slots - slots[1:-1]) > escape_bits * neighbour_slots
    )
    return escape_mask


def _choose_selectors(widths: np.ndarray) -> np.ndarray:
    """For each position, return the selector with the most slots that a word starting there can fill in its block."""
    sentinel_width = WIDTHS[-1] + 1
    blocks = np.pad(
        widths, (0, -len(widths) % IDS_PER_BLOCK), constant_values=sentinel_width
    ).reshape(-1, IDS_PER_BLOCK)
    blocks = np.pad(blocks, ((0, 0), (0, SLOTS[0])), constant_values=sentinel_width)
    max_widths = np.zeros((len(blocks), IDS_PER_BLOCK), np.uint8)
    selectors = np.full_like(max_widths, len(SLOTS))
    n_scanned = 0
    # If a selector fits, so does every selector with fewer slots, so it is enough to count the ones that fit.
    for slots, width in zip(SLOTS[::-1].tolist(), WIDTHS[::-1].tolist()):
        for offset in range(n_scanned, slots):
            np.maximum(
                max_widths, blocks[:, offset : offset + IDS_PER_BLOCK], out=max_widths
            )
        n_scanned, fits = slots, max_widths <= width
        if not fits.any():
            break
        selectors -= fits
    return selectors.ravel()[: len(widths)]


def _word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the index of the first id in each word, vectorizing the scan across blocks."""
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), IDS_PER_BLOCK)
    while len(positions):
        is_start[positions] = True
        positions = positions + SLOTS[selectors[positions]]
        positions = positions[
            (positions % IDS_PER_BLOCK > 0) & (positions < len(selectors))
        ]
    return np.flatnonzero(is_start)


def _shifts(selector: int) -> np.ndarray:
    return (4 + WIDTHS[selector] * np.arange(SLOTS[selector]))[:, None].astype(
        np.uint64
    )
