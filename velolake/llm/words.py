"""Bag-of-words counts for a batch of texts, used as classifier input."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from velolake.llm.batches import as_bytes, to_binary_array, sizes_to_offsets

_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class WordCounts:
    """Sparse word counts, sorted by row: `vocabulary[word[i]]` occurs `count[i]` times in text `row[i]`."""

    vocabulary: pa.BinaryArray
    row: np.ndarray
    word: np.ndarray
    count: np.ndarray
    n_texts: int

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-entry `values` for each text."""
        return np.bincount(self.row, values, self.n_texts)

    def greatest(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum of the per-entry `values` for each text, with a lower bound of zero."""
        result = np.zeros(self.n_texts, values.dtype)
        np.maximum.at(result, self.row, values)
        return result


def count_words(texts: pa.Array) -> WordCounts:
    """Count lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    data, offsets = as_bytes(pc.utf8_lower(texts))
    in_word = _IS_WORD_BYTE[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    words = to_binary_array(
        data[in_word], sizes_to_offsets(ends - starts)
    ).dictionary_encode()
    row_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    packed_keys, counts = np.unique(
        row_indices << 32 | words.indices.to_numpy(), return_counts=True
    )
    return WordCounts(
        words.dictionary,
        packed_keys >> 32,
        packed_keys & 0xFFFFFFFF,
        counts,
        len(texts),
    )
