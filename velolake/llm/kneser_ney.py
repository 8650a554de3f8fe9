"""Class-conditional byte-level Kneser-Ney word models, with a backoff hierarchy shared by all classes.

Each n-gram is packed into an integer, one byte per position, with the predicted byte last. The zero byte pads the
start of a word and marks its end. Smoothing is interpolated Kneser-Ney (Chen and Goodman, 1998). The
class-specific level also uses the strength parameter of Teh's hierarchical Pitman-Yor model (2006).
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike

from velolake.llm.batches import as_bytes

MAX_ORDER = 7


def ngrams(words: pa.BinaryArray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte and end-of-word marker, and the index of its word."""
    data, offsets = as_bytes(words)
    symbols = np.insert(data, offsets[1:], 0).astype(np.int64)
    grams = symbols.copy()
    within_word = np.ones(len(symbols), bool)
    for lag in range(1, order):
        within_word[lag:] &= symbols[:-lag] > 0
        grams[lag:] |= (symbols[:-lag] * within_word[lag:]) << 8 * lag
    return grams, np.repeat(np.arange(len(words)), np.diff(offsets) + 1)


def log_likelihoods(
    words: pa.BinaryArray,
    order: int,
    probability_fn: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return the natural log-likelihood for each class and word, using n-gram probabilities from `probability_fn`."""
    grams, word_indices = ngrams(words, order)
    encoded = pa.array(grams).dictionary_encode()
    log_probs = np.log(probability_fn(encoded.dictionary.to_numpy()))
    return np.array(
        [
            np.bincount(word_indices, row[encoded.indices.to_numpy()], len(words))
            for row in log_probs
        ]
    )


class ClassModels:
    """One model per column of `counts`, which holds the per-class frequencies of the distinct `grams`.

    Each class stores only highest-order counts. Rare or unseen n-grams back off to the counts pooled over all
    classes, and then to their continuation counts. N-grams unseen in every class use only the shared levels.
    Otherwise the smallest class, which has the most backoff weight, would score highest on all out-of-domain text.
    Multiple `strength` values give one model per (strength, class) pair, ordered by strength first. If `only` lists
    the sorted n-grams that will be queried, class-specific levels are built only for their contexts.
    """

    def __init__(
        self,
        grams: np.ndarray,
        counts: np.ndarray,
        order: int,
        discount: float = 0.75,
        strength: ArrayLike = 50.0,
        only: np.ndarray | None = None,
    ) -> None:
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"order must be between 1 and {MAX_ORDER}")
        sort_indices = np.argsort(grams, kind="stable")
        grams, counts = grams[sort_indices], counts[sort_indices]
        self._shared = [_NgramLevel(grams, counts.sum(axis=1), discount)]
        for length in range(order - 1, 0, -1):
            suffixes, continuation_counts = np.unique(
                _ngram_suffix(self._shared[0].grams, length), return_counts=True
            )
            self._shared.insert(0, _NgramLevel(suffixes, continuation_counts, discount))
        if only is not None:
            context_mask = _lookup(
                only >> 8, np.ones(len(only), bool), grams >> 8, missing=False
            )
            grams, counts = grams[context_mask], counts[context_mask]
        _, context_ids = _unique_with_inverse(grams >> 8)
        seen_mass = np.bincount(
            context_ids, self._shared_probabilities(grams) * counts.any(axis=1)
        )[context_ids]
        strengths = np.atleast_1d(strength)
        self._own = [
            _NgramLevel(grams, class_counts, discount, value, seen_mass)
            for value in strengths
            for class_counts in counts.T
        ]

    def probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Return the probability of the last byte given its context, for each class and n-gram."""
        shared_probs = self._shared_probabilities(grams)
        is_seen = self._shared[-1].kept(grams) > 0
        return np.array(
            [
                np.where(is_seen, level.interpolate(grams, shared_probs), shared_probs)
                for level in self._own
            ]
        )

    def _shared_probabilities(self, grams: np.ndarray) -> np.ndarray:
        shared_probs = np.full(len(grams), 1 / 256)
        for length, level in enumerate(self._shared, 1):
            shared_probs = level.interpolate(_ngram_suffix(grams, length), shared_probs)
        return shared_probs


class _NgramLevel:
    """Sorted n-grams of one order, with their discounted probabilities and per-context backoff weights."""

    def __init__(
        self,
        grams: np.ndarray,
        counts: np.ndarray,
        discount: float,
        strength: float = 0.0,
        mass: ArrayLike = 1.0,
    ) -> None:
        self.grams, discounted, counts = (
            values[counts > 0] for values in (grams, mass * (counts - discount), counts)
        )
        self._contexts, context_ids = _unique_with_inverse(self.grams >> 8)
        distinct_counts = np.bincount(context_ids)
        totals = np.bincount(context_ids, counts) + strength
        self._kept = discounted / totals[context_ids]
        self._passed_on = (strength + discount * distinct_counts) / totals

    def kept(self, grams: np.ndarray) -> np.ndarray:
        return _lookup(self.grams, self._kept, grams, missing=0.0)

    def interpolate(self, grams: np.ndarray, backoff: np.ndarray) -> np.ndarray:
        return (
            self.kept(grams)
            + _lookup(self._contexts, self._passed_on, grams >> 8, missing=1.0)
            * backoff
        )


def _unique_with_inverse(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values of a sorted array and each element's index into them."""
    is_first = np.diff(sorted_values, prepend=-1) != 0
    return sorted_values[is_first], np.cumsum(is_first) - 1


def _ngram_suffix(grams: np.ndarray, length: int) -> np.ndarray:
    return grams & (1 << 8 * length) - 1


def _lookup(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, missing: float
) -> np.ndarray:
    if not len(keys):
        return np.full(len(query_keys), missing)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], missing)
