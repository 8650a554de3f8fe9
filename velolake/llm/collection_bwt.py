"""External-memory construction of the suffix array, Burrows-Wheeler transform (BWT) and LCP array of many strings.

Implements Bauer, Cox and Rosone (2013), with the longest common prefix (LCP) extension of Cox, Garofalo, Rosone and
Sciortino (2016). The strings are treated as rows of a matrix. Each iteration moves one column to the left and inserts
one more suffix of every string into the sorted suffixes. Insert positions are derived from the symbols preceding
the sorted suffixes (the BWT), so suffixes are never compared directly.

Each iteration sequentially reads the sorted suffixes from one file and writes them to a new one. To reduce I/O, a
symbol can be tagged with its *phase*, its column index modulo `n_phases`. Suffixes then sort by phase first, each
phase has its own file, and an iteration rewrites only one file. A single phase gives the standard byte-level BWT.
"""

from collections.abc import Iterator

import numpy as np

from velolake.llm.task_files import WorkFiles

# Sentinel placed before and after every string. It never occurs in UTF-8 and never counts as a match.
END = 0xFF
MAX_STRING_BYTES = 0xFFFF

# One sorted suffix: its start offset in the text, its LCP with the previous suffix, and its preceding byte.
ROW_DTYPE = np.dtype(
    {
        "names": ["start", "common", "symbol"],
        "formats": ["<u4", "<u2", "u1"],
        "itemsize": 8,
    }
)


def add_terminators(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Insert `END` around each string. Return the resulting text and the offset of each `END`."""
    return np.insert(data, offsets, END), offsets + np.arange(len(offsets))


def sorted_suffixes(
    text: np.ndarray,
    boundaries: np.ndarray,
    start_columns: np.ndarray,
    n_phases: int,
    files: WorkFiles,
) -> Iterator[np.ndarray]:
    """Yield each phase's suffixes as a `ROW_DTYPE` array in ascending order, empty suffixes first.

    `text` and `boundaries` come from `add_terminators`, and `start_columns` gives each string's first column.
    Equal suffixes are ordered by their strings' end columns, descending, and then by input order.
    """
    lengths = np.diff(boundaries) - 1
    if lengths.max(initial=0) > MAX_STRING_BYTES or len(text) >> 32:
        raise ValueError("a string or the collection is too long")
    end_columns = start_columns + lengths
    n_empty = np.zeros(n_phases, np.int64)
    starts = insert_positions = lcp_positions = lcp_values = np.empty(0, np.int64)
    for column in range(end_columns.max(initial=-1), -1, -1):
        phase = column % n_phases
        empty_starts = boundaries[1:][end_columns == column]
        insert_positions = np.concatenate(
            [
                n_empty[phase] + np.arange(len(empty_starts)),
                n_empty[phase] + len(empty_starts) + insert_positions,
            ]
        )
        starts = np.concatenate([empty_starts, starts])
        n_empty[phase] += len(empty_starts)

        new_rows = np.zeros(len(starts), ROW_DTYPE)
        new_rows["start"], new_rows["symbol"] = starts, text[starts - 1]
        rows, is_new = _insert_rows(
            np.frombuffer(files.take(phase), ROW_DTYPE), insert_positions, new_rows
        )
        rows["common"][n_empty[phase] + lcp_positions] = lcp_values
        files.put(phase, rows.view(np.uint8))
        starts, insert_positions, lcp_positions, lcp_values = _extend_suffixes(
            rows, is_new
        )
    for phase in range(n_phases):
        yield np.frombuffer(files.take(phase), ROW_DTYPE)


def _insert_rows(
    old_rows: np.ndarray, positions: np.ndarray, new_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Insert `new_rows` at the ascending output `positions`. Return the merged rows and a mask of the new ones."""
    rows = np.empty(len(old_rows) + len(new_rows), np.uint64)
    is_new = np.zeros(len(old_rows) + len(new_rows), bool)
    rows[positions], is_new[positions] = new_rows.view(np.uint64), True
    rows[~is_new] = old_rows.view(np.uint64)
    return rows.view(ROW_DTYPE), is_new


def _extend_suffixes(rows: np.ndarray, is_new: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the next iteration's suffix starts and insert positions, and the positions and values of its LCP updates.

    Suffixes extended by the same symbol keep their relative order. If two of them become adjacent, their LCP is
    one plus the minimum LCP over the range between the original suffixes.
    """
    symbols = rows["symbol"].copy()
    source_indices = symbols.argsort(kind="stable")[: np.count_nonzero(symbols != END)]
    needs_update = is_new[source_indices]
    insert_positions = np.flatnonzero(needs_update)
    needs_update[1:] |= needs_update[:-1].copy()
    lcp_positions = np.flatnonzero(needs_update)

    previous = source_indices[lcp_positions - 1]
    current = source_indices[lcp_positions]
    same_symbol = np.flatnonzero(
        (symbols[previous] == symbols[current]) & (lcp_positions > 0)
    )
    lcp_values = np.zeros(len(lcp_positions), ROW_DTYPE["common"])
    lcp_values[same_symbol] = 1 + _range_minima(
        rows["common"].copy(), previous[same_symbol] + 1, current[same_symbol]
    )
    return (
        rows["start"][source_indices[insert_positions]] - 1,
        insert_positions,
        lcp_positions,
        lcp_values,
    )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each inclusive range, covering it with two power-of-two blocks as in a sparse table."""
    minima = values[ends]
    queries = np.flatnonzero(starts < ends)
    width = 1
    levels = np.frexp((ends[queries] - starts[queries]).astype(float))[1].astype(
        np.uint8
    )
    for level in range(1, levels.max(initial=0) + 1):
        level_queries = queries[np.flatnonzero(levels == level)]
        minima[level_queries] = np.minimum(
            values[starts[level_queries]], values[ends[level_queries] - width + 1]
        )
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
    return minima
