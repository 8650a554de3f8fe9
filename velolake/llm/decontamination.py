"""Finding benchmark passages in a training corpus, through its positional index. Built-in functions only."""

from pyspark.sql import DataFrame

from velolake.llm import postings
from velolake.llm.corpus import TEXT_EXPR
from velolake.llm.dropping import drop_rows_by_key
from velolake.operators.frames import stack, summarize
from velolake.sources.scratch import materialize, materialized, allocate_scratch_path


def find_benchmark_matches(
    index: postings.InvertedIndex,
    benchmark: DataFrame,
    window_words: int = 10,
    slop: int = 0,
) -> DataFrame:
    """Every occurrence of a benchmark window: `doc`, `start`, the `positions` hit, and the `item_ids` that have it.

    A window is `window_words` consecutive words of an item's `text`; a shorter item is one window, and one without
    words has none. A `slop` above zero also finds windows with words inserted or swapped.
    """
    if window_words < 1 or slop < 0:
        raise ValueError("window_words must be positive and slop not negative")
    items = benchmark.selectExpr(
        "item_id", f"{postings.extract_terms(TEXT_EXPR)} AS words"
    ).filter("size(words) > 0")
    starts = items.selectExpr(
        "*",
        f"explode(sequence(1, greatest(size(words) - {window_words} + 1, 1))) AS first",
    )
    windows = summarize(
        starts,
        [f"slice(words, first, {window_words}) AS terms"],
        "collect_set(item_id) AS item_ids",
    )
    windows = materialize(
        windows.selectExpr("monotonically_increasing_id() AS phrase", "*")
    )
    found = postings.search_phrases(index, windows.select("phrase", "terms"), slop)
    return postings.broadcast_or_salted_join(
        found, windows.select("phrase", "item_ids"), "phrase"
    ).drop("phrase")


@materialized
def contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """For every row, its `n_words`, the `n_hit` of them that lie in any window, and the sorted `item_ids` found.

    Whole texts are indexed, and null ones have no words. Rows with null or repeated ids are each reported.
    Overlapping and repeated windows hit a word once. An item without id hits words but is not listed. An empty
    benchmark hits nothing, and no documents give no rows.
    """
    index = postings.build_index(docs, allocate_scratch_path(docs.sparkSession))
    found = find_benchmark_matches(index, benchmark, window_words, slop)
    facts = stack(
        postings.read_indexed_rows(index),
        found.selectExpr("doc", "explode(positions) AS position").distinct(),
        found.selectExpr("doc", "explode(item_ids) AS item_id"),
    )
    return summarize(
        facts,
        ["doc"],
        *(f"max({column}) AS {column}" for column in ("doc_id", "row_key", "n_words")),
        "count(position) AS n_hit",
        "sort_array(collect_set(item_id)) AS item_ids",
    ).drop("doc")


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """The rows in which no benchmark window occurs, with all their columns."""
    hit = contamination(docs, benchmark, window_words, slop).filter("n_hit > 0")
    return drop_rows_by_key(docs, hit)
