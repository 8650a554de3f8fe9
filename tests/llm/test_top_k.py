import math
import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, create_df, values
from velolake.llm import queries, sql_forms, top_k

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"
VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_rows, rows, k):
    results = []
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize(
    ("lists", "block_bytes", "span"),
    [(2, 1 << 20, 1000), (3, 400, 1), (9, 1 << 20, 2**28)],
)
def test_search_matches_brute_force_with_ties_and_skew(spark, lists, block_bytes, span):
    rng = random.Random(lists)
    rows = [
        (n - 50, [rng.randint(-span, span) for _ in range(7)] if n % 3 else [span] * 7)
        for n in range(600)
    ]
    query_rows = [*rows[::70], (9000, [0] * 7), (9001, [-span] * 7)]
    vectors_df = create_df(spark, VECTORS_SCHEMA, rows).repartition(5)
    result_df = top_k.search(
        create_df(spark, VECTORS_SCHEMA, query_rows), vectors_df, 10, lists, block_bytes
    )
    assert values(result_df) == brute_force_top_k(query_rows, rows, 10)


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    invalid_rows = [
        (1, None),
        (2, [1.0, None]),
        (3, [math.nan]),
        (4, [-math.inf, 1.0]),
        (None, [1.0]),
    ]
    valid_rows = [
        (0, [-0.0001, 1.0]),
        (5, [1.0]),
        (5, [1.0]),
        (6, []),
        (7, [0.5, 0.5, 9.0]),
        (7, [0.25, 4.0]),
    ]
    vectors_df = top_k.quantize(
        with_conflicting_columns(
            create_df(spark, EMBEDDINGS_SCHEMA, invalid_rows + valid_rows)
        )
    )
    assert values(vectors_df) == [
        (0, [-1, 1024]),
        (5, [1024]),
        (6, []),
        (7, [512, 512, 9216]),
    ]
    result_df = top_k.search(vectors_df.filter("vec_id = 0"), vectors_df)
    assert values(result_df) == [(0, 1, 7, 523_776), (0, 2, 6, 0), (0, 3, 5, -1024)]
    assert top_k.search(vectors_df.limit(0), vectors_df).isEmpty()
    assert top_k.search(vectors_df, vectors_df.limit(0)).isEmpty()


def test_search_cleans_up_query_broadcasts(spark):
    broadcast_dir = Path(spark.sparkContext._temp_dir)
    files_before = set(broadcast_dir.iterdir())
    rows = [(n, [n, 1]) for n in range(4)]
    vectors_df = create_df(spark, VECTORS_SCHEMA, rows)
    result_df = top_k.search(vectors_df, vectors_df, k=1, block_bytes=80)
    assert set(broadcast_dir.iterdir()) <= files_before
    assert values(result_df) == brute_force_top_k(rows, rows, 1)


def test_large_scores_are_exact_and_overflow_raises_only_for_returned_rows(spark):
    vectors_df = top_k.quantize(
        create_df(
            spark,
            EMBEDDINGS_SCHEMA,
            [(0, [2.4e6, 0]), (1, [2.4e6, 0]), (2, [2.5e6, 0]), (3, [-9e9])],
        )
    )
    query_df = vectors_df.filter("vec_id = 0")
    rows = values(vectors_df)
    assert values(top_k.search(query_df, vectors_df, k=2)) == brute_force_top_k(
        rows[:1], rows, 2
    )
    with pytest.raises(PySparkException, match="does not fit"):
        top_k.search(query_df, vectors_df, k=3)
    cancelling_rows = [(0, [2**40, 2**40]), (1, [2**40, 1 - 2**40]), (2, [0, 0])]
    result_df = top_k.search(
        create_df(spark, VECTORS_SCHEMA, cancelling_rows[:1]),
        create_df(spark, VECTORS_SCHEMA, cancelling_rows),
    )
    assert values(result_df) == brute_force_top_k(
        cancelling_rows[:1], cancelling_rows, 10
    )


def test_cutoff_limits_rescoring_to_k_blocks_per_query(spark, monkeypatch):
    rng = random.Random(5)
    rescore_counts = []
    original_within_cutoffs = top_k._TopKStages.within_cutoffs
    monkeypatch.setattr(
        top_k._TopKStages,
        "within_cutoffs",
        lambda stages, df: rescore_counts.append(df.count())
        or original_within_cutoffs(stages, df),
    )
    rows = [
        (n, [rng.randint(-99, 99) for _ in range(4)] if n % 3 else [99] * 4)
        for n in range(2000)
    ]
    result_df = top_k.search(
        create_df(spark, VECTORS_SCHEMA, rows[:20]),
        create_df(spark, VECTORS_SCHEMA, rows),
        k=3,
        block_bytes=2000,
    )
    assert values(result_df) == brute_force_top_k(rows[:20], rows, 3)
    # Each of the 20 queries should rescore at most 3 of the 40 blocks.
    assert rescore_counts[0] <= 20 * 3


def test_nearest_embeddings_match_brute_force(spark, data_dir, duck):
    embeddings = duck.sql("SELECT vec_id, embedding FROM embeddings").fetchall()
    rows = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in embeddings
    ]
    expected = brute_force_top_k([row for row in rows if row[0] % 100 == 0], rows, 10)
    assert values(queries.nearest_embeddings(spark, data_dir)) == expected


def test_nearest_embeddings_match_reference_sql(spark, data_dir, duck):
    assert_same_rows(
        queries.nearest_embeddings(spark, data_dir),
        duck.sql(sql_forms.NEAREST_EMBEDDINGS),
    )
