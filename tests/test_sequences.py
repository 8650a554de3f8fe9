"""Test that chunked scans match a sequential scan of each key's rows, regardless of chunk boundaries."""

from itertools import accumulate, groupby, pairwise

from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.support import create_df, values
from velolake.operators.sequences import Timeline, leading_rows

history_strategy = st.dictionaries(
    st.sampled_from(["a", "b", "c", "d", None]),
    st.dictionaries(st.integers(-30, 30), st.integers(0, 2), min_size=1),
    min_size=3,
)
CONSTANT_HISTORY = {"a": dict.fromkeys(range(20), 1), "b": {3: 0}}
few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)


def build_sequence(spark, history, chunk_length):
    rows = [
        (key, step, value)
        for key, steps in history.items()
        for step, value in steps.items()
    ]
    sorted_history = {key: sorted(steps.items()) for key, steps in history.items()}
    timeline = Timeline(("key",), ("step",), f"floor(step / {chunk_length})")
    return (
        timeline,
        create_df(spark, "key string, step int, value int", rows),
        sorted_history,
    )


@few_examples
@given(history_strategy, st.integers(1, 12))
@example(CONSTANT_HISTORY, 3)
def test_pairs(spark, history, chunk_length):
    timeline, df, sorted_history = build_sequence(spark, history, chunk_length)
    expected = [
        (key, a[0], b[0])
        for key, steps in sorted_history.items()
        for a, b in pairwise(steps)
        if a[1] != b[1]
    ]
    actual = values(
        timeline.pairs(df, "earlier.value <> later.value"),
        "key",
        "earlier.step AS a",
        "later.step AS b",
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@few_examples
@given(history_strategy, st.integers(1, 12))
@example(CONSTANT_HISTORY, 3)
def test_runs(spark, history, chunk_length):
    timeline, df, sorted_history = build_sequence(spark, history, chunk_length)
    expected = []
    for key, steps in sorted_history.items():
        runs = [
            [step for step, _ in run]
            for _, run in groupby(steps, key=lambda row: row[1] > 0)
        ]
        expected += [
            (key, len(run), run[0], run[-1], next_run[0])
            for run, next_run in pairwise([*runs, [None]])
        ]
    runs = timeline.runs(df, "(earlier.value > 0) <> (later.value > 0)")
    actual = values(
        runs, "key", "length", "first.step AS a", "last.step AS b", "next.step AS c"
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@few_examples
@given(history_strategy, st.integers(1, 12))
@example(CONSTANT_HISTORY, 3)
def test_running_aggregates(spark, history, chunk_length):
    timeline, df, sorted_history = build_sequence(spark, history, chunk_length)
    expected = []
    for key, steps in sorted_history.items():
        amounts = [value for _, value in steps]
        expected += [
            (key, *row)
            for row in zip(
                dict(steps), accumulate(amounts), [None, *accumulate(amounts, max)]
            )
        ]
    result_df = timeline.earlier_maxima(
        timeline.running_sums(df, {"total": "value"}), {"best": "value"}
    )
    assert sorted(
        values(result_df, "key", "step", "total", "best"), key=repr
    ) == sorted(expected, key=repr)


def test_leading_rows_keep_ties(spark):
    df = create_df(
        spark,
        "key string, step int, tag string",
        [("a", 1, "old"), ("a", 2, "x"), ("a", 2, "y"), ("b", 0, "z")],
    )
    assert values(leading_rows(df, "key", "step DESC"), "tag") == ["x", "y", "z"]
