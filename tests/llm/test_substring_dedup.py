import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpora import edge_case_docs, edge_case_rows, random_text
from tests.support import create_df, collect_records, values
from velolake.llm import collection_bwt, queries, substring_dedup
from velolake.llm.batches import as_bytes
from velolake.llm.fragments import iter_fragments
from velolake.llm.task_files import WorkFiles

TEXTS_SCHEMA = "doc_id long, text string"


def reference_dedup(rows, min_bytes):
    """Yield each row's ID, byte length, duplicate spans and remaining bytes by counting all sliding windows."""

    def get_windows(text):
        return [
            text[start : start + min_bytes]
            for start in range(len(text) - min_bytes + 1)
        ]

    texts = [(row[1] or "").encode() for row in rows]
    counts = Counter(window for text in texts for window in get_windows(text))
    for row, text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start, window in enumerate(get_windows(text)):
            if counts[window] > 1:
                duplicate_mask[start : start + min_bytes] = b"x" * min_bytes
        spans = [
            dict(zip(("start", "end"), match.span()))
            for match in re.finditer(b"x+", duplicate_mask)
        ]
        yield row[0], len(text), spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def assert_matches_reference(docs_df, rows, min_bytes=200, **options):
    actual = [
        tuple(row.values())
        for row in collect_records(
            substring_dedup.remove_duplicate_substrings(docs_df, min_bytes, **options)
        )
    ]
    assert sorted(actual, key=repr) == sorted(
        reference_dedup(rows, min_bytes), key=repr
    )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.tuples(st.text("ab\0é", max_size=12), st.integers(0, 3)), max_size=8),
    st.sampled_from([1, 2, 5]),
)
def test_bwt_construction_matches_naive_suffix_sort(
    tmp_path_factory, indented_texts, phases
):
    strings = [text.encode() for text, _ in indented_texts]
    indents = np.array([indent for _, indent in indented_texts], int)
    text, boundaries = collection_bwt.add_terminators(
        *as_bytes(pa.array(strings, pa.binary()))
    )
    work_dir = tmp_path_factory.mktemp("columns")
    with WorkFiles(work_dir.as_uri()) as files:
        actual = [
            rows.tolist()
            for rows in collection_bwt.sorted_suffixes(
                text, boundaries, indents, phases, files
            )
        ]
    assert not any(work_dir.iterdir())

    for phase, rows in enumerate(actual):
        suffixes = sorted(
            (string[pos:], -indent - len(string), boundary + 1 + pos)
            for string, indent, boundary in zip(strings, indents, boundaries)
            for pos in range(len(string) + 1)
            if (indent + pos) % phases == phase
        )
        previous_suffixes = [b"", *(suffix for suffix, *_ in suffixes)]
        assert rows == [
            (start, len(os.path.commonprefix([previous, suffix])), text[start - 1])
            for previous, (suffix, _, start) in zip(previous_suffixes, suffixes)
        ]


@pytest.mark.parametrize("window, anchor", [(200, 50), (7, 2), (5, 5)])
def test_each_window_is_in_one_fragment_with_content_defined_anchor(window, anchor):
    rng = random.Random(window)
    passage = random_text(rng, 9000).encode()
    texts = [
        passage,
        b"",
        b"short",
        b"ab" * 300,
        *[b"tiny"] * 9000,
        b"moved " + passage,
    ]
    data, offsets = as_bytes(pa.array(texts))
    starts, anchors = [], {}
    for batch in iter_fragments(data, offsets, window, anchor):
        for anchor_hash, offset, length, anchor_offset in zip(*batch):
            for start in range(offset, offset + length - window + 1):
                window_anchor = (anchor_hash, offset + anchor_offset - start)
                assert (
                    anchors.setdefault(
                        data[start : start + window].tobytes(), window_anchor
                    )
                    == window_anchor
                )
                starts.append(start)
    assert starts == [
        pos
        for text, offset in zip(texts, offsets)
        for pos in range(offset, offset + len(text) - window + 1)
    ]


def test_handles_duplicates_shared_passages_overlaps_and_length_threshold(spark):
    rng = random.Random(3)
    passage, other, duplicate = (
        random_text(rng, 150, lang) for lang in ("north", "north", "east")
    )
    texts = [
        f"{random_text(rng, n)}{passage}{random_text(rng, 2 * n)}" for n in range(30)
    ]
    texts += [duplicate] * 40 + [
        duplicate.replace(duplicate[500:505], "?", 1),
        "ab" * 101,
        "c" * 200,
        "d" * 201,
    ]
    texts += [
        f"<{other[:199]}>",
        f"({other[:199]})",
        f"[{other[300:500]}]",
        f"{{{other[300:500]}}}",
    ]
    texts += [
        other[500:600],
        other[600:700],
        other[500:700],
        f"{duplicate[:150]}{passage[:210]}",
    ]
    rows = list(enumerate(texts))
    assert_matches_reference(create_df(spark, TEXTS_SCHEMA, rows), rows)


@pytest.mark.parametrize("min_bytes, phases", [(1, 1), (12, 1), (20, 16)])
def test_splits_skewed_anchors_without_missing_duplicates(spark, min_bytes, phases):
    rng = random.Random(min_bytes)
    rows = [
        (n, "".join(rng.choices("abé", [6, 3, 1], k=rng.randint(0, 60))))
        for n in range(300)
    ] + [(300, "z")]
    assert_matches_reference(
        create_df(spark, TEXTS_SCHEMA, rows),
        rows,
        min_bytes,
        collection_bytes=3000,
        phases=phases,
    )


def test_handles_edge_cases_empty_input_and_invalid_min_bytes(spark):
    assert_matches_reference(
        edge_case_docs(spark).withColumns(dict.fromkeys(("key", "file"), lit(0))),
        edge_case_rows(),
        min_bytes=30,
    )
    assert substring_dedup.remove_duplicate_substrings(
        create_df(spark, TEXTS_SCHEMA, [])
    ).isEmpty()
    with pytest.raises(ValueError):
        substring_dedup.remove_duplicate_substrings(edge_case_docs(spark), min_bytes=0)


def test_dedup_report_matches_reference_implementation(spark, small_data_dir):
    table = pq.read_table(f"{small_data_dir}/documents.parquet")
    rows = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in reference_dedup(rows, 200)
    ]
    assert values(queries.texts_without_repeats(spark, small_data_dir)) == sorted(
        expected
    )
