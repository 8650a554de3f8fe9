import hashlib
import random
import re
from collections import defaultdict

import pytest

from tests.llm.corpora import (
    DOCS_SCHEMA,
    edge_case_docs,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, values
from velolake.llm import decontamination, postings, queries, sql_forms

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_hits(text, items, window_words):
    words = text.split()
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        length = min(window_words, len(item_text.split()))
        ngrams = [
            item_text.split()[offset:][:length]
            for offset in range(len(item_text.split()) - length + 1)
            if length
        ]
        for start in range(len(words)):
            if words[start : start + length] in ngrams:
                hit_positions |= set(range(start, start + length))
                matched_item_ids.add(item_id)
    return len(words), len(hit_positions), sorted(matched_item_ids)


@pytest.mark.parametrize("broadcast_bytes", [postings.MAX_BROADCAST_BYTES, -1])
def test_hits_match_brute_force_when_all_terms_are_frequent(
    spark, no_broadcasts, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(postings, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(2)
    docs = [
        (doc_id, " ".join(rng.choices("abcd", k=rng.randrange(40))))
        for doc_id in range(60)
    ] + [(60, "a " * 30)]
    items = [
        (item_id, " ".join(rng.choices("abcde", k=3 + item_id))) for item_id in range(6)
    ]
    items += [(6, "a a a a a"), (7, ""), (8, items[2][1]), (9, "d d")]
    result_df = decontamination.contamination(
        create_df(spark, DOCS_SCHEMA, docs),
        create_df(spark, ITEMS_SCHEMA, items),
        window_words=4,
    )
    expected = [(doc_id, *brute_force_hits(text, items, 4)) for doc_id, text in docs]
    assert values(result_df, "doc_id", "n_words", "n_hit", "item_ids") == expected


def test_index_supports_exact_and_proximity_search(spark, tmp_path):
    texts = [
        "The RED-fox runs",
        "the red old fox runs",
        "red the fox runs",
        "the red a b c fox runs",
        "the red fox",
    ]
    index = postings.build_index(
        create_df(spark, DOCS_SCHEMA, list(enumerate(texts))), str(tmp_path / "index")
    )
    benchmark_df = create_df(spark, ITEMS_SCHEMA, [(1, "the red fox runs")])

    def find_matches(slop):
        matches_df = decontamination.find_benchmark_matches(
            index, benchmark_df, slop=slop
        )
        return values(
            matches_df.join(postings.read_indexed_rows(index), "doc"),
            "doc_id",
            "positions",
        )

    assert find_matches(slop=0) == [(0, [0, 1, 2, 3])]
    assert find_matches(slop=1) == [
        (0, [0, 1, 2, 3]),
        (1, [0, 1, 3, 4]),
        (2, [0, 1, 2, 3]),
    ]


def test_edge_case_rows_are_checked_independently(spark):
    rows = edge_case_rows()
    long_text_suffix = " ".join(rows[3][1].split()[-11:])
    duplicate_id_text = rows[7][1]
    items = [
        (1, long_text_suffix.upper()),
        (1, long_text_suffix),
        (None, duplicate_id_text),
        (2, None),
        (3, "ünï"),
        (4, "😀"),
        (5, rows[8][1]),
    ]
    benchmark_df = with_conflicting_columns(create_df(spark, ITEMS_SCHEMA, items))
    result_df = decontamination.contamination(edge_case_docs(spark), benchmark_df)
    assert values(result_df, "doc_id", "n_words", "n_hit", "item_ids") == [
        (None, 15, 15, [5]),
        (-7, 6, 1, [4]),
        *((doc_id, 0, 0, []) for doc_id in (1, 2, 3)),
        (4, 70_000, 11, [1]),
        (5, 30, 0, []),
        (5, 30, 0, []),
        (6, 20, 0, []),
        (6, 25, 25, []),
    ]
    clean_df = decontamination.decontaminate(edge_case_docs(spark), benchmark_df)
    assert clean_df.columns == edge_case_docs(spark).columns
    assert values(clean_df, "doc_id", "text") == [
        rows[i][:2] for i in (0, 1, 2, 4, 5, 6)
    ]


def test_empty_inputs_produce_no_hits(spark):
    docs_df = create_df(spark, DOCS_SCHEMA, [(1, "a b")])
    benchmark_df = create_df(spark, ITEMS_SCHEMA, [(1, "a b")])
    assert values(
        decontamination.contamination(docs_df, benchmark_df.limit(0)),
        "n_words",
        "n_hit",
    ) == [(2, 0)]
    assert decontamination.contamination(docs_df.limit(0), benchmark_df).isEmpty()


def test_report_matches_brute_force(spark, data_dir, duck):
    def tokenize(text):
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    items_by_ngram, expected = defaultdict(set), []
    for item_id, item_words in (
        (item_id, tokenize(text))
        for item_id, text in duck.sql("FROM benchmark").fetchall()
    ):
        for start in range(max(len(item_words) - 9, bool(item_words))):
            items_by_ngram[item_words[start : start + 10]].add(str(item_id))
    ngram_sizes = set(map(len, items_by_ngram))
    for doc_id, doc_words in (
        (row[0], tokenize(row[1]))
        for row in duck.sql("FROM documents ORDER BY doc_id").fetchall()
    ):
        spans = [
            (start, start + size)
            for size in ngram_sizes
            for start in range(len(doc_words) - size + 1)
        ]
        spans = [span for span in spans if doc_words[slice(*span)] in items_by_ngram]
        hit_positions = {position for span in spans for position in range(*span)}
        item_ids = sorted(
            {
                item_id
                for span in spans
                for item_id in items_by_ngram[doc_words[slice(*span)]]
            }
        )
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(doc_words),
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert values(queries.benchmark_contamination(spark, data_dir)) == expected


def test_report_matches_reference_sql(spark, data_dir, duck):
    assert_same_rows(
        queries.benchmark_contamination(spark, data_dir),
        duck.sql(sql_forms.BENCHMARK_CONTAMINATION),
    )
