"""Tests for the corpus pipeline. All toxic words and benchmark items are synthetic."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    DOCS_SCHEMA,
    LABELS_SCHEMA,
    random_low_quality_text,
    edge_case_rows,
    random_text,
    token_ids,
    with_conflicting_columns,
    insert_toxic_words,
)
from tests.support import create_df, values


def write(spark, data_dir, docs, labels, benchmark_items):
    with_conflicting_columns(create_df(spark, DOCS_SCHEMA, docs)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(spark, LABELS_SCHEMA, labels).write.parquet(f"{data_dir}/labels.parquet")
    create_df(spark, "item_id long, text string", benchmark_items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture
def planted(spark, tmp_path):
    """Write a corpus where ids 100-499 are toxic if they end in 0 and low quality if in 1. Most are labelled."""
    rng, texts = random.Random(11), {}
    for doc_id in range(100, 500):
        n_words = rng.choices([15, 40, 200, 20_000], [9, 9, 9, 1])[0]
        text = (
            random_low_quality_text(rng, n_words)
            if doc_id % 10 == 1
            else random_text(rng, n_words, rng.choice(["north", "south", "east"]))
        )
        texts[doc_id] = (
            insert_toxic_words(rng, text[:2000]) if doc_id % 10 == 0 else text
        )
    benchmark_text = random_text(rng, 30)
    original_text = random_text(rng, 4000)
    texts |= {
        600: original_text,
        601: original_text.replace(" ", "  ", 9),
        602: f"{original_text} more",
    }
    texts[603] = f"{random_text(rng, 99)} {benchmark_text}"
    docs = [
        (doc_id, text, "north", "a") for doc_id, text in texts.items()
    ] + edge_case_rows()[:-1]
    labels = [
        (doc_id, int(doc_id % 10 != 1), int(doc_id % 10 == 0))
        for doc_id in range(100, 400)
    ]
    return write(spark, tmp_path, docs, labels, [(1, benchmark_text), (2, None)])


def test_each_stage_drops_exactly_the_expected_rows(spark, planted, tmp_path):
    expected_dropped_ids = {
        "toxicity": list(range(100, 500, 10)),
        "quality": [1, 2, 3, *range(101, 500, 10)],
        "near_dedup": [5, 601, 602],
        "decontamination": [603],
    }
    docs_df = spark.read.parquet(f"{planted}/documents.parquet")
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        stage(spark, docs_df, planted).write.parquet(f"{tmp_path}/{name}")
        filtered_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert filtered_df.dtypes == docs_df.dtypes
        assert values(
            docs_df.exceptAll(filtered_df), "doc_id"
        ) == expected_dropped_ids.pop(name)
        docs_df = filtered_df
    assert not expected_dropped_ids
    token_counts = values(
        pack(spark, docs_df, planted).filter("start = 0 AND doc_id <= 200"),
        "doc_id",
        "doc_tokens",
    )
    texts = values(docs_df.filter("doc_id <= 200"), "doc_id", "text")
    assert token_counts == sorted(
        (doc_id, len(token_ids("byte_bpe_50k.json", text, 0))) for doc_id, text in texts
    )


def test_end_to_end_packs_only_clean_documents(spark, planted):
    clean_ids = [doc_id for doc_id in range(100, 500) if doc_id % 10 > 1]
    assert values(
        corpus_pipeline.run(spark, planted).filter("start = 0"), "doc_id"
    ) == [None, 4, 5, 6, 6, *clean_ids, 600]


def test_empty_input_yields_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path, [], [], [])).isEmpty()
