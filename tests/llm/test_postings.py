import random
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.corpora import DOCS_SCHEMA
from tests.support import create_df, values
from velolake.llm import postings

PHRASES_SCHEMA = "phrase long, terms array<string>"


@pytest.fixture(scope="module")
def texts():
    """Synthetic texts where every other word is the same frequent term. Two also contain a rare term."""
    rng = random.Random(5)
    texts = [
        " ".join(f"the w{rng.randrange(3000)}" for _ in range(2000)) for _ in range(200)
    ]
    return [
        f"{text} the needle the" if doc_id in (3, 150) else text
        for doc_id, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def index(spark, texts, tmp_path_factory):
    index_dir = str(tmp_path_factory.mktemp("postings") / "an editor's index")
    postings.build_index(
        create_df(spark, DOCS_SCHEMA, list(enumerate(texts))).repartition(2), index_dir
    )
    return postings.open_index(spark, index_dir)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame that is written."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


def rows_scanned(df):
    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    return plan.collectLeaves().head().metrics().apply("numOutputRows").value()


def test_lexicon_matches_term_frequencies(index, texts):
    term_counts = Counter(word for text in texts for word in text.split())
    assert dict(values(index.lexicon)) == term_counts
    assert sum(index.sizes.values()) == term_counts.total()


def test_lookup_skips_pages_of_other_terms(spark, index):
    postings_df = postings.scan_postings(
        index, create_df(spark, "term string", [("needle",)])
    )
    assert postings_df.filter("term = 'needle'").count() == 2
    assert rows_scanned(postings_df) < index.postings.count() / 8
    assert rows_scanned(postings.read_indexed_rows(index)) < index.postings.count() / 8


def test_lookup_of_many_rare_terms_is_complete_and_skips_frequent_term(spark, index):
    terms_df = create_df(spark, "term string", [(f"w{i}",) for i in range(0, 3000, 3)])
    postings_df = postings.scan_postings(index, terms_df)
    assert values(postings_df.join(terms_df, "term").groupBy("term").count()) == values(
        index.lexicon.join(terms_df, "term")
    )
    assert rows_scanned(postings_df) < 0.65 * index.postings.count()


def test_phrase_search_does_not_shuffle_postings(
    spark, index, texts, no_broadcasts, written_plans
):
    phrases = [
        (1, ["the", "needle", "the"]),
        (2, ["the", "w7", "the"]),
        (3, ["the", "the"]),
        (4, ["the", "absent"]),
    ]
    matches_df = postings.search_phrases(
        index, create_df(spark, PHRASES_SCHEMA, phrases)
    ).join(postings.read_indexed_rows(index), "doc")
    assert values(matches_df, "phrase", "doc_id", "start") == [
        (phrase_id, doc_id, start)
        for phrase_id, terms in phrases
        for doc_id, words in enumerate(map(str.split, texts))
        for start in range(len(words))
        if words[start : start + len(terms)] == terms
    ]
    postings_plans = [plan for plan in written_plans if "Bucketed: true" in plan]
    assert len(postings_plans) == 2
    assert all(
        plan.count("Exchange ") == plan.count("BroadcastExchange ")
        for plan in postings_plans
    )


def test_index_leaves_no_tables_in_catalog(spark, index):
    assert spark.sql("SHOW TABLES LIKE 'segments_*'").isEmpty()


def test_opening_incomplete_index_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        postings.open_index(spark, str(tmp_path))
