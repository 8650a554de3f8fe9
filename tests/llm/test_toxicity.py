"""Tests for toxicity scoring. All toxic words used here are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    DOCS_SCHEMA,
    LABELS_SCHEMA,
    edge_case_docs,
    explain_plan,
    random_text,
    with_conflicting_columns,
    insert_toxic_words,
)
from tests.support import create_df, collect_records, values
from velolake.llm import queries, toxicity
from velolake.llm.kneser_ney import ClassModels, ngrams
from velolake.llm.logistic import fit_logistic, fit_logistic_on_rows
from velolake.llm.words import count_words

CLASS_WORDS = (
    [b"banana", b"bandana", b"nab", b"banana", b"a"],
    [b"ban", b"dab", b"dab"],
)


def count_trigrams(words):
    return Counter(
        (b"\0\0" + word + b"\0")[start : start + 3]
        for word in words
        for start in range(len(word) + 1)
    )


def reference_probability(gram, counts, backoff, strength=0.0, seen_mass=1.0):
    context_counts = {
        other: count for other, count in counts.items() if other[:-1] == gram[:-1]
    }
    if not context_counts:
        return backoff
    backoff_weight = strength + 0.75 * len(context_counts)
    return (seen_mass * max(counts[gram] - 0.75, 0) + backoff_weight * backoff) / (
        sum(context_counts.values()) + strength
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    texts = [random_text(rng, rng.randint(20, 200)) for _ in range(300)]
    docs = [
        (100 + n, insert_toxic_words(rng, text) if n % 5 == 0 else text)
        for n, text in enumerate(texts)
    ]
    labels = [(100 + n, None, int(n % 5 == 0)) for n in range(300)]
    edge_case_labels = [
        (None, 1, 1),
        (1, 1, 0),
        (2, 1, None),
        (5, 1, 0),
        (5, 1, 0),
        (100, 1, 0),
        (101, 1, 7),
        (9999, 1, 1),
    ]
    corpus_df = with_conflicting_columns(create_df(spark, DOCS_SCHEMA, docs)).union(
        edge_case_docs(spark)
    )
    return toxicity.train(
        corpus_df,
        with_conflicting_columns(
            create_df(spark, LABELS_SCHEMA, labels + edge_case_labels)
        ),
    )


def test_words_are_lowercased_and_never_span_texts():
    words = count_words(pa.array(["skipped", "Ab-ab ÉA1", "", "b"]).slice(1))
    assert list(
        zip(words.row, words.vocabulary.take(words.word).to_pylist(), words.count)
    ) == [
        (0, b"ab", 2),
        (0, "éa1".encode(), 1),
        (2, b"b", 1),
    ]


def test_probabilities_match_kneser_ney_recursion_and_sum_to_one():
    class_counts = [count_trigrams(words) for words in CLASS_WORDS]
    pooled = class_counts[0] + class_counts[1]
    assert (
        Counter(
            gram.to_bytes(3) for gram in ngrams(pa.array(CLASS_WORDS[0]), 3)[0].tolist()
        )
        == class_counts[0]
    )
    bigrams = Counter(gram[1:] for gram in pooled)
    backoff_levels = (Counter(gram[1:] for gram in bigrams), bigrams, pooled)
    counts = np.array([[counter[gram] for counter in class_counts] for gram in pooled])
    models = ClassModels(
        np.array([int.from_bytes(gram) for gram in pooled]),
        counts,
        order=3,
        strength=2.0,
    )

    for context in (b"\0\0", b"\0d", b"an", b"za", b"zz"):
        grams = [context + bytes([byte]) for byte in range(256)]
        pooled_probs = [1 / 256] * 256
        for length, level in enumerate(backoff_levels, 1):
            pooled_probs = [
                reference_probability(gram[-length:], level, backoff)
                for gram, backoff in zip(grams, pooled_probs)
            ]
        pooled_probs = dict(zip(grams, pooled_probs))
        seen_mass = sum(pooled_probs[gram] for gram in grams if gram in pooled)
        expected = [
            [
                (
                    reference_probability(gram, counter, p, 2.0, seen_mass)
                    if gram in pooled
                    else p
                )
                for gram, p in pooled_probs.items()
            ]
            for counter in class_counts
        ]
        actual = models.probabilities(
            np.array([int.from_bytes(gram) for gram in grams])
        )
        np.testing.assert_allclose(actual, expected)
        np.testing.assert_allclose(actual.sum(axis=1), 1)


def test_scores_match_reference_implementation(spark):
    examples = [
        "banana " * 300 + "nab",
        "a bandana",
        "nab a ban",
        "dab " * 300,
        "dab bad " * 99,
        "bad dab a",
    ]
    labels = [(n, None, int(n >= 3)) for n in range(6)]
    model = toxicity.train(
        create_df(spark, DOCS_SCHEMA, list(enumerate(examples))),
        create_df(spark, LABELS_SCHEMA, labels),
        order=3,
    )
    class_counts = [
        count_trigrams(" ".join(texts).encode().split())
        for texts in (examples[:3], examples[3:])
    ]
    pooled = class_counts[0] + class_counts[1]
    bigrams = Counter(gram[1:] for gram in pooled)

    def pooled_probability(gram):
        probability = 1 / 256
        for length, level in enumerate(
            (Counter(gram[1:] for gram in bigrams), bigrams, pooled), 1
        ):
            probability = reference_probability(gram[-length:], level, probability)
        return probability

    def class_probability(gram, counts):
        backoff = pooled_probability(gram)
        seen_mass = sum(
            pooled_probability(other) for other in pooled if other[:2] == gram[:2]
        )
        return (
            reference_probability(gram, counts, backoff, model.strength, seen_mass)
            if gram in pooled
            else backoff
        )

    def reference_scores(words):
        non_toxic_ll, toxic_ll = (
            {
                word: sum(
                    math.log(class_probability(gram, counter))
                    for gram in count_trigrams([word]).elements()
                )
                for word in words
            }
            for counter in class_counts
        )
        log_ratios = {word: toxic_ll[word] - non_toxic_ll[word] for word in words}
        high_log_ratios = {
            word: value for word, value in log_ratios.items() if value > 2
        }
        features = [
            sum(ratios.get(word, 0) for word in words) / (len(words) + 100)
            for ratios in (log_ratios, high_log_ratios)
        ]
        features += [
            total / (len(log_ratios) + 100)
            for total in (sum(high_log_ratios.values()), len(high_log_ratios))
        ]
        score = 1 / (
            1
            + math.exp(
                -model.calibration.intercept
                - math.sumprod(features, model.calibration.weights)
            )
        )
        return score, *(
            sum(class_ll[word] for word in words) / len(words)
            for class_ll in (toxic_ll, non_toxic_ll)
        )

    texts = ["banana dab zoo", "nab " * 50 + "bad " * 7, "a"]
    actual = values(
        toxicity.score(create_df(spark, DOCS_SCHEMA, list(enumerate(texts))), model)
    )
    np.testing.assert_allclose(
        [row[1:] for row in actual],
        [reference_scores(text.encode().split()) for text in texts],
    )


def test_detects_toxic_words_in_unseen_forms_and_at_end_of_long_texts(spark, model):
    rng = random.Random(4)
    clean = [
        random_text(rng, 3),
        random_text(rng, 5000),
        random_text(rng, 100, "east"),
        "kari " * 500,
    ]
    toxic = [
        insert_toxic_words(rng, random_text(rng, 50)).upper(),
        insert_toxic_words(rng, random_text(rng, 50), ["grobnaxing"]),
        random_text(rng, 3000)
        + " "
        + insert_toxic_words(rng, "snurlp " * 10 + "grobnax grobnaxy grobnaxes " * 10),
    ]
    scores_df = toxicity.score(
        create_df(spark, DOCS_SCHEMA, list(enumerate(clean + toxic))), model
    )
    assert values(scores_df.filter(f"score >= {toxicity.THRESHOLD}"), "doc_id") == [
        4,
        5,
        6,
    ]
    assert "Exchange" not in explain_plan(scores_df)


def test_scores_and_keeps_all_edge_case_rows(spark, model):
    scores = collect_records(toxicity.score(edge_case_docs(spark), model))
    assert len(scores) == 10 and all(0 <= row["score"] < 0.5 for row in scores)
    wordless_scores = {
        (row["score"], row["toxic_log_likelihood"])
        for row in scores
        if row["doc_id"] in (1, 2, 3)
    }
    assert len(wordless_scores) == 1
    filtered_df = toxicity.drop_toxic(edge_case_docs(spark), model)
    assert (filtered_df.columns, filtered_df.count()) == (
        edge_case_docs(spark).columns,
        10,
    )
    assert toxicity.drop_toxic(
        edge_case_docs(spark).filter("doc_id = 1"),
        model,
        threshold=wordless_scores.pop()[0],
    ).isEmpty()


@pytest.mark.parametrize("labels", [[], [(5, 1, 0)]])
def test_scores_are_neutral_when_a_class_is_missing(spark, labels):
    model = toxicity.train(
        edge_case_docs(spark), create_df(spark, LABELS_SCHEMA, labels)
    )
    assert set(values(toxicity.score(edge_case_docs(spark), model), "score")) == {0.5}
    assert toxicity.score(create_df(spark, DOCS_SCHEMA, []), model).isEmpty()


def test_predicts_held_out_labels(spark, data_dir, duck):
    duck.register("toxicity_scores", queries.toxicity_scores(spark, data_dir).toArrow())
    rates_sql = "SELECT toxic, avg(predicted) FROM toxicity_scores JOIN labels USING (doc_id) WHERE held_out GROUP BY 1"
    positive_rates = dict(duck.sql(rates_sql).fetchall())
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.02


def test_training_counts_every_labelled_document(spark):
    docs_df = spark.range(100_000, 115_000).selectExpr(
        "id AS doc_id", "string(id) AS text", "int(id % 10 = 0) AS toxic"
    )
    counts_df = spark.read.parquet(
        f"{toxicity.train(docs_df, docs_df).counts.folder}/grams"
    )
    assert values(
        counts_df.filter("gram & 255 = 0"), "sum(ordinary)", "sum(toxic)"
    ) == [(13_500, 1_500)]


def test_scores_are_independent_of_shard_and_block_size(spark, monkeypatch):
    rng = random.Random(5)
    texts = [
        (
            insert_toxic_words(rng, random_text(rng, 40))
            if n % 3 == 0
            else random_text(rng, 40)
        )
        for n in range(60)
    ]
    docs_df = create_df(spark, DOCS_SCHEMA, list(enumerate(texts)))
    labels_df = docs_df.selectExpr("doc_id", "int(doc_id % 3 = 0) AS toxic")
    batches = [
        pa.array(batch)
        for batch in (
            texts[:9],
            [""],
            ["žluť 42 grobnaxing", random_text(rng, 30, "east")],
        )
    ]

    def compute_scores(model):
        return [
            list(row.values())
            for scores in toxicity._score_batches(batches, model)
            for row in scores.to_pylist()
        ]

    expected = compute_scores(toxicity.train(docs_df, labels_df))
    monkeypatch.setattr(toxicity, "SHARD_GRAMS", 50)
    monkeypatch.setattr(toxicity, "BLOCK_BYTES", 1)
    sharded_model = toxicity.train(docs_df, labels_df)
    assert sharded_model.counts.shards > 3
    np.testing.assert_allclose(compute_scores(sharded_model), expected, rtol=1e-6)


def test_distributed_calibration_matches_in_memory_fit(spark):
    rng = np.random.default_rng(6)
    labels = (rng.random(500) < 0.2).astype(int)
    features = np.column_stack(
        [rng.normal(2 * labels), rng.normal(size=500) * 100, np.ones(500)]
    )
    train_df = create_df(
        spark,
        "label int, a double, b double, c double",
        list(zip(labels.tolist(), *features.T)),
    )
    (actual, loss), expected = fit_logistic_on_rows(
        train_df.repartition(3), "abc", 0.1
    ), fit_logistic(features, labels, 0.1)
    np.testing.assert_allclose(
        actual.probabilities(features), expected.probabilities(features), rtol=1e-5
    )
    assert loss == pytest.approx(expected.loss(features, labels))
