import random

import numpy as np
import pytest

from tests.llm.corpora import (
    DOCS_SCHEMA,
    edge_case_docs,
    explain_plan,
    random_text,
    with_conflicting_columns,
)
from tests.support import create_df, values
from velolake.llm import language_id, queries
from velolake.llm.byte_cnn import PAD_BYTE, KERNEL_WIDTHS, WINDOW_BYTES, ByteCnn
from velolake.llm.corpus import bounded_sample


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(7)
    languages = ["north"] * 600 + ["south"] * 30 + ["east"] * 30
    docs_df = create_df(
        spark,
        DOCS_SCHEMA,
        [(n, random_text(rng, 60, lang), lang) for n, lang in enumerate(languages)],
    )
    return language_id.train(
        with_conflicting_columns(docs_df).union(edge_case_docs(spark)),
        max_examples=150,
        steps=150,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteCnn(
        *(param.astype(float) for param in vars(ByteCnn.untrained(3, 2, rng)).values())
    )
    windows = rng.integers(0, 12, (5, 16))
    labels = np.array([0, 1, 2, 1, 0])
    windows[0, 9:] = PAD_BYTE

    def compute_loss():
        return -network.log_probabilities(windows)[np.arange(5), labels].mean()

    for name, gradient in vars(network.gradients(windows, labels)).items():
        parameters = getattr(network, name)
        direction = rng.normal(size=gradient.shape) * (
            (parameters != 0) | name.endswith("biases")
        )
        loss_before = compute_loss()
        parameters += 1e-7 * direction
        assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
            (gradient * direction).sum(), abs=1e-5
        ), name


def test_sample_is_bounded_and_balanced_across_strata(spark):
    df = spark.range(20_000).selectExpr("id", "id < 200 AS is_rare")
    rare_flags = values(bounded_sample(df, 200, "id", strata="is_rare"), "is_rare")
    assert (
        len(rare_flags) <= 200
        and min(rare_flags.count(True), rare_flags.count(False)) > 70
    )


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(8)
    texts = [
        f"{random_text(rng, 500)} {random_text(rng, 5000, 'south')}",
        random_text(rng, 4, "east").upper(),
        "12 + 3 = ½ … 😀",
    ]
    predictions_df = language_id.predict_language(
        create_df(spark, DOCS_SCHEMA, list(enumerate(texts))), model
    )
    assert values(predictions_df, "doc_id", "lang_pred") == [
        (0, "south"),
        (1, "east"),
        (2, "und"),
    ]
    assert "Exchange" not in explain_plan(predictions_df)


def test_training_learns_from_any_position_in_text(spark):
    rng = random.Random(1)
    languages = ["north", "east"] * 10
    train_rows = [
        (n, "1234567 " * 500 + random_text(rng, 40, lang), lang)
        for n, lang in enumerate(languages)
    ]
    model = language_id.train(create_df(spark, DOCS_SCHEMA, train_rows), steps=100)
    held_out_df = create_df(
        spark,
        DOCS_SCHEMA,
        [(n, random_text(rng, 20, lang)) for n, lang in enumerate(languages)],
    )
    assert values(
        language_id.predict_language(held_out_df, model), "doc_id", "lang_pred"
    ) == list(enumerate(languages))


def test_scores_match_reference_forward_pass(spark, model):
    network = model.network
    widths = np.repeat(KERNEL_WIDTHS, len(network.filter_biases) // len(KERNEL_WIDTHS))

    def compute_logits(window):
        def apply_filter(filter_idx, start):
            patch = network.embeddings[
                list(window[start : start + widths[filter_idx]])
            ].ravel()
            return patch @ network.filters[: len(patch), filter_idx]

        pooled = [
            max(apply_filter(filter_idx, start) for start in range(WINDOW_BYTES))
            for filter_idx in range(len(widths))
        ]
        return (
            np.maximum(pooled + network.filter_biases, 0) @ network.weights
            + network.biases
        )

    def predict(text):
        data = text.lower().encode()
        windows = [
            data[start : start + WINDOW_BYTES]
            for start in range(0, len(data), WINDOW_BYTES)
        ]
        exp_logits = np.exp(
            sum(len(window) * compute_logits(window) for window in windows).astype(
                float
            )
            / len(data)
        )
        return model.languages[exp_logits.argmax()], pytest.approx(
            exp_logits.max() / exp_logits.sum(), abs=1e-4
        )

    texts = ["X", "o a", f"{'kari tomu ' * 14}{'даро ми ' * 9}"]
    predictions = values(
        language_id.predict_language(
            create_df(spark, DOCS_SCHEMA, list(enumerate(texts))), model
        )
    )
    assert [row[1:] for row in predictions] == list(map(predict, texts))


def test_every_edge_case_row_gets_a_prediction(spark, model):
    predictions_df = language_id.predict_language(edge_case_docs(spark), model)
    assert values(
        predictions_df.filter("doc_id IS DISTINCT FROM -7"),
        "doc_id",
        "lang_pred",
        "score > 0.5",
    ) == [
        (None, "south", True),
        *((doc_id, "und", False) for doc_id in (1, 2, 3)),
        *((doc_id, "north", True) for doc_id in (4, 5, 5)),
        (6, "east", True),
        (6, "north", True),
    ]
    assert predictions_df.filter("score BETWEEN 0 AND 1").count() == 10


def test_empty_training_set_predicts_undetermined(spark):
    model = language_id.train(create_df(spark, DOCS_SCHEMA, []))
    assert set(
        values(
            language_id.predict_language(edge_case_docs(spark), model),
            "lang_pred",
            "score",
        )
    ) == {("und", 0.0)}
    assert language_id.predict_language(
        create_df(spark, DOCS_SCHEMA, []), model
    ).isEmpty()


def test_held_out_accuracy_exceeds_threshold(spark, data_dir, duck):
    duck.register("languages", queries.document_languages(spark, data_dir).toArrow())
    held_out_sql = (
        "languages JOIN documents USING (doc_id) WHERE held_out AND text IS NOT NULL"
    )
    assert (
        duck.sql(f"SELECT avg((lang = lang_pred)::int) FROM {held_out_sql}").fetchall()[
            0
        ][0]
        > 0.98
    )
