"""Train a byte-level convolutional network on labelled text and use it for language identification."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from velolake.llm import byte_cnn
from velolake.llm.batches import (
    Batches,
    as_bytes,
    to_binary_array,
    map_batches,
    sizes_to_offsets,
    chunk_text_batches,
)
from velolake.llm.byte_cnn import PAD_BYTE, WINDOW_BYTES, ByteCnn
from velolake.llm.corpus import TEXT_EXPR, bounded_sample, repartition_small_input
from velolake.operators.frames import summarize
from velolake.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"

_IS_LETTER_BYTE = np.array(
    [
        0x80 <= byte < PAD_BYTE or chr(byte).isascii() and chr(byte).isalpha()
        for byte in range(256)
    ]
)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. Its size, about 20 kB, depends only on the number of filters and languages."""

    languages: tuple[str, ...]
    network: ByteCnn | None


def train(
    docs: DataFrame,
    max_examples: int = 20_000,
    filters_per_width: int = 16,
    steps: int = 1200,
) -> LanguageModel:
    """Train on at most `max_examples` rows that have an ID and a `lang`, sampled up to an equal quota per language.

    The sampled texts are split into windows without truncation. Batches for the training `steps` are drawn from
    the windows that contain a letter, again with equal quotas. If there are none, the model has no languages.
    """
    labelled = docs.selectExpr("doc_id", "string(lang)", f"{TEXT_EXPR} AS text").filter(
        "lang IS NOT NULL"
    )
    with scratch_scope():
        sampled_keys = bounded_sample(
            labelled.select("doc_id", "lang"), max_examples, "doc_id", strata="lang"
        )
        examples = labelled.join(
            broadcast(sampled_keys), ["doc_id", "lang"], "left_semi"
        )
        examples = summarize(
            examples,
            ["doc_id", "lang"],
            "max(text) AS text",
            "xxhash64(doc_id) AS example",
        )
        windows_df = materialize(
            map_batches(
                examples,
                _extract_windows,
                "lang string, example long, place long, bytes binary",
            )
        )
        sample = bounded_sample(
            windows_df,
            steps * byte_cnn.BATCH_SIZE,
            "example, place",
            "lang",
            ["lang", "bytes"],
        ).toArrow()
    if not len(sample):
        return LanguageModel((), None)

    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows = as_bytes(sample["bytes"].combine_chunks())[0].reshape(-1, WINDOW_BYTES)
    return LanguageModel(
        tuple(languages), byte_cnn.fit(windows, labels, filters_per_width, steps)
    )


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, most likely language `lang_pred` and probability `score`. Scoring needs no shuffle.

    Each text is split into windows without truncation, and their log-probabilities are averaged, weighted by length.
    Null texts and texts without letters get `und` with score 0, as do all texts if the model has no languages.
    Ties resolve to the language that sorts first. Duplicate rows and null IDs get no special handling.
    """

    def predict(batches: Batches) -> Iterator[list]:
        for chunk in chunk_text_batches(batches):
            languages = np.full(len(chunk), UNDETERMINED, object)
            scores = np.zeros(len(chunk))
            has_letter = _has_letter(chunk["text"]).to_numpy(zero_copy_only=False)
            if model.network and has_letter.any():
                probabilities = _predict_probabilities(
                    model.network, chunk["text"].filter(has_letter)
                )
                languages[has_letter] = np.array(model.languages, object)[
                    probabilities.argmax(axis=1)
                ]
                scores[has_letter] = probabilities.max(axis=1)
            yield [chunk["doc_id"], languages, scores]

    texts = repartition_small_input(
        docs.selectExpr("bigint(doc_id)", f"{TEXT_EXPR} AS text")
    )
    return map_batches(texts, predict, "doc_id long, lang_pred string, score double")


def _has_letter(texts: pa.Array | pa.ChunkedArray) -> pa.Array | pa.ChunkedArray:
    return pc.match_substring_regex(texts, r"\p{L}")


def _windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split non-empty texts into lowercased, padded byte windows. Return the windows and each text's window offset."""
    data, offsets = as_bytes(pc.utf8_lower(texts))
    sizes = np.diff(offsets)
    padded = np.insert(data, np.repeat(offsets[1:], -sizes % WINDOW_BYTES), PAD_BYTE)
    return padded.reshape(-1, WINDOW_BYTES), sizes_to_offsets(-(-sizes // WINDOW_BYTES))


def _extract_windows(batches: Batches) -> Iterator[list]:
    for chunk in chunk_text_batches(batches):
        chunk = chunk.filter(_has_letter(chunk["text"]))
        windows, offsets = _windows(chunk["text"])
        valid_indices = np.flatnonzero(_IS_LETTER_BYTE[windows].any(axis=1))
        row_indices = offsets.searchsorted(valid_indices, side="right") - 1
        window_data = to_binary_array(
            windows[valid_indices].ravel(),
            WINDOW_BYTES * np.arange(len(valid_indices) + 1),
        )
        yield [
            chunk["lang"].take(row_indices),
            chunk["example"].take(row_indices),
            valid_indices - offsets[row_indices],
            window_data,
        ]


def _predict_probabilities(network: ByteCnn, texts: pa.Array) -> np.ndarray:
    windows, offsets = _windows(texts)
    lengths = (windows != PAD_BYTE).sum(axis=1, keepdims=True)
    weighted_sums = np.add.reduceat(
        network.log_probabilities(windows) * lengths, offsets[:-1]
    )
    return np.exp(
        byte_cnn.log_softmax(weighted_sums / np.add.reduceat(lengths, offsets[:-1]))
    )
