"""Toxicity scoring with two Kneser-Ney language models, one trained on toxic text and one on ordinary text.

The models are byte-level, so they recognise variants of an insult that were never labelled. Features are based on
the per-word log-likelihood ratio, aggregated over all words and over only those that strongly favour the toxic
model, since abuse is usually a few words among many ordinary ones. The latter is also aggregated over distinct
words, which separates abuse from a single repeated outlier. A logistic calibration model, fitted on out-of-fold
features, converts them into a score.

The n-gram counts grow with the training data, so they are sharded. Each task collects the words of a block of
texts, then looks up their n-grams one shard at a time.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from velolake.llm.batches import (
    Batches,
    map_batches,
    sizes_to_offsets,
    release_memory,
    chunk_text_batches,
)
from velolake.llm.corpus import (
    ROW_KEY,
    TEXT_EXPR,
    repartition_small_input,
    get_valid_labels,
)
from velolake.llm.dropping import drop_rows_by_key
from velolake.llm.kneser_ney import MAX_ORDER, ClassModels, log_likelihoods, ngrams
from velolake.llm.logistic import LogisticModel, fit_logistic_on_rows
from velolake.llm.shipping import prepare_workers
from velolake.llm.task_files import as_uri, read_parquet
from velolake.llm.words import WordCounts, count_words
from velolake.operators.frames import stack, summarize
from velolake.operators.joins import estimate_size_bytes, coalesce_small_files
from velolake.session import run_concurrently
from velolake.sources.scratch import materialize, allocate_scratch_path, scratch_scope

THRESHOLD = 0.7

# Target n-grams per shard, up to a limit of 256 shards (one per possible last byte of a context).
SHARD_GRAMS = 250_000
# Memory budget for a block's words and their n-gram arrays.
BLOCK_BYTES = 96 << 20

_NUM_FOLDS = 5
_TASK_BYTES = 32 << 20
# Smoothing of each class towards the pooled counts. Small training sets need less, so it is cross-validated.
_SMOOTHING_STRENGTHS = (12.5, 50.0, 200.0)
# Log-likelihood ratio, in nats, above which a word strongly favours the toxic model.
_STRONG_EVIDENCE_RATIO = 2.0
# Pseudo-count of neutral words added when averaging ratios, so that a single outlier cannot decide the score.
_NEUTRAL_WORDS = 100

_SCORE_FIELDS = ("score", "toxic_log_likelihood", "ordinary_log_likelihood")
_CALIBRATION_FEATURES = (
    "overall",
    "clear",
    "clear_among_distinct",
    "share_among_distinct",
)


@dataclass(frozen=True)
class NGramCounts:
    """N-gram counts by fold and class, stored as Parquet and sharded by the last byte of the context.

    Backoff preserves that byte until the context is empty. That final level only needs the byte bigrams, which are
    stored separately.
    """

    folder: str
    order: int
    shards: int

    def probabilities(
        self,
        grams: np.ndarray,
        strengths: tuple[float, ...],
        without_fold: int | None = None,
    ) -> np.ndarray:
        """Compute `ClassModels.probabilities` over the full counts, loading one shard into memory at a time."""
        result = np.empty((2 * len(strengths), len(grams)))
        bigrams = self._read("pairs", without_fold)
        sort_idx = np.argsort(grams)
        shards = self._shard(grams[sort_idx])
        for shard in np.unique(shards).tolist():
            gram_idx = sort_idx[shards == shard]
            other_shard_bigrams = bigrams[self._shard(bigrams[:, 0]) != shard]
            table = np.vstack(
                [self._read(f"grams/shard={shard}", without_fold), other_shard_bigrams]
            )
            models = ClassModels(
                table[:, 0],
                table[:, 1:],
                self.order,
                strength=strengths,
                only=grams[gram_idx],
            )
            result[:, gram_idx] = models.probabilities(grams[gram_idx])
        return result

    def _shard(self, grams: np.ndarray) -> np.ndarray:
        return (grams >> 8 & 0xFF) % self.shards

    def _read(self, subfolder: str, without_fold: int | None) -> np.ndarray:
        """Read (n-gram, ordinary count, toxic count) rows, subtracting the counts of `without_fold` if given."""
        held_out_columns = (
            []
            if without_fold is None
            else [f"n{2 * without_fold + label}" for label in (0, 1)]
        )
        table = read_parquet(
            f"{self.folder}/{subfolder}",
            ["gram", "ordinary", "toxic", *held_out_columns],
        )
        if table is None:
            return np.empty((0, 3), np.int64)
        rows = np.column_stack([column.to_numpy() for column in table.columns])
        if held_out_columns:
            rows[:, 1:3] -= rows[:, 3:]
        return rows[:, :3]


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model: stored n-gram counts, smoothing strength and logistic calibration."""

    counts: NGramCounts
    strength: float
    calibration: LogisticModel


def train(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    order: int = MAX_ORDER,
    folder: str | None = None,
) -> ToxicityModel:
    """Fit the n-gram counts, smoothing strength and calibration on the full text of all labelled documents.

    Examples are deduplicated by id and then by text. The calibration weights both classes equally.
    If either class has no examples, every text scores 0.5.

    The counts are written to a new `folder` for the workers to read, by default in shared scratch storage.
    """
    spark = docs.sparkSession
    folder = as_uri(spark, folder or allocate_scratch_path(spark))
    with scratch_scope():
        examples = _prepare_examples(docs, get_valid_labels(labels, label_column, docs))
        return _calibrate_model(examples, _write_ngram_counts(examples, order, folder))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, a `score` from 0 to 1, and both per-word log-likelihoods. Scoring needs no shuffle.

    Texts are never truncated. A text that is null or has no words gets zero log-likelihoods and the score for
    all-zero features. Duplicate rows and null ids are scored like any other row.
    """
    texts = repartition_small_input(docs.select("doc_id", "text"))
    return texts.select(
        "doc_id", _build_score_column(docs, model).alias("figures")
    ).select("doc_id", "figures.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score strictly below `threshold`, preserving all columns."""
    return docs.filter(_build_score_column(docs, model)["score"] < threshold)


def _build_score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    @arrow_udf(", ".join(f"{name} double" for name in _SCORE_FIELDS))
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _score_batches(batches, model)
        release_memory()

    prepare_workers(docs.sparkSession)
    return toxicity(expr(TEXT_EXPR))


def _score_batches(
    batches: Iterator[pa.Array], model: ToxicityModel
) -> Iterator[pa.Array]:
    texts = (pa.record_batch({"text": batch}) for batch in batches)
    probability_fn = partial(model.counts.probabilities, strengths=(model.strength,))
    for _, words, word_log_probs in _with_likelihoods(
        texts, model.counts.order, probability_fn
    ):
        likelihoods, features = next(_compute_features(words, word_log_probs))
        yield pa.StructArray.from_arrays(
            [model.calibration.probabilities(features.T), *likelihoods[::-1]],
            _SCORE_FIELDS,
        )


def _with_likelihoods(
    batches: Batches, order: int, probability_fn: Callable[[np.ndarray], np.ndarray]
) -> Iterator[tuple[dict[str, list], WordCounts, np.ndarray]]:
    """Yield the non-text columns, word counts and vocabulary log-likelihoods of each chunk of texts."""
    for block in _iter_blocks(batches):
        vocabularies = [words.vocabulary for _, words in block]
        encoded = pa.concat_arrays(vocabularies).dictionary_encode()
        word_log_probs = log_likelihoods(encoded.dictionary, order, probability_fn)
        split_points = sizes_to_offsets(
            np.array([len(vocabulary) for vocabulary in vocabularies])
        )[1:-1]
        for (other_columns, words), word_idx in zip(
            block, np.split(encoded.indices.to_numpy(), split_points)
        ):
            yield other_columns, words, word_log_probs[:, word_idx]


def _iter_blocks(
    batches: Batches,
) -> Iterator[list[tuple[dict[str, list], WordCounts]]]:
    block, estimated_bytes = [], 0
    for chunk in chunk_text_batches(batches):
        words = count_words(chunk["text"])
        block.append((chunk.drop_columns("text").to_pydict(), words))
        estimated_bytes += 32 * words.vocabulary.nbytes + 3 * words.row.nbytes
        if estimated_bytes >= BLOCK_BYTES:
            yield block
            block, estimated_bytes = [], 0
    if block:
        yield block


def _compute_features(
    words: WordCounts, word_log_probs: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each smoothing strength, yield every text's per-word log-likelihood by class and `_CALIBRATION_FEATURES`."""
    n_words = words.total(words.count)
    n_distinct = words.total(words.count > 0)
    for class_log_probs in batched(word_log_probs, 2):
        ordinary, toxic = (log_probs[words.word] for log_probs in class_log_probs)
        likelihoods = np.array(
            [words.total(words.count * x) for x in (ordinary, toxic)]
        ) / np.maximum(n_words, 1)
        ratio = toxic - ordinary
        is_strong = ratio > _STRONG_EVIDENCE_RATIO
        weighted_features = [
            words.total(words.count * x) / (n_words + _NEUTRAL_WORDS)
            for x in (ratio, ratio * is_strong)
        ]
        distinct_features = [
            words.total(x) / (n_distinct + _NEUTRAL_WORDS)
            for x in (ratio * is_strong, is_strong)
        ]
        yield likelihoods, np.array(weighted_features + distinct_features)


def _prepare_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Materialize each distinct labelled `text` and its `label`, partitioned by `fold`. No other text is shuffled."""
    keys = materialize(
        docs.selectExpr(
            "doc_id",
            f"{ROW_KEY} AS row_key",
            f"unhex(sha2({TEXT_EXPR}, 256)) AS digest",
        )
    )
    by_id = summarize(
        keys.join(labels, "doc_id"),
        ["doc_id", "label"],
        "max(struct(digest, row_key)) AS own",
    )
    deduped_keys = materialize(
        summarize(
            by_id, ["own.digest"], "min(own.row_key) AS row_key", "max(label) AS label"
        )
    )
    texts = drop_rows_by_key(
        docs, keys.join(deduped_keys, "row_key", "left_anti"), repeats_too=True
    )
    labelled = texts.selectExpr(f"{ROW_KEY} AS row_key", f"{TEXT_EXPR} AS text").join(
        deduped_keys, "row_key"
    )
    examples = labelled.selectExpr(
        "text", "label", f"pmod(hash(text), {_NUM_FOLDS}) AS fold"
    )
    examples.write.partitionBy("fold").parquet(
        folder := allocate_scratch_path(docs.sparkSession)
    )
    return docs.sparkSession.read.schema(examples.schema).parquet(folder)


def _write_ngram_counts(examples: DataFrame, order: int, folder: str) -> NGramCounts:
    count_columns = [f"n{cell}" for cell in range(2 * _NUM_FOLDS)]
    # Every task shuffles its own count of each common n-gram, so coalesce the small fold files into few tasks.
    n_tasks = max(
        examples.sparkSession.sparkContext.defaultParallelism,
        1 + estimate_size_bytes(examples) // _TASK_BYTES,
    )
    partial_counts = map_batches(
        examples.coalesce(n_tasks),
        partial(_count, order=order),
        "gram long, cell long, n long",
    )
    pivoted = summarize(
        partial_counts,
        ["gram"],
        *(
            f"sum(if(cell = {cell}, n, 0)) AS {name}"
            for cell, name in enumerate(count_columns)
        ),
    )
    totals = (
        f"{' + '.join(count_columns[label::2])} AS {name}"
        for label, name in enumerate(("ordinary", "toxic"))
    )
    counts = materialize(pivoted.selectExpr("*", *totals))
    n_shards = min(1 + counts.count() // SHARD_GRAMS, 256)
    sharded_df = counts.selectExpr(
        "*", f"int(shiftright(gram, 8) & 255) % {n_shards} AS shard"
    )
    sorted_df = sharded_df.repartitionById(n_shards, "shard").sortWithinPartitions(
        "shard", "gram"
    )
    sorted_df.write.partitionBy("shard").parquet(f"{folder}/grams")
    bigrams = summarize(
        counts,
        ["gram & 65535 AS gram"],
        *(f"sum({name}) AS {name}" for name in counts.columns[1:]),
    )
    bigrams.coalesce(1).write.parquet(f"{folder}/pairs")
    return NGramCounts(folder, order, n_shards)


def _count(batches: Batches, order: int) -> Iterator[list]:
    """Yield partial n-gram counts for each cell, where a cell is a (fold, class) pair."""
    for batch in batches:
        cells = 2 * batch["fold"].to_numpy() + batch["label"].to_numpy()
        for cell in np.unique(cells).tolist():
            for chunk in chunk_text_batches([batch.filter(cells == cell)]):
                words = count_words(chunk["text"])
                grams, word_idx = ngrams(words.vocabulary, order)
                grams, gram_idx = np.unique(grams, return_inverse=True)
                counts = np.bincount(
                    gram_idx, np.bincount(words.word, words.count)[word_idx]
                )
                yield [grams, np.full(len(grams), cell), counts.astype(np.int64)]


def _calibrate_model(examples: DataFrame, counts: NGramCounts) -> ToxicityModel:
    """Fit the calibration on out-of-fold features and select the smoothing strength with the lowest loss."""

    def compute_fold_features(fold: int, batches: Batches) -> Iterator[list]:
        probability_fn = partial(
            counts.probabilities, strengths=_SMOOTHING_STRENGTHS, without_fold=fold
        )
        for other_columns, words, word_log_probs in _with_likelihoods(
            batches, counts.order, probability_fn
        ):
            yield [
                other_columns["label"],
                *(
                    feature
                    for _, features in _compute_features(words, word_log_probs)
                    for feature in features
                ),
            ]

    columns = {
        strength: [f"{name}_{i}" for name in _CALIBRATION_FEATURES]
        for i, strength in enumerate(_SMOOTHING_STRENGTHS)
    }
    schema = ", ".join(
        [
            "label int",
            *(f"{name} double" for names in columns.values() for name in names),
        ]
    )
    n_tasks = 1 + estimate_size_bytes(examples) // (_NUM_FOLDS * _TASK_BYTES)

    def materialize_fold(fold: int) -> DataFrame:
        fold_df = examples.filter(f"fold = {fold}").drop("fold").coalesce(n_tasks)
        return materialize(
            map_batches(fold_df, partial(compute_fold_features, fold), schema)
        )

    # Run each fold as a separate job, since Spark would run a union of single partitions in one task.
    fold_features = run_concurrently(
        examples.sparkSession,
        {fold: partial(materialize_fold, fold) for fold in range(_NUM_FOLDS)},
    )
    fit = partial(
        fit_logistic_on_rows,
        coalesce_small_files(stack(*fold_features.values()), _TASK_BYTES),
        ridge=0.1,
    )
    fits = run_concurrently(
        examples.sparkSession,
        {strength: partial(fit, names) for strength, names in columns.items()},
    )
    best_strength = min(fits, key=lambda strength: fits[strength][1])
    return ToxicityModel(counts, best_strength, fits[best_strength][0])
