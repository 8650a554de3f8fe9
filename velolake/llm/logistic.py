"""Logistic regression, fitted on a small sample or on all rows of a DataFrame."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from velolake.llm.batches import Batches, map_batches

_MAX_STEPS = 100


@dataclass(frozen=True)
class LogisticModel:
    weights: tuple[float, ...]
    intercept: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(features @ self.weights + self.intercept)

    def loss(self, features: np.ndarray, labels: np.ndarray) -> float:
        """Return the class-balanced cross-entropy loss."""
        sample_losses = np.logaddexp(
            0, (1 - 2 * labels) * (features @ self.weights + self.intercept)
        )
        return float((sample_losses / np.bincount(labels)[labels]).sum())

    def log_odds(self, columns: Sequence[str]) -> str:
        """Return a SQL expression that computes the log-odds from the given feature columns."""
        terms = (
            f"{weight!r}D * {column}"
            for weight, column in zip(self.weights, columns, strict=True)
        )
        return f"({' + '.join((f'{self.intercept!r}D', *terms))})"


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, ridge: float
) -> LogisticModel:
    """Fit a model using Newton's method, with a `ridge` (L2) penalty on the standardised weights.

    Class weights are balanced, so the log-odds are a log-likelihood ratio to which any prior log-odds can be
    added. If either class is absent, all coefficients are zero.
    """
    class_counts = np.bincount(labels, minlength=2)
    if not class_counts.all():
        return LogisticModel((0.0,) * features.shape[1], 0.0)
    sample_weights = (len(labels) / 2 / class_counts)[labels]
    mean = features.mean(axis=0)
    std = features.std(axis=0)
    std = np.where(std > 1e-9, std, 1.0)
    design = np.column_stack([(features - mean) / std, np.ones(len(labels))])
    penalty = np.append(np.full(features.shape[1], ridge), 1e-6)

    def compute_loss(weights: np.ndarray) -> float:
        return (
            sample_weights @ np.logaddexp(0, (1 - 2 * labels) * (design @ weights))
            + penalty @ weights**2 / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_STEPS):
        probs = _sigmoid(design @ weights)
        hessian = (design.T * sample_weights * probs * (1 - probs)) @ design + np.diag(
            penalty
        )
        step = np.linalg.solve(
            hessian, design.T @ (sample_weights * (labels - probs)) - penalty * weights
        )
        current_loss = compute_loss(weights)
        while compute_loss(weights + step) > current_loss:
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-7:
            break
    coefficients = weights[:-1] / std
    return LogisticModel(
        tuple(coefficients.tolist()), float(weights[-1] - coefficients @ mean)
    )


def fit_logistic_on_rows(
    rows: DataFrame, features: Sequence[str], ridge: float
) -> tuple[LogisticModel, float]:
    """Run a distributed `fit_logistic` on a DataFrame with a `label` column; return the model and its training loss.

    Each iteration scans `rows` once, so materialize it first. Tasks emit only partial loss, gradient and Hessian sums.
    """
    stat_exprs = (
        f"array({', '.join(f'{agg}({name})' for name in features)})"
        for agg in ("avg", "stddev_pop")
    )
    *class_counts, mean, std = rows.selectExpr(
        "count_if(label = 0)", "count_if(label = 1)", *stat_exprs
    ).first()
    if not all(class_counts):
        return LogisticModel((0.0,) * len(features), 0.0), float(
            np.count_nonzero(class_counts) * np.log(2)
        )
    weight_per_class = sum(class_counts) / 2
    n_params = len(features) + 1
    mean, std = np.array(mean), np.where(np.array(std) > 1e-9, std, 1.0)
    penalty = np.append(np.full(len(features), ridge), 1e-6)

    def compute_loss_and_step(weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the regularised loss and the Newton step at the given weights."""

        def compute_partial_sums(batches: Batches) -> Iterator[list]:
            for batch in batches:
                labels, *columns = (column.to_numpy() for column in batch.columns)
                design = np.column_stack(
                    [(np.column_stack(columns) - mean) / std, np.ones(len(labels))]
                )
                sample_weights = (weight_per_class / np.array(class_counts))[labels]
                probs = _sigmoid(design @ weights)
                loss = sample_weights @ np.logaddexp(
                    0, (1 - 2 * labels) * (design @ weights)
                )
                hessian = (design.T * sample_weights * probs * (1 - probs)) @ design
                terms = np.hstack(
                    [
                        loss,
                        design.T @ (sample_weights * (labels - probs)),
                        hessian.ravel(),
                    ]
                )
                yield [np.arange(len(terms)), terms]

        partial_sums = map_batches(
            rows.select("label", *features),
            compute_partial_sums,
            "term long, value double",
        )
        sums = np.array(
            [
                value
                for _, value in sorted(
                    partial_sums.groupBy("term").sum("value").collect()
                )
            ]
        )
        gradient = sums[1 : 1 + n_params] - penalty * weights
        hessian = sums[1 + n_params :].reshape(n_params, n_params)
        return sums[0] + penalty @ weights**2 / 2, np.linalg.solve(
            hessian + np.diag(penalty), gradient
        )

    weights = np.zeros(n_params)
    loss, step = compute_loss_and_step(weights)
    for _ in range(_MAX_STEPS):
        if np.abs(step).max() < 1e-7:
            break
        next_loss, next_step = compute_loss_and_step(weights + step)
        # Allow for rounding error, since floating-point sums depend on aggregation order.
        if next_loss > loss * (1 + 1e-12):
            step = step / 2
        else:
            weights, loss, step = weights + step, next_loss, next_step
    coefficients = weights[:-1] / std
    model = LogisticModel(
        tuple(coefficients.tolist()), float(weights[-1] - coefficients @ mean)
    )
    return model, float(loss - penalty @ weights**2 / 2) / weight_per_class


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
