"""Brute-force reference implementations for validating the models and metrics."""

from __future__ import annotations

import numpy as np

from linemill.expected_sql import load_expected_sql
from linemill.plans.comments.records import LABELS
from tests.compare import run_sql


def with_intercept(x: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(x)), x])


def least_squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Fit ordinary least squares and return the intercept followed by the coefficients."""
    return np.linalg.lstsq(with_intercept(x), y, rcond=None)[0]


def r_squared(y: np.ndarray, predicted: np.ndarray) -> float:
    return 1 - np.sum((y - predicted) ** 2) / np.sum((y - np.mean(y)) ** 2)


def log_loss(x: np.ndarray, y: np.ndarray, parameters: np.ndarray) -> float:
    margin = with_intercept(x) @ parameters
    return float(np.mean(np.logaddexp(0, margin) - y * margin))


def predict_proba(x: np.ndarray, parameters: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -with_intercept(x) @ parameters))


def logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.0) -> np.ndarray:
    """Fit logistic regression with Newton's method and return the intercept and coefficients."""
    scale = np.r_[1, np.std(x, axis=0, ddof=1)]
    design = with_intercept(x) / scale
    ridge = np.r_[0, np.full(x.shape[1], penalty)]

    def objective(w: np.ndarray) -> float:
        return log_loss(x, y, w / scale) + ridge @ w**2 / 2

    w = np.zeros(len(scale))
    for _ in range(25):
        p = predict_proba(x, w / scale)
        gradient = design.T @ (p - y) / len(y) + ridge * w
        hessian = (design.T * (p * (1 - p))) @ design / len(y) + np.diag(ridge + 1e-12)
        step = np.linalg.solve(hessian, gradient)
        while objective(w - step) > objective(w) + 1e-12:
            step /= 2
        w -= step
    return w / scale


def roc_auc(y: np.ndarray, scores: np.ndarray) -> float:
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    y, scores = np.asarray(y), np.asarray(scores)
    return float(
        np.mean((np.sign(scores[y == 1, None] - scores[None, y == 0]) + 1) / 2)
    )


def gini_gain(y: np.ndarray, left_mask: np.ndarray) -> float:
    def impurity(labels: np.ndarray) -> float:
        return 2 * labels.sum() * (1 - labels.mean()) if len(labels) else 0.0

    return (impurity(y) - impurity(y[left_mask]) - impurity(y[~left_mask])) / len(y)


def best_gini_gain(x: np.ndarray, y: np.ndarray) -> float:
    return max(
        gini_gain(y, column <= value) for column in x.T for value in np.unique(column)
    )


class CommentMatrix:
    """Dense TF-IDF features and labels of the comments, in ``line_id`` order, without Spark."""

    def __init__(self, data_dir: str, counts_sql: str, n_buckets: int) -> None:
        records = run_sql(load_expected_sql("comment_records_load"), data_dir).df()
        self.records = records.sort_values("line_id", ignore_index=True)
        entries = run_sql(load_expected_sql(counts_sql), data_dir).df()
        counts = np.zeros((len(records), n_buckets))
        counts[self.records.line_id.searchsorted(entries.line_id), entries.bucket] = (
            entries.tf
        )
        self.idf = np.log((len(records) + 1) / ((counts > 0).sum(axis=0) + 1))
        self.tfidf = counts * self.idf

    def target(self, label: str) -> np.ndarray:
        return self.records[label].to_numpy()

    def with_other_labels(self, label: str) -> np.ndarray:
        other_labels = [self.target(other) for other in LABELS if other != label]
        return np.column_stack([self.tfidf, *other_labels])
