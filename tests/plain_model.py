"""Logistic regression on a dense in-memory matrix, used as a reference for the distributed fits."""

import numpy as np

from duecast.plans.features import FEATURES
from duecast.queries.sql import load_statement
from tests.support import run_sql


def load_feature_rows(query_name: str, data_dir: str) -> list[dict]:
    """Run a feature query's SQL and return its rows, dropping any with a label other than 0 or 1."""
    result = run_sql(load_statement(query_name), data_dir).order("seq")
    rows = [dict(zip(result.columns, row)) for row in result.fetchall()]
    return [row for row in rows if row.get("label", 0) in (0, 1)]


def labels(rows: list[dict]) -> np.ndarray:
    return np.array([row["label"] for row in rows])


def f1(actual: np.ndarray, predicted: np.ndarray) -> float:
    return 2 * (actual & predicted).sum() / max(actual.sum() + predicted.sum(), 1)


def auc(actual: np.ndarray, scores: np.ndarray) -> float:
    return (
        np.sign(np.subtract.outer(scores[actual == 1], scores[actual == 0])).mean() + 1
    ) / 2


class ReferenceModel:
    """Logistic regression fitted to a near-zero gradient, a solver-independent optimality check."""

    def __init__(self, rows: list[dict], c: float = 1.0):
        feature_keys = dict.fromkeys(key for row in rows for key in self._keys(row))
        self.columns = {key: index for index, key in enumerate(feature_keys)}
        self.x = self.encode(rows)
        self.y = labels(rows)
        self.c = c
        self.penalised = np.array(
            [feature != "intercept" for feature, _ in self.columns], float
        )
        self.weights = np.zeros(len(self.columns))
        for _ in range(200):
            p = (1 + np.tanh(self.x @ self.weights / 2)) / 2
            gradient = self.x.T @ (p - self.y) + self.penalised * self.weights / c
            if np.abs(gradient).max() < 1e-8:
                return
            hessian = (self.x.T * (p * (1 - p))) @ self.x + np.diag(self.penalised / c)
            step = np.linalg.solve(hessian, gradient)
            self.weights -= step / max(np.abs(step).max(), 1)
        raise AssertionError("the plain model did not converge")

    def encode(self, rows: list[dict]) -> np.ndarray:
        x = np.zeros((len(rows), len(self.columns)))
        for index, row in enumerate(rows):
            x[
                index,
                [self.columns[key] for key in self._keys(row) if key in self.columns],
            ] = 1
        return x

    def probabilities(self, rows: list[dict]) -> np.ndarray:
        return (1 + np.tanh(self.encode(rows) @ self.weights / 2)) / 2

    def objective(self, weights: np.ndarray) -> float:
        margins = (2 * self.y - 1) * (self.x @ weights)
        return (
            self.c * np.logaddexp(0, -margins).sum() + self.penalised @ weights**2 / 2
        )

    @staticmethod
    def _keys(row: dict) -> list[tuple]:
        categories = [
            (name, None if row[name] is None else str(row[name])) for name in FEATURES
        ]
        return [("intercept", None), *categories]
