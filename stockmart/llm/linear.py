"""Character n-grams of words and a small logistic regression, for the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockmart.llm.common import labelled_sample


def char_ngrams(words: list[str], sizes: range, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams of each word, with its borders: (bucket, word index) of every n-gram.

    Words must not contain line breaks.
    """
    text = np.frombuffer(("\n" + "\n".join(words) + "\n").encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    border = np.cumsum(text == 10)
    found, owner = [], []
    for n in sizes:
        if len(text) < n:
            continue
        key = np.full(len(text) - n + 1, n, np.uint64)
        for k in range(n):
            key = (key ^ text[k : len(text) - n + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        begin, last = border[: len(key)], border[n - 2 : n - 2 + len(key)]
        inside = np.flatnonzero((begin == last) & (begin <= len(words)))  # no border but at the ends
        found.append((key[inside] % np.uint64(buckets)).astype(np.int64))
        owner.append(begin[inside] - 1)
    return np.concatenate(found), np.concatenate(owner)


def sample_texts(docs: DataFrame, labels: DataFrame, key: str, label: str, at_most: int, text: str = "text") -> DataFrame:
    """(key, label, text) of at most ``at_most`` labelled documents, written once for several passes.

    The labels' bound lets them be broadcast, so no text is shuffled to find its label.
    """
    chosen = labelled_sample(labels, key, label, at_most)
    rows = docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("text")).join(F.broadcast(chosen), key)
    return rows.select(key, label, "text").checkpoint()


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights, intercept last, of a logistic regression by Newton's method; features count in units of their deviation."""
    scale = x.std(axis=0)
    scale[scale == 0] = 1.0
    z = np.hstack([x / scale, np.ones((len(x), 1))])
    penalty = np.full(z.shape[1], ridge)
    penalty[-1] = 1e-3
    w = np.zeros(z.shape[1])
    for _ in range(steps):
        p = sigmoid(z @ w)
        gradient = z.T @ (p - y) + penalty * w
        hessian = (z * (p * (1 - p))[:, None]).T @ z + np.diag(penalty)
        step = np.linalg.solve(hessian, gradient)
        w -= step * min(1.0, 5.0 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    w[:-1] /= scale
    return w


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -500, 500)))
