"""Small linear classifiers, fitted with numpy on a bounded set of rows."""

from __future__ import annotations

import numpy as np


def fit_svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights (bias last) of a linear support vector machine with squared hinge loss.

    ``x`` has rows of length 1 at most and ``y`` is 1 or -1.  Both classes
    weigh the same.  Accelerated gradient descent with a fixed step, so equal
    rows give equal weights.
    """
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(x.dtype)
    w = previous = np.zeros(x.shape[1] + 1, x.dtype)
    for step in range(1, steps + 1):
        ahead = w + (step - 1) / (step + 2) * (w - previous)
        pull = share * y * np.maximum(0, 1 - y * (x @ ahead[:-1] + ahead[-1]))
        previous, w = w, ahead - (penalty * ahead - 2 * np.append(pull @ x, pull.sum())) / (penalty + 4)
    return w


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, penalty: float = 1e-3, steps: int = 400, rate: float = 0.05) -> np.ndarray:
    """Weights (bias last) of a logistic classifier from positive and unlabelled rows.

    The risk on negatives is that on unlabelled rows less the share ``prior``
    of positives among them.  Where this estimate falls below zero, the step
    goes against it, which keeps the classifier from overfitting (Kiryo et
    al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).
    """
    positive, unlabelled = (np.hstack([x, np.ones((len(x), 1), x.dtype)]) for x in (positive, unlabelled))
    w, mean, square = (np.zeros(positive.shape[1]) for _ in range(3))
    w[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        p, u = positive @ w, unlabelled @ w
        negative_risk = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        from_negative = sigmoid(u) @ unlabelled / len(u) - prior * (sigmoid(p) @ positive) / len(p)
        from_positive = -prior * (sigmoid(-p) @ positive) / len(p)
        slope = from_positive + from_negative if negative_risk >= 0 else -from_negative
        slope = slope + penalty * np.append(w[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        w = w - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w
