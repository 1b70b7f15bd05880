"""Calibrated logistic regression classifiers over bags of hashed features, trained on a bounded sample."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tidevault.llm.arrays import from_binary_array

# Size of the hash space. A bag is a binary value that packs distinct 32-bit feature indices below this bound.
NUM_HASHED_FEATURES = 1 << 20
_MAX_FEATURES = 512
# Critical value of the G-test (likelihood-ratio test) at p = 0.001.
_MIN_G_STATISTIC = 10.83
_NUM_FOLDS = 4


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class BagClassifier:
    """Linear classifier over feature presence. Weights of duplicate entries in `features` are summed."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def log_odds(self, bags: pa.Array | pa.ChunkedArray) -> np.ndarray:
        features, offsets = from_binary_array(bags, np.uint32)
        weights = np.bincount(self.features, self.weights, NUM_HASHED_FEATURES)
        active = np.flatnonzero((weights != 0)[features])
        return (
            np.bincount(
                np.searchsorted(offsets, active, "right") - 1,
                weights[features[active]],
                len(bags),
            )
            + self.bias
        )


def fit_calibrated(
    bags: pa.Array, labels: np.ndarray, n_calibration: int
) -> tuple[BagClassifier, np.ndarray]:
    """Fit a calibrated classifier and return it with out-of-fold log-odds for the first `n_calibration` rows.

    The calibration rows are split into stratified folds, and one model is trained with each fold held out. The
    models are averaged and calibrated on the out-of-fold scores with Platt scaling (Platt, 1999). The remaining
    rows are used for training only, never for calibration.
    """
    folds = np.full(len(labels), -1)
    folds[np.argsort(labels[:n_calibration], kind="stable")] = (
        np.arange(n_calibration) % _NUM_FOLDS
    )
    models = [
        _fit_bag_classifier(bags.filter(folds != fold), labels[folds != fold])
        for fold in range(_NUM_FOLDS)
    ]
    oof_scores = np.zeros(n_calibration)
    for fold, model in enumerate(models):
        oof_scores[folds[:n_calibration] == fold] = model.log_odds(
            bags.filter(folds == fold)
        )
    (scale,), shift = fit_blend([oof_scores], labels[:n_calibration])
    ensemble = BagClassifier(
        np.concatenate([model.features for model in models]),
        np.concatenate([model.weights for model in models]) * scale / _NUM_FOLDS,
        np.mean([model.bias for model in models]) * scale + shift,
    )
    return ensemble, oof_scores * scale + shift


def fit_blend(
    scores: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias that combine scores into log-odds. Scores with a negative weight are zeroed out."""
    inputs = np.column_stack(scores)
    while True:
        weights, bias = fit_logistic(inputs, labels)
        if weights.min() >= 0:
            return weights, bias
        inputs[:, weights.argmin()] = 0


def fit_logistic(
    inputs: np.ndarray, labels: np.ndarray, l2_penalty: float = 1.0
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularized logistic regression with damped Newton steps and return its weights and bias."""
    inputs = np.column_stack([inputs, np.ones(len(inputs), inputs.dtype)])
    penalties = np.append(np.full(inputs.shape[1] - 1, l2_penalty), 0.01)
    weights, labels = np.zeros(inputs.shape[1], inputs.dtype), labels.astype(
        inputs.dtype
    )

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * (inputs @ candidate)).sum(dtype=float)
            + penalties @ candidate**2 / 2
        )

    for _ in range(50):
        probs = sigmoid(inputs @ weights)
        gradient = inputs.T @ (probs - labels) + penalties * weights
        scaled = inputs * np.sqrt(probs * (1 - probs))[:, None]
        step = np.linalg.solve(scaled.T @ scaled + np.diag(penalties), gradient).astype(
            inputs.dtype
        )
        if gradient @ step < 1e-2:
            break
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights[:-1].astype(float), float(weights[-1])


def _fit_bag_classifier(bags: pa.Array, labels: np.ndarray) -> BagClassifier:
    features, offsets = from_binary_array(bags, np.uint32)
    selected = _select_features(
        features, np.repeat(labels, np.diff(offsets)), labels.sum(), len(labels)
    )
    column_index = np.full(NUM_HASHED_FEATURES, -1, np.int16)
    column_index[selected] = np.arange(len(selected))
    active = np.flatnonzero(column_index[features] >= 0)
    inputs = np.zeros((len(labels), len(selected)), np.float32)
    inputs[
        np.searchsorted(offsets, active, "right") - 1, column_index[features[active]]
    ] = 1
    scales = _log_odds_scales(inputs, labels)
    weights, bias = fit_logistic(inputs * scales, labels)
    return BagClassifier(selected, weights * scales, bias)


def _log_odds_scales(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return half of each feature's absolute smoothed log odds ratio between classes (after Wang and Manning, 2012).

    With this scaling, a rare word specific to one class is regularized less than a common, weakly predictive one.
    """

    def smoothed_log_odds(rows: np.ndarray) -> np.ndarray:
        doc_freq = rows.sum(axis=0)
        return np.log((doc_freq + 0.5) / (len(rows) - doc_freq + 0.5))

    return (
        np.abs(smoothed_log_odds(inputs[labels]) - smoothed_log_odds(inputs[~labels]))
        / 2
    )


def _select_features(
    features: np.ndarray, is_positive: np.ndarray, n_positive: int, n_rows: int
) -> np.ndarray:
    """Select the features most strongly associated with the label, ranked by the G-test statistic."""

    def log_loss(successes: np.ndarray | int, total: np.ndarray | int) -> np.ndarray:
        return -sum(
            n * np.log(np.maximum(n, 1) / np.maximum(total, 1))
            for n in (successes, total - successes)
        )

    doc_freq = np.bincount(features, minlength=NUM_HASHED_FEATURES)
    candidates = np.flatnonzero(doc_freq > 1)
    doc_freq = doc_freq[candidates]
    pos_freq = np.bincount(features[is_positive], minlength=NUM_HASHED_FEATURES)[
        candidates
    ]
    g_stat = 2 * (
        log_loss(n_positive, n_rows)
        - log_loss(pos_freq, doc_freq)
        - log_loss(n_positive - pos_freq, n_rows - doc_freq)
    )
    significant = np.flatnonzero(g_stat >= _MIN_G_STATISTIC)
    return candidates[
        significant[np.argsort(-g_stat[significant], kind="stable")[:_MAX_FEATURES]]
    ]
