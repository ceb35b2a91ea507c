"""Linear support vector machines for one-vs-one multiclass classification."""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from skyrisk.llm.network import sigmoid

PENALTY = 2.0
MAX_EPOCHS = 30
TOLERANCE = 0.1

# Maps a decision value of 1 (the margin boundary) to a confidence of 0.95.
_MARGIN_TO_LOGIT = 3.0


@dataclass(frozen=True)
class OneVersusOne:
    """One SVM per pair of `classes`. Each `weights` column treats its first class as positive."""

    classes: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> "OneVersusOne":
        """Fit each pairwise SVM on only the examples of its two classes."""
        classes, class_ids = np.unique(labels, return_inverse=True)
        pairs = list(combinations(range(len(classes)), 2))
        weights = np.zeros((features.shape[1], len(pairs)))
        for column, (positive, negative) in enumerate(pairs):
            targets = (class_ids == positive).astype(int) - (class_ids == negative)
            weights[:, column] = fit_svm(features, targets)
        return cls(classes, weights)

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most pairwise votes and a confidence from its smallest margin.

        Ties are broken by that confidence, then by class order.
        """
        n_classes = len(self.classes)
        positive_idx, negative_idx = np.triu_indices(n_classes, 1)
        margins = np.full((len(features), n_classes, n_classes), np.inf)
        margins[:, positive_idx, negative_idx] = features @ self.weights
        margins[:, negative_idx, positive_idx] = -margins[:, positive_idx, negative_idx]
        confidence = sigmoid(_MARGIN_TO_LOGIT * margins.min(axis=2))
        predicted_idx = ((margins > 0).sum(axis=2) + confidence / 2).argmax(axis=1)
        return (
            self.classes[predicted_idx],
            confidence[np.arange(len(features)), predicted_idx],
        )


def fit_svm(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit weights that separate targets 1 and -1. Rows with target 0 are ignored.

    Minimises the squared hinge loss by dual coordinate descent (Hsieh et al., ICML 2008).
    """
    rng = np.random.default_rng(0)
    ridge = 1 / (2 * PENALTY)
    weights = np.zeros(features.shape[1], np.float32)
    duals = np.zeros(len(targets))
    for _ in range(MAX_EPOCHS):
        largest_step = 0.0
        for row in rng.permutation(np.flatnonzero(targets)).tolist():
            example = features[row].astype(np.float32)
            gradient = targets[row] * float(example @ weights) - 1 + ridge * duals[row]
            step = max(-duals[row], -gradient / (float(example @ example) + ridge))
            if step:
                duals[row] += step
                weights += float(step * targets[row]) * example
                largest_step = max(largest_step, abs(step))
        if largest_step < TOLERANCE:
            break
    return weights
