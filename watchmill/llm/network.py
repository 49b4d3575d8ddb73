"""A two-layer neural network for binary classification, calibrated by temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 48
STEPS = 1500
BATCH_ROWS = 256
LEARNING_RATE = 0.01
CALIBRATION_STRIDE = 5
TEMPERATURES = np.geomspace(0.25, 8, 121)


@dataclass(frozen=True)
class Network:
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        return _forward(self.layers, (features - self.centre) / self.scale)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features) / self.temperature)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_network(
    features: np.ndarray, labels: np.ndarray, target_std: np.ndarray | float = 1.0
) -> Network:
    """Fit on all rows, calibrating the temperature on a second model with every fifth row held out.

    Each feature is scaled to its ``target_std``. Unless both classes are present, the network
    predicts the smoothed positive rate for every input.
    """
    if len(set(labels)) < 2:
        num_features = features.shape[1]
        odds = (labels.sum() + 1) / ((1 - labels).sum() + 1)
        layers = [np.zeros((num_features, 1)), np.zeros(1), np.zeros(1), np.log([odds])]
        return Network(np.zeros(num_features), np.ones(num_features), layers)
    is_holdout = np.arange(len(labels)) % CALIBRATION_STRIDE == 0
    calibration_model = _train(features[~is_holdout], labels[~is_holdout], target_std)
    temperature = best_temperature(
        calibration_model.logits(features[is_holdout]), labels[is_holdout]
    )
    return replace(_train(features, labels, target_std), temperature=temperature)


def best_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises the log loss of held-out ``logits``.

    Labels are smoothed as in Platt scaling, to avoid overconfidence on a small, separable sample.
    """
    num_pos = labels.sum()
    targets = np.where(
        labels == 1, (num_pos + 1) / (num_pos + 2), 1 / (len(labels) - num_pos + 2)
    )
    scaled = logits / TEMPERATURES[:, None]
    return float(
        TEMPERATURES[(np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()]
    )


def _forward(
    layers: list[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    weights, biases, output_weights, output_bias = layers
    hidden = np.maximum(inputs @ weights + biases, 0)
    return hidden, hidden @ output_weights + output_bias


def _train(
    features: np.ndarray, labels: np.ndarray, target_std: np.ndarray | float
) -> Network:
    """Minimise the log loss with Adam, using less weight decay for larger training sets."""
    rng = np.random.default_rng(0)
    centre = features.mean(axis=0)
    scale = (features.std(axis=0) + 1e-3) / target_std
    num_features = features.shape[1]
    layers = [
        rng.normal(0, num_features**-0.5, (num_features, HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        rng.normal(0, HIDDEN_UNITS**-0.5, HIDDEN_UNITS),
        np.zeros(1),
    ]
    moments = [(np.zeros_like(layer), np.zeros_like(layer)) for layer in layers]
    weight_decay = 1e-4 + 1 / len(labels)
    for step in range(1, STEPS + 1):
        batch_indices = rng.integers(len(labels), size=BATCH_ROWS)
        inputs = (features[batch_indices] - centre) / scale
        hidden, logits = _forward(layers, inputs)
        logit_grad = (sigmoid(logits) - labels[batch_indices]) / BATCH_ROWS
        hidden_grad = np.outer(logit_grad, layers[2]) * (hidden > 0)
        gradients = (
            inputs.T @ hidden_grad + weight_decay * layers[0],
            hidden_grad.sum(axis=0),
            hidden.T @ logit_grad + weight_decay * layers[2],
            logit_grad.sum(),
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for layer, gradient, (first_moment, second_moment) in zip(
            layers, gradients, moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            layer -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return Network(centre, scale, layers)
