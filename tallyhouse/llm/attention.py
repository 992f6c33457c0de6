"""Gated attention over bags of vectors (Ilse, Tomczak and Welling, "Attention-based deep multiple instance learning",
2018). Bags are concatenated row-wise, and `sizes` holds each bag's row count, which must be at least one.
"""

from collections.abc import Mapping

import numpy as np

from tallyhouse.llm.training import sigmoid

Parameters = Mapping[str, np.ndarray]

HIDDEN_SIZE = 24
TRAINING_STEPS = 600
BAGS_PER_STEP = 64
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-3


def init_parameters(
    num_features: int, rng: np.random.Generator
) -> dict[str, np.ndarray]:
    """Initialize hidden layers randomly and all other parameters to zero, so that every bag initially scores 0.5."""
    input_sizes = {"encoder": num_features, "value": HIDDEN_SIZE, "gate": HIDDEN_SIZE}
    weights = {
        name: rng.normal(0, fan_in**-0.5, (fan_in, HIDDEN_SIZE))
        for name, fan_in in input_sizes.items()
    }
    return weights | {
        "attention": np.zeros(HIDDEN_SIZE),
        "output": np.zeros(HIDDEN_SIZE),
        "bias": np.zeros(1),
    }


class ForwardPass:
    """A forward pass through the network, exposing per-row `attention` weights and per-bag `scores`."""

    def __init__(self, parameters: Parameters, rows: np.ndarray, sizes: np.ndarray):
        self._parameters, self._rows = parameters, rows
        self._bag = np.repeat(np.arange(len(sizes)), sizes)
        offsets = np.cumsum(sizes) - sizes
        self._encoded = np.tanh(rows @ parameters["encoder"])
        self._value = np.tanh(self._encoded @ parameters["value"])
        self._gate = sigmoid(self._encoded @ parameters["gate"])
        logits = self._value * self._gate @ parameters["attention"]
        exp_logits = np.exp(logits - np.maximum.reduceat(logits, offsets)[self._bag])
        self.attention = exp_logits / np.add.reduceat(exp_logits, offsets)[self._bag]
        self._pooled = np.add.reduceat(self.attention[:, None] * self._encoded, offsets)
        self.scores = sigmoid(self._pooled @ parameters["output"] + parameters["bias"])

    def gradients(self, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the parameter gradients of the mean cross-entropy between the scores and `labels`."""
        parameters = self._parameters
        bag_ids = self._bag
        encoded = self._encoded
        value = self._value
        gate = self._gate
        grad_output = (self.scores - labels) / len(labels)
        grad_encoded = np.outer(
            grad_output[bag_ids] * self.attention, parameters["output"]
        )
        grad_logits = (grad_encoded * (encoded - self._pooled[bag_ids])).sum(axis=1)
        grad_product = np.outer(grad_logits, parameters["attention"])
        grad_value = grad_product * gate * (1 - value**2)
        grad_gate = grad_product * value * gate * (1 - gate)
        grad_encoded += (
            grad_value @ parameters["value"].T + grad_gate @ parameters["gate"].T
        )
        return {
            "encoder": self._rows.T @ (grad_encoded * (1 - encoded**2)),
            "value": encoded.T @ grad_value,
            "gate": encoded.T @ grad_gate,
            "attention": grad_logits @ (value * gate),
            "output": grad_output @ self._pooled,
            "bias": grad_output.sum(keepdims=True),
        }


def train(
    rows: np.ndarray, sizes: np.ndarray, labels: np.ndarray, seed: int = 0
) -> dict[str, np.ndarray]:
    """Fit the network to the bag labels with Adam. Return the initial parameters if there are no bags."""
    rng = np.random.default_rng(seed)
    offsets = np.cumsum(sizes) - sizes
    parameters = init_parameters(rows.shape[1], rng)
    first_moments = dict.fromkeys(parameters, 0.0)
    second_moments = dict.fromkeys(parameters, 0.0)
    for step in range(1, TRAINING_STEPS + 1) if len(sizes) else ():
        batch_bags = rng.integers(len(sizes), size=BAGS_PER_STEP)
        batch_rows = np.concatenate(
            [rows[offsets[bag] : offsets[bag] + sizes[bag]] for bag in batch_bags],
            dtype=float,
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in (
            ForwardPass(parameters, batch_rows, sizes[batch_bags])
            .gradients(labels[batch_bags])
            .items()
        ):
            gradient += WEIGHT_DECAY * parameters[name]
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.999 * second_moments[name] + 0.001 * gradient**2
            parameters[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return parameters
