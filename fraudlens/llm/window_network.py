"""A feed-forward classifier over a window of inputs: embeddings, tanh hidden layer, softmax."""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

_ROW_BATCH_SIZE = 1024
# Adam decay rates for the first and second moments of the gradient (beta1 and beta2).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999
# Prevents the moments of unused embeddings from decaying to subnormal floats, which are slow.
_GRADIENT_EPSILON = 1e-15


@dataclass(frozen=True)
class NetworkShape:
    """The input vocabulary size, window size and number of units in each layer."""

    inputs: int
    window: int
    embedding: int
    hidden: int
    classes: int

    def layers(self, weights: np.ndarray) -> list[np.ndarray]:
        """Split flat weights into views: the embeddings, then each layer's matrix and bias."""
        ends = np.cumsum([math.prod(shape) for shape in self._shapes()])
        return [
            part.reshape(shape)
            for part, shape in zip(np.split(weights, ends), self._shapes())
        ]

    def initial_weights(self, class_counts: np.ndarray, seed: int) -> np.ndarray:
        """Return initial weights that predict the class priors for any input."""
        rng = np.random.default_rng(seed)
        weights = np.zeros(
            sum(math.prod(shape) for shape in self._shapes()), np.float32
        )
        embeddings, hidden_weights, _, _, output_bias = self.layers(weights)
        embeddings[:] = rng.normal(0, 0.3, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, hidden_weights.shape[1] ** -0.5, hidden_weights.shape
        )
        output_bias[:, 0] = np.log(class_counts / class_counts.sum() + 1e-12)
        return weights

    def _shapes(self) -> list[tuple[int, int]]:
        return [
            (self.inputs, self.embedding),
            (self.hidden, self.window * self.embedding),
            (self.hidden, 1),
            (self.classes, self.hidden),
            (self.classes, 1),
        ]


class WindowNetwork:
    """A network with a task-local copy of the weights. Activations have one column per window."""

    def __init__(self, shape: NetworkShape, weights: np.ndarray) -> None:
        self.shape = shape
        self.weights = weights.astype(np.float32)
        self._layers = shape.layers(self.weights)

    def log_probabilities(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the log-probability of each target class given its window."""
        log_probs = np.zeros(len(targets))
        for start in range(0, len(targets), _ROW_BATCH_SIZE):
            rows = slice(start, start + _ROW_BATCH_SIZE)
            logits = self._forward(windows[rows])[2]
            target_logits = logits[targets[rows], np.arange(logits.shape[1])]
            log_probs[rows] = target_logits - np.log(
                np.exp(logits, out=logits).sum(axis=0)
            )
        return log_probs

    def gradient(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean cross-entropy loss, in the same layout as the weights."""
        embeddings, hidden_weights, _, output_weights, _ = self._layers
        inputs, hidden, logits = self._forward(windows)
        grad_logits = np.exp(logits, out=logits)
        grad_logits *= 1 / grad_logits.sum(axis=0)
        grad_logits[targets, np.arange(len(targets))] -= 1
        grad_hidden = output_weights.T @ grad_logits
        grad_hidden *= 1 - hidden * hidden
        grad_inputs = (grad_hidden.T @ hidden_weights).reshape(windows.size, -1)
        input_ids = windows.ravel()
        layer_grads = [
            np.stack(
                [
                    np.bincount(input_ids, unit_grad, len(embeddings))
                    for unit_grad in grad_inputs.T
                ],
                axis=1,
            ),
            grad_hidden @ inputs,
            grad_hidden.sum(axis=1),
            grad_logits @ hidden.T,
            grad_logits.sum(axis=1),
        ]
        return np.concatenate(
            [grad.ravel() for grad in layer_grads], dtype=np.float32
        ) / len(targets)

    def train(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray]], learning_rate: float
    ) -> int:
        """Take one Adam step per batch of windows and targets; return the number of windows."""
        first_moment = np.zeros_like(self.weights)
        second_moment = np.zeros_like(self.weights)
        num_windows = 0
        for step, (windows, targets) in enumerate(batches, 1):
            gradient = self.gradient(windows, targets) + _GRADIENT_EPSILON
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient * gradient - second_moment)
            step_size = (
                learning_rate
                * math.sqrt(1 - _SQUARE_DECAY**step)
                / (1 - _MEAN_DECAY**step)
            )
            self.weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-7)
            num_windows += len(targets)
        return num_windows

    def _forward(self, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        embeddings, hidden_weights, hidden_bias, output_weights, output_bias = (
            self._layers
        )
        inputs = embeddings.take(windows, axis=0).reshape(len(windows), -1)
        hidden = hidden_weights @ inputs.T
        hidden += hidden_bias
        logits = output_weights @ np.tanh(hidden, out=hidden)
        logits += output_bias
        logits -= logits.max(axis=0)
        return inputs, hidden, logits
