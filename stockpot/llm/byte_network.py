"""A small convolutional classifier for fixed-length byte windows (based on Kim, 2014)."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

PADDING = ord(" ")

# Small enough for a batch's feature maps to fit in the CPU cache.
_PREDICT_BATCH_SIZE = 32
# Adam's decay rates for the first and second moment estimates.
_ADAM_BETAS = 0.9, 0.999


@dataclass(frozen=True)
class NetworkSettings:
    """Network architecture and training hyperparameters."""

    window_bytes: int = 128
    embedding_size: int = 8
    filter_widths: tuple[int, ...] = (2, 3, 4)
    filters_per_width: int = 16
    steps: int = 600
    batch_windows: int = 64
    learning_rate: float = 0.02
    seed: int = 0


class ByteNetwork(NamedTuple):
    """A CNN with byte embeddings, filters of several widths, global max pooling and a softmax.

    Each filter is a zero-padded column of ``filters``, so one matrix multiplication applies all.
    """

    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    class_weights: np.ndarray
    class_biases: np.ndarray

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each byte window."""
        pooled = np.empty((len(windows), len(self.filter_biases)), np.float32)
        for start in range(0, len(windows), _PREDICT_BATCH_SIZE):
            batch = slice(start, start + _PREDICT_BATCH_SIZE)
            pooled[batch] = self._convolve(self._patches(windows[batch])).max(axis=0)
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradient of the mean cross-entropy loss with respect to each parameter."""
        patches = self._patches(windows)
        feature_maps = self._convolve(patches)
        hidden, logit_grads = self._classify(feature_maps.max(axis=0))
        row_indices = np.arange(len(windows))
        logit_grads[row_indices, labels] -= 1
        logit_grads /= len(windows)
        pooled_grads = (logit_grads @ self.class_weights.T) * (hidden > 0)
        # Max pooling propagates the gradient only to each filter's argmax patch.
        max_patches = patches[feature_maps.argmax(axis=0), row_indices[:, None]]
        embedded = self.embeddings[max_patches].reshape(*pooled_grads.shape, -1)
        embedding_grads = np.zeros_like(self.embeddings)
        patch_grads = pooled_grads[:, :, None] * self.filters.T
        np.add.at(
            embedding_grads, max_patches, patch_grads.reshape(*max_patches.shape, -1)
        )
        return ByteNetwork(
            embedding_grads,
            np.einsum("wfp,wf->pf", embedded, pooled_grads),
            pooled_grads.sum(axis=0),
            hidden.T @ logit_grads,
            logit_grads.sum(axis=0),
        )

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Return sliding byte patches of the maximum filter width, indexed by position and window."""
        width = len(self.filters) // self.embeddings.shape[1]
        padded = np.full((windows.shape[1] + width, len(windows)), PADDING, np.intp)
        padded[1 : windows.shape[1] + 1] = windows.T
        return sliding_window_view(padded, width, axis=0)

    def _convolve(self, patches: np.ndarray) -> np.ndarray:
        embedded = self.embeddings.take(patches, axis=0).reshape(-1, len(self.filters))
        return (embedded @ self.filters).reshape(*patches.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_biases, 0)
        logits = hidden @ self.class_weights + self.class_biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_network(
    windows: np.ndarray, labels: np.ndarray, settings: NetworkSettings
) -> ByteNetwork:
    """Train a network on byte windows and zero-based class labels using Adam."""
    rng = np.random.default_rng(settings.seed)
    network = _init_network(labels.max() + 1, settings, rng)
    padding_mask = network.filters == 0
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in _ADAM_BETAS
    )
    positions = np.arange(windows.shape[1])
    for step in range(1, settings.steps + 1):
        batch_indices = rng.integers(len(windows), size=settings.batch_windows)
        # Randomly truncate about half the windows to mimic short texts and the ends of long ones.
        lengths = rng.integers(4, 2 * len(positions), size=(len(batch_indices), 1))
        cropped = np.where(positions < lengths, windows[batch_indices], PADDING)
        grads = network.gradients(cropped, labels[batch_indices])
        grads.filters[padding_mask] = 0
        step_size = settings.learning_rate * (1 - (step - 1) / settings.steps)
        step_size *= (1 - _ADAM_BETAS[1] ** step) ** 0.5 / (1 - _ADAM_BETAS[0] ** step)
        for param, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += (1 - _ADAM_BETAS[0]) * (grad - first_moment)
            second_moment += (1 - _ADAM_BETAS[1]) * (grad * grad - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _init_network(
    num_classes: int, settings: NetworkSettings, rng: np.random.Generator
) -> ByteNetwork:
    fan_in = (
        np.repeat(settings.filter_widths, settings.filters_per_width)
        * settings.embedding_size
    )
    filter_mask = np.arange(fan_in.max())[:, None] < fan_in
    params = (
        rng.normal(size=(256, settings.embedding_size)) / 2,
        rng.normal(size=filter_mask.shape) * filter_mask / np.sqrt(fan_in),
        np.zeros(len(fan_in)),
        rng.normal(size=(len(fan_in), num_classes)) / len(fan_in),
        np.zeros(num_classes),
    )
    return ByteNetwork(*(param.astype(np.float32) for param in params))
