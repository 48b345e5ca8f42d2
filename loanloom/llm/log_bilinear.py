"""A log-bilinear language model in NumPy (Mnih and Teh, 2012).

The embeddings of the context symbols are linearly projected to a predicted vector. A symbol's logit is the dot product
of its output embedding with that vector, plus its bias and log prior, so an untrained model approximates the prior.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

_SYMBOLS_PER_STEP = 1_024
# Targets in a group share their noise samples, so the noise scores can be computed as matrix products.
_NOISE_GROUP_SIZE = 32
_CONTEXTS_PER_BATCH = 128
_ROWS_PER_BATCH = 2**14
_ADAGRAD_FLOOR = 1.0


class LogBilinear:
    """Log-bilinear model whose weights are views of one flat array, ``parameters``, so models can be averaged."""

    def __init__(
        self, prior: np.ndarray, context: int, dimension: int, parameters: np.ndarray
    ):
        self.parameters = parameters.astype(np.float32)
        self._log_prior = np.log(prior).astype(np.float32)
        self._cumulative_prior = np.cumsum(prior)[:-1]
        shapes = _parameter_shapes(len(prior), context, dimension)
        self._inputs, self._mixer, self._outputs, self._bias = self._parts = (
            _unflatten_parameters(self.parameters, shapes)
        )
        self._squared_gradients = _unflatten_parameters(
            np.full_like(self.parameters, _ADAGRAD_FLOOR), shapes
        )

    @staticmethod
    def initial_parameters(
        vocab_size: int, context: int, dimension: int, seed: int
    ) -> np.ndarray:
        """Return a flat parameter array with small random weights and zero biases."""
        size = sum(map(math.prod, _parameter_shapes(vocab_size, context, dimension)))
        return np.append(
            np.random.default_rng(seed).normal(0, 0.1, size - vocab_size),
            np.zeros(vocab_size),
        )

    def learn(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        noise_samples: int,
        learning_rate: float,
        rng: np.random.Generator,
    ) -> None:
        """Train one shuffled epoch of noise-contrastive estimation with AdaGrad, sampling noise from the prior."""
        order = rng.permutation(len(targets))
        for start in range(0, len(order), _SYMBOLS_PER_STEP):
            batch = order[start : start + _SYMBOLS_PER_STEP]
            n_groups = len(batch) // math.gcd(len(batch), _NOISE_GROUP_SIZE)
            noise = np.searchsorted(
                self._cumulative_prior, rng.random((n_groups, noise_samples))
            )
            gradients = self.gradients(
                contexts.take(batch, axis=0), targets[batch], noise
            )
            for param, squared_sum, gradient in zip(
                self._parts, self._squared_gradients, gradients
            ):
                squared_sum += gradient * gradient
                param += learning_rate * gradient / np.sqrt(squared_sum)

    def gradients(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the NCE log-likelihood gradients. Equal-sized groups of targets each share one row of ``noise``."""
        n_groups, n_samples = noise.shape
        context_vectors = self._inputs.take(contexts, axis=0).reshape(len(targets), -1)
        predicted = context_vectors @ self._mixer
        grouped = predicted.reshape(n_groups, -1, predicted.shape[1])
        target_vectors = self._outputs.take(targets, axis=0)
        noise_vectors = self._outputs.take(noise, axis=0)

        # The prior is also the noise distribution, so it cancels out of the data-versus-noise log-odds.
        logit_bias = self._bias - np.float32(math.log(n_samples))
        grad_target = (
            1
            - _sigmoid(
                np.einsum("ij,ij->i", predicted, target_vectors) + logit_bias[targets]
            )[:, None]
        )
        grad_noise = -_sigmoid(
            grouped @ noise_vectors.swapaxes(1, 2) + logit_bias[noise][:, None, :]
        )

        grad_predicted = grad_target * target_vectors + (
            grad_noise @ noise_vectors
        ).reshape(predicted.shape)
        scored_ids = np.append(targets, noise)
        grad_outputs = np.append(
            grad_target * predicted, grad_noise.swapaxes(1, 2) @ grouped
        )
        return [
            _scatter_add(self._inputs, contexts, grad_predicted @ self._mixer.T),
            context_vectors.T @ grad_predicted,
            _scatter_add(self._outputs, scored_ids, grad_outputs),
            _scatter_add(
                self._bias, scored_ids, np.append(grad_target, grad_noise.sum(axis=1))
            ),
        ]

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return each target's natural log probability, computing the softmax normaliser once per distinct context."""
        dims = [len(self._bias)] * contexts.shape[1]
        context_ids, unique_contexts = pd.factorize(
            np.ravel_multi_index(contexts.T, dims), size_hint=_ROWS_PER_BATCH
        )
        # A constant feature folds the bias and log prior into the same matrix product.
        predicted = np.ones(
            (len(unique_contexts), 1 + self._mixer.shape[1]), np.float32
        )
        for start in range(0, len(unique_contexts), _ROWS_PER_BATCH):
            batch = slice(start, start + _ROWS_PER_BATCH)
            context_vectors = self._inputs.take(
                np.stack(np.unravel_index(unique_contexts[batch], dims), axis=1), axis=0
            )
            predicted[batch, 1:] = (
                context_vectors.reshape(len(context_vectors), -1) @ self._mixer
            )
        outputs = np.insert(self._outputs, 0, self._bias + self._log_prior, axis=1)

        log_normalisers = np.empty(len(unique_contexts), np.float32)
        for start in range(0, len(unique_contexts), _CONTEXTS_PER_BATCH):
            logits = outputs @ predicted[start : start + _CONTEXTS_PER_BATCH].T
            max_logits = logits.max(axis=0)
            logits -= max_logits
            log_normalisers[start : start + _CONTEXTS_PER_BATCH] = max_logits + np.log(
                np.exp(logits, out=logits).sum(axis=0)
            )

        log_probs = -log_normalisers[context_ids]
        for start in range(0, len(targets), _ROWS_PER_BATCH):
            batch = slice(start, start + _ROWS_PER_BATCH)
            log_probs[batch] += np.einsum(
                "ij,ij->i",
                predicted.take(context_ids[batch], 0),
                outputs.take(targets[batch], 0),
            )
        return log_probs


def _parameter_shapes(
    vocab_size: int, context: int, dimension: int
) -> list[tuple[int, ...]]:
    return [
        (vocab_size, dimension),
        (context * dimension, dimension),
        (vocab_size, dimension),
        (vocab_size,),
    ]


def _unflatten_parameters(
    flat: np.ndarray, shapes: list[tuple[int, ...]]
) -> list[np.ndarray]:
    chunks = np.split(flat, np.cumsum([math.prod(shape) for shape in shapes[:-1]]))
    return [chunk.reshape(shape) for chunk, shape in zip(chunks, shapes)]


def _scatter_add(
    like: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Sum the rows of ``values`` at ``row_indices`` into a zero array with the shape of ``like``."""
    width = like.size // len(like)
    flat_indices = row_indices.reshape(-1, 1).astype(np.intp) * width + np.arange(width)
    return (
        np.bincount(flat_indices.ravel(), values.ravel(), like.size)
        .astype(np.float32)
        .reshape(like.shape)
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
