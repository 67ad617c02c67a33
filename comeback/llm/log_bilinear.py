"""Log-bilinear language model (Mnih and Hinton 2007) over token IDs.

The context tokens' embeddings are multiplied by position-specific matrices and summed to give a
predicted vector. A token's logit is the dot product of its output embedding with that vector, plus
a bias and its unigram log-probability.
"""

from dataclasses import dataclass

import numpy as np

_GROUP_SIZE = 32
_GROUPS_PER_STEP = 32
_NOISE_TOKENS = 16
_TOKENS_PER_BATCH = 1 << 13
_LOGITS_PER_BATCH = 1 << 16
_CONTEXT_CACHE_SIZE = 1_000_003


@dataclass(frozen=True)
class LogBilinear:
    """A model over ``len(unigram)`` tokens, with all its ``parameters`` in one flat vector."""

    unigram: np.ndarray
    context: int
    dimensions: int
    parameters: np.ndarray

    @classmethod
    def untrained(
        cls, unigram: np.ndarray, context: int, dimensions: int, seed: int
    ) -> "LogBilinear":
        """Initialize a model that approximates the unigram distribution."""
        n_params = len(unigram) * (2 * dimensions + 1) + context * dimensions**2
        initial_params = (
            np.random.default_rng(seed).normal(0, 0.05, n_params).astype(np.float32)
        )
        model = cls(unigram, context, dimensions, initial_params)
        model.split(initial_params)[1][:] = np.tile(np.eye(dimensions), (context, 1))
        return model

    def train(
        self,
        contexts: np.ndarray,
        tokens: np.ndarray,
        squared_grad_sum: np.ndarray,
        learning_rate: float,
        rng: np.random.Generator,
    ) -> None:
        """Run one shuffled AdaGrad pass, updating parameters and ``squared_grad_sum`` in place."""
        order = rng.permutation(len(tokens))
        groups = np.resize(order, (-(-len(order) // _GROUP_SIZE), _GROUP_SIZE))
        noise_counts = rng.multinomial(len(groups) * _NOISE_TOKENS, self.unigram)
        noise = rng.permutation(
            np.arange(len(noise_counts)).repeat(noise_counts)
        ).reshape(len(groups), -1)
        for start in range(0, len(groups), _GROUPS_PER_STEP):
            batch = slice(start, start + _GROUPS_PER_STEP)
            indices = groups[batch].ravel()
            grad = self.contrast_gradient(
                contexts.take(indices, 0), tokens[indices], noise[batch]
            )
            squared_grad_sum += grad * grad
            self.parameters[:] += learning_rate * grad / np.sqrt(squared_grad_sum)

    def contrast_gradient(
        self, contexts: np.ndarray, tokens: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Compute the noise-contrastive estimation (NCE) gradient (Mnih and Teh 2012).

        The objective discriminates each target token from noise sampled from the unigram
        distribution, so the unigram term cancels out of the logits. Examples are split into
        equal-sized groups, each sharing one row of ``noise``.
        """
        _, position_weights, output_emb = self.split(self.parameters)
        context_emb, predicted = self.predict(contexts)
        grouped = predicted.reshape(len(noise), -1, self.dimensions + 1)
        target_emb = output_emb.take(tokens, axis=0)
        noise_emb = output_emb.take(noise, axis=0)
        log_k = np.float32(np.log(noise.shape[1]))
        target_err = (
            0.5
            - 0.5
            * np.tanh((np.einsum("ij,ij->i", predicted, target_emb) - log_k) / 2)[
                :, None
            ]
        )
        noise_err = 0.5 + 0.5 * np.tanh((grouped @ noise_emb.mT - log_k) / 2)

        predicted_grad = (
            target_err * target_emb - (noise_err @ noise_emb).reshape(target_emb.shape)
        )[:, :-1]
        grad = np.zeros(len(self.parameters), np.float32)
        input_grad, position_grad, output_grad = self.split(grad)
        _scatter_add(output_grad, tokens, target_err * predicted)
        _scatter_add(output_grad, noise, -(noise_err.mT @ grouped))
        _scatter_add(input_grad, contexts, predicted_grad @ position_weights.T)
        # The position matrices are shared by every example, so use the mean gradient.
        position_grad += context_emb.T @ predicted_grad / len(tokens)
        return grad

    def split(self, flat: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return views of input embeddings, position matrices and output embeddings with biases."""
        vocab_size = len(self.unigram)
        dim = self.dimensions
        offset = len(flat) - vocab_size * (dim + 1)
        stacked = flat[:offset].reshape(-1, dim)
        return (
            stacked[:vocab_size],
            stacked[vocab_size:],
            flat[offset:].reshape(vocab_size, dim + 1),
        )

    def predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated context embeddings and the predicted vectors.

        Each predicted vector has a trailing 1 for the bias term.
        """
        input_emb, position_weights, _ = self.split(self.parameters)
        context_emb = input_emb.take(contexts, axis=0).reshape(len(contexts), -1)
        predicted = np.ones((len(contexts), self.dimensions + 1), np.float32)
        predicted[:, :-1] = context_emb @ position_weights
        return context_emb, predicted


class Softmax:
    """Exact softmax for a model, with a fixed-size cache of per-context log normalisers."""

    def __init__(self, model: LogBilinear) -> None:
        self._model = model
        self._outputs = model.split(model.parameters)[2].copy()
        self._outputs[:, -1] += np.log(model.unigram)
        self._keys = np.full(_CONTEXT_CACHE_SIZE, -1)
        self._values = np.zeros(_CONTEXT_CACHE_SIZE, np.float32)

    def log_probabilities(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each token given its row of ``contexts``."""
        log_probs = np.empty(len(tokens))
        for start in range(0, len(tokens), _TOKENS_PER_BATCH):
            batch = slice(start, start + _TOKENS_PER_BATCH)
            predicted = self._model.predict(contexts[batch])[1]
            log_probs[batch] = np.einsum(
                "ij,ij->i", predicted, self._outputs.take(tokens[batch], 0)
            )
            log_probs[batch] -= self._normalisers(contexts[batch], predicted)
        return log_probs

    def _normalisers(self, contexts: np.ndarray, predicted: np.ndarray) -> np.ndarray:
        keys = np.ravel_multi_index(
            contexts.T, (len(self._outputs),) * self._model.context
        )
        slots = keys % _CONTEXT_CACHE_SIZE
        normalisers = self._values[slots]
        misses = np.flatnonzero(self._keys[slots] != keys)
        _, unique_idx, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        normalisers[misses] = _log_sum_exp(
            predicted[misses[unique_idx]], self._outputs
        )[inverse]
        self._keys[slots[misses]] = keys[misses]
        self._values[slots[misses]] = normalisers[misses]
        return normalisers


def _log_sum_exp(predicted: np.ndarray, output_emb: np.ndarray) -> np.ndarray:
    """Compute the log-sum-exp of the logits for each predicted vector."""
    sums = np.empty(len(predicted), np.float32)
    output_emb_t = output_emb.T.copy()
    ones = np.ones(len(output_emb), np.float32)
    batch_size = max(1, _LOGITS_PER_BATCH // len(output_emb))
    with np.errstate(over="ignore", divide="ignore", invalid="ignore"):
        for start in range(0, len(predicted), batch_size):
            logits = predicted[start : start + batch_size] @ output_emb_t
            sums[start : start + batch_size] = np.exp(logits, out=logits) @ ones
        log_sums = np.log(sums)
    # NCE keeps the sums near 1; recompute in log space any that risk float32 overflow or underflow.
    for row in np.flatnonzero(~(np.abs(log_sums) < 60)):
        log_sums[row] = np.logaddexp.reduce(output_emb @ predicted[row])
    return log_sums


def _scatter_add(
    matrix: np.ndarray, row_indices: np.ndarray, vectors: np.ndarray
) -> None:
    """Add each vector to its row of ``matrix`` in place, accumulating over duplicate indices."""
    width = matrix.shape[1]
    flat_indices = row_indices.reshape(-1, 1) * width + np.arange(width)
    # The fast path of ``at`` needs NumPy's own dtype object, which unpickled arrays don't carry.
    np.add.at(matrix.ravel(), flat_indices.ravel(), vectors.ravel().view(np.float32))
