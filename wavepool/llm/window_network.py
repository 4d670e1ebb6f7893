"""A small neural network that predicts a masked token from its left and right context."""

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, pairwise
from math import prod
from operator import iadd
from typing import NamedTuple

import numpy as np

_N_CLASSES = 48
_ROWS_PER_BATCH = 8192


class Weights(NamedTuple):
    """Per-layer views into a flat parameter or gradient vector."""

    embeddings: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    # One row per token, followed by one row per class.
    outputs: np.ndarray
    output_bias: np.ndarray


class WindowNetwork(NamedTuple):
    """Context embeddings, one ReLU hidden layer, and a two-level hierarchical softmax.

    The softmax predicts a token class and then a token within that class. Frequent tokens are in small
    classes, so this is much cheaper than a full softmax while still giving a normalized distribution.

    A *window* is a row of ``2 * radius + 1`` token ids with the middle one masked. The id after
    the last vocabulary token is the padding id, used beyond either end of a text.
    """

    radius: int
    embedding_size: int
    hidden_size: int
    class_bounds: np.ndarray
    values: np.ndarray

    @classmethod
    def initial(
        cls, counts: np.ndarray, radius: int, embedding_size: int, hidden_size: int
    ) -> "WindowNetwork":
        """Initialize a network that predicts the smoothed unigram distribution regardless of context."""
        counts = counts + 0.5
        cumulative_mass = np.cumsum(np.sqrt(counts))
        class_starts = np.searchsorted(
            cumulative_mass, cumulative_mass[-1] * np.arange(_N_CLASSES) / _N_CLASSES
        )
        network = cls(
            radius,
            embedding_size,
            hidden_size,
            np.unique([*class_starts, len(counts)]),
            np.empty(0),
        )
        network = network._replace(
            values=np.zeros(sum(map(prod, network._shapes())), np.float32)
        )
        weights = network.parts(network.values)
        rng = np.random.default_rng(0)
        weights.embeddings[:] = rng.normal(0, 0.1, weights.embeddings.shape)
        weights.hidden[:] = rng.normal(
            0, len(weights.hidden) ** -0.5, weights.hidden.shape
        )
        weights.output_bias[:, 0] = np.log(
            [*counts, *np.add.reduceat(counts, network.class_bounds[:-1])]
        )
        return network

    def parts(self, values: np.ndarray) -> Weights:
        """Split a flat vector into per-layer views."""
        shapes = self._shapes()
        spans = pairwise(accumulate(map(prod, shapes), initial=0))
        return Weights(
            *(
                values[start:end].reshape(shape)
                for (start, end), shape in zip(spans, shapes)
            )
        )

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each masked token."""
        _warm_up_allocator()
        weights = self.parts(self.values)
        result = np.zeros(len(windows))
        order = np.argsort(windows[:, self.radius], kind="stable")
        # The weights are fixed, so precompute each token's hidden-layer contribution at each context position.
        tables = weights.embeddings @ weights.hidden.reshape(
            2 * self.radius, self.embedding_size, -1
        )
        tables[0] += weights.hidden_bias
        for start in range(0, len(order), _ROWS_PER_BATCH):
            indices = order[start : start + _ROWS_PER_BATCH]
            batch = windows.take(indices, axis=0)
            log_probs = np.zeros(len(indices))
            context_ids = np.delete(batch, self.radius, axis=1).T
            hidden = _relu(
                reduce(
                    iadd,
                    (
                        table.take(ids, axis=0)
                        for table, ids in zip(tables, context_ids)
                    ),
                )
            )
            for rows, output_slice, target_indices in self._choices(batch):
                logits = _compute_logits(weights, output_slice, hidden[rows])
                log_probs[rows] += logits.take(target_indices) - np.log(
                    np.exp(logits, out=logits).sum(axis=0)
                )
            result[indices] = log_probs
        return result

    def gradient(self, windows: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood."""
        batch = windows[np.argsort(windows[:, self.radius], kind="stable")]
        gradient = np.zeros_like(self.values)
        weights = self.parts(self.values)
        grads = self.parts(gradient)
        context_ids = np.delete(batch, self.radius, axis=1).astype(np.intp)
        inputs = weights.embeddings.take(context_ids, axis=0).reshape(len(batch), -1)
        hidden = _relu(inputs @ weights.hidden + weights.hidden_bias)
        grad_hidden = np.zeros_like(hidden)
        for rows, output_slice, target_indices in self._choices(batch):
            grad_logits = np.exp(_compute_logits(weights, output_slice, hidden[rows]))
            grad_logits /= grad_logits.sum(axis=0)
            grad_logits.ravel()[target_indices] -= 1
            np.matmul(grad_logits, hidden[rows], out=grads.outputs[output_slice])
            grad_logits.sum(axis=1, keepdims=True, out=grads.output_bias[output_slice])
            grad_hidden[rows] += grad_logits.T @ weights.outputs[output_slice]
        grad_hidden *= hidden > 0
        grads.hidden[:], grads.hidden_bias[:] = inputs.T @ grad_hidden, grad_hidden.sum(
            axis=0
        )
        flat_indices = context_ids.reshape(-1, 1) * self.embedding_size + np.arange(
            self.embedding_size
        )
        np.add.at(
            grads.embeddings.ravel(),
            flat_indices.ravel(),
            (grad_hidden @ weights.hidden.T).ravel(),
        )
        return gradient / len(batch)

    def trained(
        self, windows: np.ndarray, batch_size: int, learning_rate: float
    ) -> "WindowNetwork":
        """Return a copy trained for one AdaGrad epoch over the windows, shuffled with a fixed seed."""
        _warm_up_allocator()
        network = self._replace(values=self.values.copy())
        squared_grad_sum = np.full_like(self.values, 1e-5)
        shuffled = windows[np.random.default_rng(0).permutation(len(windows))]
        for start in range(0, len(shuffled), batch_size):
            batch = shuffled[start : start + batch_size]
            gradient = network.gradient(batch)
            squared_grad_sum += gradient * gradient
            gradient *= learning_rate * len(batch) / batch_size
            network.values[:] -= gradient / np.sqrt(squared_grad_sum)
        return network

    def _shapes(self) -> list[tuple[int, ...]]:
        n_tokens = int(self.class_bounds[-1])
        n_classes = len(self.class_bounds) - 1
        width = self.hidden_size
        input_shapes = [
            (n_tokens + 1, self.embedding_size),
            (2 * self.radius * self.embedding_size, width),
            (width,),
        ]
        return [*input_shapes, (n_tokens + n_classes, width), (n_tokens + n_classes, 1)]

    def _choices(self, batch: np.ndarray) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Yield (batch rows, output rows, flat target indices) per softmax. The batch must be sorted by target."""
        tokens = batch[:, self.radius].astype(np.intp)
        row_indices = np.arange(len(batch))
        offsets = np.searchsorted(tokens, self.class_bounds)
        sizes = np.diff(offsets)
        classes = np.repeat(np.arange(len(sizes)), sizes)
        yield slice(None), slice(self.class_bounds[-1], None), classes * len(
            batch
        ) + row_indices
        target_indices = (
            (tokens - self.class_bounds[classes]) * sizes[classes]
            + row_indices
            - offsets[classes]
        )
        for (start, end), (id_start, id_end) in zip(
            pairwise(offsets.tolist()), pairwise(self.class_bounds.tolist())
        ):
            if start < end and id_end - id_start > 1:
                yield slice(start, end), slice(id_start, id_end), target_indices[
                    start:end
                ]


def _warm_up_allocator() -> None:
    """Allocate and free a large array so that the C allocator stops returning smaller ones to the OS."""
    np.empty(31 << 20, np.uint8)


def _relu(values: np.ndarray) -> np.ndarray:
    return np.maximum(values, np.zeros_like(values), out=values)


def _compute_logits(
    weights: Weights, output_slice: slice, hidden: np.ndarray
) -> np.ndarray:
    """Return one column of logits per row of ``hidden``, shifted so that each column's maximum is 0."""
    logits = weights.outputs[output_slice] @ hidden.T
    logits += weights.output_bias[output_slice]
    logits -= logits.max(axis=0)
    return logits
