"""A small neural network that predicts the class of a masked word from its context window."""

from dataclasses import dataclass, field
from functools import reduce
from math import prod
from operator import iadd

import numpy as np

_BATCH_SIZE = 2048
# Adam's decay rates for the first and second moments of the gradient.
_ADAM_BETAS = (0.9, 0.99)
# Prevents the weight of a class's only group from underflowing to zero.
_MIN_SHIFTED_LOGIT = -60


@dataclass(frozen=True)
class WindowNetwork:
    """Embeddings of `radius` words on each side, one ReLU hidden layer, and a softmax output.

    The parameters are stored as one flat vector. A text is passed as the embedding indices of its
    words (`input_ids`), with `radius` padding entries at both ends, and `positions` are the indices
    of the words to predict. A word may have several ids, whose embeddings are summed.

    `group_shares[g, c]` is the share of group g in class c. A second softmax reweights these shares
    based on the context. A word's target is encoded as c + g * `classes`.
    """

    inputs: int = 2048
    classes: int = 64
    radius: int = 2
    embedding: int = 12
    hidden: int = 32
    group_shares: np.ndarray | None = field(default=None, compare=False)

    def initial(
        self, class_priors: np.ndarray, seed: int, num_zero_rows: int = 0
    ) -> np.ndarray:
        """Return parameters that predict the priors. The last `num_zero_rows` embeddings are zero."""
        parameters = np.zeros(sum(map(prod, self._shapes)), np.float32)
        embeddings, hidden_weights, _, _, class_bias, _ = self._layers(parameters)
        rng = np.random.default_rng(seed)
        embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
        embeddings[self.inputs - num_zero_rows :] = 0
        hidden_weights[:] = rng.normal(
            0, len(hidden_weights) ** -0.5, hidden_weights.shape
        )
        class_bias[:, 0] = np.log(class_priors)
        return parameters

    def log_probabilities(
        self,
        parameters: np.ndarray,
        input_ids: np.ndarray,
        positions: np.ndarray,
        targets: np.ndarray,
    ) -> np.ndarray:
        """Return the log-probability of the target class at each position, given only its context.

        The result also includes the log of the factor by which the context scales the share of the
        target group.
        """
        layers = self._layers(parameters)
        result = np.zeros(len(positions))
        for start in range(0, len(positions), _BATCH_SIZE):
            batch = slice(start, start + _BATCH_SIZE)
            _, hidden, logits = self._forward(
                layers, self._contexts(input_ids, positions[batch])
            )
            groups, classes = np.divmod(targets[batch], self.classes)
            group_logits, weights = self._shifted(layers, hidden, classes)
            indices = np.arange(len(classes))
            target_logits = logits[classes, indices] + (
                group_logits[groups, indices] - np.log(weights.sum(axis=0))
            )
            result[batch] = target_logits - np.log(
                np.exp(logits, out=logits).sum(axis=0)
            )
        return result

    def trained(
        self,
        parameters: np.ndarray,
        input_ids: np.ndarray,
        positions: np.ndarray,
        targets: np.ndarray,
        learning_rate: float,
        seed: int,
    ) -> np.ndarray:
        """Return the parameters after one epoch of Adam over the shuffled positions."""
        parameters, (first_moment, second_moment) = parameters.copy(), np.zeros(
            (2, len(parameters)), np.float32
        )
        order = np.random.default_rng(seed).permutation(len(positions))
        for step, start in enumerate(range(0, len(order), _BATCH_SIZE), start=1):
            batch = order[start : start + _BATCH_SIZE]
            gradient = self.gradient(
                parameters, input_ids, positions[batch], targets[batch]
            )
            first_moment += (1 - _ADAM_BETAS[0]) * (gradient - first_moment)
            second_moment += (1 - _ADAM_BETAS[1]) * (
                gradient * gradient - second_moment
            )
            bias_correction = (1 - _ADAM_BETAS[1] ** step) ** 0.5 / (
                1 - _ADAM_BETAS[0] ** step
            )
            parameters -= (
                learning_rate
                * bias_correction
                * first_moment
                / (np.sqrt(second_moment) + 1e-6)
            )
        return parameters

    def gradient(
        self,
        parameters: np.ndarray,
        input_ids: np.ndarray,
        positions: np.ndarray,
        targets: np.ndarray,
    ) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood."""
        layers = self._layers(parameters)
        contexts = self._contexts(input_ids, positions)
        _, hidden_weights, _, class_weights, _, group_weights = layers
        groups, classes = np.divmod(targets, self.classes)
        windows, hidden, logits = self._forward(layers, contexts)
        grad_classes = np.exp(logits, out=logits)
        grad_classes *= 1 / (len(positions) * grad_classes.sum(axis=0))
        grad_classes[classes, np.arange(len(positions))] -= 1 / len(positions)
        _, grad_groups = self._shifted(layers, hidden, classes)
        grad_groups *= 1 / (len(positions) * grad_groups.sum(axis=0))
        grad_groups[groups, np.arange(len(positions))] -= 1 / len(positions)
        grad_hidden = (class_weights @ grad_classes + group_weights @ grad_groups) * (
            hidden > 0
        )
        grad_windows = (hidden_weights @ grad_hidden).reshape(
            2 * self.radius, self.embedding, -1
        )
        context_ids = contexts.swapaxes(1, 2).reshape(len(contexts), -1)
        grads_by_dimension = (
            grad.astype(float).ravel() for grad in grad_windows.swapaxes(0, 1)
        )
        grad_embeddings = [
            sum(np.bincount(ids, grad, self.inputs) for ids in context_ids)
            for grad in grads_by_dimension
        ]
        layer_grads = (
            np.column_stack(grad_embeddings),
            (grad_hidden @ windows).T,
            grad_hidden.sum(axis=1),
            hidden @ grad_classes.T,
            grad_classes.sum(axis=1),
            hidden @ grad_groups.T,
        )
        return np.concatenate(
            [grad.ravel() for grad in layer_grads], dtype=parameters.dtype
        )

    @property
    def _shapes(self) -> list[tuple[int, int]]:
        return [
            (self.inputs, self.embedding),
            (2 * self.radius * self.embedding, self.hidden),
            (self.hidden, 1),
            (self.hidden, self.classes),
            (self.classes, 1),
            (self.hidden, 1 if self.group_shares is None else len(self.group_shares)),
        ]

    def _layers(self, parameters: np.ndarray) -> list[np.ndarray]:
        parts = np.split(
            parameters, np.cumsum([prod(shape) for shape in self._shapes])[:-1]
        )
        return [part.reshape(shape) for part, shape in zip(parts, self._shapes)]

    def _contexts(self, input_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        offsets = [*range(-self.radius, 0), *range(1, self.radius + 1)]
        context_ids = input_ids.reshape(len(input_ids), -1).take(
            positions[:, None] + offsets, axis=0
        )
        return np.ascontiguousarray(np.moveaxis(context_ids, 2, 0), np.intp)

    def _shifted(
        self, layers: list[np.ndarray], hidden: np.ndarray, classes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each group's logit offset and unnormalised probability, one column per sample."""
        group_logits = layers[-1].T @ hidden
        group_logits -= group_logits.max(axis=0)
        shares = (
            1 if self.group_shares is None else self.group_shares.take(classes, axis=1)
        )
        return (
            group_logits,
            np.exp(np.maximum(group_logits, _MIN_SHIFTED_LOGIT, out=group_logits))
            * shares,
        )

    def _forward(
        self, layers: list[np.ndarray], contexts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return window embeddings as rows, and activations and max-shifted logits as columns."""
        embeddings, hidden_weights, hidden_bias, class_weights, class_bias, _ = layers
        summed = reduce(iadd, (embeddings.take(ids, axis=0) for ids in contexts))
        windows = summed.reshape(len(summed), -1)
        hidden = np.maximum(hidden_weights.T @ windows.T + hidden_bias, 0)
        logits = class_weights.T @ hidden
        logits += class_bias
        logits -= logits.max(axis=0)
        return windows, hidden, logits
