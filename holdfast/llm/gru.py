"""A small gated recurrent network over symbols (Cho et al., 2014) with a class-factored softmax.

Many lanes of text advance side by side. Arrays are indexed by step, feature and lane.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from holdfast.runtime import register_module_by_value

register_module_by_value(__name__)

END = 0

_WARM_UP_UPDATES = 8


class ModelShape(NamedTuple):
    """The size of the state, and the number of output classes and of symbols in each."""

    hidden: int = 16
    classes: int = 32
    members: int = 32

    @property
    def symbols(self) -> int:
        """Also the value that pads a lane."""
        return self.classes * self.members


class Weights:
    """Named views of one flat vector, which is what gets updated, sent and averaged."""

    def __init__(self, shape: ModelShape, flat: np.ndarray | None = None):
        hidden, classes, members = self.shape = shape
        gates = 3 * hidden
        sizes = [(shape.symbols, hidden), (gates, hidden), (gates, 1), (gates, hidden)]
        sizes += [
            (classes, hidden),
            (classes, 1),
            (classes, members, hidden),
            (classes, members, 1),
        ]
        ends = np.cumsum([math.prod(size) for size in sizes])
        self.flat = (
            np.zeros(ends[-1], np.float32)
            if flat is None
            else np.array(flat, np.float32)
        )
        views = [
            part.reshape(size) for part, size in zip(np.split(self.flat, ends), sizes)
        ]
        self.embedding, self.entry, self.entry_bias, self.recurrent = views[:4]
        self.to_class, self.class_bias, self.to_member, self.member_bias = views[4:]


def initial_weights(shape: ModelShape, shares: np.ndarray, seed: int) -> Weights:
    """A network that predicts each symbol's overall share, whatever came before."""
    weights = Weights(shape)
    random = np.random.default_rng(seed)
    for matrix, scale in (
        (weights.embedding, 0.3),
        (weights.entry, shape.hidden**-0.5),
        (weights.recurrent, 0.1),
    ):
        matrix[:] = random.normal(0, scale, matrix.shape)
    # The units start with memories from one step to dozens.
    weights.entry_bias[: shape.hidden, 0] = np.linspace(-1, 4, shape.hidden)
    shares = np.maximum(shares, 1e-15).reshape(shape.classes, shape.members, 1)
    weights.class_bias[:] = np.log(shares.sum(axis=1))
    weights.member_bias[:] = np.log(shares / shares.sum(axis=1, keepdims=True))
    return weights


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis=0)
    return logits


class ForwardPass:
    """The forward pass over ``symbols[1:]``, each predicted from the one before and the ``state`` so far.

    The state is cleared after an ``END``. The attribute ``state`` is the one to carry into the next window.
    """

    def __init__(self, weights: Weights, symbols: np.ndarray, state: np.ndarray):
        self.weights = weights
        self.inputs = symbols[:-1] % weights.shape.symbols
        self.state = state
        self._predict(self._advance(), symbols[1:].ravel())

    def _advance(self) -> np.ndarray:
        weights = self.weights
        size = self.weights.shape.hidden
        self.embedded = weights.embedding.take(self.inputs, axis=0)
        self.continues = (self.inputs != END).astype(np.float32)
        self.gates = weights.entry @ self.embedded.transpose(0, 2, 1)
        self.gates += weights.entry_bias
        self.previous, self.recalled, states = np.empty(
            (3, len(self.inputs), *self.state.shape), np.float32
        )
        for step, gates in enumerate(self.gates):
            previous = np.multiply(
                self.state, self.continues[step], out=self.previous[step]
            )
            fed_back = weights.recurrent @ previous
            self.recalled[step] = fed_back[2 * size :]
            gates[: 2 * size] = (
                np.tanh((gates[: 2 * size] + fed_back[: 2 * size]) * 0.5) * 0.5 + 0.5
            )
            update, reset, proposal = gates.reshape(3, size, -1)
            np.tanh(proposal + reset * fed_back[2 * size :], out=proposal)
            self.state = np.add(
                proposal, update * (previous - proposal), out=states[step]
            )
        return states.transpose(0, 2, 1).reshape(-1, size)

    def _predict(self, states: np.ndarray, targets: np.ndarray) -> None:
        """Sorting by target lets each class's softmax be one matrix product, and drops the padding."""
        weights, shape = self.weights, self.weights.shape
        self.order = np.argsort(targets, kind="stable")[
            : np.count_nonzero(targets < shape.symbols)
        ]
        self.features, (classes, members) = states.take(self.order, axis=0), divmod(
            targets[self.order], shape.members
        )
        bounds = np.searchsorted(classes, np.arange(shape.classes + 1)).tolist()
        self.by_class = [
            (k, slice(start, end))
            for k, (start, end) in enumerate(pairwise(bounds))
            if start < end
        ]

        logits = np.empty((shape.members, len(self.order)), np.float32)
        for k, rows in self.by_class:
            np.add(
                weights.to_member[k] @ self.features[rows].T,
                weights.member_bias[k],
                out=logits[:, rows],
            )
        self.class_chances = _softmax(
            weights.to_class @ self.features.T + weights.class_bias
        )
        self.member_chances, each = _softmax(logits), np.arange(len(self.order))
        self.true_class, self.true_member = (classes, each), (members, each)

    def log10_chances(self) -> np.ndarray:
        """Of each predicted symbol, by step and lane; 0 for padding."""
        chances = (
            self.class_chances[self.true_class].astype(np.float64)
            * self.member_chances[self.true_member]
        )
        logs = np.zeros(self.inputs.size)
        logs[self.order] = np.log10(np.maximum(chances, np.finfo(np.float64).tiny))
        return logs.reshape(self.inputs.shape)

    def gradient(self) -> np.ndarray:
        """Of the mean negative log-likelihood, propagated back to the start of this window. It uses the window up."""
        slope = Weights(self.weights.shape)
        self._back_through_time(slope, self._back_through_output(slope))
        return slope.flat / np.float32(max(len(self.order), 1))

    def _back_through_output(self, slope: Weights) -> np.ndarray:
        """Fill in the slopes of both softmax layers, and return the error of each state."""
        weights = self.weights
        size = self.weights.shape.hidden
        class_error = self.class_chances
        member_error = self.member_chances
        class_error[self.true_class] -= 1
        member_error[self.true_member] -= 1
        slope.to_class[:], slope.class_bias[:, 0] = (
            class_error @ self.features,
            class_error.sum(axis=1),
        )
        feature_error = class_error.T @ weights.to_class
        for k, rows in self.by_class:
            error = member_error[:, rows]
            slope.to_member[k], slope.member_bias[k, :, 0] = error @ self.features[
                rows
            ], error.sum(axis=1)
            feature_error[rows] += error.T @ weights.to_member[k]
        state_error = np.zeros((self.inputs.size, size), np.float32)
        state_error[self.order] = feature_error
        return state_error.reshape(*self.inputs.shape, size).transpose(0, 2, 1)

    def _back_through_time(self, slope: Weights, state_error: np.ndarray) -> None:
        """Fill in the slopes of the gates and the embedding, from the last step to the first."""
        weights = self.weights
        size = self.weights.shape.hidden
        carried = np.zeros_like(self.state)
        input_error = np.empty((size, *self.inputs.shape), np.float32)
        gate_error = np.empty_like(self.gates[0])
        update_error, reset_error, proposal_error = gate_error.reshape(3, size, -1)
        for step in reversed(range(len(self.inputs))):
            (update, reset, proposal), previous = (
                self.gates[step].reshape(3, size, -1),
                self.previous[step],
            )
            carried += state_error[step]
            renewed = carried * (1 - update)
            np.multiply(renewed, 1 - proposal * proposal, out=proposal_error)
            np.multiply(renewed * update, previous - proposal, out=update_error)
            np.multiply(
                proposal_error * self.recalled[step],
                reset * (1 - reset),
                out=reset_error,
            )
            slope.entry += gate_error @ self.embedded[step]
            slope.entry_bias[:, 0] += gate_error.sum(axis=1)
            input_error[:, step] = weights.entry.T @ gate_error
            proposal_error *= reset
            slope.recurrent += gate_error @ previous.T
            carried = (
                carried * update + weights.recurrent.T @ gate_error
            ) * self.continues[step]
        inputs = self.inputs.ravel().astype(np.intp)
        for feature, error in enumerate(input_error):
            slope.embedding[:, feature] = np.bincount(
                inputs, error.ravel(), weights.shape.symbols
            )


def iter_forward_passes(
    weights: Weights, lanes: np.ndarray, steps: int
) -> Iterator[ForwardPass]:
    """Run over lanes of symbols, ``steps`` at a time, carrying the state. Each lane's first symbol is only read."""
    state = np.zeros((weights.shape.hidden, len(lanes)), np.float32)
    for first in range(0, lanes.shape[1] - 1, steps):
        window = ForwardPass(
            weights, np.ascontiguousarray(lanes[:, first : first + steps + 1].T), state
        )
        state = window.state
        yield window


class Adam:
    """Updates ``weights`` in place (Kingma and Ba, 2015), starting gently so that a few steps do no harm."""

    def __init__(self, weights: Weights, rate: float):
        self.weights = weights
        self.rate = rate
        self.updates = 0
        self.mean, self.square = np.zeros((2, len(weights.flat)), np.float32)

    def step(self, gradient: np.ndarray) -> None:
        self.updates += 1
        # The tiny shift keeps the moments of unused weights from decaying into slow subnormal numbers.
        gradient += 1e-12
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient * gradient - self.square)
        correction = math.sqrt(1 - 0.99**self.updates) / (1 - 0.9**self.updates)
        rate = self.rate * correction * min(1, self.updates / _WARM_UP_UPDATES)
        self.weights.flat -= rate * self.mean / (np.sqrt(self.square) + 1e-6)
