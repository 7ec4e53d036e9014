"""A GRU language model (Cho et al. 2014) over symbol ids, with a class-factored softmax (Goodman 2001).

Symbol s is member ``s % CLASS_SIZE`` of class ``s // CLASS_SIZE``. Its probability is P(class) * P(member | class),
which takes two small softmaxes instead of one large one. Texts are processed in batches.
Arrays have shape (time step, unit, batch), so that each step operates on contiguous memory.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from spokeflow.llm.blocks import lengths_to_offsets

CLASS_SIZE = 32
SYMBOLS = CLASS_SIZE * CLASS_SIZE
# End-of-sequence symbol. As an input, it resets the hidden state and starts the next text.
END = 0

_SCORED_AT_ONCE = 4096


class _ForwardCache(NamedTuple):
    """Activations from the forward pass over one window, cached for backpropagation."""

    embedded: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    previous: np.ndarray
    states: np.ndarray


class GRUNetwork:
    """A GRU whose weights are views into a flat parameter array. Gate rows are ordered reset, update, candidate."""

    def __init__(self, parameters: np.ndarray, width: int):
        self.parameters, self.width = parameters, width
        shapes = self._shapes(width)
        parts = np.split(
            parameters, np.cumsum([np.prod(shape) for shape in shapes])[:-1]
        )
        views = [part.reshape(shape) for part, shape in zip(parts, shapes)]
        (
            self.embedding,
            self.from_input,
            self.gate_bias,
            self.from_state,
            self.to_class,
            self.to_member,
        ) = views

    @staticmethod
    def _shapes(width: int) -> list[tuple[int, ...]]:
        """Return the parameter shapes. The output layers store their biases in the last column."""
        gates = [(3 * width, width), (3 * width, 1), (3 * width, width)]
        return [
            (SYMBOLS, width),
            *gates,
            (CLASS_SIZE, width + 1),
            (CLASS_SIZE, CLASS_SIZE, width + 1),
        ]

    @classmethod
    def untrained(cls, frequencies: np.ndarray, width: int) -> GRUNetwork:
        """Initialise a network to predict the unigram distribution, so that training only has to learn context."""
        network = cls(
            np.zeros(sum(np.prod(shape) for shape in cls._shapes(width)), np.float32),
            width,
        )
        rng = np.random.default_rng(0)
        for weights in (network.embedding, network.from_input, network.from_state):
            weights[:] = rng.normal(0, width**-0.5, weights.shape)
        # Vary the initial update gate biases so that units retain state over different timescales.
        network.gate_bias[width : 2 * width, 0] = np.linspace(-1, 3, width)
        probs = np.maximum(frequencies / frequencies.sum(), 1e-12).reshape(
            CLASS_SIZE, CLASS_SIZE
        )
        network.to_class[:, -1] = np.log(probs.sum(1))
        network.to_member[:, :, -1] = np.log(probs / probs.sum(1, keepdims=True))
        return network

    def empty_state(self, batch_size: int) -> np.ndarray:
        return np.zeros((self.width, batch_size), self.parameters.dtype)

    def log_likelihoods(self, symbols: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each text in a stream of ``END``-terminated texts.

        Texts are sorted longest first and processed in windows of time steps. Hidden state carries across windows and
        finished texts are dropped from the batch, so the result equals that of a single full pass over each text.
        """
        ends = np.flatnonzero(symbols == END) + 1
        lengths = np.diff(ends, prepend=0)
        order = np.argsort(-lengths, kind="stable")
        starts = (ends - lengths)[order]
        lengths = lengths[order]
        inputs = np.roll(symbols, 1)
        totals = np.zeros(len(order))
        state = self.empty_state(len(order))
        offset = 0
        while batch_size := np.count_nonzero(lengths > offset):
            steps = np.arange(
                offset, min(offset + max(1, _SCORED_AT_ONCE // batch_size), lengths[0])
            )[:, None]
            positions = starts[:batch_size] + np.minimum(
                steps, lengths[:batch_size] - 1
            )
            states = self._run(inputs[positions], state[:, :batch_size]).states
            log_probs = _HierarchicalSoftmax(
                self, states, symbols[positions]
            ).log_probabilities()
            totals[order[:batch_size]] += (
                log_probs * (steps < lengths[:batch_size])
            ).sum(0, dtype=np.float64)
            state, offset = states[-1], offset + len(steps)
        return totals

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one window's mean loss gradient and final state, using truncated backpropagation through time."""
        width = self.width
        grads = GRUNetwork(np.zeros_like(self.parameters), self.width)
        cache = self._run(inputs, state)
        d_outputs = _HierarchicalSoftmax(self, cache.states, targets).backward(grads)

        state_masks = (inputs != END).astype(state.dtype)
        d_gates = np.empty_like(cache.gates)
        d_recurrent = np.empty_like(cache.gates)
        d_state = 0
        for step in reversed(range(len(inputs))):
            reset, update, candidate = cache.gates[step].reshape(3, width, -1)
            d_reset, d_update, d_candidate = d_gates[step].reshape(3, width, -1)
            d_state = d_state + d_outputs[step]
            d_carry = d_state * update
            d_new = d_state - d_carry
            np.multiply(d_new, 1 - candidate * candidate, out=d_candidate)
            np.multiply(d_new, cache.states[step] - candidate, out=d_update)
            d_recurrent_candidate = np.multiply(
                d_candidate, reset, out=d_recurrent[step, 2 * width :]
            )
            np.multiply(
                d_recurrent_candidate * cache.recalled[step, 2 * width :],
                1 - reset,
                out=d_reset,
            )
            d_recurrent[step, : 2 * width] = d_gates[step, : 2 * width]
            d_state = (d_carry + self.from_state.T @ d_recurrent[step]) * state_masks[
                step
            ]

        grads.from_state[:] = (d_recurrent @ cache.previous.transpose(0, 2, 1)).sum(0)
        grads.from_input[:] = (d_gates @ cache.embedded).sum(0)
        grads.gate_bias[:, 0] = d_gates.sum(0).sum(1)
        input_ids = inputs.ravel().astype(np.intp)
        for unit, d_embedded in enumerate(
            (self.from_input.T @ d_gates).transpose(1, 0, 2)
        ):
            grads.embedding[:, unit] = np.bincount(
                input_ids, d_embedded.ravel(), SYMBOLS
            )
        return grads.parameters / inputs.size, cache.states[-1]

    def _run(self, inputs: np.ndarray, state: np.ndarray) -> _ForwardCache:
        width = self.width
        embedded = self.embedding.take(inputs, 0)
        gates = self.from_input @ embedded.transpose(0, 2, 1)
        gates += self.gate_bias
        state_masks = (inputs != END).astype(state.dtype)
        recurrent = np.empty_like(gates)
        prev_states, states = np.empty((2, len(inputs), *state.shape), state.dtype)
        for gate, h_proj, h_prev, h_next, mask in zip(
            gates, recurrent, prev_states, states, state_masks
        ):
            np.dot(self.from_state, np.multiply(state, mask, out=h_prev), out=h_proj)
            reset_update = gate[: 2 * width]
            candidate = gate[2 * width :]
            np.reciprocal(
                1 + np.exp(-reset_update - h_proj[: 2 * width]), out=reset_update
            )
            np.tanh(
                candidate + reset_update[:width] * h_proj[2 * width :], out=candidate
            )
            state = np.add(
                candidate, reset_update[width:] * (h_prev - candidate), out=h_next
            )
        return _ForwardCache(embedded, gates, recurrent, prev_states, states)


class _HierarchicalSoftmax:
    """Class and member softmaxes for one window. Targets are sorted by class so that each class needs one matmul."""

    def __init__(self, network: GRUNetwork, states: np.ndarray, targets: np.ndarray):
        self._network = network
        self._shape = targets.shape
        order = np.argsort(
            (targets.ravel() // CLASS_SIZE).astype(np.uint8), kind="stable"
        )
        self._unsorted = np.empty_like(order)
        self._unsorted[order] = np.arange(len(order))
        classes, members = np.divmod(targets.ravel()[order].astype(np.intp), CLASS_SIZE)
        bounds = lengths_to_offsets(np.bincount(classes, minlength=CLASS_SIZE)).tolist()
        self._of_class = [slice(start, stop) for start, stop in zip(bounds, bounds[1:])]

        hidden = np.ones((*targets.shape, network.width + 1), states.dtype)
        hidden[:, :, :-1] = states.transpose(0, 2, 1)
        self._hidden = hidden.reshape(len(order), -1).take(order, 0)
        logits = np.empty((2, CLASS_SIZE, len(order)), states.dtype)
        np.matmul(network.to_class, self._hidden.T, out=logits[0])
        for weights, class_slice in zip(network.to_member, self._of_class):
            np.matmul(
                weights, self._hidden[class_slice].T, out=logits[1, :, class_slice]
            )
        logits -= logits.max(1, keepdims=True)
        self._right = np.array([classes, CLASS_SIZE + members]) * len(
            order
        ) + np.arange(len(order))
        self._right_logits = logits.take(self._right)
        self._odds = np.exp(logits, out=logits)
        self._totals = self._odds.sum(1, keepdims=True)

    def log_probabilities(self) -> np.ndarray:
        return (
            (self._right_logits - np.log(self._totals[:, 0]))
            .sum(0)[self._unsorted]
            .reshape(self._shape)
        )

    def backward(self, grads: GRUNetwork) -> np.ndarray:
        """Write the output layers' gradients to ``grads`` and return the gradient with respect to the hidden states."""
        d_logits = np.multiply(self._odds, 1 / self._totals, out=self._odds)
        d_logits.reshape(-1)[self._right] -= 1
        grads.to_class[:] = d_logits[0] @ self._hidden
        d_hidden = d_logits[0].T @ self._network.to_class
        for weights, d_weights, class_slice in zip(
            self._network.to_member, grads.to_member, self._of_class
        ):
            np.matmul(
                d_logits[1, :, class_slice], self._hidden[class_slice], out=d_weights
            )
            d_hidden[class_slice] += d_logits[1, :, class_slice].T @ weights
        return (
            d_hidden.take(self._unsorted, 0)
            .reshape(*self._shape, -1)[:, :, :-1]
            .transpose(0, 2, 1)
            .copy()
        )
