"""A small character-level bidirectional LSTM with CRF transitions, trained in NumPy.

Gates and cells use hard sigmoid and hard tanh, which cost a tenth as much as the smooth versions
and make it feasible to score every character of a corpus. Arrays have the batch on their last axis,
and both directions are computed together along the first axis.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass, fields

import numpy as np

from keyloom.llm import crf

# Fraction of the gradient passed through a saturated unit, which would otherwise never recover.
_LEAK = 0.03


@dataclass(frozen=True, eq=False)
class BiLstmCrf:
    """Model weights. ``gates`` stacks the input, forget and output gates and the cell candidate."""

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls, symbols: int, tags: int, width: int, hidden: int, seed: int
    ) -> BiLstmCrf:
        """Initialize a model with random weights and all gates biased to be partly open."""
        normal = np.random.default_rng(seed).normal
        gates = normal(0, 0.08, (2, 4 * hidden, width + hidden + 1))
        gates[:, 3 * hidden :] *= 3
        gates[:, :, -1] = np.repeat([0.5, 0.75, 0.6, 0.0], hidden)
        weights = (
            normal(0, 0.5, (width, symbols)),
            gates,
            normal(0, 0.3, (2, tags, hidden)),
            np.zeros((tags, 1)),
            2 * np.eye(tags),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def scores(self, symbols: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Compute (position, tag, batch) emission scores for (position, batch) symbols.

        If ``tape`` is given, each step's activations are appended to it for :meth:`gradients`.
        """
        (seq_len, batch_size), width, hidden = (
            symbols.shape,
            len(self.embedding),
            self.output.shape[2],
        )
        embedded = self.embedding.take(symbols, axis=1)
        inputs = np.zeros((2, width + hidden + 1, batch_size), self.gates.dtype)
        inputs[:, -1] = 1
        state = inputs[:, width:-1]
        cell = np.zeros_like(inputs[:, width:-1])
        scores = np.tile(self.bias, (seq_len, 1, batch_size))
        for t in range(seq_len):
            inputs[0, :width], inputs[1, :width] = embedded[:, t], embedded[:, ~t]
            step_inputs = None if tape is None else (inputs.copy(), cell.copy())
            activations = (self.gates @ inputs).reshape(2, 4, hidden, batch_size)
            activations[:, :3].clip(0, 1, out=activations[:, :3])
            activations[:, 3].clip(-1, 1, out=activations[:, 3])
            cell *= activations[:, 1]
            cell += activations[:, 0] * activations[:, 3]
            cell_tanh = cell.clip(-1, 1)
            np.multiply(activations[:, 2], cell_tanh, out=state)
            scores[t] += self.output[0] @ state[0]
            scores[~t] += self.output[1] @ state[1]
            if step_inputs:
                tape.append((*step_inputs, activations, cell_tanh))
        return scores

    def gradients(
        self, symbols: np.ndarray, tags: np.ndarray, leak: float = _LEAK
    ) -> tuple[float, list[np.ndarray]]:
        """Return the loss on tagged sequences and its gradient for each weight array."""
        tape, width = [], len(self.embedding)
        scores = self.scores(symbols, tape)
        loss, grad_scores, grad_transitions = crf.compute_loss_and_gradients(
            scores, self.transitions, tags
        )
        inputs, prev_cells, activations, cell_tanh = map(np.array, zip(*tape))
        in_gate, forget_gate, out_gate, candidate = np.moveaxis(activations, 2, 0)

        def clip_derivative(values: np.ndarray, low: int) -> np.ndarray:
            return np.maximum((values > low) & (values < 1), values.dtype.type(leak))

        grad_outputs = np.stack([grad_scores, grad_scores[::-1]], axis=1)
        grad_states = self.output.mT @ grad_outputs
        dstate_dcell = out_gate * clip_derivative(cell_tanh, -1)
        factors = (
            (candidate, in_gate, 0),
            (prev_cells, forget_gate, 0),
            (cell_tanh, out_gate, 0),
            (in_gate, candidate, -1),
        )
        grad_gates = np.stack(
            [factor * clip_derivative(gate, low) for factor, gate, low in factors],
            axis=2,
        )
        grad_inputs = np.empty_like(inputs)
        grad_state = 0
        grad_cell = 0
        for t in reversed(range(len(symbols))):
            grad_state = grad_state + grad_states[t]
            grad_cell = grad_cell + grad_state * dstate_dcell[t]
            grad_gates[t] *= np.stack(
                [grad_cell, grad_cell, grad_state, grad_cell], axis=1
            )
            grad_inputs[t] = self.gates.mT @ grad_gates[t].reshape(
                2, -1, symbols.shape[1]
            )
            grad_state = grad_inputs[t, :, width:-1]
            grad_cell = grad_cell * forget_gate[t]

        grad_embedded = (
            grad_inputs[:, 0, :width] + grad_inputs[::-1, 1, :width]
        ).swapaxes(0, 1)
        vocab_size = self.embedding.shape[1]
        return loss, [
            np.array(
                [
                    np.bincount(symbols.ravel(), row.ravel(), vocab_size)
                    for row in grad_embedded
                ]
            ),
            (grad_gates.reshape(len(symbols), 2, -1, symbols.shape[1]) @ inputs.mT).sum(
                axis=0
            ),
            (grad_outputs @ (out_gate * cell_tanh).mT).sum(axis=0),
            grad_scores.sum(axis=(0, 2))[:, None],
            grad_transitions,
        ]

    def trained(
        self,
        symbols: np.ndarray,
        tags: np.ndarray,
        steps: int,
        batch_size: int,
        learning_rate: float,
        seed: int,
    ) -> BiLstmCrf:
        """Return a copy trained with Adam on random batches, decaying the learning rate to zero."""
        model = BiLstmCrf(*astuple(self))
        rng = np.random.default_rng(seed)
        weights = [getattr(model, field.name) for field in fields(model)]
        first_moments, second_moments = (
            [np.zeros(weight.shape) for weight in weights] for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch_indices = rng.integers(symbols.shape[1], size=batch_size)
            _, gradients = model.gradients(
                symbols[:, batch_indices], tags[:, batch_indices]
            )
            grad_norm = np.sqrt(
                sum(np.square(gradient, dtype=float).sum() for gradient in gradients)
            )
            step_size = (
                learning_rate
                * min(1, 2 - 2 * step / steps)
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            for weight, gradient, first_moment, second_moment in zip(
                weights, gradients, first_moments, second_moments
            ):
                gradient = gradient / max(grad_norm, batch_size)
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        return model
