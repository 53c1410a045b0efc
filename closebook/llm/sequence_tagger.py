"""A character-level BiLSTM-CRF, small enough to run over an entire corpus.

Activations are piecewise linear and the cell state is clipped, which halves the per-character cost
compared with ``tanh``. Arrays have shape (position, feature, window), so one time step over thousands of
windows in both directions is a single matrix multiplication. Symbol 0 is padding and tag 0 is the outside tag.

Based on Huang, Xu and Yu, "Bidirectional LSTM-CRF Models for Sequence Tagging" (2015).
"""

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np

EMBEDDING_SIZE = 8
HIDDEN_SIZE = 12

# Mask score for invalid tags and transitions. Finite so that summing scores cannot produce inf or NaN.
IMPOSSIBLE = np.float32(-1e4)

# Values cached per time step for backpropagation: gate inputs, gate activations, previous and new cell state.
Tape = list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Tagger:
    """BIO tagger that labels symbols as outside (0), or as the beginning (2k + 1) or inside (2k + 2) of a span of kind k.

    Scores are relative to the all-outside path, so a window without spans scores exactly 0.
    """

    embeddings: np.ndarray
    gate_weights: np.ndarray
    tag_weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls, symbol_count: int, kind_count: int, rng: np.random.Generator
    ) -> "Tagger":
        tag_count = 2 * kind_count + 1
        shapes = (
            (EMBEDDING_SIZE, symbol_count),
            (2, 4 * HIDDEN_SIZE, EMBEDDING_SIZE + HIDDEN_SIZE + 1),
            (tag_count, 2 * HIDDEN_SIZE),
            (tag_count, tag_count),
        )
        tagger = cls(
            *(rng.normal(0, 0.15, shape).astype(np.float32) for shape in shapes)
        )
        tagger.tag_weights[0] = tagger.transitions[0, 0] = 0
        for inside_tag in range(2, tag_count, 2):
            tagger.transitions[
                np.setdiff1d(range(tag_count), (inside_tag - 1, inside_tag)), inside_tag
            ] = IMPOSSIBLE
        return tagger

    def train(
        self,
        batches: Iterator[tuple[np.ndarray, np.ndarray]],
        steps: int,
        learning_rate: float = 0.02,
    ) -> None:
        """Train on (symbols, gold tags) batches using Adam, gradient clipping and a learning rate that decays to zero."""
        parameters = [getattr(self, field.name) for field in fields(self)]
        first_moments, second_moments = (
            [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
        )
        for step, (symbols, tags) in zip(range(1, steps + 1), batches):
            _, gradients = self.loss_and_gradients(symbols, tags)
            clip_scale = 1 / max(
                1.0,
                np.sqrt(sum(np.square(gradient).sum() for gradient in gradients)) / 5,
            )
            step_size = (
                learning_rate
                * min(1, 2 * (1 - step / steps))
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            for parameter, gradient, first_moment, second_moment in zip(
                parameters, gradients, first_moments, second_moments
            ):
                first_moment += 0.1 * (clip_scale * gradient - first_moment)
                second_moment += 0.01 * (
                    np.square(clip_scale * gradient) - second_moment
                )
                parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)

    def emissions(self, symbols: np.ndarray) -> np.ndarray:
        """Return the emission score for each tag at each position."""
        return self._emissions(symbols, self._states(symbols))

    def decode(self, symbols: np.ndarray) -> Iterator[tuple[int, int, int, int, float]]:
        """Yield (window, kind, start, end, score contribution) for the spans on each window's Viterbi path."""
        emissions = self.emissions(symbols)
        candidate_windows = np.flatnonzero(self._best_span_bound(emissions) > 0)
        trellis = emissions.take(candidate_windows, axis=2)
        trellis[0] += self.transitions[0][:, None]
        path_scores = np.empty(
            (*self.transitions.shape, trellis.shape[2]), trellis.dtype
        )
        for prev_scores, scores in zip(trellis, trellis[1:]):
            scores += np.add(
                prev_scores[:, None], self.transitions[:, :, None], out=path_scores
            ).max(axis=0)

        tags = np.zeros((len(trellis) + 1, len(candidate_windows)), np.intp)
        tags[-2] = trellis[-1].argmax(axis=0)
        for position in range(len(trellis) - 2, -1, -1):
            tags[position] = (
                trellis[position] + self.transitions[:, tags[position + 1]]
            ).argmax(axis=0)
        for start, column in np.argwhere(tags % 2 == 1).tolist():
            path = tags[:, column]
            end = start + 1 + int(np.argmax(path[start + 1 :] != path[start] + 1))
            last = min(end, len(trellis) - 1)
            span_score = trellis[last, path[last], column] - (
                trellis[start - 1, path[start - 1], column] if start else 0
            )
            yield int(candidate_windows[column]), int(
                path[start]
            ) // 2, start, end, float(span_score)

    def loss_and_gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Return the mean negative log-likelihood of the gold tags and its gradients, in dataclass field order."""
        tape: Tape = []
        states = self._states(symbols, tape)
        loss, grad_emissions, grad_transitions = _crf_loss(
            self._emissions(symbols, states), self.transitions, tags
        )
        grad_emissions[:, 0] = grad_transitions[0, 0] = 0
        grad_tag_weights = np.tensordot(grad_emissions, states, axes=((0, 2), (0, 2)))
        grad_embeddings, grad_gate_weights = self._through_time(
            symbols, self.tag_weights.T @ grad_emissions, tape
        )
        return loss, [
            grad_embeddings,
            grad_gate_weights,
            grad_tag_weights,
            grad_transitions,
        ]

    def _best_span_bound(self, emissions: np.ndarray) -> np.ndarray:
        """Return a per-window upper bound on the score of any contiguous run of span tags.

        Runs the Viterbi recursion with all span tags collapsed into one state, using each tag's best
        incoming transition. If the bound is at most 0, the all-outside path is optimal.
        """
        entry_scores = self.transitions[0, 1:, None]
        continuation_scores = self.transitions[1:, 1:].max(axis=0)[:, None]
        span_score, max_score = np.full(
            (2, emissions.shape[2]), -np.inf, emissions.dtype
        )
        for scores in emissions[:, 1:]:
            span_score = np.maximum(
                (scores + entry_scores).max(axis=0),
                span_score + (scores + continuation_scores).max(axis=0),
            )
            np.maximum(max_score, span_score, out=max_score)
        return np.maximum(max_score + self.transitions[1:, 0].max(), span_score)

    def _emissions(self, symbols: np.ndarray, states: np.ndarray) -> np.ndarray:
        scores = self.tag_weights @ states
        positions, windows = np.nonzero(symbols == 0)
        scores[positions, 1:, windows] = IMPOSSIBLE
        return scores

    def _states(self, symbols: np.ndarray, tape: Tape | None = None) -> np.ndarray:
        """Return the hidden states for both directions. Padding resets the cell state, so its length has no effect."""
        seq_len, batch_size = symbols.shape
        dtype = self.embeddings.dtype
        embedded = self.embeddings.take(symbols, axis=1)
        mask = (np.stack([symbols, symbols[::-1]], axis=1) != 0)[:, :, None].astype(
            dtype
        )
        inputs = np.zeros((2, EMBEDDING_SIZE + HIDDEN_SIZE + 1, batch_size), dtype)
        inputs[:, -1] = 1
        hidden = inputs[:, EMBEDDING_SIZE:-1]
        cell = np.zeros_like(hidden)
        gates = np.empty((2, 4 * HIDDEN_SIZE, batch_size), dtype)
        forget_gate, input_gate, output_gate, candidate = np.split(gates, 4, axis=1)
        # Gates use a hard sigmoid, clip((x + 1) / 2, 0, 1). Fold the shift and scale into the weights to avoid per-step work.
        weights = self.gate_weights.copy()
        sigmoid_gates = gates[:, : 3 * HIDDEN_SIZE]
        weights[:, : 3 * HIDDEN_SIZE, -1] += 1
        weights[:, : 3 * HIDDEN_SIZE] /= 2
        states = np.empty((seq_len, 2 * HIDDEN_SIZE, batch_size), dtype)
        for step in range(seq_len):
            inputs[0, :EMBEDDING_SIZE], inputs[1, :EMBEDDING_SIZE] = (
                embedded[:, step],
                embedded[:, ~step],
            )
            np.matmul(weights, inputs, out=gates)
            sigmoid_gates.clip(0, 1, out=sigmoid_gates)
            candidate.clip(-1, 1, out=candidate)
            step_cache = (
                None if tape is None else (inputs.copy(), gates.copy(), cell.copy())
            )
            cell *= forget_gate
            candidate *= input_gate
            cell += candidate
            cell.clip(-1, 1, out=cell)
            cell *= mask[step]
            np.multiply(output_gate, cell, out=hidden)
            states[step, :HIDDEN_SIZE], states[~step, HIDDEN_SIZE:] = hidden
            if tape is not None:
                tape.append((*step_cache, cell.copy()))
        return states

    def _through_time(
        self, symbols: np.ndarray, grad_states: np.ndarray, tape: Tape
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time and return the gradients of the embeddings and gate weights."""
        inputs, gates, prev_cell, cell = map(np.stack, zip(*tape))
        forget_gate, input_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        input_symbols = np.stack([symbols, symbols[::-1]], axis=1)
        grad_outputs = np.stack(
            [grad_states[:, :HIDDEN_SIZE], grad_states[::-1, HIDDEN_SIZE:]], axis=1
        )
        cell_grad_mask = (np.abs(cell) < 1) & (input_symbols != 0)[:, :, None]

        # Local derivatives of the cell state (hidden state for the output gate) with respect to each gate's pre-activation.
        gate_operands = (
            (forget_gate, prev_cell),
            (input_gate, candidate),
            (output_gate, cell),
        )
        local_grads = [
            operand * ((gate > 0) & (gate < 1)) / 2 for gate, operand in gate_operands
        ]
        grad_gates = np.stack(
            [*local_grads, input_gate * (np.abs(candidate) < 1)], axis=2
        )
        recurrent_weights = self.gate_weights[:, :, EMBEDDING_SIZE:-1].transpose(
            0, 2, 1
        )
        grad_hidden_next = grad_cell_next = 0
        for step in reversed(range(len(tape))):
            grad_hidden = grad_outputs[step] + grad_hidden_next
            grad_cell = (
                grad_hidden * output_gate[step] + grad_cell_next
            ) * cell_grad_mask[step]
            grad_gates[step] *= np.stack(
                [grad_cell, grad_cell, grad_hidden, grad_cell], axis=1
            )
            grad_hidden_next = recurrent_weights @ grad_gates[step].reshape(
                gates.shape[1:]
            )
            grad_cell_next = grad_cell * forget_gate[step]

        grad_gates = grad_gates.reshape(gates.shape)
        grad_embedded = (
            self.gate_weights[:, :, :EMBEDDING_SIZE].transpose(0, 2, 1) @ grad_gates
        )
        symbol_count = self.embeddings.shape[1]
        grad_embeddings = [
            np.bincount(input_symbols.ravel(), row.ravel(), symbol_count)
            for row in np.moveaxis(grad_embedded, 2, 0)
        ]
        return np.array(grad_embeddings), (
            grad_gates @ inputs.transpose(0, 1, 3, 2)
        ).sum(axis=0)


def _crf_loss(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and gradients with the forward-backward algorithm, starting from the outside tag.

    Each gradient is the expected count minus the gold count.
    """
    seq_len, tag_count, batch_size = emissions.shape
    exp_emissions = np.exp(emissions, dtype=np.float64)
    exp_transitions = np.exp(transitions, dtype=np.float64)
    forward = np.zeros((seq_len + 1, tag_count, batch_size))
    forward[0, 0] = 1
    scales = np.empty((seq_len, 1, batch_size))
    for position in range(seq_len):
        unscaled_forward = (
            exp_transitions.T @ forward[position] * exp_emissions[position]
        )
        scales[position] = unscaled_forward.sum(axis=0)
        forward[position + 1] = unscaled_forward / scales[position]
    exp_emissions /= scales
    backward = np.ones_like(exp_emissions)
    for position in range(seq_len - 1, 0, -1):
        backward[position - 1] = exp_transitions @ (
            exp_emissions[position] * backward[position]
        )

    gold_mask = tags[:, None] == np.arange(tag_count)[:, None]
    gold_transitions = (
        np.vstack([np.zeros_like(tags[:1]), tags[:-1]]) * tag_count + tags
    )
    gold_counts = np.bincount(
        gold_transitions.ravel(), minlength=tag_count**2
    ).reshape(exp_transitions.shape)
    loss = (
        np.log(scales).sum()
        - emissions[gold_mask].sum()
        - (gold_counts * transitions).sum()
    )
    grad_emissions = forward[1:] * backward - gold_mask
    grad_transitions = (
        exp_transitions
        * np.tensordot(forward[:-1], exp_emissions * backward, axes=((0, 2), (0, 2)))
        - gold_counts
    )
    return (
        loss / batch_size,
        (grad_emissions / batch_size).astype(emissions.dtype),
        grad_transitions / batch_size,
    )
