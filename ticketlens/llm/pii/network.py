"""A character-level bidirectional LSTM with a CRF output layer (Huang, Xu and Yu, 2015), implemented in numpy.

Tags use BIO encoding: 0 is "outside", and ``2k + 1`` and ``2k + 2`` begin and continue a span of kind ``k``. Array
axes are (step, direction, unit, window), omitting any that do not apply. Both directions are computed in one call.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from ticketlens.llm.support.arrays import positions_by_step

BLANK = 0
_LITERAL_CHARACTERS = string.ascii_lowercase + string.punctuation
_SPACE, _DIGIT, _OTHER_LETTER, _OTHER, _FIRST_SPELT = range(1, 6)


def symbol_of(character: str) -> int:
    """Map a character to its symbol id, ignoring case and digit value. ``BLANK`` is a line break, tab or padding."""
    if character.isspace():
        return BLANK if character < " " else _SPACE
    if character.isdigit():
        return _DIGIT
    if character.isascii() and character.lower() in _LITERAL_CHARACTERS:
        return _FIRST_SPELT + _LITERAL_CHARACTERS.index(character.lower())
    return _OTHER_LETTER if character.isalpha() else _OTHER


class _LstmStep(NamedTuple):
    """Activations for one time step. ``gates`` holds the input, forget and output gates and the cell candidate."""

    inputs: np.ndarray
    gates: np.ndarray
    cell_before: np.ndarray
    squashed_cell: np.ndarray
    hidden: np.ndarray


class BiLstmCrf(NamedTuple):
    """BiLSTM-CRF tagger. ``recurrent`` maps each direction's hidden state, embedding and bias to the four gates."""

    embeddings: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    tag_bias: np.ndarray
    transitions: np.ndarray

    @staticmethod
    def untrained(
        n_kinds: int, units: int, embedding_size: int, random: np.random.Generator
    ) -> BiLstmCrf:
        """Create a network with random weights, biased to predict "outside" everywhere."""
        n_tags = 2 * n_kinds + 1
        input_size = units + embedding_size + 1
        recurrent = random.normal(
            0, 0.5 / np.sqrt(input_size), (2, 4 * units, input_size)
        )
        recurrent[:, units : 2 * units, -1] = 0.5
        parameters = (
            random.normal(
                0, 1, (embedding_size, _FIRST_SPELT + len(_LITERAL_CHARACTERS))
            ),
            recurrent,
            random.normal(0, 0.05, (2, n_tags, units)),
            np.eye(n_tags, 1) * 4,
            np.zeros((n_tags, n_tags)),
        )
        return BiLstmCrf(*map(np.float32, parameters))

    def emissions(self, symbols: np.ndarray) -> np.ndarray:
        """Compute the emission score of every tag at every step for a batch of windows."""
        return self._scores(np.stack([step.hidden for step in self._steps(symbols)]))

    def gradients(
        self, symbols: np.ndarray, tags: np.ndarray, margin: float = 0.0
    ) -> tuple[float, BiLstmCrf]:
        """Return the negative log likelihood of ``tags`` and its gradient with respect to every parameter.

        ``margin`` is subtracted from each target tag's score, so the model learns to score it that much higher.
        """
        steps = list(self._steps(symbols))
        hidden = np.stack([step.hidden for step in steps])
        targets = np.float64(tags[:, None] == np.arange(len(self.transitions))[:, None])
        loss, d_scores, d_transitions = _crf_gradients(
            self._scores(hidden) - margin * targets, self.transitions, targets
        )
        d_scores_stacked = _stack_directions(d_scores.astype(hidden.dtype))
        d_recurrent, d_embedded = self._backpropagate(
            steps, self.output.swapaxes(1, 2) @ d_scores_stacked
        )
        input_ids = _stack_directions(symbols).ravel()
        vocab_size = self.embeddings.shape[1]
        d_embeddings = np.stack(
            [
                np.bincount(input_ids, row.ravel(), vocab_size)
                for row in np.moveaxis(d_embedded, 2, 0)
            ]
        )
        d_output = (d_scores_stacked @ hidden.swapaxes(2, 3)).sum(axis=0)
        return loss, BiLstmCrf(
            d_embeddings,
            d_recurrent,
            d_output,
            d_scores.sum(axis=(0, 2))[:, None],
            d_transitions,
        )

    def surely_outside(self, emissions: np.ndarray) -> np.ndarray:
        """Flag positions where "outside" leads by more than transitions can offset, so it is on the Viterbi path."""
        max_gain_in = (self.transitions - self.transitions[:, :1]).max(axis=0)
        max_gain_out = (self.transitions - self.transitions[:1]).max(axis=1)
        return emissions[:, 0] > (
            emissions[:, 1:] + (max_gain_in + max_gain_out)[1:, None]
        ).max(axis=1)

    def best_tags(self, emissions: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Viterbi-decode consecutive segments of emission rows, assuming "outside" before and after each segment."""
        ends = np.append(starts, len(emissions))[1:]
        path_scores = emissions.astype(np.float64)
        backpointers = np.zeros(emissions.shape, np.int8)
        path_scores[starts] += self.transitions[0]
        steps = positions_by_step(starts, ends - starts)[1:]
        for positions in steps:
            candidate_scores = path_scores[positions - 1, None, :] + self.transitions.T
            backpointers[positions] = candidate_scores.argmax(axis=2)
            path_scores[positions] += candidate_scores.max(axis=2)
        tags = (path_scores + self.transitions[:, 0]).argmax(axis=1)
        for positions in reversed(steps):
            tags[positions - 1] = backpointers[positions, tags[positions]]
        return tags

    def _steps(self, symbols: np.ndarray) -> Iterator[_LstmStep]:
        units = self.output.shape[2]
        batch_size = symbols.shape[1]
        hidden = cell = np.zeros((2, units, batch_size), self.recurrent.dtype)
        bias = np.ones_like(cell[:, :1])
        for input_ids in _stack_directions(symbols):
            inputs = np.concatenate(
                [hidden, self.embeddings.take(input_ids, axis=1).swapaxes(0, 1), bias],
                axis=1,
            )
            gates = (
                (self.recurrent @ inputs)
                .reshape(2, 4, units, batch_size)
                .swapaxes(0, 1)
            )
            # A single tanh call covers all four gates, since sigmoid(2x) = (tanh(x) + 1) / 2.
            np.tanh(gates, out=gates)
            gates[:3] += 1
            gates[:3] *= 0.5
            prev_cell, cell = cell, gates[1] * cell
            cell += gates[0] * gates[3]
            tanh_cell = np.tanh(cell)
            hidden = gates[2] * tanh_cell
            yield _LstmStep(inputs, gates, prev_cell, tanh_cell, hidden)

    def _scores(self, hidden: np.ndarray) -> np.ndarray:
        return (
            self.output[0] @ hidden[:, 0]
            + self.output[1] @ hidden[::-1, 1]
            + self.tag_bias
        )

    def _backpropagate(
        self, steps: list[_LstmStep], d_outputs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        units = self.output.shape[2]
        d_recurrent = np.zeros_like(self.recurrent)
        d_embedded = []
        d_hidden_next = 0
        d_cell = 0
        for step, d_output in zip(reversed(steps), d_outputs[::-1]):
            input_gate, forget_gate, output_gate, candidate = step.gates
            d_hidden = d_output + d_hidden_next
            d_cell = d_cell + d_hidden * output_gate * (1 - step.squashed_cell**2)
            d_gates = np.stack(
                [
                    d_cell * candidate,
                    d_cell * step.cell_before,
                    d_hidden * step.squashed_cell,
                    d_cell * input_gate,
                ]
            )
            d_gates[:3] *= 2 * step.gates[:3] * (1 - step.gates[:3])
            d_gates[3] *= 1 - candidate**2
            d_preactivations = d_gates.swapaxes(0, 1).reshape(2, 4 * units, -1)
            d_recurrent += d_preactivations @ step.inputs.swapaxes(1, 2)
            d_inputs = self.recurrent.swapaxes(1, 2) @ d_preactivations
            d_embedded.append(d_inputs[:, units:-1])
            d_hidden_next = d_inputs[:, :units]
            d_cell = d_cell * forget_gate
        return d_recurrent, np.stack(d_embedded[::-1])


def _stack_directions(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


def _crf_gradients(
    scores: np.ndarray, transitions: np.ndarray, observed: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the CRF loss and its gradients for the scores and transitions (expected minus observed counts)."""
    shifted = scores - scores.max(axis=1, keepdims=True)
    weights = np.exp(shifted)
    transition_weights = np.exp(transitions.astype(np.float64))
    forward = weights.copy()
    backward = np.ones_like(weights)
    scales = np.empty_like(weights[:, :1])
    for step in range(len(scores)):
        if step:
            forward[step] *= transition_weights.T @ forward[step - 1]
        scales[step] = forward[step].sum(axis=0)
        forward[step] /= scales[step]
    weights /= scales
    for step in range(len(scores) - 1, 0, -1):
        backward[step - 1] = transition_weights @ (weights[step] * backward[step])
    observed_transitions = (observed[:-1] @ observed[1:].swapaxes(1, 2)).sum(axis=0)
    expected_transitions = transition_weights * (
        forward[:-1] @ (weights * backward)[1:].swapaxes(1, 2)
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - (shifted * observed).sum()
        - (transitions * observed_transitions).sum()
    )
    return (
        float(loss),
        forward * backward - observed,
        expected_transitions - observed_transitions,
    )
