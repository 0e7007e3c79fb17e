"""A character-level bidirectional LSTM with CRF transitions, in numpy.

Each character gets one label. Two LSTMs read the characters forwards and
backwards; a linear layer turns their states into label scores, and transition
scores between neighbouring labels complete the model. It is trained by
gradient ascent on the labelled sequences' log-likelihood.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np

# Printable ASCII characters stand for themselves; other letters and other characters share a sign each.
ALPHABET = 97
STATES = 12


def char_signs(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    plain = (codes >= 32) & (codes < 127)
    return np.where(plain, codes - 32, np.where(codes >= 0xC0, 95, 96)).astype(np.int64)


@dataclass
class Tagger:
    """Parameters; index 0 reads forwards and 1 backwards."""

    inputs: np.ndarray  # 2 x ALPHABET x 4 STATES: what each character adds to the gates
    recurrent: np.ndarray  # 2 x STATES x 4 STATES
    output: np.ndarray  # 2 STATES x labels
    transitions: np.ndarray  # labels x labels

    @classmethod
    def random(cls, n_labels: int, rng: np.random.Generator) -> Tagger:
        def normal(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.3, shape).astype(np.float32)

        tagger = cls(
            normal(2, ALPHABET, 4 * STATES), normal(2, STATES, 4 * STATES), normal(2 * STATES, n_labels),
            np.zeros((n_labels, n_labels), np.float32),
        )
        tagger.inputs[:, :, STATES : 2 * STATES] += 1.0  # at first, remember
        return tagger


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _read(signs: np.ndarray, inputs: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """States, cells and gates (in, forget, out, new) after each character of every row."""
    rows, length = signs.shape
    states = np.zeros((length + 1, rows, STATES), np.float32)
    cells = np.zeros((length + 1, rows, STATES), np.float32)
    gates = np.empty((length, rows, 4 * STATES), np.float32)
    for t in range(length):
        z = inputs[signs[:, t]] + states[t] @ recurrent
        z[:, : 3 * STATES] = _sigmoid(z[:, : 3 * STATES])
        z[:, 3 * STATES :] = np.tanh(z[:, 3 * STATES :])
        gates[t] = z
        take, keep, show, new = np.split(z, 4, axis=1)
        cells[t + 1] = keep * cells[t] + take * new
        states[t + 1] = show * np.tanh(cells[t + 1])
    return states, cells, gates


def label_scores(signs: np.ndarray, tagger: Tagger) -> np.ndarray:
    """Scores (row, character, label) of equally long character sequences."""
    ahead = _read(signs, tagger.inputs[0], tagger.recurrent[0])[0][1:]
    behind = _read(signs[:, ::-1], tagger.inputs[1], tagger.recurrent[1])[0][:0:-1]
    return (np.concatenate([ahead, behind], axis=2) @ tagger.output).transpose(1, 0, 2)


def decode(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """The best label sequence for the scores (character, label) of one text."""
    best = scores[0]
    back = np.empty(scores.shape, np.int8)
    for t in range(1, len(scores)):
        ways = best[:, None] + transitions
        back[t] = ways.argmax(axis=0)
        best = ways.max(axis=0) + scores[t]
    labels = np.empty(len(scores), np.int8)
    labels[-1] = best.argmax()
    for t in range(len(scores) - 1, 0, -1):
        labels[t - 1] = back[t, labels[t]]
    return labels


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _crf_slopes(scores: np.ndarray, labels: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the negative log-likelihood by label scores and by transitions."""
    rows, length, n = scores.shape
    ahead, behind = scores.copy(), np.zeros_like(scores)
    for t in range(1, length):
        ahead[:, t] += _log_sum(ahead[:, t - 1, :, None] + transitions, 1)
    for t in range(length - 2, -1, -1):
        behind[:, t] = _log_sum(transitions + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
    total = _log_sum(ahead[:, -1], 1)[:, None, None]
    by_score = np.exp(ahead + behind - total)
    pairs = np.exp(
        ahead[:, :-1, :, None] + transitions + (scores + behind)[:, 1:, None, :] - total[..., None]
    ).sum(axis=(0, 1))
    by_score[np.arange(rows)[:, None], np.arange(length), labels] -= 1
    np.subtract.at(pairs, (labels[:, :-1], labels[:, 1:]), 1)
    return by_score, pairs


def _read_slopes(signs: np.ndarray, by_state: np.ndarray, recurrent: np.ndarray, read: tuple) -> tuple:
    """Back-propagate slopes by state through one LSTM, to its inputs and recurrent weights."""
    states, cells, gates = read
    by_inputs = np.zeros((ALPHABET, 4 * STATES), np.float32)
    by_recurrent = np.zeros_like(recurrent)
    later_state = np.zeros_like(states[0])
    later_cell = np.zeros_like(states[0])
    for t in range(signs.shape[1] - 1, -1, -1):
        take, keep, show, new = np.split(gates[t], 4, axis=1)
        shape = np.tanh(cells[t + 1])
        state = by_state[t] + later_state
        cell = later_cell + state * show * (1 - shape**2)
        z = np.concatenate(
            [
                cell * new * take * (1 - take),
                cell * cells[t] * keep * (1 - keep),
                state * shape * show * (1 - show),
                cell * take * (1 - new**2),
            ],
            axis=1,
        )
        np.add.at(by_inputs, signs[:, t], z)
        by_recurrent += states[t].T @ z
        later_state, later_cell = z @ recurrent.T, cell * keep
    return by_inputs, by_recurrent


def slopes(signs: np.ndarray, labels: np.ndarray, tagger: Tagger) -> Tagger:
    """Slope of the mean negative log-likelihood by every parameter."""
    ahead = _read(signs, tagger.inputs[0], tagger.recurrent[0])
    behind = _read(signs[:, ::-1], tagger.inputs[1], tagger.recurrent[1])
    both = np.concatenate([ahead[0][1:], behind[0][:0:-1]], axis=2)
    scores = (both @ tagger.output).transpose(1, 0, 2)
    by_score, by_transition = _crf_slopes(scores, labels, tagger.transitions)
    by_score = by_score.transpose(1, 0, 2) / signs.size
    by_output = np.einsum("trs,trl->sl", both, by_score, optimize=True)
    by_state = by_score @ tagger.output.T
    first = _read_slopes(signs, by_state[:, :, :STATES], tagger.recurrent[0], ahead)
    second = _read_slopes(signs[:, ::-1], by_state[::-1, :, STATES:], tagger.recurrent[1], behind)
    return Tagger(*(np.stack(pair) for pair in zip(first, second)), by_output, by_transition / signs.size)


def train(signs: np.ndarray, labels: np.ndarray, n_labels: int, steps: int, batch: int = 64, seed: int = 0) -> Tagger:
    """Fit a tagger to equally long labelled sequences, by Adam."""
    rng = np.random.default_rng(seed)
    tagger = Tagger.random(n_labels, rng)
    names = [f.name for f in fields(Tagger)]
    mean = {name: np.zeros_like(getattr(tagger, name)) for name in names}
    spread = {name: np.zeros_like(getattr(tagger, name)) for name in names}
    for step in range(1, steps + 1):
        chosen = rng.choice(len(signs), min(batch, len(signs)), replace=False)
        slope = slopes(signs[chosen], labels[chosen], tagger)
        rate = 0.03 * min(1.0, 2 * (1 - step / (steps + 1)))
        for name in names:
            by = getattr(slope, name)
            mean[name] = 0.9 * mean[name] + 0.1 * by
            spread[name] = 0.99 * spread[name] + 0.01 * by**2
            size = np.sqrt(spread[name] / (1 - 0.99**step)) + 1e-8
            getattr(tagger, name)[...] -= rate * mean[name] / (1 - 0.9**step) / size
    return tagger
