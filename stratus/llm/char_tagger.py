"""A character tagger in numpy: a bidirectional LSTM with CRF transitions.

Many windows of text go through the network side by side, one step for each
position. Tags are 0 for ordinary text, and for kind ``k`` of personal data
``2k + 1`` at its first character and ``2k + 2`` inside.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

CLASSES = 24
_MARKS = "@.-+() _%\n/:,=\"'|"


def char_class(code: int) -> int:
    """A small alphabet: each mark for itself, letters and digits by kind."""
    c = chr(code)
    if c in _MARKS:
        return 5 + _MARKS.index(c)
    if "0" <= c <= "9":
        return 1
    if "a" <= c <= "z":
        return 2
    if "A" <= c <= "Z":
        return 3
    return 4 if c.isalpha() else 0


_ASCII = np.array([char_class(i) for i in range(128)], np.int64)


def char_classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    return np.where(codes < 128, _ASCII[np.minimum(codes, 127)], 4)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Tagger:
    """Weights of the network; ``hidden`` units a direction."""

    tags: int
    hidden: int = 16
    seed: int = 7
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self):
        rng, h = np.random.default_rng(self.seed), self.hidden
        for side in ("f", "b"):
            self.weights[f"in_{side}"] = rng.normal(0, 0.3, (CLASSES, 4 * h))
            self.weights[f"in_{side}"][:, h:2 * h] += 1  # remember by default
            self.weights[f"re_{side}"] = rng.normal(0, 0.5 / np.sqrt(h), (h, 4 * h))
        self.weights["out"] = rng.normal(0, 0.3, (2 * h + 1, self.tags))
        self.weights["next"] = np.zeros((self.tags, self.tags))

    def _run(self, chars: np.ndarray, side: str):
        """States of one direction, and what its gradient needs."""
        h, (n, steps) = self.hidden, chars.shape
        state, cell, kept = np.zeros((n, h)), np.zeros((n, h)), []
        states = np.empty((steps, n, h))
        for t in range(steps):
            gates = self.weights[f"in_{side}"][chars[:, t]] + state @ self.weights[f"re_{side}"]
            opened = _sigmoid(gates[:, :3 * h])
            i, f, o, g = opened[:, :h], opened[:, h:2 * h], opened[:, 2 * h:], np.tanh(gates[:, 3 * h:])
            before, old = cell, state
            cell = f * cell + i * g
            squashed = np.tanh(cell)
            state = o * squashed
            states[t] = state
            kept.append((i, f, o, g, before, squashed, old))
        return states, kept

    def _back(self, chars, side, kept, wanted, grads):
        h, (n, steps) = self.hidden, chars.shape
        d_state, d_cell = np.zeros((n, h)), np.zeros((n, h))
        for t in range(steps - 1, -1, -1):
            i, f, o, g, before, squashed, old = kept[t]
            d_state = d_state + wanted[t]
            d_cell = d_cell + d_state * o * (1 - squashed ** 2)
            d_gates = np.hstack([d_cell * g * i * (1 - i), d_cell * before * f * (1 - f),
                                 d_state * squashed * o * (1 - o), d_cell * i * (1 - g ** 2)])
            np.add.at(grads[f"in_{side}"], chars[:, t], d_gates)
            grads[f"re_{side}"] += old.T @ d_gates
            d_state, d_cell = d_gates @ self.weights[f"re_{side}"].T, d_cell * f

    def emissions(self, chars: np.ndarray):
        """Tag scores by position, window and tag, with the layers' states."""
        forward, kept_f = self._run(chars, "f")
        backward, kept_b = self._run(chars[:, ::-1], "b")
        both = np.concatenate([forward, backward[::-1], np.ones((*forward.shape[:2], 1))], 2)
        return both @ self.weights["out"], both, kept_f, kept_b

    def gradients(self, chars: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tag sequences, and its gradient."""
        scores, both, kept_f, kept_b = self.emissions(chars)
        steps, n, k = scores.shape
        move = self.weights["next"]
        exp_sum = lambda x, axis: np.log(np.exp(x - x.max(axis, keepdims=True)).sum(axis)) + x.max(axis)
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, steps):
            ahead[t] = scores[t] + exp_sum(ahead[t - 1][:, :, None] + move, 1)
        for t in range(steps - 2, -1, -1):
            behind[t] = exp_sum(move + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
        total = exp_sum(ahead[-1], 1)
        d_scores = np.exp(ahead + behind - total[None, :, None])
        rows, at = np.arange(n), np.arange(steps)
        truth = scores[at[:, None], rows, tags.T].sum() + move[tags[:, :-1], tags[:, 1:]].sum()
        grads = {name: np.zeros_like(w) for name, w in self.weights.items()}
        for t in range(1, steps):
            pair = ahead[t - 1][:, :, None] + move + (scores[t] + behind[t])[:, None, :] - total[:, None, None]
            grads["next"] += np.exp(pair).sum(0)
        np.add.at(grads["next"], (tags[:, :-1], tags[:, 1:]), -1)
        d_scores[at[:, None], rows, tags.T] -= 1
        grads["out"] += np.tensordot(both, d_scores, ((0, 1), (0, 1)))
        d_both, h = d_scores @ self.weights["out"].T, self.hidden
        self._back(chars, "f", kept_f, d_both[:, :, :h], grads)
        self._back(chars[:, ::-1], "b", kept_b, d_both[::-1, :, h:2 * h], grads)
        return float((total.sum() - truth) / n), {name: g / n for name, g in grads.items()}

    def train(self, chars: np.ndarray, tags: np.ndarray, rounds: int, batch: int = 128, rate: float = 0.02) -> float:
        """Adam over shuffled batches; returns the last batch's loss."""
        rng, step, loss = np.random.default_rng(self.seed), 0, 0.0
        first = {name: np.zeros_like(w) for name, w in self.weights.items()}
        second = {name: np.zeros_like(w) for name, w in self.weights.items()}
        for _ in range(rounds):
            order = rng.permutation(len(chars))
            for at in range(0, len(order), batch):
                rows, step = order[at:at + batch], step + 1
                loss, grads = self.gradients(chars[rows], tags[rows])
                for name, g in grads.items():
                    g = np.clip(g, -1, 1)
                    first[name] = 0.9 * first[name] + 0.1 * g
                    second[name] = 0.99 * second[name] + 0.01 * g * g
                    self.weights[name] -= (rate * first[name] / (1 - 0.9 ** step)
                                           / (np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-8))
        return loss

    def decode(self, chars: np.ndarray) -> np.ndarray:
        """The likeliest tag sequence of each window."""
        scores = self.emissions(chars)[0]
        steps, n, _ = scores.shape
        best, came = scores[0], np.empty(scores.shape, np.int64)
        for t in range(1, steps):
            options = best[:, :, None] + self.weights["next"]
            came[t] = options.argmax(1)
            best = options.max(1) + scores[t]
        out = np.empty((n, steps), np.int64)
        out[:, -1] = best.argmax(1)
        for t in range(steps - 1, 0, -1):
            out[:, t - 1] = came[t][np.arange(n), out[:, t]]
        return out
