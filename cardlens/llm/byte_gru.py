"""A bidirectional gated recurrent network over bytes that labels every position of a text.

Arrays are laid out (features, texts), so each step of a window works on contiguous rows for thousands of windows at
once. Each direction has one weight matrix for the byte just read and one for its own state, both stacked as reset,
update and candidate gates; a byte's share is a column of the first, so reading a byte is a table lookup. Gates and
candidates are squashed by x / (1 + abs(x)), a quarter of the cost of a hyperbolic tangent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

PAD = 32  # a window longer than its text reads spaces
_GATES = 3


def _squash(x: np.ndarray) -> None:
    """x / (1 + abs(x)) in place, between -1 and 1."""
    size = np.abs(x)
    size += 1
    x /= size


def _slope(squashed: np.ndarray) -> np.ndarray:
    """Derivative of the squashing function, from its value."""
    return (1 - np.abs(squashed)) ** 2


@dataclass
class ByteGru:
    """Weights by name. For direction d: ``read{d}`` (3h, 256), ``keep{d}`` (3h, h), ``bias{d}`` (h, 1), ``out{d}`` (c, h)."""

    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, hidden: int, classes: int, rng: np.random.Generator) -> ByteGru:
        """Small random weights."""
        weights = {"bias_out": np.zeros((classes, 1))}
        for d in "01":
            weights["read" + d] = rng.normal(0, 0.3, (_GATES * hidden, 256))
            weights["keep" + d] = rng.normal(0, hidden**-0.5, (_GATES * hidden, hidden))
            weights["bias" + d] = np.zeros((hidden, 1))
            weights["out" + d] = rng.normal(0, hidden**-0.5, (classes, hidden))
        return cls({name: w.astype(np.float32) for name, w in weights.items()})

    def _states(self, windows: np.ndarray, d: str, trace: list | None = None) -> np.ndarray:
        """States (steps, h, texts) of one direction over ``windows`` (steps, texts), in reading order of the text."""
        read, keep, bias = (self.weights[name + d] for name in ("read", "keep", "bias"))
        hidden, (steps, texts) = keep.shape[1], windows.shape
        states = np.empty((steps, hidden, texts), np.float32)
        state = np.zeros((hidden, texts), np.float32)
        for step in range(steps) if d == "0" else range(steps - 1, -1, -1):
            seen, kept = np.take(read, windows[step], axis=1, mode="clip"), keep @ state
            gates = seen[: 2 * hidden]
            gates += kept[: 2 * hidden]
            _squash(gates)
            gates += 1
            gates *= 0.5
            reset, update = gates[:hidden], gates[hidden:]
            inner = kept[2 * hidden :]
            inner += bias
            candidate = seen[2 * hidden :]
            candidate += reset * inner
            _squash(candidate)
            before, state = state, states[step]
            np.subtract(before, candidate, out=state)
            state *= update
            state += candidate
            if trace is not None:
                trace.append((step, before, reset, update, candidate, inner))
        return states

    def label(self, windows: np.ndarray) -> np.ndarray:
        """Class probabilities (steps, classes, texts) of every position, from the text on both sides of it."""
        return self._labelled(self._states(windows, "0"), self._states(windows, "1"))

    def _labelled(self, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
        scores = self.weights["out0"] @ forward + self.weights["out1"] @ backward + self.weights["bias_out"]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def gradients(self, windows: np.ndarray, classes: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy over all positions, each labelled with its text's class, and its gradients."""
        traces: dict[str, list] = {"0": [], "1": []}
        states = {d: self._states(windows, d, trace) for d, trace in traces.items()}
        error = self._labelled(states["0"], states["1"])
        texts = np.arange(windows.shape[1])
        loss = -np.log(error[:, classes, texts] + 1e-9).mean()
        error[:, classes, texts] -= 1
        error /= windows.size
        grads = {"bias_out": error.sum(axis=(0, 2))[:, None]}
        for d, trace in traces.items():
            grads["out" + d] = np.einsum("sct,sht->ch", error, states[d], optimize=True)
            grads |= self._through_time(windows, error, d, trace)
        return float(loss), grads

    def _through_time(self, windows: np.ndarray, error: np.ndarray, d: str, trace: list) -> dict[str, np.ndarray]:
        keep, out = self.weights["keep" + d], self.weights["out" + d]
        hidden = keep.shape[1]
        d_read, d_keep, d_bias = np.zeros((256, _GATES * hidden), np.float32), np.zeros_like(keep), np.zeros((hidden, 1), np.float32)
        later = np.zeros((hidden, windows.shape[1]), np.float32)
        for step, before, reset, update, candidate, inner in reversed(trace):
            d_state = out.T @ error[step] + later
            d_candidate = d_state * (1 - update) * _slope(candidate)
            d_update = d_state * (before - candidate) * _slope(2 * update - 1) / 2
            d_reset = d_candidate * inner * _slope(2 * reset - 1) / 2
            d_inner = d_candidate * reset
            d_kept = np.concatenate([d_reset, d_update, d_inner])
            np.add.at(d_read, windows[step], np.concatenate([d_reset, d_update, d_candidate]).T)
            d_keep += d_kept @ before.T
            d_bias += d_inner.sum(axis=1, keepdims=True)
            later = d_state * update + keep.T @ d_kept
        return {"read" + d: d_read.T, "keep" + d: d_keep, "bias" + d: d_bias}


def fit(
    windows: np.ndarray, classes: np.ndarray, n_classes: int, hidden: int = 8, steps: int = 600, batch: int = 256,
    rate: float = 0.02, seed: int = 0,
) -> ByteGru:
    """Train on ``windows`` (steps, texts) of bytes with Adam, a falling rate and clipped gradients."""
    rng = np.random.default_rng(seed)
    model = ByteGru.fresh(hidden, n_classes, rng)
    mean = {name: np.zeros_like(w) for name, w in model.weights.items()}
    square = {name: np.zeros_like(w) for name, w in model.weights.items()}
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(classes), batch)
        _, grads = model.gradients(windows[:, chosen], classes[chosen])
        norm = np.sqrt(sum(float((g**2).sum()) for g in grads.values()))
        for name, grad in grads.items():
            grad = grad * min(1.0, 1 / (norm + 1e-9))
            mean[name] += 0.1 * (grad - mean[name])
            square[name] += 0.01 * (grad**2 - square[name])
            move = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
            model.weights[name] -= np.float32(rate * (1 - step / (steps + 1))) * move.astype(np.float32)
    return model
