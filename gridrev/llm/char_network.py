"""A small convolutional network over characters, in numpy."""

from __future__ import annotations

from copy import deepcopy

import numpy as np

# Character classes the network sees; anything else is the last class, and padding is all zeros.
CLASSES = ["abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\n\r", "\"'`", "=:", "+/_-.", "<>()[]{},;@"]
SPAN = 5  # characters a filter covers
LEARNED = ["kernel", "bias", "out", "constant"]


def encode(texts: list[str], inside: list[tuple[int, int]], width: int) -> np.ndarray:
    """Texts as one-hot classes with a mark for characters inside the candidate."""
    codes = {ord(c): i for i, chars in enumerate(CLASSES) for c in chars}
    out = np.zeros((len(texts), width, len(CLASSES) + 2), dtype=np.float32)
    for row, (text, (start, end)) in enumerate(zip(texts, inside)):
        at = [codes.get(ord(c), len(CLASSES)) for c in text[:width]]
        out[row, np.arange(len(at)), at] = 1
        out[row, start : min(end, width), -1] = 1
    return out


class CharNetwork:
    """One layer of filters, the largest response of each, and a weighted sum."""

    def __init__(self, filters: int = 24, seed: int = 7) -> None:
        self.random = np.random.default_rng(seed)
        size = SPAN * (len(CLASSES) + 2)
        self.kernel = self.random.normal(0, size**-0.5, (size, filters)).astype(np.float32)
        self.bias = np.zeros(filters, dtype=np.float32)
        self.out = self.random.normal(0, filters**-0.5, filters).astype(np.float32)
        self.constant = np.float32(0)
        self.slope, self.shift = 1.0, 0.0  # calibration

    def respond(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Patches of the input, where each filter responds most, and how much."""
        patches = np.concatenate([x[:, i : x.shape[1] - SPAN + 1 + i] for i in range(SPAN)], axis=2)
        response = np.maximum(patches @ self.kernel + self.bias, 0)
        at = response.argmax(axis=1)
        return patches, at, np.take_along_axis(response, at[:, None], axis=1)[:, 0]

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.respond(x)[2] @ self.out + self.constant

    def calibrated(self, raw: np.ndarray) -> np.ndarray:
        """Probabilities of raw outputs."""
        return 1 / (1 + np.exp(-np.clip(self.slope * raw + self.shift, -30, 30)))

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Calibrated probabilities."""
        return self.calibrated(self.raw(x))

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 25, rate: float = 0.02, batch: int = 64) -> None:
        """Minimise the cross-entropy with Adam."""
        first = {n: np.zeros_like(getattr(self, n)) for n in LEARNED}
        second = {n: np.zeros_like(getattr(self, n)) for n in LEARNED}
        step = 0
        for _ in range(epochs):
            for rows in np.array_split(self.random.permutation(len(x)), max(1, len(x) // batch)):
                patches, at, most = self.respond(x[rows])
                error = (1 / (1 + np.exp(-np.clip(most @ self.out + self.constant, -30, 30))) - y[rows]) / len(rows)
                back = error[:, None] * self.out * (most > 0)
                chosen = np.take_along_axis(patches, at[:, :, None], axis=1)
                slopes = {
                    "kernel": np.einsum("nfk,nf->kf", chosen, back),
                    "bias": back.sum(axis=0),
                    "out": most.T @ error,
                    "constant": error.sum(),
                }
                step += 1
                for n in LEARNED:
                    first[n] = 0.9 * first[n] + 0.1 * slopes[n]
                    second[n] = 0.999 * second[n] + 0.001 * slopes[n] ** 2
                    scale = np.sqrt(second[n] / (1 - 0.999**step)) + 1e-8
                    setattr(self, n, (getattr(self, n) - rate * first[n] / (1 - 0.9**step) / scale).astype(np.float32))

    def weights(self) -> np.ndarray:
        """All that ``fit`` learns, in one row."""
        return np.concatenate([np.ravel(getattr(self, n)) for n in LEARNED])

    def with_weights(self, weights: np.ndarray) -> CharNetwork:
        """A copy of this network with other ``weights``."""
        other, at = deepcopy(self), 0
        for n in LEARNED:
            old = getattr(self, n)
            setattr(other, n, np.asarray(weights[at : at + old.size], dtype=np.float32).reshape(old.shape))
            at += old.size
        return other

    def calibrate(self, raw: np.ndarray, y: np.ndarray, times: np.ndarray) -> None:
        """Fit the two numbers that turn raw outputs, each seen so many ``times``, into probabilities."""
        for _ in range(200):
            error = self.calibrated(raw) - y
            self.slope = max(0.01, self.slope - 0.05 * float(np.average(error * raw, weights=times)))
            self.shift -= 0.05 * float(np.average(error, weights=times))
