"""A gated recurrent language model in numpy, with a class-factored output layer.

Words are numbered by frequency. The ``known`` most frequent ones are split into
``CLASSES`` runs of neighbours in rank, short for frequent words and long for rare
ones; all others form the last, open class. The network predicts a word's class
and then the word within its class, so one step costs two small softmaxes whatever
the vocabulary. Words of the open class are told apart by their corpus counts,
outside this module.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

HIDDEN = 24
CLASSES = 32
# Output weights stay within this bound. States lie in -1 to 1, so no score leaves the range of a float's exponential.
LARGEST = 3.0
# Training: parallel streams, steps through which errors flow back, and passes.
# A long text is read in more streams, up to MAX_STREAMS of STREAM_WORDS words, which costs less per word.
STREAMS = 64
MAX_STREAMS = 512
STREAM_WORDS = 2_000
STEPS = 24
PASSES = 3
RATE = 0.008
# Scoring: documents side by side, and words between two runs of the output layer.
BATCH = 2048
WINDOW_WORDS = 16_384
# Rows of a softmax and weights of an update that are worked on at once, few enough to stay in a core's cache.
CACHED_ROWS = 2_048
CACHED_WEIGHTS = 32_768


class GatedModel:
    """Weights of the network; ``known`` words have numbers 0 to known - 1, every other word is ``known``."""

    def __init__(self, known: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.known = known
        # Words that the weights were trained to predict, each pass counted.
        self.words_read = 0
        # First word of every class. By Zipf's law a word's share falls with its rank, so squares of
        # even steps give classes whose size times frequency, the cost of the inner softmax, is about even.
        classes = min(CLASSES, known)
        self.edges = np.maximum(np.arange(classes + 1), np.arange(classes + 1) ** 2 * known // max(1, classes) ** 2)
        self.group = np.append(np.repeat(np.arange(classes), np.diff(self.edges)), classes)

        def start(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        # Columns of ``into`` and ``back``: update gate, reset gate, candidate.
        self.weights = {
            "into": start(known + 1, 3 * HIDDEN),
            "back": start(HIDDEN, 3 * HIDDEN),
            "classes": start(HIDDEN + 1, classes + 1),
            "words": start(HIDDEN + 1, known),
        }

    def memory(self) -> np.ndarray:
        """``back`` as three matrices: for the update gate, the reset gate and the candidate."""
        return np.ascontiguousarray(self.weights["back"].reshape(HIDDEN, 3, HIDDEN).transpose(1, 0, 2))

    @staticmethod
    def step(read: np.ndarray, state: np.ndarray, memory: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Next state after a word whose row of ``into`` is ``read``; also both gates with what the reset gate scaled, and the candidate."""
        read = read.reshape(-1, 3, HIDDEN).transpose(1, 0, 2)
        parts = np.matmul(state, memory)
        gates = parts[:2]
        gates += read[:2]
        np.negative(gates, out=gates)
        np.exp(gates, out=gates)
        gates += 1
        np.reciprocal(gates, out=gates)
        candidate = gates[1] * parts[2]
        candidate += read[2]
        np.tanh(candidate, out=candidate)
        after = state - candidate
        after *= gates[0]
        after += candidate
        return after, parts, candidate

    def output(self, states: np.ndarray, targets: np.ndarray, learn: dict | None = None) -> tuple[np.ndarray | None, np.ndarray | None]:
        """Natural log-probability of each target; for the open class, of the class alone.

        With ``learn``, puts the gradients of the output weights into it and
        returns those of the states instead.
        """
        w = self.weights
        group = self.group[targets]
        order = np.argsort(group.astype(np.int16), kind="stable")
        group, targets = group[order], targets[order]
        full = np.ones((len(states), HIDDEN + 1), np.float32)
        full[:, :-1] = states[order]
        found = np.zeros(len(states) if learn is None else states.shape, np.float32)
        if learn is not None:
            learn["classes"], learn["words"] = np.zeros_like(w["classes"]), np.zeros_like(w["words"])

        def softmax(rows: slice, name: str, columns: slice, right: np.ndarray) -> None:
            """Add the log-probability of the ``right`` columns to ``found``, or with ``learn`` all gradients."""
            weights = w[name][:, columns]
            chance = full[rows] @ weights
            np.exp(chance, out=chance)
            total = chance @ np.ones(chance.shape[1], np.float32)
            cell = np.arange(0, chance.size, chance.shape[1]) + right
            if learn is None:
                found[rows] += np.log(chance.ravel()[cell] / total)
                return
            chance *= (-1 / total)[:, None]
            chance.ravel()[cell] += 1
            learn[name][:, columns] += full[rows].T @ chance
            found[rows] += chance @ weights[:-1].T

        for at in range(0, len(full), CACHED_ROWS):
            rows = slice(at, at + CACHED_ROWS)
            softmax(rows, "classes", slice(None), group[rows])
        ends = np.searchsorted(group, np.arange(len(self.edges)))
        for k in np.flatnonzero(np.diff(ends)):
            rows = slice(ends[k], ends[k + 1])
            softmax(rows, "words", slice(self.edges[k], self.edges[k + 1]), targets[rows] - self.edges[k])
        result = np.empty_like(found)
        result[order] = found
        return (result, None) if learn is None else (None, result)

    def fit(self, texts: Iterable[np.ndarray]) -> int:
        """Train on long sequences of word numbers by truncated backpropagation through time.

        Every word but the first of a sequence is predicted at least once. Returns how many that are.
        """
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        spread = {k: np.zeros_like(v) for k, v in self.weights.items()}
        updates = read = 0
        for tokens in texts:
            if len(tokens) < 2:
                continue
            read += len(tokens) - 1
            lanes = self._lanes(tokens)
            streams = lanes.shape[1]
            state = np.zeros((streams, HIDDEN), np.float32)
            for at in range(0, len(lanes) - 1, STEPS):
                gradient, state = self._gradient(lanes[at : at + STEPS + 1].astype(np.int64), state)
                updates += 1
                scale = np.float32(RATE * np.sqrt(1 - 0.99**updates) / (1 - 0.9**updates))
                for k, g in gradient.items():
                    parts = [x.reshape(-1) for x in (self.weights[k], g, mean[k], spread[k])]
                    for i in range(0, g.size, CACHED_WEIGHTS):
                        self._move(*(x[i : i + CACHED_WEIGHTS] for x in parts), scale, streams)
                for k in ("classes", "words"):
                    np.clip(self.weights[k], -LARGEST, LARGEST, out=self.weights[k])
        return read

    @staticmethod
    def _lanes(tokens: np.ndarray) -> np.ndarray:
        """The sequence as streams side by side; each starts at the latest with the last word of the one before."""
        streams = min(len(tokens) // 2, max(STREAMS, min(MAX_STREAMS, len(tokens) // STREAM_WORDS)))
        length = min(len(tokens), -(-len(tokens) // streams) + 1)
        starts = np.arange(streams) * (len(tokens) - length) // max(1, streams - 1)
        return tokens[np.arange(length)[:, None] + starts]

    @staticmethod
    def _move(weights: np.ndarray, gradient: np.ndarray, mean: np.ndarray, spread: np.ndarray, scale: np.float32, streams: int) -> None:
        """Move weights by Adam's rule along a gradient summed over ``streams``, which is used up.

        ``mean`` and ``spread`` are fading sums, 10 and 100 times the fading means.
        """
        gradient *= np.float32(1 / streams)
        np.minimum(gradient, 1, out=gradient)
        np.maximum(gradient, -1, out=gradient)
        mean *= 0.9
        mean += gradient
        gradient *= gradient
        spread *= 0.99
        spread += gradient
        np.sqrt(spread, out=gradient)
        gradient += 1e-5
        np.divide(mean, gradient, out=gradient)
        gradient *= scale
        weights += gradient

    def _gradient(self, part: np.ndarray, state: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients over the steps of ``part``, one row of words a step, and the state after them."""
        w, h = self.weights, HIDDEN
        steps, streams = len(part) - 1, part.shape[1]
        states = np.empty((steps + 1, streams, h), np.float32)
        states[0] = state
        kept, memory = [], self.memory()
        for t in range(steps):
            states[t + 1], *inner = self.step(w["into"][part[t]], states[t], memory)
            kept.append(inner)
        learn: dict = {"back": np.zeros_like(w["back"])}
        _, back = self.output(states[1:].reshape(-1, h), part[1:].ravel(), learn)
        back = back.reshape(steps, streams, h)

        # Errors at the inputs of the gates and of the candidate.
        errors = np.empty((steps, streams, 3 * h), np.float32)
        flow, across = np.zeros_like(state), np.ascontiguousarray(w["back"].T)
        for t in range(steps - 1, -1, -1):
            (update, reset, recalled), candidate = kept.pop()
            error = errors[t]
            flow += back[t]
            to_candidate = 1 - update
            to_candidate *= flow
            change = states[t] - candidate
            change *= update
            np.multiply(change, to_candidate, out=error[:, :h])
            candidate *= candidate
            np.subtract(1, candidate, out=candidate)
            to_candidate *= candidate
            # At first the last columns hold the error at what the last state recalls.
            np.multiply(to_candidate, reset, out=change)
            error[:, 2 * h :] = change
            change *= recalled
            np.subtract(1, reset, out=reset)
            np.multiply(change, reset, out=error[:, h : 2 * h])
            flow *= update
            flow += error @ across
            learn["back"] += states[t].T @ error
            error[:, 2 * h :] = to_candidate
        learn["into"] = self._sums(part[:-1].ravel(), errors.reshape(-1, 3 * h), len(w["into"]))
        return learn, states[-1]

    @staticmethod
    def _sums(words: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
        """Sum of the ``rows`` of each of ``size`` words. Words that occur equally often are summed together."""
        result = np.zeros((size, rows.shape[1]), np.float32)
        often = np.bincount(words, minlength=size)
        ranked = np.argsort(often, kind="stable")
        place = np.empty(size, np.uint16)
        place[ranked] = np.arange(size)
        rows, at = rows[np.argsort(place[words], kind="stable")], 0
        times, first = np.unique(often[ranked], return_index=True)
        for n, equal in zip(times, np.split(ranked, first[1:])):
            if n:
                part = rows[at : at + n * len(equal)]
                result[equal] = np.einsum("wnk->wk", part.reshape(len(equal), n, -1))
                at += len(part)
        return result

    def score(self, documents: list[np.ndarray], start: int) -> np.ndarray:
        """Natural log-probability of each document, its state carried from first to last word.

        Every document is a non-empty array of word numbers and is read after
        the word ``start``. Documents of like length run side by side.
        """
        result = np.zeros(len(documents))
        order = sorted(range(len(documents)), key=lambda i: -len(documents[i]))
        for at in range(0, len(order), BATCH):
            rows = np.array(order[at : at + BATCH])
            result[rows] = self._score_batch([documents[i] for i in rows], start)
        return result

    def _score_batch(self, documents: list[np.ndarray], start: int) -> np.ndarray:
        """Scores of documents that are ordered from the longest to the shortest."""
        lengths = np.array([len(d) for d in documents])
        words, first = np.concatenate(documents), np.cumsum(lengths) - lengths
        # Documents that reach each step.
        active = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), side="right")
        total = np.zeros(len(documents))
        state, last = np.zeros((len(documents), HIDDEN), np.float32), np.full(len(documents), start)
        states, targets, size, memory = [], [], 0, self.memory()
        for t, n in enumerate(active):
            state = self.step(self.weights["into"][last[:n]], state[:n], memory)[0]
            last = words[first[:n] + t]
            states.append(state)
            targets.append(last)
            size += n
            if size >= WINDOW_WORDS or t + 1 == len(active):
                found, _ = self.output(np.concatenate(states), np.concatenate(targets))
                owner = np.concatenate([np.arange(len(s)) for s in states])
                total += np.bincount(owner, weights=found, minlength=len(total))
                states, targets, size = [], [], 0
        return total
