"""Toxicity scores by weak supervision.

Many weak voters look at a text: a lexicon of common insults, word stems that
labelled toxic texts share, each at several counts, and patterns of shouting.
A generative model estimates by expectation-maximisation how often each voter
fires on toxic and on clean texts, with the given labels as one more voter, and
discounts voters that err together. Its posterior labels train a logistic
regression on stem counts, stem density and style, which scores any text.

The model is fitted on at most ``max_docs`` labelled documents; scoring reads
every text whole, with one automaton for all stems.

Defined results for odd rows: null and empty texts get the score of a text
without any cue; labels that are null or belong to no document are ignored;
repeated texts are learned once; without labels the voters alone decide.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents that a model is fitted on; their word counts fit the driver many times over.
MAX_DOCS = 4_000
# A document is toxic from this score on.
THRESHOLD = 0.3

# Common insults in English, French, German and Spanish: the seed lexicon.
INSULTS = (
    "idiot moron stupid dumb loser trash scum pathetic disgusting worthless clown garbage filth jerk imbecile "
    "abruti connard débile ordure minable dummkopf arschloch abschaum trottel widerlich estúpido imbécil basura asqueroso inútil"
).split()

# UTF-8 bytes of lower-case text: ASCII letters and all other characters stay, the rest separates words.
LETTERS = bytes(c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
STEM_LENGTHS = range(3, 13)
STEM_COUNTS = (1, 2, 4)
MAX_STEMS = 60
MAX_CANDIDATES = 4_000


def flat(text: str | None) -> str:
    """Lower-case letters with single-byte symbols and a space before each word, for the automaton."""
    return (" " + (text or "").lower()).encode().translate(LETTERS).decode("latin-1")


def style(text: str | None) -> list[float]:
    """Shares of capitals, exclamation marks and doubled marks: the pattern cues."""
    text = text or ""
    n = max(len(text), 1)
    capitals = sum(map(str.isupper, text)) if not text.isascii() else len(text.encode().translate(None, _NOT_CAPITAL))
    return [capitals / n, min(1.0, 20 * text.count("!") / n), min(1.0, 20 * text.count("!!") / n)]


_NOT_CAPITAL = bytes(c for c in range(256) if not 65 <= c <= 90)


class Stems:
    """Counts, in one pass over a text, how many words begin with each stem."""

    def __init__(self, stems: list[str]):
        self.size = len(stems)
        self.automaton = ahocorasick.Automaton()
        for i, stem in enumerate(stems):
            self.automaton.add_word(flat(stem), i)
        if stems:
            self.automaton.make_automaton()

    def features(self, text: str | None) -> tuple[np.ndarray, int]:
        line, counts = flat(text), np.zeros(self.size)
        if self.size:
            for _, i in self.automaton.iter(line):
                counts[i] += 1
        return counts, max(1, len(line) // 6)


def inputs(counts: np.ndarray, words: np.ndarray, styles: np.ndarray) -> np.ndarray:
    """Classifier inputs: counts and densities of stems on a log scale, their totals, and style."""
    density = 200 * counts / np.maximum(words, 50)[:, None]
    total = np.stack([np.log1p(counts.sum(1)), np.log1p(density.sum(1))], axis=1)
    return np.hstack([np.log1p(counts), np.log1p(density), total, styles, np.ones((len(counts), 1))])


def choose_stems(counts: list[Counter], toxic: np.ndarray) -> list[tuple[str, int]]:
    """Stems and least counts that tell toxic texts from clean ones, each chosen for texts not yet covered."""
    support: Counter = Counter()
    for words, label in zip(counts, toxic, strict=True):
        if label:
            support.update({w[:k] for w in words for k in STEM_LENGTHS if len(w) >= k})
    least = max(2, 0.004 * toxic.sum())
    candidates = [s for s, n in support.most_common() if n >= least]
    # A stem is of use only while longer ones lose texts; rank by how much rarer it is among clean texts.
    number = {s: i for i, s in enumerate(candidates)}
    found: dict[str, list[int]] = {}
    clean = np.zeros(len(candidates))
    for words, label in zip(counts, toxic, strict=True):
        if not label:
            seen = set()
            for w in words:
                if w not in found:
                    found[w] = [number[w[:k]] for k in STEM_LENGTHS if len(w) >= k and w[:k] in number]
                seen.update(found[w])
            clean[list(seen)] += 1
    n_toxic, n_clean = max(1, toxic.sum()), max(1, (~toxic).sum())
    hits = np.array([support[s] for s in candidates], dtype=float)
    lift = hits * np.log((hits / n_toxic) / ((clean + 1) / n_clean) + 1e-9)
    kept = np.argsort(-lift, kind="stable")[:MAX_CANDIDATES]
    kept = kept[lift[kept] > 0]
    column = {candidates[i]: j for j, i in enumerate(kept)}
    table = np.zeros((len(counts), len(kept)), dtype=np.uint8)
    for row, words in enumerate(counts):
        for w, n in words.items():
            for k in STEM_LENGTHS:
                j = column.get(w[:k]) if len(w) >= k else None
                if j is not None:
                    table[row, j] = min(250, int(table[row, j]) + n)
    chosen: list[tuple[str, int]] = []
    names, open_rows = list(column), toxic.copy()
    clean_hits = {t: (table[~toxic] >= t).sum(0) for t in STEM_COUNTS}
    while names and len(chosen) < MAX_STEMS and open_rows.any():
        gains = []
        for t in STEM_COUNTS:
            won = (table[open_rows] >= t).sum(0)
            ratio = ((won + 0.1) / n_toxic) / ((clean_hits[t] + 1) / n_clean)
            gain = np.where((won >= least) & (ratio > 3), won * np.log(np.maximum(ratio, 1)), 0)
            gains.append((gain.max(), -t, int(gain.argmax())))
        gain, t, j = max(gains)
        if gain <= 0:
            break
        chosen.append((names[j], -t))
        open_rows &= table[:, j] < -t
    return chosen


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Posterior chance of being toxic for each row of 0/1 ``votes``; ``labels`` are 0, 1 or -1 for unknown.

    Voters are independent given the class but for their estimated
    correlations: a voter counts less the more it agrees with others beyond
    what the class explains.
    """
    known = labels >= 0
    posterior = np.where(known, np.where(labels == 1, 0.97, 0.03), np.clip(0.05 + 0.45 * votes.sum(1), 0.05, 0.95))
    for _ in range(rounds):
        prior = np.clip(posterior.mean(), 0.005, 0.995)
        on = (posterior @ votes + 0.5) / (posterior.sum() + 2)
        off = ((1 - posterior) @ votes + 0.1) / ((1 - posterior).sum() + 2)
        rest = votes - (np.outer(posterior, on) + np.outer(1 - posterior, off))
        spread = np.sqrt((rest**2).mean(0)) + 1e-6
        shared = np.abs((rest.T @ rest) / len(votes) / np.outer(spread, spread))
        weight = 1 / np.maximum(1, shared.sum(0))
        logit = np.log(prior / (1 - prior)) + votes @ (weight * np.log(on / off)) + (1 - votes) @ (weight * np.log((1 - on) / (1 - off)))
        # The given labels vote too, with the accuracy that the last posterior grants them.
        right = np.clip(np.where(labels == 1, posterior, 1 - posterior)[known].mean(), 0.9, 0.995) if known.any() else 0.5
        logit += np.where(known, np.where(labels == 1, 1, -1), 0) * 2 * np.log(right / (1 - right))
        updated = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        if np.abs(updated - posterior).max() < 1e-4:
            return updated
        posterior = updated
    return posterior


def fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, rounds: int = 25) -> np.ndarray:
    """Weights of a logistic regression on soft labels, by Newton's method."""
    weights = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - ridge * weights
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge), slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


@dataclass(frozen=True)
class Model:
    stems: list[str]
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Chance between 0 and 1 that the text is toxic."""
        stems, weights = self.stems, self.weights

        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            counter = Stems(stems)
            for texts in batches:
                if not len(texts):
                    yield pd.Series([], dtype="float64")
                    continue
                found = [counter.features(t) for t in texts]
                x = inputs(np.array([c for c, _ in found]), np.array([n for _, n in found]), np.array([style(t) for t in texts]))
                yield pd.Series(1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))))

        return scored(text)


def _profile(text: Column) -> Column:
    """Distinct words of a text with their counts, what the voters need of it, and its style."""

    @F.pandas_udf("words array<string>, counts array<int>, length int, style array<double>")
    def profiled(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            line = flat(text)
            words = Counter(line.encode("latin-1").decode().split(" "))
            words.pop("", None)
            rows.append((list(words), list(words.values()), max(1, len(line) // 6), style(text)))
        return pd.DataFrame(rows, columns=["words", "counts", "length", "style"])

    return profiled(text)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_docs: int = MAX_DOCS) -> Model:
    """Fit on a hashed sample of at most about ``max_docs`` labelled documents."""
    given = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    share = min(1.0, max_docs / max(1, given.count()))
    given = given.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body")).join(given, "id")
    sample = texts.select("id", "label", F.xxhash64("body").alias("text_hash"), _profile(F.col("body")).alias("p")).select("id", "label", "text_hash", "p.*")
    rows = sample.toPandas().sort_values("id", kind="stable").drop_duplicates("text_hash")
    return train(
        [Counter(dict(zip(w, c, strict=True))) for w, c in zip(rows["words"], rows["counts"], strict=True)],
        rows["label"].to_numpy(dtype=int),
        rows["length"].to_numpy(dtype=float),
        np.array(rows["style"].tolist(), dtype=float).reshape(len(rows), 3),
    )


def train(words: list[Counter], labels: np.ndarray, lengths: np.ndarray, styles: np.ndarray) -> Model:
    """The model from word counts, labels, lengths in words and style of each text."""
    chosen = choose_stems(words, labels == 1) if len(words) else []
    stems = list(dict.fromkeys([*INSULTS, *(s for s, _ in chosen)]))
    place = {s: i for i, s in enumerate(stems)}
    counts = np.zeros((len(words), len(stems)))
    for row, found in enumerate(words):
        for w, n in found.items():
            for k in range(3, len(w) + 1):
                if w[:k] in place:
                    counts[row, place[w[:k]]] += n
    # Made-up texts, one per insult and more without any cue, so the seed lexicon works without labels.
    plain = 6 * len(INSULTS)
    extra = np.vstack([np.eye(len(stems))[: len(INSULTS)] * 2, np.zeros((plain, len(stems)))])
    counts, labels = np.vstack([counts, extra]), np.concatenate([labels, np.ones(len(INSULTS), int), np.zeros(plain, int)])
    lengths = np.concatenate([lengths, np.full(len(extra), 200.0)])
    styles = np.vstack([styles, np.zeros((len(extra), 3))])
    votes = np.hstack(
        [
            (counts[:, : len(INSULTS)].sum(1) > 0)[:, None],
            *((counts[:, place[s]] >= t)[:, None] for s, t in chosen),
            styles > np.array([0.5, 0.1, 0.1]),
        ]
    ).astype(float)
    posterior = label_model(votes, labels)
    return Model(stems, fit_linear(inputs(counts, lengths, styles), posterior))


def drop_toxic(docs: DataFrame, model: Model, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, columns unchanged."""
    return docs.where(model.score(F.col(text_col)) < threshold)
