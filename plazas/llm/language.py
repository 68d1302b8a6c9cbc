"""Languages of a document as a mixture, estimated from n-gram likelihoods.

Each language is a table of log-probabilities of byte trigrams. A word's
likelihood under a language is the product over its trigrams, and a document is
a mixture of languages whose proportions expectation-maximisation estimates
from its words. Each further language in the mixture must raise the likelihood
by more than a penalty that grows with the log of the document's length.

The tables are fitted on at most ``max_docs`` texts of each language; every text
is read whole.

Defined results for odd rows: text that is null or has no letter is ``und`` with
score 0; rows without a language teach nothing; without any labelled row every
text is ``und``. Of languages that fit equally well the first by name counts, and
equal texts get equal results, one for each row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

UNDETERMINED = "und"
MAX_DOCS = 300
BUCKETS = 1 << 16
ROUNDS = 12
# Log-likelihood that a further language must add, per log of the number of words.
PENALTY = 3.0
# Bytes of text worked on at a time.
CHUNK = 2_000_000
# Trigrams overlap, so a word's product of likelihoods overstates its evidence.
EVIDENCE = 0.4

# UTF-8 bytes of lower-case text: ASCII letters and all other characters stay, the rest separates words.
LETTERS = bytes(c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def trigrams(line: bytes) -> np.ndarray:
    """Table bucket of the three bytes from each place on."""
    b = np.frombuffer(line, np.uint8).astype(np.uint32)
    code = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]
    return ((code * np.uint32(2_654_435_761)) >> np.uint32(16)).astype(np.int32)


def line_of(text: str | None) -> bytes:
    """The text's words in lower case, each with one space before and after it."""
    return b" " + b" ".join((text or "").lower().encode().translate(LETTERS).split()) + b" "


def word_likelihoods(line: bytes, table: np.ndarray) -> np.ndarray:
    """Log-likelihood of each word under each language: words by languages."""
    out, at = [], 0
    while at < len(line) - 2:
        stop = len(line) if at + CHUNK >= len(line) else line.rfind(b" ", at + 1, at + CHUNK) + 1 or line.find(b" ", at + CHUNK) + 1
        part = line[at:stop]
        codes = trigrams(part)
        starts = np.flatnonzero(np.frombuffer(part, np.uint8)[:-2] == 32)
        out.append(np.add.reduceat(table[codes], starts, axis=0))
        at = stop - 1
    return np.concatenate(out) if out else np.zeros((0, table.shape[1]), np.float32)


def proportions(likelihood: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mixture proportions and log-likelihood of each document, all estimated together.

    ``likelihood`` holds the words of all documents, which begin at ``starts``.
    """
    top = likelihood.max(axis=1, keepdims=True)
    chance = np.exp(likelihood - top)
    sizes = np.diff(np.append(starts, len(likelihood)))
    owner = np.repeat(np.arange(len(starts)), sizes)
    shares = np.full((len(starts), likelihood.shape[1]), 1 / likelihood.shape[1], np.float32)
    for _ in range(ROUNDS):
        joint = chance * shares[owner]
        joint /= joint.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(joint, starts, axis=0) / sizes[:, None]
    fit = np.log((chance * shares[owner]).sum(axis=1) + 1e-30) + top[:, 0]
    return shares, np.add.reduceat(fit, starts)


def select(likelihood: np.ndarray, penalty: float) -> np.ndarray:
    """Proportions of the best set of languages for one document, found by adding one language at a time."""
    total, zero = likelihood.sum(axis=0), np.zeros(1, np.int64)
    chosen = [int(total.argmax())]
    shares, best = np.ones(1), float(total.max())
    while len(chosen) < likelihood.shape[1]:
        options = []
        for extra in set(range(likelihood.shape[1])) - set(chosen):
            tried, fit = proportions(likelihood[:, [*chosen, extra]], zero)
            options.append((float(fit[0]), extra, tried[0]))
        fit, extra, tried = max(options, key=lambda o: (o[0], -o[1]))
        if fit - best <= penalty:
            break
        chosen, shares, best = [*chosen, extra], tried, fit
    out = np.zeros(likelihood.shape[1])
    out[chosen] = shares
    return out


@dataclass(frozen=True)
class Model:
    """Languages and the log-probability of each trigram bucket under each."""

    languages: list[str]
    table: np.ndarray

    def mixtures(self, texts: list[str | None]) -> np.ndarray:
        """Proportion of each language in each text; zeros for texts without a word."""
        out = np.zeros((len(texts), len(self.languages)))
        rows, words, size = [], [], 0
        for i, text in enumerate(texts):
            found = word_likelihoods(line_of(text), self.table)
            if len(found):
                rows.append(i)
                words.append(found)
                size += len(found)
            if rows and (size > CHUNK // 8 or i == len(texts) - 1):
                out[rows] = self._mixed(words)
                rows, words, size = [], [], 0
        if rows:
            out[rows] = self._mixed(words)
        return out

    def _mixed(self, words: list[np.ndarray]) -> np.ndarray:
        sizes = np.array([len(w) for w in words])
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        likelihood = np.concatenate(words)
        _, fit = proportions(likelihood, starts)
        alone = np.add.reduceat(likelihood, starts, axis=0)
        shares = np.eye(len(self.languages))[alone.argmax(axis=1)]
        penalties = PENALTY * np.log(sizes + 1)
        # No set of languages fits better than all of them, so one language stands unless all pass the penalty.
        for i in np.flatnonzero(fit - alone.max(axis=1) > penalties):
            shares[i] = select(words[i], penalties[i])
        # A lone language is as sure as the document's whole evidence makes it.
        odds = np.exp(np.clip(alone - alone.max(axis=1, keepdims=True), -50, 0))
        return np.where(shares == 1, odds / odds.sum(axis=1, keepdims=True), shares)

    def predict(self, text: Column) -> Column:
        """Struct of the main ``lang``, its share as ``score``, and the ``mixture`` of all languages found."""
        model = self

        @F.pandas_udf("lang string, score double, mixture map<string,double>")
        def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                rows = []
                mixed = model.mixtures(list(texts)) if model.languages else np.zeros((len(texts), 0))
                for text, shares in zip(texts, mixed, strict=True):
                    if shares.sum() == 0 or not (text.isascii() or any(map(str.isalpha, text))):
                        rows.append((UNDETERMINED, 0.0, {}))
                    else:
                        found = {self.languages[i]: float(shares[i]) for i in np.flatnonzero(shares > 0.01)}
                        rows.append((self.languages[int(shares.argmax())], float(min(1.0, shares.max())), found))
                yield pd.DataFrame(rows, columns=["lang", "score", "mixture"])

        return predicted(text)


def train(texts: list[str | None], langs: list[str]) -> Model:
    """Trigram tables of each language, smoothed towards the trigrams of all languages."""
    languages = sorted(set(langs))
    counts = np.zeros((BUCKETS, len(languages)))
    for text, lang in zip(texts, langs, strict=True):
        line = line_of(text)
        if len(line) > 2:
            counts[:, languages.index(lang)] += np.bincount(trigrams(line), minlength=BUCKETS)
    everything = counts.sum(axis=1, keepdims=True) + 0.01
    mixed = counts + 200 * everything / everything.sum()
    return Model(languages, (EVIDENCE * np.log(mixed / mixed.sum(axis=0))).astype(np.float32))


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", max_docs: int = MAX_DOCS) -> Model:
    """Fit on at most ``max_docs`` texts of each language, taken in hashed order."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    ids = docs.where(F.col(lang_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"))
    ids = ids.withColumn("place", F.row_number().over(order)).where(F.col("place") <= max_docs).select("id", "lang")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body")).join(F.broadcast(ids), "id").select("lang", "body").collect()
    return train([r.body for r in rows], [r.lang for r in rows])
