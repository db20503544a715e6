"""Toxicity: a small convolutional network over hashed word embeddings, trained in numpy.

* A word is looked up in hashed tables as a whole and by its leading 4, 5 and 6
  characters, so inflected forms of a slur share entries. Its embedding is the
  sum of the entries' vectors, which are trained together with the filters, and
  one more channel per entry: how far its share of toxic training texts lies
  above chance.
* Filters of one, two and three words slide over the embeddings; the strongest
  response of each filter in a text (max pooling) feeds a logistic output.
* Decision thresholds are calibrated per language and folded into the score:
  0.5 is the threshold of the language that the text's own function words
  show. No column but the text is read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelens.llm.training import collect_features, labelled_texts
from tracelens.llm.words import WordTable

BUCKETS = 1 << 20
PREFIXES = (4, 5, 6)
CHANNELS = 1 + len(PREFIXES)
DIMENSIONS = 4
INPUTS = CHANNELS + DIMENSIONS
WIDTHS = (1, 2, 3)
FILTERS = 4
# Log-odds of every text while no toxic and clean texts are known.
UNKNOWN = -50.0
_EDGES = ".,;:!?\"'()[]{}<>*#$%&|/\\-_=+~`«»“”„¿¡…"

# Frequent function words that tell the four languages apart.
FUNCTION_WORDS = {
    "en": ("the", "and", "of", "to", "in", "that", "is", "was", "with"),
    "de": ("der", "die", "und", "das", "ist", "nicht", "ein", "von", "mit"),
    "fr": ("le", "les", "des", "et", "est", "une", "dans", "pour", "du"),
    "es": ("el", "los", "las", "que", "y", "por", "con", "una", "del"),
}
_LANGUAGE = {w: i for i, words in enumerate(FUNCTION_WORDS.values()) for w in words}


def _buckets(words: list[str]) -> np.ndarray:
    """Per word: a bucket for each channel (0: none), and its language as a number (-1: none)."""
    bare = [w.strip(_EDGES).lower() for w in words]
    columns = [[crc32(b.encode("utf-8", "replace")) % (BUCKETS - 1) + 1 if b else 0 for b in bare]]
    for size in PREFIXES:
        columns.append([crc32(b[:size].encode("utf-8", "replace")) % (BUCKETS - 1) + 1 if len(b) >= size else 0 for b in bare])
    columns.append([_LANGUAGE.get(b, -1) for b in bare])
    return np.array(columns, np.int32).T


def _evidence(toxic: np.ndarray, seen: np.ndarray, rate: float) -> np.ndarray:
    """How many standard deviations (damped for rare words) the toxic texts with a word exceed chance."""
    return np.clip((toxic - rate * seen) / np.sqrt(rate * (1 - rate) * seen + 1.0), -3.0, 6.0)


def _main_language(numbers: np.ndarray) -> int:
    """The language with the most function words; the last number stands for none."""
    counts = np.bincount(numbers[numbers >= 0], minlength=len(FUNCTION_WORDS))
    return int(counts.argmax()) if counts.any() else len(FUNCTION_WORDS)


def _embedded(evidence: np.ndarray, entries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Per word: its evidence channels, then the sum of its entries' vectors."""
    return np.hstack([evidence, vectors[entries].sum(axis=1)])


def _pooled(embedded: np.ndarray, filters: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Strongest response of every filter over one text, and the word where it starts."""
    padded = np.vstack([embedded, np.zeros((max(WIDTHS), INPUTS), embedded.dtype)])
    best, where = [], []
    for width, w in zip(WIDTHS, filters):
        n = len(padded) - width + 1
        response = sum(padded[p : p + n] @ w[p] for p in range(width))
        at = response.argmax(axis=0)
        best.append(response[at, np.arange(FILTERS)])
        where.append(at)
    return np.concatenate(best), np.concatenate(where)


@dataclass
class ToxicityModel:
    """Evidence and trained vectors by bucket, filters by width, output weights, and the cut (log-odds) per language."""

    table: np.ndarray
    vectors: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    intercept: float
    cuts: np.ndarray

    def word_rows(self, words: list[str]) -> np.ndarray:
        """Per word: its responses at every filter position, then its language number."""
        buckets = _buckets(words)
        evidence = np.stack([self.table[c][buckets[:, c]] for c in range(CHANNELS)], axis=1)
        embedded = _embedded(evidence, buckets[:, :CHANNELS], self.vectors)
        parts = [embedded @ w[p] for w in self.filters for p in range(len(w))]
        return np.hstack([*parts, buckets[:, -1:]]).astype(np.float32)

    def scores(self, texts: pd.Series, words: WordTable) -> np.ndarray:
        out = np.empty(len(texts))
        for i, text in enumerate(texts):
            rows = words((text or "").split())
            rows = rows.reshape(len(rows), -1) if len(rows) else np.empty((0, FILTERS * sum(WIDTHS) + 1), np.float32)
            padded = np.vstack([rows[:, :-1], np.zeros((max(WIDTHS), FILTERS * sum(WIDTHS)), np.float32)])
            pooled, column = [], 0
            for width in WIDTHS:
                n = len(padded) - width + 1
                response = padded[:n, column : column + FILTERS]
                for p in range(1, width):
                    response = response + padded[p : p + n, column + p * FILTERS : column + (p + 1) * FILTERS]
                pooled.append(response.max(axis=0))
                column += width * FILTERS
            language = _main_language(rows[:, -1].astype(np.int64))
            out[i] = np.maximum(np.concatenate(pooled), 0) @ self.output + self.intercept - self.cuts[language]
        return 1 / (1 + np.exp(-np.clip(out, -50, 50)))


def _fit_network(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, entries: int, epochs: int, rate: float = 0.05):
    """Adam over mini-batches; gradients flow through the words that won the pooling, into filters and vectors.

    A text is its words' evidence and the numbers of their entries; number 0
    stands for none and keeps a zero vector.
    """
    random = np.random.default_rng(11)
    filters = [np.concatenate([random.normal(0.15, 0.05, (w, CHANNELS, FILTERS)), random.normal(0, 0.3, (w, DIMENSIONS, FILTERS))], axis=1) for w in WIDTHS]
    output, intercept = np.full(FILTERS * len(WIDTHS), 0.1), np.array([-2.0])
    vectors = random.normal(0, 0.05, (entries, DIMENSIONS))
    vectors[0] = 0
    parameters = [*filters, output, intercept, vectors]
    first, second, step = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters], 0
    for _ in range(epochs):
        for batch in np.array_split(random.permutation(len(texts)), max(1, len(texts) // 64)):
            gradients = [1e-3 * p for p in parameters]
            for i in batch:
                evidence, numbers = texts[i]
                embedded = _embedded(evidence, numbers, vectors)
                padded = np.vstack([embedded, np.zeros((max(WIDTHS), INPUTS))])
                best, where = _pooled(embedded, filters)
                active = np.maximum(best, 0)
                error = (1 / (1 + np.exp(-np.clip(active @ output + intercept[0], -50, 50))) - labels[i]) / len(batch)
                back = error * output * (best > 0)
                for k, width in enumerate(WIDTHS):
                    for f in range(FILTERS):
                        at, share = where[k * FILTERS + f], back[k * FILTERS + f]
                        if share:
                            gradients[k][:, :, f] += share * padded[at : at + width]
                            won = numbers[at : at + width]
                            np.add.at(gradients[-1], won, share * filters[k][: len(won), None, CHANNELS:, f])
                gradients[-3] += error * active
                gradients[-2] += error
            gradients[-1][0] = 0
            step += 1
            for p, g, m, v in zip(parameters, gradients, first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return filters, output, float(intercept[0]), vectors


def _cut(scores: np.ndarray, labels: np.ndarray) -> float:
    """The log-odds that best part the labels; among equally good cuts the middle of the widest gap."""
    order = np.argsort(scores)
    ranked, hits = scores[order], labels[order]
    # Errors of a cut below position i: toxic texts under it plus clean texts above it.
    errors = np.concatenate([[0], np.cumsum(hits)]) + np.concatenate([np.cumsum((1 - hits)[::-1])[::-1], [0]])
    edges = np.concatenate([[ranked[0] - 1], (ranked[1:] + ranked[:-1]) / 2, [ranked[-1] + 1]])
    gaps = np.concatenate([[0], np.diff(ranked), [0]])
    best = np.flatnonzero(errors == errors.min())
    return float(edges[best[gaps[best].argmax()]])


def fit(examples: list[tuple[np.ndarray, int]], epochs: int = 12, least: int = 8, common: int = 5) -> ToxicityModel:
    """Fit embeddings, filters and thresholds on ``(word buckets, label)`` examples.

    While the filters are fitted, a text's own label is left out of the
    evidence of its words; otherwise words seen once would give it away. For
    the same reason only entries seen in ``common`` texts get a vector. A
    language with fewer than ``least`` texts of either label keeps the cut
    found over all languages. Without both labels nothing tells toxic texts
    apart, and every text scores (almost) 0.
    """
    labels = np.array([label for _, label in examples], float)
    cuts = np.zeros(len(FUNCTION_WORDS) + 1)
    table = np.zeros((CHANNELS, BUCKETS), np.float32)
    vectors = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    if not 0 < labels.sum() < len(labels):
        return ToxicityModel(table, vectors, [np.zeros((w, INPUTS, FILTERS)) for w in WIDTHS], np.zeros(FILTERS * len(WIDTHS)), UNKNOWN, cuts)
    rate = labels.mean()
    seen, toxic = np.zeros((2, CHANNELS, BUCKETS), np.float32)
    for rows, label in examples:
        for c in range(CHANNELS):
            distinct = np.unique(rows[:, c])
            seen[c, distinct] += 1
            toxic[c, distinct] += label
    seen[:, 0] = toxic[:, 0] = 0
    with_vector = np.flatnonzero(seen.max(axis=0) >= common)
    number = np.zeros(BUCKETS, np.int32)
    number[with_vector] = np.arange(1, len(with_vector) + 1)
    texts = []
    for rows, label in examples:
        own = rows[:, :CHANNELS]
        counts = np.stack([(toxic[c, own[:, c]] - label, seen[c, own[:, c]] - 1) for c in range(CHANNELS)], axis=-1)
        texts.append((np.where(own > 0, _evidence(counts[0], counts[1], rate), 0.0).astype(np.float32), number[own]))
    filters, output, intercept, trained = _fit_network(texts, labels, len(with_vector) + 1, epochs)
    vectors[with_vector] = trained[1:]
    table = _evidence(toxic, seen, rate).astype(np.float32)
    scores = np.array([np.maximum(_pooled(_embedded(*t, trained), filters)[0], 0) @ output + intercept for t in texts])
    cuts[:] = _cut(scores, labels)
    languages = np.array([_main_language(rows[:, -1]) for rows, _ in examples])
    for k in range(len(FUNCTION_WORDS)):
        own = languages == k
        if least <= labels[own].sum() <= own.sum() - least:
            cuts[k] = _cut(scores[own], labels[own])
    return ToxicityModel(table, vectors, filters, output, intercept, cuts)


def train(
    documents: DataFrame, labels: DataFrame, target: str = "toxic", max_rows: int = 4000, max_bytes: int = 65_536, max_total: int = 128 << 20
) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled texts of at most ``max_bytes``; executors hash the words.

    ``max_total`` bounds the hashes of all texts, in bytes, and with them what
    the process that fits the model holds.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordTable(_buckets)
        for batch in batches:
            hashed = [words(text.split()).astype(np.int32).tobytes() for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "target": batch["target"], "words": hashed})

    sample = labelled_texts(documents, labels, target, max_rows, max_bytes)
    rows = collect_features(sample.mapInPandas(extract, "doc_id long, target int, words binary"), ["words"], max_total)
    return fit([(np.frombuffer(r["words"], np.int32).reshape(-1, CHANNELS + 1), r["target"]) for r in rows])


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Toxicity of the whole text from 0 to 1; 0.5 is the calibrated threshold of its language."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = WordTable(model.word_rows)
        for texts in batches:
            yield pd.Series(model.scores(texts, words))

    return score(text)
