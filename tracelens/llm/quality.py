"""Document quality: logistic regression over hashed word n-grams, trained with follow-the-regularised-leader updates.

A text is a sequence of white-space separated words. Each word counts as its
lower-case letters and as its shape (``Word,`` is ``Aa,``), so that endless
new words still share features; pairs of neighbours count too, and a pair
remembers whether both words are equal. Every such n-gram is hashed into one
weight, and a text's score is the sparse dot product of its n-gram shares with
the weights, through the logistic function.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelens.llm.training import collect_features, labelled_texts
from tracelens.llm.words import WordTable

BITS = 18
_MASK = (1 << BITS) - 1
_CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]+")
_SMALL = re.compile(r"[^\W\d_A-ZÀ-ÖØ-Þ]+")
_DIGITS = re.compile(r"\d+")
_EDGES = ".,;:!?\"'()[]{}<>*#$%&|/\\-_=+~`«»“”„¿¡…"


def _hashes(words: list[str]) -> np.ndarray:
    """Per word: the hash of its lower-case letters and of its shape.

    In a shape, runs of capitals, other letters and digits are one ``A``,
    ``a`` and ``0``; the patterns run once over all words, which hold no
    white space.
    """
    shapes = _DIGITS.sub("0", _SMALL.sub("a", _CAPITALS.sub("A", "\n".join(words)))).split("\n") if words else []
    return np.array(
        [
            [crc32(w.strip(_EDGES).lower().encode("utf-8", "replace")) for w in words],
            [crc32(s[:8].encode("utf-8", "replace")) for s in shapes],
        ],
        np.int64,
    ).T


def _ngrams(hashed: np.ndarray) -> np.ndarray:
    """Weight numbers of all n-grams of one text: single words and pairs, by letters and by shape."""
    letters, shapes = hashed[:, 0], hashed[:, 1]
    same = (letters[1:] == letters[:-1]).astype(np.int64)
    pairs = letters[1:] * 31 + letters[:-1] * 1_000_003 + 7
    shape_pairs = shapes[1:] * 37 + shapes[:-1] * 998_244_353 + 11 + same * 15_485_863
    numbers = np.concatenate([letters, shapes * 3 + 5, pairs, shape_pairs])
    return (numbers ^ (numbers >> BITS)) & _MASK


@dataclass
class QualityModel:
    """Weights by n-gram hash, and an intercept."""

    weights: np.ndarray
    intercept: float

    def scores(self, texts: pd.Series, words: WordTable) -> np.ndarray:
        """Probability of label 1; a NULL or empty text scores by the intercept alone."""
        out = np.full(len(texts), self.intercept)
        for i, text in enumerate(texts):
            tokens = text.split() if text else ()
            if tokens:
                out[i] += self.weights[_ngrams(words(tokens))].sum() / len(tokens)
        return 1 / (1 + np.exp(-np.clip(out, -50, 50)))


def fit_ftrl(
    examples: list[tuple[np.ndarray, np.ndarray, int]],
    epochs: int = 6,
    alpha: float = 1.0,
    beta: float = 0.05,
    l1: float = 0.002,
    l2: float = 0.05,
) -> QualityModel:
    """Follow-the-regularised-leader over ``(weight numbers, values, label)`` examples, one at a time.

    Without both labels nothing tells good texts apart: the model stays empty
    and scores every text 0.5.
    """
    if len({label for _, _, label in examples}) < 2:
        examples = []
    z, n = np.zeros(_MASK + 2), np.zeros(_MASK + 2)

    def weights(i):
        return np.where(np.abs(z[i]) <= l1, 0.0, (np.sign(z[i]) * l1 - z[i]) / ((beta + np.sqrt(n[i])) / alpha + l2))

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for k in order.permutation(len(examples)):
            numbers, values, label = examples[k]
            w = weights(numbers)
            gradient = (1 / (1 + np.exp(-np.clip(w @ values, -50, 50))) - label) * values
            step = (np.sqrt(n[numbers] + gradient**2) - np.sqrt(n[numbers])) / alpha
            z[numbers] += gradient - step * w
            n[numbers] += gradient**2
    fitted = weights(np.arange(_MASK + 2))
    return QualityModel(fitted[:-1].astype(np.float32), float(fitted[-1]))


def train(
    documents: DataFrame, labels: DataFrame, target: str = "quality", max_rows: int = 4000, max_bytes: int = 65_536, max_total: int = 128 << 20
) -> QualityModel:
    """Fit on at most ``max_rows`` labelled texts of at most ``max_bytes``; executors extract the n-grams.

    ``max_total`` bounds the n-grams of all texts, in bytes, and with them what
    the process that fits the model holds.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordTable(_hashes)
        for batch in batches:
            rows = []
            for doc_id, text, label in zip(batch["doc_id"], batch["text"], batch["target"]):
                tokens = text.split()
                numbers, counts = np.unique(_ngrams(words(tokens)) if tokens else np.empty(0, np.int64), return_counts=True)
                values = counts / max(len(tokens), 1)
                rows.append((doc_id, label, numbers.astype(np.int32).tobytes(), values.astype(np.float32).tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "target", "numbers", "shares"])

    sample = labelled_texts(documents, labels, target, max_rows, max_bytes)
    features = sample.mapInPandas(extract, "doc_id long, target int, numbers binary, shares binary")
    examples = [
        (
            np.append(np.frombuffer(r["numbers"], np.int32), _MASK + 1),
            np.append(np.frombuffer(r["shares"], np.float32), 1.0),
            r["target"],
        )
        for r in collect_features(features, ["numbers", "shares"], max_total)
    ]
    return fit_ftrl(examples)


def quality_score(text: Column, model: QualityModel) -> Column:
    """The model's probability (0 to 1) that a text is good, over the whole text."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = WordTable(_hashes)
        for texts in batches:
            yield pd.Series(model.scores(texts, words))

    return score(text)
