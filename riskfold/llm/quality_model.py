"""Quality classifier: a generalised additive model with pairwise interactions.

The log-odds of good quality are a sum of one lookup table per feature and one per chosen
pair of features. Tables are learned by cyclic boosting: in turn, each feature adds a small
tree over its own bins, with a low rate; then pairs that explain most of what is left add
trees with one cut in each feature. Scoring finds each feature's bin and adds table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.llm.common import labelled_sample, texts_of

FEATURES = ("words", "word_length", "distinct_words", "same_next", "symbols", "capitals", "digits",
            "exclamations", "bars", "repeated_lines", "line_words", "non_ascii")
BINS = 32
ROUNDS, PAIR_ROUNDS, PAIRS = 200, 60, 8
RATE = 0.1
PENALTY = 5.0
_CAPITALS = bytes(range(65, 91))


def features(text: str | None) -> tuple[float, ...]:
    """Measurements of a whole text in the order of FEATURES; all zero for null or empty."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return (0.0,) * len(FEATURES)
    n, size = len(words), len(data)
    letters = sum(map(len, words))
    lines = [line for line in data.split(b"\n") if line.strip()]

    def share(characters: bytes) -> float:
        return (size - len(data.translate(None, characters))) / letters

    return (np.log1p(n), letters / n, len(set(words)) / n, sum(map(eq, words, words[1:])) / n, share(b"#*$%&<>"),
            share(_CAPITALS), share(b"0123456789"), share(b"!"), share(b"|"), 1 - len(set(lines)) / len(lines),
            np.log1p(n / len(lines)), share(bytes(range(128, 256))))


@dataclass
class QualityModel:
    edges: list[np.ndarray]
    start: float
    tables: np.ndarray  # feature x bin
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, i], side="right") for i, e in enumerate(self.edges)], axis=1)

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        total = self.start + self.tables[np.arange(len(self.edges)), bins].sum(axis=1)
        for (a, b), table in self.pairs.items():
            total += table[bins[:, a], bins[:, b]]
        return total

    def predict(self, texts: list[str | None]) -> np.ndarray:
        if not len(texts):
            return np.zeros(0)
        return 1 / (1 + np.exp(-self.log_odds(self.bins(np.array([features(t) for t in texts], np.float64)))))

    def column(self, text: Column) -> Column:
        """Probability of good quality of a text column; empty and null texts have one too."""
        model = self

        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series(model.predict(texts.tolist()))
        return scored(text)


def _tree(gradient: np.ndarray, curve: np.ndarray, leaves: int = 3) -> np.ndarray:
    """A tree of up to ``leaves`` leaves over ordered bins, as the value it gives each bin."""
    ends = [0, len(gradient)]
    g, h = np.r_[0, np.cumsum(gradient)], np.r_[0, np.cumsum(curve)]
    gain = lambda a, b: (g[b] - g[a]) ** 2 / (h[b] - h[a] + PENALTY)
    for _ in range(leaves - 1):
        cuts = [(gain(a, c) + gain(c, b) - gain(a, b), c) for a, b in zip(ends, ends[1:]) for c in range(a + 1, b)]
        best, at = max(cuts, default=(0, 0))
        if best <= 1e-9:
            break
        ends = sorted([*ends, at])
    return np.concatenate([np.full(b - a, -(g[b] - g[a]) / (h[b] - h[a] + PENALTY)) for a, b in zip(ends, ends[1:])])


def _pair_tree(gradient: np.ndarray, curve: np.ndarray) -> tuple[float, np.ndarray]:
    """The best table with one cut in each of two features, and its gain."""
    g, h = gradient.cumsum(0).cumsum(1), curve.cumsum(0).cumsum(1)

    def quarters(s: np.ndarray) -> np.ndarray:
        low = s[:-1, :-1]
        return np.stack([low, s[:-1, -1:] - low, s[-1:, :-1] - low, s[-1, -1] - s[:-1, -1:] - s[-1:, :-1] + low])

    gq, hq = quarters(g), quarters(h) + PENALTY
    gains = (gq ** 2 / hq).sum(axis=0)
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    value, table = -gq[:, i, j] / hq[:, i, j], np.empty_like(g)
    table[:i + 1, :j + 1], table[:i + 1, j + 1:], table[i + 1:, :j + 1], table[i + 1:, j + 1:] = value
    return float(gains[i, j] - g[-1, -1] ** 2 / (h[-1, -1] + PENALTY)), table


def fit_tables(x: np.ndarray, y: np.ndarray) -> QualityModel:
    """Boost the tables of features ``x`` (row x feature) for 0/1 labels ``y``."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    rate = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    model = QualityModel(edges, float(np.log(rate / (1 - rate))), np.zeros((x.shape[1], BINS)))
    bins, total = model.bins(x), np.full(len(y), model.start)

    def state() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return p - y, p * (1 - p)

    for _ in range(ROUNDS):
        for i in range(x.shape[1]):
            gradient, curve = state()
            tree = RATE * _tree(*(np.bincount(bins[:, i], w, BINS) for w in (gradient, curve)))
            model.tables[i] += tree
            total += tree[bins[:, i]]
    joint = {(a, b): bins[:, a] * BINS + bins[:, b] for a, b in combinations(range(x.shape[1]), 2)}
    sums = lambda pair: [np.bincount(joint[pair], w, BINS * BINS).reshape(BINS, BINS) for w in state()]
    chosen = sorted(joint, key=lambda pair: -_pair_tree(*sums(pair))[0])[:PAIRS]
    model.pairs = {pair: np.zeros((BINS, BINS)) for pair in chosen}
    for _ in range(PAIR_ROUNDS):
        for pair in chosen:
            tree = RATE * _pair_tree(*sums(pair))[1]
            model.pairs[pair] += tree
            total += tree.ravel()[joint[pair]]
    return model


def fit_quality_model(docs: DataFrame, labels: DataFrame, label_col: str = "quality", most: int = 8000,
                      id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Learn from at most ``most`` labelled documents, spread over both labels.

    ``labels`` has the ids and labels (1: good) to learn from. Features are taken on the
    executors; a dozen numbers a document reach the driver. With a single label, or none, every
    text scores alike: near that label, or 0.5.
    """
    sample = labelled_sample(labels, id_col, label_col, most)

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([list(features(t)) for t in texts])

    rows = texts_of(docs, sample, id_col, text_col).select("label", measured("text").alias("x")).collect()
    if not rows:
        return QualityModel([np.zeros(0)] * len(FEATURES), 0.0, np.zeros((len(FEATURES), BINS)))
    rows = sorted((tuple(r["x"]), int(r["label"])) for r in rows)
    return fit_tables(np.array([r[0] for r in rows]), np.array([float(r[1] > 0) for r in rows]))
