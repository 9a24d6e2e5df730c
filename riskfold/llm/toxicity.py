"""Toxicity classifier: a small convolutional network over hashed word embeddings.

A word's embedding joins two vectors, one found by a hash of the word and one by a hash of its
first letters, so that unseen forms of a known word are known too. Filters over one, two and three words slide over the whole text; each
keeps its highest response, and a logistic layer turns these into log-odds. Training starts from
how much more often a word's hashes occur in toxic than in other texts. A few passes over all
labelled texts then refine this: in each, every task takes gradient steps on its own texts, and the
mean of the tasks' changes leads to the next.

Languages differ in how their texts respond, so the log-odds at which a text counts as toxic are
set for each language on documents kept out of training. A text's language is itself
predicted from the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.llm.common import stored
from riskfold.llm.key_filter import filter_bits, key_filter, passes
from riskfold.llm.language_id import LanguageModel

HASH_BITS = 18
#: Letters at a word's start that make up its second hash.
START = 4
DIMENSIONS = 6  # of each of a word's two vectors
WIDTHS = (1, 2, 3)
FILTERS = 6  # of each width
EPOCHS = 6
BATCH = 32
STEP = 0.05
#: Labelled texts for each task of a pass, and tasks at most.
TASK_TEXTS, MOST_TASKS = 4000, 256
#: The filter of labelled ids has so many times fewer bits than usual; it lets some 5 % of the other ids through.
LESS_BITS = 4
#: Table rows (one a side and hash) that one task adds up at a time.
PAGE = 1 << 13
#: Steps in which log-odds are counted to set thresholds.
FINE = 1 / 64
#: Toxic documents that a language's own threshold needs; others use the common one.
LEAST_TOXIC = 15
#: Words convolved at once, which bounds memory for very long texts.
BLOCK = 1 << 15

_PAD = 0  # a hash pair whose vectors are zero; stands between texts
_WORD = re.compile(r"\w+")
#: Numbers of table rows in one page, and a few float32 values for each.
PAGES = "page int, at binary, value binary"


class _Hashes(dict):
    """Word -> its two hashes in one integer, remembered for words seen lately."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        whole, start = (xxhash.xxh32_intdigest(w.encode("utf-8", "replace"), 7) % ((1 << HASH_BITS) - 1) + 1
                        for w in (word, word[:START]))
        value = self[word] = start << 32 | whole
        return value


_HASHES = _Hashes()


def word_hashes(text: str | None) -> np.ndarray:
    """Hash pairs of a whole text's lower-cased words in order."""
    found = _WORD.findall((text or "").lower())
    return np.fromiter(map(_HASHES.__getitem__, found), np.uint64, len(found))


def _side(hashes: np.ndarray, side: int) -> np.ndarray:
    return (hashes >> np.uint64(32 * side)).astype(np.uint32)


@dataclass
class ToxicityModel:
    embeddings: np.ndarray  # 2 x hash x dimension
    filters: np.ndarray  # (2 * dimension) x (width and place, filter)
    bias: np.ndarray
    out: np.ndarray
    out_bias: float
    thresholds: dict[str, float] = field(default_factory=dict)  # "" is the common one
    language: LanguageModel | None = None

    def vectors(self, hashes: np.ndarray) -> np.ndarray:
        return np.concatenate([self.embeddings[side][_side(hashes, side)] for side in (0, 1)], axis=1)

    def responses(self, vectors: np.ndarray) -> np.ndarray:
        """Response of every filter (width by width) to the words from each place on."""
        parts = vectors @ self.filters
        found, at = np.zeros((len(vectors), len(self.bias)), np.float32), 0
        for i, width in enumerate(WIDTHS):
            own = found[:, i * FILTERS:(i + 1) * FILTERS]
            for place in range(width):
                own[:len(own) - place] += parts[place:, at:at + FILTERS]
                at += FILTERS
        return found + self.bias

    def log_odds(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log-odds of each text, given its word hashes."""
        highest = np.zeros((len(texts), len(self.bias)), np.float32)
        parts: list[np.ndarray] = []
        owners: list[int] = []
        gap = np.full(max(WIDTHS) - 1, _PAD, np.uint64)

        def convolve() -> None:
            if parts:
                starts = np.cumsum([0] + [len(p) for p in parts[:-1]])
                found = np.maximum.reduceat(self.responses(self.vectors(np.concatenate(parts))), starts, axis=0)
                np.maximum.at(highest, owners, found)
                parts.clear()
                owners.clear()

        held = 0
        for i, hashes in enumerate(texts):
            for at in range(0, len(hashes), BLOCK):
                # Blocks overlap, so that no window of words is missed.
                parts.append(np.concatenate([hashes[at:at + BLOCK + len(gap)], gap]))
                owners.append(i)
                held += len(parts[-1])
                if held > BLOCK:
                    convolve()
                    held = 0
        convolve()
        return highest @ self.out + self.out_bias

    def predict(self, texts: list[str | None]) -> np.ndarray:
        """Scores; 0.5 is the threshold of the text's predicted language."""
        raw = np.concatenate([np.zeros(0), *(self.log_odds([word_hashes(t) for t in texts[i:i + 256]])
                                             for i in range(0, len(texts), 256))])
        common = self.thresholds.get("", 0.0)
        limits = np.full(len(texts), common)
        if self.language and len(self.thresholds) > 1:
            # The language matters only between the lowest and the highest threshold.
            unsure = np.flatnonzero((raw >= min(self.thresholds.values())) & (raw <= max(self.thresholds.values())))
            own = np.array([self.thresholds.get(x, common) for x in self.language.languages] + [common])
            if len(unsure):
                limits[unsure] = own[self.language.scores([texts[i] for i in unsure])[0]]
        return 1 / (1 + np.exp(-np.clip(raw - limits, -50, 50)))

    def column(self, text: Column) -> Column:
        """Toxicity score of a text column; null and empty texts score like a text without a response."""
        model = self

        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series(model.predict(texts.tolist()))
        return scored(text)


def _pages(at: np.ndarray, values: np.ndarray) -> pd.DataFrame:
    """Values of table rows ``at`` (ascending), cut into pages."""
    page, first = np.unique(at // PAGE, return_index=True)
    parts = [slice(*ends) for ends in zip(first, [*first[1:], len(at)])]
    return pd.DataFrame({"page": page, "at": [at[p].astype(np.int32).tobytes() for p in parts],
                         "value": [values[p].astype(np.float32).tobytes() for p in parts]})


def _added(pages: pd.DataFrame) -> pd.DataFrame:
    """Sums of one page's values, followed by how many tasks had any for the row."""
    at = np.concatenate([np.frombuffer(a, np.int32) for a in pages["at"]])
    values = np.concatenate([np.frombuffer(v, np.float32) for v in pages["value"]]).reshape(len(at), -1)
    found, place = np.unique(at, return_inverse=True)
    sums = [np.bincount(place, column) for column in (*values.T, np.ones(len(at)))]
    return _pages(found, np.stack(sums, axis=1))


def _sums(pages: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Table rows and their sums over all tasks. Their number is bounded by the tables' size."""
    rows = pages.groupBy("page").applyInPandas(_added, PAGES).collect()
    return (np.frombuffer(b"".join(r["at"] for r in rows), np.int32),
            np.frombuffer(b"".join(r["value"] for r in rows), np.float32).reshape(-1, width + 1))


def _seen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many other and toxic texts of a task each hash occurs."""
    seen = np.zeros((2, 1 << HASH_BITS, 2), np.float32)
    for rows in batches:
        for words, label in zip(rows["words"], rows["toxic"]):
            for side in (0, 1):
                seen[side, np.unique(_side(np.frombuffer(words, np.uint64), side)), label] += 1
    seen = seen.reshape(-1, 2)
    at = np.flatnonzero(seen.any(axis=1))
    yield _pages(at, seen[at])


def _first_model(at: np.ndarray, seen: np.ndarray, texts: tuple[int, int]) -> ToxicityModel:
    """Embeddings whose first dimension says how much likelier a hash is in toxic texts.

    ``seen`` has the numbers of other and toxic texts with the hashes ``at``, ``texts`` those of all.
    """
    rng = np.random.default_rng(11)
    embeddings = np.zeros((2 << HASH_BITS, DIMENSIONS), np.float32)
    embeddings[at] = rng.normal(0, 0.05, (2 << HASH_BITS, DIMENSIONS))[at]
    share, known = (seen + 0.5) / (np.array(texts) + 1), seen.sum(axis=1)
    embeddings[at, 0] = np.log(share[:, 1] / share[:, 0]) * known / (known + 4)
    embeddings = embeddings.reshape(2, -1, DIMENSIONS)
    embeddings[:, _PAD] = 0
    places = sum(WIDTHS)
    filters = rng.normal(0, 0.1, (2 * DIMENSIONS, places * FILTERS)).astype(np.float32)
    filters[[0, DIMENSIONS]] = np.abs(filters[[0, DIMENSIONS]]) + 0.2
    n = len(WIDTHS) * FILTERS
    return ToxicityModel(embeddings, filters, np.full(n, -0.5, np.float32), np.full(n, 0.3, np.float32), -2.0)


def _layers(model: ToxicityModel) -> np.ndarray:
    """All weights but the embeddings."""
    return np.concatenate([model.filters.ravel(), model.bias, model.out, [model.out_bias]]).astype(np.float32)


def _moved(model: ToxicityModel, at: np.ndarray, change: np.ndarray, layers: np.ndarray) -> ToxicityModel:
    """The model after changes to the embeddings' rows ``at`` and to its layers."""
    embeddings = model.embeddings.copy()
    embeddings.reshape(-1, DIMENSIONS)[at] += change
    filters, bias, out, out_bias = np.split(_layers(model) + layers, np.cumsum([model.filters.size, len(model.bias), len(model.out)]))
    return ToxicityModel(embeddings, filters.reshape(model.filters.shape), bias, out, float(out_bias[0]))


def _refined(batches: Iterator[pd.DataFrame], model: ToxicityModel, weight: tuple[float, float], turn: int) -> Iterator[pd.DataFrame]:
    """How gradient steps with per-weight rates (Adagrad) on a task's texts change the model.

    Changes of the layers follow those of the embeddings, on a page of their own.
    """
    rng, first = np.random.default_rng(turn), model
    model = _moved(first, np.zeros(0, int), np.zeros((0, DIMENSIONS)), np.zeros(1, np.float32))
    weights = [model.embeddings, model.filters, model.bias, model.out]
    squares = [np.full_like(w, 0.1) for w in weights]
    width_of = np.repeat(WIDTHS, FILTERS)
    first_part = np.repeat(np.cumsum([0, *WIDTHS[:-1]]) * FILTERS, FILTERS) + np.tile(np.arange(FILTERS), len(WIDTHS))
    gap = np.full(max(WIDTHS) - 1, _PAD, np.uint64)
    learned = False

    def step(i: int, at, gradient: np.ndarray) -> None:
        squares[i][at] += gradient ** 2
        weights[i][at] -= STEP * gradient / np.sqrt(squares[i][at])

    for rows in batches:
        texts, toxic = [np.frombuffer(w, np.uint64) for w in rows["words"]], rows["toxic"].to_numpy()
        order = rng.permutation(len(texts))
        for chosen in np.split(order, range(BATCH, len(order), BATCH)) if len(order) else []:
            learned = True
            parts = [np.concatenate([texts[i], gap]) for i in chosen]
            starts = np.cumsum([0] + [len(p) for p in parts[:-1]])
            hashes = np.concatenate([*parts, gap])
            vectors = model.vectors(hashes)
            found = model.responses(vectors)
            top = np.stack([s + found[s:s + len(p)].argmax(axis=0) for s, p in zip(starts, parts)])
            highest = np.maximum(np.take_along_axis(found, top, axis=0), 0)
            error = 1 / (1 + np.exp(-(highest @ model.out + model.out_bias))) - toxic[chosen]
            error = (error * np.array(weight)[toxic[chosen]]).astype(np.float32)
            back = error[:, None] * model.out * (highest > 0) / len(chosen)
            on_filters = np.zeros_like(model.filters)
            touched, pulled = [], []
            for place in range(max(WIDTHS)):
                used = np.flatnonzero(width_of > place)
                columns = first_part[used] + place * FILTERS
                at = top[:, used] + place
                on_filters[:, columns] = np.einsum("dfe,df->ef", vectors[at], back[:, used])
                touched.append(hashes[at].ravel())
                pulled.append((back[:, used, None] * model.filters[:, columns].T).reshape(-1, 2 * DIMENSIONS))
            touched, pulled = np.concatenate(touched), np.concatenate(pulled)
            for side in (0, 1):
                found_rows, inverse = np.unique(_side(touched, side), return_inverse=True)
                total = np.zeros((len(found_rows), DIMENSIONS), np.float32)
                np.add.at(total, inverse, pulled[:, side * DIMENSIONS:(side + 1) * DIMENSIONS])
                total[found_rows == _PAD] = 0
                step(0, (side, found_rows), total)
            step(1, slice(None), on_filters)
            step(2, slice(None), back.sum(axis=0))
            step(3, slice(None), (error[:, None] * highest).mean(axis=0))
            model.out_bias -= STEP * float(error.mean())
    if learned:
        change = (model.embeddings - first.embeddings).reshape(-1, DIMENSIONS)
        at = np.flatnonzero(change.any(axis=1))
        yield _pages(at, change[at])
        layers = _layers(model) - _layers(first)
        layers = np.pad(layers, (0, -len(layers) % DIMENSIONS)).reshape(-1, DIMENSIONS)
        yield _pages(np.arange(len(layers)) + len(change), layers)


def _train(texts: DataFrame, counts: tuple[int, int]) -> ToxicityModel:
    """Fit to all ``texts`` (words, toxic), of which ``counts`` are other and toxic ones."""
    at, seen = _sums(texts.mapInPandas(_seen, PAGES), 2)
    model = _first_model(at, seen[:, :2], counts)
    # Both labels count alike, however many texts each has.
    weight = tuple(sum(counts) / (2 * n) for n in counts)
    size = len(_layers(model))
    for turn in range(EPOCHS):
        at, sums = _sums(texts.mapInPandas(partial(_refined, model=model, weight=weight, turn=turn), PAGES), DIMENSIONS)
        change, layer = sums[:, :-1] / sums[:, -1:], at >= 2 << HASH_BITS
        order = np.argsort(at[layer])
        model = _moved(model, at[~layer], change[~layer], change[layer][order].ravel()[:size])
    return model


def _threshold(counts: pd.DataFrame) -> float:
    """Where fewest documents are judged wrongly: the middle of the best gap.

    ``counts`` has the numbers ``n`` of toxic and other documents by log-odds ``value``.
    """
    by_value = counts.pivot_table("n", "value", "toxic", "sum", fill_value=0).reindex(columns=[0, 1], fill_value=0)
    values, clean, toxic = by_value.index.to_numpy(), by_value[0].to_numpy(), by_value[1].to_numpy()
    wrong = np.r_[0, np.cumsum(toxic)] + np.r_[np.cumsum(clean[::-1])[::-1], 0]
    best = np.flatnonzero(wrong == wrong.min())
    edges = np.r_[values[0] - 1, values, values[-1] + 1]
    at = best[(edges[best + 1] - edges[best]).argmax()]
    return float((edges[at] + edges[at + 1]) / 2)


def _labelled(texts: DataFrame, labels: DataFrame, tasks: int) -> DataFrame:
    """``texts`` (id, text) joined to ``labels`` (id, toxic), in at most ``tasks`` partitions by id.

    Texts without a label are left out before any text is shuffled, but for the few that a filter of
    the labelled ids lets through, and the others are shuffled once.
    """
    hashed = F.xxhash64(F.col("id").cast(labels.schema["id"].dataType)).alias("key")
    keys = labels.select(hashed)
    known = key_filter(keys, filter_bits(keys.count() // LESS_BITS))

    @F.pandas_udf("boolean")
    def may_have_label(key: pd.Series) -> pd.Series:
        return pd.Series(passes(key.to_numpy(np.int64).view(np.uint64), known))

    # A join of two large sides may use more partitions than asked for.
    return texts.where(may_have_label(hashed)).repartition(tasks, "id").join(labels, "id").coalesce(tasks)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, language: LanguageModel | None, label_col: str = "toxic",
                       id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learn from every labelled document.

    ``labels`` has the ids and labels (1: toxic) to learn from. A quarter of the documents sets the
    thresholds. The driver gets sums whose size depends on the model alone. Without both labels all
    texts score alike, near the label there is.
    """
    labels = labels.select(F.col(id_col).alias("id"), (F.col(label_col) > 0).cast("int").alias("toxic")).dropna()
    tasks = min(MOST_TASKS, 1 + labels.count() // TASK_TEXTS)

    @F.pandas_udf("words binary, language string")
    def hashed(texts: pd.Series, kept_out: pd.Series) -> pd.DataFrame:
        spoken = pd.Series("", texts.index, dtype=object)
        if language and kept_out.any():
            spoken[kept_out] = language.predict(texts[kept_out].tolist())["lang_pred"].to_numpy()
        return pd.DataFrame({"words": [word_hashes(t).tobytes() for t in texts], "language": spoken})

    texts = _labelled(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), labels, tasks)
    texts = texts.withColumn("kept_out", F.pmod(F.xxhash64(F.col("id").cast("string")), F.lit(4)) == 3)
    texts = stored(texts.select("toxic", "kept_out", hashed("text", "kept_out").alias("x")).select("toxic", "kept_out", "x.*"), "toxicity")
    counts = {(r["kept_out"], r["toxic"]): r["count"] for r in texts.groupBy("kept_out", "toxic").count().collect()}
    if len({toxic for _, toxic in counts}) < 2:
        blank = _first_model(np.zeros(0, int), np.zeros((0, 2)), (0, 0))
        blank.out[:], blank.out_bias = 0, (3.0 if any(toxic for _, toxic in counts) else -3.0)
        return blank
    learned = kept_out = texts
    if len(counts) == 4:  # else too few to set any aside
        learned, kept_out = texts.where("not kept_out"), texts.where("kept_out")
        counts = {key: n for key, n in counts.items() if not key[0]}
    model = _train(learned.select("words", "toxic"), tuple(sum(n for (_, t), n in counts.items() if t == toxic) for toxic in (0, 1)))

    @F.pandas_udf("double")
    def log_odds(words: pd.Series) -> pd.Series:
        return pd.Series(model.log_odds([np.frombuffer(w, np.uint64) for w in words]), dtype=float)

    steps = F.round(log_odds("words") / FINE)
    found = kept_out.select("language", "toxic", steps.alias("step")).groupBy("language", "toxic", "step").count().collect()
    found = pd.DataFrame([(r[0], r[1], r[2] * FINE, r[3]) for r in found], columns=["language", "toxic", "value", "n"])
    thresholds = {"": _threshold(found)}
    for name, own in found.groupby("language"):
        if own["n"][own["toxic"] == 1].sum() >= LEAST_TOXIC and (own["toxic"] == 0).any():
            thresholds[name] = _threshold(own)
    model.thresholds, model.language = thresholds, language
    return model
