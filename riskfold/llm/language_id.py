"""Language identification with a string kernel.

Texts are compared by a blended spectrum kernel: for each length from 1 to 4 the letter
n-grams present in both texts, over the geometric mean of the numbers present in each. Kernel
ridge regression, one language against the rest, learns in the Nyström approximation given by a
set of landmark texts. The kernel is linear in the vectors of present n-grams, so the landmarks'
weights fold into one matrix and a batch of texts is scored by one product with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.llm.common import labelled_sample, texts_of

#: Bits of the hash for n-grams of length 1, 2, 3 and 4.
GRAM_BITS = (11, 13, 14, 14)
OFFSETS = np.cumsum([0] + [1 << b for b in GRAM_BITS])
SIZE = int(OFFSETS[-1])
LANDMARKS = 300
RIDGE = 1e-2
#: How sharply a lead in the regressions becomes a score.
SHARPNESS = 12.0
UNKNOWN = "und"
#: Characters handled at once, which bounds memory for very long texts.
BLOCK = 1 << 20

_LETTERS = np.array([chr(c).isalpha() for c in range(1 << 16)])


def letter_codes(text: str | None) -> np.ndarray:
    """Lower-case letters as code points, every run of anything else as one 0; empty without letters."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    known = _LETTERS[np.minimum(codes, (1 << 16) - 1)]
    for code in np.unique(codes[codes >> 16 != 0]).tolist():
        known[codes == code] = chr(code).isalpha()
    if not known.any():
        return codes[:0]
    kept = known.copy()
    kept[1:] |= known[:-1]
    return np.where(known, codes, 0)[kept]


def present_grams(text: str | None) -> np.ndarray:
    """Which hashed letter n-grams a whole text has, as booleans; all false without a letter."""
    present = np.zeros(SIZE, bool)
    codes = letter_codes(text)
    if not len(codes):
        return present
    codes = np.concatenate([[0], codes, [0]]).astype(np.uint32)
    for at in range(0, len(codes), BLOCK):
        part = codes[at:at + BLOCK + 3]
        hashed = np.zeros(len(part), np.uint32)
        for n, bits in enumerate(GRAM_BITS):
            hashed = hashed[:len(part) - n] * np.uint32(0x01000193) + part[n:] + np.uint32(1)
            present[OFFSETS[n] + ((hashed * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits))] = True
    return present


def kernel_vectors(present: np.ndarray) -> np.ndarray:
    """Presence rows scaled so that their inner products are kernel values between 0 and 1."""
    scaled = present.astype(np.float32)
    for a, b in zip(OFFSETS, OFFSETS[1:]):
        scaled[:, a:b] /= np.sqrt(np.maximum(scaled[:, a:b].sum(axis=1, keepdims=True), 1) * len(GRAM_BITS))
    return scaled


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # n-gram x language
    bias: np.ndarray

    def scores(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Best language's number (-1: no letter) and score of each text."""
        best, score = np.full(len(texts), -1), np.zeros(len(texts))
        for at in range(0, len(texts), 64):
            present = np.stack([present_grams(t) for t in texts[at:at + 64]])
            some = present.any(axis=1)
            values = (kernel_vectors(present) @ self.weights + self.bias) * SHARPNESS
            odds = np.exp(values - values.max(axis=1, keepdims=True))
            best[at:at + 64] = np.where(some, values.argmax(axis=1), -1)
            score[at:at + 64] = np.where(some, 1 / odds.sum(axis=1), 0.0)
        return best, score

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        best, score = self.scores(texts)
        names = np.array([*self.languages, UNKNOWN], object)
        return pd.DataFrame({"lang_pred": names[best], "score": score})

    def column(self, text: Column) -> Column:
        """(lang_pred, score) of a text column; ``und`` and 0 if a text is null or has no letter."""
        model = self

        @F.pandas_udf("lang_pred string, score double")
        def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                yield model.predict(texts.tolist())
        return predicted(text)


def fit_kernel(present: np.ndarray, labels: np.ndarray) -> LanguageModel:
    """Fit to presence rows and their labels; the first rows of each label serve as landmarks."""
    languages = sorted(set(labels.tolist()))
    place = pd.Series(labels).groupby(labels).cumcount().to_numpy()
    marks = kernel_vectors(present[np.argsort(place, kind="stable")[:LANDMARKS]])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    good = values > 1e-6 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])
    # Blocks keep the wide float rows small.
    nystrom = np.concatenate([kernel_vectors(present[i:i + 256]) @ marks.T @ root for i in range(0, len(present), 256)])
    wanted = (labels[:, None] == np.array(languages, object)).astype(np.float64)
    # Languages count alike, however many texts each has.
    weight = 1 / wanted.sum(axis=0)[wanted.argmax(axis=1)]
    weight *= len(labels) / weight.sum()
    centre, bias = np.average(nystrom, axis=0, weights=weight), np.average(wanted, axis=0, weights=weight)
    x = nystrom - centre
    fitted = np.linalg.solve((x * weight[:, None]).T @ x + RIDGE * np.eye(x.shape[1]), (x * weight[:, None]).T @ (wanted - bias))
    return LanguageModel(languages, (marks.T @ (root @ fitted)).astype(np.float32), (bias - centre @ fitted).astype(np.float32))


def fit_language_model(docs: DataFrame, most: int = 3000, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> LanguageModel | None:
    """Learn from at most ``most`` documents with a text and a language, spread over the languages.

    Their n-grams are found on the executors; 6 KB of each reach the driver. None if there is no
    such document with a letter.
    """
    sample = labelled_sample(docs.where(F.col(text_col).isNotNull()), id_col, lang_col, most)

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([np.packbits(present_grams(t)).tobytes() for t in texts])

    rows = texts_of(docs, sample, id_col, text_col).select("sample_id", "label", packed("text").alias("grams")).collect()
    rows = sorted((r for r in rows if any(r["grams"])), key=lambda r: (str(r["sample_id"]), r["grams"]))
    if not rows:
        return None
    bits = np.frombuffer(b"".join(r["grams"] for r in rows), np.uint8).reshape(len(rows), -1)
    return fit_kernel(np.unpackbits(bits, axis=1, count=SIZE).view(bool), np.array([r["label"] for r in rows], object))


def identify(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with a ``language`` struct (lang_pred, score); every other column stays.

    Without a model (nothing to learn from) all texts are ``und``.
    """
    nothing = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return docs.withColumn("language", model.column(F.col(text_col)) if model else nothing)
