"""Groups of spelling variants: words that differ by one letter, led by their most frequent form.

Comparing all words with all others is out of the question, and so is writing out every word one
letter away from each. Letters are therefore hashed to a few symbols. Two words one edit apart
are at most one edit apart in the reduced alphabet too, where a word has few neighbours. Each word
generates the whole one-edit neighbourhood of its reduced form, meets the reduced vocabulary there,
and the pairs found are checked on the words themselves.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.common import stored
from riskfold.llm.key_filter import filter_bits, key_filter, passes

RUN = re.compile("[A-Za-zÀ-ÿ]+")
#: Symbols of the reduced alphabet.
SYMBOLS = 8
#: Different words that a task counts before it hands them on.
WORDS_AT_ONCE = 300_000
#: Neighbourhood keys that a task works on at once.
KEYS_AT_ONCE = 4_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _lower(text: str) -> str:
    """Lower-case A-Z and nothing else."""
    return text.encode("utf-8", "replace").lower().decode()


def misspelt(doc_id: str, word: str, every: int) -> str:
    """``word``, or for about one in ``every`` words of a document the word without one letter.

    A checksum of the document and the word decides, so a document always treats a word alike.
    """
    drawn = crc32(f"{doc_id}:{word}".encode())
    if drawn % every:
        return word
    at = drawn % len(word)
    return word[:at] + word[at + 1:]


def _count(batches: Iterator[pd.DataFrame], every: int, least_length: int) -> Iterator[pd.DataFrame]:
    counts: Counter[str] = Counter()

    def frame() -> pd.DataFrame:
        out = pd.DataFrame({"word": pd.Series(list(counts), dtype=object), "n": list(counts.values())})
        counts.clear()
        return out

    for docs in batches:
        for doc_id, text in docs.itertuples(index=False):
            for word, n in Counter(RUN.findall(_lower(text or ""))).items():
                if every:
                    word = misspelt(doc_id, word, every)
                if len(word) >= least_length:
                    counts[word] += n
            if len(counts) > WORDS_AT_ONCE:
                yield frame()
    yield frame()


def word_counts(docs: DataFrame, least_length: int = 6, least_count: int = 5, misspell_every: int = 0) -> DataFrame:
    """(word, n) of the words of ``docs`` (doc_id, text) with enough letters and occurrences.

    Words are runs of Latin letters. ``misspell_every`` drops a letter from about one in so many
    words first, which gives a corpus with known misspellings; 0 leaves texts as they are.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id"), "text")
    counted = texts.mapInPandas(partial(_count, every=misspell_every, least_length=least_length), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _symbols(words: list[str]) -> np.ndarray:
    """Words of one length as rows of symbols from 1 to ``SYMBOLS``."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)
    return (letters * np.uint32(0x9E3779B1) >> np.uint32(29)).astype(np.uint64) % np.uint64(SYMBOLS) + np.uint64(1)


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, _BASE)]), dtype=np.uint64)


def reduced_keys(words: list[str]) -> np.ndarray:
    """Key of each word's reduced form; words must have one length."""
    symbols = _symbols(words)
    return _mixed((symbols * _powers(symbols.shape[1] - 1)[::-1]).sum(axis=1, dtype=np.uint64))


def _mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ keys >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ keys >> np.uint64(32)


def neighbourhood(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(place of the word, key) of every reduced form at most one edit from each word's own.

    A form's key is a polynomial in its symbols, so that an edit's key follows from those of the
    parts before and after it. Words must have one length. Each form comes once.
    """
    s = _symbols(words)
    m, n = s.shape
    power = _powers(n + 1)
    zero = np.zeros((m, 1), np.uint64)
    terms = s * power[:n][::-1]
    # Keys of the first i symbols, shifted to their place in the word, and of those from i on.
    first = np.concatenate([zero, np.cumsum(terms, axis=1, dtype=np.uint64)], axis=1)
    rest = first[:, -1:] - first
    shorter = np.concatenate([zero, np.cumsum(s[:, :n - 1] * power[:n - 1][::-1], axis=1, dtype=np.uint64)], axis=1)
    every = np.ones((m, 1), bool)
    keys, used = [first[:, -1:]], [every]
    # Deleting either of two equal neighbours gives the same form.
    keys.append(shorter + rest[:, 1:])
    used.append(np.concatenate([every, s[:, 1:] != s[:, :-1]], axis=1))
    for symbol in np.arange(1, SYMBOLS + 1, dtype=np.uint64):
        keys.append(first[:, :-1] + symbol * power[:n][::-1] + rest[:, 1:])
        used.append(s != symbol)
        # So does inserting a symbol on either side of an equal one.
        keys.append(first * _BASE + symbol * power[:n + 1][::-1] + rest)
        used.append(np.concatenate([s != symbol, every], axis=1))
    used_all = np.concatenate(used, axis=1)
    return np.nonzero(used_all)[0], _mixed(np.concatenate(keys, axis=1)[used_all])


def _by_length(batches: Iterator[pd.DataFrame], most_keys: int) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for length, group in rows.groupby(rows["word"].str.len()):
            step = max(1, most_keys // (2 * SYMBOLS * (length + 1)))
            for at in range(0, len(group), step):
                yield group.iloc[at:at + step]


def _with_reduced_key(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for group in _by_length(batches, KEYS_AT_ONCE):
        yield group.assign(key=reduced_keys(group["word"].tolist()).view(np.int64))


def _with_neighbourhood(batches: Iterator[pd.DataFrame], present: np.ndarray) -> Iterator[pd.DataFrame]:
    for group in _by_length(batches, KEYS_AT_ONCE):
        place, keys = neighbourhood(group["word"].tolist())
        found = passes(keys, present)
        yield pd.DataFrame({"word": pd.Series(group["word"].to_numpy(object)[place[found]], dtype=object),
                            "key": keys[found].view(np.int64)})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, near, near_n): every pair of words of ``vocabulary`` (word, n) one edit apart, both ways round.

    Keys that no word of the vocabulary has are left out before the join by a filter of bounded size.
    """
    reduced = stored(vocabulary.mapInPandas(_with_reduced_key, "word string, n long, key long"), "spelling")
    present = key_filter(reduced, filter_bits(reduced.count()))
    edits = reduced.select("word").mapInPandas(partial(_with_neighbourhood, present=present), "word string, key long")
    others = reduced.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "key")
    return edits.join(others, "key").where(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): where following the forms ends.

    Each round doubles the steps taken. Forms grow ever more frequent, so there are no circles.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                  F.col("next").isNotNull().alias("moved")), "spelling")
        roots = moved.select("word", "root")
        if not moved.where("moved").limit(1).count():
            return roots


def spelling_groups(vocabulary: DataFrame, times: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of ``vocabulary`` (word, n).

    ``n_near`` counts the words one inserted, deleted or replaced letter away. ``form`` is the
    most frequent of them, the first in code-point order on ties, if it is at least ``times`` as
    frequent as the word; else null. ``root`` follows the forms to the last, and is the word
    itself where it has none. Words are distinct and not null; an empty vocabulary gives no rows.
    """
    words = stored(vocabulary.select("word", "n"), "spelling")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    likely = -F.col("best.rank") >= times * F.col("n")
    found = stored(words.join(best, "word", "left").select(
        "word", F.when(likely, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(likely, -F.col("best.rank")).alias("form_n")), "spelling")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
