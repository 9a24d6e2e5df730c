"""Phrases whose words occur together more often than apart, mined by Toivonen's method.

A phrase can be frequent only if its parts are. A sample of the documents proposes phrases, with a
lower limit than the real one. A full pass then counts the proposed phrases and their negative
border: phrases that weren't proposed though both their parts, without the last and without the
first word, were. If none of the border is frequent, nothing was missed. Otherwise all phrases that
contain a frequent one of the border may be frequent too. Every frequent phrase that was missed
contains such a one, its smallest missed part, so counting them closes the search. The sample thus
decides how much is counted, never the result.

The full pass counts by a 64-bit key of a phrase's words. Phrases that share a key can only look more
frequent than they are. A last pass, which is the expansion too, spells out only what may be frequent
and counts it by its words. Sets of keys reach the tasks as filters of bounded size, which may add
phrases to count but leave none out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfold.llm.common import stored
from riskfold.llm.key_filter import filter_bits, key_filter, passes

#: One document in so many is in the sample.
SAMPLE_EVERY = 8
#: The sample proposes phrases with this share of the count that a barely frequent one has there.
CAUTION = 0.25
#: Characters of text that a task works on at once.
TEXT_AT_ONCE = 1_000_000
#: Keys that a task gathers before it hands on their counts.
KEYS_AT_ONCE = 2_000_000
#: Different phrases that a task counts before it hands them on.
PHRASES_AT_ONCE = 200_000
#: Characters of text for each bucket of keys that one task merges at a time.
BUCKET_TEXT = 5_000_000
#: Ends of pieces become line feeds, A-Z lower case.
_BYTES = bytes(10 if b in b".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
_BASE = np.uint64(0x9E3779B97F4A7C15)

#: All keys of one bucket and their counts.
BLOCKS = "bucket int, keys binary, counts binary"
#: Phrases of one bucket, language and length, a line each, and their counts.
SPELT = "bucket int, lang string, words int, phrases string, counts binary"
PHRASES = "lang string, words int, phrase string, n long"


class _Words:
    """The words of many texts of one language, and keys of the phrases that start at each."""

    def __init__(self, lang: str, texts: list[str]) -> None:
        pieces = [p.split() for p in "\n".join(texts).encode("utf-8", "replace").translate(_BYTES).split(b"\n")]
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        words = np.empty(int(lengths.sum()), object)
        words[:] = list(chain.from_iterable(pieces))
        self.codes, self.distinct = pd.factorize(words)
        self.left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(words))  # words to the end of the piece
        hashes = np.fromiter((xxhash.xxh3_64_intdigest(w, seed=1) for w in self.distinct), np.uint64, len(self.distinct))
        self.hashes = hashes[self.codes]
        self.salt = np.uint64(xxhash.xxh3_64_intdigest(lang, seed=2))

    def keys(self, most_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For phrases of 1, 2, ... words: the place of each phrase's first word, and its key."""
        at, key = np.arange(len(self.codes)), np.full(len(self.codes), self.salt)
        for n in range(1, most_words + 1):
            fits = self.left[at] >= n
            at = at[fits]
            key = key[fits] * _BASE + self.hashes[at + n - 1]
            yield at, key ^ key >> np.uint64(29)

    def phrase(self, at: int, words: int) -> str:
        return b" ".join(self.distinct[self.codes[at:at + words]]).decode()


def _by_language(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, _Words]]:
    """Texts of one language at a time, so many that memory stays bounded."""
    waiting: dict[str, list[str]] = {}
    size = 0
    for docs in batches:
        for lang, text in docs.itertuples(index=False):
            waiting.setdefault(lang, []).append(text)
            size += len(text)
            if size > TEXT_AT_ONCE:
                for one, texts in waiting.items():
                    yield one, _Words(one, texts)
                waiting, size = {}, 0
    for one, texts in waiting.items():
        yield one, _Words(one, texts)


def _blocks(keys: list[np.ndarray], counts: list[np.ndarray], buckets: int) -> pd.DataFrame:
    """Counts by key as one row a bucket. A bucket holds the keys that start with its number.

    Of each key the next 32 bits are kept: the less room it takes, and keys that then meet can
    only count for more.
    """
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    keys, counts = keys[first], np.add.reduceat(counts, first).astype(np.uint32)
    depth = np.uint64(64 - buckets)
    bounds = np.searchsorted(keys >> depth, np.arange((1 << buckets) + 1, dtype=np.uint64))
    rest = (keys >> depth - np.uint64(32)).astype(np.uint32)
    held = np.nonzero(np.diff(bounds))[0]
    cut = [slice(bounds[i], bounds[i + 1]) for i in held]
    return pd.DataFrame({"bucket": held, "keys": [rest[c].tobytes() for c in cut], "counts": [counts[c].tobytes() for c in cut]})


def _gathered(found: Iterator[tuple[np.ndarray, np.ndarray]], buckets: int) -> Iterator[pd.DataFrame]:
    """Blocks of the keys and counts found in many texts. The fuller blocks are, the fewer there are."""
    keys, counts, held = [], [], 0
    for some, n in found:
        keys.append(some)
        counts.append(n)
        held += len(some)
        if held > KEYS_AT_ONCE:
            yield _blocks(keys, counts, buckets)
            keys, counts, held = [], [], 0
    if held:
        yield _blocks(keys, counts, buckets)


class _Tally:
    """A task's counts of phrases by their words, each phrase being spelt out once."""

    def __init__(self) -> None:
        self.counts: dict[tuple[str, int, int], int] = {}
        self.spelt: dict[tuple[str, int, int], str] = {}

    def add(self, lang: str, text: _Words, words: int, at: np.ndarray, keys: np.ndarray) -> None:
        """Count the phrases of ``words`` words that start at some places."""
        found, first, counts = np.unique(keys, return_index=True, return_counts=True)
        for key, place, n in zip(found.tolist(), at[first].tolist(), counts.tolist()):
            phrase = lang, words, key
            if phrase in self.counts:
                self.counts[phrase] += n
            else:
                self.counts[phrase] = n
                self.spelt[phrase] = text.phrase(place, words)

    def blocks(self, buckets: int) -> pd.DataFrame:
        """What was counted since the last call, as one row a bucket, language and length."""
        held: dict[tuple[int, str, int], tuple[list[str], list[int]]] = {}
        for phrase, n in self.counts.items():
            lang, words, key = phrase
            spelt, counts = held.setdefault((key >> 64 - buckets, lang, words), ([], []))
            spelt.append(self.spelt[phrase])
            counts.append(n)
        self.__init__()
        return pd.DataFrame([(*at, "\n".join(spelt), np.array(counts, np.int64).tobytes()) for at, (spelt, counts) in held.items()],
                            columns=["bucket", "lang", "words", "phrases", "counts"])


def _sampled(batches: Iterator[pd.DataFrame], most_words: int, buckets: int) -> Iterator[pd.DataFrame]:
    """Counts of all phrases by key."""
    return _gathered((np.unique(keys, return_counts=True) for _, text in _by_language(batches)
                      for _, keys in text.keys(most_words)), buckets)


def _counted(batches: Iterator[pd.DataFrame], most_words: int, buckets: int, proposed: np.ndarray) -> Iterator[pd.DataFrame]:
    """Counts of the proposed phrases and of their border by key."""
    def found() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _, text in _by_language(batches):
            parts = np.ones(len(text.codes) + 1, bool)
            for n, (at, keys) in enumerate(text.keys(most_words), 1):
                known = passes(keys, proposed)
                yield np.unique(keys[known | parts[at] & parts[at + (n > 1)]], return_counts=True)
                parts = np.zeros(len(text.codes) + 1, bool)
                parts[at[known]] = True
    return _gathered(found(), buckets)


def _spelt(batches: Iterator[pd.DataFrame], most_words: int, buckets: int, proposed: np.ndarray, often: np.ndarray) -> Iterator[pd.DataFrame]:
    """Counts by their words of the phrases that may be frequent.

    These are the phrases whose key is, and those that contain a frequent one of the border. Each
    language's words are counted too, as phrases of no word.
    """
    tally = _Tally()
    for lang, text in _by_language(batches):
        tally.add(lang, text, 0, np.zeros(len(text.codes), int), np.zeros(len(text.codes), int))
        # By a phrase's first word: whether it contains a missed one, and whether it can be frequent.
        contains, possible = np.zeros(len(text.codes) + 1, bool), np.ones(len(text.codes) + 1, bool)
        for n, (at, keys) in enumerate(text.keys(most_words), 1):
            known, frequent, more = passes(keys, proposed), passes(keys, often), n > 1
            has_missed = frequent & ~known | contains[at] | contains[at + more]
            can_be = (frequent | has_missed & ~known) & possible[at] & possible[at + more]
            tally.add(lang, text, n, at[can_be], keys[can_be])
            contains, possible = np.zeros((2, len(text.codes) + 1), bool)
            contains[at], possible[at] = has_missed, can_be
        if len(tally.counts) > PHRASES_AT_ONCE:
            yield tally.blocks(buckets)
    yield tally.blocks(buckets)


def _totals(blocks: pd.DataFrame, least_count: int) -> pd.DataFrame:
    """The frequent phrases of one bucket, and the languages' numbers of words."""
    phrases, counts = blocks["phrases"].str.split("\n"), [np.frombuffer(c, np.int64) for c in blocks["counts"]]
    each = phrases.str.len()
    found = pd.DataFrame({"lang": blocks["lang"].repeat(each).array, "words": blocks["words"].repeat(each).array,
                          "phrase": list(chain.from_iterable(phrases)), "n": np.concatenate(counts)})
    found = found.groupby(["lang", "words", "phrase"], as_index=False, sort=False)["n"].sum()
    return found[(found["n"] >= least_count) | (found["words"] == 0)]


def _merged(batches: Iterator[pd.DataFrame], buckets: int, least_count: int) -> Iterator[pd.DataFrame]:
    """Keys with ``least_count`` occurrences, from blocks in the order of their buckets."""
    def frequent(bucket: int, blocks: list[tuple[bytes, bytes]]) -> pd.DataFrame:
        keys, counts = (np.concatenate([np.frombuffer(b[i], np.uint32) for b in blocks]) for i in (0, 1))
        keys, place = np.unique(keys, return_inverse=True)
        often = keys[np.bincount(place, counts) >= least_count].astype(np.uint64)
        depth = np.uint64(64 - buckets)
        return pd.DataFrame({"key": (np.uint64(bucket) << depth | often << depth - np.uint64(32)).view(np.int64)})

    at, blocks = -1, []
    for rows in batches:
        for bucket, *block in rows.itertuples(index=False):
            if bucket != at and blocks:
                yield frequent(at, blocks)
                blocks = []
            at = bucket
            blocks.append(block)
    if blocks:
        yield frequent(at, blocks)


def _often(blocks: DataFrame, buckets: int, least_count: int) -> np.ndarray:
    """A filter of the keys in ``blocks`` with ``least_count`` occurrences."""
    merge = partial(_merged, buckets=buckets, least_count=least_count)
    keys = stored(blocks.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(merge, "key long"), "phrases")
    return key_filter(keys, filter_bits(keys.count()))


def frequent_phrases(docs: DataFrame, least_count: int = 100, most_words: int = 5, sample_every: int = SAMPLE_EVERY) -> DataFrame:
    """(lang, words, phrase, n) of every phrase of up to ``most_words`` words with ``least_count`` occurrences.

    ``docs`` has doc_id, text and lang. Phrases don't cross punctuation or line ends; overlapping
    occurrences all count. The row of a language with no phrase words has its number of words.
    """
    texts = docs.where("text is not null").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text", "doc_id")
    drawn = F.pmod(F.xxhash64(F.lit("phrases"), F.col("doc_id").cast("string")), F.lit(sample_every)) == 0
    limit = max(2, round(CAUTION * least_count / sample_every))
    characters = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = max(4, (characters // BUCKET_TEXT).bit_length())
    sample = texts.where(drawn).select("lang", "text").mapInPandas(
        partial(_sampled, most_words=most_words, buckets=buckets), BLOCKS)
    proposed = _often(sample, buckets, limit)
    texts = texts.select("lang", "text")
    often = _often(texts.mapInPandas(partial(_counted, most_words=most_words, buckets=buckets, proposed=proposed), BLOCKS),
                   buckets, least_count)
    spelt = texts.mapInPandas(partial(_spelt, most_words=most_words, buckets=buckets, proposed=proposed, often=often), SPELT)

    def totals(blocks: pd.DataFrame) -> pd.DataFrame:
        return _totals(blocks, least_count)

    return spelt.groupBy("bucket").applyInPandas(totals, PHRASES)


def _exact(column: str) -> Column:
    """Counts as decimals of 19 digits; the product of two fits Spark's 38."""
    return F.col(column).cast("decimal(19,0)")


def collocations(frequent: DataFrame, top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score) of each language's ``top`` phrases of two words or more.

    ``frequent`` is a result of ``frequent_phrases``. ``a`` counts the phrase and ``n`` the
    language's words. A phrase is cut in two where ``score``, a thousand times a * n / (l * r), is
    lowest, ``l`` and ``r`` being the counts of its parts; the first such cut counts. Phrases are left
    out if a longer one that contains them is as frequent. Ties go to the more frequent phrase, then to
    the first in byte order. Without a frequent phrase there are no rows.
    """
    frequent = stored(frequent, "phrases")
    totals = frequent.where("words = 0").select("lang", F.col("n").alias("total"))
    phrases = frequent.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    word = F.split("phrase", " ")
    inner = phrases.where("words > 2").select("lang", "a", "words", word.alias("w"))
    inner = inner.select("lang", "a", "w", "words", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
    inner = inner.select("lang", "a", "w", "size", F.explode(F.sequence(F.lit(1), F.size("w") - F.col("size") + 1)).alias("at"))
    inner = inner.select("lang", "a", F.array_join(F.slice("w", F.col("at"), F.col("size")), " ").alias("phrase")).distinct()
    # A contained phrase is never less frequent, so "as frequent" is an equal count.
    kept = phrases.join(inner, ["lang", "phrase", "a"], "left_anti")
    cuts = kept.select("*", word.alias("w"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice("w", F.lit(1), F.col("k")), " ").alias("head"),
                       F.array_join(F.slice("w", F.col("k") + 1, F.size("w")), " ").alias("tail"))
    for part, count in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(frequent.where("words > 0").select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    cuts = cuts.join(totals, "lang")
    cuts = cuts.withColumns({"up": (1000 * F.col("a")).cast("decimal(19,0)") * _exact("total"), "down": _exact("l") * _exact("r")})
    cuts = cuts.withColumn("score", F.expr("up div down"))
    best = cuts.groupBy("lang", "phrase", "a", "total").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r",
                         F.col("total").alias("n"), "cut.score")
