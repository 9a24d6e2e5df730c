"""I-Match document fingerprints with randomised lexicons.

A text is known by its terms of middling rarity: those in a band of inverse document frequency
keep neither the words of every text nor chance ones. Several random subsets of that lexicon
each give one part of the fingerprint, a hash of the text's sorted distinct terms in the subset.
An edit changes only the parts whose subset holds a changed term.

How many terms a subset should keep depends on the text's length, so subsets come in levels:
each level keeps half the terms of the one before, and a fingerprint has the three levels at which
its text's subsets hold about one term. Two texts are compared at a level both have, which makes the
share of equal parts follow the share of common terms, for short and long texts alike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.common import key_bounds, range_of, stored

#: Terms in at most this share of the distinct texts are in the lexicon, and in at least that one.
#: A share bounds the lexicon: it holds at most (mean distinct terms of a text) / LEAST_SHARE terms.
MOST_SHARE, LEAST_SHARE = 0.1, 0.0005
SUBSETS, LEVELS = 32, 3
#: A text counts by its lexicon terms alone if they are at least this share of its terms, and by
#: all of its terms if they are at most that one.
ENOUGH_KNOWN, FEW_KNOWN = 0.5, 0.25
#: Places that text hashes are dealt to when repeated texts are looked up; bounds what is broadcast.
PLACES = 1 << 21
#: Characters that separate terms, besides white space.
_BREAKS = bytes.maketrans(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", b" " * 32)


def term_hashes(text: str | None) -> np.ndarray:
    """Sorted hashes of a whole text's distinct terms; A-Z count as lower case."""
    terms = set((text or "").encode("utf-8", "replace").lower().translate(_BREAKS).split())
    return np.sort(np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64, len(terms)))


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number of texts with each term, summed over blocks of texts before they are shuffled."""
    for texts in batches:
        for at in range(0, len(texts), 5000):
            every = np.concatenate([term_hashes(t) for t in texts["text"].iloc[at:at + 5000]])
            terms, n = np.unique(every, return_counts=True)
            yield pd.DataFrame({"term": terms.view(np.int64), "n": n})


def distinct_texts(docs: DataFrame, text_col: str = "text") -> tuple[DataFrame, int]:
    """Each different text once, and their number; null counts as empty.

    Only texts that may be repeated are shuffled: those whose hash shares its place with a repeated one's.
    """
    texts = docs.select(F.coalesce(text_col, F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    groups = stored(texts.groupBy("hash").agg(F.count("*").alias("n")), "imatch")
    place = F.pmod("hash", F.lit(PLACES)).alias("place")
    repeated = F.broadcast(groups.where("n > 1").select(place).distinct())
    placed = texts.select("text", place)
    once = placed.join(repeated, "place", "left_anti").select("text")
    return once.unionAll(placed.join(repeated, "place", "left_semi").select("text").distinct()), groups.count()


def lexicon(docs: DataFrame, text_col: str = "text", least_share: float = LEAST_SHARE,
            most_share: float = MOST_SHARE) -> np.ndarray:
    """Sorted hashes of the terms within the band, counted over all distinct texts.

    Copies count once, so a text doesn't lose its terms by being copied often. The lexicon's size is bounded whatever the number of documents; see LEAST_SHARE.
    """
    texts, total = distinct_texts(docs, text_col)
    counts = texts.mapInPandas(_count_terms, "term long, n long")
    share = F.sum("n") / max(total, 1)
    kept = counts.groupBy("term").agg(share.alias("share")).where(F.col("share").between(least_share, most_share))
    return np.sort(kept.select("term").toPandas()["term"].to_numpy(np.int64).view(np.uint64))


_SALTS = np.array([xxhash.xxh3_64_intdigest(str(i)) | 1 for i in range(SUBSETS)], np.uint64)


def fingerprint(terms: np.ndarray, known: np.ndarray) -> str:
    """Fingerprint of a text's term hashes, given the lexicon's: its first level, then a byte a part.

    The fewer of a text's terms are in the lexicon, the more of its others count too, up to all of
    them. They join in the order of their hashes, so an edit that brings in or removes some lexicon
    terms changes the choice only a little. An empty subset is 0.
    """
    if len(known) and len(terms):
        inside = known[np.minimum(np.searchsorted(known, terms), len(known) - 1)] == terms
        others = np.clip((ENOUGH_KNOWN - inside.mean()) / (ENOUGH_KNOWN - FEW_KNOWN), 0, 1)
        terms = terms[inside | (terms >> np.uint64(32) < others * 2.0**32)]
    first = max(0, len(terms).bit_length() - 2)
    # Each subset draws a number for every term; level i keeps the terms whose number ends in i zero bits.
    drawn = terms[:, None] * _SALTS
    drawn ^= drawn >> np.uint64(32)
    term, subset = np.nonzero(drawn & np.uint64((1 << first) - 1) == 0)
    drawn = drawn[term, subset]
    parts = np.zeros((LEVELS, SUBSETS), np.uint64)
    for level in range(LEVELS):
        kept = drawn & np.uint64((1 << first + level) - 1) == 0
        # Terms are sorted, so chaining their hashes in this order hashes the sorted list.
        for s, h in zip(subset[kept].tolist(), (terms[term[kept]] >> np.uint64(16)).tolist()):
            parts[level, s] = (int(parts[level, s]) * 0x100000001B3 + h) % (1 << 61) or 1
    codes = np.where(parts > 0, parts % np.uint64(255) + np.uint64(1), 0).astype(np.uint8)
    return f"{first:02x}{codes.tobytes().hex()}"


def likeness(a: str, b: str) -> float:
    """Share of equal parts, from 0 to 1, at the level that suits both texts.

    Equal fingerprints give 1. Without a common level one text has over four times the terms of
    the other, which gives 0.
    """
    if a == b:
        return 1.0
    (first_a, *parts_a), (first_b, *parts_b) = bytes.fromhex(a), bytes.fromhex(b)
    found = 0.0
    for level in range(max(first_a, first_b), min(first_a, first_b) + LEVELS):
        x, y = (np.array(p[(level - f) * SUBSETS:(level - f + 1) * SUBSETS])
                for p, f in ((parts_a, first_a), (parts_b, first_b)))
        held = (x > 0) | (y > 0)
        if level > max(first_a, first_b) and 2 * held.sum() < SUBSETS:
            break
        found = float((x == y)[held].mean()) if held.any() else 0.0
    return found


def with_fingerprints(docs: DataFrame, known: np.ndarray, text_col: str = "text") -> DataFrame:
    """``docs`` with a ``fingerprint``; equal texts have equal ones, null counts as empty."""
    @F.pandas_udf("string")
    def made(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(term_hashes(t), known) for t in texts], dtype=object)
    return docs.withColumn("fingerprint", made(F.col(text_col)))


def with_next(docs: DataFrame, compare: Callable[[int | None, str, str], tuple], schema: str,
              shards: int | None = None) -> DataFrame:
    """Apply ``compare(doc_id, text, next_text)`` to each row of ``docs`` (doc_id, text).

    The next text is that of the next larger doc_id, and after the last that of the first. Rows
    are range-partitioned by id and sorted. Where a range begins, its first document is also sent
    to the range before, so no task needs more than its own rows. Null ids come first; of rows
    with equal ids each is followed by the next in the order of their texts.
    """
    shards = shards or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    bounds = key_bounds(keys, "doc_id", shards)
    nulls, least = keys.select(F.max(F.col("doc_id").isNull()), F.min("doc_id")).first()
    least = None if nulls else least
    bounds = [b for b in bounds if b != least]
    own = range_of(F.col("doc_id"), bounds)
    starts = F.get(F.lit(bounds), own - 1) == F.col("doc_id") if bounds else F.lit(False)
    guest = F.when(F.col("doc_id").eqNullSafe(F.lit(least)), F.lit(len(bounds))).when(starts, own - 1)
    placed = keys.select("*", F.explode(F.array(F.struct(own.alias("shard"), F.lit(False).alias("guest")),
                                                F.struct(guest.alias("shard"), F.lit(True).alias("guest")))).alias("at"))
    placed = (placed.where("at.shard is not null").select("doc_id", "text", "at.shard", "at.guest")
              .repartitionById(len(bounds) + 1, F.col("shard")).sortWithinPartitions("guest", "doc_id", "text"))

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for rows in batches:
            made = []
            for doc_id, text, is_guest in rows[["doc_id", "text", "guest"]].itertuples(index=False):
                if last is not None and not last[2]:
                    made.append(compare(*last[:2], text))
                last = (None if pd.isna(doc_id) else int(doc_id), text, is_guest)
            if made:
                frame = pd.DataFrame(made, columns=[c.split()[0] for c in schema.split(", ")])
                yield frame.astype({"doc_id": "Int64"})

    return placed.mapInPandas(walk, schema)


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter of characters replaced by as many from the start of another."""
    n = len(text) // 4
    return text[:len(text) - n] + following[:n]


def edit_resistance(docs: DataFrame, known: np.ndarray, shards: int | None = None) -> DataFrame:
    """How well fingerprints recognise a text of which a quarter was replaced.

    For each row of ``docs`` (doc_id, text): the fingerprints of its text and of ``edited``
    with the next document's, their likeness, and the likeness to the next document itself.
    """
    recent: dict[str, str] = {}  # a text's fingerprint serves as its own and as the next one's

    def known_by(text: str) -> str:
        if text not in recent:
            if len(recent) == 3:
                recent.pop(next(iter(recent)))
            recent[text] = fingerprint(term_hashes(text), known)
        return recent[text]

    def compare(doc_id: int | None, text: str, following: str) -> tuple:
        changed = edited(text, following)
        own, other = known_by(text), known_by(changed)
        return (doc_id, len(text), sha256(changed.encode("utf-8", "replace")).hexdigest(), own, other,
                likeness(own, other), likeness(own, known_by(following)))

    return with_next(docs, compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                    "edited_fingerprint string, near_edited double, near_next double", shards)
