"""SimHash near-duplicates found with covering locality-sensitive hashing.

A fingerprint's bit is set if it is set in over half of the hashes of the text's word
shingles. Fingerprints within ``radius`` differing bits are linked. The candidate tables
are a covering family of bit masks (Pagh, "Locality-sensitive hashing without false
negatives"): bit i is given a non-zero vector of radius + 1 bits, and table v keeps the bits
whose vector has an even product with v. For any ``radius`` differing bits some v is
orthogonal to all of their vectors, so that table keeps none of them and the two
fingerprints collide there: no link is missed.

Equal fingerprints are merged first, so groups of exact copies cost one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.llm.common import stored

BITS = 64
#: Shingles whose bits are counted at once, which bounds memory for very long texts.
SHINGLE_BLOCK = 1 << 16
#: Larger buckets are split by further masks before fingerprints are compared.
COMPARED_AT_ONCE = 512


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text: XXH64 (seed 42) of its lower-cased (A-Z) word shingles, repeats counted."""
    # On bytes, lower() changes A-Z only and split() splits at the six ASCII white-space characters.
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    rows = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, rows, repeat(42)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), SHINGLE_BLOCK):
        bits = np.unpackbits(hashes[at:at + SHINGLE_BLOCK].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint_column(text: Column, shingle: int) -> Column:
    """``fingerprint`` of a text column as a signed 64-bit integer."""
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.fromiter((fingerprint(t, shingle) for t in texts), np.uint64, len(texts)).view(np.int64))
    return hashed(text)


def covering_masks(bits: list[int], radius: int) -> list[int]:
    """Masks over the given bit positions such that any ``radius`` of them lie outside some mask."""
    vectors = (1 << (radius + 1)) - 1
    return [sum(1 << b for i, b in enumerate(bits) if bin((i % vectors + 1) & v).count("1") % 2)
            for v in range(1, vectors + 1)]


def _links(values: np.ndarray, radius: int, bits: list[int]) -> list[tuple[int, int]]:
    """Links that join all of ``values`` (distinct, uint64) which are within ``radius`` of each other.

    ``bits`` are the positions in which the values may differ. Few values are compared in
    one matrix. Many are split by covering masks over those positions until they are few,
    or until so few positions are left that all values they can form are few.
    """
    if len(values) <= COMPARED_AT_ONCE or len(bits) <= radius + 1:
        a, b = np.nonzero(np.triu(np.bitwise_count(values[:, None] ^ values) <= radius, 1))
        return list(zip(values[a].tolist(), values[b].tolist()))
    found = set()
    for mask in covering_masks(bits, radius):
        keys = values & np.uint64(mask)
        order = np.argsort(keys, kind="stable")
        cuts = np.flatnonzero(np.diff(keys[order])) + 1
        left = [b for b in bits if not mask >> b & 1]
        for part in np.split(values[order], cuts):
            if len(part) > 1:
                found.update(_links(part, radius, left))
    return list(found)


def _bucket_links(batches: Iterator[pd.DataFrame], masks: list[int], radius: int) -> Iterator[pd.DataFrame]:
    """Links within buckets; rows come sorted by table and key, and a bucket may span batches."""
    rest = None
    outside = [[b for b in range(BITS) if not m >> b & 1] for m in masks]

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        table, key, value = (rows[c].to_numpy() for c in ("table", "key", "value"))
        cuts = np.flatnonzero((np.diff(table) != 0) | (np.diff(key) != 0)) + 1
        starts, ends = np.r_[0, cuts], np.r_[cuts, len(rows)]
        found = []
        for s, e in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
            found += _links(value[s:e].view(np.uint64), radius, outside[table[s]])
        pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
        return pd.DataFrame({"a": pairs.min(axis=1, initial=2**63 - 1), "b": pairs.max(axis=1, initial=-2**63)})

    for rows in batches:
        rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
        if len(rows):
            last = (rows["table"] == rows["table"].iloc[-1]) & (rows["key"] == rows["key"].iloc[-1])
            rest = rows[last]
            yield linked(rows[~last])
    if rest is not None:
        yield linked(rest)


def fingerprint_links(values: DataFrame, radius: int) -> DataFrame:
    """Pairs (a, b) of the distinct fingerprints in column ``value`` that are within ``radius``."""
    masks = covering_masks(list(range(BITS)), radius)
    signed = [int(np.uint64(m).astype(np.int64)) for m in masks]
    keys = F.posexplode(F.array(*[F.col("value").bitwiseAND(F.lit(m)) for m in signed])).alias("table", "key")
    buckets = values.select("value", keys).repartition("table", "key").sortWithinPartitions("table", "key")
    return buckets.mapInPandas(partial(_bucket_links, masks=masks, radius=radius), "a long, b long").distinct()


def components(links: DataFrame) -> DataFrame:
    """(value, root) for every value that has a link; ``root`` is the smallest value it reaches.

    Large-star and small-star steps (Kiveris et al.) alternate until nothing changes. Each
    keeps at most one row per link and is written to the shared folder. The number of steps
    grows with the logarithm of the longest chain. Minima combine before the shuffle.
    """
    def star(edges: DataFrame, large: bool) -> DataFrame:
        both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a")).toDF("a", "b"))
        near = both if large else both.where("b < a")
        least = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        told = near.where("b > a") if large else near.union(near.select("a", F.col("a").alias("b")).distinct())
        return (told.join(least, "a").select(F.col("b").alias("x"), F.col("least").alias("y")).where("x <> y")
                .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())

    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()

    edges = stored(links.select("a", "b"), "links")
    before = state(edges)
    while before[0]:
        edges = stored(star(star(edges, large=True), large=False), "links")
        after = state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("value"), F.col("a").alias("root"))
    return roots.union(edges.select(F.col("a").alias("value"), F.col("a").alias("root")).distinct())


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(doc_id, value, group_value, component_id) for every row of ``docs``.

    ``value`` is the fingerprint as a signed integer, ``component_id`` the smallest id that
    is reachable over links (null if all ids of the group are null) and ``group_value`` the
    group's own key. Null and empty texts have fingerprint 0 and link like any other. Repeated
    rows and ids stay as they are; other columns are not read.
    """
    hashed = stored(docs.select(F.col(id_col).alias("doc_id"), fingerprint_column(F.col(text_col), shingle).alias("value")),
                    "fingerprints")
    values = stored(hashed.groupBy("value").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    roots = stored(components(fingerprint_links(values.select("value"), radius)), "fingerprints")
    rooted = values.join(roots, "value", "left").select(
        "value", "first_id", F.coalesce("root", "value").alias("group_value"))
    smallest = rooted.groupBy("group_value").agg(F.min("first_id").alias("component_id"))
    groups = stored(rooted.join(smallest, "group_value").select("value", "group_value", "component_id"), "fingerprints")
    return hashed.join(groups, "value").select("doc_id", "value", "group_value", "component_id")


def one_per_group(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """The row with the smallest ``doc_id`` of each group of near-duplicates; all columns stay.

    Of repeated rows with that id one stays, and one of a group whose ids are all null.
    """
    groups = stored(near_duplicates(docs, shingle, radius), "fingerprints")
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = stored(first.groupBy("group_value").agg(F.first("component_id").alias("kept_id"),
                                                    F.count("*").alias("rows")), "fingerprints")
    # Null ids can't be joined on, so ids are compared as text that also names null.
    name = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("null"))
    named = docs.withColumn("_kept", name("doc_id"))
    single = named.join(kept.where("rows = 1").select(name("kept_id").alias("_kept")), "_kept", "left_semi")
    if not kept.where("rows > 1").count():
        return single.select(docs.columns)
    again = named.join(kept.where("rows > 1").select(name("kept_id").alias("_kept")).distinct(), "_kept", "left_semi")
    again = again.withColumn("_value", fingerprint_column(F.col("text"), shingle))
    again = (again.join(groups.select(F.col("value").alias("_value"), "group_value").distinct(), "_value")
             .dropDuplicates(["_kept", "group_value"]))
    return single.select(docs.columns).union(again.select(docs.columns))
