"""Helpers shared by the document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.session import run_folder

#: Words are runs of anything but the six ASCII white-space characters.
SPACES = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The copy cuts the lineage: a lost executor re-reads it instead of replaying
    what came before, and later passes over it cost one small scan.
    """
    path = f"{run_folder(df.sparkSession, purpose)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def id_remainder(doc_id: Column, parts: int) -> Column:
    """A document's part for held-out tests: CRC-32 of its id as text, modulo ``parts``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def labelled_sample(labelled: DataFrame, id_col: str, label_col: str, most: int) -> DataFrame:
    """At most ``most`` (doc_id, label) rows, as evenly spread over the labels as they allow.

    Rows are ordered by a hash of their id, so the choice is the same at every run.
    Null ids and labels are left out. Only ids and labels are read here.
    """
    rows = labelled.select(F.col(id_col).alias("sample_id"), F.col(label_col).alias("label"),
                           F.xxhash64(F.col(id_col).cast("string")).alias("draw")).dropna()
    share = rows.groupBy("label").agg(F.count("*").alias("label_rows"))
    classes = share.count()
    wanted = most / max(classes, 1)
    # The draw is uniform over 64-bit integers, so a limit on it keeps a known share.
    limit = F.least(F.lit(1.0), F.lit(wanted) / F.col("label_rows")) * 2.0**64 - 2.0**63
    kept = rows.join(share, "label").where(F.col("draw").cast("double") <= limit)
    return kept.orderBy("draw", "sample_id", "label").limit(most).select("sample_id", "label")


def texts_of(docs: DataFrame, sample: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(text, label) of sampled documents.

    The sample's size is bounded by its caller, so it is broadcast and no text is shuffled.
    """
    texts = docs.select(F.col(id_col).alias("sample_id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(sample), "sample_id").select("sample_id", "text", "label")


def key_bounds(df: DataFrame, key: str, shards: int, per_shard: int = 200) -> list[int]:
    """Sorted key values that cut ``df`` into about ``shards`` equal ranges of an integer key.

    The bounds are quantiles of about ``shards * per_shard`` keys chosen by hash, so the
    same rows always give the same ranges. Every bound is a key of the table.
    """
    keys = df.select(F.col(key).alias("key")).dropna()
    every = max(1, keys.count() // (shards * per_shard))
    drawn = sorted(r[0] for r in keys.where(F.pmod(F.xxhash64("key"), F.lit(every)) == 0).distinct().collect())
    return sorted({drawn[len(drawn) * i // shards] for i in range(1, shards)}) if drawn else []


def range_of(key: Column, bounds: list[int]) -> Column:
    """Number of bounds at or below ``key`` (binary search); 0 for a null key."""
    if not bounds:
        return F.lit(0)
    table = F.lit(bounds)
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))])

    def step(at: Column, by: Column) -> Column:
        fits = (at + by <= len(bounds)) & (F.get(table, at + by - 1) <= key)
        return F.when(fits, at + by).otherwise(at)

    return F.aggregate(steps, F.lit(0), step)
