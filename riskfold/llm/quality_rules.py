"""Quality rules kept as a ledger of failure bits.

Every text is measured and every rule evaluated once. The ledger holds a document's
measurements and one bit per failed rule, so a policy (a set of rules that reject) is a bit
mask: changing it, or asking what a rule alone removes, never reads a text again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.llm.common import words

#: Words in a window whose repetition counts.
WINDOW = 8

#: Rule name -> condition of failure over the measurements, in order of their bits. New rules go last.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "exclamations": "10 * n_exclamations > n_words",
}

#: Policy name -> rules that reject. A published policy is never edited; a change gets a new name.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_windows"),
    "web-1": tuple(RULES),
}


def mask(rules: Iterable[str]) -> int:
    """The bit mask of some rules."""
    order = list(RULES)
    return sum(1 << order.index(name) for name in set(rules))


def _joined(hashes: Column, n: int) -> Column:
    """A hash of the ``n`` words from each place on; the last ones are shorter."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, n)]))


def _covered(hashes: Column) -> Column:
    """Number of words in whole windows of eight that occur twice or more, compared by hash."""
    windows = F.slice(_joined(hashes, WINDOW), 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)))
    order = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # Equal hashes are neighbours now. (The one-element array lets both sides use one sorted copy.)
    equal = F.flatten(F.transform(F.array(order), lambda o: F.zip_with(o, F.slice(o, 2, F.size(o)), lambda a, b: F.when(
        a["h"] == b["h"], F.array(a["i"], b["i"])))))
    places = F.sort_array(F.array_distinct(F.flatten(F.filter(equal, lambda x: x.isNotNull()))))
    zero = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(places, zero, lambda s, i: F.struct(
        (s["n"] + F.least(i - s["last"], F.lit(WINDOW))).alias("n"), i.alias("last")), lambda s: s["n"])


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measurements of every whole text; a null text counts as empty.

    n_words, word_chars (characters in words), n_symbols (``#*$%&|<>``), n_exclamations,
    n_lines (with a word), n_dup_lines (equal to an earlier line) and n_repeat_words (in
    eight-word windows found twice or more).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), words(text).alias("words"), lines.alias("lines"))
    hashed = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("text", "[^!]+", "")).cast("long").alias("n_exclamations"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    # Where a window occurs twice, so do its first four words; in most texts no four do,
    # and their windows need no comparison.
    starts = hashed.withColumn("starts", _joined(F.col("hashes"), WINDOW // 2))
    again = F.size("starts") > F.size(F.array_distinct("starts"))
    return starts.select(
        *[c for c in hashed.columns if c != "hashes"],
        F.when(again, _covered(F.col("hashes"))).otherwise(0).cast("long").alias("n_repeat_words"))


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its measurements and ``failures``, one bit per failed rule."""
    bits = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(0) for i, condition in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured(docs, id_col, text_col).withColumn("failures", failures.cast("long"))


def passes(policy: str) -> Column:
    """Whether a ledger row passes a policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(kept_ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that it alone rejects.

    Documents are first counted by their failure bits, of which there are few patterns.
    """
    chosen = mask(POLICIES[policy])
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).alias("bit")) for r in POLICIES[policy]]))
    patterns = kept_ledger.groupBy(F.col("failures").bitwiseAND(F.lit(chosen)).alias("failed")).agg(F.count("*").alias("n"))
    return (patterns.select("failed", "n", rules.alias("r")).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("only_this_rule")))
