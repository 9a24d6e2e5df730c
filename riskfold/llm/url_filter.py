"""URL allow and block lists held in Bloom filter cascades.

A cascade answers membership in a list exactly for every key the corpus can ask
about, without joining the corpus to the list. Level 0 is a Bloom filter of the
listed keys; level 1 one of the corpus's keys that level 0 wrongly accepts; level 2
one of the listed keys that level 1 wrongly accepts; and so on until nothing is
wrongly accepted. A key's answer is the parity of the first level that rejects it.

A rule is a host and a path. It fits a URL if the URL's host is the rule's host or a
subdomain of it and the URL's path starts with the rule's path. So a URL can only
match keys made of an end of its host and a start of its path, and only those whose
numbers of labels and characters occur in the list are formed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm.common import stored

#: Share of keys that a level after the first may wrongly accept.
LATER_LEVEL_RATE = 0.5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path of a URL; both empty for null or without ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


@dataclass(frozen=True)
class Shapes:
    """Numbers of host labels and path characters that occur in the lists."""

    labels: tuple[int, ...]
    lengths: tuple[int, ...]

    def keys(self, host: Column, path: Column) -> Column:
        """All list keys that could fit a URL, distinct."""
        made = [F.concat(F.substring_index(host, ".", -n), F.substring(path, 1, k))
                for n in self.labels for k in self.lengths]
        return F.array_distinct(F.array(*made)) if made else F.array().cast("array<string>")


def list_shapes(rules: DataFrame) -> Shapes:
    """Shapes of the rules. A host has at most 127 labels and a path a few thousand
    characters, so what reaches the driver doesn't grow with the list."""
    dots = F.length("host") - F.length(F.replace("host", F.lit("."))) + 1
    row = rules.agg(F.collect_set(dots), F.collect_set(F.length("path"))).first()
    return Shapes(tuple(sorted(row[0])), tuple(sorted(row[1])))


@dataclass(frozen=True)
class Level:
    """One Bloom filter: its bits, and the seeds of its hashes."""

    filled: bytearray
    seeds: tuple[int, ...]

    def has(self, key: Column) -> Column:
        table = F.lit(self.filled)

        def bit(seed: int) -> Column:
            at = _position(key, seed, len(self.filled) * 8)
            byte = F.conv(F.hex(F.substring(table, (at / 8).cast("int") + 1, F.lit(1))), 16, 10)
            return F.getbit(byte.cast("int"), (at % 8).cast("int")) == 1

        return reduce(lambda a, b: a & b, map(bit, self.seeds))


def _position(key: Column, seed: int, bits: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(bits))


def bloom_level(keys: DataFrame, n_keys: int, rate: float, seed: int) -> Level:
    """A Bloom filter of the column ``key``, its bytes set by aggregation.

    Its size follows from the number of keys and the rate alone: 1.44 log2(1/rate) bits
    a key, rounded up to whole bytes.
    """
    seeds = tuple(range(seed, seed + max(1, round(-math.log2(rate)))))
    n_bytes = max(1, math.ceil(n_keys * len(seeds) * 1.4427 / 8))
    at = F.explode(F.array(*[_position(F.col("key"), s, n_bytes * 8) for s in seeds]))
    one = F.call_function("shiftleft", F.lit(1), (F.col("at") % 8).cast("int"))
    filled = keys.select(at.alias("at")).select((F.col("at") / 8).cast("long").alias("slot"), one.alias("byte"))
    empty = keys.sparkSession.range(n_bytes).select(F.col("id").alias("slot"), F.lit(0).alias("byte"))
    digits = F.lpad(F.hex("byte"), 2, "0")
    row = (filled.union(empty).groupBy("slot").agg(F.bit_or("byte").alias("byte"))
           .agg(F.sort_array(F.collect_list(F.struct("slot", digits.alias("digits")))).alias("bytes"))
           .select(F.unhex(F.array_join(F.transform("bytes", lambda x: x["digits"]), ""))))
    return Level(row.first()[0], seeds)


@dataclass(frozen=True)
class Cascade:
    levels: tuple[Level, ...]

    def has(self, key: Column) -> Column:
        """Whether the list holds ``key``: exact for every key of the corpus it was built over."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for depth in reversed(range(len(self.levels))):
            answer = F.when(self.levels[depth].has(key), answer).otherwise(F.lit(depth % 2 == 1))
        return answer


def build_cascade(listed: DataFrame, corpus_keys: DataFrame, n_corpus: int) -> Cascade:
    """A cascade for ``listed`` (column ``key``) over all of ``corpus_keys`` (column ``key``).

    The first level's rate is chosen so that it wrongly accepts about as many corpus
    keys as are listed. All filters together then take about
    1.44 (log2(corpus keys / listed keys) + 4) bits a listed key, whatever the corpus holds;
    they travel with the plan.
    """
    listed = listed.select("key").distinct()
    n_listed = listed.count()
    if not n_listed:
        return Cascade(())
    rate = min(0.5, n_listed / max(n_corpus, 1))
    levels = [bloom_level(listed, n_listed, rate, seed=0)]
    # Wrongly accepted keys are few, so only they are made distinct, not the corpus.
    wrong = stored(corpus_keys.where(levels[0].has(F.col("key"))).distinct()
                   .join(listed, "key", "left_anti"), "url-filter")
    right = listed
    while n_wrong := wrong.count():
        levels.append(bloom_level(wrong, n_wrong, LATER_LEVEL_RATE ** (2 if len(levels) == 1 else 1),
                                  seed=100 * len(levels)))
        wrong, right = stored(right.where(levels[-1].has(F.col("key"))), "url-filter"), wrong
    return Cascade(tuple(levels))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``rules`` has host, path and verdict (``allow`` or ``block``). The longest fitting rule
    decides; a key on both lists blocks. Without a fitting rule ``rule`` is null and the page
    is allowed: what no list names is not blocked. Null URLs and those without ``://`` have
    an empty host and path. Other columns of ``pages`` stay, except earlier ones of these
    four names. An empty list or table is fine.
    """
    made = ("host", "path", "rule", "verdict")
    pages = pages.drop(*[c for c in made if c != url_col])
    host, path = host_and_path(F.col(url_col))
    shapes = list_shapes(rules)
    asked = pages.select(F.explode(shapes.keys(host, path)).alias("key"))
    n_asked = pages.count() * len(shapes.labels) * len(shapes.lengths)
    keys = rules.select(F.concat("host", "path").alias("key"), "verdict")
    blocked = build_cascade(keys.where("verdict = 'block'"), asked, n_asked)
    allowed = build_cascade(keys.where("verdict = 'allow'"), asked, n_asked)

    def longest(cascade: Cascade) -> Column:
        found = F.filter(shapes.keys(F.col("host"), F.col("path")), cascade.has)
        return F.array_max(F.transform(found, lambda k: F.struct(F.length(k).alias("n"), k.alias("key"))))

    judged = (pages.withColumns({"host": host, "path": path})
              .withColumns({"_block": longest(blocked), "_allow": longest(allowed)}))
    blocks = F.coalesce(F.col("_block.n"), F.lit(-1)) >= F.coalesce(F.col("_allow.n"), F.lit(-1))
    return judged.withColumns({
        "rule": F.when(blocks, F.col("_block.key")).otherwise(F.col("_allow.key")),
        "verdict": F.when(blocks & F.col("_block").isNotNull(), "block").otherwise("allow"),
    }).drop("_block", "_allow")


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """A list of (host, path, verdict) as a table."""
    return spark.createDataFrame(rules, "host string, path string, verdict string")
