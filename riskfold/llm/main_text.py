"""The main text of web pages, found by comparing each page with its nearest neighbour.

Pages of one site share their template. Each page is paired with the page of its host whose URL
path is nearest, the lines of the two are aligned by their longest common subsequence, and shared
lines are deleted. Rotating adverts and menus have other words on every page, so an element that
is marked as such counts as one line and is the same on both pages whatever its words. Lines
inside an element that the page declares its article stay, as articles may quote the same passage.
A last check deletes marked elements that the neighbour doesn't have.

Pages are range-partitioned by host and path, and a task keeps three pages at a time, so a site of
any size is shared out. Where two ranges meet, each gets the other's adjoining page as well.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.llm.common import key_bounds, range_of
from riskfold.llm.html_lines import ARTICLE, FURNITURE, page_lines

#: Pages that share this much of their text outside furniture are copies, not one template.
COPY_SHARE = 0.8
MOST_RANGES = 4096


def _numbered(lines: list[tuple[str, str]]) -> list[tuple[str, str, int]]:
    """Lines with their count so far, so that repeats are told apart and align in order."""
    seen: Counter[tuple[str, str]] = Counter()
    out = []
    for line in lines:
        out.append((*line, seen[line]))
        seen[line] += 1
    return out


def shared_lines(page: list[tuple[str, str]], other: list[tuple[str, str]]) -> set[int]:
    """Places in ``page`` of a longest common subsequence with ``other``.

    With repeats told apart every line has one partner at most, so the subsequence is the longest
    rising run of partners: n log n steps, also for very long pages.
    """
    places = {line: i for i, line in enumerate(_numbered(other))}
    ends: list[int] = []  # least last partner of a run of each length
    at_end: list[int] = []  # the place in ``page`` of that partner
    before: dict[int, int] = {}
    for i, line in enumerate(_numbered(page)):
        partner = places.get(line)
        if partner is None:
            continue
        length = bisect_left(ends, partner)
        before[i] = at_end[length - 1] if length else -1
        if length == len(ends):
            ends.append(partner)
            at_end.append(i)
        else:
            ends[length], at_end[length] = partner, i
    shared, i = set(), at_end[-1] if at_end else -1
    while i >= 0:
        shared.add(i)
        i = before[i]
    return shared


def _size(lines: list[tuple[str, str]], places: set[int] | None = None) -> int:
    return sum(len(text) for i, (part, text) in enumerate(lines) if part != FURNITURE and (places is None or i in places))


def main_lines(page: list[tuple[str, str]], neighbours: list[list[tuple[str, str]]]) -> list[str]:
    """The page's own lines, given its neighbours' from the nearest on.

    The first neighbour that isn't a copy of the page counts; beside copies alone, text stays.
    A page that declares an article has no main text outside it.
    """
    shared: set[int] = set()
    for other in neighbours:
        found = shared_lines(page, other)
        if _size(page, found) < COPY_SHARE * max(_size(page), _size(other), 1):
            shared = found
            break
    declared = any(part == ARTICLE for part, _ in page)
    kept = (line for i, line in enumerate(page) if i not in shared or line[0] == ARTICLE)
    return [text for part, text in kept if part == ARTICLE or (part != FURNITURE and not declared)]


def url_place(url: Column) -> Column:
    """Host in lower case, a tab, and path: the order in which near pages adjoin."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^?#]*?://([^?#]*)", 1)
    return F.concat(F.lower(F.substring_index(rest, "/", 1)), F.lit("\t"), F.regexp_extract(rest, "/(.*)$", 1))


def _nearness(place: str, other: str) -> int:
    """Length of the common start; -1 for another host."""
    return len(commonprefix([place, other])) if place.split("\t")[0] == other.split("\t")[0] else -1


def _walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Main texts of a range's sorted pages."""
    recent: list[tuple] = []

    def judged(i: int) -> tuple:
        page_id, url, _, place, _, lines = recent[i]
        others = [r for r in recent[max(0, i - 1):i] + recent[i + 1:i + 2] if _nearness(place, r[3]) >= 0]
        others.sort(key=lambda r: -_nearness(place, r[3]))
        text = "\n".join(main_lines(lines, [r[5] for r in others]))
        return page_id, url, text, len(text)

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["page_id", "url", "text", "n_chars"])

    for batch in batches:
        rows = []
        for row in batch[["page_id", "url", "range", "place", "guest", "html"]].itertuples(index=False):
            lines = page_lines(row.html or "")
            if recent and recent[-1][2] != row.range:
                if not recent[-1][4]:
                    rows.append(judged(len(recent) - 1))
                recent.clear()
            recent.append((*row[:5], lines))
            if len(recent) > 1 and not recent[-2][4]:
                rows.append(judged(len(recent) - 2))
            del recent[:-2]
        if rows:
            yield frame(rows)
    if recent and not recent[-1][4]:
        yield frame([judged(len(recent) - 1)])


def main_texts(pages: DataFrame, ranges: int | None = None) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    Lines are joined by line feeds. A null or empty page has an empty text. Pages without a URL
    are neighbours of each other; a host's only page is judged by its marked elements alone.
    Repeated rows each give a row. Other columns are ignored. An empty table gives an empty result.
    """
    ranges = min(MOST_RANGES, ranges or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    id_type = pages.schema["page_id"].dataType.simpleString()
    # Ids and text hashes make the order whole, so that reruns pair the same pages.
    place = url_place(F.col("url"))
    key = F.concat_ws("\t", place, F.lpad(F.coalesce(F.col("page_id").cast("string"), F.lit("")), 20, "0"))
    rows = pages.select(F.col("page_id").cast("string").alias("page_id"), "url", "html", place.alias("place"), key.alias("key"))
    bounds = key_bounds(rows, "key", ranges)
    own = range_of(F.col("key"), bounds)
    last = {r[0]: r[1] for r in rows.groupBy(own).agg(F.max("key")).collect()} if bounds else {}
    ends = F.lit([last.get(i, "") for i in range(len(bounds) + 1)])
    before = F.when(F.get(F.lit(bounds or [""]), own - 1) == F.col("key"), own - 1)
    after = F.when((F.get(ends, own) == F.col("key")) & (own < len(bounds)), own + 1)
    at = F.array(F.struct(own.alias("range"), F.lit(False).alias("guest")),
                 *[F.struct(r.alias("range"), F.lit(True).alias("guest")) for r in (before, after)])
    placed = (rows.select("*", F.explode(at).alias("at")).where("at.range is not null")
              .select("page_id", "url", "html", "place", "key", "at.range", "at.guest")
              .repartitionById(len(bounds) + 1, F.col("range"))
              .sortWithinPartitions("range", "key", F.xxhash64("html")))
    texts = placed.mapInPandas(_walk, "page_id string, url string, text string, n_chars long")
    return texts.withColumn("page_id", F.col("page_id").cast(id_type))
