"""Mixing sources to target weights by entropy balancing.

Each document gets an expected number of copies, its rate. Among all rates between 0 and
``most_copies`` that give every source its target of words, entropy balancing takes those nearest
to an even mix (in relative entropy). The solution is an exponential tilt by size,
``most_copies / (1 + exp(-b * size))``, and its multiplier ``b`` of each source is the minimum of a
convex dual, found by Newton steps. Documents enter the dual only by source and size, so steps run
over counts of sizes, not over documents.

Rates then become whole copies. Sizes are rounded from the longest to the shortest, each taking up
what the longer ones left over or overdrew, so a source misses its target by about the length of its
shortest documents at most, if they can make up for the others. Which documents of one size get a copy more follows from a hash of their
ids. Everything is a function of the rows, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfold.llm.common import stored

#: Newton stops when no source's words differ from its target by more than this share.
#: Rounding to whole copies makes up for the rest.
TOLERANCE = 1e-4
MOST_STEPS = 40


def text_size(text: Column) -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], total_share: float, most_copies: int) -> DataFrame:
    """(source, source_size, target) for each source of ``sizes`` (source, size).

    Sources in code-point order, null last, take the weights in turn and share ``total_share``
    of all words. No source gets over ``most_copies`` times its own words; what it can't
    take is shared again by weight among the others until none is above.
    """
    sources = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "mix")
    # Numbering needs one order over all sources: a row each, never documents.
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    turn = (F.row_number().over(order) - 1) % len(weights)
    sources = stored(sources.withColumn("weight", F.get(F.lit([float(w) for w in weights]), turn)), "mix")
    # Sources fill up in order of words per weight. With the first k full, the others share the
    # rest by weight; the first source that isn't full in its place ends the full ones.
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(Window.partitionBy())
    left = F.least(F.lit(total_share), F.lit(float(most_copies))) * total - most_copies * F.coalesce(
        F.sum("source_size").over(before), F.lit(0))
    weight_left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    ranked = sources.withColumns({"share": left / weight_left, "place": F.row_number().over(filling)})
    full = F.col("share") * F.col("weight") >= most_copies * F.col("source_size")
    ranked = ranked.withColumn("open", F.when(~full, F.struct("place", "share")))
    level = F.min("open").over(Window.partitionBy())["share"]
    target = F.when(F.col("open").isNull(), F.lit(float(most_copies)) * F.col("source_size")).otherwise(
        level * F.col("weight"))
    return stored(ranked.select("source", "source_size", target.cast("double").alias("target")), "mix")


def _same_source(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on source, null included. Spark broadcasts the smaller side if its size allows."""
    right = right.withColumnRenamed("source", "_source")
    on = F.col("source").eqNullSafe(F.col("_source"))
    return left.join(right, on).drop("_source")


def balance(counts: DataFrame, targets: DataFrame, most_copies: int) -> DataFrame:
    """``counts`` (source, size, n) with source_size, target and the ``rate`` of each size."""
    scales = counts.groupBy("source").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("scale"))
    full = F.col("target") >= most_copies * F.col("source_size")
    state = stored(_same_source(scales, targets).select(
        "source", "source_size", "target", "scale", full.alias("full"), F.lit(0.0).alias("b"),
        F.lit(None).cast("double").alias("low"), F.lit(None).cast("double").alias("high")), "mix")
    x = F.col("size") / F.col("scale")
    tilted = most_copies / (1 + F.exp(-F.col("b") * x))
    for _ in range(MOST_STEPS):
        # The dual's slope is what a source takes beyond its target, its curvature how fast that grows.
        sums = (_same_source(counts, state.where("not full and target > 0")).withColumn("rate", tilted)
                .groupBy("source").agg(
                    (F.sum(F.col("n") * F.col("size") * F.col("rate")) / F.max("target") - 1).alias("over"),
                    (F.sum(F.col("n") * F.col("size") * x * F.col("rate") * (1 - F.col("rate") / most_copies))
                     / F.max("target")).alias("curve")))
        moved = state.drop("over").join(sums.select(F.struct("source").alias("key"), "over", "curve"),
                           F.struct("source").eqNullSafe(F.col("key")), "left")
        low = F.when(F.col("over") < 0, F.col("b")).otherwise(F.col("low"))
        high = F.when(F.col("over") > 0, F.col("b")).otherwise(F.col("high"))
        moved = moved.withColumns({"low": low, "high": high}).withColumn("next", F.col("b") - F.try_divide("over", "curve"))
        # A step that leaves the known range goes to its middle, or further out while it is open.
        outside = F.col("next").isNull() | (F.col("next") <= F.col("low")) | (F.col("next") >= F.col("high"))
        beyond = F.when(F.col("over") < 0, 2 * F.abs("b") + 1).otherwise(-2 * F.abs("b") - 1)
        inner = F.when(outside | (F.abs("next") > 2 * F.abs("b") + 1), F.coalesce((F.col("low") + F.col("high")) / 2, beyond))
        state = stored(moved.select("source", "source_size", "target", "scale", "full",
                                    F.when(F.col("over").isNull(), F.col("b")).otherwise(
                                        F.coalesce(inner, F.col("next"))).alias("b"), "low", "high", "over"), "mix")
        # How far off the rates were before this last step.
        worst = state.agg(F.max(F.abs("over"))).first()[0]
        if worst is None or worst <= TOLERANCE:
            break
    rate = F.when(F.col("full"), F.lit(float(most_copies))).when(F.col("target") <= 0, 0.0).otherwise(tilted)
    return _same_source(counts, state).select("source", "size", "n", "source_size", "target", rate.alias("rate"))


def _whole_copies(rates: DataFrame, most_copies: int) -> DataFrame:
    """(source, size, n, copies): how often each size is taken in all.

    One row per source holds its sizes, of which there are far fewer than documents.
    """
    longest_first = F.reverse(F.array_sort(F.collect_list(F.struct("size", "n", "rate"))))
    sizes = rates.groupBy("source").agg(longest_first.alias("sizes"))
    start = F.struct(F.lit(0.0).alias("left"), F.array().cast("array<long>").alias("copies"))

    def take(state: Column, at: Column) -> Column:
        wanted = state["left"] + at["size"] * at["n"] * at["rate"]
        copies = F.least(F.greatest(F.round(wanted / at["size"]), F.lit(0.0)), at["n"] * float(most_copies)).cast("long")
        return F.struct((wanted - copies * at["size"]).alias("left"), F.array_append(state["copies"], copies).alias("copies"))

    taken = sizes.withColumn("copies", F.aggregate("sizes", start, take, lambda state: state["copies"]))
    return taken.select("source", F.explode(F.arrays_zip("sizes", "copies")).alias("at")).select(
        "source", "at.sizes.size", "at.sizes.n", "at.copies")


def plan_mix(sizes: DataFrame, weights: list[float], total_share: float, most_copies: int) -> DataFrame:
    """(source, size, source_size, target, each, last): all that decides documents' copies.

    ``sizes`` has source, size and draw (any 64-bit hash of the document). Documents of a source
    and size are taken ``each`` times, and once more if their draw is at most ``last``.
    """
    sizes = stored(sizes, "mix")
    targets = source_targets(sizes, weights, total_share, most_copies)
    counts = stored(sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")), "mix")
    rates = stored(balance(counts, targets, most_copies), "mix")
    copies = stored(_whole_copies(rates, most_copies).withColumns({
        "each": F.floor(F.col("copies") / F.col("n")), "more": F.col("copies") % F.col("n")}), "mix")
    # The draw of the last document with a copy more: its bucket first, then its place there.
    key = [F.coalesce("source", F.lit("")).alias("_source"), F.col("source").isNull().alias("_none"), F.col("size").alias("_size")]
    names = ["_source", "_none", "_size"]
    rounded = copies.where("more > 0").select(*key, "more")
    drawn = sizes.select(*key, "draw", F.shiftright("draw", 52).alias("bucket")).join(rounded, names)
    buckets = drawn.groupBy(*names, "more", "bucket").agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*names).orderBy("bucket"))
    ends = buckets.withColumn("rest", F.col("more") - upto + F.col("n")).where((F.col("rest") > 0) & (F.col("rest") <= F.col("n")))
    place = F.row_number().over(Window.partitionBy(*names).orderBy("draw"))
    last = (drawn.drop("more").join(ends.select(*names, "bucket", "rest"), [*names, "bucket"])
            .withColumn("place", place).where("place = rest").select(*names, F.col("draw").alias("last")))
    plan = copies.select("source", *key, "each").join(last, names, "left").select("source", F.col("_size").alias("size"), "each", "last")
    plan = _same_source(plan, targets)
    # Sources without words are in the mix too, with nothing to take.
    empty = targets.select("source", F.lit(0).cast("long").alias("size"), F.lit(0).cast("long").alias("each"),
                           F.lit(None).cast("long").alias("last"), "source_size", "target")
    return stored(plan.unionByName(empty), "mix")


def document_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """(doc_id, source, size, draw) of every document."""
    sized = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), text_size(F.col(text_col)).alias("size"))
    return sized.withColumn("draw", F.xxhash64(F.lit("mix"), F.col("doc_id").cast("string"), "size"))


def with_copies(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """``sized`` (source, size, draw and any other columns) with source_size, target and copies."""
    at = plan.select(F.col("source").alias("_source"), F.col("size").alias("_size"), "source_size", "target", "each", "last")
    taken = sized.join(at, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")))
    copies = F.col("each") + F.when(F.col("draw") <= F.col("last"), 1).otherwise(0)
    return taken.select(*[sized[c] for c in sized.columns], "source_size", "target", copies.cast("int").alias("copies"))


def mix(docs: DataFrame, weights: list[float], total_share: float = 1.0, most_copies: int = 2) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) for every row of ``docs``.

    Texts are read once. Null and empty texts have size 0 and, like documents of sources
    without words, no copies that matter. A null source is a source of its own, the last.
    Repeated rows with one id are rounded alike, so a source with many of them can miss its
    target by as much. An empty table gives an empty mix.
    """
    sized = stored(document_sizes(docs), "mix")
    plan = plan_mix(sized.select("source", "size", "draw"), weights, total_share, most_copies)
    return with_copies(sized, plan).drop("draw")


def mixed_documents(docs: DataFrame, weights: list[float], total_share: float = 1.0, most_copies: int = 2) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as the mix takes it, all columns kept."""
    plan = plan_mix(document_sizes(docs).select("source", "size", "draw"), weights, total_share, most_copies)
    row = docs.select(F.struct(*docs.columns).alias("row"))
    sized = row.select("row", F.col("row.source").alias("source"), text_size(F.col("row.text")).alias("size"))
    sized = sized.withColumn("draw", F.xxhash64(F.lit("mix"), F.col("row.doc_id").cast("string"), "size"))
    taken = with_copies(sized, plan).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
