"""Quantiles of many columns or groups without gathering their values in one task: exact, or from a sketch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Evenly spaced ranks at which sketches are read.
SKETCH_RANKS = 4096


def exact_quantiles(long: DataFrame, quantiles: tuple[float, ...], accuracy: int = 10_000,
                    one_label: bool = False) -> DataFrame:
    """(ColumnName, _p): exact interpolated quantiles of ``long`` (ColumnName, x; no NaN).

    ``ColumnName`` may be any label of a column or group. Where all rows have one label, say so with
    ``one_label``: their brackets are then a scalar instead of the side of a join.

    A first pass brackets each quantile between two approximate ones. A second counts the rows
    below the bracket and the values inside, about 4 / ``accuracy`` of all, and only those are
    sorted. So no task holds a column's distinct values.
    """
    rows = long.filter(F.col("x").isNotNull())
    probes = [p for q in quantiles for p in (max(q - 2 / accuracy, 0.0), min(q + 2 / accuracy, 1.0))]
    ends = rows.groupBy("ColumnName").agg(
        F.count(F.lit(1)).alias("n"), F.min("x").alias("mn"), F.max("x").alias("mx"),
        F.percentile_approx("x", F.array(*map(F.lit, probes)), accuracy).alias("near"))
    # The approximation's error must span whole rows to be a safe margin; else the range is the bracket.
    wide = F.col("n") >= 4 * accuracy
    brackets = ends.select("ColumnName", "n", F.array(*[F.struct(
        F.lit(i).alias("i"), ((F.col("n") - 1) * F.lit(float(q))).alias("at"),
        F.when(wide, F.col("near")[2 * i]).otherwise(F.col("mn")).alias("lo"),
        F.when(wide, F.col("near")[2 * i + 1]).otherwise(F.col("mx")).alias("hi"))
        for i, q in enumerate(quantiles)]).alias("b"))
    # One row per column, so the brackets are broadcast. Rows below a bracket share a null value.
    bracketed = (rows.withColumn("b", brackets.select("b").scalar()) if one_label
                 else rows.join(F.broadcast(brackets), "ColumnName"))
    placed = (bracketed.select("ColumnName", "x", F.explode("b").alias("b"))
              .filter(F.col("x") <= F.col("b.hi"))
              .groupBy("ColumnName", F.col("b.i").alias("i"), F.col("b.at").alias("at"),
                       F.when(F.col("x") >= F.col("b.lo"), F.col("x")).alias("v")).agg(F.count(F.lit(1)).alias("n")))
    order = Window.partitionBy("ColumnName", "i", "at").orderBy(F.col("v").asc_nulls_first())
    ranked = placed.withColumn("upto", F.sum("n").over(order))
    low, part = F.floor("at"), F.col("at") - F.floor("at")
    found = ranked.groupBy("ColumnName", "i", "at").agg(
        F.min(F.when(F.col("upto") > low, F.col("v"))).alias("a"),
        F.min(F.when(F.col("upto") > F.ceil("at"), F.col("v"))).alias("b"))
    value = F.when(part > 0, (1 - part) * F.col("a") + part * F.col("b")).otherwise(F.col("a"))
    return (found.select("ColumnName", F.struct("i", value.alias("v")).alias("s")).groupBy("ColumnName")
            .agg(F.transform(F.sort_array(F.collect_list("s")), lambda s: s["v"]).alias("_p")))


def sketch_quantiles(sketch: Column, quantiles: tuple[float, ...]) -> Column:
    """Quantiles at position (n - 1) q of the values in a ``kll_sketch_agg_double`` column, as an array.

    A sketch of size k holds up to k values exactly, so columns of up to ``SKETCH_RANKS`` values get
    exact, interpolated quantiles. Beyond that a result's rank is off by about 2.3 / k ** 0.9 +
    0.5 / SKETCH_RANKS of the rows, whatever their number. Without values the quantiles are null.
    """
    n = F.kll_sketch_get_n_double(sketch)
    # Sketches only answer for constant ranks, so an even row of them is read and the nearest taken.
    ranks = F.split(F.lit(",".join(str((i + 0.5) / SKETCH_RANKS) for i in range(SKETCH_RANKS))), ",").cast("array<double>")

    def quantile(values: Column, q: float) -> Column:
        at = (n - 1) * F.lit(float(q))
        # The middle of a value's share of the ranks names that value, free of rounding.
        low, high = (F.get(values, F.floor((place + 0.5) / n * SKETCH_RANKS).cast("int")) for place in (F.floor(at), F.ceil(at)))
        part = at - F.floor(at)
        return F.when(part > 0, (1 - part) * low + part * high).otherwise(low)

    read = F.array(F.when(n > 0, F.kll_sketch_get_quantile_double(sketch, ranks)))
    return F.transform(read, lambda values: F.array(*[quantile(values, q) for q in quantiles]))[0]
