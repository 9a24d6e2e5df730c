"""Missing-value reports and repair.

All columns are counted in one aggregate over a single scan; the one-row
result is then unpivoted. Fill values are only computed for columns that have
gaps: exact medians for numbers by ``exact_quantiles``, and the most frequent
text value by exact counts of the values that can be it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold.functions.values import is_missing, nan_to_null, round_half_even
from riskfold.operators.quantiles import exact_quantiles, sketch_quantiles
from riskfold.session import shared_root

NUMERIC_TYPES = (T.DoubleType, T.FloatType, T.LongType, T.IntegerType, T.ShortType,
                 T.ByteType, T.DecimalType)

#: From so many different values on, a column's values are counted by hash first.
MANY_VALUES = 100_000
HASH_SLOTS = 1 << 14


def _unpivot(df: DataFrame, names: list[str], value_name: str) -> DataFrame:
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return df.selectExpr(f"stack({len(names)}, {pairs}) as (ColumnName, {value_name})")


def missing_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """ColumnName, MissingCount and Rows for every column, from one scan."""
    columns = columns or df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(is_missing(df, c)).alias(c) for c in columns]
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return df.agg(*aggs).selectExpr(
        f"stack({len(columns)}, {pairs}) as (ColumnName, MissingCount)", "__rows as Rows")


def missing_summary(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Columns with gaps: count and share of rows (half-even, 2 decimals)."""
    counts = missing_counts(df, columns)
    return (counts.filter(F.col("MissingCount") > 0)
            .select("ColumnName", F.col("MissingCount").cast("bigint"),
                    round_half_even(100.0 * F.col("MissingCount") / F.col("Rows"), 2)
                    .alias("MissingPct")))


def missing_profile(df: DataFrame, threshold: float = 0.0,
                    columns: list[str] | None = None) -> DataFrame:
    """Columns whose unrounded missing share is above ``threshold`` percent."""
    counts = missing_counts(df, columns)
    pct = F.try_divide(100.0 * F.col("MissingCount"), F.col("Rows")).cast("double")
    return (counts.select("ColumnName", pct.alias("MissingPct"))
            .filter(F.col("MissingPct") > threshold)
            .withColumn("Over50", F.col("MissingPct") > 50))


def _value_counts(long: DataFrame) -> DataFrame:
    return long.groupBy("ColumnName", "Value").agg(F.count(F.lit(1)).alias("n"))


def _possible_modes(long: DataFrame) -> DataFrame:
    """The rows of (ColumnName, Value) whose value may be its column's most frequent one.

    Values are counted by a hash into at most ``HASH_SLOTS`` slots a column. No value is more frequent
    than its slot. So once the values of each column's fullest slot are counted exactly, every slot
    with fewer rows than the best of them is out, and its values never leave their tasks.
    """
    shared_root(long.sparkSession)
    long = long.withColumn("slot", F.pmod(F.xxhash64("Value"), F.lit(HASH_SLOTS)))
    slots = long.groupBy("ColumnName", "slot").agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    fullest = slots.groupBy("ColumnName").agg(F.max_by("slot", F.struct("rows", "slot")).alias("slot"))
    # Both tables sent to the tasks hold HASH_SLOTS short rows a column at most.
    reached = _value_counts(long.join(F.broadcast(fullest), ["ColumnName", "slot"])).groupBy("ColumnName").agg(F.max("n").alias("n"))
    possible = slots.join(F.broadcast(reached), "ColumnName").where("rows >= n").select("ColumnName", "slot")
    return long.join(F.broadcast(possible), ["ColumnName", "slot"], "left_semi").select("ColumnName", "Value")


def most_frequent(df: DataFrame, names: list[str], many_values: int = MANY_VALUES) -> DataFrame:
    """(ColumnName, FillText): each column's most frequent present value as text, the smallest on ties.

    Counts are exact. Columns with about ``many_values`` different values or more first rule out
    those that can't win, so that not every different value is shuffled. Columns without a present
    value have no row.
    """
    if not names:
        return df.sparkSession.createDataFrame([], "ColumnName string, FillText string")
    different = df.agg(*[F.approx_count_distinct(F.col(c)).alias(c) for c in names]).first()
    many = [c for c in names if different[c] >= many_values]
    few = [c for c in names if c not in many]
    parts = []
    for columns, narrow in ((few, False), (many, True)):
        if columns:
            long = _unpivot(df.select(*[F.col(c).cast("string").alias(c) for c in columns]), columns, "Value").where("Value is not null")
            parts.append(_value_counts(_possible_modes(long) if narrow else long))
    counts = parts[0].union(parts[1]) if len(parts) > 1 else parts[0]
    # The smallest (-count, value) is the highest count, smallest value on ties.
    best = counts.groupBy("ColumnName").agg(
        F.min(F.struct((-F.col("n")).alias("k"), F.col("Value").alias("v"))).alias("_best"))
    return best.select("ColumnName", F.col("_best.v").alias("FillText"))


def fill_values(df: DataFrame, columns: list[str] | None = None,
                drop_above_pct: float = 50.0, sketch_size: int | None = None) -> DataFrame:
    """Decide per gap-bearing column: drop it, or the value that fills it.

    Numeric columns get the median of present values (exact by default, the
    mean of the two middle values for an even count; with ``sketch_size`` that
    of a KLL sketch, in bounded memory), text columns their most frequent
    value. Returns ColumnName, MissingPct, Action, FillNumber, FillText.
    """
    columns = columns or df.columns
    summary = missing_summary(df, columns)
    gaps = [r["ColumnName"] for r in summary.collect() if r["MissingPct"] <= drop_above_pct]
    numeric = [c for c in gaps if isinstance(df.schema[c].dataType, NUMERIC_TYPES)]
    text = [c for c in gaps if c not in numeric]
    spark = df.sparkSession
    if numeric:
        long = _unpivot(df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in numeric]), numeric, "x")
        if sketch_size:
            sketches = long.groupBy("ColumnName").agg(F.kll_sketch_agg_double("x", sketch_size).alias("s"))
            medians = sketches.select("ColumnName", sketch_quantiles(F.col("s"), (0.5,))[0].alias("FillNumber"))
        else:
            medians = exact_quantiles(long, (0.5,)).select("ColumnName", F.col("_p")[0].alias("FillNumber"))
    else:
        medians = spark.createDataFrame([], "ColumnName string, FillNumber double")
    modes = most_frequent(df, text)
    action = F.when(F.col("MissingPct") > drop_above_pct, "drop").otherwise("fill")
    return (summary.join(medians, "ColumnName", "left").join(modes, "ColumnName", "left")
            .select("ColumnName", "MissingPct", action.alias("Action"),
                    F.when(action == "fill", F.col("FillNumber")).alias("FillNumber"),
                    F.when(action == "fill", F.col("FillText")).alias("FillText")))


def handle_missing(df: DataFrame, columns: list[str] | None = None,
                   drop_above_pct: float = 50.0, sketch_size: int | None = None) -> DataFrame:
    """Drop too-sparse columns and fill the gaps of the others.

    The decisions are a small table (one row per column); they are collected
    to build one ``select`` of ``coalesce`` expressions, so the data itself is
    scanned lazily once more by whatever consumes the result. Filled integer
    columns are widened to double because a median may fall between integers.
    """
    plan = fill_values(df, columns, drop_above_pct, sketch_size).collect()
    drops = {r["ColumnName"] for r in plan if r["Action"] == "drop"}
    fills = {r["ColumnName"]: r for r in plan if r["Action"] == "fill"}
    exprs = []
    for field in df.schema.fields:
        name = field.name
        if name in drops:
            continue
        if name not in fills:
            exprs.append(F.col(name))
            continue
        r = fills[name]
        if r["FillNumber"] is not None:
            x = F.col(name).cast("double")
            exprs.append(F.coalesce(F.when(~F.isnan(x), x), F.lit(r["FillNumber"])).alias(name))
        elif r["FillText"] is not None:
            exprs.append(F.coalesce(F.col(name), F.lit(r["FillText"]).cast(field.dataType))
                         .alias(name))
        else:
            exprs.append(F.col(name))
    return df.select(*exprs)
