"""Profiling reports: overview, per-column statistics, histograms, box plots.

Per-column statistics are computed for all columns in one aggregate over a
single scan, and the one-row result is unpivoted. Where a second pass needs
values from the first (histogram ranges, outlier fences), those values form
a small table with a row per column or group. Exact percentiles come from
``exact_quantiles``; the ``sketch_size`` options use mergeable sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold.functions.bins import bin_edges, bin_index, bin_range
from riskfold.functions.moments import adjusted_kurtosis, adjusted_skewness
from riskfold.functions.values import is_missing, nan_to_null, round_half_even
from riskfold.operators.quantiles import exact_quantiles, sketch_quantiles


def _stack_structs(row: DataFrame, names: list[str]) -> DataFrame:
    """Unpivot a one-row frame of per-column structs to one row per column."""
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return (row.selectExpr(f"stack({len(names)}, {pairs}) as (ColumnName, s)")
            .select("ColumnName", "s.*"))


def sql_type_name(dtype: T.DataType) -> str:
    name = dtype.simpleString()
    return {"timestamp_ntz": "timestamp"}.get(name, name)


def table_overview(df: DataFrame) -> DataFrame:
    """Row count, column count, and per column its type and present values."""
    names = df.columns
    row = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count_if(~is_missing(df, c)).alias(c) for c in names])
    pairs = ", ".join(
        f"'{c}', {i + 1}, '{sql_type_name(df.schema[c].dataType)}', `{c}`"
        for i, c in enumerate(names))
    return row.selectExpr(
        f"stack({len(names)}, {pairs}) as (ColumnName, Position, DataType, NonNull)",
        "__rows as RowCount").select(
        "ColumnName", F.col("Position").cast("int"), "DataType",
        F.col("NonNull").cast("bigint"), F.col("RowCount").cast("bigint"),
        F.lit(len(names)).cast("int").alias("ColumnCount"))


def preview(df: DataFrame, n: int = 5, order: tuple[str, ...] = ("CustomerID", "ReceivedAt")) -> DataFrame:
    """The first ``n`` rows by ``order``: a stable look at the table.

    Planned as a per-task top-n merged once (TakeOrderedAndProject).
    """
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(n)


def _plain_decimal(c: Column) -> Column:
    """A double's shortest text, with the exponent of large and small values carried out."""
    text = c.cast("string")
    # 17 digits fit either decimal: values below 0.001 have none before the point.
    exact = F.when(F.abs(c) >= 1, text.try_cast("decimal(38,10)").cast("string")).otherwise(
        text.try_cast("decimal(38,38)").cast("string"))
    return F.when(text.contains("E"), F.coalesce(F.regexp_replace(exact, r"(\.\d+?)0+$", "$1"), text)).otherwise(text)


def value_text(c: Column, dtype: T.DataType) -> Column:
    """A value as display text.

    Integers as digits; doubles as the shortest decimal that reads back, without an exponent and
    with one fractional digit at least (``45.0``); timestamps as yyyy-MM-dd HH:mm:ss; text unchanged.
    """
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return _plain_decimal(c)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def _distinct_text(c: Column, dtype: T.DataType) -> Column:
    """Text that is equal exactly when values are equal (-0.0 reads as 0.0)."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    return c.cast("string")


def column_profile(df: DataFrame, order: tuple[str, str] = ("CustomerID", "ReceivedAt"),
                   sketch_size: int | None = None) -> DataFrame:
    """Per column: type, distinct present values and the first present value.

    The first value belongs to the row with the smallest ``order`` among rows
    where the column is present; it is picked with ``min_by`` over the typed
    values in one global aggregate and formatted afterwards, on one row.
    Distinct counts come from the unpivoted (column, value-as-text) pairs:
    exact counts use a distinct aggregate (partial aggregation removes repeats
    before the shuffle), approximate ones a theta sketch per column. It keeps
    2 ** ``sketch_size`` hashes, so it counts fewer values than that exactly and
    others with a relative error of about 2 ** (-``sketch_size`` / 2).
    """
    names = df.columns
    key = F.struct(*[F.col(c) for c in order])
    present = {c: ~is_missing(df, c) for c in names}
    firsts = df.agg(*[F.min_by(F.col(c), F.when(present[c], key)).alias(c) for c in names])
    first_text = firsts.select(*[F.coalesce(value_text(F.col(c), df.schema[c].dataType),
                                            F.lit("NaN")).alias(c) for c in names])
    pairs = ", ".join(f"'{c}', `{c}`" for c in names)
    first_long = first_text.selectExpr(f"stack({len(names)}, {pairs}) as (ColumnName, FirstValue)")
    long = (df.select(*[F.when(present[c], _distinct_text(F.col(c), df.schema[c].dataType)).alias(c)
                        for c in names])
            .selectExpr(f"stack({len(names)}, {pairs}) as (ColumnName, Value)")
            .filter(F.col("Value").isNotNull()))
    if sketch_size:
        counts = long.groupBy("ColumnName").agg(
            F.theta_sketch_estimate(F.theta_sketch_agg("Value", sketch_size)).alias("DistinctCount"))
    else:
        counts = long.distinct().groupBy("ColumnName").agg(F.count(F.lit(1)).alias("DistinctCount"))
    types = df.sparkSession.createDataFrame(
        [(c, sql_type_name(df.schema[c].dataType)) for c in names], "ColumnName string, DataType string")
    return (F.broadcast(types).join(first_long, "ColumnName")
            .join(counts, "ColumnName", "left")
            .select("ColumnName", "DataType",
                    F.coalesce(F.col("DistinctCount"), F.lit(0)).cast("bigint").alias("DistinctCount"),
                    "FirstValue"))


def numeric_summary(df: DataFrame, columns: list[str],
                    quantiles: tuple[float, ...] = (0.25, 0.5, 0.75, 0.95),
                    sketch_size: int | None = None,
                    moments: bool = True) -> DataFrame:
    """Count, mean, sample std, min, percentiles, max, adjusted skew and kurtosis.

    The columns are unpivoted to (column, value) and summarised by one
    grouped aggregate, which keeps the generated code small however many
    columns are described; partial aggregation leaves one row per column and
    task before the shuffle. Percentiles are exact and interpolate linearly at (n - 1) q;
    with ``sketch_size`` they come from a KLL sketch of that size in the same
    pass (see ``sketch_quantiles`` for its rank error), in bounded memory.
    """
    labels = [f"P{int(round(q * 100))}" for q in quantiles]
    long = _numbers(df, columns)
    x = F.col("x")
    fields = [F.count(x).alias("Count"), F.avg(x).alias("Mean"), F.stddev_samp(x).alias("Std"),
              F.min(x).alias("Min"), F.max(x).alias("Max")]
    if sketch_size:
        fields.append(F.kll_sketch_agg_double(x, sketch_size).alias("_sketch"))
    if moments:
        fields += [F.skewness(x).alias("_g1"), F.kurtosis(x).alias("_g2"), F.var_pop(x).alias("_var")]
    agg = long.groupBy("ColumnName").agg(*fields)
    if sketch_size:
        agg = agg.withColumn("_p", sketch_quantiles(F.col("_sketch"), quantiles))
    else:
        agg = agg.join(exact_quantiles(long, quantiles), "ColumnName", "left")
    out = [F.col("ColumnName"), F.col("Count").cast("bigint"), "Mean",
           F.when(F.col("Count") >= 2, F.col("Std")).alias("Std"), "Min"]
    out += [F.col("_p")[i].cast("double").alias(label) for i, label in enumerate(labels)]
    out.append("Max")
    if moments:
        out += [adjusted_skewness(F.col("Count"), F.col("_g1"), F.col("_var")).alias("Skewness"),
                adjusted_kurtosis(F.col("Count"), F.col("_g2"), F.col("_var")).alias("Kurtosis")]
    return agg.select(*out)


def categorical_top_values(df: DataFrame, columns: list[str], n: int = 10) -> DataFrame:
    """The ``n`` most frequent values per column, null counted as a value.

    Counting is a hash aggregate of (column, value) pairs. The per-column
    ranking uses ``row_number`` with a limit, which Spark turns into a
    partial top-k before the shuffle (WindowGroupLimit).
    """
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in columns)
    long = df.selectExpr(f"stack({len(columns)}, {pairs}) as (ColumnName, Value)")
    counts = long.groupBy("ColumnName", "Value").agg(F.count(F.lit(1)).alias("Rows"))
    w = Window.partitionBy("ColumnName").orderBy(F.col("Rows").desc(),
                                                 F.col("Value").asc_nulls_last())
    return (counts.withColumn("Rank", F.row_number().over(w))
            .filter(F.col("Rank") <= n)
            .select("ColumnName", "Value", "Rows", F.col("Rank").cast("int")))


def _bin_grid(ranges: DataFrame, keys: list[str], bins: int) -> DataFrame:
    """Every (group, bin) with its edges, from a small table of ranges."""
    grid = ranges.withColumn("Bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    low, high = bin_edges(F.col("_lo"), F.col("_hi"), F.col("Bin"), bins)
    return grid.select(*keys, F.col("Bin").cast("int"), "_lo", "_hi",
                       low.alias("BinLow"), high.alias("BinHigh"))


def grouped_histogram(df: DataFrame, value: str, keys: list[str], bins: int) -> DataFrame:
    """Equal-width histogram of ``value`` per group, empty bins included.

    Each group gets its own range (min to max, value +/- 0.5 when constant).
    The ranges are one row a group, ``bins`` times fewer than the result, and are
    broadcast, so that rows are counted where they are read: a group holding
    most of them never meets in one task.
    """
    vals = df.select(*keys, nan_to_null(F.col(value).cast("double")).alias("_x")) \
        .filter(F.col("_x").isNotNull())
    raw = vals.groupBy(*keys).agg(F.min("_x").alias("_min"), F.max("_x").alias("_max"))
    lo, hi = bin_range(F.col("_min"), F.col("_max"))
    ranges = raw.select(*keys, lo.alias("_lo"), hi.alias("_hi"))
    binned = (vals.join(F.broadcast(ranges), keys)
              .select(*keys, bin_index(F.col("_x"), F.col("_lo"), F.col("_hi"), bins).alias("Bin"))
              .groupBy(*keys, "Bin").agg(F.count(F.lit(1)).alias("Rows")))
    grid = _bin_grid(ranges, keys, bins)
    return (grid.join(binned, keys + ["Bin"], "left")
            .select(*keys, "Bin", "BinLow", "BinHigh",
                    F.coalesce(F.col("Rows"), F.lit(0)).cast("bigint").alias("Rows")))


def numeric_histograms(df: DataFrame, columns: list[str], bins: int = 40,
                       log_scale: bool = False) -> DataFrame:
    """Equal-width histograms of several columns from two scans.

    The first scan finds each column's range (and whether ``ln(1 + x)``
    applies: only when min >= 0 and max > 0); the second bins every column of
    a row at once and counts (column, bin) pairs, which partial aggregation
    reduces to at most columns x bins rows per task before the shuffle.
    """
    xs = {c: nan_to_null(F.col(c).cast("double")) for c in columns}
    raw = df.agg(*[F.struct(F.min(x).alias("mn"), F.max(x).alias("mx")).alias(c)
                   for c, x in xs.items()])
    ranges = []
    for c in columns:
        mn, mx = F.col(f"{c}.mn"), F.col(f"{c}.mx")
        logged = F.lit(log_scale) & (mn >= 0) & (mx > 0)
        lo = F.when(logged, F.log1p(mn)).otherwise(mn)
        hi = F.when(logged, F.log1p(mx)).otherwise(mx)
        lo2, hi2 = bin_range(lo, hi)
        ranges.append(F.struct(logged.alias("lg"), lo2.alias("lo"), hi2.alias("hi")).alias(c))
    rng = raw.select(*ranges)
    # The ranges are one row, read once per query as a scalar subquery.
    limits = rng.select(F.struct(*[F.col(c) for c in columns]).alias("r")).scalar()
    with_limits = df.select(*[x.alias(c) for c, x in xs.items()], limits.alias("_lim"))
    binned_cols = []
    for c in columns:
        r = F.col("_lim")[c]
        v = F.when(r["lg"], F.log1p(F.col(c))).otherwise(F.col(c))
        binned_cols.append(bin_index(v, r["lo"], r["hi"], bins).alias(c))
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    counts = (with_limits.select(*binned_cols)
              .selectExpr(f"stack({len(columns)}, {pairs}) as (ColumnName, Bin)")
              .filter(F.col("Bin").isNotNull())
              .groupBy("ColumnName", "Bin").agg(F.count(F.lit(1)).alias("Rows")))
    range_rows = (_stack_structs(rng, columns)
                  .filter(F.col("lo").isNotNull())
                  .select("ColumnName", F.col("lo").alias("_lo"), F.col("hi").alias("_hi")))
    grid = _bin_grid(range_rows, ["ColumnName"], bins)
    return (grid.join(counts, ["ColumnName", "Bin"], "left")
            .select("ColumnName", "Bin", "BinLow", "BinHigh",
                    F.coalesce(F.col("Rows"), F.lit(0)).cast("bigint").alias("Rows")))


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r for each pair (strict lower triangle) on rows where both exist.

    Rows are grouped by their pattern of present columns: within a pattern a
    column is either always present or always absent, so one aggregate of
    sums, cross-products, minima and maxima per pattern (a handful of groups,
    combined map-side before the shuffle) holds everything every pair needs.
    Values are shifted by their column minimum first, which keeps the sums of
    squares well conditioned. r is null for fewer than two rows or a column
    that is constant on the pair's rows.
    """
    k = len(columns)
    xs = [nan_to_null(F.col(c).cast("double")).alias(c) for c in columns]
    proj = df.select(*xs)
    mins = proj.agg(F.struct(*[F.min(c).alias(c) for c in columns])).scalar()
    shifted = (proj.select("*", mins.alias("_min"))
               .select(*[(F.col(c) - F.col("_min")[c]).alias(f"x{i}") for i, c in enumerate(columns)]))
    pattern = sum((F.when(F.col(f"x{i}").isNotNull(), F.lit(1 << i)).otherwise(F.lit(0))
                   for i in range(k)), F.lit(0))
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(k):
        xi = F.col(f"x{i}")
        aggs += [F.sum(xi).alias(f"s{i}"), F.min(xi).alias(f"lo{i}"), F.max(xi).alias(f"hi{i}")]
        aggs += [F.sum(xi * F.col(f"x{j}")).alias(f"p{i}_{j}") for j in range(i, k)]
    per_pattern = shifted.groupBy(pattern.alias("pat")).agg(*aggs)
    # Each pattern row becomes one row per pair it covers; pairs then sum up.
    pair_rows = []
    for i in range(k):
        for j in range(i + 1, k):
            pair_rows.append(
                f"'{columns[i]}', '{columns[j]}', {(1 << i) | (1 << j)}, s{i}, s{j}, p{i}_{i}, "
                f"p{j}_{j}, p{i}_{j}, lo{i}, hi{i}, lo{j}, hi{j}")
    cols = "ColumnA, ColumnB, mask, sx, sy, sxx, syy, sxy, xlo, xhi, ylo, yhi"
    stacked = per_pattern.selectExpr(
        "n", "pat", f"stack({len(pair_rows)}, {', '.join(pair_rows)}) as ({cols})")
    covered = stacked.filter(F.col("pat").bitwiseAND(F.col("mask")) == F.col("mask"))
    sums = covered.groupBy("ColumnA", "ColumnB").agg(
        F.sum("n").alias("n"), F.sum("sx").alias("sx"), F.sum("sy").alias("sy"),
        F.sum("sxx").alias("sxx"), F.sum("syy").alias("syy"), F.sum("sxy").alias("sxy"),
        F.min("xlo").alias("xlo"), F.max("xhi").alias("xhi"),
        F.min("ylo").alias("ylo"), F.max("yhi").alias("yhi"))
    pairs_all = df.sparkSession.createDataFrame(
        [(columns[i], columns[j]) for i in range(k) for j in range(i + 1, k)],
        "ColumnA string, ColumnB string")
    long = F.broadcast(pairs_all).join(sums, ["ColumnA", "ColumnB"], "left") \
        .withColumn("n", F.coalesce(F.col("n"), F.lit(0)))
    n = F.col("n").cast("double")
    cxx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    cyy = F.col("syy") - F.col("sy") * F.col("sy") / n
    cxy = F.col("sxy") - F.col("sx") * F.col("sy") / n
    varying = (F.col("xlo") < F.col("xhi")) & (F.col("ylo") < F.col("yhi"))
    r = F.when((F.col("n") >= 2) & varying & (cxx > 0) & (cyy > 0),
               F.least(F.greatest(cxy / F.sqrt(cxx * cyy), F.lit(-1.0)), F.lit(1.0)))
    return long.select("ColumnA", "ColumnB", F.col("n").cast("bigint").alias("Rows"), r.alias("R"))


def _numbers(df: DataFrame, columns: list[str]) -> DataFrame:
    """(ColumnName, x) for every row and column; NaN becomes null."""
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return (df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns])
            .selectExpr(f"stack({len(columns)}, {pairs}) as (ColumnName, x)"))


def _box_figures(values: DataFrame) -> DataFrame:
    """Box-plot figures of ``values`` (ColumnName, x; no nulls) for each ColumnName.

    The quartiles, one row a name, are broadcast back to the values.
    """
    quart = exact_quantiles(values, (0.25, 0.5, 0.75)).select(
        "ColumnName", *[F.col("_p")[i].alias(q) for i, q in enumerate(("Q1", "Median", "Q3"))])
    x, reach = F.col("x"), 1.5 * (F.col("Q3") - F.col("Q1"))
    low, high = F.col("Q1") - reach, F.col("Q3") + reach
    return values.join(F.broadcast(quart), "ColumnName").groupBy("ColumnName", "Q1", "Median", "Q3").agg(
        F.count(F.lit(1)).alias("N"),
        F.min(F.when(x >= low, x)).alias("LowWhisker"),
        F.max(F.when(x <= high, x)).alias("HighWhisker"),
        F.count_if((x < low) | (x > high)).alias("Outliers"))


def box_stats(df: DataFrame, columns: list[str], log_scale: bool = True) -> DataFrame:
    """Quartiles, whisker ends and outlier counts per column.

    With ``log_scale`` a column is taken as ``ln(1 + x)`` when its minimum is >= 0.
    """
    values = _numbers(df, columns).filter(F.col("x").isNotNull())
    scales = values.groupBy("ColumnName").agg((F.lit(log_scale) & (F.min("x") >= 0)).alias("Logged"))
    scaled = values.join(F.broadcast(scales), "ColumnName").select(
        "ColumnName", F.when(F.col("Logged"), F.log1p("x")).otherwise(F.col("x")).alias("x"))
    return (_box_figures(scaled).join(F.broadcast(scales), "ColumnName")
            .select("ColumnName", "Logged", "Q1", "Median", "Q3", "LowWhisker", "HighWhisker", "Outliers"))


def grouped_box_stats(values: DataFrame, key: str, value: str) -> DataFrame:
    """Box-plot figures of ``value`` for each value of ``key`` (raw scale)."""
    figures = _box_figures(values.select(F.col(key).alias("ColumnName"), F.col(value).alias("x")))
    return figures.select(F.col("ColumnName").alias(key), "N", "Q1", "Median", "Q3",
                          "LowWhisker", "HighWhisker", "Outliers")


def iqr_outliers(df: DataFrame, columns: list[str]) -> DataFrame:
    """Quartiles, 1.5 IQR fences and the count and share of rows outside them.

    The share is of all rows of the table, missing values included.
    """
    values = _numbers(df, columns)
    q1, q3 = F.col("_p")[0], F.col("_p")[1]
    fences = exact_quantiles(values, (0.25, 0.75)).select(
        "ColumnName", q1.alias("Q1"), q3.alias("Q3"),
        (q1 - 1.5 * (q3 - q1)).alias("LowerFence"), (q3 + 1.5 * (q3 - q1)).alias("UpperFence"))
    outside = (F.col("x") < F.col("LowerFence")) | (F.col("x") > F.col("UpperFence"))
    counted = values.join(F.broadcast(fences), "ColumnName", "left").groupBy(fences.columns).agg(
        F.count_if(outside).alias("Outliers"), F.count(F.lit(1)).alias("_rows"))
    return counted.select(*fences.columns, "Outliers",
                          round_half_even(100.0 * F.col("Outliers") / F.col("_rows"), 2).alias("OutlierPct"))
