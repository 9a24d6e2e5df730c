"""Model inputs: label codes, numeric features and exact seeded splits."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold.functions.parsing import parse_bool, parse_timestamp
from riskfold.functions.values import nan_to_null
from riskfold.session import shared_root

# Text columns encoded as codes for the models.
ENCODED_COLUMNS = ["Gender", "Province", "VehicleType", "CoverType", "AutoMake"]

# Stored policy columns the model features and labels are built from.
MODEL_INPUT_COLUMNS = [
    "Age", "Gender", "Province", "VehicleType", "AnnualIncome", "RiskScore", "AnnualPremium",
    "Deductible", "NCD", "PastClaims", "Claimed", "TotalPremium", "TotalClaims", "CoverType",
    "AutoMake", "CustomValueEstimate", "ZipCode", "TransactionDate",
]

# The 19 model features, in output order.
FEATURE_COLUMNS = [
    "Age", "Gender", "Province", "VehicleType", "AnnualIncome", "RiskScore", "AnnualPremium",
    "Deductible", "NCD", "PastClaims", "TotalPremium", "CoverType", "AutoMake",
    "CustomValueEstimate", "ZipCode", "TxYear", "TxMonth", "ValuePerNCD", "ClaimHistory",
]


def label_encoding(policies: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Codes of each column's distinct values in code-point order, from 0.

    Null is encoded as the text ``nan``. The distinct labels are cut into ordered
    ranges, kept in the shared folder, and numbered within each; a range's first
    code follows from the sizes of those before it. So no task holds all labels
    of a column, however many it has.
    """
    columns = columns or ENCODED_COLUMNS
    pairs = ", ".join(f"'{c}', coalesce(CAST(`{c}` AS STRING), 'nan')" for c in columns)
    labels = (policies.selectExpr(f"stack({len(columns)}, {pairs}) as (ColumnName, Value)")
              .distinct())
    shared_root(policies.sparkSession)
    ranges = labels.repartitionByRange("ColumnName", "Value").withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy("ColumnName").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.groupBy("ColumnName", "_range").agg(F.count(F.lit(1)).alias("_n"))
              .select("ColumnName", "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy("ColumnName", "_range").orderBy("Value")
    # One row per range and column, fewer than columns and partitions together: small enough to broadcast.
    return (ranges.withColumn("_place", F.row_number().over(within)).join(F.broadcast(starts), ["ColumnName", "_range"])
            .select("ColumnName", "Value", (F.col("_start") + F.col("_place") - 1).cast("int").alias("Code")))


def encode(df: DataFrame, codes: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace each text column by its code from a ``label_encoding`` table.

    Text without a code, as new rows may have, counts as missing: it gets the code of ``nan``, or
    null where the table has none.

    Each lookup is an equi-join with a table of distinct labels; adaptive
    execution broadcasts it when its runtime size is small, which it is for
    label columns.
    """
    columns = columns or ENCODED_COLUMNS
    out = df
    for c in columns:
        table = (codes.filter(F.col("ColumnName") == c)
                 .select(F.col("Value").alias(f"_v_{c}"), F.col("Code").alias(f"_c_{c}")))
        out = (out.withColumn(f"_k_{c}", F.coalesce(F.col(c).cast("string"), F.lit("nan")))
               .join(table, F.col(f"_k_{c}") == F.col(f"_v_{c}"), "left")
               .withColumn(c, F.coalesce(f"_c_{c}", table.where(F.col(f"_v_{c}") == "nan").select(f"_c_{c}").scalar()))
               .drop(f"_k_{c}", f"_v_{c}", f"_c_{c}"))
    return out


def model_features(current: DataFrame, codes: DataFrame, base_year: int = 2020,
                   key: tuple[str, ...] = ("CustomerID",)) -> DataFrame:
    """Numeric model input per policy: date parts, ratios and label codes.

    ``current`` holds one row per policy, or per ``key``, which is carried. Nothing is filled; NaN becomes null.
    Claimed (parsed) and TotalClaims are carried as labels.
    """
    tx = parse_timestamp(F.col("TransactionDate"))
    d = lambda c: nan_to_null(F.col(c).cast("double"))
    base = current.select(
        *key, d("Age").alias("Age"), "Gender", "Province", "VehicleType",
        d("AnnualIncome").alias("AnnualIncome"), d("RiskScore").alias("RiskScore"),
        d("AnnualPremium").alias("AnnualPremium"), d("Deductible").alias("Deductible"),
        d("NCD").alias("NCD"), d("PastClaims").alias("PastClaims"),
        d("TotalPremium").alias("TotalPremium"), "CoverType", "AutoMake",
        d("CustomValueEstimate").alias("CustomValueEstimate"), d("ZipCode").alias("ZipCode"),
        F.year(tx).alias("TxYear"), F.month(tx).alias("TxMonth"),
        parse_bool(F.col("Claimed")).alias("Claimed"), d("TotalClaims").alias("TotalClaims"))
    divisor = F.col("TxYear") - base_year + 1
    feats = base.withColumns({
        "ValuePerNCD": F.try_divide(F.col("CustomValueEstimate"), F.col("NCD") + 1),
        "ClaimHistory": F.when(divisor > 0, F.col("PastClaims") / divisor),
    })
    encoded = encode(feats, codes)
    return encoded.select(*key, *[F.col(c).cast("int") if c in ENCODED_COLUMNS
                                          or c in ("TxYear", "TxMonth") else F.col(c)
                                          for c in FEATURE_COLUMNS],
                          "Claimed", "TotalClaims")


def _quota(n, fraction: float):
    """ceil(fraction * n) in exact decimal arithmetic."""
    return F.ceil(n.cast("decimal(38,0)") * F.lit(Decimal(str(fraction)))).cast("bigint")


def seeded_split(df: DataFrame, key: str = "CustomerID", fraction: float = 0.2, seed: int = 42,
                 stratum: str | None = None) -> DataFrame:
    """Mark exactly ceil(fraction * n) rows as test rows, chosen by a seeded hash.

    Rows are ordered by ``xxhash64(seed, key)`` (then key), which is random
    with respect to every column and independent of input order and
    partitioning; the first ones are the test rows. To avoid a global sort
    the hash is cut into 65,536 ordered buckets: bucket counts are tiny, so
    their running totals decide every bucket wholly in or out except one
    boundary bucket per stratum, and only that bucket's rows are numbered.

    With ``stratum``, each class gets floor(fraction * size) test rows plus
    one more for the classes with the largest remainders until the total is
    ceil(fraction * n), so each class is within one row of its share.
    The narrow hashed projection is checkpointed once, so the passes (bucket
    counts, class sizes, marking) do not recompute the input.
    Returns key, the stratum (if any) and IsTest.
    """
    strata = [stratum] if stratum else []
    h = F.xxhash64(F.lit(str(seed)), F.col(key).cast("string"))
    # Every pass below reads this narrow projection; checkpointing it to the
    # shared folder computes the input once and cuts its lineage.
    shared_root(df.sparkSession)
    rows = df.select(key, *strata, h.alias("_h"), F.shiftright(h, 48).alias("_b")).checkpoint()
    buckets = rows.groupBy(*strata, "_b").agg(F.count(F.lit(1)).alias("_n"))
    sizes = buckets.groupBy(*strata).agg(F.sum("_n").alias("_size"))
    if strata:
        frac = Decimal(str(fraction))
        exact = F.col("_size").cast("decimal(38,0)") * F.lit(frac)
        sizes = sizes.withColumns({"_floor": F.floor(exact).cast("bigint"),
                                   "_rem": exact - F.floor(exact)})
        # Test rows still to hand out after every class got its floor share.
        extra = sizes.agg(_quota(F.sum("_size"), fraction) - F.sum("_floor")).scalar()
        # One row per class: the ordering window runs over the few classes only.
        w = Window.orderBy(F.col("_rem").desc(), F.col(stratum).asc_nulls_last())
        quotas = (sizes.withColumn("_rank", F.row_number().over(w))
                  .select(*strata, (F.col("_floor") + F.when(F.col("_rank") <= extra, 1)
                                    .otherwise(0)).alias("_quota")))
    else:
        quotas = None
    wb = (Window.partitionBy(*strata).orderBy("_b")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = (buckets.withColumn("_after", F.sum("_n").over(wb))
           .withColumn("_before", F.col("_after") - F.col("_n")))
    if strata:
        cum = cum.join(quotas, strata)
    else:
        cum = cum.withColumn("_quota", sizes.agg(_quota(F.sum("_size"), fraction)).scalar())
    # At most 65,536 buckets per stratum: a bounded table, broadcast to the rows.
    plan = cum.select(*strata, "_b", "_before", "_after", "_quota")
    marked = rows.join(F.broadcast(plan), strata + ["_b"])
    boundary = (F.col("_before") < F.col("_quota")) & (F.col("_after") > F.col("_quota"))
    inner = marked.filter(~boundary).select(
        key, *strata, (F.col("_after") <= F.col("_quota")).alias("IsTest"))
    wr = Window.partitionBy(*strata, "_b").orderBy("_h", key)
    edge = (marked.filter(boundary)
            .select(key, *strata, (F.col("_before") + F.row_number().over(wr) <= F.col("_quota"))
                    .alias("IsTest")))
    return inner.unionByName(edge)


def align_features(df: DataFrame, features: list[str], key: str | None = "CustomerID",
                   fill: float = 0.0) -> DataFrame:
    """Reorder columns to a model's feature list, add absent ones as ``fill``, drop extras.

    Lets a frame built from a different table layout be scored by a fitted model.
    """
    present = set(df.columns)
    cols = [F.col(c).cast("double").alias(c) if c in present else F.lit(fill).cast("double").alias(c)
            for c in features]
    return df.select(*([key] if key and key in present else []), *cols)


def prepare_features(current: DataFrame, target: str = "TotalClaims", drop: tuple[str, ...] = (), test_share: float = 0.2,
                     seed: int = 42, key: str = "CustomerID", leaking: tuple[str, ...] = ("ClaimAmount", "TotalClaims", "Claimed"),
                     date_col: str = "TransactionDate") -> DataFrame:
    """A training table for any target: features, Target and IsTest, one row per row of ``current``.

    ``leaking`` columns tell the outcome and are never features; unknown names in ``drop`` are
    ignored. Text becomes label codes, the date its year and month, numbers doubles with NaN as null.
    Nothing is filled and no row is dropped.
    """
    number = lambda c: nan_to_null(F.col(c).cast("double"))
    is_text = lambda c: current.schema[c].dataType.simpleString() == "string"
    used = [c for c in current.columns if c not in (key, target, *leaking, *drop)]
    texts = [c for c in used if is_text(c) and c != date_col]
    flag = target == "Claimed"
    # A text target is encoded like a feature, under its own name.
    encoded = texts + ([target] if is_text(target) and not flag else [])
    out = current.select(key, *used, target)
    if encoded:
        shared_root(current.sparkSession)
        out = encode(out, label_encoding(current, encoded).checkpoint(), encoded)
    tx = parse_timestamp(F.col(date_col))
    values = []
    for c in used:
        if c == date_col:
            continue
        values.append(F.col(c).cast("int") if c in texts else number(c).alias(c))
    if date_col in used:
        values += [F.year(tx).alias("TxYear"), F.month(tx).alias("TxMonth")]
    goal = parse_bool(F.col(target)).cast("double") if flag else number(target)
    split = seeded_split(current.select(key), key, test_share, seed)
    return out.select(key, *values, goal.alias("Target")).join(split, key)
