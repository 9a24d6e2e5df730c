"""Typing, light preparation and derived loss features of policy rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.functions.parsing import (
    null_if_missing, parse_bool, parse_number, parse_timestamp)
from riskfold.functions.values import (
    has_claim, margin, nan_to_null, nans_to_nulls, policy_loss_ratio)
from riskfold.schema import NUMERIC_COLUMNS, POLICY_COLUMNS


def analysis_view(policies: DataFrame, date_col: str = "TransactionDate",
                  flag_col: str = "Claimed") -> DataFrame:
    """Prepare typed policy rows for tests and models, without imputation.

    Parses the transaction date (yyyy-MM-dd, optionally HH:mm:ss, real dates
    only), turns the claim flag text into a boolean (null when unreadable),
    turns NaN into null and adds ``Margin``. Nothing is filled or dropped.
    """
    df = nans_to_nulls(policies)
    return df.withColumns({
        date_col: parse_timestamp(F.col(date_col)),
        flag_col: parse_bool(F.col(flag_col)),
        "Margin": margin(),
    })


def policy_features(policies: DataFrame, date_col: str = "TransactionDate",
                    keep: list[str] | None = None) -> DataFrame:
    """Per-policy loss ratio, margin, claim indicator, transaction year and month.

    ``keep`` lists the input columns carried next to the features; by default
    the row's identity (CustomerID, ReceivedAt).
    """
    keep = ["CustomerID", "ReceivedAt"] if keep is None else keep
    premium = nan_to_null("TotalPremium")
    claims = nan_to_null("TotalClaims")
    tx = parse_timestamp(F.col(date_col))
    return policies.select(
        *keep,
        policy_loss_ratio(claims, premium).alias("LossRatio"),
        margin(premium, claims).alias("Margin"),
        has_claim(claims).alias("HasClaim"),
        F.year(tx).alias("TransactionYear"),
        F.date_format(tx, "yyyy-MM").alias("TransactionMonth"),
    )


def margin_no_nan() -> Column:
    """Premium minus claims with NaN amounts read as missing."""
    return margin(nan_to_null("TotalPremium"), nan_to_null("TotalClaims"))


def with_loss_features(df: DataFrame) -> DataFrame:
    """Add LossRatio and HasClaim next to existing columns (NaN as null)."""
    premium = nan_to_null("TotalPremium")
    claims = nan_to_null("TotalClaims")
    return df.withColumns({
        "LossRatio": policy_loss_ratio(claims, premium),
        "HasClaim": has_claim(claims),
    })


# Stored gender labels accepted by the gender tests, and what they mean.
GENDER_LABELS = {"Female": "Female", "F": "Female", "female": "Female",
                 "Male": "Male", "M": "Male", "male": "Male"}


def gender_normalised(policies: DataFrame, col: str = "Gender",
                      mapping: dict[str, str] | None = None) -> DataFrame:
    """Keep rows whose label is recognised exactly and map it to its meaning."""
    mapping = GENDER_LABELS if mapping is None else mapping
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return (policies.filter(F.col(col).isin(*mapping.keys()))
            .select("CustomerID", "ReceivedAt", F.col(col).alias("GenderRaw"),
                    lookup[F.col(col)].alias("Gender")))


def claimants(df: DataFrame, by: str = "flag", flag_col: str = "Claimed",
              amount_col: str = "TotalClaims") -> DataFrame:
    """Policies with a claim, by the parsed flag or by a positive amount."""
    if by == "flag":
        return df.filter(F.col(flag_col))
    return df.filter(F.col(amount_col) > 0)


def cast_feed_types(feed: DataFrame, numeric: list[str] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type raw text rows by column role without filling anything.

    Missing tokens become null everywhere; numbers must be plain decimal text;
    dates are yyyy-MM-dd with an optional time after a space or ``T``; the claim
    flag is true/false ignoring case. Text columns keep their exact text.
    """
    numeric = NUMERIC_COLUMNS if numeric is None else numeric
    out = []
    for name in POLICY_COLUMNS:
        raw = null_if_missing(F.col(name))
        if name in numeric:
            out.append(parse_number(raw).alias(name))
        elif name == "TransactionDate":
            out.append(parse_timestamp(raw, allow_t=True).alias(name))
        elif name == "Claimed":
            out.append(parse_bool(raw).alias(name))
        else:
            out.append(raw.alias(name))
    return feed.select("SourceFile", "LineNo", *out, *keep)


def premium_claims_log_points(policies: DataFrame, hue: str = "Province",
                              max_groups: int = 12) -> DataFrame:
    """Log-scaled premium and claims per policy for the first groups of ``hue``.

    Keeps rows with positive premium and non-negative claims. Groups are ordered
    by their smallest CustomerID (then by label) and the first ``max_groups``
    kept; the chosen labels form a bounded table that is broadcast back.
    """
    kept = policies.filter(
        (F.col("TotalPremium") > 0) & ~F.isnan("TotalPremium")
        & (F.col("TotalClaims") >= 0) & ~F.isnan("TotalClaims")
        & F.col(hue).isNotNull())
    firsts = kept.groupBy(hue).agg(F.min("CustomerID").alias("_first"))
    chosen = firsts.orderBy(F.col("_first").asc_nulls_last(), F.col(hue)).limit(max_groups)
    return (kept.join(F.broadcast(chosen.select(hue)), hue, "left_semi")
            .select("CustomerID", hue,
                    F.log1p("TotalPremium").alias("LogPremium"),
                    F.log1p("TotalClaims").alias("LogClaims")))
