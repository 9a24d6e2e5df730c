"""Column roles of the policy tables.

Every operator takes column names as parameters; these lists are only the
defaults for the standard 21-column policy layout plus its two arrival columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "CustomerID"

# The 21 policy columns in their delivered order.
POLICY_COLUMNS = [
    "CustomerID", "Age", "Gender", "Province", "VehicleType", "AnnualIncome",
    "RiskScore", "AnnualPremium", "Deductible", "NCD", "PastClaims", "Claimed",
    "ClaimAmount", "TotalPremium", "TotalClaims", "CoverType", "AutoMake",
    "VehicleModel", "CustomValueEstimate", "ZipCode", "TransactionDate",
]

# Columns that hold numbers (typed as double when parsed from text).
NUMERIC_COLUMNS = [
    "Age", "AnnualIncome", "RiskScore", "AnnualPremium", "Deductible", "NCD",
    "PastClaims", "ClaimAmount", "TotalPremium", "TotalClaims",
    "CustomValueEstimate", "ZipCode",
]

DATE_COLUMN = "TransactionDate"
CLAIM_FLAG = "Claimed"

# Numeric columns described by the profiling reports (ZipCode is a code).
PROFILED_NUMERIC = [
    "Age", "AnnualIncome", "RiskScore", "AnnualPremium", "Deductible", "NCD",
    "PastClaims", "ClaimAmount", "TotalPremium", "TotalClaims",
    "CustomValueEstimate",
]

# Segment columns with a small set of labels.
SEGMENT_COLUMNS = ["Province", "VehicleType", "Gender", "CoverType", "AutoMake"]

# Columns prone to heavy tails, used by the box-plot and outlier reports.
OUTLIER_COLUMNS = ["TotalPremium", "TotalClaims", "CustomValueEstimate", "AnnualIncome"]

# Text tokens that upload files use for a missing value (compared after trimming).
MISSING_TOKENS = ["NA", "N/A", "n/a", "#N/A", "null", "None", "nan", "NaN", "-"]

# Declared schema of raw upload rows: file, line and the 21 columns as text.
FEED_SCHEMA = T.StructType(
    [T.StructField("SourceFile", T.StringType()), T.StructField("LineNo", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in POLICY_COLUMNS]
)
