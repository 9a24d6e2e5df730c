import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold.operators import profiling
from riskfold.operators.quantiles import exact_quantiles
from riskfold.plans import profiling as P
from tests.compare import assert_same_rows, duckdb_frame

CASES = [
    (P.table_overview, P.TABLE_OVERVIEW_SQL),
    (P.table_preview, P.TABLE_PREVIEW_SQL),
    (P.column_profile, P.COLUMN_PROFILE_SQL),
    (P.numeric_summary, P.NUMERIC_SUMMARY_SQL),
    (P.categorical_top_values, P.CATEGORICAL_TOP_VALUES_SQL),
    (P.numeric_histograms, P.NUMERIC_HISTOGRAMS_SQL),
    (P.margin_histogram_zip_pair, P.MARGIN_HISTOGRAM_ZIP_PAIR_SQL),
    (P.correlation_matrix, P.CORRELATION_MATRIX_SQL),
    (P.box_stats, P.BOX_STATS_SQL),
    (P.claim_box_stats_by_segment, P.CLAIM_BOX_STATS_BY_SEGMENT_SQL),
    (P.iqr_outliers, P.IQR_OUTLIERS_SQL),
    (P.missing_summary, P.MISSING_SUMMARY_SQL),
    (P.missing_profile, P.MISSING_PROFILE_SQL),
    (P.missing_fill_values, P.MISSING_FILL_VALUES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    tables = f"{data_root}/{folder}"
    assert_same_rows(job(spark, tables), duckdb_frame(tables, sql), rel=1e-8, abs_tol=1e-8)


def test_exact_quantiles_of_many_distinct_values(spark):
    # Brackets are narrow only for large columns; one value fills half of the second one.
    rows = spark.range(200_000).selectExpr("stack(2, 'a', CAST(id * 0.5 AS DOUBLE), 'b', "
                                           "CAST(greatest(id, 100000) AS DOUBLE)) AS (ColumnName, x)")
    got = {r["ColumnName"]: r["_p"] for r in exact_quantiles(rows, (0.0, 0.25, 0.5, 0.95, 1.0)).collect()}
    assert got["a"] == pytest.approx([0.0, 24999.875, 49999.75, 94999.525, 99999.5], rel=1e-12)
    assert got["b"] == pytest.approx([100000.0, 100000.0, 100000.0, 189999.05, 199999.0], rel=1e-12)


def test_value_text_has_no_exponent(spark):
    values = [12345678.9, 45.0, 1e20, 0.00012, -2.5e15, 0.1]
    texts = spark.createDataFrame([(v,) for v in values], "x double").select(profiling.value_text(F.col("x"), T.DoubleType()))
    assert [r[0] for r in texts.collect()] == [
        "12345678.9", "45.0", "100000000000000000000.0", "0.00012", "-2500000000000000.0", "0.1"]
