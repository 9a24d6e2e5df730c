import pytest

from riskfold.plans import scores as S
from tests.compare import assert_same_rows, duckdb_frame

CASES = [
    (S.evaluate_regression, S.EVALUATE_REGRESSION_SQL),
    (S.evaluate_classification, S.EVALUATE_CLASSIFICATION_SQL),
    (S.classification_report, S.CLASSIFICATION_REPORT_SQL),
    (S.confusion_matrix, S.CONFUSION_MATRIX_SQL),
    (S.residual_diagnostics, S.RESIDUAL_DIAGNOSTICS_SQL),
    (S.model_leaderboard, S.MODEL_LEADERBOARD_SQL),
    (S.pricing_table, S.PRICING_TABLE_SQL),
    (S.pricing_summary, S.PRICING_SUMMARY_SQL),
    (S.premium_gap, S.PREMIUM_GAP_SQL),
    (S.premium_gap_histogram, S.PREMIUM_GAP_HISTOGRAM_SQL),
    (S.repricing_impact, S.REPRICING_IMPACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    tables = f"{data_root}/{folder}"
    assert_same_rows(job(spark, tables), duckdb_frame(tables, sql), rel=1e-8, abs_tol=1e-8)
