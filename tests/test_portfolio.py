import pytest

from riskfold.plans import portfolio as P
from tests.compare import assert_same_rows, duckdb_frame

CASES = [
    (P.loss_ratio_breakdown, P.LOSS_RATIO_BREAKDOWN_SQL),
    (P.loss_ratio_all_dimensions, P.LOSS_RATIO_ALL_DIMENSIONS_SQL),
    (P.portfolio_loss_ratio, P.PORTFOLIO_LOSS_RATIO_SQL),
    (P.province_metrics, P.PROVINCE_METRICS_SQL),
    (P.risk_profit_matrix, P.RISK_PROFIT_MATRIX_SQL),
    (P.gender_risk_profile, P.GENDER_RISK_PROFILE_SQL),
    (P.claim_kpis, P.CLAIM_KPIS_SQL),
    (P.claim_frequency_by_segment, P.CLAIM_FREQUENCY_BY_SEGMENT_SQL),
    (P.loss_ratio_pivot, P.LOSS_RATIO_PIVOT_SQL),
    (P.contingency_table, P.CONTINGENCY_TABLE_SQL),
    (P.cover_type_mix, P.COVER_TYPE_MIX_SQL),
    (P.monthly_trend, P.MONTHLY_TREND_SQL),
    (P.tail_concentration, P.TAIL_CONCENTRATION_SQL),
    (P.claims_development, P.CLAIMS_DEVELOPMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    tables = f"{data_root}/{folder}"
    assert_same_rows(job(spark, tables), duckdb_frame(tables, sql))
