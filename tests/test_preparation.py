import pytest

from riskfold.plans import preparation as P
from riskfold.plans import rankings as R
from tests.compare import assert_same_rows, duckdb_frame

CASES = [
    (P.analysis_view, P.ANALYSIS_VIEW_SQL),
    (P.policy_features, P.POLICY_FEATURES_SQL),
    (P.gender_normalised, P.GENDER_NORMALISED_SQL),
    (P.premium_claims_log_points, P.PREMIUM_CLAIMS_LOG_POINTS_SQL),
    (P.cast_feed_types, P.CAST_FEED_TYPES_SQL),
    (P.current_policies, P.CURRENT_POLICIES_SQL),
    (R.top_claims, R.TOP_CLAIMS_SQL),
    (R.top_makes, R.TOP_MAKES_SQL),
    (R.bottom_makes, R.BOTTOM_MAKES_SQL),
    (R.top_zip_loss_ratio, R.TOP_ZIP_LOSS_RATIO_SQL),
    (R.ab_zip_pair, R.AB_ZIP_PAIR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    tables = f"{data_root}/{folder}"
    assert_same_rows(job(spark, tables), duckdb_frame(tables, sql))
