"""What model data reads of the policies table."""

import pytest

from riskfold.operators import features
from riskfold.plans import modelling


@pytest.mark.parametrize("split", ["severity_split", "claim_split"])
def test_codes_and_splits_shuffle_only_their_own_columns(spark, sf001, monkeypatch, split):
    data = modelling.ModelData(spark, sf001)
    monkeypatch.setattr(data, "path", lambda name, root=modelling.run_folder(spark, "test"): f"{root}/{name}")
    carried, reduce = [], modelling.current.latest_versions
    monkeypatch.setattr(modelling.current, "latest_versions", lambda *a, **k: carried.append(k["columns"]) or reduce(*a, **k))
    train, test = getattr(data, split)()
    assert carried == [features.ENCODED_COLUMNS, ["CustomerID", "Claimed", "TotalClaims"]]
    assert test.count() == -(-(train.count() + test.count()) // 5)
