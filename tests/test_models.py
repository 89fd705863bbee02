import os

import pytest
from cardwatch.operators.features import extract_features
from cardwatch.plans import datasets, models


@pytest.fixture(scope="module")
def fitted(spark, mid_dir):
    history = extract_features(datasets.history(spark, mid_dir))
    model = models.fit_on_features(spark, history, rounds=10)
    new = extract_features(datasets.new_transactions(spark, mid_dir))
    return model, new


def test_walk_forward_uses_known_labels_only(spark, mid_dir):
    got = {str(r.month): r for r in models.walk_forward_validation(spark, mid_dir, ["2025-08", "2025-09"], rounds=5).collect()}
    tx = datasets.history(spark, mid_dir).where("TX_FRAUD is not null")
    for month, known, end in (("2025-08-01", "2025-07-25", "2025-09-01"), ("2025-09-01", "2025-08-25", "2025-10-01")):
        assert got[month].n_train == tx.where(f"TX_DATETIME < timestamp'{known} 00:00:00'").count()
        whole = tx.where(f"TX_DATETIME >= timestamp'{month} 00:00:00' and TX_DATETIME < timestamp'{end} 00:00:00' and TX_AMOUNT is not null")
        assert 0 <= whole.count() - got[month].n_test <= 5 and got[month].n_test_fraud <= whole.where("TX_FRAUD = 1").count()
        both_labels = 0 < got[month].n_test_fraud and tx.where(f"TX_DATETIME < timestamp'{known} 00:00:00' and TX_FRAUD = 1").count() > 0
        assert (got[month].auc is not None) == both_labels and 0 <= (got[month].auc or 0) <= 1
