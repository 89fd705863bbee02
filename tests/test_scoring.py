import os

import numpy as np

from cardwatch.operators.features import extract_features
from cardwatch.operators.scoring import score_with_predictor
from cardwatch.plans import datasets
from tests.compare import assert_same_rows, duckdb_result

# Test predictor: no score for every 97th transaction, else the amount in steps of 25, capped at 16 steps.
FIXED_SCORER_SQL = """
SELECT TRANSACTION_ID,
       CASE WHEN TRANSACTION_ID % 97 = 0 OR TX_AMOUNT IS NULL OR TRANSACTION_ID IS NULL THEN NULL
            ELSE CAST(least(floor(TX_AMOUNT / 25), 16) AS DOUBLE) / 16 END AS score
FROM card_tx_new
"""


def make_fixed_scorer():
    def predict(x: np.ndarray) -> np.ndarray:
        ids, amounts = x[:, 0], x[:, 1]
        if np.any(ids % 97 == 0):
            raise ValueError("made-up failure for every 97th transaction")
        return np.minimum(np.floor(amounts / 25), 16) / 16

    return predict


def test_external_predictor_scores_and_isolates_failures(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    feats = extract_features(datasets.new_transactions(spark, data_dir))
    scored = score_with_predictor(
        feats, make_fixed_scorer, features=["TRANSACTION_ID", "TX_AMOUNT"], batch_size=64
    ).select("TRANSACTION_ID", "score")
    assert_same_rows(scored, duckdb_result(FIXED_SCORER_SQL, data_dir))
