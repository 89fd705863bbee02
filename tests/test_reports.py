"""Reports against DuckDB, and the drift measure against a direct computation."""

import os

import numpy as np
import pytest

from cardwatch.operators.drift import distribution_drift
from cardwatch.plans import reports
from cardwatch.plans.features import build_feature_table, build_new_feature_table
from cardwatch.plans.sql import reference_sql
from cardwatch.schema import MODEL_FEATURES
from tests.compare import assert_same_rows, duckdb_result


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", [reports.terminal_risk_alerts, reports.customer_spend_shift], ids=lambda j: j.__name__)
def test_reports_match_reference_sql(spark, data_root, dataset, job):
    data_dir = os.path.join(data_root, dataset)
    expected = duckdb_result(reference_sql(job.__name__), data_dir)
    assert len(expected)
    assert_same_rows(job(spark, data_dir), expected)


def largest_gap(old, new):
    points = np.union1d(old, new)
    share = [np.searchsorted(np.sort(side), points, side="right") / len(side) for side in (old, new)]
    return np.abs(share[0] - share[1]).max()


def test_drift_of_model_inputs(spark, small_dir):
    old, new = build_feature_table(spark, small_dir).toPandas(), build_new_feature_table(spark, small_dir).toPandas()
    got = {r.feature: r for r in reports.feature_drift_report(spark, small_dir).collect()}
    assert sorted(got) == sorted(MODEL_FEATURES)
    for name, row in got.items():
        a, b = old[name].dropna().to_numpy(float), new[name].dropna().to_numpy(float)
        assert (row.n_history, row.n_new) == (len(a), len(b))
        assert row.mean_history == pytest.approx(a.mean()) and row.mean_new == pytest.approx(b.mean())
        assert row.drift == pytest.approx(largest_gap(a, b))


def test_drift_of_odd_columns(spark):
    old = spark.createDataFrame([(1.0, None, 1.0), (2.0, None, 1.0), (None, None, 1.0)], "far double, none double, same double")
    new = spark.createDataFrame([(3.0, 1.0, 1.0)], old.schema)
    got = {r.feature: tuple(r)[1:] for r in distribution_drift(old, new, old.columns).collect()}
    assert got == {"far": (2, 1, 1.5, 3.0, 1.0), "none": (0, 1, None, 1.0, None), "same": (3, 1, 1.0, 1.0, 0.0)}
