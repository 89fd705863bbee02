import math
import re
from datetime import datetime, timedelta, timezone
from fractions import Fraction

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cardwatch.operators.features import customer_specs, extract_features
from cardwatch.operators.windows import Trailing, add_trailing, rolling_avg, trailing_stats
from cardwatch.schema import FEATURE_TABLE_NAMES, TX_SCHEMA

UTC = timezone.utc
START = datetime(2018, 4, 1, tzinfo=UTC)


def tx_row(i, ts, customer, terminal, amount, fraud):
    secs = None if ts is None else int((ts - START).total_seconds())
    return (i, ts, customer, terminal, amount, secs, None if secs is None else secs // 86400, fraud, fraud)


# Made-up transactions for the test: frame edges, same-second peers, night and weekend edges (UTC).
GOLDEN = [
    tx_row(1, datetime(2018, 4, 1, 0, 0, 0, tzinfo=UTC), 1, 10, 10.0, 0),
    tx_row(2, datetime(2018, 4, 1, 6, 59, 59, tzinfo=UTC), 1, 10, 20.0, 1),
    tx_row(3, datetime(2018, 4, 1, 7, 0, 0, tzinfo=UTC), 2, 10, 30.0, 0),
    tx_row(4, datetime(2018, 4, 2, 0, 0, 0, tzinfo=UTC), 1, 20, 60.0, 0),
    tx_row(5, datetime(2018, 4, 2, 0, 0, 1, tzinfo=UTC), 1, 10, 40.0, 0),
    tx_row(6, datetime(2018, 4, 6, 23, 59, 59, 100000, tzinfo=UTC), 2, 20, 50.0, 0),
    tx_row(7, datetime(2018, 4, 6, 23, 59, 59, 900000, tzinfo=UTC), 2, 20, 70.0, 1),
    tx_row(8, datetime(2018, 4, 7, 0, 0, 0, tzinfo=UTC), 3, 30, 300.0, 1),
    tx_row(9, datetime(2018, 4, 8, 0, 0, 0, tzinfo=UTC), 1, 10, 70.0, 0),
    tx_row(10, datetime(2018, 5, 1, 0, 0, 0, tzinfo=UTC), 1, 10, 100.0, 0),
    tx_row(11, datetime(2018, 5, 1, 0, 0, 1, tzinfo=UTC), 1, 10, 40.0, 1),
]

F_ = Fraction
# id: night, weekend, then customer (n, avg) and terminal (n, risk) for 1, 7 and 30 days.
EXPECTED = {
    1: (1, 1, 1, 10, 1, 10, 1, 10, 1, 0, 1, 0, 1, 0),
    2: (1, 1, 2, 15, 2, 15, 2, 15, 2, F_(1, 2), 2, F_(1, 2), 2, F_(1, 2)),
    3: (0, 1, 1, 30, 1, 30, 1, 30, 3, F_(1, 3), 3, F_(1, 3), 3, F_(1, 3)),
    4: (1, 0, 3, 30, 3, 30, 3, 30, 1, 0, 1, 0, 1, 0),
    5: (1, 0, 3, 40, 4, F_(65, 2), 4, F_(65, 2), 3, F_(1, 3), 4, F_(1, 4), 4, F_(1, 4)),
    6: (0, 0, 2, 60, 3, 50, 3, 50, 2, F_(1, 2), 3, F_(1, 3), 3, F_(1, 3)),
    7: (0, 0, 2, 60, 3, 50, 3, 50, 2, F_(1, 2), 3, F_(1, 3), 3, F_(1, 3)),
    8: (1, 1, 1, 300, 1, 300, 1, 300, 1, 1, 1, 1, 1, 1),
    9: (1, 1, 1, 70, 5, 40, 5, 40, 1, 0, 5, F_(1, 5), 5, F_(1, 5)),
    10: (1, 0, 1, 100, 1, 100, 6, 50, 1, 0, 1, 0, 6, F_(1, 6)),
    11: (1, 0, 2, 70, 2, 70, 6, 55, 2, F_(1, 2), 2, F_(1, 2), 6, F_(1, 3)),
}


def _as_expected_order(row):
    # Feature table order -> (night, weekend, c n1, c avg1, c n7, c avg7, c n30, c avg30, t n1, t r1, ...).
    r = row.asDict()
    out = [r["TX_DURING_NIGHT"], r["TX_DURING_WEEKEND"]]
    for d in (1, 7, 30):
        out += [r[f"CUSTOMER_ID_NB_TX_{d}DAY_WINDOW"], r[f"CUSTOMER_ID_AVG_AMOUNT_{d}DAY_WINDOW"]]
    for d in (1, 7, 30):
        out += [r[f"TERMINAL_ID_NB_TX_{d}DAY_WINDOW"], r[f"TERMINAL_ID_RISK_{d}DAY_WINDOW"]]
    return out


@pytest.mark.parametrize("strategy", ["prefix", "window"])
def test_golden_rows(spark, strategy):
    df = spark.createDataFrame(GOLDEN, TX_SCHEMA)
    out = extract_features(df, strategy=strategy)
    assert out.columns == FEATURE_TABLE_NAMES
    rows = {r["TRANSACTION_ID"]: r for r in out.collect()}
    assert sorted(rows) == list(range(1, 12))
    for i, expected in EXPECTED.items():
        got = _as_expected_order(rows[i])
        for g, e in zip(got, expected):
            assert g == pytest.approx(float(e), rel=1e-12), (i, got, expected)


def test_input_order_does_not_matter(spark):
    a = extract_features(spark.createDataFrame(GOLDEN, TX_SCHEMA)).collect()
    b = extract_features(spark.createDataFrame(list(reversed(GOLDEN)), TX_SCHEMA).repartition(3)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_nulls_and_empty_input(spark):
    t0 = datetime(2024, 1, 1, 12, tzinfo=UTC)
    rows = [
        tx_row(1, t0, 1, 5, None, None),  # null amount and label: counted, not averaged
        tx_row(2, t0 + timedelta(seconds=10), 1, 5, 20.0, 1),
        tx_row(3, None, 1, 5, 7.0, 0),  # null time: flags 0, frame = null-time rows of the key
        tx_row(4, None, 1, 6, 9.0, 1),
        tx_row(5, t0, None, None, 3.0, 0),  # null keys form one group
        tx_row(6, t0 + timedelta(seconds=5), None, None, 5.0, 1),
        tx_row(7, None, 2, 7, None, None),  # all-null frame averages to null
    ]
    out = {r["TRANSACTION_ID"]: r for r in extract_features(spark.createDataFrame(rows, TX_SCHEMA)).collect()}
    assert out[1]["CUSTOMER_ID_NB_TX_1DAY_WINDOW"] == 1
    assert out[1]["CUSTOMER_ID_AVG_AMOUNT_1DAY_WINDOW"] is None
    assert out[1]["TERMINAL_ID_RISK_1DAY_WINDOW"] is None
    assert out[2]["CUSTOMER_ID_NB_TX_1DAY_WINDOW"] == 2
    assert out[2]["CUSTOMER_ID_AVG_AMOUNT_1DAY_WINDOW"] == 20.0
    assert out[2]["TERMINAL_ID_RISK_30DAY_WINDOW"] == 1.0
    assert (out[3]["TX_DURING_NIGHT"], out[3]["TX_DURING_WEEKEND"]) == (0, 0)
    assert out[3]["CUSTOMER_ID_NB_TX_30DAY_WINDOW"] == 2
    assert out[3]["CUSTOMER_ID_AVG_AMOUNT_7DAY_WINDOW"] == 8.0
    assert out[3]["TERMINAL_ID_NB_TX_1DAY_WINDOW"] == 1
    assert out[6]["CUSTOMER_ID_NB_TX_1DAY_WINDOW"] == 2
    assert out[6]["TERMINAL_ID_RISK_1DAY_WINDOW"] == 0.5
    assert out[7]["CUSTOMER_ID_AVG_AMOUNT_1DAY_WINDOW"] is None
    assert out[7]["TERMINAL_ID_RISK_1DAY_WINDOW"] is None
    empty = extract_features(spark.createDataFrame([], TX_SCHEMA))
    assert empty.columns == FEATURE_TABLE_NAMES and empty.count() == 0


def _brute_force(rows, key_idx, value_idx, n):
    """Count and mean of non-null values over each row's frame, computed directly."""
    out = []
    for r in rows:
        s = None if r[1] is None else int(r[1].timestamp() // 1)
        frame = []
        for o in rows:
            if o[key_idx] != r[key_idx]:
                continue
            so = None if o[1] is None else int(o[1].timestamp() // 1)
            if s is None or so is None:
                if s is None and so is None:
                    frame.append(o)
            elif s - n <= so <= s:
                frame.append(o)
        vals = [Fraction(str(o[value_idx])) for o in frame if o[value_idx] is not None]
        out.append((len(frame), None if not vals else sum(vals) / len(vals)))
    return out


_moments = st.one_of(
    st.none(),
    st.integers(min_value=0, max_value=40).map(lambda k: START + timedelta(seconds=k * 21600 + (k % 3))),
    st.integers(min_value=0, max_value=20).map(lambda k: START + timedelta(days=k, microseconds=500000)),
)
_row = st.tuples(
    _moments,
    st.one_of(st.none(), st.integers(1, 3)),
    st.one_of(st.none(), st.integers(0, 400).map(lambda c: c / 4)),
)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(_row, min_size=1, max_size=25))
def test_windows_agree_with_brute_force(spark, draw_rows):
    rows = [(i, t, k, k, v, None, None, None, None) for i, (t, k, v) in enumerate(draw_rows)]
    rows += rows[:2]  # repeated rows count separately
    df = spark.createDataFrame(rows, TX_SCHEMA)
    specs = [Trailing("n", 86400), Trailing("avg", 86400, "TX_AMOUNT", 2), Trailing("n7", 604800)]
    for strategy in ("prefix", "window"):
        got = add_trailing(df, "CUSTOMER_ID", specs, strategy=strategy).collect()
        got_sorted = sorted(((r["TRANSACTION_ID"], r["n"], r["avg"], r["n7"]) for r in got), key=lambda x: (x[0], x[1]))
        exp1 = _brute_force(rows, 2, 4, 86400)
        exp7 = _brute_force(rows, 2, 4, 604800)
        exp_sorted = sorted(((r[0], a[0], a[1], b[0]) for r, a, b in zip(rows, exp1, exp7)), key=lambda x: (x[0], x[1]))
        for g, e in zip(got_sorted, exp_sorted):
            assert g[0] == e[0] and g[1] == e[1] and g[3] == e[3], (strategy, g, e)
            assert (g[2] is None) == (e[2] is None), (strategy, g, e)
            if e[2] is not None:
                assert g[2] == pytest.approx(float(e[2]), rel=1e-12)
            assert 1 <= g[1] <= g[3]


def test_feature_plan_stays_in_the_jvm(spark):
    df = spark.createDataFrame(GOLDEN, TX_SCHEMA)
    plan = extract_features(df)._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_running_totals_read_one_row_per_second(spark):
    """A busy key's window gets its distinct seconds, already summed up, and never its single transactions."""
    start = datetime(2025, 5, 1, tzinfo=UTC)
    rows = [tx_row(i, start + timedelta(seconds=i % 10), 1, 1, 1.0, 0) for i in range(2000)]
    stats = trailing_stats(spark.createDataFrame(rows, TX_SCHEMA), "CUSTOMER_ID", [Trailing("n", 86400)])
    assert sorted(r["n"] for r in stats.collect()) == [200 * k for k in range(1, 11)]
    plan = stats._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Window") < plan.index("Aggregate") and plan.count("Aggregate") == 1


def _brute_force_delayed(rows, key_idx, value_idx, n, delay):
    out = []
    for r in rows:
        s = None if r[1] is None else int(r[1].timestamp() // 1)
        frame = []
        for o in rows:
            if o[key_idx] != r[key_idx]:
                continue
            so = None if o[1] is None else int(o[1].timestamp() // 1)
            if s is None or so is None:
                if s is None and so is None:
                    frame.append(o)
            elif s - delay - n <= so <= s - delay:
                frame.append(o)
        vals = [Fraction(str(o[value_idx])) for o in frame if o[value_idx] is not None]
        out.append((len(frame), Fraction(0) if not vals else sum(vals) / len(vals)))
    return out


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(_row, min_size=1, max_size=25), st.sampled_from([1, 3600, 86400]))
def test_delayed_frames_agree_with_brute_force(spark, draw_rows, delay):
    rows = [(i, t, k, k, v, None, None, None, None) for i, (t, k, v) in enumerate(draw_rows)]
    df = spark.createDataFrame(rows, TX_SCHEMA)
    specs = [
        Trailing("n", 86400, delay=delay),
        Trailing("avg", 86400, "TX_AMOUNT", 2, delay=delay, empty_value=0.0),
    ]
    expected = sorted((r[0], *e) for r, e in zip(rows, _brute_force_delayed(rows, 2, 4, 86400, delay)))
    for strategy in ("prefix", "window"):
        got = sorted(
            (r["TRANSACTION_ID"], r["n"], r["avg"])
            for r in add_trailing(df, "CUSTOMER_ID", specs, strategy=strategy).collect()
        )
        for g, e in zip(got, expected):
            assert g[0] == e[0] and g[1] == e[1], (strategy, g, e)
            assert g[2] == pytest.approx(float(e[2]), rel=1e-12, abs=1e-12), (strategy, g, e)


def test_label_delay_keeps_own_label_out(spark):
    out = extract_features(spark.createDataFrame(GOLDEN, TX_SCHEMA), label_delay_seconds=1)
    rows = {r["TRANSACTION_ID"]: r for r in out.collect()}
    assert rows[8]["TERMINAL_ID_RISK_1DAY_WINDOW"] == 0.0  # alone on its terminal: empty delayed frame
    assert rows[2]["TERMINAL_ID_RISK_1DAY_WINDOW"] == 0.0  # only row 1 (label 0) is older
    assert rows[3]["TERMINAL_ID_RISK_30DAY_WINDOW"] == pytest.approx(0.5)  # rows 1 and 2


def test_nan_and_unexpected_decimals(spark):
    schema = "TRANSACTION_ID long, TX_DATETIME timestamp, CUSTOMER_ID long, TX_AMOUNT double"
    day = datetime(2025, 5, 1)
    rows = [(1, day, 7, 1.5), (2, day + timedelta(hours=1), 7, float("nan")), (3, day + timedelta(days=3), 7, 1e18)]
    means = add_trailing(spark.createDataFrame(rows, schema), "CUSTOMER_ID", [Trailing("avg", 86400, "TX_AMOUNT", 2)])
    got = {r["TRANSACTION_ID"]: r["avg"] for r in means.collect()}
    assert got[1] == 1.5 and math.isnan(got[2]) and got[3] == 1e18
    fine = spark.createDataFrame([(1, day, 7, 0.004)], schema)
    with pytest.raises(Exception, match="more than 2 decimals"):
        add_trailing(fine, "CUSTOMER_ID", [Trailing("avg", 86400, "TX_AMOUNT", 2)]).collect()


def test_feature_plan_shuffles(spark):
    """One grouping and one join for each of the two keys need no more than eight exchanges."""
    plan = extract_features(spark.createDataFrame(GOLDEN, TX_SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"\b(?:Broadcast)?Exchange\b", plan)) <= 8


def test_extra_decimals_of_large_amounts(spark):
    for amount, passes in ((6000.004, False), (60.004, False), (123456789.01, True), (0.1 + 0.2, False), (1e15, True)):
        tx = spark.createDataFrame([(1, datetime(2025, 1, 1), amount)], "k long, TX_DATETIME timestamp, v double")
        averaged = rolling_avg(tx, "k", "v", 60, scale=2)
        if passes:
            assert averaged.first()["avg_value"] == amount
        else:
            with pytest.raises(Exception, match="more than 2 decimals"):
                averaged.collect()


def test_sums_of_large_and_negative_amounts_are_exact(spark):
    day = datetime(2025, 4, 1, tzinfo=timezone.utc)
    amounts = [-12.34, 0.07, 45035996273704.97, -1e18, 3e20, 0.01]
    rows = [(i, day + timedelta(minutes=i), 7, a) for i, a in enumerate(amounts)]
    df = spark.createDataFrame(rows, "id long, TX_DATETIME timestamp, k long, v double")
    got = {r.id: r.avg_value for r in rolling_avg(df, "k", "v", 86400, scale=2).collect()}
    for i in range(len(amounts)):
        cents = sum(round(Fraction(a) * 100) for a in amounts[: i + 1])
        assert got[i] == float(cents) / (i + 1) / 100


def test_each_running_total_is_computed_once(spark):
    """Three windows of a customer need four running totals of five measures, not one for every place where a column uses them."""
    tx = spark.createDataFrame([], TX_SCHEMA)
    stats = trailing_stats(tx, "CUSTOMER_ID", customer_specs())
    plan = stats._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("windowspecdefinition") == 20
