"""Cases of fraud against a comparison of all pairs."""

from datetime import timezone

import pandas as pd
import pytest

from cardwatch.operators.features import extract_features
from cardwatch.plans import datasets
from cardwatch.plans.reports import link_fraud_cases


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_cases_match_all_pairs(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    rows = extract_features(datasets.history(spark, folder)).where("TX_FRAUD = 1 and TRANSACTION_ID is not null").collect()
    case = {r.TRANSACTION_ID: r.TRANSACTION_ID for r in rows}
    seconds = [r.TX_DATETIME and int(r.TX_DATETIME.replace(tzinfo=timezone.utc).timestamp() // 1) for r in rows]
    for i, a in enumerate(rows):
        for j, b in enumerate(rows[:i]):
            if seconds[i] is None or seconds[j] is None or abs(seconds[i] - seconds[j]) > 86400:
                continue
            card = a.CUSTOMER_ID is not None and a.CUSTOMER_ID == b.CUSTOMER_ID
            terminal = a.TERMINAL_ID is not None and a.TERMINAL_ID == b.TERMINAL_ID
            if card or terminal and min(a.TERMINAL_ID_RISK_1DAY_WINDOW, b.TERMINAL_ID_RISK_1DAY_WINDOW) >= 0.5:
                old, new = sorted((case[a.TRANSACTION_ID], case[b.TRANSACTION_ID]), reverse=True)
                if old != new:
                    case = {k: new if v == old else v for k, v in case.items()}
    frame = pd.DataFrame([(case[r.TRANSACTION_ID], r.TRANSACTION_ID, r.CUSTOMER_ID, r.TERMINAL_ID, r.TX_DATETIME) for r in rows], columns=list("ctkmd"))
    expected = {}
    for root, members in frame.groupby("c"):
        times = members.d.dropna()
        span = (times.min(), times.max()) if len(times) else (None, None)
        expected |= {t: (root, members.t.nunique(), members.k.nunique(), members.m.nunique(), *span) for t in members.t}
    got = link_fraud_cases(spark, folder).collect()
    assert len(got) == len(expected)
    assert {r.TRANSACTION_ID: tuple(r)[1:] for r in got} == expected
