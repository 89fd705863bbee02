import os
import pickle
import uuid

import pandas as pd
import pytest
from cardwatch.sources.pickles import RejectedPickle, conform_frame, load_frame, read_upload_files
from cardwatch.schema import TX_NAMES
from tests.test_features import GOLDEN


def _frame(rows):
    return pd.DataFrame(rows, columns=TX_NAMES)


def _write_uploads(root):
    folder = os.path.join(root, "raw", "transactions", "history", "upload-000")
    os.makedirs(os.path.join(folder, "archive"))
    by_day = {}
    for r in GOLDEN:
        by_day.setdefault(r[1].date(), []).append(r)
    for i, (day, rows) in enumerate(sorted(by_day.items())):
        frame = _frame(rows)
        if i == 0:
            frame["TRANSACTION_ID"] = frame["TRANSACTION_ID"].astype(object)
        if i == 1:
            frame = frame[list(reversed(TX_NAMES))]
        frame.to_pickle(os.path.join(folder, f"tx-{day:%Y%m%d}.pkl"))
    _frame([]).to_pickle(os.path.join(folder, "tx-empty.pkl"))
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("not data")
    _frame(GOLDEN[:2]).to_pickle(os.path.join(folder, "TX-UPPER.PKL"))
    _frame(GOLDEN[:2]).to_pickle(os.path.join(folder, "archive", "old.pkl"))
    _frame(GOLDEN[:2]).to_pickle(os.path.join(folder, "partial.pkl.tmp"))
    return folder


def test_missing_column_names_file_and_column(spark, scratch):
    folder = os.path.join(scratch, "raw", "transactions", "new", "upload-000")
    os.makedirs(folder)
    _frame(GOLDEN).drop(columns=["TX_AMOUNT"]).to_pickle(os.path.join(folder, "tx-bad.pkl"))
    with pytest.raises(Exception) as err:
        read_upload_files(spark, scratch, "raw/transactions/*/upload-*/*.pkl").collect()
    assert "tx-bad.pkl" in str(err.value) and "TX_AMOUNT" in str(err.value)


class _Shell:
    # A class outside the allow-list: unpickling it must be refused before it runs.
    def __reduce__(self):
        return (os.system, ("echo should-not-run",))


def test_foreign_classes_are_rejected():
    with pytest.raises(RejectedPickle):
        load_frame(pickle.dumps(_Shell()))


@pytest.mark.parametrize(
    "module, name",
    [("pandas.core.frame", "DataFrame.eval"), ("pandas.core.computation.eval", "eval"), ("pandas.core.frame", "sys.modules"), ("builtins", "len")],
)
def test_uploads_cannot_reach_other_names(module, name):
    # Made up for the test: a pickle that only looks a name up.
    payload = b"\x80\x04" + b"".join(b"\x8c" + bytes([len(x)]) + x.encode() for x in (module, name)) + b"\x93."
    with pytest.raises(RejectedPickle):
        load_frame(payload)


def test_large_ids_stay_exact_beside_missing_values():
    big = 9007199254740993  # one more than a double can tell apart
    forms = ([str(big), None, "7"], [big, None, 7], [str(big), None, "7.0"])
    for values in forms:
        frame = _frame([[v, t, 1, 1, 1.0, 0, 0, 0, 0] for v, t in zip(values, ["2026-01-01 00:00:00", "2026-01-01 00:00:00.25", None])])
        out = conform_frame(frame.assign(TRANSACTION_ID=pd.Series(values, dtype=object)), "made-up.pkl")
        assert [None if pd.isna(v) else int(v) for v in out["TRANSACTION_ID"]] == [big, None, 7]
        assert out["TX_DATETIME"].isna().tolist() == [False, False, True] and out["TX_DATETIME"][1].microsecond == 250_000
    with pytest.raises(ValueError, match="whole number"):
        conform_frame(_frame([["1.5", None, 1, 1, 1.0, 0, 0, 0, 0]]), "made-up.pkl")
