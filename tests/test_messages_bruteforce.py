"""Message decoding, validation and routing compared with a direct Python computation."""

import json
import math
import os

import pyarrow.parquet as pq
import pytest

from cardwatch.plans import messages
from cardwatch.schema import MODEL_FEATURES, WIRE_COLUMNS

LONG_FIELDS = {n for n, t in WIRE_COLUMNS if t.typeName() == "long"}


def _decode(payload):
    try:
        text = bytes(payload).decode("utf-8")
    except UnicodeDecodeError:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _expected(data_dir):
    msgs = pq.read_table(os.path.join(data_dir, "tx_messages.parquet")).to_pylist()
    replies = {}
    for r in pq.read_table(os.path.join(data_dir, "scorer_replies.parquet")).to_pylist():
        replies[r["message_id"]] = r["score"]
    out = []
    for m in msgs:
        obj = _decode(m["payload"])
        valid = obj is not None and all(
            _is_number(obj.get(f)) and not (isinstance(obj.get(f), float) and math.isnan(obj[f])) for f in MODEL_FEATURES
        )
        score = replies.get(m["message_id"])
        usable = score is not None and not math.isnan(score)
        route = "error" if not valid or not usable else ("fraud" if score >= 0.5 else "normal")
        tid = obj.get("TRANSACTION_ID") if obj is not None else None
        tid = tid if isinstance(tid, int) and not isinstance(tid, bool) else None
        out.append((m["message_id"], obj is not None, valid, tid, route, obj))
    return out


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_decode_validate_route_match_python(spark, data_root, dataset):
    data_dir = os.path.join(data_root, dataset)
    expected = _expected(data_dir)
    routed = messages.routed_messages(messages.messages(spark, data_dir), messages.replies(spark, data_dir))
    got = routed.select("message_id", "parse_ok", "valid", "m_TRANSACTION_ID", "route", *[f"m_{n}" for n, _ in WIRE_COLUMNS]).collect()
    assert len(got) == len(expected)
    key = lambda r: (r[0], r[4], r[3] if r[3] is not None else -1)
    got_rows = sorted(((r[0], r[1], r[2], r[3], r[4]) for r in got), key=key)
    want_rows = sorted(((e[0], e[1], e[2], e[3], e[4]) for e in expected), key=key)
    assert got_rows == want_rows
    by_id = {}
    for e in expected:
        by_id.setdefault(e[0], e[5])
    for r in got:
        obj = by_id[r["message_id"]]
        if obj is None:
            continue
        for name, _ in WIRE_COLUMNS:
            v = obj.get(name)
            g = r[f"m_{name}"]
            if name in LONG_FIELDS:
                want = v if isinstance(v, int) and not isinstance(v, bool) else None
                assert g == want, (r["message_id"], name, g, v)
            else:
                if not _is_number(v):
                    assert g is None, (r["message_id"], name, g, v)
                elif isinstance(v, float) and math.isnan(v):
                    assert g is not None and math.isnan(g)
                else:
                    assert g == pytest.approx(float(v), rel=1e-15), (r["message_id"], name, g, v)
