import json
import math
import re
from datetime import datetime, timezone

from pyspark.sql import functions as F

from cardwatch.operators.messages import encode_transactions, parse_messages
from cardwatch.plans.datasets import table
from cardwatch.plans.messages import routed_messages
from cardwatch.schema import MESSAGE_SCHEMA, MODEL_FEATURES, REPLY_SCHEMA, TX_SCHEMA, WIRE_NAMES
from tests.test_features import GOLDEN

UTC = timezone.utc

# A well-formed message (made-up values) with all 23 keys, TX_DATETIME last as epoch seconds.
GOOD = {
    "TRANSACTION_ID": 8, "CUSTOMER_ID": 3, "TERMINAL_ID": 30, "TX_AMOUNT": 300.0,
    "TX_TIME_SECONDS": 518400, "TX_TIME_DAYS": 6, "TX_FRAUD": 1, "TX_FRAUD_SCENARIO": 1,
    "TX_DURING_NIGHT": 1, "TX_DURING_WEEKEND": 1,
    "CUSTOMER_ID_AVG_AMOUNT_1DAY_WINDOW": 300.0, "CUSTOMER_ID_NB_TX_1DAY_WINDOW": 1,
    "CUSTOMER_ID_AVG_AMOUNT_7DAY_WINDOW": 300.0, "CUSTOMER_ID_NB_TX_7DAY_WINDOW": 1,
    "CUSTOMER_ID_AVG_AMOUNT_30DAY_WINDOW": 300.0, "CUSTOMER_ID_NB_TX_30DAY_WINDOW": 1,
    "TERMINAL_ID_RISK_1DAY_WINDOW": 1.0, "TERMINAL_ID_NB_TX_1DAY_WINDOW": 1,
    "TERMINAL_ID_RISK_7DAY_WINDOW": 1.0, "TERMINAL_ID_NB_TX_7DAY_WINDOW": 1,
    "TERMINAL_ID_RISK_30DAY_WINDOW": 1.0, "TERMINAL_ID_NB_TX_30DAY_WINDOW": 1,
    "TX_DATETIME": 1523059200,
}


def _with(**changes):
    d = dict(GOOD)
    for k, v in changes.items():
        if v is ...:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d).encode()


def _cases():
    """(payload, reply score or 'none' for no reply, expected route)."""
    good = json.dumps(GOOD).encode()
    lower = dict(GOOD)
    lower["tx_amount"] = lower.pop("TX_AMOUNT")
    return [
        (good, 0.5, "fraud"),
        (good, 1.0, "fraud"),
        (good, 0.0, "normal"),
        (good, 0.4999, "normal"),
        (good, "none", "error"),
        (good, None, "error"),
        (good, float("nan"), "error"),
        (b'{"TRANSACTION_ID": 8, "TX_AMOUNT": ', 0.9, "error"),
        (b"", 0.9, "error"),
        (b"[1, 2, 3]", 0.9, "error"),
        (b"\xff\xfe{}", 0.9, "error"),
        (_with(TX_AMOUNT=...), 0.9, "error"),
        (_with(TX_AMOUNT=None), 0.9, "error"),
        (_with(TERMINAL_ID_RISK_7DAY_WINDOW="0.5"), 0.9, "error"),
        (json.dumps(lower).encode(), 0.9, "error"),
        (good.replace(b'"TX_DURING_NIGHT": 1', b'"TX_DURING_NIGHT": NaN'), 0.9, "error"),
        (_with(merchant_note="made-up note, extra key"), 0.2, "normal"),
        (_with(TX_FRAUD_SCENARIO=...), 0.7, "fraud"),
        (_with(TRANSACTION_ID=None), 0.7, "fraud"),
    ]


def test_routing_cases(spark):
    cases = _cases()
    t = datetime(2025, 12, 1, tzinfo=UTC)
    msgs = spark.createDataFrame([(i, t, p) for i, (p, _, _) in enumerate(cases)], MESSAGE_SCHEMA)
    reps = [(i, t, "ok", s) for i, (_, s, _) in enumerate(cases) if s != "none" and s is not None]
    reps += [(i, t, "timeout", None) for i, (_, s, _) in enumerate(cases) if s is None]
    reps += reps[:2]  # stored copies of a reply count once
    replies = spark.createDataFrame(reps, REPLY_SCHEMA)
    got = {r["message_id"]: r for r in routed_messages(msgs, replies).collect()}
    assert len(got) == len(cases)
    for i, (_, _, expected) in enumerate(cases):
        assert got[i]["route"] == expected, (i, got[i]["route"], expected, got[i]["reason"])
        if expected == "error":
            assert got[i]["error_reason"]
    assert got[0]["m_TRANSACTION_ID"] == 8
    assert got[7]["m_TRANSACTION_ID"] is None  # truncated payload
    assert got[15]["parse_ok"] is True  # NaN counts as a number for parsing


def test_encoded_transactions_decode_back(spark):
    df = spark.createDataFrame(GOLDEN + [(99, None, None, None, None, None, None, None, None)], TX_SCHEMA)
    enc = {r["TRANSACTION_ID"]: json.loads(r["payload"]) for r in encode_transactions(df).collect()}
    assert list(enc[1].keys()) == [n for n in TX_SCHEMA.fieldNames() if n != "TX_DATETIME"] + ["TX_DATETIME"]
    assert enc[99]["TX_AMOUNT"] is None and "TX_DATETIME" in enc[99]
    for r in GOLDEN:
        assert enc[r[0]]["TX_DATETIME"] == int(r[1].timestamp() // 1)
        assert enc[r[0]]["TX_AMOUNT"] == r[4]


def test_wire_messages_parse_to_their_values(spark):
    msgs = spark.createDataFrame([(1, None, json.dumps(GOOD).encode())], MESSAGE_SCHEMA)
    row = parse_messages(msgs).collect()[0]
    assert row["valid"] and row["parse_ok"]
    for name in WIRE_NAMES:
        assert row[f"m_{name}"] == GOOD[name]
    assert set(MODEL_FEATURES) <= set(GOOD)


def test_json_keeps_nulls(spark):
    df = spark.createDataFrame([(1, None, None, None, None, None, None, None, None)], TX_SCHEMA)
    payload = json.loads(encode_transactions(df).select(F.col("payload")).first()[0])
    assert len(payload) == 9 and all(v is None for k, v in payload.items() if k != "TRANSACTION_ID")


def test_routing_plan_stays_in_the_jvm(spark):
    t = datetime(2025, 12, 1, tzinfo=UTC)
    msgs = spark.createDataFrame([(1, t, json.dumps(GOOD).encode())], MESSAGE_SCHEMA)
    replies = spark.createDataFrame([(1, t, "ok", 0.7)], REPLY_SCHEMA)
    plan = routed_messages(msgs, replies)._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_published_files_hold_contiguous_runs_in_send_order(spark, scratch):
    import glob
    import os

    import pyarrow.parquet as pq

    from cardwatch.operators.features import extract_features
    from cardwatch.plans.messages import publish_features

    rows = GOLDEN * 3 + [(90 + i, None, 1, 1, 5.0, None, None, 0, 0) for i in range(4)]
    feats = extract_features(spark.createDataFrame(rows, TX_SCHEMA).repartition(5))
    topic = os.path.join(scratch, "topic")
    sent = publish_features(spark, feats, topic)
    assert sorted(r["seq"] for r in sent.collect()) == list(range(1, len(rows) + 1))
    ids = []
    for path in sorted(glob.glob(os.path.join(topic, "part-*.parquet"))):
        ids += pq.read_table(path, columns=["message_id"]).column("message_id").to_pylist()
    assert ids == list(range(1, len(rows) + 1))
    first = [json.loads(r["payload"]) for r in sent.orderBy("seq").limit(4).collect()]
    assert all(p["TX_DATETIME"] is None for p in first)
    assert list(first[0].keys())[-1] == "TX_DATETIME" and len(first[0]) == 23


def test_integer_features_holding_fractions_stay_valid_but_decode_to_null(spark):
    payload = _with(CUSTOMER_ID_NB_TX_7DAY_WINDOW=2.5, TX_DURING_NIGHT=1.0)
    msgs = spark.createDataFrame([(1, None, payload)], MESSAGE_SCHEMA)
    row = parse_messages(msgs).collect()[0]
    assert row["valid"] and row["parse_ok"]
    assert row["m_CUSTOMER_ID_NB_TX_7DAY_WINDOW"] is None and row["m_TX_DURING_NIGHT"] is None
    assert row["v_CUSTOMER_ID_NB_TX_7DAY_WINDOW"] == 2.5 and row["v_TX_DURING_NIGHT"] == 1.0


def test_parse_ok_follows_strict_json(spark):
    # Made-up payloads around the edges of "one JSON object".
    cases = [
        b'{"TRANSACTION_ID": 1} trailing text',
        b'  {"TRANSACTION_ID": 1}\n',
        b'\xef\xbb\xbf{"TRANSACTION_ID": 1}',
        b"null",
        b'{"TRANSACTION_ID": 1, "x": {"y": [1, 2]}}',
        b'{"TRANSACTION_ID": 1,}',
        b"{'TRANSACTION_ID': 1}",
        b'{"TRANSACTION_ID": Infinity}',
        b'"just a string"',
    ]
    df = spark.createDataFrame([(i, None, c) for i, c in enumerate(cases)], MESSAGE_SCHEMA)
    got = {r["message_id"]: r["parse_ok"] for r in parse_messages(df).select("message_id", "parse_ok").collect()}
    for i, c in enumerate(cases):
        try:
            want = isinstance(json.loads(c.decode("utf-8")), dict)
        except ValueError:
            want = False
        assert got[i] == want, (c, got[i], want)


def test_a_second_publish_continues_the_topic(spark, scratch):
    import os

    from cardwatch.operators.features import extract_features
    from cardwatch.plans.messages import publish_features

    feats = extract_features(spark.createDataFrame(GOLDEN, TX_SCHEMA))
    topic = os.path.join(scratch, "topic")
    first = publish_features(spark, feats, topic)
    second = publish_features(spark, feats, topic)
    assert sorted(r["seq"] for r in second.collect()) == list(range(1, len(GOLDEN) + 1))
    assert first.count() == len(GOLDEN)
    ids = [r[0] for r in spark.read.parquet(topic).select("message_id").collect()]
    assert sorted(ids) == list(range(1, 2 * len(GOLDEN) + 1))


def test_only_one_object_and_real_numbers_are_valid(spark):
    # Made-up messages for the test.
    import json

    good = {name: 1 for name in WIRE_NAMES}
    text = json.dumps(good)
    quoted = {
        "int inf": json.dumps(good | {"TX_DURING_NIGHT": "Infinity"}),
        "int nan": json.dumps(good | {"TX_DURING_NIGHT": "NaN"}),
        "decimal inf": json.dumps(good | {"TX_AMOUNT": "Infinity"}),
        "decimal nan": json.dumps(good | {"TX_AMOUNT": "NaN"}),
    }
    cases = {"good": text, "two": text + text, "junk": text + " junk }", "brace": json.dumps(good | {"note": "a } b"}), **quoted}
    rows = [(name, bytearray(t.encode())) for name, t in cases.items()]
    parsed = parse_messages(spark.createDataFrame(rows, "name string, payload binary"))
    got = {r["name"]: r for r in parsed.collect()}
    assert {n for n, r in got.items() if r["valid"]} == {"good", "brace"}
    assert {n for n, r in got.items() if not r["parse_ok"]} == {"two", "junk"}
    assert got["decimal nan"]["m_TX_AMOUNT"] is None


def test_parsing_stays_within_what_java_compiles(spark, small_dir):
    """Java doesn't compile methods above 8,000 bytes, which makes parsing several times slower."""
    parsed = parse_messages(table(spark, small_dir, "tx_messages"))
    code = spark._jvm.PythonSQLUtils.explainString(parsed._jdf.queryExecution(), "codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:\s*(\d+)", code)]
    assert sizes and max(sizes) < 8000
