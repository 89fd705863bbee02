import json
import math
from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from cardwatch.plans.messages import routed_messages
from cardwatch.schema import MESSAGE_SCHEMA, MODEL_FEATURES, REPLY_SCHEMA

UTC = timezone.utc
BASE = datetime(2025, 10, 1, tzinfo=UTC)

_times = st.one_of(
    st.none(),
    st.integers(0, 5).map(lambda d: BASE + timedelta(days=d)),
    st.integers(0, 200000).map(lambda s: BASE + timedelta(seconds=s, microseconds=(s * 7919) % 1000000)),
)


_value = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False, width=32), st.integers(0, 50), st.text(max_size=3))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(
        st.tuples(
            st.dictionaries(st.sampled_from(MODEL_FEATURES + ["TRANSACTION_ID", "extra"]), _value, max_size=17),
            st.one_of(st.none(), st.floats(0, 1), st.just(float("nan"))),
            st.booleans(),
        ),
        min_size=1,
        max_size=30,
    )
)
def test_every_message_gets_exactly_one_consistent_route(spark, drawn):
    t = BASE
    # Made-up payloads: random feature subsets and values, some of them invalid on purpose.
    msgs = [(i, t, json.dumps(d, allow_nan=True).encode()) for i, (d, _, _) in enumerate(drawn)]
    reps = [(i, t, "ok" if s is not None else "timeout", s) for i, (_, s, has) in enumerate(drawn) if has]
    out = routed_messages(
        spark.createDataFrame(msgs, MESSAGE_SCHEMA), spark.createDataFrame(reps, REPLY_SCHEMA)
    ).collect()
    assert sorted(r["message_id"] for r in out) == list(range(len(drawn)))
    for r in out:
        assert r["route"] in ("fraud", "normal", "error")
        usable = r["score"] is not None and not math.isnan(r["score"])
        if not r["valid"] or not usable:
            assert r["route"] == "error" and r["error_reason"]
        else:
            assert r["route"] == ("fraud" if r["score"] >= 0.5 else "normal")
