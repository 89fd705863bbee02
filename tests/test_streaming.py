import os
import uuid

import pytest
from pyspark.sql import functions as F
from cardwatch.operators.messages import parse_messages
from cardwatch.plans import datasets, messages, streams
from cardwatch.plans.datasets import table
from cardwatch.plans.models import fit_on_history
from cardwatch.streaming import inference


def _multiset(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_stream_equals_batch(spark, small_dir):
    cols = ["message_id", "TRANSACTION_ID", "route"]
    streamed = streams.stream_fraud_inference(spark, small_dir)
    batch = messages.route_transactions(spark, small_dir)
    assert _multiset(streamed, cols) == _multiset(batch, cols)
    assert streamed.count() == table(spark, small_dir, "tx_messages").count()


def test_read_message_stream_keeps_every_delivery(spark, small_dir):
    got = streams.read_message_stream(spark, small_dir)
    assert _multiset(got, ["message_id"]) == _multiset(table(spark, small_dir, "tx_messages"), ["message_id"])


def test_retried_batches_leave_one_copy(spark, small_dir, scratch):
    routed = messages.routed_messages(table(spark, small_dir, "tx_messages"), table(spark, small_dir, "scorer_replies"))
    sinks = streams.new_sinks(spark, scratch)
    writer = inference.RoutedBatchWriter(sinks, "test")
    writer(routed, 0)
    writer(routed, 0)  # the same micro-batch again, as after a failure before its commit
    writer(routed, 1)
    counts = {r["route"]: r["count"] for r in routed.groupBy("route").count().collect()}
    assert inference.read_fraud_topic(spark, sinks).count() == 2 * counts.get("fraud", 0)
    assert inference.read_error_topic(spark, sinks).count() == 2 * counts.get("error", 0)
    assert inference.read_normal_table(spark, sinks).count() == 2 * counts.get("normal", 0)
    assert inference.read_decisions(spark, sinks).count() == 2 * routed.count()
    fraud, errors = messages.fraud_messages(routed), messages.error_messages(routed)
    normal = routed.filter("route = 'normal'").select("message_id", F.col("m_TRANSACTION_ID").alias("TRANSACTION_ID"))
    stored = (
        (inference.read_fraud_topic(spark, sinks), fraud),
        (inference.read_error_topic(spark, sinks), errors),
        (spark.table(sinks.normal_table), normal),
    )
    for sink, sent in stored:  # no row of any sink is lost, doubled or changed
        cols = sent.columns
        hashed = [F.xxhash64(*cols).alias("row")]
        assert _multiset(sink.select(hashed), ["row"]) == _multiset(sent.union(sent).select(hashed), ["row"])


def test_normal_sink_never_creates_its_table(spark, small_dir, scratch):
    routed = messages.routed_messages(table(spark, small_dir, "tx_messages"), table(spark, small_dir, "scorer_replies"))
    missing = f"absent_{uuid.uuid4().hex[:8]}"
    sinks = inference.Sinks(
        os.path.join(scratch, "f"), os.path.join(scratch, "e"), missing, os.path.join(scratch, "d")
    )
    with pytest.raises(LookupError):
        inference.RoutedBatchWriter(sinks, "test")(routed, 0)
    assert not spark.catalog.tableExists(missing)
    with pytest.raises(LookupError):
        messages.normal_sink(spark, small_dir, table=missing)


def test_replaying_errors_twice_sends_nothing_twice(spark, small_dir, scratch):
    errors = messages.error_sink(spark, small_dir)
    model = fit_on_history(spark, small_dir, rounds=2)
    sinks = streams.new_sinks(spark, scratch)
    inference.replay_errors(errors.limit(5), model, sinks)
    for _ in range(2):
        inference.replay_errors(errors.unionByName(errors), model, sinks)
    ids = sorted(r[0] for r in errors.select("message_id").distinct().collect())
    assert [r[0] for r in _multiset(inference.read_decisions(spark, sinks), ["message_id"])] == ids
    sent = [t.select("message_id") for t in (inference.read_fraud_topic(spark, sinks), inference.read_error_topic(spark, sinks), spark.table(sinks.normal_table))]
    assert sorted(r[0] for t in sent for r in t.collect()) == ids
    invalid = parse_messages(errors).where("not valid").select("message_id", "payload", F.col("reason")).distinct()
    assert _multiset(inference.read_error_topic(spark, sinks), ["message_id", "reason"]) == _multiset(invalid, ["message_id", "reason"])


def test_broker_records(spark):
    rows = spark.createDataFrame([(7, bytearray(b"{}"), "no score")], "message_id long, payload binary, reason string")
    record = inference.broker_records(rows).first()
    assert (record.key, bytes(record.value)) == ("7", b"{}") and [(h.key, bytes(h.value)) for h in record.headers] == [("reason", b"no score")]


def test_tables_of_several_files_are_streamed_whole(spark, small_dir, scratch):
    """A table is one file or a folder of files."""
    topic = datasets.table(spark, small_dir, "tx_messages")
    topic.repartition(3).write.parquet(os.path.join(scratch, "tx_messages.parquet"))
    assert _multiset(streams.read_message_stream(spark, scratch), ["message_id"]) == _multiset(topic, ["message_id"])
    for name in ("card_tx", "card_tx_new"):
        datasets.table(spark, small_dir, name).repartition(2).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    scored = streams.stream_features_and_score(spark, scratch)
    assert _multiset(scored, ["TRANSACTION_ID"]) == _multiset(datasets.new_transactions(spark, small_dir), ["TRANSACTION_ID"])
