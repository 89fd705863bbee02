"""Message jobs: shaping, numbering and publishing transactions; decoding, scoring and routing messages."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cardwatch.functions.time import epoch_seconds
from cardwatch.operators.features import extract_features as feature_table
from cardwatch.operators.messages import (
    decoded_as_feature_rows,
    decoded_fields,
    encode_transactions,
    json_payload,
    parse_messages,
    wire_projection as shape_for_wire,
)
from cardwatch.operators.ordering import number_by_time
from cardwatch.operators.routing import attach_replies, error_reason, prediction_error, route, threshold_class
from cardwatch.plans import datasets
from cardwatch.schema import FEATURE_TABLE_SCHEMA, MESSAGE_SCHEMA, TIME, WIRE_NAMES
from cardwatch.session import new_work_dir
from cardwatch.sources.tables import append_to_existing, create_empty_table, table_location
from cardwatch.sources.topics import publish


def wire_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """New-period feature rows shaped for the wire: time last, as epoch seconds."""
    return shape_for_wire(feature_table(datasets.new_transactions(spark, data_dir)))


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each new-period transaction as one JSON object, nulls kept."""
    return encode_transactions(datasets.new_transactions(spark, data_dir))


def time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """New-period transactions numbered 1..N in sending order: null times first, then by second."""
    tx = datasets.new_transactions(spark, data_dir)
    return number_by_time(tx, TIME, tie_breaker=["TRANSACTION_ID"]).select("seq", "TRANSACTION_ID", TIME)


def feature_messages(features: DataFrame, first_id: int = 1) -> DataFrame:
    """Feature rows as numbered messages: message_id (send order from ``first_id``), key, publish_time, payload."""
    numbered = number_by_time(features, TIME, tie_breaker=["TRANSACTION_ID"])
    wire = numbered.select("seq", *[F.col(n) for n in WIRE_NAMES if n != TIME], epoch_seconds(TIME).alias(TIME))
    return wire.select(
        (F.col("seq") + F.lit(first_id - 1)).alias("message_id"),
        F.col("TRANSACTION_ID").alias("key"),
        F.current_timestamp().alias("publish_time"),
        F.encode(json_payload(WIRE_NAMES), "UTF-8").alias("payload"),
    )


def last_message_id(spark: SparkSession, topic: str) -> int:
    """The highest message id already in a file-backed topic; 0 for a new or empty topic."""
    try:
        last = spark.read.schema(MESSAGE_SCHEMA).parquet(topic).agg(F.max("message_id")).first()[0]
    except AnalysisException:
        return 0
    return int(last or 0)


def publish_features(spark: SparkSession, features: DataFrame, topic: str) -> DataFrame:
    """Publish feature rows to ``topic`` in time order and return what was sent: seq, TRANSACTION_ID, payload.

    Message ids continue after the topic's last one, so they stay unique in
    the topic; ``seq`` is the position in this send, from 1.  Numbering reads its
    rows several times, so ``features`` should be a stored table.
    """
    start = last_message_id(spark, topic)
    publish(feature_messages(features, first_id=start + 1), topic)
    sent = spark.read.parquet(topic).filter(F.col("message_id") > F.lit(start))
    return sent.select(
        (F.col("message_id") - F.lit(start)).alias("seq"),
        F.col("key").alias("TRANSACTION_ID"),
        F.col("payload").cast("string").alias("payload"),
    )


def publish_new_transactions(spark: SparkSession, data_dir: str, topic: str | None = None) -> DataFrame:
    """Export the new-period feature rows as JSON messages in time order and wait for every send."""
    topic = topic or new_work_dir(spark, "transactions-topic")
    path = new_work_dir(spark, "new-features")
    feature_table(datasets.new_transactions(spark, data_dir)).write.parquet(path)
    return publish_features(spark, spark.read.parquet(path), topic)


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.table(spark, data_dir, "tx_messages")


def replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.table(spark, data_dir, "scorer_replies")


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic message parsed into its 23 typed fields, with parse_ok."""
    parsed = parse_messages(messages(spark, data_dir))
    return parsed.select(
        "message_id", "parse_ok", *[F.col(f).alias(n) for f, n in zip(decoded_fields(), WIRE_NAMES)]
    )


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each message can be scored, with the first problem when not."""
    return parse_messages(messages(spark, data_dir)).select("message_id", "valid", "reason")


def external_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring endpoint's answer (status, score) for every message; no reply gives nulls."""
    return attach_replies(messages(spark, data_dir).select("message_id"), replies(spark, data_dir)).select(
        "message_id", "status", "score"
    )


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose prediction is missing or empty."""
    scored = attach_replies(messages(spark, data_dir).select("message_id"), replies(spark, data_dir))
    return scored.select("message_id", prediction_error(F.col("score")).alias("prediction_error"))


def threshold_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies with a usable score, classed fraud at score >= 0.5, else normal."""
    r = replies(spark, data_dir).filter(~prediction_error(F.col("score")))
    return r.select("message_id", "score", threshold_class(F.col("score")).alias("class"))


def routed_messages(msgs: DataFrame, reps: DataFrame) -> DataFrame:
    """Messages with their parse, validity, endpoint answer, route and error reason."""
    parsed = parse_messages(msgs)
    scored = attach_replies(parsed, reps)
    return scored.withColumns(
        {
            "route": route(F.col("valid"), F.col("score")),
            "error_reason": error_reason(F.col("reason"), F.col("score"), F.col("status")),
        }
    )


def route_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message in exactly one route: fraud, normal or error."""
    routed = routed_messages(messages(spark, data_dir), replies(spark, data_dir))
    return routed.select("message_id", F.col("m_TRANSACTION_ID").alias("TRANSACTION_ID"), "score", "route")


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per UTC publish day and route, for monitoring the three outputs."""
    routed = routed_messages(messages(spark, data_dir), replies(spark, data_dir))
    day = F.date_from_unix_date(F.floor(epoch_seconds("publish_time") / F.lit(86400)).cast("int"))
    return routed.groupBy(day.alias("day"), "route").agg(F.count(F.lit(1)).alias("n_messages"))


def fraud_messages(routed: DataFrame) -> DataFrame:
    """Fraud notifications: message id, score and the received JSON object."""
    return routed.filter(F.col("route") == "fraud").select(
        "message_id", "score", F.col("payload").cast("string").alias("payload")
    )


def error_messages(routed: DataFrame) -> DataFrame:
    """Error notifications: message id, the payload bytes as received and a reason."""
    return routed.filter(F.col("route") == "error").select("message_id", "payload", F.col("error_reason").alias("reason"))


def normal_rows(routed: DataFrame) -> DataFrame:
    """Normal messages as typed feature rows."""
    return decoded_as_feature_rows(routed.filter(F.col("route") == "normal"))


def fraud_sink(spark: SparkSession, data_dir: str, topic: str | None = None) -> DataFrame:
    """Send fraud-routed messages to the fraud notification topic; returns what the topic holds."""
    topic = topic or new_work_dir(spark, "fraud-topic")
    fraud_messages(routed_messages(messages(spark, data_dir), replies(spark, data_dir))).write.mode("append").parquet(topic)
    return spark.read.parquet(topic)


def error_sink(spark: SparkSession, data_dir: str, topic: str | None = None) -> DataFrame:
    """Send messages that cannot be scored, with a reason, to the error topic; returns what it holds."""
    topic = topic or new_work_dir(spark, "error-topic")
    error_messages(routed_messages(messages(spark, data_dir), replies(spark, data_dir))).write.mode("append").parquet(topic)
    return spark.read.parquet(topic)


def normal_sink(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Append normal-routed messages, as typed feature rows, to an existing table.

    With ``table`` given, that table must exist; the append never creates it.
    Without it, a fresh empty table is provisioned first and then appended to.
    """
    if table is None:
        table = f"normal_transactions_{uuid.uuid4().hex[:12]}"
        create_empty_table(spark, table, FEATURE_TABLE_SCHEMA, table_location(spark, table))
    append_to_existing(spark, normal_rows(routed_messages(messages(spark, data_dir), replies(spark, data_dir))), table)
    return spark.table(table)
