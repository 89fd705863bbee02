"""Streaming inference: decode transaction messages, score them and route each to one of three sinks.

One checkpointed ``foreachBatch`` query feeds all outputs:

* the fraud topic (message id, score, JSON object),
* the error topic (message id, payload bytes as received, reason),
* the normal table (typed feature rows, appended to a table that must exist),
* a decision log with every message's id, transaction id, score and route.

``foreachBatch`` is at-least-once: after a failure the same micro-batch (same
id, same rows) runs again.  Every write therefore replaces only the
partition of its own batch (``delivery=<stream>-<batch id>``), so a retried
batch leaves one copy.  The normal table gets the same treatment when it is
partitioned by ``delivery``; a table without that column is appended to
plainly, which is at-least-once.  The stream never stops on a bad message:
decoding marks it invalid and routes it to the error topic.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardwatch.models import classifier
from cardwatch.operators.messages import decoded_as_feature_rows, parse_messages
from cardwatch.operators.routing import error_reason, route
from cardwatch.schema import FEATURE_TABLE_NAMES, FEATURE_TABLE_SCHEMA, MODEL_FEATURES, ROUTE_ERROR, ROUTE_FRAUD, ROUTE_NORMAL
from cardwatch.session import path_exists
from cardwatch.sources.tables import create_empty_table

DELIVERY = "delivery"
OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"

FRAUD_SCHEMA = T.StructType(
    [T.StructField("message_id", T.LongType()), T.StructField("score", T.DoubleType()), T.StructField("payload", T.StringType())]
)
ERROR_SCHEMA = T.StructType(
    [T.StructField("message_id", T.LongType()), T.StructField("payload", T.BinaryType()), T.StructField("reason", T.StringType())]
)
DECISION_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("TRANSACTION_ID", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("route", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Sinks:
    """Where routed messages go: two topics, an existing table and the decision log folder.

    Topics are folders, or with ``broker`` (options of Spark's Kafka writer, such as
    ``kafka.bootstrap.servers``) names of topics there. A broker may get a retried batch twice.
    """

    fraud_topic: str
    error_topic: str
    normal_table: str
    decisions: str
    broker: dict[str, str] | None = None


def provision_normal_table(spark: SparkSession, name: str, location: str) -> None:
    """Create the normal-transactions table, partitioned by delivery so retried batches replace themselves.

    Each row also names the message it came from.
    """
    origin = [T.StructField("message_id", T.LongType()), T.StructField(DELIVERY, T.StringType())]
    schema = T.StructType(FEATURE_TABLE_SCHEMA.fields + origin)
    create_empty_table(spark, name, schema, location, partition_by=[DELIVERY])


def route_with_replies(messages: DataFrame, replies: DataFrame) -> DataFrame:
    """Decode messages and route them by the scoring endpoint's replies, a lookup with one row per message id."""
    scored = parse_messages(messages).join(replies, "message_id", "left")
    return scored.withColumns(
        {
            "route": route(F.col("valid"), F.col("score")),
            "error_reason": error_reason(F.col("reason"), F.col("score"), F.col("status")),
        }
    )


def route_with_model(messages: DataFrame, model: PipelineModel) -> DataFrame:
    """Decode messages and route them by the model's fraud probability; invalid ones get no score.

    Messages are dealt out first: one task reads a whole file of a topic, which decoding makes many times larger.
    """
    parsed = parse_messages(messages.repartition("message_id"))
    with_inputs = parsed.withColumns({name: F.col(f"v_{name}") for name in MODEL_FEATURES})
    scored = classifier.score_all(model, with_inputs)
    scored = scored.withColumn("score", F.when(F.col("valid"), F.col("fraud_score"))).drop(*MODEL_FEATURES)
    return scored.withColumns(
        {
            "route": route(F.col("valid"), F.col("score")),
            "error_reason": error_reason(F.col("reason"), F.col("score")),
        }
    )


class RoutedBatchWriter:
    """The ``foreachBatch`` function: write one routed micro-batch to every sink, idempotently."""

    def __init__(self, sinks: Sinks, stream_tag: str):
        self.sinks = sinks
        self.stream_tag = stream_tag

    def partition(self, batch_id: int) -> str:
        return f"{self.stream_tag}-{batch_id:012d}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = self.partition(batch_id)
        routed = batch.persist()
        try:
            fraud = routed.filter(F.col("route") == ROUTE_FRAUD).select(
                "message_id", "score", F.col("payload").cast("string").alias("payload")
            )
            self._send(fraud, self.sinks.fraud_topic, part)
            errors = routed.filter(F.col("route") == ROUTE_ERROR).select(
                "message_id", "payload", F.col("error_reason").alias("reason")
            )
            self._send(errors, self.sinks.error_topic, part)
            self._write_normal(spark, routed, part)
            decisions = routed.select(
                "message_id",
                "publish_time",
                F.col("m_TRANSACTION_ID").alias("TRANSACTION_ID"),
                "score",
                "route",
                F.col("error_reason").alias("reason"),
            )
            decisions.write.mode("overwrite").parquet(f"{self.sinks.decisions}/{DELIVERY}={part}")
        finally:
            routed.unpersist()

    def _send(self, rows: DataFrame, topic: str, part: str) -> None:
        if self.sinks.broker is None:
            rows.write.mode("overwrite").parquet(f"{topic}/{DELIVERY}={part}")
        else:
            broker_records(rows).write.format("kafka").options(**self.sinks.broker).option("topic", topic).save()

    def _write_normal(self, spark: SparkSession, routed: DataFrame, part: str) -> None:
        table = self.sinks.normal_table
        if not spark.catalog.tableExists(table):
            raise LookupError(f"table {table} does not exist; the normal sink never creates it")
        rows = decoded_as_feature_rows(routed.filter(F.col("route") == ROUTE_NORMAL), "message_id")
        columns = spark.table(table).columns
        if DELIVERY in columns:
            before = spark.conf.get(OVERWRITE_MODE)
            spark.conf.set(OVERWRITE_MODE, "dynamic")
            try:
                rows.withColumn(DELIVERY, F.lit(part)).select(*columns).write.insertInto(table, overwrite=True)
            finally:
                spark.conf.set(OVERWRITE_MODE, before)
        else:
            rows.select(*columns).write.insertInto(table)


def broker_records(rows: DataFrame) -> DataFrame:
    """Routed messages as records for a broker: the message id as key, the payload as it was received, and the rest as headers."""
    rest = [c for c in rows.columns if c not in ("message_id", "payload")]
    headers = [F.struct(F.lit(c).alias("key"), F.col(c).cast("string").cast("binary").alias("value")) for c in rest]
    return rows.select(F.col("message_id").cast("string").alias("key"), F.col("payload").cast("binary").alias("value"), F.array(*headers).alias("headers"))


def replay_errors(errors: DataFrame, model: PipelineModel, sinks: Sinks) -> None:
    """Score the messages of an error topic (message_id, payload) with ``model`` and send each where it belongs.

    Invalid messages go to the error topic of ``sinks``, with their reason. The decision
    log there tells which messages have been replayed, so each is sent once however often
    it stands in the topic and this runs. A replay that failed is made good by the next.
    """
    spark = errors.sparkSession
    decided = _read_sink(spark, sinks.decisions, DECISION_SCHEMA, keep=[DELIVERY])
    waiting = errors.select("message_id", "payload").dropDuplicates(["message_id"]).join(decided, "message_id", "left_anti")
    routed = route_with_model(waiting.withColumn("publish_time", F.lit(None).cast("timestamp")), model)
    RoutedBatchWriter(sinks, "replay")(routed, decided.select(DELIVERY).distinct().count())


def stream_tag(checkpoint: str) -> str:
    """A short stable name for the stream behind ``checkpoint``; batch ids restart with a new checkpoint."""
    return hashlib.sha1(checkpoint.encode()).hexdigest()[:10]


def start(routed: DataFrame, sinks: Sinks, checkpoint: str, *, available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    """Start the checkpointed routing query over a routed streaming DataFrame."""
    writer = RoutedBatchWriter(sinks, stream_tag(checkpoint))
    w = routed.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    if processing_time:
        w = w.trigger(processingTime=processing_time)
    elif available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def read_fraud_topic(spark: SparkSession, sinks: Sinks) -> DataFrame:
    return _read_sink(spark, sinks.fraud_topic, FRAUD_SCHEMA)


def read_error_topic(spark: SparkSession, sinks: Sinks) -> DataFrame:
    return _read_sink(spark, sinks.error_topic, ERROR_SCHEMA)


def read_decisions(spark: SparkSession, sinks: Sinks) -> DataFrame:
    return _read_sink(spark, sinks.decisions, DECISION_SCHEMA)


def read_normal_table(spark: SparkSession, sinks: Sinks) -> DataFrame:
    return spark.table(sinks.normal_table).select(*FEATURE_TABLE_NAMES)


def _read_sink(spark: SparkSession, path: str, schema: T.StructType, keep: Sequence[str] = ()) -> DataFrame:
    full = T.StructType(schema.fields + [T.StructField(DELIVERY, T.StringType())])
    rows = spark.read.schema(full).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], full)
    return rows.select(*schema.fieldNames(), *keep)
