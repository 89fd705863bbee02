"""Streaming jobs over the transaction topic of a dataset folder.

The topic (``tx_messages``) is read as a file stream from its earliest
message; the scoring endpoint's replies (``scorer_replies``) are a static
lookup joined to each micro-batch.  Each job runs its query until the topic
is drained (``availableNow``) and returns what its sinks hold.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.models.registry import FOREST_NAME, load_version, registry_root, save_version
from cardwatch.operators.routing import distinct_replies
from cardwatch.plans import datasets
from cardwatch.plans.messages import error_sink
from cardwatch.plans.models import fit_forest_on_history, fit_on_history
from cardwatch.schema import MESSAGE_SCHEMA
from cardwatch.session import new_work_dir
from cardwatch.sources.tables import table_location
from cardwatch.sources.topics import read_topic_stream
from cardwatch.streaming import inference

def message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dataset's transaction topic as a stream, from its earliest message."""
    return read_topic_stream(spark, datasets.stream_path(data_dir, "tx_messages"))


#: Names the servers of a Kafka broker; without it, topics are folders.
BROKER_CONF = "spark.cardwatch.kafka.bootstrap.servers"


def new_sinks(spark: SparkSession, work: str) -> inference.Sinks:
    """Fresh sink locations under ``work`` and a freshly provisioned normal table.

    If ``BROKER_CONF`` is set, the fraud and error topics are those of the broker.
    """
    table = f"normal_transactions_{uuid.uuid4().hex[:12]}"
    inference.provision_normal_table(spark, table, table_location(spark, table))
    servers = spark.conf.get(BROKER_CONF, None)
    if servers:
        return inference.Sinks("fraud", "errors", table, f"{work}/decisions", {"kafka.bootstrap.servers": servers})
    return inference.Sinks(f"{work}/fraud-topic", f"{work}/error-topic", table, f"{work}/decisions")


def read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic as a stream from its earliest message into a checkpointed Parquet sink."""
    work = new_work_dir(spark, "message-stream")
    query = (
        message_stream(spark, data_dir)
        .writeStream.format("parquet")
        .option("path", f"{work}/messages")
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{work}/messages")


def reply_lookup(spark: SparkSession, replies: DataFrame, work: str) -> DataFrame:
    """The endpoint's replies, one per message, stored once as a table bucketed by message id.

    Every micro-batch joins against it; deduplicating once and bucketing means
    a batch shuffles only its own messages, never the whole reply table.
    """
    name = f"reply_lookup_{uuid.uuid4().hex[:12]}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        distinct_replies(replies)
        .write.mode("overwrite")
        .format("parquet")
        .option("path", f"{work}/reply-lookup")
        .bucketBy(buckets, "message_id")
        .sortBy("message_id")
        .saveAsTable(name)
    )
    return spark.table(name)


def run_endpoint_inference(spark: SparkSession, stream: DataFrame, replies: DataFrame, work: str) -> inference.Sinks:
    """Route a message stream by the endpoint's replies until the topic is drained."""
    sinks = new_sinks(spark, work)
    lookup = reply_lookup(spark, replies, work)
    query = inference.start(inference.route_with_replies(stream, lookup), sinks, f"{work}/checkpoint")
    query.awaitTermination()
    return sinks


def stream_fraud_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode, attach the endpoint's answer and route every message; returns the decision log."""
    work = new_work_dir(spark, "stream-inference")
    replies = datasets.table(spark, data_dir, "scorer_replies")
    sinks = run_endpoint_inference(spark, message_stream(spark, data_dir), replies, work)
    return inference.read_decisions(spark, sinks).select("message_id", "TRANSACTION_ID", "score", "route")


def stream_model_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the message stream with a model trained on history instead of the endpoint, and route it."""
    model = fit_on_history(spark, data_dir)
    work = new_work_dir(spark, "stream-model-inference")
    sinks = new_sinks(spark, work)
    routed = inference.route_with_model(message_stream(spark, data_dir), model)
    inference.start(routed, sinks, f"{work}/checkpoint").awaitTermination()
    decisions = inference.read_decisions(spark, sinks)
    return decisions.select("message_id", "TRANSACTION_ID", F.col("score").alias("fraud_score"), "route")


def serve_boosted_forest(spark: SparkSession, data_dir: str, version: str = "1", rounds: int = 20) -> DataFrame:
    """Deploy the model with six trees per round as boosted_forest/``version``, and score and route the stream with it.

    Every message passes all trees, so the served model has fewer ``rounds`` than training allows.
    """
    model, _ = fit_forest_on_history(spark, data_dir, rounds)
    root = registry_root(spark)
    save_version(model, root, FOREST_NAME, version)
    work = new_work_dir(spark, "stream-forest-inference")
    sinks = new_sinks(spark, work)
    routed = inference.route_with_model(message_stream(spark, data_dir), load_version(root, FOREST_NAME, version))
    inference.start(routed, sinks, f"{work}/checkpoint").awaitTermination()
    named = [F.lit(FOREST_NAME).alias("model_name"), F.lit(version).alias("model_version")]
    return inference.read_decisions(spark, sinks).select("message_id", *named, F.col("score").alias("fraud_score"), "route")


def replay_error_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with our own model what the endpoint gave no score for, and route it; invalid messages stay errors."""
    errors = error_sink(spark, data_dir)
    sinks = new_sinks(spark, new_work_dir(spark, "replay"))
    inference.replay_errors(errors, fit_on_history(spark, data_dir), sinks)
    return inference.read_decisions(spark, sinks).select("message_id", F.col("score").alias("fraud_score"), "route")


def stream_features_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Featurize new transactions as they stream in (history as context), score and route each.

    Returns TRANSACTION_ID, TX_DATETIME, fraud_score and route per streamed transaction.
    """
    from cardwatch.streaming.features import FeaturizeScoreRoute

    model = fit_on_history(spark, data_dir)
    work = new_work_dir(spark, "stream-features")
    raw_schema = datasets.table(spark, data_dir, "card_tx_new").schema
    stream = spark.readStream.schema(raw_schema).parquet(datasets.stream_path(data_dir, "card_tx_new"))
    writer = FeaturizeScoreRoute(model, datasets.history(spark, data_dir), f"{work}/seen", f"{work}/scored",
                                 inference.stream_tag(work))
    query = (
        stream.writeStream.foreachBatch(writer)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{work}/scored").drop("delivery")
