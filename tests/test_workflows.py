from pyspark.sql import functions as F
from cardwatch.models.evaluation import roc_auc
from cardwatch.operators.features import extract_features
from cardwatch.plans import messages, streams


def test_stream_model_inference_routes_and_ranks(spark, mid_dir):
    out = streams.stream_model_inference(spark, mid_dir)
    valid = messages.validate_messages(spark, mid_dir)
    assert out.count() == valid.count()
    errors = sorted(r[0] for r in out.filter(F.col("route") == "error").select("message_id").collect())
    invalid = sorted(r[0] for r in valid.filter(~F.col("valid")).select("message_id").collect())
    assert errors == invalid
    labels = messages.json_decode(spark, mid_dir).select("message_id", "TX_FRAUD").dropDuplicates(["message_id"])
    scored = out.filter(F.col("route") != "error").join(labels, "message_id").filter(F.col("TX_FRAUD").isNotNull())
    assert roc_auc(scored.withColumn("label", F.col("TX_FRAUD").cast("double"))) >= 0.8
