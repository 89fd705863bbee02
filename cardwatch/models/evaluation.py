"""Measuring a fraud score against known labels: confusion counts and ROC AUC."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.schema import FRAUD_THRESHOLD


def roc_auc(scored: DataFrame, score_col: str = "fraud_score", label_col: str = "label") -> float:
    """Exact area under the ROC curve (no binning), computed with a distributed sort."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label_col, metricName="areaUnderROC", numBins=0
    )
    return float(evaluator.evaluate(scored.select(F.col(score_col).cast("double"), F.col(label_col).cast("double"))))


def confusion(scored: DataFrame, score_col: str = "fraud_score", label_col: str = "label",
              threshold: float = FRAUD_THRESHOLD) -> DataFrame:
    """One row: n_test, n_test_fraud, tp, fp, tn, fn at fraud when score >= threshold."""
    pred = F.col(score_col) >= F.lit(threshold)
    pos = F.col(label_col) == 1
    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")
    return scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        n(pos).alias("n_test_fraud"),
        n(pred & pos).alias("tp"),
        n(pred & ~pos).alias("fp"),
        n(~pred & ~pos).alias("tn"),
        n(~pred & pos).alias("fn"),
    )


def holdout_report(spark: SparkSession, scored: DataFrame, score_col: str = "fraud_score",
                   label_col: str = "label") -> DataFrame:
    """Confusion counts plus ``auc`` as one row."""
    auc = roc_auc(scored, score_col, label_col)
    return confusion(scored, score_col, label_col).withColumn("auc", F.lit(auc).cast("double"))
