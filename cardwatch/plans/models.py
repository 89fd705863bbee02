"""Model jobs: training sets, fitting, versioning, scoring, routing and hold-out evaluation.

The history features are written to the shared folder before fitting, so the
fit reads a short lineage and survives a lost executor.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.models import classifier
from cardwatch.models.boosted_forest import fit_boosted_forest
from cardwatch.models.evaluation import holdout_report, roc_auc
from cardwatch.models.registry import FOREST_NAME, MODEL_NAME, load_version, registry_root, save_version
from cardwatch.operators.features import extract_features as feature_table
from cardwatch.operators.routing import route
from cardwatch.plans import datasets
from cardwatch.schema import LABEL, TIME
from cardwatch.session import ensure_checkpoint_dir, new_work_dir, shared_root

# The hold-out period starts at 2025-08-01 00:00:00 UTC, as epoch seconds (independent of the session zone).
HOLDOUT_START_EPOCH = 1754006400


def _materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def fit_on_features(spark: SparkSession, features: DataFrame, rounds: int = classifier.MAX_ROUNDS) -> PipelineModel:
    """Fit the classifier on all labelled feature rows (written out first)."""
    ensure_checkpoint_dir(spark)
    rows = _materialize(spark, classifier.labelled_training_rows(features), "training-rows")
    return classifier.train_classifier(rows, max_iter=rounds)


def fit_on_history(spark: SparkSession, data_dir: str, rounds: int = classifier.MAX_ROUNDS) -> PipelineModel:
    return fit_on_features(spark, feature_table(datasets.history(spark, data_dir)), rounds)


def new_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_table(datasets.new_transactions(spark, data_dir))


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 model inputs in model order and the label, one row per history transaction."""
    return classifier.training_set(feature_table(datasets.history(spark, data_dir)))


def feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each history feature row's 15 model inputs as one vector, marking incomplete rows."""
    return classifier.feature_vector(feature_table(datasets.history(spark, data_dir)))


def train_fraud_model(spark: SparkSession, data_dir: str, version: str | None = None) -> DataFrame:
    """Fit on history, save the model version, and score the new period's complete rows."""
    model = fit_on_history(spark, data_dir)
    save_version(model, registry_root(spark), MODEL_NAME, version or f"v-{uuid.uuid4().hex[:8]}")
    return classifier.score(model, new_features(spark, data_dir))


def deploy_model_version(spark: SparkSession, data_dir: str, version: str = "1") -> DataFrame:
    """Save the trained model as fraud_model/<version> (replacing it) and score new features with the reloaded copy."""
    model = fit_on_history(spark, data_dir)
    root = registry_root(spark)
    save_version(model, root, MODEL_NAME, version)
    deployed = load_version(root, MODEL_NAME, version)
    scored = classifier.score(deployed, new_features(spark, data_dir))
    return scored.select(
        "TRANSACTION_ID", F.lit(MODEL_NAME).alias("model_name"), F.lit(version).alias("model_version"), "fraud_score"
    )


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fraud probability for every complete new-period feature row."""
    return classifier.score(fit_on_history(spark, data_dir), new_features(spark, data_dir))


def batch_score_and_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every new-period feature row and route it: error when incomplete, else by threshold."""
    scored = classifier.score_all(fit_on_history(spark, data_dir), new_features(spark, data_dir))
    return scored.select(
        "TRANSACTION_ID", "fraud_score", route(classifier.complete(), F.col("fraud_score")).alias("route")
    )


def evaluate_model_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on history before August, report confusion counts at 0.5 and ROC AUC on the rest.

    The terminal risk features contain each row's own label, so this AUC
    overstates the model's real skill.
    """
    features = _materialize(spark, feature_table(datasets.history(spark, data_dir)), "holdout-features")
    cut = F.timestamp_seconds(F.lit(HOLDOUT_START_EPOCH))
    model = fit_on_features(spark, features.filter(F.col(TIME) < cut))
    test = features.filter((F.col(TIME) >= cut) & F.col(LABEL).isNotNull() & classifier.complete())
    scored = classifier.score(model, test, keep=[F.col(LABEL).cast("double").alias("label")])
    return holdout_report(spark, scored)


def fit_forest_on_history(spark: SparkSession, data_dir: str, rounds: int = classifier.MAX_ROUNDS) -> tuple[PipelineModel, list]:
    """Boost forests of six trees per round on history; the model, and (round, trees, log loss) of each round.

    Rounds are kept in a folder named after the training rows' contents. So a job that
    failed, or one with more rounds, goes on from the last round that was finished.
    """
    rows = _materialize(spark, classifier.labelled_training_rows(feature_table(datasets.history(spark, data_dir))), "forest-rows")
    known = rows.agg(F.count("*"), F.coalesce(F.expr("bit_xor(xxhash64(*))"), F.lit(0)), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()
    name = hashlib.sha1(repr(tuple(known)).encode()).hexdigest()[:16]
    return fit_boosted_forest(spark, rows, f"{shared_root(spark)}/cardwatch/forest-rounds/{name}", rounds=rounds)


def train_boosted_forest(spark: SparkSession, data_dir: str, rounds: int = classifier.MAX_ROUNDS) -> DataFrame:
    """Fit the boosted forest on history and save it; one row per round with the training log loss."""
    model, history = fit_forest_on_history(spark, data_dir, rounds)
    save_version(model, registry_root(spark), FOREST_NAME, f"v-{uuid.uuid4().hex[:8]}")
    return spark.createDataFrame(history, "round bigint, trees_total bigint, train_logloss double")


#: Fraud is reported this long after a transaction.
LABEL_DELAY = 7 * 86400


def walk_forward_validation(
    spark: SparkSession, data_dir: str, months: Sequence[str] = ("2025-07", "2025-08", "2025-09"), rounds: int = classifier.MAX_ROUNDS
) -> DataFrame:
    """Train before each month with the labels known by then, and measure how the model ranks the month's frauds.

    A label is known seven days after its transaction, for training as well as in the
    terminals' fraud rates. One row per month; ``auc`` is null if the training or the
    test rows have only one kind of label.
    """
    delayed = feature_table(datasets.history(spark, data_dir), label_delay_seconds=LABEL_DELAY)
    features = _materialize(spark, delayed.where(F.col(LABEL).isNotNull()), "delayed-features")
    out = []
    for month in months:
        first = datetime.strptime(month, "%Y-%m").replace(tzinfo=timezone.utc)
        start, end = (int(t.timestamp()) for t in (first, (first + timedelta(days=31)).replace(day=1)))
        train = features.where(F.col(TIME) < F.timestamp_seconds(F.lit(start - LABEL_DELAY)))
        in_month = (F.col(TIME) >= F.timestamp_seconds(F.lit(start))) & (F.col(TIME) < F.timestamp_seconds(F.lit(end)))
        test = features.where(in_month & classifier.complete())
        (n_train, train_fraud), (n_test, test_fraud) = (rows.agg(F.count("*"), F.coalesce(F.sum(LABEL), F.lit(0))).first() for rows in (train, test))
        auc = None
        if 0 < train_fraud < n_train and 0 < test_fraud < n_test:
            scored = classifier.score(fit_on_features(spark, train, rounds), test, keep=[F.col(LABEL).cast("double").alias("label")])
            auc = roc_auc(scored)
        out.append((first.date(), n_train, n_test, test_fraud, auc))
    return spark.createDataFrame(out, "month date, n_train bigint, n_test bigint, n_test_fraud bigint, auc double")


def model_auc(scored: DataFrame, labels: DataFrame) -> float:
    """ROC AUC of ``fraud_score`` against the known labels of the same transactions."""
    joined = scored.join(labels, "TRANSACTION_ID").filter(F.col(LABEL).isNotNull())
    return roc_auc(joined.withColumn("label", F.col(LABEL).cast("double")))
