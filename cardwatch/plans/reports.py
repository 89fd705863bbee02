"""Reports for operations: risky terminals, unusual spending, cases of fraud, and drift of the model's inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.time import SECONDS_PER_DAY, epoch_seconds
from cardwatch.operators.cases import fraud_cases
from cardwatch.operators.drift import distribution_drift
from cardwatch.operators.features import AMOUNT_SCALE, extract_features, rows_with_lookback
from cardwatch.operators.windows import Trailing, add_trailing
from cardwatch.plans import datasets
from cardwatch.schema import AMOUNT, CUSTOMER_KEY, LABEL, MODEL_FEATURES, TERMINAL_KEY, TIME, WINDOW_DAYS


def terminal_risk_alerts(spark: SparkSession, data_dir: str, min_risk: float = 0.5, min_count: int = 3) -> DataFrame:
    """Terminals and days with transactions whose trailing one-day fraud rate and count reach both limits.

    One row per UTC day and terminal: how many transactions alerted, when the first
    did, and the highest rate and count among them. A terminal without known labels, and
    transactions without a terminal or time, never alert.
    """
    tx = datasets.history(spark, data_dir).select(TERMINAL_KEY, TIME, LABEL).where(F.col(TERMINAL_KEY).isNotNull() & F.col(TIME).isNotNull())
    specs = [Trailing("risk", WINDOW_DAYS[1], LABEL), Trailing("count", WINDOW_DAYS[1])]
    alerts = add_trailing(tx, TERMINAL_KEY, specs).where((F.col("risk") >= min_risk) & (F.col("count") >= min_count))
    day = F.date_from_unix_date(F.floor(epoch_seconds(TIME) / SECONDS_PER_DAY).cast("int"))
    return alerts.groupBy(day.alias("day"), TERMINAL_KEY).agg(
        F.count("*").alias("n_alerts"), F.min(TIME).alias("first_alert_at"), F.max("risk").alias("max_risk"), F.max("count").alias("max_count")
    )


def customer_spend_shift(spark: SparkSession, data_dir: str, multiple: float = 2.0) -> DataFrame:
    """New transactions above ``multiple`` times their customer's mean amount of the trailing 30 days, which they are part of.

    Transactions without a customer, time or amount are left out.
    """
    known = [F.col(c).isNotNull() for c in (CUSTOMER_KEY, TIME)]
    new, history = (t.where(known[0] & known[1]) for t in (datasets.new_transactions(spark, data_dir), datasets.history(spark, data_dir)))
    both = rows_with_lookback(new, history, "is_new").select("is_new", "TRANSACTION_ID", TIME, CUSTOMER_KEY, AMOUNT)
    mean = Trailing("avg_amount_30d", WINDOW_DAYS[30], AMOUNT, AMOUNT_SCALE)
    compared = add_trailing(both, CUSTOMER_KEY, [mean]).where("is_new")
    # The mean is a rounded double, so an amount of exactly the multiple must not pass by its last digit.
    above = F.col(AMOUNT) > F.col(mean.name) * F.lit(multiple) * F.lit(1 + 1e-13)
    return compared.where(above).select("TRANSACTION_ID", TIME, CUSTOMER_KEY, AMOUNT, mean.name)


def link_fraud_cases(spark: SparkSession, data_dir: str, seconds: int = SECONDS_PER_DAY, min_risk: float = 0.5) -> DataFrame:
    """Known frauds grouped into cases, so that each compromised card or terminal is handled once.

    A terminal connects only frauds at which its trailing one-day fraud rate was at
    least ``min_risk``, so a busy terminal with few frauds connects nothing.
    """
    tx = datasets.history(spark, data_dir).select("TRANSACTION_ID", TIME, CUSTOMER_KEY, TERMINAL_KEY, LABEL)
    at_terminals = tx.where(F.col(TERMINAL_KEY).isNotNull() & F.col(TIME).isNotNull())
    risky = add_trailing(at_terminals, TERMINAL_KEY, [Trailing("risk", WINDOW_DAYS[1], LABEL)]).where(F.col("risk") >= min_risk)
    return fraud_cases(tx.where(F.col(LABEL) == 1), risky.where(F.col(LABEL) == 1), seconds=seconds)


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model input has moved between the training history and the new period, one row per input."""
    old, new = (extract_features(t).select(*MODEL_FEATURES) for t in (datasets.history(spark, data_dir), datasets.new_transactions(spark, data_dir)))
    return distribution_drift(old, new, MODEL_FEATURES).withColumnsRenamed({"n_old": "n_history", "mean_old": "mean_history"})
