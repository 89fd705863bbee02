"""Feature jobs over a dataset folder: the feature table and its single columns.

Every function takes ``(spark, data_dir)`` and returns a DataFrame; the
single-feature jobs compute only the one window they report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions import time as tf
from cardwatch.operators.conform import conform_schema as conform
from cardwatch.operators.features import extract_features as feature_table
from cardwatch.operators.features import extract_features_with_lookback
from cardwatch.operators.windows import Trailing, add_trailing
from cardwatch.operators.features import AMOUNT_SCALE
from cardwatch.operators.refresh import REFRESHED, feature_store, refresh
from cardwatch.plans import datasets
from cardwatch.schema import (
    AMOUNT,
    CUSTOMER_KEY,
    LABEL,
    TERMINAL_KEY,
    TIME,
    WINDOW_DAYS,
    customer_avg_name,
    customer_count_name,
    terminal_count_name,
    terminal_risk_name,
)
from cardwatch.session import new_work_dir
from cardwatch.sources.tables import overwrite_table, table_location


def extract_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 23-column feature table of all history transactions."""
    return feature_table(datasets.history(spark, data_dir))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """History records typed to the nine-column schema."""
    return datasets.history(spark, data_dir)


def _single_window(spark: SparkSession, data_dir: str, key: str, spec: Trailing) -> DataFrame:
    tx = datasets.history(spark, data_dir).select("TRANSACTION_ID", key, TIME, *([spec.value] if spec.value else []))
    out = add_trailing(tx, key, [spec])
    return out.select("TRANSACTION_ID", key, TIME, spec.name)


def _customer_avg(days: int):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return _single_window(
            spark, data_dir, CUSTOMER_KEY, Trailing(customer_avg_name(days), WINDOW_DAYS[days], AMOUNT, AMOUNT_SCALE)
        )

    job.__name__ = f"customer_avg_amount_{days}d"
    job.__doc__ = f"Each transaction's customer mean amount over the trailing {days} day(s)."
    return job


def _customer_count(days: int):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return _single_window(spark, data_dir, CUSTOMER_KEY, Trailing(customer_count_name(days), WINDOW_DAYS[days]))

    job.__name__ = f"customer_nb_tx_{days}d"
    job.__doc__ = f"Each transaction's customer transaction count over the trailing {days} day(s)."
    return job


def _terminal_risk(days: int):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return _single_window(
            spark, data_dir, TERMINAL_KEY, Trailing(terminal_risk_name(days), WINDOW_DAYS[days], LABEL)
        )

    job.__name__ = f"terminal_risk_{days}d"
    job.__doc__ = f"Each transaction's terminal fraud rate over the trailing {days} day(s), own label included."
    return job


def _terminal_count(days: int):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return _single_window(spark, data_dir, TERMINAL_KEY, Trailing(terminal_count_name(days), WINDOW_DAYS[days]))

    job.__name__ = f"terminal_nb_tx_{days}d"
    job.__doc__ = f"Each transaction's terminal transaction count over the trailing {days} day(s)."
    return job


customer_avg_amount_1d = _customer_avg(1)
customer_avg_amount_7d = _customer_avg(7)
customer_avg_amount_30d = _customer_avg(30)
customer_nb_tx_1d = _customer_count(1)
customer_nb_tx_7d = _customer_count(7)
customer_nb_tx_30d = _customer_count(30)
terminal_risk_1d = _terminal_risk(1)
terminal_risk_7d = _terminal_risk(7)
terminal_risk_30d = _terminal_risk(30)
terminal_nb_tx_1d = _terminal_count(1)
terminal_nb_tx_7d = _terminal_count(7)
terminal_nb_tx_30d = _terminal_count(30)


def rolling_count(
    spark: SparkSession, data_dir: str, key: str = TERMINAL_KEY, seconds: int = 3600
) -> DataFrame:
    """Trailing count of transactions per ``key`` over ``seconds`` (default: terminal, one hour)."""
    tx = datasets.history(spark, data_dir).select("TRANSACTION_ID", key, TIME)
    out = add_trailing(tx, key, [Trailing("nb_tx", seconds)])
    return out.select(
        "TRANSACTION_ID", F.col(key).alias("key_value"), TIME, F.lit(seconds).cast("bigint").alias("n_seconds"), "nb_tx"
    )


def rolling_avg(
    spark: SparkSession,
    data_dir: str,
    key: str = CUSTOMER_KEY,
    value: str = LABEL,
    seconds: int = 172800,
) -> DataFrame:
    """Trailing mean of ``value`` per ``key`` over ``seconds`` (default: customer fraud rate, two days)."""
    scale = AMOUNT_SCALE if value == AMOUNT else 0
    tx = datasets.history(spark, data_dir).select("TRANSACTION_ID", key, TIME, value)
    out = add_trailing(tx, key, [Trailing("avg_value", seconds, value, scale)])
    return out.select(
        "TRANSACTION_ID",
        F.col(key).alias("key_value"),
        TIME,
        F.lit(seconds).cast("bigint").alias("n_seconds"),
        "avg_value",
    )


def _calendar(name: str, expr_fn, doc: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        tx = datasets.history(spark, data_dir)
        return tx.select("TRANSACTION_ID", TIME, expr_fn(TIME).alias(name))

    job.__doc__ = doc
    return job


hour_of_day = _calendar("hour", tf.hour_of_day, "UTC hour of each history transaction.")
day_of_week = _calendar("day_of_week", tf.day_of_week, "UTC weekday of each history transaction, 1 = Sunday.")
epoch_seconds = _calendar("epoch_seconds", tf.epoch_seconds, "Whole epoch seconds of each history transaction.")
night_flag = _calendar("TX_DURING_NIGHT", tf.night_flag, "1 for history transactions made 00:00-06:59 UTC.")
weekend_flag = _calendar("TX_DURING_WEEKEND", tf.weekend_flag, "1 for history transactions made on a UTC weekend.")


def build_feature_table(spark: SparkSession, data_dir: str, table: str = "fraud_features") -> DataFrame:
    """Featurize all history transactions and store them, replacing the table's contents."""
    features = feature_table(datasets.history(spark, data_dir))
    return overwrite_table(spark, features, table, table_location(spark, table))


def build_new_feature_table(spark: SparkSession, data_dir: str, table: str = "fraud_features_new") -> DataFrame:
    """Featurize the new-period transactions on their own and store them, replacing the table."""
    features = feature_table(datasets.new_transactions(spark, data_dir))
    return overwrite_table(spark, features, table, table_location(spark, table))


def features_with_history_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Featurize new-period transactions with the previous 30 days of history in their frames."""
    return extract_features_with_lookback(
        datasets.new_transactions(spark, data_dir), datasets.history(spark, data_dir)
    )


def refresh_feature_table(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Keep a stored feature table current, one run for each day on which new upload files landed.

    The table in folder ``root`` (by default a new one) starts with the history. Each run
    adds the records of files that no run has taken yet, and corrects the rows that they
    change; ``refreshed_on`` is the last run that did. Running it again changes nothing.
    """
    store = feature_store(spark, root or new_work_dir(spark, "feature-table"))
    if not store.runs():
        start = feature_table(datasets.history(spark, data_dir)).withColumn(REFRESHED, F.lit(None).cast("date"))
        store.replace(start, "history")
    records = datasets.table(spark, data_dir, "card_tx_new")
    landed = datasets.table(spark, data_dir, "landed_files").join(records.select(F.col("source_file").alias("path")).distinct(), "path")
    day = F.date_from_unix_date(F.floor(tf.epoch_seconds("modification_time") / tf.SECONDS_PER_DAY).cast("int")).cast("string")
    taken = {name for run in store.runs() for name in run["files"]}
    for run_day in sorted(r[0] for r in landed.select(day).distinct().collect()):
        files = [r[0] for r in landed.where(day == run_day).select("path").collect() if r[0] not in taken]
        if files:
            refresh(store, conform(records.where(F.col("source_file").isin(files))), run_day, files)
    return store.rows()
