"""The transaction feature table: calendar flags and trailing customer and terminal windows.

For each transaction: was it made at night or at the weekend, how active was
its customer (count and mean amount) and how risky was its terminal (count
and fraud rate) over the trailing 1, 7 and 30 days.  The terminal fraud rate
includes the transaction's own label, exactly as the training features are
defined; a model evaluated on it therefore looks better than it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.time import night_flag, weekend_flag
from cardwatch.operators.windows import Trailing, add_trailing_many
from cardwatch.schema import (
    AMOUNT,
    CUSTOMER_KEY,
    FEATURE_TABLE_NAMES,
    LABEL,
    NIGHT,
    TERMINAL_KEY,
    TIME,
    TX_NAMES,
    WEEKEND,
    WINDOW_DAYS,
    customer_avg_name,
    customer_count_name,
    terminal_count_name,
    terminal_risk_name,
)

# Amounts carry at most two decimals; they are averaged exactly in cents.
AMOUNT_SCALE = 2


def customer_specs(amount_scale: int = AMOUNT_SCALE) -> list[Trailing]:
    specs = []
    for days, seconds in WINDOW_DAYS.items():
        specs.append(Trailing(customer_avg_name(days), seconds, AMOUNT, amount_scale))
        specs.append(Trailing(customer_count_name(days), seconds))
    return specs


def terminal_specs(label_delay_seconds: int = 0) -> list[Trailing]:
    """Terminal risk and count specs.

    With ``label_delay_seconds`` the risk frame ends that long before the
    transaction, so a row's own label (and any label not yet known when it is
    scored) stays out; an empty delayed frame has risk 0.
    """
    specs = []
    for days, seconds in WINDOW_DAYS.items():
        if label_delay_seconds:
            specs.append(Trailing(terminal_risk_name(days), seconds, LABEL, delay=label_delay_seconds, empty_value=0.0))
        else:
            specs.append(Trailing(terminal_risk_name(days), seconds, LABEL))
        specs.append(Trailing(terminal_count_name(days), seconds))
    return specs


def add_calendar_flags(tx: DataFrame) -> DataFrame:
    return tx.withColumns({NIGHT: night_flag(TIME), WEEKEND: weekend_flag(TIME)})


def extract_features(
    tx: DataFrame,
    *,
    strategy: str = "prefix",
    amount_scale: int = AMOUNT_SCALE,
    label_delay_seconds: int = 0,
) -> DataFrame:
    """Nine transaction columns in, the 23-column feature table out, one row per input row.

    By default the terminal risk includes each row's own label, as the
    training features are defined; ``label_delay_seconds`` leaves recent
    labels out instead.
    """
    out = add_trailing_many(
        add_calendar_flags(tx.select(*TX_NAMES)),
        [(CUSTOMER_KEY, customer_specs(amount_scale)), (TERMINAL_KEY, terminal_specs(label_delay_seconds))],
        strategy=strategy,
    )
    return out.select(*FEATURE_TABLE_NAMES)


def rows_with_lookback(new_tx: DataFrame, history_tx: DataFrame, marker: str, lookback_seconds: int = max(WINDOW_DAYS.values())) -> DataFrame:
    """New transactions and the history that can fall in their frames; ``marker`` is true for the new ones.

    That is history at most ``lookback_seconds`` older than the earliest new row, and
    history without a time, which shares frames with new rows without one.
    """
    new_part = new_tx.select(*TX_NAMES).withColumn(marker, F.lit(True))
    # One number: the earliest new second.  As a literal it prunes the history scan.
    start = new_part.agg(F.min(F.unix_seconds(TIME))).first()[0]
    hist = history_tx.select(*TX_NAMES).withColumn(marker, F.lit(False))
    if start is not None:
        hist = hist.filter(F.col(TIME).isNull() | (F.col(TIME) >= F.timestamp_seconds(F.lit(start - lookback_seconds))))
    return new_part.unionByName(hist)


def extract_features_with_lookback(
    new_tx: DataFrame,
    history_tx: DataFrame,
    *,
    lookback_seconds: int = max(WINDOW_DAYS.values()),
    strategy: str = "prefix",
    amount_scale: int = AMOUNT_SCALE,
) -> DataFrame:
    """Featurize new transactions with the preceding history inside their frames.

    Only history rows that can fall in a frame of a new row are read: those at
    most ``lookback_seconds`` older than the earliest new row, plus the history's
    null-time rows, which share frames with the new null-time rows.  The result
    keeps only the new rows.
    """
    marker = "__is_new"
    both = rows_with_lookback(new_tx, history_tx, marker, lookback_seconds)
    out = add_trailing_many(
        add_calendar_flags(both),
        [(CUSTOMER_KEY, customer_specs(amount_scale)), (TERMINAL_KEY, terminal_specs())],
        strategy=strategy,
    )
    return out.filter(F.col(marker)).select(*FEATURE_TABLE_NAMES)
