"""Scoring answers and the three-way routing of messages: fraud, normal or error.

Validity is decided before the threshold: a message whose payload cannot be
scored, or whose score is missing or NaN, is an error whatever the score says.
A score of exactly 0.5 is fraud.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.schema import FRAUD_THRESHOLD, ROUTE_ERROR, ROUTE_FRAUD, ROUTE_NORMAL


def distinct_replies(replies: DataFrame) -> DataFrame:
    """One reply per message: stored copies of a reply are identical, so any copy stands for it."""
    return replies.dropDuplicates(["message_id"]).select("message_id", "status", "score")


def attach_replies(messages: DataFrame, replies: DataFrame) -> DataFrame:
    """Add the scoring endpoint's ``status`` and ``score`` to every message; no reply gives nulls."""
    return messages.join(distinct_replies(replies), "message_id", "left")


def prediction_error(score: Column) -> Column:
    """True when a prediction is missing or empty: a null or NaN score."""
    return score.isNull() | F.isnan(score)


def threshold_class(score: Column, threshold: float = FRAUD_THRESHOLD) -> Column:
    """'fraud' when the score is at least the threshold, else 'normal' (for non-null, non-NaN scores)."""
    return F.when(score >= F.lit(threshold), F.lit(ROUTE_FRAUD)).otherwise(F.lit(ROUTE_NORMAL))


def route(valid: Column, score: Column, threshold: float = FRAUD_THRESHOLD) -> Column:
    """'error' for invalid input or a missing/NaN score, else the threshold class."""
    return F.when(~valid | prediction_error(score), F.lit(ROUTE_ERROR)).otherwise(threshold_class(score, threshold))


def error_reason(reason: Column, score: Column, status: Column | None = None) -> Column:
    """Why a message went to the error route: its input problem first, else the missing score."""
    no_score = F.lit("no score from the scoring endpoint")
    if status is not None:
        no_score = F.when(status.isNull(), F.lit("no reply from the scoring endpoint")).otherwise(
            F.concat(F.lit("scoring endpoint replied "), status, F.lit(" without a score"))
        )
    return F.coalesce(
        reason,
        F.when(score.isNull(), no_score).when(F.isnan(score), F.lit("score is NaN")),
    )
