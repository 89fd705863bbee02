"""Frauds that hang together through a card or a compromised terminal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.time import epoch_seconds
from cardwatch.operators.components import connected_components
from cardwatch.schema import CUSTOMER_KEY, TERMINAL_KEY, TIME


def links_within(rows: DataFrame, key: str, seconds: int) -> DataFrame:
    """(a, b): transactions that connect all rows of one ``key`` at most ``seconds`` apart, directly or in a chain.

    Time is cut into slices of that length. Rows of one slice are always close enough, so
    each links to the slice's smallest transaction, and a slice links to the next one if its
    last row is close enough to the next one's first. So no key's rows are sorted or paired.
    """
    timed = rows.where(F.col(key).isNotNull() & F.col(TIME).isNotNull())
    placed = timed.select("TRANSACTION_ID", F.col(key).alias("key"), epoch_seconds(TIME).alias("at"))
    placed = placed.withColumn("slice", F.floor(F.col("at") / seconds))
    slices = placed.groupBy("key", "slice").agg(F.min("TRANSACTION_ID").alias("b"), F.min("at").alias("start"), F.max("at").alias("end"))
    inside = placed.join(slices, ["key", "slice"]).select(F.col("TRANSACTION_ID").alias("a"), "b")
    later = slices.select("key", (F.col("slice") - 1).alias("slice"), F.col("b").alias("a"), F.col("start").alias("next"))
    across = slices.join(later, ["key", "slice"]).where(F.col("next") - F.col("end") <= seconds).select("a", "b")
    return inside.unionByName(across)


def fraud_cases(frauds: DataFrame, compromised: DataFrame, *, seconds: int) -> DataFrame:
    """One row per transaction in ``frauds``: its case, and the case's size and time span.

    Frauds belong together if they are at most ``seconds`` apart and share a customer, or share
    a terminal and are both in ``compromised``. Null keys and times link nothing; rows
    without a transaction id are left out. A case is named by its smallest transaction id.
    """
    frauds = frauds.where("TRANSACTION_ID is not null")
    compromised = compromised.where("TRANSACTION_ID is not null")
    links = links_within(frauds, CUSTOMER_KEY, seconds).unionByName(links_within(compromised, TERMINAL_KEY, seconds))
    roots = connected_components(links).withColumnRenamed("id", "TRANSACTION_ID")
    placed = frauds.join(roots, "TRANSACTION_ID", "left").withColumn("case_id", F.coalesce("root", "TRANSACTION_ID"))
    cases = placed.groupBy("case_id").agg(
        F.count_distinct("TRANSACTION_ID").alias("n_transactions"),
        F.count_distinct(CUSTOMER_KEY).alias("n_customers"),
        F.count_distinct(TERMINAL_KEY).alias("n_terminals"),
        F.min(TIME).alias("first_at"),
        F.max(TIME).alias("last_at"),
    )
    members = placed.select("TRANSACTION_ID", "case_id").distinct().join(cases, "case_id")
    return members.select("TRANSACTION_ID", *cases.columns)
