"""Named tables of a dataset folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators.conform import conform_schema


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stream_path(data_dir: str, name: str) -> str:
    """Where a stream over a table starts. Spark streams a single file only by a pattern, which names a folder just as well."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History transactions, typed to the nine-column schema."""
    return conform_schema(table(spark, data_dir, "card_tx"))


def new_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """New-period transactions awaiting scoring, typed to the nine-column schema."""
    return conform_schema(table(spark, data_dir, "card_tx_new"))
