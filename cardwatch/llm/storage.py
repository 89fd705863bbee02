"""Intermediate results in the cluster's shared folder, so that lost executors cost no long recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardwatch.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder below ``spark.checkpoint.dir`` and read it back."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
