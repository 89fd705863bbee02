"""How far the distributions of numeric columns differ between two sets of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.session import new_work_dir


def _value_counts(rows: DataFrame, columns: Sequence[str], side: str) -> DataFrame:
    """(feature, value, old, new): how often each value occurs, counted on the side named."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])
    each = rows.select(F.explode(pairs).alias("x")).select("x.*").where("value is not null")
    counts = each.groupBy("feature", "value").agg(F.count("*").alias("n"))
    return counts.select("feature", "value", *[(F.col("n") if s == side else F.lit(0).cast("long")).alias(s) for s in ("old", "new")])


def distribution_drift(old: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(feature, n_old, n_new, mean_old, mean_new, drift) for each of ``columns``.

    ``drift`` is the largest difference between the shares of old and new values up
    to any number: 0 for equal distributions, 1 for disjoint ones, null (like the mean)
    if a side has no values. Nulls aren't counted. Values are dealt out by range, and each
    range continues from the totals of those before it, so no column is sorted in one task.
    """
    spark = old.sparkSession
    both = _value_counts(old, columns, "old").unionByName(_value_counts(new, columns, "new"))
    merged = both.groupBy("feature", "value").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    path = new_work_dir(spark, "value-counts")
    merged.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()).write.parquet(path)
    values = spark.read.parquet(path)

    sides = ("old", "new")
    totals = values.groupBy("feature", "part").agg(*[F.sum(s).alias(s) for s in sides], *[F.sum(F.col("value") * F.col(s)).alias(f"sum_{s}") for s in sides])
    feature = Window.partitionBy("feature")
    earlier = feature.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("feature", "part", *[F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"before_{s}") for s in sides], *[F.sum(s).over(feature).alias(f"n_{s}") for s in sides])
    up_to = Window.partitionBy("feature", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = {s: (F.sum(s).over(up_to) + F.col(f"before_{s}")) / F.nullif(F.col(f"n_{s}"), F.lit(0)) for s in sides}
    apart = values.join(starts, ["feature", "part"]).select("feature", F.abs(share["old"] - share["new"]).alias("apart"))
    drift = apart.groupBy("feature").agg(F.max("apart").alias("drift"))
    sums = totals.groupBy("feature").agg(*[F.sum(c).alias(c) for s in sides for c in (s, f"sum_{s}")])
    names = spark.createDataFrame([(c,) for c in columns], "feature string")
    return names.join(sums, "feature", "left").join(drift, "feature", "left").select(
        "feature",
        *[F.coalesce(s, F.lit(0)).alias(f"n_{s}") for s in sides],
        *[(F.col(f"sum_{s}") / F.nullif(F.col(s), F.lit(0))).alias(f"mean_{s}") for s in sides],
        "drift",
    )
