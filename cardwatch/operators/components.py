"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.session import new_work_dir


def _stored(links: DataFrame) -> DataFrame:
    path = new_work_dir(links.sparkSession, "links")
    links.write.parquet(path)
    return links.sparkSession.read.schema(links.schema).parquet(path)


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(id, root) of every item in ``links`` (a, b) that is linked to another: the smallest item it is connected with.

    Alternates two steps until nothing changes: every item links its larger
    neighbours, then its smaller ones, to the smallest neighbour. Links are
    written to the shared folder after each round.
    """
    links = _stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.least("m", "a").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        ends = F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("x")
        small = large.join(lowest, "a").select(ends).select(F.col("x.a").alias("a"), F.col("x.m").alias("b"))
        links = _stored(small.where("a <> b").distinct())
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("a").alias("id"), F.col("b").alias("root"))
    return roots.unionByName(links.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct())
