"""Nearest vectors by shifted Hilbert curves, completed by an exact search that skips what can't matter.

Several random projections of all vectors, each shifted, are put in the order of
a Hilbert curve and cut into ranges by Spark. Around every query, its window of
each order gives candidates, and the merged and reranked candidates give the
score that any other vector has to beat. Consecutive vectors of the first curve
form blocks with a centre and a radius. Blocks that may still hold a better
vector are searched in full; in data without structure these are most of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.storage import stored

DIMENSIONS, BITS = 6, 10


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of whole numbers below 2 ** ``bits``."""
    x = cells.T.astype(np.int64).copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:  # undo the rotations and reflections of the smaller cubes
        p = q - 1
        for i in range(n):
            flip = (x[i] & q) > 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & p)
            x[0] ^= np.where(flip, p, 0) ^ swap
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        turn ^= np.where((x[-1] & q) > 0, q - 1, 0)
        q >>= 1
    x ^= turn
    key = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> bit & 1)
    return key


def _best(query_ids, queries, ids, vectors, floor, count) -> list[pd.DataFrame]:
    """For each query, its ``count`` best vectors (ties to the smaller id) that reach its floor."""
    out = []
    scores = queries @ vectors.T
    for i, own in enumerate(scores):
        near = own >= floor[i] - 1e-9
        near[ids == query_ids[i]] = False
        at = np.flatnonzero(near)
        if len(at) > count:
            least = np.partition(own[at], len(at) - count)[len(at) - count]
            at = at[own[at] >= least - 1e-9]
        if len(at):
            exact = (vectors[at] * queries[i]).sum(axis=1)  # the same sum for equal vectors, unlike the matrix product
            order = np.lexsort((ids[at], -exact))[:count]
            out.append(pd.DataFrame({"query_id": query_ids[i], "vec_id": ids[at][order], "score": exact[order]}))
    return out


def _top(found: DataFrame, count: int) -> DataFrame:
    """The ``count`` best rows of each query, ranked."""
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


FOUND = "query_id long, vec_id long, score double"


def nearest_vectors(
    embeddings: DataFrame, is_query: Column, *, count: int = 20, curves: int = 4, window: int = 256, block: int = 4096, seed: int = 7
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``count`` vectors with the largest inner product for each query row.

    A query's own vec_id is no candidate, and equal scores go to the smaller
    vec_id. Vectors that are null, zero, of an unusual length, or hold null,
    infinite or NaN values take no part. The result is exact.
    """
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = embeddings.where("vec_id is not null and embedding is not null").where(finite & F.exists(value, lambda x: x != 0))
    usable = usable.select("vec_id", value.cast("array<double>").alias("v"), F.coalesce(is_query, F.lit(False)).alias("query"))
    width = usable.select(F.mode(F.size("v"))).first()[0]
    if width is None:
        return embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("v") == width)
    rng = np.random.default_rng(seed)
    turns = rng.normal(size=(curves, width, DIMENSIONS)) / np.sqrt(width)
    shifts = rng.uniform(0, 1, (curves, DIMENSIONS))

    def order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = np.stack(batch["v"].to_numpy())
            unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
            for curve in range(curves):
                # A projected coordinate has a spread of 1 / width; the tangent spreads its bulk over the grid.
                place = 0.25 + 0.5 * (np.arctan(unit @ turns[curve] * width) / np.pi + 0.5) + 0.25 * shifts[curve] - 0.125
                key = hilbert_keys((np.clip(place, 0, 1 - 1e-9) * (1 << BITS)).astype(np.int64), BITS)
                yield batch.assign(curve=curve, key=key)

    keyed = usable.mapInPandas(order, "vec_id long, v array<double>, query boolean, curve int, key long")
    ordered = stored(keyed.repartitionByRange("curve", "key", "vec_id").sortWithinPartitions("curve", "key", "vec_id"), "curves")

    def search_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            ids, curve, query = rows["vec_id"].to_numpy(), rows["curve"].to_numpy(), rows["query"].to_numpy()
            vectors, out = np.stack(rows["v"].to_numpy()), []
            for i in np.flatnonzero(query):
                low, high = max(0, i - window), i + window + 1
                same = np.flatnonzero(curve[low:high] == curve[i]) + low
                out += _best(ids[i : i + 1], vectors[i : i + 1], ids[same], vectors[same], [-np.inf], count)
            if out:
                yield pd.concat(out)
            held = rows.tail(window)

    near = _top(ordered.mapInPandas(search_windows, FOUND), count)
    floors = near.groupBy("query_id").agg(F.min("score").alias("low"), F.count("*").alias("n"))
    floors = floors.select(F.col("query_id").alias("vec_id"), F.when(F.col("n") >= count, F.col("low")).alias("floor"))
    first = ordered.where("curve = 0")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), block):
                part = batch.iloc[at : at + block]
                vectors = np.stack(part["v"].to_numpy())
                centre = vectors.mean(axis=0)
                floor = part["floor"].fillna(-np.inf).to_numpy(float) if "floor" in part else np.zeros(len(part))
                yield pd.DataFrame(
                    {
                        "ids": [part["vec_id"].to_numpy()],
                        "data": [vectors.tobytes()],
                        "floors": [floor],
                        "centre": [centre],
                        "radius": [np.linalg.norm(vectors - centre, axis=1).max()],
                        "size": [np.linalg.norm(vectors, axis=1).max()],
                        "floor": [floor.min()],
                    }
                )

    packed = "ids array<long>, data binary, floors array<double>, centre array<double>, radius double, size double, floor double"
    blocks = stored(first.select("vec_id", "v").mapInPandas(pack, packed).withColumn("block", F.monotonically_increasing_id()), "blocks")
    asked = first.where("query").select("vec_id", "v").dropDuplicates(["vec_id"]).join(floors, "vec_id", "left")
    queries = stored(asked.mapInPandas(pack, packed).withColumn("part", F.monotonically_increasing_id()), "queries")

    # No product of a query and a vector exceeds that of the centres by more than this.
    q = queries.select("part", F.col("centre").alias("qc"), F.col("radius").alias("qr"), "floor")
    b = blocks.select("block", F.col("centre").alias("bc"), F.col("radius").alias("br"), F.col("size").alias("bs"))
    product = F.aggregate(F.zip_with("qc", "bc", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    norm = F.sqrt(F.aggregate("qc", F.lit(0.0), lambda s, x: s + x * x))
    pairs = q.crossJoin(b).where(product + norm * F.col("br") + F.col("qr") * F.col("bs") >= F.col("floor") - 1e-9)

    def search_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for x in batch.itertuples(index=False):
                questions = np.frombuffer(x.q_data).reshape(-1, width)
                vectors = np.frombuffer(x.data).reshape(-1, width)
                bound = questions @ np.asarray(x.centre) + np.linalg.norm(questions, axis=1) * x.radius
                open_ = bound >= np.asarray(x.q_floors) - 1e-9
                out = _best(np.asarray(x.q_ids)[open_], questions[open_], np.asarray(x.ids), vectors, np.asarray(x.q_floors)[open_], count)
                if out:
                    yield pd.concat(out)

    loaded = (
        pairs.select("part", "block")
        .join(queries.select("part", F.col("ids").alias("q_ids"), F.col("data").alias("q_data"), F.col("floors").alias("q_floors")), "part")
        .join(blocks.select("block", "ids", "data", "centre", "radius"), "block")
        .drop("part", "block")
    )
    found = near.select("query_id", "vec_id", "score").unionByName(loaded.mapInPandas(search_blocks, FOUND))
    return _top(found, count).select("query_id", F.col("rank").cast("int"), "vec_id", "score")
