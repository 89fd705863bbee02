"""Mixing sources to target weights by iterative proportional fitting.

Documents are counted in cells of source, language and topic. The cells' token
weights are raked to the target totals of each of the three in turn, never above
what a cell holds, until all fit. A document is then kept with the probability
that its cell's weight calls for.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.storage import stored

DIMENSIONS = ("source", "lang", "topic")
#: Target shares grow with this power of the real shares: 1 keeps them, 0 makes all values equal.
TEMPER = {"source": 0.7, "lang": 0.8, "topic": 0.9}


def topic_of(text: Column) -> Column:
    """A rough topic from what a text contains."""
    return (
        F.when(text.contains(" | "), "tables")
        .when(F.lower(text).rlike("licen[sc]ed? |copyright"), "licences")
        .when(text.contains("@"), "contacts")
        .when(text.isNull() | (text == ""), "empty")
        .otherwise("prose")
    )


def _join(left: DataFrame, right: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Join on ``names``, where null equals null."""
    renamed = right.withColumnsRenamed({name: f"_{name}" for name in names})
    return left.join(renamed, [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in names]).drop(*[f"_{name}" for name in names])


def _targets(cells: DataFrame, name: str, temper: float, shares: Mapping[str, float] | None, keep: float) -> DataFrame:
    """(name, target): tokens that each value of a dimension is to have; values without a given share get none."""
    totals = cells.groupBy(name).agg(F.sum("tokens").cast("double").alias("total"))
    if shares is None:
        want = F.when(F.col("total") > 0, F.pow("total", F.lit(temper))).otherwise(0.0)
    else:
        want = F.lit(0.0)
        for value, share in shares.items():
            want = F.when(F.col(name).eqNullSafe(F.lit(value)), F.lit(float(share))).otherwise(want)
    wanted = totals.select(name, "total", want.alias("want"))
    all_of = wanted.agg(F.sum("total").alias("all_tokens"), F.sum("want").alias("all_want"))
    return wanted.crossJoin(all_of).select(  # one row with the totals
        name, F.when(F.col("all_want") > 0, keep * F.col("all_tokens") * F.col("want") / F.col("all_want")).otherwise(0.0).alias("target")
    )


def rake(
    cells: DataFrame,
    *,
    keep: float = 0.6,
    temper: Mapping[str, float] = TEMPER,
    shares: Mapping[str, Mapping[str, float]] | None = None,
    rounds: int = 8,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add ``weight`` to ``cells`` (source, lang, topic, tokens): the tokens to take from each.

    ``keep`` is the share of all tokens to take. Raking ends when no total is
    further than ``tolerance`` of all taken tokens from its target, or after
    ``rounds``: where a target asks for more than there is, no weights fit.
    """
    targets = {name: stored(_targets(cells, name, temper[name], (shares or {}).get(name), keep), "targets") for name in DIMENSIONS}
    weights = cells.withColumn("weight", F.col("tokens") * F.lit(keep))
    for _ in range(rounds):
        gaps = []
        for name in DIMENSIONS:
            now = weights.groupBy(name).agg(F.sum("weight").alias("now"))
            factor = _join(now, targets[name], (name,)).select(
                name,
                F.when(F.col("now") > 0, F.col("target") / F.col("now")).otherwise(0.0).alias("factor"),
                F.abs(F.col("target") - F.col("now")).alias(f"gap_{name}"),
            )
            gaps.append(f"gap_{name}")
            scaled = F.least(F.col("weight") * F.col("factor"), F.col("tokens").cast("double")).alias("weight")
            weights = _join(weights, factor, (name,)).select(*DIMENSIONS, "tokens", scaled, *gaps)
        weights = stored(weights, "weights")
        worst = weights.agg(F.max(F.greatest(*gaps)).alias("gap"), F.sum("weight").alias("all")).first()
        weights = weights.drop(*gaps)
        if worst["gap"] is None or worst["gap"] <= tolerance * worst["all"]:
            break
    return weights


def mixing_probabilities(documents: DataFrame, *, seed: int = 7, **settings) -> DataFrame:
    """(doc_id, source, lang, topic, tokens, probability, kept) for each document.

    Tokens are counted as space-separated words. Null sources and languages are
    values of their own. Texts without tokens take no room and are kept with
    their cell's probability. Rows with the same doc_id share one fate. Settings
    as for ``rake``.
    """
    tokens = F.coalesce(F.size(F.split("text", " ")), F.lit(0)).cast("long")
    tokens = F.when(F.coalesce(F.length("text"), F.lit(0)) == 0, 0).otherwise(tokens)
    counted = documents.select("doc_id", "source", "lang", topic_of(F.col("text")).alias("topic"), tokens.alias("tokens"))
    counted = stored(counted, "documents")
    cells = stored(counted.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")), "cells")
    weights = rake(cells, **settings)
    chance = weights.select(*DIMENSIONS, F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens")).otherwise(1.0).alias("probability"))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / F.lit(float(1 << 53))
    return _join(counted, chance, DIMENSIONS).select(
        "doc_id", *DIMENSIONS, "tokens", "probability", (draw < F.col("probability")).alias("kept")
    )


def sample_mixture(documents: DataFrame, **settings) -> DataFrame:
    """The documents that ``mixing_probabilities`` keeps, with their columns unchanged."""
    kept = mixing_probabilities(documents, **settings).where("kept").select("doc_id").distinct()
    kept = kept.select(F.col("doc_id").alias("_kept"))
    return documents.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")
