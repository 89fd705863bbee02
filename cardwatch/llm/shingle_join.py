"""Exact similarity join of documents on their word shingles.

Under any order of all shingles, two alike sets have common shingles among their first
ones. This is asked under several orders at once: two by hashes, which need no knowledge of
the corpus, and then one from rare to frequent. A document leaves as soon as one order finds
too few shared shingles, so only a small part of the corpus is ever counted in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.alike_sets import group_alike, rare_tokens
from cardwatch.llm.near_duplicates import shingle_sets
from cardwatch.llm.storage import stored
from cardwatch.llm.text_blocks import Words, blocks, code_points, mix, words

#: Each number gives an order of all shingles, by their hash with it.
ORDERS = (np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344))


def spaced_words(block: list[str]) -> Words:
    """Words between white space, A-Z in lower case."""
    chars, starts = code_points(block)
    capital = (chars >= ord("A")) & (chars <= ord("Z"))
    return words(chars + capital.astype(np.uint32) * np.uint32(32), starts, (chars != 0x20) & ((chars < 0x09) | (chars > 0x0D)))


def _may_lack(size: np.ndarray, percent: int) -> np.ndarray:
    """How many of its shingles a set of this size can lack in one that is alike."""
    return size - -(-size * percent // 100)


def _common(size: np.ndarray, percent: int) -> np.ndarray:
    """How many common shingles a set's first ones are made to hold, beside those that it may lack."""
    return (_may_lack(size, percent) + 1) // 2 + 1


def shingled(documents: DataFrame, *, width: int, percent: int, order: np.uint64, whole: bool = False) -> DataFrame:
    """(doc_id, n_shingles, same, other, needed, first) of each text with words, and with ``whole`` also all its ``tokens``.

    ``same`` and ``other`` are hashes of the whole set, ``first`` its first shingles under
    ``order``. At least ``needed`` of these are also among the first ones of every alike set.
    """
    key = documents.schema["doc_id"].dataType.simpleString()

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at, block in blocks(batch["text"].tolist()):
                text, shingle, _ = shingle_sets(block, width, spaced_words)
                if not len(text):
                    continue
                held, start, size = np.unique(text, return_index=True, return_counts=True)
                taken = np.minimum(size, _may_lack(size, percent) + _common(size, percent))
                chosen = np.arange(len(text)) - np.repeat(start, size) < np.repeat(taken, size)
                placed = mix(shingle ^ order)
                first = placed[np.lexsort((placed, text))][chosen].view(np.int64)
                out = {
                    "doc_id": batch["doc_id"].iloc[at + held].to_numpy(),
                    "n_shingles": size,
                    "same": np.add.reduceat(mix(shingle), start).view(np.int64),
                    "other": np.add.reduceat(mix(~shingle), start).view(np.int64),
                    "needed": _common(-(-size * percent // 100), percent),  # as the smallest alike set has
                    "first": np.split(first, np.cumsum(taken)[:-1]),
                }
                if whole:
                    out["tokens"] = np.split(shingle.view(np.int64), start[1:])
                yield pd.DataFrame(out)

    schema = f"doc_id {key}, n_shingles long, same long, other long, needed long, first array<long>" + ", tokens array<long>" * whole
    return documents.select("doc_id", "text").mapInPandas(sketch, schema)


def with_possible_partners(sets: DataFrame) -> DataFrame:
    """(doc_id) of the sets (doc_id, needed, first) that share enough of their first shingles with others."""
    each = sets.select("doc_id", F.explode("first").alias("shingle"))
    shared = each.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").select("shingle")
    found = each.join(shared, "shingle").groupBy("doc_id").agg(F.count("*").alias("n"))
    return found.join(sets.select("doc_id", "needed"), "doc_id").where("n >= needed").select("doc_id").distinct()


def similarity_components(documents: DataFrame, *, width: int = 3, percent: int = 90) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Two documents are linked when at least ``percent`` of their distinct ``width``-word
    shingles are common; component_id is the smallest doc_id that links lead to. A text
    with fewer words is one shingle. Null, empty and blank texts have none and are linked
    with nothing. Rows keep their number; a repeated doc_id is one document with all its
    texts linked, n_shingles then being the largest, and one with a null doc_id has no component.
    """
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    settings = {"width": width, "percent": percent}
    sketches = stored(shingled(texts.where("doc_id is not null"), order=ORDERS[0], **settings), "first-shingles")
    possible = stored(with_possible_partners(sketches), "possible")
    # Equal sets are one from here on, known by their smallest doc_id.
    classes = stored(sketches.join(possible, "doc_id").groupBy("same", "other").agg(F.min("doc_id").alias("id")), "classes")
    chosen = texts.join(classes.select(F.col("id").alias("doc_id")).distinct(), "doc_id")
    whole = shingled(chosen, order=ORDERS[1], whole=True, **settings)
    one_each = whole.groupBy("doc_id").agg(F.min_by(F.struct("needed", "first", "tokens"), "same").alias("x"))
    sets = stored(one_each.select("doc_id", "x.*"), "sets")
    sets = sets.join(stored(with_possible_partners(sets), "possible"), "doc_id").select(F.col("doc_id").alias("id"), "tokens")
    keep = F.size("tokens") - F.ceil(F.size("tokens") * percent / 100 - 1e-9) + 1
    members = rare_tokens(sets.withColumn("keep", keep), ["id"]).select("id", F.col("token").alias("bucket"))
    groups = group_alike(members, lambda ids: sets.join(ids, "id"), percent=percent)
    named = (
        sketches.select("doc_id", "n_shingles", "same", "other")
        .join(classes, ["same", "other"], "left")
        .join(groups, "id", "left")
        .groupBy("doc_id")
        .agg(F.max("n_shingles").alias("n_shingles"), F.min(F.coalesce("root", "id", "doc_id")).alias("component_id"))
    )
    found = texts.select("doc_id").join(named, "doc_id", "left")
    return found.select("doc_id", F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
