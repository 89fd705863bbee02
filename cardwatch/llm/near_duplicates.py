"""Near-duplicate documents by ProbMinHash over weighted word shingles.

Every shingle sends points to random registers at random times, the sooner the
heavier it is, and a register keeps the shingle that arrives first. Two texts
agree in a register with their probability Jaccard similarity. Arrivals stop as
soon as none can change a register. Bands of registers bring candidates
together, and their exact Jaccard similarity decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.alike_sets import group_alike
from cardwatch.llm.storage import stored
from cardwatch.llm.text_blocks import Words, blocks, code_points, mix, windows, words

_STEP = np.uint64(0xD1B54A32D192ED03)


def _word_table() -> np.ndarray:
    """For each 16-bit code point, itself in lower case if it is a letter or digit, else 0; larger ones count as letters."""
    table = np.zeros(0x10001, np.uint32)
    for point in range(0x10000):
        letter = chr(point)
        if letter.isalnum():
            table[point] = ord(letter.lower()[:1])
    table[0x10000] = 1
    return table


_LETTER = _word_table()


def _text_words(block: list[str]) -> Words:
    chars, starts = code_points(block)
    letters = _LETTER[np.minimum(chars, 0x10000)]
    return words(letters, starts, letters > 0)


def shingle_sets(
    block: list[str], width: int, words_of: Callable[[list[str]], Words] = _text_words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle, count) of each distinct shingle, ordered by text. Shorter texts are one shingle as a whole."""
    found = words_of(block)
    place, shingle = windows(found, width)
    text = found.text[place] if len(place) else place
    size = np.bincount(found.text, minlength=len(block)) if len(found.text) else np.zeros(len(block), np.int64)
    short = np.flatnonzero((size > 0) & (size < width))
    if len(short):
        first = np.cumsum(size) - size
        whole = [mix(np.append(found.hash[first[i] : first[i] + size[i]], size[i]).cumsum(dtype=np.uint64))[-1:] for i in short]
        text, shingle = np.concatenate([text, short]), np.concatenate([shingle, *whole])
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    first = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])])) if len(text) else order
    return text[first], shingle[first], np.diff(np.append(first, len(text)))


def signatures(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """The shingle that reaches each register of each text first (texts x registers)."""
    soonest = np.full(texts * registers, np.inf)
    holder = np.zeros(texts * registers, np.uint64)
    seed, time, drawn = mix(shingle + _STEP), np.zeros(len(shingle)), 0
    burst = 1
    while len(text):
        draw = mix(seed[:, None] + np.arange(drawn, drawn + burst, dtype=np.uint64) * _STEP)
        wait = -np.log1p(-(draw >> np.uint64(11)).astype(float) * 2.0**-53) / weight[:, None]
        arrival = time[:, None] + np.cumsum(wait, axis=1)
        slot = text[:, None] * registers + (mix(draw) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(soonest, slot, arrival)
        won = arrival == soonest[slot]
        holder[slot[won]] = np.broadcast_to(shingle[:, None], slot.shape)[won]
        drawn, time = drawn + burst, arrival[:, -1]
        burst = min(2 * burst, 64)
        going = time < soonest.reshape(texts, registers).max(axis=1)[text]
        text, shingle, weight, seed, time = text[going], shingle[going], weight[going], seed[going], time[going]
    return holder.reshape(texts, registers)


def sketch_documents(documents: DataFrame, *, width: int, bands: int, rows: int) -> DataFrame:
    """(doc_id, same, other, buckets): two hashes of the text's words and one bucket per band. Texts without words are left out."""
    key = documents.schema["doc_id"].dataType.simpleString()

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at, block in blocks(batch["text"].tolist()):
                text, shingle, count = shingle_sets(block, width)
                if not len(text):
                    continue
                held, owner = np.unique(text, return_inverse=True)
                holder = signatures(owner, shingle, 1 + np.log(count), len(held), bands * rows)
                band = np.zeros((len(held), bands), np.uint64) + np.arange(bands, dtype=np.uint64)
                for k in range(rows):
                    band = mix(band * _STEP + holder.reshape(len(held), bands, rows)[:, :, k])
                first = np.searchsorted(owner, np.arange(len(held)))
                total = np.add.reduceat(mix(shingle) * count.astype(np.uint64), first)
                other = np.add.reduceat(mix(shingle ^ _STEP) * count.astype(np.uint64), first)
                yield pd.DataFrame(
                    {
                        "doc_id": batch["doc_id"].iloc[at + held].to_numpy(),
                        "same": total.view(np.int64),
                        "other": other.view(np.int64),
                        "buckets": list(band.view(np.int64)),
                    }
                )

    return documents.select("doc_id", F.col("text").cast("string")).mapInPandas(
        sketch, f"doc_id {key}, same long, other long, buckets array<long>"
    )


def shingles_of(documents: DataFrame, width: int) -> DataFrame:
    """(id, shingles): the distinct shingles of each text as 32-bit hashes."""
    key = documents.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at, block in blocks(batch["text"].tolist()):
                text, shingle, _ = shingle_sets(block, width)
                edges = np.searchsorted(text, np.arange(len(block) + 1))
                small = (shingle >> np.uint64(32)).astype(np.uint32).view(np.int32)
                sets = [small[a:b] for a, b in zip(edges[:-1], edges[1:])]
                yield pd.DataFrame({"id": batch["id"].iloc[at : at + len(block)].to_numpy(), "shingles": sets})

    return documents.mapInPandas(cut, f"id {key}, shingles array<int>")


def near_duplicate_classes(
    documents: DataFrame, *, width: int = 5, similarity: float = 0.8, bands: int = 24, rows: int = 5
) -> DataFrame:
    """(doc_id, class_id) of every document; class_id is the smallest doc_id of its group of near duplicates.

    Documents are linked when at least ``similarity`` of their distinct
    ``width``-word shingles are shared; letter case and punctuation don't count.
    With 24 bands of 5 registers a pair at exactly 0.8 is missed once in 10,000.
    Null, empty and wordless texts are in a class of their own. Null and repeated
    keys keep their rows; a null key has a null class.
    """
    texts = documents.select("doc_id", "text")
    sketches = stored(sketch_documents(texts.where("doc_id is not null"), width=width, bands=bands, rows=rows), "sketches")
    classes = sketches.groupBy("same", "other").agg(F.min("doc_id").alias("id"), F.any_value("buckets").alias("buckets"))
    members = classes.select("id", F.explode("buckets").alias("bucket"))

    def load(ids: DataFrame) -> DataFrame:
        found = texts.select(F.col("doc_id").alias("id"), "text").join(ids.hint("merge"), "id")
        return shingles_of(found, width).groupBy("id").agg(F.min("shingles").alias("tokens"))

    groups = group_alike(members, load, percent=round(100 * similarity))
    named = (
        sketches.select("doc_id", "same", "other")
        .join(classes.select("same", "other", "id"), ["same", "other"])
        .join(groups, "id", "left")
        .groupBy("doc_id")
        .agg(F.min(F.coalesce("root", "id")).alias("class_id"))
    )
    return texts.select("doc_id").join(named, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def keep_one_of_each(documents: DataFrame, **settings) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate class, columns unchanged. Settings as above."""
    classes = near_duplicate_classes(documents, **settings)
    copies = stored(classes.where("doc_id <> class_id").select("doc_id").distinct(), "copies")
    return documents.join(copies, "doc_id", "left_anti").select(*documents.columns)
