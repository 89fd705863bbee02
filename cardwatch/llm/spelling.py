"""Spelling variants: words of a corpus that differ by one letter from a much more frequent one.

Letters are hashed to a few symbols. All strings within one edit of a word in this small
alphabet are few enough to list, and among them are the reduced forms of all words within
one edit of it. A join with the reduced vocabulary gives candidates, which are then compared
as they are written.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.storage import stored
from cardwatch.llm.text_blocks import mix

_BASE = np.uint64(0x9E3779B97F4A7C15)
#: The factor that undoes ``_BASE`` in 64 bits.
_BACK = np.uint64(pow(int(_BASE), -1, 1 << 64))
WORDS_AT_ONCE = 2_000
#: Partial counts go on to the shuffle when a task holds this many different words.
HELD_WORDS = 500_000


def count_words(documents: DataFrame, words_of: Callable[[object, str], Iterator[tuple[str, int]]]) -> DataFrame:
    """(word, n) over all texts, given a function from a doc_id and its text to words and their counts. A null text has none."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = Counter()
        for batch in batches:
            for key, text in zip(batch["doc_id"].tolist(), batch["text"].tolist()):
                for word, n in words_of(key, text):
                    held[word] += n
                if len(held) >= HELD_WORDS:
                    yield pd.DataFrame({"word": list(held.keys()), "n": list(held.values())})
                    held = Counter()
        if held:
            yield pd.DataFrame({"word": list(held.keys()), "n": list(held.values())})

    texts = documents.where("text is not null").select(F.col("doc_id").cast("string"), "text")
    return texts.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def reduced(words: Sequence[str], symbols: int) -> np.ndarray:
    """Words of one length as rows of symbols, from 1 to ``symbols``; a character's symbol follows from its code point."""
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    return (mix(points) % np.uint64(symbols) + np.uint64(1)).reshape(len(words), -1)


def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(length, _BASE)))


def keys(words: pd.Series, symbols: int) -> pd.Series:
    """A 64-bit hash of each word's reduced form: a polynomial of its symbols."""
    out = np.zeros(len(words), np.uint64)
    length = words.str.len().to_numpy()
    for n in np.unique(length[length > 0]):
        at = np.flatnonzero(length == n)
        out[at] = (reduced(words.iloc[at].tolist(), symbols) * _powers(n - 1)).sum(axis=1)
    return pd.Series(out.view(np.int64))


def neighbourhood(letters: np.ndarray, symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """For rows of symbols: the key of each, and those of all rows at most one edit away from it, each once (row number, key).

    An edit's key follows from the parts before and behind it.
    """
    rows, length = letters.shape
    power = _powers(length)
    head = np.zeros((rows, length + 1), np.uint64)
    head[:, 1:] = np.cumsum(letters * power[:length], axis=1)
    tail = head[:, -1:] - head
    always = np.ones((rows, 1), bool)
    found, new = [head[:, -1:]], [always]
    for symbol in np.arange(1, symbols + 1, dtype=np.uint64):
        other = letters != symbol
        inserted = head + symbol * power + tail * _BASE
        replaced = head[:, :-1] + symbol * power[:length] + tail[:, 1:]
        found += [inserted, replaced]
        new += [np.hstack([other, always]), other]  # before an equal symbol is the same as behind it
    found.append(head[:, :-1] + tail[:, 1:] * _BACK)
    new.append(np.hstack([always, letters[:, 1:] != letters[:, :-1]]))
    new = np.hstack(new)
    return np.repeat(np.arange(rows), new.sum(axis=1)), np.hstack(found)[new]


def near_words(vocabulary: DataFrame, symbols: int) -> DataFrame:
    """(word, near, near_n): all pairs of words in ``vocabulary`` (word, n) that are exactly one edit apart, both ways."""
    key = F.pandas_udf(lambda words: keys(words, symbols), "long")
    known = stored(vocabulary.where("word <> ''").select("word", "n", key("word").alias("key")), "reduced-words")

    def edit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same_length in batch.groupby(batch["word"].str.len()):
                for start in range(0, len(same_length), WORDS_AT_ONCE):
                    part = same_length.iloc[start : start + WORDS_AT_ONCE]
                    row, near = neighbourhood(reduced(part["word"].tolist(), symbols), symbols)
                    yield pd.DataFrame({"key": part["key"].to_numpy()[row], "near_key": near.view(np.int64)})

    forms = known.groupBy("key").agg(F.min("word").alias("word"))  # words with the same reduced form have the same neighbourhood
    met = forms.mapInPandas(edit, "key long, near_key long").join(forms.select(F.col("key").alias("near_key")), "near_key")
    others = known.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("key").alias("near_key"))
    pairs = met.join(known.select("word", "key"), "key").join(others, "near_key")
    return pairs.where("levenshtein(word, near, 1) = 1").select("word", "near", "near_n")


def spelling_variants(vocabulary: DataFrame, *, ratio: int = 5, symbols: int = 6) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word in ``vocabulary`` (word, n), which has no word twice.

    ``form`` is the most frequent word one edit away, the first in code-point order
    among equals, if it is at least ``ratio`` times as frequent; else null. ``root`` is where
    the forms lead from word to word; a word without a form is its own root. More
    ``symbols`` mean longer lists of edits, but fewer words that meet by chance.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, so that forms can't lead in a circle")
    vocabulary = stored(vocabulary.select("word", "n"), "vocabulary")
    near = near_words(vocabulary, symbols).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    joined = vocabulary.join(near, "word", "left")
    better = -F.col("best.n") >= F.col("n") * ratio
    forms = stored(
        joined.select("word", F.when(better, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(better, -F.col("best.n")).alias("form_n")),
        "forms",
    )
    # Each round doubles the steps taken, and no chain is long, since every step multiplies the count.
    leads = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = leads.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(leads.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        leads = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return forms.join(leads, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
