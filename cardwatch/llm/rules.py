"""Quality rules: statistics of each text, two fixed limits, and an isolation forest for everything odd.

The forest splits random subsamples of documents at random values of random
statistics. Odd documents end up alone after few splits. The score at which a
document is rejected is calibrated on labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.labelled import fit_on_labelled
from cardwatch.llm.text_blocks import blocks, code_points, windows, words

BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: What the forest splits on; shares and means, so that long texts aren't odd for their length.
SHARES = ("symbol_share", "dup_line_share", "repeat_share", "word_length", "upper_share", "mark_share", "same_word_share")
SYMBOLS = np.array([ord(c) for c in "#*$%&|<>"], np.uint32)
REPEAT_WINDOW = 8


def text_statistics(texts) -> pd.DataFrame:
    """BASE counts and SHARES of each text. Words stand between ASCII white space; null counts as empty."""
    n = len(texts)
    base = np.zeros((n, len(BASE)), np.int64)
    more = np.zeros((n, 5), np.int64)  # lines, upper-case characters, marks, words like the one before, characters
    for at, block in blocks(texts):
        chars, starts = code_points(block)
        inside = ~((chars == 32) | ((chars >= 9) & (chars <= 13)))
        found = words(chars, starts, inside)
        size = len(block)
        rows = slice(at, at + size)
        if not len(found.start):
            continue
        per_text = lambda places: np.add.reduceat(np.append(places, 0).astype(np.int64), starts)
        count = lambda owners: np.bincount(owners, minlength=size)
        base[rows, 0] = count(found.text)
        base[rows, 1] = per_text(inside)
        base[rows, 2] = per_text(np.isin(chars, SYMBOLS))
        place, window = windows(found, REPEAT_WINDOW)
        if len(place):
            both = pd.DataFrame({"t": found.text[place], "h": window})
            again = place[both.duplicated(keep=False).to_numpy()]
            covered = np.zeros(len(found.start) + 1, np.int64)
            np.add.at(covered, again, 1)
            np.add.at(covered, again + REPEAT_WINDOW, -1)
            base[rows, 4] = count(found.text[np.cumsum(covered[:-1]) > 0])
        for i, text in enumerate(block):
            lines = text.split("\n")
            if len(lines) > 1:
                lines = [x for x in lines if x.strip("\t\n\v\f\r ")]
                base[at + i, 3] = len(lines) - len(set(lines))
            more[at + i, 0] = len(lines)
        more[rows, 1] = per_text(((chars >= 65) & (chars <= 90)) | ((chars >= 0xC0) & (chars <= 0xDE)))
        more[rows, 2] = per_text((chars == 33) | (chars == 63))
        same = np.flatnonzero((found.hash[1:] == found.hash[:-1]) & (found.text[1:] == found.text[:-1]))
        more[rows, 3] = count(found.text[same + 1])
    number, chars = np.maximum(base[:, 0], 1), np.maximum(base[:, 1], 1)
    out = pd.DataFrame(base, columns=BASE)
    shares = (
        base[:, 2] / chars,
        base[:, 3] / np.maximum(more[:, 0], 1),
        base[:, 4] / number,
        base[:, 1] / number,
        more[:, 1] / chars,
        more[:, 2] / chars,
        more[:, 3] / number,
    )
    for name, share in zip(SHARES, shares):
        out[name] = share
    return out


@dataclass
class IsolationForest:
    """Complete binary trees in arrays: the statistic and value of each split, and the path length of each leaf."""

    feature: np.ndarray  # trees x nodes
    value: np.ndarray
    length: np.ndarray
    usual: float
    limit: float = 1.0

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Oddness of each row, 0 to 1; about 0.5 for a usual one."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for feature, value, length in zip(self.feature, self.value, self.length):
            node = np.zeros(len(rows), np.int64)
            for _ in range(int(np.log2(len(feature) + 1)) - 1):
                node = 2 * node + 1 + (rows[every, feature[node]] > value[node])
            total += length[node]
        return 2.0 ** (-total / len(self.feature) / self.usual)


def _mean_path(n: int) -> float:
    """Mean path length of an unsuccessful search among ``n`` rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def grow_forest(
    rows: np.ndarray, span: np.ndarray, *, trees: int = 200, subsample: int = 256, seed: int = 7
) -> IsolationForest:
    """Grow trees on random subsamples of ``rows``; a leaf holding several rows counts as the path they would still need.

    Splits are drawn from the part of ``span`` (lowest and highest value of each
    statistic) that belongs to the node, not from the node's own rows, so values
    that no row has are cut off early, too.
    """
    rng = np.random.default_rng(seed)
    depth = int(np.ceil(np.log2(subsample)))
    nodes = 2 ** (depth + 1) - 1
    feature, value, length = np.zeros((trees, nodes), np.int64), np.full((trees, nodes), np.inf), np.zeros((trees, nodes))
    for t in range(trees):
        open_nodes = [(0, 0, rows[rng.permutation(len(rows))[:subsample]], span)]
        while open_nodes:
            node, level, own, box = open_nodes.pop()
            wide = np.flatnonzero(box[1] > box[0])
            if level == depth or len(own) < 2 or not len(wide):
                path = level + _mean_path(len(own))
                below = [node]
                while below and below[0] < nodes:  # the leaf's value holds for all places under it
                    length[t, below] = path
                    below = [2 * i + k for i in below for k in (1, 2)]
                continue
            f = rng.choice(wide)
            at = rng.uniform(box[0, f], box[1, f])
            feature[t, node], value[t, node] = f, at
            right = own[:, f] > at
            low, high = box.copy(), box.copy()
            low[1, f] = high[0, f] = at
            open_nodes += [(2 * node + 1, level + 1, own[~right], low), (2 * node + 2, level + 1, own[right], high)]
    return IsolationForest(feature, value, length, max(_mean_path(min(subsample, len(rows))), 1e-9))


def calibrate(scores: np.ndarray, good: np.ndarray, *, spare: float = 0.001) -> float:
    """The limit that gives the most right verdicts while rejecting at most a share ``spare`` of the good rows."""
    if not good.any():
        return 1.0
    order = np.sort(scores[good])[::-1]
    least = order[int(spare * len(order))]
    limits = np.unique(np.append(scores[~good & (scores > least)], least))
    wrong = [(good & (scores > x)).sum() + (~good & (scores <= x)).sum() for x in limits]
    best = limits[int(np.argmin(wrong))]
    above = scores[~good & (scores > best)]
    return float((best + above.min()) / 2 if len(above) else best)


def fit_rules(texts: list[str], labels: np.ndarray) -> IsolationForest:
    """Grow the forest on good texts and calibrate it on texts of both kinds."""
    stats = text_statistics(texts)
    usable = (~base_failed(stats)).to_numpy()
    rows, good = stats[list(SHARES)].to_numpy()[usable], labels[usable] == 1
    if not good.any():
        return IsolationForest(np.zeros((1, 1), np.int64), np.zeros((1, 1)), np.ones((1, 1)), 1.0)
    # Half of the good rows grow the trees, so the other half shows how unseen good rows score.
    half = np.cumsum(good) % 2 == 1
    forest = grow_forest(rows[good & half], np.stack([rows.min(axis=0), rows.max(axis=0)]))
    rest = ~(good & half) if (good & ~half).any() else np.ones(len(rows), bool)
    forest.limit = calibrate(forest.score(rows[rest]), good[rest])
    return forest


def train_rules(documents: DataFrame, labels: DataFrame, *, per_class: int = 2000) -> IsolationForest:
    """Fit on at most ``per_class`` labelled documents of each class (labels.quality)."""
    return fit_on_labelled(documents, labels, "quality", fit_rules, per_class=per_class)


def base_failed(stats: pd.DataFrame) -> pd.Series:
    """Fewer than 20 words, or more than 30 % of the words in repeated windows."""
    return (stats["n_words"] < 20) | (100 * stats["n_repeat_words"] > 30 * stats["n_words"])


def apply_rules(documents: DataFrame, forest: IsolationForest) -> DataFrame:
    """(doc_id, counts, base_failed, oddness, kept) for each document; null and empty texts fail the base rules."""
    columns = ", ".join(f"{c} long" for c in BASE)
    key = documents.schema["doc_id"].dataType.simpleString()

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            stats = text_statistics(batch["text"].tolist())
            out = stats[list(BASE)].copy()
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            out["base_failed"] = base_failed(stats)
            out["oddness"] = forest.score(stats[list(SHARES)].to_numpy())
            out["kept"] = ~out["base_failed"] & (out["oddness"] <= forest.limit)
            yield out

    return documents.select("doc_id", F.col("text").cast("string")).mapInPandas(
        judge, f"doc_id {key}, {columns}, base_failed boolean, oddness double, kept boolean"
    )
