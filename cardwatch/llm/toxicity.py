"""Toxic language by a support vector machine on gap-weighted character subsequences.

Two spellings are alike when they share subsequences of three characters, each
counted less the more characters lie inside it, so insults written with gaps or
inserted characters still match. The kernel is approximated from a bounded set
of landmark words (Nystroem). Because every landmark's kernel is a sum over
subsequences, the trained machine folds into one weight per subsequence, and
scoring a text costs a few table lookups per character.

A sentence is as toxic as its worst word and a text as toxic as its worst
sentence. Labels belong to whole documents; training finds the sentence that
earned a toxic document its label by refitting on the highest scoring ones.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.labelled import fit_on_labelled
from cardwatch.llm.text_blocks import blocks, code_points

DECAY = 0.8
#: (offset of the second, offset of the third character) with at most two characters in between.
SPANS = [(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4)]
SYMBOLS = 64
EDGE, OTHER = 0, 1


def _fold_table() -> np.ndarray:
    """Symbol of each code point below 1024: white space, a-z, digits, other letters, everything else."""
    table = np.full(1025, OTHER, np.int32)
    for point in range(1024):
        letter = chr(point).lower()[:1]
        if chr(point).isspace():
            table[point] = EDGE
        elif "a" <= letter <= "z":
            table[point] = 2 + ord(letter) - ord("a")
        elif letter.isalpha():
            table[point] = 28 + ord(letter) % (SYMBOLS - 28)
    table[1024] = SYMBOLS - 1
    return table


FOLD = _fold_table()


def _fold(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of the texts with four edges behind them, and where each text starts.

    A single space between single characters ("b a d") counts as an inserted character.
    """
    chars, starts = code_points(texts)
    symbols = FOLD[np.minimum(chars, 1024)]
    edge = symbols == EDGE
    spaced = np.flatnonzero(edge[2:-2] & edge[:-4] & edge[4:] & ~edge[1:-3] & ~edge[3:-1]) + 2
    symbols[spaced[chars[spaced] == 32]] = OTHER
    return np.concatenate([[EDGE], symbols, np.full(4, EDGE)]), starts


def _words(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each word, with the edge before it and the edge behind it."""
    edge = symbols == EDGE
    start = np.flatnonzero(edge[:-1] & ~edge[1:])
    end = np.flatnonzero(~edge[:-1] & edge[1:]) + 1
    return start, end - start + 1


def _subsequences(symbols: np.ndarray, start: np.ndarray, length: np.ndarray):
    """Yield (places, codes, weight) of the subsequences inside each word, for each span."""
    left = np.zeros(len(symbols), np.int32)
    places = np.repeat(start - np.cumsum(length) + length, length) + np.arange(int(length.sum()))
    left[places] = np.repeat(start + length - 1, length) - places
    for second, third in SPANS:
        at = places[left[places] >= third]
        yield at, (symbols[at] * SYMBOLS + symbols[at + second]) * SYMBOLS + symbols[at + third], DECAY ** (third - 2)


def _norm(length: np.ndarray) -> np.ndarray:
    """Size of a word's feature vector, were all its subsequences different."""
    total = np.zeros(len(length))
    for _, third in SPANS:
        total += np.maximum(length - third, 0) * DECAY ** (2 * (third - 2))
    return np.sqrt(np.maximum(total, 1e-9))


def _word_scores(symbols: np.ndarray, start: np.ndarray, length: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Sum of subsequence weights of each word, divided by the word's norm."""
    each = np.zeros(len(symbols), np.float32)
    for at, codes, weight in _subsequences(symbols, start, length):
        each[at] += np.float32(weight) * table[codes]
    # The edge behind a word may also be the edge before the next one, and no subsequence starts there.
    total = np.add.reduceat(np.append(each, 0), np.column_stack([start, start + length - 1]).ravel())[::2]
    return total / _norm(length)


#: A word can be an insult if it is so many times as frequent in toxic texts as in clean ones.
OFTENER = 20


@dataclass
class ToxicityModel:
    """Weight of every subsequence, and the line from a text's worst word to a probability."""

    table: np.ndarray
    slope: float
    offset: float

    def margins(self, texts) -> np.ndarray:
        """Highest word score of each text; texts without words get -1."""
        out = np.full(len(texts), -1.0)
        for at, block in blocks(texts):
            symbols, starts = _fold(block)
            start, length = _words(symbols)
            if len(start):
                owner = np.searchsorted(starts, start, side="right") - 1
                np.maximum.at(out, at + owner, _word_scores(symbols, start, length, self.table))
        return out

    def score(self, texts) -> np.ndarray:
        """Probability that a text is toxic; null counts as empty."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(texts) + self.offset, -30, 30)))


def _vocabulary(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    symbols, _ = _fold(words)
    start, length = _words(symbols)
    return symbols, start, length


def _features(names: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Subsequences of each word as (word, code, weight), weights divided by the word's norm; and where words begin."""
    symbols, start, length = _vocabulary(names)
    owner = np.zeros(len(symbols), np.int64)
    owner[start] = 1
    owner = np.cumsum(owner) - 1
    found = [(owner[at], codes, np.full(len(at), weight)) for at, codes, weight in _subsequences(symbols, start, length)]
    word, code, weight = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(word, kind="stable")
    word = word[order]
    return word, code[order], weight[order] / _norm(length)[word], np.searchsorted(word, np.arange(len(start)))


def _kernel(names: list[str], codes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Kernel of each word with each landmark; ``table`` has a row for each code in ``codes``, and zeros at the end."""
    word, code, weight, begin = _features(names)
    row = np.searchsorted(codes, code)
    row = np.where(codes[np.minimum(row, len(codes) - 1)] == code, row, len(codes))
    out = np.zeros((len(names), table.shape[1]))
    ends = np.append(begin[1:], len(word))
    for low in range(0, len(names), 500):
        first, last = begin[low], ends[min(low + 500, len(names)) - 1]
        each = table[row[first:last]] * weight[first:last, None]
        out[low : low + 500] = np.add.reduceat(each, begin[low : low + 500] - first, axis=0)
    return out


def _separate(features: np.ndarray, target: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Linear machine with squared hinge loss, by Newton steps on the rows inside the margin."""
    w = np.zeros(features.shape[1])
    for _ in range(20):
        inside = target * (features @ w) < 1
        active, c = features[inside], cost[inside]
        new = np.linalg.solve(np.eye(len(w)) + (active.T * c) @ active, active.T @ (c * target[inside]))
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _bags(texts: list[str]) -> tuple[list[str], list[np.ndarray]]:
    """All different words with at least two characters (shorter ones have no subsequences), and those of each text."""
    number: dict[str, int] = {}
    bags = []
    for text in texts:
        own = {number.setdefault(w, len(number)) for w in text.lower().split() if 2 <= len(w) < 40}
        bags.append(np.fromiter(own, np.int32, len(own)))
    return list(number), bags


def fit_toxicity(
    texts: list[str], labels: np.ndarray, *, landmarks: int = 240, contrast: int = 6_000, rounds: int = 3, seed: int = 7
) -> ToxicityModel:
    """Fit on labelled texts: ``landmarks`` words span the kernel, ``contrast`` clean words stand against insults."""
    labels = np.asarray(labels)
    table = np.zeros(SYMBOLS**3, np.float32)
    if not len(texts) or labels.min() == labels.max():
        prior = (labels.sum() + 0.5) / (len(labels) + 1)
        return ToxicityModel(table, 0.0, float(np.log(prior / (1 - prior))))
    pool, bags = _bags(texts)
    counts = [np.bincount(np.concatenate([np.empty(0, np.int32), *(b for b, y in zip(bags, labels) if y == k)]), minlength=len(pool)) for k in (0, 1)]
    toxic = [b for b, y in zip(bags, labels) if y and len(b)]
    # A word may well be quoted in a clean text or stand in a wrongly labelled one; what counts is where it is usual.
    insulting = counts[1] * (labels == 0).sum() > OFTENER * counts[0] * (labels == 1).sum()
    clean = np.flatnonzero((counts[0] > 0) & ~insulting)
    usual = np.random.default_rng(seed).permutation(clean)[:contrast]
    symbols, start, length = _vocabulary(pool)
    # To begin with, the witness of a toxic text is its word that is common among toxic and rare among clean texts.
    scores = counts[1] / (counts[0] + 1.0)
    for _ in range(rounds):
        witness = np.bincount([b[np.argmax(scores[b])] for b in toxic], minlength=len(pool)) * insulting
        insults = np.argsort(-witness, kind="stable")[: min(contrast // 4, np.count_nonzero(witness))]
        if not len(insults):
            break
        marks = np.concatenate([insults[: landmarks // 2], usual])[:landmarks]
        word, code, weight, _ = _features([pool[i] for i in marks])
        codes = np.unique(code)
        marked = np.zeros((len(codes) + 1, len(marks)))
        np.add.at(marked, (np.searchsorted(codes, code), word), weight)
        bad = [pool[i] for i in insults]
        bad += [hidden for word in bad for hidden in _disguised(word)]
        kernel = _kernel(bad + [pool[i] for i in usual], codes, marked)
        values, vectors = np.linalg.eigh(marked.T @ marked)
        good = values > 1e-6 * values[-1]
        root = vectors[:, good] / np.sqrt(values[good])
        target = np.where(np.arange(len(kernel)) < len(bad), 1.0, -1.0)
        cost = np.where(target > 0, 20.0 * len(usual) / len(kernel), 20.0)
        w = _separate(np.hstack([kernel @ root, np.ones((len(kernel), 1))]), target, cost)
        # A constant per word isn't a sum over subsequences; the final line over whole texts takes its place.
        table = np.zeros(SYMBOLS**3, np.float32)
        table[codes] = marked[:-1] @ (root @ w[:-1])
        scores = _word_scores(symbols, start, length, table)
        hard = clean[np.argsort(-scores[clean], kind="stable")[: contrast // 4]]
        usual = np.union1d(usual[:contrast], hard)
        usual = usual[np.argsort([_hash(pool[i]) for i in usual], kind="stable")]
    slope, offset = _fit_line(ToxicityModel(table, 1.0, 0.0).margins(texts), labels)
    return ToxicityModel(table, slope, offset)


def _hash(word: str) -> int:
    """A number that shuffles words the same way on every run."""
    return zlib.crc32(word.encode("utf-8", "surrogatepass"))


def _disguised(word: str) -> list[str]:
    """The word with one character inserted at each place, as examples of how insults are hidden."""
    return [f"{word[:i]}-{word[i:]}" for i in range(1, len(word))]


def _fit_line(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on the margin, with a little weight decay."""
    x = np.column_stack([margins, np.ones(len(margins))])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.02 * np.eye(2), x.T @ (p - labels) + 0.02 * w)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1])


def train_toxicity(
    documents: DataFrame, labels: DataFrame, *, per_class: int = 1200, fold: tuple[int, int] | None = None
) -> ToxicityModel:
    """Fit on at most ``per_class`` labelled documents of each class (labels.toxic)."""
    return fit_on_labelled(documents, labels, "toxic", fit_toxicity, per_class=per_class, fold=fold)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic. Null and empty texts get the score of a text without words."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.tolist()))

    return score(text)


def drop_toxic(documents: DataFrame, model: ToxicityModel, *, threshold: float = 0.7) -> DataFrame:
    """Documents that score below ``threshold``, with their columns unchanged."""
    return documents.where(toxicity_score(F.col("text"), model) < threshold)
