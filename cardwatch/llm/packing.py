"""Order-preserving packing of documents into training sequences.

Each task tokenizes the documents of its input partition in their stored order
and cuts the resulting stream of ids into sequences. Cuts are chosen by dynamic
programming over document ends, sentence ends and, inside long sentences, every
few ids, so that padding plus the penalties for cutting text is smallest. What
is left behind the last full sequence is cut into powers of two, which need no
padding. No rows are shuffled.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Cost of a cut, counted in padded ids.
DOCUMENT_END, SENTENCE_END, INSIDE = 0, 6, 24
#: A sentence longer than this many ids can be cut inside.
LONG_SENTENCE = 24
#: A cut inside a sentence is considered every so many ids.
STEP = 12


#: Marks between a letter and white space are a piece of their own to the tokenizer (but "|" may end a special token).
_MARK = re.compile(r"([!-/:-@\[-^`{}~])(?<=[^\W\d_].)([!-/:-@\[-^`{-~]*)(?=[ \n])")


class WordTokenizer:
    """Ids of whole texts, encoding each distinct space-separated piece once.

    The tokenizer lower-cases and never joins text across white space, so the
    ids of a text are those of its pieces, one after the other. Up to ``held``
    pieces are remembered.
    """

    def __init__(self, path: str, held: int = 600_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.held = held
        self._reset()

    def _reset(self) -> None:
        self.number: dict[str, int] = {}
        self.ids = np.empty(0, np.uint32)
        self.start = np.zeros(1, np.int64)
        self.ends = np.empty(0, bool)

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, number of ids of each piece)."""
        ids, owner = [], []
        lines = [pieces[i : i + 500] for i in range(0, len(pieces), 500)]
        for number, encoded in enumerate(self.tokenizer.encode_batch([" ".join(line) for line in lines], add_special_tokens=False)):
            # An id belongs to the piece that it comes from; some pieces have none, others several words.
            behind = np.cumsum([len(p) + 1 for p in lines[number]])
            first = np.array([start for start, _ in encoded.offsets], np.int64)
            ids.append(np.array(encoded.ids, np.uint32))
            owner.append(number * 500 + np.searchsorted(behind, first, side="right"))
        return np.concatenate(ids), np.bincount(np.concatenate(owner), minlength=len(pieces))

    def _learn(self, pieces: list[str]) -> None:
        if pieces:
            ids, lengths = self._encode_pieces(pieces)
            self.number.update(zip(pieces, range(len(self.number), len(self.number) + len(pieces))))
            self.ids = np.concatenate([self.ids, ids])
            self.start = np.concatenate([self.start, self.start[-1] + np.cumsum(lengths)])
            self.ends = np.concatenate([self.ends, np.fromiter((p[-1:] in (".", "!", "?") for p in pieces), bool, len(pieces))])

    @staticmethod
    def _pieces(text: str) -> list[str]:
        try:
            text.encode("latin-1")
            text = text.lower()  # below U+0100 every library lower-cases alike
        except UnicodeEncodeError:
            pass
        return _MARK.sub(r" \1\2", text).replace("\n", " ").split(" ")

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, places behind the last id of a sentence, number of ids of each text)."""
        pieces = [self._pieces(t) for t in texts]
        flat = [p for text in pieces for p in text]
        new = list(set(flat).difference(self.number))
        if len(self.number) + len(new) > self.held and self.number:
            self._reset()
            new = list(set(flat))
        self._learn(new)
        piece = np.fromiter(map(self.number.__getitem__, flat), np.int64, len(flat))
        start = self.start
        length = start[piece + 1] - start[piece]
        after = np.cumsum(length)
        ids = self.ids[np.repeat(start[piece] - after + length, length) + np.arange(int(after[-1]) if len(after) else 0)]
        last = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        return ids, after[self.ends[piece] & (length > 0)], np.diff(after[last - 1], prepend=0)


_known: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a worker process."""
    if path not in _known:
        _known[path] = WordTokenizer(path)
    return _known[path]


def cut_places(size: int, sentence_ends: np.ndarray, document_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where a stream of ``size`` ids may be cut, in order, and the cost of each."""
    cost = np.full(size + 1, -1, np.int64)
    cost[sentence_ends] = SENTENCE_END
    cost[document_ends] = DOCUMENT_END
    cost[0] = cost[size] = DOCUMENT_END
    known = np.flatnonzero(cost >= 0)
    gap = np.diff(known)
    wide = gap > LONG_SENTENCE
    extra = (gap[wide] - 1) // STEP
    inside = np.repeat(known[:-1][wide], extra) + STEP * (np.arange(int(extra.sum())) - np.repeat(np.cumsum(extra) - extra, extra) + 1)
    cost[inside] = INSIDE
    places = np.flatnonzero(cost >= 0)
    return places, cost[places]


def best_cuts(places: np.ndarray, costs: np.ndarray, limit: int) -> list[int]:
    """Cuts that divide [0, last place] into pieces of at most ``limit`` ids with the least padding and cut costs.

    Padding of a piece from a to b is limit - (b - a), so the best start of a
    piece ending at b is the place a within reach with the smallest value of
    total(a) + a. A queue keeps the places that can still be smallest.
    """
    where, price = places.tolist(), costs.tolist()
    value = [0] * len(where)
    back = [0] * len(where)
    queue = deque([0])
    for j in range(1, len(where)):
        end = where[j]
        while where[queue[0]] < end - limit:
            queue.popleft()
        i = queue[0]
        back[j] = i
        value[j] = own = value[i] + limit + price[j]  # total(j) + j: the padding's -b and the +b cancel
        while queue and value[queue[-1]] >= own:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(where) - 1
    while j:
        cuts.append(where[j])
        j = back[j]
    return cuts[::-1]


def pack_stream(size: int, sentence_ends: np.ndarray, document_ends: np.ndarray, limit: int, last: bool) -> np.ndarray:
    """Ends of the sequences of a stream; unless it is the ``last`` part, the final two sequences stay for later."""
    cuts = best_cuts(*cut_places(size, sentence_ends, document_ends), limit)
    if not last:
        return np.array(cuts[:-2], np.int64)
    if cuts:
        at = cuts[-2] if len(cuts) > 1 else 0
        cuts = cuts[:-1]
        while at < size:  # a remainder of 1500 becomes 1024 + 256 + 128 + ...
            at += min(limit, 1 << ((size - at).bit_length() - 1))
            cuts.append(at)
    return np.array(cuts, np.int64)


PIECES = "doc_id {key}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def pack_documents(
    documents: DataFrame, tokenizer_path: str, *, limit: int = 2048, end_id: int = 1, with_ids: bool = False, chunk: int = 1 << 20
) -> DataFrame:
    """Pack all ``documents`` into sequences of at most ``limit`` ids and return one row per piece.

    A document's ids are those of its text and then ``end_id``, so a null or
    empty text has one. Columns: doc_id, start (ids of the document before the
    piece), length, ids_crc32, doc_tokens (ids of the document), sequence_id,
    offset (of the piece in its sequence), and the ids themselves if ``with_ids``.
    ``chunk`` bounds the ids that are cut at once.
    """
    key = documents.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(tokenizer_path)
        task = TaskContext.get()
        next_id = (task.partitionId() if task else 0) << 32
        ids, ends = np.empty(0, np.uint32), np.empty(0, np.int64)
        # One row per document that still has ids to place: its key, length and where it begins in ``ids``.
        keys, lengths, begins = [], np.empty(0, np.int64), np.empty(0, np.int64)

        def cut(last: bool) -> pd.DataFrame:
            nonlocal ids, ends, keys, lengths, begins, next_id
            cuts = pack_stream(len(ids), ends, begins + lengths, limit, last)
            done = int(cuts[-1]) if len(cuts) else 0
            edges = np.unique(np.concatenate([[0], cuts, begins[(begins > 0) & (begins < done)]])).astype(np.int64)
            left, right = edges[:-1], edges[1:]
            doc = np.searchsorted(begins, left, side="right") - 1
            sequence = np.searchsorted(cuts, left, side="right")
            opening = np.concatenate([[0], cuts])[sequence]
            data = ids.astype("<u4").tobytes()
            out = pd.DataFrame(
                {
                    "doc_id": [keys[i] for i in doc],
                    "start": left - begins[doc],
                    "length": right - left,
                    "ids_crc32": [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(left.tolist(), right.tolist())],
                    "doc_tokens": lengths[doc],
                    "sequence_id": next_id + sequence,
                    "offset": left - opening,
                }
            )
            if with_ids:
                out["ids"] = [ids[a:b].astype(np.int32) for a, b in zip(left, right)]
            next_id += len(cuts)
            first = int(np.searchsorted(begins + lengths, done, side="right"))
            keys, lengths, begins = keys[first:], lengths[first:], begins[first:] - done
            ids, ends = ids[done:], ends[ends > done] - done
            return out

        for batch in batches:
            texts = [t if isinstance(t, str) else "" for t in batch["text"]]
            names = batch["doc_id"].tolist()
            at = 0
            while at < len(texts):
                upto, size = at, 0
                while upto < len(texts) and (size < chunk or upto == at):
                    size += len(texts[upto])
                    upto += 1
                new, new_ends, totals = tokenizer.encode(texts[at:upto])
                behind = np.cumsum(totals)
                stream = np.insert(new, behind, end_id)
                shift = np.searchsorted(behind, new_ends, side="left")
                ends = np.concatenate([ends, new_ends + shift + len(ids)])
                begins = np.concatenate([begins, len(ids) + behind - totals + np.arange(len(totals))])
                lengths = np.concatenate([lengths, totals + 1])
                keys += names[at:upto]
                ids = np.concatenate([ids, stream.astype(np.uint32)])
                at = upto
                if len(ids) >= chunk // 4:
                    yield cut(last=False)
        if len(ids):
            yield cut(last=True)

    columns = PIECES.format(key=key) + (", ids array<int>" if with_ids else "")
    return documents.select("doc_id", F.col("text").cast("string")).mapInPandas(pack, columns)
