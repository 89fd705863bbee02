"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_fold(key: Column, folds: int) -> Column:
    """Fold of a row, 0 to ``folds`` - 1: crc32 of the key as text, modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % F.lit(folds)


def fit_on_labelled(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    fit: Callable[[list[str], np.ndarray], Any],
    *,
    per_class: int,
    fold: tuple[int, int] | None = None,
) -> Any:
    """The model that ``fit`` makes of at most ``per_class`` whole texts of each class and their labels.

    ``fold`` = (folds, held_out) leaves out documents whose fold is ``held_out``.
    Rows are chosen by a hash of their key among the labels, the same ones on
    every run, so only their texts are brought together. Fitting runs in one
    task, and only the model comes back.
    """
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    if fold is not None:
        known = known.where(key_fold(F.col("doc_id"), fold[0]) != fold[1])
    parts = [
        known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        for value in (0, 1)
    ]
    chosen = F.broadcast(parts[0].unionByName(parts[1]))  # no more than 2 * per_class rows
    sample = documents.select("doc_id", "text").join(chosen, "doc_id")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"doc_id": [], "text": [], "label": []}), *batches]).sort_values(["doc_id", "text"], kind="stable")
        model = fit(rows["text"].fillna("").astype(str).tolist(), rows["label"].to_numpy(np.int64))
        yield pd.DataFrame({"model": [pickle.dumps(model)]})

    return pickle.loads(sample.repartition(1).mapInPandas(run, "model binary").first()["model"])
