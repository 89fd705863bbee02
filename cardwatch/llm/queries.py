"""Jobs over a dataset folder: each applies one operation of this package to its whole table.

Classifiers are fitted on labelled rows outside a held-out fold, so the scores of
that fold show how well they do on texts they haven't seen.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import labelled, manifest, mixing, near_duplicates, neighbours, packing, pages, quality, rules, shingle_join, spelling, toxicity, urls
from cardwatch.plans.datasets import table

TOKENIZER_FILE = "word_bpe_49k.json"


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _scored(documents: DataFrame, score, fold: tuple[int, int]) -> DataFrame:
    held_out = labelled.key_fold(F.col("doc_id"), fold[0]) == fold[1]
    scored = documents.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, held_out, score, predicted): how likely each document is of good quality."""
    documents, fold = table(spark, data_dir, "documents"), (4, 2)
    network = quality.train_quality_network(documents, table(spark, data_dir, "labels"), fold=fold)
    return _scored(documents, quality.quality_score(F.col("text"), network), fold)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """(query_id, rank, vec_id, score): the 20 nearest vectors of every twentieth one."""
    return neighbours.nearest_vectors(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability in the calibrated mixture, and whether it is drawn."""
    return mixing.mixing_probabilities(table(spark, data_dir, "documents"))


def near_duplicates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, class_id): the near-duplicate class of each document."""
    return near_duplicates.near_duplicate_classes(table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which page addresses to allow or block, and by which rule."""
    return urls.judge_urls(table(spark, data_dir, "pages"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(page_id, url, text, n_chars): the main text of each web page."""
    return pages.main_text(table(spark, data_dir, "pages"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of each document and whether the quality rules keep it."""
    documents = table(spark, data_dir, "documents")
    return rules.apply_rules(documents, rules.train_rules(documents, table(spark, data_dir, "labels")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per piece of a document in the packed training sequences."""
    return packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_path())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, held_out, score, predicted): how likely each document is toxic."""
    documents, fold = table(spark, data_dir, "documents"), (3, 1)
    model = toxicity.train_toxicity(documents, table(spark, data_dir, "labels"), fold=fold)
    return _scored(documents, toxicity.toxicity_score(F.col("text"), model), fold)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, n_shingles, component_id): documents that share nine tenths of their word triples, directly or through others."""
    return shingle_join.similarity_components(table(spark, data_dir, "documents"))


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in the manifest of the documents table, and an audit of tampered copies.

    A seventh of the documents is presented with a changed n_chars; folding their
    proofs must miss the root, and all others must meet it.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    more = (F.col("n_chars").cast("decimal(20,0)") + 1).cast("string")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    tampered = F.when(changed, manifest.row_hash([more if c == "n_chars" else F.col(c) for c in columns]))
    built = manifest.build_manifest(table(spark, data_dir, "documents"), key="doc_id", group="lang", columns=columns, carry={"tampered": tampered})
    folded = manifest.fold(F.coalesce("tampered", "leaf"), F.col("before"), F.col("after"))
    siblings = F.concat(F.array_join(F.zip_with("before", "after", lambda b, a: F.concat(b, a)), ""))
    return built.rows.select(
        "doc_id", "leaf", "subroot", F.lit(built.root).alias("root"), F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


_LETTERS = re.compile("[A-Za-z\u00C0-\u00FF]+")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
#: One in so many words of a document loses a letter, so that the corpus has misspellings to find.
MISSPELT = 199


def words_with_slips(doc_id: str, text: str) -> Iterator[tuple[str, int]]:
    """The words of a text and their counts; a letter is missing from some, chosen by a checksum."""
    start = zlib.crc32(f"{doc_id}:".encode())
    for run, n in Counter(_LETTERS.findall(text)).items():
        word = run.lower() if run.isascii() else run.translate(_LOWER)
        chosen = zlib.crc32(word.encode(), start)
        if chosen % MISSPELT == 0:
            at = chosen % len(word)
            word = word[:at] + word[at + 1 :]
        yield word, n


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, form, root, n, n_near, form_n): which words of the documents are variants of a more frequent one."""
    counts = spelling.count_words(table(spark, data_dir, "documents"), words_with_slips)
    return spelling.spelling_variants(counts.where("length(word) >= 6 and n >= 5"))
