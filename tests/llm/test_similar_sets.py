"""Joins on word shingles against all pairs, with crowded groups of near copies. All texts are made up for the tests."""

import random
import re

import pytest

from cardwatch.llm.near_duplicates import near_duplicate_classes
from cardwatch.llm.shingle_join import similarity_components

SCHEMA = "doc_id long, text string, id string, tokens int"


@pytest.fixture(scope="module")
def texts():
    """Copies of one text that drift apart step by step or at once, a passage in many texts, and odd rows."""
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(4000)]
    base, passage = rng.sample(words, 120), rng.sample(words, 60)
    out, drifting = [], list(base)
    for i in range(60):
        drifting[rng.randrange(120)] = rng.choice(words)
        out.append(" ".join(drifting))
        copy = list(base)
        for at in rng.sample(range(120), i % 13):
            copy[at] = rng.choice(words)
        out.append(" ".join(copy))
        out.append(" ".join(passage + rng.sample(words, rng.choice([3, 20, 200]))))
    return [*out, out[0], out[0].upper(), out[0] + "\n\n", None, "", " \t ", "one two", "One  two", "one", "one two three", rng.choice(words) * 5000]


def components(texts, width, percent, words_of):
    sets = []
    for text in texts:
        words = words_of(text or "")
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and root[i] != root[j] and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return sets, root


def test_components_match_all_pairs(spark, texts):
    documents = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(7)
    sets, root = components(texts, 3, 90, lambda t: re.findall(r"[^\x20\x09-\x0D]+", t.lower()))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_components(documents).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert 40 < len(set(root)) < len(texts) - 20  # some are linked, some only nearly
    assert similarity_components(documents.limit(0)).count() == 0


def test_near_duplicates_match_all_pairs(spark, texts):
    documents = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    _, root = components(texts, 5, 80, lambda t: re.findall(r"[^\W_]+", t.lower()))
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(documents, bands=60, rows=4).collect()} == dict(enumerate(root))


def test_repeated_and_missing_keys(spark):
    rows = [(1, "a b c d", "x", 1), (1, "e f g h", "x", 1), (2, "e f g h", "x", 1), (None, "a b c d", "x", 1), (3, "a b c d", "x", 1)]
    got = [tuple(r) for r in similarity_components(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(got, key=str) == sorted([(1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 2, 1), (None, 0, None)], key=str)
