"""Spelling variants against all pairs of words. All words are made up for the tests."""

import random

import numpy as np
import pandas as pd

from cardwatch.llm import queries, spelling


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_variants_match_all_pairs(spark):
    rng = random.Random(3)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 6))): 5 ** rng.randint(1, 6) for _ in range(300)}
    words |= {"chain": 1, "chains": 5, "chainss": 25, "x" * 200: 7, "x" * 201: 70, "𝒳y": 3, "𝒳": 15}
    got = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()}
    assert got.keys() == words.keys()
    forms = {}
    for word, n in words.items():
        near = [w for w in words if one_edit_apart(word, w)]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        forms[word] = best if best is not None and words[best] >= 5 * n else None
        row = got[word]
        assert (row.n, row.n_near, row.form, row.form_n) == (n, len(near), forms[word], words.get(forms[word]))
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        assert got[word].root == root
    assert got["chain"].root == "chainss"


def test_neighbourhoods_hold_every_edit_once():
    symbols = 3
    for word in ("a", "aab", "abcabc"):
        letters = spelling.reduced([word], symbols)
        _, found = spelling.neighbourhood(letters, symbols)
        rows = {tuple(letters[0])}
        for i in range(len(word) + 1):
            head, tail = tuple(letters[0][:i]), tuple(letters[0][i:])
            rows |= {head + (s,) + tail for s in (1, 2, 3)} | {head + (s,) + tail[1:] for s in (1, 2, 3) if tail} | ({head + tail[1:]} if tail else set())
        power = [pow(int(spelling._BASE), i, 1 << 64) for i in range(len(word) + 1)]
        want = sorted(sum(int(s) * p for s, p in zip(row, power)) % (1 << 64) for row in rows)
        assert sorted(int(x) for x in found) == want
        assert int(np.uint64(spelling.keys(pd.Series([word]), symbols)[0].astype(np.uint64))) in want


def test_word_counts(spark):
    texts = [(1, "Alpha alpha ÉTÉ, été"), (2, None), (3, ""), (None, "Alpha"), (4, "123 -")]
    documents = spark.createDataFrame([(*t, 5) for t in texts], "doc_id long, text string, n int")
    got = {r.word: r.n for r in spelling.count_words(documents, lambda key, text: ((w, 1) for w in text.lower().split())).collect()}
    assert got == {"alpha": 3, "été,": 1, "été": 1, "123": 1, "-": 1}
    assert sum(n for _, n in queries.words_with_slips("1", "Alpha alpha ÉTÉ")) == 3
    empty = spelling.count_words(documents.limit(0), queries.words_with_slips)
    assert spelling.spelling_variants(empty).count() == 0
