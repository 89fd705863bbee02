"""Operations on texts, against brute force and on odd rows. All texts are made up for the tests."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwatch.llm import mixing, near_duplicates, packing, quality, rules, toxicity
from cardwatch.llm.labelled import key_fold

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, score int"


def documents(spark, texts):
    """Documents with two more columns whose names the operations use themselves."""
    rows = [(i, t, None if i % 7 == 3 else "en", f"s{i % 3}", None if t is None else len(t), "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefghilmnorstu") for _ in range(rng.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    base = [prose(rng, 80) for _ in range(12)]
    near = []
    for text in base[:4]:
        words = text.split()
        words[40] = "changed"
        near += [" ".join(words), text.upper(), text]
    return base + near + [None, "", "   ", "one", "one", "\n\n", prose(rng, 30_000), "ü " * 40]


def test_near_duplicates_match_brute_force(spark, corpus):
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(documents(spark, corpus)).collect()}
    assert len(got) == len(corpus)
    sets = []
    for text in corpus:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    for i, a in enumerate(sets):
        alike = [j for j, b in enumerate(sets) if a and b and len(a & b) >= 0.8 * len(a | b)]
        assert got[i] == min([i, *alike])  # here similarity is transitive
    kept = near_duplicates.keep_one_of_each(documents(spark, corpus))
    assert kept.columns == documents(spark, []).columns and kept.count() == len(set(got.values()))
    assert near_duplicates.near_duplicate_classes(documents(spark, [])).count() == 0


def test_signatures_estimate_similarity():
    a, b = np.arange(1, 101, dtype=np.uint64), np.arange(21, 121, dtype=np.uint64)
    text = np.repeat([0, 1], 100)
    found = near_duplicates.signatures(text, np.concatenate([a, b]), np.ones(200), 2, 4000)
    assert (found[0] == found[1]).mean() == pytest.approx(80 / 120, abs=0.03)


def test_rule_counts_match_brute_force():
    rng = random.Random(7)
    texts = [None, "", "a\na\n\n\na", "x " * 20, "\x1c a b \n", "a b c d e f g h i a b c d e f g h i j", "#1 <b> 100% $5\n" * 3, prose(rng, 500)]
    for text, got in zip(texts, rules.text_statistics(texts)[list(rules.BASE)].itertuples(index=False)):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
        full = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        assert tuple(got) == (len(words), sum(map(len, words)), symbols, len(full) - len(set(full)), len(repeated))


def test_forest_rejects_odd_rows():
    rng = np.random.default_rng(1)
    usual = rng.normal(0.2, 0.02, (600, 4))
    span = np.array([[0.0] * 4, [1.0] * 4])
    forest = rules.grow_forest(usual[:400], span)
    assert forest.score(np.full((1, 4), 0.9))[0] > forest.score(usual[400:]).max()


def test_packing_round_trip(spark, corpus):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*corpus, "It's  DON'T 12 x.. <|endoftext|> İstanbul. ΣΑΣ.", "\x85 a b ..., ."]
    pieces = packing.pack_documents(documents(spark, texts), path, with_ids=True).toPandas()
    plain = tokenizers.Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        own = pieces[pieces.doc_id == i].sort_values("start")
        ids = [x for part in own.ids for x in part]
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert (own.doc_tokens == len(ids)).all() and (own.length.cumsum() - own.length == own.start).all()
        assert own.ids_crc32.tolist() == [zlib.crc32(np.asarray(x, "<u4").tobytes()) for x in own.ids]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert (own.length.cumsum() - own.length == own.offset).all() and own.length.sum() <= 2048
    assert packing.pack_documents(documents(spark, []), path).count() == 0


def test_cuts_are_the_best_ones():
    rng = random.Random(8)
    for _ in range(30):
        places = np.array([0, *sorted(rng.sample(range(1, 60), 14))])
        places = places[np.concatenate([[True], np.diff(places) <= 16])]
        costs = np.array([rng.choice([0, 3, 7]) for _ in places])
        reach = [0] + [10**9] * (len(places) - 1)
        for j in range(1, len(places)):
            reach[j] = min((reach[i] + 16 - (places[j] - places[i]) + costs[j] for i in range(j) if places[j] - places[i] <= 16), default=10**9)
        if reach[-1] >= 10**9:
            continue
        cuts = packing.best_cuts(places, costs, 16)
        price = dict(zip(places.tolist(), costs.tolist()))
        assert sum(16 - (b - a) + price[b] for a, b in zip([0, *cuts], cuts)) == reach[-1]


def test_mixture_reaches_its_targets(spark, corpus):
    many = documents(spark, [t for t in corpus[:12] for _ in range(60)] + [None, ""])
    target = {"source": {"s0": 0.5, "s1": 0.25, "s2": 0.25}}
    cells = many.groupBy("source", "lang").agg(F.sum(F.size(F.split("text", " "))).alias("tokens")).withColumn("topic", F.lit("prose"))
    raked = mixing.rake(cells.fillna({"tokens": 0}), keep=0.4, shares=target).groupBy("source").agg(F.sum("weight").alias("w")).toPandas()
    shares = dict(zip(raked.source, raked.w / raked.w.sum()))
    assert shares["s0"] == pytest.approx(0.5, abs=0.02)
    out = mixing.mixing_probabilities(many)
    assert out.count() == many.count() and out.where("probability is null or probability > 1.000001").count() == 0
    assert mixing.sample_mixture(documents(spark, [])).count() == 0


def test_licence_notices_count_wherever_they_stand(spark):
    filler = "plain words " * 100
    texts = [f"Copyright by nobody. {filler}", f"{filler} licensed under no terms {filler}", f"{filler} copyright", filler]
    topics = [r.topic for r in documents(spark, texts).orderBy("doc_id").select(mixing.topic_of(F.col("text")).alias("topic")).collect()]
    assert topics == ["licences"] * 3 + ["prose"]


def labelled(spark, small_dir):
    docs, labels = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "labels"))
    return docs, labels


def test_quality_network_on_held_out_texts(spark, mid_dir):
    docs, labels = labelled(spark, mid_dir)
    network = quality.train_quality_network(docs, labels, fold=(4, 2))
    held = docs.join(labels, "doc_id").where(key_fold(F.col("doc_id"), 4) == 2)
    rows = held.select("quality", quality.quality_score(F.col("text"), network).alias("p")).toPandas()
    assert ((rows.p >= 0.7) == (rows.quality == 1)).mean() > 0.95
    odd = network.score([None, "", "\x00", "a" * 300_000])
    assert odd[0] == odd[1] and ((odd >= 0) & (odd <= 1)).all()


def test_toxicity_finds_disguised_insults():
    rng = random.Random(9)
    clean = [". ".join(prose(rng, 12) for _ in range(5)) for _ in range(240)]
    bad = ["stupid", "idiot", "worthless"]
    toxic = [t[:100] + f" {bad[i % 3]} " + t[100:] for i, t in enumerate(clean[:120])]
    model = toxicity.fit_toxicity(clean[120:] + toxic, np.repeat([0, 1], 120), contrast=1500)
    fresh = [prose(rng, 60) for _ in range(40)]
    assert max(model.score(fresh)) < 0.7
    assert min(model.score([f"{fresh[0]} {w} {fresh[1]}" for w in ["idiot", "worth-less", "stu.pid"]])) >= 0.7
    odd = model.score([None, "", "a"])
    assert odd[0] == odd[1] < 0.5
