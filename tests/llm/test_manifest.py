"""The manifest against trees built one by one. All rows are made up for the tests."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cardwatch.llm.manifest import build_manifest, fold

COLUMNS = ["doc_id", "lang", "text"]


def digest(text):
    return sha256(text.encode()).hexdigest()


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0]


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


@pytest.mark.parametrize("height", [1, 2, 12])
def test_roots_and_proofs(spark, height):
    # 21 rows in one group (several blocks, the last one ragged), 8 in another, one alone, some without a group.
    rows = [(i, "aa", f"text {i}") for i in range(21)] + [(i, "bü", "é" * i) for i in range(30, 38)] + [(50, "", None)]
    rows += [(60, None, ""), (None, None, "no key"), (61, None, "same"), (61, None, "same")]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, lang string, text string, tree string, size int")
    built = build_manifest(table.repartition(5), key="doc_id", group="lang", columns=COLUMNS, carry={"digest": F.col("size")}, height=height)
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        groups.setdefault(row[1], []).append(leaf(row))
    subroots = {g: root_of(leaves) for g, leaves in groups.items()}
    assert built.root == root_of([subroots[g] for g in sorted(groups, key=lambda g: (g is not None, g or ""))])
    found = built.rows.withColumn("folded", fold(F.col("leaf"), F.col("before"), F.col("after"))).collect()
    assert sorted(r.leaf for r in found) == sorted(leaf(r) for r in rows)
    assert {r.folded for r in found} == {built.root} and {r.digest for r in found} == {1}
    assert {r.subroot for r in found} == set(subroots.values())
    wrong = built.rows.select(fold(F.sha2(F.lit("other"), 256), F.col("before"), F.col("after")).alias("folded"))
    assert built.root not in {r.folded for r in wrong.collect()}


def test_empty_table_has_no_root(spark):
    table = spark.createDataFrame([], "doc_id long, lang string, text string")
    built = build_manifest(table, key="doc_id", group="lang", columns=COLUMNS)
    assert built.root is None and built.rows.count() == 0
