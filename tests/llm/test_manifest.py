"""Manifests against a tree built level by level in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tickerflow.llm import manifest as module
from tickerflow.llm.manifest import digest_of, folded, manifest, witness_digest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, place string, root string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def grow(nodes):
    """The root over ``nodes`` and each node's siblings, from the bottom up."""
    siblings, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for start in below[i]:
                    siblings[start] += [nodes[j] for j in run if j != i]
        nodes, below = [sha("".join(nodes[i] for i in run)) for run in runs], [[s for i in run for s in below[i]] for run in runs]
    return nodes[0], siblings


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        members = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees.append((members, *grow([leaf(r) for r in members])))
    root, above = grow([subroot for _, subroot, _ in trees])
    return sorted(
        (str(row[0]), leaf(row), subroot, root, sha("".join(own + further)))
        for (members, subroot, siblings), further in zip(trees, above)
        for row, own in zip(members, siblings)
    )


@pytest.mark.parametrize("block_levels", [1, 2, 6])
def test_matches_a_plain_tree(spark, monkeypatch, block_levels):
    monkeypatch.setattr(module, "BLOCK_LEVELS", block_levels)
    rows = [(i * 7 % 101, f"s{i % 2}", "en", i, f"text {i}\né", "x", "y") for i in range(60)]
    rows += [(200 + i, "one" if i else None, None, None, None if i else "", "x", "y") for i in range(2)]
    rows += [(300, "É", "de", 1, "a" * 100_000, "x", "y"), (301, "", "de", 1, "b", "x", "y")]
    rows += [(400 + i, f"of {size}", "en", i, "t", "x", "y") for size in range(2, 12) for i in range(size)]
    # Repeated rows, one id with two texts, and rows without id.
    rows += [rows[3], rows[4][:4] + ("other", "x", "y"), (None, "s1", "en", 1, "c", "x", "y"), (None, "s1", "en", 1, "c", "x", "y")]
    found = manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), keep=("text", "place"))
    got = found.select("doc_id", "leaf", "subroot", "root", witness_digest(F.col("witness")), folded(F.col("leaf"), F.col("witness")), "text")
    got = got.collect()
    assert sorted((str(r[0]), *r[1:5]) for r in got) == expected(rows)
    assert all(r[5] == r.root for r in got)


def test_a_changed_row_leads_to_another_root(spark):
    rows = [(i, "s", "en", 1, f"line\n{i}" if i % 2 else "plain", "", "") for i in range(10)]
    fields = [F.col(f) for f in module.LEAF_FIELDS[:4]]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("changed", digest_of([*fields, F.translate("text", "\n", "")]))
    got = manifest(docs, keep=("changed",)).select("doc_id", (folded(F.col("changed"), F.col("witness")) == F.col("root")).alias("same"))
    assert {r.doc_id: r.same for r in got.collect()} == {i: i % 2 == 0 for i in range(10)}


def test_empty_table_and_single_row(spark):
    assert manifest(spark.createDataFrame([], SCHEMA)).collect() == []
    row = (1, None, None, None, None, None, None)
    (got,) = manifest(spark.createDataFrame([row], SCHEMA)).collect()
    assert got.leaf == got.subroot == got.root == leaf(row) and got.witness == []
