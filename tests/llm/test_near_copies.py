"""Near-copy groups against a brute-force join of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tickerflow.llm import near_copies
from tickerflow.llm.near_copies import near_copy_groups

SCHEMA = "doc_id long, text string, component_id string, n_shingles string"


def brute_force(rows, size=5, percent=80):
    sets = {}
    for doc_id, text in rows:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
        sets[doc_id] = runs
    root = {d: d for d in sets}
    ids = sorted(sets)
    changed = True
    links = [
        (a, b)
        for i, a in enumerate(ids)
        for b in ids[i + 1 :]
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return {(d, len(sets[d]), root[d]) for d in ids}


def made_up_documents():
    """Random texts, edited copies around the threshold, a shared passage and odd rows."""
    rng = random.Random(5)
    word = lambda: rng.choice(["ba", "de", "Éo", "ku", "MI"]) + str(rng.randrange(60))
    passage = " ".join(word() for _ in range(60))
    texts = [None, "", " \t\n", "one", "ONE", "one two three four", "one two three", "a b c d e", "A b\nc d  e"]
    for _ in range(12):
        base = [word() for _ in range(rng.randrange(20, 120))]
        texts.append(" ".join(base))
        for _ in range(rng.randrange(6)):
            copy = list(base)
            for _ in range(rng.randrange(1, 5)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
        texts.append(passage + " " + " ".join(base[:15]))
    texts += texts[10:14]
    ids = rng.sample(range(10_000), len(texts))
    return list(zip(ids, texts))


@pytest.mark.parametrize("region_shingles", [2_000_000, 150])
def test_groups_match_brute_force(spark, region_shingles):
    rows = made_up_documents()
    docs = spark.createDataFrame([(d, t, "x", "y") for d, t in rows], SCHEMA).repartition(3)
    got = near_copy_groups(docs, region_shingles=region_shingles).collect()
    assert {tuple(r) for r in got} == brute_force(rows)
    assert len(got) == len(rows)


def test_empty_table_and_rows_without_id(spark):
    assert near_copy_groups(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(None, "a b c d e f", "", ""), (3, "a b c d e f", "", ""), (3, "a b c d e f", "", "")]
    got = near_copy_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(tuple(r) for r in got if r.doc_id) == [(3, 2, 3), (3, 2, 3)]
    assert [tuple(r) for r in got if r.doc_id is None] == [(None, 2, None)]


def test_one_id_with_a_blank_and_a_full_text(spark):
    rows = [(1, "a b c d e f", "", ""), (1, "", "", ""), (2, "a b c d e f g", "", ""), (3, None, "", "")]
    got = near_copy_groups(spark.createDataFrame(rows, SCHEMA), min_percent=60).collect()
    assert sorted(tuple(r) for r in got) == [(1, 0, 1), (1, 2, 1), (2, 3, 1), (3, 0, 3)]


def test_a_region_of_unrelated_documents_compares_few_pairs(monkeypatch):
    rng = np.random.default_rng(3)
    passage = np.arange(20, dtype=np.uint64)
    sets = [np.unique(np.concatenate([passage, rng.integers(100, 1 << 60, 80).astype(np.uint64)])) for _ in range(300)]
    sets += [np.unique(np.append(s[:-1], np.uint64(50 + i))) for i, s in enumerate(sets[:5])]
    compared = []
    add = np.add.reduceat

    class Counting:
        def __getattr__(self, name):
            return getattr(np, name)

        class add:
            @staticmethod
            def reduceat(values, places):
                compared.append(len(places))
                return add(values, places)

    monkeypatch.setattr(near_copies, "np", Counting())
    links = near_copies.spanning_links(np.arange(305), sets, np.zeros(305, dtype=bool), 80)
    assert {tuple(sorted(link)) for link in links} == {(i, 300 + i) for i in range(5)}
    assert sum(compared) < 305
