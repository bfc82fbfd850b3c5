"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerflow.llm import hard_negatives as module
from tickerflow.llm.hard_negatives import SortedLists, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, area string, score string"


def all_pairs(rows, anchor_step):
    kept = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows]
    for anchor_id, anchor, label in (r for r in kept if r[0] % anchor_step == 0):
        order = sorted((-sum(a * b for a, b in zip(anchor, v)), i, other) for i, v, other in kept if i != anchor_id)
        for positive, positive_id, _ in [r for r in order if r[2] == label][:5]:
            inside = [r for r in order if r[2] != label and 30 * -positive <= 100 * -r[0] <= 90 * -positive]
            for rank, (score, i, _) in enumerate(inside[:10], 1):
                yield anchor_id, positive_id, rank, i, -positive, -score


@pytest.mark.parametrize("least, together", [(1 << 10, 1 << 15), (16, 3)])
def test_matches_all_pairs(spark, monkeypatch, least, together):
    monkeypatch.setattr(module, "LEAST_BLOCK_ROWS", least)
    monkeypatch.setattr(module, "ANCHORS_TOGETHER", together)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 8))
    rows = []
    for i in range(300):
        label = int(rng.integers(4))
        rows.append((i, [float(np.float32(x)) for x in (centres[label] + rng.normal(size=8)) / 4], label))
    # Many copies of one vector, an anchor of zeros, and one whose label no other row has.
    rows += [(400 + i, rows[7][1], i % 3) for i in range(40)]
    rows += [(500, [0.0] * 8, 1), (510, rows[3][1], 9)]
    odd = [(520, None, 1), (530, [1.0, None], 1), (540, [float("nan")] * 8, 1), (550, [float("inf")] * 8, 2), (560, rows[0][1], None), (None, rows[0][1], 1)]
    random.Random(1).shuffle(rows)
    table = [(*r, "x", "y") for r in [*rows, *odd, *rows[:5]]]
    got = hard_negatives(spark.createDataFrame(table, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0).collect()
    assert sorted(tuple(r) for r in got) == sorted(all_pairs(rows, 10))


def test_short_vectors_and_empty_table(spark):
    rows = [(0, [1.0, 0.5], 0, "", ""), (1, [1.0], 0, "", ""), (2, [0.5], 1, "", ""), (3, [], 1, "", "")]
    (got,) = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert tuple(got) == (0, 1, 1, 2, 65536, 32768)
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).collect() == []


def test_search_ends_before_the_lists_do():
    vectors = np.stack([np.arange(10_000), np.arange(10_000)], axis=1)
    lists = SortedLists(np.arange(10_000), vectors)
    read = []

    class Counted(np.ndarray):
        def __getitem__(self, rows):
            read.append(np.size(rows))
            return np.asarray(self)[rows]

    lists.vectors = vectors.view(Counted)
    ((scores, ids),) = lists.search(np.array([2, 1]), np.ones(10_000, dtype=bool), [(0, 1 << 40)], 3)
    assert ids.tolist() == [9999, 9998, 9997] and scores[0] == 3 * 9999 and sum(read) < 1_000
