"""Source weights against their formula, and the stream's content, order and block weights."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from tickerflow.llm import mixing
from tickerflow.llm.mixing import training_stream, weigh_sources

TOTALS = [("a", 64_000), ("b", 4_000), (None, 1_000)]


def test_exponent_meets_the_limit_on_passes(spark):
    totals = spark.createDataFrame(TOTALS, "source string, tokens long")
    rows = {r.source: r for r in weigh_sources(totals, max_passes=4.0).collect()}
    # 64 ** (1 - exponent) = 4
    powers = {s: t ** (1 - 1 / 3) for s, t in TOTALS}
    for source, row in rows.items():
        assert row.weight == pytest.approx(powers[source] / sum(powers.values()), rel=1e-4)
    assert rows["a"].passes == pytest.approx(1, rel=1e-4) and rows[None].passes == pytest.approx(4, rel=1e-4)


def test_exponent_meets_an_entropy(spark):
    totals = spark.createDataFrame(TOTALS, "source string, tokens long")
    weights = [r.weight for r in weigh_sources(totals, entropy=0.8).collect()]
    assert sum(weights) == pytest.approx(1)
    assert -sum(w * math.log(w) for w in weights) == pytest.approx(0.8, abs=1e-4)
    even = [r.weight for r in weigh_sources(totals, entropy=5.0).collect()]
    assert even == pytest.approx([1 / 3] * 3)


def test_stream(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SLICE_DOCUMENTS", 50)
    rows = [(i, "w " * 10, "big", 7) for i in range(1600)] + [(2000 + i, "w " * 20, "small", 7) for i in range(50)]
    rows += [(3000 + i, "w " * 5, None, 7) for i in range(100)] + [(4000, None, "big", 7), (4001, " ", "none", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, block int")
    got = training_stream(docs, max_passes=2.0, block_tokens=2_000).collect()
    uses = Counter(r.doc_id for r in got)
    assert set(uses) == {r[0] for r in rows if r[1] and r[1].strip()}
    assert {uses[i] for i in range(1600)} == {1} and {uses[3000 + i] for i in range(100)} == {2}
    assert len({(r.doc_id, r["pass"]) for r in got}) == len(got)
    tokens = defaultdict(Counter)
    for r in got:
        tokens[r.block][r.source] += r.n_tokens
    whole = sum((c for c in tokens.values()), Counter())
    for block in range(max(tokens)):
        for source, n in whole.items():
            assert tokens[block][source] == pytest.approx(2_000 * n / sum(whole.values()), abs=25)
    again = training_stream(docs.repartition(7), max_passes=2.0, block_tokens=2_000).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))
    shorter = training_stream(docs, budget=5_000).collect()
    assert sum(r.n_tokens for r in shorter) == pytest.approx(5_000, abs=40)


def test_empty_table(spark):
    assert training_stream(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
