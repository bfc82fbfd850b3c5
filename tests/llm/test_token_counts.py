"""Token counts against a search through all segmentations."""

from __future__ import annotations

import random
from functools import cache

import regex

from tickerflow.llm import token_counts as module
from tickerflow.llm.token_counts import PRE_TOKEN, count_tokens, read_vocabulary, token_counts


def every_segmentation(word, vocabulary):
    @cache
    def best(rest):
        if not rest:
            return (0.0, 0)
        found = []
        for size in range(1, len(rest) + 1):
            if rest[:size] in vocabulary:
                score, tokens = best(rest[size:])
                found.append((round(vocabulary[rest[:size]] + score, 9), tokens - 1))
        return max(found)

    return -best(word)[1]


def test_counts_match_every_segmentation():
    rng = random.Random(6)
    word = lambda n: bytes(rng.choice(b"abc") for _ in range(rng.randrange(1, n)))
    vocabulary = {bytes([b]): -float(rng.randrange(4, 9)) for b in b"abc"} | {word(5): -float(rng.randrange(5, 20)) for _ in range(40)}
    words = [word(12) for _ in range(300)]
    assert count_tokens(words, vocabulary) == {w: every_segmentation(w, vocabulary) for w in words}
    assert count_tokens([b"zz"], vocabulary) == {b"zz": 2} and count_tokens([], vocabulary) == {}


def test_documents(spark, monkeypatch):
    monkeypatch.setattr(module, "REMEMBERED", 3)
    vocabulary = read_vocabulary()
    texts = [None, "", " ", "The cat's 42 hats, déjà vu!  \n\n", "the " * 700, "x" * 9000]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    rows = {r.doc_id: r for r in token_counts(docs, vocabulary).collect()}
    for i, text in enumerate(texts[:5]):
        words = regex.findall(PRE_TOKEN, text or "")
        assert rows[i].n_pre_tokens == len(words)
        assert rows[i].n_tokens == sum(every_segmentation(w.encode(), vocabulary) for w in words)
    assert rows[4].n_tokens == 701 and 0 < rows[5].n_tokens <= 9000
    assert token_counts(docs.limit(0), vocabulary).collect() == []


def test_long_runs_are_counted_whole(spark):
    docs = spark.createDataFrame([(1, "x" * 9003)], "doc_id long, text string")
    assert token_counts(docs, {b"x": -4.0, b"x" * 7: -8.0}).first().n_tokens == 9003 // 7 + 1
