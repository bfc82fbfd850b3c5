"""The language model against a plain version of its formula, and its accuracy on held-out texts."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from functools import cache

import pytest

from tickerflow.llm import language_model
from tickerflow.llm.jobs import language_scores
from tickerflow.llm.language_model import Discounts, score_texts, train


def tokens(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", text), "\n"]


class Plain:
    """Interpolated modified Kneser-Ney over runs of up to ``order`` words, from dictionaries."""

    def __init__(self, texts, order):
        self.order, self.words = order, Counter()
        self.runs = {length: Counter() for length in range(1, order + 1)}
        for text in texts:
            found = ["\n", *tokens(text)]
            self.words.update(found[1:])
            for end in range(2, len(found) + 1):
                # Runs from the start of a text have nothing before them and keep their plain count.
                self.runs[min(order, end)][tuple(found[max(0, end - order) : end])] += 1
        for length in range(order, 1, -1):
            self.runs[length - 1].update(run[1:] for run in self.runs[length])
        spread = lambda counts: [sum(c == k for c in counts.values()) for k in (1, 2, 3, 4)]
        self.discounts = {length: Discounts.estimate(*spread(counts)) for length, counts in self.runs.items()}

    def off(self, length, count):
        discounts = self.discounts[length]
        return [0, discounts.one, discounts.two, discounts.more][min(count, 3)]

    @cache
    def followers(self, context):
        return [c for run, c in self.runs[len(context) + 1].items() if run[:-1] == context]

    def after(self, context, word):
        length = len(context) + 1
        seen, n = self.followers(context), self.runs[length][(*context, word)]
        shorter = self.after(context[1:], word) if context else 1 / (len(self.words) + 1)
        return (n - self.off(length, n) + sum(self.off(length, c) for c in seen) * shorter) / sum(seen) if seen else shorter

    def score(self, text):
        found = ["\n", *tokens(text)]
        return sum(math.log10(self.after(tuple(found[max(0, i - self.order + 1) : i]), found[i])) for i in range(1, len(found)))

    def base(self, text):
        n, v = sum(self.words.values()), len(self.words)
        return sum(math.log10((self.words[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens(text))


@pytest.mark.parametrize(("order", "bucket_bytes"), [(2, 16 << 20), (2, 900), (3, 16 << 20), (3, 900), (4, 900)])
def test_scores_match_plain_formula(spark, monkeypatch, order, bucket_bytes):
    monkeypatch.setattr(language_model, "BUCKET_BYTES", bucket_bytes)
    rng = random.Random(8)
    text = lambda: " ".join(rng.choice("ABCDEfghijk")[: rng.randrange(1, 3)] * rng.randrange(1, 4) for _ in range(rng.randrange(40)))
    texts = [text() for _ in range(80)] + [None, "", "one"]
    plain = Plain(texts, order)
    known = set(plain.words) | {"never seen"}
    assert sum(plain.after(("a",), w) for w in known) == pytest.approx(1)
    model = train(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3), order)
    new = [*texts[:30], None, "", "NEVER seen a b", *(text() for _ in range(20)), texts[0]]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(new)], "doc_id long, text string, score string")
    rows = score_texts(docs, model).collect()
    assert len(rows) == len(new)
    for row in rows:
        found = tokens(new[row.doc_id])
        assert (row.n_tokens, row.n_known) == (len(found), sum(plain.words[w] > 0 for w in found))
        assert row.train_tokens == sum(plain.words.values())
        assert row.base_score == pytest.approx(plain.base(new[row.doc_id]))
        assert row.score == pytest.approx(plain.score(new[row.doc_id]), rel=1e-6)


def test_untrained_model(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    rows = score_texts(docs, train(docs.limit(0))).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens, r.score) for r in rows) == [(1, 0, 0, 0.0), (3, 0, 0, 0.0)]


def test_held_out_texts_are_likelier_than_by_word_counts(spark):
    rows = language_scores(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).where("held_out").collect()
    assert len(rows) > 100
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
