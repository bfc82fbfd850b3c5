"""Text statistics against plain Python, and learned rules against planted junk."""

from __future__ import annotations

import random
import re

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tickerflow.llm.quality import FEATURES, _first_by_hash, judge_quality, kept_by, learn_rules, text_statistics


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, dup_lines = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup_lines += line in seen
            seen.add(line)
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), dup_lines, len(covered))


def made_up_texts():
    rng = random.Random(3)
    line = lambda: " ".join(rng.choice(["uno", "zwei", "Ünï", "a|b", "#x", "<p>", "!"]) for _ in range(rng.randrange(12)))
    texts = [None, "", " ", "\n\n", "a\na", "a\r\na\r\n", "x\ny\nx", "x \nx", "a b c d e f g h " * 2, "a\x0bb\xa0c d"]
    for _ in range(30):
        lines = [line() for _ in range(8)]
        texts.append("\n".join(rng.choice(lines) for _ in range(rng.randrange(1, 20))))
    return texts


def test_statistics_match_plain_python(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    for row in text_statistics(docs).collect():
        got = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert got == expected(texts[row.doc_id]), texts[row.doc_id]


def test_rules_reject_junk_and_keep_the_rest():
    rng = np.random.default_rng(1)
    table = pd.DataFrame({f: rng.random(900) for f in FEATURES})
    table["bad"] = (table.symbol_share > 0.8) | ((table.upper_share > 0.7) & (table.mark_share > 0.5))
    rules = learn_rules(table)
    assert 2 <= len(rules) <= 12
    held_out = pd.DataFrame({f: rng.random(900) for f in FEATURES})
    bad = (held_out.symbol_share > 0.8) | ((held_out.upper_share > 0.7) & (held_out.mark_share > 0.5))
    hit = np.zeros(900, dtype=bool)
    for rule in rules:
        hit |= np.logical_and.reduce([c.holds(held_out) for c in rule])
    assert (hit & ~bad).sum() <= 15 and (bad & ~hit).sum() <= 0.15 * bad.sum()
    assert learn_rules(table.head(0)) == []


def test_verdicts(spark):
    clean = ["w%d " % i * 1 + " ".join(f"word{i}x{k}" for k in range(30)) for i in range(60)]
    junk = [" ".join(f"word{i}x{k}%%%" for k in range(30)) for i in range(60)]
    rows = [(i, t, 0) for i, t in enumerate([*clean, *junk, None, "short text"])]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, n_words int")
    labels = spark.createDataFrame(
        [(i, int(i < 60)) for i in range(0, 120, 2)] + [(1, None), (None, 0)], "doc_id long, quality int"
    )
    got = judge_quality(docs, labels).collect()
    assert len(got) == len(rows) + 1
    assert {r.doc_id for r in got if r.kept} == set(range(60))
    assert {r.doc_id for r in got if r.base_failed} == {120, 121}
    unlabelled = judge_quality(docs, labels.limit(0)).where("kept").count()
    assert unlabelled == 121
    assert judge_quality(docs.limit(0), labels).collect() == []


def test_no_rules_keep_everything(spark):
    assert spark.range(2).select(kept_by([]).alias("kept")).distinct().collect()[0].kept


def test_sample_is_the_first_rows_by_hash(spark):
    rows = spark.range(5000).selectExpr("id as doc_id", "0 as quality")
    want = [r.doc_id for r in rows.orderBy(F.xxhash64("doc_id")).limit(400).collect()]
    assert [r.doc_id for r in _first_by_hash(rows, 400).collect()] == want
    same_id = rows.selectExpr("7L as doc_id", "quality")
    assert _first_by_hash(same_id, 400).count() == 400
