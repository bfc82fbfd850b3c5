"""Language profiles: n-grams against plain Python, accuracy on held-out texts, odd rows."""

from __future__ import annotations

import os
from collections import Counter

from tickerflow.llm.jobs import languages
from tickerflow.llm.language import gram_counts, learn_profiles, predict_language
from tickerflow.sources.tables import load_table


def plain_grams(text):
    words = "".join(c.lower() if c.isalpha() else " " for c in text).split()
    grams = Counter()
    for word in words:
        padded = f" {word} "
        for size in (1, 2, 3):
            for i in range(len(padded) - size + 1):
                gram = padded[i : i + size]
                if gram != " ":
                    grams[gram] += 1
    return grams


def decode(code):
    points = []
    while code:
        points.append(code & 0x1FFFFF)
        code >>= 21
    return "".join(" " if p == 1 else chr(p) for p in reversed(points))


def test_gram_counts():
    text = "The cat, the ÉTÉ 42 a\n-\U00020400x!\U0001f600\U00010400b\U0001f600"
    grams, counts = gram_counts(text)
    got = Counter()
    for gram, n in zip(grams.tolist(), counts.tolist()):
        got[decode(gram)] += n
    assert got == plain_grams(text)
    assert len(gram_counts("12 ...")[0]) == len(gram_counts("")[0]) == 0


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = load_table(spark, folder, "documents").select("doc_id", "lang")
    rows = languages(spark, folder).where("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 200
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, "hola el gato", "es"), (1, "hola el gato", "es"), (2, None, "es"), (3, "123", None), (None, "the cat", "en")],
        "doc_id long, text string, lang string",
    )
    got = [tuple(r)[:2] for r in predict_language(docs, learn_profiles(docs)).collect()]
    assert sorted(got, key=str) == sorted([(1, "es"), (1, "es"), (2, "und"), (3, "und"), (None, "en")], key=str)
    assert {r.lang_pred for r in predict_language(docs, {}).collect()} == {"und"}
    assert learn_profiles(docs.limit(0)) == {}


def test_a_text_of_emoji_has_no_language(spark):
    docs = spark.createDataFrame([(1, "one two three", "en"), (2, "\U0001f600 \U0001f680\U0001f680", "en")], "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in predict_language(docs, learn_profiles(docs)).collect()}
    assert got == {1: "en", 2: "und"}
