"""Approximate search against a plain edit-distance table."""

from __future__ import annotations

import random

from tickerflow.llm.benchmark_leaks import Pattern, leaked_items, normalised


def fewest_edits(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        before, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(before[j - 1] + (a != b), before[j] + 1, row[j - 1] + 1))
    return min(row)


def edited(rng, text, edits):
    for _ in range(edits):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "q", text[at] + "z"]) + text[at + 1 :]
    return text


def test_bit_parallel_distance():
    rng = random.Random(2)
    for _ in range(200):
        item = "".join(rng.choice("abc") for _ in range(rng.randrange(9, 90)))
        text = "".join(rng.choice("abc") for _ in range(rng.randrange(60))) + edited(rng, item, 3)
        assert Pattern(item).fewest_edits(text) == fewest_edits(item, text)


def test_leaks_match_a_search_of_all_pairs(spark):
    rng = random.Random(4)
    text = lambda n: " ".join("".join(rng.choice("abcdé") for _ in range(rng.randrange(1, 6))) for _ in range(n))
    items = [(i, text(rng.randrange(8, 60))) for i in range(12)] + [(90, None), (91, "too short"), (None, text(30)), (93, "")]
    items.append((12, items[0][1].upper()))
    docs = [(0, None), (1, ""), (2, items[3][1].replace(" ", "\n ")), (3, text(900))]
    for i in range(60):
        item = rng.choice(items[:12])[1]
        docs.append((10 + i, text(rng.randrange(30)) + " " + edited(rng, item, rng.randrange(12)) + " " + text(20)))
    expected = set()
    for doc_id, doc in docs:
        for item_id, item in items:
            item = normalised(item)
            if item_id is not None and len(item) >= 16 and doc:
                edits = fewest_edits(item, normalised(doc))
                if edits < len(item) // 16:
                    expected.add((doc_id, item_id, edits))
    docs_table = spark.createDataFrame([(d, t, 0) for d, t in docs], "doc_id long, text string, edits int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_chars in (4_000_000, 500):
        got = [tuple(r) for r in leaked_items(docs_table, benchmark, block_chars=block_chars).collect()]
        assert len(got) == len(set(got)) and set(got) == expected
    assert len(expected) > 30
    assert leaked_items(docs_table, benchmark.limit(0)).collect() == []
    assert leaked_items(docs_table.limit(0), benchmark).collect() == []


def test_short_items_match_as_whole_words(spark):
    items = [(1, "Is ice cold?"), (2, "cat"), (3, "水是什么"), (4, " \n"), (5, "x" * 15)]
    docs = [(1, "Tell me: is  ICE cold? Yes"), (2, "concatenate, cats"), (3, "The cat."), (4, "请问水是什么做的"), (5, "cat"), (6, "x" * 16), (7, "bobcat cat")]
    got = leaked_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {tuple(r) for r in got.collect()} == {(1, 1, 0), (3, 2, 0), (4, 3, 0), (5, 2, 0), (7, 2, 0)}
