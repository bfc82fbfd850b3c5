"""Removed passages against a plain search through all 50-byte strings."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tickerflow.llm import repeats
from tickerflow.llm.repeats import multikey_order, without_repeats


def brute_force(rows):
    """rows of (doc_id, text) -> sorted (doc_id, bytes, removed, spans, kept)."""
    first = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            if doc_id is not None:
                first[data[i : i + 50]] = min(doc_id, first.get(data[i : i + 50], doc_id))
    out = []
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if doc_id is not None and first[data[i : i + 50]] < doc_id:
                gone[i : i + 50] = b"\1" * 50
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(gone)))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((doc_id, len(data), sum(gone), spans, kept))
    return sorted(out, key=str)


def made_up_documents():
    rng = random.Random(11)
    text = lambda n: "".join(rng.choice("ab cé\n") for _ in range(n))
    shared = [text(n) for n in (49, 50, 51, 70, 120, 400)]
    rows = [(None, shared[4]), (5, None), (6, ""), (7, "short"), (8, "x" * 300), (9, "y" + "x" * 120), (10, "ab" * 90), (11, "ba" * 60)]
    for i in range(60):
        parts = [rng.choice([text(rng.randrange(90)), rng.choice(shared), rng.choice(shared)[rng.randrange(20) :]]) for _ in range(5)]
        rows.append((rng.randrange(20, 10_000), "".join(parts)))
    return [*rows, rows[-1], (3, shared[5]), (2, text(3000))]


def test_multikey_order(monkeypatch):
    monkeypatch.setattr(repeats, "SMALL_SORT", 3)
    rng = np.random.default_rng(5)
    columns = [rng.integers(0, top, 2_000).astype("u8") for top in (3, 2**40, 2)]
    columns[1][:900] = 7
    order = multikey_order(columns)
    assert sorted(order) == list(range(2_000))
    assert [tuple(c[i] for c in columns) for i in order] == sorted(zip(*columns))
    assert not len(multikey_order([column[:0] for column in columns]))


def runs_of(texts):
    """The runs found in a stored file that holds ``texts`` in order, with doc_ids from 1."""
    ids = list(range(1, len(texts) + 1))
    columns = [pa.array(ids), pa.array(texts, pa.binary()), pa.array(["f"] * len(ids)), pa.array([i - 1 for i in ids])]
    return np.concatenate([runs for _, runs in repeats._runs_of([pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "file", "row"])])])


def test_pieces_of_long_texts_have_all_windows(monkeypatch):
    text = made_up_documents()[-1][1].encode()
    anchors = lambda runs: sorted((int(r["start"]) + i, int(r["start"]) + int(r["skip"])) for r in runs for i in range(r["windows"]))
    whole = anchors(runs_of([text]))
    assert [start for start, _ in whole] == list(range(len(text) - 49))
    for piece in (1, 70, len(text) - 50, len(text) - 49):
        monkeypatch.setattr(repeats, "PIECE_BYTES", piece)
        assert anchors(runs_of([text])) == whole


def test_texts_of_the_same_words_are_not_compared_window_by_window():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=7)) for _ in range(30)]
    runs = runs_of([" ".join(rng.choices(words, k=60)).encode() for _ in range(300)])
    rows = repeats._sort_suffixes([("f", runs)], np.zeros(0, dtype="S24"))
    edges = sum(len(repeats._restore(r["records"], repeats.RUN)) for r in rows if r["kind"] == "edges")
    assert edges < len(runs) / 10


@pytest.mark.parametrize("held", [2_000_000, 10])
def test_windows_of_cut_suffixes(monkeypatch, tmp_path, held):
    """Every repeated window is found, however many a task holds before it passes them on."""
    monkeypatch.setattr(repeats, "HELD_WINDOWS", held)
    rng = random.Random(9)
    texts = [b"the same forty bytes stand in each document" + bytes(rng.choices(b"xyz", k=12)) for _ in range(2_500)]
    pq.write_table(pa.table({"text": pa.array(texts, pa.binary())}), tmp_path / "f")
    runs = runs_of(texts)
    # Each suffix is that of a splitter.
    splitters = np.unique(repeats._places(runs))
    rows = list(repeats._contexts("f", str(tmp_path / "f"), runs, splitters))
    hashes = [("f", repeats._restore(r["records"], repeats.WINDOW)) for r in rows if r["kind"] == "hashes"]
    rows = [r for r in rows if r["kind"] == "cuts"] + repeats._compare_windows(hashes)
    found = {(int(c["row"]), int(c["start"])) for r in rows for c in repeats._restore(r["records"], repeats.CUT)}
    first = {}
    windows = [(row, i, text[i : i + 50]) for row, text in enumerate(texts) for i in range(len(text) - 49)]
    assert found == {(row, i) for row, i, window in windows if first.setdefault(window, row) < row}


@pytest.mark.parametrize("bucket", [800_000, 40])
def test_removed_ranges_match_brute_force(spark, monkeypatch, bucket):
    monkeypatch.setattr(repeats, "BUCKET_SUFFIXES", bucket)
    rows = made_up_documents()
    docs = spark.createDataFrame([(d, t, 1, "k") for d, t in rows], "doc_id long, text string, n_bytes int, kept string")
    got = without_repeats(docs.repartition(4)).collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got), key=str) == brute_force(rows)
    assert {tuple(r.rest) for r in got} == {(1, "k")}


def test_passage_shared_by_most_documents(spark, monkeypatch):
    """Its suffixes fill several buckets, and what stands beside it differs in every document."""
    monkeypatch.setattr(repeats, "BUCKET_SUFFIXES", 30)
    rng = random.Random(3)
    own = lambda: "".join(rng.choice("abcdefgh ") for _ in range(rng.randrange(40, 90)))
    passage = own() + own()
    rows = [(i, own() + (passage if i % 4 else "") + own()) for i in range(200)]
    got = without_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got), key=str) == brute_force(rows)


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
