"""The corpus pipeline over made-up documents with one fault each."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(9)
    text = lambda n: " ".join("".join(rng.choice("abcdefgé") for _ in range(rng.randrange(2, 9))) for _ in range(n))
    item, passage = text(30), text(40)
    copied = text(200)
    rows = [(i, text(120), "en", f"src{i % 3}") for i in range(60)]
    rows += [(100, copied, "en", "src0"), (101, copied + " more", "en", "src1"), (102, copied, "en", "src1")]
    rows += [(200, f"{text(50)} {passage} {text(50)}", "en", "src0"), (201, f"{text(50)} {passage} {text(50)}", "en", "src0")]
    rows += [(300, f"{text(60)} {item} {text(9)}", "en", "src0"), (301, "too short", "en", "src0"), (302, None, None, None)]
    docs = [(i, t, lang, source, len(t or "")) for i, t, lang, source in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(20)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r.text for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == {*range(60), 100, 200, 201}
    assert passage in got[200] and passage[60:] not in got[201]
    assert all(got[i] == rows[i][1] for i in range(60))


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_odd_rows_and_empty_tables(spark, tmp_path):
    rng = random.Random(3)
    text = lambda n: " ".join("".join(rng.choice("abcdefgé") for _ in range(rng.randrange(2, 9))) for _ in range(n))
    passage = text(40)
    rows = [(i, text(60), "en", "a", 1) for i in range(30)]
    rows += [rows[5], rows[5], rows[6], (None, text(60), "en", None, 1), (None, text(60), None, "a", None)]
    # Replacement characters in a whole text and in one that loses a passage.
    rows += [(40, f"\ufffd {passage} {text(50)}", "en", "a", 1), (41, f"\ufffd {text(50)} {passage} \ufffd", "en", "a", 1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/some/documents.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/none/documents.parquet")
    for folder in ("some", "none"):
        spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/{folder}/labels.parquet")
        spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/{folder}/benchmark.parquet")
    first = [r for r in corpus_pipeline.run(spark, f"{tmp_path}/some").collect() if r["pass"] == 0]
    assert sorted(str(r.doc_id) for r in first) == sorted([*map(str, range(30)), "None", "None", "40", "41"])
    texts = {r.doc_id: r.text for r in first}
    assert texts[40] == rows[-2][1]
    assert texts[41].startswith("\ufffd ") and texts[41].endswith("\ufffd") and texts[41].count("\ufffd") == 2 and passage not in texts[41]
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").collect() == []
