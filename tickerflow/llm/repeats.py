"""Exact removal of repeated passages, through a sparse suffix array.

A passage of 50 bytes counts as repeated when it also starts in a document with
a smaller id.  Sorting every suffix of a corpus would move many times its size,
so only suffixes at *anchors* are sorted: the 16-byte string with the smallest
hash inside each 50-byte window.  Equal windows have equal anchors at equal
offsets, so no repeat is missed, and about one suffix in 17 is left.

1. Each task finds the anchors of its texts.  Neighbouring windows with the same
   anchor form a run.  Runs that repeat one of a smaller document in the same
   task are settled on the spot, so a passage with millions of copies leaves a
   record or two per task.
2. Splitters sampled from the suffixes range-partition the others by their
   leading bytes, and by run where many suffixes lead alike.  Each bucket sorts
   its suffixes by multikey quicksort and compares neighbours: equal runs are repeats.
3. A window has at least 17 bytes before or after its anchor.  Runs that share
   those with another document can lie at the edge of a repeat.  Their bytes are
   fetched, and their windows compared one by one; an anchor alone, which many
   documents of a large corpus have, is not enough.  A
   suffix that a splitter cuts has runs in several buckets, so the windows of all
   its runs are compared across buckets, dealt by their hashes.
4. Each stored file of texts gets the ranges found in it and cuts them out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from tickerflow.llm.files import locate
from tickerflow.llm.tables import written
from tickerflow.llm.words import RangeHash, text_slices
from tickerflow.session import new_work_dir

MATCH_BYTES = 50
ANCHOR_BYTES = 16
# Every window has so many bytes before its anchor, or after it.
SIDE_BYTES = (MATCH_BYTES - ANCHOR_BYTES) // 2
# Suffixes sorted at once by a task, about 50 bytes each.
BUCKET_SUFFIXES = 800_000
# Splitters are drawn from so many documents and one more for each bucket; they only balance the buckets.
SPLITTER_DOCUMENTS = 2_000
# Longer texts are searched in pieces of so many bytes.
PIECE_BYTES = 8_000_000
# Parts of a bucket below this size are sorted in one go.
SMALL_SORT = 30_000
# Windows of cut suffixes that a task compares before it passes them on.
HELD_WINDOWS = 2_000_000

# A run of windows: leading 16 bytes of its suffix as two numbers that sort like them, hash of the bytes it spans, the
# document's id and row in its file, where the run starts, the anchor's distance from there,
# the number of windows, and short hashes of the bytes before and after the anchor (0 if no window holds them).
RUN = np.dtype(
    [("lead", "u8"), ("next", "u8"), ("span", "u8"), ("doc", "i8"), ("row", "u4"), ("start", "u4"), ("skip", "u1"), ("windows", "u1")]
    + [("before", "u2"), ("after", "u2")]
)
# One window of a run: hash of its bytes, the document's id and row in its file, and where it starts.
WINDOW = np.dtype([("key", "u8"), ("doc", "i8"), ("row", "u4"), ("start", "u4")])
# A range of bytes to remove.
CUT = np.dtype([("row", "u4"), ("start", "u4"), ("end", "u4")])


def _squeeze(records: np.ndarray) -> bytes:
    """Column by column, so that zstd finds the repetition."""
    return zstandard.compress(b"".join(np.ascontiguousarray(records[n]).tobytes() for n in records.dtype.names), 1)


def _restore(packed: bytes, kind: np.dtype) -> np.ndarray:
    raw = zstandard.decompress(packed)
    records = np.empty(len(raw) // kind.itemsize, dtype=kind)
    at = 0
    for name in kind.names:
        size = kind[name].itemsize * len(records)
        records[name] = np.frombuffer(raw, dtype=kind[name], count=len(records), offset=at)
        at += size
    return records


def find_runs(data: np.ndarray, offsets: np.ndarray, docs: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The runs of windows with one anchor in a slice of texts."""
    reach = MATCH_BYTES - ANCHOR_BYTES + 1
    n = len(data) - MATCH_BYTES + 1
    if n <= 0:
        return np.zeros(0, dtype=RUN)
    ranges = RangeHash(data)
    grams = np.arange(len(data) - ANCHOR_BYTES + 1)
    # Smallest hash first, then leftmost.
    least = (ranges.of(grams, grams + ANCHOR_BYTES) & np.uint64(0xFFFFFFFF00000000)) | grams.astype(np.uint64)
    width = 1
    while 2 * width <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[reach - width : reach - width + n])
    text = np.repeat(np.arange(len(docs)), np.diff(offsets))[:n]
    inside = np.flatnonzero(np.arange(MATCH_BYTES, n + MATCH_BYTES) <= offsets[text + 1])
    anchors, text = (least[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64), text[inside]
    if not len(inside):
        return np.zeros(0, dtype=RUN)
    first = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])]))
    sizes = np.diff(np.append(first, len(inside)))
    starts, anchors, text = inside[first], anchors[first], text[first]
    leading = data[anchors[:, None] + np.arange(ANCHOR_BYTES)].view(">u8")
    runs = np.empty(len(first), dtype=RUN)
    runs["lead"], runs["next"] = leading[:, 0], leading[:, 1]
    runs["span"] = ranges.of(starts, starts + sizes + MATCH_BYTES - 1)
    runs["doc"], runs["row"] = docs[text], rows[text]
    runs["start"], runs["skip"], runs["windows"] = starts - offsets[text], anchors - starts, sizes
    ends = anchors + ANCHOR_BYTES
    for side, held, begin, end in (
        ("before", anchors - starts >= SIDE_BYTES, anchors - SIDE_BYTES, anchors),
        ("after", starts + sizes - 1 + MATCH_BYTES - ends >= SIDE_BYTES, ends, ends + SIDE_BYTES),
    ):
        runs[side] = 0
        runs[side][held] = ranges.of(begin[held], end[held]) % np.uint64(0xFFFF) + np.uint64(1)
    return runs


def multikey_order(columns: list[np.ndarray]) -> np.ndarray:
    """Positions that sort rows by the first column, then the next ones.

    Multikey quicksort: parts below, at and above a pivot; only the rows at the pivot go on to the next column.
    """
    out = np.empty(len(columns[0]), dtype=np.int64)
    # (first place in the order, rows, column)
    todo = [(0, np.arange(len(out)), 0)]
    while todo:
        place, rows, depth = todo.pop()
        if len(rows) <= SMALL_SORT or depth == len(columns) - 1:
            out[place : place + len(rows)] = rows[np.lexsort([column[rows] for column in reversed(columns[depth:])])]
            continue
        values = columns[depth][rows]
        sample = np.sort(values[:: 1 + len(values) // 64])
        pivot = sample[len(sample) // 2]
        for part, next_depth in ((values < pivot, depth), (values == pivot, depth + 1), (values > pivot, depth)):
            todo.append((place, rows[part], next_depth))
            place += int(part.sum())
    return out


def _suffix_order(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of the suffixes, and where in it a new suffix and a new run start."""
    lead, following, span = runs["lead"], runs["next"], runs["span"]
    order = multikey_order([lead, following, span, runs["doc"]])
    new_suffix, new_run = np.ones(len(runs), dtype=bool), np.ones(len(runs), dtype=bool)
    lead, following, span = lead[order], following[order], span[order]
    new_suffix[1:] = (lead[1:] != lead[:-1]) | (following[1:] != following[:-1])
    new_run[1:] = new_suffix[1:] | (span[1:] != span[:-1])
    return order, new_suffix, new_run


def _side_shared(suffix: np.ndarray, side: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether another document has the same suffix with the same bytes beside it."""
    shared = np.zeros(len(side), dtype=bool)
    held = np.flatnonzero(side)
    if len(held):
        keys = (suffix[held].astype(np.int64) << 16) | side[held]
        order = np.argsort(keys, kind="stable")
        keys, docs = keys[order], docs[held][order]
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        several = np.minimum.reduceat(docs, starts) < np.maximum.reduceat(docs, starts)
        shared[held[order]] = np.repeat(several, np.diff(np.append(starts, len(keys))))
    return shared


def _whole(runs: np.ndarray) -> np.ndarray:
    cuts = np.empty(len(runs), dtype=CUT)
    cuts["row"], cuts["start"] = runs["row"], runs["start"]
    cuts["end"] = runs["start"] + runs["windows"] + np.uint32(MATCH_BYTES - 1)
    return cuts


ROWS = pa.schema([("file", pa.string()), ("bucket", pa.int32()), ("kind", pa.string()), ("records", pa.binary()), ("context", pa.binary())])
ROWS_DDL = "file string, bucket int, kind string, records binary, context binary"
# Rows that already belong to a file pass the grouping by bucket in one of these groups.
PASSING = 4096


def _dealt(records: np.ndarray, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The records of every key, and their positions."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    for start, part in zip(first, np.split(order, first[1:]) if len(first) else []):
        yield int(keys[start]), part


def _for_file(file: str, kind: str, records: np.ndarray) -> dict:
    group = -1 - int.from_bytes(hashlib.sha1(file.encode()).digest()[:4], "big") % PASSING
    return {"file": file, "bucket": group, "kind": kind, "records": _squeeze(records)}


def _places(runs: np.ndarray) -> np.ndarray:
    """Where each run belongs among all: its sixteen leading bytes, then its hash."""
    keys = np.empty((len(runs), 3), dtype=">u8")
    keys[:, 0], keys[:, 1], keys[:, 2] = runs["lead"], runs["next"], runs["span"]
    return keys.view("S24").ravel()


def _bucket_of(runs: np.ndarray, splitters: np.ndarray) -> np.ndarray:
    return np.searchsorted(splitters, _places(runs), side="right")


def _is_cut(runs: np.ndarray, splitters: np.ndarray) -> np.ndarray:
    """Whether a run's suffix is that of a splitter, so that its runs can lie in several buckets."""
    if not len(splitters):
        return np.zeros(len(runs), dtype=bool)
    suffixes, own = splitters.astype("S16"), _places(runs).astype("S16")
    return suffixes[np.minimum(np.searchsorted(suffixes, own), len(suffixes) - 1)] == own


def _pieces(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, start in the text, bytes, row offsets); long texts come in pieces that share no window."""
    for first, data, offsets in text_slices(texts):
        if len(offsets) > 2 or len(data) <= PIECE_BYTES:
            yield first, 0, data, offsets
            continue
        for start in range(0, len(data) - MATCH_BYTES + 1, PIECE_BYTES):
            piece = data[start : start + PIECE_BYTES + MATCH_BYTES - 1]
            yield first, start, piece, np.array([0, len(piece)])


def _runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray]]:
    """(file, runs) for batches of (doc_id, text, file, row); rows without doc_id have none."""
    for batch in batches:
        files = batch.column(2).dictionary_encode()
        codes = files.indices.to_numpy()
        docs = batch.column(0).fill_null(0).to_numpy()
        known = batch.column(0).is_valid().to_numpy(zero_copy_only=False)
        rows = batch.column(3).to_numpy()
        edges = [0, *(np.flatnonzero(codes[1:] != codes[:-1]) + 1), len(codes)]
        for begin, end in zip(edges[:-1], edges[1:]):
            file, held, size = files.dictionary[int(codes[begin])].as_py(), [np.zeros(0, dtype=RUN)], 0
            for first, start, data, offsets in _pieces(batch.column(1).slice(begin, end - begin)):
                span = slice(begin + first, begin + first + len(offsets) - 1)
                runs = find_runs(data, offsets, docs[span], rows[span])
                runs["start"] += np.uint32(start)
                held.append(runs[np.isin(runs["row"], rows[span][known[span]])] if not known[span].all() else runs)
                size += len(runs)
                if size > BUCKET_SUFFIXES:
                    yield file, np.concatenate(held)
                    held, size = [], 0
            if held:
                yield file, np.concatenate(held)


def _splitters(store: DataFrame, n_docs: int, n_bytes: int) -> np.ndarray:
    """Places that cut all runs into buckets of about equal size."""
    buckets = 1 + n_bytes // (17 * BUCKET_SUFFIXES)
    if buckets == 1:
        return np.zeros(0, dtype="S24")

    def places(batches):
        for _, runs in _runs_of(batches):
            # Every eighth suffix of a sampled text is enough.
            yield pa.RecordBatch.from_arrays([pa.array(_places(runs[::8]).tolist(), pa.binary())], ["place"])

    sample = store.sample(min(1.0, (SPLITTER_DOCUMENTS + buckets) / n_docs), seed=1).mapInArrow(places, "place binary")
    found = np.sort(np.array([bytes(row.place) for row in sample.toLocalIterator()], dtype="S24"))
    return np.unique(found[np.linspace(0, len(found) - 1, buckets + 1).astype(int)[1:-1]]) if len(found) else found


def _side_by_side(parts: list[tuple[str, np.ndarray]]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The files' names, each record's position among them, and the records."""
    numbers = {file: i for i, file in enumerate(sorted({file for file, _ in parts}))}
    files = np.repeat([numbers[file] for file, _ in parts], [len(records) for _, records in parts])
    return list(numbers), files, np.concatenate([records for _, records in parts])


def _sort_suffixes(parts: list[tuple[str, np.ndarray]], splitters: np.ndarray) -> list[dict]:
    """Repeats among a bucket's runs, and the runs whose windows must be compared one by one."""
    names, files, runs = _side_by_side(parts)
    order, new_suffix, new_run = _suffix_order(runs)
    runs, files = runs[order], files[order]
    smallest = runs["doc"][new_run][np.cumsum(new_run) - 1]
    repeats = runs["doc"] > smallest
    suffix = np.cumsum(new_suffix) - 1
    starts = np.flatnonzero(new_suffix)
    # A cut suffix can have other runs and documents in the buckets beside this one.
    edges = ~repeats & _is_cut(runs[starts], splitters)[suffix]
    # Of equal runs the smallest document's stands for all.
    rest = np.flatnonzero(~repeats & ~edges)
    for side in ("before", "after"):
        edges[rest] |= _side_shared(suffix[rest], runs[side][rest], runs["doc"][rest])
    out = []
    for kind, flags, change in (("cuts", repeats, _whole), ("edges", edges, lambda x: x)):
        out += [_for_file(names[f], kind, change(runs[flags][own])) for f, own in _dealt(runs[flags], files[flags])]
    return out


def _windows(runs: np.ndarray, context: bytes) -> np.ndarray:
    """All windows of runs whose bytes lie one after the other in ``context``."""
    counts = runs["windows"].astype(np.int64)
    spans = counts + MATCH_BYTES - 1
    run = np.repeat(np.arange(len(runs)), counts)
    number = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = (np.cumsum(spans) - spans)[run] + number
    found = np.empty(len(run), dtype=WINDOW)
    found["key"] = RangeHash(np.frombuffer(context, dtype=np.uint8)).of(starts, starts + MATCH_BYTES)
    found["doc"], found["row"], found["start"] = runs["doc"][run], runs["row"][run], runs["start"][run] + number
    return found


def _has_smaller(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether a smaller document has the same key."""
    repeats = np.zeros(len(keys), dtype=bool)
    if len(keys):
        order = np.lexsort((docs, keys))
        keys, docs = keys[order], docs[order]
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        repeats[order] = docs > docs[new][np.cumsum(new) - 1]
    return repeats


def _window_cuts(windows: np.ndarray) -> np.ndarray:
    cuts = np.empty(len(windows), dtype=CUT)
    cuts["row"], cuts["start"], cuts["end"] = windows["row"], windows["start"], windows["start"] + np.uint32(MATCH_BYTES)
    return cuts


def _compare_windows(parts: list[tuple[str, np.ndarray]]) -> list[dict]:
    """The windows that also start in a smaller document."""
    names, files, windows = _side_by_side(parts)
    repeats = _has_smaller(windows["key"], windows["doc"])
    cuts, files = _window_cuts(windows[repeats]), files[repeats]
    return [_for_file(names[f], "cuts", cuts[own]) for f, own in _dealt(cuts, files)]


def _by_hash(file: str, windows: np.ndarray, splitters: np.ndarray) -> Iterator[dict]:
    """Windows of cut suffixes, dealt by hash; of equal ones only the smallest document's go on."""
    repeats = _has_smaller(windows["key"], windows["doc"])
    yield _for_file(file, "cuts", _window_cuts(windows[repeats]))
    windows = windows[~repeats]
    buckets = len(splitters) + 1
    for bucket, part in _dealt(windows, (windows["key"] % np.uint64(buckets)).astype(np.int64)):
        yield {"file": file, "bucket": buckets + bucket, "kind": "hashes", "records": _squeeze(windows[part])}


def _texts(path: str) -> Iterator[tuple[int, pa.RecordBatch]]:
    """(first row, batch) of a stored file."""
    system, place = locate(path)
    with system.open_input_file(place) as source:
        row = 0
        for batch in pq.ParquetFile(source).iter_batches(batch_size=1024):
            yield row, batch
            row += len(batch)


def _contexts(file: str, path: str, edges: np.ndarray, splitters: np.ndarray) -> Iterator[dict]:
    """The bytes of a file's runs, dealt to the same buckets as their suffixes; of cut suffixes the windows."""
    edges = edges[np.argsort(edges["row"], kind="stable")]
    held, size = [np.zeros(0, dtype=WINDOW)], 0
    for row, batch in _texts(path):
        own = edges[np.searchsorted(edges["row"], row) : np.searchsorted(edges["row"], row + len(batch))]
        if not len(own):
            continue
        texts = batch["text"]
        pieces, last, text = [], -1, b""
        for at, start, windows in zip(own["row"].tolist(), own["start"].tolist(), own["windows"].tolist()):
            if at != last:
                last, text = at, texts[at - row].as_py()
            pieces.append(text[start : start + windows + MATCH_BYTES - 1])
        cut = _is_cut(own, splitters)
        held.append(_windows(own[cut], b"".join(pieces[i] for i in np.flatnonzero(cut))))
        size += len(held[-1])
        if size > HELD_WINDOWS:
            yield from _by_hash(file, np.concatenate(held), splitters)
            held, size = [np.zeros(0, dtype=WINDOW)], 0
        whole = np.flatnonzero(~cut)
        for bucket, part in _dealt(own[whole], _bucket_of(own[whole], splitters)):
            context = zstandard.compress(b"".join(pieces[i] for i in whole[part]), 1)
            yield {"file": file, "bucket": bucket, "kind": "runs", "records": _squeeze(own[whole][part]), "context": context}
    yield from _by_hash(file, np.concatenate(held), splitters)


def _cut(batch: pa.RecordBatch, row: int, cuts: np.ndarray) -> pa.RecordBatch:
    """Takes the ranges, sorted by row and start, out of a batch of texts and counts what went."""
    own = cuts[slice(*np.searchsorted(cuts["row"], [row, row + len(batch)]))]
    rows = own["row"].astype(np.int64) - row
    # Joins ranges that touch: each text has its own stretch of 2**32 places.
    reach = np.maximum.accumulate((rows << 32) + own["end"])
    first = np.flatnonzero(np.concatenate([[True], (rows[1:] << 32) + own["start"][1:] > reach[:-1]])[: len(own)])
    edges = np.empty((len(first), 2), dtype=np.int64)
    edges[:, 0] = own["start"][first]
    edges[:, 1] = reach[np.append(first[1:], len(own))[: len(first)] - 1] & 0xFFFFFFFF
    bounds = np.searchsorted(rows[first], np.arange(len(batch) + 1))
    columns: dict[str, list] = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
    for text, a, b in zip(batch["text"], bounds[:-1], bounds[1:]):
        data = text.as_py()
        places = [0, *edges[a:b].ravel().tolist(), len(data)]
        kept = b"".join(data[x:y] for x, y in zip(places[::2], places[1::2]))
        for name, value in zip(columns, (len(data), len(data) - len(kept), int(b - a), kept)):
            columns[name].append(value)
    kinds = {"kept": pa.binary()}
    return pa.RecordBatch.from_arrays(
        [batch["doc_id"], batch["rest"], *(pa.array(v, kinds.get(k, pa.int64())) for k, v in columns.items())],
        ["doc_id", "rest", *columns],
    )


def without_repeats(docs: DataFrame) -> DataFrame:
    """Takes repeated passages out of ``docs`` (doc_id, text), whatever other columns it has.

    A byte goes if a 50-byte string over it also starts in a document with a
    smaller doc_id; all strings are judged on the input.  Returns per row
    ``doc_id``, ``n_bytes`` (of the UTF-8 text), ``n_removed``, ``n_spans``
    (unbroken ranges removed), ``kept`` (the remaining bytes, which can begin
    or end inside a character) and ``rest``, a struct of the other columns.

    A null text counts as empty.  Repeated rows with one doc_id don't count
    against each other.  Rows without doc_id come back whole and count against
    no other.
    """
    spark = docs.sparkSession
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    folder = new_work_dir(spark, "texts")
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string").cast("binary"), F.lit(b"")).alias("text"),
        (F.struct(*others) if others else F.lit(True)).alias("rest"),
    )
    texts.write.option("compression", "zstd").parquet(folder)
    stored = spark.read.schema(texts.schema).parquet(folder)
    store = stored.select("doc_id", "text", "_metadata.file_name", "_metadata.row_index")
    n_docs, n_bytes = store.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    splitters = _splitters(store, max(1, n_docs), n_bytes)

    def find(batches):
        for file, runs in _runs_of(batches):
            repeats = _has_smaller(runs["span"], runs["doc"])
            rows = [_for_file(file, "cuts", _whole(runs[repeats]))]
            runs = runs[~repeats]
            for bucket, part in _dealt(runs, _bucket_of(runs, splitters)):
                rows.append({"file": file, "bucket": bucket, "kind": "runs", "records": _squeeze(runs[part])})
            yield pa.RecordBatch.from_pylist(rows, schema=ROWS)

    def settle(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        runs = [(r["file"], _restore(r["records"], RUN)) for r in rows if r["kind"] == "runs"]
        passing = [r for r in rows if r["kind"] != "runs"]
        return pa.Table.from_pylist([*passing, *(_sort_suffixes(runs, splitters) if runs else [])], schema=ROWS)

    def fetch(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = key[0].as_py()
        edges = np.concatenate([_restore(x.as_py(), RUN) for batch in batches for x in batch["records"]])
        for row in _contexts(file, f"{folder}/{file}", edges, splitters):
            yield pa.RecordBatch.from_pylist([row], schema=ROWS)

    def compare(table: pa.Table) -> pa.Table:
        passing, parts = [], []
        for r in table.to_pylist():
            if r["kind"] == "cuts":
                passing.append(r)
            elif r["kind"] == "hashes":
                parts.append((r["file"], _restore(r["records"], WINDOW)))
            else:
                parts.append((r["file"], _windows(_restore(r["records"], RUN), zstandard.decompress(r["context"]))))
        return pa.Table.from_pylist([*passing, *(_compare_windows(parts) if parts else [])], schema=ROWS)

    def cut(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts = np.concatenate([_restore(x.as_py(), CUT) for batch in batches for x in batch.column(1)])
        cuts = cuts[np.lexsort((cuts["start"], cuts["row"]))]
        for row, batch in _texts(f"{folder}/{key[0].as_py()}"):
            yield _cut(batch, row, cuts)

    settled = written(store.mapInArrow(find, ROWS_DDL).groupBy("bucket").applyInArrow(settle, ROWS_DDL), "suffixes")
    windows = settled.where("kind = 'edges'").groupBy("file").applyInArrow(fetch, ROWS_DDL)
    more = windows.groupBy("bucket").applyInArrow(compare, ROWS_DDL)
    cuts = settled.where("kind = 'cuts'").unionByName(more).select("file", "records")
    schema = StructType([stored.schema["doc_id"], stored.schema["rest"]])
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, LongType())
    return cuts.groupBy("file").applyInArrow(cut, schema.add("kept", BinaryType()))
