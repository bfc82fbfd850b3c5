"""Hard negatives for contrastive training, by the threshold algorithm over integer vectors.

A hard negative of an anchor and one of its positives is a row with another
label whose score lies in a window below the positive's score.  Rows are cut
into blocks, and a block keeps a list per dimension, sorted by component.  For
an anchor the lists are read from the end that its component's sign favours, a
few rows deeper in all of them at a time.  Every row met is scored exactly.  No
row beyond can score more than the sum of the last components read, so a search
ends once that sum is below what each window has found.  The blocks' best rows
meet in a ranking per window, which takes a few rows from each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.llm.tables import written

# Components become whole numbers of this fraction.
STEPS_PER_UNIT = 256
BLOCK_ROWS = 1 << 17
# Small tables are cut into smaller blocks down to this, so that all cores have some.
LEAST_BLOCK_ROWS = 1 << 10
# Anchors that one task searches for.
ANCHORS_TOGETHER = 1 << 15
# The first look takes this share of each list, then twice as deep each time.
FIRST_SHARE = 32

LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1
FOUND = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("found_id", pa.int64()), ("score", pa.int64())])
FOUND_DDL = "anchor_id long, positive_id long, found_id long, score long"


def integer_vectors(rows: DataFrame) -> DataFrame:
    """(vec_id, label, vector) of the rows that take part, one per vec_id."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS_PER_UNIT))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    usable = rows.where("vec_id is not null and label is not null and embedding is not null").where(finite)
    values = usable.select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("row"))
    return values.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lists = lists.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    matrix = np.zeros((len(lists), width), dtype=np.int64)
    matrix[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return matrix


def _exact_kind(one: np.ndarray, other: np.ndarray) -> type:
    """The fastest type in which no inner product of the two is rounded."""
    largest = float(np.abs(one).max(initial=0)) * float(np.abs(other).max(initial=0)) * max(1, one.shape[1])
    return np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``k`` by falling score, then by id."""
    if len(scores) > k:
        keep = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        scores, ids = scores[keep], ids[keep]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


class SortedLists:
    """A block of rows with a list per dimension, sorted by component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors.T, axis=1).astype(np.int32)
        self.values = np.take_along_axis(vectors.T, self.order, axis=1)

    def search(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per window (lowest, highest score) its first ``k`` allowed rows, as scores and ids."""
        n = len(self.ids)
        top, bottom = np.flatnonzero(anchor >= 0), np.flatnonzero(anchor < 0)
        found = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))] * len(windows)
        left, depth = allowed.copy(), 0
        while depth < n and left.any():
            start, depth = depth, min(n, max(2 * depth, n // FIRST_SHARE + k))
            met = np.zeros(n, dtype=bool)
            met[self.order[top, n - depth : n - start]] = True
            met[self.order[bottom, start:depth]] = True
            rows = np.flatnonzero(met & left)
            left[rows] = False
            scores, ids = (self.vectors[rows] @ anchor).astype(np.int64), self.ids[rows]
            most = int(self.values[top, n - depth] @ anchor[top]) + int(self.values[bottom, depth - 1] @ anchor[bottom])
            closed = True
            for i, (low, high) in enumerate(windows):
                inside = (scores >= low) & (scores <= high)
                found[i] = _best(np.append(found[i][0], scores[inside]), np.append(found[i][1], ids[inside]), k)
                closed &= most < low or (len(found[i][0]) == k and most < found[i][0][-1])
            if closed:
                break
        yield from found


def _search_all(rows: DataFrame, anchors: DataFrame, same_label: bool, block_rows: int, k: int) -> DataFrame:
    """The best ``k`` rows of every block for each of the anchors' windows.

    ``rows`` and ``anchors`` have an ``area``; anchors are searched in theirs alone.
    """

    def search(key: tuple[pa.Scalar, ...], block: pa.Table, asked: pa.Table) -> pa.Table:
        columns: list[list[np.ndarray]] = [[np.zeros(0, dtype=np.int64)] for _ in FOUND]
        if len(block) and len(asked):
            width = max(pc.max(pc.list_value_length(t["vector"])).as_py() for t in (block, asked))
            vectors, wanted = _matrix(block["vector"], width), _matrix(asked["vector"], width)
            kind = _exact_kind(vectors, wanted)
            lists = SortedLists(block["vec_id"].to_numpy(), vectors.astype(kind))
            labels = block["label"].to_numpy()
            for anchor_id, label, anchor, windows in zip(*(asked[c].to_pylist() for c in ("vec_id", "label")), wanted.astype(kind), asked["windows"]):
                windows = windows.as_py()
                allowed = (labels == label) & (lists.ids != anchor_id) if same_label else labels != label
                for window, (scores, ids) in zip(windows, lists.search(anchor, allowed, [(w["low"], w["high"]) for w in windows], k)):
                    about = np.full(len(ids), anchor_id), np.full(len(ids), window["positive_id"])
                    for column, values in zip(columns, (*about, ids, scores)):
                        column.append(values)
        return pa.table([np.concatenate(c).astype(np.int64) for c in columns], schema=FOUND)

    groups = F.greatest(F.lit(1), F.ceil(F.count("*") / ANCHORS_TOGETHER))
    areas = rows.groupBy("area").agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    areas = written(areas.join(anchors.groupBy("area").agg(groups.alias("groups")), "area"), "areas")
    each = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    one = lambda count: F.pmod(F.xxhash64("vec_id"), F.col(count))
    rows = rows.join(areas, "area").select("area", one("blocks").alias("block"), each("groups").alias("group"), "vec_id", "label", "vector")
    anchors = anchors.join(areas, "area").select("area", each("blocks").alias("block"), one("groups").alias("group"), "vec_id", "label", "vector", "windows")
    keys = ["area", "block", "group"]
    return rows.groupBy(*keys).cogroup(anchors.groupBy(*keys)).applyInArrow(search, FOUND_DDL)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 10,
    from_percent: int = 30,
    to_percent: int = 90,
) -> DataFrame:
    """Hard negatives for every anchor among ``rows`` (vec_id, embedding, label) and each of its positives.

    Components count in whole steps of 1/256, rounded down.  A score is the
    inner product with the anchor; higher ones come first, ties by vec_id.  An
    anchor's positives are its first ``n_positives`` other rows of the same
    label.  Returns for each the first ``n_negatives`` rows with another label
    and a score between ``from_percent`` and ``to_percent`` of the positive's:
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows without id, label or vector, or with a component that is null or not
    finite, take no part.  Of rows with the same vec_id the one with the
    smallest label, then vector, counts.  Shorter vectors are taken to end in
    zeros.  An empty table gives no rows.  Scores have to fit in 64 bits.
    """
    vectors = written(integer_vectors(rows), "vectors")
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    block_rows = min(BLOCK_ROWS, max(LEAST_BLOCK_ROWS, vectors.count() // (2 * cores)))
    anchors = written(vectors.where(is_anchor), "anchors")

    window = lambda positive_id, low, high: F.struct(positive_id.alias("positive_id"), low.alias("low"), high.alias("high"))
    everything = F.array(window(F.lit(0).cast("long"), F.lit(LOWEST), F.lit(HIGHEST)))
    asked = anchors.select("*", F.col("label").alias("area"), everything.alias("windows"))
    near = _search_all(vectors.withColumn("area", F.col("label")), asked, True, block_rows, n_positives)
    positives = written(
        _ranked(near, n_positives).select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")),
        "positives",
    )

    score = F.col("positive_score")
    bounds = window(F.col("positive_id"), F.ceil(score * from_percent / 100), F.floor(score * to_percent / 100))
    windows = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(bounds).alias("windows"))
    asked = anchors.join(windows, "vec_id").withColumn("area", F.lit(0))
    far = _search_all(vectors.withColumn("area", F.lit(0)), asked, False, block_rows, n_negatives)
    ranked = _ranked(far, n_negatives).join(positives, ["anchor_id", "positive_id"])
    return ranked.select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
