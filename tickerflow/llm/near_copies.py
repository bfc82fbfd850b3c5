"""Exact Jaccard join of documents on word shingles, through pivots.

1 minus the Jaccard similarity is a metric, so distances to a pivot document
bound distances between other documents.  The join runs in four steps:

1. *Classes.*  Documents with equal shingle sets are one class; its smallest
   id goes on alone.
2. *Regions.*  Two similar documents share some of their rarest shingles: with
   a similarity of 0.8, at least k of the rarest fifth plus k.  A document that
   meets others in fewer than k (a fortieth of its set) is done, which leaves a
   small part of a corpus.  Each of the rest can do without its k - 1 most
   frequent ones.  The smallest document with a shingle is the pivot of all others
   that have it, so both ends of every link lie in one region.
3. *Windows.*  A region too large for one task is cut into rings by distance
   to its pivot.  By the triangle inequality linked documents lie in the same
   or neighbouring rings, so documents are copied to the neighbours' blocks
   only, and never among those that all link to the pivot.
4. *Local joins.*  Within a region a pivot is compared with all others that
   have one of its rarest shingles there, and takes in those it links to; what
   stays outside is joined the same way with the next pivot, until one group is
   left.  The links that come out span the groups, so a group of n documents
   yields n - 1 rows.

Rarity comes from a count sketch of fixed size over all shingles.  It decides
only which shingles are tried first, never whether a link is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.llm.components import components
from tickerflow.llm.files import locate
from tickerflow.llm.tables import small_side, written
from tickerflow.llm.words import Words, mix, shingle_sets, text_slices
from tickerflow.session import new_work_dir

SHINGLE_WORDS = 5
MIN_PERCENT = 80
SKETCH_CELLS = 1 << 22
SKETCH_SLICES = 64
# Shingles that one local join holds at most, about 8 bytes each.
REGION_SHINGLES = 2_000_000


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1)
        for first, data, offsets in text_slices(texts):
            yield ids.slice(first, len(offsets) - 1), shingle_sets(Words(data, offsets), size)


def _lists(sets: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
    values = np.concatenate(sets) if sets else np.zeros(0, dtype=np.uint64)
    return pa.ListArray.from_arrays(offsets, pa.array(values.view(np.int64)))


def shingle_counts(docs: DataFrame, size: int) -> DataFrame:
    """(slice, total, counts): how many documents have a shingle in each of the ``SKETCH_CELLS`` cells of a sketch.

    The tasks' sketches meet in slices, so no task handles more than the fixed
    size of one sketch.
    """

    def count(batches):
        totals = np.zeros(SKETCH_CELLS, dtype=np.int64)
        for _, sets in _sets(batches, size):
            cells = np.concatenate(sets) & np.uint64(SKETCH_CELLS - 1)
            totals += np.bincount(cells.astype(np.int64), minlength=SKETCH_CELLS)
        parts = [zstandard.compress(part.astype(np.int32).tobytes(), 1) for part in np.split(totals, SKETCH_SLICES)]
        yield pa.RecordBatch.from_arrays([pa.array(range(SKETCH_SLICES), pa.int32()), pa.array(parts)], ["slice", "counts"])

    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SKETCH_CELLS // SKETCH_SLICES, dtype=np.int64)
        for batch in batches:
            for part in batch.column(1):
                total += np.frombuffer(zstandard.decompress(part.as_py()), dtype=np.int32)
        columns = [pa.array([key[0].as_py()], pa.int32()), pa.array([int(total.sum())]), pa.array([total.tobytes()])]
        yield pa.RecordBatch.from_arrays(columns, ["slice", "total", "counts"])

    counted = docs.mapInArrow(count, "slice int, counts binary").groupBy("slice")
    return counted.applyInArrow(add, "slice int, total long, counts binary")


def rarity_levels(counts: np.ndarray, mean: float) -> np.ndarray:
    """0 to 63 per cell of the sketch: how far its count stands out from the even share."""
    excess = (counts - mean) / np.sqrt(mean + 1)
    return np.minimum(4 * np.log2(np.maximum(excess, 1)), 63).astype(np.uint8)


def _save_levels(docs: DataFrame, size: int) -> str:
    """Writes every cell's rarity level to the shared folder, a byte each; returns the table's path."""
    counts = written(shingle_counts(docs, size), "shingle-counts")
    mean = (counts.agg(F.sum("total")).first()[0] or 0) / SKETCH_CELLS

    def level(batches):
        for batch in batches:
            levels = [rarity_levels(np.frombuffer(part.as_py(), dtype=np.int64), mean).tobytes() for part in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(levels, pa.binary())], ["slice", "levels"])

    path = new_work_dir(docs.sparkSession, "rarity")
    counts.select("slice", "counts").mapInArrow(level, "slice int, levels binary").write.parquet(path)
    return path


def _read_levels(path: str) -> np.ndarray:
    system, place = locate(path)
    rows = pq.read_table(place, filesystem=system).sort_by("slice")
    return np.frombuffer(b"".join(rows["levels"].to_pylist()), dtype=np.uint8)


def _by_rarity(shingles: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Values that sort rare shingles before common ones, the same in every document."""
    level = levels[(shingles & np.uint64(SKETCH_CELLS - 1)).astype(np.int64)].astype(np.uint64)
    return np.sort((level << np.uint64(58)) | (shingles >> np.uint64(6)))


def _must_share(n_shingles, percent: int):
    """How many of its rarest shingles a document shares with any other it links to."""
    return 1 + n_shingles * percent // 3200


def _described(docs: DataFrame, size: int, percent: int, levels_path: str) -> DataFrame:
    """Per row its set's size and signature, and the rare shingles one of which any linked set shares."""

    def describe(batches):
        levels = _read_levels(levels_path)
        for ids, sets in _sets(batches, size):
            lengths = np.array([len(s) for s in sets], dtype=np.int64)
            marks = [(s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)) for s in sets]
            # One more than needed, as the other document may have to share one more.
            ends = [len(s) + (-percent * len(s) // 100) + _must_share(len(s), percent) + 1 for s in sets]
            rare = [_by_rarity(s, levels)[:end] for s, end in zip(sets, ends)]
            first, second = np.array(marks, dtype=np.uint64).reshape(-1, 2).T.copy().view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(lengths), pa.array(first), pa.array(second), _lists(rare)],
                ["doc_id", "n_shingles", "mark_a", "mark_b", "rare"],
            )

    return docs.mapInArrow(describe, "doc_id long, n_shingles long, mark_a long, mark_b long, rare array<long>")


def _shared(posts: DataFrame) -> DataFrame:
    """(shingle, pivot, spread) for shingles that several documents have: the smallest one and how many rows."""
    spread = F.count("*").alias("spread")
    cells = posts.groupBy("shingle").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last"), spread)
    return cells.where("pivot < last").select("shingle", "pivot", "spread")


def _regions(first: DataFrame, percent: int) -> DataFrame:
    """(pivot, doc_id, n_shingles): every document beside a pivot it shares rare shingles with."""
    posts = first.select("doc_id", "n_shingles", F.explode("rare").alias("shingle"))
    met = written(posts.join(_shared(posts).select("shingle"), "shingle", "left_semi"), "met")
    needed = F.expr(f"1 + n_shingles * {int(percent)} div 3200")
    able = met.groupBy("doc_id", "n_shingles").agg(F.count("*").alias("n")).where(F.col("n") >= needed)
    met = met.join(able.select("doc_id"), "doc_id", "left_semi")
    # Linked documents share that many, so they still meet if each drops all but one of them, the most frequent first.
    own = Window.partitionBy("doc_id", "n_shingles").orderBy(F.desc("spread"), "shingle")
    kept = met.join(_shared(met), "shingle").withColumn("place", F.row_number().over(own)).where(F.col("place") >= needed)
    members = written(kept.select("pivot", "doc_id", "n_shingles").distinct(), "members")
    # A pivot that lies in the region of a smaller one hands its own region over, so that
    # the many pivots of one large group do not each hold the whole group.
    tops = members.groupBy("doc_id").agg(F.min("pivot").alias("top")).withColumnRenamed("doc_id", "pivot")
    top = F.least("top", "pivot").alias("pivot")
    return members.join(tops, "pivot", "left").select(top, "doc_id", "n_shingles").distinct()


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of several ranges, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class _Region:
    """Shingle sets side by side, rare shingles first, with an index of those that linked sets must share."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets])
        self.starts = np.cumsum(self.sizes) - self.sizes
        _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        ranks = np.empty(len(counts), dtype=np.int64)
        ranks[np.argsort(counts, kind="stable")] = np.arange(len(counts))
        owners = np.repeat(np.arange(len(sets)), self.sizes)
        self.codes = np.sort((owners << 32) | ranks[codes]) & 0xFFFFFFFF
        self._in_pivot = np.zeros(len(counts), dtype=np.int32)
        # Sets that share none of these differ in too many others.
        self.leading = self.sizes + (-percent * self.sizes // 100) + 1
        places = _ranges(self.starts, self.leading)
        self._holders = owners[places][np.argsort(self.codes[places], kind="stable")]
        self._n_holders = np.bincount(self.codes[places], minlength=len(counts))
        self._first_holder = np.cumsum(self._n_holders) - self._n_holders

    def linked(self, pivot: int, wanted: np.ndarray) -> np.ndarray:
        """Which of the ``wanted`` sets (a flag each) link to the pivot."""
        own = self.codes[self.starts[pivot] : self.starts[pivot] + self.sizes[pivot]]
        leading = own[: self.leading[pivot]]
        others = self._holders[_ranges(self._first_holder[leading], self._n_holders[leading])]
        others = np.unique(others[wanted[others]])
        if not len(others):
            return others
        sizes = self.sizes[others]
        self._in_pivot[own] = 1
        common = np.add.reduceat(self._in_pivot[self.codes[_ranges(self.starts[others], sizes)]], np.cumsum(sizes) - sizes)
        self._in_pivot[own] = 0
        return others[100 * common >= self.percent * (sizes + self.sizes[pivot] - common)]


def spanning_links(ids: np.ndarray, sets: list[np.ndarray], known: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect what the region's links connect, without repeating any connection.

    ``known`` marks documents already linked to each other.  Every pivot
    settles all its own pairs; the search ends when the documents that were
    not pivots yet all belong to one group.
    """
    if len(ids) < 2:
        return []
    region = _Region(sets, percent)
    group = np.arange(len(ids))
    if known.any():
        group[known] = np.flatnonzero(known)[0]
    open_docs = np.ones(len(ids), dtype=bool)
    # Per group, how many of its documents were not pivots yet.
    waiting = np.bincount(group, minlength=len(ids))
    found = []
    while True:
        groups = np.flatnonzero(waiting)
        if len(groups) < 2:
            return found
        # From the smallest group: its pairs with all others are the fewest to settle.
        own = groups[np.argmin(waiting[groups])]
        pivot = int(np.argmax(open_docs & (group == own)))
        open_docs[pivot] = False
        waiting[own] -= 1
        for other in np.unique(group[region.linked(pivot, group != own)]):
            found.append((int(ids[pivot]), int(ids[other])))
            group[group == other] = own
            waiting[own] += waiting[other]
            waiting[other] = 0


def _placed_in_blocks(
    members: DataFrame, docs: DataFrame, size: int, percent: int, limit: int
) -> tuple[DataFrame, DataFrame]:
    """Cuts large regions into blocks by distance to the pivot.

    Returns a row per document and local join it takes part in, and the pivots' own links.

    Ring 0 holds what links to the pivot, ring i the distances up to i + 1
    times the largest distance of a link.
    """

    def shingle(batches):
        for ids, sets in _sets(batches, size):
            yield pa.RecordBatch.from_arrays([ids, _lists(sets)], ["doc_id", "shingles"])

    active = small_side(members.select(F.explode(F.array("pivot", "doc_id")).alias("doc_id")).distinct(), "active")
    sets = docs.join(active, "doc_id", "left_semi").mapInArrow(shingle, "doc_id long, shingles array<long>")
    sets = written(sets, "sets")
    pivot_sets = sets.select(F.col("doc_id").alias("pivot"), F.col("shingles").alias("pivot_shingles"))
    common = F.size(F.array_intersect("shingles", "pivot_shingles")).cast("long")
    union = F.size("shingles") + F.size("pivot_shingles") - F.col("common")
    steps = F.ceil((F.col("union") - F.col("common")) * 100 / (F.col("union") * max(1, 100 - percent)))
    placed = written(
        members.join(sets, "doc_id")
        .join(pivot_sets, "pivot")
        .withColumn("common", common)
        .withColumn("union", union)
        .withColumn("known", F.col("common") * 100 >= F.col("union") * percent)
        .select("pivot", "doc_id", "n_shingles", "known", F.when(F.col("known"), 0).otherwise(F.greatest(F.lit(1), steps - 1)).alias("ring")),
        "rings",
    )
    weights = placed.groupBy("pivot", "ring").agg(F.ceil(F.sum("n_shingles") * 2 / limit).alias("parts"))
    blocks = weights.select("pivot", "ring", "parts", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    one, two = blocks.alias("one"), blocks.alias("two")
    near = F.col("two.ring") - F.col("one.ring")
    ordered = (near == 1) | ((near == 0) & (F.col("one.part") <= F.col("two.part")) & (F.col("one.ring") > 0))
    pairs = one.join(two, (F.col("one.pivot") == F.col("two.pivot")) & ordered).select(
        F.col("one.pivot").alias("pivot"),
        F.concat_ws("/", "one.ring", "one.part", "two.ring", "two.part").alias("block"),
        F.array_distinct(F.array(F.struct("one.ring", "one.part"), F.struct("two.ring", "two.part"))).alias("sides"),
    )
    sides = pairs.select("pivot", "block", F.inline("sides"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    located = placed.join(weights, ["pivot", "ring"]).withColumn("part", part)
    joins = located.join(sides, ["pivot", "ring", "part"]).select("pivot", "block", "doc_id", "known")
    return joins, placed.where("known").select(F.col("pivot").alias("a"), F.col("doc_id").alias("b"))


def _links(docs: DataFrame, first: DataFrame, size: int, percent: int, limit: int) -> DataFrame:
    """(a, b) links that connect every class of documents with all classes it reaches.

    ``docs`` has the texts and ``first`` a row for one document of each class.
    """
    members = written(_regions(first, percent), "regions")
    weights = members.groupBy("pivot").agg(F.sum("n_shingles").alias("weight"))
    large = small_side(weights.where(F.col("weight") > limit).select("pivot"), "large")
    joins = members.join(large, "pivot", "left_anti").select(
        "pivot", F.lit("").alias("block"), "doc_id", F.lit(False).alias("known")
    )
    own_links = None
    if not large.isEmpty():
        blocks, own_links = _placed_in_blocks(members.join(large, "pivot", "left_semi"), docs, size, percent, limit)
        joins = joins.unionByName(blocks)

    def join_region(table: pa.Table) -> pa.Table:
        # A doc_id given to two texts stands for both.
        sets = [s for _, data, offsets in text_slices(table["text"]) for s in shingle_sets(Words(data, offsets), size)]
        # Of a doc_id with several texts, blank ones link to nothing.
        full = np.array([len(s) > 0 for s in sets])
        ids, known = table["doc_id"].to_numpy()[full], table["known"].to_numpy()[full]
        found = spanning_links(ids, [s for s in sets if len(s)], known, percent)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    # The texts go to the regions: they take less room than their shingles.
    links = docs.join(small_side(joins, "joins"), "doc_id").groupBy("pivot", "block").applyInArrow(join_region, "a long, b long")
    return links if own_links is None else links.unionByName(own_links)


def near_copy_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    region_shingles: int = REGION_SHINGLES,
) -> DataFrame:
    """Groups ``docs`` (doc_id, text) by chains of links between similar texts.

    Two documents link when their shingle sets' intersection is at least
    ``min_percent`` (1 to 100) of the union.  Returns one row per input row:

    - ``doc_id``
    - ``n_shingles``: size of the set of distinct ``shingle_words``-word
      shingles of the text with A-Z lower-cased; a shorter text is one shingle
    - ``component_id``: the smallest doc_id reachable by links, its own included

    A null or blank text has no shingles and links to nothing.  A row without
    doc_id is returned with a null component and takes no part in links.
    Repeated rows are all returned.  Other columns of ``docs`` are not used.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    levels_path = _save_levels(docs, shingle_words)
    described = written(_described(docs, shingle_words, min_percent, levels_path), "described")
    named = described.where("doc_id is not null")
    marks = ["mark_a", "mark_b"]
    classes = named.where("n_shingles > 0").groupBy(marks).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    copied = small_side(classes.where("first < last").select(*marks, "first"), "classes")
    first = named.join(copied, marks, "left").where("first is null or first = doc_id")
    roots = components(_links(docs, first, shingle_words, min_percent, region_shingles))
    roots = small_side(roots.select(F.col("node").alias("first"), "root"), "roots")
    return (
        described.drop("rare")
        .join(copied, marks, "left")
        .withColumn("first", F.when(F.col("n_shingles") > 0, F.coalesce("first", "doc_id")))
        .join(roots, "first", "left")
        .select("doc_id", "n_shingles", F.coalesce("root", "first", "doc_id").alias("component_id"))
    )
