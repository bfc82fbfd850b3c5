"""A language model of word sequences with interpolated modified Kneser-Ney smoothing.

Words get numbers first; then runs of as many words as the model's order are
counted.  Tasks add up their own counts and send them packed by bucket.  Every
bucket becomes a file of sorted hashes on the shared folder, and tells the next
shorter runs what came before and after them, down to single words.  Workers
map these files into memory to score texts, so the model can be larger than a
worker's memory.  Every text ends in an end token, which is also what precedes
its first word; nothing precedes that.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.files import open_array, save_array
from tickerflow.llm.words import Words, mix, text_slices
from tickerflow.session import new_work_dir

# Stands for the end token among word hashes.
END_HASH = np.uint64(1)
# Stands for what precedes a text's leading end token, and for words without a number.
NOTHING = np.uint64(0xFFFFFFFF)
# Words in the longest runs that are counted.
ORDER = 3
# Bytes of text whose counts one bucket holds, and counts a task gathers before it sends them on.
BUCKET_BYTES = 16 << 20
HELD_COUNTS = 4_000_000

PACKED = pa.schema([("bucket", pa.int32()), ("keys", pa.list_(pa.binary())), ("counts", pa.binary()), ("about", pa.list_(pa.int64()))])
PACKED_DDL = "bucket int, keys array<binary>, counts binary, about array<long>"

# The bits of a long key's hash that its last word has a part in.
OWN_BITS = np.uint64((1 << 40) - 1)

# Keys are sorted columns: the first of 64 bits (a word's hash or number, or two numbers), then a number of 32 bits for each further word.
Keys = list[np.ndarray]


def _buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), dtype=np.int64)


def _hashes(keys: Keys) -> np.ndarray:
    """A hash per key; different for all keys of one column.

    Of longer keys, all that differ in the last word alone share the leading
    bits, so one bucket holds everything that follows the same words.
    """
    before = result = mix(keys[0])
    for column in keys[1:]:
        before, result = result, mix(result + (column.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
    return before & ~OWN_BITS | result & OWN_BITS if len(keys) > 1 else result


def _joined(words: list[np.ndarray]) -> Keys:
    """Keys from a column of numbers per word."""
    if len(words) == 1:
        return [words[0].astype(np.uint64)]
    return [words[0].astype(np.uint64) << np.uint64(32) | words[1].astype(np.uint64), *(w.astype(np.uint32) for w in words[2:])]


def _words(keys: Keys) -> list[np.ndarray]:
    """The numbers in keys of two or more words."""
    return [keys[0] >> np.uint64(32), keys[0] & NOTHING, *keys[1:]]


def _sum_by_key(keys: Keys, counts: np.ndarray) -> tuple[Keys, np.ndarray]:
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0], kind="stable")
    keys = [column[order] for column in keys]
    new = np.ones(len(order), dtype=bool)
    new[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in keys])
    first = np.flatnonzero(new)
    return [column[first] for column in keys], np.add.reduceat(counts[order], first, axis=0, dtype=np.int64) if len(first) else counts


def _squeezed(values: np.ndarray) -> bytes:
    """All first bytes, then all second bytes, and so on, as the upper ones are mostly alike."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes(), 1)


def _restored(packed: bytes, kind: type, width: int = 1) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), dtype=np.uint8).reshape(np.dtype(kind).itemsize * width, -1)
    values = np.ascontiguousarray(planes.T).view(kind)
    return values if width > 1 else values.ravel()


def _packed(buckets: np.ndarray, keys: Keys, counts: np.ndarray) -> list[dict]:
    """A row per bucket; ``keys`` are sorted, so the differences are small and compress well."""
    order = np.argsort(buckets.astype(np.uint16) if len(buckets) and buckets.max() < 1 << 16 else buckets, kind="stable")
    rows = []
    for number, first, last in zip(*_ranges(buckets[order])):
        part = order[first:last]
        columns = [np.diff(keys[0][part], prepend=np.uint64(0)), *(column[part] for column in keys[1:])]
        rows.append({"bucket": number, "keys": [_squeezed(c) for c in columns], "counts": _squeezed(counts[part].astype(np.uint32))})
    return rows


def _unpacked(table: pa.Table, width: int = 1) -> tuple[Keys, np.ndarray]:
    columns, counts = [], []
    for keys, packed in zip(table["keys"], table["counts"]):
        first, *others = keys.as_py()
        columns.append([np.cumsum(_restored(first, np.uint64), dtype=np.uint64), *(_restored(c, np.uint32) for c in others)])
        counts.append(_restored(packed.as_py(), np.uint32, width))
    return [np.concatenate(parts) for parts in zip(*columns)], np.concatenate(counts)


def _tokens(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray, np.ndarray]]:
    """(batch, first row, token hashes, texts' bounds) per slice of texts; every text ends in the end token."""
    for batch in batches:
        for first, data, offsets in text_slices(batch.column(column)):
            words = Words(data, offsets)
            hashes = np.insert(words.hashes(), words.bounds[1:], END_HASH)
            yield batch, first, hashes, words.bounds + np.arange(len(words.bounds))


class SortedShards:
    """Sorted keys in a file per bucket, with their counts.

    Numbers tell the bucket and the place in it by count, so frequent keys have small numbers, which compress well.
    """

    def __init__(self, folder: str, name: str, bits: int, sizes: list[int]):
        self.folder, self.name, self.bits, self.sizes = folder, name, bits, sizes
        self._open: dict[int, tuple[np.ndarray, ...]] = {}

    def __getstate__(self):
        return {**self.__dict__, "_open": {}}

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each key (-1 if there is none) and its count (0)."""
        distinct, where = np.unique(keys, return_inverse=True)
        buckets = _buckets(mix(distinct), self.bits)
        order = np.argsort(buckets, kind="stable")
        numbers, counts = np.full(len(distinct), -1, dtype=np.int64), np.zeros(len(distinct), dtype=np.int64)
        for bucket, first, last in zip(*_ranges(buckets[order])):
            if not self.sizes[bucket]:
                continue
            if bucket not in self._open:
                path = f"{self.folder}/{self.name}-{bucket}"
                self._open[bucket] = open_array(f"{path}.keys", "u8"), open_array(f"{path}.counts", "i8"), open_array(f"{path}.places", "u4")
            stored, stored_counts, places = self._open[bucket]
            part = order[first:last]
            at = np.minimum(np.searchsorted(stored, distinct[part]), len(stored) - 1)
            hit = stored[at] == distinct[part]
            numbers[part[hit]] = places[at[hit]].astype(np.int64) << self.bits | bucket
            counts[part[hit]] = stored_counts[at[hit]]
        return numbers[where], counts[where]


def _ranges(ordered: np.ndarray) -> tuple[list[int], list[int], list[int]]:
    """Distinct values of a sorted array, and where each begins and ends."""
    values, first = np.unique(ordered, return_index=True)
    return values.tolist(), first.tolist(), [*first[1:].tolist(), len(ordered)]


class Runs:
    """Sorted hashes of runs of words in a file per bucket, with a few counts each.

    A table of where each leading part of a hash begins saves storing that part.
    Counts take a byte; those over 254 are in a list of their own.
    """

    def __init__(self, folder: str, length: int, bits: int, sizes: list[int], width: int):
        self.path, self.bits, self.sizes, self.width = f"{folder}/runs-{length}", bits, sizes, width
        self._open: dict[int, tuple[np.ndarray, ...]] = {}

    def __getstate__(self):
        return {**self.__dict__, "_open": {}}

    @staticmethod
    def _stored_bytes(size: int, bits: int) -> int:
        return min(8, -(-(64 - bits - max(0, size.bit_length() - 2)) // 8))

    @staticmethod
    def _leading(hashes: np.ndarray, bits: int, stored: int) -> np.ndarray:
        """What a hash has between its bucket's number and its stored bytes."""
        return (hashes << np.uint64(bits) >> np.uint64(bits) >> np.uint64(8 * stored)).astype(np.int64) if stored < 8 else np.zeros(len(hashes), np.int64)

    @staticmethod
    def save(folder: str, length: int, bits: int, bucket: int, hashes: np.ndarray, counts: np.ndarray) -> None:
        order = np.argsort(hashes)
        hashes, counts = hashes[order], counts[order]
        stored = Runs._stored_bytes(len(hashes), bits)
        leading = Runs._leading(hashes, bits, stored)
        starts = np.searchsorted(leading, np.arange((1 << max(0, 64 - bits - 8 * stored)) + 1))
        rows = np.empty((len(hashes), stored + counts.shape[1]), dtype=np.uint8)
        rows[:, :stored] = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :stored]
        rows[:, stored:] = np.minimum(counts, 255)
        large = np.flatnonzero(counts.ravel() >= 255)
        path = f"{folder}/runs-{length}-{bucket}"
        save_array(f"{path}.rows", rows)
        save_array(f"{path}.starts", starts.astype(np.uint32))
        save_array(f"{path}.large", np.stack([large, counts.ravel()[large]]).astype(np.int64))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The counts of each hash; zeros if there is none."""
        distinct, where = np.unique(hashes, return_inverse=True)
        counts = np.zeros((len(distinct), self.width), dtype=np.int64)
        for bucket, first, last in zip(*_ranges(_buckets(distinct, self.bits))):
            if self.sizes[bucket]:
                counts[first:last] = self._find_in(bucket, distinct[first:last])
        return counts[where]

    def _find_in(self, bucket: int, hashes: np.ndarray) -> np.ndarray:
        stored = self._stored_bytes(self.sizes[bucket], self.bits)
        if bucket not in self._open:
            path = f"{self.path}-{bucket}"
            rows = open_array(f"{path}.rows", "u1").reshape(-1, stored + self.width)
            self._open[bucket] = rows, open_array(f"{path}.starts", "u4"), open_array(f"{path}.large", "i8").reshape(2, -1)
        rows, starts, large = map(np.asarray, self._open[bucket])

        def at(places: np.ndarray) -> np.ndarray:
            values = np.zeros((len(places), 8), dtype=np.uint8)
            values[:, :stored] = rows[np.minimum(places, len(rows) - 1), :stored]
            return values.view("<u8").ravel()

        wanted = hashes & np.uint64((1 << 8 * stored) - 1)
        leading = self._leading(hashes, self.bits, stored)
        low, end = starts[leading].astype(np.int64), starts[leading + 1].astype(np.int64)
        high = end.copy()
        while (low < high).any():
            middle = (low + high) >> 1
            less = (at(middle) < wanted) & (low < high)
            low, high = np.where(less, middle + 1, low), np.where(less, high, np.minimum(middle, high))
        hit = np.flatnonzero((low < end) & (at(low) == wanted))
        counts = np.zeros((len(hashes), self.width), dtype=np.int64)
        found = rows[low[hit], stored:].astype(np.int64)
        row, column = np.nonzero(found == 255)
        found[row, column] = large[1][np.searchsorted(large[0], low[hit][row] * self.width + column)]
        counts[hit] = found
        return counts


def _count(texts: DataFrame, keys_of: Callable, bits: int) -> DataFrame:
    """Counts the keys that ``keys_of`` yields for the texts, packed by bucket."""

    def count(batches):
        held, size = [], 0

        def total():
            keys = [np.concatenate(parts) for parts in zip(*held)]
            keys, counts = _sum_by_key(keys, np.ones(len(keys[0]), dtype=np.uint32))
            return pa.RecordBatch.from_pylist(_packed(_buckets(_hashes(keys), bits), keys, counts), schema=PACKED)

        for keys in keys_of(batches):
            held.append(keys)
            size += len(keys[0])
            if size > HELD_COUNTS:
                yield total()
                held, size = [], 0
        if held:
            yield total()

    return texts.mapInArrow(count, PACKED_DDL)


def _runs_before(numbers: np.ndarray, bounds: np.ndarray, order: int) -> list[np.ndarray]:
    """Per token the numbers of the ``order - 1`` words before it and its own, as columns."""
    columns = [numbers]
    for distance in range(1, order):
        before = np.roll(columns[0], 1)
        before[bounds[:-1]] = numbers[bounds[1:] - 1] if distance == 1 else NOTHING
        columns.insert(0, before)
    return columns


@dataclass(frozen=True)
class Discounts:
    """What is taken off counts of one, two, and three or more."""

    one: float
    two: float
    more: float

    @staticmethod
    def estimate(n1: int, n2: int, n3: int, n4: int) -> Discounts:
        """From how many entries have each count; half a count where there are too few to tell."""
        if not (n1 and n2 and n3):
            return Discounts(0.5, 0.5, 0.5)
        share = n1 / (n1 + 2 * n2)
        found = (1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3)
        return Discounts(*(min(max(d, 0.1), k - 0.05) for k, d in enumerate(found, 1)))

    def of(self, counts: np.ndarray) -> np.ndarray:
        return np.choose(np.minimum(counts, 3).astype(np.int64), [0.0, self.one, self.two, self.more])


@dataclass(frozen=True)
class Model:
    """Where a trained model's arrays lie, and its totals.

    ``runs`` and ``discounts`` go by the number of words, from two and from one.
    """

    words: SortedShards
    runs: list[Runs]
    discounts: list[Discounts]
    n_tokens: int
    n_words: int
    n_pairs: int
    n_followed: tuple[int, int, int]

    def statistics(self, numbers: np.ndarray) -> np.ndarray:
        """Per word number: distinct words before it, the sum of its followers' counts, and followers with counts of one, two and more."""
        result = np.zeros((len(numbers), 5))
        bucket_of = numbers & ((1 << self.words.bits) - 1)
        order = np.argsort(bucket_of, kind="stable")
        for bucket, first, last in zip(*_ranges(bucket_of[order])):
            part = order[first:last]
            table = open_array(f"{self.words.folder}/around-{bucket}", "f4").reshape(-1, 5)
            result[part] = table[numbers[part] >> self.words.bits]
        return result


def _often(counts: np.ndarray) -> list[int]:
    """How many counts are one, two, three, four, and more."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:].tolist()


def train(docs: DataFrame, order: int = ORDER) -> Model:
    """Learns from all of ``docs`` (text); a null text is an empty one.

    A word's probability depends on the ``order - 1`` words before it, at least one.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    spark = docs.sparkSession
    folder = new_work_dir(spark, "language-model")
    texts = docs.select(F.col("text").cast("string").alias("text"))
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = int(n_bytes // BUCKET_BYTES).bit_length()

    def save_words(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        (keys,), counts = _sum_by_key(*_unpacked(table))
        save_array(f"{folder}/words-{bucket}.keys", keys)
        save_array(f"{folder}/words-{bucket}.counts", counts.astype(np.int64))
        places = np.empty(len(keys), dtype=np.uint32)
        places[np.argsort(-counts, kind="stable")] = np.arange(len(keys))
        save_array(f"{folder}/words-{bucket}.places", places)
        return pa.table({"bucket": [bucket], "size": [len(keys)], "total": [int(counts.sum())]})

    # Spark makes the folder, whatever file system it is on.
    spark.createDataFrame([(bits,)], "bits int").coalesce(1).write.parquet(f"{folder}/about")
    hashed = _count(texts, lambda batches: ([hashes] for *_, hashes, _ in _tokens(batches, 0)), bits)
    found = hashed.groupBy("bucket").applyInArrow(save_words, "bucket long, size long, total long").collect()
    by_bucket = {row.bucket: row for row in found}
    words = SortedShards(folder, "words", bits, [by_bucket[b].size if b in by_bucket else 0 for b in range(1 << bits)])
    n_words, n_tokens = sum(r.size for r in found), sum(r.total for r in found)

    def runs_of(batches):
        for *_, hashes, bounds in _tokens(batches, 0):
            yield _joined(_runs_before(words.find(hashes)[0].astype(np.uint64), bounds, order))

    def save_runs(length: int) -> Callable:
        """Stores runs of one length, and deals what they say about shorter ones to the buckets of those."""

        def shorter(numbers: list[np.ndarray], seen: np.ndarray) -> list[dict]:
            keys, seen = _sum_by_key(_joined(numbers), seen)
            home = _buckets(_hashes(keys), bits) if length > 2 else (keys[0] & np.uint64((1 << bits) - 1)).astype(np.int64)
            return _packed(home, keys, seen)

        def reduce(table: pa.Table) -> pa.Table:
            bucket = table["bucket"][0].as_py()
            if bucket < 0:
                return table
            width = 1 if length == order else 5
            keys, counts = _sum_by_key(*_unpacked(table, width))
            counts = counts.reshape(-1, width)
            numbers, times = _words(keys), counts[:, 0]
            whole = numbers[0] != NOTHING
            Runs.save(folder, length, bits, bucket, _hashes(keys)[whole], counts[whole])
            rows = [{"bucket": -1, "about": [length, bucket, int(whole.sum()), *_often(times[whole])]}]
            # Nothing comes before the start of a text, so runs from there keep their plain count.
            seen = np.zeros((len(times), 5), dtype=np.uint32)
            seen[:, 0] = np.where(whole, 1, times)
            rows += shorter(numbers[1:], seen)
            seen = np.zeros((int(whole.sum()), 5), dtype=np.uint32)
            seen[:, 1] = times[whole]
            seen[np.arange(len(seen)), np.minimum(times[whole], 3) + 1] = 1
            rows += shorter([n[whole] for n in numbers[:-1]], seen)
            return pa.Table.from_pylist(rows, schema=PACKED)

        return reduce

    def save_around(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        if bucket < 0:
            return table.select(["about"])
        total = np.zeros((words.sizes[bucket], 5), dtype=np.int64)
        for row in range(len(table)):
            (numbers,), seen = _unpacked(table.slice(row, 1), 5)
            total[(numbers >> np.uint64(bits)).astype(np.int64)] += seen
        save_array(f"{folder}/around-{bucket}", total.astype(np.float32))
        return pa.table({"about": [[1, bucket, len(total), *_often(total[:, 0])]]})

    counted = _count(texts, runs_of, bits)
    for length in range(order, 1, -1):
        counted = counted.groupBy("bucket").applyInArrow(save_runs(length), PACKED_DDL)
    about = [row.about for row in counted.groupBy("bucket").applyInArrow(save_around, "about array<long>").collect()]
    sizes = {(length, bucket): size for length, bucket, size, *_ in about}
    often = [np.sum([[0] * 5, *(a[3:] for a in about if a[0] == length)], axis=0).tolist() for length in range(1, order + 1)]
    runs = [
        Runs(folder, length, bits, [sizes.get((length, b), 0) for b in range(1 << bits)], 1 if length == order else 5)
        for length in range(2, order + 1)
    ]
    return Model(
        words, runs, [Discounts.estimate(*o[:4]) for o in often], n_tokens, n_words, sum(often[1]), (often[0][0], often[0][1], sum(often[0][2:]))
    )


def token_scores(model: Model, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's probability after those before it, and its count in training."""
    numbers, counts = model.words.find(hashes)
    known = numbers >= 0
    seen = np.zeros((len(numbers), 5))
    distinct, where = np.unique(numbers[known], return_inverse=True)
    seen[known] = model.statistics(distinct)[where]
    # Lowest order: how many different words a word follows, mixed with an even share for all words and one unknown.
    off = model.discounts[0]
    spare = sum(d * n for d, n in zip((off.one, off.two, off.more), model.n_followed))
    pairs = max(model.n_pairs, 1)
    scores = (seen[:, 0] - off.of(seen[:, 0])) / pairs + (spare / pairs if model.n_pairs else 1.0) / (model.n_words + 1)
    before = np.roll(np.arange(len(numbers)), 1)
    before[bounds[:-1]] = bounds[1:] - 1
    columns = _runs_before(np.where(known, numbers, int(NOTHING)).astype(np.uint64), bounds, len(model.runs) + 1)
    for length, (runs, off) in enumerate(zip(model.runs, model.discounts[1:]), 2):
        context = seen[before]
        numbers = columns[-length:]
        whole = np.logical_and.reduce([n != NOTHING for n in numbers])
        seen = np.zeros((len(whole), runs.width))
        seen[whole] = runs.find(_hashes(_joined([n[whole] for n in numbers])))
        left = context[:, 2:] @ np.array([off.one, off.two, off.more])
        mixed = (seen[:, 0] - off.of(seen[:, 0]) + left * scores) / np.maximum(context[:, 1], 1)
        scores = np.where(context[:, 1] > 0, mixed, scores)
    return scores, counts


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """Scores every row of ``docs`` (doc_id, text) over its whole text.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (log10 probability by
    add-half word counts alone) and ``score`` (log10 probability by the model).
    A null text is an end token alone.
    """

    def score(batches):
        base = model.n_tokens + 0.5 * (model.n_words + 1)
        for batch, first, hashes, bounds in _tokens(batches, 1):
            scores, counts = token_scores(model, hashes, bounds)
            sums = lambda values: np.add.reduceat(values, bounds[:-1])
            ids = batch.column(0).slice(first, len(bounds) - 1)
            n = np.diff(bounds)
            columns = [n, sums((counts > 0).astype(np.int64)), np.full(len(n), model.n_tokens), sums(np.log10((counts + 0.5) / base)), sums(np.log10(scores))]
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
