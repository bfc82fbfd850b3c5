"""Language identification by rank-order profiles.

A language's profile ranks its most frequent character n-grams.  A document's
own most frequent n-grams are ranked the same way, and the language whose
profile they are least out of place in is the answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.llm.words import SLICE_BYTES

MAX_GRAM = 3
PROFILE_GRAMS = 400
UNKNOWN = "und"
# Stands for everything between words.
EDGE = 1


def _letter(point: int) -> int:
    """The lower-case code of a code point; ``EDGE`` for anything but a letter."""
    char = chr(point)
    if not char.isalpha():
        return EDGE
    lower = char.lower()
    return ord(lower) if len(lower) == 1 else point


def _letters() -> np.ndarray:
    """The code of every code point of the first plane."""
    return np.fromiter(map(_letter, range(1 << 16)), dtype=np.uint32, count=1 << 16)


_CODES: np.ndarray | None = None


def _letter_codes(text: str) -> np.ndarray:
    """One code per letter, with ``EDGE`` for each run of other characters and at both ends."""
    global _CODES
    if _CODES is None:
        _CODES = _letters()
    points = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)
    codes = _CODES[np.minimum(points, 0xFFFF)]
    beyond = np.flatnonzero(points >= 1 << 16)
    if len(beyond):
        distinct, where = np.unique(points[beyond], return_inverse=True)
        codes[beyond] = np.array([_letter(point) for point in distinct.tolist()], dtype=np.uint32)[where]
    codes = np.concatenate([[EDGE], codes, [EDGE]]).astype(np.uint64)
    keep = np.ones(len(codes), dtype=bool)
    keep[1:] = (codes[1:] != EDGE) | (codes[:-1] != EDGE)
    return codes[keep]


def gram_counts(text: str, max_gram: int = MAX_GRAM) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of 1 to ``max_gram`` letters (at most 3) as 63-bit codes, and their counts.

    A word's edges count as characters, except alone.
    """
    codes = _letter_codes(text)
    found = []
    for size in range(1, max_gram + 1):
        n = len(codes) - size + 1
        if n <= 0:
            break
        grams = np.zeros(n, dtype=np.uint64)
        for k in range(size):
            grams = (grams << np.uint64(21)) | codes[k : k + n]
        # No gram reaches over a word's edge, and none is just an edge.
        inside = np.ones(n, dtype=bool)
        for k in range(1, size - 1) if size > 1 else [0]:
            inside &= codes[k : k + n] != EDGE
        found.append(grams[inside])
    grams = np.sort(np.concatenate(found))
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])) if len(grams) else np.zeros(0, int)
    return grams[first], np.diff(np.append(first, len(grams)))


def _ranked(grams: np.ndarray, counts: np.ndarray, most: int) -> np.ndarray:
    """The most frequent n-grams first; ties by code."""
    return grams[np.lexsort((grams, -counts))[:most]]


def learn_profiles(docs: DataFrame, max_gram: int = MAX_GRAM, profile_grams: int = PROFILE_GRAMS) -> dict[str, list[int]]:
    """Ranks the n-grams of every language in ``docs`` (text, lang) over all its texts.

    Tasks add up n-grams before the shuffle; only the profiles reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

        def added(parts):
            grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
            return grams, np.bincount(where, np.concatenate([c for _, c in parts])).astype(np.int64)

        size = 0
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                grams, counts = gram_counts(text.as_py(), max_gram)
                held.setdefault(lang, []).append((grams, counts))
                size += len(grams)
                if size > SLICE_BYTES:
                    held = {name: [added(parts)] for name, parts in held.items()}
                    size = 0
        for name, parts in held.items():
            grams, counts = added(parts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(grams)), pa.array(grams.astype(np.int64)), pa.array(counts)], ["lang", "gram", "n"]
            )

    counted = docs.select("text", "lang").dropna().mapInArrow(count, "lang string, gram long, n long")
    totals = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = totals.withColumn("place", place).where(F.col("place") <= profile_grams).collect()
    profiles: dict[str, list[int]] = {}
    for row in sorted(top, key=lambda r: (r.lang, r.place)):
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


class Judge:
    """Compares texts with every profile."""

    def __init__(self, profiles: dict[str, list[int]], max_gram: int, profile_grams: int):
        self.max_gram, self.profile_grams = max_gram, profile_grams
        self.names = sorted(profiles)
        self.sides = []
        for name in self.names:
            grams = np.array(profiles[name], dtype=np.uint64)
            order = np.argsort(grams)
            self.sides.append((grams[order], order))

    def language(self, text: str | None) -> tuple[str, float]:
        """The nearest language, and 1 minus its distance as a share of the largest possible."""
        grams, counts = gram_counts(text or "", self.max_gram)
        if not len(grams) or not self.names:
            return UNKNOWN, 0.0
        own = _ranked(grams, counts, self.profile_grams)
        distances = []
        for ordered, ranks in self.sides:
            at = np.minimum(np.searchsorted(ordered, own), len(ordered) - 1)
            apart = np.abs(ranks[at] - np.arange(len(own)))
            distances.append(int(np.where(ordered[at] == own, apart, self.profile_grams).sum()))
        best = int(np.argmin(distances))
        return self.names[best], 1 - distances[best] / (self.profile_grams * len(own))


def predict_language(
    docs: DataFrame, profiles: dict[str, list[int]], max_gram: int = MAX_GRAM, profile_grams: int = PROFILE_GRAMS
) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs`` (doc_id, text), from its whole text.

    ``score`` runs from 0 (nothing in common with the profile) to 1.  A text
    that is null or has no letter is ``und`` with score 0, as is every text if
    there are no profiles.  Equal distances go to the first language by name.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = Judge(profiles, max_gram, profile_grams)
        for batch in batches:
            found = [judge.language(text.as_py()) for text in batch.column(1)]
            names, scores = pa.array([n for n, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), names, scores], ["doc_id", "lang_pred", "score"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(predict, "doc_id long, lang_pred string, score double")
