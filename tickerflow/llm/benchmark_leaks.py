"""Finds benchmark items inside documents, also when a few characters were edited.

With at most k edits and an item cut into k + 1 pieces, one piece survives
unchanged.  An Aho-Corasick automaton finds all pieces of all items in one pass
over a text; around each hit, Myers' bit-parallel algorithm computes how many
edits the whole item needs there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.session import new_work_dir

# One piece per so many characters, so an item of 160 characters may have 9 edits.
PIECE_CHARS = 16
# Characters of benchmark items that tasks hold at a time; a larger benchmark takes several passes.
BLOCK_CHARS = 4_000_000
# Thai, Lao, Burmese, Khmer, kana and Han are written without blanks between words.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def normalised(text: str | None) -> str:
    """Lower case, with one blank for each run of white space."""
    return " ".join((text or "").lower().split())


def pieces(item: str, piece_chars: int) -> list[tuple[int, str]]:
    """Cuts an item into as many (offset, piece) as hold ``piece_chars`` characters, of even length; a short one stays whole."""
    count = max(1, len(item) // piece_chars)
    ends = [len(item) * i // count for i in range(count + 1)]
    return [(a, item[a:b]) for a, b in zip(ends, ends[1:])]


def within_word(text: str, at: int) -> bool:
    """Whether the place before character ``at`` lies inside a word."""
    around = text[max(0, at - 1) : at + 1]
    return 0 < at < len(text) and around.isalnum() and not UNSPACED.search(around)


class Pattern:
    """An item, ready for approximate search."""

    def __init__(self, item: str):
        self.size = len(item)
        self.masks: dict[str, int] = {}
        for i, char in enumerate(item):
            self.masks[char] = self.masks.get(char, 0) | 1 << i

    def fewest_edits(self, text: str) -> int:
        """Edits that turn the item into the most similar substring of ``text``."""
        full, top = (1 << self.size) - 1, 1 << (self.size - 1)
        up, down, score = full, 0, self.size
        best = score
        for char in text:
            match = self.masks.get(char, 0)
            level = (((match & up) + up) ^ up) | match | down
            right_up, right_down = down | ~(level | up) & full, up & level
            if right_up & top:
                score += 1
            elif right_down & top:
                score -= 1
                best = min(best, score)
            right_up, right_down = right_up << 1 & full, right_down << 1 & full
            up, down = right_down | ~(match | down | right_up) & full, right_up & (match | down)
        return best


class Index:
    """The pieces of a block of items."""

    def __init__(self, items: list[tuple[int, str]], piece_chars: int):
        self.ids: dict[str, set[int]] = {}
        for item_id, item in items:
            self.ids.setdefault(item, set()).add(item_id)
        self.items = list(self.ids)
        self.patterns = [Pattern(item) for item in self.items]
        self.short = [len(item) < piece_chars for item in self.items]
        self.budgets = []
        found: dict[str, list[tuple[int, int]]] = {}
        for number, item in enumerate(self.items):
            parts = pieces(item, piece_chars)
            self.budgets.append(len(parts) - 1)
            for offset, piece in parts:
                found.setdefault(piece, []).append((number, offset + len(piece)))
        self.automaton = ahocorasick.Automaton()
        for piece, places in found.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def search(self, text: str) -> Iterator[tuple[int, int]]:
        """(item_id, edits) for every item in the normalised ``text``."""
        starts: dict[int, set[int]] = {}
        for end, places in self.automaton.iter(text):
            for number, offset in places:
                if self.short[number] and (within_word(text, end + 1 - offset) or within_word(text, end + 1)):
                    continue
                starts.setdefault(number, set()).add(end + 1 - offset)
        for number, found in starts.items():
            item, budget = self.items[number], self.budgets[number]
            best = 0 if item in text else budget + 1
            begin = None
            ordered = sorted(found) if best else []
            for start, following in zip(ordered, [*ordered[1:], None]):
                begin = start if begin is None else begin
                # Hits that lie within each other's reach are searched together.
                if following is None or following - start > len(item):
                    window = text[max(0, begin - budget) : start + len(item) + budget]
                    best = min(best, self.patterns[number].fewest_edits(window))
                    begin = None
            if best <= budget:
                for item_id in self.ids[item]:
                    yield item_id, best


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).toLocalIterator():
        item = normalised(row.text)
        if row.item_id is None or not item:
            continue
        block.append((row.item_id, item))
        size += len(item)
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def leaked_items(
    docs: DataFrame, benchmark: DataFrame, piece_chars: int = PIECE_CHARS, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """(doc_id, item_id, edits) for each item of ``benchmark`` (item_id, text) in each of ``docs`` (doc_id, text).

    Texts are compared in lower case and with single blanks.  An item of n
    characters may differ by ``n // piece_chars - 1`` edits; ``edits`` is the
    least number found.  Items under ``piece_chars`` characters must occur
    unchanged and as whole words; in scripts without blanks they may stand
    anywhere.  Rows without item_id, doc_id or text, and blank items, match
    nothing.  Repeated rows give repeated results.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).dropna()
    schema = "doc_id long, item_id long, edits long"
    folder = new_work_dir(spark, "leaks")
    spark.createDataFrame([], schema).write.parquet(folder)
    for block in _blocks(benchmark, block_chars):

        def search(batches, block=block):
            index = Index(block, piece_chars)
            for batch in batches:
                found = [
                    (doc_id, item_id, edits)
                    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                    for item_id, edits in index.search(normalised(text.as_py()))
                ]
                columns = zip(*found) if found else ([], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "edits"])

        texts.mapInArrow(search, schema).write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder)
