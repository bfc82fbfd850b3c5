"""Quality filter: text statistics, base limits and an ordered list of learned rules.

The statistics come from one pass over the whole texts.  Sequential covering
then learns rules such as "symbol_share >= 0.12 and upper_share >= 0.3" from
labelled documents: a rule grows condition by condition on one part of the
labels, loses conditions that do not hold up on the other part, and takes the
documents it rejects out of the search for the next rule.  The list becomes one
Spark ``when`` expression, so rejecting documents needs no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.tables import written
from tickerflow.llm.words import IS_BLANK, RangeHash, Words, mix, text_slices, windows

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# Labelled documents that rules are learned from at most, taken in hash order.
MAX_LABELLED = 50_000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks"]
FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "upper_share": ("n_upper", "word_chars"),
    "mark_share": ("n_marks", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
}

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_IS_UPPER = np.isin(np.arange(256), range(ord("A"), ord("Z") + 1))
_IS_MARK = np.isin(np.arange(256), list(b"!?"))
_IS_WORD_CHAR = ~IS_BLANK & ((np.arange(256) & 0xC0) != 0x80)


def _totals(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``flags`` between neighbouring ``bounds``."""
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return np.diff(sums[bounds])


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Flags the keys that occur more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    return np.isin(keys, twice) if len(twice) else np.zeros(len(keys), dtype=bool)


def _line_counts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Per text: lines with a word, and how many of them equal an earlier line."""
    data, offsets = words.data, words.offsets
    breaks = np.flatnonzero(data == ord("\n"))
    starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))
    ends = ends - (data[ends - 1] == ord("\n"))
    solid = np.concatenate([[0], np.cumsum(~IS_BLANK[data], dtype=np.int64)])
    full = solid[ends] > solid[starts]
    starts, ends = starts[full], ends[full]
    text = np.searchsorted(offsets, starts, side="right") - 1
    keys = mix(RangeHash(data).of(starts, ends) + text.astype(np.uint64))
    later = np.ones(len(keys), dtype=bool)
    later[np.unique(keys, return_index=True)[1]] = False
    n = len(offsets) - 1
    return np.bincount(text, minlength=n), np.bincount(text[later], minlength=n)


def _repeat_words(words: Words, size: int) -> np.ndarray:
    """Per text: words inside a run of ``size`` words that the text holds twice or more."""
    runs = windows(words.hashes(), size)
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    inside = text[: len(runs)] == text[size - 1 :] if len(runs) else np.zeros(0, dtype=bool)
    first = np.flatnonzero(inside)
    first = first[_repeated(mix(runs[first] + text[first].astype(np.uint64)))]
    steps = np.zeros(len(text) + 1, dtype=np.int64)
    np.add.at(steps, first, 1)
    np.add.at(steps, first + size, -1)
    return _totals(np.cumsum(steps[:-1]) > 0, words.bounds)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts named in ``COUNTS`` for every row of ``docs`` (doc_id, text)."""

    def measure(batches):
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                words = Words(data, offsets, lower=False)
                lines, dup_lines = _line_counts(words)
                counts = [
                    words.counts,
                    _totals(_IS_WORD_CHAR[data], offsets),
                    _totals(_IS_SYMBOL[data], offsets),
                    dup_lines,
                    _repeat_words(words, REPEAT_WORDS),
                    lines,
                    _totals(_IS_UPPER[data], offsets),
                    _totals(_IS_MARK[data], offsets),
                ]
                ids = batch.column(0).slice(first, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, pa.int64()) for c in counts)], ["doc_id", *COUNTS])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(measure, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))


def _with_features(stats: DataFrame) -> DataFrame:
    return stats.withColumns({k: F.col(a) / F.greatest(F.col(b), F.lit(1)) for k, (a, b) in FEATURES.items()})


@dataclass(frozen=True)
class Condition:
    """``feature`` at least (or at most) ``limit``."""

    feature: str
    at_least: bool
    limit: float

    def holds(self, table: pd.DataFrame) -> np.ndarray:
        values = table[self.feature].to_numpy()
        return values >= self.limit if self.at_least else values <= self.limit

    def column(self) -> Column:
        return F.col(self.feature) >= self.limit if self.at_least else F.col(self.feature) <= self.limit


Rule = tuple[Condition, ...]


def _covers(rule: Rule, table: pd.DataFrame) -> np.ndarray:
    covered = np.ones(len(table), dtype=bool)
    for condition in rule:
        covered &= condition.holds(table)
    return covered


def _grow(table: pd.DataFrame, bad: np.ndarray, steps: int, longest: int) -> Rule:
    """Adds the condition with the best gain in information about ``bad`` until none helps."""
    rule: Rule = ()
    while len(rule) < longest and bad.any() and not bad.all():
        before = np.log2(bad.mean())
        best, gain = None, 1e-9
        for feature in FEATURES:
            limits = np.unique(np.quantile(table[feature], np.linspace(0, 1, steps)))
            for limit in limits:
                for at_least in (True, False):
                    condition = Condition(feature, at_least, float(limit))
                    covered = condition.holds(table)
                    hits = int((covered & bad).sum())
                    if hits and hits * (np.log2(hits / covered.sum()) - before) > gain:
                        best, gain = condition, hits * (np.log2(hits / covered.sum()) - before)
        if best is None:
            break
        covered = best.holds(table)
        rule, table, bad = (*rule, best), table[covered], bad[covered]
    return rule


def learn_rules(
    labelled: pd.DataFrame,
    min_precision: float = 0.95,
    min_covered: int = 3,
    steps: int = 64,
    longest: int = 4,
) -> list[Rule]:
    """An ordered list of rules that reject rows of ``labelled`` (features and ``bad``).

    A rule is kept only if at least ``min_precision`` of the rows it covers in
    the pruning part and overall are bad, so good documents are left alone.
    """
    labelled = labelled.reset_index(drop=True)
    rules: list[Rule] = []
    while True:
        bad = labelled["bad"].to_numpy(dtype=bool)
        prune = np.arange(len(labelled)) % 3 == 0
        rule = _grow(labelled[~prune], bad[~prune], steps, longest)

        def worth(candidate: Rule) -> float:
            covered = _covers(candidate, labelled[prune])
            hits = (covered & bad[prune]).sum()
            return (2 * hits - covered.sum()) / max(1, covered.sum())

        rule = max((rule[:n] for n in range(len(rule), 0, -1)), key=worth, default=())
        covered = _covers(rule, labelled)
        precision = (covered & bad).sum() / max(1, covered.sum())
        if not rule or worth(rule) < 2 * min_precision - 1 or precision < min_precision or covered.sum() < min_covered:
            return rules
        rules.append(rule)
        labelled = labelled[~covered].reset_index(drop=True)


def kept_by(rules: list[Rule]) -> Column:
    """The list as one expression: false for the first rule that holds, true if none does."""
    verdict = None
    for rule in rules:
        holds = F.lit(True)
        for condition in rule:
            holds = holds & condition.column()
        verdict = F.when(holds, False) if verdict is None else verdict.when(holds, False)
    return F.lit(True) if verdict is None else verdict.otherwise(True)


def _first_by_hash(labelled: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows of ``labelled`` in the order of their ids' hashes.

    Hashes are spread evenly, so most rows beyond ``n`` are left out before
    sorting and a task sends on its share only, however large the table.
    """
    order = F.xxhash64("doc_id")
    rows = labelled.count()
    if rows > 2 * n:
        near = labelled.where(order < int(-(2**63) + 2**64 * (2 * n / rows)))
        labelled = near if near.count() >= n else labelled
    return labelled.orderBy(order, "doc_id", "quality").limit(n)


def judge_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Text statistics and the verdict for every row of ``docs`` (doc_id, text).

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; rows with a null
    are skipped).  Returns ``doc_id``, the counts in ``COUNTS``, the shares in
    ``FEATURES`` and

    - ``base_failed``: fewer than 20 words, or over 30 % of the words in
      repeated runs of eight words
    - ``kept``: false if ``base_failed`` or a learned rule holds

    A null text counts as one without words.  Repeated rows are judged alike
    and all returned.  Without usable labels only the base limits apply.
    """
    stats = _with_features(written(text_statistics(docs), "statistics"))
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT
    )
    stats = stats.withColumn("base_failed", base_failed)
    usable = labels.select(F.col("doc_id").cast("long").alias("doc_id"), "quality").dropna().distinct()
    labelled = stats.where("not base_failed").join(usable, "doc_id").select("doc_id", "quality", *FEATURES)
    sample = (
        _first_by_hash(written(labelled, "labelled"), max_labelled)
        .select(*FEATURES, (F.col("quality") == 0).alias("bad"))
        .toPandas()
    )
    return stats.withColumn("kept", ~F.col("base_failed") & kept_by(learn_rules(sample)))
