"""Mixing sources to target weights, with DataFrame operations only.

A source's share of all tokens, raised to an exponent between 0 and 1, is its
weight: 1 keeps the corpus as it is, 0 gives every source the same weight.  The
exponent is found by bisection, so that no source repeats more often than
allowed, or so that the weights reach a wanted entropy.  The training stream
then runs through each source in freshly shuffled passes, and is cut into
blocks that each hold the sources in exactly these weights.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.llm.tables import small_side, written

BLOCK_TOKENS = 1_000_000
MAX_PASSES = 4.0
# Documents among which positions are counted in one group; larger sources have several.
SLICE_DOCUMENTS = 10_000
BISECTIONS = 20


def _measures(totals: DataFrame, exponent: float, budget: float | None) -> tuple[float, float, float]:
    """Sum of the raised token counts, entropy of the weights in nats, and the most passes over a source."""
    raised = F.exp(F.log("tokens") * exponent)
    logs = F.sum(raised * F.log("tokens") * exponent)
    total, logs, least, most = totals.agg(F.sum(raised), logs, F.min("tokens"), F.max("tokens")).first()
    budget = budget or total * most ** (1 - exponent)
    return total, math.log(total) - logs / total, budget / total * least ** (exponent - 1)


def weigh_sources(
    totals: DataFrame, max_passes: float = MAX_PASSES, entropy: float | None = None, budget: float | None = None
) -> DataFrame:
    """Adds ``weight`` and ``passes`` to ``totals`` (source, tokens).

    The exponent is the smallest that keeps every source within ``max_passes``
    or, with ``entropy`` (in nats), the one whose weights have that entropy.
    ``budget`` is the length of the stream in tokens; without it the stream is
    just long enough to hold every document once.  Targets out of reach give
    the nearest exponent from 0 to 1.
    """
    if totals.isEmpty():
        return totals.withColumns({"weight": F.lit(0.0), "passes": F.lit(0.0)})
    low, high = 0.0, 1.0

    def too_even(exponent: float) -> bool:
        _, reached, passes = _measures(totals, exponent, budget)
        return reached > entropy if entropy is not None else passes > max_passes

    if not too_even(low):
        high = low
    for _ in range(BISECTIONS if high > low else 0):
        middle = (low + high) / 2
        low, high = (middle, high) if too_even(middle) else (low, middle)
    total, _, _ = _measures(totals, high, budget)
    most = totals.agg(F.max("tokens")).first()[0]
    length = budget or total * most ** (1 - high)
    weight = F.exp(F.log("tokens") * high) / total
    return totals.withColumn("weight", weight).withColumn("passes", F.col("weight") * length / F.col("tokens"))


def _fraction(*values: Column | str) -> Column:
    """A random-looking number from 0 up to 1."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / F.lit(float(1 << 53))


def training_stream(
    docs: DataFrame,
    max_passes: float = MAX_PASSES,
    entropy: float | None = None,
    budget: float | None = None,
    block_tokens: int = BLOCK_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """The order in which to train on ``docs`` (doc_id, text, source), a row per use of a document.

    Returns ``doc_id``, ``source``, ``n_tokens`` (words), ``pass`` (0 for the
    first use), ``block`` and ``place``; sorted by block and place, every block
    holds about ``block_tokens`` tokens with the sources in their weights (see
    ``weigh_sources``), in random order.  Each pass over a source is a new
    permutation; the last one ends where the source's budget does.

    Rows with a null source form a source of their own.  Documents without a
    word add no token and are left out.  Repeated rows count as documents.
    """
    words = F.regexp_count(F.col("text").cast("string"), F.lit(r"[^\x20\x09-\x0D]+"))
    columns = [F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source")]
    sized = written(docs.select(*columns, words.cast("long").alias("n_tokens")).where("n_tokens > 0"), "sized")
    totals = written(sized.groupBy("source").agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("docs")), "sources")
    sources = small_side(weigh_sources(totals, max_passes, entropy, budget), "weights").alias("s")
    uses = (
        sized.alias("d")
        .join(sources, F.col("d.source").eqNullSafe(F.col("s.source")))
        .select("d.*", "tokens", "docs", "weight", "passes", F.explode(F.expr("sequence(0, greatest(0, int(ceil(passes - 1e-9)) - 1))")).alias("pass"))
        .withColumn("draw", _fraction(F.lit(seed), "pass", "doc_id"))
        .withColumn("slice", F.floor(F.col("draw") * F.ceil(F.col("docs") / SLICE_DOCUMENTS)))
    )
    # Tokens before a slice, then before the document within its slice: no window spans a source's documents.
    slices = uses.groupBy("source", "pass", "slice").agg(F.sum("n_tokens").alias("held"))
    before = Window.partitionBy("source", "pass").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = small_side(slices.withColumn("skipped", F.coalesce(F.sum("held").over(before), F.lit(0))), "slices").alias("t")
    within = Window.partitionBy("source", "pass", "slice").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = uses.withColumn("inner", F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).alias("u")
    same = F.col("u.source").eqNullSafe(F.col("t.source")) & (F.col("u.pass") == F.col("t.pass")) & (F.col("u.slice") == F.col("t.slice"))
    start = F.col("pass") * F.col("tokens") + F.col("skipped") + F.col("inner")
    return (
        placed.join(slices, same)
        .select("u.*", "skipped")
        .withColumn("start", start)
        .where(F.col("start") < F.col("passes") * F.col("tokens") - 1e-6)
        .withColumn("block", F.floor(F.col("start") / (F.col("weight") * block_tokens)))
        .select("doc_id", "source", "n_tokens", "pass", "block", _fraction(F.lit(seed + 1), "pass", "doc_id").alias("place"))
    )
