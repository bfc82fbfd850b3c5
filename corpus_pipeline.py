"""From raw documents to a training stream: five stages, each written before the next reads it.

Every stage takes (spark, docs, data folder) and returns a DataFrame.  All but
the last return the columns of ``docs``.  Documents without an id pass through
all stages: they are judged, cut and mixed like others, but belong to no group of copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.benchmark_leaks import PIECE_CHARS, leaked_items
from tickerflow.llm.mixing import training_stream
from tickerflow.llm.near_copies import near_copy_groups
from tickerflow.llm.quality import judge_quality
from tickerflow.llm.repeats import without_repeats
from tickerflow.llm.tables import small_side, written
from tickerflow.sources.tables import load_table


# Stands for replacement characters that a text had before it was cut; no text may contain it.
_NONCHARACTER = "\ufdd0"


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject, with all rows of their id."""
    verdicts = judge_quality(docs, load_table(spark, data_dir, "labels"))
    return docs.join(small_side(verdicts.where("not kept").select("doc_id"), "rejected"), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies.

    Of several rows with one id the first stays, ordered by all columns.
    """
    copies = near_copy_groups(docs).where("component_id <> doc_id").select("doc_id")
    kept = docs.join(small_side(copies, "copies"), "doc_id", "left_anti").select(docs.columns)
    ids = docs.where("doc_id is not null").groupBy("doc_id").count()
    repeated = small_side(ids.where("count > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return kept
    first = kept.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct(*docs.columns)).alias("row"))
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(first.select("row.*"))


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes passages out of texts that a document with a smaller id has too.

    A character that a cut went through is dropped whole; replacement characters
    that the text had before stay.  A null text becomes an empty one.
    """
    cut = without_repeats(docs)
    replaced = F.replace(F.col("kept").cast("string"), F.lit("\ufffd"), F.lit(_NONCHARACTER))
    whole = F.replace(F.replace(F.make_valid_utf8(replaced), F.lit("\ufffd"), F.lit("")), F.lit(_NONCHARACTER), F.lit("\ufffd"))
    text = F.when(F.col("n_removed") == 0, F.col("kept").cast("string")).otherwise(whole)
    kept = cut.select("doc_id", text.alias("text"), "rest.*")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns) if "n_chars" in docs.columns else kept.select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item, with all rows of their id.

    Items shorter than a piece of the search drop nothing, as clean texts hold them by chance.
    """
    items = load_table(spark, data_dir, "benchmark").where(F.length(F.trim("text")) >= PIECE_CHARS)
    leaks = leaked_items(docs, items).select("doc_id").distinct()
    return docs.join(small_side(leaks, "leaking"), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training stream: each use of a document with its text, block and place.

    Every row of ``docs`` with a word counts once, whatever its id.
    """
    rows = written(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", "text"), "rows")
    stream = training_stream(rows.select(F.col("row").alias("doc_id"), "source", "text")).withColumnRenamed("doc_id", "row")
    return rows.select("row", "doc_id", "text").join(stream, "row").drop("row")


STAGES = [
    ("quality_rules", keep_good),
    ("near_copies", keep_one_of_each_group),
    ("repeated_passages", cut_repeats),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs all stages over the documents in ``data_dir``."""
    docs = load_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
