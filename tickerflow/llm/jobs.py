"""Corpus jobs: each takes a session and a data folder and returns its whole result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.archive import look_up, read_records, write_archive
from tickerflow.llm.benchmark_leaks import leaked_items
from tickerflow.llm.dialogues import points_of_view
from tickerflow.llm.language import learn_profiles, predict_language
from tickerflow.llm.language_model import score_texts, train
from tickerflow.llm.main_text import extract_main_text
from tickerflow.llm.mixing import training_stream
from tickerflow.llm.near_copies import near_copy_groups
from tickerflow.llm.quality import judge_quality
from tickerflow.llm.repeats import without_repeats
from tickerflow.llm.token_counts import read_vocabulary, token_counts
from tickerflow.sources.tables import load_table


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other, as groups named by their smallest id."""
    return near_copy_groups(load_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, and whether base limits and learned rules keep it."""
    return judge_quality(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones, with a digest of what is left."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    cut = without_repeats(docs)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items occur in which documents, and with how many edits."""
    return leaked_items(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))


def _held_out(parts: int) -> Column:
    """True for the documents that models are tested on, one in ``parts`` by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 1, F.lit(False))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = load_table(spark, data_dir, "documents")
    profiles = learn_profiles(docs.where(~_held_out(3)))
    found = predict_language(docs, profiles)
    return found.select("doc_id", _held_out(3).alias("held_out"), "lang_pred", "score")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order to train on all documents in, with small sources repeated up to four times."""
    return training_stream(load_table(spark, data_dir, "documents"))


def dialogue_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as a training text from each participant's point of view."""
    return points_of_view(load_table(spark, data_dir, "conversations"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under a language model learned from four fifths of them."""
    docs = load_table(spark, data_dir, "documents")
    scored = score_texts(docs, train(docs.where(~_held_out(5))))
    return scored.select("doc_id", _held_out(5).alias("held_out"), *scored.columns[1:])


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages as WARC files, looks every URL up in the index and reads the records back."""
    pages = load_table(spark, data_dir, "pages")
    archive = write_archive(pages)
    records = read_records(archive, look_up(archive, pages))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens every document has under the byte-level vocabulary in TOKENIZER_DIR."""
    return token_counts(load_table(spark, data_dir, "documents"), read_vocabulary())


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page, without menus, adverts and other page furniture."""
    return extract_main_text(load_table(spark, data_dir, "pages"))
