"""Turns dialogues into training texts, one for each participant's point of view.

In a participant's text its own turns are the assistant's, and everyone else
speaks as a named user.  Only the assistant's turns are to be learned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"
UNNAMED = "unknown"
# Longer dialogues are cut after every so many turn numbers.
TURNS_PER_TEXT = 256


def _message(turn: Column, speaker: Column) -> Column:
    """A turn's heading, its text with the end mark, and whether it is to be learned."""
    own = turn["role"] == speaker
    heading = F.when(turn["role"] == SYSTEM, SYSTEM).when(own, "assistant").otherwise(F.concat(F.lit("user name="), turn["role"]))
    return F.struct(
        F.concat(F.lit(BEGIN), heading, F.lit("\n")).alias("heading"),
        F.concat(turn["text"], F.lit(END + "\n")).alias("body"),
        own.alias("learned"),
    )


def _learned_spans(messages: Column) -> Column:
    """Begin and end, in characters of the joined messages, of each body to learn."""
    none = F.array().cast("array<struct<begin:int,end:int>>")

    def add(state: Column, message: Column) -> Column:
        begin = state["at"] + F.length(message["heading"])
        end = begin + F.length(message["body"])
        span = F.array(F.struct(begin.alias("begin"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(message["learned"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.aggregate(messages, start, add, lambda state: state["spans"])


def _system_turns_before(parts: DataFrame) -> DataFrame:
    """(conv_id, part, carried): the system turns in force where each part of a dialogue begins."""
    system = F.filter("turns", lambda turn: turn["role"] == SYSTEM)
    latest = F.filter("system", lambda turn: turn["turn"] == F.element_at("system", -1)["turn"])
    begins = F.exists("system", lambda turn: turn["turn"] == F.col("first"))
    found = parts.select("conv_id", "part", system.alias("system"), F.col("turns")[0]["turn"].alias("first"))
    found = found.select("conv_id", "part", begins.alias("begins"), F.when(F.size("system") > 0, latest).alias("latest"), F.slice("system", 1, 0).alias("none"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.last("latest", ignorenulls=True).over(earlier), F.col("none"))
    return found.select("conv_id", "part", F.when(F.col("begins"), F.col("none")).otherwise(carried).alias("carried"))


def points_of_view(turns: DataFrame, turns_per_text: int = TURNS_PER_TEXT) -> DataFrame:
    """A training text per dialogue and participant from ``turns`` (conv_id, turn, role, text).

    Returns ``conv_id``, ``part`` (0 for the first ``turns_per_text`` turn
    numbers, and so on), ``speaker`` (whose view it is), ``n_turns``, ``text``
    and ``learned``: the spans of characters to compute the loss on.  Turns of
    the role ``system`` are context for all and nobody's view.  Every part has
    a view for each participant of the whole dialogue, and begins with the last
    system turn before it unless it has one there itself; ``n_turns`` leaves
    that repeated turn out.

    Turns with the same number are ordered by role and text; repeated rows
    count once.  A null role is called ``unknown``, a null text is empty.  A row
    without conv_id or turn number has no place in a dialogue and is a text
    of its own, with a null ``part``.  ``<|`` within a text becomes ``<\\\\|``, so
    that no text can pass for a mark.
    """
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.regexp_replace(F.col("role").cast("string"), r"[\r\n]+", " "), F.lit(UNNAMED)).alias("role"),
        F.replace(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit("<|"), F.lit("<\\|")).alias("text"),
    )
    lost = F.col("conv_id").isNull() | F.col("turn").isNull()
    parts = rows.withColumn("part", F.when(~lost, F.floor(F.col("turn") / turns_per_text))).withColumn(
        "alone", F.when(lost, F.xxhash64("turn", "role", "text"))
    )
    dialogues = parts.groupBy("conv_id", "part", "alone").agg(F.sort_array(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))
    speakers = F.array_distinct(F.filter(F.col("turns.role"), lambda role: role != SYSTEM))
    single = dialogues.where("part is null").select("conv_id", "part", "turns", F.slice("turns", 1, 0).alias("carried"), F.explode(speakers).alias("speaker"))
    placed = dialogues.where("part is not null")
    everyone = parts.where((F.col("role") != SYSTEM) & ~lost).select("conv_id", F.col("role").alias("speaker")).distinct()
    views = placed.join(_system_turns_before(placed), ["conv_id", "part"]).join(everyone, "conv_id")
    views = views.select("conv_id", "part", "turns", "carried", "speaker").unionByName(single)
    messages = F.transform(F.concat("carried", "turns"), lambda turn: _message(turn, F.col("speaker")))
    joined = F.array_join(F.transform("messages", lambda m: F.concat(m["heading"], m["body"])), "")
    return views.withColumn("messages", messages).select(
        "conv_id", "part", "speaker", F.size("turns").alias("n_turns"), joined.alias("text"), _learned_spans(F.col("messages")).alias("learned")
    )
