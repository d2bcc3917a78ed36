"""Render a dialogue once from each participant's view, as training text for that speaker.

The speaker's own messages become the assistant's, all others are users with their names, and the
spans of the assistant's words are listed for the loss mask. Native Spark expressions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from harmonia.llm.tables import stored, with_positions

SYSTEM = "system"
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def rotate(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role",
           text: str = "text", messages_per_part: int = 256) -> DataFrame:
    """(conversation, speaker, part, n_messages, text, trained): one row per speaker and part.

    ``trained`` lists (start, length) in characters of ``text`` of the speaker's own words, and the
    closing mark that ends them. A part holds up to ``messages_per_part`` messages in turn order, so
    a very long dialogue gives several rows; most give part 0 alone. Messages without a turn come
    last; equal turns are ordered by speaker and text; repeated rows are kept. System messages, and
    those without a speaker, are shown in every view as they are and have no view of their own. A
    NULL text is empty. Control marks inside texts are broken up with a space.
    """
    said = F.replace(F.replace(F.coalesce(F.col(text), F.lit("")), F.lit(OPEN), F.lit("<| im_start|>")), F.lit(CLOSE), F.lit("<| im_end|>"))
    rows = stored(turns.select(F.col(conversation).alias("conv"), F.col(turn).alias("turn"), F.col(speaker).alias("who"), said.alias("said")), "turns")
    block = F.struct(F.col("turn").isNull().alias("late"), F.floor(F.col("turn") / 1024).alias("block"))
    order = [F.col("turn"), F.col("who"), F.xxhash64("said")]
    placed = with_positions(rows.withColumn("conv", F.struct("conv")), ["conv"], block, order, "at")
    speakers = (rows.where((F.col("who") != SYSTEM) & F.col("who").isNotNull())
                .select(F.struct("conv").alias("conv"), F.col("who").alias("speaker")).distinct())
    own = F.coalesce(F.col("who") == F.col("speaker"), F.lit(False))
    header = (F.when(own, "assistant").when(F.coalesce(F.col("who"), F.lit(SYSTEM)) == SYSTEM, SYSTEM)
              .otherwise(F.concat(F.lit("user name="), F.regexp_replace("who", r"\s+", "_"))))
    views = placed.join(speakers, "conv").select(
        "conv", "speaker", F.floor(F.col("at") / messages_per_part).alias("part"), "at", own.alias("own"),
        F.concat(F.lit(OPEN), header, F.lit("\n")).alias("head"), F.concat("said", F.lit(CLOSE)).alias("body"))
    before = Window.partitionBy("conv", "speaker", "part").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    shown = F.concat("head", "body", F.lit("\n"))
    start = F.coalesce(F.sum(F.length(shown)).over(before), F.lit(0)) + F.length("head")
    messages = views.select("conv", "speaker", "part", "at", "own", start.alias("start"), F.length("body").alias("length"), shown.alias("shown"))
    grouped = messages.groupBy("conv", "speaker", "part").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.sort_array(F.collect_list(F.struct("at", "shown")))["shown"].alias("shown"),
        F.sort_array(F.collect_list(F.when(F.col("own"), F.struct(F.col("start").cast("long").alias("start"),
                                                                  F.col("length").cast("long").alias("length"))))).alias("trained"))
    return grouped.select(F.col("conv.conv").alias(conversation), "speaker", "part", "n_messages",
                          F.array_join("shown", "").alias("text"), "trained")
