"""Render conversations once from the perspective of every participant.

In each rendering one speaker is the assistant and the others are named users,
so a dialogue of three people gives three training examples. The mask marks what
the model is trained to say: the assistant's words and the mark that ends them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billmesh.operators.ranking import global_row_number
from billmesh.storage import checkpoint_root

START, END = "<|im_start|>", "<|im_end|>"
#: The role that instructs and never takes the assistant's place.
SYSTEM = "system"
#: Turns whose lengths are summed together.
_BLOCK_TURNS = 10_000


def _plain(text: Column) -> Column:
    """``text`` with the marks of the format broken up, so that no turn can forge another."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|im_"), F.lit("<| im_"))


def rotate_perspectives(
    turns: DataFrame, segment_turns: int | None = None, segment_chars: int | None = None
) -> DataFrame:
    """(conv_id, segment, speaker, text, masks): each conversation as told by each of its speakers.

    ``turns``: (conv_id, turn, role, text), where the role names the speaker. Turns
    follow in order of turn, role and text; repeated rows are repeated turns.
    ``masks`` holds (start, end) in code points, the end exclusive. A null role is
    the speaker ``unknown``, a null text an empty turn; a null conv_id is a
    conversation of its own.

    Every conversation is told whole, as segment 0, however long it is. A caller who
    wants shorter texts asks for them: with ``segment_chars`` a segment begins with
    the first turn past each multiple of so many characters, with ``segment_turns``
    after so many turns. Every segment then begins with the system turn that opens
    the conversation, and is told by those who speak in it; segments in which only
    the system speaks give nothing.
    """
    checkpoint_root(turns.sparkSession)
    turns = turns.select(
        F.col("conv_id").cast("string").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.regexp_replace(_plain(F.col("role")), r"\s+", "_"), F.lit("")).alias("role"),
        _plain(F.col("text")).alias("text"),
    ).withColumn("role", F.when(F.col("role") == "", "unknown").otherwise(F.col("role")))
    order = [F.col(c) for c in ("conv_id", "turn", "role", "text")]

    def head(role: Column) -> Column:
        return F.concat(F.lit(START), role, F.lit("\n"))

    def heard(role: Column) -> Column:
        return head(F.when(role == SYSTEM, role).otherwise(F.concat(F.lit("user name="), role)))

    def said(text: Column) -> Column:
        return F.concat(text, F.lit(END))

    placed = (
        global_row_number(turns, order, "place")
        .withColumn("chars", (F.char_length(heard(F.col("role"))) + F.char_length(said(F.col("text"))) + 1).cast("long"))
        .withColumn("block", F.floor(F.col("place") / _BLOCK_TURNS))
    )
    # Lengths are summed by block first, so that no task needs all turns of a conversation.
    blocks = placed.groupBy("conv_id", "block").agg(
        F.sum("chars").alias("sum"), F.min("place").alias("first"), F.min_by(F.struct("place", "role", "text", "chars"), "place").alias("opening"))
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    opening = F.min("opening").over(whole)  # the place comes first in it
    blocks = blocks.select(
        F.col("conv_id").alias("_conv"), F.col("block").alias("_block"), F.min("first").over(whole).alias("first"),
        F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("earlier"),
        F.when(opening.role == SYSTEM, opening).alias("opening"),
    )
    inside = Window.partitionBy("_conv", "_block").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    at = F.col("earlier") + F.coalesce(F.sum("chars").over(inside), F.lit(0))
    if segment_turns:
        segment = F.floor((F.col("place") - F.col("first")) / segment_turns)
    else:
        segment = F.floor(F.col("at") / segment_chars) if segment_chars else F.lit(0).cast("long")
    segments = (
        placed.join(blocks, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("block") == F.col("_block")))
        .withColumn("at", at)
        .withColumn("segment", segment)
        .groupBy("conv_id", "segment")
        .agg(
            F.array_sort(F.collect_list(F.struct("place", "role", "text", "at"))).alias("turns"),
            F.first(F.when(F.col("segment") > 0, F.col("opening"))).alias("opening"),
        )
    )
    speaker = F.col("speaker")

    def rendered(turn: Column) -> Column:
        return F.concat(F.when(turn.role == speaker, head(F.lit("assistant"))).otherwise(heard(turn.role)), said(turn.text), F.lit("\n"))

    # Places are known for turns heard from others; each own turn before shifts them by the difference of the heads.
    shift = F.char_length(head(F.lit("assistant"))) - F.char_length(heard(speaker))
    before = F.coalesce(F.col("opening.chars"), F.lit(0)) - F.get("turns", F.lit(0)).at

    def mask(turn: Column, own_before: Column) -> Column:
        start = turn.at + before + own_before * shift + F.char_length(head(F.lit("assistant")))
        return F.struct(start.cast("int").alias("start"), (start + F.char_length(said(turn.text))).cast("int").alias("end"))

    repeated = F.when(F.col("opening").isNotNull(), rendered(F.col("opening"))).otherwise("")
    speakers = F.array_distinct(F.transform("turns", lambda turn: turn.role))
    return (
        segments.withColumn("speaker", F.explode(F.filter(speakers, lambda role: role != SYSTEM)))
        .select(
            "conv_id", "segment", "speaker",
            F.concat(repeated, F.array_join(F.transform("turns", rendered), "")).alias("text"),
            F.transform(F.filter("turns", lambda turn: turn.role == speaker), mask).alias("masks"),
        )
    )
