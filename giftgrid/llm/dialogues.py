"""Dialogues from each participant's point of view, in DataFrame expressions only.

For every participant the dialogue is rendered with that speaker as the
assistant and all others as named users. Masks mark what the assistant says,
the part a model is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftgrid.llm.columns import let

HEAD = "<|im_start|>"
TAIL = "<|im_end|>\n"


def unmarked(text: Column) -> Column:
    """``text`` with blanks inside what would be read as the mark of a turn."""
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "<| $1 |>")


def render_turns(turns: Column, participant: Column) -> Column:
    """``text`` and ``masks`` of ``turns`` (speaker, text) as seen by ``participant``.

    Masks are ``start`` and ``end`` in code points, the end exclusive and after
    the closing mark, so that a model learns to stop. Marks of turns inside
    texts and names are broken up, and names stay on one line, so that nobody can
    speak for somebody else.
    """

    def segment(turn: Column) -> Column:
        own = turn["speaker"] == participant
        head = F.when(own, F.lit(f"{HEAD}assistant\n")).otherwise(
            F.concat(F.lit(f"{HEAD}user name="), F.regexp_replace(unmarked(turn["speaker"]), r"\s+", " "), F.lit("\n"))
        )
        return F.struct(own.alias("own"), F.length(head).alias("head"), F.concat(head, unmarked(turn["text"]), F.lit(TAIL)).alias("text"))

    def assemble(segments: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("masks"))

        def add(acc: Column, s: Column) -> Column:
            end = acc["at"] + F.length(s["text"])
            mask = F.struct((acc["at"] + s["head"]).alias("start"), (end - 1).alias("end"))
            masks = F.when(s["own"], F.concat(acc["masks"], F.array(mask))).otherwise(acc["masks"])
            return F.struct(end.alias("at"), masks.alias("masks"))

        return F.struct(
            F.array_join(F.transform(segments, lambda s: s["text"]), "").alias("text"),
            F.aggregate(segments, start, add, lambda acc: acc["masks"]).alias("masks"),
        )

    return let(F.transform(turns, segment), assemble)


def rotate_perspectives(
    conversations: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
    turns_per_part: int = 64,
    whole_chars: int = 1 << 20,
) -> DataFrame:
    """One rendering of each dialogue for each of its participants.

    Returns ``conv_id``, ``participant``, ``part``, ``first_turn``, ``n_turns``,
    ``text`` and ``masks``. A dialogue is one row, its ``part`` 0, as long as its
    turns take ``whole_chars`` characters or fewer, marks included. One that no
    training example could hold comes in parts of ``turns_per_part`` turn
    numbers instead; their texts in order of ``part`` are the whole dialogue. So
    no task has to hold a dialogue of any length. A part in which the participant
    is silent has no masks.

    Repeated rows count once. Turns with equal numbers are ordered by speaker,
    then text. A NULL speaker is the participant ``unknown``, a NULL text is
    empty, and a NULL turn number comes first, in a dialogue that comes in parts
    in one of its own (NULL).
    Rows without a conversation belong to none and are left out.
    """
    turns = conversations.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).alias("conv_id"),
        F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(speaker_col), F.lit("unknown")).alias("speaker"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    parts = turns.groupBy("conv_id", F.floor(F.col("turn") / turns_per_part).alias("part")).agg(
        F.sort_array(F.collect_set(F.struct("turn", "speaker", "text"))).alias("turns")
    )
    marks = len(HEAD + "user name=\n" + TAIL)
    chars = F.aggregate("turns", F.lit(0).cast("long"), lambda n, t: n + F.length(t["speaker"]) + F.length(t["text"]) + marks)
    sizes = parts.groupBy("conv_id").agg(F.sum(chars).alias("chars"), F.count("*").alias("n_parts"))
    # Most dialogues have one part, and need not be put together.
    sized = parts.join(sizes, "conv_id").withColumn("is_whole", F.col("chars") <= whole_chars)
    several = sized.where("is_whole AND n_parts > 1").groupBy("conv_id").agg(F.sort_array(F.flatten(F.collect_list("turns"))).alias("turns"))
    others = sized.where("NOT is_whole OR n_parts = 1").select("conv_id", F.when(~F.col("is_whole"), F.col("part")).otherwise(0).alias("part"), "turns")
    parts = others.unionByName(several.withColumn("part", F.lit(0).cast("long")))
    participants = conversations.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).alias("conv_id"), F.coalesce(F.col(speaker_col), F.lit("unknown")).alias("participant")
    ).distinct()
    return parts.join(participants, "conv_id").select(
        "conv_id",
        "participant",
        "part",
        F.col("turns")[0]["turn"].alias("first_turn"),
        F.size("turns").alias("n_turns"),
        render_turns(F.col("turns"), F.col("participant")).alias("seen"),
    ).select("conv_id", "participant", "part", "first_turn", "n_turns", "seen.text", "seen.masks")
