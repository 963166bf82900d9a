"""Preference pairs for training: what a chosen and a rejected conversation share becomes the prompt.

The first turn in which the two sides differ is found by comparing them turn by turn, without bringing a
conversation together. All turns before it are rendered once, as the prompt; from there on each side is
rendered as a completion with the places that count for the loss. Only SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "\n", "<|im_end|>\n"
#: Turns rendered into one row; longer conversations go on in further rows.
ROW_TURNS = 500


def _loss(turns: Column) -> Column:
    """``[from, to)`` in characters of what assistants say, end marks included, in rendered turns."""
    step = F.aggregate(
        turns, F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<from:int,to:int>>").alias("spans")),
        lambda a, t: F.struct(
            (a["at"] + F.length(t["head"]) + F.length(t["body"])).alias("at"),
            F.when(t["learn"], F.concat(a["spans"], F.array(F.struct(
                (a["at"] + F.length(t["head"])).alias("from"), (a["at"] + F.length(t["head"]) + F.length(t["body"])).alias("to")))))
            .otherwise(a["spans"]).alias("spans")))
    return step["spans"]


def preference_pairs(turns: DataFrame, row_turns: int = ROW_TURNS) -> DataFrame:
    """Rendered pairs from rows ``(pair_id, side, turn, role, text)``, ``side`` being ``chosen`` or
    ``rejected`` and ``turn`` the place in the conversation.

    Columns: ``pair_id, part, prompt, chosen, chosen_loss, rejected, rejected_loss``. A pair is one row
    with ``part`` 0; turns from number ``row_turns`` on follow in rows with part 1, 2 and so on, to be
    appended, so no conversation is too long. ``*_loss`` lists the spans ``[from, to)`` of a completion
    that training learns from: the assistant's turns.

    Repeated rows count once; different rows with one turn number stand in the order of role and text.
    Rows with a null turn come first. A null role or text is rendered as empty. Sides that are equal
    give a prompt and two empty completions; a missing side gives an empty prompt. Rows with a null
    pair or another side are left out.
    """
    rows = (turns.where("pair_id is not null and side in ('chosen', 'rejected')").select("pair_id", "side", "turn", "role", "text")
            .distinct().withColumn("turn", F.coalesce(F.col("turn").cast("long"), F.lit(-1))))
    said = F.xxhash64(F.col("role").isNull(), "role", F.col("text").isNull(), "text").cast("decimal(38,0)")
    sums = [F.sum(F.when(F.col("side") == side, said)).alias(side) for side in ("chosen", "rejected")]
    parting = (rows.groupBy("pair_id", "turn").agg(*sums).where(~F.col("chosen").eqNullSafe(F.col("rejected")))
               .groupBy("pair_id").agg(F.min("turn").alias("parting")))
    shared = F.col("parting").isNull() | (F.col("turn") < F.col("parting"))
    rendered = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = (rows.join(parting, "pair_id", "left").withColumn("shared", shared)
            .where("not shared or side = 'chosen'")  # the prompt is rendered once
            .select("pair_id", F.greatest(F.floor(F.col("turn") / row_turns), F.lit(0)).cast("int").alias("part"),
                    F.when(F.col("shared"), "prompt").otherwise(F.col("side")).alias("place"), rendered.alias("said")))
    found = rows.groupBy("pair_id", "part").agg(
        *[F.sort_array(F.collect_list(F.when(F.col("place") == p, F.col("said")))).alias(p) for p in ("prompt", "chosen", "rejected")])

    def segments(place: str) -> Column:
        return F.transform(place, lambda t: F.struct(
            F.concat(F.lit(START), t["role"], F.lit(MIDDLE)).alias("head"), F.concat(t["text"], F.lit(END)).alias("body"),
            (t["role"] == "assistant").alias("learn")))

    def text(place: str) -> Column:
        return F.array_join(F.transform(segments(place), lambda t: F.concat(t["head"], t["body"])), "").alias(place)

    return found.select("pair_id", "part", text("prompt"), text("chosen"), _loss(segments("chosen")).alias("chosen_loss"),
                        text("rejected"), _loss(segments("rejected")).alias("rejected_loss"))
