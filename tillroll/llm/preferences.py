"""Training text for preference learning from pairs of conversations.

A pair holds a chosen and a rejected conversation.  The turns that both begin with are written
once, as the prompt; what follows in each becomes its completion.  Only what the assistant says
in a completion is to be learned, so each completion comes with the character ranges of those
turns.

Turns are ordered by turn number, then role and text; a repeated row counts once, and null texts
and roles are written as empty.  If one conversation is missing or begins the other, its
completion is empty.  Turns without a pair id form a pair of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rendered(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"),
                    F.coalesce(turn["text"], F.lit("")), F.lit("<|end|>\n"))


def _completion(turns: Column) -> Column:
    """Text of the turns, and start and end (exclusive) of what the assistant says in it."""
    empty = F.struct(F.lit(0).alias("length"),
                     F.array().cast("array<struct<start:int,end:int>>").alias("learned"))

    def add(s: Column, turn: Column) -> Column:
        length = F.length(rendered(turn))
        said = F.length(F.coalesce(turn["text"], F.lit(""))) + F.length(F.lit("<|end|>"))
        end = s["length"] + length - 1  # without the line break
        return F.struct((s["length"] + length).alias("length"), F.when(
            turn["role"] == "assistant", F.concat(s["learned"], F.array(F.struct(
                (end - said).alias("start"), end.alias("end"))))).otherwise(s["learned"])
            .alias("learned"))

    return F.struct(F.array_join(F.transform(turns, rendered), "").alias("text"),
                    F.aggregate(turns, empty, add, lambda s: s["learned"]).alias("learned"))


def preference_pairs(turns: DataFrame) -> DataFrame:
    """One row per pair: prompt, shared turns, and both completions with their learned ranges.

    ``turns`` has columns pair_id, chosen (boolean), turn, role and text.  The conversations of
    a pair make up one row of the result, so they are brought together once.
    """
    turn = F.struct("turn", "role", "text")
    both = turns.groupBy("pair_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("chosen"), turn))).alias("yes"),
        F.array_sort(F.collect_set(F.when(~F.col("chosen"), turn))).alias("no"))
    same = F.zip_with("yes", "no", lambda a, b: a["role"].eqNullSafe(b["role"])
                      & a["text"].eqNullSafe(b["text"]) & a.isNotNull() & b.isNotNull())
    differ = F.array_position(same, False).cast("int")
    both = both.withColumn("shared", F.when(differ == 0, F.size("yes")).otherwise(differ - 1))

    def rest(name: str) -> Column:
        return _completion(F.slice(name, F.col("shared") + 1, F.greatest(F.size(name), F.lit(1))))

    prompt = F.array_join(F.transform(F.slice("yes", F.lit(1), F.col("shared")), rendered), "")
    return (both.select("pair_id", "shared", prompt.alias("prompt"), rest("yes").alias("yes"),
                        rest("no").alias("no"))
            .select("pair_id", F.col("shared").alias("shared_turns"), "prompt",
                    F.col("yes.text").alias("chosen"), F.col("yes.learned").alias("chosen_learned"),
                    F.col("no.text").alias("rejected"),
                    F.col("no.learned").alias("rejected_learned")))
