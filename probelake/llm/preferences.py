"""Training text from pairs of preferred and rejected conversations.

The turns that both conversations begin with are the prompt and are rendered once.
What follows in each is a completion, as a list of segments of which only the
assistant's own words are trained on.  Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END_OF_TURN = "<|end|>\n"


def header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"))


def words(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(END_OF_TURN))


def segments(turns: Column) -> Column:
    """Header and words of each turn as (text, trained)."""
    def pair(turn: Column) -> Column:
        trained = F.coalesce(turn["role"] == "assistant", F.lit(False))
        return F.array(F.struct(header(turn).alias("text"), F.lit(False).alias("trained")),
                       F.struct(words(turn).alias("text"), trained.alias("trained")))

    return F.flatten(F.transform(turns, pair))


def format_preferences(turns: DataFrame) -> DataFrame:
    """``pair_id, prompt_turns, prompt, chosen, rejected`` for every pair.

    ``turns`` has ``pair_id``, ``preferred`` (boolean), ``turn``, ``role`` and ``text``.
    Turns are ordered by number, those with a null number first and equal numbers by
    role and text; rows without ``preferred`` are left out.  A null text or role is
    rendered as empty.  A side that has no turn beyond the prompt, or none at all, has
    an empty completion.
    """
    turn = F.struct("turn", "role", "text")

    def side(preferred: bool) -> Column:
        ordered = F.sort_array(F.collect_list(F.when(F.col("preferred") == preferred, turn)))
        return F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))

    pairs = turns.where("preferred is not null").groupBy("pair_id").agg(side(True).alias("a"), side(False).alias("b"))
    same = F.zip_with("a", "b", lambda x, y: x.eqNullSafe(y))
    differ = F.array_position(same, F.lit(False))
    pairs = pairs.withColumn("n", F.when(differ > 0, differ - 1).otherwise(F.size("a")).cast("int"))

    def completion(turns: str) -> Column:
        return segments(F.slice(turns, F.col("n") + 1, F.size(turns)))

    prompt = F.array_join(F.transform(F.slice("a", F.lit(1), F.col("n")), lambda t: F.concat(header(t), words(t))), "")
    return pairs.select("pair_id", F.col("n").alias("prompt_turns"), prompt.alias("prompt"),
                        completion("a").alias("chosen"), completion("b").alias("rejected"))
