"""Chat logs made into training texts: growing snapshots of one conversation collapse into the longest.

A chat service often logs a conversation again after each turn. Every turn here gets a hash of all turns
up to it; a conversation whose last hash is found inside a longer one is a snapshot of it and goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turns that are hashed and rendered together. A longer conversation goes on in further parts.
PART_TURNS = 256


def _turn_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "turn", F.col("role").isNull(), "role", F.col("text").isNull(), "text")


def _with_prefixes(turns: DataFrame) -> DataFrame:
    """Add ``prefix``, a hash of the conversation up to each turn, without ordering a whole one in one task."""
    hashes = [f"_hash{k}" for k in (1, 2)]
    hashed = turns.withColumns({name: _turn_hash(k) for k, name in enumerate(hashes, 1)})
    totals = hashed.groupBy("conv_id", "part").agg(*[F.bit_xor(h).alias(h) for h in hashes])
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        "conv_id", "part", *[F.coalesce(F.bit_xor(h).over(earlier), F.lit(0)).alias(f"{h}_before") for h in hashes]
    )
    within = Window.partitionBy("conv_id", "part").orderBy("turn")
    return hashed.join(before, ["conv_id", "part"]).select(
        "conv_id", "turn", F.struct(*[F.bit_xor(h).over(within).bitwiseXOR(F.col(f"{h}_before")).alias(h) for h in hashes]).alias("prefix")
    )


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """Keep the turns of conversations that are no beginning of a longer one: ``(conv_id, turn, role, text, part)``.

    Of equal conversations the one with the smallest id stays. Turns are compared by number, role and
    text. A turn without a number comes first; repeated rows count once; rows without a conversation id
    belong to none and are left out; other columns are ignored; an empty table gives an empty result.
    """
    number = F.coalesce(F.col("turn").cast("long"), F.lit(-1))
    turns = (
        conversations.where(F.col("conv_id").isNotNull())
        .select("conv_id", number.alias("turn"), F.col("role").cast("string"), F.col("text").cast("string"))
        .distinct()
        .withColumn("part", F.floor(F.greatest("turn", F.lit(0)) / PART_TURNS))
    )
    prefixes = _with_prefixes(turns).checkpoint()
    last = prefixes.groupBy("conv_id").agg(F.max("turn").alias("last"))
    marked = prefixes.join(last, "conv_id")
    whole = marked.where(F.col("turn") == F.col("last")).groupBy("prefix").agg(F.min("conv_id").alias("conv_id"))
    begun = marked.where(F.col("turn") < F.col("last")).select("prefix").distinct()
    return turns.join(whole.join(begun, "prefix", "left_anti").select("conv_id"), "conv_id", "left_semi")


def render_chat(turns: DataFrame, opening: str = "<|im_start|>", closing: str = "<|im_end|>") -> DataFrame:
    """Write conversations as text: ``(conv_id, part, n_turns, text)``, parts being consecutive pieces of one.

    Each turn is ``opening``, the role, a line break, the text and ``closing``. A missing role is ``user``,
    a missing text empty. Marks are taken out of texts and roles, so that no turn can forge another. Where the rest
    joins up to a new mark, that one becomes a space, which no mark contains. Roles take one line.
    """
    if " " in opening + closing:
        raise ValueError("marks must not contain spaces")

    def unmarked(value: Column) -> Column:
        for mark, left in ((opening, ""), (closing, ""), (opening, " "), (closing, " ")):
            value = F.replace(value, F.lit(mark), F.lit(left))
        return value

    role = F.translate(unmarked(F.coalesce("role", F.lit("user"))), "\r\n", "  ")
    text = unmarked(F.coalesce("text", F.lit("")))
    turn = F.concat(F.lit(opening), role, F.lit("\n"), text, F.lit(closing + "\n"))
    ordered = F.array_sort(F.collect_list(F.struct("turn", turn.alias("rendered"))))
    return (
        turns.groupBy("conv_id", "part")
        .agg(ordered.alias("_turns"))
        .select("conv_id", "part", F.size("_turns").alias("n_turns"), F.array_join("_turns.rendered", "").alias("text"))
    )
