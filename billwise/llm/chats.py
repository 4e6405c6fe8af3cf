"""Chat logs rendered as training text, each conversation once.

A chat service logs a conversation again after every turn, so most logs are
the beginning of a longer one. Every turn gets a hash of the conversation up to
it; a conversation whose last hash occurs inside a longer one is dropped. The
hashes are found from digests of the turns, so that the texts move only once,
to be put together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from billwise.llm.frames import staged

STRETCH = 256
#: The conversation id in a struct, which equals another one where both ids are null, and the stretch of turn numbers.
KEY = ["chat", "stretch"]
PREFIX = ["position", "hash_a", "hash_b"]


def _keyed(turns: DataFrame) -> DataFrame:
    turn = F.col("turn").cast("long")
    stretch = F.coalesce(F.floor(turn / STRETCH), F.lit(2**62))
    return turns.select(F.struct("conv_id").alias("chat"), stretch.alias("stretch"), turn.alias("turn"), "role", "text")


def _before(column: Column) -> Column:
    """An aggregate of ``column`` over the earlier stretches of a conversation, 0 for the first."""
    earlier = W.partitionBy("chat").orderBy("stretch").rowsBetween(W.unboundedPreceding, -1)
    return F.coalesce(column.over(earlier), F.lit(0))


def _digests(*columns: Column) -> dict[str, Column]:
    """128 bits over ``columns``, in two halves."""
    return {"a": F.xxhash64(*columns), "b": F.xxhash64(F.lit("b"), *columns)}


def stretch_sizes(digests: DataFrame) -> DataFrame:
    """Per stretch of a conversation the turns before it and those of the whole conversation."""
    sizes = digests.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"))
    return sizes.select(*KEY, _before(F.sum("n")).alias("before"), F.sum("n").over(W.partitionBy("chat")).alias("length"))


def hashed_prefixes(digests: DataFrame, sizes: DataFrame) -> DataFrame:
    """Per turn its position and the hash of the conversation up to it.

    The hash is the XOR of the hashes of all (position, turn digest) so far.
    Positions and hashes are carried from one stretch of turn numbers to the
    next, so a huge conversation is spread over many tasks.
    """
    reading = W.partitionBy(*KEY).orderBy(F.col("turn").asc_nulls_last(), "a", "b")
    placed = digests.join(sizes, KEY).withColumn("position", F.col("before") + F.row_number().over(reading))
    placed = placed.withColumns(_digests(F.col("position"), F.col("a"), F.col("b")))
    whole = placed.groupBy(*KEY).agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    whole = whole.select(*KEY, _before(F.bit_xor("a")).alias("before_a"), _before(F.bit_xor("b")).alias("before_b"))
    so_far = W.partitionBy(*KEY).orderBy("position").rowsBetween(W.unboundedPreceding, 0)
    return placed.join(whole, KEY).select(
        "chat",
        "position",
        (F.col("position") == F.col("length")).alias("is_last"),
        F.bit_xor("a").over(so_far).bitwiseXOR(F.col("before_a")).alias("hash_a"),
        F.bit_xor("b").over(so_far).bitwiseXOR(F.col("before_b")).alias("hash_b"),
    )


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Rendered text of every conversation that no longer one begins with.

    ``turns`` holds (conv_id, turn, role, text). Rows logged twice count once;
    turns go by number, nulls last, ties by role and text. Where a shorter log
    ends amid turns of one number, it may stay beside the longer one. Of conversations with
    the same turns the smallest id stays, and ``copies`` tells how many there
    were. A missing role reads ``unknown``, a missing text is empty, and turns
    without conversation id form one conversation. Marker strings inside a text
    are broken up, so that a text cannot pretend to be a turn.

    Returns (conv_id, part, n_turns, copies, text). A conversation comes in parts of at
    most 256 turns, to be read in the order of ``part``, the number of turns before it;
    turns without number have parts of their own.
    """
    rows = _keyed(turns)
    said = _digests(F.col("role"), F.col("text"), F.col("role").isNull(), F.col("text").isNull())
    digests = staged(rows.select(*KEY, "turn", *(c.alias(name) for name, c in said.items())).distinct())
    sizes = stretch_sizes(digests)
    log = staged(hashed_prefixes(digests, sizes))
    continued = log.where(~F.col("is_last")).select(*PREFIX).distinct()
    whole = log.where("is_last").groupBy(*PREFIX).agg(F.min("chat").alias("chat"), F.count(F.lit(1)).alias("copies"))
    chosen = whole.join(continued, PREFIX, "left_anti").select("chat", "copies")
    kept = rows.join(sizes.join(chosen, "chat").select(*KEY, "before", "copies"), KEY)
    # Rows logged twice get the same place, and the set below holds them once.
    place = F.dense_rank().over(W.partitionBy(*KEY).orderBy(F.col("turn").asc_nulls_last(), "role", "text"))
    shown = F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1| >")
    shown = F.concat(
        F.lit("<|im_start|>"), F.coalesce(F.col("role"), F.lit("unknown")), F.lit("\n"), shown, F.lit("<|im_end|>\n")
    )
    kept = kept.withColumn("place", place).select(
        *KEY,
        (F.col("before") + F.floor((F.col("place") - 1) / STRETCH) * STRETCH).alias("part"),
        "copies",
        F.struct("place", shown.alias("shown")).alias("said"),
    )
    parts = kept.groupBy(*KEY, "part", "copies").agg(F.sort_array(F.collect_set("said")).alias("turns"))
    return parts.select(
        "chat.conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        "copies",
        F.array_join(F.col("turns.shown"), "").alias("text"),
    )
