"""Chat transcripts from logged conversations, without the snapshots that a longer log continues.

Logs often hold a conversation again after every turn. Each conversation gets a rolling hash per turn, which stands
for all turns up to there. A conversation whose last hash is an earlier hash of another one is a prefix of it and
is dropped by an anti-join; of equal conversations the one with the smallest id stays. The rest is rendered.

Turns are ordered by number, then by role and text; null numbers come first and repeated rows count once. A null
role is rendered as an empty name and a null text as an empty message. Rows without a conversation id belong to no
conversation and are left out.
"""

from __future__ import annotations

import hashlib
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from paisaline.llm.tables import written

#: Marks around each message.
MESSAGE_START, MESSAGE_END = "<|im_start|>", "<|im_end|>"


@F.arrow_udf(ArrayType(BinaryType()))
def prefix_hashes(turns: pa.Array) -> pa.Array:
    """For each list of turn digests, the hash of every prefix."""
    step = lambda before, turn: hashlib.blake2b(before + turn, digest_size=16).digest()
    return pa.array([list(accumulate(digests, step, initial=b""))[1:] for digests in turns.to_pylist()],
                    pa.list_(pa.binary()))


def _escaped(value: Column) -> Column:
    """Marks inside a message are broken up, so a message can't end itself or start another."""
    return F.regexp_replace(F.coalesce(value, F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1| >")


def render(turns: Column) -> Column:
    return F.concat_ws("\n", F.transform(turns, lambda turn: F.concat(
        F.lit(MESSAGE_START), _escaped(turn["role"]), F.lit("\n"), _escaped(turn["text"]), F.lit(MESSAGE_END))))


def maximal_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                          text: str = "text") -> DataFrame:
    """``(conv_id, turns)`` of the conversations that no other one continues or repeats."""
    row = F.struct(F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    rows = turns.where(F.col(conv_id).isNotNull()).select(F.col(conv_id).alias("conv_id"), row.alias("row")).distinct()
    digest = lambda r: F.unhex(F.sha2(F.to_json(F.struct(r["role"], r["text"])), 256))
    grouped = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("turns")) \
        .withColumn("prefixes", prefix_hashes(F.transform("turns", digest)))
    hashed = written(grouped, "conversations")
    whole = F.element_at("prefixes", -1)
    # Equal snapshots collapse before any prefix is compared.
    first = hashed.groupBy(whole.alias("whole")).agg(F.min("conv_id").alias("conv_id"))
    earlier = hashed.select(F.explode(F.slice("prefixes", 1, F.size("prefixes") - 1)).alias("whole")).distinct()
    kept = first.join(earlier, "whole", "left_anti").select("conv_id")
    return hashed.join(kept, "conv_id", "left_semi").select("conv_id", "turns")


def format_chats(turns: DataFrame, **columns: str) -> DataFrame:
    """``(conv_id, n_turns, chat)``: the text of every maximal conversation."""
    return maximal_conversations(turns, **columns).select(
        "conv_id", F.size("turns").alias("n_turns"), render(F.col("turns")).alias("chat"))
