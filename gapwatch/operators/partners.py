"""Matching call types against a list of partner tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwatch.operators.joins import fits_broadcast
from gapwatch.session import shared_dir

def call_type_partners(orders: DataFrame, partners: DataFrame) -> DataFrame:
    """Distinct (call_type, partner_id) pairs where the call type mentions the partner token.

    Matching is literal and case-insensitive, and runs once per distinct call
    type: its upper-cased substrings of the tokens' lengths are joined with the
    tokens. The pairs are written once, as callers use them more than once, and
    marked for broadcast if their count allows it.
    """
    tokens = partners.where(F.col("token").isNotNull()).select(
        "partner_id", F.upper("token").alias("_key"), F.length(F.upper("token")).alias("_len"))
    # At most one value per possible length of a call type.
    lengths = [r[0] for r in tokens.select("_len").distinct().collect()]
    call_types = orders.where(F.col("call_type").isNotNull()).select("call_type").distinct()
    texts = call_types.select("call_type", F.upper("call_type").alias("_up"), F.explode(F.array(*map(F.lit, lengths)).cast("array<int>")).alias("_len"))
    last = F.length("_up") - F.col("_len") + 1
    grams = texts.where(last >= 1).select(
        "call_type", "_len", F.explode(F.transform(F.sequence(F.lit(1), last), lambda at: F.substring("_up", at, F.col("_len")))).alias("_key")).distinct()
    pairs = grams.join(tokens, ["_len", "_key"]).select("call_type", "partner_id").distinct()
    shared_dir(orders.sparkSession)
    pairs = pairs.checkpoint(eager=True)
    return F.broadcast(pairs) if fits_broadcast(pairs) else pairs


def near_call_types(orders: DataFrame, partners: DataFrame) -> DataFrame:
    """Distinct (call_type, partner_id) pairs where the call type holds the partner token with one letter wrong.

    One letter is missing, added or another, upper-cased; call types that hold
    the token itself are left out. One wrong letter leaves one half of the token
    whole, so only places where a half stands are compared with the token.
    """
    tokens = partners.select("partner_id", F.upper("token").alias("_token")).where("_token IS NOT NULL").withColumn(
        "_cut", F.floor(F.length("_token") / 2).cast("int"))
    halves = tokens.select("partner_id", "_token", F.explode(F.array(
        F.struct(F.lit(True).alias("_front"), F.expr("left(_token, _cut)").alias("_half")),
        F.struct(F.lit(False).alias("_front"), F.expr("substring(_token, _cut + 1)").alias("_half")))).alias("_h")).select(
        "partner_id", "_token", "_h.*", F.length("_h._half").alias("_len"))
    # At most one value per possible length of a token.
    lengths = [r[0] for r in halves.select("_len").distinct().collect()]
    call_types = orders.where(F.col("call_type").isNotNull()).select("call_type").distinct()
    texts = call_types.select("call_type", F.upper("call_type").alias("_up"), F.explode(F.array(*map(F.lit, lengths)).cast("array<int>")).alias("_len"))
    last = F.length("_up") - F.col("_len") + 1
    places = texts.where(last >= 1).select("call_type", "_up", "_len", F.explode(F.sequence(F.lit(1), last)).alias("_at")).withColumn(
        "_half", F.substring("_up", F.col("_at"), F.col("_len")))
    found = places.join(halves, ["_len", "_half"]).where(~F.col("_up").contains(F.col("_token")))

    def off_by_one(change: int):
        """The piece with ``change`` letters more than the token that has the half in its place."""
        size = F.length("_token") + change
        start = F.when(F.col("_front"), F.col("_at")).otherwise(F.col("_at") + F.col("_len") - size)
        piece = F.substring("_up", start, size)
        return (start >= 1) & (F.length(piece) == size) & (F.levenshtein(piece, F.col("_token")) == 1)

    return found.where(off_by_one(-1) | off_by_one(0) | off_by_one(1)).select("call_type", "partner_id").distinct()
