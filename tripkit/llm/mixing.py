"""Mixing sources to temperature weights.

A source's weight is its share of all tokens, raised to an exponent below
one, so small sources gain.  The exponent is found by bisection.  The
smallest budget that lets every document appear once then fixes how often
each source is repeated: whole passes, and a last one that takes blocks of
documents in random order until the source's token budget is used up.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripkit.llm.running import BLOCK_ROWS
from tripkit.session import table

MAX_REPEATS = 2.0
TARGET_ENTROPY = 0.95
SEED = 17
ADDED = ("mix_pass", "mix_position")


def temperature_weights(tokens: dict[str, int], exponent: float) -> dict[str, float]:
    """Token shares raised to ``exponent`` and brought to a sum of one."""
    total = sum(tokens.values())
    raised = {s: (n / total) ** exponent for s, n in tokens.items()}
    return {s: w / sum(raised.values()) for s, w in raised.items()}


def repeats(tokens: dict[str, int], weights: dict[str, float]) -> dict[str, float]:
    """How often each source is read, if the least repeated one is read once."""
    rate = {s: weights[s] / tokens[s] for s in tokens}
    return {s: r / min(rate.values()) for s, r in rate.items()}


def solve_exponent(tokens: dict[str, int], entropy: float, max_repeats: float) -> float:
    """The exponent nearest to one whose weights have ``entropy``, or else the least within ``max_repeats``.

    ``entropy`` is a part of the largest possible one, that of equal weights.
    """

    def enough(exponent: float) -> bool:
        weights = temperature_weights(tokens, exponent)
        mixed = -sum(w * math.log(w) for w in weights.values() if w) >= entropy * math.log(len(tokens))
        return mixed or max(repeats(tokens, weights).values()) >= max_repeats

    low, high = 0.0, 1.0
    if enough(high):
        return high
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if enough(middle) else (low, middle)
    return high


def word_count() -> Column:
    """Tokens as split at spaces, at least one for each document."""
    return F.size(F.split(F.coalesce("text", F.lit("")), " ")).cast("long")


def mix(
    docs: DataFrame, entropy: float = TARGET_ENTROPY, max_repeats: float = MAX_REPEATS, seed: int = SEED
) -> DataFrame:
    """``docs`` (doc_id, text, source and any others) repeated to the mixture's weights.

    Adds ``mix_pass`` (from 0) and ``mix_position`` in [0, 1): sorted by it,
    every stretch of the stream has about the target weights.  No document
    is left out, and none comes more than ``max_repeats`` times, rounded up.
    A null source counts as the empty one, and a null text as one token.
    Sources are named collections: their totals, one row for each, are
    gathered to find the exponent.
    """
    source = F.coalesce("source", F.lit(""))
    counted = docs.select(source.alias("_source"), "doc_id", word_count().alias("_tokens"))
    totals = {r[0]: (r[1], r[2]) for r in counted.groupBy("_source").agg(F.sum("_tokens"), F.count("*")).collect()}
    if not totals:
        return docs.withColumns({"mix_pass": F.lit(0), "mix_position": F.lit(0.0)})
    tokens = {s: t for s, (t, _) in totals.items()}
    rates = repeats(tokens, temperature_weights(tokens, solve_exponent(tokens, entropy, max_repeats)))
    plan = docs.sparkSession.createDataFrame(
        [(s, r, int(r), round((r - int(r)) * tokens[s]), totals[s][1] // BLOCK_ROWS + 256) for s, r in rates.items()],
        "_source string, _rate double, _whole int, _budget long, _blocks long",
    )
    key = F.xxhash64("doc_id", F.lit(seed))
    block = F.pmod(key, F.col("_blocks"))

    def order(turn: Column) -> Column:
        return F.pmod(F.xxhash64(block, turn, F.lit(seed)), F.lit(1 << 40))

    # Where the last pass of each source ends: first the block, then the document in it.
    partial = counted.join(F.broadcast(plan.where("_budget > 0")), "_source").withColumns({"_key": key, "_order": order(F.col("_whole"))})
    earlier = Window.partitionBy("_source").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        partial.groupBy("_source", "_order", "_budget").agg(F.sum("_tokens").alias("_size"))
        .withColumn("_left", F.col("_budget") - F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
        .where("_left > 0 and _left <= _size").select("_source", "_order", "_left")
    )
    within = Window.partitionBy("_source", "_order").orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        partial.join(F.broadcast(blocks), ["_source", "_order"])  # the one block of each source in which its budget ends
        .withColumn("_before", F.coalesce(F.sum("_tokens").over(within), F.lit(0)))
        .where("_before < _left").groupBy("_source").agg(F.max(F.struct("_order", "_key")).alias("_end"))
    )
    rules = plan.join(ends, "_source", "left")  # a row for each source

    again = F.coalesce(F.struct(order(F.col("_whole")).alias("_order"), key.alias("_key")) <= F.col("_end"), F.lit(False))
    passes = F.col("_whole") + again.cast("int")
    turned = (
        docs.withColumn("_source", source).join(F.broadcast(rules), "_source")
        .withColumn("mix_pass", F.explode(F.sequence(F.lit(0), passes - 1)))
    )
    place = (order(F.col("mix_pass")) + F.pmod(key, F.lit(1 << 20)) / (1 << 20)) / (1 << 40)
    return turned.withColumn("mix_position", (F.col("mix_pass") + place) / F.col("_rate")).select(
        *[c for c in docs.columns if c not in ADDED], *ADDED
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training stream's documents by source, pass and position, in a temperature mixture of all sources."""
    mixed = mix(table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "source", word_count().alias("n_tokens"), "mix_pass", "mix_position")
