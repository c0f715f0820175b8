"""Resharding a corpus to new capacities while moving the fewest bytes.

Texts fall into blocks by their hash, so equal texts share a block, and each
block lies in one shard.  A minimum-cost flow from the old shards' sizes to
the new capacities says how many bytes go where; whole blocks then realise
it, and only blocks that change shard are written anew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.running import hash_block, running_total, stored
from tripkit.session import run_folder, table

BLOCKS = 4096
OLD_SHARDS, NEW_SHARDS = 6, 8

Block = tuple[int, int]


def cheapest_flow(supply: Sequence[int], demand: Sequence[int], cost: Sequence[Sequence[int]]) -> list[list[int]]:
    """How much of each supply goes to each demand at the least total cost.

    Sends along the cheapest remaining path, again and again; a path may
    take back what an earlier one sent.  Supplies may not exceed demands in sum.
    """
    m, n = len(supply), len(demand)
    flow = [[0] * n for _ in range(m)]
    left, room = list(supply), list(demand)
    while any(left):
        far = [0 if left[i] else float("inf") for i in range(m)] + [float("inf")] * n
        came: dict[int, int] = {}
        changed = True
        while changed:
            changed = False
            for i in range(m):
                for j in range(n):
                    if far[i] + cost[i][j] < far[m + j]:
                        far[m + j], came[m + j], changed = far[i] + cost[i][j], i, True
                    if flow[i][j] and far[m + j] - cost[i][j] < far[i]:
                        far[i], came[i], changed = far[m + j] - cost[i][j], m + j, True
        end = min((j for j in range(n) if room[j]), key=lambda j: far[m + j])
        path, at = [], m + end
        while at in came:
            path.append((came[at], at))
            at = came[at]
        back = [flow[b][a - m] for a, b in path if a >= m]
        amount = min([left[at], room[end], *back])
        for a, b in path:
            if a < m:
                flow[a][b - m] += amount
            else:
                flow[b][a - m] -= amount
        left[at] -= amount
        room[end] -= amount
    return flow


def assign_blocks(sizes: dict[Block, int], old: dict[Block, int], shards: int) -> dict[Block, int]:
    """The new shard of each block, for ``shards`` shards of equal size.

    Largest blocks first, each to where its old shard's flow has most left to send.
    """
    total = sum(sizes.values())
    capacity = [total * (k + 1) // shards - total * k // shards for k in range(shards)]
    before = [0] * (max(old.values(), default=0) + 1)
    for block, size in sizes.items():
        before[old[block]] += size
    flow = cheapest_flow(before, capacity, [[int(i != j) for j in range(shards)] for i in range(len(before))])
    new = {}
    for block in sorted(sizes, key=lambda b: (-sizes[b], b)):
        owed = flow[old[block]]
        to = max(range(shards), key=lambda j: (owed[j], j == old[block]))
        new[block] = to
        owed[to] -= sizes[block]
    return new


def text_bytes() -> Column:
    """What a document takes in a file: its text's UTF-8 bytes and one for its end."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def with_blocks(docs: DataFrame, shards: int) -> DataFrame:
    """``docs`` with ``block`` and ``part``; equal texts get the same, unless they alone overfill a shard.

    The rows of a text whose copies are larger than a shard together are dealt
    out over parts from 1 on, by doc_id; all other texts have part 0.
    """
    hashed = docs.withColumn("_text", F.xxhash64("text")).withColumn("block", F.pmod("_text", F.lit(BLOCKS)).cast("int"))
    size = F.sum(text_bytes()).alias("size")
    sizes = {r.block: r.size for r in hashed.groupBy("block").agg(size).collect()}
    limit = max(1, sum(sizes.values()) // shards)
    full = [block for block, n in sizes.items() if n > limit]  # fewer than there are shards, as are the texts below
    large = hashed.where(F.col("block").isin(full)).groupBy("_text").agg(size).where(F.col("size") > limit).collect() if full else []
    part = F.lit(0)
    for r in large:
        parts = 8 * (r.size // limit + 1)
        part = F.when(F.col("_text") == r._text, 1 + F.pmod(F.xxhash64("doc_id"), F.lit(parts))).otherwise(part)
    return hashed.withColumn("part", part.cast("int")).drop("_text")


def reshard(docs: DataFrame, old_shard: Column, shards: int, path: str) -> DataFrame:
    """``docs`` (doc_id, text) with ``shard``, its place among ``shards`` shards of nearly equal bytes.

    ``old_shard`` is where a block lies now, as an expression of ``block``.
    Rows that change shard are written below ``path``, one folder for each
    new shard, and read from there; all others stay where they are.  A null
    text takes one byte, as an empty one does.
    """
    blocked = with_blocks(docs.select("doc_id", "text"), shards).withColumn("old_shard", old_shard)
    blocks = blocked.groupBy("block", "part", "old_shard").agg(F.sum(text_bytes()).alias("size")).collect()
    new = assign_blocks(
        {(r.block, r.part): r.size for r in blocks}, {(r.block, r.part): r.old_shard for r in blocks}, shards
    )
    spark = docs.sparkSession
    moves = spark.createDataFrame([(*b, k) for b, k in new.items()], "block int, part int, shard int")
    placed = blocked.join(F.broadcast(moves), ["block", "part"])  # BLOCKS rows and a few parts
    moved = placed.where("shard <> old_shard").select("doc_id", "text", "shard")
    moved.write.partitionBy("shard").parquet(path)
    arrived = spark.read.schema(moved.schema).parquet(path)
    return placed.where("shard = old_shard").select("doc_id", "text", "shard").unionByName(arrived)


def resharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move documents from 6 hashed shards to 8 of equal bytes; each one's size, checksum, shard and slot."""
    placed = reshard(
        table(spark, data_dir, "documents"), F.col("block") % OLD_SHARDS, NEW_SHARDS, f"{run_folder(spark, 'shards')}/moved"
    )
    digest = stored(
        placed.select(
            "doc_id", text_bytes().alias("size"),
            F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), "shard",
        ),
        "placed",
    )
    slots = running_total(
        digest.withColumn("_block", hash_block(digest.count(), "doc_id")), F.lit(1), "slot", "_block", ["doc_id"], ["shard"]
    )
    return slots.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
