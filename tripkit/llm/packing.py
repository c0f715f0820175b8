"""Packing tokenised documents into training sequences of a fixed length.

Documents are cut into pieces of at most one sequence.  Packing looks only
at the histogram of piece lengths: lengths are placed longest first, each
into the packs with the most room left, and packs with the same contents
are kept as one pattern with a count.  Patterns then take pieces by their
rank among pieces of the same length.
"""

from __future__ import annotations

import bisect
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.running import running_total, stored
from tripkit.llm.token_ids import read_spec, small_batches, text_encoder, tokenizer_path
from tripkit.session import table

SEQUENCE_TOKENS = 1024
END_ID = 0
#: Pieces that are ranked together; with their ids they take 16 MB at most.
BLOCK_PIECES = 4_096

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``docs`` (doc_id, text) as pieces of at most ``size`` token ids.

    Each document is its text's ids and then ``end_id``; a null text has the
    end id alone, and so has an empty one.  ``ids`` holds little-endian
    unsigned 32-bit integers.  Rows that repeat a doc_id are documents of
    their own.  Other columns are ignored.
    """
    spec = read_spec(tokenizer_file)

    def cut(batches):
        encoder = text_encoder(spec)
        for batch in small_batches(batches):
            ids = encoder.encode(batch.column("text"))
            total = np.array([len(x) + 1 for x in ids], np.int64)
            count = (total + size - 1) // size
            row = np.repeat(np.arange(len(ids)), count)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * size
            ended = [np.append(x, np.uint32(end_id)).astype("<u4").tobytes() for x in ids]
            parts = [ended[r][4 * s : 4 * (s + size)] for r, s in zip(row.tolist(), start.tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(row)).cast(pa.int64()),
                    pa.array(start),
                    pa.array(np.minimum(total[row] - start, size)),
                    pa.array(total[row]),
                    pa.array(parts, pa.binary()),
                ],
                ["doc_id", "start", "length", "doc_tokens", "ids"],
            )
        pa.default_memory_pool().release_unused()  # the worker lives on while pieces are shuffled and sorted

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def pack_histogram(histogram: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """Packs for a histogram of lengths, as (lengths in the pack, number of such packs).

    Works on counts alone, so its time depends on the number of distinct
    lengths and not on how many pieces there are.
    """
    by_room: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)
    rooms: list[int] = []

    def put(room: int, pattern: tuple[int, ...], count: int) -> None:
        if not by_room[room]:
            bisect.insort(rooms, room)
        by_room[room][pattern] = by_room[room].get(pattern, 0) + count

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if not rooms or rooms[-1] < length:
                fit = size // length
                whole, rest = divmod(left, fit)
                if whole:
                    put(size - fit * length, (length,) * fit, whole)
                if rest:
                    put(size - rest * length, (length,) * rest, 1)
                break
            room = rooms[-1]
            pattern, count = by_room[room].popitem()
            if not by_room[room]:
                rooms.pop()
            fit = min(room // length, max(1, left // count))
            used = min(count, left // fit)
            if used < count:
                put(room, pattern, count - used)
            put(room - fit * length, pattern + (length,) * fit, used)
            left -= fit * used
    return [(pattern, count) for group in by_room.values() for pattern, count in group.items()]


def _places(patterns: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """For each length, runs of ranks with the first sequence and the offset that they take."""
    taken: dict[int, int] = defaultdict(int)
    rows, first = [], 0
    for pattern, count in patterns:
        offset = 0
        for length in pattern:
            rows.append((length, taken[length], first, offset))
            taken[length] += count
            offset += length
        first += count
    return pd.DataFrame(rows, columns=["length", "rank", "sequence", "offset"], dtype=np.int64).sort_values(["length", "rank"])


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` where each is placed.

    ``pieces`` needs doc_id, start and length (1 to ``size``); further
    columns are carried, so leave out the ids where only the plan is needed.
    An offset is the sum of the lengths before it in the sequence.  Which of
    several pieces with the same length takes which place is arbitrary.
    """
    pieces = stored(pieces, "pieces")
    histogram = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = _places(pack_histogram(histogram, size))
    keys = places["length"].to_numpy() << 44 | places["rank"].to_numpy()
    runs = places[["rank", "sequence", "offset"]].to_numpy()

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = runs[np.searchsorted(keys, length.to_numpy() << 44 | rank.to_numpy(), side="right") - 1]
        return pd.DataFrame({"sequence_id": run[:, 1] + rank.to_numpy() - run[:, 0], "offset": run[:, 2]})

    blocks = F.lit([histogram.get(length, 0) // BLOCK_PIECES + 1 for length in range(1, size + 1)])
    block = F.pmod(F.xxhash64("doc_id", "start"), F.element_at(blocks, F.col("length").cast("int")))
    ranked = running_total(
        pieces.withColumn("_block", block),
        F.lit(1), "_rank", "_block", ["doc_id", "start"], ["length"],
    )
    placed = ranked.withColumn("_place", place("length", "_rank"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document goes in sequences of 1,024 tokens, with a checksum of its ids."""
    pieces = token_pieces(table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    digest = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack(digest)
