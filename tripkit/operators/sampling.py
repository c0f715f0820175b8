"""Exactly sized random splits and dense indexes, computed without a global sort.

``randomSplit`` gives approximate sizes and a global ``row_number`` runs in
one task.  Here every row has a seeded hash draw, and a split takes the rows
with the smallest draws.  The draw that cuts off exactly the wanted number is
found by counting ever narrower ranges of draws over the id column alone.
All rows are then labelled in one projection, without moving them.
"""

from __future__ import annotations

import math
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripkit.functions.draws import draw
from tripkit.session import shared_root

#: Bits of the draw that one round of counting tells apart; at most 4,096 counts are gathered.
ROUND_BITS = 12


def smallest_draws(df: DataFrame, id_col: str, seed: int, size) -> tuple[Column, int, int]:
    """A condition that holds for exactly ``size(n)`` of the ``n`` rows, that size, and ``n``.

    The rows are a uniform random subset that depends only on the seed and
    the ids, which must be distinct.
    """
    drawn = draw(seed, "split", id_col)
    rows, shift, need, total = df.select(id_col, drawn.alias("_draw")), 64, None, 0
    while True:
        shift = max(shift - ROUND_BITS, 0)
        part = F.shiftright("_draw", shift)
        counts = sorted((r[0], r[1]) for r in rows.groupBy(part.alias("_part")).count().collect())
        if need is None:
            total = sum(n for _, n in counts)
            need = wanted = size(total)
            if wanted <= 0:
                return F.lit(False), 0, total
        for cut, n in counts:
            if need <= n:
                break
            need -= n
        if need == n:
            return F.shiftright(drawn, shift) <= F.lit(cut), wanted, total
        rows = rows.where(part == F.lit(cut))
        if shift == 0:  # several ids with the same draw
            last = rows.orderBy(id_col).limit(need).agg(F.max(id_col)).first()[0]
            return (drawn < F.lit(cut)) | ((drawn == F.lit(cut)) & (F.col(id_col) <= F.lit(last))), wanted, total


def _share(ratio: float, rounding):
    """Rows that ``ratio`` of n are, reading the ratio as the decimal number it is written as."""
    return lambda n: int(rounding(n * Decimal(str(ratio))))


def holdout(
    df: DataFrame, id_col: str, ratio: float, seed: int, held: str, kept: str,
    rounding=math.floor, split_col: str = "split", ids: DataFrame | None = None,
) -> tuple[DataFrame, dict[str, int]]:
    """Label exactly ``rounding(n * ratio)`` rows ``held`` and the rest ``kept``; also returns both sizes.

    ``ids`` may give the ids of ``df`` in a form that is cheaper to compute, for counting them.
    """
    picked, k, n = smallest_draws(df if ids is None else ids, id_col, seed, _share(ratio, rounding))
    return df.withColumn(split_col, F.when(picked, held).otherwise(kept)), {held: k, kept: n - k}


def three_way(
    df: DataFrame, id_col: str, test_ratio: float = 0.1, val_ratio: float = 0.1,
    test_seed: int = 7, val_seed: int = 42, split_col: str = "split",
) -> tuple[DataFrame, dict[str, int]]:
    """Test holdout of floor(test_ratio n), then ceil(val_ratio * rest) validation."""
    test, n_test, n = smallest_draws(df, id_col, test_seed, _share(test_ratio, math.floor))
    validation, n_validation, rest = smallest_draws(df.where(~test), id_col, val_seed, _share(val_ratio, math.ceil))
    out = df.withColumn(split_col, F.when(test, "test").when(validation, "validation").otherwise("train"))
    return out, {"train": rest - n_validation, "validation": n_validation, "test": n_test}


def dense_index(df: DataFrame, *order: str, out: str = "idx") -> DataFrame:
    """``df`` with ``out``: each row's position from 0 in the order of the columns ``order``.

    Values of ``order`` must be distinct for the same rows to get the same
    positions each time.  Spark sorts rows into ranges of about equal size,
    whatever the values; positions are counted within a range and moved by the
    sizes of those before, one number for each range.
    """
    shared_root(df.sparkSession)
    placed = (
        df.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("_place", F.monotonically_increasing_id()).checkpoint()  # ranges are drawn anew each time
    )
    part, within = F.shiftright("_place", 33), F.col("_place").bitwiseAND((1 << 33) - 1)
    sizes = sorted((r[0], r[1]) for r in placed.groupBy(part.alias("_part")).count().collect())
    before = accumulate((n for _, n in sizes), initial=0)
    offsets = df.sparkSession.createDataFrame([(p, n) for (p, _), n in zip(sizes, before)], "_part long, _before long")
    return (
        placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
        .withColumn(out, F.col("_before") + within).drop("_part", "_before", "_place")
    )
