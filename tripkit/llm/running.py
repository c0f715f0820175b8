"""Work tables in shared storage, and running totals that no single task has to compute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripkit.session import run_folder

#: Rows that one window of ``running_total`` is meant to hold.
BLOCK_ROWS = 50_000


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    Cuts the lineage: what follows survives lost executors without
    computing ``df`` again.  The files stay as long as the result is needed;
    the owner of the checkpoint folder clears them.
    """
    path = f"{run_folder(df.sparkSession, label)}/rows"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_block(rows: int, *keys: str) -> Column:
    """A block number from the hash of ``keys``, with about ``BLOCK_ROWS`` of ``rows`` in each."""
    return F.pmod(F.xxhash64(*keys), F.lit(rows // BLOCK_ROWS + 1))


def running_total(
    df: DataFrame, value: Column, name: str, block: str, order: list,
    group: list[str] | None = None, counted: DataFrame | None = None,
) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over all earlier rows of the same ``group``.

    Rows are ordered by ``block`` and then ``order``.  Only the block totals
    are summed in one window for each group; rows are summed within their
    block, so a group of any size is spread over many tasks.  Group columns
    and ``block`` must not be null.  ``counted`` may give the same rows in a
    form that is cheaper to compute, for the block totals.
    """
    group = group or []
    totals = (counted or df).groupBy(*group, block).agg(F.sum(value).alias("_total"))
    before = Window.partitionBy(*group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    base = totals.select(*group, block, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_base"))
    within = Window.partitionBy(*group, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.join(base, [*group, block])
        .withColumn(name, (F.col("_base") + F.coalesce(F.sum(value).over(within), F.lit(0))).cast("long"))
        .drop("_base")
    )
