"""Key-based merge of deliveries into a date-partitioned silver layer.

Spark's Parquet writer has no MERGE, so the merge rewrites only the date
partitions it touches: the dates of incoming rows plus the dates holding
older versions of the incoming keys.  Those partitions are read (pruned
by date), merged with the incoming rows keeping the latest ``loaded_at``
per key, checkpointed to cut the lineage to the files being replaced, and
written back with dynamic partition overwrite.  Untouched dates keep their
files.  A date left without rows is replaced by an empty partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit.operators.profiling import latest_delivery
from tripkit.sources.layers import layer_path, read_layer, write_layer

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def dates_filter(column: str, dates: Sequence[date | None]):
    """Predicate selecting the listed dates (null included); prunes date partitions."""
    real = [d for d in dates if d is not None]
    cond = F.col(column).isin(real) if real else F.lit(False)
    if any(d is None for d in dates):
        cond = cond | F.col(column).isNull()
    return cond


def distinct_dates(df: DataFrame, column: str) -> list[date | None]:
    """The distinct dates of a column.  Bounded by the calendar span of the data."""
    return [r[0] for r in df.select(column).distinct().collect()]


def clear_partitions(
    spark: SparkSession, root: str, layer: str, column: str, dates, schema: T.StructType
) -> None:
    """Replace the listed date partitions with empty ones."""
    data_schema = T.StructType([f for f in schema.fields if f.name != column])
    empty = spark.createDataFrame([], data_schema)
    for d in dates:
        value = NULL_PARTITION if d is None else d.isoformat()
        empty.write.mode("overwrite").parquet(f"{layer_path(root, layer)}/{column}={value}")


def merge_by_key(
    spark: SparkSession,
    root: str,
    layer: str,
    incoming: DataFrame,
    schema: T.StructType,
    key: Sequence[str] = ("file_name", "line_no"),
    order: str = "loaded_at",
    date_col: str = "DT_REFE",
    remember: Callable[[list[date | None]], list[date | None]] = list,
) -> list[date | None]:
    """Upsert ``incoming`` into the layer by ``key``; the greatest ``order`` wins.

    Returns the dates whose partitions were rewritten.  An older row never
    replaces a newer one, so merging deliveries in any order or grouping
    gives the same layer.  ``remember`` gets those dates before anything is
    written, and returns them with any that an earlier, stopped attempt had.
    """
    key = list(key)
    incoming = incoming.select(*schema.fieldNames())
    try:
        current = read_layer(spark, root, layer, schema)
    except FileNotFoundError:
        touched = remember(distinct_dates(incoming, date_col))
        merged = latest_delivery(incoming, key, order).select(*schema.fieldNames())
        write_layer(merged, root, layer, date_col, mode="static", sort_by=key)
        return touched
    older = current.select(*key, date_col).join(incoming.select(*key).distinct(), key, "left_semi")
    touched = remember(distinct_dates(older.select(date_col).unionByName(incoming.select(date_col)), date_col))
    affected = current.where(dates_filter(date_col, touched))
    merged = (
        latest_delivery(affected.unionByName(incoming), key, order)
        .select(*schema.fieldNames())
        .checkpoint()
    )
    write_layer(merged, root, layer, date_col, mode="dynamic", sort_by=key)
    kept = set(distinct_dates(merged, date_col))
    emptied = [d for d in touched if d not in kept]
    if emptied:
        clear_partitions(spark, root, layer, date_col, emptied, schema)
    return touched
