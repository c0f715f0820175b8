"""Versions of ride-log lines: what each line said, and from when until when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripkit.operators import trip_schema as ts
from tripkit.operators.profiling import latest_delivery

KEY = list(ts.LINE_KEY)


def new_versions(rows: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The deliveries in ``rows`` that change a line, with the load time as ``valid_from``.

    ``known`` holds the versions found before.  Deliveries are added in load
    order: those not newer than a line's last known version are taken as seen,
    so adding the same ones again changes nothing.  Rows without a load time
    are left out.
    """
    columns = [*KEY, "valid_from", *ts.SOURCE_COLUMNS]
    seen = rows.where("loaded_at is not null").withColumnRenamed("loaded_at", "valid_from").select(*columns).distinct()
    seen = seen.withColumn("known", F.lit(False))
    if known is not None:
        touched = known.join(rows.select("file_name").distinct(), "file_name", "left_semi")
        last = latest_delivery(touched.select(*columns), order="valid_from")
        seen = seen.union(last.select(*columns).withColumn("known", F.lit(True)))
    line = Window.partitionBy(*KEY)
    said = F.struct(*ts.SOURCE_COLUMNS)
    marked = seen.withColumns({
        "changed": ~said.eqNullSafe(F.lag(said).over(line.orderBy("valid_from", F.desc("known")))),
        "last_known": F.max(F.when(F.col("known"), F.col("valid_from"))).over(line),
    })
    return marked.where("not known and changed and (last_known is null or valid_from > last_known)").select(*columns)


def with_periods(versions: DataFrame) -> DataFrame:
    """Number each line's versions and end each where the next one starts; the last has no end."""
    order = Window.partitionBy(*KEY).orderBy("valid_from")
    return versions.select(
        *KEY, F.row_number().over(order).alias("version"), "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"), *ts.SOURCE_COLUMNS,
    )
