"""Places of the ride log: one for all spellings that differ only in case, white space or Unicode form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.functions.text import MISSING_MARKERS, nfc, squeeze_ws
from tripkit.functions.times import reference_date
from tripkit.operators import trip_schema as ts


def place_spellings(df: DataFrame) -> DataFrame:
    """Each spelling of a place with the ``place`` it stands for, its pick-ups, drop-offs and first and last date.

    Rows are counted by spelling first, so text is composed once for each
    spelling.  Nulls, blanks and markers for a missing place are left out.
    """
    ends = F.array(
        F.struct(F.col(ts.PICKUP).alias("spelling"), F.lit(1).alias("pickup")),
        F.struct(F.col(ts.DROPOFF).alias("spelling"), F.lit(0).alias("pickup")),
    )
    counted = (
        df.select(reference_date(ts.START).alias("day"), F.inline(ends)).where("spelling is not null")
        .groupBy("spelling").agg(
            F.sum("pickup").alias("pickups"), F.sum(1 - F.col("pickup")).alias("dropoffs"),
            F.min("day").alias("first_date"), F.max("day").alias("last_date"),
        )
    )
    named = counted.withColumn("composed", nfc("spelling")).withColumn("place", squeeze_ws(F.lower("composed")))
    return named.where(~F.col("place").isin("", *MISSING_MARKERS)).drop("composed")


def merge_spellings(spellings: DataFrame) -> DataFrame:
    """One row for each place, named by its most frequent spelling (of equal ones, the first in code-point order)."""
    often = F.struct(-(F.col("pickups") + F.col("dropoffs")), "spelling")
    return spellings.groupBy("place").agg(
        F.min_by("spelling", often).alias("name"), F.count("*").alias("spellings"),
        F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"),
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
    )
