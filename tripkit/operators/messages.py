"""Reports over free message texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.functions.text import is_blank
from tripkit.functions.times import month_start


def message_profile(df: DataFrame) -> DataFrame:
    """Per (channel, month of receipt): messages, null and blank bodies, characters, distinct bodies."""
    body = F.col("body")
    return (
        df.withColumn("mes", month_start(F.to_date("received_at")))
        .groupBy("channel", "mes")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(body.isNull()).alias("null_bodies"),
            F.count_if(body.isNotNull() & is_blank(body)).alias("blank_bodies"),
            F.coalesce(F.sum(F.length(body)), F.lit(0)).cast("long").alias("chars"),
            F.count_distinct(body).alias("distinct_bodies"),
        )
    )


def duplicate_bodies(df: DataFrame) -> DataFrame:
    """Groups of two or more messages with exactly the same non-blank body.

    Counts and the smallest id combine map-side, so a body repeated in a
    large share of rows costs one partial row per task before the shuffle.
    """
    kept = df.where(F.col("body").isNotNull() & ~is_blank("body"))
    groups = kept.groupBy("body").agg(
        F.min("text_id").alias("first_text_id"),
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("channel").alias("channels"),
    )
    return groups.where(F.col("copies") >= 2).select(
        "first_text_id", "copies", "channels", F.length("body").cast("long").alias("body_chars")
    )


def approx_distinct_bodies(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null bodies per channel."""
    return df.where(F.col("body").isNotNull()).groupBy("channel").agg(
        F.approx_count_distinct("body", rsd).cast("double").alias("bodies_estimate")
    )
