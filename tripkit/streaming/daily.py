"""Daily trip summary maintained over delivered rows read as a stream.

Rows arrive as Parquet files in a landing folder and are read in arrival
order.  A streaming aggregation keeps one running state row per reference
date (no watermark: late rows must still update their day, and the state
is bounded by the number of calendar dates).  In update mode each
micro-batch emits the days it changed; ``foreachBatch`` finishes the
measures and rewrites exactly those gold date partitions.  Rewriting a
partition with the same values is harmless, so a micro-batch replayed
after a restart leaves gold unchanged; the checkpoint makes the source
resume after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripkit.operators import cleaning
from tripkit.operators import trip_schema as ts
from tripkit.operators.summaries import day_figures, day_totals
from tripkit.sources.layers import read_layer, write_layer


def running_day_state(stream: DataFrame) -> DataFrame:
    """Running per-day counts and exact distance sums of a trip stream."""
    return day_totals(cleaning.to_silver(cleaning.to_raw(stream)))


def run_daily_summary(
    spark: SparkSession, landing: str, target_root: str, checkpoint: str, files_per_batch: int = 4
) -> None:
    """Process every file now in ``landing`` (resuming from ``checkpoint``) and stop."""
    stream = (
        spark.readStream.schema(ts.RECORD_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )

    def upsert(batch: DataFrame, _epoch: int) -> None:
        write_layer(day_figures(batch), target_root, "gold", ts.REF_DATE, mode="dynamic")

    query = (
        running_day_state(stream).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_gold(spark: SparkSession, target_root: str) -> DataFrame:
    """The gold layer kept by the stream."""
    return read_layer(spark, target_root, "gold", ts.GOLD_SCHEMA).select(*ts.GOLD_COLUMNS)
