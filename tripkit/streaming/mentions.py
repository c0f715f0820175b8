"""Person mentions of message texts tagged as they arrive.

Texts land as Parquet files and are read as a stream in arrival order.
Each micro-batch is tagged with the saved model (loaded once, never
refitted) and its mentions are written to a folder named after the batch
id with overwrite, so a batch replayed after a restart replaces its own
output instead of appending duplicates.  The checkpoint records which
files were processed.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripkit.operators import tagging

TEXT_SCHEMA = T.StructType([
    T.StructField("text_id", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])


def run_text_tagging(
    spark: SparkSession, model: PipelineModel, landing: str, output: str, checkpoint: str,
    files_per_batch: int = 4,
) -> None:
    """Tag every text file now in ``landing`` (resuming from ``checkpoint``) and stop."""
    stream = spark.readStream.schema(TEXT_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)

    def tag_batch(batch: DataFrame, epoch: int) -> None:
        mentions = tagging.mentions_from_words(tagging.named_words(model, batch))
        mentions.write.mode("overwrite").parquet(f"{output}/batch={epoch}")

    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(tag_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_mentions(spark: SparkSession, output: str) -> DataFrame:
    """All mentions written so far."""
    return spark.read.parquet(output).select("text_id", "mention_no", "start", "end", "mention", "score")
