"""Decoding tagger scores and entity-level metrics.

Entities are compared as (start, end) spans per row with array set
operations, then summed per group: a micro average over whole entities
(an entity counts as correct only when both boundaries match).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.functions import tags as T


def latest_scoring(outputs: DataFrame) -> DataFrame:
    """Per (example_id, model_version) the row with the latest scored_at (repeats identical)."""
    best = F.max_by(F.struct("scored_at", "scores"), "scored_at").alias("r")
    return outputs.groupBy("example_id", "model_version").agg(best).select(
        "example_id", "model_version", "r.scored_at", "r.scores"
    )


def distinct_scorings(outputs: DataFrame) -> DataFrame:
    """One row per (example_id, model_version, scored_at): exact repeats count once."""
    return outputs.groupBy("example_id", "model_version", "scored_at").agg(F.first("scores").alias("scores"))


def decode(scored: DataFrame, encoded: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Pair true and predicted tags per example, dropping positions labelled -100.

    ``encoded`` holds sentence_id and aligned ``labels``; the predicted id at
    each position is the arg-max of its scores, first on ties.
    """
    joined = scored.join(
        encoded.select(F.col("sentence_id").alias("example_id"), "labels", *keep), "example_id"
    )
    pairs = F.filter(
        F.arrays_zip(F.col("labels").alias("l"), T.argmax_ids("scores").alias("p")),
        lambda z: z["l"] != T.IGNORE,
    )
    m = T.id_map()
    return joined.select(
        "example_id", "model_version", "scored_at", *keep,
        F.transform(pairs, lambda z: m[z["l"]]).alias("true_tags"),
        F.transform(pairs, lambda z: m[z["p"]]).alias("pred_tags"),
    )


def with_entity_counts(df: DataFrame, true_col: str = "true_tags", pred_col: str = "pred_tags") -> DataFrame:
    """Add true, predicted and matching entity counts per row."""
    t, p = T.entity_spans(true_col), T.entity_spans(pred_col)
    return df.select(
        "*",
        F.size(t).alias("_true"),
        F.size(p).alias("_pred"),
        F.size(F.array_intersect(t, p)).alias("_correct"),
    )


def metric_columns():
    """Precision and recall columns, 0 on empty denominators."""
    prec = F.when(F.col("pred_entities") > 0, F.col("correct") / F.col("pred_entities")).otherwise(0.0)
    rec = F.when(F.col("true_entities") > 0, F.col("correct") / F.col("true_entities")).otherwise(0.0)
    return prec, rec


def finish_metrics(agg: DataFrame) -> DataFrame:
    """Add precision, recall and F1 to summed entity counts."""
    prec, rec = metric_columns()
    out = agg.withColumn("precision", prec.cast("double")).withColumn("recall", rec.cast("double"))
    f1 = F.when(
        (F.col("precision") + F.col("recall")) > 0,
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    ).otherwise(0.0)
    return out.withColumn("f1", f1.cast("double"))


def entity_metrics(decoded: DataFrame, by: Sequence[str] = ("model_version",)) -> DataFrame:
    """Rows, entity counts and micro precision/recall/F1 per group (0 on empty denominators)."""
    counted = with_entity_counts(decoded)
    agg = counted.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("_true").cast("long").alias("true_entities"),
        F.sum("_pred").cast("long").alias("pred_entities"),
        F.sum("_correct").cast("long").alias("correct"),
    )
    return finish_metrics(agg)


def metrics_with_total(decoded: DataFrame, group: str = "origin", total: str = "all") -> DataFrame:
    """Metrics per (model_version, group) plus a ``total`` row per model_version, in one aggregate."""
    counted = with_entity_counts(decoded)
    agg = (
        counted.rollup("model_version", group)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("_true").cast("long").alias("true_entities"),
            F.sum("_pred").cast("long").alias("pred_entities"),
            F.sum("_correct").cast("long").alias("correct"),
            F.grouping(group).alias("_g"),
        )
        .where(F.col("model_version").isNotNull())
        .withColumn(group, F.when(F.col("_g") == 1, F.lit(total)).otherwise(F.col(group)))
        .drop("_g")
    )
    return finish_metrics(agg)
