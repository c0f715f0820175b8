"""Scores of person mentions found in texts against names marked by hand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripkit.functions import tags as T
from tripkit.operators.tagging import word_spans


def valid_marks(texts: DataFrame, key: str = "text_id", body: str = "body", marks: str = "marks") -> DataFrame:
    """(key, start, end) of every mark that lies within its text and isn't empty, each once."""
    marked = texts.select(key, F.length(body).alias("_length"), F.explode(marks).alias("m"))
    inside = F.expr("m.start >= 0 and m.start < m.end and m.end <= _length")
    return marked.where(inside).select(key, "m.start", "m.end").distinct()


def name_words(sentences: DataFrame) -> DataFrame:
    """The distinct words tagged as part of a person's name in labelled sentences."""
    pairs = F.explode(F.arrays_zip(F.col("tokens").alias("token"), F.col("tags").alias("tag")))
    return sentences.select(pairs.alias("w")).where(F.col("w.tag") != T.LABELS[0]).select("w.token").distinct()


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(0.0)


def score_mentions(texts: DataFrame, mentions: DataFrame, known: DataFrame, key: str = "text_id", body: str = "body") -> DataFrame:
    """Precision, recall and F1 of ``mentions`` against the marks of ``texts``, for known and new names and for all.

    A mention is correct if a mark has the same start and end.  A span is
    'seen' if any of its words is in ``known`` (token), else 'unseen'.  All
    three groups have a row, also without spans.
    """
    marks = valid_marks(texts, key, body).withColumns({"marked": F.lit(1), "predicted": F.lit(0)})
    found = mentions.select(key, "start", "end", F.lit(0).alias("marked"), F.lit(1).alias("predicted"))
    spans = marks.unionByName(found).groupBy(key, "start", "end").agg(F.max("marked").alias("marked"), F.sum("predicted").alias("predicted"))
    name = F.substring(F.col(body), F.col("start") + 1, F.col("end") - F.col("start"))
    named = spans.join(texts.select(key, body), key).select(key, "start", "end", "marked", "predicted", word_spans(name).alias("words"))
    words = named.select(key, "start", "end", "marked", "predicted", F.explode_outer("words.token").alias("token"))
    grouped = (
        words.join(known.withColumn("_known", F.lit(1)), "token", "left")
        .groupBy(key, "start", "end", "marked", "predicted").agg(F.max("_known").alias("_known"))
        .select(F.when(F.col("_known") == 1, "seen").otherwise("unseen").alias("name_group"), "marked", "predicted")
    )
    each = grouped.withColumn("name_group", F.explode(F.array("name_group", F.lit("all"))))
    sums = each.groupBy("name_group").agg(
        F.sum("marked").alias("marked"), F.sum("predicted").alias("predicted"), F.sum(F.col("marked") * F.col("predicted")).alias("correct")
    )
    groups = texts.sparkSession.createDataFrame([("seen",), ("unseen",), ("all",)], "name_group string")
    counts = groups.join(sums, "name_group", "left").na.fill(0)
    p, r = _share(F.col("correct"), F.col("predicted")), _share(F.col("correct"), F.col("marked"))
    scored = counts.withColumns({"precision": p, "recall": r})
    return scored.withColumn("f1", _share(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
