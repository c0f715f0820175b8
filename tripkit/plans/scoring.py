"""Encoding, decoding and evaluation jobs over the corpus, vocabulary and tagger outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.operators import corpus, encoding, evaluation
from tripkit.plans.corpus import sentences, split_three_ways
from tripkit.session import run_folder, table, use_utc


def vocabulary(spark: SparkSession, data_dir: str) -> encoding.Vocabulary:
    """The sub-word vocabulary, size-checked and broadcast."""
    return encoding.Vocabulary(spark, table(spark, data_dir, "subword_vocab"))


def encoded_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable sentences with sub-word ids, mask, word index and aligned labels."""
    return encoding.encode(corpus.tagged_valid(sentences(spark, data_dir)), vocabulary(spark, data_dir))


def subword_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-length sub-word ids, attention mask and source-word index per usable sentence."""
    return encoded_valid(spark, data_dir).select("sentence_id", "input_ids", "attention_mask", "word_ids")


def align_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label ids for the 128 sub-word positions of each usable sentence."""
    return encoded_valid(spark, data_dir).select("sentence_id", "labels")


def subword_vocab_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin: words, unknown words, pieces and truncated sentences."""
    return encoding.coverage(corpus.tagged_valid(sentences(spark, data_dir)), vocabulary(spark, data_dir))


def encoded_corpus_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, split three ways, encode and label every split; store partitioned by split."""
    root = run_folder(spark, "encoded-corpus")
    checked = corpus.quarantine(sentences(spark, data_dir))
    checked.where(F.col("reason").isNotNull()).select("sentence_id", "reason").write.mode("overwrite").parquet(
        f"{root}/quarantine"
    )
    valid = checked.where(F.col("reason").isNull()).drop("reason")
    split = split_three_ways(valid)
    enc = encoding.encode(split, vocabulary(spark, data_dir)).select(
        "sentence_id", "split", "input_ids", "attention_mask", "word_ids", "labels"
    )
    enc.write.mode("overwrite").partitionBy("split").parquet(f"{root}/encoded")
    return spark.read.parquet(f"{root}/encoded").select(
        "sentence_id", "split", "input_ids", "attention_mask", "word_ids", "labels"
    )


def outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The external tagger scores, with the session pinned to UTC."""
    use_utc(spark)
    return table(spark, data_dir, "tagger_outputs")


def decode_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """True and predicted tags per scoring, ignored positions dropped."""
    scored = evaluation.distinct_scorings(outputs(spark, data_dir))
    return evaluation.decode(scored, encoded_valid(spark, data_dir))


def entity_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity precision, recall and F1 per model version."""
    return evaluation.entity_metrics(decode_predictions(spark, data_dir)).select(
        "model_version", "rows", "true_entities", "pred_entities", "correct", "precision", "recall", "f1"
    )


def evaluate_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest scoring per example and model, decoded and stored; metrics per model and origin."""
    root = run_folder(spark, "evaluation")
    latest = evaluation.latest_scoring(outputs(spark, data_dir))
    decoded = evaluation.decode(latest, encoded_valid(spark, data_dir), keep=("origin",))
    decoded.write.mode("overwrite").parquet(f"{root}/example_tags")
    stored = spark.read.parquet(f"{root}/example_tags")
    metrics = evaluation.metrics_with_total(stored).select(
        "model_version", "origin", "rows", "true_entities", "pred_entities", "correct", "precision", "recall", "f1"
    )
    metrics.write.mode("overwrite").parquet(f"{root}/metrics")
    return spark.read.parquet(f"{root}/metrics")


def model_comparison(spark: SparkSession, data_dir: str, a: str = "ner-a", b: str = "ner-b") -> DataFrame:
    """Both versions on the examples each scored: entity metrics and exact-match share."""
    latest = evaluation.latest_scoring(outputs(spark, data_dir)).where(F.col("model_version").isin(a, b))
    common = latest.groupBy("example_id").agg(F.count_distinct("model_version").alias("k")).where("k = 2")
    both = latest.join(common.select("example_id"), "example_id", "left_semi")
    decoded = evaluation.decode(both, encoded_valid(spark, data_dir))
    counted = evaluation.with_entity_counts(decoded)
    agg = counted.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("examples"),
        F.sum("_true").cast("long").alias("true_entities"),
        F.sum("_pred").cast("long").alias("pred_entities"),
        F.sum("_correct").cast("long").alias("correct"),
        F.avg((F.col("true_tags") == F.col("pred_tags")).cast("double")).alias("exact_match_share"),
    )
    return evaluation.finish_metrics(agg).select(
        "model_version", "examples", "precision", "recall", "f1", "exact_match_share"
    )
