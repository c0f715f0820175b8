"""Jobs on the persons that texts mention: invented names, how well names are found, and learning from marked ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripkit.operators import corpus, evaluation, marked_corpus, mention_scores, pseudonyms, sampling
from tripkit.operators.tagging import predict_sentences, replace_mentions
from tripkit.plans.corpus import sentences
from tripkit.plans.tagging import cleaned_names, messages, saved_model, stored_split, text_mentions, train_and_save
from tripkit.session import run_folder, table, use_utc

DEFAULT_SEED = 42


def pseudonymize_texts_job(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Message texts with every tagged person's name replaced by an invented one, the same in all texts.

    Three tables are written: the mentions found, the persons with their
    invented names, and the texts.  Only the texts are meant to be shared;
    whoever holds the persons can undo the replacement.
    """
    root, texts = run_folder(spark, "pseudonymized"), messages(spark, data_dir)
    text_mentions(spark, data_dir, texts).write.parquet(f"{root}/mentions")
    mentions = spark.read.parquet(f"{root}/mentions")
    spelled = mentions.select("mention").distinct().withColumn("person", pseudonyms.person_key("mention")).checkpoint()
    pseudonyms.assign_pseudonyms(
        spelled.select("person").distinct(), cleaned_names(table(spark, data_dir, "given_names"), "nome"),
        cleaned_names(table(spark, data_dir, "surnames"), "line"), seed,
    ).write.parquet(f"{root}/persons")
    known = spelled.join(spark.read.parquet(f"{root}/persons"), "person").select("mention", "pseudonym")
    replace_mentions(
        texts, mentions.join(known, "mention"), F.col("pseudonym"), "pseudonymized_body", "n_replaced"
    ).write.parquet(f"{root}/texts")
    return spark.read.parquet(f"{root}/texts")


def _marked_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return table(spark, data_dir, "marked_texts").where("body is not null and marks is not null")


def mention_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the saved tagger on hand-marked texts, apart for names that labelled sentences hold and others."""
    texts = _marked_texts(spark, data_dir).select(F.col("marked_id").alias("text_id"), "body", "marks")
    known = mention_scores.name_words(corpus.valid_sentences(sentences(spark, data_dir)))
    path = f"{run_folder(spark, 'mention-evaluation')}/metrics"
    mention_scores.score_mentions(texts, text_mentions(spark, data_dir, texts), known).write.parquet(path)
    return spark.read.parquet(path)


def _marked_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled sentences of the marked texts with their bodies, stored and read back; faulty texts are stored apart."""
    root = run_folder(spark, "marked-corpus")
    checked = _marked_texts(spark, data_dir).withColumn("reason", marked_corpus.mark_fault())
    checked.where("reason is not null").select("marked_id", "reason").write.parquet(f"{root}/quarantine")
    marked_corpus.labelled_sentences(checked.where("reason is null")).write.parquet(f"{root}/sentences")
    return spark.read.parquet(f"{root}/sentences")


def marked_corpus_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand-marked texts as labelled sentences for the training corpus."""
    return _marked_sentences(spark, data_dir).drop("body")


def tagger_retraining_job(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, ratio: float = 0.1) -> DataFrame:
    """Scores of the saved tagger and of one that also learned from marked texts, on marked texts held out from both.

    A tenth of the distinct bodies is held out with all copies.  The new
    model is saved beside the metrics; ``chosen`` names the better one, and
    the saved one stays in use until someone replaces it.
    """
    root = run_folder(spark, "tagger-retraining")
    marked = _marked_sentences(spark, data_dir)
    split, _ = sampling.holdout(marked, "body", ratio, seed, "held", "kept", ids=marked.select("body").distinct())
    named = split.withColumn("sentence_id", F.concat_ws(":", "marked_id", "sentence_no"))
    known = stored_split(corpus.valid_sentences(sentences(spark, data_dir)), f"{root}/known").where("split = 'train'")
    columns = [F.col("sentence_id").cast("string"), "tokens", "tags"]
    train = known.select(*columns).union(named.where("split = 'kept'").select(*columns)).withColumn("split", F.lit("train"))
    models = {"saved": saved_model(spark, data_dir), "retrained": train_and_save(spark, train, f"{root}/model")}
    held = named.where("split = 'held'").select("sentence_id", "tokens", F.col("tags").alias("true_tags"))
    for name, model in models.items():
        tagged = held.join(predict_sentences(model, held.select("sentence_id", "tokens")), "sentence_id")
        tagged.select(F.lit(name).alias("model"), "true_tags", "pred_tags").write.mode("append").parquet(f"{root}/tagged")
    scores = evaluation.entity_metrics(spark.read.parquet(f"{root}/tagged"), by=("model",))
    better = F.row_number().over(Window.orderBy(F.desc("f1"), F.col("model") != "saved")) == 1  # two rows
    scores.select(
        "model", F.col("rows").alias("sentences"), "true_entities", "pred_entities", "correct", "precision", "recall", "f1", better.alias("chosen")
    ).write.parquet(f"{root}/metrics")
    return spark.read.parquet(f"{root}/metrics")
