"""Training the person tagger and applying it to message texts.

The model is saved under the shared work root, in a folder named after its
training data and features, so scoring jobs load it from storage instead of
refitting, and changed data or features get a new model.
"""

from __future__ import annotations

import hashlib

from py4j.protocol import Py4JJavaError
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tripkit.functions.text import SENTENCE_PUNCTUATION, nfc, strip_ws, title_case, word_tokens
from tripkit.operators import corpus, evaluation, tagging
from tripkit.operators import messages as msg
from tripkit.plans.corpus import sentences, split_three_ways
from tripkit.session import is_missing_path, run_folder, shared_root, spread, table, use_utc

#: Words of several shapes, whose features tell versions of the tagger apart.
PROBE = ("Ana", "de", "Sá-Lima", "ligou", "às", "18", ",", "OK")


def model_path(spark: SparkSession, data_dir: str) -> str:
    """Where the tagger trained on this folder's sentences, as they are now, is stored.

    The name is made from each file's path, size and time of change, and from
    the features that a probe sentence gets.
    """
    files = spark.read.parquet(f"{data_dir.rstrip('/')}/tagged_sentences.parquet").select(
        F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").alias("file")
    ).distinct()
    seen = files.agg(F.count("*"), F.sum(F.col("file").cast("decimal(38,0)"))).first()
    probe = spark.range(1).select(F.array(*map(F.lit, PROBE)).alias("tokens"))
    features = tagging.add_word_features(probe).first()["feats"]
    digest = hashlib.sha1(repr((*seen, tagging.NUM_FEATURES, features)).encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/tagger-model-{digest}"


def _evaluate(model: PipelineModel, split_rows: DataFrame) -> DataFrame:
    pred = tagging.predict_sentences(model, split_rows.select("sentence_id", "tokens"))
    joined = split_rows.select("sentence_id", "split", F.col("tags").alias("true_tags")).join(pred, "sentence_id")
    m = evaluation.entity_metrics(joined, by=("split",))
    return m.select(F.col("split"), F.col("rows").alias("sentences"), "precision", "recall", "f1")


def train_and_save(spark: SparkSession, split_rows: DataFrame, path: str) -> PipelineModel:
    """Fit the tagger on the train split, save it, and return it loaded from storage."""
    model = tagging.fit_tagger(split_rows.where(F.col("split") == "train"))
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def stored_split(valid: DataFrame, root: str) -> DataFrame:
    """Sentences labelled train, validation or test; they are checked once and stored, as they are read several times."""
    valid.select("sentence_id", "tokens", "tags", "origin").write.parquet(f"{root}/sentences")
    return split_three_ways(valid.sparkSession.read.parquet(f"{root}/sentences"))


def tagger_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid rows, split three ways, fit on train, save, score every split."""
    use_utc(spark)
    root = run_folder(spark, "tagger-training")
    checked = corpus.quarantine(sentences(spark, data_dir))
    checked.where(F.col("reason").isNotNull()).select("sentence_id", "reason").write.mode("overwrite").parquet(
        f"{root}/quarantine"
    )
    split = stored_split(checked.where(F.col("reason").isNull()), root)
    model = train_and_save(spark, split, model_path(spark, data_dir))
    metrics = _evaluate(model, split)
    metrics.write.mode("overwrite").parquet(f"{root}/metrics")
    return spark.read.parquet(f"{root}/metrics")


def train_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the train split of the usable rows, save, and score the reloaded model on validation."""
    root = run_folder(spark, "tagger")
    split = stored_split(corpus.tagged_valid(sentences(spark, data_dir)), root)
    model = train_and_save(spark, split, f"{root}/model")
    return _evaluate(model, split.where(F.col("split") == "validation"))


def saved_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The saved tagger for this data; trained once by the training job if absent."""
    path = model_path(spark, data_dir)
    try:
        return PipelineModel.load(path)
    except (AnalysisException, Py4JJavaError) as error:
        if not is_missing_path(error):
            raise
        tagger_training_job(spark, data_dir)
        return PipelineModel.load(path)


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message table, with the session pinned to UTC."""
    use_utc(spark)
    return table(spark, data_dir, "message_texts")


def tag_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag and confidence for every word of every non-null message body."""
    model = saved_model(spark, data_dir)
    texts = spread(messages(spark, data_dir).where(F.col("body").isNotNull()))
    toks = texts.select("text_id", word_tokens("body", SENTENCE_PUNCTUATION).alias("tokens"))
    return tagging.predict_words(model, tagging.context_rows(toks, "text_id")).select("text_id", "position", "token", "tag", "score")


def text_mentions(spark: SparkSession, data_dir: str, texts: DataFrame | None = None) -> DataFrame:
    """Person mentions of message texts tagged by the saved model."""
    model = saved_model(spark, data_dir)
    texts = messages(spark, data_dir) if texts is None else texts
    return tagging.mentions_from_words(tagging.named_words(model, texts))


def text_tagging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every message, merge words into mentions with offsets and scores, store them."""
    path = f"{run_folder(spark, 'text-tagging')}/mentions"
    text_mentions(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def mask_person_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bodies with each tagged mention replaced by a placeholder; stored and returned."""
    texts = messages(spark, data_dir)
    masked = tagging.mask_mentions(texts, text_mentions(spark, data_dir, texts))
    path = f"{run_folder(spark, 'masked')}/texts"
    masked.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def top_mentions(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The 100 most frequent mention texts with occurrences and texts."""
    m = text_mentions(spark, data_dir)
    agg = m.groupBy("mention").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("text_id").alias("texts")
    )
    top = agg.orderBy(F.desc("occurrences"), F.asc("mention")).limit(k)
    w = Window.orderBy(F.desc("occurrences"), F.asc("mention"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "mention", "occurrences", "texts")


def group_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions of usable labelled sentences with offsets in the space-joined text."""
    return tagging.sentence_mentions(corpus.tagged_valid(sentences(spark, data_dir)))


def cleaned_names(df: DataFrame, col: str) -> DataFrame:
    """(entry) of a name column: composed, stripped, in title case, without nulls and blanks."""
    composed = df.where(F.col(col).isNotNull()).select(strip_ws(nfc(col)).alias("c")).where(F.length("c") > 0)
    return composed.select(title_case("c").alias("entry"))


def lexicon_tag_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary baseline: a known first name followed by known surnames."""
    firsts = cleaned_names(table(spark, data_dir, "given_names"), "nome")
    lasts = cleaned_names(table(spark, data_dir, "surnames"), "line")
    texts = messages(spark, data_dir).where(F.col("body").isNotNull())
    composed = texts.select("text_id", nfc("body").alias("b"))
    toks = composed.select("text_id", F.posexplode(word_tokens("b", SENTENCE_PUNCTUATION)).alias("position", "token"))
    return tagging.lexicon_mentions(toks, firsts, lasts)


def message_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel and month: messages, null and blank bodies, characters, distinct bodies."""
    return msg.message_profile(messages(spark, data_dir))


def duplicate_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of messages with the same non-blank body."""
    return msg.duplicate_bodies(messages(spark, data_dir))


def approx_distinct_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct bodies per channel (HyperLogLog++)."""
    return msg.approx_distinct_bodies(messages(spark, data_dir))


def tagger_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the saved tagger on the test split, per origin.

    The split is the training job's own (same validity rule and seeds), so
    no sentence seen in fitting is scored.  One row per (origin, true tag,
    predicted tag): token positions, and their share of that true tag's
    positions in the origin.
    """
    model = saved_model(spark, data_dir)
    valid = corpus.valid_sentences(sentences(spark, data_dir))
    test = stored_split(valid, run_folder(spark, "tagger-errors")).where(F.col("split") == "test")
    pred = tagging.predict_sentences(model, test.select("sentence_id", "tokens"))
    pairs = test.select("sentence_id", "origin", "tags").join(pred, "sentence_id").select(
        "origin", F.explode(F.arrays_zip(F.col("tags").alias("t"), F.col("pred_tags").alias("p"))).alias("z")
    )
    counts = pairs.groupBy("origin", F.col("z.t").alias("true_tag"), F.col("z.p").alias("pred_tag")).agg(
        F.count(F.lit(1)).alias("positions")
    )
    per_true = Window.partitionBy("origin", "true_tag")
    return counts.withColumn("share", F.col("positions") / F.sum("positions").over(per_true))


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: tagged mentions and how many the name lexicons already know.

    Mentions are those of ``text_mentions`` (saved model).  ``first_known``
    counts mentions whose first word is a normalized first name;
    ``last_known`` counts multi-word mentions whose last word is a
    normalized surname.  Lexicon sets are joined by word.
    """
    texts = messages(spark, data_dir)
    m = text_mentions(spark, data_dir, texts).join(texts.select("text_id", "channel"), "text_id")
    words = F.split(nfc("mention"), " ")
    m = m.select("channel", F.get(words, 0).alias("first"),
                 F.when(F.size(words) > 1, F.element_at(words, -1)).alias("last"))
    firsts = cleaned_names(table(spark, data_dir, "given_names"), "nome").distinct()
    lasts = cleaned_names(table(spark, data_dir, "surnames"), "line").distinct()

    def known(df, col, names, flag):
        s = names.select(F.col("entry").alias(col)).withColumn(flag, F.lit(True))
        return df.join(s, col, "left")

    m = known(known(m, "first", firsts, "fk"), "last", lasts, "lk")
    return m.groupBy("channel").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count_if(F.coalesce("fk", F.lit(False))).alias("first_known"),
        F.count("last").alias("multi_word"),
        F.count_if(F.coalesce("lk", F.lit(False))).alias("last_known"),
    )
