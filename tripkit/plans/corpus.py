"""Corpus jobs and reports over ``tagged_sentences`` and the lexicon tables.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.  Jobs
that store files write under a fresh folder of the shared work root.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit.functions.text import DEFAULT_PUNCTUATION, word_tokens
from tripkit.operators import corpus, sampling
from tripkit.session import run_folder, table, use_utc
from tripkit.sources import corpus_files

log = logging.getLogger("tripkit")

DEFAULT_SEED = 7
DEFAULT_EXAMPLES = 5000


def sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled sentence table, with the session pinned to UTC."""
    use_utc(spark)
    return table(spark, data_dir, "tagged_sentences")


def report_sizes(label: str, sizes: dict[str, int]) -> None:
    """Log the sizes of a split."""
    log.warning("%s split sizes: %s", label, sizes)


def holdout_split(spark: SparkSession, data_dir: str, ratio: float = 0.1, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly floor(n * ratio) sentences to validation, uniformly for the seed."""
    out, sizes = sampling.holdout(
        sentences(spark, data_dir).select("sentence_id"), "sentence_id", ratio, seed, "validation", "train"
    )
    report_sizes("holdout", sizes)
    return out.select("sentence_id", "split")


def split_three_ways(df: DataFrame, test_seed: int = DEFAULT_SEED) -> DataFrame:
    """Label rows train, validation or test with exact sizes; sizes are logged."""
    out, sizes = sampling.three_way(df, "sentence_id", test_seed=test_seed)
    report_sizes("three-way", sizes)
    return out


def three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test holdout of floor(0.1 n), then ceil(0.1 of the rest) validation (seed 42)."""
    return split_three_ways(sentences(spark, data_dir).select("sentence_id")).select("sentence_id", "split")


def validate_corpus(spark: SparkSession, df: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write valid rows as the clean corpus and the others with their reason; read both back."""
    checked = corpus.quarantine(df)
    checked.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(f"{root}/clean")
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/clean"), spark.read.parquet(f"{root}/quarantine")


def corpus_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid sentences with their first failing reason; clean and quarantined rows are stored."""
    _, bad = validate_corpus(spark, sentences(spark, data_dir), run_folder(spark, "corpus-validation"))
    return bad.select("sentence_id", "reason")


def corpus_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated token lists; the deduplicated corpus is stored alongside."""
    df = sentences(spark, data_dir)
    root = run_folder(spark, "corpus-dedup")
    corpus.deduplicated(df).write.mode("overwrite").parquet(f"{root}/deduplicated")
    return corpus.duplicate_groups(df)


def name_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity names in validation and test, and whether training also has them."""
    split = split_three_ways(corpus.tagged_valid(sentences(spark, data_dir)))
    return corpus.name_leakage(split)


def tag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin and tag: token positions and sentences holding the tag."""
    return corpus.tag_distribution(sentences(spark, data_dir))


def entity_span_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin and entity length: mentions and sentences holding one."""
    return corpus.entity_span_stats(sentences(spark, data_dir))


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags mapped to label ids and back."""
    return corpus.encode_labels(sentences(spark, data_dir))


def bio_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable sentence re-tagged from its own names by the first-word and whole-name rules."""
    return corpus.bio_tag_modes(sentences(spark, data_dir))


def tokenize_words(spark: SparkSession, data_dir: str, punctuation=DEFAULT_PUNCTUATION) -> DataFrame:
    """Word tokens of each message body, with periods and commas split off."""
    texts = table(spark, data_dir, "message_texts")
    return texts.select("text_id", word_tokens("body", punctuation).alias("tokens"))


# ---------------------------------------------------------------- lexicons


def lexicon_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """First names merged after NFC, stripping and title case, with counts and sexes."""
    return corpus.normalize_first_names(table(spark, data_dir, "given_names"))


def lexicon_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surname lines stripped of surrounding white space, blanks dropped, repeats kept."""
    return corpus.strip_entries(table(spark, data_dir, "surnames"), "line", "line_no")


def lexicon_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the name column as a text file, one value per line; read it back numbered."""
    path = f"{run_folder(spark, 'lexicon-export')}/nomes"
    values = corpus.first_name_values(table(spark, data_dir, "given_names"))
    corpus_files.write_text_lines(values, "value", "seq", path)
    return corpus_files.read_text_lines(spark, path)


def build_lexicons(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Export first names to text, read them back, and store both lexicons indexed."""
    given = table(spark, data_dir, "given_names")
    corpus_files.write_text_lines(corpus.first_name_values(given), "value", "seq", f"{root}/nomes_txt")
    exported = corpus_files.read_text_lines(spark, f"{root}/nomes_txt")
    first = corpus.lexicon(exported, "value", "line_no", "nome")
    last = corpus.lexicon(table(spark, data_dir, "surnames"), "line", "line_no", "sobrenome")
    first.unionByName(last).write.mode("overwrite").partitionBy("lexicon").parquet(f"{root}/lexicons")
    return spark.read.parquet(f"{root}/lexicons").select("lexicon", "idx", "entry")


def lexicon_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both lexicons built from their sources and stored as indexed tables."""
    return build_lexicons(spark, data_dir, run_folder(spark, "lexicons"))


def _generation_inputs(spark: SparkSession, data_dir: str):
    given = table(spark, data_dir, "given_names")
    first = corpus.lexicon(corpus.first_name_values(given), "value", "seq", "nome").drop("lexicon")
    last = corpus.lexicon(table(spark, data_dir, "surnames"), "line", "line_no", "sobrenome").drop("lexicon")
    cities_raw = table(spark, data_dir, "city_names").where(F.col("city").isNotNull())
    cities = sampling.dense_index(cities_raw, "city_id").select("idx", F.col("city").alias("entry"))
    return first, last, cities


def sample_entities(spark: SparkSession, data_dir: str, n: int = DEFAULT_EXAMPLES, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per example: a person, an optional second person and a city, drawn with a seed."""
    first, last, cities = _generation_inputs(spark, data_dir)
    return corpus.sample_entities(spark, n, seed, first, last, cities)


def render_templates(spark: SparkSession, data_dir: str, n: int = DEFAULT_EXAMPLES, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per example: a uniformly drawn template filled with its names and city."""
    ents = sample_entities(spark, data_dir, n, seed)
    return corpus.render_templates(ents, table(spark, data_dir, "sentence_templates"), seed)


def labelled_corpus_job(
    spark: SparkSession, data_dir: str, n: int = DEFAULT_EXAMPLES, seed: int = DEFAULT_SEED, ratio: float = 0.1
) -> DataFrame:
    """Lexicons -> sampled people and cities -> sentences -> tokens and tags -> test holdout -> JSON Lines."""
    rendered = render_templates(spark, data_dir, n, seed)
    labelled = corpus.label_sentences(rendered)
    ids = spark.range(n).withColumnRenamed("id", "example_id")
    split, sizes = sampling.holdout(labelled, "example_id", ratio, seed, "test", "train", ids=ids)
    report_sizes("labelled corpus", sizes)
    path = f"{run_folder(spark, 'labelled-corpus')}/corpus"
    out = split.select("example_id", "split", "sentence", "tokens", "tags")
    corpus_files.write_json_lines(out, path, "split")
    schema = "example_id bigint, sentence string, tokens array<string>, tags array<string>, split string"
    back = spark.read.schema(schema).json(path)
    return back.select("example_id", "split", "sentence", "tokens", "tags")


def json_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sentences as JSON Lines, one folder per origin, and read them back."""
    path = f"{run_folder(spark, 'json-write')}/sentences"
    df = sentences(spark, data_dir).select("sentence_id", "tokens", "tags", "origin")
    corpus_files.write_json_lines(df, path, "origin")
    schema = T.StructType(corpus_files.SENTENCE_SCHEMA.fields + [T.StructField("origin", T.StringType())])
    return corpus_files.read_json(spark, path, schema).select("sentence_id", "origin", "tokens", "tags")

