"""Labelled-sentence corpus: validation, statistics, lexicons, generation and tagging.

Sentences are rows with ``tokens`` and ``tags`` arrays.  Per-sentence work
uses higher-order array functions (no explode, no shuffle); corpus-wide
statistics explode to one row per entity or tag and aggregate with
map-side combine.  Generation draws every random choice from a seeded
hash of the example id, so a corpus is reproducible on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripkit.functions import tags as T
from tripkit.functions.draws import coin, uniform_index
from tripkit.functions.text import (
    SENTENCE_PUNCTUATION,
    nfc,
    squeeze_ws,
    strip_ws,
    title_case,
    word_tokens,
)
from tripkit.operators.sampling import dense_index



def quarantine(df: DataFrame, tokens: str = "tokens", tags: str = "tags") -> DataFrame:
    """Add ``reason``: the first failing validation check, null for valid rows."""
    return df.withColumn("reason", T.validation_reason(tokens, tags))


def invalid_sentences(df: DataFrame) -> DataFrame:
    """Sentences failing validation, with the first failing reason."""
    return quarantine(df).where(F.col("reason").isNotNull()).select("sentence_id", "reason")


def valid_sentences(df: DataFrame) -> DataFrame:
    """Rows passing every validation check."""
    return df.where(T.validation_reason("tokens", "tags").isNull())


def tagged_valid(df: DataFrame) -> DataFrame:
    """Rows whose tags are usable: non-empty, same length as tokens, known labels."""
    return df.where(T.has_valid_tags("tokens", "tags"))


def tag_distribution(df: DataFrame, group: str = "origin") -> DataFrame:
    """Per (group, tag): token positions and sentences holding the tag."""
    return _occurrences(tagged_valid(df), group, F.col("tags"), "tag", "positions")


def entity_span_stats(df: DataFrame, group: str = "origin") -> DataFrame:
    """Per (group, entity length in tokens): mentions and sentences holding one."""
    lengths = F.transform(T.entity_spans("tags"), lambda s: (s["end"] - s["start"]).cast("int"))
    return _occurrences(tagged_valid(df), group, lengths, "length", "mentions")


def _occurrences(df: DataFrame, group: str, values: Column, value: str, total: str) -> DataFrame:
    """Per (group, value): how often it occurs in the arrays ``values``, and in how many sentences.

    Repeats are counted inside each array, so sentences needn't be grouped first.
    """
    listed = df.select(group, values.alias("_values"))
    counted = F.transform(
        F.array_distinct("_values"),
        lambda v: F.struct(v.alias("value"), F.size(F.filter("_values", lambda x: x == v)).alias("n")),
    )
    each = listed.select(group, F.explode(counted).alias("v"))
    return each.groupBy(group, F.col("v.value").alias(value)).agg(
        F.sum("v.n").alias(total), F.count(F.lit(1)).alias("sentences")
    )


def duplicate_groups(df: DataFrame) -> DataFrame:
    """Groups of valid sentences with identical token lists: kept id, copies, label variants.

    A heavily repeated sentence is combined map-side before the shuffle,
    so each task sends one partial row per distinct token list.
    """
    v = tagged_valid(df)
    groups = v.groupBy("tokens").agg(
        F.min("sentence_id").alias("kept_id"),
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("tags").alias("label_variants"),
    )
    return groups.where(F.col("copies") >= 2).select("kept_id", "copies", "label_variants")


def deduplicated(df: DataFrame) -> DataFrame:
    """One valid sentence per token list: the one with the smallest id."""
    v = tagged_valid(df)
    best = v.groupBy("tokens").agg(F.min_by(F.struct(*[c for c in v.columns]), "sentence_id").alias("r"))
    return best.select("r.*")


def encode_labels(df: DataFrame) -> DataFrame:
    """Label ids of each sentence's tags and the tags decoded back."""
    ids = T.tags_to_ids("tags")
    return df.select("sentence_id", ids.alias("label_ids")).withColumn(
        "decoded", T.ids_to_tags("label_ids")
    )


def entity_names(df: DataFrame, tokens: str = "tokens", tags: str = "tags") -> DataFrame:
    """Add ``names``: the distinct entity texts in order of first appearance."""
    return df.withColumn("names", F.array_distinct(T.span_texts(tokens, T.entity_spans(tags))))


def bio_tag_modes(df: DataFrame) -> DataFrame:
    """Re-tag each sentence from its own entity names by both rules: two rows per sentence."""
    named = entity_names(tagged_valid(df))
    both = named.select(
        "sentence_id",
        T.tag_first_word("tokens", "names").alias("first_word"),
        T.tag_whole_names("tokens", "names").alias("whole_name"),
    )
    return both.unpivot("sentence_id", ["first_word", "whole_name"], "mode", "tags")


def name_leakage(split_rows: DataFrame) -> DataFrame:
    """Entity names in validation and test, with occurrences and whether train has them."""
    ents = split_rows.select(
        "split", F.explode(T.span_texts("tokens", T.entity_spans("tags"))).alias("entity")
    )
    train_names = ents.where(F.col("split") == "train").select("entity").distinct()
    held = ents.where(F.col("split") != "train").groupBy("split", "entity").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    return held.join(
        train_names.withColumn("seen_in_train", F.lit(True)), "entity", "left"
    ).select("split", "entity", "occurrences", F.coalesce("seen_in_train", F.lit(False)).alias("seen_in_train"))


# ---------------------------------------------------------------- lexicons


def first_name_values(given_names: DataFrame) -> DataFrame:
    """The name column (second by position), nulls dropped, in ``seq`` order."""
    name_col = given_names.columns[1]
    return given_names.where(F.col(name_col).isNotNull()).select(
        F.col(given_names.columns[0]).alias("seq"), F.col(name_col).alias("value")
    )


def strip_entries(df: DataFrame, value: str, order: str) -> DataFrame:
    """Strip surrounding Unicode white space, drop blanks, keep repeats and case."""
    return df.select(F.col(order), strip_ws(value).alias("entry")).where(F.length("entry") > 0)


def lexicon(df: DataFrame, value: str, order: str, name: str) -> DataFrame:
    """An indexed lexicon: (lexicon, idx 0-based in source order, entry)."""
    stripped = strip_entries(df, value, order)
    return dense_index(stripped, order).select(F.lit(name).alias("lexicon"), "idx", "entry")


def lexicons(given_names: DataFrame, surnames: DataFrame) -> DataFrame:
    """Both indexed lexicons (first names and surnames) in one table."""
    first = lexicon(first_name_values(given_names), "value", "seq", "nome")
    last = lexicon(surnames, "line", "line_no", "sobrenome")
    return first.unionByName(last)


def normalize_first_names(given_names: DataFrame) -> DataFrame:
    """Merge first-name variants: NFC, strip, title case; rows, registrations, sexes.

    NFC runs as an Arrow-batched pandas UDF over distinct raw names only,
    then joins back, so Python sees each spelling once.
    """
    raw = given_names.where(F.col("nome").isNotNull())
    spellings = (
        raw.select("nome").distinct()
        .withColumn("composed", strip_ws(nfc("nome")))
        .withColumn("norm", title_case("composed"))
    )
    mapped = raw.join(spellings, "nome").where(F.length("norm") > 0)
    return mapped.groupBy(F.col("norm").alias("name")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("ocorrencias").alias("registrations"),
        F.array_sort(F.collect_set("sexo")).alias("sexes"),
    )


# ---------------------------------------------------------------- generation


def sample_entities(
    spark, n: int, seed: int, first_names: DataFrame, surnames: DataFrame, cities: DataFrame,
    surname_p: float = 0.5, second_p: float = 0.3,
) -> DataFrame:
    """Per example 0..n-1: a person, an optional second person and a city.

    Lexicons are indexed tables (idx, entry).  Each choice is a seeded hash
    draw of the example id mapped to a lexicon index and resolved with an
    equi-join.
    """
    sizes = {}
    for key, lx in (("first", first_names), ("last", surnames), ("city", cities)):
        sizes[key] = lx.count()
        if sizes[key] == 0:
            raise ValueError(f"lexicon {key!r} is empty")
    ex = spark.range(n).withColumnRenamed("id", "example_id")
    ex = ex.select(
        "example_id",
        uniform_index(seed, "first1", "example_id", sizes["first"]).alias("f1"),
        F.when(coin(seed, "has_last1", "example_id", surname_p),
               uniform_index(seed, "last1", "example_id", sizes["last"])).alias("l1"),
        F.when(coin(seed, "has_second", "example_id", second_p),
               uniform_index(seed, "first2", "example_id", sizes["first"])).alias("f2"),
        uniform_index(seed, "last2", "example_id", sizes["last"]).alias("l2_any"),
        coin(seed, "has_last2", "example_id", surname_p).alias("has_l2"),
        uniform_index(seed, "city", "example_id", sizes["city"]).alias("c"),
    ).withColumn("l2", F.when(F.col("f2").isNotNull() & F.col("has_l2"), F.col("l2_any")))

    def look(df, lx, key, out):
        # Examples without this name look for a key of their own, so they don't meet in one task.
        names = lx.select(F.col("idx").alias("_idx"), F.col("entry").alias(out))
        wanted = F.coalesce(F.col(key), -1 - F.col("example_id"))
        return df.withColumn("_key", wanted).join(names, F.col("_key") == F.col("_idx"), "left").drop("_key", "_idx")

    ex = look(ex, first_names, "f1", "first1")
    ex = look(ex, surnames, "l1", "last1")
    ex = look(ex, first_names, "f2", "first2")
    ex = look(ex, surnames, "l2", "last2")
    ex = look(ex, cities, "c", "cidade")
    nome = title_case(F.concat_ws(" ", "first1", "last1"))
    nome2 = F.when(F.col("first2").isNotNull(), title_case(F.concat_ws(" ", "first2", "last2")))
    return ex.select("example_id", nome.alias("nome"), nome2.alias("nome2"), "cidade")


def render_templates(entities: DataFrame, templates: DataFrame, seed: int) -> DataFrame:
    """Fill a uniformly drawn template per example and normalise white space."""
    indexed = dense_index(templates, "template_id")
    size = indexed.count()
    if size == 0:
        raise ValueError("no templates")
    picked = entities.withColumn("t", uniform_index(seed, "template", "example_id", size))
    joined = picked.join(
        indexed.select(F.col("idx").alias("t"), "template_id", "template"), "t"
    )
    filled = F.replace(
        F.replace(
            F.replace(F.col("template"), F.lit("{nome}"), F.col("nome")),
            F.lit("{nome2}"), F.coalesce("nome2", F.lit("")),
        ),
        F.lit("{cidade}"), F.col("cidade"),
    )
    return joined.select(
        "example_id", "template_id", "nome", "nome2", "cidade", squeeze_ws(filled).alias("sentence")
    )


def label_sentences(rendered: DataFrame) -> DataFrame:
    """Tokens of each sentence and person tags by the whole-name rule."""
    names = F.filter(
        F.array(squeeze_ws("nome"), squeeze_ws("nome2")), lambda x: x.isNotNull() & (F.length(x) > 0)
    )
    with_tokens = rendered.withColumn("tokens", word_tokens("sentence", SENTENCE_PUNCTUATION))
    return with_tokens.withColumn("tags", T.tag_whole_names("tokens", names))
