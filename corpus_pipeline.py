"""The training-data pipeline: from raw documents to packed sequences of tokens.

Each stage takes the documents that the one before kept, and all but the last
return the columns of ``documents``.  ``run`` writes every stage's result and
reads it back, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.mixing import mix
from tripkit.llm.near_duplicates import near_duplicates, text_key
from tripkit.llm.packing import pack, token_pieces
from tripkit.llm.personal_data import find_personal_data, mask
from tripkit.llm.quality_rules import judge
from tripkit.llm.running import stored
from tripkit.llm.token_ids import tokenizer_path
from tripkit.session import table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that fail the base test or a quality rule learned from ``labels``."""
    judged = judge(docs, table(spark, data_dir, "labels"), keep=docs.columns)
    return judged.where("kept").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave one document of each group of near duplicates, the one with the smallest doc_id.

    A doc_id stands for one text; if it was delivered several times, one row stays.  Rows
    without a doc_id or a text stay.
    """
    key = ["doc_id", "_text_key"]
    found = stored(near_duplicates(docs).withColumnRenamed("text_key", "_text_key"), "near-duplicates")
    gone = found.where("not kept").select(*key)
    repeated = stored(found.where("kept").groupBy(*key).count().where("count > 1").select(*key), "repeated-rows")
    keyed = docs.withColumn("_text_key", text_key())
    single = keyed.join(gone.union(repeated), key, "left_anti").select(*docs.columns)
    return single.union(keyed.join(repeated, key, "left_semi").dropDuplicates(key).select(*docs.columns))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and secrets in texts by their kind, and count characters anew."""
    found = find_personal_data(docs).select("row.*", mask(F.col("row.text"), F.col("spans")).alias("_masked"))
    new = {"text": F.col("_masked"), "n_chars": F.length("_masked").cast(docs.schema["n_chars"].dataType)}
    return found.withColumns(new).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of small sources to the mixture's weights; every document comes at least once."""
    return mix(docs).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document's token ids in training sequences; returns pieces with their ids."""
    return pack(token_pieces(docs, tokenizer_path("byte_bpe_50k.json")))


STAGES = [
    ("quality rules", keep_good),
    ("n-gram Jaccard join", keep_one_of_each),
    ("personal data", mask_personal_data),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-").lower())
    return docs
