"""Token ids stored as Parquet list columns, in document order.

Ids are dictionary encoded in pages of the newer format, ids and counts that
don't repeat are delta encoded, and row groups are kept small.  Parquet's
page indexes then let readers fetch some documents' ids or only the counts.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.running import running_total
from tripkit.llm.token_ids import read_spec, small_batches, text_encoder, tokenizer_path
from tripkit.session import run_folder, table

END_ID = 2
ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 1 << 20


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode ``docs`` (doc_id, text) and write (doc_id, n_tokens, ids) under ``path``, ordered by doc_id.

    Every document ends with ``end_id``; a null or empty text has that id
    alone.  Files hold ranges of doc_id, nulls first, and are sorted within.
    Other columns are ignored.  Texts are moved before they are encoded, so
    encoding runs once and ids aren't shuffled.
    """
    spec = read_spec(tokenizer_file)

    def encode(batches):
        encoder = text_encoder(spec)
        for batch in small_batches(batches):
            ids = [np.append(x, np.uint32(end_id)) for x in encoder.encode(batch.column("text"))]
            ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            flat = np.concatenate(ids).astype(np.int32) if ids else np.zeros(0, np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array(np.diff(ends)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                ],
                ["doc_id", "n_tokens", "ids"],
            )

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (
        ordered.mapInArrow(encode, "doc_id long, n_tokens int, ids array<int>")
        .write.option("parquet.writer.version", "v2")
        .option("parquet.enable.dictionary", "true")
        .option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.page.size", PAGE_BYTES)
        .option("compression", "zstd")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents with ``file``, the file that holds each."""
    rows = spark.read.schema("doc_id long, n_tokens int, ids array<int>").parquet(path)
    return rows.select("doc_id", "n_tokens", "ids", F.col("_metadata.file_path").alias("file"))


def id_checksums(stored: DataFrame) -> DataFrame:
    """``stored`` with the crc32 of each document's ids, as little-endian unsigned 32-bit integers, in their place."""

    def digest(batches):
        for batch in batches:
            lists = batch.column("ids")
            ends = lists.offsets.to_numpy()
            data = memoryview(lists.values.to_numpy().astype("<u4")).cast("B")
            sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_tokens").cast(pa.int64()), pa.array(sums, pa.int64()), batch.column("file")],
                ["doc_id", "n_tokens", "ids_crc32", "file"],
            )

    return stored.mapInArrow(digest, "doc_id long, n_tokens long, ids_crc32 long, file string")


def with_starts(stored: DataFrame, counts: DataFrame) -> DataFrame:
    """``stored`` with ``start``: the number of ids in all documents before each.

    ``counts`` holds doc_id, n_tokens and file of the same rows; reading
    it touches no ids.  Files follow each other by their first doc_id.
    """
    files = counts.groupBy("file").agg(F.min(F.coalesce("doc_id", F.lit(-(1 << 63)))).alias("first"))
    blocks = files.select("file", F.struct("first", "file").alias("_block"))
    return running_total(
        stored.join(blocks, "file"), F.col("n_tokens"), "start", "_block", ["doc_id", "ids_crc32"],
        counted=counts.join(blocks, "file"),
    )


def stored_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's ids as token files, read them back, and return each one's place, length and checksum."""
    path = f"{run_folder(spark, 'tokens')}/documents"
    write_token_files(table(spark, data_dir, "documents"), path, tokenizer_path("word_bpe_49k.json", tokenizer_dir))
    files = read_token_files(spark, path)
    return with_starts(id_checksums(files), files.drop("ids")).select("doc_id", "start", "n_tokens", "ids_crc32")
