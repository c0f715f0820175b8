"""Exact token counts without merging most words.

The vocabulary is tried out once: a string that encodes to its own single
token always counts as one.  Words of the texts that match such a string are
counted directly; only the others are merged, once each per worker.
"""

from __future__ import annotations

import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.token_ids import WordTable, slices, tokenizer_path, words_of
from tripkit.session import table

CONTEXT_TOKENS = 4096
#: How the model writes a space.  No piece has it after another character, so merges end at every word.
SPACE = "▁"
LOOSE_SPACE = f" $|  |{SPACE}"
WORD = re.compile(f"[ {SPACE}]*[^ {SPACE}]+|[ {SPACE}]+$")


def whole_tokens(model: bytes) -> list[str]:
    """Words with their leading space that encode alone as one token, by a trial of the whole vocabulary.

    Fails if a piece could span two words, as counts by word would then be wrong.
    """
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [processor.id_to_piece(i) for i in range(processor.vocab_size())]
    if any(SPACE in p.lstrip(SPACE) for p in pieces):
        raise ValueError("this model has pieces that span words")
    words = [(i, p.replace(SPACE, " ")) for i, p in enumerate(pieces) if p.startswith(SPACE)]
    return [w for i, w in words if processor.encode(w[1:]) == [i]]


class TokenCounter:
    """Counts the tokens of texts by a SentencePiece BPE model, without begin or end tokens."""

    def __init__(self, model: bytes, whole: list[str]):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.whole = frozenset(whole)
        self.table = WordTable(self._count)

    def _count(self, word: str) -> bytes:
        if word in self.whole or word in (" ", SPACE):
            n = 1
        else:
            n = len(self.processor.encode(word[1:]))
        return array("I", [n]).tobytes()

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; a null or empty text has none."""
        out = [np.zeros(0, np.int64)]
        for part in slices(pc.fill_null(texts, "")):
            empty = pc.equal(part, "").to_numpy(zero_copy_only=False)
            words, n = words_of(pc.binary_join_element_wise("", part, " "), LOOSE_SPACE, WORD)
            tokens, _ = self.table.look_up(words)
            ends = np.concatenate([[0], np.cumsum(tokens, dtype=np.int64)])[np.concatenate([[0], np.cumsum(n)])]
            out.append(np.where(empty, 0, np.diff(ends)))
        return np.concatenate(out)


_COUNTERS: dict[int, TokenCounter] = {}


def token_counts(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of each row of ``docs`` (doc_id, text).

    A null text counts as empty, an empty one has no tokens, and rows that
    repeat a doc_id are counted each.  Other columns are ignored.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    whole = whole_tokens(model)

    def count(batches):
        counter = _COUNTERS.setdefault(hash(model), None) or TokenCounter(model, whole)
        _COUNTERS[hash(model)] = counter
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pc.binary_length(texts).cast(pa.int64()), pa.array(counter.count(texts))],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a 4,096-token context."""
    counts = token_counts(table(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model", tokenizer_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
