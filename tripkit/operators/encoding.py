"""Sub-word encoding of word-tokenised sentences for a fixed-length tagger input.

Words are split into vocabulary pieces greedily (longest prefix, then the
longest ``##`` continuation, else the whole word is ``[UNK]``).  That scan
is the one per-word Python step: an Arrow-batched pandas UDF over each
sentence's token array, with the vocabulary shipped once per executor as
a broadcast variable.  Sequence assembly (markers, truncation, padding,
word index) and label alignment are Spark higher-order functions.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from tripkit.functions import tags as T
from tripkit.session import spread

MAX_LENGTH = 128
MAX_WORD_CHARS = 100
SPECIAL = ("[PAD]", "[UNK]", "[CLS]", "[SEP]")


class Vocabulary:
    """A piece -> id table, sent to every executor.

    It belongs to the tagger model and doesn't grow with the corpus.
    """

    def __init__(self, spark, vocab_df: DataFrame):
        pairs = {r["piece"]: int(r["piece_id"]) for r in vocab_df.select("piece", "piece_id").collect()}
        missing = [s for s in SPECIAL if s not in pairs]
        if missing:
            raise ValueError(f"vocabulary lacks special pieces {missing}")
        self.ids = {s: pairs[s] for s in SPECIAL}
        self.broadcast = spark.sparkContext.broadcast(pairs)

    def piece_ids(self, tokens) -> Column:
        """array<string> words -> array<array<int>> piece ids per word."""
        return _word_pieces_udf(self.broadcast, self.ids["[UNK]"])(tokens)


def split_word(word: str | None, vocab: dict, unk: int, max_chars: int = MAX_WORD_CHARS) -> list[int]:
    """Greedy longest-match split of one word into piece ids; a null word is unknown."""
    if word is None or len(word) > max_chars:
        return [unk]
    out, start, n = [], 0, len(word)
    while start < n:
        end, found = n, None
        while start < end:
            piece = word[start:end] if start == 0 else "##" + word[start:end]
            if piece in vocab:
                found = vocab[piece]
                break
            end -= 1
        if found is None:
            return [unk]
        out.append(found)
        start = end
    return out


def _word_pieces_udf(bc, unk: int):
    @F.pandas_udf(ArrayType(ArrayType(IntegerType())))
    def word_pieces(tokens: pd.Series) -> pd.Series:
        vocab = bc.value
        memo: dict[str, list[int]] = {}

        def one(words):
            if words is None:
                return None
            res = []
            for w in words:
                got = memo.get(w)
                if got is None:
                    got = split_word(w, vocab, unk)
                    if len(memo) < 200_000:
                        memo[w] = got
                res.append(got)
            return res

        return tokens.map(one)

    return word_pieces


def assemble(pieces, ids: dict[str, int], max_length: int = MAX_LENGTH) -> dict[str, Column]:
    """input_ids, attention_mask and word_ids from per-word piece ids.

    ``[CLS]`` + pieces (first ``max_length - 2`` kept) + ``[SEP]``, padded
    with ``[PAD]``; the word index is null at markers and padding.
    """
    p = F.col(pieces) if isinstance(pieces, str) else pieces
    body = max_length - 2
    flat = F.slice(F.flatten(p), 1, body)
    wid = F.slice(
        F.flatten(F.transform(p, lambda x, i: F.array_repeat(i.cast("int"), F.size(x)))), 1, body
    )
    core = F.concat(F.array(F.lit(ids["[CLS]"])), flat, F.array(F.lit(ids["[SEP]"])))
    pad = F.lit(max_length) - F.size(core)
    null_int = F.lit(None).cast("int")
    return {
        "input_ids": F.concat(core, F.array_repeat(F.lit(ids["[PAD]"]), pad)),
        "attention_mask": F.concat(F.array_repeat(F.lit(1), F.size(core)), F.array_repeat(F.lit(0), pad)),
        "word_ids": F.concat(F.array(null_int), wid, F.array(null_int), F.array_repeat(null_int, pad)),
    }


def encode(df: DataFrame, vocab: Vocabulary, max_length: int = MAX_LENGTH) -> DataFrame:
    """Add input_ids, attention_mask, word_ids and aligned labels to valid sentences."""
    with_pieces = spread(df).withColumn("_pieces", vocab.piece_ids(F.col("tokens")))
    cols = assemble("_pieces", vocab.ids, max_length)
    out = with_pieces.withColumns(cols).drop("_pieces")
    return out.withColumn("labels", T.align_word_labels("word_ids", T.tags_to_ids("tags")))


def coverage(df: DataFrame, vocab: Vocabulary, group: str = "origin", max_length: int = MAX_LENGTH) -> DataFrame:
    """Per group: words, words encoded as [UNK], pieces, sentences longer than the limit."""
    unk = vocab.ids["[UNK]"]
    p = df.withColumn("_p", vocab.piece_ids(F.col("tokens")))
    per = p.select(
        group,
        F.size("tokens").alias("w"),
        F.size(F.filter("_p", lambda x: (F.size(x) == 1) & (F.get(x, 0) == unk))).alias("u"),
        F.size(F.flatten("_p")).alias("n"),
    )
    return per.groupBy(group).agg(
        F.sum("w").alias("words"),
        F.sum("u").alias("unk_words"),
        F.sum("n").alias("pieces"),
        F.count_if(F.col("n") + 2 > max_length).alias("truncated"),
    )
