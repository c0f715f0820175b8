"""Toxicity of texts, by a recurrent network over all their windows of words.

A word enters the network as what labelled texts say of it: how much more often
the word, and each of its beginnings, occurs in toxic texts than in others.
Beginnings let it know inflected and compound forms that it never met.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripkit.llm import window_network
from tripkit.llm.token_ids import slices
from tripkit.session import table

#: Labelled texts that the network is trained on, at most, and the bytes of the longest of them.
SAMPLE_ROWS, SAMPLE_BYTES = 8_000, 16_384
#: Of these folds of labelled documents, the first is held out from training.
FOLDS = 5
#: Bytes of the beginnings of words that are looked up.
BEGINNINGS = range(3, 11)
#: Slots that words and beginnings are hashed to.
SLOTS = 1 << 20
#: Texts that a word must be weighed against before its evidence counts for much.
PRIOR = 10.0
#: Text scored at once.
SCORED_BYTES = 1 << 20

ODD, INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers from 0 to ``n``, modulo 2^64."""
    powers = np.full(n + 1, base, np.uint64)
    powers[0] = 1
    return powers.cumprod(dtype=np.uint64)


def word_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """How many words each of ``texts`` has, and the slots of every word: its own and one for each of BEGINNINGS, or -1.

    Words are runs of letters and of bytes beyond ASCII, in lower case.
    """
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy())])
    data = np.frombuffer(b"".join(pc.cast(texts, pa.binary()).to_pylist()), np.uint8)
    lower = np.where((data >= 65) & (data <= 90), data + 32, data)
    letter = (lower >= 97) & (lower <= 122) | (data >= 128)
    inside = np.concatenate([[False], letter, [False]])
    opens = inside[1:] & ~inside[:-1]
    closes = inside[:-1] & ~inside[1:]
    borders = ends[:-1][ends[:-1] < len(data)]  # a word ends with its text
    opens[borders] |= letter[borders]
    closes[borders] |= inside[borders]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes)
    counts = np.searchsorted(start, ends)
    # The sum of a stretch's bytes times powers of an odd number, moved to the text's begin, is its hash.
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((lower + np.uint64(1)) * _powers(ODD, len(data))[:-1], dtype=np.uint64, out=sums[1:])
    back = _powers(INVERSE, len(data))[start]

    def slot(stop: np.ndarray, salt: int) -> np.ndarray:
        mixed = ((sums[stop] - sums[start]) * back + np.uint64(salt)) * np.uint64(0xD6E8FEB86659FD93)
        return (mixed >> np.uint64(44)).astype(np.int32)

    slots = np.full((len(start), 1 + len(BEGINNINGS)), -1, np.int32)
    slots[:, 0] = slot(end, 1)
    for k, size in enumerate(BEGINNINGS, 1):
        slots[:, k] = np.where(end - start >= size, slot(np.minimum(start + size, end), 1 + size), -1)
    return np.diff(counts), slots


def evidence(counts: np.ndarray, slots: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """For each slot, the log odds of a toxic text that it adds to those of any text; zero for slots that no text has, and last."""
    text = np.repeat(np.arange(len(counts)), counts)
    held = [np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)]
    for column in slots.T:
        some = column >= 0
        pairs = np.unique(column[some].astype(np.int64) * len(counts) + text[some])
        for label in (0, 1):
            held[label] += np.bincount(pairs[toxic[pairs % len(counts)] == label] // len(counts), minlength=SLOTS + 1)
    share = (toxic.sum() + 1) / (len(toxic) + 2)
    odds = np.log(held[1] + PRIOR * share) - np.log(held[0] + PRIOR * (1 - share)) - np.log(share / (1 - share))
    return odds.astype(np.float32)


def _features(weights: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return np.concatenate([weights[slots], np.zeros((1, slots.shape[1]), np.float32)])


def learn(texts: pa.Array, toxic: np.ndarray) -> tuple[np.ndarray, window_network.Weights]:
    """The evidence of words, from two of three texts, and a network trained on that of the third, which it never counted."""
    counts, slots = map(np.concatenate, zip(*[word_slots(part) for part in slices(texts, SCORED_BYTES)]))
    trains = np.arange(len(texts)) % 3 == 0
    word_trains = np.repeat(trains, counts)
    odds = evidence(counts[~trains], slots[~word_trains], toxic[~trains])
    features = _features(odds, slots[word_trains])
    return odds, window_network.train(features, counts[trains], toxic[trains].astype(np.float32), features[:-1].max(axis=1))


def held_out() -> Column:
    """True for documents whose labels are not learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0


def score_toxicity(docs: DataFrame, labels: DataFrame, keep: Sequence[str] = ("doc_id",), sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``row`` (the columns in ``keep``) and ``score``, from 0 to 1, for each of ``docs``.

    Every window of 32 words counts, each starting 16 after the one before,
    and a text is as toxic as its worst window.  A null or empty text has the
    score of a window without words; repeated rows are scored each.

    ``labels`` (doc_id, toxic: 1 or 0) teaches the network, without the fold
    held out and null labels, from a random sample of at most ``sample_rows``
    texts of up to SAMPLE_BYTES.  Without labels of both kinds, every score
    is the share of toxic ones.
    """
    sample = (
        labels.where(F.col("toxic").isin(0, 1) & ~held_out()).select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample_rows)
    )
    known = docs.select("doc_id", "text").where(F.octet_length("text") <= SAMPLE_BYTES)
    rows = known.join(F.broadcast(sample), "doc_id").select("text", "toxic").toArrow()  # sample_rows rows and SAMPLE_BYTES in each
    rows = rows.sort_by([("text", "ascending"), ("toxic", "ascending")]).combine_chunks()
    order = np.random.default_rng(13).permutation(len(rows))
    toxic = rows["toxic"].to_numpy()[order].astype(np.int64)
    schema = StructType([docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row")).schema["row"], *StructType.fromDDL("score double")])
    given = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), "text")
    if min((toxic == 0).sum(), (toxic == 1).sum()) < 3:
        return given.select("row", F.lit(float(toxic.mean()) if len(toxic) else 0.0).alias("score"))
    odds, network = learn(rows["text"].take(pa.array(order)).combine_chunks(), toxic)
    shared = docs.sparkSession.sparkContext.broadcast((odds, network))  # SLOTS numbers

    def score(batches):
        odds, network = shared.value
        for batch in batches:
            texts, at = pc.fill_null(batch.column("text"), ""), 0
            for part in slices(texts, SCORED_BYTES):
                row = batch.column("row").slice(at, len(part))
                at += len(part)
                counts, slots = word_slots(part)
                logits = window_network.text_logits(network, _features(odds, slots), counts).astype(float)
                yield pa.RecordBatch.from_arrays([row, pa.array(1 / (1 + np.exp(-logits)))], ["row", "score"])

    return given.mapInArrow(score, schema)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, with the fold whose labels were held out from training."""
    scored = score_toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return scored.select("row.doc_id", "score").select(
        "doc_id", held_out().alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted")
    )
