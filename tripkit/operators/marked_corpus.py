"""Labelled sentences from texts in which people marked the names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripkit.functions import tags as T
from tripkit.operators.tagging import word_spans

SENTENCE_ENDS = (".", "?", "!")


def mark_fault(body: str = "body", marks: str = "marks") -> Column:
    """Why a text's marks can't be used: the first kind of fault that any of them has, else null."""
    has = lambda fault: F.exists(marks, fault)
    return (
        F.when(has(lambda m: m.isNull() | m["start"].isNull() | m["end"].isNull()), "null_mark")
        .when(has(lambda m: m["start"] >= m["end"]), "empty_mark")
        .when(has(lambda m: (m["start"] < 0) | (m["end"] > F.length(body))), "mark_outside_text")
    )


def labelled_sentences(texts: DataFrame, key: str = "marked_id", body: str = "body", marks: str = "marks") -> DataFrame:
    """(key, body, sentence_no, tokens, tags) of every sentence in texts whose marks have no fault.

    Words that a mark touches are tagged, the first of each mark as its
    beginning.  A sentence ends after a full stop, question or exclamation
    mark that isn't marked and that no other of these follows at once, and
    where the text ends.  Texts without words have no sentences.
    """
    rows = texts.select(key, body, F.array_distinct(marks).alias("_marks"), word_spans(body).alias("_words"))

    def touched(word: Column, i: Column) -> Column:
        over = F.filter("_marks", lambda m: (m["start"] < word["end"]) & (m["end"] > word["start"]))
        before = F.coalesce(F.get("_words", i - 1)["end"], F.lit(0))
        return F.when(F.size(over) == 0, T.LABELS[0]).when(F.exists(over, lambda m: m["start"] >= before), T.LABELS[1]).otherwise(T.LABELS[2])

    rows = rows.withColumn("_tags", F.transform("_words", touched))

    def ends(i: Column) -> Column:
        word, after = F.get("_words", i), F.get("_words", i + 1)
        joined = after["token"].isin(*SENTENCE_ENDS) & (after["start"] == word["end"])
        return after.isNull() | (word["token"].isin(*SENTENCE_ENDS) & (F.get("_tags", i) == T.LABELS[0]) & ~joined)

    places = F.sequence(F.lit(0), F.size("_words") - 1)
    rows = rows.where(F.size("_words") > 0).withColumn("_ends", F.filter(places, ends))
    first = lambda i: F.coalesce(F.get("_ends", i - 1) + 1, F.lit(0))
    spans = F.transform("_ends", lambda end, i: F.struct(first(i).alias("first"), (end + 1 - first(i)).alias("n")))
    cut = rows.select(key, body, "_words", "_tags", F.posexplode(spans).alias("sentence_no", "s"))
    part = lambda c: F.slice(c, F.col("s.first") + 1, F.col("s.n"))
    return cut.select(
        key, body, F.col("sentence_no").cast("int"), F.transform(part("_words"), lambda w: w["token"]).alias("tokens"), part("_tags").alias("tags")
    )
