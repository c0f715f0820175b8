"""Expressions over token and tag arrays (BIO person tags).

All work is done with Spark's higher-order array functions inside one
projection, so per-sentence logic needs no explode, shuffle or Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label list of the person tagger, in id order.
LABELS = ("O", "B-PER", "I-PER")
IGNORE = -100


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_map() -> Column:
    """Tag text to label id."""
    return F.create_map(*[x for i, t in enumerate(LABELS) for x in (F.lit(t), F.lit(i))])


def id_map() -> Column:
    """Label id to tag text."""
    return F.create_map(*[x for i, t in enumerate(LABELS) for x in (F.lit(i), F.lit(t))])


def tags_to_ids(tags) -> Column:
    """Tag text to label ids by exact match; unknown tags give null elements."""
    m = label_map()
    return F.transform(_col(tags), lambda t: m[t])


def ids_to_tags(ids) -> Column:
    """Label ids back to tag text; unknown ids give null elements."""
    m = id_map()
    return F.transform(_col(ids), lambda i: m[i])


def validation_reason(tokens="tokens", tags="tags") -> Column:
    """The first failing check of a labelled sentence, or null when it is valid."""
    tok, tag = _col(tokens), _col(tags)
    return (
        F.when(tok.isNull(), "null_tokens")
        .when(tag.isNull(), "null_tags")
        .when(F.size(tok) == 0, "empty")
        .when(F.size(tok) != F.size(tag), "length_mismatch")
        .when(
            F.exists(tok, lambda t: t.isNull() | (F.length(t) == 0) | t.rlike(r"(?U)\s")),
            "bad_token",
        )
        .when(~F.forall(tag, lambda t: t.isNotNull() & t.isin(*LABELS)), "bad_tag")
    )


def has_valid_tags(tokens="tokens", tags="tags") -> Column:
    """Tokens non-empty, tags as long as tokens and every tag a known label."""
    tok, tag = _col(tokens), _col(tags)
    return (
        tok.isNotNull()
        & tag.isNotNull()
        & (F.size(tok) > 0)
        & (F.size(tok) == F.size(tag))
        & F.forall(tag, lambda t: F.coalesce(t.isin(*LABELS), F.lit(False)))
    )


def entity_spans(tags) -> Column:
    """Entities as an array of struct(start, end), end exclusive.

    An entity starts at each B-PER and at each I-PER whose previous tag is
    O or absent, and continues over the following I-PER tags.
    """
    t = _col(tags)
    n = F.size(t)

    def is_start(i):
        prev = F.get(t, i - 1)
        return (F.get(t, i) == "B-PER") | (
            (F.get(t, i) == "I-PER") & ((i == 0) | F.coalesce(prev == "O", F.lit(True)))
        )

    def end_of(s):
        rest = F.slice(t, s + 2, F.greatest(n - s - 1, F.lit(0)))
        pos = F.array_position(F.transform(rest, lambda x: x != "I-PER"), True)
        return F.when(pos == 0, n).otherwise(s + pos).cast("int")

    positions = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    starts = F.filter(positions, is_start)
    return F.transform(starts, lambda s: F.struct(s.cast("int").alias("start"), end_of(s).alias("end")))


def span_texts(tokens, spans) -> Column:
    """The tokens of each span joined by one space."""
    tok = _col(tokens)
    return F.transform(
        _col(spans),
        lambda sp: F.array_join(F.slice(tok, sp["start"] + 1, sp["end"] - sp["start"]), " "),
    )


def tag_first_word(tokens, names, n=None) -> Column:
    """Tags by the first-word rule, one name after another.

    Start all O; for each name, find the first token equal to its first
    word; if found at i, write B-PER at i and I-PER on the next k-1
    positions (k the name's word count), clipped at the end.
    """
    tok = _col(tokens)
    size = F.size(tok) if n is None else n

    def apply(acc, name):
        words = F.split(name, " ")
        k = F.size(words)
        i = F.array_position(tok, F.get(words, 0)) - 1
        return F.when(i < 0, acc).otherwise(
            F.transform(
                acc,
                lambda t, j: F.when(j == i, F.lit("B-PER"))
                .when((j > i) & (j < i + k), F.lit("I-PER"))
                .otherwise(t),
            )
        )

    return F.aggregate(_col(names), F.array_repeat(F.lit("O"), size), apply)


def order_names_for_whole_match(names) -> Column:
    """Names by word count descending, ties in their given order."""
    ranked = F.transform(
        _col(names),
        lambda nm, i: F.struct(
            (-F.size(F.split(nm, " "))).alias("neg_k"), i.alias("i"), nm.alias("name")
        ),
    )
    return F.transform(F.array_sort(ranked), lambda r: r["name"])


def tag_whole_names(tokens, names) -> Column:
    """Tags by the whole-name rule.

    Start all O; take names by word count descending (ties in order); tag
    every position where the name's words follow exactly and are all
    still O, scanning left to right.
    """
    tok = _col(tokens)
    n = F.size(tok)
    positions = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))

    def apply_name(acc, name):
        words = F.split(name, " ")
        k = F.size(words)

        def at(a, i):
            fits = (F.slice(tok, i + 1, k) == words) & F.forall(
                F.slice(a, i + 1, k), lambda x: x == "O"
            )
            marked = F.transform(
                a,
                lambda t, j: F.when(j == i, F.lit("B-PER"))
                .when((j > i) & (j < i + k), F.lit("I-PER"))
                .otherwise(t),
            )
            return F.when(fits, marked).otherwise(a)

        return F.aggregate(positions, acc, at)

    return F.aggregate(order_names_for_whole_match(names), F.array_repeat(F.lit("O"), n), apply_name)


def argmax_ids(scores) -> Column:
    """Per position, the index of the highest score (first on ties)."""
    return F.transform(_col(scores), lambda s: (F.array_position(s, F.array_max(s)) - 1).cast("int"))


def align_word_labels(word_ids, tag_ids) -> Column:
    """Label per sub-word position from its word's tag id.

    Null word id: -100.  First piece of a word: the word's label.  Later
    pieces: the same label, except B-PER (1) becomes I-PER (2).
    """
    w, tid = _col(word_ids), _col(tag_ids)
    return F.transform(
        w,
        lambda x, i: F.when(x.isNull(), F.lit(IGNORE))
        .when((i == 0) | ~F.get(w, i - 1).eqNullSafe(x), F.get(tid, x))
        .otherwise(F.when(F.get(tid, x) == 1, F.lit(2)).otherwise(F.get(tid, x))),
    )
