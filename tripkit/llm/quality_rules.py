"""Quality rules learned as a decision list over text statistics.

Every text is measured once.  From labelled documents, sequential covering
grows one rule at a time: a conjunction of thresholds that singles out bad
texts, pruned on documents it wasn't grown on.  The list becomes one ordered
Spark conditional expression that names the rule that rejects a document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripkit.llm.token_ids import slices
from tripkit.session import table

WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"
#: Text measured at once; arrays over its bytes and words take some 20 times as much memory.
MEASURED_BYTES = 2 << 20
#: Labelled documents that a list is learned from, at most.
SAMPLE_ROWS = 20_000
#: A rule must be right for this share of the documents it rejects, on those that it wasn't grown on.
LEAST_PRECISION = 0.95
#: And it must reject as many of those, at least.
LEAST_COVERED = 3
MOST_RULES, MOST_CONDITIONS = 12, 3

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_upper long, n_marks long"
#: What rules may ask of a document, as SQL over the counts.
FEATURES = {
    "words": "double(n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "duplicate_lines": "double(n_dup_lines)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "upper_case": "n_upper / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
}
BASE_FAILED = "n_words < 20 or 100 * n_repeat_words > 30 * n_words"


def _repeated(words: np.ndarray, doc: np.ndarray, n_docs: int) -> np.ndarray:
    """Words of each document in windows that it holds twice or more; ``words`` and ``doc`` hold a number for each word."""
    code = words
    for step in (1, 2, 4):  # windows of 2, 4 and 8 words, each numbered by its two halves
        if len(code) <= step:
            return np.zeros(n_docs, np.int64)
        code, distinct = pd.factorize(code[:-step] * np.int64(len(words) + 1) + code[step:])
    inside = doc[: len(code)] == doc[WINDOW_WORDS - 1 :]
    key = pd.factorize(code[inside] * np.int64(n_docs) + doc[: len(code)][inside])[0]
    again = np.flatnonzero(inside)[np.bincount(key)[key] > 1] if len(key) else np.zeros(0, np.int64)
    cover = np.bincount(again, minlength=len(words) + 1) - np.bincount(again + WINDOW_WORDS, minlength=len(words) + 1)
    return np.bincount(doc[np.cumsum(cover)[:-1] > 0], minlength=n_docs)


def _measure(texts: pa.Array) -> list[np.ndarray]:
    """The counts of COUNTS for each text; none is null."""
    n = len(texts)
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy())])
    data = np.frombuffer(b"".join(pc.cast(texts, pa.binary()).to_pylist()), np.uint8)

    def count(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[ends[1:]] - total[ends[:-1]]

    white = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
    inner = (np.arange(256) & 0xC0) == 0x80  # bytes after the first of a character
    pick = lambda chars: np.isin(np.arange(256), list(chars))[data]
    cut = pc.ascii_split_whitespace(texts)
    words, doc = cut.flatten(), np.repeat(np.arange(n), pc.list_value_length(cut).to_numpy())
    full = pc.not_equal(words, "")
    words, doc = words.filter(full), doc[full.to_numpy(zero_copy_only=False)]
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)

    cut = pc.split_pattern(texts, "\n")
    lines, owner = cut.flatten(), np.repeat(np.arange(n), pc.list_value_length(cut).to_numpy())
    full = pc.not_equal(pc.ascii_trim_whitespace(lines), "")
    lines, owner = lines.filter(full), owner[full.to_numpy(zero_copy_only=False)]
    line = lines.dictionary_encode().indices.to_numpy().astype(np.int64) * n + owner
    later = pd.Series(line).duplicated().to_numpy()
    return [
        np.bincount(doc, minlength=n), count(~(white | inner)[data]), count(pick(SYMBOLS)), np.bincount(owner[later], minlength=n),
        _repeated(codes, doc, n), count(pick(range(65, 91))), count(pick(b"!?")),
    ]


def text_counts(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``row`` (the columns in ``keep``) and the counts of COUNTS for each of ``docs``, over whole texts.

    Words are what ASCII white space separates; a null text has none.
    Repeated rows are measured each.
    """
    names = [c.split()[0] for c in COUNTS.split(", ")]
    kept = "text" in keep  # then it is sent to Python once, inside the row

    def measure(batches):
        for batch in batches:
            texts = pc.struct_field(batch.column("row"), "text") if kept else batch.column("text")
            texts, at = pc.fill_null(texts, ""), 0
            for part in slices(texts, MEASURED_BYTES):
                row = batch.column("row").slice(at, len(part))
                at += len(part)
                yield pa.RecordBatch.from_arrays([row, *[pa.array(c, pa.int64()) for c in _measure(part)]], ["row", *names])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), *[] if kept else ["text"])
    schema = StructType([rows.schema["row"], *StructType.fromDDL(COUNTS)])
    return rows.mapInArrow(measure, schema)


@dataclass(frozen=True)
class Condition:
    """A feature that is at least (or at most) a threshold."""

    feature: str
    least: bool
    threshold: float

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        values = rows[self.feature].to_numpy()
        return values >= self.threshold if self.least else values <= self.threshold

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value >= F.lit(self.threshold) if self.least else value <= F.lit(self.threshold)

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.least else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _covered(rule: Rule, rows: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([c.holds(rows) for c in rule]) if rule else np.ones(len(rows), bool)


def _grow(rows: pd.DataFrame, bad: np.ndarray) -> Rule:
    """Add the condition with the largest information gain over the bad documents until only those are covered."""
    rule: Rule = ()
    inside = np.ones(len(rows), bool)
    while len(rule) < MOST_CONDITIONS and (inside & ~bad).any():
        p, n = (inside & bad).sum(), inside.sum()
        best, gain = None, 1e-9
        for feature in FEATURES:
            values = rows[feature].to_numpy()[inside]
            for threshold in np.unique(np.quantile(values, np.linspace(0, 1, 65), method="nearest")):
                for least in (True, False):
                    kept = values >= threshold if least else values <= threshold
                    hit = bad[inside][kept].sum()
                    if hit and (g := hit * (np.log2(hit / kept.sum()) - np.log2(p / n))) > gain:
                        best, gain = Condition(feature, least, float(threshold)), g
        if best is None:
            break
        rule += (best,)
        inside &= best.holds(rows)
    return rule


def _precision(rule: Rule, rows: pd.DataFrame, bad: np.ndarray) -> float:
    """Share of bad documents among those covered, with one good one added against rules that cover few."""
    covered = _covered(rule, rows)
    return (covered & bad).sum() / (covered.sum() + 1)


def learn_rules(rows: pd.DataFrame, bad: np.ndarray, least_precision: float = LEAST_PRECISION) -> list[Rule]:
    """Rules for bad documents in the order learned, each from what the earlier ones leave.

    Two of three rows grow a rule; the third prunes it, dropping last
    conditions while that doesn't cost precision, and must confirm it.
    Without bad documents there are no rules.
    """
    rules: list[Rule] = []
    grows = np.arange(len(rows)) % 3 != 0
    while len(rules) < MOST_RULES and (bad & grows).any():
        rule = _grow(rows[grows], bad[grows])
        rest, rest_bad = rows[~grows], bad[~grows]
        while len(rule) > 1 and _precision(rule[:-1], rest, rest_bad) >= _precision(rule, rest, rest_bad):
            rule = rule[:-1]
        sure = rest_bad[_covered(rule, rest)]
        if not rule or len(sure) < LEAST_COVERED or sure.mean() < least_precision:
            break
        rules.append(rule)
        left = ~_covered(rule, rows)
        rows, bad, grows = rows[left], bad[left], grows[left]
    return rules


def rejecting_rule(rules: list[Rule]) -> Column:
    """The first rule that covers a row of counts, as text; null where none does."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        covers = F.lit(True)
        for condition in rule:
            covers = covers & condition.column()
        verdict = F.when(covers, " and ".join(map(str, rule))).otherwise(verdict)
    return verdict


def judge(docs: DataFrame, labels: DataFrame, keep: Sequence[str] = ("doc_id",), sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``row`` (the columns in ``keep``, doc_id among them) and counts of each of ``docs``, with ``base_failed``, ``rule`` (the learned rule that rejects it) and ``kept``.

    ``labels`` (doc_id, quality: 1 good, 0 bad) teaches the rules, from a
    random sample of at most ``sample_rows`` labels, whose documents are
    measured first; null labels and documents that fail the base test are
    left out.
    """
    sample = (
        labels.where("quality is not null").select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # sample_rows pairs of numbers
    measured = (
        text_counts(labelled, ["quality"]).where(f"not ({BASE_FAILED})")
        .select("row.quality", *[F.expr(e).alias(f) for f, e in FEATURES.items()]).toPandas()
    )
    measured = measured.sort_values(list(measured.columns), ignore_index=True).sample(frac=1, random_state=3, ignore_index=True)
    rules = learn_rules(measured[list(FEATURES)], (measured["quality"] == 0).to_numpy())
    judged = text_counts(docs, keep).withColumn("base_failed", F.expr(BASE_FAILED)).withColumn("rule", rejecting_rule(rules))
    return judged.withColumn("kept", F.expr("not base_failed and rule is null"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document and whether it passes the base test and the learned quality rules."""
    judged = judge(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return judged.select("row.doc_id", *[c for c in judged.columns if c != "row"])
