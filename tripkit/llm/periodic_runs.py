"""Runs of periodic repetition in the words of texts.

A run is a stretch that repeats its first q words over and over.  Its repeated
part is, under one of two opposite orders of words, the longest Lyndon word
that starts somewhere in the run.  The first phase of a grouping suffix sorter
gives the length of that word for each position.  Where such a word follows
itself, it is extended to both sides by longest common extensions.

Words that no run can hold are set aside before: every window of four words in
a run occurs in its text at least twice.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripkit.llm.token_ids import slices

#: A run has at least so many words, and at least so many times its period.
LEAST_WORDS, LEAST_TIMES = 6, 4
#: Words in a window that must occur twice; a run of LEAST_TIMES periods and LEAST_WORDS words repeats all its windows of this size.
WINDOW = 4
#: Text searched at once.
SEARCHED_BYTES = 4 << 20

RESULT = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def lyndon_lengths(codes: Sequence[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each position of ``codes``, integers from 0.

    Positions are grouped by the Lyndon word known so far, from the largest
    group to the smallest.  A finished group's word is appended to that of the
    nearest earlier position in a smaller group, as often as it follows there.
    """
    n = len(codes)
    order = sorted(range(n), key=codes.__getitem__)
    place, first = [0] * n, [0] * n  # where a position stands in ``order``, and where its group begins there
    size, word = [0] * n, [1] * n  # of the group that begins there: members, and its word's length
    begin = 0
    for k, i in enumerate(order):
        if codes[i] != codes[order[begin]]:
            begin = k
        place[i], first[i] = k, begin
        size[begin] += 1
    before, lengths = [-1] * n, [0] * n
    end = n
    while end:
        begin = first[order[end - 1]]
        length = word[begin]
        if end - begin == 1:
            i = order[begin]
            lengths[i] = length
            p = i - 1
            while p >= 0 and first[p] >= begin:
                p = before[p]
            before[i] = p
            end = begin
            if p < 0:
                continue
            home = first[p]
            if size[home] == 1:
                word[home] += length
                continue
            followed = {p: 1}
        else:
            followed = defaultdict(int)
            for i in sorted(order[begin:end]):
                lengths[i] = length
                p = i - 1
                while p >= 0 and first[p] >= begin:
                    p = before[p]
                before[i] = p
                if p >= 0:
                    followed[p] += 1
            end = begin
        split = defaultdict(list)
        for p, times in followed.items():
            split[times, first[p]].append(p)
        for (times, home), members in sorted(split.items(), reverse=True):
            # These leave their group for a new one right after it.
            left = size[home] - len(members)
            new = home + left
            if left:
                into = new
                for p in members:
                    k, other = place[p], order[into]
                    order[k], order[into] = other, p
                    place[other], place[p] = k, into
                    into += 1
                    first[p] = new
                size[home], size[new] = left, len(members)
            word[new] = word[home] + times * length
    return lengths


class Extensions:
    """How far two places of ``codes`` agree to either side, by names for all stretches of 1, 2, 4 ... words."""

    def __init__(self, codes: np.ndarray, longest: int):
        self.names = [codes]
        while 2 << (len(self.names) - 1) <= longest:
            last, step = self.names[-1], 1 << (len(self.names) - 1)
            pairs = last[:-step] * np.int64(len(codes) + 1) + last[step:]
            self.names.append(pd.factorize(pairs)[0])

    def after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on; ``a`` is less than ``b``."""
        n = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.names))):
            names = self.names[k]
            fits = b + n < len(names)
            same = names[np.where(fits, a + n, 0)] == names[np.where(fits, b + n, 0)]
            n += (fits & same) << k
        return n

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words just before ``a`` equal those just before ``b``; ``a`` is less than ``b``."""
        n = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.names))):
            names, step = self.names[k], 1 << k
            fits = a - n >= step
            same = names[np.where(fits, a - n - step, 0)] == names[np.where(fits, b - n - step, 0)]
            n += (fits & same) << k
        return n


def find_runs(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """(start, length, period) of every run in the stretches of ``codes`` that end at ``ends``, sorted.

    ``codes`` holds a number from 0 for each word; runs stay within a stretch.
    """
    starts = np.concatenate([[0], ends[:-1]])
    lengths = np.empty((2, len(codes)), np.int64)
    for a, b in zip(starts.tolist(), ends.tolist()):
        part = pd.factorize(codes[a:b], sort=True)[0]
        lengths[0, a:b] = lyndon_lengths(part.tolist())
        lengths[1, a:b] = lyndon_lengths((part.max(initial=0) - part).tolist())
    # Each stretch is followed by a word that occurs nowhere else.
    shift = np.repeat(np.arange(len(ends)), ends - starts)
    apart = np.empty(len(codes) + len(ends), np.int64)
    at = np.arange(len(codes)) + shift
    apart[at] = codes
    apart[ends + np.arange(len(ends))] = codes.max(initial=0) + 1 + np.arange(len(ends))
    apart = pd.factorize(apart)[0]
    left, period = np.tile(at, 2), lengths.ravel()
    follows = left + period < len(apart)
    left, period = left[follows], period[follows]
    same = apart[left] == apart[left + period]
    left, period = left[same], period[same]
    extensions = Extensions(apart, int((ends - starts).max(initial=0)))
    back = extensions.before(left, left + period)
    length = back + extensions.after(left, left + period) + period
    long = length >= np.maximum(LEAST_WORDS, LEAST_TIMES * period)
    start = (left - back)[long]
    start = start - np.searchsorted(ends + np.arange(len(ends)), start)
    return np.unique(np.stack([start, length[long], period[long]], axis=1), axis=0)


def _repeating(codes: np.ndarray, doc: np.ndarray, n_docs: int) -> np.ndarray:
    """True for words in windows that their document holds twice or more."""
    names, step = codes, 1
    while step < WINDOW:
        if len(names) <= step:
            return np.zeros(len(codes), bool)
        names = pd.factorize(names[:-step] * np.int64(len(codes) + 1) + names[step:])[0]
        step *= 2
    inside = np.flatnonzero(doc[: len(names)] == doc[WINDOW - 1 :])
    key = pd.factorize(names[inside] * np.int64(n_docs) + doc[inside])[0]
    again = inside[np.bincount(key)[key] > 1] if len(key) else inside
    change = np.zeros(len(codes) + 1, np.int64)
    np.add.at(change, again, 1)
    np.add.at(change, again + WINDOW, -1)
    return np.cumsum(change[:-1]) > 0


def _search(texts: pa.Array) -> list[pa.Array]:
    """The columns of RESULT for each text; none is null."""
    cut = pc.ascii_split_whitespace(texts)
    words, doc = cut.flatten(), np.repeat(np.arange(len(texts)), pc.list_value_length(cut).to_numpy())
    full = pc.not_equal(words, "")
    words, doc = words.filter(full), doc[full.to_numpy(zero_copy_only=False)]
    n_words = np.bincount(doc, minlength=len(texts))
    first = np.concatenate([[0], np.cumsum(n_words)])
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)

    at = np.flatnonzero(_repeating(codes, doc, len(texts)))
    breaks = np.flatnonzero((np.diff(at) > 1) | (np.diff(doc[at]) > 0)) + 1
    ends = np.append(breaks, len(at)) if len(at) else breaks
    size = np.diff(ends, prepend=0)
    enough = np.repeat(size >= LEAST_WORDS, size)
    at, ends = at[enough], np.cumsum(size[size >= LEAST_WORDS])
    runs = find_runs(codes[at], ends)
    start, length, period = at[runs[:, 0]] if len(runs) else runs[:, 0], runs[:, 1], runs[:, 2]

    change = np.zeros(len(codes) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change[:-1]) == 0
    owner = doc[start] if len(start) else start
    found = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start - first[owner], length, period)], ["start", "length", "period"])
    offsets = lambda owners: pa.array(np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=len(texts)))]), pa.int32())
    left = pa.ListArray.from_arrays(offsets(doc[kept]), words.filter(pa.array(kept)))
    return [pa.array(n_words, pa.int64()), pa.ListArray.from_arrays(offsets(owner), found), pc.binary_join(left, " ")]


def periodic_runs(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``row`` (the columns in ``keep``), ``n_words``, ``runs`` and ``collapsed`` for each of ``docs``, over whole texts.

    Words are what ASCII white space separates.  A run is a stretch of words
    with smallest period q, at least 6 words and 4 q long, that no word next
    to it continues; ``runs`` holds their start (a word's number from 0),
    length and period, by start and period.  ``collapsed`` joins by spaces the
    words that stay when every run is cut down to its first q.  A null or
    empty text has no words; repeated rows are searched each.
    """

    def search(batches):
        for batch in batches:
            texts, at = pc.fill_null(batch.column("text"), ""), 0
            for part in slices(texts, SEARCHED_BYTES):
                row = batch.column("row").slice(at, len(part))
                at += len(part)
                yield pa.RecordBatch.from_arrays([row, *_search(part)], ["row", "n_words", "runs", "collapsed"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), "text")
    return rows.mapInArrow(search, StructType([rows.schema["row"], *StructType.fromDDL(RESULT)]))


def strongest(runs: str) -> Column:
    """The run with the most repeats, length over period, as exact fractions; of equals, the first. Null without runs."""
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    first = F.get(runs, F.lit(0))
    return F.aggregate(runs, first, lambda best, run: F.when(more(run, best), run).otherwise(best))


def run_digest(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, the strongest run, and checksums of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = strongest("runs")
    return periodic_runs(docs).withColumn("best", best).select(
        "row.doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
