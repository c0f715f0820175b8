"""Removing passages that an earlier document already has, byte by byte.

Every stretch of 50 bytes is assigned to an anchor: the 20 bytes inside it
with the smallest hash.  Equal stretches have equal anchors, so only anchors
that several documents share matter, and all stretches of an anchor meet in
one shard.  There the distinct slices of text around shared anchors are
indexed by a run-compressed Burrows-Wheeler transform, whose matching lengths
show which stretches occur in a document with a smaller doc_id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.near_duplicates import text_key
from tripkit.llm.run_index import RunIndex
from tripkit.llm.running import stored
from tripkit.llm.token_ids import slices
from tripkit.session import table

LENGTH, ANCHOR = 50, 20
SPAN = LENGTH - ANCHOR + 1
#: Text for which one shard holds the anchors.
SHARD_BYTES = 8 << 20
#: Text hashed at once, so that the work stays in the processor's cache.
CHUNK = 1 << 18

_BYTES = np.random.default_rng(11).integers(0, 1 << 32, 256, dtype=np.uint32)


def _join(a: np.ndarray, b: np.ndarray, factor: int) -> np.ndarray:
    out = a[: len(b)] * np.uint32(factor)
    out += b
    out ^= out >> np.uint32(15)
    out *= np.uint32(0x2C1B3C6D)
    out ^= out >> np.uint32(13)
    return out


def find_anchors(data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each anchor lies in ``data``, where the first stretch assigned to it starts, and how many follow on.

    ``data`` holds documents of ``sizes`` bytes in a row; no stretch spans two.
    """
    last = np.repeat(np.cumsum(sizes) - LENGTH, sizes)
    found = [(np.zeros(0, np.int64),) * 3]
    for begin in range(0, max(len(data) - LENGTH + 1, 0), CHUNK):
        one = _BYTES[data[begin : begin + CHUNK + LENGTH - 1]]
        two = _join(one, one[1:], 0x9E3779B1)
        four = _join(two, two[2:], 0x85EBCA77)
        eight = _join(four, four[4:], 0xC2B2AE3D)
        full = _join(_join(eight, eight[8:], 0x27D4EB2F), four[16:], 0x165667B1)
        least = full.astype(np.uint64) << np.uint64(32) | np.arange(len(full), dtype=np.uint64)
        for step in (1, 2, 4, 8, SPAN - 16):
            least = np.minimum(least[:-step], least[step:])
        start = begin + np.arange(len(least))
        inside = start <= last[start]
        start, at = start[inside], begin + (least[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        if len(at):
            new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (np.diff(start) != 1)]))
            found.append((at[new], start[new], np.diff(np.append(new, len(at)))))
    return tuple(map(np.concatenate, zip(*found)))


def _spread(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _words(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position as one number."""
    return np.ndarray((max(len(data) - 7, 0),), "<u8", np.ascontiguousarray(data), strides=(1,))[at]


def _marks(data: np.ndarray, at: np.ndarray, shards: int) -> np.ndarray:
    """Each anchor's shard and 32 bits of its hash, as one number."""
    key = _spread(_spread(_spread(_words(data, at)) ^ _words(data, at + 8)) ^ _words(data, at + ANCHOR - 8))
    return (key % np.uint64(shards)).astype(np.int64) << 32 | (key >> np.uint64(32)).astype(np.int64)


def _documents(batch: pa.RecordBatch):
    """Parts of a batch as (doc_ids, their bytes in a row, sizes, the batch's rows)."""
    texts, at = pc.fill_null(batch.column("text"), ""), 0
    ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
    for part in slices(texts):
        data = np.frombuffer(b"".join(part.cast(pa.binary()).to_pylist()), np.uint8)
        yield ids[at : at + len(part)], data, pc.binary_length(part).to_numpy().astype(np.int64), range(at, at + len(part))
        at += len(part)


def _by_shard(shard: np.ndarray, columns: dict[str, np.ndarray]):
    """A row for each shard with its share of the columns as bytes."""
    order = np.argsort(shard, kind="stable")
    shard = shard[order]
    cuts = np.flatnonzero(np.concatenate([[True], shard[1:] != shard[:-1]])) if len(shard) else np.zeros(0, np.int64)
    arrays = [pa.array(shard[cuts], pa.int64())]
    for values in columns.values():
        parts = np.split(values[order], cuts[1:]) if len(cuts) else []
        arrays.append(pa.array([p.tobytes() for p in parts], pa.binary()))
    return pa.RecordBatch.from_arrays(arrays, ["shard", *columns])


def _gather(rows: pd.DataFrame, column: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(rows[column]), kind)


def shared_anchors(docs: DataFrame, shards: int) -> DataFrame:
    """(doc_id, mark: 32 bits of the hash) of anchors that at least two of ``docs`` have; a few more may pass, as hashes are short."""

    def scatter(batches):
        for batch in batches:
            for ids, data, sizes, _ in _documents(batch):
                at, _, _ = find_anchors(data, sizes)
                mark = _marks(data, at, shards)
                doc = ids[np.searchsorted(np.cumsum(sizes), at, side="right")].astype(np.int64)
                yield _by_shard(mark >> 32, {"docs": doc, "hashes": (mark & 0xFFFFFFFF).astype(np.uint32)})

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        doc, hashes = _gather(rows, "docs", "i8"), _gather(rows, "hashes", "u4")
        order = np.argsort(hashes, kind="stable")
        doc, hashes = doc[order], hashes[order]
        cuts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        several = np.minimum.reduceat(doc, cuts) != np.maximum.reduceat(doc, cuts)
        keep = np.repeat(several, np.diff(np.append(cuts, len(doc))))
        return pd.DataFrame({"doc_id": doc[keep], "mark": hashes[keep].view(np.int32)}).drop_duplicates()

    sent = docs.select("doc_id", "text").mapInArrow(scatter, "shard long, docs binary, hashes binary")
    return sent.groupBy("shard").applyInPandas(meet, "doc_id long, mark int")


def _slices(docs: DataFrame, shards: int) -> DataFrame:
    """The slices of ``docs`` (doc_id, text, marks) around anchors with one of the marks, by shard.

    Documents with null marks have none.
    """

    def cut(batches):
        for batch in batches:
            batch = batch.filter(batch.column("marks").is_valid())
            for ids, data, sizes, rows in _documents(batch):
                at, start, count = find_anchors(data, sizes)
                mark = _marks(data, at, shards)
                marks = batch.column("marks").slice(rows.start, len(rows)).flatten().to_numpy()
                keep = np.isin(mark.astype(np.uint32).view(np.int32), marks)
                mark, start, size = mark[keep], start[keep], count[keep] + LENGTH - 1
                order = np.argsort(mark >> 32, kind="stable")
                mark, start, size = mark[order], start[order], size[order]
                ends = np.cumsum(sizes)
                owner = np.searchsorted(ends, start, side="right")
                done = np.cumsum(size)
                text = data[np.repeat(start - done + size, size) + np.arange(done[-1] if len(done) else 0)]
                out = _by_shard(mark >> 32, {
                    "docs": ids[owner].astype(np.int64), "starts": (start - (ends - sizes)[owner]).astype(np.int32), "sizes": size.astype(np.uint8),
                    "hashes": (mark & 0xFFFFFFFF).astype(np.uint32),
                })
                texts = _by_shard(np.repeat(mark >> 32, size), {"text": text})
                yield out.append_column("text", texts.column("text"))

    return docs.mapInArrow(cut, "shard long, docs binary, starts binary, sizes binary, hashes binary, text binary")


def _repeated_parts(text: np.ndarray, begin: np.ndarray, width: np.ndarray, owner: np.ndarray) -> pd.DataFrame:
    """(slice, from, to): parts of distinct slices, ordered by their document, that a slice of a smaller one has too."""
    if not len(begin):
        return pd.DataFrame({"slice": [], "from": [], "to": []}, dtype=np.int64)
    ends = np.cumsum(width)
    index = RunIndex(text[np.repeat(begin - ends + width, width) + np.arange(ends[-1])], width)
    owners = owner[index.part[index.order]]
    heads = index.matching_lengths()[index.order] < LENGTH
    least = np.minimum.reduceat(owners, np.flatnonzero(heads))
    repeated = np.zeros(len(owners), bool)
    repeated[index.order] = least[np.cumsum(heads) - 1] < owners

    at = np.flatnonzero(repeated)
    part = index.part[at]
    new = (np.diff(at) != 1) | (np.diff(part) != 0)
    one, last = at[np.append(True, new)[: len(at)]], at[np.append(new, True)[: len(at)]]
    part = index.part[one]
    offset = (ends - width)[part]
    return pd.DataFrame({"slice": part, "from": one - offset, "to": last - offset + LENGTH})


def _repeated_slices(rows: pd.DataFrame) -> pd.DataFrame:
    """Ranges of documents' bytes that a document with a smaller doc_id has too, among the slices of a shard."""
    doc, start = _gather(rows, "docs", "i8"), _gather(rows, "starts", "i4").astype(np.int64)
    size, text = _gather(rows, "sizes", "u1").astype(np.int64), _gather(rows, "text", "u1")
    begin = np.cumsum(size) - size
    widest = -(-int(size.max()) // 8) * 8
    key = size.astype(np.uint64)
    text = np.concatenate([text, np.zeros(widest + 8, np.uint8)])
    for k in range(0, widest, 8):  # 8 bytes at a time, without those past the end
        over = np.clip(k + 8 - size, 0, 8).astype(np.uint64) * np.uint64(8)
        word = np.where(over < 64, _words(text, begin + k) << np.minimum(over, np.uint64(63)), np.uint64(0))
        key = _spread(key * np.uint64(3) + word)
    kind = pd.factorize(key)[0]
    order = np.lexsort((doc, kind))
    first = order[np.concatenate([[True], np.diff(kind[order]) != 0])]  # of each distinct slice, its smallest document
    first = first[np.argsort(doc[first], kind="stable")]
    number = np.empty(len(first), np.int64)
    number[kind[first]] = np.arange(len(first))

    # A slice that is the only one of its anchor has no other to be compared with.
    hashes = _gather(rows, "hashes", "u4")[first]
    alone = ~pd.Series(hashes).duplicated(keep=False).to_numpy()
    indexed = np.flatnonzero(~alone)
    parts = _repeated_parts(text, begin[first[indexed]], size[first[indexed]], doc[first[indexed]])
    parts["slice"] = indexed[parts["slice"]]

    slice_of = number[kind]
    whole = doc > doc[first][slice_of]
    own = pd.DataFrame({"slice": slice_of[~whole], "doc_id": doc[~whole], "start": start[~whole]}).merge(parts, on="slice")
    return pd.DataFrame({
        "doc_id": np.concatenate([doc[whole], own["doc_id"]]).astype(np.int64),
        "from": np.concatenate([start[whole], own["start"] + own["from"]]).astype(np.int64),
        "to": np.concatenate([(start + size)[whole], own["start"] + own["to"]]).astype(np.int64),
    })


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """(doc_id, ranges, copy): the byte ranges of ``texts`` (doc_id long, text) that a smaller doc_id has too.

    Ranges may overlap and are in no order.  ``copy`` marks documents whose
    whole text occurs before; these have no ranges.  Others without repeated
    bytes are absent.  Each doc_id comes once at most, even if rows of ``texts``
repeat it; such rows must have the same text.
    """
    keyed = texts.select("doc_id", text_key().alias("key"), F.octet_length("text").alias("size"))
    keyed = stored(keyed.where(F.col("size") >= LENGTH), "keys")
    shards = (keyed.agg(F.sum("size")).first()[0] or 0) // SHARD_BYTES + 1
    firsts = keyed.groupBy("key").agg(F.min("doc_id").alias("first"))
    copies = keyed.join(firsts, "key").where("doc_id > first").select("doc_id").distinct()

    marks = shared_anchors(texts, shards).join(copies, "doc_id", "left_anti").groupBy("doc_id").agg(F.collect_list("mark").alias("marks"))
    found = _slices(texts.join(marks, "doc_id", "left"), shards).groupBy("shard").applyInPandas(
        _repeated_slices, "doc_id long, `from` long, `to` long"
    )
    ranges = found.groupBy("doc_id").agg(F.collect_list(F.struct("from", "to")).alias("ranges"))
    return ranges.withColumn("copy", F.lit(False)).unionByName(
        copies.select("doc_id", F.array().cast(ranges.schema["ranges"].dataType).alias("ranges"), F.lit(True).alias("copy"))
    )


def remove_repeated(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of each of ``docs``, ``kept`` being the bytes that are left.

    A byte goes if it lies in a stretch of 50 bytes that also starts in a
    document with a smaller doc_id.  A null text counts as empty, texts under
    50 bytes stay as they are, and other columns are ignored.  A doc_id stands
for one text: rows that repeat it give one row each, all with the same result,
as none of them is earlier than the others.
    """

    def strip(batches):
        for batch in batches:
            rows = []
            texts = pc.fill_null(batch.column("text"), "").cast(pa.binary())
            for doc, text, ranges, copy in zip(*(c.to_pylist() for c in (batch.column("doc_id"), texts, batch.column("ranges"), batch.column("copy")))):
                spans = [[0, len(text)]] if copy else []
                for r in sorted(ranges or [], key=lambda r: r["from"]):
                    if spans and r["from"] <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], r["to"])
                    else:
                        spans.append([r["from"], r["to"]])
                edges = [0, *[e for s in spans for e in s], len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((doc, len(text), len(text) - len(kept), len(spans), kept))
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
            types = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    # Both joins to the texts are of the same form, so that Spark moves the texts once for the two.
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    marked = texts.join(repeated_ranges(texts), "doc_id", "left")
    return marked.mapInArrow(strip, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document earlier ones already have, and a checksum of what is left."""
    left = remove_repeated(table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
