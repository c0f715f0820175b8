"""Near-duplicate documents: a join on the Jaccard similarity of their word shingles.

Every distinct text gets several MinHash signatures, and texts with an equal
one share a bucket.  Signatures are as long as the target recall allows for
texts that are just similar enough.  Texts of a bucket are compared by
sketches of all their minima, so that chance meetings connect nothing.  What
stays connected forms a cluster, in which all similarities are computed
exactly, block by block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.components import components, local_components
from tripkit.llm.running import stored
from tripkit.llm.token_ids import slices
from tripkit.session import table

SHINGLE_WORDS = 5
#: Similarity from which two texts are linked, as a fraction so that no rounding decides.
SIMILARITY = (4, 5)
TREES, DEPTH = 24, 10
RECALL = 0.999
#: Share of equal minima from which texts of a bucket are connected.  It lies so far below the similarity
#: of links that, with 144 minima, one link in some ten million is judged to be less.
SKETCH_SIMILARITY = 0.62
#: Texts of a bucket whose sketches are compared with as many others at a time.
BLOCK_SKETCHES = 4096
#: Texts of a cluster that are compared with as many others in one task.
BLOCK_TEXTS = 512


def prefix_length(similarity: float, recall: float = RECALL, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest signature prefix that finds a pair of this similarity in some tree with the wanted recall."""
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all shingles, text after text, and how many each text has.

    Words are what ASCII white space separates.  A text with fewer words
    than a shingle has one of all its words, and one without words none.
    """
    cut = pc.ascii_split_whitespace(texts)
    words, doc = cut.flatten(), np.repeat(np.arange(len(texts)), pc.list_value_length(cut).to_numpy())
    full = pc.not_equal(words, "")
    coded = words.filter(full).dictionary_encode()
    doc = doc[full.to_numpy(zero_copy_only=False)]
    hashed = pd.util.hash_array(np.array(coded.dictionary.to_pylist(), object), categorize=False) if len(coded) else np.zeros(0, np.uint64)
    padded = np.concatenate([hashed[coded.indices.to_numpy()], np.zeros(SHINGLE_WORDS, np.uint64)])
    n = np.bincount(doc, minlength=len(texts))
    last = np.cumsum(n)
    place = np.arange(len(doc)) - (last - n)[doc]
    found = np.zeros(len(doc), np.uint64)
    for k in range(SHINGLE_WORDS):
        inside = place + k < n[doc]
        found = _mix(found * np.uint64(3) + np.where(inside, padded[k : len(doc) + k], np.uint64(k + 1)))
    starts = place <= np.maximum(n - SHINGLE_WORDS, 0)[doc]
    return found[starts], np.where(n, np.maximum(n - SHINGLE_WORDS, 0) + 1, 0)


def _prefixes(texts: pa.Array, depth: int) -> list[tuple[np.ndarray | None, bytes | None]]:
    """For each text the hashed prefix of its signature in every tree, and a byte of each minimum; none without words."""
    found, count = shingles(texts)
    if not len(found):
        return [(None, None)] * len(texts)
    low = (found >> np.uint64(32)).astype(np.uint32)
    starts = (np.cumsum(count) - count)[count > 0]
    numbers = np.random.default_rng(5).integers(0, 1 << 32, (TREES, depth, 2), dtype=np.uint32)
    keys = np.zeros((len(starts), TREES), np.uint64)
    sketches = np.zeros((len(starts), TREES, depth), np.uint8)
    for tree in range(TREES):
        key = np.full(len(starts), tree + 1, np.uint64)
        for level, (factor, flip) in enumerate(numbers[tree]):
            hashed = (low ^ flip) * (factor | np.uint32(1))
            hashed ^= hashed >> np.uint32(15)
            hashed *= np.uint32(0x2C1B3C6D)
            least = np.minimum.reduceat(hashed, starts)
            key = _mix(key * np.uint64(3) + least)
            sketches[:, tree, level] = least & np.uint32(255)
        keys[:, tree] = key
    rows = zip(keys.view(np.int64), map(np.ndarray.tobytes, sketches))
    return [next(rows) if n else (None, None) for n in count]


def text_key() -> Column:
    """Equal for equal texts."""
    return F.unhex(F.md5(F.col("text").cast("binary")))


def forest_keys(docs: DataFrame, depth: int) -> DataFrame:
    """(doc_id, text_key, prefixes, sketch) of each row of ``docs``; the last two are null for texts without words."""

    def sign(batches):
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            signed = [k for part in slices(texts) for k in _prefixes(part, depth)]
            prefixes, sketches = pa.array([k for k, _ in signed], pa.list_(pa.int64())), pa.array([k for _, k in signed], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), prefixes, sketches], ["doc_id", "text_key", "prefixes", "sketch"]
            )

    rows = docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text")
    return rows.mapInArrow(sign, "doc_id long, text_key binary, prefixes array<long>, sketch binary")


def chained(sketches: np.ndarray) -> np.ndarray:
    """For each row the first one that a chain of similar rows leads to; rows known to be connected aren't compared."""
    root = np.arange(len(sketches))
    least = SKETCH_SIMILARITY * sketches.shape[1]
    for i in range(len(sketches) - 1):
        others = i + 1 + np.flatnonzero(root[i + 1 :] != root[i])
        near = others[(sketches[others] == sketches[i]).sum(axis=1) >= least]
        if len(near):
            joined = np.append(root[near], root[i])
            root[np.isin(root, joined)] = joined.min()
    return root


def _connected(texts: DataFrame) -> DataFrame:
    """Links (a, b) that connect all texts (doc_id, prefixes, sketch) that share a bucket and have similar sketches.

    Buckets with the same texts count once.  A large one is dealt into
    blocks, every two of which meet, so no task holds it whole.
    """
    entries = texts.select(F.explode("prefixes").alias("prefix"), "doc_id")
    shared = entries.groupBy("prefix").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("first"), F.bit_xor(F.xxhash64("doc_id")).alias("members")
    )
    buckets = shared.where("n > 1").groupBy("n", "first", "members").agg(F.min("prefix").alias("prefix"))
    blocks = F.ceil(F.col("n") / BLOCK_SKETCHES)
    group = F.explode(F.transform(_meetings(blocks), lambda pair: F.xxhash64("prefix", pair["i"], pair["j"])))
    met = entries.join(buckets, "prefix").select(group.alias("group"), "doc_id").join(texts.select("doc_id", "sketch"), "doc_id")

    def connect(batches):
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([rest, rows]) if rest else rows
            if not len(rows):
                continue
            group = rows.column("group").to_numpy()
            starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            rest = rows.slice(starts[-1])  # its other texts may come with the next batch
            yield from links(rows.slice(0, starts[-1]), starts)
        if rest:
            yield from links(rest, np.array([0, len(rest)]))

    def links(rows, starts):
        if not len(rows):
            return
        ids = rows.column("doc_id").to_numpy()
        sketches = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint8).reshape(len(rows), -1)
        root = np.concatenate([a + chained(sketches[a:b]) for a, b in zip(starts, starts[1:])])
        linked = root != np.arange(len(rows))
        yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])

    dealt = met.select("group", "doc_id", "sketch").repartition("group").sortWithinPartitions("group")
    return dealt.mapInArrow(connect, "a long, b long").distinct()


def _meetings(blocks: Column) -> Column:
    """The pairs (i <= j) of blocks in which a text of a group of so many blocks meets all others."""
    own = F.pmod(F.xxhash64("doc_id"), blocks)
    return F.transform(
        F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j"))
    )


def _shingle_sets(rows: DataFrame) -> DataFrame:
    """``rows`` (cluster, doc_id, copies, texts, text) with the text's distinct shingles in its place."""

    def convert(batches):
        for batch in batches:
            sets = []
            for part in slices(batch.column("text")):
                found, count = shingles(part)
                ends = np.cumsum(count)
                sets += [np.unique(found[e - n : e]).tobytes() for e, n in zip(ends, count)]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in ("cluster", "doc_id", "copies", "texts")], pa.array(sets, pa.binary())],
                ["cluster", "doc_id", "copies", "texts", "shingles"],
            )

    return rows.select("cluster", "doc_id", "copies", "texts", "text").mapInArrow(
        convert, "cluster long, doc_id long, copies long, texts long, shingles binary"
    )


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between the texts of two blocks, or within one: each text's number of them, and its local group."""
    rows = rows.sort_values("doc_id", ignore_index=True)
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
    size = np.array(list(map(len, sets)))
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    ends = np.cumsum(size)
    block, copies = rows["block"].to_numpy(), rows["copies"].to_numpy()
    first = np.flatnonzero(block == block.min())
    other = np.flatnonzero(block == block.max())
    within = block.min() == block.max()
    flat = np.concatenate([codes[ends[i] - size[i] : ends[i]] for i in other])
    starts = np.cumsum(size[other]) - size[other]
    marked = np.zeros(codes.max() + 1, np.int32)
    links, pairs = np.zeros(len(rows), np.int64), []
    for i in first:
        own = codes[ends[i] - size[i] : ends[i]]
        marked[own] = 1
        shared = np.add.reduceat(marked[flat], starts)
        marked[own] = 0
        linked = other[(shared * SIMILARITY[1] >= (size[i] + size[other] - shared) * SIMILARITY[0]) & (other != i)]
        links[i] += copies[linked].sum()
        if not within:
            links[linked] += copies[i]
        pairs.append(np.stack([np.full(len(linked), i), linked]))
    root = local_components(len(rows), *np.concatenate(pairs, axis=1))
    ids = rows["doc_id"].to_numpy()
    return pd.DataFrame({"doc_id": ids, "root": ids[root], "links": links})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, n_links, class_id, kept) of each row of ``docs`` (doc_id, text).

    Two documents are linked if they share at least four fifths of their
    distinct five-word shingles.  ``n_links`` counts the other rows linked to
    a document, its exact copies included, ``class_id`` is the smallest
    doc_id that links lead to, and ``kept`` marks that document.  Texts that
    are null or without words have no links.  A doc_id stands for one text;
    rows that repeat it are copies.
    """
    signed = stored(forest_keys(docs, prefix_length(SIMILARITY[0] / SIMILARITY[1])), "signatures")
    texts = stored(
        signed.where("prefixes is not null").groupBy("text_key")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("prefixes").alias("prefixes"), F.first("sketch").alias("sketch")),
        "texts",
    )
    clusters = stored(components(stored(_connected(texts), "connected")), "clusters")

    sized = clusters.join(clusters.groupBy("component").agg(F.count("*").alias("texts")), "component")
    members = sized.select(F.col("component").alias("cluster"), F.col("node").alias("doc_id"), "texts").join(
        texts.select("doc_id", "copies", "text_key"), "doc_id"
    )
    worded = docs.select(F.col("doc_id").cast("long"), "text").where("text is not null")
    sets = _shingle_sets(worded.join(members.drop("text_key"), "doc_id"))
    blocks = F.ceil(F.col("texts") / BLOCK_TEXTS)
    compared = stored(
        sets.dropDuplicates(["doc_id"]).withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks)).withColumn("pair", F.explode(_meetings(blocks)))
        .select("cluster", "pair.i", "pair.j", "block", "doc_id", "copies", "shingles")
        .groupBy("cluster", "i", "j").applyInPandas(_compare, "doc_id long, root long, links long"),
        "compared",
    )
    joined = components(compared.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("doc_id").agg(F.sum("links").alias("links"))
    classes = (
        texts.select("text_key", "doc_id", "copies").join(links, "doc_id", "left")
        .join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select(
            "text_key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "doc_id").alias("class_id"),
        )
    )
    found = signed.select("doc_id", "text_key").join(classes, "text_key", "left")
    return found.select(
        "doc_id", "text_key", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("class_id", "doc_id").alias("class_id")
    ).withColumn("kept", F.col("doc_id") == F.col("class_id"))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of near duplicates, its class, and whether it is the one kept of the class."""
    return near_duplicates(table(spark, data_dir, "documents")).drop("text_key")
