"""All pairs of similar embeddings, by an exact range join in metric space.

Vectors of a label are dealt to cells around pivots, each to its nearest.
The triangle inequality then says which other cells can hold a neighbour of
a vector, and the vector visits those.  Every member of a cell thus meets
all its neighbours there, and cells are joined independently.  Members and
visitors of a large cell are dealt to blocks, and a task compares two of them.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.components import components, local_components
from tripkit.llm.running import stored
from tripkit.session import table

LEAST_COSINE = 0.93
#: Members of a cell that one task compares with a block of its visitors, and the size of such a block.
MEMBERS, VISITORS = 2_000, 8_000
#: Pivots of a label, at most; larger cells are dealt to more tasks instead.
PIVOTS = 256
#: Distances are compared with this much to spare, so rounding never hides a pair.
SPARE = 1e-6


def comparable() -> Column:
    """True for rows that can have links: a label, finite components, not all zero."""
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col("label").isNotNull() & finite & F.exists(values, lambda x: x != 0), F.lit(False))


def _units(column: pa.Array | pd.Series) -> np.ndarray:
    rows = np.stack(list(column)).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _pivots(vectors: DataFrame) -> dict[tuple, np.ndarray]:
    """Some vectors of each label and dimension, one for every MEMBERS of them, in unit length."""
    keyed = vectors.withColumn("size", F.size("embedding"))
    count = {(r.label, r.size): r.n for r in keyed.groupBy("label", "size").agg(F.count("*").alias("n")).collect()}
    slot = F.pmod(F.xxhash64("vec_id"), F.lit(PIVOTS)).alias("slot")
    picks = keyed.groupBy("label", "size", slot).agg(F.min_by("embedding", "vec_id").alias("embedding"))
    found: dict[tuple, list] = {}
    for r in picks.orderBy("slot").toLocalIterator():
        have = found.setdefault((r.label, r.size), [])
        if len(have) < math.ceil(count[r.label, r.size] / MEMBERS):
            have.append(r.embedding)
    return {key: _units(pivots) for key, pivots in found.items()}


def similar_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id) of every row of ``vectors`` (vec_id, embedding, label).

    Two rows are linked if their labels are equal and the cosine of their
    embeddings, in double precision, is at least ``least_cosine``.  Rows with
    a null label, or a null, zero or non-finite embedding have no links;
    embeddings of different sizes aren't compared.  Equal vectors are
    compared once and count as often as they occur.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>"))
    valid = vectors.where(comparable())
    groups = stored(
        valid.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors"
    )
    pivots = _pivots(groups)
    reach = math.sqrt(2 - 2 * least_cosine) + SPARE

    def visits(batches):
        for rows in batches:
            for key, part in rows.groupby(["label", rows["embedding"].map(len)]):
                units, centre = _units(part["embedding"]), pivots[key]
                far = np.sqrt(np.maximum(0, 2 - 2 * units @ centre.T))
                home = far.argmin(axis=1)
                near = far <= far.min(axis=1, keepdims=True) + 2 * reach
                row, cell = np.nonzero(near)
                out = part.iloc[row].drop(columns="embedding")
                out["unit"] = list(map(np.ndarray.tobytes, units[row]))
                yield out.assign(size=key[1], cell=cell, far=far[row, cell], member=cell == home[row])

    placed = stored(
        groups.mapInPandas(visits, "label int, vec_id long, copies long, unit binary, size int, cell int, far double, member boolean"),
        "cells",
    )
    cells = placed.groupBy("label", "size", "cell").agg(
        F.max(F.when(F.col("member"), F.col("far"))).alias("radius"),
        F.ceil(F.count_if("member") / MEMBERS).alias("parts"), F.ceil(F.count("*") / VISITORS).alias("blocks"),
    ).where("parts > 0")
    # A visitor must lie within reach of some member.  Every part of the members meets every block of the visitors,
    # and a member is a visitor of its own cell too.
    part, block = (F.pmod(F.xxhash64("vec_id"), F.col(n)) for n in ("parts", "blocks"))
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    as_visitor = F.transform(F.sequence(zero, F.col("parts") - 1, one), lambda p: p * F.col("blocks") + block)
    as_member = F.transform(F.sequence(zero, F.col("blocks") - 1, one), lambda b: part * F.col("blocks") + b)
    met = (
        placed.join(cells, ["label", "size", "cell"]).where(F.col("far") <= F.col("radius") + reach)
        .withColumn("pair", F.explode(F.when(F.col("member"), F.array_union(as_visitor, as_member)).otherwise(as_visitor)))
        .withColumn("member", F.col("member") & (F.floor(F.col("pair") / F.col("blocks")) == part))
        .withColumn("visitor", F.col("pair") % F.col("blocks") == block)
    )

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id", ignore_index=True)
        units = np.frombuffer(b"".join(rows["unit"]), np.float64).reshape(len(rows), -1)
        member, visitor = np.flatnonzero(rows["member"]), np.flatnonzero(rows["visitor"])
        visiting, copies = units[visitor], rows["copies"].to_numpy()
        links, every = np.zeros(len(rows), np.int64), np.arange(len(rows))
        root = every
        for some in np.array_split(member, len(member) // 256 + 1):
            a, b = np.nonzero(units[some] @ visiting.T >= least_cosine)
            b = visitor[b]
            links[some] = np.bincount(a, copies[b], len(some)).astype(np.int64)
            # Groups are merged at once, as a dense block has too many pairs to keep.
            root = local_components(len(rows), np.concatenate([every, some[a]]), np.concatenate([root, b]))
        ids = rows["vec_id"].to_numpy()
        out = pd.DataFrame({"vec_id": ids, "root": ids[root], "links": links, "member": rows["member"]})
        return out[out["member"] | (out["vec_id"] != out["root"])]

    found = stored(
        met.groupBy("label", "size", "cell", "pair").applyInPandas(join, "vec_id long, root long, links long, member boolean"),
        "links",
    )
    joined = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    classes = (
        found.where("member").groupBy("vec_id").agg(F.sum("links").alias("links")).join(joined, F.col("vec_id") == F.col("node"), "left")
        .select(F.col("vec_id").alias("first"), (F.col("links") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    )
    members = valid.join(groups.select("label", "embedding", F.col("vec_id").alias("first")), ["label", "embedding"]).join(classes, "first")
    alone = vectors.where(~comparable())
    return members.select("vec_id", "n_links", "component_id").union(alone.select("vec_id", F.lit(0), "vec_id"))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's number of near duplicates, its group, and whether it is the one kept of the group."""
    found = similar_vectors(table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
