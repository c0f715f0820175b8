"""Whitening of embeddings by exact principal components.

Entries are rounded down to whole steps, so that every sum over the vectors is
an exact integer, whatever the order of adding.  The eigenvalues of the
vectors' scatter come from its exact characteristic polynomial.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripkit.llm.characteristic import characteristic_polynomial, eigenvectors, largest_roots
from tripkit.llm.running import stored
from tripkit.session import table

#: Steps in one unit of an embedding's entries.
STEPS = 64
COMPONENTS = 16
#: Entries from here on, positive or negative, count as infinite.
LARGEST = 2.0**40
#: Vectors multiplied at once.
ROWS = 4096
#: Bits after the point of eigenvalues of the scatter, which has integer entries.
ROOT_BITS = 64


def usable() -> Column:
    """True for rows with an embedding that is neither empty nor holds null or non-finite entries."""
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST))
    return F.coalesce(finite & (F.size(values) > 0), F.lit(False))


def in_steps() -> Column:
    """The embedding in whole steps.  A constant added to all entries would change none of the results."""
    return F.transform(F.col("embedding").cast("array<double>"), lambda c: F.floor(c * STEPS))


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            part = batch.slice(at, ROWS)
            yield part, part.column("steps").flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)


def _products(rows: np.ndarray) -> np.ndarray:
    """``rows``' transpose times ``rows``, exactly: as doubles where all sums fit in their 53 bits, else as integers of any size."""
    largest = int(np.abs(rows).max(initial=0))
    exact = rows.astype(np.float64 if largest * largest * len(rows) < 2**53 else object)
    return (exact.T @ exact).astype(object)


def _summed(rows: DataFrame, products, size: int, kind: str) -> np.ndarray:
    """The matrices that ``products`` yields from batches of ``rows``, summed over all; a task sends one matrix."""

    def matrices(batches):
        total = sum(products(batches), np.zeros((size, size), object))
        i, j = np.triu_indices(size)
        values = [Decimal(int(v)) for v in total[i, j]] if kind != "double" else total[i, j].astype(float)
        type_ = pa.decimal128(38, 0) if kind != "double" else pa.float64()
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(values, type_)], ["i", "j", "value"])

    sums = rows.mapInArrow(matrices, f"i int, j int, value {kind}").groupBy("i", "j").agg(F.sum("value").alias("value"))
    whole = np.zeros((size, size), object)
    for r in sums.collect():  # one row for each pair of dimensions
        whole[r.i, r.j] = whole[r.j, r.i] = r.value if kind == "double" else int(r.value)
    return whole


def whiten(vectors: DataFrame, keep: Sequence[str] = ("vec_id",), components: int = COMPONENTS) -> DataFrame:
    """``row`` (the columns in ``keep``) and its value along each of the largest principal components of ``vectors``.

    Each distinct vector in steps counts once in the fit.  ``n`` is their
    number, ``deviation`` the squared distance from their mean times n^2
    (null if too large for a long), ``whitened`` the value, scaled to a
    variance of one over the fit, ``explained`` the component's share of the
    variance, and ``identity_error`` how far the measured covariance of all
    whitened values is from the identity.

    Rows whose embedding is null, empty or holds null or non-finite entries
    are left out, as are those of another size than most have (of equally
    frequent sizes, the smallest).  Repeated rows give a result each.
    Components without variance are left out, so a single distinct vector
    gives no rows.
    """
    rows = vectors.where(usable()).select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), in_steps().alias("steps"))
    schema = StructType.fromDDL(
        "component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    schema = StructType([rows.schema["row"], *schema])
    every = stored(rows.select("steps").distinct(), "whitening-fit")
    sizes = every.groupBy(F.size("steps").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if not sizes:
        return vectors.sparkSession.createDataFrame([], schema)
    size, n = sizes["size"], sizes["count"]
    fit = every.where(F.size("steps") == size)

    def products(batches):
        for _, x in _blocks(batches, size):
            yield _products(np.column_stack([np.ones(len(x), np.int64), x]))

    sums = _summed(fit, products, size + 1, "decimal(38,0)")
    total = sums[0, 1:]
    scatter = (n * sums[1:, 1:] - np.outer(total, total)).tolist()  # n^2 times the covariance
    roots = largest_roots(characteristic_polynomial(scatter), components, ROOT_BITS)
    if not roots:
        return vectors.sparkSession.createDataFrame([], schema)
    trace = sum(scatter[i][i] for i in range(size))
    explained = [root / (trace << ROOT_BITS) for root in roots]
    deviations = np.array([math.sqrt(root / (n * n << ROOT_BITS)) for root in roots])
    directions = eigenvectors(scatter, roots, ROOT_BITS).T / deviations
    mean = np.array([t // n for t in total], np.int64)
    rest = np.array([t % n for t in total], np.int64)

    def whitened(x: np.ndarray) -> np.ndarray:
        return ((x - mean) - rest / n) @ directions

    def covariances(batches):
        for _, x in _blocks(batches, size):
            values = whitened(x)
            yield values.T @ values

    error = float(np.abs(_summed(fit, covariances, len(roots), "double") / n - np.eye(len(roots))).max())

    def spread_out(x: np.ndarray) -> list[int | None]:
        apart = x - mean
        bound = n * (int(np.abs(apart).max(initial=0)) + 1)
        exact = apart.astype(np.int64 if size * bound * bound < 2**63 else object) * n - rest
        return [int(v) if v < 2**63 else None for v in (exact * exact).sum(axis=1)]

    def project(batches):
        for part, x in _blocks(batches, size):
            again, k = np.repeat(np.arange(len(x)), len(roots)), np.tile(np.arange(len(roots)), len(x))
            columns = [
                part.column("row").take(pa.array(again)), pa.array(k + 1, pa.int32()), pa.array(np.full(len(k), n), pa.int64()),
                pa.array(spread_out(x), pa.int64()).take(pa.array(again)), pa.array(whitened(x).ravel()),
                pa.array(np.array(explained)[k]), pa.array(np.full(len(k), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return rows.where(F.size("steps") == size).mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's values along the 16 largest principal components, scaled to a variance of one."""
    found = whiten(table(spark, data_dir, "embeddings"))
    return found.select("row.vec_id", *[c for c in found.columns if c != "row"])
