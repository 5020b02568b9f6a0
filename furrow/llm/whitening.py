"""Whitening of embeddings by their leading principal components.

The covariance is gathered by all tasks and is as large as the vectors are long, squared; only this matrix
comes to one place.  There it is reduced to tridiagonal form by Householder reflections, its largest
eigenvalues are found by bisection on Sturm counts, and their vectors by inverse iteration, each
kept orthogonal to those before it in its cluster of close eigenvalues.  Every vector is then projected in its own task.

Entries are taken as whole numbers, ``floor(SCALE * entry)``, so sums below 2 ** 53 are exact and do not
depend on the order in which tasks finish.  The model is fitted on distinct vectors, so that copies carry no weight.

Vectors that are null, or hold null or non-finite entries, are left out; so are those whose length is not the
most common one (the longest of equally common ones).  Directions in which the vectors do not vary give no component.
An empty table gives no rows; a null id stays null, and repeated rows stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm import common

COMPONENTS = 16
SCALE = 64
# Scaled entries beyond this count as this much.
LARGEST = 2 ** 40
# Rows that are multiplied at once: their products of whole numbers still add up exactly as doubles.
ROWS = 1024


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of ``q.T @ matrix @ q``, and the orthogonal ``q``."""
    a, q = matrix.copy(), np.eye(len(matrix))
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size:
            v /= size
            a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
            q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def count_below(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each value: the negative terms of the Sturm sequence."""
    least = np.finfo(float).eps * (np.abs(diagonal).max() + np.abs(beside).max(initial=0)) + np.finfo(float).tiny
    term, count = diagonal[0] - values, (diagonal[0] < values).astype(int)
    for d, b in zip(diagonal[1:], beside):
        term = d - values - b * b / np.where(np.abs(term) < least, -least, term)
        count += term < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, by bisection of all at once."""
    reach = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    wanted = len(diagonal) - np.arange(k)  # eigenvalues up to and including this one
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        under = count_below(diagonal, beside, middle) >= wanted
        low, high = np.where(under, low, middle), np.where(under, middle, high)


def eigenvectors(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A column per eigenvalue (falling), by inverse iteration; vectors of a cluster are kept orthogonal."""
    matrix = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    size = np.abs(values).max()
    found, cluster = np.zeros((len(diagonal), len(values))), 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > 1e-3 * size:
            cluster = i
        # A shift beside the eigenvalue keeps the system solvable, and those of a cluster apart.
        shifted = matrix - (value + (1 + i - cluster) * 4 * np.finfo(float).eps * size) * np.eye(len(matrix))
        v = np.random.default_rng(i).standard_normal(len(matrix))
        for _ in range(4):
            v = np.linalg.solve(shifted, v)
            for _ in range(2):
                v /= np.linalg.norm(v)
                v -= found[:, cluster:i] @ (found[:, cluster:i].T @ v)
        found[:, i] = v / np.linalg.norm(v)
    return found


def principal_components(covariance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, at most ``k`` and only those above rounding error, and their unit vectors."""
    diagonal, beside, q = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, beside, min(k, len(diagonal)))
    values = values[values > len(diagonal) * np.finfo(float).eps * max(np.trace(covariance), 0)]
    return values, q @ eigenvectors(diagonal, beside, values) if len(values) else q[:, :0]


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The packed vectors ``x`` as matrices of at most ``ROWS`` rows."""
    for batch in batches:
        if batch.num_rows:
            data, _ = common.text_bytes(batch.column("x"))
            x = np.frombuffer(data.tobytes(), "<i8").reshape(batch.num_rows, -1)
            yield from (x[i:i + ROWS] for i in range(0, len(x), ROWS))


def whole_numbers(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """vec_id, the length of each usable vector, and its entries as packed whole numbers ``x``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector").cast(pa.large_list(pa.float64()))
            entries = column.flatten()
            sizes = np.asarray(column.value_lengths().fill_null(0), np.int64)
            row = np.repeat(np.arange(len(sizes)), sizes)
            values = np.asarray(entries.fill_null(np.nan), np.float64)
            bad = np.bincount(row[~np.isfinite(values)], minlength=len(sizes)) > 0
            good = np.flatnonzero(~bad & (sizes > 0))
            x = np.floor(np.clip(SCALE * np.nan_to_num(values), -LARGEST, LARGEST)).astype("<i8")
            ends = np.cumsum(sizes)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id").take(pa.array(good)), "size": pa.array(sizes[good], pa.int32()),
                "x": pa.array([x[ends[i] - sizes[i]:ends[i]].tobytes() for i in good], pa.binary())})

    return vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector")).mapInArrow(
        pack, "vec_id long, size int, x binary")


def summed(vectors: DataFrame, matrix_from, tasks: int) -> np.ndarray:
    """The sum over all vectors of the matrix that ``matrix_from`` makes of each block of them."""
    schema = "row int, entries array<double>"

    def table(rows: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"row": pa.array(rows, pa.int32()),
                                           "entries": pa.array([r.tolist() for r in rows.values()], pa.list_(pa.float64()))})

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for x in blocks(batches):
            part = matrix_from(x)
            total = part if total is None else total + part
        if total is not None:
            yield table(dict(enumerate(total)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {}
        for batch in batches:
            for row, entries in zip(batch.column("row").to_pylist(), batch.column("entries")):
                total[row] = total.get(row, 0) + entries.values.to_numpy()
        yield table(total)

    # Each task gives one matrix, so there are no more matrices than tasks at a time.
    parts = vectors.select("x").coalesce(tasks).mapInArrow(partial, schema)
    rows = parts.repartition("row").mapInArrow(add, schema).collect()
    return np.array([r["entries"] for r in sorted(rows)])


def whiten(vectors: DataFrame, work_dir: str, components: int = COMPONENTS, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Per usable vector and component: the whitened coordinate, and how well the model fits.

    n: the number of distinct vectors; deviation: the squared distance of n times the vector from the sum of all,
    null if it exceeds 64 bits; explained: the share of the component in all variance; identity_error: the
    largest entry of the whitened vectors' covariance minus the identity, measured over all distinct vectors.
    """
    spark, tasks = vectors.sparkSession, vectors.sparkSession.sparkContext.defaultParallelism
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    usable = common.stored(whole_numbers(vectors, id_col, vector_col), f"{work_dir}/vectors")
    width = usable.groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).first()
    if width is None:
        return spark.createDataFrame([], schema)
    usable = usable.where(F.col("size") == width["size"])
    distinct = common.stored(usable.select("x").distinct(), f"{work_dir}/distinct")
    n = distinct.count()
    total = summed(distinct, lambda x: x.sum(0, keepdims=True), tasks)[0].astype(np.int64)
    middle = total // n
    rest = (total - n * middle) / n

    def products(x: np.ndarray) -> np.ndarray:
        centred = (x - middle).astype(float)
        return centred.T @ centred

    covariance = summed(distinct, products, tasks) / n - np.outer(rest, rest)
    values, axes = principal_components(covariance, components)
    k, scaled = len(values), axes / np.sqrt(values)
    if not k:
        return spark.createDataFrame([], schema)

    def project(x: np.ndarray) -> np.ndarray:
        return ((x - middle).astype(float) - rest) @ scaled

    def spread(x: np.ndarray) -> np.ndarray:
        own = project(x)
        return own.T @ own

    error = float(np.abs(summed(distinct, spread, tasks) / n - np.eye(k)).max())
    explained = values / np.trace(covariance)

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for x in blocks([batch]):
                away = n * x - total
                deviation = (away * away).sum(1)
                large = ((n * x.astype(float) - total) ** 2).sum(1) >= 2.0 ** 63
                row = np.repeat(np.arange(len(x)), k)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch.column("vec_id").take(pa.array(done + row)),
                    "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)), "n": np.full(len(row), n),
                    "deviation": pa.array(deviation[row], mask=large[row]), "whitened": project(x).ravel(),
                    "explained": np.tile(explained, len(x)), "identity_error": np.full(len(row), error)})
                done += len(x)

    return usable.select("vec_id", "x").mapInArrow(coordinates, schema)


def run_whitening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whiten all embeddings."""
    return whiten(common.table(spark, tables_dir, "embeddings"), common.new_dir(spark, "whitening"))
