"""Whiten embeddings: rotate them to their main directions, each with variance one.

The directions come from Golub-Kahan-Lanczos bidiagonalisation. With X the centred
rows, each step multiplies X by a direction and the transpose of X by the result; the
products reduce X to a small bidiagonal matrix, whose singular vectors give the
directions and whose singular values the deviations along them.

The long vectors of the method (one number per row) are never stored: each is X times
a short vector that the driver knows, so one pass over the rows makes both products,
and scalar products of long vectors follow from short ones.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.frames import stored, with_fields
from tillflow.sources.tables import read_table

#: Entries become whole multiples of 1/STEPS, rounded down, so that sums are exact.
STEPS = 64
OFFSET = 1_000_000
#: Larger entries would not fit the exact sums; a vector with one counts as not finite.
LARGEST = 2.0**20


class Whitening(NamedTuple):
    """``n`` vectors with ``sums`` per dimension (in steps) were fitted. ``components``: one unit
    vector per column; ``variances`` along them and the ``explained`` share of all."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def whitened(self, steps: np.ndarray) -> np.ndarray:
        return centred(steps, self.n, self.sums) @ (self.components / np.sqrt(self.variances))


def centred(steps: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``steps`` less the mean; whole parts go first, so nothing is rounded twice."""
    return (steps - sums // n) - (sums % n) / n


def usable(column: str, size: int | None = None):
    """Whether a vector has no missing, non-finite or oversized entry (and ``size`` of them)."""
    fine = F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))
    return F.coalesce(fine & (F.size(column) == size if size is not None else F.lit(True)), F.lit(False))


def in_steps(vectors: pa.Array, size: int) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * STEPS).astype(np.int64).reshape(-1, size)


def blocks(vectors: DataFrame, column: str, size: int) -> DataFrame:
    """The vectors as ``rows``, matrices in the smallest whole-number type that holds them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = in_steps(batch.column(column), size)
            if len(steps):
                kind = np.promote_types(np.min_scalar_type(steps.min()), np.min_scalar_type(-abs(steps).max() - 1))
                yield pa.RecordBatch.from_arrays([pa.array([steps.astype(kind).tobytes()]), pa.array([len(steps)])], ["rows", "n"])

    return vectors.select(column).mapInArrow(run, "rows binary, n long")


def summed(matrices: DataFrame, size: int, measure: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all rows of what ``measure`` makes of a block of them: a short vector
    whose length does not depend on the data."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for rows, n in zip(batch.column("rows"), batch.column("n").to_pylist()):
                data = rows.as_buffer()
                steps = np.frombuffer(data, f"<i{data.size // (n * size)}").reshape(n, size).astype(np.int64)
                part = measure(steps)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], ["part"])

    parts = matrices.mapInArrow(run, f"part array<{kind}>").select(F.posexplode("part").alias("place", "value"))
    found = parts.groupBy("place").agg(F.sum("value").alias("value")).collect()
    return np.array([r["value"] for r in sorted(found)])


def bidiagonalised(
    multiply: Callable[[np.ndarray], tuple[np.ndarray, float]], size: int, wanted: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Right singular vectors (columns) and singular values of X, largest first.

    ``multiply`` gives, for u = Xw, the products X'u and u'u. Every new vector is made
    orthogonal to all earlier ones, twice. A step that finds no new direction starts
    again from a random one. It ends after ``size`` steps, or as soon as the
    ``wanted`` largest are known to ``tolerance``.
    """
    random = np.random.default_rng(5)
    right, short, back = (np.zeros((size, 0)) for _ in range(3))
    matrix = np.zeros((size, size))
    new, beta = random.normal(size=size), 0.0
    for k in range(size):
        if not beta:
            new = random.normal(size=size)
            for _ in range(2):
                new -= right @ (right.T @ new)
            new /= np.linalg.norm(new)
        right = np.column_stack([right, new])
        # u = X short; its products with earlier u are products of short and back.
        w = new - (beta * short[:, -1] if k else 0)
        for _ in range(2):
            w = w - short @ (back.T @ w)
        product, square = multiply(w)
        alpha = np.sqrt(max(square, 0.0))
        scale = max(alpha, matrix.max())
        if alpha <= 1e-10 * scale or not scale:
            alpha, w, product = 0.0, np.zeros(size), np.zeros(size)
        else:
            w, product = w / alpha, product / alpha
        matrix[k, k] = alpha
        if k:
            matrix[k - 1, k] = beta
        short, back = np.column_stack([short, w]), np.column_stack([back, product])
        new = product - alpha * new
        for _ in range(2):
            new = new - right @ (right.T @ new)
        beta = np.linalg.norm(new)
        beta = 0.0 if beta <= 1e-10 * scale or k + 1 == size else beta
        if beta:
            new = new / beta
        left, values, small = np.linalg.svd(matrix[: k + 1, : k + 1])
        if k + 1 >= wanted and beta and np.all(beta * abs(left[-1, :wanted]) <= tolerance * values[0]):
            break
    return right @ small.T, values


def fit_whitening(vectors: DataFrame, column: str, size: int, n_components: int = 32) -> Whitening | None:
    """Fit all ``vectors`` (each with ``size`` finite entries). None if there are none."""
    matrices = stored(blocks(vectors, column, size), "vectors")
    totals = summed(
        matrices, size, lambda x: np.concatenate([[len(x)], x.sum(axis=0), (x * x).sum(axis=0)]), "long"
    )
    if not len(totals):
        return None
    n, sums, squares = int(totals[0]), totals[1 : size + 1], totals[size + 1 :]
    trace = sum(n * int(q) - int(s) ** 2 for q, s in zip(squares, sums)) / n**2

    def multiply(w: np.ndarray) -> tuple[np.ndarray, float]:
        def both(steps: np.ndarray) -> np.ndarray:
            x = centred(steps, n, sums)
            u = x @ w
            return np.append(u @ x, u @ u)

        found = summed(matrices, size, both)
        return found[:-1], found[-1]

    components, values = bidiagonalised(multiply, size, min(n_components, size), 1e-14)
    variances = values**2 / n
    known = (variances > 1e-12 * max(trace, 1e-300)) & (np.arange(len(variances)) < n_components)
    model = Whitening(n, sums, components[:, known], variances[known], variances[known] / (trace or 1.0), 0.0)
    k = int(known.sum())
    if not k:
        return model

    def moments(steps: np.ndarray) -> np.ndarray:
        y = model.whitened(steps)
        return np.concatenate([y.sum(axis=0), (y.T @ y).ravel()])

    found = summed(matrices, size, moments)
    mean = found[:k] / n
    covariance = found[k:].reshape(k, k) / n - np.outer(mean, mean)
    return model._replace(identity_error=float(abs(covariance - np.eye(k)).max()))


def usual_size(vectors: DataFrame, column: str) -> int:
    """The length most usable vectors have (the longest of equals); 0 if there are none."""
    sizes = vectors.where(usable(column)).groupBy(F.size(column).alias("size")).count()
    first = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return first["size"] if first else 0


def whiten(vectors: DataFrame, column: str = "embedding", n_components: int = 32) -> DataFrame:
    """``vectors`` with ``whitened``, one number per component, largest variance first.

    Also added are ``n`` (vectors fitted), ``deviation`` (n squared times the squared
    distance from the mean, in steps; null where it exceeds a long), ``explained`` (each
    component's share of the variance) and ``identity_error`` (how far the covariance of
    the result is from the identity). Columns of these names are replaced.

    Vectors that are null, hold a null, non-finite or oversized entry, or are not as long
    as most are dropped. Repeated rows count each. Directions without variance are no
    components, so equal vectors have none.
    """
    size = usual_size(vectors, column)
    kept = vectors.where(usable(column, size))
    names = {"n", "deviation", "whitened", "explained", "identity_error"}
    fields = [f for f in vectors.schema if f.name.lower() not in names]
    schema = with_fields(
        fields, "n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    )
    model = fit_whitening(kept, column, size, n_components) if size else None
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = in_steps(batch.column(column), size)
            off = model.n * steps - model.sums
            fits = (off.astype(np.float64) ** 2).sum(axis=1) < 2.0**62
            deviation = (np.where(fits[:, None], off, 0) ** 2).sum(axis=1)
            columns = [
                pa.array(np.full(len(steps), model.n)),
                pa.array(deviation, mask=~fits),
                pa.array(list(model.whitened(steps)), pa.list_(pa.float64())),
                pa.array([model.explained] * len(steps), pa.list_(pa.float64())),
                pa.array(np.full(len(steps), model.identity_error)),
            ]
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in fields], *columns], names=schema.names)

    return kept.mapInArrow(run, schema)


def whitening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector and component: the whitened value and how good the whitening is."""
    found = whiten(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    return found.select(
        "vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "at")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        "deviation",
        F.col("at.whitened").alias("whitened"),
        F.col("at.explained").alias("explained"),
        "identity_error",
    )
