"""Score text quality from random-indexing word vectors.

Every word hashes to a row of a fixed table. A row's index vector is sparse and
random; its word vector is the sum of the index vectors found next to it anywhere
in the corpus. Word vectors are pooled per document, and a two-layer network
trained on labelled documents turns the pool into a probability, calibrated by a
temperature.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm.textbatch import DIGIT, LETTER, SPACE, TextBatch, measured, mixed, owners, text_runs
from tillflow.sources.tables import read_table

ROWS = 1 << 14
WIDTH = 32
REACH = 2

#: Letters, digits and other signs form words of their own kind.
KIND = np.where(SPACE, 0, np.where(LETTER, 1, np.where(DIGIT, 2, 3))).astype(np.int8)


def index_vectors() -> np.ndarray:
    """Four entries of +1 or -1 in each row."""
    rng = np.random.default_rng(11)
    out = np.zeros((ROWS, WIDTH), np.int32)
    places = rng.permuted(np.tile(np.arange(WIDTH), (ROWS, 1)), axis=1)[:, :4]
    np.put_along_axis(out, places, rng.choice([-1, 1], (ROWS, 4)), axis=1)
    return out


class QualityModel(NamedTuple):
    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: float
    temperature: float

    def logits(self, x: np.ndarray) -> np.ndarray:
        inner = np.maximum((x - self.centre) / self.scale @ self.hidden + self.hidden_bias, 0)
        return inner @ self.output + self.output_bias

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -50, 50)))


def word_rows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The table row of every word, and where each text's words begin."""
    batch = TextBatch(texts)
    kind = KIND[batch.data]
    cuts = np.flatnonzero(np.diff(kind, prepend=np.int8(0)))
    ends = np.append(cuts[1:], len(kind))
    filled = kind[cuts] > 0
    starts, ends = cuts[filled], ends[filled]
    hashes = mixed(batch.hashes(starts, ends) + (ends - starts).astype(np.uint64))
    return (hashes >> np.uint64(50)).astype(np.int64), batch.firsts(starts)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Word vectors from every text of the corpus: a fixed table of ROWS x WIDTH
    sums, added up per task and then by Spark, so the driver gets one table."""
    dims = [f"d{i}" for i in range(WIDTH)]
    schema = T.StructType([T.StructField(name, T.LongType()) for name in ["row", *dims]])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = index_vectors()
        table = np.zeros((ROWS, WIDTH), np.int64)
        for batch in batches:
            for texts in text_runs(batch.column(0)):
                rows, first = word_rows(texts)
                owner, near = owners(first), index[rows]
                around = np.zeros_like(near)
                for step in range(1, REACH + 1):
                    same = (owner[step:] == owner[:-step])[:, None]
                    around[step:] += near[:-step] * same
                    around[:-step] += near[step:] * same
                order = np.argsort(rows, kind="stable")
                found, at = np.unique(rows[order], return_index=True)
                if len(found):
                    table[found] += np.add.reduceat(around[order], at, axis=0)
        used = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in [used, *table[used].T]], names=schema.names)

    sums = docs.select("text").mapInArrow(partial, schema).groupBy("row").agg(*[F.sum(d).alias(d) for d in dims])
    out = np.zeros((ROWS, WIDTH))
    found = sums.toPandas().to_numpy(np.float64)
    out[found[:, 0].astype(int)] = found[:, 1:]
    out -= out.sum(axis=0) / max(np.abs(out).sum(), 1)
    return (out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(texts: list[bytes], vectors: np.ndarray) -> np.ndarray:
    """Per text: the mean word vector, its length (near 1 when few words repeat),
    and the logarithm of the number of words. No words: zeros."""
    rows, first = word_rows(texts)
    count = np.diff(first)
    sums = np.zeros((len(texts), WIDTH))
    filled = count > 0
    if filled.any():
        sums[filled] = np.add.reduceat(vectors[rows], first[:-1][filled], axis=0)
    mean = sums / np.maximum(count, 1)[:, None]
    return np.column_stack([mean, np.linalg.norm(mean, axis=1), np.log1p(count)])


def train(vectors: np.ndarray, x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60) -> QualityModel:
    """Fit the network with Adam on nine tenths of the rows and the temperature on
    the rest."""
    rng = np.random.default_rng(5)
    order = rng.permutation(len(x))
    x, y = x[order], y[order]
    held = max(1, len(x) // 10)
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    values = [
        rng.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], hidden)), np.zeros(hidden),
        rng.normal(0, np.sqrt(1 / hidden), hidden), np.zeros(1),
    ]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    data, truth = (x[held:] - centre) / scale, y[held:]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(data)), max(1, len(data) // 128)):
            part = data[rows]
            inner = np.maximum(part @ values[0] + values[1], 0)
            error = (1 / (1 + np.exp(-np.clip(inner @ values[2] + values[3], -50, 50))) - truth[rows]) / max(len(rows), 1)
            back = np.outer(error, values[2]) * (inner > 0)
            slopes = [part.T @ back + 1e-4 * values[0], back.sum(axis=0), inner.T @ error + 1e-4 * values[2], error.sum(keepdims=True)]
            step += 1
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                values[i] = values[i] - 3e-3 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    model = QualityModel(vectors, centre, scale, *values[:3], float(values[3][0]), 1.0)
    logits = model.logits(x[:held])
    loss = lambda t: np.logaddexp(0, np.where(y[:held] == 1, -1, 1) * logits / t).mean()
    return model._replace(temperature=float(min(np.geomspace(0.5, 10, 40), key=loss)))


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 20000) -> QualityModel:
    """Word vectors from all of ``docs``; the network from at most ``max_labelled``
    rows of ``labels`` (``doc_id``, ``quality`` 1 good or 0 bad), taken by a hash of
    their id. Without any label every text scores 0.5."""
    vectors = word_vectors(docs)
    known = labels.where("quality is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
    picked = known.orderBy(F.xxhash64("doc_id")).limit(max_labelled)
    added = T.StructType([T.StructField("pool", T.ArrayType(T.DoubleType()))])
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "text", "quality")
    pools = measured(texts, added, lambda run: {"pool": list(pooled(run, vectors))}, keep_text=False)
    rows = pools.toPandas().sort_values("doc_id", kind="stable")
    if rows.empty:
        n = WIDTH + 2
        return QualityModel(vectors, np.zeros(n), np.ones(n), np.zeros((n, 1)), np.zeros(1), np.zeros(1), 0.0, 1.0)
    return train(vectors, np.stack(rows["pool"]), rows["quality"].to_numpy(float))


def score_quality(docs: DataFrame, model: QualityModel, min_score: float = 0.3, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) and ``predicted`` (1 from
    ``min_score`` on); columns of these names are replaced. A null text scores as an
    empty one, which the model judges by its length."""
    added = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(run: list[bytes]) -> dict:
        score = shared.value.score(pooled(run, shared.value.vectors))
        return {"score": score, "predicted": (score >= min_score).astype(np.int32)}

    return measured(docs, added, measure, keep_text)


def fifth(doc_id: Column) -> Column:
    """A document's fold, from 0 to 4."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score of every document. Fold 0 is held out: its labels are not used."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(fifth(F.col("doc_id")) != 0)
    scored = score_quality(docs, fit_quality(docs, labels), keep_text=False)
    return scored.select("doc_id", (fifth(F.col("doc_id")) == 0).alias("held_out"), "score", "predicted")
