"""Pack tokenized documents into training sequences of a fixed length.

Vector best-fit: a sequence has room for tokens, for documents and for attention
cost (the sum of squared lengths), and a piece goes where the weighted norm of the
room left is smallest. Only a piece's length matters for that, so the decision is
made on counts per length, which are few whatever the size of the corpus; Spark
counts the pieces, ranks them within their length and gives each its place.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.config import ensure_checkpoint_dir
from tillflow.llm.textbatch import text_runs
from tillflow.llm.tokens import encoder, tokenizer_path
from tillflow.sources.tables import read_table

#: Pieces of one length that are ranked together.
GROUP_ROWS = 100_000

PIECE = T.StructType(
    [
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()),
    ]
)


class Room(NamedTuple):
    """What one sequence can hold. The defaults let tokens alone decide."""

    tokens: int = 1024
    documents: int = 1024
    attention: int = 1024 * 1024
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)


def best_fit(counts: dict[int, int], room: Room) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, longest first.

    Returned are runs (length, first rank, pieces, first sequence, pieces per
    sequence, offset): the piece of rank r in the run goes to sequence
    first + r // per, at offset + (r % per) * length.
    """
    capacity = np.array([room.tokens, room.documents, room.attention], np.int64)
    weights = np.array(room.weights)
    # Sequences with the same room left, in runs of numbers: first, how many, room.
    first, many, left = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, 3), np.int64)
    runs, n_sequences = [], 0
    for length in sorted(counts, reverse=True):
        need, rank = np.array([length, 1, length * length]), 0
        remaining = counts[length]
        if (need > capacity).any():
            raise ValueError(f"a piece of {length} tokens does not fit into an empty sequence")
        while remaining:
            fits = (left >= need).all(axis=1)
            if fits.any():
                norm = (((left - need) / capacity) ** 2 @ weights) + np.where(fits, 0, np.inf)
                at = int(norm.argmin())
                begin, held, space = int(first[at]), int(many[at]), left[at]
                first, many, left = np.delete(first, at), np.delete(many, at), np.delete(left, at, axis=0)
            else:
                begin, held, space = n_sequences, remaining, capacity
            per = int((space // need).min())
            if remaining < per:
                per = remaining
            used = min(held, remaining // per)
            if not fits.any():
                held = used
                n_sequences += used
            runs.append((length, rank, used * per, begin, per, room.tokens - int(space[0])))
            rank += used * per
            remaining -= used * per
            rest = [(begin, used, space - need * per), (begin + used, held - used, space)]
            for start, size, space_left in rest:
                if size and (space_left > 0).all():
                    first, many, left = np.append(first, start), np.append(many, size), np.vstack([left, space_left])
    return runs


def tokenize(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 2) -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``piece`` (from 0), ``start`` (ids
    before it), ``length`` and ``ids`` (little-endian unsigned 32-bit).

    A document's ids are its text's and then ``end_id``; a null or empty text has
    only the latter. Documents longer than ``length`` are cut so that all pieces but
    the first are full.
    """
    schema = T.StructType([docs.schema["doc_id"], *PIECE.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            done = 0
            for texts in text_runs(batch.column("text")):
                ids, first = encode(texts)
                owner, pieces = [], []
                for i, (a, b) in enumerate(zip(first.tolist(), first[1:].tolist())):
                    own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4").tobytes()
                    size = b - a + 1
                    cuts = [0, *range(size % length or length, size + 1, length)] if size > length else [0, size]
                    for k, (start, end) in enumerate(zip(cuts, cuts[1:])):
                        owner.append(done + i)
                        pieces.append((k, start, end - start, own[4 * start : 4 * end]))
                done += len(texts)
                columns = [pa.array(c, t) for c, t in zip(zip(*pieces), [pa.int32(), pa.int64(), pa.int64(), pa.binary()])]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(owner)), *columns], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def pack(pieces: DataFrame, room: Room = Room()) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in a sequence.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` and is read three times, so
    checkpoint it if it is costly to compute. Pieces of one length trade places
    freely; they are ranked in groups of about GROUP_ROWS, so a length that most
    pieces share is no burden. An empty table gives an empty table.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    groups = F.lit(1) + F.floor(F.col("group_rows") / GROUP_ROWS)
    sizes = spark.createDataFrame(list(counts.items()), "size long, group_rows long")
    key = F.xxhash64("doc_id", "piece")
    rows = pieces.select(F.struct("*").alias("row"), key.alias("key"), F.col("length").alias("size"))
    # One row per length and one per run of the plan: both bounded by the sequence length.
    rows = rows.join(F.broadcast(sizes), "size").withColumn("part", F.pmod("key", groups)).drop("group_rows")
    before = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("size", "part").count().select(
        "size", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")
    )
    order = Window.partitionBy("size", "part").orderBy("key", "row")
    ranked = (
        rows.withColumn("place", F.row_number().over(order) - 1)
        .join(offsets, ["size", "part"])
        .select("row", "size", (F.col("place") + F.col("before")).alias("rank"))
    )
    plan = spark.createDataFrame(
        best_fit(counts, room), "size long, first_rank long, n long, first_sequence long, per long, first_offset long"
    )
    within = F.col("rank") - F.col("first_rank")
    placed = ranked.join(F.broadcast(plan), "size").where((within >= 0) & (within < F.col("n")))
    return placed.select(
        "row.*",
        (F.col("first_sequence") + F.floor(within / F.col("per"))).alias("sequence_id"),
        (F.col("first_offset") + within % F.col("per") * F.col("size")).alias("offset"),
    )


def packed_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Where every piece of every document goes, with a checksum of its ids."""
    ensure_checkpoint_dir(docs.sparkSession)
    pieces = tokenize(docs, tokenizer).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces.checkpoint())


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packed_documents(read_table(spark, data_dir, "documents"), tokenizer_path())
