"""Cut every long byte string that occurs more than once in a corpus.

A suffix array would put equal strings side by side, but one of all suffixes is many
times larger than the corpus. Suffixes are therefore sampled by content: every string
of the given length holds a sampled suffix, at the same place wherever the string
occurs. Spark's external sort brings sampled suffixes with a common prefix together,
and what holds for them is induced, range by range, for the suffixes between them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm.frames import packed, stored, unpacked
from tillflow.llm.textbatch import TextBatch, mixed, owners, text_runs
from tillflow.operators.spreading import spread_join
from tillflow.sources.tables import read_table

#: A sampled suffix speaks for up to this many string starts; then for ranges of these.
REACH = 256
RANGES = [16, 1]

#: A range of string starts around a sampled suffix. at: the suffix; first, last: the
#: starts it speaks for; core: hash of what all strings of the range share; whole: hash
#: of all they cover, up to the text's ends; witness: known to be repeated, and here
#: only so that others can match it.
RANGE = "at long, first long, last long, witness boolean, core long, whole long"


def ranges(
    batch: TextBatch, text: np.ndarray, at: np.ndarray, first: np.ndarray, last: np.ndarray, witness: np.ndarray,
    length: int, size: int,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """The ranges of ``size`` starts, counted back from ``at``, that hold the starts
    ``first`` to ``last``; with the number of the text that each belongs to."""
    low, high = (at - last) // size, (at - first) // size
    many = high - low + 1
    step = np.repeat(low, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    text, at, first, last, witness = (np.repeat(x, many) for x in (text, at, first, last, witness))
    near, far = step * size, step * size + size - 1
    first, last = np.maximum(first, at - far), np.minimum(last, at - near)
    core = batch.hashes(at - near, at - far + length)
    begin, end = np.maximum(at - far, batch.starts[text]), np.minimum(at - near + length, batch.ends[text])
    clipped = ((at - begin).astype(np.uint64) << np.uint64(32)) + (end - at + length).astype(np.uint64)
    whole = mixed(batch.hashes(begin, end)) + mixed(clipped)
    base = batch.starts[text]
    hashes = [mixed(core + mixed(near.astype(np.uint64))), whole]
    return text, [at - base, first - base, last - base, witness, *(h.view(np.int64) for h in hashes)]


def sampled(batch: TextBatch, length: int) -> tuple[np.ndarray, ...]:
    """(text, suffix, first start, last start, False): for the strings of ``length``
    bytes that start in a row, the suffix inside them whose first bytes hash lowest."""
    gram = length - REACH + 1
    n = len(batch.data)
    if n <= length:
        return (*[np.zeros(0, np.int64)] * 4, np.zeros(0, bool))
    places = np.arange(n - gram + 1)
    lowest = (mixed(batch.hashes(places, places + gram)) & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)
    width = 1
    while width < REACH:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    size = np.maximum(batch.ends - batch.starts - length + 1, 0)
    text = np.repeat(np.arange(batch.n), size)
    start = np.arange(len(text)) + np.repeat(batch.starts - np.cumsum(size) + size, size)
    suffix = (lowest[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.diff(suffix, prepend=-1))
    last = start[np.append(new[1:], len(start)) - 1] if len(new) else start
    return text[new], suffix[new], start[new], last, np.zeros(len(new), bool)


def compare(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ranges that occur elsewhere as a whole, and those to divide further.

    A range is open when only its core occurs elsewhere. The ranges with that core are
    then divided with it, one for each different whole, as its witnesses."""
    kinds = found.groupBy("core", "whole").agg(
        F.count("*").alias("n"),
        F.min(F.struct("id", "version", "at", "first", "last")).alias("head"),
        F.bool_and("witness").alias("witness"),
    )
    is_open = (F.col("n") == 1) & ~F.col("witness")
    all_kinds = [F.sum("n").alias("all"), F.bool_or(is_open).alias("open"), F.count("*").alias("n_rows")]
    shared = kinds.groupBy("core").agg(*all_kinds).where("all > 1")
    head = F.when(F.col("open"), F.col("head")).alias("head")
    kinds = spread_join(kinds, shared, "core").select("core", "whole", "n", head, "open", (~is_open).alias("witness"))
    kinds = stored(kinds, "range-kinds")
    copied = kinds.where("n > 1").select("core", "whole", F.col("n").alias("n_rows"))
    repeated = spread_join(found.where("not witness"), copied, "core", "whole")
    return repeated.select("id", "version", "first", "last"), kinds.where("open").select("head.*", "witness")


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """``id``, ``version`` and ``spans`` (start and end in bytes, may overlap) for texts
    that hold a string of ``length`` bytes which also starts elsewhere."""
    key = [T.StructField("id", docs.schema["id"].dataType), T.StructField("version", T.LongType())]
    schema = T.StructType([*key, *T.StructType.fromDDL(RANGE).fields])

    def listed(batch: pa.RecordBatch, done: int, text: np.ndarray, columns: list[np.ndarray]) -> pa.RecordBatch:
        owner = pa.array(text + done)
        keys = [batch.column("id").take(owner), batch.column("version").take(owner)]
        return pa.RecordBatch.from_arrays([*keys, *map(pa.array, columns)], names=schema.names)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            done = 0
            for texts in text_runs(rows.column("text")):
                batch = TextBatch(texts)
                yield listed(rows, done, *ranges(batch, *sampled(batch, length), length, REACH))
                done += len(texts)

    def divide(size: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in batches:
                done = 0
                for texts in text_runs(rows.column("text")):
                    batch = TextBatch(texts)
                    open_ranges = rows.column("ranges").slice(done, len(texts))
                    text = owners(np.concatenate([[0], np.cumsum(open_ranges.value_lengths().to_numpy())]))
                    *fields, witness = open_ranges.flatten().flatten()
                    places = (f.to_numpy() + batch.starts[text] for f in fields)
                    witness = witness.to_numpy(zero_copy_only=False)
                    yield listed(rows, done, *ranges(batch, text, *places, witness, length, size))
                    done += len(texts)

        return run

    found = docs.mapInArrow(sample, schema)
    # Most sampled suffixes are unique; what follows sees only the others.
    shared = found.groupBy("core").agg(F.count("*").alias("n_rows")).where("n_rows > 1")
    spans, rest = compare(stored(spread_join(found, shared, "core").select(*schema.names), "ranges"))
    for size in RANGES:
        rest = rest.groupBy("id", "version").agg(F.collect_list(F.struct("at", "first", "last", "witness")).alias("ranges"))
        texts = docs.join(rest, ["id", "version"]).select("id", "version", "text", "ranges")
        more, rest = compare(stored(texts.mapInArrow(divide(size), schema), "ranges"))
        spans = spans.unionByName(more)
    span = F.struct(F.col("first").alias("start"), (F.col("last") + length).alias("end"))
    return spans.groupBy("id", "version").agg(F.collect_list(span).alias("spans"))


def cut_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``docs`` without every byte that lies in a string of ``length`` bytes which also
    starts anywhere else, in the same document or another.

    Added are ``kept`` (the bytes left, which may part a character), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (removed runs that do not touch); columns of these
    names are replaced. Strings are judged on the texts as given. A null text is
    empty; texts shorter than ``length`` stay whole. Each row is a document, so
    repeated rows repeat each other; rows without a ``doc_id`` stay whole and repeat
    nothing. ``length`` is at least 320. Strings match by 128 bits of hash.
    """
    if length < REACH + 64:
        raise ValueError(f"length must be at least {REACH + 64}")
    rows = packed(docs).select("doc", F.col("doc.doc_id").alias("id"), F.xxhash64("doc.text").alias("version"))
    texts = rows.where("id is not null").select("id", "version", F.col("doc.text").alias("text"))
    spans = repeated_spans(texts, length)
    joined = rows.join(spans, ["id", "version"], "left")
    whole = F.coalesce(F.col("doc.text").cast("binary"), F.lit(b""))
    marked = joined.select("doc", whole.alias("kept"), "spans")
    added = T.StructType([T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans")])
    schema = T.StructType([marked.schema["doc"], marked.schema["kept"], *added.fields])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, counts = [], []
            for text, spans in zip(batch.column("kept"), batch.column("spans").to_pylist()):
                text = text.as_py()
                parts, place, runs = [], 0, 0
                for start, end in sorted((s["start"], s["end"]) for s in spans or []):
                    runs += start > place or not runs
                    parts.append(text[place:start] if start > place else b"")
                    place = max(place, end)
                rest = b"".join([*parts, text[place:]])
                left.append(rest)
                counts.append((len(text), len(text) - len(rest), runs))
            columns = {"kept": pa.array(left, pa.binary())} | {
                name: pa.array(values, pa.int64()) for name, values in zip(added.names, zip(*counts))
            }
            yield pa.RecordBatch.from_arrays(
                [columns[f.name] if f.name in columns else batch.column(f.name) for f in schema], names=schema.names
            )

    return unpacked(marked.mapInArrow(cut, schema), **{name: F.col(name) for name in ("kept", *added.names)})


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes, how many went in how many runs, and the SHA-256 of the
    rest."""
    left = cut_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
