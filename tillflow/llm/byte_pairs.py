"""Byte-level BPE of a whole corpus: every distinct word is encoded once.

Texts are split into words with their positions, the distinct words of the corpus are
encoded, and their ids are joined back and put together by position. Decoding joins
ids with the table of token bytes.
"""

import base64
import json
from collections.abc import Iterator
from zlib import compress, crc32, decompress

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tillflow.llm.frames import packed, stored_by, unpacked, with_fields
from tillflow.llm.tokens import PATTERN, tokenizer_path
from tillflow.llm.word_blocks import WordNumbers, text_blocks
from tillflow.sources.tables import read_table

#: Large blocks share more words.
BLOCK_BYTES = 1 << 23

#: A task forgets the words of a shelf beyond this many, and encodes them again if they return.
MOST_KNOWN = 1 << 20


def token_ranks(path: str) -> dict[bytes, int]:
    """The bytes of every token and its id, from a file of ranked merges."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def squeezed(numbers: np.ndarray) -> bytes:
    """Mostly small numbers in a fraction of their size: bytes of equal weight go together."""
    return compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unsqueezed(data: bytes) -> np.ndarray:
    return np.frombuffer(decompress(data), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def joined(table: pa.Array, places: np.ndarray) -> bytes:
    """The entries of ``table`` at ``places`` one after the other."""
    if not len(places):
        return b""
    _, ends, data = table.take(pa.array(places)).buffers()
    return data[: np.frombuffer(ends, np.int32)[len(places)]].to_pybytes()


def on_shelves(words: list[str], shelves: int) -> list[dict]:
    """Deal words over shelves by their hash: each shelf's words, and their steps in the list."""
    shelf = np.fromiter((crc32(word.encode()) % shelves for word in words), np.int64, len(words))
    order = np.argsort(shelf, kind="stable")
    parts = np.split(order, np.flatnonzero(np.diff(shelf[order])) + 1) if words else []
    return [
        {
            "shelf": int(shelf[part[0]]),
            "words": compress(json.dumps([words[i] for i in part], ensure_ascii=False).encode()),
            "steps": squeezed(np.diff(part, prepend=0)),
        }
        for part in parts
    ]


def numbered_words(docs: DataFrame, shelves: int) -> DataFrame:
    """One row per block of ``docs`` (columns ``doc`` and ``text``): its ``docs``, how many words each has
    (``sizes``), the numbers of all their words in order (``places``), and the distinct words."""
    kinds = "shelves array<struct<shelf: int, words: binary, steps: binary>>"
    listed = T.StructField("docs", T.ArrayType(docs.schema["doc"].dataType))
    schema = with_fields([listed], f"block long, sizes array<int>, places binary, {kinds}")
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = regex.compile(PATTERN)
        for block, rows, texts in text_blocks(batches, BLOCK_BYTES):
            words = WordNumbers(pattern.findall)
            places = [words.of(text) for text in texts]
            columns = [
                pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), rows.column("doc")),
                pa.array([block]),
                pa.array([[len(p) for p in places]], pa.list_(pa.int32())),
                pa.array([squeezed(np.concatenate(places))], pa.binary()),
                pa.array([on_shelves(list(words.numbers), shelves)], arrow.field("shelves").type),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.mapInArrow(run, schema)


def encoded_words(words: DataFrame, path: str) -> DataFrame:
    """The words of each block's shelves (``within``, ``shelf``, ``words`` and ``steps``) as ``ids``, and how many
    each has (``sizes``). Equal words meet on one shelf and are encoded once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        # The words are split already, so the pattern takes each one whole.
        encoding = tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=token_ranks(path), special_tokens={})
        known, current = {}, None
        for batch in batches:
            sizes, ids = [], []
            for shelf, packed_words in zip(batch.column("shelf").to_pylist(), batch.column("words").to_pylist()):
                if shelf != current or len(known) > MOST_KNOWN:
                    known, current = {}, shelf
                listed = json.loads(decompress(packed_words))
                known |= {word: encoding.encode_ordinary(word) for word in listed if word not in known}
                found = [known[word] for word in listed]
                sizes.append(squeezed(np.array([len(f) for f in found])))
                ids.append(squeezed(np.array([i for f in found for i in f])))
            columns = [batch.column("within"), batch.column("steps"), pa.array(sizes, pa.binary()), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["within", "steps", "sizes", "ids"])

    by_shelf = words.repartition("shelf").sortWithinPartitions("shelf")
    return by_shelf.mapInArrow(run, "within long, steps binary, sizes binary, ids binary")


def id_table(words: pa.Table) -> pa.Array:
    """The ids of a block's words by their numbers."""
    column = lambda name: [unsqueezed(v) for v in words.column(name).to_pylist()]
    order = np.argsort(np.concatenate([np.cumsum(steps) for steps in column("steps")]))
    ends = np.cumsum(np.concatenate(column("sizes")), dtype=np.int64) * 4
    data = np.concatenate(column("ids")).astype("<u4")
    buffers = [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(ends), buffers).take(pa.array(order))


def encode(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with ``ids`` in place of ``text``: the text's token ids as consecutive
    little-endian unsigned 32-bit integers.

    A column ``ids`` of the caller's is replaced. A null or empty text has no ids. Names
    of special tokens inside a text are plain text. Repeated rows stay. ``path``: a file
    of ranked byte-pair merges that every executor can read.
    """
    # Several shelves a task even out; more would make them too small to compress well.
    shelves = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = packed(docs).select(F.col("doc").dropFields("text").alias("doc"), F.col("doc.text").alias("text"))
    parts = stored_by(numbered_words(rows, shelves), "words", "block")
    words = parts.select(F.col("block").alias("within"), F.inline("shelves"))
    schema = with_fields([T.StructField("doc", rows.schema["doc"].dataType)], "ids binary")
    names = to_arrow_schema(schema)

    def assemble(texts: pa.Table, words: pa.Table) -> pa.Table:
        """Put the ids of a block's words where its texts hold them."""
        table = id_table(words) if len(words) else None
        places = unsqueezed(texts.column("places")[0].as_py())
        ends = np.cumsum(texts.column("sizes")[0].as_py()).tolist()
        found = [joined(table, places[i:j]) for i, j in zip([0, *ends], ends)]
        docs = texts.column("docs").combine_chunks().flatten()
        return pa.Table.from_arrays([docs, pa.array(found, pa.binary())], schema=names)

    texts = parts.drop("shelves").groupBy("block")
    ids = encoded_words(words, path).groupBy("within")
    return unpacked(texts.cogroup(ids).applyInArrow(assemble, schema), ids=F.col("ids"))


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that ``ids`` (as :func:`encode` writes them;
    null: none) stand for. A column ``decoded`` of the caller's is replaced."""
    kept = [f for f in encoded.schema if f.name.lower() != "decoded"]
    column = next(f.name for f in kept if f.name.lower() == "ids")
    schema = with_fields(kept, "decoded binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = token_ranks(path)
        table = pa.array(sorted(ranks, key=ranks.get), pa.binary())
        for batch in batches:
            texts = [joined(table, np.frombuffer(ids.as_py() or b"", "<u4")) for ids in batch.column(column)]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(f.name) for f in kept], pa.array(texts, pa.binary())], names=schema.names
            )

    return encoded.mapInArrow(run, schema)


def byte_pair_report(spark: SparkSession, data_dir: str, name: str = "byte_bpe_multi_50k.tiktoken") -> DataFrame:
    """Per document: how many tokens it has, and the SHA-256 of its ids and of the text
    decoded from them."""
    path = tokenizer_path(name)
    encoded = encode(read_table(spark, data_dir, "documents").select("doc_id", "text"), path)
    return decode(encoded, path).select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
