"""Group near-duplicate documents by SimHash fingerprints.

Fingerprints are cut into a ring of segments, one more than the bits that may
differ. If two fingerprints are close, some run of consecutive segments stays within
a proportional budget however far it is followed: its first segment is equal, the
first two differ in at most one bit, the first three in two, and so on. The first two
segments are the join key; the longer runs prune before the full distance counts.
"""

from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_digest

from tillflow.config import ensure_checkpoint_dir
from tillflow.llm.components import connected_components
from tillflow.llm.frames import packed, unpacked
from tillflow.llm.textbatch import measured
from tillflow.sources.tables import read_table

BITS = 64
SEED = 42
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Shingles whose bits are counted at a time.
STRETCH = 1 << 15


def fingerprint(text: bytes, shingle: int) -> int:
    """Bit by bit what most hashes of the text's word shingles say. A-Z count as lower
    case, ASCII blanks part words; a text with fewer words is one shingle, one
    without words has fingerprint 0."""
    words = text.translate(FOLD).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    width = min(shingle, len(words))
    starts = [0, *ends][: len(words) - width + 1]
    ends = ends[width - 1 :]
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(starts), STRETCH):
        hashes = b"".join([xxh64_digest(joined[a : b - 1], SEED) for a, b in zip(starts[i : i + STRETCH], ends[i : i + STRETCH])])
        counts += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts)).view(">i8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = 4, keep_text: bool = True) -> DataFrame:
    """``docs`` with the 64-bit ``fingerprint`` of each text (null: as empty)."""
    added = T.StructType([T.StructField("fingerprint", T.LongType())])
    return measured(docs, added, lambda run: {"fingerprint": [fingerprint(t, shingle) for t in run]}, keep_text)


def signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def ring(max_bits: int) -> list[list[int]]:
    """For each segment, the bit masks of the runs of 1, 2, ... segments from it on."""
    n = max_bits + 1
    cuts = [BITS * i // n for i in range(n + 1)]
    segments = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [list(accumulate((segments[(i + k) % n] for k in range(n)), int.__or__)) for i in range(n)]


def link_close(prints: DataFrame, max_bits: int) -> DataFrame:
    """``node`` and ``component`` for the fingerprints with a neighbour within
    ``max_bits``. prints: distinct ``fingerprint`` values, each with a ``node``.

    Members of one bucket first link to the bucket's smallest node only, which joins
    dense groups with few edges. The full search then looks for links between
    different components, so it never emits the pairs within a group.
    """
    runs = ring(max_bits)
    value = F.col("fingerprint")
    key = lambda i, v: F.struct(F.lit(i).alias("start"), v.bitwiseAND(F.lit(signed(runs[i][min(1, max_bits)]))).alias("key"))
    own = F.array(*[key(i, value) for i in range(len(runs))])
    near = F.array(
        *[
            key(i, value.bitwiseXOR(F.lit(signed(flip))))
            for i, run in enumerate(runs)
            for flip in [0, *(1 << b for b in range(BITS) if max_bits and (run[1] & ~run[0]) >> b & 1)]
        ]
    )
    distance = lambda mask=(1 << BITS) - 1: F.bit_count(
        F.col("fingerprint").bitwiseXOR(F.col("other")).bitwiseAND(F.lit(signed(mask)))
    )

    filed = prints.select("fingerprint", "node", F.inline(own))
    heads = filed.groupBy("start", "key").agg(F.min(F.struct("node", "fingerprint")).alias("head"))
    heads = heads.select("start", "key", F.col("head.node").alias("b"), F.col("head.fingerprint").alias("other"))
    to_head = filed.join(heads, ["start", "key"]).where((F.col("node") != F.col("b")) & (distance() <= max_bits))
    groups = connected_components(to_head.select(F.col("node").alias("a"), "b"))

    grouped = prints.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("group")
    )
    filed = grouped.select(F.col("fingerprint").alias("other"), F.col("group").alias("b"), F.inline(own))
    sought = grouped.select("fingerprint", F.col("group").alias("a"), F.inline(near))
    budget = F.lit(True)
    for i, run in enumerate(runs):
        for n, mask in enumerate(run[2:-1], start=2):
            budget = budget & ((F.col("start") != i) | (distance(mask) <= n))
    across = sought.join(filed, ["start", "key"]).where(
        (F.col("a") != F.col("b")) & (F.col("fingerprint") < F.col("other")) & budget & (distance() <= max_bits)
    )
    merged = connected_components(across.select("a", "b"))
    renamed = merged.select(F.col("node").alias("component"), F.col("component").alias("root"))
    return (
        groups.join(renamed, "component", "left")
        .select("node", F.coalesce("root", "component").alias("component"))
        .unionByName(merged)
    )


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Documents link when their fingerprints differ in at most ``max_bits`` bits, and a
    component holds all that links connect; its id is its smallest ``doc_id``. Texts
    without words have fingerprint 0 and link like any other. A row without a
    ``doc_id`` names no component, and has that of its fingerprint, if any.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = with_fingerprints(docs.select("doc_id", "text"), shingle, keep_text=False).checkpoint()
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node is not null").checkpoint()
    linked = prints.join(link_close(prints, max_bits), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return marked.join(linked, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of every component, that with the smallest id. Rows
    that repeat its id stay with it, and so do rows without an id."""
    found = near_duplicates(docs, shingle, max_bits)
    gone = found.where("doc_id != component_id").select(F.col("doc_id").alias("id")).distinct()
    return unpacked(packed(docs).join(gone, F.col("doc.doc_id") == F.col("id"), "left_anti"))


def hexadecimal(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and component of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", hexadecimal(F.col("fingerprint")).alias("fingerprint"), "component_id")
