"""Find benchmark passages in training documents, also with words replaced.

Spaced seeds: a fixed mask lays a window over the words and ignores some places, so
a replaced word there does not change the window's hash. Hashes of the benchmark's
windows are looked up for every window of the documents; around each hit the words
of document and passage are compared one by one.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm.textbatch import DIGIT, LETTER, WORD_BASE, TextBatch, mixed, owners, powers, text_runs
from tillflow.sources.tables import read_table

#: 1: the word counts; 0: any word may stand there. Each mask has five counting words.
#: Any seven words or more of which four fifths are equal, the first and the last among
#: them, hold one of these windows.
MASKS = ["11111", "110111", "1101011", "1010111", "11001011"]

#: Also for items of fewer than SHORT words, where four equal words can be an overlap.
SHORT_MASKS = ["1111", "11011", "10111", "11101"]
SHORT = 8

#: Benchmark text held in memory at a time.
BLOCK_BYTES = 16 << 20

SIEVE_BITS = 22

#: Word pairs compared at a time, so that a phrase which many items share takes no more memory.
PORTION = 1 << 21

OVERLAP = T.StructType(
    [T.StructField("item_id", T.LongType())]
    + [T.StructField(name, T.IntegerType()) for name in ("start_word", "n_words", "n_equal")]
)


def plain_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words (runs of letters and digits, A-Z in lower case), and where
    each text's words begin."""
    batch = TextBatch(texts, fold=True)
    starts, ends = batch.runs((LETTER | DIGIT)[batch.data])
    return mixed(batch.hashes(starts, ends) + (ends - starts).astype(np.uint64)), batch.firsts(starts)


def seeds(words: np.ndarray, first: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the masked windows that lie within one text, and where they begin."""
    n = len(words) - len(mask) + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    weight = powers(WORD_BASE, 64)[0]
    total = np.full(n, len(mask) * 1009 + mask.count("0"), np.uint64)
    for i, sign in enumerate(mask):
        if sign == "1":
            total += words[i : i + n] * weight[i + 1]
    begin = np.flatnonzero(np.arange(n) + len(mask) <= first[1:][owners(first)[:n]])
    return mixed(total[begin]), begin


def portions(sizes: np.ndarray, limit: int) -> list[np.ndarray]:
    """The places of ``sizes``, in runs that add up to about ``limit``."""
    return np.split(np.arange(len(sizes)), 1 + np.flatnonzero(np.diff(np.cumsum(sizes) // limit)))


def counted(sizes: np.ndarray) -> np.ndarray:
    """0 to n - 1 for each n of ``sizes``, one after the other."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


class Passages:
    """The seeds of some benchmark items, sorted for lookup."""

    def __init__(self, ids: list[int], texts: list[bytes]):
        self.ids = np.array(ids, np.int64)
        self.words, self.first = plain_words(texts)
        found = [seeds(self.words, self.first, m) for m in MASKS]
        short = np.diff(self.first) < SHORT
        self.masks = MASKS + SHORT_MASKS if short.any() else MASKS
        for mask in self.masks[len(MASKS) :]:
            hashes, begin = seeds(self.words, self.first, mask)
            inside = short[owners(self.first)[begin]]
            found.append((hashes[inside], begin[inside]))
        hashes, places = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.places = hashes[order], places[order]
        self.sieve = np.zeros(1 << SIEVE_BITS, bool)
        self.sieve[hashes >> np.uint64(64 - SIEVE_BITS)] = True

    def overlaps(self, texts: list[bytes], min_words: int, min_equal: float) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, item id, first word, words, equal words) of the best overlap of
        every text with every item."""
        words, first = plain_words(texts)
        hits = []
        for mask in self.masks:
            hashes, begin = seeds(words, first, mask)
            maybe = np.flatnonzero(self.sieve[hashes >> np.uint64(64 - SIEVE_BITS)])
            low = np.searchsorted(self.hashes, hashes[maybe], "left")
            many = np.searchsorted(self.hashes, hashes[maybe], "right") - low
            hits.append(np.stack([begin[maybe], low, many])[:, many > 0])
        hits = np.concatenate(hits, axis=1)
        hits = hits[:, np.argsort(hits[0], kind="stable")]
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for part in portions(hits[2], PORTION // 16):
            at, low, many = hits[:, part]
            place = self.places[np.repeat(low, many) + counted(many)]
            at = np.repeat(at, many)
            text = np.searchsorted(first, at, "right") - 1
            item = np.searchsorted(self.first, place, "right") - 1
            sides = np.unique(np.stack([text, item, at - place], axis=1), axis=0)
            for t, k, shift, start, end, need in self.promising(words, first, sides, min_words, min_equal):
                equal = self.words[start:end] == words[start + shift : end + shift]
                begin, length, same = longest_stretch(equal, min_equal)
                if length >= need:
                    found = (same, int(start + shift + begin - first[t]), length)
                    best[t, k] = max(best.get((t, k), found), found)
        for (t, k), (same, begin, length) in best.items():
            yield int(t), int(self.ids[k]), begin, length, same

    def promising(
        self, words: np.ndarray, first: np.ndarray, sides: np.ndarray, min_words: int, min_equal: float
    ) -> Iterator[tuple]:
        """Of ``sides`` (text, item and shift between them) those with enough equal words for an
        overlap, with the item's words to compare and the length that counts."""
        text, item, shift = sides.T
        # Item and text side by side, as far as both reach.
        start = np.maximum(self.first[item], first[text] - shift)
        end = np.minimum(self.first[item + 1], first[text + 1] - shift)
        need = np.minimum(min_words, min_equal * (self.first[item + 1] - self.first[item]))
        for part in portions(end - start, PORTION):
            size = (end - start)[part]
            if not len(part):
                continue
            known = np.repeat(start[part], size) + counted(size)
            equal = self.words[known] == words[known + np.repeat(shift[part], size)]
            same = np.add.reduceat(equal, np.cumsum(size) - size, dtype=np.int64)
            for i in part[same >= min_equal * need[part] - 1e-6]:
                yield int(text[i]), int(item[i]), shift[i], start[i], end[i], need[i]


def longest_stretch(equal: np.ndarray, min_equal: float) -> tuple[int, int, int]:
    """Start, length and equal words of the longest stretch that begins and ends with an
    equal word and of which at least ``min_equal`` is equal."""
    at = np.flatnonzero(equal)
    if not len(at):
        return 0, 0, 0
    # The stretch from equal word i to j counts if score[i] <= score[j] + 1 - min_equal.
    score = np.arange(len(at)) - min_equal * at
    lowest = np.minimum.accumulate(score)
    begin = np.searchsorted(-lowest, min_equal - 1 - score - 1e-9)
    length = at - at[begin] + 1
    end = int(length.argmax())
    return int(at[begin[end]]), int(length[end]), end - int(begin[end]) + 1


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, min_words: int = 13, min_equal: float = 0.8
) -> DataFrame:
    """One row per document and benchmark item that overlap: ``doc_id``, ``item_id``,
    the first word in the document, the length in words and how many are equal.

    An overlap begins and ends with an equal word, and at least ``min_equal`` of its
    words are equal. It counts from ``min_words`` words on, or from ``min_equal`` of the
    item's words if that is less. Items of fewer
    than five words, and null or empty texts, overlap nothing. The benchmark is
    compared in blocks of about BLOCK_BYTES, so any size of it fits in memory; each
    block reads the documents once.
    """
    known = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("long").alias("item_id"), "text"
    )
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + size // BLOCK_BYTES
    schema = T.StructType([docs.schema["doc_id"], *OVERLAP.fields])
    found = None
    for block in range(n_blocks):
        items = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()
        passages = docs.sparkSession.sparkContext.broadcast(
            Passages([r["item_id"] for r in items], [r["text"].encode() for r in items])
        )

        def run(batches: Iterator[pa.RecordBatch], passages=passages) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                done = 0
                for texts in text_runs(batch.column("text")):
                    rows = list(passages.value.overlaps(texts, min_words, min_equal))
                    columns = list(zip(*rows)) or [[]] * 5
                    owner = pa.array([done + t for t in columns[0]], pa.int64())
                    done += len(texts)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(owner), pa.array(columns[1], pa.int64())]
                        + [pa.array(c, pa.int32()) for c in columns[2:]],
                        names=schema.names,
                    )

        part = docs.select("doc_id", "text").mapInArrow(run, schema)
        found = part if found is None else found.unionByName(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that overlap a benchmark item. Documents
    without an id stay."""
    return docs.join(find_overlaps(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")


def overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every overlap of a document with a benchmark item."""
    return find_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
