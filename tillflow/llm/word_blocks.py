"""Texts as numbered words, so that work on a word is done once and handed back.

Documents are taken in blocks of a few megabytes. A block lists its distinct words
once, and a text becomes the numbers of its words in that list. What a job finds out
about a word anywhere in the corpus then reaches every text that holds it with one
row per block and word, not one per occurrence, so the commonest word is no heavier
than the number of blocks.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from tillflow.llm.textbatch import text_runs

BLOCK_BYTES = 1 << 22

#: Texts are split a stretch of about this many characters at a time.
STRETCH = 1 << 20

#: A blank with other characters on both sides. No token of a byte-pair vocabulary
#: crosses the place before it.
PART = re.compile(r"(?<=\S)(?= \S)")


def stretches(text: str) -> Iterator[str]:
    """``text`` in stretches that can be tokenized separately."""
    start = 0
    while found := PART.search(text, start + STRETCH):
        yield text[start : found.start()]
        start = found.start()
    yield text[start:]


class WordNumbers:
    """Numbers words by their first appearance."""

    def __init__(self, split: Callable[[str], list[str]]):
        self.split = split
        self.numbers: dict[str, int] = defaultdict(count().__next__)

    def of(self, text: str) -> np.ndarray:
        words = chain.from_iterable(map(self.split, stretches(text)))
        return np.fromiter(map(self.numbers.__getitem__, words), np.uint32)


def text_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[int, pa.RecordBatch, list[str]]]:
    """Runs of about ``block_bytes`` of text: a number no other task uses, the rows, and
    their texts (null: empty)."""
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        done = 0
        for texts in text_runs(batch.column("text"), block_bytes):
            yield block, batch.slice(done, len(texts)), [t.decode("utf-8", "replace") for t in texts]
            done += len(texts)
            block += 1


def on_first_row(values: list | np.ndarray, rows: int, kind: pa.DataType) -> pa.Array:
    """A column that holds ``values`` in its first row and nothing in the others."""
    values = pa.array(values, kind)
    offsets = pa.array([0] + [len(values)] * rows, pa.int32())
    return pa.ListArray.from_arrays(offsets, values)
