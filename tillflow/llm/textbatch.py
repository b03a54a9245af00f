"""Measure many texts at once with numpy, inside Arrow-batched Spark tasks.

Texts lie side by side in one byte array. Words, lines and windows are ranges of
that array, and a prefix sum gives the hash of any range in constant time, so no
Python code runs per word.
"""

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Texts are measured in runs of about this many bytes; a longer text is one run.
RUN_BYTES = 1 << 19

#: Odd multipliers; 3 modulo 8 keeps the hashes of swapped neighbours apart.
BYTE_BASE = 0x9E3779B97F4A7C13
WORD_BASE = 0xC2B2AE3D27D4EB4B
MIX = np.uint64(0xFF51AFD7ED558CCD)

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True
UPPER = np.zeros(256, bool)
UPPER[65:91] = True
LETTER = np.zeros(256, bool)
LETTER[65:91] = LETTER[97:123] = LETTER[128:] = True
DIGIT = np.zeros(256, bool)
DIGIT[48:58] = True

BYTE_VALUES = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i below n (or more)."""
    if base not in _powers or len(_powers[base][0]) < n:
        size = max(n, RUN_BYTES + 4096)
        _powers[base] = tuple(
            np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size, b, np.uint64))])
            for b in (base, pow(base, -1, 2**64))
        )
    return _powers[base]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of every bit over the high bits and back."""
    h = (h ^ (h >> np.uint64(33))) * MIX
    return h ^ (h >> np.uint64(29))


def prefix_sums(values: np.ndarray, base: int) -> np.ndarray:
    """Sums from which :func:`range_hashes` takes the hash of any range."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(base, len(values))[0][: len(values)], out=out[1:])
    return out


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    return (sums[ends] - sums[starts]) * powers(base, len(sums))[1][starts]


class TextBatch:
    """Texts side by side, each followed by a line break."""

    def __init__(self, texts: list[bytes], fold: bool = False):
        self.n = len(texts)
        self.fold = fold
        self.data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        self.ends = np.cumsum(np.fromiter(map(len, texts), np.int64, self.n) + 1) - 1
        self.starts = np.concatenate([[0], self.ends[:-1] + 1]).astype(np.int64)[: self.n]

    @cached_property
    def sums(self) -> np.ndarray:
        return prefix_sums((FOLDED_VALUES if self.fold else BYTE_VALUES)[self.data], BYTE_BASE)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return range_hashes(self.sums, starts, ends, BYTE_BASE)

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the maximal runs of bytes that ``inside`` marks; the
        line break after each text ends its last run."""
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        return edges[0::2], edges[1::2]

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs without ASCII blanks."""
        return self.runs(~SPACE[self.data])

    def firsts(self, starts: np.ndarray) -> np.ndarray:
        """Where each text's items begin among ``starts``, and their total."""
        return np.searchsorted(starts, np.append(self.starts, len(self.data)))

    def per_text(self, marks: np.ndarray) -> np.ndarray:
        """How many bytes of each text are marked."""
        sums = np.concatenate([[0], np.cumsum(marks)])
        return sums[self.ends] - sums[self.starts]


def owners(firsts: np.ndarray) -> np.ndarray:
    """For each item, the number of the text that holds it."""
    return np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))


def text_runs(column: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[list[bytes]]:
    """The texts of an Arrow column (null: empty) in runs of about ``run_bytes``."""
    run, size = [], 0
    for value in column.cast(pa.large_binary()):
        text = value.as_py() or b""
        if run and size + len(text) > run_bytes:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text) + 1
    if run:
        yield run


def measured(
    docs: DataFrame,
    added: T.StructType,
    measure: Callable[[list[bytes]], dict],
    keep_text: bool = True,
) -> DataFrame:
    """``docs`` with the columns ``added``, which ``measure`` computes for a run of
    texts as one array or list per column. Columns of these names are replaced."""
    names = {f.name.lower() for f in added}
    kept = [f for f in docs.schema if f.name.lower() not in names and (keep_text or f.name != "text")]
    schema = T.StructType([*kept, *added.fields])
    arrow = to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in text_runs(batch.column("text")):
                values = measure(texts)
                rest = batch.slice(done, len(texts))
                done += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [rest.column(f.name) for f in kept] + [pa.array(values[f.name], f.type) for f in arrow],
                    names=schema.names,
                )

    return docs.mapInArrow(run, schema)
