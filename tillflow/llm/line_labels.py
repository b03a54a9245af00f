"""Keep documents that are mostly content, judged line by line.

A linear-chain conditional random field gives every line the label content or
boilerplate. It is trained on documents of known quality, whose lines take the
document's label; Viterbi decoding then labels whole documents, and the share of
words in content lines decides.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm.textbatch import (
    DIGIT, LETTER, SPACE, SYMBOL, UPPER, WORD_BASE, TextBatch, measured, mixed, owners, prefix_sums, range_hashes,
)
from tillflow.sources.tables import read_table

WINDOW = 8

#: Lines that training takes in a row; a longer document is several such stretches.
STRETCH = 200
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


class LineField(NamedTuple):
    """Weights of the field: for each feature towards content, and for each pair
    of neighbouring labels (0 boilerplate, 1 content)."""

    weights: np.ndarray
    steps: np.ndarray


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which have occurred before."""
    _, first, group, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    again = np.ones(len(keys), bool)
    again[first] = False
    return counts[group] > 1, again


def measure_lines(texts: list[bytes]) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Counts of each text; features and words of each line with a word; where
    each text's lines begin."""
    batch = TextBatch(texts)
    starts, ends = batch.words
    first = batch.firsts(starts)
    owner = owners(first)

    # Words inside windows of WINDOW words that the text holds more than once.
    hashes = mixed(batch.hashes(starts, ends) + (ends - starts).astype(np.uint64))
    begin = np.flatnonzero(np.arange(len(starts)) + WINDOW <= first[1:][owner])
    windows = range_hashes(prefix_sums(hashes, WORD_BASE), begin, begin + WINDOW, WORD_BASE)
    twice = begin[repeated(mixed(windows) + mixed(owner[begin].astype(np.uint64)))[0]]
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, twice, 1)
    np.add.at(cover, twice + WINDOW, -1)
    in_repeat = np.cumsum(cover)[:-1] > 0

    # Lines with a word; each text ends with a line break in the batch.
    line_end = np.flatnonzero(batch.data == 10)
    line_start = np.concatenate([[0], line_end[:-1] + 1])
    line_word = np.searchsorted(starts, np.append(line_start, len(batch.data)))
    filled = np.diff(line_word) > 0
    line_start, line_end = line_start[filled], line_end[filled]
    n_words = np.diff(line_word)[filled]
    lines = batch.firsts(line_start)
    line_owner = owners(lines)
    line_hash = mixed(batch.hashes(line_start, line_end) + (line_end - line_start).astype(np.uint64))
    _, again = repeated(line_hash + mixed(line_owner.astype(np.uint64)))

    data = batch.data
    word_char = ~SPACE[data] & ((data & 0xC0) != 0x80)
    per_line = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[np.stack([line_start, line_end])], axis=0)[0]
    chars = per_line(word_char)
    repeats = np.concatenate([[0], np.cumsum(in_repeat)])
    word_at = np.searchsorted(starts, line_start)
    features = np.stack(
        [
            np.ones(len(chars)),
            np.log1p(n_words),
            np.minimum(chars / n_words / 10, 3),
            np.minimum(per_line(SYMBOL[data]) / n_words, 3),
            per_line(UPPER[data]) / chars,
            per_line(DIGIT[data]) / chars,
            per_line(~SPACE[data] & ~LETTER[data] & ~DIGIT[data]) / chars,
            again,
            (repeats[word_at + n_words] - repeats[word_at]) / n_words,
        ],
        axis=1,
    )
    counts = {
        "n_words": np.diff(first),
        "word_chars": batch.per_text(word_char),
        "n_symbols": batch.per_text(SYMBOL[data]),
        "n_dup_lines": np.bincount(line_owner[again], minlength=batch.n),
        "n_repeat_words": np.bincount(owner[in_repeat], minlength=batch.n),
    }
    return counts, features, n_words, lines


def viterbi(towards: list[float], steps: np.ndarray) -> list[int]:
    """The likeliest labels of one document's lines. towards: each line's score
    for content against boilerplate."""
    (s00, s01), (s10, s11) = steps.tolist()
    back, zero, one = [], 0.0, towards[0]
    for score in towards[1:]:
        back.append((zero + s00 < one + s10, zero + s01 < one + s11))
        zero, one = max(zero + s00, one + s10), max(zero + s01, one + s11) + score
    labels = [int(one > zero)]
    for pair in reversed(back):
        labels.append(int(pair[labels[-1]]))
    return labels[::-1]


def train_field(
    documents: list[np.ndarray], labels: np.ndarray, rounds: int = 100, rate: float = 0.3, step_ridge: float = 0.1
) -> LineField:
    """Raise the likelihood of the labels by gradient steps. documents: one feature
    matrix each; all lines of a document have its label, so the data never show a
    change of label, and ``step_ridge`` keeps the field able to change it."""
    order = np.argsort([-len(d) for d in documents], kind="stable")
    documents, labels = [documents[i] for i in order], labels[order].astype(int)
    sizes = np.array([len(d) for d in documents])
    x = np.concatenate(documents)
    first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    truth = np.repeat(labels, sizes)
    active = [int((sizes > t).sum()) for t in range(sizes[0])]
    weights, steps = np.zeros(x.shape[1]), np.zeros((2, 2))
    pairs = np.zeros((2, 2))
    for label in (0, 1):
        pairs[label, label] = (sizes[labels == label] - 1).sum()
    seen_w, seen_s = np.full_like(weights, 1e-8), np.full((2, 2), 1e-8)
    for _ in range(rounds):
        score = np.stack([np.zeros(len(x)), x @ weights], axis=1)
        ahead, behind = np.zeros_like(score), np.zeros_like(score)
        for t, n in enumerate(active):  # the n longest documents have a line t
            at = first[:n] + t
            ahead[at] = score[at] if t == 0 else score[at] + np.logaddexp(
                ahead[at - 1][:, :1] + steps[0], ahead[at - 1][:, 1:] + steps[1]
            )
        expected = np.zeros((2, 2))
        for t in range(len(active) - 2, -1, -1):
            at = first[: active[t + 1]] + t
            onward = score[at + 1] + behind[at + 1]
            behind[at] = np.logaddexp(onward[:, :1] + steps[:, 0], onward[:, 1:] + steps[:, 1])
            both = ahead[at][:, :, None] + steps + onward[:, None, :]
            total = np.logaddexp.reduce(both.reshape(len(at), 4), axis=1)
            expected += np.exp(both - total[:, None, None]).sum(axis=0)
        posterior = ahead + behind
        content = 1 / (1 + np.exp(np.clip(posterior[:, 0] - posterior[:, 1], -50, 50)))
        slope_w = (truth - content) @ x / len(x) - 1e-4 * weights
        slope_s = (pairs - expected) / len(x) - step_ridge * steps
        seen_w += slope_w**2
        seen_s += slope_s**2
        weights = weights + rate * slope_w / np.sqrt(seen_w)
        steps = steps + rate * slope_s / np.sqrt(seen_s)
    return LineField(weights, steps)


def fit_line_field(docs: DataFrame, labels: DataFrame, max_docs: int = 4000) -> LineField:
    """Train on at most ``max_docs`` documents of each quality, taken by a hash of
    their id. labels: ``doc_id``, ``quality`` (1 good, 0 bad). With labels of one
    kind only, every line is taken for that kind."""
    known = labels.where("quality is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
    picked = known.where("quality = 1").orderBy(F.xxhash64("doc_id")).limit(max_docs).unionByName(
        known.where("quality = 0").orderBy(F.xxhash64("doc_id")).limit(max_docs)
    )
    texts = docs.select("doc_id", "text").join(picked, "doc_id").select("text", "quality")
    added = T.StructType([T.StructField("features", T.ArrayType(T.DoubleType()))])

    def measure(run: list[bytes]) -> dict:
        _, features, _, lines = measure_lines(run)
        return {"features": [features[a:b].ravel() for a, b in zip(lines, lines[1:])]}

    rows = [r for r in measured(texts, added, measure, keep_text=False).collect() if r["features"]]
    width = 9
    if len({r["quality"] for r in rows}) < 2:
        bias = 1.0 if not rows or rows[0]["quality"] else -1.0
        return LineField(np.array([bias] + [0.0] * (width - 1)), np.zeros((2, 2)))
    stretches, qualities = [], []
    for r in rows:
        lines = np.array(r["features"]).reshape(-1, width)
        parts = [lines[i : i + STRETCH] for i in range(0, len(lines), STRETCH)]
        stretches += parts
        qualities += [r["quality"]] * len(parts)
    return train_field(stretches, np.array(qualities))


def label_documents(
    docs: DataFrame, field: LineField, min_share: float = 0.5, min_words: int = 20, max_repeat_percent: int = 30,
    keep_text: bool = True,
) -> DataFrame:
    """``docs`` with text counts, ``content_share``, ``base_failed`` and ``kept``.

    A document fails the base rules with fewer than ``min_words`` words or with
    over ``max_repeat_percent`` of its words in repeated 8-word windows; otherwise
    it is kept when content lines hold at least ``min_share`` of its words. A null,
    empty or blank text has no words and fails. Columns of these names are replaced.
    """
    added = T.StructType(
        [T.StructField(name, T.LongType()) for name in COUNTS]
        + [T.StructField("content_share", T.DoubleType())]
        + [T.StructField(name, T.BooleanType()) for name in ("base_failed", "kept")]
    )

    def measure(run: list[bytes]) -> dict:
        counts, features, n_words, lines = measure_lines(run)
        towards = (features @ field.weights).tolist()
        content = [
            label for a, b in zip(lines.tolist(), lines[1:].tolist()) if b > a for label in viterbi(towards[a:b], field.steps)
        ]
        held = np.concatenate([[0], np.cumsum(n_words * np.array(content, np.int64))])
        share = (held[lines[1:]] - held[lines[:-1]]) / np.maximum(counts["n_words"], 1)
        failed = (counts["n_words"] < min_words) | (
            100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"]
        )
        return counts | {"content_share": share, "base_failed": failed, "kept": ~failed & (share >= min_share)}

    return measured(docs, added, measure, keep_text)


def line_label_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and the verdict for every document, learned from ``labels``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    field = fit_line_field(docs, read_table(spark, data_dir, "labels"))
    return label_documents(docs, field, keep_text=False)
