"""Align the tokens that two tokenizers cut the same texts into.

The tokens of one tokenizer and the bytes they cover form a sparse 0/1 matrix, held as
compressed rows. The product of one tokenizer's matrix with the other's transpose has
an entry wherever two tokens share bytes (a link). Both tokenizers begin a new token
at some bytes together; these cut the text into groups, and the products of the
matrices of tokens and groups tell which tokens share a group.

No token reaches across the blank between two words, so a word's matrices are built
once for each block of documents.
"""

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillflow.config import ensure_checkpoint_dir
from tillflow.llm.byte_pairs import token_ranks
from tillflow.llm.frames import packed, stored, unpacked, with_fields
from tillflow.llm.tokens import PATTERN, tokenizer_path
from tillflow.llm.word_blocks import PART, WordNumbers, on_first_row, text_blocks
from tillflow.sources.tables import read_table


class Rows(NamedTuple):
    """A sparse 0/1 matrix as compressed rows: row i has the columns ``cols[ptr[i]:ptr[i + 1]]``."""

    ptr: np.ndarray
    cols: np.ndarray
    width: int

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.ptr)

    @property
    def owners(self) -> np.ndarray:
        """The row of every entry."""
        return np.repeat(np.arange(len(self.ptr) - 1), self.sizes)

    def entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entries of ``rows`` one after the other: which of ``rows``, and the column."""
        sizes = self.sizes[rows]
        ends = np.cumsum(sizes)
        at = np.arange(sizes.sum()) + np.repeat(self.ptr[rows] - ends + sizes, sizes)
        return np.repeat(np.arange(len(rows)), sizes), self.cols[at]


def from_sizes(sizes: np.ndarray) -> Rows:
    """Rows that share out the columns in order, so many each."""
    ptr = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return Rows(ptr, np.arange(ptr[-1]), int(ptr[-1]))


def transposed(x: Rows) -> Rows:
    order = np.argsort(x.cols, kind="stable")
    ptr = np.concatenate([[0], np.cumsum(np.bincount(x.cols, minlength=x.width))]).astype(np.int64)
    return Rows(ptr, x.owners[order], len(x.ptr) - 1)


def product(x: Rows, y: Rows) -> Rows:
    """Where x times y is not zero, row by row (Gustavson): row i gathers those rows of y
    that row i of x names."""
    entry, cols = y.entries(x.cols)
    keys = np.unique(x.owners[entry] * y.width + cols)
    rows, cols = np.divmod(keys, max(y.width, 1))
    return Rows(np.searchsorted(rows, np.arange(len(x.ptr))), cols, y.width)


def product_size(x: Rows, y: Rows) -> np.ndarray:
    """How many entries each row of the product has if no two are in one place."""
    sums = np.concatenate([[0], np.cumsum(y.sizes[x.cols])])
    return sums[x.ptr[1:]] - sums[x.ptr[:-1]]


class Tokens(NamedTuple):
    """The tokens of several words: where each word's begin, their ids and lengths in bytes."""

    ptr: np.ndarray
    ids: np.ndarray
    sizes: np.ndarray


class Tokenizer:
    """Ids and the bytes behind them. ``table``: the bytes of every id."""

    def __init__(self, encode, table: list[bytes]):
        self.encode = encode
        self.table = table
        self.sizes = np.array([len(t) for t in table])

    def tokens(self, words: list[str]) -> tuple[Tokens, np.ndarray]:
        """The tokens of ``words`` and which words they spell exactly."""
        found = [self.encode(word) for word in words]
        spelt = [b"".join(map(self.table.__getitem__, ids)) == word.encode() for ids, word in zip(found, words)]
        ids = np.fromiter((i for word in found for i in word), np.int64)
        ptr = np.concatenate([[0], np.cumsum([len(word) for word in found])]).astype(np.int64)
        return Tokens(ptr, ids, self.sizes[ids]), np.array(spelt, bool)


def byte_level(path: str) -> Tokenizer:
    """path: a file of ranked byte-pair merges."""
    import tiktoken

    ranks = token_ranks(path)
    encoding = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    whole = tiktoken.Encoding("blanks", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def encode(word: str) -> list[int]:
        try:
            return encoding.encode(word, disallowed_special=())
        except ValueError:
            # A run of about a million blanks is more than its pattern search can hold.
            import regex

            return [i for part in regex.findall(PATTERN, word) for i in whole.encode_ordinary(part)]

    return Tokenizer(encode, sorted(ranks, key=ranks.get))


def piece_level(path: str) -> Tokenizer:
    """path: a model of text pieces that puts a blank before every text."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    table = [
        bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
    ]
    return Tokenizer(lambda word: model.encode(word[1:]), table)


class WordLinks(NamedTuple):
    """What is known of each word, in the order the words were given."""

    spelt: np.ndarray
    counts: np.ndarray
    links: Rows
    times: np.ndarray
    pairs: np.ndarray
    groups: list[str]


def align_words(words: list[str], first: Tokenizer, second: Tokenizer) -> WordLinks:
    """Links and groups of each word. ``counts`` has columns for the tokens of either
    tokenizer, groups, links, and token pairs that share a group; ``links`` names the
    places in ``pairs`` of a word's linked ids, ``times`` how often each occurs."""
    (a, a_spelt), (b, b_spelt) = first.tokens(words), second.tokens(words)
    spelt = a_spelt & b_spelt
    word_a, word_b = (np.repeat(np.arange(len(words)), np.diff(t.ptr)) for t in (a, b))
    keep_a, keep_b = spelt[word_a], spelt[word_b]
    word_a, ids_a, word_b, ids_b = word_a[keep_a], a.ids[keep_a], word_b[keep_b], b.ids[keep_b]
    bytes_a, bytes_b = from_sizes(a.sizes[keep_a]), from_sizes(b.sizes[keep_b])

    overlap = product(bytes_a, transposed(bytes_b))
    cuts = np.intersect1d(bytes_a.ptr[1:], bytes_b.ptr[1:])
    group_a, group_b = (np.searchsorted(cuts, x.ptr[1:]) for x in (bytes_a, bytes_b))
    in_group_a, in_group_b = (
        transposed(Rows(np.arange(len(g) + 1), g, len(cuts))) for g in (group_a, group_b)
    )
    shared = product_size(Rows(np.arange(len(group_a) + 1), group_a, len(cuts)), in_group_b)

    tally = lambda owner, weights=None: np.bincount(owner, weights, minlength=len(words)).astype(np.int64)
    word_of_group = word_a[in_group_a.cols[in_group_a.ptr[:-1]]]
    word_of_link = word_a[overlap.owners]
    counts = [tally(word_a), tally(word_b), tally(word_of_group), tally(word_of_link), tally(word_a, shared)]

    keys = ids_a[overlap.owners] * len(second.table) + ids_b[overlap.cols]
    pairs, place = np.unique(keys, return_inverse=True)
    held, times = np.unique(word_of_link * max(len(pairs), 1) + place, return_counts=True)
    owner, place = np.divmod(held, max(len(pairs), 1))
    links = Rows(np.searchsorted(owner, np.arange(len(words) + 1)), place, len(pairs))

    a_names, b_names = [list(map(str, ids.tolist())) for ids in (ids_a, ids_b)]
    a_cuts, b_cuts = in_group_a.ptr.tolist(), in_group_b.ptr.tolist()
    names = [
        ",".join(a_names[a0:a1]) + "|" + ",".join(b_names[b0:b1])
        for a0, a1, b0, b1 in zip(a_cuts, a_cuts[1:], b_cuts, b_cuts[1:])
    ]
    ends = np.cumsum(counts[2]).tolist()
    groups = [";".join(names[i:j]) for i, j in zip([0, *ends], ends)]
    return WordLinks(spelt, np.stack(counts, axis=1), links, times, pairs, groups)


COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_group_links"]


def linked_texts(docs: DataFrame, byte_ranks: str, piece_model: str, keep_groups: bool) -> DataFrame:
    """Every row of ``docs`` (columns ``doc`` and ``text``) with its counts, groups and the
    distinct id pairs it links, as places in the list on its block's first row."""
    schema = with_fields(
        [docs.schema["doc"]],
        f"block long, {', '.join(f'{name} long' for name in COUNTS)}, groups_sha256 string, groups string, "
        "places array<int>, times array<int>, pairs array<long>, held array<int>",
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = byte_level(byte_ranks), piece_level(piece_model)
        for block, rows, texts in text_blocks(batches):
            words = WordNumbers(PART.split)
            found = [words.of(" " + text) if text else np.empty(0, np.uint32) for text in texts]
            known = align_words(list(words.numbers), first, second)
            counts, hashes, groups, places, times = [], [], [], [], []
            for numbers in found:
                if not known.spelt[numbers].all():
                    numbers = numbers[:0]
                distinct, often = np.unique(numbers, return_counts=True)
                counts.append(often @ known.counts[distinct])
                entry, place = known.links.entries(distinct)
                start, size = known.links.ptr[distinct], known.links.sizes[distinct]
                at = np.arange(len(entry)) + np.repeat(start - np.cumsum(size) + size, size)
                linked, inverse = np.unique(place, return_inverse=True)
                places.append(linked)
                times.append(np.bincount(inverse, known.times[at] * often[entry], minlength=len(linked)))
                text_groups = ";".join(map(known.groups.__getitem__, numbers.tolist()))
                hashes.append(sha256(text_groups.encode()).hexdigest() if text_groups else "")
                groups.append(text_groups if keep_groups else None)
            held = np.bincount(np.concatenate(places).astype(np.int64), minlength=len(known.pairs))
            lists = lambda values: pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum([len(v) for v in values])]), pa.int32()),
                pa.array(np.concatenate(values).astype(np.int32)),
            )
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc"),
                    pa.array(np.full(len(texts), block)),
                    *map(pa.array, np.stack(counts).astype(np.int64).T),
                    pa.array(hashes),
                    pa.array(groups, pa.string()),
                    lists(places),
                    lists(times),
                    on_first_row(known.pairs, len(texts), pa.int64()),
                    on_first_row(held, len(texts), pa.int32()),
                ],
                names=schema.names,
            )

    return docs.mapInArrow(run, schema)


def pair_counts(parts: DataFrame, n_second: int) -> DataFrame:
    """``pair``, the documents that hold it linked (``count``), and whether no other pair of
    its first id has more (``best``)."""
    listed = parts.where("size(pairs) > 0").select(F.explode(F.arrays_zip("pairs", "held")).alias("at"))
    counts = listed.groupBy(F.col("at.pairs").alias("pair")).agg(F.sum("at.held").alias("count")).checkpoint()
    first = F.floor(F.col("pair") / n_second)
    most = counts.groupBy(first.alias("first")).agg(F.max("count").alias("most"))
    return counts.join(most, first == F.col("first")).select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def align(docs: DataFrame, byte_ranks: str, piece_model: str, keep_groups: bool = False) -> DataFrame:
    """``docs`` without ``text``, with how its tokens line up under two tokenizers.

    Both see a blank and the text. Added are ``n_a`` and ``n_b`` (tokens), ``n_groups``,
    ``n_links`` (pairs of tokens with common bytes), ``n_group_links`` (pairs in one
    group), ``n_best`` (links whose id pair is linked in as many documents as any pair
    of its first id), ``count_sum`` (over the links, the documents that link its pair)
    and ``groups_sha256`` of the list of groups, written ``a1,a2|b1;a3|b2,b3``; with
    ``keep_groups`` also that list, as ``groups``. Columns of these names are replaced.

    A null or empty text, and one that a tokenizer does not spell exactly, has no tokens:
    all numbers are 0 and the list is empty. Each row is a document, so repeated rows
    count each. ``byte_ranks`` and ``piece_model`` are files every executor can read.
    """
    import sentencepiece

    ensure_checkpoint_dir(docs.sparkSession)
    n_second = sentencepiece.SentencePieceProcessor(model_file=piece_model).get_piece_size()
    rows = packed(docs).select(F.col("doc").dropFields("text").alias("doc"), F.col("doc.text").alias("text"))
    parts = stored(linked_texts(rows, byte_ranks, piece_model, keep_groups), "links")
    listed = parts.where("size(pairs) > 0").select("block", F.posexplode("pairs").alias("place", "pair"))
    known = listed.join(pair_counts(parts, n_second), "pair").select(
        F.col("block").alias("within"), "place", "count", "best"
    )
    texts = parts.drop("pairs", "held")
    added = ["groups_sha256", *COUNTS, "groups"]
    schema = with_fields([texts.schema[n] for n in ["doc", *added]], "n_best long, count_sum long")
    names = to_arrow_schema(schema)

    def weigh(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        """Sum what is known of the block's pairs over the links of its texts."""
        order = np.argsort(pairs.column("place").to_numpy())
        count = pairs.column("count").to_numpy()[order]
        best = pairs.column("best").to_numpy()[order].astype(bool)
        n_best, count_sum = [], []
        for places, times in zip(texts.column("places"), texts.column("times")):
            at, often = places.values.to_numpy(), times.values.to_numpy().astype(np.int64)
            n_best.append(int(often[best[at]].sum()))
            count_sum.append(int(often @ count[at]))
        columns = [texts.column(n) for n in ["doc", *added]]
        return pa.Table.from_arrays([*columns, pa.array(n_best, pa.int64()), pa.array(count_sum, pa.int64())], schema=names)

    merged = texts.groupBy("block").cogroup(known.groupBy("within")).applyInArrow(weigh, schema)
    shown = [n for n in [*COUNTS, "n_best", "count_sum", "groups_sha256", "groups"] if keep_groups or n != "groups"]
    return unpacked(merged, **{n: F.col(n) for n in shown})


def alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how the tokens of a byte-level and of a piece vocabulary line up."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return align(docs, tokenizer_path(), tokenizer_path("piece_bpe_32k.model"))
