"""Corpus-wide encoding, token alignment and whitening against plain Python on rows made
up for these tests."""

import os
import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillflow.llm import byte_pairs, token_alignment, whitening
from tillflow.llm.tokens import PATTERN, tokenizer_path

SCHEMA = "doc_id long, text string, IDS int, block string, n int"
RANKS = "byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdeéfg的に", k=rng.randint(1, 8)))
    many = [" ".join(word() for _ in range(rng.randint(1, 80))) for _ in range(20)]
    odd = ["", None, " ", "  two  blanks ", "a\tb\r\n\n c", "x▁y", "<s>x</s> <|endoftext|>", "I'll 'sup 12 345!?", "\x00 ", "é é"]
    return many + odd + [many[0], many[0], " ".join(many * 30), "=" * 3000, "　   x", "🙂" * 50 + " a"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, i, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def test_ids_equal_those_of_whole_texts(spark, docs, texts, monkeypatch):
    import tiktoken

    ranks = byte_pairs.token_ranks(tokenizer_path(RANKS))
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_pairs.encode(docs, tokenizer_path(RANKS))
    rows = byte_pairs.decode(encoded, tokenizer_path(RANKS)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert np.frombuffer(row["IDS"], "<u4").tolist() == plain.encode_ordinary(text)
        assert bytes(row["decoded"]).decode() == text
        assert row["block"] == "x"
    assert byte_pairs.encode(docs.limit(0), tokenizer_path(RANKS)).count() == 0


def test_a_million_blanks_are_one_word(spark):
    docs = spark.createDataFrame([(1, "a" + " " * 1_200_000 + "b")], "doc_id long, text string")
    row = byte_pairs.decode(byte_pairs.encode(docs, tokenizer_path(RANKS)), tokenizer_path(RANKS)).first()
    assert len(row["decoded"]) == 1_200_002
    found = token_alignment.align(docs, tokenizer_path(), tokenizer_path("piece_bpe_32k.model")).first()
    assert found["n_links"] == found["n_a"] + found["n_b"] - found["n_groups"] > 0


def aligned_by_bytes(texts):
    """Links by comparing every byte, and groups by common ends."""
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    table = {i: b for b, i in byte_pairs.token_ranks(tokenizer_path()).items()}
    second = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    piece = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    out, held = [], defaultdict(int)
    for text in texts:
        whole = (" " + text).encode() if text else b""
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        if b"".join(map(table.get, a)) != whole or b"".join(map(piece, b)) != whole:
            a = b = []
        a_of = [k for k, i in enumerate(a) for _ in table[i]]
        b_of = [k for k, i in enumerate(b) for _ in piece(i)]
        links = {(x, y) for x, y in zip(a_of, b_of)}
        ends = lambda of: {i for i in range(1, len(of) + 1) if i == len(of) or of[i] != of[i - 1]}
        groups, start = [], 0
        for end in sorted(ends(a_of) & ends(b_of)):
            groups.append([sorted(set(of[start:end])) for of in (a_of, b_of)])
            start = end
        pairs = [(a[x], b[y]) for x, y in links]
        for pair in set(pairs):
            held[pair] += 1
        out.append((len(a), len(b), [[[ids[k] for k in part] for ids, part in zip((a, b), g)] for g in groups], pairs))
    best = defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    for n_a, n_b, groups, pairs in out:
        listed = ";".join("|".join(",".join(map(str, part)) for part in g) for g in groups)
        yield (
            n_a, n_b, len(groups), len(pairs), sum(len(x) * len(y) for x, y in groups),
            sum(held[p] == best[p[0]] for p in pairs), sum(held[p] for p in pairs), listed,
        )


def test_links_and_groups_equal_a_comparison_of_bytes(docs, texts):
    paths = tokenizer_path(), tokenizer_path("piece_bpe_32k.model")
    rows = token_alignment.align(docs, *paths, keep_groups=True).collect()
    expected = list(aligned_by_bytes(texts))
    assert len(rows) == len(texts)
    for row in rows:
        *numbers, listed = expected[row["doc_id"]]
        names = [*token_alignment.COUNTS, "n_best", "count_sum", "groups"]
        assert [row[n] for n in names] == [*numbers, listed], texts[row["doc_id"]]
        assert row["groups_sha256"] == (sha256(listed.encode()).hexdigest() if listed else "")
        assert (row["block"], row["n"]) == ("x", 1)
    assert token_alignment.align(docs.limit(0), *paths).count() == 0


def test_sparse_products_equal_dense_ones():
    rng = np.random.default_rng(1)
    dense = lambda x: np.stack([np.isin(np.arange(x.width), x.cols[a:b]) for a, b in zip(x.ptr, x.ptr[1:])])
    sparse = lambda m: token_alignment.Rows(np.append(0, m.sum(axis=1).cumsum()), np.nonzero(m)[1], m.shape[1])
    x, y = rng.random((7, 11)) < 0.3, rng.random((11, 5)) < 0.3
    assert (dense(token_alignment.product(sparse(x), sparse(y))) == (x.astype(int) @ y > 0)).all()
    assert (dense(token_alignment.transposed(sparse(x))) == x.T).all()
    assert (token_alignment.product_size(sparse(x), sparse(y)) == (x.astype(int) @ y).sum(axis=1)).all()


def test_whitening_equals_a_full_decomposition(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(400, 40)) @ rng.normal(size=(40, 40)) + 3).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(400, rows[0][1], "x"), (401, None, "x"), (402, [None] * 40, "x"), (403, [float("nan")] * 40, "x"), (404, [1.0], "x")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, N string").repartition(3)
    found = {r["vec_id"]: r for r in whitening.whiten(frame).collect()}
    assert sorted(found) == list(range(401))
    x = np.floor(np.vstack([vectors, vectors[:1]]).astype(float) * 64).astype(int) + whitening.OFFSET
    n, off = len(x), len(x) * x - x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1][:32], axes[:, ::-1][:, :32]
    expected = off / n @ axes / np.sqrt(values)
    got = np.array([found[i]["whitened"] for i in range(n)])
    signs = np.sign((got * expected).sum(axis=0))
    assert abs(got * signs - expected).max() < 1e-8
    assert [found[i]["deviation"] for i in range(n)] == (off**2).sum(axis=1).tolist()
    assert np.allclose(found[0]["explained"], values / np.trace(np.cov(x.T, bias=True)), rtol=1e-10)
    assert found[0]["identity_error"] < 1e-9 and found[0]["n"] == n


@pytest.mark.parametrize("rank", [0, 1, 3])
def test_directions_without_variance_are_left_out(spark, rank):
    """Equal variances, constant entries and too few vectors."""
    points = np.vstack([np.eye(6)[:rank], -np.eye(6)[:rank]]) if rank else np.ones((2, 6))
    frame = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = whitening.whiten(frame).collect()
    assert [len(r["whitened"]) for r in found] == [rank] * len(points)
    assert all(r["identity_error"] < 1e-9 for r in found)
    assert whitening.whiten(frame.limit(0)).count() == 0
    assert whitening.whiten(frame.withColumn("embedding", F.lit(None).cast("array<double>"))).count() == 0
