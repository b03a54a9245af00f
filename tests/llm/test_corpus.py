"""Corpus operators against plain Python on rows made up for these tests."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm import (
    decontamination, line_dedup, line_labels, packing, quality, repeated_bytes, sharding, simhash, token_rollup, toxicity,
)
from tillflow.operators import spreading

SCHEMA = "doc_id long, text string, lang string, h1 int, rank string"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdeéfg", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared lines, a long text, odd and missing texts."""
    rng = random.Random(1)
    shared, passage = words(rng, 12), words(rng, 120)
    out = [f"{words(rng, 60)}\n{shared}\n{words(rng, 30)}" for _ in range(12)]
    out += [out[0], out[0], out[1].replace(" ", "  ", 1), f"{words(rng, 40)} {passage} {words(rng, 9)}", passage + "x"]
    return out + [words(rng, 4000), "", None, "\n\n", "Ab", f"  {shared.upper()}\t\nend", "a" * 900]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 3 else "en", i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_lines_held_elsewhere_go(docs, texts, empty):
    fold = str.maketrans(line_dedup.UPPER, line_dedup.LOWER)
    key = lambda line: line.strip(line_dedup.BLANKS).translate(fold)
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    gone = lambda i, line: len(key(line)) >= 10 and i != min(holders[key(line)])
    for row in line_dedup.drop_shared_lines(docs).collect():
        lines = (texts[row["doc_id"]] or "").split("\n")
        assert (row["text"] or "") == "\n".join(l for l in lines if not gone(row["doc_id"], l))
        assert row["h1"] == row["doc_id"]
    assert line_dedup.drop_shared_lines(empty).count() == 0


def test_shards_hold_every_row_once(docs, texts, empty):
    rows = sharding.shuffle_into_shards(docs, 3, bucket_bytes=4000).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = sharding.shuffle_into_shards(docs.repartition(5), 3, bucket_bytes=4000).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    assert sharding.shuffle_into_shards(empty, 3).count() == 0


def test_repeated_strings_are_cut(docs, texts, empty):
    length, places = 400, defaultdict(int)
    raw = [(t or "").encode() for t in texts]
    for t in raw:
        for i in range(len(t) - length + 1):
            places[t[i : i + length]] += 1
    for row in repeated_bytes.cut_repeats(docs, length).collect():
        t = raw[row["doc_id"]]
        cut = set()
        for i in range(len(t) - length + 1):
            if places[t[i : i + length]] > 1:
                cut.update(range(i, i + length))
        assert bytes(row["kept"]) == bytes(b for i, b in enumerate(t) if i not in cut)
        assert row["n_removed"] == len(cut)
        assert row["n_spans"] == sum(i - 1 not in cut for i in cut)
    assert repeated_bytes.cut_repeats(empty).count() == 0


def test_ranges_with_a_very_common_part_are_dealt_over_tasks(spark, monkeypatch):
    # Made-up ranges that share their core: 4,000 copies of one, then 4,000 that differ.
    monkeypatch.setattr(spreading, "COMMON", 100)
    names = T.StructType.fromDDL(f"id long, version long, {repeated_bytes.RANGE}").names
    copies = spark.range(4000).selectExpr("id", "0L", "id", "id", "id", "false", "7L", "7L").toDF(*names)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        repeated, _ = repeated_bytes.compare(copies)
        _, rest = repeated_bytes.compare(copies.withColumn("whole", F.col("id")))
        for found, task in ((repeated, F.spark_partition_id()), (rest, F.input_file_name())):
            sizes = [r["count"] for r in found.groupBy(task).count().collect()]
            assert sum(sizes) == 4000 and max(sizes) < 2000
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_components_match_all_pairs(docs, texts, empty):
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    label = {i: i for i in rows}
    for _ in rows:
        for a in rows:
            for b in rows:
                if ((rows[a]["fingerprint"] ^ rows[b]["fingerprint"]) & ((1 << 64) - 1)).bit_count() <= 4:
                    label[a] = label[b] = min(label[a], label[b])
    assert {i: r["component_id"] for i, r in rows.items()} == label
    assert simhash.near_duplicates(empty).count() == 0


def test_benchmark_passages_are_found_with_words_replaced(spark, empty):
    rng = random.Random(4)
    item = words(rng, 40).split()
    changed = [w if i % 9 else "other" for i, w in enumerate(item)]
    rows = [(1, f"{words(rng, 50)} {' '.join(changed)} {words(rng, 9)}"), (2, words(rng, 300)), (3, None), (4, "")]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    found = decontamination.find_overlaps(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert [(r["doc_id"], r["item_id"]) for r in found] == [(1, 7)]
    assert decontamination.find_overlaps(empty, benchmark).count() == 0


def test_every_overlap_within_the_limits_is_found():
    def qualifies(marks, limit):
        equal = [i for i, mark in enumerate(marks) if mark == "X"]
        lengths = [b - a + 1 for k, a in enumerate(equal) for n, b in enumerate(equal[k:], 1) if 5 * n >= 4 * (b - a + 1)]
        return max(lengths, default=0) >= limit

    # X: the word is equal, _: it is replaced. The second is an excerpt of a longer item.
    known = [("XXX_XXXXXXXXX_XXX", 17), ("XXX_XXXXXXXXXXXX", 40), ("XXX_XXX_XXXXXXX", 15), ("XXX_XXX_XXX_XXX", 15)]
    rng = random.Random(6)
    for size in range(5, 26):
        known += [("".join(rng.choices("X_", (5, 1), k=size)), size) for _ in range(60)]
    for size in {size for _, size in known}:
        passages = decontamination.Passages([7], [" ".join(f"w{i}" for i in range(size)).encode()])
        marks = [m for m, n in known if n == size]
        texts = [" ".join(f"w{i}" if x == "X" else "other" for i, x in enumerate(m)).encode() for m in marks]
        found = {marks[t] for t, *_ in passages.overlaps(texts, 13, 0.8)}
        assert found == {m for m in marks if qualifies(m, min(13, 0.8 * size))}


def test_a_phrase_that_many_items_share_is_no_overlap(monkeypatch):
    rng = random.Random(8)
    phrase = words(rng, 7)
    items = [f"{phrase} {words(rng, 30)}" for _ in range(400)]
    texts = [f"{words(rng, 20)} {phrase} {words(rng, 20)}" for _ in range(200)]
    texts[5], texts[90] = f"{words(rng, 9)} {items[3]}", f"{items[77]} {words(rng, 9)} {items[8]}"
    passages = decontamination.Passages(list(range(400)), [t.encode() for t in items])
    for portion in (decontamination.PORTION, 5000):
        monkeypatch.setattr(decontamination, "PORTION", portion)
        found = {(t, item, n) for t, item, _, n, _ in passages.overlaps([t.encode() for t in texts], 13, 0.8)}
        assert found == {(5, 3, 37), (90, 77, 37), (90, 8, 37)}


def test_columns_named_like_helpers_survive(spark):
    rows = spark.createDataFrame([(1, "a" * 900, "x", 5)], "doc_id long, text string, SPANS string, n_bytes long")
    (row,) = repeated_bytes.cut_repeats(rows).collect()
    assert (row["SPANS"], row["n_bytes"], row["n_removed"], bytes(row["kept"])) == ("x", 900, 900, b"")


def test_training_takes_long_documents_in_stretches(spark):
    # One document of 30,000 lines among short ones.
    rng = random.Random(3)
    good, bad = "A plain line of words.", "### $$$ 999 &&&"
    rows = [(i, "\n".join([bad if i % 2 else good] * rng.randint(3, 9)), 1 - i % 2) for i in range(40)]
    rows.append((40, "\n".join([good] * 30_000), 1))
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    field = line_labels.fit_line_field(frame, frame)
    shares = {r["doc_id"]: r["content_share"] for r in line_labels.label_documents(frame, field).collect()}
    assert all(shares[i] == quality for i, _, quality in rows)


def test_packing_fills_sequences_without_overlap():
    rng = np.random.default_rng(2)
    lengths, many = np.unique(rng.integers(1, 1025, 5000), return_counts=True)
    counts = dict(zip(lengths.tolist(), many.tolist()))
    for room in (packing.Room(), packing.Room(documents=3)):
        held, placed = defaultdict(list), defaultdict(int)
        for length, _, n, first, per, offset in packing.best_fit(counts, room):
            placed[length] += n
            for r in range(n):
                held[first + r // per].append((offset + r % per * length, length))
        assert placed == counts
        for pieces in held.values():
            ends = [0, *(a + n for a, n in sorted(pieces))]
            assert [a for a, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 1024 and len(pieces) <= room.documents
    assert len(held) >= 5000 / 3


def test_documents_keep_their_tokens(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(path)
    from tillflow.llm.tokens import tokenizer_path

    pieces = defaultdict(list)
    for r in packing.tokenize(docs, tokenizer_path(), length=128).collect():
        pieces[r["doc_id"]].append((r["piece"], bytes(r["ids"])))
    for r in docs.collect():
        ids = [*plain.encode(r["text"] or "", add_special_tokens=False).ids, 2]
        assert b"".join(ids for _, ids in sorted(pieces[r["doc_id"]])) == np.array(ids, "<u4").tobytes()
    assert packing.packed_documents(docs, tokenizer_path()).count() >= docs.count()


def test_a_million_blanks_are_encoded():
    from tillflow.llm.tokens import encoder, tokenizer_path

    encode = encoder(tokenizer_path())
    # One id for each blank, or for two line breaks; the last one stands by itself or with b.
    for blank, per in ((b" ", 1), (b"\n", 2)):
        before, one, *_, last, end = encode([b"a" + 5 * blank + b"b"])[0].tolist()
        ids, first = encode([b"a" + 1_100_001 * blank + b"b", b"a"])
        assert ids.tolist() == [before, *[one] * (1_100_000 // per - (per == 1)), last, end, before]
        assert first.tolist() == [0, len(ids) - 1, len(ids)]


def test_the_end_mark_is_one_id():
    from tokenizers import Tokenizer

    from tillflow.llm.tokens import encoder, tokenizer_path

    # Made up for this test.
    texts = ["one<|endoftext|>", "<|endoftext|><|endoftext|> two\n\n<|endoftext|>x", "<|endoftext", "<|fim_prefix|>"]
    ids, first = encoder(tokenizer_path())([t.encode() for t in texts])
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert (ids == 50256).sum() == 4


def test_rollup_adds_revises_deletes_and_ignores_replays(spark, scratch):
    rows = lambda *r: spark.createDataFrame(r, "source string, lang string, tokenizer string, n_tokens long")
    first = rows(("a", "en", "v1", 5), ("a", "en", "v1", 7), (None, None, "v1", None))
    changes = [("one", token_rollup.inserted(first)), ("two", token_rollup.deleted(rows(("a", "en", "v1", 7))))]
    changes += [("three", token_rollup.revised(rows(("a", "en", "v1", 5)), rows(("a", "en", "v2", 6))))]
    assert [token_rollup.commit(spark, scratch, *c) for c in changes + changes] == [True] * 3 + [False] * 3
    assert {tuple(r) for r in token_rollup.totals(spark, scratch).collect()} == {(None, None, "v1", 1, 0), ("a", "en", "v2", 1, 6)}


def test_classifiers_learn_from_labels(spark, docs, empty):
    rng = random.Random(9)
    rows = [(i, words(rng, 40) + (" ### $$$ &&&" * 9 + " trash" if i % 4 == 0 else ""), i % 4 != 0, i % 4 == 0) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, good boolean, bad boolean").selectExpr(
        "doc_id", "text", "int(good) quality", "int(bad) toxic"
    )
    known, new = frame.where("doc_id < 300"), frame.where("doc_id >= 300")
    scored = quality.score_quality(new, quality.fit_quality(frame, known)).collect()
    assert np.mean([r["predicted"] == r["quality"] for r in scored]) > 0.95
    judged = toxicity.score_toxicity(new, toxicity.fit_chain(known, ["toxic"])).collect()
    assert np.mean([r["toxic"] for r in judged]) == pytest.approx(0.25, abs=0.03)
    field = line_labels.fit_line_field(known, known)
    kept = line_labels.label_documents(frame, field).collect()
    assert np.mean([r["kept"] == bool(r["quality"]) for r in kept]) > 0.95
    for rows in (docs, empty):
        assert line_labels.label_documents(rows, field).count() == rows.count()
