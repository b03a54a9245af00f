"""The whole corpus pipeline on a small folder of tables made up for this test."""

import random

import corpus_pipeline
from tests.llm.test_corpus import words


def write_tables(spark, folder, docs, labels, benchmark):
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": (labels, "doc_id long, quality int, toxic int"),
        "benchmark": (benchmark, "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_odd_documents_pass_through_all_stages(spark, scratch):
    rng = random.Random(2)
    item = words(rng, 30)
    texts = [words(rng, 60) for _ in range(60)]
    texts += [texts[0], texts[1].replace(" ", "  ", 1), f"{words(rng, 20)} {item} {words(rng, 20)}", None, "", "\n \n"]
    junk = [f"### $$$ &&& {words(rng, 3)} ||| " * 9 for _ in range(40)]
    docs = [(i, t, None, "a", None) for i, t in enumerate(texts + junk)]
    labels = [(i, int(i < 60), 0) for i in [*range(60), *range(len(texts), len(docs))]]
    folder = write_tables(spark, f"{scratch}/some", docs, labels, [(1, item), (2, None)])
    packed = {r["doc_id"]: r["length"] for r in corpus_pipeline.run(spark, folder).collect()}
    assert {0, *range(2, 60)} <= set(packed)
    # The copy's only line went, which leaves its end mark; the near copy and the original are a group.
    assert packed.get(60, 1) == 1 and len({1, 61} & set(packed)) == 1
    assert 62 not in packed and not set(packed) & set(range(len(texts), len(docs)))


def test_no_documents_give_no_sequences(spark, scratch):
    assert corpus_pipeline.run(spark, write_tables(spark, f"{scratch}/none", [], [], [])).count() == 0
