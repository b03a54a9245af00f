"""Keep token totals by source, language and tokenizer up to date from changes.

Documents arrive, go and are counted anew. Each batch of changes becomes signed
sums per group, written once; the totals are the sums of all batches, so nothing is
recounted and a batch that is sent again changes nothing.
"""

import uuid
from urllib.parse import quote

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.config import fresh_dir
from tillflow.llm.textbatch import measured
from tillflow.llm.tokens import encoder, tokenizer_path
from tillflow.sources.tables import read_table

GROUP = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, n_docs long, n_tokens long"


def inserted(counts: DataFrame) -> DataFrame:
    """Changes that add documents. counts: one row per document with ``source``,
    ``lang``, ``tokenizer`` and ``n_tokens`` (null: 0)."""
    return counts.select(*GROUP, F.lit(1).alias("n_docs"), F.coalesce("n_tokens", F.lit(0)).alias("n_tokens"))


def deleted(counts: DataFrame) -> DataFrame:
    """Changes that take documents away, given as they were counted."""
    return inserted(counts).withColumns({"n_docs": -F.col("n_docs"), "n_tokens": -F.col("n_tokens")})


def revised(old: DataFrame, new: DataFrame) -> DataFrame:
    """Changes that replace counts, also where the source, language or tokenizer
    differs."""
    return deleted(old).unionByName(inserted(new))


def written_batches(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder that counts for each complete batch. When two attempts at a batch
    were completed, the first by name counts."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/batch=*/attempt=*/_SUCCESS")
    files = pattern.getFileSystem(spark._jsc.hadoopConfiguration())
    found: dict[str, str] = {}
    for status in files.globStatus(pattern) or []:
        folder = status.getPath().getParent()
        found.setdefault(folder.getParent().getName(), folder.toString())
    return found


def commit(spark: SparkSession, path: str, batch_id: str, changes: DataFrame) -> bool:
    """Add a batch of changes to the totals at ``path``; False if it is there already.

    Each attempt writes a folder of its own, which counts once it is complete, so an
    interrupted attempt leaves nothing behind that is read."""
    batch = f"batch={quote(batch_id, safe='')}"
    if batch in written_batches(spark, path):
        return False
    sums = changes.groupBy(*GROUP).agg(
        F.sum("n_docs").cast("long").alias("n_docs"), F.sum("n_tokens").cast("long").alias("n_tokens")
    )
    sums.write.parquet(f"{path}/{batch}/attempt={uuid.uuid4().hex}")
    return True


def totals(spark: SparkSession, path: str) -> DataFrame:
    """Documents and tokens of every group that has any; no batches: no rows."""
    folders = list(written_batches(spark, path).values())
    deltas = spark.read.schema(TOTALS).parquet(*folders) if folders else spark.createDataFrame([], TOTALS)
    sums = deltas.groupBy(*GROUP).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
    return sums.where("n_docs != 0 or n_tokens != 0")


def count_tokens(docs: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """``docs`` without text, with ``n_tokens`` and the tokenizer's ``version``."""
    added = T.StructType([T.StructField("n_tokens", T.LongType())])
    encode = None

    def measure(run: list[bytes]) -> dict:
        nonlocal encode
        encode = encode or encoder(tokenizer)
        return {"n_tokens": np.diff(encode(run)[1])}

    return measured(docs, added, measure, keep_text=False).withColumn("tokenizer", F.lit(version))


def token_rollup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of all documents. They arrive with an estimate of four bytes a token,
    which the tokenizer's counts then replace."""
    docs = read_table(spark, data_dir, "documents").select("source", "lang", "text")
    estimate = docs.select(
        "source", "lang", F.lit("estimate").alias("tokenizer"), F.ceil(F.octet_length("text") / 4).alias("n_tokens")
    )
    path = fresh_dir(spark, "token-rollup")
    commit(spark, path, "arrival", inserted(estimate))
    commit(spark, path, "tokenized", revised(estimate, count_tokens(docs, tokenizer_path(), "byte_bpe_50k")))
    return totals(spark, path)
