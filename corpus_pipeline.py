"""Turn raw documents into packed training sequences.

Every stage works on all that the stage before kept. Results are written between
stages, so a lost executor repeats a part of one stage only.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.config import ensure_checkpoint_dir, fresh_dir
from tillflow.llm.decontamination import drop_contaminated
from tillflow.llm.line_dedup import drop_shared_lines
from tillflow.llm.packing import packed_documents
from tillflow.llm.quality import fit_quality, score_quality
from tillflow.llm.simhash import keep_one_of_each
from tillflow.llm.tokens import tokenizer_path
from tillflow.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, trained on ``labels``."""
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model).where("predicted = 1").select(docs.columns)


def without_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document holds."""
    return drop_shared_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def one_of_each_kind(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of ``benchmark``."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark")).select(docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    return packed_documents(docs, tokenizer_path())


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_shared_lines),
    ("near-duplicates", one_of_each_kind),
    ("benchmark decontamination", without_benchmarks),
    ("best-fit packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    ensure_checkpoint_dir(spark)
    folder = fresh_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
