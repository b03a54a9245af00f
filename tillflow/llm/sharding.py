"""Shuffle a corpus into training shards in two passes.

The first pass scatters records by seeded hashes into buckets small enough for
one task's memory; the second shuffles each bucket (Spark's ``shuffle`` is a
Fisher-Yates shuffle of an array) and numbers its records.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.frames import packed, unpacked
from tillflow.sources.tables import read_table


def shard_of(key: Column, n_shards: int, seed: int) -> Column:
    """The shard whose hash with the key is highest. A further shard takes keys
    only into itself, because the others' hashes do not change."""
    draws = F.transform(
        F.sequence(F.lit(0), F.lit(n_shards - 1)),
        lambda s: F.struct(F.xxhash64(F.lit(seed), key, s).alias("draw"), s.alias("shard")),
    )
    return F.array_max(draws)["shard"]


def shuffle_into_shards(docs: DataFrame, n_shards: int, seed: int = 17, bucket_bytes: int = 32 << 20) -> DataFrame:
    """Every row with its ``shard`` and its ``slot``, a gapless random position
    in that shard from 0; columns of these names are overwritten.

    ``doc_id`` and the number of shards alone decide the shard, so rows that
    repeat an id (or have none) share a shard; their texts still scatter them
    over its buckets. A bucket holds about ``bucket_bytes`` of text, or one
    longer text. The same rows and seed give the same answer, also when a lost
    executor's tasks run again: records are sorted before they are shuffled, and
    each bucket is a partition of its own, which fixes its random numbers.
    Columns must be sortable (no maps). An empty table gives an empty table.
    """
    rows = packed(docs).withColumn("shard", shard_of(F.col("doc.doc_id"), n_shards, seed))
    size = F.coalesce(F.octet_length("doc.text"), F.lit(0)) + 64
    # One row per shard, at most n_shards of them.
    need = {r["shard"]: -(-r["size"] // bucket_bytes) for r in rows.groupBy("shard").agg(F.sum(size).alias("size")).collect()}
    first, total = [], 0
    for shard in range(n_shards):
        first.append(total)
        total += need.get(shard, 0)
    if not total:
        return unpacked(rows, shard=F.col("shard"), slot=F.lit(0).cast("long"))
    starts = F.array(*map(F.lit, [*first, total]))
    width = F.get(starts, F.col("shard") + 1) - F.get(starts, F.col("shard"))
    scatter = F.xxhash64(F.lit(seed + 1), "doc.doc_id", "doc.text")
    rows = rows.withColumn("bucket", (F.get(starts, F.col("shard")) + F.pmod(scatter, width)).cast("int"))

    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy("shard", "bucket")
        .agg(F.count("*").alias("n"))
        .select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    )
    shuffled = (
        rows.select("bucket", "shard", "doc")
        .repartitionById(total, F.col("bucket"))
        .groupBy("bucket", "shard")
        .agg(F.sort_array(F.collect_list("doc")).alias("docs"))
        .select("bucket", "shard", F.posexplode(F.shuffle("docs", seed)).alias("place", "doc"))
    )
    return unpacked(
        shuffled.join(offsets, "bucket"), shard=F.col("shard"), slot=F.col("offset") + F.col("place")
    )


def write_shards(docs: DataFrame, path: str, n_shards: int, seed: int = 17, bucket_bytes: int = 32 << 20) -> None:
    """Write the shuffled rows as Parquet, one folder per shard."""
    shuffle_into_shards(docs, n_shards, seed, bucket_bytes).write.partitionBy("shard").parquet(path)


def shard_report(spark: SparkSession, data_dir: str, n_shards: int = 16, seed: int = 17) -> DataFrame:
    """Where every document goes in 16 shards, and where it would go in 17."""
    docs = shuffle_into_shards(read_table(spark, data_dir, "documents"), n_shards, seed)
    return docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.col("doc_id"), n_shards + 1, seed).alias("grown_shard"),
    )
