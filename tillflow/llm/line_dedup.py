"""Drop lines that many documents share.

Lines are exploded, normalised and hashed; the documents holding each hash are
counted; lines over the threshold go, except in the first document that holds
them; what stays is put together again by position.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.frames import packed, unpacked
from tillflow.sources.tables import read_table

BLANKS = " \t\n\x0b\f\r"
#: So many of the commonest lines are joined by broadcast; any other line is rarer than
#: one in as many.
COMMON = 1000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def bare_line(line: Column) -> Column:
    """The line without outer ASCII blanks. Trimming a set of characters walks the
    whole string, so only lines with a blank or control byte at an end pay for it."""
    raw = line.cast("binary")
    edge = F.lit(b" ")
    blank_end = (F.substring(raw, 1, 1) <= edge) | (F.substring(raw, -1, 1) <= edge)
    return F.when(blank_end, F.btrim(line, F.lit(BLANKS))).otherwise(line)


def fold_case(line: Column) -> Column:
    """A-Z in lower case. ``lower`` is faster than ``translate`` but also changes
    other letters, so it takes the lines that are pure ASCII."""
    ascii_only = F.octet_length(line) == F.char_length(line)
    return F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, UPPER, LOWER))


def drop_shared_lines(docs: DataFrame, min_docs: int = 2, min_chars: int = 10) -> DataFrame:
    """Documents without the lines that at least ``min_docs`` documents hold.

    A line counts by its key: no outer ASCII blanks, A-Z in lower case. Keys shorter than
    ``min_chars`` code points always stay. The smallest ``doc_id`` holding a key
    keeps all its lines of that key. ``text`` is replaced, ``n_lines`` (before)
    and ``n_dropped`` are added; a column of either name is overwritten.

    A null or empty text is one empty line, and a null text stays null. Rows that
    repeat a ``doc_id`` are one document when documents are counted. A row
    without a ``doc_id`` counts for no line and loses none. An empty table gives
    an empty table. Lines match by 128 bits of hash.
    """
    rows = packed(docs).select(
        "doc",
        F.col("doc.doc_id").alias("id"),
        F.xxhash64("doc.text").alias("version"),
        F.split(F.coalesce("doc.text", F.lit("")), "\n").alias("lines"),
    )
    keyed = (
        rows.where("id is not null")
        .select("id", "version", F.posexplode("lines").alias("pos", "line"))
        .select("id", "version", "pos", bare_line(F.col("line")).alias("bare"))
        .where(F.char_length("bare") >= min_chars)
        .select("id", "version", "pos", fold_case(F.col("bare")).alias("key"))
        .select("id", "version", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )
    # Two documents hold a line if its smallest and largest ids differ, which is known
    # before the shuffle for most of its rows.
    many = F.max("id") != F.min("id") if min_docs == 2 else F.count_distinct("id") >= min_docs
    shared = (
        keyed.groupBy("h1", "h2")
        .agg(F.count("*").alias("n"), F.min("id").alias("keeper"), many.alias("many"))
        .where("many")
        .select("h1", "h2", "n", "keeper")
    )
    common = shared.orderBy(F.desc("n"), "h1", "h2").limit(COMMON).select("h1", "h2", F.col("keeper").alias("first"))
    # Rows of common lines have their answer and are dealt by chance in the next join.
    sought = keyed.join(F.broadcast(common), ["h1", "h2"], "left").withColumn(
        "h1", F.when(F.col("first").isNull(), F.col("h1")).otherwise(F.xxhash64("id", "pos"))
    )
    drops = (
        sought.join(shared.select("h1", "h2", "keeper"), ["h1", "h2"], "left")
        .where(F.col("id") != F.coalesce("first", "keeper"))
        .groupBy("id", "version")
        .agg(F.collect_set("pos").alias("drops"))
    )
    # array_except looks positions up in a hash set, so a long text stays linear.
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "drops")
    left = F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n")
    found = F.col("drops").isNotNull()
    return unpacked(
        rows.join(drops, ["id", "version"], "left"),
        text=F.when(found, left).otherwise(F.col("doc.text")),
        n_lines=F.size("lines").cast("long"),
        n_dropped=F.when(found, F.size("drops")).otherwise(0).cast("long"),
    )


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many went, and the SHA-256 of what is left."""
    left = drop_shared_lines(read_table(spark, data_dir, "documents"))
    return left.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )
