"""Detect toxic documents with a chain of linear classifiers.

Categories are predicted one after the other. Each category's logistic model sees
which telling words and stems a document holds and the probabilities of the categories
before it. In training those probabilities come from models that have not seen the
document (out-of-fold), so a later model learns how far an earlier one can be
trusted on new text.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.config import ensure_checkpoint_dir
from tillflow.llm.textbatch import LETTER, TextBatch, measured, mixed, owners
from tillflow.sources.tables import read_table

FOLDS = 5

#: Lengths in bytes of the beginnings of words that count beside whole words.
PREFIXES = [4, 5, 6, 8]


class ToxicityChain(NamedTuple):
    categories: list[str]
    words: np.ndarray
    weights: list[np.ndarray]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """One column per category. x: documents by words, 0 or 1."""
        for weights in self.weights:
            x = np.column_stack([x, logistic(x, weights)])
        return x[:, len(self.words) :]


def logistic(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -50, 50)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, rounds: int = 25) -> np.ndarray:
    """Newton's method with a ridge penalty; the last weight is the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -50, 50)))
        slope = x.T @ (y - p) - penalty * weights
        change = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(penalty), slope)
        weights = weights + np.clip(change, -5, 5)
        if np.abs(change).max() < 1e-6:
            break
    return weights


def word_parts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words (runs of letters, A-Z in lower case) and of their first
    bytes, so that a stem counts in every inflected or compound form; the neighbours
    of each one's word, also hashed; and the text that holds each."""
    batch = TextBatch(texts, fold=True)
    starts, ends = batch.runs(LETTER[batch.data])
    owner = owners(batch.firsts(starts))
    size = ends - starts
    whole = mixed(batch.hashes(starts, ends) + size.astype(np.uint64))
    around = np.roll(whole, 1) * np.uint64(31) + np.roll(whole, -1)
    parts, places, texts_of = [whole], [around], [owner]
    for length in PREFIXES:
        long = size > length
        parts.append(mixed(batch.hashes(starts[long], starts[long] + length) + np.uint64(length << 32)))
        places.append(around[long])
        texts_of.append(owner[long])
    return np.concatenate(parts).view(np.int64), np.concatenate(places).view(np.int64), np.concatenate(texts_of)


def hits(texts: list[bytes], words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where texts hold one of the sorted word parts: the text, the part's number, and the
    place (as :func:`word_parts` hashes it)."""
    parts, places, text = word_parts(texts)
    if not len(words):
        return text[:0], text[:0], places[:0]
    sieve = np.zeros(1 << 16, bool)
    sieve[words & 0xFFFF] = True
    maybe = sieve[parts & 0xFFFF]
    parts, places, text = parts[maybe], places[maybe], text[maybe]
    at = np.minimum(np.searchsorted(words, parts), len(words) - 1)
    hit = words[at] == parts
    return text[hit], at[hit], places[hit]


def presence(texts: list[bytes], words: np.ndarray) -> np.ndarray:
    """Which of the sorted word parts each text holds, 0 or 1."""
    out = np.zeros((len(texts), len(words)))
    text, at, _ = hits(texts, words)
    out[text, at] = 1
    return out


def with_severity(docs: DataFrame, n_words: int = 96) -> DataFrame:
    """Labelled documents (``text`` and ``toxic``, 0 or 1) with ``severe``: 1 for toxic ones that
    hold more of the words which tell toxic documents from others than the middle one
    of them does. So this kind is learned from the toxic documents of any language."""
    words = telling_words(docs, ["toxic"], n_words)

    def measure(run: list[bytes]) -> dict:
        text, _, places = hits(run, words)
        found = np.unique(np.stack([text, places]), axis=1)[0]
        return {"severe": np.bincount(found, minlength=len(run)).astype(np.int32)}

    counted = measured(docs, T.StructType([T.StructField("severe", T.IntegerType())]), measure)
    middle = counted.where("toxic = 1").agg(F.percentile_approx("severe", 0.5)).first()[0]
    return counted.withColumn("severe", F.coalesce((F.col("severe") > F.lit(middle)) & (F.col("toxic") == 1), F.lit(False)).cast("int"))


def telling_words(docs: DataFrame, categories: list[str], n_words: int) -> np.ndarray:
    """The word parts whose presence says most about each category, by the
    chi-squared statistic over the documents given. Documents that have one between
    the same two neighbours count once, so copies of one text have one vote."""
    added = T.StructType([T.StructField(name, T.ArrayType(T.LongType())) for name in ("parts", "places")])

    def measure(run: list[bytes]) -> dict:
        parts, places, text = word_parts(run)
        order = np.lexsort((places, parts, text))
        new = np.flatnonzero(np.diff(parts[order], prepend=0) | np.diff(text[order], prepend=-1))
        parts, places, text = (x[order][new] for x in (parts, places, text))
        cuts = np.searchsorted(text, np.arange(1, len(run)))
        return {"parts": np.split(parts, cuts), "places": np.split(places, cuts)}

    size = docs.agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories]).first()
    counts = (
        measured(docs.select("text", *categories), added, measure, keep_text=False)
        .select(F.explode(F.arrays_zip("parts", "places")).alias("at"), *categories)
        .groupBy("at.parts", "at.places")
        .agg(*[F.max(c).alias(c) for c in categories])
        .groupBy("parts")
        .agg(F.count("*").alias("held"), *[F.sum(c).alias(c) for c in categories])
        .where(F.greatest(*categories, F.lit(0)) >= 5)
        .checkpoint()
    )
    chosen: set[int] = set()
    for category in categories:
        share = (size[category] or 0) / max(size["n"], 1)
        excess = F.col(category) - F.col("held") * share
        tells = excess * excess / (F.col("held") * (size["n"] + 1 - F.col("held")))
        # Odds, not shares: no word has twice the share of a category that half of the documents show.
        more = F.col(category) * (1 - share) > 2 * share * (F.col("held") - F.col(category))
        ranked = counts.where((F.col(category) >= 5) & more)
        chosen.update(r["parts"] for r in ranked.orderBy(F.desc(tells), "parts").limit(n_words).collect())
    return np.array(sorted(chosen), np.int64)


def balanced(labels: DataFrame, category: str, max_docs: int = 5000) -> DataFrame:
    """At most ``max_docs`` rows that show the category and as many that do not, taken
    by a hash of their id."""
    by_hash = lambda value: labels.where(F.col(category) == value).orderBy(F.xxhash64("doc_id")).limit(max_docs)
    return by_hash(1).unionByName(by_hash(0))


def fit_chain(docs: DataFrame, categories: list[str], n_words: int = 96) -> ToxicityChain:
    """Train on ``docs``, a bounded sample such as :func:`balanced` gives, with ``doc_id``,
    ``text`` and one 0/1 column per category, in chain order. A null category is 0. A
    category without positive rows gets a probability near zero."""
    sample = docs.select(
        "doc_id", "text", *[F.coalesce(F.col(c).cast("int"), F.lit(0)).alias(c) for c in categories]
    ).checkpoint()
    words = telling_words(sample, categories, n_words)
    added = T.StructType([T.StructField("held", T.ArrayType(T.DoubleType()))])
    rows = measured(sample, added, lambda run: {"held": list(presence(run, words))}, keep_text=False).toPandas()
    if rows.empty:
        blank = [np.append(np.zeros(len(words) + i), -10.0) for i in range(len(categories))]
        return ToxicityChain(categories, words, blank)
    rows = rows.sort_values("doc_id", kind="stable")
    x = np.stack(rows["held"]).reshape(len(rows), len(words))
    fold = np.random.default_rng(3).permutation(len(rows)) % FOLDS
    weights = []
    for category in categories:
        y = rows[category].to_numpy(float)
        weights.append(fit_logistic(x, y))
        unseen = np.zeros(len(rows))
        for k in range(FOLDS):
            unseen[fold == k] = logistic(x[fold == k], fit_logistic(x[fold != k], y[fold != k]))
        x = np.column_stack([x, unseen])
    return ToxicityChain(categories, words, weights)


def score_toxicity(docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5, keep_text: bool = True) -> DataFrame:
    """``docs`` with a probability ``p_<category>`` for every category and ``toxic``,
    true when the first category reaches ``threshold``. Columns of these names are
    replaced. A null or empty text holds no word. Repeated rows are scored alike."""
    added = T.StructType(
        [T.StructField(f"p_{c}", T.DoubleType()) for c in chain.categories] + [T.StructField("toxic", T.BooleanType())]
    )

    def measure(run: list[bytes]) -> dict:
        p = chain.probabilities(presence(run, chain.words))
        return {f"p_{c}": p[:, i] for i, c in enumerate(chain.categories)} | {"toxic": p[:, 0] >= threshold}

    return measured(docs, added, measure, keep_text)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities of toxicity and of severe toxicity for every document."""
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = balanced(read_table(spark, data_dir, "labels").select("doc_id", "toxic"), "toxic")
    known = with_severity(docs.join(F.broadcast(labels), "doc_id").checkpoint())
    return score_toxicity(docs, fit_chain(known, ["toxic", "severe"]), keep_text=False)
