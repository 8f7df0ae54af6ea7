"""Quality classifier for documents that also learns from the sites they come from."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.tables import saved, text_or_empty
from vigil.session import ship_package
from vigil.sources.tables import read_table

#: Labelled documents that the document classifier is fitted on, at most; they are picked by a hash of their id.
FITTED = 8_000
#: Weights for hashed words; the columns after them describe the text's shape.
BUCKETS = 1 << 15
TOKENS = re.compile(r"\w+|[^\w\s]+")
#: Characters of a text that are split into words at a time.
PART = 1 << 20
#: Groups of documents, from wide to narrow; each learns from the one before.
LEVELS = (("source",), ("source", "lang"))
#: A document is kept from this probability of being good.
KEEP = 0.5


def word_buckets(counts: Counter) -> np.ndarray:
    return np.unique(np.fromiter((zlib.crc32(w.encode("utf-8", "replace")) % BUCKETS for w in counts), np.int64, len(counts)))


def shape(text: str, counts: Counter) -> list[float]:
    """Length, and shares of repeated and most frequent words, symbols, capitals and digits."""
    n = max(1, sum(counts.values()))
    top = max(counts.values(), default=0)
    chars = max(1, len(text))
    symbols = sum(k * len(w) for w, k in counts.items() if not (w[0].isalnum() or w[0] == "_"))
    capitals = sum(map(str.isupper, text)) / chars
    digits = sum(k * len(w) for w, k in counts.items() if w.isdigit())
    return [1.0, np.log1p(n) / 10, 1 - len(counts) / n, top / n, symbols / chars, capitals, digits / chars]


SHAPES = len(shape("", Counter()))


def features(text: str) -> tuple[np.ndarray, list[float]]:
    """Buckets of the distinct words and runs of symbols, and the text's shape."""
    counts: Counter = Counter()
    lower = text.lower()
    start = 0
    while start < len(lower):
        end = start + PART
        while end < len(lower) and not lower[end].isspace():
            end += 1
        counts.update(TOKENS.findall(lower, start, end))
        start = end
    return word_buckets(counts), shape(text, counts)


def fit_documents(rows: list[tuple[np.ndarray, np.ndarray, int]], passes: int = 12) -> np.ndarray:
    """Logistic regression on hashed words and shape, by AdaGrad over the rows in a fixed order."""
    weights, seen = np.zeros(BUCKETS + SHAPES), np.full(BUCKETS + SHAPES, 1.0)
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            words, shapes, good = rows[i]
            scale = 1 / np.sqrt(max(1, len(words)))
            error = good - 1 / (1 + np.exp(-(weights[words].sum() * scale + weights[BUCKETS:] @ shapes)))
            for at, step in ((words, error * scale), (slice(BUCKETS, None), error * shapes)):
                seen[at] += step**2
                weights[at] += 0.5 * step / np.sqrt(seen[at])
    return weights


def logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def shrunk_rates(scored: DataFrame) -> DataFrame:
    """(source, lang, prior): the share of good documents expected on each path of each site.

    Each level is a beta-binomial model.  Its strength follows from how far groups differ beyond
    chance (method of moments), and a group's rate is drawn towards its parent's by that strength:
    sparse sites end near the global rate, large ones near their own.
    """
    counts = scored.groupBy(*LEVELS[-1]).agg(F.count("*").alias("n"), F.sum("good").alias("good"))
    mean = scored.agg(F.avg("good")).first()[0]
    parent, keys = F.lit(min(max(mean if mean is not None else 0.5, 1e-3), 1 - 1e-3)), ()
    rates = counts.withColumn("prior", parent)
    for level in LEVELS:
        partition = ", ".join(level)
        rates = rates.withColumn("_n", F.expr(f"sum(n) OVER (PARTITION BY {partition})")).withColumn("_good", F.expr(f"sum(good) OVER (PARTITION BY {partition})"))
        groups = rates.groupBy(*level).agg(F.first("_n").alias("n"), F.first("_good").alias("good"), F.first("prior").alias("prior"))
        noise = F.col("prior") * (1 - F.col("prior"))
        spread = groups.agg(
            F.sum(F.col("n") * (F.col("good") / F.col("n") - F.col("prior")) ** 2 - noise).alias("excess"),
            F.sum((F.col("n") - 1) * noise).alias("most")).first()
        share = min(max((spread.excess or 0) / (spread.most or 1) if spread.most else 0, 1e-4), 0.5)
        strength = 1 / share - 1  # of the parent's rate, in documents
        rates = rates.withColumn("prior", (F.col("_good") + strength * F.col("prior")) / (F.col("_n") + strength)).drop("_n", "_good")
    return rates.select(*LEVELS[-1], "prior")


def classify(spark: SparkSession, docs: DataFrame, labels: DataFrame, fitted: int = FITTED) -> DataFrame:
    """Return (doc_id, document_score, site_rate, score, keep) for every row of ``docs``.

    Good documents have quality 1 and are not toxic in ``labels`` (doc_id, quality, toxic); of labels
    that contradict each other, the bad one counts.  A
    logistic regression on words and shape, fitted on at most ``fitted`` labelled documents, gives
    each document's own evidence.  Its sums per site and per path (language within the site) over
    all documents give shrunken site rates, whose odds shift the document's.  ``keep`` is true from
    a score of 0.5.  Null texts count as empty, null sources and languages are groups of their own,
    and without labels every document scores 0.5 and is kept.
    """
    ship_package(spark)

    @F.pandas_udf("words array<int>, shape array<double>")
    def described(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(w.tolist(), s) for w, s in map(features, texts)], columns=["words", "shape"])

    known = labels.where("quality IS NOT NULL").select(
        "doc_id", F.expr("int(quality = 1 AND coalesce(toxic, 0) = 0)").alias("good")).groupBy("doc_id").agg(F.min("good").alias("good"))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fitted)
    known_texts = docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(picked), "doc_id")
    rows = known_texts.select("doc_id", F.xxhash64("text").alias("version"), "good", described("text").alias("d")).select("doc_id", "version", "good", "d.*")
    rows = sorted(rows.toLocalIterator(), key=lambda r: (r.doc_id, r.version))  # as the fit follows their order
    weights = fit_documents([(np.array(r.words, np.int64), np.array(r["shape"]), r.good) for r in rows])
    sent = spark.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def evidence(texts: pd.Series) -> pd.Series:
        w = sent.value
        found = map(features, texts)
        return pd.Series([w[words].sum() / np.sqrt(max(1, len(words))) + w[BUCKETS:] @ np.array(s) for words, s in found], dtype="float64")

    key = [F.coalesce(c, F.lit("")).alias(c) for c in LEVELS[-1]]
    scored = docs.select("doc_id", *key, evidence(text_or_empty()).alias("evidence"))
    scored = saved(spark, scored.withColumn("good", 1 / (1 + F.exp(-F.col("evidence")))), "evidence")
    overall = scored.agg(F.avg("good")).first()[0]
    rates = saved(spark, shrunk_rates(scored), "site-rates")
    base = min(max(overall if overall is not None else 0.5, 1e-3), 1 - 1e-3)
    odds = F.col("evidence") + logit(F.col("prior")) - float(np.log(base / (1 - base)))
    joined = scored.join(rates, list(LEVELS[-1])).select(
        "doc_id", F.col("good").alias("document_score"), F.col("prior").alias("site_rate"), (1 / (1 + F.exp(-odds))).alias("score"))
    return joined.withColumn("keep", F.col("score") >= KEEP)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores of the table documents, learned from the table labels."""
    return classify(spark, read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
