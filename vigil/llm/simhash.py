"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.components import connected_components
from vigil.llm.tables import saved, text_or_empty
from vigil.llm.words import word_parts
from vigil.session import ship_package
from vigil.sources.tables import read_table

SEED = 42


def fingerprint(text: str, shingle: int) -> int:
    """The 64-bit SimHash of all ``shingle``-word runs of a text, repeats included, as a signed integer.

    A bit is set if more than half the runs' XXH64 values have it.  A text of fewer words is one
    run; a text without words has fingerprint 0.
    """
    ones, n, tail = np.zeros(64, np.int64), 0, []
    for part in word_parts(text):
        words = tail + part
        runs = [b" ".join(words[i : i + shingle]) for i in range(len(words) - shingle + 1)]
        tail = words[len(runs):]
        if runs:
            ones += _bit_counts(runs)
            n += len(runs)
    if not n:
        if not tail:
            return 0
        ones, n = _bit_counts([b" ".join(tail)]), 1
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def _bit_counts(runs: list[bytes]) -> np.ndarray:
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(run, SEED) for run in runs), np.uint64, len(runs))
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return bits.sum(axis=0, dtype=np.int64)


def with_fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fingerprint) of every row."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select("doc_id", of(text_or_empty()).alias("fingerprint"))


def close_pairs(prints: DataFrame, radius: int) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that connect all those at most ``radius`` bits apart.

    Meet in the middle: each fingerprint is sent to every value within half the radius.  Two
    fingerprints are close exactly if they meet at some value, and all that meet there are close
    to each other, so linking each to the smallest keeps every connection without listing all
    pairs.  Copies are merged before, so at most 65 fingerprints meet at one value for radius 2.
    """
    if radius % 2:
        raise ValueError("radius must be even, so that two equal halves meet")
    flips = [0] + [sum(1 << b for b in bits) for k in range(1, radius // 2 + 1) for bits in combinations(range(64), k)]
    signed = [x - (1 << 64) if x >> 63 else x for x in flips]
    sent = prints.select("fingerprint").distinct().select(
        "fingerprint", F.explode(F.lit(signed)).alias("flip")
    ).select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("meeting"))
    least = F.expr("min(fingerprint) OVER (PARTITION BY meeting)")
    pairs = sent.select(least.alias("a"), F.col("fingerprint").alias("b")).where("a <> b").distinct()
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Give each document its fingerprint and the smallest doc_id that it is linked to, itself included.

    Documents link when their fingerprints differ in at most ``radius`` bits; links chain.  Null
    texts count as empty, and all texts without words share fingerprint 0.  Repeated rows stay.
    Columns: doc_id, fingerprint (long), component_id.  Other columns of ``docs`` are left out.
    """
    ship_package(spark)
    prints = saved(spark, with_fingerprints(docs, shingle), "fingerprints")
    roots = connected_components(spark, close_pairs(prints, radius))
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    placed = saved(spark, first.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")), "roots")
    smallest = saved(spark, placed.groupBy("root").agg(F.min("first_id").alias("component_id")), "components")
    named = saved(spark, placed.join(smallest, "root").select("fingerprint", "component_id"), "members")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the table documents; fingerprints as 16 hex digits."""
    found = near_duplicates(spark, read_table(spark, sf_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
