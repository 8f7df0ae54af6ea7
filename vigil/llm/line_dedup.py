"""Removal of boilerplate lines that many sites share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.tables import saved, text_or_empty
from vigil.sources.tables import read_table

#: A line on at least so many distinct sites, in as many distinct texts, is boilerplate.
SITES = 10
#: log2 of the sketch's buckets, and how many of its standard errors (1.04 / sqrt(buckets)) count as near.
LOG_BUCKETS, ERRORS = 10, 4


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(spark: SparkSession, docs: DataFrame, sites: int) -> DataFrame:
    """Hashes of the lines that stand on at least ``sites`` distinct sources and in as many distinct texts.

    Copies of one text are one text, so they don't make its lines boilerplate.  Two HyperLogLog
    sketches per line estimate its sources and texts and merge across partitions.  Lines with an
    estimate too close to the threshold for the sketch's error get exact counts.
    """
    lines = docs.select(
        F.coalesce("source", F.lit("")).alias("site"),
        F.xxhash64(text_or_empty()).alias("whole"),
        F.explode(F.split(text_or_empty(), "\n")).alias("line"),
    ).where("trim(line) <> ''").select("site", "whole", _line_hash(F.col("line")).alias("hash"))
    estimate = lambda name: F.hll_sketch_estimate(F.hll_sketch_agg(name, F.lit(LOG_BUCKETS)))
    spread = lines.groupBy("hash").agg(F.least(estimate("site"), estimate("whole")).alias("spread"))
    margin = max(1.0, ERRORS * 1.04 / 2 ** (LOG_BUCKETS / 2) * sites)
    likely = saved(spark, spread.where(F.col("spread") >= sites - margin), "line-spread")
    near = lines.join(likely.where(F.col("spread") < sites + margin).select("hash"), "hash", "left_semi")
    enough = lambda name: near.select("hash", name).distinct().groupBy("hash").count().where(F.col("count") >= sites).select("hash")
    return likely.where(F.col("spread") >= sites + margin).select("hash").union(enough("site").join(enough("whole"), "hash"))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sites: int = SITES) -> DataFrame:
    """Return ``docs`` with every line cut from ``text`` that at least ``sites`` sources share.

    Lines compare without outer spaces; blank lines stay.  Lines that only copies of fewer than
    ``sites`` texts hold stay too: telling copies apart is left to document deduplication.  A null
    text stays null, a null source counts as one site, repeated rows stay, and all columns of
    ``docs`` are returned as they were.
    """
    common = saved(spark, boilerplate_lines(spark, docs, sites), "boilerplate")
    key = F.struct("doc_id").alias("_document")  # a struct is never null, so rows without an id match too
    found = docs.select(key, F.explode(F.split(text_or_empty(), "\n")).alias("line")).select(
        "_document", _line_hash(F.col("line")).alias("hash"))
    cut = found.join(common, "hash").groupBy("_document").agg(F.collect_set("hash").alias("_cut"))
    rows = docs.select(key, F.struct("*").alias("_row")).join(cut, "_document", "left")
    lines = F.split("_row.text", "\n")
    kept = F.filter(lines, lambda line: (F.trim(line) == "") | ~F.array_contains("_cut", _line_hash(line)))
    text = F.when(F.col("_cut").isNull(), F.col("_row.text")).otherwise(F.array_join(kept, "\n"))
    return rows.select(*(text.alias(c) if c == "text" else F.col(f"_row.`{c}`") for c in docs.columns))


def documents_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The table documents without lines that ten or more sources share."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    return remove_boilerplate(spark, docs)
