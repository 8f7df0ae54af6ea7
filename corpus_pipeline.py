"""From raw documents to packed training sequences, as five stages that can be run one by one.

A stage takes (spark, docs, sf_dir) and returns a DataFrame; each is written and read again as
the next one's documents.  All but the last return the columns of the table documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import decontamination, line_dedup, packing, quality, simhash
from vigil.llm.tables import saved
from vigil.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    scores = quality.classify(spark, docs, read_table(spark, sf_dir, "labels"))
    return docs.join(scores.where("NOT keep").select("doc_id"), "doc_id", "left_anti")


def cut_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the lines that many sites share; documents stay, with n_chars counted anew."""
    cut = line_dedup.remove_boilerplate(spark, docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates; of repeated rows, one."""
    groups = simhash.near_duplicates(spark, docs)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.dropDuplicates(["doc_id", "text"]).join(copies, "doc_id", "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    found = decontamination.contaminated(spark, docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(found.select("doc_id"), "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens; $TOKENIZER_DIR holds the tokenizer."""
    return packing.pack(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", cut_boilerplate),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
