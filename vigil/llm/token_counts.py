"""Token counts of documents against a model's context length."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.subwords import PieceCounter, loaded
from vigil.llm.tables import text_or_empty
from vigil.session import ship_package
from vigil.sources.tables import read_table


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Count the tokens of each whole text as the sentencepiece model at ``model_path`` gives them.

    Each worker counts a distinct pre-token once, joins these counts to the pre-tokens of its
    documents and sums them, so no ids are made and no text is shuffled.  A null or empty text
    has no tokens.  Columns: doc_id, n_bytes (UTF-8), n_tokens, over_limit (n_tokens > limit).
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        counter = loaded(PieceCounter, model_path)
        return pd.Series([counter.count(t) for t in texts], dtype="int64")

    counted = docs.select("doc_id", F.octet_length(text_or_empty()).cast("long").alias("n_bytes"), tokens(text_or_empty()).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of the table documents; ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, sf_dir, "documents"), path)
