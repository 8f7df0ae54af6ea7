"""Helpers that the operators of this package share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.session import new_run_dir


def text_or_empty(name: str = "text") -> Column:
    """The column ``name``, with null read as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


#: The session's setting for rows that a Python worker gets at a time, and its value for rows that hold whole texts.
BATCH_SETTING, TEXT_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", 1000


def saved(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    What follows no longer depends on the steps before, so a lost executor costs a reread.
    """
    path = new_run_dir(spark, label) + "/table"
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, min(TEXT_ROWS, int(before)) if int(before) > 0 else TEXT_ROWS)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(BATCH_SETTING, before)
    return spark.read.schema(df.schema).parquet(path)


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, also inside lambdas that read it often."""
    return F.element_at(F.transform(F.array(value), use), 1)
