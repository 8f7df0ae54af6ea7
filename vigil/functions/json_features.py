"""The feature store keeps each record as a flat JSON object.  These helpers
infer a typed schema from the objects and unpack them into columns.

Inference is one distributed pass: every (key, value) pair is exploded with its
position in the text and the JSON kind of its value, then aggregated per key
with map-side combine, so only one row per key reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURE_MAP = "map<string,variant>"
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def feature_map(c: str | Column = "features") -> Column:
    """Parse a JSON object into map<string, variant>; non-objects give null."""
    return F.from_json(F.col(c) if isinstance(c, str) else c, FEATURE_MAP)


def value_kind(v: Column, text: Column) -> Column:
    """'int' for a number written without fraction or exponent, 'frac' for other numbers,
    'text' for anything else, null for JSON null.

    The variant ``v`` tells numbers from strings; it drops trailing zeros, so whether a number has
    a fraction is read from its ``text``: 1.0 has one.
    """
    t = F.schema_of_variant(v)
    number = t.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    return (
        F.when(v.isNull() | (t == "VOID"), F.lit(None))
        .when(number, F.when(text.rlike("[.eE]"), F.lit("frac")).otherwise(F.lit("int")))
        .otherwise(F.lit("text"))
    )


def explode_features(df: DataFrame, keep: Sequence[str] = ("use_case", "uid"), c: str = "features") -> DataFrame:
    """One row per (record, key): position of the key in the text, value, kind."""
    parsed = df.select(*keep, feature_map(c).alias("_v"), F.from_json(F.col(c), "map<string,string>").alias("_t"))
    cells = F.arrays_zip(F.map_keys("_v").alias("key"), F.map_values("_v").alias("value"), F.map_values("_t").alias("text"))
    exploded = parsed.select(*keep, F.posexplode(cells).alias("pos", "_c"))
    return exploded.select(*keep, "pos", F.col("_c.key").alias("key"), F.col("_c.value").alias("value"),
                           value_kind(F.col("_c.value"), F.col("_c.text")).alias("kind"))


def key_profile(exploded: DataFrame, group: Sequence[str] = ("use_case",)) -> DataFrame:
    """Per key: position, inferred type, treatment kind and non-null count.

    Position orders keys by their place in the source column order: the
    largest text position seen (a row missing earlier keys shifts the rest
    down), then the smallest, then the name.
    """
    agg = exploded.groupBy(*group, "key").agg(
        F.max("pos").alias("_pmax"),
        F.min("pos").alias("_pmin"),
        F.count(F.lit(1)).alias("present"),
        F.count("kind").alias("non_null"),
        F.max(F.when(F.col("kind") == "text", 1).otherwise(0)).alias("_text"),
        F.max(F.when(F.col("kind") == "frac", 1).otherwise(0)).alias("_frac"),
    )
    spark_type = (
        F.when((F.col("_text") == 1) | (F.col("non_null") == 0), F.lit("string"))
        .when(F.col("_frac") == 1, F.lit("double"))
        .otherwise(F.lit("bigint"))
    )
    from pyspark.sql import Window

    order = Window.partitionBy(*group).orderBy(F.col("_pmax"), F.col("_pmin"), F.col("key"))
    return agg.select(
        *group,
        F.col("key").alias("column"),
        (F.row_number().over(order) - 1).cast("int").alias("position"),
        spark_type.alias("spark_type"),
        F.when(spark_type == "string", "categorical").otherwise("numeric").alias("kind"),
        F.col("non_null"),
        F.col("present"),
    )


def infer_schema(df: DataFrame, c: str = "features") -> list[tuple[str, str]]:
    """(key, type) pairs in position order for the objects of ``df``.

    The result has one entry per distinct key, so its size is bounded by the
    width of the records, not by their number.
    """
    prof = key_profile(explode_features(df.withColumn("_g", F.lit(1)), keep=("_g",), c=c), group=("_g",))
    rows = prof.select("column", "position", "spark_type").collect()
    return [(r["column"], r["spark_type"]) for r in sorted(rows, key=lambda r: r["position"])]


def schema_ddl(schema: Sequence[tuple[str, str]]) -> str:
    return "struct<" + ",".join(f"`{k}`:{t}" for k, t in schema) + ">"


def unpack_features(df: DataFrame, schema: Sequence[tuple[str, str]], keep: Sequence[str] = ("uid", "outcome"), c: str = "features") -> DataFrame:
    """Typed columns for every key of ``schema``; absent key or JSON null gives null.

    ``inline`` parses each record once; fields taken from the parsed object in a projection would
    have it parsed again wherever later expressions use one.
    """
    return df.select(*keep, F.inline(F.array(F.from_json(F.col(c), schema_ddl(schema)))))
