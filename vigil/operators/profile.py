"""Profiling: summary statistics, missing and distinct values, class balance,
constant columns and feature-store key profiles.

Wide tables are profiled with one aggregate per table: every per-column
statistic is an aggregate expression of the same ``agg``, so Spark scans the
table once and combines partial results map-side.  The single result row is
then turned into one row per column with ``inline``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.columns import is_fractional, numeric_columns, plain_number_text, quoted
from vigil.functions.json_features import explode_features, key_profile
from vigil.operators.quantiles import exact_quantiles, grid


def per_column_rows(df: DataFrame, columns: Sequence[str], build: Callable[[str], dict[str, Column]]) -> DataFrame:
    """Run ``build(c)``'s aggregates for all columns in one pass; one output row per column."""
    structs = [F.struct(F.lit(c).alias("column"), *[e.alias(k) for k, e in build(c).items()]) for c in columns]
    return df.agg(F.array(*structs).alias("_rows")).select(F.inline("_rows"))


def long_numeric(df: DataFrame, columns: Sequence[str], extra: dict[str, Column] | None = None) -> DataFrame:
    """Unpivot numeric columns to (column, pos, x double, extra...) inside the scan stage.

    Grouping this narrow layout by column keeps the aggregate's code and
    buffer the same size whatever the table's width.
    """
    extra = extra or {}
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.lit(i).alias("pos"), quoted(c).cast("double").alias("x")) for i, c in enumerate(columns)])
    return df.select(*[e.alias(k) for k, e in extra.items()], F.inline(cells))


def describe(df: DataFrame, columns: Sequence[str] | None = None, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """count, mean, sample sd, min, quartiles, max of numeric columns.

    ``exact`` quartiles interpolate linearly between order statistics, found by selection
    (``exact_quantiles``), which reads the table twice or more; otherwise ``percentile_approx``
    estimates them in one pass.
    """
    columns = list(columns) if columns is not None else numeric_columns(df)
    x = F.col("x")
    cells = long_numeric(df, columns)
    stats = cells.groupBy("column", "pos").agg(
        F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("sd"), F.min(x).alias("min"),
        (grid(x) if exact else F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy)).alias("q"), F.max(x).alias("max"))
    if exact:
        rows = stats.withColumnRenamed("q", "grid").collect()
        quartiles = exact_quantiles(cells, rows, (0.25, 0.5, 0.75))
        stats = df.sparkSession.createDataFrame(
            [(r["column"], r["pos"], r["n"], r["mean"], r["sd"], r["min"], quartiles[r["column"]], r["max"]) for r in rows],
            "column string, pos int, n bigint, mean double, sd double, min double, q array<double>, max double")
    return stats.orderBy("pos").select(
        "column", "n", "mean", F.when(F.col("n") >= 2, F.col("sd")).alias("sd"), "min",
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), "max",
    )


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Missing values (null, or NaN for floating columns) per column, with the Spark type.

    One pass with one counter per column (``count_if`` keeps a single long in
    the aggregation buffer), so the scan stays narrow even for wide tables.
    """
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}

    def build(c: str) -> dict[str, Column]:
        missing = quoted(c).isNull()
        if is_fractional(df, c):
            missing = missing | F.isnan(quoted(c))
        return {"spark_type": F.lit(types[c]), "nulls": F.count_if(missing), "rows": F.count(F.lit(1))}

    return per_column_rows(df, df.columns, build).select(F.lit(table_name).alias("table_name"), "*")


def distinct_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Distinct values per column, null counted as one more value when present."""
    cells = column_values(df)
    out = cells.groupBy("column").agg(
        F.count_distinct("value").alias("_d"), (F.max(F.col("value").isNull().cast("int")) == 1).alias("has_null")
    )
    return out.select(F.lit(table_name).alias("table_name"), "column", (F.col("_d") + F.col("has_null").cast("bigint")).alias("distinct"), "has_null")


def column_values(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Unpivot to (column, value as text): one narrow row per cell, generated in the scan's stage."""
    columns = list(columns) if columns is not None else df.columns
    cells = F.array(*[F.struct(F.lit(c).alias("column"), quoted(c).cast("string").alias("value")) for c in columns])
    return df.select(F.inline(cells))


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """HyperLogLog++ distinct counts per column, made exact for low-cardinality columns.

    The table is unpivoted to (column, value) inside the scan stage and one
    sketch per column is kept by a grouped aggregate, so the aggregation buffer
    does not grow with the table's width.  A second pass counts exactly only
    the columns whose estimate is below ``exact_below``; partial aggregation
    collapses their few values map-side.
    """
    cells = column_values(df)
    est = cells.groupBy("column").agg(
        F.approx_count_distinct("value", rsd).alias("approx_distinct"),
        (F.max(F.col("value").isNull().cast("int")) == 1).alias("has_null"),
    )
    small = [r["column"] for r in est.where(F.col("approx_distinct") < exact_below).select("column").collect()]
    if not small:
        return est
    exact = column_values(df, small).groupBy("column").agg(F.count_distinct("value").alias("exact"))
    return (
        est.join(exact, "column", "left")
        .select("column", F.coalesce("exact", "approx_distinct").alias("approx_distinct"), "has_null")
    )


def class_balance(df: DataFrame, table_name: str, label: str) -> DataFrame:
    """Rows per raw label text, largest first; null is its own label."""
    counts = df.groupBy(F.col(label).cast("string").alias("label")).count().withColumnRenamed("count", "n")
    w_all = Window.partitionBy(F.lit(1))
    rank = Window.orderBy(F.desc("n"), F.asc_nulls_last("label"))
    # The frame holds one row per distinct label, so the global window is small.
    return counts.select(
        F.lit(table_name).alias("table_name"),
        "label",
        "n",
        (F.col("n") / F.sum("n").over(w_all)).alias("share"),
        F.row_number().over(rank).cast("int").alias("rank"),
    )


def constant_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Columns holding a single value, null counted as a value.

    Numbers are compared as doubles and text as text, in the long layout; the
    single value is printed in its shortest plain form ('0', '16', '0.5').
    """
    nums = numeric_columns(df)
    frac = [c for c in nums if is_fractional(df, c)]
    texts = [c for c in df.columns if c not in nums]
    parts = []
    if nums:
        long = long_numeric(df, nums).groupBy("column", "pos").agg(
            F.count("x").alias("non_null"), F.count(F.lit(1)).alias("rows"), F.min("x").alias("lo"), F.max("x").alias("hi"))
        as_text = F.when(F.col("column").isin(*frac) if frac else F.lit(False), plain_number_text(F.col("lo"), True)).otherwise(
            F.col("lo").cast("decimal(38,0)").cast("string"))
        parts.append(long.select("column", "non_null", "rows", (F.col("lo") == F.col("hi")).alias("same"), as_text.alias("value")))
    if texts:
        long = column_values(df, texts).groupBy("column").agg(
            F.count("value").alias("non_null"), F.count(F.lit(1)).alias("rows"), F.min("value").alias("lo"), F.max("value").alias("hi"))
        parts.append(long.select("column", "non_null", "rows", (F.col("lo") == F.col("hi")).alias("same"), F.col("lo").alias("value")))
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    constant = (F.col("non_null") == 0) | ((F.col("non_null") == F.col("rows")) & F.col("same"))
    return rows.where(constant).select(
        F.lit(table_name).alias("table_name"),
        "column",
        F.when(F.col("non_null") > 0, F.col("value")).alias("value"),
        F.col("rows").alias("n_rows"),
    )


def column_types(store: DataFrame) -> DataFrame:
    """Each feature key of each use case with its inferred type and treatment."""
    return key_profile(explode_features(store)).select(
        "use_case", "column", "position", "spark_type", "kind", "non_null"
    )


def profile_store(store: DataFrame) -> DataFrame:
    """Presence, nulls, distinct values and numeric range of every feature key."""
    exploded = explode_features(store)
    kinds = key_profile(exploded).select("use_case", "column", "spark_type")
    num = F.try_variant_get(F.col("value"), "$", "double")
    canon = F.when(F.col("kind").isin("int", "frac"), num.cast("string")).otherwise(
        F.try_variant_get(F.col("value"), "$", "string")
    )
    stats = exploded.groupBy("use_case", F.col("key").alias("column")).agg(
        F.count(F.lit(1)).alias("present"),
        F.count("kind").alias("non_null"),
        F.count_distinct(F.when(F.col("kind").isNotNull(), canon)).alias("distinct"),
        F.min(num).alias("_min"),
        F.max(num).alias("_max"),
        F.avg(num).alias("_mean"),
    )
    rows = store.groupBy("use_case").agg(F.count(F.lit(1)).alias("rows"))
    numeric = F.col("spark_type") != "string"
    return (
        stats.join(kinds, ["use_case", "column"]).join(rows, "use_case")
        .select(
            "use_case", "column", "rows", "present",
            (F.col("rows") - F.col("non_null")).alias("nulls"),
            "distinct",
            F.when(numeric, F.col("_min")).alias("min"),
            F.when(numeric, F.col("_max")).alias("max"),
            F.when(numeric, F.col("_mean")).alias("mean"),
        )
    )
