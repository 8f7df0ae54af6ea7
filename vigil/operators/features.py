"""Feature engineering: scaling, Box-Cox, category codes, correlations, collinearity, PCA.

Statistics of many columns are computed in one aggregate; fitted numbers come
back to the driver as a handful of values per column and are applied as
literals, which Catalyst folds into the projection.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.columns import boxcox, pearson, quoted, zscore
from vigil.operators.profile import per_column_rows


def column_moments(df: DataFrame, columns: Sequence[str], transform=None) -> dict[str, tuple[float | None, float | None]]:
    """(mean, sample sd) of each column over its non-null values, in one pass."""
    transform = transform or (lambda c: quoted(c).cast("double"))
    exprs = []
    for i, c in enumerate(columns):
        x = transform(c)
        exprs += [F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}")]
    row = df.agg(*exprs).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(columns)}


def zscore_columns(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (), suffix: str = "_z") -> DataFrame:
    """(x - mean) / sample sd per column, statistics over the whole frame."""
    stats = column_moments(df, columns)
    return df.select(*keep, *[zscore(quoted(c), *stats[c]).alias(f"{c}{suffix}") for c in columns])


def boxcox_columns(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (), lam: float = 0.5, suffix: str = "_bc") -> DataFrame:
    return df.select(*keep, *[boxcox(quoted(c), lam).alias(f"{c.lower()}{suffix}") for c in columns])


def ordinal_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value, code, n): each distinct non-null value's 0-based rank in code-point order.

    Values are counted first (one row per distinct value), so the ranking
    window only sees the categories, not the rows.
    """
    pairs = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), quoted(c).cast("string").alias("value")) for c in columns])))
    counts = pairs.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    code = F.row_number().over(Window.partitionBy("column").orderBy("value")) - 1
    return counts.select("column", "value", code.cast("int").alias("code"), "n")


def target_correlation(df: DataFrame, columns: Sequence[str], label: Column) -> DataFrame:
    """(column, r, n): Pearson r of each column with the label over pairwise non-null rows."""
    from vigil.operators.profile import long_numeric

    cells = long_numeric(df, columns, {"y": label.cast("double")})
    r, n = pearson(F.col("x"), F.col("y"))
    return cells.groupBy("column", "pos").agg(r.alias("r"), n.alias("n")).orderBy("pos").select("column", "r", "n")


def select_by_correlation(corr: DataFrame, threshold: float = 0.05) -> DataFrame:
    """kept is false when abs(r) <= threshold; an undefined r is kept."""
    return corr.select("column", "r", (F.col("r").isNull() | (F.abs("r") > threshold)).alias("kept"))


def correlation_pairs(df: DataFrame, columns: Sequence[str], transform=None) -> DataFrame:
    """(a, b, pos_a, pos_b, r) for every unordered pair, a before b in column order.

    Without nulls this is Spark ML's Pearson correlation: one tree aggregate of
    the mean-centred Gramian, d x d numbers to the driver.  With nulls each
    pair needs its own pairwise-complete moments (``pairwise_moments``).
    """
    transform = transform or (lambda c: quoted(c).cast("double"))
    cols = list(columns)
    spark = df.sparkSession
    empty = "a string, b string, pos_a int, pos_b int, r double"
    if len(cols) < 2:
        return spark.createDataFrame([], empty)
    vals = df.select(*[transform(c).alias(f"_c{i}") for i, c in enumerate(cols)])
    nulls = vals.agg(*[F.count_if(F.col(f"_c{i}").isNull() | F.isnan(f"_c{i}")).alias(f"n{i}") for i in range(len(cols))]).first()
    if sum(nulls) == 0:
        from pyspark.ml.feature import VectorAssembler
        from pyspark.ml.stat import Correlation

        vec = VectorAssembler(inputCols=[f"_c{i}" for i in range(len(cols))], outputCol="_v").transform(vals).select("_v")
        m = Correlation.corr(vec, "_v", "pearson").first()[0].toArray()
        rows = []
        for i in range(len(cols)):
            for j in range(i + 1, len(cols)):
                r = float(m[i, j])
                rows.append((cols[i], cols[j], i, j, None if r != r else max(-1.0, min(1.0, r))))
        return spark.createDataFrame(rows, empty)
    sums = pairwise_moments(vals)
    cov = F.col("xy") - F.try_divide(F.col("x_a") * F.col("x_b"), F.col("n"))
    spread = [F.col(f"xx_{s}") - F.try_divide(F.col(f"x_{s}") ** 2, F.col("n")) for s in "ab"]
    # What is left of equal values after their mean is taken off is rounding.
    varies = (spread[0] > 1e-12 * F.col("xx_a")) & (spread[1] > 1e-12 * F.col("xx_b"))
    r = F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cov / F.sqrt(spread[0] * spread[1]))))
    names = spark.createDataFrame([(i, c) for i, c in enumerate(cols)], "pos int, name string")
    return (
        sums.select("pos_a", "pos_b", r.alias("r")).join(F.broadcast(names.toDF("pos_a", "a")), "pos_a")
        .join(F.broadcast(names.toDF("pos_b", "b")), "pos_b").select("a", "b", "pos_a", "pos_b", "r")
    )


def pairwise_moments(vals: DataFrame) -> DataFrame:
    """Sums over the rows in which both columns of a pair have a value, for each pair (pos_a < pos_b).

    Columns: n, x_a, x_b, xx_a, xx_b, xy, of values scaled to mean 0 and deviation 1.  With X the values,
    nulls as 0, and M the mask of those present, all sums are products of X, X squared and M.  Every
    task adds up its batches' products and returns one row per pair.
    """
    d = len(vals.columns)
    moments = column_moments(vals.select(*[F.nanvl(c, F.lit(None)).alias(c) for c in vals.columns]), vals.columns)
    mean = np.array([moments[c][0] or 0.0 for c in vals.columns])
    scale = np.array([moments[c][1] or 1.0 for c in vals.columns])
    first, second = np.triu_indices(d, 1)
    names = ["pos_a", "pos_b", "n", "x_a", "x_b", "xx_a", "xx_b", "xy"]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((4, d, d))
        for batch in batches:
            x = (np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns]) - mean) / scale
            there = ~np.isnan(x)
            x, there = np.where(there, x, 0.0), there.astype(float)
            total += [there.T @ there, x.T @ there, (x * x).T @ there, x.T @ x]
        n, s, ss, xy = total
        rows = [first, second, n[first, second], s[first, second], s[second, first], ss[first, second], ss[second, first], xy[first, second]]
        yield pa.RecordBatch.from_arrays([pa.array(r, pa.int32() if i < 2 else pa.float64()) for i, r in enumerate(rows)], names)

    sums = vals.mapInArrow(products, "pos_a int, pos_b int, " + ", ".join(f"{c} double" for c in names[2:]))
    return sums.groupBy("pos_a", "pos_b").agg(*[F.sum(c).alias(c) for c in names[2:]])


def collinear_flags(pairs: DataFrame, columns: Sequence[str], threshold: float = 0.6) -> DataFrame:
    """dropped when a later column correlates above the threshold; partner is the earliest such column."""
    spark = pairs.sparkSession
    cols = spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "column string, position int")
    hits = pairs.where(F.abs("r") > threshold).groupBy(F.col("a").alias("column")).agg(F.min_by("b", "pos_b").alias("partner"))
    return cols.join(hits, "column", "left").select(
        "column", "position", F.col("partner").isNotNull().alias("dropped"), "partner")


def pca_variance(df: DataFrame, columns: Sequence[str], reach: float = 0.96) -> DataFrame:
    """Explained-variance ratio per principal component, running total, and the smallest k reaching ``reach``.

    Spark ML's PCA forms the d x d covariance with one distributed aggregate;
    only that matrix is decomposed on the driver.
    """
    from pyspark.ml.feature import PCA, VectorAssembler

    d = len(columns)
    vec = VectorAssembler(inputCols=list(columns), outputCol="_v").transform(df.select(*[quoted(c).cast("double").alias(c) for c in columns]))
    model = PCA(k=d, inputCol="_v", outputCol="_p").fit(vec.select("_v"))
    ratios = [float(x) for x in model.explainedVariance.toArray()]
    total = sum(ratios)
    ratios = [r / total for r in ratios] if total > 0 else ratios
    rows, cum, hit = [], 0.0, False
    for k, r in enumerate(ratios, start=1):
        cum += r
        reaches = (not hit) and cum >= reach - 1e-12
        hit = hit or reaches
        rows.append((k, r, cum, reaches))
    return df.sparkSession.createDataFrame(rows, "k int, ratio double, cumulative double, reaches boolean")


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows with no null in any column."""
    return df.na.drop(how="any")
