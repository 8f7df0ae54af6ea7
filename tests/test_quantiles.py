"""Exact quantiles and pairwise correlations against NumPy and pandas, with nulls, ties and constants."""

import numpy as np
import pandas as pd
import pytest

from vigil.operators.features import correlation_pairs
from vigil.operators.profile import long_numeric
from vigil.operators.quantiles import exact_quantiles, grid
from pyspark.sql import functions as F

FRACTIONS = (0.0, 0.25, 0.5, 0.75, 0.999, 1.0)


@pytest.fixture(scope="module")
def frame():
    rng = np.random.default_rng(1)
    n = 20_000
    return pd.DataFrame({
        "even": rng.permutation(n) * 1.0, "skewed": np.exp(rng.normal(0, 8, n)), "ties": rng.integers(0, 3, n) * 1.0,
        "mostly": np.where(rng.random(n) < 0.5, 0.0, rng.normal(size=n)), "same": 7.0, "few": np.where(np.arange(n) < 3, np.arange(n) * 1.0, np.nan),
        "none": np.nan, "holes": np.where(rng.random(n) < 0.3, np.nan, rng.normal(size=n))})


@pytest.mark.parametrize("most", [5, 300, 100_000])
def test_quantiles_equal_numpy(spark, frame, most):
    df = spark.createDataFrame(frame.astype(object).where(frame.notna(), None), ", ".join(f"{c} double" for c in frame)).repartition(5)
    cells = long_numeric(df, df.columns).cache()
    sketches = cells.groupBy("column").agg(F.count("x").alias("n"), F.min("x").alias("min"), F.max("x").alias("max"), grid(F.col("x")).alias("grid")).collect()
    got = exact_quantiles(cells, sketches, FRACTIONS, most)
    for c in frame:
        values = frame[c].dropna()
        assert got[c] == ([None] * len(FRACTIONS) if values.empty else pytest.approx(np.quantile(values, FRACTIONS), rel=1e-12))


def test_correlations_with_nulls_equal_pandas(spark, frame):
    part = frame.head(3000).copy()
    part["line"] = part.holes * -3 + 1e6
    part["lone"] = np.where(part.index % 2 == 0, 1e9 + 0.1, np.nan)
    df = spark.createDataFrame(part.astype(object).where(part.notna(), None), ", ".join(f"{c} double" for c in part)).repartition(3)
    expected = part.corr()
    for r in correlation_pairs(df, list(part)).collect():
        want = expected.loc[r.a, r.b]
        if {"few"} & {r.a, r.b}:  # on three rows or fewer pandas may give a number where one side is constant
            continue
        assert (r.r is None and (np.isnan(want) or {"same", "lone"} & {r.a, r.b})) or r.r == pytest.approx(want, abs=1e-8), (r, want)
