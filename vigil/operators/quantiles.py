"""Exact quantiles of many columns by selection: sketches narrow down where a rank lies, counts settle it."""

from __future__ import annotations

from collections.abc import Sequence
from math import floor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Steps of the grid of approximate quantiles, and the accuracy of the sketch behind it.
GRID, ACCURACY = 1000, 10_000
#: Distinct values around a quantile that one task may put in order.
SORTED = 100_000

STEPS = [i / GRID for i in range(GRID + 1)]


def grid(x):
    """Approximate quantiles of ``x`` at ``STEPS``, as one mergeable sketch."""
    return F.percentile_approx(x, F.array(*map(F.lit, STEPS)), F.lit(ACCURACY))


def narrowed(low: float, high: float, before: int, inside: int, steps: Sequence[float], rank: int) -> tuple[float, float, int]:
    """A narrower range around ``rank`` and the next one, and how many values lie strictly within it at most.

    ``inside`` values, whose approximate quantiles are ``steps``, come after ``before`` smaller ones; the
    range was ``low`` to ``high``.  A step of the grid is ten times the sketch's error.
    """
    first, last = ((r - before) / inside * GRID for r in (rank, rank + 1))
    i, j = floor(first) - 1, floor(last) + 2
    return (steps[i] if i >= 0 else low), (steps[j] if j <= GRID else high), int(inside * (min(j, GRID) - max(i, 0) + 1) / GRID) + 2


def exact_quantiles(cells: DataFrame, sketches: Sequence, fractions: Sequence[float], most: int = SORTED) -> dict[str, list[float | None]]:
    """Quantiles of each column's values, interpolated linearly between neighbours in order.

    ``cells`` holds (column, x); ``sketches`` one row per column with column, n, min, max and grid (of all its
    values).  Every pass reads the cells once and returns a few numbers per column.  Each narrows a
    quantile's range to a few thousandths of its values, until at most ``most`` distinct ones are left.
    Those are counted and put in order, one task per quantile.
    """
    spark = cells.sparkSession
    found: dict[str, list[float | None]] = {r["column"]: [None] * len(fractions) for r in sketches}
    places = {(r["column"], q): f * (r["n"] - 1) for r in sketches for q, f in enumerate(fractions) if r["n"]}
    ranges = {}
    for r in sketches:
        for q in range(len(fractions)):
            if r["n"]:
                whole = (r["min"], r["max"], r["n"])
                ranges[r["column"], q] = whole if r["n"] <= most else narrowed(*whole[:2], 0, r["n"], r["grid"], floor(places[r["column"], q]))

    def within(keys) -> DataFrame:
        rows = [(c, q, *map(float, ranges[c, q][:2])) for c, q in keys]
        return cells.where(F.col("x").isNotNull()).join(F.broadcast(spark.createDataFrame(rows, "column string, q int, low double, high double")), "column")

    while wide := [key for key, (low, high, inside) in ranges.items() if inside > most and low < high]:
        strictly = (F.col("x") > F.col("low")) & (F.col("x") < F.col("high"))
        counted = within(wide).groupBy("column", "q").agg(
            F.count_if(F.col("x") <= F.col("low")).alias("before"), F.count_if(strictly).alias("inside"), grid(F.when(strictly, F.col("x"))).alias("grid"))
        for r in counted.collect():
            low, high, _ = ranges[r["column"], r["q"]]
            few = r["inside"] <= most
            ranges[r["column"], r["q"]] = (low, high, r["inside"]) if few else narrowed(low, high, r["before"], r["inside"], r["grid"], floor(places[r["column"], r["q"]]))
    if not ranges:
        return found
    value = F.when(F.col("x") >= F.col("low"), F.col("x"))  # null stands for all smaller ones
    counts = within(ranges).where(F.col("x") <= F.col("high")).groupBy("column", "q", value.alias("v")).count()
    ranks = spark.createDataFrame([(c, q, floor(h)) for (c, q), h in places.items()], "column string, q int, rank bigint")
    upto = counts.withColumn("upto", F.expr("sum(count) OVER (PARTITION BY column, q ORDER BY v NULLS FIRST)")).join(F.broadcast(ranks), ["column", "q"])
    pairs = upto.groupBy("column", "q").agg(
        F.min(F.when(F.col("upto") > F.col("rank"), F.col("v"))).alias("a"), F.min(F.when(F.col("upto") > F.col("rank") + 1, F.col("v"))).alias("b"))
    for r in pairs.collect():
        h = places[r["column"], r["q"]]
        above = r["a"] if r["b"] is None else r["b"]
        found[r["column"]][r["q"]] = r["a"] + (h - floor(h)) * (above - r["a"])
    return found
