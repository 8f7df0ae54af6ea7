"""Scalar column expressions: labels, packing, transforms, hashing and ordering keys.

Everything here builds Catalyst expressions, so it runs inside whole-stage
codegen on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

LONG_MIN = -(2**63)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name."""
    return df.toDF(*[c.lower() for c in df.columns])


def binarize_label(c: str | Column, negative_value: str) -> Column:
    """0 where the value equals ``negative_value`` exactly, 1 otherwise (null included)."""
    return F.when(col(c).eqNullSafe(F.lit(negative_value)), 0).otherwise(1).cast("int")


def map_label(c: str | Column, mapping: Mapping[str, int]) -> Column:
    """Dictionary lookup by exact text; an unknown or null value gives null."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    lookup = F.create_map(*pairs)
    return F.when(col(c).isNull(), F.lit(None)).otherwise(F.try_element_at(lookup, col(c))).cast("int")


def pack_features(columns: Iterable[str], names: Sequence[str] | None = None) -> Column:
    """One JSON object per row; null values are written as null, never omitted."""
    columns = list(columns)
    names = list(names) if names is not None else columns
    fields = [F.col(f"`{c}`").alias(n) for c, n in zip(columns, names)]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def boxcox(c: str | Column, lam: float = 0.5) -> Column:
    """Box-Cox with a fixed lambda; a negative input (or 0 when lambda is 0) gives null."""
    x = col(c).cast("double")
    if lam == 0:
        return F.when(x > 0, F.log(x))
    return F.when(x >= 0, (F.pow(x, F.lit(lam)) - F.lit(1.0)) / F.lit(lam))


def zscore(c: str | Column, mean: float | None, sd: float | None) -> Column:
    """(x - mean) / sd; null when the statistics are undefined or sd is 0."""
    if mean is None or sd is None or sd == 0 or sd != sd:
        return F.lit(None).cast("double")
    return (col(c).cast("double") - F.lit(float(mean))) / F.lit(float(sd))


def nan_to_null(c: str | Column) -> Column:
    x = col(c)
    return F.when(~F.isnan(x), x)


def verdict_text(c: str | Column = "verdict") -> Column:
    """Reviewer verdicts compared after trimming and lower-casing."""
    return F.lower(F.trim(col(c)))


def is_decisive(c: str | Column = "verdict") -> Column:
    return verdict_text(c).isin("correct", "incorrect")


def unit_hash(seed: int | str, key: str | Column) -> Column:
    """A number in [0, 1) from the first 32 bits of md5(seed ':' key).

    It depends only on the seed and the key, so a split built on it is the same
    for any partitioning, row order or later additions of rows.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def pearson(x: str | Column, y: str | Column) -> tuple[Column, Column]:
    """Pearson r over rows where both sides are non-null, and that row count.

    r is null when either side has zero variance or fewer than two rows
    (``corr`` would raise under ANSI mode instead).
    """
    xx, yy = col(x).cast("double"), col(y).cast("double")
    sxy = F.regr_sxy(yy, xx)
    sxx = F.regr_sxx(yy, xx)
    syy = F.regr_syy(yy, xx)
    # Clamp rounding overshoot so abs(r) <= 1 holds exactly (least/greatest skip nulls,
    # so the clamp sits inside the defined branch).
    r = F.when((sxx > 0) & (syy > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), sxy / F.sqrt(sxx * syy))))
    return r, F.regr_count(yy, xx)


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in skip]


def is_fractional(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def plain_number_text(c: str | Column, fractional: bool) -> Column:
    """Shortest plain decimal text of a number: 0 -> '0', 16.0 -> '16', 0.5 -> '0.5'."""
    x = col(c)
    if not fractional:
        return x.cast("string")
    whole = (x == F.floor(x)) & (F.abs(x) < 1e15)
    return F.when(whole, x.cast("bigint").cast("string")).otherwise(x.cast("string"))


def quoted(name: str) -> Column:
    return F.col(f"`{name}`")
