"""Versioned preprocessing state: fitted once per dataset version, replayed on
new batches and streams.

The state is one row per feature key (position, action, fitted numbers, drop
reason) and a table of the text values' codes.  Fitting costs one aggregate over
the labelled rows (two when text keys need their codes correlated, three for
malware's collinearity pass), and only per-key numbers reach the driver.
Applying the state is a projection with the numbers as literals after a join
with each text key's codes, whatever their number.
"""

from __future__ import annotations

import json
from dataclasses import astuple, dataclass, fields
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.columns import boxcox, pearson, quoted
from vigil.functions.json_features import infer_schema, unpack_features
from vigil.operators.features import correlation_pairs, ordinal_codes
from vigil.session import new_run_dir

STATE_SCHEMA = (
    "column string, position int, kind string, action string, mean double, sd double, "
    "seen bigint, r double, reason string, partner string"
)


@dataclass
class FeatureSpec:
    column: str
    position: int
    kind: str  # 'numeric' or 'categorical'
    action: str = "drop"  # 'scale', 'encode', 'boxcox_scale' or 'drop'
    mean: float | None = None
    sd: float | None = None
    seen: int | None = None  # distinct values of a text key; an unseen value gets this code
    r: float | None = None
    reason: str | None = None
    partner: str | None = None


@dataclass
class FeatureState:
    use_case: str
    preset: str
    schema: list[tuple[str, str]]
    specs: list[FeatureSpec]
    drop_null_rows: bool = False
    rows_kept: int | None = None
    codes: DataFrame | None = None  # column, value, code of the text keys

    @property
    def kept(self) -> list[FeatureSpec]:
        return sorted([s for s in self.specs if s.action != "drop"], key=lambda s: s.position)

    @property
    def kept_names(self) -> list[str]:
        return [s.column for s in self.kept]

    def _rows(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([astuple(s) for s in sorted(self.specs, key=lambda s: s.position)], STATE_SCHEMA)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """One row per key, with the text keys' categories in the order of their codes."""
        rows = self._rows(spark)
        if self.codes is None:
            return rows.withColumn("categories", F.lit(None).cast("array<string>")).drop("seen")
        pairs = F.array_sort(F.collect_list(F.struct("code", "value")))
        lists = self.codes.groupBy("column").agg(F.transform(pairs, lambda p: p["value"]).alias("categories"))
        categories = F.when(F.col("seen").isNotNull(), F.coalesce("categories", F.array().cast("array<string>")))
        return rows.join(lists, "column", "left").withColumn("categories", categories).drop("seen").orderBy("position")

    def types(self) -> dict[str, str]:
        return dict(self.schema)

    # -- persistence -----------------------------------------------------
    def save(self, spark: SparkSession, path: str) -> None:
        meta = {"use_case": self.use_case, "preset": self.preset, "schema": self.schema,
                "drop_null_rows": self.drop_null_rows, "rows_kept": self.rows_kept, "codes": self.codes is not None}
        if self.codes is not None:
            self.codes.write.parquet(f"{path}-codes")
        self._rows(spark).withColumn("meta", F.lit(json.dumps(meta))).coalesce(1).write.parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FeatureState":
        rows = spark.read.parquet(path).collect()
        meta = json.loads(rows[0]["meta"])
        specs = [FeatureSpec(*[r[f.name] for f in fields(FeatureSpec)]) for r in rows]
        codes = spark.read.parquet(f"{path}-codes") if meta["codes"] else None
        return FeatureState(meta["use_case"], meta["preset"], [tuple(x) for x in meta["schema"]], specs,
                            meta["drop_null_rows"], meta["rows_kept"], codes)

    # -- application -----------------------------------------------------
    def value_expr(self, s: FeatureSpec, src: Column) -> Column:
        if s.action == "encode":
            return F.when(src.isNotNull(), F.coalesce(quoted(code_name(s.column)), F.lit(s.seen))).cast("double")
        x = boxcox(src) if s.action == "boxcox_scale" else src.cast("double")
        if s.mean is None:
            return F.lit(None).cast("double")
        if not s.sd:  # the key's values are all the same: none is off the mean, and only a missing one is null
            return F.when(x.isNotNull(), F.lit(0.0))
        return (x - F.lit(float(s.mean))) / F.lit(float(s.sd))

    def unpack(self, df: DataFrame, keep: Sequence[str] = ("uid", "outcome"), c: str = "features") -> DataFrame:
        """Typed columns of every key, and the codes of the text keys that are kept."""
        return with_codes(unpack_features(df, self.schema, keep=keep, c=c), self.codes, [s.column for s in self.kept if s.action == "encode"])

    def transform_unpacked(self, df: DataFrame, keep: Sequence[str] = ("uid", "outcome")) -> DataFrame:
        """Kept keys' transformed values in position order, as array<double> ``features``."""
        values = [self.value_expr(s, quoted(s.column)) for s in self.kept]
        out = df.select(*keep, F.array(*values).cast("array<double>").alias("features"))
        if self.drop_null_rows and values:
            out = out.where(F.forall("features", lambda v: v.isNotNull()))
        return out

    def transform(self, df: DataFrame, keep: Sequence[str] = ("uid", "outcome"), c: str = "features") -> DataFrame:
        return self.transform_unpacked(self.unpack(df, keep=keep, c=c), keep=keep)


def code_name(column: str) -> str:
    return f"code of {column}"


def with_codes(df: DataFrame, codes: DataFrame | None, columns: Sequence[str]) -> DataFrame:
    """``df`` with each text column's code beside it, null for a value that has none."""
    for c in columns:
        own = codes.where(F.col("column") == c).select(F.col("value").alias("_value"), F.col("code").alias(code_name(c)))
        df = df.join(own, quoted(c).cast("string") == F.col("_value"), "left").drop("_value")
    return df


def model_input(df: DataFrame, c: str = "features", out: str = "vec") -> DataFrame:
    """Vector column for Spark ML; a null prepared value counts as 0."""
    from pyspark.ml.functions import array_to_vector

    return df.withColumn(out, array_to_vector(F.transform(c, lambda v: F.coalesce(v, F.lit(0.0)))))


# ---------------------------------------------------------------- fitting ---
#
# Statistics are gathered in the long layout: the keys are unpivoted to
# (column, value) rows inside the scan stage and grouped by column, so the
# aggregate stays small however wide the records are.

def _numeric_stats(data: DataFrame, columns: list[str], value=None) -> dict[str, dict]:
    """Per numeric key: non-null count, single-value flag, mean/sd of value(x), r of value(x) with outcome."""
    if not columns:
        return {}
    value = value or (lambda x: x)
    cells = F.array(*[F.struct(F.lit(c).alias("column"), quoted(c).cast("double").alias("x")) for c in columns])
    long = data.select(F.col("outcome").cast("double").alias("y"), F.inline(cells)).withColumn("t", value(F.col("x")))
    r, _ = pearson(F.col("t"), F.col("y"))
    rows = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("rows"), F.count("x").alias("nn"), (F.min("x") == F.max("x")).alias("same"),
        F.avg("t").alias("mean"), F.stddev_samp("t").alias("sd"), r.alias("r"),
    ).collect()
    return {row["column"]: row.asDict() for row in rows}


def _text_stats(data: DataFrame, columns: list[str]) -> tuple[dict[str, dict], DataFrame | None]:
    """Per text key: non-null count, single-value flag, distinct values and r of its codes with the outcome; and the codes."""
    if not columns:
        return {}, None
    path = f"{new_run_dir(data.sparkSession, 'codes')}/table"
    ordinal_codes(data, columns).write.parquet(path)
    codes = data.sparkSession.read.parquet(path).select("column", "value", "code")
    seen = {r["column"]: r["count"] for r in codes.groupBy("column").count().collect()}
    cells = F.array(*[F.struct(F.lit(c).alias("column"), quoted(code_name(c)).alias("t")) for c in columns])
    long = with_codes(data, codes, columns).select(F.col("outcome").cast("double").alias("y"), F.inline(cells))
    r, _ = pearson(F.col("t"), F.col("y"))
    rows = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("rows"), F.count("t").alias("nn"), (F.min("t") == F.max("t")).alias("same"), r.alias("r")).collect()
    return {row["column"]: row.asDict() | {"seen": seen.get(row["column"], 0)} for row in rows}, codes


def _single_value(st: dict) -> bool:
    """One distinct value with null counting as a value."""
    return st["nn"] == 0 or (st["nn"] == st["rows"] and bool(st["same"]))


def fit_state(rows: DataFrame, use_case: str, preset: str, schema: list[tuple[str, str]] | None = None) -> FeatureState:
    """Fit the preset's preprocessing on labelled store rows (uid, outcome, features)."""
    schema = schema if schema is not None else infer_schema(rows)
    data = unpack_features(rows, schema, keep=("uid", "outcome"))
    fitters = {"intrusion": _fit_intrusion, "multiclass": _fit_multiclass, "malware": _fit_malware, "phishing": _fit_phishing}
    return fitters[preset](data, use_case, schema)


def _specs(schema) -> list[FeatureSpec]:
    return [FeatureSpec(k, i, "categorical" if t == "string" else "numeric") for i, (k, t) in enumerate(schema)]


def _weak(specs: list[FeatureSpec], threshold: float) -> None:
    for s in specs:
        if s.reason is None and s.r is not None and abs(s.r) <= threshold:
            s.action, s.reason = "drop", "weak"


def _fit_intrusion(data: DataFrame, use_case: str, schema, threshold: float = 0.05) -> FeatureState:
    specs = _specs(schema)
    num = _numeric_stats(data, [s.column for s in specs if s.kind == "numeric"])
    txt, codes = _text_stats(data, [s.column for s in specs if s.kind == "categorical"])
    for s in specs:
        if s.kind == "numeric":
            st = num[s.column]
            s.action, s.mean, s.sd = "scale", st["mean"], st["sd"]
            # Scaling is affine, so r of the scaled value equals r of the raw value.
            constant = st["nn"] == 0 or bool(st["same"])
            s.r = None if constant else st["r"]
        else:
            st = txt[s.column]
            s.action, s.seen, s.r = "encode", st["seen"], st["r"]
            constant = _single_value(st)
        if constant:
            s.action, s.reason, s.r = "drop", "constant", None
    _weak(specs, threshold)
    return FeatureState(use_case, "intrusion", list(schema), specs, codes=codes)


def _fit_multiclass(data: DataFrame, use_case: str, schema, threshold: float = 0.05, leaks=("label",)) -> FeatureState:
    specs = _specs(schema)
    num = _numeric_stats(data, [s.column for s in specs if s.kind == "numeric"], value=boxcox)
    txt, codes = _text_stats(data, [s.column for s in specs if s.kind == "categorical"])
    for s in specs:
        if s.kind == "numeric":
            st = num[s.column]
            s.action, s.mean, s.sd, s.r = "boxcox_scale", st["mean"], st["sd"], st["r"]
        else:
            st = txt[s.column]
            s.action, s.seen, s.r = "encode", st["seen"], st["r"]
        if _single_value(st):
            s.action, s.reason, s.r = "drop", "constant", None
        elif s.column in leaks:
            s.action, s.reason, s.r = "drop", "leak", None
    _weak(specs, threshold)
    return FeatureState(use_case, "multiclass", list(schema), specs, codes=codes)


def _fit_malware(data: DataFrame, use_case: str, schema, identifiers=("name", "md5"), threshold: float = 0.6) -> FeatureState:
    specs = _specs(schema)
    numeric = [s.column for s in specs if s.kind == "numeric" and s.column not in identifiers]
    num = _numeric_stats(data, numeric, value=boxcox)
    for s in specs:
        if s.column not in numeric:
            s.action, s.reason = "drop", "identifier"
            continue
        st = num[s.column]
        s.mean, s.sd = st["mean"], st["sd"]
        s.action = "drop" if _single_value(st) else "boxcox_scale"
        s.reason = "constant" if s.action == "drop" else None
    cands = [s for s in specs if s.reason is None]
    # z is an affine map of the Box-Cox value, so r(z_i, z_j) = r(b_i, b_j).
    pairs = correlation_pairs(data, [s.column for s in cands], transform=lambda c: boxcox(quoted(c)))
    first: dict[str, tuple[str, int]] = {}
    for p in pairs.where(F.abs("r") > threshold).select("a", "b", "pos_b").collect():
        if p["a"] not in first or p["pos_b"] < first[p["a"]][1]:
            first[p["a"]] = (p["b"], p["pos_b"])
    for s in cands:
        if s.column in first:
            s.action, s.reason, s.partner = "drop", "collinear", first[s.column][0]
    state = FeatureState(use_case, "malware", list(schema), specs, drop_null_rows=True)
    state.rows_kept = state.transform_unpacked(data).count()
    return state


def _fit_phishing(data: DataFrame, use_case: str, schema, identifiers=("url",), threshold: float = 0.1) -> FeatureState:
    specs = _specs(schema)
    numeric = [s.column for s in specs if s.kind == "numeric" and s.column not in identifiers]
    num = _numeric_stats(data, numeric)
    for s in specs:
        if s.column not in numeric:
            s.action, s.reason = "drop", "identifier"
            continue
        st = num[s.column]
        if _single_value(st):
            s.action, s.reason = "drop", "constant"
        else:
            s.r = st["r"]
            if s.r is not None and abs(s.r) <= threshold:
                s.action, s.reason = "drop", "weak"
            else:
                s.action, s.mean, s.sd = "scale", st["mean"], st["sd"]
    return FeatureState(use_case, "phishing", list(schema), specs)
