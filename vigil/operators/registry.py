"""Model registry: first registration wins, best candidate, promotion, active model, versions.

The registry is append-only; ``in_use`` is derived from a promotion log rather
than updated in place.  Every pick uses a total order, so ties never depend on
row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.plans.usecases import ALL_USE_CASES, IMAGE_GATE, IMAGE_USE_CASE, USE_CASES

REGISTRY_KEY = ["use_case", "name", "version"]
METRIC_COLUMNS = ["uri", "accuracy", "f1", "precision", "recall", "map50", "train_time", "test_time", "created_at"]


def resolve_registry(registry: DataFrame) -> DataFrame:
    """One row per (use_case, name, version): its earliest registration by created_at,
    ties by uri, then accuracy with nulls first.  A later re-registration never changes metrics."""
    cols = [c for c in METRIC_COLUMNS + ["map50_95", "map75"] if c in registry.columns]
    order = F.struct("created_at", "uri", F.coalesce("accuracy", F.lit(float("-inf"))))
    first = registry.groupBy(*REGISTRY_KEY).agg(F.min_by(F.struct(*cols), order).alias("_r"))
    return first.select(*REGISTRY_KEY, *[F.col(f"_r.{c}").alias(c) for c in cols])


def best_models(registry: DataFrame) -> DataFrame:
    """Best candidate per use case: highest accuracy within the newest version;
    images: highest mAP50 over all versions, ties to the higher version."""
    reg = resolve_registry(registry)
    newest = reg.groupBy("use_case").agg(F.max_by("version", F.struct("created_at", "version")).alias("_newest"))
    tab = reg.where(F.col("use_case") != IMAGE_USE_CASE).join(newest, "use_case").where(F.col("version") == F.col("_newest"))
    w_tab = Window.partitionBy("use_case").orderBy(F.desc_nulls_last("accuracy"), F.asc("name"))
    tab_best = tab.withColumn("_rk", F.row_number().over(w_tab)).where("_rk = 1").select(
        "use_case", "name", "version", F.col("accuracy").alias("metric"))
    img = reg.where(F.col("use_case") == IMAGE_USE_CASE)
    w_img = Window.partitionBy("use_case").orderBy(F.desc_nulls_last("map50"), F.desc("version"), F.asc("name"))
    img_best = img.withColumn("_rk", F.row_number().over(w_img)).where("_rk = 1").select(
        "use_case", "name", "version", F.col("map50").alias("metric"))
    return tab_best.unionByName(img_best)


def gate_of(use_case: str) -> float | None:
    if use_case == IMAGE_USE_CASE:
        return IMAGE_GATE
    uc = USE_CASES.get(use_case)
    return uc.gate if uc else None


def active_models(registry: DataFrame) -> DataFrame:
    """The model in use per use case: among in_use rows the latest created_at, ties by name, then higher version."""
    w = Window.partitionBy("use_case").orderBy(F.desc("created_at"), F.asc("name"), F.desc("version"))
    return (
        registry.where(F.col("in_use"))
        .withColumn("_rk", F.row_number().over(w))
        .where("_rk = 1")
        .select("use_case", "name", "version", "uri")
    )


def promote(registry: DataFrame, gates: dict[str, float | None] | None = None) -> DataFrame:
    """The model in use after promotion: the best candidate if it passes its gate, else the current one."""
    spark = registry.sparkSession
    cases = sorted({r[0] for r in registry.select("use_case").distinct().collect()} | set())
    gates = dict(gates) if gates is not None else {u: gate_of(u) for u in cases}
    gate_rows = [(u, gates.get(u, gate_of(u))) for u in cases]
    gate_df = spark.createDataFrame(gate_rows, "use_case string, gate double")
    best = best_models(registry)
    w = Window.partitionBy("use_case").orderBy(F.desc("created_at"), F.asc("name"))
    current = (
        registry.where(F.col("in_use")).withColumn("_rk", F.row_number().over(w)).where("_rk = 1")
        .select("use_case", F.col("name").alias("cur_name"), F.col("version").alias("cur_version"))
    )
    out = gate_df.join(best, "use_case", "left").join(current, "use_case", "left")
    passed = F.col("name").isNotNull() & (F.col("gate").isNull() | (F.col("metric") >= F.col("gate")))
    return out.select(
        "use_case",
        F.when(passed, F.col("name")).otherwise(F.col("cur_name")).alias("name"),
        F.when(passed, F.col("version")).otherwise(F.col("cur_version")).alias("version"),
        F.coalesce(passed, F.lit(False)).alias("promoted"),
    )


def next_versions(spark, registry: DataFrame, use_cases=ALL_USE_CASES) -> DataFrame:
    """Highest registered version plus one per use case, or 1 when there is none."""
    cases = spark.createDataFrame([(u,) for u in use_cases], "use_case string")
    mx = registry.groupBy("use_case").agg(F.max("version").alias("_mx"))
    return cases.join(mx, "use_case", "left").select(
        "use_case", (F.coalesce("_mx", F.lit(0)) + 1).cast("bigint").alias("next_version"), F.col("_mx").isNotNull().alias("has_version")
    )


def register_candidates(registry: DataFrame, candidates: DataFrame) -> DataFrame:
    """Candidate rows not yet registered under their (use_case, name, version); ready to append."""
    first = candidates.dropDuplicates(REGISTRY_KEY)
    return first.join(registry.select(*REGISTRY_KEY).distinct(), REGISTRY_KEY, "left_anti")
