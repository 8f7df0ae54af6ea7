"""Monitoring jobs: how arriving records drift from the labelled training rows, and
how promptly and completely the scorers cover what arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.json_features import explode_features
from vigil.plans.usecases import labelled_condition
from vigil.sources.tables import read_table


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per (use_case, column): null share and mean of labelled rows versus unlabelled
    (newly arrived) rows, and the standardised mean difference between them.

    One explode of the store's objects and one grouped aggregate; a large
    ``smd`` or a jump in null share flags a feature whose arriving values no
    longer look like the training data.
    """
    store = read_table(spark, root, "feature_rows").withColumn("_lab", F.coalesce(labelled_condition(), F.lit(False)))
    rows = store.groupBy("use_case", "_lab").agg(F.count(F.lit(1)).alias("rows"))
    cells = explode_features(store, keep=("use_case", "_lab"))
    num = F.when(F.col("kind").isin("int", "frac"), F.try_variant_get(F.col("value"), "$", "double"))
    stats = cells.groupBy("use_case", F.col("key").alias("column"), "_lab").agg(
        F.count("kind").alias("non_null"), F.avg(num).alias("mean"), F.var_samp(num).alias("var"))
    stats = stats.join(rows, ["use_case", "_lab"])
    t = stats.where(F.col("_lab")).select("use_case", "column", F.col("rows").alias("train_rows"), F.col("non_null").alias("t_nn"),
                                           F.col("mean").alias("train_mean"), F.col("var").alias("t_var"))
    n = stats.where(~F.col("_lab")).select("use_case", "column", F.col("rows").alias("new_rows"), F.col("non_null").alias("n_nn"),
                                            F.col("mean").alias("new_mean"), F.col("var").alias("n_var"))
    both = t.join(n, ["use_case", "column"], "full")
    pooled = F.sqrt((F.col("t_var") + F.col("n_var")) / 2)
    return both.select(
        "use_case", "column",
        F.coalesce("train_rows", F.lit(0)).alias("train_rows"), F.coalesce("new_rows", F.lit(0)).alias("new_rows"),
        (1 - F.col("t_nn") / F.col("train_rows")).alias("train_null_share"),
        (1 - F.col("n_nn") / F.col("new_rows")).alias("new_null_share"),
        "train_mean", "new_mean",
        F.when(pooled > 0, (F.col("new_mean") - F.col("train_mean")) / pooled).alias("smd"),
    )


def drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Per use case and feature, how mean and null share changed from the previous dataset version to the newest.

    A version's records are those of its uids that the store still holds.  A feature with any value that is
    not a number has no mean.
    """
    members = read_table(spark, root, "version_rows").select("use_case", "version", "uid").distinct()
    order = Window.partitionBy("use_case").orderBy(F.desc("version"))
    ranked = members.select("use_case", "version").distinct().withColumn("_n", F.row_number().over(order)).where("_n <= 2")
    pairs = ranked.groupBy("use_case").agg(F.max("version").alias("version"), F.min("version").alias("previous_version")).where("version > previous_version")
    # One row per use case, so the broadcast does not grow with the data.
    marked = members.withColumnRenamed("version", "_v").join(F.broadcast(pairs), "use_case").groupBy("use_case", "uid").agg(
        F.max(F.col("_v") == F.col("version")).alias("_new"), F.max(F.col("_v") == F.col("previous_version")).alias("_old")).where("_new OR _old")
    store = read_table(spark, root, "feature_rows").dropDuplicates(["use_case", "uid"]).join(marked, ["use_case", "uid"])
    sizes = store.groupBy("use_case").agg(F.count_if("_new").alias("_rows"), F.count_if("_old").alias("_previous_rows"))
    cells = explode_features(store, keep=("use_case", "_new", "_old"))
    number = F.when(F.col("kind").isin("int", "frac"), F.try_variant_get(F.col("value"), "$", "double"))

    def half(side: str, prefix: str):
        return (F.count(F.when(F.col(side), F.col("kind"))).alias(f"_{prefix}filled"), F.avg(F.when(F.col(side), number)).alias(f"_{prefix}mean"))

    stats = cells.groupBy("use_case", F.col("key").alias("column")).agg(
        *half("_new", ""), *half("_old", "previous_"), F.count_if(F.col("kind") == "text").alias("_text"))
    out = stats.join(F.broadcast(sizes.join(pairs, "use_case")), "use_case").select(
        "use_case", "column", "version", "previous_version",
        *[F.when(F.col("_text") == 0, F.col(f"_{p}mean")).alias(f"{p}mean") for p in ("", "previous_")],
        *[(1 - F.try_divide(f"_{p}filled", f"_{p}rows")).alias(f"{p}null_share") for p in ("", "previous_")])
    return out.select(
        "use_case", "column", "version", "previous_version", "mean", "previous_mean", (F.col("mean") - F.col("previous_mean")).alias("mean_change"),
        "null_share", "previous_null_share", (F.col("null_share") - F.col("previous_null_share")).alias("null_share_change"))


DRIFT_REPORT_SQL = """
WITH versions AS (
    SELECT use_case, version, lead(version) OVER (PARTITION BY use_case ORDER BY version DESC) AS previous_version
    FROM (SELECT DISTINCT use_case, version FROM version_rows)
    QUALIFY row_number() OVER (PARTITION BY use_case ORDER BY version DESC) = 1
),
store AS (SELECT use_case, uid, any_value(features) AS features FROM feature_rows GROUP BY use_case, uid),
records AS (
    SELECT DISTINCT s.use_case, s.uid, s.features, r.version = v.version AS newest
    FROM version_rows r JOIN versions v ON r.use_case = v.use_case AND r.version IN (v.version, v.previous_version)
    JOIN store s ON s.use_case = r.use_case AND s.uid = r.uid WHERE v.previous_version IS NOT NULL
),
sizes AS (SELECT use_case, count(*) FILTER (WHERE newest) AS n, count(*) FILTER (WHERE NOT newest) AS m FROM records GROUP BY use_case),
cells AS (
    SELECT r.use_case, r.newest, j.key AS col, j.type AS kind, j.value AS value
    FROM (SELECT * FROM records WHERE json_valid(features) AND json_type(features) = 'OBJECT') r, json_each(r.features) j
),
stats AS (
    SELECT use_case, col, count(*) FILTER (WHERE kind NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) AS texts,
           count(*) FILTER (WHERE newest AND kind <> 'NULL') AS filled, count(*) FILTER (WHERE NOT newest AND kind <> 'NULL') AS filled_before,
           avg(try_cast(value AS DOUBLE)) FILTER (WHERE newest) AS mean, avg(try_cast(value AS DOUBLE)) FILTER (WHERE NOT newest) AS mean_before
    FROM cells GROUP BY use_case, col
),
final AS (
    SELECT use_case, col AS "column", version, previous_version, CASE WHEN texts = 0 THEN mean END AS mean,
           CASE WHEN texts = 0 THEN mean_before END AS previous_mean, 1 - filled / nullif(n, 0) AS null_share,
           1 - filled_before / nullif(m, 0) AS previous_null_share
    FROM stats JOIN sizes USING (use_case) JOIN versions USING (use_case)
)
SELECT *, mean - previous_mean AS mean_change, null_share - previous_null_share AS null_share_change FROM final
"""


def scoring_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per use case: predictions, those without a store row, those scored before their
    record landed, and the delay from arrival to scoring (median, 95th percentile, max seconds)."""
    store = read_table(spark, root, "feature_rows").groupBy("use_case", "uid").agg(F.min("timestamp").alias("arrived"))
    preds = read_table(spark, root, "predictions").where(F.col("use_case") != "image")
    joined = preds.join(store, ["use_case", "uid"], "left")
    delay = F.unix_micros(F.col("scored_at").cast("timestamp")) - F.unix_micros(F.col("arrived").cast("timestamp"))
    secs = (delay / 1e6).alias("d")
    j = joined.select("use_case", "arrived", secs)
    return j.groupBy("use_case").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.count_if(F.col("arrived").isNull()).alias("missing_store_row"),
        F.count_if(F.col("d") < 0).alias("scored_before_arrival"),
        F.percentile_approx("d", 0.5, 10000).alias("p50_delay_s"),
        F.percentile_approx("d", 0.95, 10000).alias("p95_delay_s"),
        F.max("d").alias("max_delay_s"),
    )
