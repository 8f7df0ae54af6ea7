"""Profiling and feature-diagnostic jobs over the raw source tables and the store.

Each job takes a session and the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.columns import numeric_columns, quoted
from vigil.operators import features as feat
from vigil.operators import profile as prof
from vigil.operators.feedback import table_counts
from vigil.sources.tables import SOURCE_TABLES, read_table

# Label column of each raw source table.
SOURCE_LABELS = {"connections": "outcome", "flows": "attack_cat", "binaries": "legitimate", "webpages": "status"}
ZSCORE_MEASURES = ["duration", "src_bytes", "dst_bytes", "count", "srv_count", "serror_rate"]
BOXCOX_SIZES = ["SizeOfCode", "SizeOfImage", "ImportsNb", "SectionsMaxEntropy"]
FLOW_TEXT = ["proto", "service", "state"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def malware_features(df: DataFrame) -> list[str]:
    """The numeric header columns between the file identifiers and the label, in table order."""
    return numeric_columns(df, exclude=("legitimate",))


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    return prof.describe(read_table(spark, root, "connections"), exact=True)


def approx_describe(spark: SparkSession, root: str) -> DataFrame:
    return prof.describe(read_table(spark, root, "flows"), exact=False)


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    return _union([prof.null_counts(read_table(spark, root, t), t) for t in SOURCE_TABLES])


def distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    return _union([prof.distinct_counts(read_table(spark, root, t), t) for t in ("binaries", "webpages")])


def approx_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    return prof.approx_distinct_counts(read_table(spark, root, "connections"))


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    return _union([prof.class_balance(read_table(spark, root, t), t, SOURCE_LABELS[t]) for t in SOURCE_TABLES])


def constant_columns(spark: SparkSession, root: str) -> DataFrame:
    return _union([prof.constant_columns(read_table(spark, root, t), t) for t in SOURCE_TABLES])


def table_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return table_counts(read_table(spark, root, "feature_rows"), read_table(spark, root, "predictions"), read_table(spark, root, "model_registry"))


def profile_store(spark: SparkSession, root: str) -> DataFrame:
    return prof.profile_store(read_table(spark, root, "feature_rows"))


def column_types(spark: SparkSession, root: str) -> DataFrame:
    return prof.column_types(read_table(spark, root, "feature_rows"))


def zscore_columns(spark: SparkSession, root: str) -> DataFrame:
    return feat.zscore_columns(read_table(spark, root, "connections"), ZSCORE_MEASURES, keep=["outcome"])


def boxcox_columns(spark: SparkSession, root: str) -> DataFrame:
    return feat.boxcox_columns(read_table(spark, root, "binaries"), BOXCOX_SIZES, keep=["md5"])


def ordinal_encode(spark: SparkSession, root: str) -> DataFrame:
    return feat.ordinal_codes(read_table(spark, root, "flows"), FLOW_TEXT)


def target_correlation(spark: SparkSession, root: str) -> DataFrame:
    df = read_table(spark, root, "webpages")
    label = F.when(F.col("status") == "phishing", 1.0).when(F.col("status") == "legitimate", 0.0)
    df = df.where(label.isNotNull())
    return feat.target_correlation(df, numeric_columns(df), label)


def select_by_correlation(spark: SparkSession, root: str, threshold: float = 0.05) -> DataFrame:
    df = read_table(spark, root, "connections")
    label = F.when(F.col("outcome").eqNullSafe("normal."), 0.0).otherwise(1.0)
    return feat.select_by_correlation(feat.target_correlation(df, numeric_columns(df), label), threshold)


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    df = read_table(spark, root, "binaries")
    return feat.correlation_pairs(df, malware_features(df)).select("a", "b", "r")


def collinear_columns(spark: SparkSession, root: str, threshold: float = 0.6) -> DataFrame:
    df = read_table(spark, root, "binaries")
    cols = malware_features(df)
    return feat.collinear_flags(feat.correlation_pairs(df, cols), cols, threshold)


def pca_variance(spark: SparkSession, root: str) -> DataFrame:
    df = read_table(spark, root, "binaries")
    cols = malware_features(df)
    constant = {r["column"] for r in prof.constant_columns(df.select(*cols), "binaries").select("column").collect()}
    cols = [c for c in cols if c not in constant]
    bc = feat.boxcox_columns(df, cols, suffix="")
    bc = bc.toDF(*cols)
    z = feat.zscore_columns(bc, cols, suffix="").na.drop()
    return feat.pca_variance(z, cols)


def drop_incomplete_records(spark: SparkSession, root: str) -> DataFrame:
    return feat.drop_incomplete(read_table(spark, root, "flows")).select("source_file", "id", "attack_cat")


def gaussian_nb_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Class priors and per-class means and population variances of the raw header features,
    the parameters Gaussian naive Bayes fits (without a variance smoothing term)."""
    df = read_table(spark, root, "binaries")
    cols = malware_features(df)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(cols):
        aggs += [F.avg(quoted(c).cast("double")).alias(f"m{i}"), F.var_pop(quoted(c).cast("double")).alias(f"v{i}")]
    per = df.groupBy(F.col("legitimate").cast("int").alias("class")).agg(*aggs)
    # One row per class, so the window over all of them is tiny.
    prior = F.col("_n") / F.sum("_n").over(Window.partitionBy(F.lit(1)))
    rows = per.withColumn("prior", prior).select(
        "class", "prior",
        F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"m{i}").alias("mean"), F.col(f"v{i}").alias("variance")) for i, c in enumerate(cols)])),
    )
    return rows.select("class", "feature", "prior", "mean", "variance")


# Reference SQL (DuckDB, tables registered as views under their names) for the
# test suite's oracle comparisons.

DESCRIBE_COLUMNS_SQL = """
WITH u AS (
    UNPIVOT (SELECT COLUMNS(* EXCLUDE (protocol_type, service, flag, outcome))::DOUBLE FROM connections)
    ON COLUMNS(*) INTO NAME "column" VALUE x
)
SELECT "column", count(x) AS n, avg(x) AS mean, CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS sd, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM u GROUP BY "column"
"""

CLASS_BALANCE_SQL = """
WITH c AS (
    SELECT 'connections' AS table_name, outcome AS label, count(*) AS n FROM connections GROUP BY outcome
    UNION ALL SELECT 'flows', attack_cat, count(*) FROM flows GROUP BY attack_cat
    UNION ALL SELECT 'binaries', legitimate::VARCHAR, count(*) FROM binaries GROUP BY legitimate
    UNION ALL SELECT 'webpages', status, count(*) FROM webpages GROUP BY status
)
SELECT table_name, label, n, n::DOUBLE / sum(n) OVER (PARTITION BY table_name) AS share,
       row_number() OVER (PARTITION BY table_name ORDER BY n DESC, label ASC NULLS LAST)::INT AS rank
FROM c
"""

ZSCORE_COLUMNS_SQL = """
WITH s AS (
    SELECT avg(duration) AS m1, stddev_samp(duration) AS s1, avg(src_bytes) AS m2, stddev_samp(src_bytes) AS s2,
           avg(dst_bytes) AS m3, stddev_samp(dst_bytes) AS s3, avg(count) AS m4, stddev_samp(count) AS s4,
           avg(srv_count) AS m5, stddev_samp(srv_count) AS s5, avg(serror_rate) AS m6, stddev_samp(serror_rate) AS s6
    FROM connections
)
SELECT outcome,
       CASE WHEN s1 > 0 THEN (duration - m1) / s1 END AS duration_z, CASE WHEN s2 > 0 THEN (src_bytes - m2) / s2 END AS src_bytes_z,
       CASE WHEN s3 > 0 THEN (dst_bytes - m3) / s3 END AS dst_bytes_z, CASE WHEN s4 > 0 THEN (count - m4) / s4 END AS count_z,
       CASE WHEN s5 > 0 THEN (srv_count - m5) / s5 END AS srv_count_z, CASE WHEN s6 > 0 THEN (serror_rate - m6) / s6 END AS serror_rate_z
FROM connections, s
"""

BOXCOX_COLUMNS_SQL = """
SELECT md5,
       CASE WHEN SizeOfCode >= 0 THEN 2 * (sqrt(SizeOfCode) - 1) END AS sizeofcode_bc,
       CASE WHEN SizeOfImage >= 0 THEN 2 * (sqrt(SizeOfImage) - 1) END AS sizeofimage_bc,
       CASE WHEN ImportsNb >= 0 THEN 2 * (sqrt(ImportsNb) - 1) END AS importsnb_bc,
       CASE WHEN SectionsMaxEntropy >= 0 THEN 2 * (sqrt(SectionsMaxEntropy) - 1) END AS sectionsmaxentropy_bc
FROM binaries
"""

ORDINAL_ENCODE_SQL = """
WITH v AS (
    SELECT 'proto' AS "column", proto AS value FROM flows UNION ALL SELECT 'service', service FROM flows
    UNION ALL SELECT 'state', state FROM flows
),
c AS (SELECT "column", value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY "column", value)
SELECT "column", value, (row_number() OVER (PARTITION BY "column" ORDER BY value) - 1)::INT AS code, n FROM c
"""

TARGET_CORRELATION_SQL = """
WITH w AS (
    SELECT *, CASE WHEN status = 'phishing' THEN 1.0 ELSE 0.0 END AS _y FROM webpages WHERE status IN ('phishing', 'legitimate')
),
u AS (UNPIVOT (SELECT _y, COLUMNS(* EXCLUDE (url, status, _y))::DOUBLE FROM w) ON COLUMNS(* EXCLUDE (_y)) INTO NAME "column" VALUE x)
SELECT "column", CASE WHEN var_pop(x) > 0 AND var_pop(_y) > 0 THEN corr(x, _y) END AS r, count(x) AS n FROM u GROUP BY "column"
"""

SELECT_BY_CORRELATION_SQL = """
WITH w AS (SELECT *, CASE WHEN outcome = 'normal.' THEN 0.0 ELSE 1.0 END AS _y FROM connections),
u AS (
    UNPIVOT (SELECT _y, COLUMNS(* EXCLUDE (protocol_type, service, flag, outcome, _y))::DOUBLE FROM w)
    ON COLUMNS(* EXCLUDE (_y)) INTO NAME "column" VALUE x
),
r AS (SELECT "column", CASE WHEN var_pop(x) > 0 AND var_pop(_y) > 0 THEN corr(x, _y) END AS r FROM u GROUP BY "column")
SELECT "column", r, r IS NULL OR abs(r) > 0.05 AS kept FROM r
"""

DROP_INCOMPLETE_RECORDS_SQL = """
SELECT source_file, id, attack_cat FROM flows WHERE COLUMNS(*) IS NOT NULL
"""

GAUSSIAN_NB_PARAMETERS_SQL = """
WITH u AS (
    UNPIVOT (SELECT legitimate, COLUMNS(* EXCLUDE (Name, md5, legitimate))::DOUBLE FROM binaries)
    ON COLUMNS(* EXCLUDE (legitimate)) INTO NAME feature VALUE x
),
c AS (SELECT legitimate, count(*) AS nc, (SELECT count(*) FROM binaries) AS total FROM binaries GROUP BY legitimate)
SELECT u.legitimate::INT AS class, feature, c.nc::DOUBLE / c.total AS prior, avg(x) AS mean, var_pop(x) AS variance
FROM u JOIN c USING (legitimate) GROUP BY u.legitimate, feature, c.nc, c.total
"""

DISTINCT_COUNTS_SQL = """
WITH b AS (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM binaries) ON COLUMNS(*) INTO NAME "column" VALUE v),
w AS (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM webpages) ON COLUMNS(*) INTO NAME "column" VALUE v),
nb AS (SELECT count(*) AS rows FROM binaries), nw AS (SELECT count(*) AS rows FROM webpages)
SELECT 'binaries' AS table_name, "column", count(DISTINCT v) + CASE WHEN count(v) < max(nb.rows) THEN 1 ELSE 0 END AS "distinct",
       count(v) < max(nb.rows) AS has_null FROM b, nb GROUP BY "column"
UNION ALL
SELECT 'webpages', "column", count(DISTINCT v) + CASE WHEN count(v) < max(nw.rows) THEN 1 ELSE 0 END, count(v) < max(nw.rows)
FROM w, nw GROUP BY "column"
"""
