"""Test records whose twin was in the training data of the same dataset version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.json_features import feature_map
from vigil.operators.feedback import KEY
from vigil.session import new_run_dir
from vigil.sources.tables import read_table

#: Features that only say which record it is.
IDENTIFIERS = ("id", "name", "md5", "url")
_EXACT = 2**53  # whole numbers up to here are exact as doubles


def _value_text(value: Column) -> Column:
    """Text that is equal for equal JSON values: numbers by value, all else exactly."""
    kind = F.schema_of_variant(value)
    whole, number = F.try_variant_get(value, "$", "bigint"), F.try_variant_get(value, "$", "double")
    by_value = F.when((number == F.floor(number)) & (F.abs(number) < _EXACT), number.cast("bigint").cast("string")).otherwise(number.cast("string"))
    return F.when(kind == "BIGINT", whole.cast("string")).when(kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"), by_value).otherwise(F.to_json(value))


def content_digest(features: str = "features") -> Column:
    """A digest that records share if their JSON objects hold equal values under equal keys.

    Key order, null values and identifiers don't count.  Text that is no JSON object gives null.
    """
    told = F.map_filter(feature_map(features), lambda k, v: ~k.isin(*IDENTIFIERS) & v.isNotNull() & (F.schema_of_variant(v) != "VOID"))
    cells = F.array_sort(F.map_entries(F.transform_values(told, lambda k, v: _value_text(v))))
    return F.sha2(F.to_json(cells), 256)


def split_leakage(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per use case and dataset version: test records, those with a twin in training, and those whose twin has another label.

    The leaked records (use_case, version, uid, contradicted) are written to ``out``, by default a new
    folder, so that an evaluation can leave them out.
    """
    members = read_table(spark, root, "version_rows").select(*KEY, "version", "split").distinct()
    store = read_table(spark, root, "feature_rows").select(*KEY, F.coalesce("outcome", F.lit(-1)).alias("label"), content_digest().alias("content"))
    records = members.join(store.groupBy(*KEY).agg(F.min(F.struct("label", "content")).alias("r")), KEY).select(*KEY, "version", "split", "r.*")
    tested = records.where("split = 'test'")
    # the labels of a content are few, however many training records share it
    trained = records.where("split = 'train'").groupBy("use_case", "version", "content").agg(F.collect_set("label").alias("labels"))
    leaked = tested.join(trained, ["use_case", "version", "content"]).select(
        "use_case", "version", "uid", F.exists("labels", lambda label: label != F.col("label")).alias("contradicted"))
    path = out or new_run_dir(spark, "leaked-records") + "/table"
    leaked.write.parquet(path)
    found = spark.read.schema(leaked.schema).parquet(path).groupBy("use_case", "version").agg(
        F.count(F.lit(1)).alias("leaked"), F.count_if("contradicted").alias("contradicted"))
    counts = members.select("use_case", "version").distinct().join(
        tested.groupBy("use_case", "version").agg(F.count(F.lit(1)).alias("test_records")), ["use_case", "version"], "left"
    ).join(found, ["use_case", "version"], "left").fillna(0, ["test_records", "leaked", "contradicted"])
    return counts.withColumn("leaked_share", F.try_divide("leaked", "test_records"))


SPLIT_LEAKAGE_SQL = """
WITH objects AS (
    SELECT use_case, uid, min(coalesce(outcome, -1)) AS label, min(features) AS features FROM feature_rows GROUP BY use_case, uid
),
cells AS (
    SELECT use_case, uid, k, json_extract(features, '$."' || k || '"') AS v
    FROM (SELECT use_case, uid, features, unnest(json_keys(features)) AS k FROM objects WHERE json_valid(features))
),
contents AS (
    SELECT use_case, uid, string_agg(k || '=' || CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (v::DOUBLE)::VARCHAR ELSE v::VARCHAR END, ',' ORDER BY k) AS content
    FROM cells WHERE json_type(v) <> 'NULL' AND k NOT IN ('id', 'name', 'md5', 'url') GROUP BY use_case, uid
),
records AS (
    SELECT DISTINCT m.use_case, m.version, m.uid, m.split, o.label, c.content
    FROM version_rows m JOIN objects o USING (use_case, uid) LEFT JOIN contents c USING (use_case, uid)
),
judged AS (
    SELECT t.use_case, t.version, t.uid, count(r.uid) > 0 AS leaked, coalesce(bool_or(r.label <> t.label), false) AS contradicted
    FROM records t LEFT JOIN records r ON r.split = 'train' AND r.use_case = t.use_case AND r.version = t.version AND r.content = t.content
    WHERE t.split = 'test' GROUP BY t.use_case, t.version, t.uid
)
SELECT v.use_case, v.version, count(j.uid) AS test_records, count(*) FILTER (WHERE j.leaked) AS leaked,
       count(*) FILTER (WHERE j.contradicted) AS contradicted, count(*) FILTER (WHERE j.leaked) / nullif(count(j.uid), 0) AS leaked_share
FROM (SELECT DISTINCT use_case, version FROM version_rows) v LEFT JOIN judged j USING (use_case, version) GROUP BY v.use_case, v.version
"""
