"""Incidents: records flagged as attacks, joined by the service they hit and by time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.operators.feedback import KEY, latest_predictions
from vigil.plans.usecases import ATTACK_CLASSES
from vigil.sources.tables import read_table

NORMAL = ATTACK_CLASSES.index("Normal")


def means_attack(outcome: str) -> Column:
    """Whether a class of the network use cases is an attack; null if ``outcome`` is no label."""
    c = F.col(outcome)
    return F.when(F.col("use_case") == "multiclass", c != NORMAL).when(c.isin(0, 1), c == 1)


def _seconds(at: str) -> Column:
    """Seconds since 1970 of a timestamp without zone, to the microsecond."""
    return F.unix_date(F.to_date(at)) * 86400 + F.hour(at) * 3600 + F.minute(at) * 60 + F.expr(f"extract(SECOND FROM {at})")


def incidents(records: DataFrame, gap: int) -> DataFrame:
    """Longest runs of flagged records of one use case and service, each at most ``gap`` seconds after the one before.

    ``records`` has use_case, service, timestamp and attack (the label's meaning, or null).  Records in the
    same stretch of ``gap`` seconds always belong together, so they are merged by an aggregation first: what
    is then ordered per service grows with the time covered, not with the records.
    """
    by = ["use_case", "service"]
    stretches = records.groupBy(*by, F.floor(_seconds("timestamp") / gap).alias("stretch")).agg(
        F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"), F.count(F.lit(1)).alias("records"),
        F.count_if("attack").alias("confirmed"), F.count_if(~F.col("attack")).alias("refuted"))
    in_time = Window.partitionBy(*by).orderBy("stretch")
    apart = _seconds("started_at") - F.lag(_seconds("ended_at")).over(in_time)
    numbered = stretches.withColumn("first", F.coalesce(apart > gap, F.lit(True))).withColumn("incident", F.count_if("first").over(in_time))
    return numbered.groupBy(*by, "incident").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        *[F.sum(c).alias(c) for c in ("records", "confirmed", "refuted")]).drop("incident")


def attack_incidents(spark: SparkSession, root: str, gap: int = 3600) -> DataFrame:
    """Incidents among the intrusion and multiclass records whose latest prediction is an attack."""
    network = F.col("use_case").isin("intrusion", "multiclass")
    store = read_table(spark, root, "feature_rows").where(network).select(
        *KEY, "timestamp", "outcome", F.get_json_object("features", "$.service").alias("service"))
    scored = store.join(latest_predictions(read_table(spark, root, "predictions").where(network)), KEY)
    return incidents(scored.where(means_attack("prediction")).withColumn("attack", means_attack("outcome")), gap)


ATTACK_INCIDENTS_SQL = """
WITH latest AS (
    SELECT use_case, uid, arg_max(outcome, (scored_at, coalesce(model_version, -9223372036854775808), outcome)) AS prediction
    FROM predictions GROUP BY use_case, uid
),
flagged AS (
    SELECT s.use_case, CASE WHEN json_valid(s.features) THEN json_extract_string(s.features, '$.service') END AS service, s.timestamp AS seen_at, s.outcome
    FROM feature_rows s JOIN latest l USING (use_case, uid)
    WHERE (s.use_case = 'intrusion' AND l.prediction = 1) OR (s.use_case = 'multiclass' AND l.prediction <> 6)
),
marked AS (
    SELECT *, coalesce(seen_at - lag(seen_at) OVER (PARTITION BY use_case, service ORDER BY seen_at) > INTERVAL 1 HOUR, true) AS starts FROM flagged
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY use_case, service ORDER BY seen_at ROWS UNBOUNDED PRECEDING) AS incident FROM marked
)
SELECT use_case, service, min(seen_at) AS started_at, max(seen_at) AS ended_at, count(*) AS records,
       count(*) FILTER (WHERE CASE WHEN use_case = 'multiclass' THEN outcome <> 6 ELSE outcome = 1 END) AS confirmed,
       count(*) FILTER (WHERE CASE WHEN use_case = 'multiclass' THEN outcome = 6 ELSE outcome = 0 END) AS refuted
FROM numbered GROUP BY use_case, service, incident
"""
