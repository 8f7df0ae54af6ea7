"""Review, feedback, trigger, registry and evaluation jobs over the stored tables.

The jobs that change something take ``state_dir``, the folder that holds the retraining loop's state:
what they write there counts for later jobs and cycles that are given the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import feedback as fb
from vigil.operators import metrics as mt
from vigil.operators import registry as rg
from vigil.plans.lifecycle import LABELS_SCHEMA, PROMOTIONS_SCHEMA
from vigil.plans.training import loop_of
from vigil.plans.usecases import USE_CASES
from vigil.sources.tables import read_table


RETRACTIONS_SCHEMA = "use_case string, uid string, old_label int, new_label int, versions array<bigint>"


def _tables(spark, root, *names):
    return [read_table(spark, root, n) for n in names]


def _pairs(spark, root) -> DataFrame:
    store, preds = _tables(spark, root, "feature_rows", "predictions")
    return fb.scored_pairs(preds, store)


def binary_metrics(spark: SparkSession, root: str) -> DataFrame:
    pairs = _pairs(spark, root).where(F.col("use_case").isin("intrusion", "malware", "phishing"))
    return mt.binary_metrics(pairs, ["use_case"])


def macro_metrics(spark: SparkSession, root: str) -> DataFrame:
    return mt.macro_metrics(_pairs(spark, root).where(F.col("use_case") == "multiclass"))


def weighted_f1(spark: SparkSession, root: str) -> DataFrame:
    return mt.weighted_f1(_pairs(spark, root), ["use_case"])


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    base = spark.createDataFrame([(u, c) for u, uc in USE_CASES.items() for c in uc.classes], "use_case string, cls int")
    return mt.confusion_matrix(_pairs(spark, root), base, ["use_case"])


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    return mt.classification_report(_pairs(spark, root), ["use_case"])


def online_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return fb.online_accuracy(*_tables(spark, root, "predictions", "verdicts"))


def review_queue(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    return fb.review_queue(*_tables(spark, root, "feature_rows", "predictions", "verdicts"), n=n)


def apply_reviews(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Write the labels that reviewers' verdicts give into the feature store; returns those changed or confirmed.

    With the same verdicts a second run confirms all labels and changes none.  Verdicts of retracted
    reviewers don't count.
    """
    life = loop_of(spark, root, "reviews", state_dir)
    predictions, verdicts = _tables(spark, root, "predictions", "verdicts")
    life.state.append("reviews", fb.apply_reviews(life.store, predictions, life.trusted(verdicts)))
    found = life.state.read("reviews", LABELS_SCHEMA).where(F.col("run") == life.state.run).drop("run")
    life.state.append("labels", found.where("NOT old_outcome <=> new_outcome"))
    life.state.finish("apply reviews")
    return found


def retract_reviewer(spark: SparkSession, root: str, reviewer: str | None = None, state_dir: str | None = None) -> DataFrame:
    """Undo the verdicts of a reviewer who proved unreliable; by default the one with the most verdicts.

    Returns the records whose label changes without them: old_label, new_label (unlabelled again: 2, for
    multiclass null) and the dataset versions that learned from the old one.  Writes the new labels into
    the feature store, keeps the reviewer's verdicts out of later reviews and lists the registered models
    of the affected versions in the table ``affected_models``.  A second run changes nothing and returns
    the same records.
    """
    life = loop_of(spark, root, "retraction", state_dir)
    predictions, verdicts, members = _tables(spark, root, "predictions", "verdicts", "version_rows")
    if reviewer is None:
        usual = verdicts.where("reviewer IS NOT NULL").groupBy("reviewer").count().orderBy(F.desc("count"), "reviewer").first()
        reviewer = usual["reviewer"] if usual else ""
    step = f"retract {reviewer}"
    done = life.state.results().get(step)
    if done is None:
        run = life.state.run
        life.state.append("retractions", fb.retracted_labels(life.base_store, predictions, life.trusted(verdicts), reviewer, members))
        found = life.state.read("retractions", RETRACTIONS_SCHEMA).where(F.col("run") == run)
        life.state.append("labels", found.select(*fb.KEY, F.col("old_label").alias("old_outcome"), F.col("new_label").alias("new_outcome")))
        affected = found.select("use_case", F.explode("versions").alias("version")).distinct()
        life.state.append("affected_models", life.registry_view().join(affected, ["use_case", "version"], "left_semi").select("use_case", "name", "version", "uri"))
        life.state.append("retracted", spark.createDataFrame([(reviewer,)], "reviewer string"))
        life.state.finish(step, done := {"run": run})
    return life.state.read("retractions", RETRACTIONS_SCHEMA).where(F.col("run") == done["run"]).drop("run")


def review_tally(spark: SparkSession, root: str) -> DataFrame:
    return fb.review_tally(read_table(spark, root, "verdicts"))


def feedback_counts(spark: SparkSession, root: str) -> DataFrame:
    return fb.feedback_counts(*_tables(spark, root, "feature_rows", "predictions"))


def retrain_on_count(spark: SparkSession, root: str) -> DataFrame:
    return fb.retrain_on_count(spark, *_tables(spark, root, "predictions", "model_registry"))


def retrain_on_feedback(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return fb.retrain_on_feedback(spark, *_tables(spark, root, "feature_rows", "predictions", "model_registry"), n=n)


def purge_consumed(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Log the predictions whose record has a label as consumed; returns those left.

    To be run once the models trained on that feedback are registered, as the retraining cycles do.
    """
    life = loop_of(spark, root, "purge", state_dir)
    predictions = read_table(spark, root, "predictions")
    life.purge(life.unconsumed(predictions))
    life.state.finish("purge")
    return life.unconsumed(predictions)


def reviewer_agreement(spark: SparkSession, root: str) -> DataFrame:
    return fb.reviewer_agreement(read_table(spark, root, "verdicts"))


def register_models(spark: SparkSession, root: str) -> DataFrame:
    out = rg.resolve_registry(read_table(spark, root, "model_registry"))
    return out.select("use_case", "name", "version", "uri", "accuracy", "f1", "precision", "recall", "map50", "train_time", "test_time", "created_at")


def best_model(spark: SparkSession, root: str) -> DataFrame:
    return rg.best_models(read_table(spark, root, "model_registry"))


def promote_model(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Promote each use case's best candidate if it passes its gate; returns the models in use afterwards.

    Decisions that differ from a use case's last one are appended to the promotion log.
    """
    life = loop_of(spark, root, "promotion", state_dir)
    decisions = rg.promote(life.registry_view()).collect()  # one row per use case
    log = life.state.read("promotions", PROMOTIONS_SCHEMA).groupBy("use_case").agg(
        F.max_by(F.struct("name", "version", "promoted"), "run").alias("last"))
    last = {r["use_case"]: tuple(r["last"]) for r in log.collect()}
    new = [d for d in decisions if last.get(d["use_case"]) != (d["name"], d["version"], d["promoted"])]
    if new:
        life.log_promotions(new)
        life.state.finish("promote")
    return spark.createDataFrame(decisions, "use_case string, name string, version bigint, promoted boolean")


def active_model(spark: SparkSession, root: str) -> DataFrame:
    return rg.active_models(read_table(spark, root, "model_registry"))


def next_version(spark: SparkSession, root: str) -> DataFrame:
    return rg.next_versions(spark, read_table(spark, root, "model_registry"))


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what several of these jobs return, used by the test suite as an oracle.

_LABELS = """
lab AS (
    SELECT use_case, uid, min(outcome) AS label FROM feature_rows
    WHERE (use_case = 'multiclass' AND outcome IS NOT NULL) OR (use_case <> 'multiclass' AND outcome IN (0, 1))
    GROUP BY use_case, uid
),
pairs AS (
    SELECT p.use_case, l.label, p.outcome AS prediction FROM predictions p JOIN lab l ON p.use_case = l.use_case AND p.uid = l.uid
)"""

BINARY_METRICS_SQL = "WITH" + _LABELS + """,
c AS (
    SELECT use_case, count(*) AS n,
           sum(CASE WHEN label = prediction THEN 1 ELSE 0 END) AS ok,
           sum(CASE WHEN label = 1 AND prediction = 1 THEN 1 ELSE 0 END) AS tp,
           sum(CASE WHEN label <> 1 AND prediction = 1 THEN 1 ELSE 0 END) AS fp,
           sum(CASE WHEN label = 1 AND prediction <> 1 THEN 1 ELSE 0 END) AS fn
    FROM pairs WHERE use_case IN ('intrusion', 'malware', 'phishing') GROUP BY use_case
)
SELECT use_case, n, ok::DOUBLE / n AS accuracy,
       coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2.0 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM c
"""

_PER_CLASS = _LABELS + """,
classes AS (SELECT use_case, label AS cls FROM pairs UNION SELECT use_case, prediction FROM pairs),
pc AS (
    SELECT k.use_case, k.cls,
           count(*) FILTER (WHERE p.label = k.cls) AS support,
           count(*) FILTER (WHERE p.prediction = k.cls) AS predicted,
           count(*) FILTER (WHERE p.label = k.cls AND p.prediction = k.cls) AS tp
    FROM classes k JOIN pairs p ON p.use_case = k.use_case GROUP BY k.use_case, k.cls
),
scores AS (
    SELECT *, coalesce(tp::DOUBLE / nullif(predicted, 0), 0) AS precision, coalesce(tp::DOUBLE / nullif(support, 0), 0) AS recall,
           coalesce(2.0 * tp / nullif(support + predicted, 0), 0) AS f1
    FROM pc
)"""

MACRO_METRICS_SQL = "WITH" + _PER_CLASS + """
SELECT (SELECT count(*) FROM pairs WHERE use_case = 'multiclass') AS n,
       (SELECT avg(CASE WHEN label = prediction THEN 1.0 ELSE 0 END) FROM pairs WHERE use_case = 'multiclass') AS accuracy,
       avg(precision) AS macro_precision, avg(recall) AS macro_recall, avg(f1) AS macro_f1
FROM scores WHERE use_case = 'multiclass'
"""

WEIGHTED_F1_SQL = "WITH" + _PER_CLASS + """
SELECT use_case, sum(support) AS n, sum(f1 * support) / sum(support) AS weighted_f1 FROM scores GROUP BY use_case
"""

CLASSIFICATION_REPORT_SQL = "WITH" + _PER_CLASS + """
SELECT use_case, cls::VARCHAR AS row_name, precision, recall, f1, support FROM scores
UNION ALL
SELECT use_case, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM scores GROUP BY use_case
UNION ALL
SELECT use_case, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support) FROM scores GROUP BY use_case
UNION ALL
SELECT use_case, 'accuracy', avg(CASE WHEN label = prediction THEN 1.0 ELSE 0 END), avg(CASE WHEN label = prediction THEN 1.0 ELSE 0 END),
       avg(CASE WHEN label = prediction THEN 1.0 ELSE 0 END), count(*) FROM pairs GROUP BY use_case
"""

CONFUSION_MATRIX_SQL = "WITH" + _LABELS + """,
base AS (
    SELECT 'intrusion' AS use_case, range AS cls FROM range(2) UNION ALL SELECT 'malware', range FROM range(2)
    UNION ALL SELECT 'phishing', range FROM range(2) UNION ALL SELECT 'multiclass', range FROM range(10)
),
active AS (SELECT DISTINCT use_case FROM pairs),
classes AS (
    SELECT b.use_case, b.cls FROM base b JOIN active a USING (use_case)
    UNION SELECT use_case, label FROM pairs UNION SELECT use_case, prediction FROM pairs
)
SELECT a.use_case, a.cls::INT AS label, b.cls::INT AS prediction,
       (SELECT count(*) FROM pairs p WHERE p.use_case = a.use_case AND p.label = a.cls AND p.prediction = b.cls) AS n
FROM classes a JOIN classes b ON a.use_case = b.use_case
"""

_LATEST_ANY = """
v AS (
    SELECT use_case, uid, arg_max(lower(trim(verdict)), (reviewed_at, verdict_id)) AS verdict FROM verdicts GROUP BY use_case, uid
)"""

ONLINE_ACCURACY_SQL = "WITH" + _LATEST_ANY + """
SELECT p.use_case, p.model_name, p.model_version, count(*) AS judged, count(*) FILTER (WHERE v.verdict = 'correct') AS correct,
       count(*) FILTER (WHERE v.verdict = 'correct')::DOUBLE / count(*) AS accuracy
FROM predictions p JOIN v ON p.use_case = v.use_case AND p.uid = v.uid
WHERE p.model_name IS NOT NULL AND v.verdict IN ('correct', 'incorrect')
GROUP BY p.use_case, p.model_name, p.model_version
"""

REVIEW_TALLY_SQL = """
SELECT use_case, count(*) AS total,
       count(*) FILTER (WHERE lower(trim(verdict)) = 'correct') AS correct,
       count(*) FILTER (WHERE lower(trim(verdict)) = 'incorrect') AS incorrect,
       count(*) FILTER (WHERE verdict IS NULL OR lower(trim(verdict)) NOT IN ('correct', 'incorrect')) AS other
FROM verdicts GROUP BY use_case
"""

FEEDBACK_COUNTS_SQL = "WITH" + _LABELS + """,
c AS (SELECT use_case, count(*) AS reviewed, count(*) FILTER (WHERE label <> prediction) AS wrong FROM pairs WHERE use_case <> 'image' GROUP BY use_case)
SELECT s.use_case, coalesce(c.reviewed, 0) AS reviewed, coalesce(c.wrong, 0) AS wrong
FROM (SELECT DISTINCT use_case FROM feature_rows WHERE use_case <> 'image') s LEFT JOIN c USING (use_case)
"""

RETRAIN_ON_COUNT_SQL = """
WITH cases AS (SELECT unnest(['intrusion', 'malware', 'phishing', 'multiclass']) AS use_case),
p AS (SELECT use_case, count(*) AS predictions FROM predictions GROUP BY use_case),
r AS (SELECT DISTINCT use_case FROM model_registry)
SELECT c.use_case, coalesce(p.predictions, 0) AS predictions, r.use_case IS NOT NULL AS has_version,
       (coalesce(p.predictions, 0) > 0 AND coalesce(p.predictions, 0) % 5 = 0) OR r.use_case IS NULL AS triggered
FROM cases c LEFT JOIN p USING (use_case) LEFT JOIN r ON r.use_case = c.use_case
"""

RETRAIN_ON_FEEDBACK_SQL = "WITH" + _LABELS + """,
cases AS (SELECT unnest(['intrusion', 'malware', 'phishing', 'multiclass']) AS use_case),
c AS (SELECT use_case, count(*) AS reviewed, count(*) FILTER (WHERE label <> prediction) AS wrong FROM pairs GROUP BY use_case),
r AS (SELECT DISTINCT use_case FROM model_registry),
t AS (
    SELECT k.use_case, coalesce(c.reviewed, 0) AS reviewed, coalesce(c.wrong, 0) AS wrong, r.use_case IS NOT NULL AS has_version
    FROM cases k LEFT JOIN c USING (use_case) LEFT JOIN r ON r.use_case = k.use_case
)
SELECT *, reviewed >= 10 OR wrong > 2 OR NOT has_version AS triggered,
       CASE WHEN reviewed >= 10 THEN 'reviewed' WHEN wrong > 2 THEN 'wrong' WHEN NOT has_version THEN 'no_version' END AS reason,
       reviewed >= 10 OR wrong > 2 AS purge
FROM t
"""

RETRACT_REVIEWER_SQL = """
WITH who AS (SELECT reviewer FROM verdicts WHERE reviewer IS NOT NULL GROUP BY reviewer ORDER BY count(*) DESC, reviewer LIMIT 1),
decisive AS (SELECT *, lower(trim(verdict)) AS said FROM verdicts WHERE lower(trim(verdict)) IN ('correct', 'incorrect') AND use_case <> 'image'),
sets AS (
    SELECT 'old' AS part, * FROM decisive
    UNION ALL SELECT 'new', * FROM decisive WHERE reviewer IS DISTINCT FROM (SELECT reviewer FROM who)
),
v AS (
    SELECT part, use_case, uid, said, corrected_label FROM sets
    QUALIFY row_number() OVER (PARTITION BY part, use_case, uid ORDER BY reviewed_at DESC, verdict_id DESC) = 1
),
latest AS (
    SELECT use_case, uid, arg_max(outcome, (scored_at, coalesce(model_version, -9223372036854775808), outcome)) AS prediction
    FROM predictions GROUP BY use_case, uid
),
labels AS (
    SELECT v.part, v.use_case, v.uid,
           CASE WHEN v.said = 'correct' THEN l.prediction WHEN v.use_case = 'multiclass' THEN v.corrected_label ELSE 1 - l.prediction END AS label
    FROM v JOIN latest l USING (use_case, uid)
),
both_labels AS (
    SELECT s.use_case, s.uid, coalesce(o.label, s.none) AS old_label, coalesce(n.label, s.none) AS new_label
    FROM (SELECT DISTINCT use_case, uid, CASE WHEN use_case <> 'multiclass' THEN 2 END AS none FROM feature_rows) s
    LEFT JOIN labels o ON o.part = 'old' AND o.use_case = s.use_case AND o.uid = s.uid
    LEFT JOIN labels n ON n.part = 'new' AND n.use_case = s.use_case AND n.uid = s.uid
)
SELECT b.*, coalesce((SELECT list_sort(list(DISTINCT r.version)) FROM version_rows r
                      WHERE r.split = 'train' AND r.use_case = b.use_case AND r.uid = b.uid), []) AS versions
FROM both_labels b WHERE old_label IS DISTINCT FROM new_label
"""

PURGE_CONSUMED_SQL = "WITH" + _LABELS + """
SELECT p.uid, p.use_case, p.outcome, p.model_name, p.model_version, p.scored_at FROM predictions p
WHERE NOT EXISTS (SELECT 1 FROM lab l WHERE l.use_case = p.use_case AND l.uid = p.uid)
"""

REVIEW_QUEUE_SQL = """
WITH cand AS (
    SELECT DISTINCT s.use_case, s.uid FROM feature_rows s
    WHERE (s.use_case = 'multiclass' AND s.outcome IS NULL) OR (s.use_case <> 'multiclass' AND s.outcome = 2)
),
latest AS (
    SELECT use_case, uid, arg_max(outcome, (scored_at, coalesce(model_version, -9223372036854775808), outcome)) AS prediction
    FROM predictions GROUP BY use_case, uid
),
decided AS (SELECT DISTINCT use_case, uid FROM verdicts WHERE lower(trim(verdict)) IN ('correct', 'incorrect')),
q AS (
    SELECT c.use_case, c.uid, l.prediction FROM cand c JOIN latest l USING (use_case, uid)
    WHERE NOT EXISTS (SELECT 1 FROM decided d WHERE d.use_case = c.use_case AND d.uid = c.uid)
)
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY use_case ORDER BY uid)::INT AS rank FROM q) WHERE rank <= 50
"""

APPLY_REVIEWS_SQL = """
WITH v AS (
    SELECT use_case, uid, arg_max(lower(trim(verdict)), (reviewed_at, verdict_id)) AS verdict,
           arg_max(corrected_label, (reviewed_at, verdict_id)) AS corrected_label
    FROM verdicts WHERE lower(trim(verdict)) IN ('correct', 'incorrect') AND use_case <> 'image' GROUP BY use_case, uid
),
latest AS (
    SELECT use_case, uid, arg_max(outcome, (scored_at, coalesce(model_version, -9223372036854775808), outcome)) AS prediction
    FROM predictions GROUP BY use_case, uid
),
r AS (
    SELECT DISTINCT s.use_case, s.uid, s.outcome AS old_outcome,
           CASE WHEN v.verdict = 'correct' THEN l.prediction WHEN s.use_case = 'multiclass' THEN v.corrected_label ELSE 1 - l.prediction END AS new_outcome
    FROM feature_rows s JOIN v USING (use_case, uid) JOIN latest l USING (use_case, uid)
)
SELECT * FROM r WHERE new_outcome IS NOT NULL
"""

TABLE_COUNTS_SQL = """
WITH p AS (SELECT use_case, count(*) AS predictions FROM predictions GROUP BY use_case),
s AS (
    SELECT use_case,
           count(*) FILTER (WHERE (use_case = 'multiclass' AND outcome IS NOT NULL) OR (use_case <> 'multiclass' AND outcome IN (0, 1))) AS labelled,
           count(*) FILTER (WHERE NOT ((use_case = 'multiclass' AND outcome IS NOT NULL) OR (use_case <> 'multiclass' AND coalesce(outcome IN (0, 1), false)))) AS unlabelled
    FROM feature_rows GROUP BY use_case
),
r AS (SELECT use_case, count(DISTINCT version) AS versions FROM model_registry GROUP BY use_case),
u AS (SELECT use_case FROM p UNION SELECT use_case FROM s UNION SELECT use_case FROM r)
SELECT u.use_case, coalesce(predictions, 0) AS predictions, coalesce(labelled, 0) AS labelled, coalesce(unlabelled, 0) AS unlabelled,
       coalesce(versions, 0) AS versions
FROM u LEFT JOIN p USING (use_case) LEFT JOIN s USING (use_case) LEFT JOIN r USING (use_case)
"""

REGISTER_MODELS_SQL = """
SELECT use_case, name, version,
       arg_min(uri, (created_at, uri, coalesce(accuracy, -1e308))) AS uri,
       arg_min(accuracy, (created_at, uri, coalesce(accuracy, -1e308))) AS accuracy,
       arg_min(f1, (created_at, uri, coalesce(accuracy, -1e308))) AS f1,
       arg_min(precision, (created_at, uri, coalesce(accuracy, -1e308))) AS precision,
       arg_min(recall, (created_at, uri, coalesce(accuracy, -1e308))) AS recall,
       arg_min(map50, (created_at, uri, coalesce(accuracy, -1e308))) AS map50,
       arg_min(train_time, (created_at, uri, coalesce(accuracy, -1e308))) AS train_time,
       arg_min(test_time, (created_at, uri, coalesce(accuracy, -1e308))) AS test_time,
       min(created_at) AS created_at
FROM model_registry GROUP BY use_case, name, version
"""

ACTIVE_MODEL_SQL = """
SELECT use_case, name, version, uri FROM (
    SELECT *, row_number() OVER (PARTITION BY use_case ORDER BY created_at DESC, name ASC, version DESC) AS rk
    FROM model_registry WHERE in_use
) WHERE rk = 1
"""

NEXT_VERSION_SQL = """
WITH cases AS (SELECT unnest(['intrusion', 'malware', 'phishing', 'multiclass', 'image']) AS use_case)
SELECT c.use_case, coalesce(max(r.version), 0) + 1 AS next_version, count(r.version) > 0 AS has_version
FROM cases c LEFT JOIN model_registry r USING (use_case) GROUP BY c.use_case
"""

_RESOLVED = """
res AS (
    SELECT use_case, name, version,
           arg_min(accuracy, (created_at, uri, coalesce(accuracy, -1e308))) AS accuracy,
           arg_min(map50, (created_at, uri, coalesce(accuracy, -1e308))) AS map50,
           min(created_at) AS created_at
    FROM model_registry GROUP BY use_case, name, version
),
newest AS (SELECT use_case, arg_max(version, (created_at, version)) AS v FROM res GROUP BY use_case),
best AS (
    SELECT use_case, name, version, metric FROM (
        SELECT r.use_case, r.name, r.version, r.accuracy AS metric,
               row_number() OVER (PARTITION BY r.use_case ORDER BY r.accuracy DESC NULLS LAST, r.name) AS rk
        FROM res r JOIN newest n ON r.use_case = n.use_case AND r.version = n.v WHERE r.use_case <> 'image'
    ) WHERE rk = 1
    UNION ALL
    SELECT use_case, name, version, metric FROM (
        SELECT use_case, name, version, map50 AS metric,
               row_number() OVER (PARTITION BY use_case ORDER BY map50 DESC NULLS LAST, version DESC, name) AS rk
        FROM res WHERE use_case = 'image'
    ) WHERE rk = 1
)"""

BEST_MODEL_SQL = "WITH" + _RESOLVED + "\nSELECT * FROM best\n"

PROMOTE_MODEL_SQL = "WITH" + _RESOLVED + """,
gates AS (SELECT * FROM (VALUES ('phishing', 0.85), ('multiclass', 0.85), ('image', 0.15), ('intrusion', NULL), ('malware', NULL)) g(use_case, gate)),
cur AS (
    SELECT use_case, name, version FROM (
        SELECT *, row_number() OVER (PARTITION BY use_case ORDER BY created_at DESC, name) AS rk FROM model_registry WHERE in_use
    ) WHERE rk = 1
),
cases AS (SELECT DISTINCT use_case FROM model_registry)
SELECT c.use_case,
       CASE WHEN b.name IS NOT NULL AND (g.gate IS NULL OR b.metric >= g.gate) THEN b.name ELSE cur.name END AS name,
       CASE WHEN b.name IS NOT NULL AND (g.gate IS NULL OR b.metric >= g.gate) THEN b.version ELSE cur.version END AS version,
       coalesce(b.name IS NOT NULL AND (g.gate IS NULL OR b.metric >= g.gate), false) AS promoted
FROM cases c LEFT JOIN gates g USING (use_case) LEFT JOIN best b USING (use_case) LEFT JOIN cur USING (use_case)
"""

REVIEWER_AGREEMENT_SQL = """
WITH own AS (
    SELECT use_case, uid, reviewer, lower(trim(verdict)) AS verdict FROM verdicts
    WHERE lower(trim(verdict)) IN ('correct', 'incorrect')
    QUALIFY row_number() OVER (PARTITION BY use_case, uid, reviewer ORDER BY reviewed_at DESC, verdict_id DESC) = 1
),
judged AS (
    SELECT a.reviewer, a.verdict, count(b.reviewer) AS others, count(b.reviewer) FILTER (WHERE b.verdict <> a.verdict) AS against
    FROM own a LEFT JOIN own b ON a.use_case = b.use_case AND a.uid = b.uid AND a.reviewer <> b.reviewer
    GROUP BY a.use_case, a.uid, a.reviewer, a.verdict
)
SELECT reviewer, count(*) AS judged, count(*) FILTER (WHERE verdict = 'incorrect') AS rejected,
       count(*) FILTER (WHERE others > 0) AS shared, count(*) FILTER (WHERE others > 0 AND against = 0) AS agreed,
       count(*) FILTER (WHERE others > 0 AND against = 0) / nullif(count(*) FILTER (WHERE others > 0), 0) AS agreement
FROM judged GROUP BY reviewer
"""
