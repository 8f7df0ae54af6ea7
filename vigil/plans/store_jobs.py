"""Feature-store jobs: bulk loads, constraint reports, labelled rows, unpacking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.columns import binarize_label, map_label
from vigil.functions.json_features import infer_schema, unpack_features
from vigil.operators.store import STORE_COLUMNS, check_constraints, labelled_rows, load_feature_store
from vigil.plans.state import RunState
from vigil.plans.usecases import ATTACK_CLASSES
from vigil.session import new_run_dir
from vigil.sources.tables import read_table

# Status text of the phishing source mapped to its binary label.
PHISHING_STATUS = {"legitimate": 0, "phishing": 1}
# The two files of the multiclass flow source, in load order.
FLOW_FILE_ORDER = ("training", "testing")


def intrusion_rows(spark: SparkSession, root: str, uid_start: int = 1) -> DataFrame:
    df = read_table(spark, root, "connections")
    features = [c for c in df.columns if c != "outcome"]
    return load_feature_store(df, "intrusion", binarize_label("outcome", "normal."), features, uid_start)


def multiclass_rows(spark: SparkSession, root: str, uid_start: int = 1) -> DataFrame:
    """Training-file rows get the first uids, testing-file rows continue after them."""
    df = read_table(spark, root, "flows")
    features = [c for c in df.columns if c not in ("source_file", "attack_cat")]
    file_rank = F.when(F.lower("source_file").contains(FLOW_FILE_ORDER[0]), 0).otherwise(1)
    codes = {name: i for i, name in enumerate(ATTACK_CLASSES)}
    return load_feature_store(df, "multiclass", map_label("attack_cat", codes), features, uid_start, order=[file_rank.alias("_file")])


def malware_rows(spark: SparkSession, root: str, uid_start: int = 1) -> DataFrame:
    df = read_table(spark, root, "binaries")
    features = [c for c in df.columns if c != "legitimate"]
    return load_feature_store(df, "malware", F.col("legitimate").cast("int"), features, uid_start)


def phishing_rows(spark: SparkSession, root: str, uid_start: int = 1) -> DataFrame:
    df = read_table(spark, root, "webpages")
    features = [c for c in df.columns if c != "status"]
    return load_feature_store(df, "phishing", map_label("status", PHISHING_STATUS), features, uid_start)


LOADERS = {"intrusion": intrusion_rows, "multiclass": multiclass_rows, "malware": malware_rows, "phishing": phishing_rows}
STORE_SCHEMA = "uid string, features string, outcome int, timestamp timestamp_ntz, use_case string"


def _append_delivery(spark: SparkSession, root: str, use_case: str, state: RunState, delivery: str, base: DataFrame | None = None) -> DataFrame:
    """Append a use case's raw table to the store in ``state``, once per ``delivery``; returns the rows of that delivery.

    Uids continue after the highest decimal one in ``base`` and the store.
    """
    step = f"load {delivery} {use_case}"
    done = state.results().get(step)
    if done is None:
        stored = state.read("store", STORE_SCHEMA).drop("run")
        stored = (stored if base is None else base.unionByName(stored)).where(F.col("use_case") == use_case)
        number = F.when(F.col("uid").rlike("^[0-9]+$"), F.expr("try_cast(uid AS decimal(38, 0))"))
        state.append("store", LOADERS[use_case](spark, root, int(stored.agg(F.max(number)).first()[0] or 0) + 1))
        done = {"run": state.run}
        state.finish(step, done)
    return state.read("store", STORE_SCHEMA).where(F.col("run") == done["run"]).drop("run")


def _load(spark: SparkSession, root: str, use_case: str, state_dir: str | None, delivery: str) -> DataFrame:
    return _append_delivery(spark, root, use_case, RunState(spark, state_dir or new_run_dir(spark, "store-load")), delivery)


def load_intrusion_store(spark: SparkSession, root: str, state_dir: str | None = None, delivery: str = "first") -> DataFrame:
    """Append the raw connections to the feature store in ``state_dir``, numbered on from the rows it holds.

    Returns the appended rows.  A ``delivery`` that the store already holds is not loaded again.
    """
    return _load(spark, root, "intrusion", state_dir, delivery)


def load_multiclass_store(spark: SparkSession, root: str, state_dir: str | None = None, delivery: str = "first") -> DataFrame:
    """Append the raw flows, as ``load_intrusion_store`` does with connections."""
    return _load(spark, root, "multiclass", state_dir, delivery)


def load_malware_store(spark: SparkSession, root: str, state_dir: str | None = None, delivery: str = "first") -> DataFrame:
    """Append the raw binaries, as ``load_intrusion_store`` does with connections."""
    return _load(spark, root, "malware", state_dir, delivery)


def load_phishing_store(spark: SparkSession, root: str, state_dir: str | None = None, delivery: str = "first") -> DataFrame:
    """Append the raw web pages, as ``load_intrusion_store`` does with connections."""
    return _load(spark, root, "phishing", state_dir, delivery)


def incremental_store_load(spark: SparkSession, root: str, state_dir: str | None = None, delivery: str = "first") -> DataFrame:
    """Append the delivered raw tables to the feature store; returns the whole store.

    Uids continue after each use case's highest decimal one.  ``state_dir`` keeps the appended rows; a
    use case's file of a ``delivery`` that it already holds is not loaded again.
    """
    state = RunState(spark, state_dir or new_run_dir(spark, "store-load"))
    base = read_table(spark, root, "feature_rows").select(*STORE_COLUMNS)
    for use_case in LOADERS:
        _append_delivery(spark, root, use_case, state, delivery, base)
    return base.unionByName(state.read("store", STORE_SCHEMA).drop("run"))


def check_constraints_job(spark: SparkSession, root: str) -> DataFrame:
    return check_constraints(read_table(spark, root, "feature_rows"), read_table(spark, root, "predictions"))


def labelled_training_rows(spark: SparkSession, root: str, use_case: str = "intrusion") -> DataFrame:
    return labelled_rows(read_table(spark, root, "feature_rows"), use_case)


def unpack_store_features(spark: SparkSession, root: str, use_case: str = "intrusion") -> DataFrame:
    rows = read_table(spark, root, "feature_rows").where(F.col("use_case") == use_case)
    return unpack_features(rows, infer_schema(rows), keep=("uid", "outcome"))


# Reference SQL (DuckDB) for the test suite's oracle comparisons.

CHECK_CONSTRAINTS_SQL = """
SELECT 'feature_rows' AS table_name, 'duplicate_key' AS rule, use_case, uid, count(*) AS n FROM feature_rows GROUP BY use_case, uid HAVING count(*) > 1
UNION ALL
SELECT 'predictions', 'duplicate_key', use_case, uid, count(*) FROM predictions GROUP BY use_case, uid HAVING count(*) > 1
UNION ALL
SELECT 'feature_rows', 'label_domain', use_case, uid, count(*) FROM feature_rows
WHERE CASE WHEN use_case = 'multiclass' THEN outcome IS NOT NULL AND outcome NOT BETWEEN 0 AND 9 ELSE outcome IS NULL OR outcome NOT IN (0, 1, 2) END
GROUP BY use_case, uid
UNION ALL
SELECT 'predictions', 'missing_store_row', p.use_case, p.uid, count(*) FROM predictions p
WHERE p.use_case <> 'image' AND NOT EXISTS (SELECT 1 FROM feature_rows s WHERE s.use_case = p.use_case AND s.uid = p.uid)
GROUP BY p.use_case, p.uid
UNION ALL
SELECT 'predictions', 'prediction_domain', use_case, uid, count(*) FROM predictions
WHERE CASE WHEN use_case = 'multiclass' THEN outcome NOT BETWEEN 0 AND 9 ELSE outcome NOT IN (0, 1) END
GROUP BY use_case, uid
"""
