"""The retraining loop as Spark jobs: prepare a version, snapshot it, train and
register candidates, promote the best, and purge consumed feedback.

State lives in append-only Parquet folders under one root, each split by run (``RunState``):

    labels, snapshots, datasets, registry, promotions, purged
    files/<run>/    saved preprocessing and models
    runs            finished runs

The base tables (feature store, registry, predictions) are only read; views add the
rows above to them.  A root given again continues where the last finished run ended.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from vigil.functions.columns import unit_hash
from vigil.operators import models as md
from vigil.operators import metrics as mt
from vigil.operators.neighbours import approx_neighbours, vote
from vigil.operators.feedback import KEY, labelled_store_keys, upsert_labels
from vigil.operators.registry import next_versions, promote, register_candidates
from vigil.operators.transform import FeatureState, fit_state, model_input
from vigil.plans.state import RunState
from vigil.plans.usecases import USE_CASES
from vigil.session import side_by_side

PRESETS = {"intrusion": "intrusion", "multiclass": "multiclass", "malware": "malware", "phishing": "phishing"}
REGISTRY_SCHEMA = (
    "use_case string, name string, version bigint, uri string, in_use boolean, accuracy double, f1 double, "
    "precision double, recall double, map50_95 double, map50 double, map75 double, train_time double, "
    "test_time double, created_at timestamp_ntz"
)
PROMOTIONS_SCHEMA = "use_case string, name string, version bigint, promoted boolean, promoted_at timestamp_ntz"
LABELS_SCHEMA = "use_case string, uid string, old_outcome int, new_outcome int"
SNAPSHOT_SCHEMA = "uid string, label int, features array<double>, use_case string, version bigint, split string"


def split_column(seed: int, test_fraction: float, key: str = "uid"):
    """'test' for about test_fraction of keys, chosen by seed and key only."""
    return F.when(unit_hash(seed, key) < test_fraction, "test").otherwise("train")


def labelled_store_rows(store: DataFrame, use_case: str) -> DataFrame:
    """Labelled rows of one use case, one per uid (copies of a key are identical)."""
    uc = USE_CASES[use_case]
    rows = store.where((F.col("use_case") == use_case) & uc.is_labelled("outcome"))
    return rows.dropDuplicates(["uid"]).select("uid", F.col("outcome").cast("int").alias("outcome"), "features")


def prepared_frame(state: FeatureState, rows: DataFrame, seed: int, test_fraction: float) -> DataFrame:
    """(uid, label, features array, split) of labelled rows under a fitted state."""
    out = state.transform(rows, keep=("uid", "outcome")).withColumnRenamed("outcome", "label")
    return out.withColumn("split", split_column(seed, test_fraction))


class Lifecycle:
    """One use case's loop over the base tables and the state under ``root``."""

    def __init__(self, spark: SparkSession, root: str, store: DataFrame, registry: DataFrame):
        self.spark, self.base_store, self.base_registry = spark, store, registry
        self.state = RunState(spark, root)

    # -- paths -------------------------------------------------------------
    def state_path(self, use_case: str, version: int) -> str:
        return f"{self.state.root}/files/{self.state.run}/states/{use_case}/version{version}"

    def model_uri(self, use_case: str, version: int, name: str) -> str:
        return f"{self.state.root}/files/{self.state.run}/models/{use_case}/version{version}/{name}-version{version}-model"

    # -- views ---------------------------------------------------------------
    @property
    def store(self) -> DataFrame:
        """The feature store with the labels that reviews gave; the latest run's label counts."""
        labels = self.state.read("labels", LABELS_SCHEMA)
        return upsert_labels(self.base_store, labels.groupBy("use_case", "uid").agg(F.max_by("new_outcome", "run").alias("new_outcome")))

    def unconsumed(self, predictions: DataFrame) -> DataFrame:
        """The predictions that no finished run purged."""
        gone = self.state.read("purged", predictions.schema).select(
            *[F.col(c).alias(f"_{c}") for c in predictions.columns]).distinct()
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in predictions.columns]
        return predictions.join(gone, same, "left_anti")

    def registry_view(self) -> DataFrame:
        """Base registry plus registered candidates, with in_use derived from the promotion log."""
        added = self.state.read("registry", REGISTRY_SCHEMA).drop("run")
        reg = self.base_registry.select(added.columns).unionByName(added)
        promos = self.state.read("promotions", PROMOTIONS_SCHEMA).where("name IS NOT NULL")
        latest = promos.groupBy("use_case").agg(F.max_by(F.struct("name", "version"), "run").alias("_p"))
        latest = latest.select("use_case", F.col("_p.name").alias("_pn"), F.col("_p.version").alias("_pv"))
        joined = reg.join(latest, "use_case", "left")
        in_use = F.when(F.col("_pn").isNull(), F.col("in_use")).otherwise((F.col("name") == F.col("_pn")) & (F.col("version") == F.col("_pv")))
        return joined.withColumn("in_use", in_use).drop("_pn", "_pv")

    def trusted(self, verdicts: DataFrame) -> DataFrame:
        """The verdicts of reviewers who were not retracted."""
        return verdicts.join(self.state.read("retracted", "reviewer string").select("reviewer").distinct(), "reviewer", "left_anti")

    def purge(self, predictions: DataFrame) -> int:
        """Record the predictions whose record has a label as consumed; returns how many rows they are."""
        used = predictions.join(labelled_store_keys(self.store).select(*KEY), KEY, "left_semi").select(predictions.columns)
        count = used.count()
        self.state.append("purged", used)
        return count

    def next_version(self, use_case: str) -> int:
        row = next_versions(self.spark, self.registry_view(), [use_case]).first()
        return int(row["next_version"])

    # -- prepare ---------------------------------------------------------------
    def prepare_version(self, use_case: str, seed: int = 42, test_fraction: float = 0.2,
                        experiment: bool = False) -> tuple[FeatureState, int]:
        """Fit the preset on the labelled rows, write the state, the snapshot and a dataset version row."""
        rows = labelled_store_rows(self.store, use_case)
        state = fit_state(rows, use_case, PRESETS[use_case])
        version = 0 if experiment else self.next_version(use_case)
        state.save(self.spark, self.state_path(use_case, version))
        snap = prepared_frame(state, rows, seed, test_fraction).select(
            "uid", "label", "features", F.lit(use_case).alias("use_case"), F.lit(version).cast("bigint").alias("version"), "split")
        self.state.append("snapshots", snap, by=("use_case", "version", "split"))
        if not experiment:
            types = F.create_map(*[x for k, t in state.schema for x in (F.lit(k), F.lit(t))])
            self.state.append("datasets", self.spark.range(1).select(
                F.lit(use_case).alias("use_case"), F.lit(version).cast("bigint").alias("version"),
                F.localtimestamp().alias("date"), F.lit(len(state.kept)).alias("features"), types.alias("types"),
                F.lit(self.state_path(use_case, version)).alias("state_uri")))
        return state, version

    def read_snapshot(self, use_case: str, version: int) -> DataFrame:
        """The prepared rows of one version; partition pruning reads only its folders."""
        snap = self.state.read("snapshots", SNAPSHOT_SCHEMA)
        return snap.where((F.col("use_case") == use_case) & (F.col("version") == version)).drop("run")

    # -- train -------------------------------------------------------------------
    def train_candidates(self, use_case: str, state: FeatureState, data: DataFrame, version: int,
                         names: tuple[str, ...] | None = None, save: bool = True) -> DataFrame:
        """Fit all candidates side by side on the cached training split and score the test split."""
        uc = USE_CASES[use_case]
        names = names or uc.candidates
        data = md.with_label(model_input(data))
        train, test, n_train = md.split_for_training(data)
        ctx = md.FitContext(n_train=n_train, dim=len(state.kept), num_classes=max(uc.classes) + 1,
                            feature_variance=md.feature_variance(train))

        def candidate(name: str) -> tuple:
            uri = self.model_uri(use_case, version, name)
            if name == "knn":
                t0 = time.perf_counter()
                kept = train.select("uid", "label", F.transform("features", lambda v: F.coalesce(v, F.lit(0.0))).alias("features"))
                if save:
                    kept.write.parquet(uri)
                    state.save(self.spark, f"{uri}-state")
                    kept = self.spark.read.parquet(uri)
                train_time = max(time.perf_counter() - t0, 1e-6)
                t1 = time.perf_counter()
                q = test.select("uid", "label", F.transform("features", lambda v: F.coalesce(v, F.lit(0.0))).alias("features"))
                pred = vote(approx_neighbours(q, kept), q).select("uid", "label", "prediction")
            else:
                model, classes, train_time = md.fit_candidate(name, ctx, train)
                if save:
                    md.save_candidate(self.spark, model, classes, uri)
                    state.save(self.spark, f"{uri}-state")
                    model, classes = md.load_candidate(self.spark, uri, classes is not None)
                t1 = time.perf_counter()
                pred = md.predict_with(model, classes, test, keep=("uid", "label"))
            metrics = self._metrics(uc, pred)
            return name, version, uri, *metrics, train_time, max(time.perf_counter() - t1, 1e-6)

        rows = side_by_side(self.spark, candidate, names)
        train.unpersist()
        test.unpersist()
        return self.spark.createDataFrame(
            rows, "name string, version bigint, uri string, accuracy double, precision double, recall double, f1 double, train_time double, test_time double")

    @staticmethod
    def _metrics(uc, pred: DataFrame) -> tuple[float, float, float, float]:
        if uc.binary:
            m = mt.binary_metrics(pred.withColumn("_g", F.lit(1)), ["_g"]).first()
            return (m["accuracy"], m["precision"], m["recall"], m["f1"]) if m else (0.0, 0.0, 0.0, 0.0)
        m = mt.macro_metrics(pred).first()
        return (m["accuracy"], m["macro_precision"], m["macro_recall"], m["macro_f1"]) if m else (0.0, 0.0, 0.0, 0.0)

    # -- register and promote ---------------------------------------------------
    def register(self, use_case: str, candidates: DataFrame) -> DataFrame:
        """Append candidates not yet registered under (use_case, name, version), not in use."""
        rows = candidates.select(
            F.lit(use_case).alias("use_case"), "name", F.col("version").cast("bigint"), "uri", F.lit(False).alias("in_use"),
            "accuracy", "f1", "precision", "recall", F.lit(None).cast("double").alias("map50_95"),
            F.lit(None).cast("double").alias("map50"), F.lit(None).cast("double").alias("map75"),
            "train_time", "test_time", F.localtimestamp().alias("created_at"))
        # The anti join reads the registry folder it appends to, so the new rows
        # are materialised first; a rerun finds them registered and adds nothing.
        new = register_candidates(self.registry_view(), rows).collect()
        if new:
            self.state.append("registry", self.spark.createDataFrame(new, REGISTRY_SCHEMA))
        return rows

    def promote(self, use_case: str) -> tuple[str | None, int | None, bool]:
        """Promote the best candidate of the use case if it passes the gate; log the decision either way."""
        dec = promote(self.registry_view().where(F.col("use_case") == use_case)).first()
        if dec is None:
            return None, None, False
        self.log_promotions([dec])
        return dec["name"], dec["version"], bool(dec["promoted"])

    def log_promotions(self, decisions: list[Row]) -> None:
        """Append decisions (use_case, name, version, promoted): the model named is the one in use from now on."""
        rows = self.spark.createDataFrame(decisions, "use_case string, name string, version bigint, promoted boolean")
        self.state.append("promotions", rows.withColumn("promoted_at", F.localtimestamp()))
