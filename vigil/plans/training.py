"""Preparation, training, scoring and evaluation jobs on the feature store."""

from __future__ import annotations

import math
import time

from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.columns import unit_hash
from vigil.operators import metrics as mt
from vigil.operators import models as md
from vigil.operators.neighbours import approx_neighbours, exact_neighbours, vote
from vigil.operators.store import assign_sequential_uid
from vigil.operators.transform import FeatureState, fit_state, model_input
from vigil.plans.lifecycle import PRESETS, Lifecycle, labelled_store_rows, prepared_frame, split_column
from vigil.plans.usecases import USE_CASES
from vigil.session import new_run_dir
from vigil.sources.tables import read_table
from vigil.streaming.messages import first_valid_messages

SEED = 42


def loop_of(spark: SparkSession, root: str, label: str, state_dir: str | None = None) -> Lifecycle:
    """The retraining loop over the tables in ``root``: continued from ``state_dir``, or else in a new folder."""
    return Lifecycle(spark, state_dir or new_run_dir(spark, label), read_table(spark, root, "feature_rows"), read_table(spark, root, "model_registry"))


def fitted(spark: SparkSession, root: str, use_case: str) -> tuple[FeatureState, DataFrame]:
    rows = labelled_store_rows(read_table(spark, root, "feature_rows"), use_case)
    return fit_state(rows, use_case, PRESETS[use_case]), rows


# ----------------------------------------------------------------- prepare ---

def _prepare(spark, root, use_case, columns):
    life = loop_of(spark, root, f"prepare-{use_case}")
    state, _ = life.prepare_version(use_case)
    frame = state.to_frame(spark)
    if "rows_kept" in columns:
        frame = frame.withColumn("rows_kept", F.lit(state.rows_kept).cast("bigint"))
    return frame.select(*columns)


def prepare_intrusion_version(spark: SparkSession, root: str) -> DataFrame:
    return _prepare(spark, root, "intrusion", ["column", "position", "action", "mean", "sd", "categories", "r", "reason"])


def prepare_multiclass_version(spark: SparkSession, root: str) -> DataFrame:
    return _prepare(spark, root, "multiclass", ["column", "position", "action", "mean", "sd", "categories", "r", "reason"])


def prepare_malware_version(spark: SparkSession, root: str) -> DataFrame:
    return _prepare(spark, root, "malware", ["column", "position", "action", "mean", "sd", "partner", "reason", "rows_kept"])


def prepare_phishing_version(spark: SparkSession, root: str) -> DataFrame:
    return _prepare(spark, root, "phishing", ["column", "position", "action", "mean", "sd", "r", "reason"])


def train_test_split(spark: SparkSession, root: str, use_case: str = "intrusion", test_fraction: float = 0.2, seed: int = SEED) -> DataFrame:
    rows = labelled_store_rows(read_table(spark, root, "feature_rows"), use_case)
    return rows.select("uid", "outcome", split_column(seed, test_fraction).alias("split"))


def apply_transform_state(spark: SparkSession, root: str) -> DataFrame:
    state, _ = fitted(spark, root, "intrusion")
    msgs = first_valid_messages(read_table(spark, root, "raw_messages").where(F.col("topic") == "intrusion-raw"))
    return state.transform(msgs, keep=("uid",), c="value")


# ------------------------------------------------------------------ models ---

def _split_data(spark, root, use_case, test_fraction=0.3, seed=SEED):
    state, rows = fitted(spark, root, use_case)
    return state, md.with_label(model_input(prepared_frame(state, rows, seed, test_fraction)))


def _train_and_predict(spark, root, use_case, name, keep_probability=False):
    state, data = _split_data(spark, root, use_case)
    train, test, n_train = md.split_for_training(data)
    ctx = md.FitContext(n_train=n_train, dim=len(state.kept), num_classes=max(USE_CASES[use_case].classes) + 1,
                        feature_variance=md.feature_variance(train))
    model, classes, _ = md.fit_candidate(name, ctx, train)
    uri = f"{new_run_dir(spark, f'model-{use_case}-{name}')}/{name}"
    md.save_candidate(spark, model, classes, uri)
    state.save(spark, f"{uri}-state")
    loaded, classes = md.load_candidate(spark, uri, classes is not None)
    out = md.predict_with(loaded, classes, test)
    cols = ["uid", F.col("label").cast("int").alias("label"), "prediction"]
    if keep_probability:
        cols.append("probability")
    return out.select(*cols)


def train_logistic(spark: SparkSession, root: str) -> DataFrame:
    return _train_and_predict(spark, root, "intrusion", "lrc", keep_probability=True)


def train_random_forest(spark: SparkSession, root: str) -> DataFrame:
    return _train_and_predict(spark, root, "multiclass", "rfc")


def train_decision_tree(spark: SparkSession, root: str) -> DataFrame:
    return _train_and_predict(spark, root, "phishing", "dtc")


def train_gradient_boosting(spark: SparkSession, root: str) -> DataFrame:
    return _train_and_predict(spark, root, "malware", "gbc")


def train_svm(spark: SparkSession, root: str) -> DataFrame:
    return _train_and_predict(spark, root, "phishing", "svc")


def train_linear_ovr(spark: SparkSession, root: str) -> DataFrame:
    return _train_and_predict(spark, root, "multiclass", "sgd")


def score_batch(spark: SparkSession, root: str) -> DataFrame:
    """Score unlabelled intrusion rows with a logistic model saved with its preprocessing state."""
    state, data = _split_data(spark, root, "intrusion")
    train = data.where(F.col("split") == "train")
    ctx = md.FitContext(n_train=train.count(), dim=len(state.kept), num_classes=2)
    model, _ = md.fit_timed(md.make_candidate("lrc", ctx), train)
    uri = f"{new_run_dir(spark, 'score-intrusion')}/lrc"
    md.save_model(model, uri)
    state.save(spark, f"{uri}-state")
    loaded_state, loaded = FeatureState.load(spark, f"{uri}-state"), md.load_model(uri)
    store = read_table(spark, root, "feature_rows")
    rows = store.where((F.col("use_case") == "intrusion") & (F.col("outcome") == 2)).dropDuplicates(["uid"])
    vec = model_input(loaded_state.transform(rows, keep=("uid",)))
    return md.predict(loaded, vec, keep=("uid",)).select("uid", "prediction", "probability", F.lit("lrc").alias("model_name"))


# -------------------------------------------------------------- neural net ---

def mlp_history(train: DataFrame, val: DataFrame, dim: int, max_epochs: int = 30, iters_per_epoch: int = 5,
                patience: int = 4, seed: int = SEED):
    """Train the 64-64 network an epoch at a time (warm-started L-BFGS steps) and record
    log loss and accuracy on training and validation rows; stop early on validation loss."""
    from pyspark.ml.classification import MultilayerPerceptronClassifier

    layers = [dim, 64, 64, 2]
    weights, history, best = None, [], (float("inf"), None, 0)
    both = train.withColumn("_part", F.lit("train")).unionByName(val.withColumn("_part", F.lit("val")))
    for epoch in range(1, max_epochs + 1):
        est = MultilayerPerceptronClassifier(featuresCol=md.FEATURES, labelCol=md.LABEL, layers=layers, maxIter=iters_per_epoch,
                                             blockSize=128, seed=seed, solver="l-bfgs")
        if weights is not None:
            est.setInitialWeights(weights)
        model = est.fit(train)
        weights = model.weights
        p1 = F.least(F.greatest(vector_to_array("probability")[1], F.lit(1e-15)), F.lit(1 - 1e-15))
        y = F.col(md.LABEL)
        loss = -(y * F.log(p1) + (1 - y) * F.log(1 - p1))
        stats = model.transform(both).groupBy("_part").agg(F.avg(loss).alias("loss"), F.avg((F.col("prediction") == y).cast("double")).alias("acc"))
        s = {r["_part"]: r for r in stats.collect()}
        history.append((epoch, s["train"]["loss"], s["train"]["acc"], s["val"]["loss"], s["val"]["acc"]))
        if s["val"]["loss"] < best[0] - 1e-9:
            best = (s["val"]["loss"], model, epoch)
        elif epoch - best[2] >= patience:
            break
    return history, best[1]


def _mlp_split(spark, root):
    state, data = _split_data(spark, root, "intrusion")
    val_mark = unit_hash(f"{SEED}:val", "uid") < 0.2
    marked = data.withColumn("split", F.when((F.col("split") == "train") & val_mark, "val").otherwise(F.col("split")))
    train, test, _ = md.split_for_training(marked)
    val = marked.where(F.col("split") == "val").persist(StorageLevel.MEMORY_AND_DISK_DESER)
    return state, data, train, val, test


def training_history(spark: SparkSession, root: str) -> DataFrame:
    state, _, train, val, _ = _mlp_split(spark, root)
    hist, _ = mlp_history(train, val, len(state.kept))
    return spark.createDataFrame(hist, "epoch int, train_loss double, train_accuracy double, val_loss double, val_accuracy double")


def train_mlp(spark: SparkSession, root: str) -> DataFrame:
    from pyspark.ml import PipelineModel

    state, _, train, val, test = _mlp_split(spark, root)
    hist, model = mlp_history(train, val, len(state.kept))
    uri = f"{new_run_dir(spark, 'model-intrusion-ann')}/ann"
    PipelineModel(stages=[model]).write().save(uri)
    spark.createDataFrame(hist, "epoch int, train_loss double, train_accuracy double, val_loss double, val_accuracy double").write.parquet(f"{uri}-history")
    out = md.predict(md.load_model(uri), test)
    return out.select("uid", F.col("label").cast("int").alias("label"), "prediction")


# -------------------------------------------------------------- neighbours ---

def _knn_data(spark, root):
    state, rows = fitted(spark, root, "multiclass")
    prep = state.transform(rows, keep=("uid", "outcome")).withColumnRenamed("outcome", "label")
    prep = prep.withColumn("features", F.transform("features", lambda v: F.coalesce(v, F.lit(0.0))))
    is_test = F.col("uid").endswith("0") | F.col("uid").endswith("5")
    return prep.where(is_test), prep.where(~is_test)


def knn_classify(spark: SparkSession, root: str) -> DataFrame:
    test, train = _knn_data(spark, root)
    return vote(exact_neighbours(test, train, k=2), test)


def approx_knn_classify(spark: SparkSession, root: str) -> DataFrame:
    test, train = _knn_data(spark, root)
    return vote(approx_neighbours(test, train, k=2), test)


# -------------------------------------------------------------- evaluation ---

def cross_validate(spark: SparkSession, root: str, folds: int = 5) -> DataFrame:
    """Stratified k-fold accuracy of logistic regression on prepared malware rows.

    Within each class rows get consecutive numbers in an order that depends on uid
    alone, and fold = number mod k, so fold sizes per class differ by at most one.
    """
    state, rows = fitted(spark, root, "malware")
    prep = md.with_label(model_input(state.transform(rows, keep=("uid", "outcome")).withColumnRenamed("outcome", "label")))
    numbered = assign_sequential_uid(prep.withColumn("_h", F.concat(F.md5("uid"), "uid")), order=["label"], buckets=256, name="_seq", key="_h")
    data = numbered.withColumn("fold", (F.col("_seq").cast("bigint") % folds + 1).cast("int"))
    data = md.right_sized(data, data.count()).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    out = []
    for k in range(1, folds + 1):
        train, test = data.where(F.col("fold") != k), data.where(F.col("fold") == k)
        ctx = md.FitContext(n_train=train.count(), dim=len(state.kept), num_classes=2, penalty=0.01)
        model, _ = md.fit_timed(md.make_candidate("lrc", ctx), train)
        m = mt.binary_metrics(md.predict(model, test).withColumn("_g", F.lit(1)), ["_g"]).first()
        out.append((k, int(m["n"]), float(m["accuracy"]), None))
    data.unpersist()
    accs = [a for _, _, a, _ in out]
    mean = sum(accs) / len(accs)
    sd = math.sqrt(sum((a - mean) ** 2 for a in accs) / len(accs))
    out.append((0, sum(n for _, n, _, _ in out), mean, sd))
    return spark.createDataFrame(out, "fold int, n bigint, accuracy double, sd double")


def feature_importances(spark: SparkSession, root: str) -> DataFrame:
    state, rows = fitted(spark, root, "malware")
    data = md.with_label(model_input(state.transform(rows, keep=("uid", "outcome")).withColumnRenamed("outcome", "label")))
    ctx = md.FitContext(n_train=0, dim=len(state.kept), num_classes=2)
    model, _ = md.fit_timed(md.make_candidate("rfc", ctx), data)
    imp = model.stages[-1].featureImportances.toArray()
    names = state.kept_names
    ranked = sorted(zip(names, imp), key=lambda t: (-t[1], t[0]))
    return spark.createDataFrame([(n, float(v), i + 1) for i, (n, v) in enumerate(ranked)], "feature string, importance double, rank int")


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """All seven candidate types on one prepared phishing split, without registering them."""
    state, rows = fitted(spark, root, "phishing")
    data = prepared_frame(state, rows, SEED, 0.2)
    life = loop_of(spark, root, "compare-phishing")
    out = life.train_candidates("phishing", state, data, version=0, names=USE_CASES["phishing"].candidates, save=False)
    return out.select(F.col("name").alias("model"), "accuracy", "precision", "recall", "f1", "train_time", "test_time")


# ---------------------------------------------------------------- cycles ---

def train_use_case_candidates(spark: SparkSession, root: str, use_case: str, state_dir: str | None = None) -> DataFrame:
    """Prepare the next version, train its candidates on the snapshot, save and register them."""
    life = loop_of(spark, root, f"train-{use_case}", state_dir)
    state, version = life.prepare_version(use_case)
    cands = life.train_candidates(use_case, state, life.read_snapshot(use_case, version), version)
    life.register(use_case, cands)
    life.state.finish(f"train {use_case} {version}")
    return cands.select("name", "version", "uri", "accuracy", "precision", "recall", "f1", "train_time", "test_time")


def train_intrusion_candidates(spark: SparkSession, root: str) -> DataFrame:
    return train_use_case_candidates(spark, root, "intrusion")


def train_malware_candidates(spark: SparkSession, root: str) -> DataFrame:
    return train_use_case_candidates(spark, root, "malware")


def train_phishing_candidates(spark: SparkSession, root: str) -> DataFrame:
    return train_use_case_candidates(spark, root, "phishing")


def train_multiclass_candidates(spark: SparkSession, root: str) -> DataFrame:
    return train_use_case_candidates(spark, root, "multiclass")


def experiment_cycle(spark: SparkSession, root: str, use_case: str = "intrusion") -> DataFrame:
    """Prepare and train as version 0 under an experiment folder; nothing is registered or promoted."""
    life = loop_of(spark, root, f"experiment-{use_case}")
    state, version = life.prepare_version(use_case, experiment=True)
    data = life.read_snapshot(use_case, version)
    cands = life.train_candidates(use_case, state, data, version, save=False)
    return cands.select("name", "version", "accuracy", "precision", "recall", "f1", "train_time", "test_time")
