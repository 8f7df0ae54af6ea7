"""Candidate models on Spark ML, configured to the scikit-learn defaults the use cases were tuned with.

Spark's defaults are smaller (20 trees, depth 5), so every estimator is
configured here.  Every candidate is wrapped in a
``Pipeline`` so one ``PipelineModel`` save/load path serves all of them.
"""

from __future__ import annotations

import math
import time
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    NaiveBayes,
    OneVsRest,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, HasSeed, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.session import scratch_root, ship_package

TREES = (DecisionTreeClassifier, GBTClassifier, RandomForestClassifier)
FEATURES = "vec"
LABEL = "label_d"

# Model names as the registry records them.
MODEL_NAMES = {
    "lrc": "logistic regression",
    "rfc": "random forest",
    "dtc": "decision tree",
    "svc": "RBF-approximate support vector classifier",
    "gbc": "gradient-boosted trees",
    "gnb": "Gaussian naive Bayes",
    "ann": "feed-forward neural network",
    "knn": "two-nearest-neighbour classifier",
    "sgd": "one-versus-rest linear hinge-loss classifier",
}


class RandomFourierFeatures(Transformer, HasInputCol, HasOutputCol, HasSeed, DefaultParamsReadable, DefaultParamsWritable):
    """Random Fourier features approximating the RBF kernel exp(-gamma ||x - y||^2)
    (Rahimi and Recht, 2007): z(x) = sqrt(2/D) cos(W x + b), W ~ N(0, 2 gamma), b ~ U(0, 2 pi).

    W and b are regenerated from (seed, inputDim, numFeatures, gamma), so the
    saved parameters alone restore the same map.  The product runs in an Arrow
    batch UDF with NumPy, one matrix multiply per batch.
    """

    gamma = Param(Params._dummy(), "gamma", "kernel width", typeConverter=TypeConverters.toFloat)
    numFeatures = Param(Params._dummy(), "numFeatures", "number of random features", typeConverter=TypeConverters.toInt)
    inputDim = Param(Params._dummy(), "inputDim", "input dimension", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol=FEATURES, outputCol="rff", gamma=1.0, numFeatures=256, inputDim=1, seed=42):
        super().__init__()
        self._setDefault(gamma=1.0, numFeatures=256, inputDim=1)
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        d, n_out = self.getOrDefault("inputDim"), self.getOrDefault("numFeatures")
        g, seed = self.getOrDefault("gamma"), self.getOrDefault("seed")
        rng = np.random.default_rng(seed)
        w = rng.normal(0.0, math.sqrt(2.0 * g), size=(d, n_out))
        b = rng.uniform(0.0, 2.0 * math.pi, size=n_out)
        scale = math.sqrt(2.0 / n_out)

        @F.pandas_udf("array<double>")
        def rff(x: pd.Series) -> pd.Series:
            if len(x) == 0:
                return pd.Series([], dtype=object)
            m = np.stack(x.to_numpy()).astype(np.float64)
            z = scale * np.cos(m @ w + b)
            return pd.Series(list(z))

        inp, out = self.getInputCol(), self.getOutputCol()
        ship_package(df.sparkSession)
        return df.withColumn(out, array_to_vector(rff(vector_to_array(F.col(inp)))))


@dataclass
class FitContext:
    n_train: int
    dim: int
    num_classes: int
    feature_variance: float = 1.0
    seed: int = 42
    max_iter: int = 1000
    penalty: float = 1.0  # of the logistic regression; 1 is the usual strength


def make_candidate(name: str, ctx: FitContext) -> Pipeline:
    """The configured estimator for a candidate name, as a one- or two-stage pipeline."""
    n = max(ctx.n_train, 1)
    if name == "lrc":
        # C = 1 on the summed loss equals an L2 strength of 1/n on Spark's mean loss.
        est = LogisticRegression(featuresCol=FEATURES, labelCol=LABEL, maxIter=1000, regParam=ctx.penalty / n,
                                 elasticNetParam=0.0, standardization=False, tol=1e-4)
    elif name == "rfc":
        est = RandomForestClassifier(featuresCol=FEATURES, labelCol=LABEL, numTrees=100, impurity="gini",
                                     featureSubsetStrategy="sqrt", maxDepth=30, maxBins=64, cacheNodeIds=True, seed=ctx.seed)
    elif name == "dtc":
        est = DecisionTreeClassifier(featuresCol=FEATURES, labelCol=LABEL, impurity="gini", maxDepth=30, maxBins=64,
                                     cacheNodeIds=True, seed=ctx.seed)
    elif name == "gbc":
        est = GBTClassifier(featuresCol=FEATURES, labelCol=LABEL, maxIter=100, maxDepth=3, stepSize=0.1,
                            lossType="logistic", maxBins=64, seed=ctx.seed)
    elif name == "gnb":
        est = NaiveBayes(featuresCol=FEATURES, labelCol=LABEL, modelType="gaussian")
    elif name == "svc":
        gamma = 1.0 / (ctx.dim * ctx.feature_variance) if ctx.dim and ctx.feature_variance > 0 else 1.0
        rff = RandomFourierFeatures(inputCol=FEATURES, outputCol="rff", gamma=gamma, numFeatures=512, inputDim=ctx.dim, seed=ctx.seed)
        svm = LinearSVC(featuresCol="rff", labelCol=LABEL, regParam=1.0 / n, maxIter=ctx.max_iter, tol=1e-6, standardization=False)
        return Pipeline(stages=[rff, svm])
    elif name == "sgd":
        # Hinge loss is not smooth, so L-BFGS rarely meets tol early; the one-against-rest
        # fits run in parallel.
        base = LinearSVC(featuresCol=FEATURES, labelCol=LABEL, regParam=1e-4, tol=1e-3, maxIter=ctx.max_iter)
        est = OneVsRest(classifier=base, featuresCol=FEATURES, labelCol=LABEL, parallelism=max(ctx.num_classes, 1))
    elif name == "ann":
        est = MultilayerPerceptronClassifier(featuresCol=FEATURES, labelCol=LABEL, layers=[ctx.dim, 64, 64, max(ctx.num_classes, 2)],
                                             maxIter=200, blockSize=128, seed=ctx.seed, solver="l-bfgs")
    else:
        raise ValueError(f"unknown candidate {name!r}")
    return Pipeline(stages=[est])


def with_label(df: DataFrame, label: str = "label") -> DataFrame:
    return df.withColumn(LABEL, F.col(label).cast("double"))


def one_partition_a_core(df: DataFrame) -> DataFrame:
    """``df`` in no more partitions than the cluster has cores, without moving rows between them."""
    return df.coalesce(max(df.sparkSession.sparkContext.defaultParallelism, 1))


def fit_timed(pipeline: Pipeline, train: DataFrame) -> tuple[PipelineModel, float]:
    """The fitted pipeline and the seconds it took.

    In each pass of a tree learner every partition returns statistics of all nodes in work, so what a
    pass moves grows with the number of partitions; the nodes themselves grow with the rows already.
    Deep trees keep the node that each row has reached, so no pass walks down from the root again; the
    checkpoint folder keeps the history of these nodes short."""
    if isinstance(pipeline.getStages()[-1], TREES):
        scratch_root(train.sparkSession)
        train = one_partition_a_core(train)
    t0 = time.perf_counter()
    model = pipeline.fit(train)
    return model, max(time.perf_counter() - t0, 1e-6)


def predict(model: PipelineModel, df: DataFrame, keep=("uid", "label")) -> DataFrame:
    """(keep..., prediction int, probability of class 1 when the model gives one)."""
    out = model.transform(df)
    cols = [F.col(k) for k in keep] + [F.col("prediction").cast("int").alias("prediction")]
    if "probability" in out.columns:
        cols.append(vector_to_array("probability")[1].alias("probability"))
    return out.select(*cols)


def save_model(model: PipelineModel, uri: str) -> None:
    model.write().save(uri)


def load_model(uri: str) -> PipelineModel:
    return PipelineModel.load(uri)


def feature_variance(df: DataFrame, c: str = "features") -> float:
    """Variance of all entries of the prepared matrix (the RBF 'scale' heuristic)."""
    row = df.select(F.explode(F.transform(c, lambda v: F.coalesce(v, F.lit(0.0)))).alias("v")).agg(F.var_pop("v")).first()
    return float(row[0]) if row and row[0] else 1.0


# One-versus-rest needs at least one positive row per class it trains, so its
# labels are re-indexed to the classes present in the training rows (sorted, so
# ties still go to the smaller code) and predictions are mapped back.

def present_classes(train: DataFrame) -> list[int]:
    """Distinct training labels; bounded by the number of classes, not by rows."""
    return sorted(int(r[0]) for r in train.select(F.col(LABEL).cast("int")).distinct().collect())


def _dense(df: DataFrame, classes: list[int]) -> DataFrame:
    arr = F.array(*[F.lit(float(c)) for c in classes])
    return df.withColumn(LABEL, (F.array_position(arr, F.col(LABEL)) - 1).cast("double"))


def needs_dense_labels(name: str) -> bool:
    return name == "sgd"


def fit_candidate(name: str, ctx: FitContext, train: DataFrame) -> tuple[PipelineModel, list[int] | None, float]:
    classes = present_classes(train) if needs_dense_labels(name) else None
    if classes is None:
        model, seconds = fit_timed(make_candidate(name, ctx), train)
        return model, classes, seconds
    # One fit per class reads the re-labelled rows; materialise them once, narrowed to the two columns used.
    data = _dense(train, classes).select(FEATURES, LABEL).persist()
    data.count()
    model, seconds = fit_timed(make_candidate(name, ctx), data)
    data.unpersist()
    return model, classes, seconds


def predict_with(model: PipelineModel, classes: list[int] | None, df: DataFrame, keep=("uid", "label")) -> DataFrame:
    out = predict(model, df, keep=keep)
    if classes is None:
        return out
    arr = F.array(*[F.lit(c) for c in classes])
    return out.withColumn("prediction", F.element_at(arr, F.col("prediction") + 1).cast("int"))


def save_candidate(spark, model: PipelineModel, classes: list[int] | None, uri: str) -> None:
    save_model(model, uri)
    if classes is not None:
        spark.createDataFrame([(c,) for c in classes], "cls int").coalesce(1).write.parquet(f"{uri}-classes")


def load_candidate(spark, uri: str, dense: bool) -> tuple[PipelineModel, list[int] | None]:
    classes = sorted(r[0] for r in spark.read.parquet(f"{uri}-classes").collect()) if dense else None
    return load_model(uri), classes


def right_sized(df: DataFrame, rows: int, rows_per_partition: int = 5_000) -> DataFrame:
    """``df`` in partitions of about ``rows_per_partition`` rows.

    Iterative solvers run one job per pass.  A small training set in tiny partitions only adds
    task overhead; a large one in few partitions keeps most cores idle and its tasks grow with it."""
    # The partitions that ``df`` has now may not be those it is cached in, so they don't count.
    return df.repartition(max(1, -(-rows // rows_per_partition)))


def split_for_training(data: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Cached (train, test) halves of a prepared frame with a ``split`` column, and the training row count.

    Both halves are right-sized after the filter (Catalyst would push a filter below an
    earlier coalesce); the training rows are materialised in the cache before the solvers'
    many passes start.
    """
    counts = {r["split"]: r["count"] for r in data.groupBy("split").count().collect()}
    n_train = counts.get("train", 0)
    train = right_sized(data.where(F.col("split") == "train"), n_train).cache()
    train.count()
    test = right_sized(data.where(F.col("split") == "test"), counts.get("test", 0)).cache()
    return train, test, n_train
