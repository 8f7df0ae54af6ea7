"""The fitted preprocessing of all use cases against a computation in pandas."""

import json
import math

import numpy as np
import pandas as pd
import pytest

from vigil.operators.models import right_sized
from vigil.operators.transform import fit_state, model_input
from vigil.plans import training

JOBS = {"intrusion": training.prepare_intrusion_version, "multiclass": training.prepare_multiclass_version,
        "malware": training.prepare_malware_version, "phishing": training.prepare_phishing_version}
DROPPED = {"malware": {"name", "md5"}, "phishing": {"url"}}
WEAK = {"intrusion": 0.05, "multiclass": 0.05, "phishing": 0.1}


def fitted_by_hand(root, use_case):
    """{key: (reason, mean, sd, r, categories)}; mean and sd only for keys that are not constant."""
    store = pd.read_parquet(f"{root}/feature_rows.parquet").query("use_case == @use_case")
    labelled = store["outcome"].notna() if use_case == "multiclass" else store["outcome"].isin([0, 1])
    store = store[labelled].drop_duplicates("uid")
    table = pd.DataFrame([json.loads(f) for f in store["features"]], dtype=object)
    table = table.where(table.notna(), None)
    y = store["outcome"].to_numpy(dtype=float)
    out, numbers = {}, {}
    for key in table.columns:
        filled = table[key].dropna()
        if key in DROPPED.get(use_case, ()):
            out[key] = ("identifier", None, None, None, None)
            continue
        text = any(isinstance(v, str) for v in filled)
        categories = sorted(set(filled), key=lambda v: v.encode()) if text else None
        x = table[key].map({v: i for i, v in enumerate(categories)} if text else float, na_action="ignore").astype(float)
        if not text and use_case in ("multiclass", "malware"):
            x = x.map(lambda v: 2 * (math.sqrt(v) - 1) if v >= 0 else math.nan)
        distinct = filled.nunique() + (0 if use_case == "intrusion" and not text else len(filled) < len(table))
        both = x.notna()
        spread = both.sum() > 1 and x[both].std() > 0 and y[both].std() > 0
        r = float(np.corrcoef(x[both], y[both])[0, 1]) if spread else None
        reason = "constant" if distinct < 2 else "leak" if (use_case, key) == ("multiclass", "label") else None
        if reason is None and r is not None and abs(r) <= WEAK.get(use_case, -1):
            reason = "weak"
        if reason is None:
            numbers[key] = x
        moments = (None, None) if text or reason == "constant" else (x.mean(), x.std())
        out[key] = (reason, *moments, r if reason not in ("constant", "leak") else None, categories)
    return out, pd.DataFrame(numbers)


@pytest.mark.parametrize("use_case", JOBS)
def test_fitted_state_matches_pandas(spark, sf01, use_case):
    expected, numbers = fitted_by_hand(sf01, use_case)
    got = {r["column"]: r.asDict() for r in JOBS[use_case](spark, sf01).collect()}
    assert set(got) == set(expected)
    if use_case == "malware":
        order = sorted(numbers, key=lambda k: got[k]["position"])
        corr = numbers[order].corr().abs()
        later = {a: [b for b in order[i + 1:] if corr.loc[a, b] > 0.6] for i, a in enumerate(order)}
    for key, (reason, mean, sd, r, categories) in expected.items():
        row = got[key]
        if use_case == "malware" and reason is None and later[key]:
            reason = "collinear"
            assert row["partner"] == later[key][0]
        assert row["reason"] == reason, key
        assert (row["action"] == "drop") == (reason is not None)
        if "r" in row:
            assert row["r"] == pytest.approx(r, abs=1e-9) if r is not None else row["r"] is None, key
        if "categories" in row:
            assert row["categories"] == categories
        if mean is not None and reason is None:
            assert (row["mean"], row["sd"]) == pytest.approx((mean, sd), rel=1e-9)


def test_a_key_with_one_value_and_gaps_costs_only_the_rows_without_it(spark):
    """Records made up for the test: ``reserve`` is 1024 wherever it is known."""
    records = [{"name": f"file{i}", "size": (i * 37) % 101, "reserve": None if i == 7 else 1024} for i in range(60)]
    rows = spark.createDataFrame([(str(i), i % 2, json.dumps(r)) for i, r in enumerate(records)], "uid string, outcome int, features string")
    state = fit_state(rows, "malware", "malware")
    assert state.kept_names == ["size", "reserve"]
    assert state.rows_kept == 59
    prepared = state.transform(rows).collect()
    assert "7" not in {r["uid"] for r in prepared}
    assert {r["features"][1] for r in prepared} == {0.0}


def test_importances_of_records_with_a_single_valued_key(spark, tmp_path):
    """Records made up for the test: every one lacks ``reserve`` or has the same value there."""
    records = [{"name": f"file{i}", "size": (i * 37) % 101, "reserve": None if i % 9 == 0 else 1024} for i in range(60)]
    rows = [(str(i), int(r["size"] > 50), json.dumps(r), "malware") for i, r in enumerate(records)]
    spark.createDataFrame(rows, "uid string, outcome int, features string, use_case string").write.parquet(f"{tmp_path}/feature_rows.parquet")
    found = {r["feature"]: r["importance"] for r in training.feature_importances(spark, str(tmp_path)).collect()}
    assert found == pytest.approx({"size": 1.0, "reserve": 0.0})


def test_training_rows_spread_over_more_partitions_as_they_grow(spark):
    assert [right_sized(spark.range(0, n, 1, 2), n).rdd.getNumPartitions() for n in (100, 9_000, 40_000)] == [1, 2, 8]


def test_small_training_sets_are_cached_in_few_partitions(spark):
    grouped = spark.range(100).groupBy("id").count()
    assert right_sized(grouped, 100).cache().rdd.getNumPartitions() == 1


def test_trees_are_fitted_on_one_partition_a_core(spark, monkeypatch):
    from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression

    from vigil.operators.models import FitContext, fit_timed, make_candidate

    seen = []
    for kind in (DecisionTreeClassifier, LogisticRegression):
        monkeypatch.setattr(kind, "_fit", lambda self, df, fit=kind._fit: seen.append(df.rdd.getNumPartitions()) or fit(self, df))
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(0, 200, 1, 4 * cores).selectExpr("cast(id % 2 as double) AS label_d", "array(double(id % 2), double(id)) AS features")
    for name in ("dtc", "lrc"):
        fit_timed(make_candidate(name, FitContext(n_train=200, dim=2, num_classes=2)), model_input(rows))
    assert seen == [cores, 4 * cores]


def test_jobs_run_side_by_side_and_keep_their_order(spark):
    from threading import Barrier

    from vigil.session import side_by_side

    together = Barrier(3)  # lets no job go on before all three have begun

    def job(n):
        together.wait(timeout=30)
        return spark.range(n).count()

    assert side_by_side(spark, job, [3, 1, 2]) == [3, 1, 2]


def test_deep_trees_keep_the_node_of_each_row():
    from vigil.operators.models import FitContext, make_candidate

    trees = [make_candidate(name, FitContext(n_train=9, dim=2, num_classes=2)).getStages()[-1] for name in ("rfc", "dtc")]
    assert all(tree.getCacheNodeIds() for tree in trees)
