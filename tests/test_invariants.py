"""Laws the jobs must keep: gapless ids, repeatable splits, typed unpacking, round trips, quality bounds."""

import numpy as np
from pyspark.sql import functions as F
from vigil.operators.transform import FeatureState
from vigil.plans import images, store_jobs, training
from vigil.plans.lifecycle import labelled_store_rows
from vigil.sources.tables import read_table


def test_sequential_uids_are_gapless_with_repeats(spark, sf01):
    df = read_table(spark, sf01, "connections")
    out = store_jobs.load_intrusion_store(spark, sf01)
    uids = sorted(int(r[0]) for r in out.select("uid").collect())
    assert uids == list(range(1, df.count() + 1))
    normal = df.where(F.col("outcome") == "normal.").count()
    assert out.where(F.col("outcome") == 0).count() == normal


def test_uids_continue_across_files(spark, sf01):
    out = store_jobs.load_multiclass_store(spark, sf01)
    flows = read_table(spark, sf01, "flows")
    n1 = flows.where(F.lower("source_file").contains("training")).count()
    feats = out.select(F.col("uid").cast("int").alias("u"), F.get_json_object("features", "$.id").alias("id"))
    assert sorted(r[0] for r in out.select(F.col("uid").cast("int")).collect()) == list(range(1, flows.count() + 1))
    assert feats.count() == flows.count() and n1 > 0


def test_split_is_repeatable(spark, sf01):
    a = {r["uid"]: r["split"] for r in training.train_test_split(spark, sf01).collect()}
    b = {r["uid"]: r["split"] for r in training.train_test_split(spark, sf01).repartition(7).collect()}
    assert a == b and 0.1 < sum(v == "test" for v in a.values()) / len(a) < 0.3


def test_unpack_types(spark, sf01):
    df = store_jobs.unpack_store_features(spark, sf01)
    types = dict(df.dtypes)
    assert types["protocol_type"] == "string" and types["duration"] == "bigint" and types["serror_rate"] == "double"
    assert len(df.columns) == 43


def test_state_roundtrip_gives_same_vectors(spark, sf01, tmp_path):
    state, rows = training.fitted(spark, sf01, "intrusion")
    state.save(spark, str(tmp_path / "state"))
    again = FeatureState.load(spark, str(tmp_path / "state"))
    a = {r["uid"]: r["features"] for r in state.transform(rows).collect()}
    b = {r["uid"]: r["features"] for r in again.transform(rows).collect()}
    assert a == b


def test_transform_vector_length(spark, sf01):
    state, _ = training.fitted(spark, sf01, "intrusion")
    out = training.apply_transform_state(spark, sf01)
    assert out.where(F.size("features") != len(state.kept)).count() == 0


def test_exact_neighbours_match_brute_force(spark, sf01):
    test, train = training._knn_data(spark, sf01)
    got = {r["uid"]: (r["n1"], r["n2"]) for r in training.knn_classify(spark, sf01).collect()}
    tr = train.collect()
    xs = np.array([r["features"] for r in tr])
    ids = [r["uid"] for r in tr]
    for r in test.collect():
        d = np.sqrt(((xs - np.array(r["features"])) ** 2).sum(axis=1))
        order = sorted(range(len(ids)), key=lambda i: (d[i], ids[i]))[:2]
        assert got[r["uid"]] == (ids[order[0]], ids[order[1]])


def test_approx_neighbours_agree(spark, sf01):
    exact = {r["uid"]: r["prediction"] for r in training.knn_classify(spark, sf01).collect()}
    approx = training.approx_knn_classify(spark, sf01).collect()
    agree = sum(exact[r["uid"]] == r["prediction"] for r in approx) / len(approx)
    assert agree >= 0.9 and len(approx) == len(exact)


def test_logistic_quality(spark, sf01):
    out = training.train_logistic(spark, sf01)
    rows = out.collect()
    acc = sum(r["label"] == r["prediction"] for r in rows) / len(rows)
    assert acc >= 0.9
    assert all((r["probability"] >= 0.5) == (r["prediction"] == 1) for r in rows)


def test_image_messages_roundtrip(spark, sf01):
    assert all(r["roundtrip_ok"] for r in images.image_messages(spark, sf01).collect())


def test_labelled_rows_unique(spark, sf01):
    df = labelled_store_rows(read_table(spark, sf01, "feature_rows"), "phishing")
    assert df.count() == df.select("uid").distinct().count()


def test_constant_columns_match_brute_force(spark, sf01):
    import os

    import pandas as pd

    from vigil.plans import profiling

    got = {(r["table_name"], r["column"]): r["value"] for r in profiling.constant_columns(spark, sf01).collect()}
    expected = {}
    for t in ("connections", "flows", "binaries", "webpages"):
        pdf = pd.read_parquet(os.path.join(sf01, f"{t}.parquet"))
        for c in pdf.columns:
            if pdf[c].nunique(dropna=False) == 1:
                v = pdf[c].iloc[0]
                expected[(t, c)] = None if pd.isna(v) else (str(int(v)) if float(v).is_integer() else str(v)) if not isinstance(v, str) else v
    assert got == expected


def test_feature_drift_matches_pandas(spark, sf01):
    import json
    import os

    import pandas as pd

    from vigil.plans.monitoring import feature_drift

    got = {(r["use_case"], r["column"]): r for r in feature_drift(spark, sf01).collect()}
    pdf = pd.read_parquet(os.path.join(sf01, "feature_rows.parquet"))
    pdf = pdf[pdf.use_case == "phishing"]
    lab = pdf.outcome.isin([0, 1])
    vals = pd.DataFrame([json.loads(f) for f in pdf.features])
    for col in ("length_url", "nb_dots"):
        x = pd.to_numeric(vals[col], errors="coerce")
        r = got[("phishing", col)]
        assert abs(r["train_mean"] - x[lab.values].mean()) < 1e-9
        assert abs(r["new_mean"] - x[~lab.values].mean()) < 1e-9
        assert r["train_rows"] == int(lab.sum()) and r["new_rows"] == int((~lab).sum())


def test_scoring_coverage_counts(spark, sf01):
    from vigil.plans.monitoring import scoring_coverage

    out = scoring_coverage(spark, sf01).collect()
    preds = read_table(spark, sf01, "predictions").where(F.col("use_case") != "image")
    assert sum(r["predictions"] for r in out) == preds.count()
    assert all(r["missing_store_row"] <= r["predictions"] for r in out)


def test_detection_map_hand_case(spark):
    from vigil.operators.annotations import detection_map

    truth = spark.createDataFrame([("img", 0, 0.5, 0.5, 0.2, 0.2)], "stem string, class int, x_center double, y_center double, width double, height double")
    # Version 1 finds the box first, then a false positive; version 2 the other way round.
    dets = spark.createDataFrame(
        [("img", 1, 0, 0.5, 0.5, 0.2, 0.2, 0.9), ("img", 1, 0, 0.1, 0.1, 0.1, 0.1, 0.8),
         ("img", 2, 0, 0.1, 0.1, 0.1, 0.1, 0.9), ("img", 2, 0, 0.5, 0.5, 0.2, 0.2, 0.8)],
        "image string, model_version bigint, class int, x_center double, y_center double, width double, height double, confidence double")
    out = {r["model_version"]: (r["map50"], r["map75"], r["map50_95"]) for r in detection_map(truth, dets).collect()}
    assert out[1] == (1.0, 1.0, 1.0)
    assert all(abs(x - 0.5) < 1e-12 for x in out[2])


def test_boxes_are_matched_as_one_by_one(spark):
    """Random boxes, crowded so that they compete, against a plain loop over pairs."""
    import random

    from vigil.operators.annotations import IOU_THRESHOLDS, match_boxes

    def overlap(a, b):
        sides = [max(0.0, min(a[i] + a[i + 2] / 2, b[i] + b[i + 2] / 2) - max(a[i] - a[i + 2] / 2, b[i] - b[i + 2] / 2)) for i in (0, 1)]
        inter = sides[0] * sides[1]
        return inter / (a[2] * a[3] + b[2] * b[3] - inter)

    rng = random.Random(3)
    box = lambda: tuple(rng.uniform(0.4, 0.6) for _ in range(2)) + tuple(rng.uniform(0.2, 0.4) for _ in range(2))
    true = [(f"i{k % 3}", k % 2, *box()) for k in range(40)]
    found = [(f"i{k % 4}", k % 3, k % 2, *box(), k / 100) for k in range(90)]
    expected = {}
    for t, threshold in enumerate(IOU_THRESHOLDS):
        taken = set()
        for d in sorted(found, key=lambda d: -d[-1]):
            free = [(overlap(d[3:7], g[2:]), -j) for j, g in enumerate(true) if g[:2] == (d[0], d[2]) and (d[1], j) not in taken]
            best = max(free, default=(0.0, 0))
            expected[t, d[-1]] = int(best[0] >= threshold)
            if best[0] >= threshold:
                taken.add((d[1], -best[1]))
    sides = "x_center double, y_center double, width double, height double"
    got = match_boxes(spark.createDataFrame(found, f"image string, model_version bigint, class int, {sides}, confidence double"),
                      spark.createDataFrame(true, f"image string, class int, {sides}")).collect()
    assert len(got) == len(expected) and {(r["t"], r["confidence"]): r["tp"] for r in got} == expected
    assert 0 < sum(expected.values()) < len(expected)


def test_null_counts_match_pandas(spark, odd):
    import os

    import pandas as pd

    from vigil.plans import profiling

    got = {(r["table_name"], r["column"]): (r["nulls"], r["rows"]) for r in profiling.null_counts(spark, odd).collect()}
    for t in ("connections", "flows", "binaries", "webpages"):
        pdf = pd.read_parquet(os.path.join(odd, f"{t}.parquet"))
        for c in pdf.columns:
            assert got[(t, c)] == (int(pdf[c].isna().sum()), len(pdf))


def test_correlation_matrix_matches_pandas(spark, sf01):
    import os

    import pandas as pd

    from vigil.plans import profiling

    pdf = pd.read_parquet(os.path.join(sf01, "binaries.parquet")).drop(columns=["Name", "md5", "legitimate"]).astype(float)
    exp = pdf.corr()
    rows = profiling.correlation_matrix(spark, sf01).collect()
    assert len(rows) == 54 * 53 // 2
    for r in rows:
        e = exp.loc[r["a"], r["b"]]
        assert (r["r"] is None and pd.isna(e)) or abs(r["r"] - e) < 1e-6


def test_pca_variance_laws(spark, sf01):
    from vigil.plans import profiling

    rows = profiling.pca_variance(spark, sf01).orderBy("k").collect()
    assert abs(sum(r["ratio"] for r in rows) - 1) < 1e-9
    assert sum(r["reaches"] for r in rows) == 1
    first = next(r for r in rows if r["reaches"])
    assert first["cumulative"] >= 0.96 and all(r["cumulative"] < 0.96 for r in rows if r["k"] < first["k"])
    assert all(rows[i]["ratio"] >= rows[i + 1]["ratio"] - 1e-12 for i in range(len(rows) - 1))
