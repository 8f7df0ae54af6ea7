"""Hand-computed cases for the operators' edges."""

import math

import pytest
from pyspark.sql import functions as F

from vigil.operators import features as feat
from vigil.operators import feedback as fb
from vigil.operators import metrics as mt
from vigil.operators import profile as prof
from vigil.operators import registry as rg
from vigil.operators import annotations as an
from vigil.operators.neighbours import approx_neighbours, exact_neighbours
from vigil.operators.transform import FeatureState, fit_state
from vigil.session import new_run_dir


def test_zscore_skips_nulls(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (None,)], "x double")
    out = [r[0] for r in feat.zscore_columns(df, ["x"]).collect()]
    assert sorted([v for v in out if v is not None]) == [-1.0, 0.0, 1.0] and out.count(None) == 1


def test_zscore_constant_column_gives_null(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    assert all(r[0] is None for r in feat.zscore_columns(df, ["x"]).collect())


def test_boxcox_fixed_lambda(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (4.0,), (-1.0,)], "x double")
    assert [r[0] for r in feat.boxcox_columns(df, ["x"]).collect()] == [-2.0, 0.0, 2.0, None]


def test_encode_unseen_value_gets_next_code(spark):
    rows = [("1", 0, '{"proto": "udp"}'), ("2", 1, '{"proto": "tcp"}'), ("3", 1, '{"proto": "icmp"}'), ("4", 0, '{"proto": null}')]
    state = fit_state(spark.createDataFrame(rows, "uid string, outcome int, features string"), "intrusion", "intrusion")
    assert state.to_frame(spark).first()["categories"] == ["icmp", "tcp", "udp"]
    path = f"{new_run_dir(spark, 'state')}/state"
    state.save(spark, path)
    new = spark.createDataFrame([("a", '{"proto": "udp"}'), ("b", '{"proto": "gre"}'), ("c", "{}")], "uid string, features string")
    for s in (state, FeatureState.load(spark, path)):
        assert dict(s.transform(new, keep=("uid",)).collect()) == {"a": [2.0], "b": [3.0], "c": [None]}


def test_constant_columns_count_null_as_value(spark):
    df = spark.createDataFrame([(5, None, 5), (5, None, None)], "a int, b int, c int")
    out = {r["column"]: r["value"] for r in prof.constant_columns(df, "t").collect()}
    assert out == {"a": "5", "b": None}


def test_correlation_threshold_is_inclusive(spark):
    corr = spark.createDataFrame([("a", 0.05), ("b", -0.05), ("c", 0.051), ("d", None)], "column string, r double")
    kept = {r["column"]: r["kept"] for r in feat.select_by_correlation(corr, 0.05).collect()}
    assert kept == {"a": False, "b": False, "c": True, "d": True}


def test_collinear_drops_earlier_feature(spark):
    pairs = spark.createDataFrame([("a", "b", 0, 1, 0.7), ("b", "c", 1, 2, 0.7), ("a", "c", 0, 2, 0.1)],
                                  "a string, b string, pos_a int, pos_b int, r double")
    out = {r["column"]: (r["dropped"], r["partner"]) for r in feat.collinear_flags(pairs, ["a", "b", "c"]).collect()}
    assert out == {"a": (True, "b"), "b": (True, "c"), "c": (False, None)}


def test_binary_metrics_edge(spark):
    pairs = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (0, 0)], "label int, prediction int").withColumn("g", F.lit(1))
    m = mt.binary_metrics(pairs, ["g"]).first()
    assert (m["accuracy"], m["precision"], m["recall"]) == (0.75, 1.0, 0.5)
    assert math.isclose(m["f1"], 2 / 3)


def test_macro_metrics_edge(spark):
    pairs = spark.createDataFrame([(0, 0), (0, 1)], "label int, prediction int")
    m = mt.macro_metrics(pairs).first()
    assert m["macro_precision"] == 0.5 and m["macro_recall"] == 0.25 and math.isclose(m["macro_f1"], 1 / 3)


def _registry(spark, best):
    rows = [("phishing", "lrc", 1, "u1", True, 0.9, "2026-01-01 00:00:00"),
            ("phishing", "rfc", 2, "u2", False, best, "2026-02-01 00:00:00")]
    df = spark.createDataFrame(rows, "use_case string, name string, version bigint, uri string, in_use boolean, accuracy double, c string")
    return df.select("use_case", "name", "version", "uri", "in_use", "accuracy",
                     *[F.lit(None).cast("double").alias(c) for c in ("f1", "precision", "recall", "map50", "train_time", "test_time")],
                     F.col("c").cast("timestamp_ntz").alias("created_at"))


@pytest.mark.parametrize("best,promoted,name", [(0.85, True, "rfc"), (0.849, False, "lrc")])
def test_promotion_gate_is_inclusive(spark, best, promoted, name):
    row = rg.promote(_registry(spark, best)).first()
    assert (row["promoted"], row["name"]) == (promoted, name)


def _preds(spark, n):
    return spark.createDataFrame([(str(i), "intrusion", 0) for i in range(n)], "uid string, use_case string, outcome int")


def _reg(spark):
    return spark.createDataFrame([("intrusion", 1)], "use_case string, version bigint")


@pytest.mark.parametrize("n,fired", [(0, False), (5, True), (6, False)])
def test_count_trigger(spark, n, fired):
    out = fb.retrain_on_count(spark, _preds(spark, n), _reg(spark), ["intrusion"]).first()
    assert out["triggered"] is fired


@pytest.mark.parametrize("reviewed,wrong,fired", [(9, 2, False), (10, 0, True), (3, 3, True)])
def test_feedback_trigger(spark, reviewed, wrong, fired):
    store = spark.createDataFrame([(str(i), "{}", 1 if i < wrong else 0, None, "intrusion") for i in range(reviewed)],
                                  "uid string, features string, outcome int, timestamp timestamp_ntz, use_case string")
    preds = spark.createDataFrame([(str(i), "intrusion", 0, "lrc", 1, None) for i in range(reviewed)],
                                  "uid string, use_case string, outcome int, model_name string, model_version bigint, scored_at timestamp_ntz")
    out = fb.retrain_on_feedback(spark, store, preds, _reg(spark), n=10, use_cases=["intrusion"]).first()
    assert (out["reviewed"], out["wrong"], out["triggered"]) == (reviewed, wrong, fired)


def test_box_corners_normalise(spark):
    marks = spark.createDataFrame([("u", 100, 200, 30.0, 40.0, 10.0, 20.0)], "image string, image_width int, image_height int, x1 double, y1 double, x2 double, y2 double")
    r = an.normalize_boxes(marks).first()
    assert (r["class"], r["x_center"], r["y_center"], r["width"], r["height"]) == (0, 0.2, 0.15, 0.2, 0.1)


def test_latest_decisive_verdict_survives_later_skip(spark):
    v = spark.createDataFrame(
        [(1, "u", "intrusion", " Correct ", None, "r", "2026-01-01 00:00:00"), (2, "u", "intrusion", "skip", None, "r", "2026-01-02 00:00:00")],
        "verdict_id long, uid string, use_case string, verdict string, corrected_label int, reviewer string, reviewed_at string",
    ).withColumn("reviewed_at", F.col("reviewed_at").cast("timestamp_ntz"))
    assert fb.latest_verdicts(v, decisive_only=True).first()["verdict"] == "correct"
    assert fb.latest_verdicts(v, decisive_only=False).first()["verdict"] == "skip"


def test_approximate_neighbours_of_copies_and_small_tables(spark):
    schema = "uid string, label int, features array<double>"
    copies = [(f"c{i:03}", 1, [0.0, 0.0]) for i in range(300)]
    others = [(f"o{i:03}", 2, [10.0 + i, float(i % 7)]) for i in range(100)]
    train = spark.createDataFrame(copies + others, schema)
    test = spark.createDataFrame([("a", 1, [0.1, 0.0]), ("b", 2, [50.2, 5.0])], schema)
    near = {r.uid: [(n.n_uid, n.n_label) for n in r.nb] for r in approx_neighbours(test, train).collect()}
    exact = {r.uid: [(n.n_uid, n.n_label) for n in r.nb] for r in exact_neighbours(test, train).collect()}
    assert near == exact and near["a"] == [("c000", 1), ("c001", 1)]
    assert [len(r.nb) for r in approx_neighbours(test, train.limit(1)).collect()] == [1, 1]
    assert approx_neighbours(test, train.limit(0)).count() == 0
