"""Feedback jobs and loaders that write: what they leave in their folder, and that a second call adds nothing."""

import datetime

import pytest

from vigil.operators import feedback as fb
from vigil.plans import feedback_jobs as fj
from vigil.plans import store_jobs as sj
from vigil.plans.incidents import incidents
from vigil.plans.leakage import content_digest
from vigil.plans.lifecycle import LABELS_SCHEMA, PROMOTIONS_SCHEMA
from vigil.plans.training import loop_of
from vigil.session import new_run_dir
from vigil.sources.tables import read_table


def labels_of(life):
    return {(r.use_case, r.uid): r.outcome for r in life.store.select("use_case", "uid", "outcome").collect()}


def test_reviews_are_written_once_and_can_be_retracted(spark, sf001):
    root = new_run_dir(spark, "reviews")
    first = fj.apply_reviews(spark, sf001, root).collect()
    stored = labels_of(loop_of(spark, sf001, "", root))
    assert first and all(stored[r.use_case, r.uid] == r.new_outcome for r in first)
    written = loop_of(spark, sf001, "", root).state.read("labels", LABELS_SCHEMA).count()
    second = fj.apply_reviews(spark, sf001, root).collect()
    assert {(r.uid, r.new_outcome) for r in second} == {(r.uid, r.new_outcome) for r in first}
    assert all(r.old_outcome == r.new_outcome for r in second)
    assert loop_of(spark, sf001, "", root).state.read("labels", LABELS_SCHEMA).count() == written

    gone = fj.retract_reviewer(spark, sf001, state_dir=root).collect()
    restored = labels_of(loop_of(spark, sf001, "", root))
    assert gone and all(restored[r.use_case, r.uid] == r.new_label for r in gone)
    assert {k for k in stored if stored[k] != restored[k]} <= {(r.use_case, r.uid) for r in gone}
    assert sorted(fj.retract_reviewer(spark, sf001, state_dir=root).collect(), key=str) == sorted(gone, key=str)
    fj.apply_reviews(spark, sf001, root)
    assert labels_of(loop_of(spark, sf001, "", root)) == restored  # the verdicts stay out of later reviews
    affected = loop_of(spark, sf001, "", root).state.read("affected_models", "use_case string, name string, version bigint, uri string")
    assert {(r.use_case, r.version) for r in affected.collect()} <= {(r.use_case, v) for r in gone for v in r.versions}
    assert fj.retract_reviewer(spark, sf001, "nobody of this name").count() == 0


def test_a_retracted_multiclass_label_is_null_again(spark):
    store = spark.createDataFrame([("1", "{}", 3, None, "multiclass"), ("2", "{}", 4, None, "multiclass")], "uid string, features string, outcome int, timestamp timestamp_ntz, use_case string")
    changes = spark.createDataFrame([("multiclass", "1", None)], "use_case string, uid string, new_outcome int")
    assert {r.uid: r.outcome for r in fb.upsert_labels(store, changes).collect()} == {"1": None, "2": 4}


def test_promotions_are_logged_once(spark, sf001):
    root = new_run_dir(spark, "promotions")
    chosen = {r.use_case: r for r in fj.promote_model(spark, sf001, root).collect()}
    life = loop_of(spark, sf001, "", root)
    in_use = life.registry_view().where("in_use").select("use_case", "name", "version").distinct().collect()
    assert sorted((r.use_case, r.name, r.version) for r in in_use) == sorted((u, r.name, r.version) for u, r in chosen.items() if r.name)
    assert life.state.read("promotions", PROMOTIONS_SCHEMA).count() == len(chosen)
    assert {r.use_case: (r.name, r.version) for r in fj.promote_model(spark, sf001, root).collect()} == {u: (r.name, r.version) for u, r in chosen.items()}


def test_purged_predictions_stay_away(spark, sf001):
    root = new_run_dir(spark, "purge")
    left = fj.purge_consumed(spark, sf001, root).count()
    life = loop_of(spark, sf001, "", root)
    gone = life.state.read("purged", read_table(spark, sf001, "predictions").schema)
    assert 0 < gone.count() == read_table(spark, sf001, "predictions").count() - left
    assert fj.purge_consumed(spark, sf001, root).count() == left
    assert loop_of(spark, sf001, "", root).state.read("purged", gone.drop("run").schema).count() == gone.count()


@pytest.mark.parametrize("load, table", [(sj.load_intrusion_store, "connections"), (sj.load_malware_store, "binaries"), (sj.load_phishing_store, "webpages")])
def test_loaders_append_each_delivery_once(spark, sf001, load, table):
    root, n = new_run_dir(spark, "load"), read_table(spark, sf001, table).count()
    uids = lambda rows: sorted(int(r.uid) for r in rows.select("uid").collect())
    assert uids(load(spark, sf001, root)) == uids(load(spark, sf001, root)) == list(range(1, n + 1))
    assert uids(load(spark, sf001, root, delivery="second")) == list(range(n + 1, 2 * n + 1))


def test_incidents_end_after_a_gap(spark):
    at = lambda minutes, micros=0: datetime.datetime(2026, 3, 29, 0, 30) + datetime.timedelta(minutes=minutes, microseconds=micros)
    rows = [("intrusion", "http", at(0), True), ("intrusion", "http", at(60), False), ("intrusion", "http", at(120, 1), None),
            ("intrusion", None, at(0), True), ("intrusion", None, at(0), True), ("multiclass", "http", at(1), None)]
    records = spark.createDataFrame(rows, "use_case string, service string, timestamp timestamp_ntz, attack boolean")
    found = sorted((tuple(r[c] for c in ("use_case", "service", "started_at", "ended_at", "records", "confirmed", "refuted")) for r in incidents(records, 3600).collect()), key=str)
    assert found == sorted([("intrusion", "http", at(0), at(60), 2, 1, 1), ("intrusion", "http", at(120, 1), at(120, 1), 1, 0, 0),
                            ("intrusion", None, at(0), at(0), 2, 2, 0), ("multiclass", "http", at(1), at(1), 1, 0, 0)], key=str)
    assert incidents(records.limit(0), 3600).count() == 0


def test_equal_contents_share_a_digest(spark):
    same = ['{"a": 1, "b": "x", "id": 7}', '{"b": "x", "a": 1.0, "c": null}', '{"a": 1e0, "b": "x", "url": "u"}']
    others = ['{"a": "1", "b": "x"}', '{"a": 1.5, "b": "x"}', '{"a": 1, "b": "X"}', "{}", '{"a": 9007199254740993}', '{"a": 9007199254740992}', '{"a": true}']
    digests = [r[0] for r in spark.createDataFrame([(t,) for t in same + others], "features string").coalesce(1).select(content_digest()).collect()]
    assert len(set(digests[:3])) == 1 and len(set(digests)) == 1 + len(others)
    assert spark.createDataFrame([("[1]",), ("no json",), (None,)], "features string").select(content_digest().alias("d")).where("d IS NOT NULL").count() == 0
