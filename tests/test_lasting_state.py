"""Jobs that keep state in a folder: what they leave, and what a second call does with it."""

import duckdb
import pandas as pd
from vigil.plans.state import RunState
from vigil.plans.store_jobs import LOADERS, incremental_store_load
from vigil.session import new_run_dir
from vigil.sources.tables import read_table


def test_tables_of_unfinished_runs_do_not_count(spark):
    root = new_run_dir(spark, "state")
    first = RunState(spark, root)
    first.append("t", spark.createDataFrame([(1,)], "x int"))
    assert [r.x for r in first.read("t", "x int").collect()] == [1]
    assert RunState(spark, root).read("t", "x int").count() == 0  # stopped before it finished
    first.finish("a", {"n": 1})
    second = RunState(spark, root)
    assert [r.x for r in second.read("t", "x int").collect()] == [1]
    assert second.results() == {"a": {"n": 1}}


def test_incremental_load_continues_uids_and_loads_once(spark, sf001):
    root = new_run_dir(spark, "load")
    store = incremental_store_load(spark, sf001, root)
    old = read_table(spark, sf001, "feature_rows")
    assert old.exceptAll(store).count() == 0
    for use_case, table in zip(LOADERS, ("connections", "flows", "binaries", "webpages")):
        known = {r.uid for r in old.where(old.use_case == use_case).collect()}
        top = max((int(u) for u in known if u.isdecimal()), default=0)
        new = [r.uid for r in store.where(store.use_case == use_case).collect() if r.uid not in known]
        assert sorted(map(int, new)) == list(range(top + 1, top + 1 + read_table(spark, sf001, table).count()))
    assert incremental_store_load(spark, sf001, root).count() == store.count()
    assert incremental_store_load(spark, sf001, root, delivery="second").count() == 2 * store.count() - old.count()


def months_by_hand(root):
    """(month, reviewed, wrong, purged) of the intrusion loop, one record at a time."""
    store, preds, verdicts = (pd.read_parquet(f"{root}/{t}.parquet").query("use_case == 'intrusion'")
                              for t in ("feature_rows", "predictions", "verdicts"))
    verdicts = verdicts.assign(verdict=verdicts["verdict"].str.strip().str.lower())
    months = sorted(set(preds["scored_at"].dt.to_period("M")) | set(verdicts["reviewed_at"].dt.to_period("M")))
    written, gone, out = {}, set(), []
    for month in months:
        end = (month + 1).to_timestamp()
        labels = store[store["timestamp"] < end].drop_duplicates("uid").set_index("uid")["outcome"].to_dict()
        labels |= written
        seen = preds[(preds["scored_at"] < end) & ~preds.index.isin(gone)]
        judged = verdicts[(verdicts["reviewed_at"] < end) & verdicts["verdict"].isin(["correct", "incorrect"])]
        latest = seen.fillna({"model_version": -1}).sort_values(["scored_at", "model_version", "outcome"]).groupby("uid")["outcome"].last()
        for uid, verdict in judged.sort_values(["reviewed_at", "verdict_id"]).groupby("uid")["verdict"].last().items():
            if uid in labels and uid in latest:
                written[uid] = labels[uid] = latest[uid] if verdict == "correct" else 1 - latest[uid]
        known = seen[seen["uid"].map(labels).isin([0, 1])]
        wrong = int((known["uid"].map(labels) != known["outcome"]).sum())
        purged = len(known) if len(known) >= 10 or wrong > 2 else 0
        if purged:
            gone |= set(known.index)
        out.append((month.start_time.date(), len(known), wrong, purged))
    return out
