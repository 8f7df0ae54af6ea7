"""Human review: queues, verdicts turned into labels, tallies, feedback counts,
retraining triggers and the purge of consumed predictions.

"Latest row per key" is always an aggregate (``max_by`` over a struct that
spells out the full order), not a sorted window, so it combines map-side and
never needs a key's rows in one sorted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.columns import LONG_MIN, is_decisive, verdict_text
from vigil.plans.usecases import TABULAR, labelled_condition

KEY = ["use_case", "uid"]


def latest_verdicts(verdicts: DataFrame, decisive_only: bool) -> DataFrame:
    """One verdict per (use_case, uid): the latest by reviewed_at, ties to the larger verdict_id.

    With ``decisive_only`` the latest 'correct' or 'incorrect' row wins, so a
    later skip does not erase it; otherwise the latest row wins whatever it says.
    """
    v = verdicts.select(*KEY, verdict_text("verdict").alias("verdict"), "corrected_label", "reviewed_at", "verdict_id")
    if decisive_only:
        v = v.where(F.col("verdict").isin("correct", "incorrect"))
    latest = v.groupBy(*KEY).agg(
        F.max_by(F.struct("verdict", "corrected_label"), F.struct("reviewed_at", "verdict_id")).alias("_v")
    )
    return latest.select(*KEY, "_v.verdict", "_v.corrected_label")


def latest_predictions(predictions: DataFrame) -> DataFrame:
    """The newest prediction per (use_case, uid): by scored_at, then larger version (nulls lowest), then larger outcome."""
    order = F.struct("scored_at", F.coalesce("model_version", F.lit(LONG_MIN)), "outcome")
    return predictions.groupBy(*KEY).agg(F.max_by("outcome", order).alias("prediction"))


def labelled_store_keys(store: DataFrame) -> DataFrame:
    """(use_case, uid, label) of store rows holding a confirmed label, one row per key."""
    rows = store.where(labelled_condition()).select(*KEY, F.col("outcome").alias("label"))
    return rows.groupBy(*KEY).agg(F.min("label").alias("label"))


def scored_pairs(predictions: DataFrame, store: DataFrame) -> DataFrame:
    """Every prediction row joined to its store label; repeated predictions each count."""
    return predictions.join(labelled_store_keys(store), KEY).select(
        *KEY, F.col("label").cast("int").alias("label"), F.col("outcome").cast("int").alias("prediction"), "model_name", "model_version"
    )


def review_queue(store: DataFrame, predictions: DataFrame, verdicts: DataFrame, n: int = 50) -> DataFrame:
    """Unlabelled records with a prediction and no decisive verdict: the first n per use case by uid."""
    unlabelled = store.where(
        F.when(F.col("use_case") == "multiclass", F.col("outcome").isNull()).otherwise(F.col("outcome") == 2)
    ).select(*KEY).distinct()
    decided = verdicts.where(is_decisive()).select(*KEY).distinct()
    cands = unlabelled.join(latest_predictions(predictions), KEY).join(decided, KEY, "left_anti")
    rank = F.row_number().over(Window.partitionBy("use_case").orderBy("uid"))
    # rank <= n lets Spark keep only the top n per use case in each partition before the shuffle.
    return cands.withColumn("rank", rank).where(F.col("rank") <= n).select(*KEY, "prediction", F.col("rank").cast("int"))


def apply_reviews(store: DataFrame, predictions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """New labels from verdicts: correct confirms the prediction; incorrect flips a binary
    prediction or takes the corrected class for multiclass."""
    v = latest_verdicts(verdicts.where(F.col("use_case") != "image"), decisive_only=True)
    p = latest_predictions(predictions)
    rows = store.select(*KEY, F.col("outcome").alias("old_outcome")).join(v, KEY).join(p, KEY)
    new = (
        F.when(F.col("verdict") == "correct", F.col("prediction"))
        .when(F.col("use_case") == "multiclass", F.col("corrected_label"))
        .otherwise(F.lit(1) - F.col("prediction"))
    )
    return rows.select(*KEY, F.col("old_outcome").cast("int"), new.cast("int").alias("new_outcome")).where(
        F.col("new_outcome").isNotNull()
    ).dropDuplicates(KEY)


def retracted_labels(store: DataFrame, predictions: DataFrame, verdicts: DataFrame, reviewer: str, members: DataFrame) -> DataFrame:
    """Records whose label under all ``verdicts`` differs from the one without those of ``reviewer``.

    ``versions`` are the dataset versions whose training split holds the record, ascending.  Only
    records that the reviewer judged are looked at.
    """
    judged = verdicts.where(F.col("reviewer") == reviewer).select(*KEY).distinct()
    keys = store.select(*KEY, "outcome").join(judged, KEY, "left_semi")
    mine = verdicts.join(judged, KEY, "left_semi")
    seen = predictions.join(judged, KEY, "left_semi")
    old, new = (apply_reviews(keys, seen, v).select(*KEY, F.col("new_outcome").alias(name))
                for v, name in ((mine, "old_label"), (mine.where(~F.col("reviewer").eqNullSafe(reviewer)), "new_label")))
    unlabelled = F.when(F.col("use_case") != "multiclass", 2)
    both = old.join(new, KEY, "full").select(*KEY, *[F.coalesce(c, unlabelled).cast("int").alias(c) for c in ("old_label", "new_label")])
    changed = both.where("NOT old_label <=> new_label")
    trained = members.where("split = 'train'").join(judged, KEY, "left_semi").groupBy(*KEY).agg(F.sort_array(F.collect_set("version")).alias("versions"))
    return changed.join(trained, KEY, "left").withColumn("versions", F.coalesce("versions", F.lit([]).cast("array<bigint>")))


def upsert_labels(store: DataFrame, changes: DataFrame) -> DataFrame:
    """The store with reviewed labels written over the old outcomes; applying it twice changes nothing more.

    A new label of null makes the record unlabelled.
    """
    ch = changes.select(*KEY, "new_outcome", F.lit(True).alias("_changed"))
    outcome = F.when(F.col("_changed"), F.col("new_outcome")).otherwise(F.col("outcome"))
    return store.join(ch, KEY, "left").select("uid", "features", outcome.cast("int").alias("outcome"), "timestamp", "use_case")


def review_tally(verdicts: DataFrame) -> DataFrame:
    v = verdict_text("verdict")
    return verdicts.groupBy("use_case").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(v == "correct").alias("correct"),
        F.count_if(v == "incorrect").alias("incorrect"),
        F.count_if(~F.coalesce(v.isin("correct", "incorrect"), F.lit(False))).alias("other"),
    )


def feedback_counts(store: DataFrame, predictions: DataFrame) -> DataFrame:
    """Predictions whose record now has a label, and how many of them were wrong."""
    pairs = scored_pairs(predictions.where(F.col("use_case") != "image"), store)
    counts = pairs.groupBy("use_case").agg(
        F.count(F.lit(1)).alias("reviewed"), F.count_if(F.col("label") != F.col("prediction")).alias("wrong")
    )
    cases = store.where(F.col("use_case") != "image").select("use_case").distinct()
    return cases.join(counts, "use_case", "left").select(
        "use_case", F.coalesce("reviewed", F.lit(0)).alias("reviewed"), F.coalesce("wrong", F.lit(0)).alias("wrong")
    )


def has_version(registry: DataFrame) -> DataFrame:
    return registry.groupBy("use_case").agg(F.lit(True).alias("has_version"))


def retrain_on_count(spark, predictions: DataFrame, registry: DataFrame, use_cases=TABULAR) -> DataFrame:
    """Fire on a non-zero multiple of five predictions, or when no version exists."""
    cases = spark.createDataFrame([(u,) for u in use_cases], "use_case string")
    counts = predictions.groupBy("use_case").agg(F.count(F.lit(1)).alias("predictions"))
    out = cases.join(counts, "use_case", "left").join(has_version(registry), "use_case", "left").select(
        "use_case", F.coalesce("predictions", F.lit(0)).alias("predictions"), F.coalesce("has_version", F.lit(False)).alias("has_version")
    )
    fired = ((F.col("predictions") > 0) & (F.col("predictions") % 5 == 0)) | ~F.col("has_version")
    return out.withColumn("triggered", fired)


def retrain_on_feedback(spark, store: DataFrame, predictions: DataFrame, registry: DataFrame, n: int = 10, use_cases=TABULAR) -> DataFrame:
    """Fire on n reviewed predictions, more than two wrong, or no version; purge only on the first two."""
    cases = spark.createDataFrame([(u,) for u in use_cases], "use_case string")
    fb = feedback_counts(store, predictions)
    out = cases.join(fb, "use_case", "left").join(has_version(registry), "use_case", "left").select(
        "use_case",
        F.coalesce("reviewed", F.lit(0)).alias("reviewed"),
        F.coalesce("wrong", F.lit(0)).alias("wrong"),
        F.coalesce("has_version", F.lit(False)).alias("has_version"),
    )
    by_count = F.col("reviewed") >= n
    by_wrong = F.col("wrong") > 2
    reason = F.when(by_count, "reviewed").when(by_wrong, "wrong").when(~F.col("has_version"), "no_version")
    return out.select(
        "*", (by_count | by_wrong | ~F.col("has_version")).alias("triggered"), reason.alias("reason"), (by_count | by_wrong).alias("purge")
    )


def purge_consumed(store: DataFrame, predictions: DataFrame) -> DataFrame:
    """Predictions whose record has no label yet (including uploads and uids absent from the store)."""
    return predictions.join(labelled_store_keys(store).select(*KEY), KEY, "left_anti").select(predictions.columns)


def online_accuracy(predictions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Accuracy of each deployed model version on predictions reviewers have judged."""
    v = latest_verdicts(verdicts, decisive_only=False).where(F.col("verdict").isin("correct", "incorrect"))
    judged = predictions.where(F.col("model_name").isNotNull()).join(v, KEY)
    return judged.groupBy("use_case", "model_name", "model_version").agg(
        F.count(F.lit(1)).alias("judged"), F.count_if(F.col("verdict") == "correct").alias("correct")
    ).withColumn("accuracy", F.col("correct") / F.col("judged"))


def reviewer_agreement(verdicts: DataFrame) -> DataFrame:
    """How often each reviewer agrees with all others who judged the same record.

    A reviewer's latest decisive verdict on a record counts.
    """
    v = verdicts.where(is_decisive()).select(*KEY, "reviewer", verdict_text("verdict").alias("verdict"), "reviewed_at", "verdict_id")
    own = v.groupBy(*KEY, "reviewer").agg((F.max_by("verdict", F.struct("reviewed_at", "verdict_id")) == "incorrect").alias("no"))
    record = Window.partitionBy(*KEY)
    judges, against = F.count(F.lit(1)).over(record), F.count_if("no").over(record)
    seen = own.select("reviewer", "no", (judges > 1).alias("shared"), ((judges > 1) & against.isin(F.lit(0), judges)).alias("agreed"))
    return seen.groupBy("reviewer").agg(
        F.count(F.lit(1)).alias("judged"), F.count_if("no").alias("rejected"), F.count_if("shared").alias("shared"),
        F.count_if("agreed").alias("agreed")).withColumn("agreement", F.try_divide("agreed", "shared"))


def table_counts(store: DataFrame, predictions: DataFrame, registry: DataFrame) -> DataFrame:
    """Counts the triggers read: predictions, labelled and unlabelled store rows, versions."""
    p = predictions.groupBy("use_case").agg(F.count(F.lit(1)).alias("predictions"))
    lab = labelled_condition()
    s = store.groupBy("use_case").agg(
        F.count_if(lab).alias("labelled"), F.count_if(~F.coalesce(lab, F.lit(False))).alias("unlabelled")
    )
    r = registry.groupBy("use_case").agg(F.count_distinct("version").alias("versions"))
    out = p.join(s, "use_case", "full").join(r, "use_case", "full")
    return out.select("use_case", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("predictions", "labelled", "unlabelled", "versions")])
