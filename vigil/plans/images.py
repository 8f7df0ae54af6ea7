"""Jobs over the image store, detections, corner marks and image reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.columns import LONG_MIN, is_decisive
from vigil.operators import annotations as an
from vigil.operators.feedback import latest_verdicts
from vigil.operators.registry import active_models
from vigil.plans.training import loop_of
from vigil.session import new_run_dir
from vigil.sources.files import write_files
from vigil.sources.tables import read_table


def collect_image_pairs(spark: SparkSession, root: str) -> DataFrame:
    return an.image_pairs(read_table(spark, root, "image_files"))


def split_image_pairs(spark: SparkSession, root: str, test_share: float = 0.2, seed: int = 42, out: str | None = None) -> DataFrame:
    """Assign pairs to train or test and copy both files, with their folders, under train_split/ or test_split/."""
    files = read_table(spark, root, "image_files")
    split = an.split_pairs(an.image_pairs(files), test_share, seed)
    target = out or new_run_dir(spark, "image-split")
    placed = files.join(split, "path").select(
        F.concat(F.lit(target + "/"), F.col("split"), F.lit("_split/"), F.regexp_extract("path", r"((?:[^/]+/){0,2}[^/]*)$", 1)).alias("_dest"), "content")
    write_files(placed, "_dest", "content")
    return split


def normalize_boxes(spark: SparkSession, root: str) -> DataFrame:
    return an.normalize_boxes(read_table(spark, root, "box_marks"))


def write_annotation_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Label texts of the labelled uploads, also written as files next to each upload."""
    files = read_table(spark, root, "image_files")
    texts = an.annotation_texts(an.normalize_boxes(read_table(spark, root, "box_marks")))
    target = out or new_run_dir(spark, "annotations")
    ups = an.uploads(files).select(F.col("uid").alias("image"), "batch")
    dest = texts.join(ups, "image", "left").select(
        F.concat(F.lit(target + "/"), F.coalesce(F.col("batch"), F.lit("unmatched")), F.lit("/incoming/"), F.col("label_path")).alias("_dest"),
        F.encode("text", "UTF-8").alias("_bytes"))
    write_files(dest, "_dest", "_bytes")
    return texts


def read_annotation_lines(spark: SparkSession, root: str) -> DataFrame:
    return an.annotation_lines(read_table(spark, root, "image_files"))


def image_messages(spark: SparkSession, root: str) -> DataFrame:
    return an.image_messages(read_table(spark, root, "image_files"))


def _image_version(spark, root):
    act = active_models(read_table(spark, root, "model_registry")).where(F.col("use_case") == "image").first()
    return act["version"] if act else None


def detections_to_outcome(spark: SparkSession, root: str) -> DataFrame:
    return an.detections_to_outcome(read_table(spark, root, "image_files"), read_table(spark, root, "detections"), _image_version(spark, root))


def detection_scores(spark: SparkSession, root: str, detections: DataFrame) -> DataFrame:
    """Mean average precision of ``detections`` on the annotated test images."""
    lines = an.annotation_lines(read_table(spark, root, "image_files")).where(F.col("label_path").contains("/test/"))
    return an.detection_map(lines.withColumn("stem", F.regexp_extract("label_path", r"([^/]+)\.txt$", 1)), detections)


def detection_map(spark: SparkSession, root: str) -> DataFrame:
    return detection_scores(spark, root, read_table(spark, root, "detections"))


def promote_confirmed_images(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Uploads judged correct, with their original bytes and label text, appended to the training folder."""
    files = read_table(spark, root, "image_files")
    v = latest_verdicts(read_table(spark, root, "verdicts").where(F.col("use_case") == "image"), decisive_only=False)
    ok = v.where(F.col("verdict") == "correct").select("uid")
    ups = an.uploads(files).join(ok, "uid", "left_semi")
    texts = an.annotation_texts(an.normalize_boxes(read_table(spark, root, "box_marks"))).select(F.col("image").alias("uid"), F.col("text").alias("label_text"))
    res = ups.join(texts, "uid", "left").select(
        "uid", F.concat("batch", F.lit("/train/"), "uid", F.lit(".jpg")).alias("image_path"), "content", "label_text")
    target = out or new_run_dir(spark, "promoted-images")
    write_files(res.select(F.concat(F.lit(target + "/"), "image_path").alias("_d"), "content"), "_d", "content")
    labels = res.where(F.col("label_text").isNotNull()).select(
        F.concat(F.lit(target + "/"), F.regexp_replace("image_path", r"\.jpg$", ".txt")).alias("_d"), F.encode("label_text", "UTF-8").alias("_b"))
    write_files(labels, "_d", "_b")
    return res


def _image_rows(spark, root):
    preds = read_table(spark, root, "predictions").where(F.col("use_case") == "image")
    v = latest_verdicts(read_table(spark, root, "verdicts").where(F.col("use_case") == "image"), decisive_only=True)
    return preds, v


def image_trigger(preds: DataFrame, verdicts: DataFrame, registry: DataFrame, n: int = 4) -> DataFrame:
    """Whether image predictions, with their latest decisive verdicts, call for a new detector."""
    rows = preds.join(verdicts.select("uid", "verdict"), "uid", "left")
    confirmed = F.when(F.col("verdict") == "correct", F.col("outcome")).when(F.col("verdict") == "incorrect", 1 - F.col("outcome")).otherwise(2)
    rows = rows.withColumn("confirmed", confirmed)
    agg = rows.agg(F.count_if(F.col("confirmed") != 2).alias("reviewed"),
                   F.count_if((F.col("confirmed") != 2) & (F.col("confirmed") != F.col("outcome"))).alias("wrong"))
    has = registry.where(F.col("use_case") == "image").limit(1).count() > 0
    purge = (F.col("reviewed") >= n) | (F.col("wrong") > 2)
    return agg.select("reviewed", "wrong", F.lit(has).alias("has_version"), (purge | F.lit(not has)).alias("triggered"), purge.alias("purge"))


def image_retrain_trigger(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    return image_trigger(*_image_rows(spark, root), read_table(spark, root, "model_registry"), n)


def image_retrain_cycle(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """One cycle of the image detector: check the trigger, register the new detector's measured precision,
    promote the best version and purge reviewed predictions.

    The detector is trained elsewhere; the detections of the highest model version are the new one's.
    Given ``state_dir`` again, a cycle continues from what the last one left there.
    """
    life = loop_of(spark, root, "cycle-image", state_dir)
    preds, verdicts = _image_rows(spark, root)
    preds = life.unconsumed(preds)
    trig = image_trigger(preds, verdicts, life.registry_view()).first()
    version, measured, promoted, purged = None, (None, None, None), False, 0
    if trig["triggered"]:
        version = life.next_version("image")
        images = f"{life.state.root}/files/{life.state.run}/images"
        life.state.append("image_datasets", promote_confirmed_images(spark, root, images).select(
            F.lit(version).cast("bigint").alias("version"), "uid", F.concat(F.lit(f"{images}/"), "image_path").alias("path")))
        detections = read_table(spark, root, "detections")
        newest = detections.agg(F.max("model_version")).first()[0]
        scores = detection_scores(spark, root, detections.where(F.col("model_version") == newest)).first()
        measured = (scores["map50"], scores["map75"], scores["map50_95"]) if scores else measured
        life.state.append("registry", spark.createDataFrame(
            [("image", "detector", version, f"detections/version{newest}", False, *measured)],
            "use_case string, name string, version bigint, uri string, in_use boolean, map50 double, map75 double, map50_95 double"
        ).withColumn("created_at", F.localtimestamp()))
        promoted = life.promote("image")[2]
        if trig["purge"]:
            used = preds.join(verdicts.select("uid"), "uid", "left_semi").select(preds.columns)
            purged = used.count()
            life.state.append("purged", used)
    remaining = life.unconsumed(preds).count()
    active = active_models(life.registry_view().where(F.col("use_case") == "image")).first()
    life.state.finish("cycle image")
    return spark.createDataFrame(
        [(trig["triggered"], version, *measured, promoted, active["version"] if active else None, purged, remaining)],
        "triggered boolean, version bigint, map50 double, map75 double, map50_95 double, promoted boolean, active_version bigint, "
        "purged bigint, remaining bigint")


def image_review_queue(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    from pyspark.sql import Window

    preds, _ = _image_rows(spark, root)
    decided = read_table(spark, root, "verdicts").where((F.col("use_case") == "image") & is_decisive()).select("uid").distinct()
    order = F.struct("scored_at", F.coalesce("model_version", F.lit(LONG_MIN)), "outcome")
    latest = preds.groupBy("uid").agg(F.max_by("outcome", order).alias("outcome"))
    cands = latest.join(decided, "uid", "left_anti")
    rank = F.row_number().over(Window.orderBy("uid"))
    # rank <= n is a top-n: Spark keeps n rows per partition before the single final sort.
    return cands.withColumn("rank", rank).where(F.col("rank") <= n).select("uid", "outcome", F.col("rank").cast("int"))


# Reference SQL (DuckDB) for the test suite's oracle comparisons.

COLLECT_IMAGE_PAIRS_SQL = r"""
WITH img AS (
    SELECT path AS image_path, length AS image_length, regexp_replace(path, '\.(jpg|png)$', '.txt') AS label_path
    FROM image_files WHERE path LIKE '%.jpg' OR path LIKE '%.png'
),
lab AS (SELECT path AS label_path FROM image_files WHERE path LIKE '%.txt')
SELECT regexp_extract(image_path, '^(.*)/[^/]*$', 1) AS folder,
       regexp_replace(regexp_extract(image_path, '([^/]*)$', 1), '\.(jpg|png)$', '') AS stem,
       image_path, label_path, image_length
FROM img JOIN lab USING (label_path)
"""

NORMALIZE_BOXES_SQL = """
SELECT image,
       CASE WHEN x1 IS NULL OR y1 IS NULL OR x2 IS NULL OR y2 IS NULL THEN 1 ELSE 0 END AS class,
       CASE WHEN x1 IS NULL OR y1 IS NULL OR x2 IS NULL OR y2 IS NULL THEN 0.0 ELSE (x1 + x2) / 2 / image_width END AS x_center,
       CASE WHEN x1 IS NULL OR y1 IS NULL OR x2 IS NULL OR y2 IS NULL THEN 0.0 ELSE (y1 + y2) / 2 / image_height END AS y_center,
       CASE WHEN x1 IS NULL OR y1 IS NULL OR x2 IS NULL OR y2 IS NULL THEN 0.0 ELSE abs(x2 - x1) / image_width END AS width,
       CASE WHEN x1 IS NULL OR y1 IS NULL OR x2 IS NULL OR y2 IS NULL THEN 0.0 ELSE abs(y2 - y1) / image_height END AS height
FROM box_marks
"""

IMAGE_REVIEW_QUEUE_SQL = """
WITH latest AS (
    SELECT uid, arg_max(outcome, (scored_at, coalesce(model_version, -9223372036854775808), outcome)) AS outcome
    FROM predictions WHERE use_case = 'image' GROUP BY uid
),
q AS (
    SELECT * FROM latest l WHERE NOT EXISTS (
        SELECT 1 FROM verdicts v WHERE v.use_case = 'image' AND v.uid = l.uid AND lower(trim(v.verdict)) IN ('correct', 'incorrect'))
)
SELECT * FROM (SELECT uid, outcome, row_number() OVER (ORDER BY uid)::INT AS rank FROM q) WHERE rank <= 20
"""

IMAGE_RETRAIN_TRIGGER_SQL = """
WITH v AS (
    SELECT uid, arg_max(lower(trim(verdict)), (reviewed_at, verdict_id)) AS verdict FROM verdicts
    WHERE use_case = 'image' AND lower(trim(verdict)) IN ('correct', 'incorrect') GROUP BY uid
),
r AS (
    SELECT p.outcome, CASE WHEN v.verdict = 'correct' THEN p.outcome WHEN v.verdict = 'incorrect' THEN 1 - p.outcome ELSE 2 END AS confirmed
    FROM predictions p LEFT JOIN v USING (uid) WHERE p.use_case = 'image'
),
a AS (
    SELECT count(*) FILTER (WHERE confirmed <> 2) AS reviewed, count(*) FILTER (WHERE confirmed <> 2 AND confirmed <> outcome) AS wrong,
           (SELECT count(*) > 0 FROM model_registry WHERE use_case = 'image') AS has_version
    FROM r
)
SELECT reviewed, wrong, has_version, reviewed >= 4 OR wrong > 2 OR NOT has_version AS triggered, reviewed >= 4 OR wrong > 2 AS purge FROM a
"""

DETECTIONS_TO_OUTCOME_SQL = r"""
WITH act AS (
    SELECT version FROM (
        SELECT *, row_number() OVER (ORDER BY created_at DESC, name, version DESC) AS rk FROM model_registry WHERE in_use AND use_case = 'image'
    ) WHERE rk = 1
),
up AS (SELECT regexp_extract(path, '([^/]+)\.jpg$', 1) AS uid FROM image_files WHERE regexp_matches(path, '(^|/)incoming/[^/]+\.jpg$'))
SELECT u.uid,
       CASE WHEN EXISTS (SELECT 1 FROM detections d, act WHERE d.image = u.uid AND d.model_version = act.version) THEN 1 ELSE 0 END::SMALLINT AS outcome,
       2::SMALLINT AS confirmed, (SELECT version FROM act) AS model_version
FROM up u
"""
