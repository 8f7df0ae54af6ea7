"""Image store and annotation tables.  Image bytes stay opaque: nothing here decodes them.

The store is a binary-file listing (path, modification_time, length, content),
as Spark's ``binaryFile`` source produces.  Label files hold one line per box,
'class x_center y_center width height' in 0..1; '1 0 0 0 0' means no object.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.columns import unit_hash
from vigil.session import ship_package

IMAGE_EXTENSIONS = (".jpg", ".png")
NO_OBJECT_LINE = "1 0 0 0 0"
IOU_THRESHOLDS = tuple(round(0.5 + 0.05 * i, 2) for i in range(10))


def _folder(c: Column) -> Column:
    return F.regexp_extract(c, r"^(.*)/[^/]*$", 1)


def _name(c: Column) -> Column:
    return F.regexp_extract(c, r"([^/]*)$", 1)


def image_pairs(files: DataFrame) -> DataFrame:
    """(folder, stem, image_path, label_path, image_length) for images with a same-stem label file."""
    p = F.col("path")
    images = files.where(p.endswith(".jpg") | p.endswith(".png")).select(
        F.col("path").alias("image_path"), F.col("length").alias("image_length"),
        F.regexp_replace("path", r"\.(jpg|png)$", ".txt").alias("label_path"))
    labels = files.where(p.endswith(".txt")).select(F.col("path").alias("label_path"))
    pairs = images.join(labels, "label_path")
    return pairs.select(
        _folder(F.col("image_path")).alias("folder"),
        F.regexp_replace(_name(F.col("image_path")), r"\.(jpg|png)$", "").alias("stem"),
        "image_path", "label_path", "image_length")


def split_pairs(pairs: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Two rows per pair (image file and label file) with the pair's split, from seed and image path."""
    split = F.when(unit_hash(seed, "image_path") < test_share, "test").otherwise("train")
    both = pairs.select("image_path", "label_path", split.alias("split"))
    return both.select(F.explode(F.array("image_path", "label_path")).alias("path"), "image_path", "split")


def normalize_boxes(marks: DataFrame) -> DataFrame:
    """Corner clicks to normalised boxes; any missing corner means 'no object' (class 1, zeros)."""
    w, h = F.col("image_width").cast("double"), F.col("image_height").cast("double")
    x1, y1, x2, y2 = (F.col(c).cast("double") for c in ("x1", "y1", "x2", "y2"))
    empty = x1.isNull() | y1.isNull() | x2.isNull() | y2.isNull()

    def val(expr):
        return F.when(empty, F.lit(0.0)).otherwise(expr)

    return marks.select(
        "image",
        F.when(empty, 1).otherwise(0).cast("int").alias("class"),
        val((x1 + x2) / 2 / w).alias("x_center"),
        val((y1 + y2) / 2 / h).alias("y_center"),
        val(F.abs(x2 - x1) / w).alias("width"),
        val(F.abs(y2 - y1) / h).alias("height"),
    )


def _num(c: Column) -> Column:
    """Plain text of a box number: integers without a fraction, others in Spark's shortest form."""
    return F.when(c == F.floor(c), c.cast("bigint").cast("string")).otherwise(c.cast("string"))


def annotation_texts(boxes: DataFrame) -> DataFrame:
    """One label text per image: a line per distinct box ordered by position; only
    boxes when an image has both boxes and no-object rows."""
    b = boxes.dropDuplicates()
    has_box = F.max(F.col("class") == 0).over(Window.partitionBy("image"))
    b = b.withColumn("_has", has_box).where(~F.col("_has") | (F.col("class") == 0))
    line = F.concat_ws(" ", F.col("class").cast("string"), _num(F.col("x_center")), _num(F.col("y_center")), _num(F.col("width")), _num(F.col("height")))
    per = b.groupBy("image").agg(F.array_sort(F.collect_list(F.struct("x_center", "y_center", "width", "height", line.alias("line")))).alias("_l"))
    return per.select("image", F.concat("image", F.lit(".txt")).alias("label_path"),
                      F.array_join(F.transform("_l", lambda s: s["line"]), "\n").alias("text"))


def annotation_lines(files: DataFrame) -> DataFrame:
    """Rows per non-blank line of paired label files: (label_path, line, class, x, y, w, h)."""
    pairs = image_pairs(files).select("label_path").distinct()
    texts = files.where(F.col("path").endswith(".txt")).join(pairs, files["path"] == pairs["label_path"], "left_semi")
    lines = texts.select(
        F.col("path").alias("label_path"),
        F.filter(F.transform(F.split(F.col("content").cast("string"), "\n"), lambda l: F.regexp_replace(l, "\r$", "")),
                 lambda l: F.trim(l) != "").alias("_lines"))
    rows = lines.select("label_path", F.posexplode("_lines").alias("_i", "_t"))
    parts = F.split(F.trim("_t"), r"\s+")
    return rows.select(
        "label_path", (F.col("_i") + 1).cast("int").alias("line"),
        parts[0].cast("double").cast("int").alias("class"),
        *[parts[i].cast("double").alias(n) for i, n in enumerate(("x_center", "y_center", "width", "height"), start=1)])


def uploads(files: DataFrame) -> DataFrame:
    """Files under an 'incoming/' folder ending in '.jpg'; uid is the file name without '.jpg'."""
    p = F.col("path")
    up = files.where(p.rlike(r"(^|/)incoming/[^/]+\.jpg$"))
    return up.select(F.regexp_extract("path", r"([^/]+)\.jpg$", 1).alias("uid"), "path", "content",
                     _folder(_folder(F.col("path"))).alias("batch"))


def image_messages(files: DataFrame) -> DataFrame:
    """{uid, image: base64 without line breaks} per upload, checked by decoding it back."""
    up = uploads(files)
    b64 = F.regexp_replace(F.base64("content"), r"[\r\n]", "")
    msg = up.select("uid", "content", F.to_json(F.struct(F.col("uid"), b64.alias("image"))).alias("message"))
    back = F.unbase64(F.get_json_object("message", "$.image"))
    return msg.select("uid", "message", F.coalesce(back == F.col("content"), F.lit(False)).alias("roundtrip_ok"))


def detections_to_outcome(files: DataFrame, detections: DataFrame, version) -> DataFrame:
    """Outcome 1 when the in-use detector version found any box in the upload, stored unreviewed (2)."""
    up = uploads(files).select("uid")
    hits = detections.where(F.col("model_version") == F.lit(version)).select(F.col("image").alias("uid")).distinct().withColumn("_hit", F.lit(1))
    return up.join(hits, "uid", "left").select(
        "uid", F.when(F.col("_hit").isNotNull(), 1).otherwise(0).cast("smallint").alias("outcome"),
        F.lit(2).cast("smallint").alias("confirmed"), F.lit(version).cast("bigint").alias("model_version"))


# ------------------------------------------------------------------ mAP ---

BOX = ("x_center", "y_center", "width", "height")
MATCH_SCHEMA = "model_version bigint, class int, t int, image string, confidence double, x_center double, y_center double, tp int"


def _overlaps(boxes: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """Intersection over union of every box with every true one."""
    a, b = boxes[:, None, :], truth[None, :, :]
    low = np.maximum(a[..., :2] - a[..., 2:] / 2, b[..., :2] - b[..., 2:] / 2)
    high = np.minimum(a[..., :2] + a[..., 2:] / 2, b[..., :2] + b[..., 2:] / 2)
    sides = np.maximum(0.0, high - low)
    inter = sides[..., 0] * sides[..., 1]
    union = a[..., 2] * a[..., 3] + b[..., 2] * b[..., 3] - inter
    return np.divide(inter, union, out=np.zeros_like(inter), where=union > 0)


def _hits(boxes: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """Per threshold and box, in the order given: 1 if the free true box of highest overlap reaches the threshold.

    A box that overlaps no true one enough can't match whatever is free, so only the others are gone through."""
    hits = np.zeros((len(IOU_THRESHOLDS), len(boxes)), dtype=np.int32)
    if not len(truth):
        return hits
    near: list[tuple[int, np.ndarray]] = []
    for start in range(0, len(boxes), 1_000):  # bounds the memory of an image with very many boxes
        overlaps = _overlaps(boxes[start:start + 1_000], truth)
        near += [(start + i, overlaps[i].copy()) for i in np.flatnonzero(overlaps.max(axis=1) >= IOU_THRESHOLDS[0] - 1e-12)]
    for t, threshold in enumerate(IOU_THRESHOLDS):
        free = np.ones(len(truth), dtype=bool)
        for i, overlap in near:
            j = int(np.where(free, overlap, -1.0).argmax())
            if free[j] and overlap[j] >= threshold - 1e-12:
                hits[t, i], free[j] = 1, False
    return hits


def _boxes(lists: pa.ListArray) -> list[np.ndarray]:
    """Each list's boxes as a matrix with one row a box."""
    numbers = np.column_stack([f.to_numpy(zero_copy_only=False) for f in lists.values.flatten()])
    ends = lists.offsets.to_numpy()
    return [numbers[a:b] for a, b in zip(ends[:-1], ends[1:])]


def _matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per detection and threshold, from rows that hold an image's detections and true boxes of one class."""
    schema = pa.schema([("model_version", pa.int64()), ("class", pa.int32()), ("t", pa.int32()), ("image", pa.string()),
                        ("confidence", pa.float64()), ("x_center", pa.float64()), ("y_center", pa.float64()), ("tp", pa.int32())])
    for batch in batches:
        if not batch.num_rows:
            continue
        found, hits = [], []
        for detected, truth in zip(_boxes(batch.column("detected")), _boxes(batch.column("truth"))):
            detected = detected[np.lexsort((detected[:, 2], detected[:, 1], -detected[:, 0]))]
            found.append(detected)
            hits.append(_hits(detected[:, 1:], truth))
        group = pa.array(np.repeat(np.arange(batch.num_rows), [len(d) for d in found]))
        keys = [batch.column(c).take(group) for c in ("model_version", "class", "image")]
        numbers, tp = np.concatenate(found), np.concatenate(hits, axis=1)
        for t in range(len(IOU_THRESHOLDS)):
            yield pa.RecordBatch.from_arrays(
                [keys[0], keys[1], pa.array(np.full(len(numbers), t, dtype=np.int32)), keys[2], *[pa.array(numbers[:, i]) for i in range(3)], pa.array(tp[t])],
                schema=schema)


def match_boxes(detections: DataFrame, truth: DataFrame) -> DataFrame:
    """Greedy matching by confidence within each image, version, class and threshold; tp is 1 for a detection that found a box."""
    ship_package(truth.sparkSession)
    number = {c: F.col(c).cast("double").alias(c) for c in ("confidence", *BOX)}
    found = detections.where("model_version IS NOT NULL AND class IS NOT NULL").groupBy(
        "image", F.col("model_version").cast("bigint").alias("model_version"), F.col("class").cast("int").alias("class")
    ).agg(F.collect_list(F.struct(*number.values())).alias("detected"))
    boxes = truth.groupBy("image", "class").agg(F.collect_list(F.struct(*[number[c] for c in BOX])).alias("truth"))
    none = F.array().cast(boxes.schema["truth"].dataType)
    both = found.join(boxes, ["image", "class"], "left").withColumn("truth", F.coalesce("truth", none))
    return both.select("image", "model_version", "class", "detected", "truth").mapInArrow(_matched, MATCH_SCHEMA)


def detection_map(truth: DataFrame, detections: DataFrame) -> DataFrame:
    """mAP at IoU 0.5, 0.75 and 0.5:0.95 per detector version (101-point interpolated AP per class).

    Matching is per image, version and class (one row holds its boxes); precision/recall come from running counts in confidence order per
    (version, class, threshold), computed over range partitions so no curve
    sits in one task; the interpolated envelope needs only the best precision
    per recall percentile, 101 rows per curve.
    """
    gt = truth.where(~((F.col("class") == 1) & (F.col("x_center") == 0) & (F.col("y_center") == 0) & (F.col("width") == 0) & (F.col("height") == 0)))
    gt = gt.select(F.col("stem").alias("image"), "class", "x_center", "y_center", "width", "height")
    images = truth.select(F.col("stem").alias("image")).distinct()
    dets = detections.join(images, "image", "left_semi").select("image", "model_version", "class", "x_center", "y_center", "width", "height", "confidence")
    matched = match_boxes(dets, gt)
    n_gt = gt.groupBy("class").agg(F.count(F.lit(1)).alias("n_gt"))
    from vigil.operators.store import prefix_sums

    order = [F.desc("confidence"), F.asc("image"), F.asc("x_center"), F.asc("y_center")]
    running = prefix_sums(matched, ["model_version", "class", "t"], order, ["tp"])
    curve = running.withColumnRenamed("cum_tp", "_tp").withColumnRenamed("cum_rows", "_k").join(n_gt, "class")
    curve = curve.withColumn("prec", F.col("_tp") / F.col("_k")).withColumn("lvl", F.floor(F.col("_tp") * 100 / F.col("n_gt")).cast("int"))
    best = curve.groupBy("model_version", "class", "t", "lvl").agg(F.max("prec").alias("p"))
    levels = best.select("model_version", "class", "t").distinct().withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(100))))
    env = levels.join(best, ["model_version", "class", "t"]).where(F.col("lvl") >= F.col("k")).groupBy("model_version", "class", "t", "k").agg(F.max("p").alias("p"))
    ap = env.groupBy("model_version", "class", "t").agg((F.sum("p") / 101).alias("ap"))
    # A class with ground truth but no detection of a version has AP 0, so the
    # class mean is the AP sum over the number of classes with ground truth.
    n_classes = max(n_gt.count(), 1)
    sums = ap.groupBy("model_version", "t").agg(F.sum("ap").alias("_s"))
    vt = detections.select("model_version").distinct().withColumn("t", F.explode(F.sequence(F.lit(0), F.lit(len(IOU_THRESHOLDS) - 1))))
    per_t = vt.join(sums, ["model_version", "t"], "left").select("model_version", "t", (F.coalesce("_s", F.lit(0.0)) / n_classes).alias("m"))
    return per_t.groupBy("model_version").agg(
        F.max(F.when(F.col("t") == 0, F.col("m"))).alias("map50"),
        F.max(F.when(F.col("t") == 5, F.col("m"))).alias("map75"),
        F.avg("m").alias("map50_95"),
    )
