"""Classification metrics, all derived from one confusion count per (group, label, prediction).

The only pass over the scored rows is ``groupBy(..., label, prediction).count()``;
everything else works on that small table, so metrics cost the same as one
aggregate whatever the number of rows.  A zero denominator gives 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _ratio(a, b):
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def confusion_cells(pairs: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    return pairs.groupBy(*group, "label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def per_class(cells: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """support, predicted, tp, precision, recall, f1 per class seen as label or prediction."""
    contrib = cells.select(
        *group,
        F.explode(
            F.array(
                F.struct(F.col("label").alias("cls"), F.col("n").alias("support"), F.lit(0).cast("bigint").alias("predicted"),
                         F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0).alias("tp")),
                F.struct(F.col("prediction").alias("cls"), F.lit(0).cast("bigint").alias("support"), F.col("n").alias("predicted"),
                         F.lit(0).cast("bigint").alias("tp")),
            )
        ).alias("c"),
    ).select(*group, "c.*")
    agg = contrib.groupBy(*group, "cls").agg(F.sum("support").alias("support"), F.sum("predicted").alias("predicted"), F.sum("tp").alias("tp"))
    return agg.select(
        *group, "cls", "support", "predicted", "tp",
        _ratio(F.col("tp"), F.col("predicted")).alias("precision"),
        _ratio(F.col("tp"), F.col("support")).alias("recall"),
        _ratio(2 * F.col("tp"), F.col("support") + F.col("predicted")).alias("f1"),
    )


def binary_metrics(pairs: DataFrame, group: Sequence[str] = (), positive: int = 1) -> DataFrame:
    """n, accuracy, and precision, recall and F1 of the positive class."""
    c = confusion_cells(pairs, group)
    tp = F.sum(F.when((F.col("label") == positive) & (F.col("prediction") == positive), F.col("n")).otherwise(0))
    fp = F.sum(F.when((F.col("label") != positive) & (F.col("prediction") == positive), F.col("n")).otherwise(0))
    fn = F.sum(F.when((F.col("label") == positive) & (F.col("prediction") != positive), F.col("n")).otherwise(0))
    ok = F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0))
    agg = c.groupBy(*group).agg(F.sum("n").alias("n"), ok.alias("_ok"), tp.alias("_tp"), fp.alias("_fp"), fn.alias("_fn"))
    return agg.select(
        *group, "n",
        _ratio(F.col("_ok"), F.col("n")).alias("accuracy"),
        _ratio(F.col("_tp"), F.col("_tp") + F.col("_fp")).alias("precision"),
        _ratio(F.col("_tp"), F.col("_tp") + F.col("_fn")).alias("recall"),
        _ratio(2 * F.col("_tp"), 2 * F.col("_tp") + F.col("_fp") + F.col("_fn")).alias("f1"),
    )


def _totals(cells: DataFrame, group: Sequence[str]) -> DataFrame:
    return cells.groupBy(*group).agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)).alias("_ok")
    ).withColumn("accuracy", _ratio(F.col("_ok"), F.col("n")))


def macro_metrics(pairs: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """n, accuracy and unweighted means of per-class precision, recall and F1."""
    if not group:
        return macro_metrics(pairs.withColumn("_g", F.lit(1)), ["_g"]).drop("_g")
    cells = confusion_cells(pairs, group)
    pc = per_class(cells, group).groupBy(*group).agg(
        F.avg("precision").alias("macro_precision"), F.avg("recall").alias("macro_recall"), F.avg("f1").alias("macro_f1")
    )
    tot = _totals(cells, group)
    return tot.join(pc, list(group)).select(
        *group, "n", "accuracy", "macro_precision", "macro_recall", "macro_f1")


def weighted_f1(pairs: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    cells = confusion_cells(pairs, group)
    pc = per_class(cells, group)
    return pc.groupBy(*group).agg(
        F.sum("support").alias("n"), _ratio(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("weighted_f1")
    )


def classification_report(pairs: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Per-class rows plus 'accuracy', 'macro avg' and 'weighted avg'."""
    if not group:
        return classification_report(pairs.withColumn("_g", F.lit(1)), ["_g"]).drop("_g")
    cells = confusion_cells(pairs, group)
    pc = per_class(cells, group)
    classes = pc.select(*group, F.col("cls").cast("string").alias("row_name"), "precision", "recall", "f1", F.col("support").cast("bigint"))
    avgs = pc.groupBy(*group).agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        _ratio(F.sum(F.col("precision") * F.col("support")), F.sum("support")).alias("wp"),
        _ratio(F.sum(F.col("recall") * F.col("support")), F.sum("support")).alias("wr"),
        _ratio(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("wf"),
        F.sum("support").alias("support"),
    )
    tot = _totals(cells, group)
    both = avgs.join(tot.drop("n"), list(group))
    summary = both.select(
        *group,
        F.inline(F.array(
            F.struct(F.lit("macro avg").alias("row_name"), F.col("mp").alias("precision"), F.col("mr").alias("recall"), F.col("mf").alias("f1"), F.col("support")),
            F.struct(F.lit("weighted avg").alias("row_name"), F.col("wp").alias("precision"), F.col("wr").alias("recall"), F.col("wf").alias("f1"), F.col("support")),
            F.struct(F.lit("accuracy").alias("row_name"), F.col("accuracy").alias("precision"), F.col("accuracy").alias("recall"), F.col("accuracy").alias("f1"), F.col("support")),
        )),
    )
    return classes.unionByName(summary)


def confusion_matrix(pairs: DataFrame, base_classes: DataFrame, group: Sequence[str] = ("use_case",)) -> DataFrame:
    """Counts per (label, prediction) over the full class grid, zero cells included.

    ``base_classes`` holds (group..., cls) of the classes every group always
    shows; classes seen in the pairs are added.  The grid is built from the
    handful of classes per group, never from rows.
    """
    cells = confusion_cells(pairs, group)
    seen = cells.select(*group, F.explode(F.array("label", "prediction")).alias("cls"))
    active = cells.select(*group).distinct()
    classes = base_classes.join(active, list(group)).unionByName(seen).distinct()
    per_group = classes.groupBy(*group).agg(F.array_sort(F.collect_set("cls")).alias("_cls"))
    grid = per_group.select(*group, F.explode("_cls").alias("label"), "_cls").select(*group, "label", F.explode("_cls").alias("prediction"))
    return grid.join(cells, [*group, "label", "prediction"], "left").select(
        *group, F.col("label").cast("int"), F.col("prediction").cast("int"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
