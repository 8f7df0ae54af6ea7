"""How the filters of a corpus overlap, in every order that they could be applied in."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.tables import bound, text_or_empty
from vigil.sources.tables import read_table

SPACE = r"[ \t-\r]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def path_counts(n: int) -> dict[tuple[int, int], int]:
    """For every step (filters applied before, next filter): how many of the n! orders take it.

    Sets of applied filters, as bit masks, form a lattice.  One pass forward counts the ways to reach
    each set, one pass backward the ways to go on from it; their product counts a step's orders.
    """
    full = (1 << n) - 1
    steps = [(s, f) for s in range(full) for f in range(n) if not s >> f & 1]
    reach, leave = [1] + [0] * full, [0] * full + [1]
    for s, f in steps:
        reach[s | 1 << f] += reach[s]
    for s, f in reversed(steps):
        leave[s] += leave[s | 1 << f]
    return {(s, f): reach[s] * leave[s | 1 << f] for s, f in steps}


def audit(rows: DataFrame, filters: str, lost: tuple[str, ...] = ()) -> DataFrame:
    """What each filter removes, in every order of ``filters`` (one letter each, seven at most).

    ``rows`` has a column ``part``, a column ``fails`` whose bit i says that filter i removes the
    documents of the row, the number ``documents`` and one more number of documents per name in
    ``lost``.  Returned per part, filter_order and step: documents kept after the step, removed by it,
    redundant (its filter would remove them, but an earlier one did), unique_fails (only its filter
    removes them), those of ``lost`` removed by it, and shapley, its filter's removals summed over all
    orders.  A part without documents does not appear; no rows give no rows.
    """
    steps = path_counts(len(filters))
    counted = ("documents", *lost)
    cells = rows.groupBy("part", "fails").agg(*(F.sum(c).cast("long").alias(c) for c in counted))
    # A part has at most one cell for each set of filters.
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("fails", *counted)).alias("cells"))
    edges = F.array(*(F.struct(F.lit(s).alias("before"), F.lit(1 << f).alias("filter"), F.lit(w).cast("long").alias("orders")) for (s, f), w in steps.items()))
    walked = parts.select("part", "cells", F.explode(edges).alias("e")).select("part", "cells", "e.*")
    before, bit = F.col("before"), F.col("filter")

    def total(which, name: str = "documents") -> Column:
        return F.aggregate(F.filter("cells", lambda c: which(c["fails"])), F.lit(0).cast("long"), lambda n, c: n + c[name])

    def removed(fails: Column) -> Column:
        return (fails.bitwiseAND(bit) != 0) & (fails.bitwiseAND(before) == 0)

    walked = walked.select(
        "part", "before", "filter", "orders",
        total(lambda x: x.bitwiseAND(before.bitwiseOR(bit)) == 0).alias("kept"),
        total(removed).alias("removed"),
        total(lambda x: (x.bitwiseAND(bit) != 0) & (x.bitwiseAND(before) != 0)).alias("redundant"),
        total(lambda x: x == bit).alias("unique_fails"),
        *(total(removed, name).alias(name) for name in lost))
    walked = walked.withColumn("shapley", F.expr("sum(removed * orders) OVER (PARTITION BY part, filter)"))
    orders = [("".join(o), k + 1, sum(1 << filters.index(x) for x in o[:k]), 1 << filters.index(o[k])) for o in permutations(filters) for k in range(len(o))]
    listed = rows.sparkSession.createDataFrame(orders, "filter_order string, step int, before int, filter int")
    return walked.join(F.broadcast(listed), ["before", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *lost, "shapley")


def failed_rules(text: Column) -> Column:
    """Bits 0 to 3 of the rules that a text breaks: too few words, repeated words, capitals, symbols."""
    words = F.array_remove(F.split(text, SPACE), "")
    few_or_repeated = bound(words, lambda w: bound(F.size(w), lambda n: (n < 200).cast("int") + F.when(100 * F.size(F.array_distinct(w)) < 50 * n, 2).otherwise(0)))
    capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    return few_or_repeated + F.when(100 * capitals > 3 * F.length(text), 4).otherwise(0) + F.when(text.rlike("[#$%&*|]"), 8).otherwise(0)


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by language, broken rules and labels, for the rules of ``failed_rules`` and bit 4, copies.

    Of all rows with one text, across languages, the one with the smallest doc_id is no copy; of repeated
    rows one counts as first, and null ids come last.  Null texts count as empty, null languages as ''.
    A document is good or toxic if any of its rows in ``labels`` says so.  Columns: part, fails,
    documents, good_lost, toxic_lost.
    """
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"), F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    text = text_or_empty()
    read = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), failed_rules(text).alias("rules"), F.unhex(F.sha2(text, 256)).alias("digest"))
    known = read.join(marks, "doc_id", "left").na.fill(False, ["good", "toxic"])
    # A text's rows shrink to one per language and labels before they meet.
    alike = known.groupBy("digest", "part", "rules", "good", "toxic").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_id"))
    place = F.expr("row_number() OVER (PARTITION BY digest ORDER BY first_id ASC NULLS LAST, part, good, toxic)")
    first = alike.withColumn("firsts", F.when(place == 1, 1).otherwise(0))
    split = first.select("part", "good", "toxic", F.explode(F.array(
        F.struct(F.col("rules").alias("fails"), F.col("firsts").cast("long").alias("documents")),
        F.struct((F.col("rules") + 16).alias("fails"), (F.col("n") - F.col("firsts")).alias("documents")))).alias("c"))
    return split.select("part", "c.*", (F.col("good").cast("int") * F.col("c.documents")).alias("good_lost"), (F.col("toxic").cast("int") * F.col("c.documents")).alias("toxic_lost"))


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit of five filters over the table documents: A short, B repetitive, C capitals, D symbols, E copies."""
    failures = document_failures(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return audit(failures, "ABCDE", ("good_lost", "toxic_lost"))
