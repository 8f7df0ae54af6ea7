"""Two-nearest-neighbour classification: exact blocked search and an LSH search.

Exact search never materialises all (test, train) pairs: both sides are cut
into blocks, each (test block, train block) task computes its distances with
NumPy and emits only each test row's k best, and a final aggregate keeps the k
best over blocks.  The work is quadratic by nature; the memory per task and the
shuffled rows are bounded by the block size.

The approximate search cuts the training rows into cells, one around each of about
sqrt(n) training rows, and compares a test row with the cells nearest to it only.
The pairs compared per test row grow with sqrt(n).  Oversized cells are cut into
blocks like the exact search.  Test rows left with fewer than k candidates fall
back to the exact search, so every test row gets k neighbours.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.session import new_run_dir, ship_package

CAND_SCHEMA = "uid string, n_uid string, n_label int, d double"


def _empty() -> pd.DataFrame:
    return pd.DataFrame({"uid": pd.Series([], dtype=object), "n_uid": pd.Series([], dtype=object),
                         "n_label": pd.Series([], dtype="int32"), "d": pd.Series([], dtype="float64")})


def _top_k_in_block(k: int):
    def run(test: pd.DataFrame, train: pd.DataFrame) -> pd.DataFrame:
        if test.empty or train.empty:
            return _empty()
        xt = np.stack(test["x"].to_numpy()).astype(np.float64)
        xr = np.stack(train["x"].to_numpy()).astype(np.float64)
        ruid = train["uid"].to_numpy().astype(str)
        rlab = train["label"].to_numpy()
        order_uid = np.argsort(ruid, kind="stable")
        xr, ruid, rlab = xr[order_uid], ruid[order_uid], rlab[order_uid]
        out_u, out_n, out_l, out_d = [], [], [], []
        step = max(1, 4_000_000 // max(1, xr.shape[0] * xr.shape[1]))
        for s in range(0, xt.shape[0], step):
            block = xt[s:s + step]
            d = np.sqrt(((block[:, None, :] - xr[None, :, :]) ** 2).sum(axis=2))
            # Stable sort on distance keeps uid order among equal distances.
            idx = np.argsort(d, axis=1, kind="stable")[:, :k]
            for i in range(block.shape[0]):
                for j in idx[i]:
                    out_u.append(test["uid"].iat[s + i])
                    out_n.append(ruid[j])
                    out_l.append(int(rlab[j]))
                    out_d.append(float(d[i, j]))
        return pd.DataFrame({"uid": pd.Series(out_u, dtype=object), "n_uid": pd.Series(out_n, dtype=object),
                             "n_label": pd.Series(out_l, dtype="int32"), "d": pd.Series(out_d, dtype="float64")})

    return run


def _best_k(cands: DataFrame, k: int) -> DataFrame:
    """The k best (distance, then neighbour uid) per test uid, as n1/d1, n2/d2 ..."""
    w = Window.partitionBy("uid").orderBy("d", "n_uid")
    ranked = cands.dropDuplicates(["uid", "n_uid"]).withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    return ranked.groupBy("uid").agg(F.array_sort(F.collect_list(F.struct("_r", "n_uid", "n_label", "d"))).alias("nb"))


def _fresh(df: DataFrame) -> DataFrame:
    """Re-alias every column so two sides derived from one frame can be co-grouped."""
    return df.select(*[F.col(c).alias(c) for c in df.columns])


def _blocked(test: DataFrame, train: DataFrame, k: int, group: list[str], n_test_blocks: int, n_train_blocks: int) -> DataFrame:
    tb = test.withColumn("_tb", F.pmod(F.xxhash64("uid"), F.lit(n_test_blocks))).withColumn("_rb", F.explode(F.sequence(F.lit(0), F.lit(n_train_blocks - 1))))
    rb = train.withColumn("_rb", F.pmod(F.xxhash64("uid"), F.lit(n_train_blocks))).withColumn("_tb", F.explode(F.sequence(F.lit(0), F.lit(n_test_blocks - 1))))
    keys = group + ["_tb", "_rb"]
    tb, rb = _fresh(tb), _fresh(rb)
    ship_package(test.sparkSession)
    return tb.groupBy(*keys).cogroup(rb.groupBy(*keys)).applyInPandas(_top_k_in_block(k), CAND_SCHEMA)


def exact_neighbours(test: DataFrame, train: DataFrame, k: int = 2, block_rows: int = 2048) -> DataFrame:
    """(uid, nb: array of k (rank, n_uid, n_label, d)) by exact Euclidean distance; ties by uid."""
    test = test.select("uid", F.col("features").alias("x"))
    train = train.select("uid", "label", F.col("features").alias("x"))
    n_test, n_train = test.count(), train.count()
    tblocks = max(1, math.ceil(n_test / block_rows))
    rblocks = max(1, math.ceil(n_train / block_rows))
    return _best_k(_blocked(test, train, k, [], tblocks, rblocks), k)


def nearest_cells(pivots: np.ndarray, rows: np.ndarray, cells: int) -> np.ndarray:
    """The numbers of the ``cells`` nearest pivots of each row, nearest first."""
    d = (pivots ** 2).sum(axis=1) - 2 * rows @ pivots.T  # the row's own length does not change the order
    return np.argsort(d, axis=1, kind="stable")[:, :cells]


def approx_neighbours(test: DataFrame, train: DataFrame, k: int = 2, probes: int = 8, block_rows: int = 2048) -> DataFrame:
    """k near neighbours from the ``probes`` nearest cells; exact fallback for rows short of candidates.

    Of training rows with equal features only the k smallest uids can be neighbours, so the others
    are left out before the search and no cell fills up with copies.
    """
    spark = test.sparkSession
    ship_package(spark)
    copies = Window.partitionBy("x").orderBy("uid")
    tr = train.select("uid", "label", F.col("features").alias("x")).withColumn("_r", F.row_number().over(copies)).where(F.col("_r") <= k).drop("_r")
    path = new_run_dir(spark, "neighbours") + "/train"  # written once, as the steps below read it several times
    tr.write.parquet(path)
    tr = spark.read.schema(tr.schema).parquet(path)
    te = test.select("uid", F.col("features").alias("x"))
    wanted = math.ceil(math.sqrt(tr.count()))
    picked = tr.select("x", "uid").orderBy(F.xxhash64("uid"), "uid").limit(wanted).collect()
    if not picked:
        return exact_neighbours(test, train, k, block_rows)
    pivots = spark.sparkContext.broadcast(np.unique(np.array([r.x for r in picked], np.float64), axis=0))

    def in_cells(df: DataFrame, cells: int) -> DataFrame:
        @F.pandas_udf("array<int>")
        def nearest(x: pd.Series) -> pd.Series:
            # a few rows at a time, so that the distances to many pivots stay small
            step = max(1, 4_000_000 // len(pivots.value))
            parts = [nearest_cells(pivots.value, np.stack(x.iloc[i:i + step].to_numpy()), cells) for i in range(0, len(x), step)]
            return pd.Series([row.astype(np.int32) for part in parts for row in part], dtype=object)

        return df.withColumn("_bk", F.explode(nearest("x")))

    trb, teb = in_cells(tr, 1), in_cells(te, probes)
    # Oversized cells are cut into blocks of block_rows training rows.
    sizes = trb.groupBy("_bk").agg(F.count(F.lit(1)).alias("_n")).withColumn("_nb", F.greatest(F.lit(1), F.ceil(F.col("_n") / block_rows)).cast("int"))
    trb = trb.join(sizes, "_bk").withColumn("_rb", F.pmod(F.xxhash64("uid"), F.col("_nb"))).withColumn("_tb", F.lit(0))
    teb = teb.join(sizes, "_bk").withColumn("_rb", F.explode(F.sequence(F.lit(0), F.col("_nb") - 1))).withColumn("_tb", F.lit(0))
    keys = ["_bk", "_tb", "_rb"]
    trb = _fresh(trb.select(*keys, "uid", "label", "x"))
    teb = _fresh(teb.select(*keys, "uid", "x"))
    cands = teb.groupBy(*keys).cogroup(trb.groupBy(*keys)).applyInPandas(_top_k_in_block(k), CAND_SCHEMA)
    best = _best_k(cands, k)
    short = test.select("uid").join(best.where(F.size("nb") >= k).select("uid"), "uid", "left_anti")
    if short.limit(1).count() == 0:
        return best
    rest = exact_neighbours(test.join(short, "uid", "left_semi"), train, k, block_rows)
    return best.join(short, "uid", "left_anti").unionByName(rest)


def vote(nb: DataFrame, test: DataFrame) -> DataFrame:
    """Two-neighbour vote: their common class, else the smaller class code."""
    out = nb.join(test.select("uid", "label"), "uid")
    a, b = F.col("nb")[0], F.col("nb")[1]
    pred = F.when(F.size("nb") < 2, a["n_label"]).otherwise(F.least(a["n_label"], b["n_label"]))
    return out.select(
        "uid", F.col("label").cast("int"), pred.cast("int").alias("prediction"),
        a["n_uid"].alias("n1"), a["d"].alias("d1"), b["n_uid"].alias("n2"), b["d"].alias("d2"),
    )
