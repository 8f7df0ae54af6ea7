"""Session helpers: where jobs keep their intermediate tables."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def scratch_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at storage every executor can reach
    (HDFS, object store or a shared mount).  Only a local-mode session without
    the setting gets a fresh private folder, which is then recorded in the
    session so later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors before running vigil jobs on a cluster"
        )
    root = tempfile.mkdtemp(prefix="vigil-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the scratch root for one run of a job."""
    path = f"{scratch_root(spark)}/vigil-runs/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def side_by_side(spark: SparkSession, job: Callable, items: Iterable, at_once: int = 8) -> list:
    """``job`` of every item, in the order of ``items``; up to ``at_once`` run at the same time.

    For jobs of many short passes, which leave most cores idle when they run one after another."""
    ship_package(spark)  # once, before several jobs need it
    with ThreadPool(at_once) as pool:
        return pool.map(inheritable_thread_target(spark)(job), items, chunksize=1)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Arrow UDFs defined here are pickled by reference, so executors must be able
    to import ``vigil``.  Spark's driver serves a zip of the package to them, so no
    shared folder is needed.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    parent = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="vigil-"), "vigil"), "zip", parent, "vigil")
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
