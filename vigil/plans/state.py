"""Tables that the retraining loop keeps from one run to the next.

Every run appends to folders of its own.  They count for other runs only once the run has finished,
so a run that stops half-way leaves nothing behind that a later one would read.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from vigil.sources.tables import read_or_empty

RUNS_SCHEMA = "run string, step string, result string, finished_at timestamp_ntz"


class RunState:
    """The tables ``<root>/<name>/run=<run>/`` and the log ``<root>/runs`` of finished runs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.begin()

    def begin(self) -> None:
        """Start a new run; what an unfinished one appended is no longer read."""
        self.run = f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
        # One row per run: the log grows with the number of runs, not with the data.
        self._finished = read_or_empty(self.spark, f"{self.root}/runs", RUNS_SCHEMA).orderBy("run").collect()

    def append(self, name: str, rows: DataFrame, by: tuple[str, ...] = ()) -> None:
        rows.write.mode("append").partitionBy(*by).parquet(f"{self.root}/{name}/run={self.run}")

    def read(self, name: str, schema: str | StructType) -> DataFrame:
        """The rows that finished runs and this one appended, with the column ``run``, which sorts by time."""
        runs = [r["run"] for r in self._finished] + [self.run]
        fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
        with_run = StructType([*fields, StructField("run", StringType())])
        return read_or_empty(self.spark, f"{self.root}/{name}", with_run).where(F.col("run").isin(runs))

    def results(self) -> dict[str, dict]:
        """What each finished step returned; of a step that finished twice, the first result."""
        found: dict[str, dict] = {}
        for r in self._finished:
            found.setdefault(r["step"], json.loads(r["result"]))
        return found

    def finish(self, step: str, result: dict | None = None) -> None:
        """Make this run's tables count, in one small file, and start the next run."""
        row = self.spark.createDataFrame([(self.run, step, json.dumps(result or {}))], "run string, step string, result string")
        row.withColumn("finished_at", F.localtimestamp()).coalesce(1).write.mode("append").parquet(f"{self.root}/runs")
        self.begin()
