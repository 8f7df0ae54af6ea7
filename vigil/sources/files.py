"""Text and binary file sources and sinks: delimited text, zip archives, file trees, JDBC."""

from __future__ import annotations

import io
import os
import re
import zipfile
from collections.abc import Sequence

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.session import ship_package


def scan_csv(spark: SparkSession, path: str, schema: str, sep: str = ",", header: bool = True) -> DataFrame:
    """Delimited text with an explicit schema (no inference pass)."""
    return spark.read.csv(path, schema=schema, sep=sep, header=header, mode="PERMISSIVE")


def names_from_side_file(lines: Sequence[str]) -> list[str]:
    """Column names of a headerless file from its names file: skip the first line,
    keep the text before ':' on each following line, then append 'outcome'."""
    names = [ln.split(":", 1)[0].strip() for ln in lines[1:] if ln.strip()]
    return names + ["outcome"]


def scan_csv_named(spark: SparkSession, path: str, names: Sequence[str], types: Sequence[str], sep: str = ",") -> DataFrame:
    """Headerless delimited text; names and types are given, never inferred."""
    schema = ", ".join(f"`{n}` {t}" for n, t in zip(names, types))
    return spark.read.csv(path, schema=schema, sep=sep, header=False, mode="PERMISSIVE")


def scan_zipped_csv(spark: SparkSession, path: str, schema: str, sep: str = ",", header: bool = True) -> DataFrame:
    """CSV held as the first member of each zip archive under ``path``.

    Archives are read as binary files, one task per archive, and their first
    member is split into lines inside an Arrow UDF; Spark then parses the lines
    with ``from_csv`` and the explicit schema.
    """
    ship_package(spark)
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path).select("path", "content")

    def lines(batches):
        for pdf in batches:
            out_p, out_l, out_n = [], [], []
            for p, content in zip(pdf["path"], pdf["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as z:
                    member = z.namelist()[0]
                    text = z.read(member).decode("utf-8")
                rows = [r for r in text.splitlines() if r.strip()]
                if header:
                    rows = rows[1:]
                out_p += [p] * len(rows)
                out_l += rows
                out_n += list(range(1, len(rows) + 1))
            yield pd.DataFrame({"source_file": out_p, "line_no": out_n, "line": out_l})

    text = archives.mapInPandas(lines, "source_file string, line_no long, line string")
    parsed = text.select("source_file", "line_no", F.from_csv("line", schema, {"sep": sep}).alias("_r"))
    return parsed.select(F.regexp_extract("source_file", r"([^/]+)$", 1).alias("source_file"), "line_no", "_r.*")


def scan_image_files(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """Every file under ``path`` (train/, test/, incoming/ of each batch) as a binary-file listing."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
            .load(path).select("path", "modificationTime", "length", "content")
            .withColumnRenamed("modificationTime", "modification_time"))


def unzip_members(archives: DataFrame) -> DataFrame:
    """(path, member, length, content) for every member of each zip archive in a binary-file listing."""
    ship_package(archives.sparkSession)

    def members(batches):
        for pdf in batches:
            rows = []
            for p, content in zip(pdf["path"], pdf["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as z:
                    for info in z.infolist():
                        if not info.is_dir():
                            data = z.read(info.filename)
                            rows.append((f"{p}/{info.filename}", len(data), data))
            yield pd.DataFrame(rows, columns=["path", "length", "content"])

    return archives.select("path", "content").mapInPandas(members, "path string, length long, content binary")


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store that a path or URI names, and the path in it; an unknown scheme is an error."""
    found = re.match(r"(\w[\w+.-]*)://([^/]*)(/.*)", path)
    if not found or found[1] == "file":
        return fs.LocalFileSystem(), found[3] if found else path.removeprefix("file:")
    store, base = fs.FileSystem.from_uri(f"{found[1]}://{found[2]}/")
    return store, base.rstrip("/") + found[3]


def write_files(df: DataFrame, path_col: str, content_col: str) -> int:
    """Write each row's bytes to the file named by ``path_col`` (a path every executor can reach).

    Files are written by the executors, one task per partition; returns the count.
    """
    ship_package(df.sparkSession)

    def put(batches):
        for pdf in batches:
            n = 0
            for dest, data in zip(pdf["_dest"], pdf["_data"]):
                store, path = file_system(dest)
                store.create_dir(os.path.dirname(path), recursive=True)
                with store.open_output_stream(path) as out:
                    out.write(bytes(data) if data is not None else b"")
                n += 1
            yield pd.DataFrame({"n": [n]})

    out = df.select(F.col(path_col).alias("_dest"), F.col(content_col).cast("binary").alias("_data")).mapInPandas(put, "n long")
    return int(out.agg(F.sum("n")).first()[0] or 0)


def scan_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int = 8, fetchsize: int = 10000, properties: dict | None = None) -> DataFrame:
    """A table or '(query) alias' over JDBC, read in parallel ranges of a numeric column when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetchsize)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()
