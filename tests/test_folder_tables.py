"""Tables that are folders of files, number types in the store, and files written through a store's interface."""

import os

import pytest
from pyspark.sql import functions as F

from vigil.functions.json_features import infer_schema, unpack_features
from vigil.sources.files import file_system, write_files
from vigil.sources.tables import read_or_empty, read_table


@pytest.fixture(scope="module")
def as_folders(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("folders"))
    for name in ("raw_messages", "feature_rows", "connections"):
        read_table(spark, sf001, name).repartition(2).write.parquet(f"{root}/{name}.parquet")
    return root


def test_only_a_missing_folder_reads_as_empty(spark, tmp_path):
    assert read_or_empty(spark, str(tmp_path / "none"), "a int").count() == 0
    (tmp_path / "broken").mkdir()
    # made up: a file that is not Parquet
    (tmp_path / "broken" / "part.parquet").write_text("not a table")
    with pytest.raises(Exception):
        read_or_empty(spark, str(tmp_path / "broken"), "a int").count()


def test_numbers_written_with_a_fraction_are_doubles(spark):
    rows = spark.createDataFrame([('{"a": 0.0, "b": 1, "c": "7", "d": 1e3}',), ('{"a": 1.0, "b": 2, "c": null, "d": 2}',)], "features string")
    schema = infer_schema(rows)
    assert dict(schema) == {"a": "double", "b": "bigint", "c": "string", "d": "double"}
    assert {tuple(r) for r in unpack_features(rows, schema, keep=()).collect()} == {(0.0, 1, "7", 1000.0), (1.0, 2, None, 2.0)}


def test_files_are_written_below_their_target(spark, tmp_path):
    rows = spark.createDataFrame([(f"file://{tmp_path}/a b/ö.txt", b"x"), (f"{tmp_path}/c/d.txt", None)], "path string, data binary")
    assert write_files(rows, "path", "data") == 2
    assert (tmp_path / "a b" / "ö.txt").read_bytes() == b"x" and (tmp_path / "c" / "d.txt").read_bytes() == b""
    with pytest.raises(Exception):
        file_system("nowhere://host/a")
