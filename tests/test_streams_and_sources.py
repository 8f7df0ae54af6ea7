"""Streams equal their batch meaning and survive restarts; sources round-trip the tables."""

import io
import os
import zipfile

import numpy as np
import pandas as pd

from vigil.operators.features import correlation_pairs
from vigil.sources.files import names_from_side_file, scan_csv, scan_csv_named, scan_zipped_csv
from vigil.sources.tables import read_table


def test_headerless_csv_round_trip(spark, sf01, tmp_path):
    src = read_table(spark, sf01, "connections")
    src.write.csv(str(tmp_path / "raw"), header=False)
    names = names_from_side_file(["back,buffer_overflow,normal."] + [f"{c}: continuous." for c in src.columns[:-1]])
    types = [f.dataType.simpleString() for f in src.schema.fields]
    back = scan_csv_named(spark, str(tmp_path / "raw"), names, types)
    assert back.columns == src.columns
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_pipe_delimited_csv_with_header(spark, sf01, tmp_path):
    src = read_table(spark, sf01, "binaries")
    src.write.csv(str(tmp_path / "pipe"), header=True, sep="|")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in src.schema.fields)
    back = scan_csv(spark, str(tmp_path / "pipe"), schema, sep="|")
    assert back.exceptAll(src).count() == 0 and src.count() == back.count()


def test_zipped_csv_first_member(spark, tmp_path):
    text = "a,b\n1,x\n2,y\n"
    for name in ("one.zip", "two.zip"):
        with zipfile.ZipFile(tmp_path / name, "w") as z:
            z.writestr("data.csv", text)
            z.writestr("ignored.csv", "a,b\n9,z\n")
    df = scan_zipped_csv(spark, str(tmp_path), "a int, b string")
    assert sorted((r["source_file"], r["a"], r["b"]) for r in df.collect()) == [
        ("one.zip", 1, "x"), ("one.zip", 2, "y"), ("two.zip", 1, "x"), ("two.zip", 2, "y")]


def test_pairwise_correlation_matches_pandas(spark):
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame(rng.normal(size=(200, 5)), columns=list("abcde"))
    pdf.loc[rng.random(200) < 0.15, "b"] = np.nan
    pdf["e"] = 2.0
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None))
    expected = pdf.corr()
    for r in correlation_pairs(df, list("abcde")).collect():
        e = expected.loc[r["a"], r["b"]]
        assert (r["r"] is None and np.isnan(e)) or abs(r["r"] - e) < 1e-9
