"""Readers and writers of files: manifests, raw report files, CSV, batch folders."""

from __future__ import annotations

import csv
import glob
import os

from pyspark.sql import functions as F

from probelake.config import prepare_session
from probelake.operators.sinks import write_batch, write_single_csv
from probelake.sources.manifest import read_listed_files, read_manifest_files
from probelake.sources.tables import read_country_csv


def test_manifest_files(spark, scratch):
    os.makedirs(f"{scratch}/keys")
    with open(f"{scratch}/keys/keys_2020-01.dat", "w") as fh:
        fh.write("a-tor-1.json\nb-psiphon-2.json\n\n")
    with open(f"{scratch}/keys/keys_2020-02.dat", "w") as fh:
        fh.write("a-tor-1.json\n")
    df = read_manifest_files(spark, [f"{scratch}/keys"])
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [("2020-01", "a-tor-1.json"), ("2020-01", "b-psiphon-2.json"), ("2020-02", "a-tor-1.json")]


def test_listed_files_keep_bytes(spark, scratch):
    root = f"{scratch}/bucket"
    os.makedirs(f"{root}/2020-01-01")
    # made-up report lines: one Latin-1 byte and one carriage return
    with open(f"{root}/2020-01-01/r-tor-1.json", "wb") as fh:
        fh.write(b'{"id":"caf\xe9"}\r\n{"id":"b"}\n')
    with open(f"{root}/2020-01-01/r-tor-2.json", "wb") as fh:
        fh.write(b'{"id":"c"}\n')
    keys = spark.createDataFrame([("2020-01-01/r-tor-1.json",)], "key string")
    rows = sorted((r["key"], bytes(r["line"])) for r in read_listed_files(spark, root, keys).collect())
    assert rows == [("2020-01-01/r-tor-1.json", b'{"id":"b"}'), ("2020-01-01/r-tor-1.json", b'{"id":"caf\xe9"}\r')]


def test_country_csv_keeps_codes_as_text(spark, scratch):
    path = f"{scratch}/codes.csv"
    with open(path, "w") as fh:
        fh.write("name,alpha-2,alpha-3\nNamibia,NA,NAM\nChina,CN,CHN\n")
    df = read_country_csv(spark, path)
    assert df.columns == ["name", "alpha_2", "alpha_3"]
    assert sorted(r["alpha_2"] for r in df.collect()) == ["CN", "NA"]


def test_single_csv_sorted(spark, scratch):
    prepare_session(spark)
    df = spark.createDataFrame([("ZZ", 2019, 1), ("CN", 2020, 1), ("CN", 2019, 2), ("IN", 2020, 1)] * 3,
                               "probe_cc string, year int, count bigint").repartition(4)
    write_single_csv(df, f"{scratch}/report.csv", ["probe_cc", "year"])
    files = glob.glob(f"{scratch}/report.csv/*.csv")
    assert len(files) == 1
    with open(files[0]) as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["probe_cc", "year", "count"]
    keys = [(r[0], int(r[1])) for r in rows[1:]]
    assert keys == sorted(keys) and len(keys) == 12


def test_batch_folder_modes(spark, scratch):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    write_batch(df, f"{scratch}/t/batch=a")
    write_batch(df, f"{scratch}/t/batch=a", mode="append")
    write_batch(df.where(F.col("x") == 1), f"{scratch}/t/batch=b")
    out = spark.read.parquet(f"{scratch}/t")
    counts = {r["batch"]: r["count"] for r in out.groupBy("batch").count().collect()}
    assert counts == {"a": 4, "b": 1}
    write_batch(df.where(F.col("x") == 2), f"{scratch}/t/batch=a")
    counts = {r["batch"]: r["count"] for r in spark.read.parquet(f"{scratch}/t").groupBy("batch").count().collect()}
    assert counts == {"a": 1, "b": 1}
