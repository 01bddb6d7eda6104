"""Loads and reports run the same on files as on tables."""

from __future__ import annotations

import os

import fixture
from probelake.config import prepare_session
from probelake.plans import load as L
from probelake.plans import report as R
from probelake.sources.files import FileInputs
from probelake.sources.lake import Lake
from probelake.sources.tables import InputTables


def _write_files(root: str) -> tuple[list[str], str]:
    bucket = f"{root}/bucket"
    for key, lines in ((fixture.KEY_A, fixture.lines_a()), (fixture.KEY_B, fixture.lines_b())):
        os.makedirs(os.path.dirname(f"{bucket}/{key}"), exist_ok=True)
        with open(f"{bucket}/{key}", "wb") as fh:
            fh.write(b"\n".join(lines) + b"\n")
    os.makedirs(f"{root}/keys")
    for batch, key in ((fixture.BATCH_A, fixture.KEY_A), (fixture.BATCH_B, fixture.KEY_B)):
        with open(f"{root}/keys/keys_{batch}.dat", "w") as fh:
            fh.write(key + "\n")
    with open(f"{root}/codes.csv", "w") as fh:
        fh.write("name,alpha-2,alpha-3\nNamibia,NA,NAM\nChina,CN,CHN\nChina,CN,CHN\nIndia,IN,IND\nEritrea,ER,ERI\n")
    return [f"{root}/keys"], bucket


def test_files_give_the_same_lake(spark, scratch):
    prepare_session(spark)
    manifests, bucket = _write_files(f"{scratch}/files")
    fixture.write_tables(spark, f"{scratch}/tables")
    files = FileInputs(spark, manifests, bucket, f"{scratch}/tables/population.parquet", f"{scratch}/files/codes.csv")
    tables = InputTables(spark, f"{scratch}/tables")
    assert sorted(r["key"] for r in files.objects.collect()) == sorted([fixture.KEY_A, fixture.KEY_B])
    from_files = Lake(spark, f"{scratch}/lake-files")
    from_tables = Lake(spark, f"{scratch}/lake-tables")
    L.load_history(files, from_files)
    L.load_history(tables, from_tables)
    for table in ("test_table", "start_time_table", "report_table"):
        got = sorted(map(tuple, from_files.read(table).collect()), key=str)
        want = sorted(map(tuple, from_tables.read(table).collect()), key=str)
        assert got == want
    facts = L.facts_with_year(*L.consolidated(from_files, "http_requests"))
    codes = R.report_codes(files.population, files.country_codes, 2019, 2)
    report = sorted(tuple(r) for r in R.population_report(facts, codes).collect())
    assert report == [("CN", 2019, 2), ("CN", 2020, 1), ("IN", 2020, 1), ("ZZ", 2019, 1)]
