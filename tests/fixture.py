"""A small lake input built by hand: lines, manifest, objects and lookups.

All identifiers, countries and numbers here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

BATCH_A = "2019-12"
BATCH_B = "2020-01"
KEY_A = "2019-12-30/r1-CN-AS1-http_requests-x.json"
KEY_B = "2020-01-01/r3-CN-AS1-http_requests-y.json"


def _line(**fields) -> bytes:
    return json.dumps(fields, separators=(",", ":")).encode("utf-8")


def lines_a() -> list[bytes]:
    base = dict(test_name="http_requests", measurement_start_time="2019-12-30 10:00:00",
                test_start_time="2019-12-30 09:00:00")
    return [
        _line(id="m1", probe_cc="CN", probe_asn="AS1", report_id="r1", report_filename="f1",
              test_keys={"factor": 0.8}, **base),
        _line(id="m1", probe_cc="CN", probe_asn="AS1", report_id="r1", report_filename="f1",
              test_runtime=2.5, unknown=1, **base),
        _line(id="m1", probe_cc="CN", probe_asn="AS2", report_id="r1", report_filename="f1", **base),
        _line(id="m2", test_name="http_requests", measurement_start_time="2019-12-31 23:59:59",
              test_start_time="2019-12-30 09:00:00", probe_cc="ZZ", probe_asn="AS0", report_id="r2",
              report_filename="f2"),
        _line(id="m3", probe_cc="NA", probe_asn="AS3", report_id="r1", report_filename="f1b", **base),
        _line(id="m4", test_name="http_requests", test_start_time="2019-12-30 09:00:00", probe_cc="CN",
              probe_asn="AS1", report_id="r1", report_filename="f1"),
        _line(id="m5", test_name="tor", measurement_start_time="2019-12-30 11:00:00", probe_cc="CN"),
        _line(id="m6", test_name="http_requests", measurement_start_time="2019-12-30 10:00:00", probe_cc="IN",
              test_keys={"factor": "high"}),
        b'{"id":"m9","test_name":"http_requests","probe_cc":',
        b"",
    ]


def lines_b() -> list[bytes]:
    return [
        _line(id="m2", test_name="http_requests", measurement_start_time="2019-12-31 23:59:59",
              test_start_time="2019-12-30 09:00:00", probe_cc="ZZ", probe_asn="AS0", report_id="r2",
              report_filename="f2"),
        _line(id="m7", test_name="http_requests", measurement_start_time="2020-01-01 00:00:00",
              test_start_time="2019-12-31 23:59:59", probe_cc="CN", probe_asn="AS1", report_id="r3",
              report_filename="f3"),
        _line(id="m8", test_name="http_requests", measurement_start_time="2020-01-01 00:00:00",
              test_start_time="2019-12-31 23:59:59", probe_cc="IN", probe_asn="AS4", report_id="r3",
              report_filename="f3"),
    ]


def write_tables(spark, folder: str, extra_lines=(), extra_manifest=()) -> None:
    """Write the fixture as the input tables of ``folder``."""
    rows = [(KEY_A, x) for x in lines_a()] + [(KEY_B, x) for x in lines_b()] + list(extra_lines)
    spark.createDataFrame(rows, "key string, line binary").write.mode("overwrite").parquet(
        f"{folder}/measurement_lines.parquet")
    manifest = [(BATCH_A, KEY_A), (BATCH_B, KEY_B)] + list(extra_manifest)
    spark.createDataFrame(manifest, "batch string, key string").write.mode("overwrite").parquet(
        f"{folder}/key_manifest.parquet")
    keys = sorted({k for k, _ in rows} | {k for _, k in manifest})
    objects = [(k, dt.datetime(2020, 1, 2) + dt.timedelta(hours=i)) for i, k in enumerate(keys)]
    spark.createDataFrame(objects, "key string, uploaded_at timestamp").write.mode("overwrite").parquet(
        f"{folder}/source_objects.parquet")
    population = [
        ("Namibia", "NAM", "POP.TOTAL", 2019, 2.0),
        ("World", "WLD", "POP.TOTAL", 2019, 7600.0),
        ("India", "IND", "POP.TOTAL", 2019, 1360.0),
        ("China", "CHN", "POP.TOTAL", 2019, 1400.0),
        ("Namibia", "NAM", "POP.TOTAL", 2018, 9999.0),
        ("Eritrea", "ERI", "POP.TOTAL", 2019, None),
    ]
    spark.createDataFrame(population, "country_name string, iso_code_3 string, indicator_code string, "
                                      "year int, value double").write.mode("overwrite").parquet(
        f"{folder}/population.parquet")
    codes = [("Namibia", "NA", "NAM"), ("China", "CN", "CHN"), ("China", "CN", "CHN"), ("India", "IN", "IND"),
             ("Eritrea", "ER", "ERI")]
    spark.createDataFrame(codes, "name string, alpha_2 string, alpha_3 string").write.mode("overwrite").parquet(
        f"{folder}/country_codes.parquet")
