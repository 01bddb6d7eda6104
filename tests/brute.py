"""Plain-Python versions of the parsing rules, used to check the Spark jobs.

They read the input tables with pyarrow and apply the documented rules one
line at a time, so they are slow but easy to verify by eye.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq

TESTS = ("http_requests", "meek_fronted_requests_test", "psiphon", "tor", "vanilla_tor")

BASE = [
    ("id", "str"), ("bucket_date", "date"), ("test_name", "str"), ("measurement_start_time", "ts"),
    ("test_start_time", "ts"), ("test_runtime", "double"), ("test_version", "str"), ("probe_cc", "str"),
    ("probe_asn", "str"), ("report_filename", "str"), ("report_id", "str"),
]
KEYS = {
    "http_requests": [("body_length_match", "bool"), ("body_proportion", "double"), ("factor", "double")],
    "meek_fronted_requests_test": [("success", "bool")],
    "psiphon": [("failure", "str")],
    "tor": [(f"{k}_{s}", "int") for k in ("dir_port", "obfs4", "or_port_dirauth", "or_port") for s in ("total", "accessible")],
    "vanilla_tor": [("error", "str"), ("success", "bool"), ("timeout", "long"), ("tor_log", "str"),
                    ("tor_progress", "long"), ("tor_progress_summary", "str"), ("tor_progress_tag", "str"),
                    ("tor_version", "str"), ("transport_name", "str")],
}

_TS = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z)?$")


class Bad(Exception):
    pass


def convert(value, kind):
    if value is None:
        return None
    if kind == "str":
        return value if isinstance(value, str) else json.dumps(value, separators=(",", ":"))
    if kind == "bool":
        if isinstance(value, bool):
            return value
        raise Bad
    if kind in ("int", "long"):
        if isinstance(value, bool) or not isinstance(value, int):
            raise Bad
        if kind == "int" and not -(2**31) <= value < 2**31:
            raise Bad
        return value
    if kind == "double":
        if isinstance(value, bool) or not isinstance(value, (int, float)) or not math.isfinite(value):
            raise Bad
        return float(value)
    if kind == "ts":
        m = _TS.match(value) if isinstance(value, str) else None
        if not m:
            raise Bad
        y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
        frac = m.group(7)
        micro = int(round(float(frac) * 1e6)) if frac else 0
        return dt.datetime(y, mo, d, h, mi, s, micro)
    if kind == "date":
        if not isinstance(value, str) or not re.match(r"^\d{4}-\d{2}-\d{2}$", value):
            raise Bad
        return dt.date.fromisoformat(value)
    raise ValueError(kind)


def elements(line: bytes):
    """(kind, value) per element: kind is 'obj', 'not_json' or 'not_object'."""
    text = line.decode("latin-1").rstrip()
    if not text.strip():
        return []
    try:
        value = json.loads(text)
    except ValueError:
        return [("not_json", None)]
    items = value if isinstance(value, list) else [value]
    return [("obj", v) if isinstance(v, dict) else ("not_object", None) for v in items]


def typed(obj: dict, test: str):
    """Typed record of ``obj`` under ``test``'s schema, or raise Bad."""
    rec = {name: convert(obj.get(name), kind) for name, kind in BASE}
    keys = obj.get("test_keys")
    if keys is not None and not isinstance(keys, dict):
        raise Bad
    keys = keys or {}
    rec["test_keys"] = tuple(convert(keys.get(name), kind) for name, kind in KEYS[test])
    return rec


def read(folder: str, name: str):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def records(folder: str, test: str, batch: str | None = None):
    """Records of parse_measurements for ``test`` (all batches when ``batch`` is None).

    With ``batch`` None each stored key is read once.
    """
    manifest = read(folder, "key_manifest")
    token = f"-{test}-"
    if batch is None:
        keys = {m["key"]: 1 for m in manifest if token in m["key"]}
    else:
        keys = {}
        for m in manifest:
            if m["batch"] == batch and token in m["key"]:
                keys[m["key"]] = keys.get(m["key"], 0) + 1
    out = []
    for row in read(folder, "measurement_lines"):
        times = keys.get(row["key"], 0)
        if not times:
            continue
        for kind, obj in elements(row["line"]):
            if kind != "obj":
                continue
            try:
                rec = typed(obj, test)
            except Bad:
                continue
            if rec["test_name"] != test:
                continue
            rec["key"] = row["key"]
            out.extend([rec] * times)
    return out


def distinct_measurements(folder: str, test: str):
    seen = set()
    for rec in records(folder, test):
        seen.add(tuple(rec[n] for n, _ in BASE) + (rec["test_keys"],))
    return seen
