"""Jobs on the sf0.01 tables against plain-Python or DuckDB versions."""

from __future__ import annotations

import collections
import datetime as dt
import math

import duckdb
import pytest

import brute
from probelake.plans import jobs
from probelake.plans.load import RESUME_PAIRS_SQL
from probelake.plans.report import TOP_N_BY_YEAR_SQL


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def measurements(folder):
    """Distinct measurements of every test as dicts (plain Python)."""
    out = []
    for t in brute.TESTS:
        for rec in brute.distinct_measurements(folder, t):
            d = {name: rec[i] for i, (name, _) in enumerate(brute.BASE)}
            d["test_keys"] = dict(zip([n for n, _ in brute.KEYS[t]], rec[-1]))
            out.append(d)
    return out


def _facts(measurements):
    return {(m["test_name"], m["id"], m["measurement_start_time"], m["test_start_time"], m["probe_cc"],
             m["probe_asn"], m["report_id"]) for m in measurements}


def _duck(folder, sql, names):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con.execute(sql).fetchall()


def test_distinct_measurements(spark, folder, measurements):
    got = jobs.run_distinct_measurements(spark, folder)
    assert got.count() == sum(1 for m in measurements if m["test_name"] == "http_requests")


def test_measurements_by_country_year(spark, folder, measurements):
    want = collections.Counter()
    for t, _id, mst, *_rest in _facts(measurements):
        cc = _rest[1]
        if mst is not None:
            want[(t, cc, mst.year)] += 1
    got = {(r["test_name"], r["probe_cc"], r["year"]): r["count"]
           for r in jobs.run_measurements_by_country_year(spark, folder).collect()}
    assert got == dict(want)


def test_http_tampering(spark, folder, measurements):
    want = {}
    for m in measurements:
        if m["test_name"] != "http_requests" or m["probe_cc"] is None or m["measurement_start_time"] is None:
            continue
        k = (m["probe_cc"], m["measurement_start_time"].date().replace(day=1))
        row = want.setdefault(k, [0, 0, 0])
        row[0] += 1
        match = m["test_keys"]["body_length_match"]
        row[1] += match is not None
        row[2] += match is False
    got = {(r["probe_cc"], r["month"]): [r["measurements"], r["with_result"], r["mismatches"]]
           for r in jobs.run_http_tampering_by_country_month(spark, folder).collect()}
    assert got == want


def test_network_sessions(spark, folder, measurements):
    times = collections.defaultdict(list)
    for m in measurements:
        if m["probe_asn"] is not None and m["measurement_start_time"] is not None:
            times[m["probe_asn"]].append((m["measurement_start_time"], m["test_name"]))
    want = set()
    for asn, rows in times.items():
        rows.sort()
        start, last, n, tests = rows[0][0], rows[0][0], 0, set()
        for t, test in rows:
            if (t - last).total_seconds() > 1800:
                want.add((asn, start, last, n, len(tests)))
                start, n, tests = t, 0, set()
            last, n = t, n + 1
            tests.add(test)
        want.add((asn, start, last, n, len(tests)))
    got = {tuple(r) for r in jobs.run_network_sessions(spark, folder).collect()}
    assert got == want


def test_rolling_counts(spark, folder, measurements):
    daily = collections.Counter()
    for t, _id, mst, _tst, cc, _asn, _rep in _facts(measurements):
        if t == "http_requests" and cc is not None and mst is not None:
            daily[(cc, mst.date())] += 1
    got = {(r["probe_cc"], r["day"]): (r["facts"], r["rolling_28"])
           for r in jobs.run_rolling_28day_counts(spark, folder).collect()}
    for (cc, day), n in daily.items():
        window = sum(v for (c, d), v in daily.items() if c == cc and 0 <= (day - d).days <= 27)
        assert got[(cc, day)] == (n, window)
    assert len(got) == len(daily)


def test_sample_by_country(spark, folder, measurements):
    sizes = collections.Counter(m["probe_cc"] for m in measurements)
    first = jobs.run_sample_by_country(spark, folder).collect()
    again = jobs.run_sample_by_country(spark, folder).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, again), key=str)
    got = collections.Counter(r["probe_cc"] for r in first)
    assert got == {cc: max(1, math.ceil(0.01 * n)) for cc, n in sizes.items()}


def test_approximations(spark, folder, measurements):
    exact = collections.defaultdict(set)
    for m in measurements:
        if m["probe_cc"] and m["probe_asn"] and m["measurement_start_time"]:
            exact[(m["probe_cc"], m["measurement_start_time"].date().replace(day=1))].add(m["probe_asn"])
    got = {(r["probe_cc"], r["month"]): r["networks_estimate"]
           for r in jobs.run_approx_distinct_networks(spark, folder).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - len(v)) / len(v) for k, v in exact.items()]
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    n = len(measurements)
    counts = collections.Counter(m["probe_asn"] for m in measurements if m["probe_asn"] is not None)
    heavy = {r["probe_asn"]: r["count_estimate"] for r in jobs.run_approx_heavy_networks(spark, folder).collect()}
    assert {a for a, c in counts.items() if c >= 0.02 * n} <= set(heavy)
    assert all(counts[a] >= 0.01 * n and abs(c - counts[a]) <= 0.005 * n for a, c in heavy.items())


def test_components(spark, folder, measurements):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for m in measurements:
        asn, cc = m["probe_asn"], m["probe_cc"]
        if asn is not None and asn != "AS0":
            find(("asn", asn))
        if cc is not None and cc != "ZZ":
            find(("cc", cc))
        if asn is not None and asn != "AS0" and cc is not None and cc != "ZZ":
            parent[find(("asn", asn))] = find(("cc", cc))
    groups = collections.defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    want = {}
    for members in groups.values():
        ccs = sorted(v for k, v in members if k == "cc")
        for kind, value in members:
            want[(kind, value)] = (ccs[0] if ccs else None, len(members))
    got = {(r["node_type"], r["node"]): (r["component"], r["size"])
           for r in jobs.run_network_country_components(spark, folder).collect()}
    assert got == want


def test_top_n_by_year_matches_sql(spark, folder):
    want = sorted(_duck(folder, TOP_N_BY_YEAR_SQL, ["population", "country_codes"]), key=str)
    got = sorted((tuple(r) for r in jobs.run_population_top_n_by_year(spark, folder).collect()), key=str)
    assert got == want


def test_success_model_beats_group_rates(spark, folder, measurements):
    rows = [m for m in measurements if m["test_name"] == "vanilla_tor" and m["measurement_start_time"] is not None
            and m["test_keys"]["success"] is not None]
    split = dt.datetime(2020, 1, 1)
    rate = collections.defaultdict(lambda: [0, 0])
    for m in rows:
        if m["measurement_start_time"] < split:
            r = rate[(m["probe_cc"], m["test_keys"]["transport_name"])]
            r[0] += m["test_keys"]["success"]
            r[1] += 1
    label = {m["id"]: m["test_keys"]["success"] for m in rows if m["measurement_start_time"] >= split}
    base = {m["id"]: (rate[(m["probe_cc"], m["test_keys"]["transport_name"])][0] /
                      rate[(m["probe_cc"], m["test_keys"]["transport_name"])][1])
            if rate[(m["probe_cc"], m["test_keys"]["transport_name"])][1] else 0.5
            for m in rows if m["measurement_start_time"] >= split}
    got = jobs.run_vanilla_tor_success_model(spark, folder).collect()
    model = {r["id"]: r["probability"] for r in got}
    assert all(0.0 <= p <= 1.0 for p in model.values())

    def auc(scores):
        pairs = [(scores[i], label[i]) for i in scores]
        pos = [s for s, y in pairs if y]
        neg = [s for s, y in pairs if not y]
        wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
        return wins / (len(pos) * len(neg))

    assert auc(model) >= auc(base) - 0.01


def test_resume_pairs_match_sql(spark, folder):
    want = sorted(_duck(folder, RESUME_PAIRS_SQL, ["key_manifest", "load_log"]))
    got = sorted(tuple(r) for r in jobs.run_resume_load(spark, folder).collect())
    assert got == want


def _batch_records(folder):
    """(test, batch) -> records of that pair, plain Python."""
    manifest = brute.read(folder, "key_manifest")
    out = {}
    for t in brute.TESTS:
        for b in sorted({m["batch"] for m in manifest if f"-{t}-" in m["key"]}):
            out[(t, b)] = brute.records(folder, t, b)
    return out


def test_batch_load_summary(spark, folder):
    manifest = brute.read(folder, "key_manifest")
    line_counts = collections.Counter(r["key"] for r in brute.read(folder, "measurement_lines"))
    want = {}
    for (t, b), recs in _batch_records(folder).items():
        listed = [m["key"] for m in manifest if m["batch"] == b and f"-{t}-" in m["key"]]
        facts = {(r["id"], r["measurement_start_time"], r["test_start_time"], r["probe_cc"], r["probe_asn"],
                  r["report_id"]) for r in recs}
        times = {r["measurement_start_time"] for r in recs} | {r["test_start_time"] for r in recs}
        reports = {(r["report_id"], r["report_filename"]) for r in recs}
        want[(t, b)] = (len(listed), sum(line_counts[k] for k in listed), len(recs), len(facts), len(times),
                        len(reports))
    got = {(r["test_name"], r["batch"]): tuple(r)[2:] for r in jobs.run_batch_load_summary(spark, folder).collect()}
    assert got == want


def test_late_and_duplicate_measurements(spark, folder):
    late = collections.defaultdict(lambda: [0, set()])
    copies = collections.defaultdict(lambda: [0, set(), set()])
    for (t, b), recs in _batch_records(folder).items():
        year, month = int(b[:4]), int(b[5:7])
        for r in recs:
            fields = tuple(r[n] for n, _ in brute.BASE) + (r["test_keys"],)
            c = copies[fields]
            c[0] += 1
            c[1].add(r["key"])
            c[2].add(b)
            mst = r["measurement_start_time"]
            if mst is None:
                continue
            delay = year * 12 + month - (mst.year * 12 + mst.month)
            if delay > 0:
                entry = late[(t, b, delay)]
                entry[0] += 1
                if r["id"] is not None:
                    entry[1].add(r["id"])
    want_late = {k: (v[0], len(v[1])) for k, v in late.items()}
    got_late = {(r["test_name"], r["batch"], r["delay_months"]): (r["records"], r["distinct_ids"])
                for r in jobs.run_late_measurements(spark, folder).collect()}
    assert got_late == want_late
    want_dup = sorted(((f[2], f[0], f[3], n, len(k), len(b)) for f, (n, k, b) in copies.items() if n > 1), key=repr)
    got_dup = sorted((tuple(r) for r in jobs.run_duplicate_measurements(spark, folder).collect()), key=repr)
    assert got_dup == want_dup


def test_population_report(spark, folder, measurements):
    codes = {tuple(sorted(c.items())) for c in brute.read(folder, "country_codes")}
    codes = [dict(c) for c in codes]
    joined = [(p["value"], c["alpha_3"], c["alpha_2"]) for p in brute.read(folder, "population") if p["year"] == 2019
              for c in codes if c["alpha_3"] == p["iso_code_3"]]
    joined.sort(key=lambda x: (x[0] is None, -(x[0] or 0), x[1] is None, x[1] or "", x[2] is None, x[2] or ""))
    keep = {a2 for _, _, a2 in joined[:10]} | {"ZZ"}
    want = collections.Counter()
    for t, _id, mst, _tst, cc, _asn, _rep in _facts(measurements):
        if t == "http_requests" and mst is not None and cc in keep:
            want[(cc, mst.year)] += 1
    got = {(r["probe_cc"], r["year"]): r["count"] for r in jobs.run_population_report(spark, folder).collect()}
    assert got == dict(want)


def test_quarantine(spark, folder):
    manifest = brute.read(folder, "key_manifest")
    keys = {m["key"] for m in manifest if "-http_requests-" in m["key"]}
    want = {}
    for row in brute.read(folder, "measurement_lines"):
        if row["key"] not in keys:
            continue
        reasons = []
        for kind, obj in brute.elements(row["line"]):
            if kind != "obj":
                reasons.append(kind)
                continue
            try:
                rec = brute.typed(obj, "http_requests")
            except brute.Bad:
                reasons.append("bad_type")
                continue
            if rec["test_name"] != "http_requests":
                reasons.append("other_test")
        if reasons:
            order = ["not_json", "not_object", "bad_type", "other_test"]
            want[(row["key"], bytes(row["line"]))] = min(reasons, key=order.index)
    got = {(r["key"], bytes(r["line"])): r["reason"] for r in jobs.run_quarantine_bad_lines(spark, folder).collect()}
    assert got == want


def test_report_and_network_summaries(spark, folder, measurements):
    groups = collections.defaultdict(list)
    for m in measurements:
        if m["report_id"] is not None:
            groups[(m["report_id"], m["test_name"])].append(m)
    want = {}
    for k, rows in groups.items():
        times = [r["measurement_start_time"] for r in rows if r["measurement_start_time"] is not None]
        runtimes = [r["test_runtime"] for r in rows if r["test_runtime"] is not None]
        asns = collections.Counter(r["probe_asn"] for r in rows if r["probe_asn"] is not None)
        main = min(asns, key=lambda a: (-asns[a], a)) if asns else None
        want[k] = (len(rows), min(times) if times else None, max(times) if times else None,
                   round(sum(runtimes), 6) if runtimes else None,
                   len({r["probe_cc"] for r in rows if r["probe_cc"] is not None}), main)
    got = {}
    for r in jobs.run_report_summary(spark, folder).collect():
        runtime = round(r["runtime"], 6) if r["runtime"] is not None else None
        got[(r["report_id"], r["test_name"])] = (r["measurements"], r["first_time"], r["last_time"], runtime,
                                                 r["countries"], r["probe_asn"])
    assert got == want
    seen = collections.defaultdict(list)
    for m in measurements:
        if m["probe_asn"] is not None and m["measurement_start_time"] is not None:
            seen[(m["probe_asn"], m["probe_cc"])].append(m)
    want_seen = {k: (min(x["measurement_start_time"] for x in v), max(x["measurement_start_time"] for x in v), len(v),
                     len({x["test_name"] for x in v})) for k, v in seen.items()}
    got_seen = {(r["probe_asn"], r["probe_cc"]): tuple(r)[2:] for r in jobs.run_first_last_seen_per_asn(spark, folder).collect()}
    assert got_seen == want_seen


def test_upload_delay(spark, folder):
    objects = {o["key"]: o["uploaded_at"] for o in brute.read(folder, "source_objects")}
    want = collections.defaultdict(list)
    for t in brute.TESTS:
        starts = {}
        for r in brute.records(folder, t):
            if r["test_start_time"] is not None:
                starts[r["key"]] = min(starts.get(r["key"], r["test_start_time"]), r["test_start_time"])
        for key, start in starts.items():
            up = objects[key].replace(tzinfo=None) if objects[key].tzinfo is None else \
                objects[key].astimezone(dt.timezone.utc).replace(tzinfo=None)
            want[(t, start.year)].append((up - start).total_seconds() / 3600)
    got = {(r["test_name"], r["year"]): r for r in jobs.run_upload_delay_by_test(spark, folder).collect()}
    assert set(got) == set(want)
    for k, hours in want.items():
        r = got[k]
        assert r["files"] == len(hours) and r["late_files"] == sum(h > 720 for h in hours)
        assert abs(r["max_hours"] - max(hours)) < 1e-6 and abs(r["mean_hours"] - sum(hours) / len(hours)) < 1e-6


def _month(ts):
    return ts.date().replace(day=1)


def test_measurement_aggregates(spark, folder, measurements):
    timed = [m for m in measurements if m["measurement_start_time"] is not None]
    share = collections.defaultdict(lambda: [0, 0, 0, 0])
    months = collections.defaultdict(lambda: [0, set(), set(), set()])
    for m in timed:
        cc = m["probe_cc"]
        s = share[(m["test_name"], m["measurement_start_time"].year)]
        s[0] += 1
        s[1] += cc == "ZZ"
        s[2] += cc is None
        s[3] += cc is not None and not (len(cc) == 2 and cc.isascii() and cc.isalpha() and cc.isupper())
        g = months[(m["test_name"], _month(m["measurement_start_time"]))]
        g[0] += 1
        for i, f in ((1, "probe_cc"), (2, "probe_asn"), (3, "report_id")):
            if m[f] is not None:
                g[i].add(m[f])
    got = {(r["test_name"], r["year"]): tuple(r)[2:6] for r in jobs.run_unknown_country_share(spark, folder).collect()}
    assert got == {k: tuple(v) for k, v in share.items()}
    got = {(r["test_name"], r["month"]): tuple(r)[2:] for r in jobs.run_measurements_by_test_month(spark, folder).collect()}
    assert got == {k: (v[0], len(v[1]), len(v[2]), len(v[3])) for k, v in months.items()}


def test_network_aggregates(spark, folder, measurements):
    full = [m for m in measurements if m["probe_cc"] and m["probe_asn"] and m["measurement_start_time"]]
    per_month = collections.defaultdict(set)
    first = {}
    for m in full:
        per_month[(m["probe_cc"], _month(m["measurement_start_time"]))].add(m["probe_asn"])
        k = (m["probe_cc"], m["probe_asn"])
        first[k] = min(first.get(k, m["measurement_start_time"]), m["measurement_start_time"])
    want = {}
    for (cc, month), asns in per_month.items():
        prev_month = (month.replace(day=1) - dt.timedelta(days=1)).replace(day=1)
        prev = len(per_month.get((cc, prev_month), ()))
        want[(cc, month)] = (len(asns), prev, len(asns) - prev)
    got = {(r["probe_cc"], r["month"]): tuple(r)[2:] for r in jobs.run_probe_activity_trend(spark, folder).collect()}
    assert got == want
    new = collections.Counter((cc, _month(t)) for (cc, _a), t in first.items())
    got = {(r["probe_cc"], r["month"]): (r["new_networks"], r["cumulative"])
           for r in jobs.run_new_networks_per_month(spark, folder).collect()}
    assert {k: v[0] for k, v in got.items()} == dict(new)
    for (cc, month), (_n, cum) in got.items():
        assert cum == sum(n for (c, mo), n in new.items() if c == cc and mo <= month)
    moves = collections.defaultdict(collections.Counter)
    for m in measurements:
        if m["probe_asn"] not in (None, "AS0") and m["probe_cc"] not in (None, "ZZ"):
            moves[m["probe_asn"]][m["probe_cc"]] += 1
    want = {}
    for asn, ccs in moves.items():
        if len(ccs) > 1:
            total = sum(ccs.values())
            main = min(ccs, key=lambda c: (-ccs[c], c))
            want[asn] = (sorted(ccs), total, main, ccs[main] / total)
    got = {r["probe_asn"]: (list(r["countries"]), r["measurements"], r["main_cc"], r["main_share"])
           for r in jobs.run_asn_country_moves(spark, folder).collect()}
    assert got == want


def test_conflicting_ids(spark, folder, measurements):
    by_id = collections.defaultdict(list)
    for m in measurements:
        if m["id"] is not None:
            by_id[m["id"]].append(m)
    want = {}
    for i, rows in by_id.items():
        if len(rows) > 1:
            fields = sorted(n for n, _ in brute.BASE if len({repr(r[n]) for r in rows}) > 1)
            want[i] = (len(rows), fields, sorted({r["test_name"] for r in rows}))
    got = {r["id"]: (r["versions"], list(r["fields"]), list(r["tests"]))
           for r in jobs.run_conflicting_measurement_ids(spark, folder).collect()}
    assert got == want


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-9)


def test_per_test_results(spark, folder, measurements):
    of = collections.defaultdict(list)
    for m in measurements:
        if m["measurement_start_time"] is not None:
            of[m["test_name"]].append(m)
    tor = collections.defaultdict(lambda: [0, 0, 0, False])
    for m in of["tor"]:
        if m["probe_cc"] is None:
            continue
        for target in ("dir_port", "obfs4", "or_port_dirauth", "or_port"):
            tot, acc = m["test_keys"][f"{target}_total"], m["test_keys"][f"{target}_accessible"]
            g = tor[(m["probe_cc"], m["measurement_start_time"].year, target)]
            g[0] += tot is not None and acc is not None
            g[1] += tot or 0
            g[2] += acc or 0
            g[3] = g[3] or tot is not None
    got = {(r["probe_cc"], r["year"], r["target"]): r for r in jobs.run_tor_reachability_by_country_year(spark, folder).collect()}
    assert set(got) == set(tor)
    for k, (n, tot, acc, _) in tor.items():
        r = got[k]
        assert r["measurements"] == n and (r["total"] or 0) == tot and (r["accessible"] or 0) == acc
        assert _close(r["ratio"], acc / tot if tot else None)
    vt = collections.defaultdict(lambda: [0, 0, 0])
    for m in of["vanilla_tor"]:
        g = vt[(m["probe_cc"], m["measurement_start_time"].year, m["test_keys"]["transport_name"])]
        g[0] += 1
        g[1] += m["test_keys"]["success"] is True
        g[2] += m["test_keys"]["success"] is False
    got = {(r["probe_cc"], r["year"], r["transport_name"]): (r["measurements"], r["successes"], r["failures"])
           for r in jobs.run_vanilla_tor_success_by_transport(spark, folder).collect()}
    assert got == {k: tuple(v) for k, v in vt.items()}
    ps = collections.Counter((m["probe_cc"], m["measurement_start_time"].year, m["test_keys"]["failure"])
                             for m in of["psiphon"])
    got = {(r["probe_cc"], r["year"], r["failure"]): r["measurements"]
           for r in jobs.run_psiphon_failures_by_country(spark, folder).collect()}
    assert got == dict(ps)
    hist = collections.Counter()
    for m in of["http_requests"]:
        f = m["test_keys"]["factor"]
        if f is not None:
            hist[(m["measurement_start_time"].year, min(9, max(0, math.floor(f * 10))))] += 1
    got = {(r["year"], r["bucket"]): r["measurements"] for r in jobs.run_http_factor_histogram(spark, folder).collect()}
    assert got == dict(hist)
    versions = collections.Counter((_month(m["measurement_start_time"]), m["test_keys"]["tor_version"])
                                   for m in of["vanilla_tor"])
    got = {(r["month"], r["tor_version"]): r["measurements"] for r in jobs.run_tor_version_adoption(spark, folder).collect()}
    assert got == dict(versions)


def test_fact_results(spark, folder, measurements):
    facts = [f for f in _facts(measurements) if f[2] is not None]
    profile = collections.Counter((f[0], (f[2].isoweekday() % 7) + 1, f[2].hour) for f in facts)
    got = {(r["test_name"], r["weekday"], r["hour"]): r["facts"] for r in jobs.run_hour_weekday_profile(spark, folder).collect()}
    assert got == dict(profile)
    ranked = collections.defaultdict(collections.Counter)
    for f in facts:
        if f[0] == "http_requests" and f[4] is not None and f[5] is not None:
            ranked[(f[4], f[2].year)][f[5]] += 1
    want = {}
    for k, asns in ranked.items():
        for rank, asn in enumerate(sorted(asns, key=lambda a: (-asns[a], a))[:5], start=1):
            want[(k[0], k[1], rank)] = (asn, asns[asn])
    got = {(r["probe_cc"], r["year"], r["rank"]): (r["probe_asn"], r["facts"])
           for r in jobs.run_top_asns_per_country(spark, folder).collect()}
    assert got == want
    codes = {c["alpha_2"] for c in brute.read(folder, "country_codes") if c["alpha_2"] is not None}
    seen = {f[4] for f in facts if f[0] == "http_requests" and f[2].year == 2019}
    got = {r["alpha_2"] for r in jobs.run_country_coverage_gaps(spark, folder).collect()}
    assert got == codes - seen


def test_drift_and_unlisted(spark, folder):
    manifest = brute.read(folder, "key_manifest")
    lines = brute.read(folder, "measurement_lines")
    want = collections.Counter()
    for t in brute.TESTS:
        keys = {m["key"] for m in manifest if f"-{t}-" in m["key"]}
        known_top = {n for n, _ in brute.BASE} | {"test_keys"}
        known_keys = {n for n, _ in brute.KEYS[t]}
        for key, raw in {(r["key"], bytes(r["line"])) for r in lines if r["key"] in keys}:
            for kind, obj in brute.elements(raw):
                if kind != "obj" or obj.get("test_name") != t:
                    continue
                for f in set(obj) - known_top:
                    want[(t, "top", f)] += 1
                if isinstance(obj.get("test_keys"), dict):
                    for f in set(obj["test_keys"]) - known_keys:
                        want[(t, "test_keys", f)] += 1
    got = {(r["test_name"], r["level"], r["field"]): r["records"]
           for r in jobs.run_unknown_fields_report(spark, folder).collect()}
    assert got == dict(want)
    listed = {m["key"] for m in manifest}
    order = ("vanilla_tor", "meek_fronted_requests_test", "http_requests", "psiphon", "tor")
    want = {}
    for o in brute.read(folder, "source_objects"):
        if o["key"] in listed:
            continue
        test = next((t for t in order if f"-{t}-" in o["key"]), None)
        own = [r for r in lines if r["key"] == o["key"]]
        recs = 0
        for r in own:
            for kind, obj in brute.elements(r["line"]):
                if kind == "obj" and test is not None:
                    try:
                        rec = brute.typed(obj, test)
                    except brute.Bad:
                        continue
                    recs += rec["test_name"] == test
        want[o["key"]] = (test, len(own), recs)
    got = {r["key"]: (r["test_name"], r["lines"], r["records"]) for r in jobs.run_unlisted_object_lines(spark, folder).collect()}
    assert got == want


def test_runtime_statistics(spark, folder, measurements):
    gaps = collections.defaultdict(list)
    for m in measurements:
        if m["measurement_start_time"] is not None and m["test_start_time"] is not None:
            gaps[m["test_name"]].append((m["measurement_start_time"] - m["test_start_time"]).total_seconds())
    got = {r["test_name"]: r for r in jobs.run_test_start_gap_stats(spark, folder).collect()}
    assert set(got) == set(gaps)
    for t, g in gaps.items():
        r = got[t]
        assert r["measurements"] == len(g) and r["negative"] == sum(x < 0 for x in g)
        assert _close(r["min_gap"], min(g)) and _close(r["max_gap"], max(g)) and abs(r["mean_gap"] - sum(g) / len(g)) < 1e-6
    groups = collections.defaultdict(list)
    for m in measurements:
        if m["test_runtime"] is not None and m["measurement_start_time"] is not None:
            groups[(m["test_name"], _month(m["measurement_start_time"]))].append(m)
    want = set()
    for k, rows in groups.items():
        xs = [r["test_runtime"] for r in rows]
        mean = sum(xs) / len(xs)
        sd = math.sqrt(sum((x - mean) ** 2 for x in xs) / len(xs))
        for r in rows:
            if sd > 0 and (r["test_runtime"] - mean) / sd > 4:
                want.add((r["id"], k[0], k[1], r["test_runtime"]))
    got = {tuple(r)[:4] for r in jobs.run_runtime_outliers(spark, folder).collect()}
    assert got == want


def test_remaining_results(spark, folder, measurements):
    meek = collections.defaultdict(lambda: [0, 0, 0])
    stages = collections.Counter()
    for m in measurements:
        if m["test_name"] == "meek_fronted_requests_test":
            g = meek[(m["probe_asn"], m["probe_cc"])]
            g[0] += 1
            g[1] += m["test_keys"]["success"] is not None
            g[2] += m["test_keys"]["success"] is True
        if m["test_name"] == "vanilla_tor" and m["test_keys"]["success"] is not True:
            k = m["test_keys"]
            stages[(m["probe_cc"], k["tor_progress"], k["tor_progress_tag"], k["error"])] += 1
    got = {(r["probe_asn"], r["probe_cc"]): (r["measurements"], r["known"], r["successes"])
           for r in jobs.run_meek_success_by_asn(spark, folder).collect()}
    assert got == {k: tuple(v) for k, v in meek.items() if v[0] >= 20}
    got = {(r["probe_cc"], r["tor_progress"], r["tor_progress_tag"], r["error"]): r["measurements"]
           for r in jobs.run_vanilla_tor_bootstrap_stages(spark, folder).collect()}
    assert got == dict(stages)
    runtimes = collections.defaultdict(list)
    for m in measurements:
        if m["test_runtime"] is not None and m["measurement_start_time"] is not None:
            runtimes[(m["test_name"], m["measurement_start_time"].year)].append(m["test_runtime"])
    got = {(r["test_name"], r["year"]): r for r in jobs.run_approx_runtime_quantiles(spark, folder).collect()}
    assert set(got) == set(runtimes)
    for k, xs in runtimes.items():
        xs.sort()
        n = len(xs)
        assert got[k]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == got[k][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)
    codes = {(c["alpha_2"], c["alpha_3"]) for c in brute.read(folder, "country_codes")
             if c["alpha_2"] is not None and c["alpha_3"] is not None}
    pop = {}
    for p in brute.read(folder, "population"):
        if p["value"] is not None:
            key = (p["iso_code_3"], p["year"])
            pop[key] = max(pop.get(key, p["value"]), p["value"])
    counts = collections.Counter((f[4], f[2].year) for f in _facts(measurements)
                                 if f[0] == "http_requests" and f[2] is not None)
    want = {}
    for (cc, year), n in counts.items():
        for a2, a3 in codes:
            if a2 == cc and (a3, year) in pop:
                want[(cc, a3, year)] = (n, pop[(a3, year)])
    got = {(r["probe_cc"], r["alpha_3"], r["year"]): (r["facts"], r["population"])
           for r in jobs.run_measurements_per_million(spark, folder).collect()}
    assert got == want


def test_report_by_test_agrees_with_the_report(spark, folder):
    by_test = {(r["probe_cc"], r["year"]): r["count"]
               for r in jobs.run_population_report_by_test(spark, folder).collect() if r["test_name"] == "http_requests"}
    report = {(r["probe_cc"], r["year"]): r["count"] for r in jobs.run_population_report(spark, folder).collect()}
    assert by_test == report
    every = {(r["test_name"], r["probe_cc"], r["year"]): r["count"]
             for r in jobs.run_measurements_by_country_year(spark, folder).collect()}
    for r in jobs.run_population_report_by_test(spark, folder).collect():
        assert every[(r["test_name"], r["probe_cc"], r["year"])] == r["count"]
