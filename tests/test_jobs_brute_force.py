"""Jobs over landed documents agree with plain-Python versions of their rules, on the sf0.01
tables and on the small tables with nulls, repeated rows and repeated keys."""

import datetime as dt
import os
from collections import Counter

import pytest

from tests import brute
from tests.compare import assert_same_rows
from wattline.contracts import DAILY, MONTHLY
from wattline.plans import feeds

FOLDERS = ["sf0.01", "odd"]


def _root(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _inputs(root):
    return {n: brute.rows(root, n) for n in ("landings", "fuel_records", "retail_records",
                                             "fuel_generation", "retail_sales")}


def _verdicts(t):
    return {"daily_fuel": brute.gate(DAILY, t["landings"], t["fuel_records"]),
            "monthly_retail": brute.gate(MONTHLY, t["landings"], t["retail_records"])}


def _passing_rows(contract, t, records_table, verdicts):
    """(batch_key, pos, mapped row) of every distinct record of a passing batch."""
    out = []
    for (b, p), text in brute.distinct_records(t[records_table]).items():
        v = verdicts.get(b)
        if v and v[0]:
            out.append((b, p, brute.mapped(contract, brute.parse(text))))
    return out


@pytest.fixture(scope="module", params=FOLDERS)
def case(request):
    root = _root(request.param)
    t = _inputs(root)
    return request.param, root, t, _verdicts(t)


def test_quarantined_records(spark, case):
    folder, root, t, verdicts = case
    want = []
    for feed, table in (("daily_fuel", "fuel_records"), ("monthly_retail", "retail_records")):
        for (b, p), text in brute.distinct_records(t[table]).items():
            v = verdicts[feed].get(b)
            if v and not v[0]:
                want.append((feed, b, p, v[1], text))
    got = feeds.quarantined_records(spark, root).select("feed", "batch_key", "pos", "failed_check", "record")
    assert_same_rows(got.collect(), want, f"quarantine in {folder}")


def test_duplicate_key_offenders(spark, case):
    folder, root, t, _ = case
    want = []
    for feed, table, contract in (("daily_fuel", "fuel_records", DAILY), ("monthly_retail", "retail_records", MONTHLY)):
        counts = Counter()
        for (b, p), text in brute.distinct_records(t[table]).items():
            fields = brute.parse(text)
            if fields is None:
                continue
            key = tuple(fields.get(k) for k in contract.key)
            counts[(b, key if len(key) == 4 else key + (None,))] += 1
        want += [(feed, b, *k, n) for (b, k), n in counts.items() if n > 1]
    got = feeds.duplicate_key_offenders(spark, root).select(
        "feed", "batch_key", "period", "unit_id", "type_id", "timezone", "copies")
    assert_same_rows(got.collect(), want, f"duplicate keys in {folder}")


def test_batch_check_report_agrees_with_gate(spark, case):
    folder, root, t, verdicts = case
    rows = feeds.batch_check_report(spark, root).collect()
    order = {}
    for r in rows:
        order.setdefault(r.batch_key, []).append(r)
    for b, checks in order.items():
        assert Counter(c.check for c in checks)["present"] == 1
    # The gate's verdict is the first failure in gate order; the report lists every check.
    for feed in verdicts:
        for b, (passed, failed, records) in verdicts[feed].items():
            checks = order[b]
            failing = {c.check for c in checks if not c.passed}
            assert passed == (not failing), b
            if failed:
                assert failed in failing, b
            assert [c.actual for c in checks if c.check == "present"] == [records]


@pytest.mark.parametrize("job,keyed", [(feeds.retail_monthly_ingest, False), (feeds.retail_keyed_ingest, True)])
def test_retail_ingest(spark, case, job, keyed):
    folder, root, t, verdicts = case
    names = [f.name for f in MONTHLY.schema.fields]
    stored = [tuple(r[n] for n in names) for r in t["retail_sales"]]
    candidates = _passing_rows(MONTHLY, t, "retail_records", verdicts["monthly_retail"])
    if not keyed:
        want = stored + [tuple(row[n] for n in names) for _, _, row in candidates]
    else:
        want = [tuple(r[n] for n in names) for r in
                brute.keyed_load(MONTHLY, t["landings"], t["retail_records"], t["retail_sales"])]
    got = [tuple(r) for r in job(spark, root).select(*names).collect()]
    assert_same_rows(got, want, f"{job.__name__} in {folder}")


def test_rebuild_generation_from_landings(spark, case):
    folder, root, t, _ = case
    names = [f.name for f in DAILY.schema.fields]
    want = [tuple(r[n] for n in names) for r in brute.keyed_load(DAILY, t["landings"], t["fuel_records"], [])]
    got = [tuple(r) for r in feeds.rebuild_generation_from_landings(spark, root).select(*names).collect()]
    assert_same_rows(got, want, f"rebuild in {folder}")


def test_new_generation_keys(spark, case):
    folder, root, t, verdicts = case
    names = [f.name for f in DAILY.schema.fields]
    key = DAILY.stored_key
    have = {tuple(r[k] for k in key) for r in t["fuel_generation"]}
    want = [(*[row[n] for n in names], b, p)
            for b, p, row in _passing_rows(DAILY, t, "fuel_records", verdicts["daily_fuel"])
            if tuple(row[k] for k in key) not in have]
    got = [tuple(r) for r in feeds.new_generation_keys(spark, root).select(*names, "batch_key", "pos").collect()]
    assert_same_rows(got, want, f"new keys in {folder}")


def test_dropped_revisions(spark, case):
    folder, root, t, verdicts = case
    key = DAILY.stored_key
    loaded = {tuple(r[k] for k in key): r["value"] for r in
              brute.keyed_load(DAILY, t["landings"], t["fuel_records"], t["fuel_generation"])}
    want = []
    for b, p, row in _passing_rows(DAILY, t, "fuel_records", verdicts["daily_fuel"]):
        k = tuple(row[c] for c in key)
        if k in loaded and loaded[k] != row["value"]:
            want.append((*k, loaded[k], row["value"], b, p))
    got = feeds.dropped_revisions(spark, root).select(
        *key, "stored_value", "offered_value", "batch_key", "pos")
    assert_same_rows(got.collect(), want, f"dropped revisions in {folder}")


def test_late_records(spark, case):
    folder, root, t, _ = case
    requested = {l["batch_key"]: l["req_start"] for l in t["landings"] if l["feed"] == "daily_fuel"}
    want = []
    for (b, p), text in brute.distinct_records(t["fuel_records"]).items():
        fields = brute.parse(text)
        if b not in requested or fields is None:
            continue
        period = fields.get("period")
        if period is None or not brute.valid("day", period) or period == "":
            continue
        day, req = dt.date.fromisoformat(period), dt.date.fromisoformat(requested[b])
        if day < req:
            want.append((b, p, day, req, (req - day).days))
    got = feeds.late_records(spark, root).select("batch_key", "pos", "period", "requested", "days_late")
    assert_same_rows(got.collect(), want, f"late records in {folder}")


def test_land_raw_documents_round_trip(spark, case):
    folder, root, t, _ = case
    recs = {"daily_fuel": brute.distinct_records(t["fuel_records"]),
            "monthly_retail": brute.distinct_records(t["retail_records"])}
    by_batch = {}
    for feed, rs in recs.items():
        for (b, p), text in rs.items():
            by_batch.setdefault((feed, b), []).append((p, text))
    want = []
    for land in t["landings"]:
        if land["http_status"] != 200:
            continue
        items = sorted(by_batch.get((land["feed"], land["batch_key"]), []))
        want.append((land["feed"], land["batch_key"],
                     '{"response":{"data":[' + ",".join(x for _, x in items) + "]}}"))
    got = feeds.land_raw_documents(spark, root).select("feed", "batch_key", "document")
    assert_same_rows(got.collect(), want, f"documents in {folder}")


def test_approx_respondents_within_five_percent(spark, case):
    folder, root, t, _ = case
    exact = {}
    for (b, p), text in brute.distinct_records(t["fuel_records"]).items():
        fields = brute.parse(text)
        if fields is None or not fields.get("period") or not brute.valid("day", fields["period"]):
            continue
        s = exact.setdefault(fields["period"], set())
        if fields.get("respondent") is not None:
            s.add(fields["respondent"])
    got = {str(r.period): r.respondents for r in feeds.approx_respondents_per_day(spark, root).collect()}
    assert set(got) == set(exact)
    for day, members in exact.items():
        assert abs(got[day] - len(members)) <= 0.05 * len(members), day


def test_ingestion_summary(spark, case):
    folder, root, t, verdicts = case
    got = {r.table_name: r for r in feeds.ingestion_summary(spark, root).collect()}
    gen_prev, sales_prev = len(t["fuel_generation"]), len(t["retail_sales"])
    gen_after = len(brute.keyed_load(DAILY, t["landings"], t["fuel_records"], t["fuel_generation"]))
    attempted = {feed: sum(v[2] for v in verdicts[feed].values() if v[0]) for feed in verdicts}
    assert tuple(got["fuel_generation"][1:]) == (gen_prev, attempted["daily_fuel"], gen_after - gen_prev, gen_after)
    sales = attempted["monthly_retail"]
    assert tuple(got["retail_sales"][1:]) == (sales_prev, sales, sales, sales_prev + sales)


def test_daily_run_verdicts(spark, case):
    folder, root, t, verdicts = case
    want = [(feed, b, *v) for feed in verdicts for b, v in verdicts[feed].items()]
    got = feeds.daily_run(spark, root).select("feed", "batch_key", "passed", "failed_check", "records")
    assert_same_rows(got.collect(), want, f"daily run in {folder}")


def test_revision_history(spark, case):
    folder, root, t, verdicts = case
    key, offers = DAILY.stored_key, {}
    fetched = {l["batch_key"]: l["fetched_at"] for l in t["landings"]}
    for b, p, row in _passing_rows(DAILY, t, "fuel_records", verdicts["daily_fuel"]):
        offers.setdefault(tuple(row[c] for c in key), []).append((fetched[b], b, p, row["value"]))
    want = []
    for row in brute.keyed_load(DAILY, t["landings"], t["fuel_records"], t["fuel_generation"]):
        k, stored = tuple(row[c] for c in key), row["value"]
        own = offers.get(k, [])
        newest = max(own, key=lambda o: o[:3])[3] if own else None
        want.append((*k, stored, len({o[1] for o in own}), len({o[3] for o in own} - {None}), newest,
                     not own or stored is not None and stored == newest))
    assert_same_rows(feeds.revision_history(spark, root).collect(), want, f"revision history in {folder}")


def test_late_arrival_profile(spark, case):
    folder, root, t, _ = case
    key = DAILY.stored_key
    loaded = {tuple(r[k] for k in key): r["value"] for r in
              brute.keyed_load(DAILY, t["landings"], t["fuel_records"], t["fuel_generation"])}
    asked = {l["batch_key"]: l for l in t["landings"] if l["feed"] == "daily_fuel"}
    counts = {}
    for (b, _), text in brute.distinct_records(t["fuel_records"]).items():
        fields = brute.parse(text)
        if b not in asked or not fields or not fields.get("period") or not brute.valid("day", fields["period"]):
            continue
        day, requested = dt.date.fromisoformat(fields["period"]), dt.date.fromisoformat(asked[b]["req_start"])
        if day < requested:
            k = day, fields.get("respondent"), fields.get("fueltype"), fields.get("timezone")
            value = brute.to_decimal(fields["value"]) if fields.get("value") else None
            own = counts.setdefault((asked[b]["shard"], (requested - day).days), [0, 0])
            own[0] += 1
            own[1] += None not in k and k in loaded and value is not None and value != loaded[k]
    got = feeds.late_arrival_profile(spark, root).collect()
    assert_same_rows(got, [(*k, *v) for k, v in counts.items()], f"late arrivals in {folder}")


def test_unloaded_days(spark, case):
    folder, root, t, verdicts = case
    runs = {}
    for r in brute.rows(root, "runs"):
        if r["flow"].startswith("ingest_"):
            runs.setdefault((r["flow"], dt.date.fromisoformat(r["execution_date"][:10])), []).append(r["state"])
    first, last = (pick(d for _, d in runs) for pick in (min, max))
    want = []
    for flow in {f for f, _ in runs}:
        for n in range((last - first).days + 1):
            day = first + dt.timedelta(n)
            target = day - dt.timedelta(1)
            docs = [l for l in t["landings"] if (l["feed"], l["shard"], l["req_start"]) == ("daily_fuel", flow[7:], str(target))]
            found = [(l["http_status"], *verdicts["daily_fuel"][l["batch_key"]]) for l in docs]
            states = runs.get((flow, day))
            if any(passed for _, passed, _, _ in found) or {"running", "queued"} & {*(states or ())}:
                continue
            reason = ("rejected" if any(s == 200 and n for s, _, _, n in found) else "empty" if any(s == 200 for s, *_ in found)
                      else "fetch_failed" if docs else "no_document" if states else "never_run")
            want.append((flow, day, target, len(docs), reason))
    assert_same_rows(feeds.unloaded_days(spark, root).collect(), want, f"unloaded days in {folder}")


def test_failure_alerts_agree_with_the_check_report(spark, case):
    folder, root, t, verdicts = case
    alerts = {r.batch_key: r for r in feeds.failure_alerts(spark, root).collect()}
    assert {k: a.failed_check for k, a in alerts.items()} == {
        k: v[1] for own in verdicts.values() for k, v in own.items() if not v[0]}
    runs = {r["run_id"]: r for r in brute.rows(root, "runs")}
    report = {}
    for r in feeds.batch_check_report(spark, root).where("not passed").collect():
        report.setdefault((r.batch_key, r.check), {})[r.field] = r.actual
    for land in t["landings"]:
        if not (alert := alerts.get(land["batch_key"])):
            continue
        run = runs.get(land["run_id"])
        assert (alert.flow, alert.logical_date) == (
            (run["flow"], dt.date.fromisoformat(run["execution_date"][:10])) if run else (None, None))
        failing = report[alert.batch_key, alert.failed_check]
        if land["http_status"] != 200:
            assert alert.reason == f"Failed to fetch data: {land['http_status']}"
        elif alert.failed_check in ("types", "not_null"):
            assert alert.reason.endswith(tuple(f" column {name}: {n}" for name, n in failing.items()))
        elif alert.failed_check in ("parse", "volume"):
            assert str(failing[None]) in alert.reason
