"""Loads from raw documents, repairs, and refreshes agree with plain-Python versions of their rules."""

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pytest

from tests import brute
from tests.compare import assert_same_rows
from wattline.contracts import DAILY, GENERATION_SCHEMA, MONTHLY, SALES_SCHEMA
from wattline.operators import marts
from wattline.plans import feeds
from wattline.session import work_dir
from wattline.sources.tables import StoredTable


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return root, {n: brute.rows(root, n) for n in ("landings", "fuel_records", "retail_records", "fuel_generation", "retail_sales")}


def _batches(records):
    found = defaultdict(list)
    for (batch, pos), text in sorted(brute.distinct_records(records).items()):
        found[batch].append((pos, text))
    return found


def test_load_raw_documents(spark, case):
    root, t = case
    want, growth = [], {}
    for contract, table, stored in ((DAILY, "fuel_records", "fuel_generation"), (MONTHLY, "retail_records", "retail_sales")):
        batches, back, unreadable = _batches(t[table]), [], set()
        for land in t["landings"]:
            key = land["batch_key"]
            if land["feed"] != contract.feed or land["http_status"] != 200:
                continue
            texts = [text for _, text in batches[key]]
            try:
                json.loads("[" + ",".join(texts) + "]")
            except ValueError:
                texts = [""]
                unreadable.add(key)
            back += [{"batch_key": key, "pos": k, "record": text} for k, text in enumerate(texts)]
        verdicts = brute.gate(contract, t["landings"], back)
        want += [(contract.feed, key, 0 if key in unreadable else n, passed, failed) for key, (passed, failed, n) in verdicts.items()]
        growth[contract.feed] = len(brute.keyed_load(contract, t["landings"], back, t[stored])) - len(t[stored])
    got = feeds.load_raw_documents(spark, root).collect()
    assert_same_rows([tuple(r)[:5] for r in got], want)
    added = Counter()
    for r in got:
        added[r.feed] += r.inserted
        assert r.passed or not r.inserted
    assert {feed: added[feed] for feed in growth} == growth


def test_repair_rejected_days(spark, case):
    root, t = case
    landings = [x for x in t["landings"] if x["feed"] == DAILY.feed]
    verdicts, sound = brute.gate(DAILY, landings, t["fuel_records"]), []
    for batch, records in _batches(t["fuel_records"]).items():
        if batch not in verdicts or verdicts[batch][0]:
            continue
        seen = set()
        for pos, text in records:
            fields = brute.parse(text)
            if fields is None or any(not brute.valid(kind, fields.get(f)) for f, kind in DAILY.typed.items()):
                continue
            if any(fields.get(f) in (None, "") for f in DAILY.essential) or (key := tuple(fields[k] for k in DAILY.key)) in seen:
                continue
            seen.add(key)
            sound.append({"batch_key": batch, "pos": pos, "record": text})
    stored = brute.keyed_load(DAILY, landings, t["fuel_records"], t["fuel_generation"])
    want = brute.keyed_load(DAILY, landings, sound, stored)[len(stored):]
    got = feeds.repair_rejected_days(spark, root).collect()
    names = GENERATION_SCHEMA.names
    assert_same_rows([tuple(r[n] for n in names) for r in got], [tuple(r[n] for n in names) for r in want])
    texts = brute.distinct_records(sound)
    assert all(brute.mapped(DAILY, brute.parse(texts[r.batch_key, r.pos])) == {n: r[n] for n in names} for r in got)


def test_sales_refresh(spark, case):
    root, t = case
    fetched = {x["batch_key"]: x["fetched_at"] for x in t["landings"]}
    verdicts, newest = brute.gate(MONTHLY, t["landings"], t["retail_records"]), {}
    for (batch, _), text in brute.distinct_records(t["retail_records"]).items():
        if verdicts.get(batch, (False,))[0]:
            row = brute.mapped(MONTHLY, brute.parse(text))
            key = tuple(row[k] for k in MONTHLY.stored_key)
            newest[key] = max(newest.get(key, ((fetched[batch], batch), row)), ((fetched[batch], batch), row), key=lambda x: x[0])
    names = SALES_SCHEMA.names
    old = {tuple(r[n] for n in names) for r in t["retail_sales"] if tuple(r[k] for k in MONTHLY.stored_key) not in newest}
    got = feeds.sales_refresh(spark, root).select(*names).collect()
    assert_same_rows([tuple(r) for r in got], [*old, *(tuple(row[n] for n in names) for _, row in newest.values())])


def test_incremental_mart_refresh(spark, case):
    root, t = case
    want = {}
    for mart, contract, table, stored in (("total_generation_by_fuel", DAILY, "fuel_records", "fuel_generation"),
                                          ("monthly_sales_summary", MONTHLY, "retail_records", "retail_sales")):
        loaded = brute.keyed_load(contract, t["landings"], t[table], t[stored])
        measure, group = ("value", ("fuel_type",)) if contract is DAILY else ("sales", ("period", "state_desc", "sector_name"))
        for month in {r["period_month"] for r in loaded[len(t[stored]):]}:
            rows = [r for r in loaded if r["period"] and r["period"].replace(day=1) == month]
            values = [r[measure] for r in rows if r[measure] is not None]
            want[mart, month] = len({tuple(r[c] for c in group) for r in rows}), sum(values) if values else None
    got = feeds.incremental_mart_refresh(spark, root).collect()
    assert {(r.mart_name, r.month): (r.rows_written, r.total) for r in got} == want and len(got) == len(want)


def test_other_months_stay_unwritten(spark, sf001):
    sales = spark.read.parquet(f"{sf001}/retail_sales.parquet")
    path = f"{work_dir(spark, 'months')}/mart"
    files = lambda: {r[0] for r in spark.read.parquet(path).selectExpr("_metadata.file_path").distinct().collect()}
    whole = marts.write_months("monthly_sales_summary", sales, path).drop("mart_month").collect()
    before, month = files(), sales.selectExpr("max(trunc(period, 'month'))").first()[0]
    assert marts.refresh_months("monthly_sales_summary", sales, [month], path).count() == 1
    gone = before - files()
    assert gone and all(f"mart_month={month}" in f for f in gone)
    assert marts.refresh_months("monthly_sales_summary", sales, [], path).count() == 0
    assert_same_rows(spark.read.parquet(path).drop("mart_month").collect(), whole)


def test_history_is_searched_by_day(spark):
    days = {"2024-01-31": "2022-05-01", "2024-02-01": None, "2024-03-01": "2024-01-01", None: "2024-02-01"}
    seed = f"{work_dir(spark, 'history')}/sales"
    empty = spark.createDataFrame([], SALES_SCHEMA)
    rows = spark.createDataFrame(list(days.items()), "period string, period_month string").selectExpr("date(period) period", "date(period_month) period_month")
    empty.unionByName(rows, allowMissingColumns=True).write.parquet(seed)
    table = StoredTable(spark, f"{work_dir(spark, 'stored')}/sales", SALES_SCHEMA, seed=seed)
    found = lambda *months: {r.period and str(r.period) for r in table.read_months([dt.date(2024, m, 1) for m in months]).collect()}
    assert found(1) == {"2024-01-31", None} and found(1, 3) == {"2024-01-31", "2024-03-01", None} and found() == {None}
