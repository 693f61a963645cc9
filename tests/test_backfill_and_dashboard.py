"""Backfill over the run ledger, the wide state view and one dashboard session agree with
plain-Python versions of their rules; a second backfill over the same ledger finds nothing."""

import datetime as dt
import os
import re
from collections import defaultdict

import pytest

from tests import brute
from tests.compare import assert_same_rows
from wattline.contracts import DAILY, GENERATION_SCHEMA, RUNS_SCHEMA
from wattline.plans import analytics, history
from wattline.session import work_dir
from wattline.sources.tables import StoredTable, TableSet

FOLDERS = ["sf0.01", "odd"]


def _root(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _logical(text):
    prefix = text.split("T", 1)[0]
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", prefix):
        return None
    try:
        return dt.date.fromisoformat(prefix)
    except ValueError:
        return None


def _missing(runs):
    dated = defaultdict(set)
    flows = set()
    for r in runs:
        if r["flow"].startswith("ingest_"):
            flows.add(r["flow"])
            d = _logical(r["execution_date"])
            if d:
                dated[r["flow"]].add(d)
    days = [d for s in dated.values() for d in s]
    lo, hi = min(days), max(days)
    out = []
    for flow in flows:
        d = lo
        while d <= hi:
            if d not in dated[flow]:
                out.append((flow, d))
            d += dt.timedelta(days=1)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_backfill_missing_days(spark, folder):
    root = _root(folder)
    landings = brute.rows(root, "landings")
    verdicts = brute.gate(DAILY, landings, brute.rows(root, "fuel_records"))
    want = []
    for flow, day in _missing(brute.rows(root, "runs")):
        target = day - dt.timedelta(days=1)
        batches = [l["batch_key"] for l in landings if l["feed"] == "daily_fuel"
                   and l["shard"] == flow[len("ingest_"):] and l["req_start"] == target.isoformat()]
        passing = sum(1 for b in batches if verdicts[b][0])
        want.append((flow, day, target, len(batches), passing, "loaded" if passing else "no_data"))
    got = history.backfill_missing_days(spark, root).select(
        "flow", "logical_date", "target_date", "batches", "passing", "status")
    assert_same_rows(got.collect(), want, f"backfill in {folder}")


def test_second_backfill_finds_nothing(spark):
    root = _root("sf0.01")
    t = TableSet(spark, root)
    ws = work_dir(spark, "backfill-twice")
    ledger = StoredTable(spark, f"{ws}/runs", RUNS_SCHEMA, seed=t.path("runs"), partition_by=("flow",))
    table = StoredTable(spark, f"{ws}/fuel_generation", GENERATION_SCHEMA, seed=t.path("fuel_generation"))
    first = history.backfill(spark, t.landings, t.fuel_records, ledger, table, f"{ws}/one",
                             "2024-07-01", "2024-09-30")
    assert first.count() > 0
    rows_after_first = table.read().count()
    second = history.backfill(spark, t.landings, t.fuel_records, ledger, table, f"{ws}/two",
                              "2024-07-01", "2024-09-30")
    assert second.count() == 0
    assert table.read().count() == rows_after_first


@pytest.mark.parametrize("folder", FOLDERS)
def test_state_sales_pivot(spark, folder):
    root = _root(folder)
    sales = brute.rows(root, "retail_sales")
    states = sorted({r["state_desc"] for r in sales if r["state_desc"] is not None})[:5]
    cells = defaultdict(lambda: defaultdict(list))
    for r in sales:
        if r["state_desc"] in states and r["period"] is not None:
            cells[r["period"]][r["state_desc"]].append(r["sales"])
    want = []
    for period, by_state in cells.items():
        row = [period]
        for s in states:
            if s not in by_state:
                row.append(None)
                continue
            vals = [v for v in by_state[s] if v is not None]
            row.append(float(sum(vals)) / len(vals) if vals else None)
        want.append(tuple(row))
    got = analytics.state_sales_pivot(spark, root)
    assert got.columns == ["period", *states]
    assert_same_rows(got.collect(), want, f"state pivot in {folder}")
