"""Totals, known values, overlapping runs and mergeable summaries against plain restatements of their
rules, and loads and checks of rows with missing parts. Rows built here are made up for the tests."""

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.conftest import data_dir
from wattline.contracts import DAILY, MONTHLY, SALES_SCHEMA
from wattline.operators import followup, incremental, inventory, quality, subtotals
from wattline.operators.ingest import ingest
from wattline.plans import feeds, history
from wattline.session import settle, work_dir
from wattline.sources.records import parse_records
from wattline.sources.tables import StoredTable, TableSet

DAY = dt.date(2024, 1, 1)
FOLDERS = ["sf0.001", "odd"]


def _readings(spark, series):
    rows = [(name, DAY + dt.timedelta(k), "NG", "Eastern", None if v is None else str(v)) for name, values in series.items()
            for k, v in enumerate(values)]
    return spark.createDataFrame(rows, "respondent string, period date, fuel_type string, timezone string, value string").withColumn(
        "value", F.col("value").cast("decimal(18,5)"))


def test_subtotals_are_the_sums_that_fit(spark):
    rng = random.Random(1)
    series = {name: [rng.randint(-50, 900) + 0.25 for _ in range(12)] for name in "ABCDEFG"}
    series["B"][3] = None
    add = lambda *names: [sum(series[n][k] or 0 for n in names) for k in range(12)]
    series |= {"pair": add("A", "B"), "three": add("C", "D", "E"), "near": add("E", "F"), "four": add("A", "C", "D", "F"),
               "same": [*series["G"]], "none": [0, None] * 6}
    series["near"][11] += 0.00001
    series["nested"] = add("three", "G")
    found = defaultdict(set)
    for total, part in subtotals.subtotals(_readings(spark, series)).collect():
        found[total].add(part)
    units = {n: [round(100_000 * (v or 0)) for v in values] for n, values in series.items() if any(values)}
    fits = defaultdict(list)
    for n in (2, 3):
        for parts in itertools.combinations(sorted(units), n):
            both = [sum(x) for x in zip(*(units[p] for p in parts))]
            for total in units.keys() - {*parts}:
                if units[total] == both:
                    fits[total].append({*parts})
    assert {"pair", "three", "nested"} <= fits.keys() and not {"near", "none", "four"} & fits.keys()
    assert found.keys() == fits.keys() and all(parts in fits[total] for total, parts in found.items())
    assert subtotals.subtotals(_readings(spark, series).limit(0)).count() == 0


def test_subtotals_are_found_without_writing_pairs(spark, monkeypatch):
    rng = random.Random(2)
    series = {f"M{k:02}": [rng.randint(1, 900) for _ in range(5)] for k in range(60)}
    series |= {f"copy {k}": series["M00"] for k in range(9)}
    series |= {f"total {k}": [sum(x) for x in zip(series["M00"], series["M01"], series["M02"])] for k in range(6)}
    written = []
    monkeypatch.setattr(subtotals, "settle", lambda df, name: written.append(df.count()) or settle(df, name))
    monkeypatch.setattr(subtotals, "PAIRS_AT_A_TIME", 20)
    found = defaultdict(set)
    for total, part in subtotals.subtotals(_readings(spark, series)).collect():
        found[total].add(part)
    assert found == {f"total {k}": {"M00", "M01", "M02"} for k in range(6)}
    assert max(written) < 2 * len(series)


def test_revision_history_reads_each_table_once(spark, capsys):
    feeds.revision_history(spark, data_dir("sf0.001")).explain()
    assert capsys.readouterr().out.count("FileScan parquet") <= 4


def test_records_staged_for_a_preview_are_written_without_their_texts(spark):
    _, staged, _ = feeds._verdicts(TableSet(spark, data_dir("sf0.001")), DAILY)
    assert "value" in staged.columns and "record" not in staged.columns


def _overlaps(runs):
    end = lambda r: r["end_ts"] or dt.datetime.max
    active = [r for r in runs if (r["end_ts"] > r["start_ts"] if r["end_ts"] else r["state"] == "running")]
    for a, b in itertools.combinations(sorted(active, key=lambda r: r["run_id"]), 2):
        first, last = max(a["start_ts"], b["start_ts"]), min(end(a), end(b))
        if a["flow"] == b["flow"] and first < last:
            yield a["flow"], a["run_id"], b["run_id"], first, None if last == dt.datetime.max else last


@pytest.mark.parametrize("folder", FOLDERS)
def test_overlapping_runs_of_a_ledger(spark, folder):
    runs = [r.asDict() for r in TableSet(spark, data_dir(folder)).runs.collect()]
    assert Counter(map(tuple, history.overlapping_runs(spark, data_dir(folder)).collect())) == Counter(_overlaps(runs))


def test_overlapping_runs_that_touch_nest_and_never_end(spark):
    rng, at = random.Random(2), lambda minute: dt.datetime(2024, 1, 1) + dt.timedelta(minutes=minute)
    runs = []
    for run_id in rng.sample(range(1000), 150):
        start, state = rng.randint(0, 60), rng.choice(["success", "running", "queued"])
        end = None if rng.random() < 0.1 else at(start + rng.randint(-1, 6))
        runs.append({"flow": rng.choice("ab"), "run_id": run_id, "state": state, "start_ts": at(start), "end_ts": end})
    table = spark.createDataFrame([tuple(r.values()) for r in runs], "flow string, run_id bigint, state string, start_ts timestamp, end_ts timestamp")
    want = Counter(_overlaps(runs))
    assert len(want) > 200 and Counter(map(tuple, incremental.overlapping_runs(table).collect())) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_known_values_equal_a_replay(spark, folder):
    root = data_dir(folder)
    landings, records = brute.rows(root, "landings"), brute.rows(root, "fuel_records")
    verdicts, fetched = brute.gate(DAILY, landings, records), {x["batch_key"]: x["fetched_at"].replace(tzinfo=None) for x in landings}
    offers = defaultdict(list)
    for (batch, pos), text in brute.distinct_records(records).items():
        if verdicts.get(batch, (False,))[0]:
            row = brute.mapped(DAILY, brute.parse(text))
            offers[tuple(row[k] for k in DAILY.stored_key)].append((fetched[batch], batch, pos, row["value"]))
    known = feeds.values_as_known(spark, root).cache()
    times = sorted(random.Random(3).sample(sorted({*fetched.values()}), 5))
    want = Counter((t, *key, max(o for o in own if o[0] <= t)[3]) for t in times for key, own in offers.items() if min(own)[0] <= t)
    assert Counter(map(tuple, followup.known_at(known, times).collect())) == want and want
    by_key = defaultdict(list)
    for r in known.collect():
        by_key[r[:4]].append((r.known_from, r.known_until, r.value))
    assert by_key.keys() == offers.keys()
    for rows in by_key.values():
        rows.sort(key=lambda r: r[0])
        assert rows[-1][1] is None and all(a[1] == b[0] and a[2] != b[2] for a, b in zip(rows, rows[1:]))


def test_a_broken_appended_load_can_be_run_again(spark, monkeypatch):
    t, ws = TableSet(spark, data_dir("sf0.01")), work_dir(spark, "append-again")
    table = StoredTable(spark, f"{ws}/retail_sales", SALES_SCHEMA, seed=t.path("retail_sales"))
    append = StoredTable.append

    def breaks(self, *args, **named):
        append(self, *args, **named)
        raise RuntimeError("made to fail")

    monkeypatch.setattr(StoredTable, "append", breaks)
    with pytest.raises(RuntimeError, match="made to fail"):
        ingest(MONTHLY, t.landings, t.retail_records, table, ws, mode="append")
    monkeypatch.setattr(StoredTable, "append", append)
    counts = ingest(MONTHLY, t.landings, t.retail_records, table, ws, mode="append").counts
    once = Counter(map(tuple, feeds.retail_monthly_ingest(spark, data_dir("sf0.01")).collect()))
    assert Counter(map(tuple, table.read().collect())) == once
    assert counts.inserted > 0 and counts.previous == t.retail_sales.count() and counts.current == counts.previous + counts.inserted == sum(once.values())


def test_documents_without_a_status_fail_and_raise_an_alert(spark):
    t = TableSet(spark, data_dir("sf0.01"))
    good = feeds.fuel_batch_gate(spark, data_dir("sf0.01")).where("passed").first().batch_key
    landings = t.landings.where(F.col("batch_key") == good).withColumn("http_status", F.lit(None).cast("int"))
    parsed = parse_records(t.fuel_records.where(F.col("batch_key") == good))
    assert quality.gate(DAILY, landings, parsed).first().failed_check == "present"
    assert {(r.check, r.passed) for r in quality.check_report(DAILY, landings, parsed).where("check = 'present'").collect()} == {("present", False)}
    alert = followup.failure_alerts(quality.first_failures(DAILY, landings, parsed), landings, t.runs).first()
    assert alert.failed_check == "present" and alert.reason == "Failed to fetch data: null"


def test_runs_without_a_state_and_respondents_without_a_day(spark):
    runs = spark.createDataFrame([(1, "ingest_east", "2024-07-02T19:00:00+00:00", None)], "run_id bigint, flow string, execution_date string, state string")
    t = TableSet(spark, data_dir("sf0.001"))
    verdicts = spark.createDataFrame([], "batch_key string, passed boolean, records bigint")
    assert [r.reason for r in followup.unloaded_days(runs, t.landings, verdicts).collect()] == ["no_document"]
    rows = [("A", DAY), ("A", DAY + dt.timedelta(2)), ("B", None)]
    generation = spark.createDataFrame(rows, "respondent string, period date")
    assert sorted(map(tuple, inventory.generation_gap_days(generation).collect())) == [
        ("A", DAY + dt.timedelta(1)), *(("B", DAY + dt.timedelta(k)) for k in range(3))]
