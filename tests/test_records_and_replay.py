"""Exact parsing of record texts, exact ratios, retries, and replays of broken-off loads."""

import io
import urllib.error
from collections import Counter
from decimal import Decimal

import pytest

from wattline.contracts import DAILY, GENERATION_SCHEMA
from wattline.functions import safe_ratio
from wattline.operators.ingest import ingest, stage
from wattline.operators.normalize import normalize
from wattline.operators.quality import record_checks
from wattline.session import work_dir
from wattline.sources import records
from wattline.sources.records import parse_records
from wattline.sources.tables import StoredTable, TableSet

# Deliberately odd record texts, made up for this test.
RECORDS = {
    '{"a":1.200,"b":"x [y]"}': {"a": "1.200", "b": "x [y]"},
    '{"a":12345678901234567890, "b" : -1e3 }': {"a": "12345678901234567890", "b": "-1e3"},
    '{"a [1]":2.50,"n":{"x":1.0,"y":[2]},"z":3.0}': {"a [1]": "2.50", "n": '{"x":1.0,"y":[2]}', "z": "3.0"},
    '{"a":"\\": 5, ","b":7.10,"c":null,"d":true}': {"a": '": 5, ', "b": "7.10", "c": None, "d": "true"},
    " {} ": {},
    '{"a":1}{"b":2}': None, '{"a":1} x}': None, "{'a':1}": None, '{"a":NaN}': None, '[{"a":1}]': None,
    '{"a":1}],[{"b":2}': None, '{"a":01}': None, '{"a":1': None, "": None, '{"a":1},{"b":2}': None,
}


def test_record_texts_are_parsed_exactly(spark):
    texts = list(RECORDS)
    rows = parse_records(spark.createDataFrame([("k", i, t) for i, t in enumerate(texts)], "batch_key string, pos bigint, record string"))
    assert {texts[r.pos]: r.fields for r in rows.collect()} == RECORDS


def test_a_task_compares_a_bounded_number_of_records(spark, monkeypatch):
    monkeypatch.setattr(records, "RECORDS_PER_TASK", 10, raising=False)
    rows = spark.range(500).selectExpr("cast(id % 50 as string) as batch_key", "id div 100 as pos", "'{}' as record")
    found = records.records_of(rows)
    assert found.rdd.getNumPartitions() == 50 and found.count() == 250


def test_ratio_is_rounded_once(spark):
    rows = [("6000000000000.00000", "0.01000"), ("1.00000", "3.00000"), ("-0.00005", "1.00000"), ("1.00000", "0.00000"),
            ("9999999999999.99999", "0.00001"), ("7.00000", None), ("6000000000.00000", "0.00001"), ("599999999999.99994", "0.00100")]
    table = spark.createDataFrame([(a and Decimal(a), b and Decimal(b)) for a, b in rows], "a decimal(18,5), b decimal(18,5)")
    for r in table.select("a", "b", safe_ratio("a", "b").alias("ratio")).collect():
        if not r.b:
            assert r.ratio is None
        else:
            scaled, by = abs(int(r.a * 10**5)), abs(int(r.b * 10**5))
            want = (scaled * 20_000 + by) // (2 * by)
            assert r.ratio == Decimal(want if (r.a < 0) == (r.b < 0) else -want).scaleb(-4)


def _counted(df):
    return Counter(tuple(r) for r in df.collect())


def test_running_twice_doubles_nothing(spark, sf001):
    t = TableSet(spark, sf001)
    ws = work_dir(spark, "twice")
    table = StoredTable(spark, f"{ws}/fuel_generation", GENERATION_SCHEMA, seed=t.path("fuel_generation"))
    sides = ("verdicts/daily_fuel", "quarantine/daily_fuel", "load_ledger/fuel_generation")
    first = ingest(DAILY, t.landings, t.fuel_records, table, ws)
    counts = [spark.read.parquet(f"{ws}/{side}").count() for side in sides]
    again = ingest(DAILY, t.landings, t.fuel_records, table, ws)
    assert first.counts.inserted > 0 == again.counts.inserted
    assert counts == [spark.read.parquet(f"{ws}/{side}").count() for side in sides]
    assert counts[0] == counts[2] == t.landings.where("feed = 'daily_fuel'").count()
    files = table.read_new().inputFiles()
    assert len(files) <= 3 * table.read_new().select("period_month").distinct().count() + 1


def test_staged_records_equal_checks_and_mapping_of_their_fields(spark):
    # Made up for the test: odd numbers, days and field sets.
    values = ["1.200", "-0", "1e3", "9" * 1200, "01", '" 7 "', '"x"', '""', "null", "12"]
    texts = [f'{{"period":"{day}","respondent":"R","value" : {v}}}' for day in ("2024-02-30", "2024-02-03", "") for v in values]
    parsed = parse_records(spark.createDataFrame([("k", i, t) for i, t in enumerate(texts)], "batch_key string, pos bigint, record string"))
    kept = parsed.select("batch_key", "pos", "record", "parse_ok", "fields", *record_checks(DAILY))
    want = normalize(DAILY, kept, keep=tuple(c for c in kept.columns if c != "fields"))
    staged = stage(DAILY, parsed)
    assert staged.columns == want.columns and _counted(staged) == _counted(want)
    assert {len(r.fields["value"]) for r in parsed.where("pos = 3").collect()} == {1200}
