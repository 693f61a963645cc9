"""Parsing, gates and keyed loads agree with plain-Python versions of the same rules, on the
sf0.01 tables and on the small tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from tests import brute
from tests.compare import assert_same_rows
from wattline.plans import feeds

FOLDERS = ["sf0.01", "odd"]


def _root(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,table", [(feeds.flatten_fuel_records, "fuel_records"),
                                       (feeds.flatten_retail_records, "retail_records")])
def test_flatten_keeps_field_texts(spark, folder, job, table):
    root = _root(folder)
    want = []
    for (b, p), text in brute.distinct_records(brute.rows(root, table)).items():
        fields = brute.parse(text)
        want.append((b, p, fields is not None, fields))
    got = [(r.batch_key, r.pos, r.parse_ok, r.fields) for r in job(spark, root).collect()]
    assert_same_rows(got, want, f"{table} in {folder}")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("feed", ["daily", "monthly"])
def test_gate_verdicts(spark, folder, feed):
    root = _root(folder)
    contract, records, _ = brute.FEEDS[feed]
    want = brute.gate(contract, brute.rows(root, "landings"), brute.rows(root, records))
    job = feeds.fuel_batch_gate if feed == "daily" else feeds.retail_batch_gate
    got = [(r.batch_key, r.passed, r.failed_check, r.records) for r in job(spark, root).collect()]
    assert_same_rows(got, [(b, *v) for b, v in want.items()], f"{feed} gate in {folder}")


@pytest.mark.parametrize("folder", FOLDERS)
def test_fuel_daily_ingest_first_write_wins(spark, folder):
    root = _root(folder)
    contract, records, stored = brute.FEEDS["daily"]
    want = brute.keyed_load(contract, brute.rows(root, "landings"), brute.rows(root, records),
                            brute.rows(root, stored))
    names = [f.name for f in contract.schema.fields]
    got = [tuple(r) for r in feeds.fuel_daily_ingest(spark, root).select(*names).collect()]
    assert_same_rows(got, [tuple(r[n] for n in names) for r in want], f"daily load in {folder}")
