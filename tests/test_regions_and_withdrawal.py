"""Regional balances and withdrawn runs against plain restatements of their rules."""

from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.conftest import data_dir
from wattline.contracts import DAILY, GENERATION_SCHEMA, MONTHLY, SALES_SCHEMA
from wattline.plans import feeds
from wattline.session import work_dir
from wattline.sources.tables import TableSet

FOLDERS = ["sf0.01", "odd"]


def _passing(contract, landings, records):
    verdicts = brute.gate(contract, landings, records)
    for (batch, pos), text in brute.distinct_records(records).items():
        if verdicts.get(batch, (False,))[0]:
            yield batch, pos, brute.mapped(contract, brute.parse(text))


def _counted(contract, root, member):
    landings = {x["batch_key"]: x for x in brute.rows(root, "landings")}
    newest, homes = {}, defaultdict(set)
    for batch, pos, row in _passing(contract, [*landings.values()], brute.rows(root, brute.FEEDS["daily" if contract is DAILY else "monthly"][1])):
        homes[row[member]].add(landings[batch]["shard"])
        key, order = tuple(row[k] for k in contract.stored_key), (landings[batch]["fetched_at"], batch, pos)
        if key not in newest or newest[key][0] < order:
            newest[key] = order, row
    for _, row in newest.values():
        if len(homes[row[member]]) == 1:
            yield *homes[row[member]], row["period"].replace(day=1), row


@pytest.mark.parametrize("folder", FOLDERS)
def test_balance_counts_every_figure_once(spark, folder):
    root, made, days, sold = data_dir(folder), defaultdict(Decimal), defaultdict(set), defaultdict(list)
    for shard, month, row in _counted(DAILY, root, "respondent"):
        made[shard, month] += row["value"]
        days[shard, month].add(row["period"])
    for shard, month, row in _counted(MONTHLY, root, "state_id"):
        if row["state_id"] != "NAT" and row["sector_id"] != "ALL":
            sold[shard, month] += [] if row["sales"] is None else [row["sales"] * 1000]
    want = {(*key, made[key], sum(sold[key]), made[key] - sum(sold[key]), len(days[key])) for key in made.keys() & sold.keys() if sold[key]}
    assert want and {tuple(r) for r in feeds.regional_balance(spark, root).collect() if r.sales is not None} == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_tables_after_a_withdrawal_equal_loads_without_those_documents(spark, folder):
    root, t = data_dir(folder), TableSet(spark, data_dir(folder))
    landings, runs = brute.rows(root, "landings"), {r["run_id"] for r in brute.rows(root, "runs") if r["state"] == "failed"}
    # Few documents of failed runs are sound, so those of a third of all other runs are taken back as well.
    runs |= {r["run_id"] for r in brute.rows(root, "runs") if r["run_id"] % 3 == 0}
    taken = t.runs.where(F.col("run_id").isin(*runs))
    found, gen, sales = feeds.load_and_withdraw(t, taken, work_dir(spark, "withdrawal-test"))
    rest = [x for x in landings if x["run_id"] not in runs]
    stored = lambda rows, schema: Counter(tuple(r[c] for c in schema.names) for r in rows)
    fuel, retail = (brute.rows(root, name) for name in ("fuel_records", "retail_records"))
    before, seed = brute.rows(root, "fuel_generation"), brute.rows(root, "retail_sales")
    assert Counter(map(tuple, gen.read().collect())) == stored(brute.keyed_load(DAILY, rest, fuel, before), GENERATION_SCHEMA)
    assert Counter(map(tuple, sales.read().collect())) == stored([*seed, *(row for *_, row in _passing(MONTHLY, rest, retail))], SALES_SCHEMA)
    rows = found.collect()
    assert Counter(r.batch_key for r in rows) == Counter(x["batch_key"] for x in landings if x["run_id"] in runs)
    shrunk = {f: sum(r.withdrawn - r.replaced for r in rows if r.feed == f) for f in (DAILY.feed, MONTHLY.feed)}
    full = len(brute.keyed_load(DAILY, landings, fuel, before)) - gen.read().count()
    assert shrunk == {DAILY.feed: full, MONTHLY.feed: sum(1 for _ in _passing(MONTHLY, landings, retail)) + len(seed) - sales.read().count()}
    assert full > 0 and any(r.replaced for r in rows) and all(r.replaced <= r.withdrawn for r in rows)


def test_months_left_without_rows_are_emptied(spark):
    t = TableSet(spark, data_dir("sf0.001"))
    found, gen, sales = feeds.load_and_withdraw(t, t.landings.select("run_id").distinct(), work_dir(spark, "withdrawal-test"))
    by_hand = t.landings.where("run_id is null").count()
    assert found.count() == t.landings.count() - by_hand
    if not by_hand:
        assert gen.read_new().count() == sales.read_new().count() == 0
