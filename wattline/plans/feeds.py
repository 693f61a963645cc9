"""Jobs over landed feed documents: parsing, gates, check reports, loads and lineage checks."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.contracts import DAILY, GENERATION_SCHEMA, MONTHLY, SALES_SCHEMA, FeedContract
from wattline.operators import followup, inventory, quality, regions, repair, summaries, withdrawal
from wattline.operators.ingest import ingest, mapped_passing, stage, summary_frame
from wattline.operators.loads import touched_months
from wattline.operators.marts import refresh_months, write_months
from wattline.session import settle, work_dir
from wattline.sources.landing import document_records, documents, land_documents, read_documents
from wattline.sources.records import parse_records
from wattline.sources.tables import StoredTable, TableSet

RECORDS_TABLE = {DAILY.feed: "fuel_records", MONTHLY.feed: "retail_records"}


def _records(t: TableSet, contract: FeedContract) -> DataFrame:
    return getattr(t, RECORDS_TABLE[contract.feed])


def _landed(t: TableSet, contract: FeedContract) -> tuple[DataFrame, DataFrame]:
    """The feed's landings and the parsed records of landed batches only."""
    landings = t.landings.where(F.col("feed") == contract.feed)
    records = _records(t, contract).join(landings.select("batch_key"), "batch_key", "left_semi")
    return landings, parse_records(records)


def _verdicts(t: TableSet, contract: FeedContract, staged: bool = True) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Landings, records and verdicts, for jobs that read the records again after the gate.

    The verdicts (one row per batch) are written and read back, so joining them onto the
    records plans without the gate's lineage. With ``staged`` the records are also written once
    as plain columns (check flags and stored columns), which pays off for jobs that map the
    records again after the gate; a job that only sets records aside reads the parse again.
    """
    landings, parsed = _landed(t, contract)
    if staged:
        parsed = settle(stage(contract, parsed).drop("record"), f"staged-{contract.feed}")
    return landings, parsed, settle(quality.gate(contract, landings, parsed), f"verdicts-{contract.feed}")


def flatten_fuel_records(spark: SparkSession, root: str) -> DataFrame:
    return parse_records(TableSet(spark, root).fuel_records).select("batch_key", "pos", "parse_ok", "fields")


def flatten_retail_records(spark: SparkSession, root: str) -> DataFrame:
    return parse_records(TableSet(spark, root).retail_records).select("batch_key", "pos", "parse_ok", "fields")


def _gate(spark: SparkSession, root: str, contract: FeedContract) -> DataFrame:
    landings, parsed = _landed(TableSet(spark, root), contract)
    return quality.gate(contract, landings, parsed).drop("feed")


def fuel_batch_gate(spark: SparkSession, root: str) -> DataFrame:
    return _gate(spark, root, DAILY)


def retail_batch_gate(spark: SparkSession, root: str) -> DataFrame:
    return _gate(spark, root, MONTHLY)


def _both(t: TableSet, fn) -> DataFrame:
    return fn(t, DAILY).unionByName(fn(t, MONTHLY))


def batch_check_report(spark: SparkSession, root: str) -> DataFrame:
    def one(t, c):
        landings, parsed = _landed(t, c)
        return quality.check_report(c, landings, parsed)
    return _both(TableSet(spark, root), one)


def duplicate_key_offenders(spark: SparkSession, root: str) -> DataFrame:
    return _both(TableSet(spark, root), lambda t, c: quality.duplicate_keys(c, parse_records(_records(t, c))))


def quarantined_records(spark: SparkSession, root: str) -> DataFrame:
    def one(t, c):
        _, parsed, verdicts = _verdicts(t, c, staged=False)
        return quality.quarantine(verdicts, parsed)
    return _both(TableSet(spark, root), one)


def post_load_audit(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return quality.audit_report({"fuel_generation": t.fuel_generation, "retail_sales": t.retail_sales})


def orphan_records(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return inventory.orphan_records(t.landings, {"fuel_records": t.fuel_records, "retail_records": t.retail_records})


def late_records(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    landings, parsed = _landed(t, DAILY)
    return inventory.late_records(landings, parsed)


def landing_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return inventory.landing_coverage(t.landings, {DAILY.feed: t.fuel_records, MONTHLY.feed: t.retail_records})


def approx_respondents_per_day(spark: SparkSession, root: str) -> DataFrame:
    return inventory.approx_respondents_per_day(parse_records(TableSet(spark, root).fuel_records))


def retail_repeated_keys(spark: SparkSession, root: str) -> DataFrame:
    return inventory.repeated_keys(TableSet(spark, root).retail_sales)


def generation_gap_days(spark: SparkSession, root: str) -> DataFrame:
    return inventory.generation_gap_days(TableSet(spark, root).fuel_generation)


def new_generation_keys(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    landings, parsed, verdicts = _verdicts(t, DAILY)
    return inventory.new_keys(DAILY, landings, parsed, verdicts, t.fuel_generation)


def _loaded_generation(t: TableSet, landings: DataFrame, parsed: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Stored generation as a load of every landed document leaves it."""
    return t.fuel_generation.unionByName(
        inventory.rebuild(DAILY, landings, parsed, verdicts).join(
            t.fuel_generation.select(*DAILY.stored_key), list(DAILY.stored_key), "left_anti"))


def dropped_revisions(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    landed = _verdicts(t, DAILY)
    return inventory.dropped_revisions(DAILY, *landed, _loaded_generation(t, *landed))


def revision_history(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return followup.revision_history(*_verdicts(t, DAILY), t.fuel_generation)


def values_as_known(spark: SparkSession, root: str) -> DataFrame:
    """Every value a daily reading had, and when it was the newest known one."""
    return followup.values_as_known(mapped_passing(DAILY, *_verdicts(TableSet(spark, root), DAILY)))


def reading_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Readings of loaded generation far outside the usual range of their series."""
    t = TableSet(spark, root)
    return summaries.outliers(settle(_loaded_generation(t, *_verdicts(t, DAILY)), "loaded_generation"))


def respondents_in_any_period(spark: SparkSession, root: str) -> DataFrame:
    """Distinct respondents from any month to any later one, from one kept summary per day."""
    by_day = settle(summaries.respondents_by_day(parse_records(TableSet(spark, root).fuel_records)), "respondents_by_day")
    months = F.array_sort(F.collect_set(F.trunc("period", "month")))
    pairs = by_day.agg(months.alias("m")).select("m", F.explode("m").alias("first_day")).select(
        "first_day", F.explode(F.filter("m", lambda x: x >= F.col("first_day"))).alias("last_month"))
    found = summaries.respondents_within(by_day, pairs.select("first_day", F.last_day("last_month").alias("last_day")))
    return found.select(F.col("first_day").alias("first_month"), F.trunc("last_day", "month").alias("last_month"), "respondents")


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    landings, parsed, verdicts = _verdicts(t, DAILY)
    return followup.late_arrival_profile(landings, parsed, _loaded_generation(t, landings, parsed, verdicts))


def unloaded_days(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    landings, _, verdicts = _verdicts(t, DAILY, staged=False)
    return followup.unloaded_days(t.runs, landings, verdicts)


def failure_alerts(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    failures = settle(_both(t, lambda t, c: quality.first_failures(c, *_landed(t, c))), "failures")
    return followup.failure_alerts(failures, t.landings, t.runs)


def rebuild_generation_from_landings(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    landings, parsed, verdicts = _verdicts(t, DAILY)
    table = StoredTable(spark, f"{work_dir(spark, 'rebuild')}/fuel_generation", GENERATION_SCHEMA)
    table.overwrite(inventory.rebuild(DAILY, landings, parsed, verdicts))
    return table.read()


def land_raw_documents(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    target = f"{work_dir(spark, 'landing')}/documents"
    land_documents(documents(t.landings, {DAILY.feed: t.fuel_records, MONTHLY.feed: t.retail_records}), target)
    return read_documents(spark, target)


def _tables(spark: SparkSession, t: TableSet, ws: str) -> tuple[StoredTable, StoredTable]:
    gen = StoredTable(spark, f"{ws}/fuel_generation", GENERATION_SCHEMA, seed=t.path("fuel_generation"))
    sales = StoredTable(spark, f"{ws}/retail_sales", SALES_SCHEMA, seed=t.path("retail_sales"))
    return gen, sales


def fuel_daily_ingest(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    ws = work_dir(spark, "fuel_daily_ingest")
    gen, _ = _tables(spark, t, ws)
    ingest(DAILY, t.landings, t.fuel_records, gen, ws, mode="keyed")
    return gen.read()


def retail_monthly_ingest(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    ws = work_dir(spark, "retail_monthly_ingest")
    _, sales = _tables(spark, t, ws)
    ingest(MONTHLY, t.landings, t.retail_records, sales, ws, mode="append")
    return sales.read()


def retail_keyed_ingest(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    ws = work_dir(spark, "retail_keyed_ingest")
    _, sales = _tables(spark, t, ws)
    ingest(MONTHLY, t.landings, t.retail_records, sales, ws, mode="keyed", null_safe=True)
    return sales.read()


def _side_by_side(*runs):
    """Run independent feed loads at the same time, as two branches of one run: their jobs
    share the cluster instead of waiting for each other. Each writes only its own folders."""
    with ThreadPoolExecutor(max_workers=len(runs)) as pool:
        futures = [pool.submit(run) for run in runs]
        return [f.result() for f in futures]


def ingestion_summary(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    ws = work_dir(spark, "ingestion_summary")
    gen, sales = _tables(spark, t, ws)
    fuel, retail = _side_by_side(
        lambda: ingest(DAILY, t.landings, t.fuel_records, gen, ws, mode="keyed"),
        lambda: ingest(MONTHLY, t.landings, t.retail_records, sales, ws, mode="append"))
    return summary_frame(spark, [fuel.counts, retail.counts])


def daily_run(spark: SparkSession, root: str, append_sales: bool = False) -> DataFrame:
    """Gate and load both feeds, then audit the loaded tables and summarise the counts. The
    audit and the summary are written beside the tables; the verdicts are returned."""
    t = TableSet(spark, root)
    ws = work_dir(spark, "daily_run")
    gen, sales = _tables(spark, t, ws)
    sales_mode = {"mode": "append"} if append_sales else {"mode": "keyed", "null_safe": True}
    fuel, retail = _side_by_side(
        lambda: ingest(DAILY, t.landings, t.fuel_records, gen, ws, mode="keyed"),
        lambda: ingest(MONTHLY, t.landings, t.retail_records, sales, ws, **sales_mode))
    quality.audit_report({"fuel_generation": gen.read(), "retail_sales": sales.read()}).write.parquet(f"{ws}/audit")
    summary_frame(spark, [fuel.counts, retail.counts]).write.parquet(f"{ws}/summary")
    cols = ["feed", "batch_key", "passed", "failed_check", "records"]
    return fuel.verdicts.select(*cols).unionByName(retail.verdicts.select(*cols))


def load_raw_documents(spark: SparkSession, root: str) -> DataFrame:
    """Land raw documents, read them back into records, and load both feeds from those. Returns
    each document's verdict and how many rows it added; rejected documents are kept aside."""
    t = TableSet(spark, root)
    ws = work_dir(spark, "load_raw_documents")
    raw = f"{ws}/documents"
    land_documents(documents(t.landings, {DAILY.feed: t.fuel_records, MONTHLY.feed: t.retail_records}), raw)
    landed = read_documents(spark, raw)
    records = settle(document_records(landed), "document_records")
    gen, sales = _tables(spark, t, ws)
    fuel, retail = _side_by_side(
        lambda: ingest(DAILY, t.landings, records, gen, ws, mode="keyed", count_rows=False),
        lambda: ingest(MONTHLY, t.landings, records, sales, ws, mode="keyed", null_safe=True, count_rows=False))
    verdicts = fuel.verdicts.unionByName(retail.verdicts)
    (landed.join(verdicts.where("not passed").select("batch_key", "failed_check"), "batch_key")
     .write.parquet(f"{ws}/rejected_documents"))
    inserted = fuel.inserted.select("batch_key").unionByName(retail.inserted.select("batch_key")).groupBy("batch_key").agg(
        F.count("*").alias("inserted"))
    unreadable = records.where("pos is null").select("batch_key", F.lit(0).cast("bigint").alias("none"))
    return (verdicts.join(inserted, "batch_key", "left").join(unreadable, "batch_key", "left")
            .select("feed", "batch_key", F.coalesce("none", "records").alias("records"), "passed", "failed_check",
                    F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted")))


def repair_rejected_days(spark: SparkSession, root: str) -> DataFrame:
    """After the daily load, remove faulty records from rejected documents and load those that then
    pass. Returns the rows this adds to stored generation."""
    t = TableSet(spark, root)
    ws = work_dir(spark, "repair_rejected_days")
    gen, _ = _tables(spark, t, ws)
    loaded = ingest(DAILY, t.landings, t.fuel_records, gen, ws, mode="keyed", count_rows=False)
    landings = t.landings.where(F.col("feed") == DAILY.feed)
    added = repair.repair_rejected(DAILY, landings, loaded.staged, loaded.verdicts, gen, ws)
    return added.select(*GENERATION_SCHEMA.names, "batch_key", "pos")


def sales_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Stored sales with the newest delivered figures in place of older ones."""
    t = TableSet(spark, root)
    delivered = mapped_passing(MONTHLY, *_verdicts(t, MONTHLY))
    table = StoredTable(spark, f"{work_dir(spark, 'sales_refresh')}/retail_sales", SALES_SCHEMA)
    table.overwrite(repair.newest_sales(delivered, t.retail_sales.select(*SALES_SCHEMA.names), MONTHLY.stored_key))
    return table.read()


def regional_balance(spark: SparkSession, root: str) -> DataFrame:
    """Monthly generation less sales of every region group, each figure counted once."""
    t = TableSet(spark, root)
    return regions.regional_balance(t.landings, *(mapped_passing(c, *_verdicts(t, c)) for c in (DAILY, MONTHLY)))


def load_and_withdraw(t: TableSet, runs: DataFrame, ws: str) -> tuple[DataFrame, StoredTable, StoredTable]:
    """Load both feeds, then take back what the documents fetched by ``runs`` added. Returns a row for
    each such document, and both stored tables."""
    gen, sales = _tables(t.spark, t, ws)
    taken = settle(t.landings.join(runs.select("run_id"), "run_id", "left_semi").select("feed", "batch_key", "run_id"), "taken_back")

    def one(contract, records, table, mode, withdraw):
        landings = t.landings.where(F.col("feed") == contract.feed)
        loaded = ingest(contract, landings, records, table, ws, mode=mode, count_rows=False)
        return withdraw(contract, landings, taken, loaded, table)

    fuel, retail = _side_by_side(lambda: one(DAILY, t.fuel_records, gen, "keyed", withdrawal.withdraw_keyed),
                                 lambda: one(MONTHLY, t.retail_records, sales, "append", withdrawal.withdraw_appended))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("withdrawn", "replaced")]
    found = taken.where(F.col("feed").isin(*RECORDS_TABLE)).join(fuel.unionByName(retail), "batch_key", "left")
    return found.select("feed", "batch_key", "run_id", *counts), gen, sales


def undo_failed_runs(spark: SparkSession, root: str) -> DataFrame:
    """Take back everything that failed runs loaded into both stored tables, so that they can run again."""
    t = TableSet(spark, root)
    return load_and_withdraw(t, t.runs.where("state = 'failed'"), work_dir(spark, "undo_failed_runs"))[0]


def incremental_mart_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Build both marts, load both feeds, then rebuild only the months that gained rows."""
    t = TableSet(spark, root)
    ws = work_dir(spark, "incremental_mart_refresh")
    gen, sales = _tables(spark, t, ws)

    def refreshed(mart, contract, records, table, **load):
        path = f"{ws}/marts/{mart}"
        write_months(mart, table.read(), path)
        loaded = ingest(contract, t.landings, records, table, ws, mode="keyed", count_rows=False, **load)
        months = touched_months(loaded.inserted)
        return refresh_months(mart, table.read_months(months), months, path)

    fuel, retail = _side_by_side(
        lambda: refreshed("total_generation_by_fuel", DAILY, t.fuel_records, gen),
        lambda: refreshed("monthly_sales_summary", MONTHLY, t.retail_records, sales, null_safe=True))
    return fuel.unionByName(retail)
