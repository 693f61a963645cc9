"""Jobs over the run ledger: loaded dates, missing days and backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.contracts import DAILY, GENERATION_SCHEMA, RUNS_SCHEMA
from wattline.operators import incremental
from wattline.operators.ingest import ingest
from wattline.session import work_dir
from wattline.sources.tables import StoredTable, TableSet


def loaded_dates(spark: SparkSession, root: str) -> DataFrame:
    return incremental.loaded_dates(TableSet(spark, root).runs)


def missing_dates(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Missing days of ``[start, end]``; by default the span of the ingest flows' run dates."""
    runs = TableSet(spark, root).runs
    lo, hi = incremental.run_span(runs)
    return incremental.missing_dates(runs, lo if start is None else start, hi if end is None else end)


def missing_dates_retry_failed(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    runs = TableSet(spark, root).runs
    lo, hi = incremental.run_span(runs)
    return incremental.missing_dates(runs, lo if start is None else start, hi if end is None else end,
                                     retry_failed=True)


def backfill(spark: SparkSession, landings: DataFrame, records: DataFrame, ledger: StoredTable,
             table: StoredTable, workspace: str, start, end) -> DataFrame:
    """Ingest the landed daily documents of every missing (flow, day) of ``[start, end]``.

    Each flow's shard is its name after ``ingest_``; a missing logical date D loads the
    documents requested for D-1. All days are gated and loaded together, one failing day not
    stopping the others, and one ledger run is appended per processed day, so a rerun finds
    nothing missing. Returns ``(flow, logical_date, target_date, batches, passing, status)``.
    """
    missing = incremental.missing_dates(ledger.read(), start, end).persist()
    wanted = missing.withColumn(
        "shard", F.expr(f"substring(flow, {len(incremental.INGEST_PREFIX) + 1})"))
    daily = landings.where(F.col("feed") == DAILY.feed)
    batches = daily.join(
        wanted.select("shard", F.date_format("target_date", "yyyy-MM-dd").alias("req_start"),
                      "flow", "logical_date"),
        ["shard", "req_start"])
    result = ingest(DAILY, batches.select(*landings.columns), records, table, workspace, mode="keyed")
    per_day = batches.join(result.verdicts.select("batch_key", "passed"), "batch_key").groupBy(
        "flow", "logical_date").agg(F.count(F.lit(1)).alias("batches"), F.count_if("passed").alias("passing"))
    out = missing.join(per_day, ["flow", "logical_date"], "left").select(
        "flow", "logical_date", "target_date",
        F.coalesce("batches", F.lit(0)).cast("bigint").alias("batches"),
        F.coalesce("passing", F.lit(0)).cast("bigint").alias("passing"),
    ).withColumn("status", F.when(F.col("passing") > 0, "loaded").otherwise("no_data"))
    out.write.parquet(f"{workspace}/backfill")
    out = spark.read.parquet(f"{workspace}/backfill")
    runs = out.select(
        F.xxhash64("flow", "logical_date", F.current_timestamp()).alias("run_id"),
        "flow",
        F.concat(F.date_format("logical_date", "yyyy-MM-dd"), F.lit("T00:00:00+00:00")).alias("execution_date"),
        F.lit("backfill").alias("run_type"),
        F.when(F.col("status") == "loaded", "success").otherwise("failed").alias("state"),
        F.current_timestamp().alias("start_ts"),
        F.current_timestamp().alias("end_ts"),
    )
    ledger.append(runs)
    missing.unpersist()
    return out


def backfill_missing_days(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    t = TableSet(spark, root)
    ws = work_dir(spark, "backfill")
    ledger = StoredTable(spark, f"{ws}/runs", RUNS_SCHEMA, seed=t.path("runs"), partition_by=("flow",))
    table = StoredTable(spark, f"{ws}/fuel_generation", GENERATION_SCHEMA, seed=t.path("fuel_generation"))
    lo, hi = incremental.run_span(t.runs)
    return backfill(spark, t.landings, t.fuel_records, ledger, table, ws,
                    lo if start is None else start, hi if end is None else end)


def run_health(spark: SparkSession, root: str) -> DataFrame:
    return incremental.run_health(TableSet(spark, root).runs)


def overlapping_runs(spark: SparkSession, root: str) -> DataFrame:
    return incremental.overlapping_runs(TableSet(spark, root).runs)
