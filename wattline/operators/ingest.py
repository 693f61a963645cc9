"""One ingestion run of a feed: parse, gate, set aside rejects, load, count and record.

All batches of a run are handled by one set of jobs; only counts reach the driver. Each record
text is parsed once, into a staging table of plain columns that the gate, the set-aside and the
load all read. Verdicts, rejected records and ledger entries are written as tables next to the
stored table, in folders named after the run's set of documents. Running the same documents again,
after a crash or on purpose, overwrites those folders, replaces the rows that it had appended and
inserts only keys that are still missing; the
ledger is written last, so a document with a ledger entry is fully loaded.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.contracts import LOAD_LEDGER_SCHEMA, FeedContract
from wattline.functions import field, month_of
from wattline.operators.loads import LoadCounts, insert_if_absent
from wattline.operators.normalize import normalize, typed_value
from wattline.operators.quality import gate, passing_records, quarantine, record_checks
from wattline.sources.records import parse_records
from wattline.sources.tables import StoredTable


@dataclass
class IngestResult:
    """What one run did: ``staged`` holds the run's records as :func:`stage` gives them, ``inserted`` the rows a keyed
    load added, with ``batch_key`` and ``pos``."""

    verdicts: DataFrame
    counts: LoadCounts | None
    staged: DataFrame
    inserted: DataFrame | None


def stage(contract: FeedContract, parsed: DataFrame) -> DataFrame:
    """One narrow row per parsed record: its position and text, the check flags the gate counts,
    and the record mapped to stored columns. Written once, it lets the gate, the set-aside of
    rejected records and the load read plain columns instead of parsing every record again."""
    raw = parsed.select("batch_key", "pos", "record", "parse_ok", "fields", *[
        field(F.col("fields"), name).alias(f"raw_{i}") for i, name in enumerate(contract.fields)])
    text = {name: F.col(f"raw_{i}") for i, name in enumerate(contract.fields)}
    # Each text is typed once, for its check and for its stored column.
    typed = raw.select("*", *[typed_value(contract.typed.get(name), text[name]).alias(column) for column, name in contract.mapping])
    stored = {name: F.col(column) for column, name in contract.mapping}
    period_month = month_of("period").alias("period_month")
    return typed.select(*[period_month if f.name == "period_month" else f.name for f in contract.schema.fields],
                        "batch_key", "pos", "record", "parse_ok", *record_checks(contract, text, stored))


def mapped_passing(contract: FeedContract, landings: DataFrame, parsed: DataFrame,
                   verdicts: DataFrame) -> DataFrame:
    """Stored rows of every record of a passing batch, with batch_key, pos and fetched_at.
    ``parsed`` is either parsed records or their staged form."""
    passing = passing_records(verdicts, parsed).join(
        landings.select("batch_key", "fetched_at"), "batch_key")
    keep = ("batch_key", "pos", "fetched_at")
    if "fields" not in passing.columns:
        return passing.select(*[f.name for f in contract.schema.fields], *keep)
    return normalize(contract, passing, keep=keep)


def ingest(contract: FeedContract, landings: DataFrame, records: DataFrame, table: StoredTable,
           workspace: str, mode: str = "keyed", lo: int | None = None, hi: int | None = None,
           null_safe: bool = False, count_rows: bool = True) -> IngestResult:
    """Gate every landed batch of one feed and load the records of passing batches.

    ``mode="keyed"`` inserts only keys not yet stored, first write winning; ``mode="append"``
    appends every record. Verdicts, records of rejected batches and one ledger row per processed
    batch (a rejected one attempts and inserts nothing) go to ``<workspace>/verdicts/<feed>``,
    ``quarantine/<feed>`` and ``load_ledger/<table>``, each in a folder ``run=<id>``.
    ``count_rows`` also counts the stored table before and after, which reads all of it.
    """
    spark = landings.sparkSession
    landings = landings.where(F.col("feed") == contract.feed)
    run = run_of(landings)
    parsed = parse_records(records.join(landings.select("batch_key"), "batch_key", "left_semi"))
    # Records are parsed once, into a written staging table that every later step reads.
    staged_path = f"{workspace}/staged/{contract.feed}/run={run}"
    stage(contract, parsed).write.mode("overwrite").parquet(staged_path)
    parsed = spark.read.parquet(staged_path)

    verdict_path = f"{workspace}/verdicts/{contract.feed}/run={run}"
    gate(contract, landings, parsed, lo, hi).write.mode("overwrite").parquet(verdict_path)
    verdicts = spark.read.parquet(verdict_path)

    quarantine(verdicts, parsed).write.mode("overwrite").parquet(f"{workspace}/quarantine/{contract.feed}/run={run}")

    previous = table.read().count() if count_rows and mode == "keyed" else 0
    rows = mapped_passing(contract, landings, parsed, verdicts)
    if mode == "keyed":
        # Every attempt's rows are kept, so the ledger also counts those of one that broke off.
        attempts = f"{workspace}/inserts/{contract.table_name}/run={run}"
        new = insert_if_absent(table, rows, contract.stored_key, f"{attempts}/attempt={uuid.uuid4().hex}", null_safe)
        added = spark.read.parquet(attempts).select("batch_key", "pos").distinct()
        per_batch = added.groupBy("batch_key").agg(F.count(F.lit(1)).alias("inserted"))
    elif mode == "append":
        table.append(rows, load=run)
        new = verdicts.where("passed")
        per_batch = new.select("batch_key", F.col("records").alias("inserted"))
    else:
        raise ValueError(f"unknown load mode {mode!r}")

    ledger = (
        verdicts.join(landings.select("batch_key", "req_start"), "batch_key")
        .join(per_batch, "batch_key", "left")
        .select(F.lit(contract.table_name).alias("table_name"), F.lit(contract.feed).alias("feed"),
                "batch_key", "req_start",
                F.when(F.col("passed"), F.col("records")).otherwise(0).alias("attempted"),
                F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"),
                F.current_timestamp().alias("loaded_at"))
    )
    ledger.select(*LOAD_LEDGER_SCHEMA.names).write.mode("overwrite").parquet(
        f"{workspace}/load_ledger/{contract.table_name}/run={run}")
    if not count_rows:
        return IngestResult(verdicts, None, parsed, new if mode == "keyed" else None)

    attempted = verdicts.where("passed").agg(F.sum("records")).first()[0] or 0
    inserted = attempted if mode == "append" else new.count()
    current = table.read().count()
    if mode == "append":
        previous = current - inserted
    counts = LoadCounts(contract.table_name, previous, int(attempted), int(inserted), current)
    return IngestResult(verdicts, counts, parsed, new if mode == "keyed" else None)


def run_of(landings: DataFrame) -> str:
    """A name for a set of documents, the same however often and in whatever order they come."""
    n, mixed = landings.agg(F.count(F.lit(1)), F.coalesce(F.expr("bit_xor(xxhash64(batch_key))"), F.lit(0))).first()
    return f"{n}-{mixed & 0xFFFFFFFFFFFFFFFF:016x}"


def summary_frame(spark, counts: list[LoadCounts]) -> DataFrame:
    """``(table_name, previous, attempted, inserted, current)`` from the counts of one run."""
    rows = [(c.table_name, c.previous, c.attempted, c.inserted, c.current) for c in counts]
    return spark.createDataFrame(
        rows, "table_name string, previous bigint, attempted bigint, inserted bigint, current bigint")
