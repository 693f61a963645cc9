"""Inventory and lineage checks over landings, landed records and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.contracts import DAILY, FeedContract
from wattline.functions import field, parse_day
from wattline.operators.ingest import mapped_passing
from wattline.operators.loads import absent_keys, first_per_key
from wattline.sources.records import records_of


def orphan_records(landings: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """``(source_table, batch_key, records)`` for record batches with no landing row of any feed;
    ``records`` counts distinct positions."""
    known = landings.select("batch_key")
    parts = []
    for name, records in tables.items():
        counted = (records.join(known, "batch_key", "left_anti").groupBy("batch_key")
                   .agg(F.count_distinct("pos").alias("records")))
        parts.append(counted.select(F.lit(name).alias("source_table"), "batch_key", "records"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_records(landings: DataFrame, parsed: DataFrame) -> DataFrame:
    """Parseable daily records whose reading day is before the day their document requested."""
    land = landings.where(F.col("feed") == DAILY.feed).select(
        "batch_key", parse_day(F.col("req_start")).alias("requested"))
    recs = parsed.where("parse_ok").select(
        "batch_key", "pos", parse_day(field(F.col("fields"), "period")).alias("period"))
    joined = recs.join(land, "batch_key").where(F.col("period") < F.col("requested"))
    return joined.select("batch_key", "pos", "period", "requested",
                         F.datediff("requested", "period").cast("int").alias("days_late"))


def landing_coverage(landings: DataFrame, records_by_feed: dict[str, DataFrame]) -> DataFrame:
    """Per (feed, shard, req_start): landing rows, landings with status 200, and distinct
    records of that feed's records table belonging to those landings."""
    counted = None
    for feed, records in records_by_feed.items():
        per_batch = (records_of(records).groupBy("batch_key").agg(F.count(F.lit(1)).alias("n"))
                     .withColumn("feed", F.lit(feed)))
        counted = per_batch if counted is None else counted.unionByName(per_batch)
    joined = landings.join(counted, ["feed", "batch_key"], "left")
    return joined.groupBy("feed", "shard", "req_start").agg(
        F.count(F.lit(1)).alias("landings"),
        F.count_if(F.col("http_status") == 200).alias("ok_landings"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("records"),
    )


def approx_respondents_per_day(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null respondents per reading day."""
    fields = F.col("fields")
    recs = parsed.where("parse_ok").select(
        parse_day(field(fields, "period")).alias("period"), field(fields, "respondent").alias("respondent"))
    return (recs.where(F.col("period").isNotNull()).groupBy("period")
            .agg(F.approx_count_distinct("respondent", rsd).cast("double").alias("respondents")))


def generation_gap_days(generation: DataFrame) -> DataFrame:
    """``(respondent, period)`` for each day of the table's span with no row of that respondent.

    Gaps come from consecutive reporting days per respondent, with the table's first and last
    day as outer bounds; a respondent's group holds at most one row per day of the span. One whose
    rows have no day misses them all.
    """
    days = generation.select("respondent", "period").where(F.col("period").isNotNull()).distinct()
    first = generation.agg(F.min("period")).scalar()
    last = generation.agg(F.max("period")).scalar()
    w = Window.partitionBy("respondent").orderBy("period")
    marked = days.select("respondent", "period",
                         F.lag("period").over(w).alias("prev"),
                         F.lead("period").over(w).alias("next"))
    inner = marked.where(F.col("prev").isNotNull() & (F.datediff("period", "prev") > 1)).select(
        "respondent", F.date_add("prev", 1).alias("lo"), F.date_sub("period", 1).alias("hi"))
    head = marked.where(F.col("prev").isNull() & (F.col("period") > first)).select(
        "respondent", first.alias("lo"), F.date_sub("period", 1).alias("hi"))
    tail = marked.where(F.col("next").isNull() & (F.col("period") < last)).select(
        "respondent", F.date_add("period", 1).alias("lo"), last.alias("hi"))
    undated = generation.groupBy("respondent").agg(F.max("period").alias("latest")).where("latest is null").select(
        "respondent", first.alias("lo"), last.alias("hi"))
    gaps = inner.unionByName(head).unionByName(tail).unionByName(undated)
    return gaps.select("respondent", F.explode(F.sequence("lo", "hi")).alias("period"))


def repeated_keys(sales: DataFrame, key=("period", "state_id", "sector_id")) -> DataFrame:
    """Keys held by two or more stored rows: ``copies`` rows and ``versions`` distinct full rows."""
    full = sales.groupBy(*sales.columns).agg(F.count(F.lit(1)).alias("n"))
    return (full.groupBy(*key).agg(F.sum("n").cast("bigint").alias("copies"),
                                    F.count(F.lit(1)).cast("bigint").alias("versions"))
            .where(F.col("copies") >= 2))


def new_keys(contract: FeedContract, landings: DataFrame, parsed: DataFrame, verdicts: DataFrame,
             stored: DataFrame) -> DataFrame:
    """Mapped records of passing batches whose key is not stored, every delivery listed."""
    rows = mapped_passing(contract, landings, parsed, verdicts)
    names = [f.name for f in contract.schema.fields]
    return absent_keys(rows, stored, contract.stored_key).select(*names, "batch_key", "pos")


def rebuild(contract: FeedContract, landings: DataFrame, parsed: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The stored table as loading every passing batch into an empty table would leave it."""
    rows = mapped_passing(contract, landings, parsed, verdicts)
    names = [f.name for f in contract.schema.fields]
    return first_per_key(rows, contract.stored_key).select(*names)


def dropped_revisions(contract: FeedContract, landings: DataFrame, parsed: DataFrame,
                      verdicts: DataFrame, loaded: DataFrame) -> DataFrame:
    """Records of passing batches whose key is stored (in ``loaded``, the table after the load)
    with a different value: readings that never land because their key was stored first."""
    rows = mapped_passing(contract, landings, parsed, verdicts).select(
        *contract.stored_key, F.col("value").alias("offered_value"), "batch_key", "pos")
    stored = loaded.select(*contract.stored_key, F.col("value").alias("stored_value"))
    joined = rows.join(stored, list(contract.stored_key))
    return joined.where(~F.col("stored_value").eqNullSafe(F.col("offered_value"))).select(
        *contract.stored_key, "stored_value", "offered_value", "batch_key", "pos")
