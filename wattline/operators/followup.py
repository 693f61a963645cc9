"""What to do next about landed documents: alerts, days to fetch again, and what loads leave out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.contracts import DAILY
from wattline.functions import day_prefix, failure_reason, parse_day, target_date
from wattline.operators.incremental import INGEST_PREFIX, run_dates
from wattline.operators.ingest import mapped_passing
from wattline.operators.normalize import normalize


def failure_alerts(failures: DataFrame, landings: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per rejected document: the flow and date of the run that fetched it, and why it failed.

    ``failures`` are the first failures of documents, written and read back.
    """
    said = {
        "parse": failure_reason("Unreadable records: %d", F.col("actual")),
        "columns": failure_reason("Missing column in schema: %s", F.col("field")),
        "types": failure_reason("Type conversion failed for column %s: %d", F.col("field"), F.col("actual")),
        "not_null": failure_reason("Nulls found in column %s: %d", F.col("field"), F.col("actual")),
        "unique": F.lit("Duplicate rows found based on PK subset"),
        "volume": failure_reason("Volume check failed: %d rows found", F.col("actual")),
    }
    reason = F.when(~F.col("http_status").eqNullSafe(200), failure_reason("Failed to fetch data: %s", F.col("http_status")))
    for check, text in said.items():
        reason = reason.when(F.col("failed_check") == check, text)
    fetched_by = landings.select("batch_key", "run_id").join(
        runs.select("run_id", "flow", day_prefix(F.col("execution_date")).alias("logical_date")), "run_id", "left")
    return failures.join(fetched_by, "batch_key").select(
        "feed", "batch_key", "flow", "logical_date", "failed_check",
        reason.otherwise("Pre-ingestion DQ failed: no data in file.").alias("reason"))


def unloaded_days(runs: DataFrame, landings: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per ingest flow the logical dates without an accepted document for their target day, and why.

    Dates run from the first to the last of all ingest flows. A date on which the flow is still
    running or queued is left out, since its document may yet come.
    """
    own = runs.where(F.col("flow").startswith(INGEST_PREFIX))
    dated = run_dates(own)
    span = dated.agg(F.min("logical_date").alias("a"), F.max("logical_date").alias("b"))
    ran = dated.groupBy("flow", "logical_date").agg(F.bool_or(F.coalesce(F.col("state").isin("running", "queued"), F.lit(False))).alias("open"))
    days = (own.select("flow").distinct().select(
        "flow", F.explode(F.sequence(span.select("a").scalar(), span.select("b").scalar())).alias("logical_date"))
        .withColumn("target_date", target_date(F.col("logical_date")))
        .withColumn("shard", F.expr(f"substring(flow, {len(INGEST_PREFIX) + 1})")))
    good = F.col("http_status") == 200
    landed = (landings.where(F.col("feed") == DAILY.feed).join(verdicts.select("batch_key", "passed", "records"), "batch_key")
              .groupBy("shard", F.col("req_start").alias("day"))
              .agg(F.count("*").alias("documents"), F.bool_or("passed").alias("accepted"),
                   F.bool_or(good & (F.col("records") > 0)).alias("rejected"), F.bool_or(good).alias("empty")))
    both = (days.withColumn("day", F.date_format("target_date", "yyyy-MM-dd")).join(landed, ["shard", "day"], "left")
            .join(ran, ["flow", "logical_date"], "left")
            .where(~F.coalesce("accepted", F.lit(False)) & ~F.coalesce("open", F.lit(False))))
    reason = (F.when(F.col("rejected"), "rejected").when(F.col("empty"), "empty")
              .when(F.col("documents") > 0, "fetch_failed").when(F.col("open").isNotNull(), "no_document").otherwise("never_run"))
    return both.select("flow", "logical_date", "target_date",
                       F.coalesce("documents", F.lit(0)).cast("bigint").alias("documents"), reason.alias("reason"))


def revision_history(landings: DataFrame, parsed: DataFrame, verdicts: DataFrame, stored: DataFrame) -> DataFrame:
    """Per generation key, the documents and values that offered it, and whether the newest is stored.

    ``stored`` is the table before the load; a key that it lacks gets its first offer, as in the load. All that is
    asked of the offers comes from one aggregation, so they are sent once.
    """
    key = list(DAILY.stored_key)
    offer = F.struct("fetched_at", "batch_key", "pos", "value")
    # A passing document holds a key once, so offers are as many as documents.
    offers = mapped_passing(DAILY, landings, parsed, verdicts).groupBy(*key).agg(
        F.count("*").alias("documents"), F.size(F.collect_set("value")).cast("bigint").alias("distinct_values"),
        F.min(offer).alias("first"), F.max(offer).alias("newest"))
    rows = (stored.select(*key, F.struct("value").alias("stored")).join(offers, key, "full")
            .withColumn("stored_value", F.when(F.col("stored").isNull(), F.col("first.value")).otherwise(F.col("stored.value")))
            .withColumn("newest_value", F.col("newest.value")))
    newest = F.col("documents").isNull() | F.coalesce(F.col("stored_value") == F.col("newest_value"), F.lit(False))
    return rows.select(*key, "stored_value", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("documents", "distinct_values")],
                       "newest_value", newest.alias("newest_stored"))


def late_arrival_profile(landings: DataFrame, parsed: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per region group and days late, the late daily records and those that would change a stored value."""
    key = list(DAILY.stored_key)
    readable = parsed if "parse_ok" not in parsed.columns else parsed.where("parse_ok")
    asked = landings.where(F.col("feed") == DAILY.feed).select("batch_key", "shard", parse_day(F.col("req_start")).alias("requested"))
    mapped = readable if "fields" not in readable.columns else normalize(DAILY, readable, keep=("batch_key",))
    late = mapped.select("batch_key", *key, "value").join(asked, "batch_key").where(F.col("period") < F.col("requested"))
    stored = loaded.select(*key, F.col("value").alias("stored_value"), F.lit(True).alias("stored"))
    changes = F.col("stored") & F.col("value").isNotNull() & ~F.col("value").eqNullSafe(F.col("stored_value"))
    return (late.join(stored, key, "left").groupBy("shard", F.datediff("requested", "period").alias("days_late"))
            .agg(F.count("*").alias("records"), F.count_if(changes).alias("changes")))


def values_as_known(offers: DataFrame, key: tuple[str, ...] = DAILY.stored_key) -> DataFrame:
    """How long each value of each key was the newest known one: ``known_from`` until before ``known_until``.

    ``offers`` holds the mapped records of passing documents. Of documents fetched at the same time
    the one with the largest ``batch_key`` counts. Documents that repeat the known value start no new
    row; the newest value's ``known_until`` is null.
    """
    known = offers.groupBy(*key, F.col("fetched_at").alias("known_from")).agg(F.max_by(F.struct("value"), F.struct("batch_key", "pos")).alias("new"))
    in_time = Window.partitionBy(*key).orderBy("known_from")
    changes = known.withColumn("old", F.lag("new").over(in_time)).where("old is null or not old.value <=> new.value")
    return changes.select(*key, F.col("new.value").alias("value"), "known_from", F.lead("known_from").over(in_time).alias("known_until"))


def known_at(history: DataFrame, times: list) -> DataFrame:
    """The values known at each of ``times``, given with them as ``known_at``."""
    asked = F.array(*[F.lit(t).cast("timestamp") for t in times]).cast("array<timestamp>")
    during = F.filter(asked, lambda t: (t >= F.col("known_from")) & (F.col("known_until").isNull() | (t < F.col("known_until"))))
    return history.select(F.explode(during).alias("known_at"), *[c for c in history.columns if not c.startswith("known_")])
