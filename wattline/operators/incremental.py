"""Run history and gap detection: which logical dates each flow has run, which days of a range
are missing, and the day each missing run would load.

Missing days are found per flow from the gaps between consecutive run dates, each gap expanded
with ``sequence``; no flow-by-day grid is built, so the work grows with the runs and the missing
days rather than with flows times days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions import as_date, day_prefix, target_date

INGEST_PREFIX = "ingest_"


def date_spine(start, end) -> Column:
    """Every day of an inclusive range as an array; empty when the range is reversed."""
    lo, hi = as_date(start), as_date(end)
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))


def run_dates(runs: DataFrame) -> DataFrame:
    """``runs`` with ``logical_date``: the date before the first 'T' of execution_date, read
    with no time zone conversion; runs whose prefix is not a date are dropped."""
    return runs.withColumn("logical_date", day_prefix(F.col("execution_date"))).where(
        F.col("logical_date").isNotNull())


def loaded_dates(runs: DataFrame) -> DataFrame:
    """Distinct ``(flow, logical_date)`` over every run, whatever its state or type."""
    return run_dates(runs).select("flow", "logical_date").distinct()


def missing_dates(runs: DataFrame, start, end, retry_failed: bool = False,
                  prefix: str = INGEST_PREFIX) -> DataFrame:
    """``(flow, logical_date, target_date)`` for each day of ``[start, end]`` on which a flow
    whose name starts with ``prefix`` has no run. With ``retry_failed`` only runs in a state
    other than 'failed' count."""
    lo, hi = as_date(start), as_date(end)
    flows = runs.where(F.col("flow").startswith(prefix)).select("flow").distinct()
    dated = run_dates(runs.where(F.col("flow").startswith(prefix)))
    if retry_failed:
        dated = dated.where(F.col("state") != "failed")
    seen = dated.where(F.col("logical_date").between(lo, hi)).select("flow", "logical_date").distinct()
    # Each flow gets sentinels just outside the range, so gaps at either end and flows with no
    # run at all come out of the same consecutive-date comparison.
    edges = flows.select("flow", F.explode(F.array(F.date_sub(lo, 1), F.date_add(hi, 1))).alias("logical_date"))
    marks = seen.unionByName(edges)
    w = Window.partitionBy("flow").orderBy("logical_date")
    gaps = marks.withColumn("prev", F.lag("logical_date").over(w)).where(
        F.datediff("logical_date", "prev") > 1)
    days = gaps.select(
        "flow",
        F.explode(F.sequence(F.date_add("prev", 1), F.date_sub("logical_date", 1))).alias("logical_date"))
    days = days.where(lo <= hi)
    return days.select("flow", "logical_date", target_date(F.col("logical_date")).alias("target_date"))


def run_span(runs: DataFrame, prefix: str = INGEST_PREFIX) -> tuple[Column, Column]:
    """First and last logical date of the flows with ``prefix``, as scalar subqueries."""
    dated = run_dates(runs.where(F.col("flow").startswith(prefix)))
    return (dated.agg(F.min("logical_date")).scalar(), dated.agg(F.max("logical_date")).scalar())


def run_health(runs: DataFrame) -> DataFrame:
    """Per (flow, run_type): runs, succeeded, failed and unfinished runs (no end time yet), and
    the longest and mean duration in whole seconds of the finished ones, so a failing or slowing
    flow shows before its gaps pile up."""
    finished = F.col("end_ts").isNotNull()
    seconds = F.when(finished, F.col("end_ts").cast("long") - F.col("start_ts").cast("long"))
    return runs.groupBy("flow", "run_type").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("state") == "success").alias("succeeded"),
        F.count_if(F.col("state") == "failed").alias("failed"),
        F.count_if(~finished).alias("unfinished"),
        F.max(seconds).alias("max_duration_s"),
        F.avg(seconds).alias("avg_duration_s"),
    )


def overlapping_runs(runs: DataFrame) -> DataFrame:
    """Pairs of runs of one flow that were active at the same time, and when.

    A run is active from its start until before its end; one in the state 'running' that has no end
    still is. Runs are numbered by start. The later runs that overlap one are those that start before
    its end, which are the next ones by number, so only pairs that overlap are ever formed.
    """
    active = runs.where("end_ts > start_ts or end_ts is null and state = 'running'").select("flow", "run_id", "start_ts", "end_ts")
    in_flow = Window.partitionBy("flow")
    # Where a run ends as another starts, the end comes first: they don't overlap.
    events = active.select("*", F.inline(F.array(
        F.struct(F.col("start_ts").alias("at"), F.lit(1).alias("starts")),
        F.struct(F.coalesce("end_ts", F.expr("timestamp '9999-12-31'")).alias("at"), F.lit(0).alias("starts")))))
    order = in_flow.orderBy("at", "starts", "run_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = events.withColumn("started", F.sum("starts").over(order))
    numbered = counted.where("starts = 1").select("flow", "run_id", "start_ts", "end_ts", F.col("started").alias("number"))
    last = counted.where("starts = 0").select(F.col("run_id").alias("id"), F.col("started").alias("last"))
    first = (numbered.join(last, F.col("run_id") == F.col("id")).where("last > number")
             .select("flow", F.col("run_id").alias("a"), F.col("end_ts").alias("end_a"), F.explode(F.expr("sequence(number + 1, last)")).alias("number")))
    return first.join(numbered, ["flow", "number"]).select(
        "flow", F.least("a", "run_id").alias("run_id"), F.greatest("a", "run_id").alias("other_run_id"),
        F.col("start_ts").alias("overlap_start"), F.least("end_a", "end_ts").alias("overlap_end"))
