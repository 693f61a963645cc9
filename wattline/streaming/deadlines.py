"""Alerts for daily documents that a region group failed to deliver on time.

Each region group has a state with the next day to judge and the days already delivered, and a timer
for that day's deadline. The time is that of the newest landing of any group, so a group that falls
silent is noticed too.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wattline.contracts import DAILY, LANDINGS_SCHEMA
from wattline.functions import parse_day

DAY_MS = 86_400_000
#: A day's document is due on the next day at 19:23 UTC: runs start at 19:00 and make up to four
#: attempts of two minutes each, five minutes apart.
DUE_MS = DAY_MS + (19 * 60 + 23) * 60_000


def _judge(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    day, delivered = state.get if state.exists else (None, [])
    if not state.hasTimedOut:
        landed = pd.concat(list(batches))
        if day is None:
            # The first day whose deadline lies after the group's first landing.
            day = int((landed.fetched_us.min() - DUE_MS * 1000) // (DAY_MS * 1000)) + 1
        on_time = landed[landed.good & (landed.fetched_us <= (landed.day * DAY_MS + DUE_MS) * 1000)]
        delivered = sorted({*delivered, *(int(d) for d in on_time.day if d >= day)})
    # The watermark is a millisecond behind the newest landing of earlier batches.
    now = state.getCurrentWatermarkMs() + 1
    end = max(day, (now - DUE_MS) // DAY_MS + 1)
    missed = sorted({*range(day, end)}.difference(delivered))
    state.update((end, [d for d in delivered if d >= end]))
    # A timer goes off once the watermark has passed it, which is when a landing reaches the deadline.
    state.setTimeoutTimestamp(end * DAY_MS + DUE_MS - 2)
    yield pd.DataFrame({"shard": [key[0]] * len(missed), "day": missed})


def overdue(landings: DataFrame) -> DataFrame:
    """``shard``, ``day`` and ``due`` of each missed deadline, from a stream of landings in the order of ``fetched_at``.

    A group is watched from its first daily landing, whatever its status. A document counts if its status
    is 200 and it landed by its deadline. Days that nobody requested count as missed; a later document
    withdraws no alert. Landings fetched at the same time must not be split between micro-batches.
    """
    daily = landings.where(F.col("feed") == DAILY.feed).withWatermark("fetched_at", "1 millisecond").select(
        "shard", "fetched_at", F.unix_micros("fetched_at").alias("fetched_us"),
        F.coalesce(F.unix_date(parse_day(F.col("req_start"))), F.lit(-1)).cast("bigint").alias("day"),
        F.coalesce((F.col("http_status") == 200) & parse_day(F.col("req_start")).isNotNull(), F.lit(False)).alias("good"))
    found = daily.groupBy("shard").applyInPandasWithState(
        _judge, "shard string, day int", "next int, delivered array<int>", "append", GroupStateTimeout.EventTimeTimeout)
    return found.select("shard", F.date_from_unix_date("day").alias("day"),
                        F.timestamp_millis(F.col("day").cast("bigint") * DAY_MS + DUE_MS).alias("due"))


def watch_deadlines(spark: SparkSession, zone: str, checkpoint: str, out: str) -> None:
    """Append alerts for all landings that arrived in the folder ``zone`` to the table ``out``, then stop;
    call again to go on from the checkpoint."""
    landings = spark.readStream.schema(LANDINGS_SCHEMA).parquet(zone)
    query = (overdue(landings).writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
