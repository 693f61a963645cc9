"""Generation and sales of region groups side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.contracts import DAILY, MONTHLY, FeedContract
from wattline.session import settle


def _newest(contract: FeedContract, delivered: DataFrame, landings: DataFrame, member: str, measure: str) -> DataFrame:
    """The newest ``measure`` of every key, with the region group that alone reports the key's ``member``."""
    placed = delivered.join(landings.select("batch_key", "shard"), "batch_key")
    newest = placed.groupBy(*contract.stored_key).agg(
        F.max_by(F.struct(measure), F.struct("fetched_at", "batch_key", "pos")).alias("newest"),
        F.min("shard").alias("first"), F.max("shard").alias("last"))
    newest = settle(newest, f"newest-{contract.feed}")
    homes = newest.groupBy(member).agg(F.min("first").alias("shard"), F.max("last").alias("last")).where("shard = last")
    return newest.drop("last").join(homes, member).select("shard", *contract.stored_key, "newest.*")


def regional_balance(landings: DataFrame, generation: DataFrame, sales: DataFrame) -> DataFrame:
    """Per region group and month what its respondents generated less what was sold in its states.

    ``generation`` and ``sales`` hold the mapped records of passing documents with ``fetched_at``,
    ``batch_key`` and ``pos``; of several with one key the newest counts. Respondents and states that
    several region groups report belong to none. National totals and totals of all sectors are left
    out. Sales are given in thousands of the unit of generation. ``days`` counts days with generation,
    since a month may not be complete.
    """
    month = F.trunc("period", "month").alias("month")
    made = _newest(DAILY, generation, landings, "respondent", "value").groupBy("shard", month).agg(
        F.sum("value").cast("decimal(38,5)").alias("generation"), F.count_distinct("period").alias("days"))
    sold = (_newest(MONTHLY, sales, landings, "state_id", "sales").where("state_id <> 'NAT' and sector_id <> 'ALL'")
            .groupBy("shard", month).agg((F.sum("sales") * 1000).cast("decimal(38,5)").alias("sales")))
    return made.join(sold, ["shard", "month"]).select(
        "shard", "month", "generation", "sales", (F.col("generation") - F.col("sales")).cast("decimal(38,5)").alias("balance"), "days")
