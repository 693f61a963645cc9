"""wattline: Spark jobs for ingesting, validating and analysing electricity time series.

Two feeds are handled: daily generation per respondent, fuel and time zone, and monthly retail
sales per state and sector. Landed feed documents are parsed, gated batch by batch against a
data-quality contract, loaded idempotently into partitioned Parquet tables, audited, and
summarised into marts and dashboard analyses. Every step is a DataFrame plan, so the same code
runs on a laptop and on a cluster.
"""

from wattline.contracts import DAILY, MONTHLY, FeedContract
from wattline.session import get_spark, work_dir

__all__ = ["DAILY", "MONTHLY", "FeedContract", "get_spark", "work_dir"]
