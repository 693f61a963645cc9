"""Taking documents back out of stored tables, as if they had never been loaded.

Both functions can be run again after a crash: they compute the new rows from what the load left
beside the table, not from the table's present state. They return ``batch_key``, ``withdrawn`` (stored
rows that came from the document) and ``replaced`` (those whose key another document now supplies),
for documents with such rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.contracts import FeedContract
from wattline.operators.ingest import IngestResult, mapped_passing, run_of
from wattline.operators.loads import first_per_key, touched_months
from wattline.session import settle
from wattline.sources.tables import StoredTable


def withdraw_keyed(contract: FeedContract, landings: DataFrame, taken: DataFrame, loaded: IngestResult, table: StoredTable) -> DataFrame:
    """Remove the rows that the documents ``taken`` added in a keyed load of ``landings``. Each key goes to
    the next document that offers it, or disappears. Keys must not be null."""
    key = list(contract.stored_key)
    gone = loaded.inserted.join(taken.select("batch_key"), "batch_key", "left_semi")
    others = landings.join(taken.select("batch_key"), "batch_key", "left_anti")
    offers = mapped_passing(contract, others, loaded.staged, loaded.verdicts).join(gone.select(*key), key, "left_semi")
    heirs = settle(first_per_key(offers, contract.stored_key), f"heirs-{contract.table_name}")
    table.exchange(gone, heirs, contract.stored_key, touched_months(gone))
    return gone.join(heirs.select(*key, F.lit(1).alias("again")), key, "left").groupBy("batch_key").agg(
        F.count("*").alias("withdrawn"), F.count("again").alias("replaced"))


def withdraw_appended(contract: FeedContract, landings: DataFrame, taken: DataFrame, loaded: IngestResult, table: StoredTable) -> DataFrame:
    """Write the appended load of ``landings`` again without the documents ``taken``. Equal rows of other
    documents stay."""
    others = landings.join(taken.select("batch_key"), "batch_key", "left_anti")
    table.append(mapped_passing(contract, others, loaded.staged, loaded.verdicts), load=run_of(landings))
    return loaded.verdicts.where("passed").join(taken.select("batch_key"), "batch_key", "left_semi").select(
        "batch_key", F.col("records").alias("withdrawn"), F.lit(0).cast("bigint").alias("replaced"))
