"""Continuous ingestion of documents as they land.

The landing zone is a folder of Parquet files with one row per landed document, its records
held in an array, so a document is never split across micro-batches. A file stream over the
zone drives ``foreachBatch``: each micro-batch is gated and loaded exactly like a batch run.
There is no watermark and no streaming state, so documents for old days still load. A micro-batch
takes all documents that wait, so the earliest fetched still wins a key. One that broke off is
replayed with the same documents: it overwrites the verdicts and rejected records it had written
and inserts what is still missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.contracts import FEEDS, FeedContract
from wattline.operators.ingest import ingest
from wattline.operators.quality import gate
from wattline.sources.landing import ZONE_SCHEMA, zone_landings, zone_records
from wattline.sources.records import parse_records
from wattline.sources.tables import StoredTable


def zone_stream(spark: SparkSession, zone: str) -> DataFrame:
    return spark.readStream.schema(ZONE_SCHEMA).parquet(zone)


def _run(stream: DataFrame, process, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_ingest(spark: SparkSession, contract: FeedContract, zone: str, checkpoint: str,
                  table: StoredTable, workspace: str, null_safe: bool = False) -> None:
    """Ingest every document of the zone not yet processed, then stop; call again to resume.

    Loads are keyed; a plain append could not be replayed without repeating rows.
    """

    def process(batch: DataFrame, epoch_id: int) -> None:
        docs = batch.where(F.col("feed") == contract.feed)
        if not docs.isEmpty():
            ingest(contract, zone_landings(docs), zone_records(docs), table, workspace,
                   null_safe=null_safe, count_rows=False)

    _run(zone_stream(spark, zone), process, checkpoint)


def stream_verdicts(spark: SparkSession, zone: str, checkpoint: str, out: str) -> None:
    """Write one gate verdict per newly landed document of either feed to ``out``, in a folder
    for each micro-batch."""

    def process(batch: DataFrame, epoch_id: int) -> None:
        found = None
        for contract in FEEDS.values():
            mine = batch.where(F.col("feed") == contract.feed)
            verdicts = gate(contract, zone_landings(mine), parse_records(zone_records(mine))).select(
                "feed", "batch_key", "passed", "failed_check", "records")
            found = verdicts if found is None else found.unionByName(verdicts)
        found.write.mode("overwrite").parquet(f"{out}/micro_batch={epoch_id}")

    _run(zone_stream(spark, zone), process, checkpoint)
