"""Loading gated batches into stored tables.

``insert_if_absent`` is the keyed load: among candidate rows sharing a key the first write wins
(earliest landing, then smallest batch key, then smallest position), and keys already stored
are skipped, so a rerun or a replay after a crash inserts nothing twice. It reads only the stored
months a batch touches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.sources.tables import StoredTable

WINNER_ORDER = ("fetched_at", "batch_key", "pos")


def first_per_key(candidates: DataFrame, key: tuple[str, ...], order=WINNER_ORDER) -> DataFrame:
    """One row per key: the smallest by ``order``.

    A minimum over a struct aggregates partially before the shuffle, so a key delivered by very
    many documents costs one row per map task rather than one task holding every copy.
    """
    payload = [c for c in candidates.columns if c not in key and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in (*order, *payload)])).alias("best")
    return candidates.groupBy(*key).agg(best).select(*key, "best.*")


def _join_cond(left: DataFrame, right: DataFrame, key, null_safe: bool):
    if null_safe:
        conds = [left[k].eqNullSafe(right[k]) for k in key]
    else:
        conds = [left[k] == right[k] for k in key]
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def absent_keys(rows: DataFrame, stored: DataFrame, key: tuple[str, ...], null_safe: bool = False) -> DataFrame:
    """Rows whose key is not stored."""
    existing = stored.select(*key).distinct()
    return rows.join(existing, _join_cond(rows, existing, key, null_safe), "left_anti")


def touched_months(rows: DataFrame) -> list:
    """Distinct months of a batch: at most one value per calendar month of its span."""
    return [r[0] for r in rows.select("period_month").distinct().collect() if r[0] is not None]


@dataclass
class LoadCounts:
    table_name: str
    previous: int
    attempted: int
    inserted: int
    current: int


def insert_if_absent(table: StoredTable, candidates: DataFrame, key: tuple[str, ...], kept: str,
                     null_safe: bool = False) -> DataFrame:
    """Append the winning row of every key not yet stored and return the inserted rows, with
    ``batch_key`` and ``pos``, so callers can count them per batch.

    The rows to insert are written to the folder ``kept`` before the append: recomputing them
    afterwards would anti-join against a table that already holds them.
    """
    winners = first_per_key(candidates, key).persist(StorageLevel.MEMORY_AND_DISK)
    absent_keys(winners, table.read_months(touched_months(winners)), key, null_safe).write.parquet(kept)
    winners.unpersist()
    new = table.spark.read.parquet(kept)
    table.append(new)
    return new
