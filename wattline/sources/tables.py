"""Parquet tables: the input folder and stored tables that grow by appends."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.session import settle


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of an input folder, stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass
class TableSet:
    """The tables of one input folder, read lazily by name."""

    spark: SparkSession
    root: str

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"


class StoredTable:
    """A Parquet table partitioned by ``period_month`` that grows by appends.

    ``seed`` optionally names read-only Parquet holding history loaded elsewhere; new rows go to
    ``location`` only, so history is never copied or rewritten. Reads see both. Each named load has a
    folder ``load=<name>`` of its own there, so running it again replaces what it had appended.
    """

    def __init__(self, spark: SparkSession, location: str, schema: T.StructType,
                 seed: str | None = None, partition_by: tuple[str, ...] = ("period_month",)):
        self.spark = spark
        self.location = location
        self.schema = schema
        self.seed = seed
        self.partition_by = partition_by
        self.ensure()

    def ensure(self) -> None:
        """Create the table if it is absent (``CREATE TABLE IF NOT EXISTS``)."""
        empty = self.spark.createDataFrame([], self.schema)
        empty.write.mode("ignore").partitionBy(*self.partition_by).parquet(f"{self.location}/load=any")

    def read_new(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.location)

    def read(self) -> DataFrame:
        names = [f.name for f in self.schema.fields]
        new = self.read_new().select(*names)
        if self.seed is None:
            return new
        return self.spark.read.parquet(self.seed).select(*names).unionByName(new)

    def read_months(self, months: list) -> DataFrame:
        """Rows whose ``period`` lies in one of ``months`` or is unknown.

        Only those months' own folders are read. History is searched by ``period`` itself, since
        its ``period_month`` may be missing or wrong.
        """
        names = [f.name for f in self.schema.fields]
        month, day = F.col("period_month"), F.col("period")
        new = self.read_new().select(*names).where(month.isin(months) | month.isNull())
        if self.seed is None:
            return new
        within = day.between(min(months), F.last_day(F.lit(max(months)))) & F.trunc(day, "month").isin(months) if months else F.lit(False)
        return self.spark.read.parquet(self.seed).select(*names).where(within | day.isNull()).unionByName(new)

    def _by_partition(self, df: DataFrame) -> DataFrame:
        """Rows of one partition value together, so a load writes few files per partition; large
        partitions are split by size."""
        return df.select(*[f.name for f in self.schema.fields]).hint("rebalance", *self.partition_by)

    def append(self, df: DataFrame, load: str | None = None) -> None:
        """Add rows. Those of a ``load`` take the place of what a load of that name added before."""
        (self._by_partition(df).write.mode("overwrite" if load else "append").option("partitionOverwriteMode", "static")
         .partitionBy(*self.partition_by).parquet(f"{self.location}/load={load or 'any'}"))

    def exchange(self, gone: DataFrame, new: DataFrame, key: tuple[str, ...], months: list) -> None:
        """Put ``new`` in the place of the rows that keyed loads added under the keys of ``gone``.

        Both lie in ``months``, the only ones rewritten. Running it again gives the same table.
        """
        own, names = f"{self.location}/load=any", [f.name for f in self.schema.fields]
        rows = self.spark.read.schema(self.schema).parquet(own).select(*names).where(F.col("period_month").isin(months))
        kept = settle(rows.join(gone.select(*key), list(key), "left_anti").unionByName(new.select(*names)), "exchanged")
        self._by_partition(kept).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*self.partition_by).parquet(own)
        left = {r[0] for r in kept.select("period_month").distinct().collect()}
        for month in set(months) - left:
            # A dynamic overwrite leaves months without new rows as they were.
            kept.limit(0).drop(*self.partition_by).write.mode("overwrite").parquet(f"{own}/period_month={month}")

    def overwrite(self, df: DataFrame) -> None:
        """Replace the whole table; the seed is dropped from reads."""
        placed = df.select(*[f.name for f in self.schema.fields], F.lit("any").alias("load")).hint("rebalance", *self.partition_by)
        (placed.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("load", *self.partition_by).parquet(self.location))
        self.seed = None
