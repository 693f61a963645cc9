"""Relational database sink and scan over Spark's JDBC source.

Writes replace a table's rows (truncate, then insert from many tasks, each with its own
connection and batched inserts). Reads split a table into range slices of one column, so the
database serves them to many tasks at once; the slice bounds come from one MIN/MAX query that the
database answers itself.

The database must be reachable from every executor, and its JDBC driver must be on their class
path. Credentials go in ``properties`` (``user``, ``password``) and are never logged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _options(url: str, properties: dict | None) -> dict:
    return {"url": url, **(properties or {})}


def write_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                num_partitions: int | None = None, batch_size: int = 10000) -> None:
    """Replace the rows of ``table`` with ``df``; the table keeps its definition if it exists."""
    writer = (df.write.format("jdbc").options(**_options(url, properties))
              .option("dbtable", table).option("truncate", "true")
              .option("batchsize", str(batch_size)).mode("overwrite"))
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    writer.save()


def read_slices(spark: SparkSession, url: str, table: str, column: str, num_partitions: int,
                properties: dict | None = None) -> DataFrame:
    """Read ``table`` in ``num_partitions`` range slices of ``column`` (a number, date or
    timestamp). Rows with a NULL ``column`` land in the first slice, as Spark's JDBC source
    places them; an empty table is read in one slice."""
    opts = _options(url, properties)
    bounds = (spark.read.format("jdbc").options(**opts)
              .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
              .load().first())
    reader = spark.read.format("jdbc").options(**opts).option("dbtable", table)
    if bounds is None or bounds["lo"] is None:
        return reader.load()
    return (reader.option("partitionColumn", column).option("lowerBound", str(bounds["lo"]))
            .option("upperBound", str(bounds["hi"])).option("numPartitions", str(num_partitions))
            .load())


def export_tables(tables: dict[str, DataFrame], url: str, properties: dict | None = None,
                  slice_column: str = "period", num_partitions: int = 16) -> DataFrame:
    """Write each table to a database table of the same name and columns, then read it back in
    parallel slices; ``(table_name, rows_read_back)`` per table."""
    parts = None
    for name, df in tables.items():
        write_table(df, url, name, properties)
        spark = df.sparkSession
        back = read_slices(spark, url, name, slice_column, num_partitions, properties)
        counted = back.agg(F.count(F.lit(1)).alias("rows_read_back")).select(
            F.lit(name).alias("table_name"), "rows_read_back")
        parts = counted if parts is None else parts.unionByName(counted)
    return parts
