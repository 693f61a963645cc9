"""The two monthly marts, rebuilt in full from the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions import month_of, safe_ratio


def total_generation_by_fuel(generation: DataFrame) -> DataFrame:
    """Exact sum of ``value`` per fuel type and calendar month, negatives included, with no
    removal of totals and no unit conversion. Ordered by month descending, then fuel type."""
    return (
        generation.groupBy("fuel_type", month_of("period").alias("month"))
        .agg(F.sum("value").cast("decimal(28,5)").alias("total_generation_mwh"))
        .orderBy(F.desc_nulls_first("month"), F.asc_nulls_last("fuel_type"))
    )


def monthly_sales_summary(sales: DataFrame) -> DataFrame:
    """Sums of customers, revenue and sales per month, state name and sector name, and the price
    as the ratio of the two sums rounded once to 4 places. Repeated rows count again."""
    sums = sales.groupBy("period", "state_desc", "sector_name").agg(
        F.sum("customers").cast("bigint").alias("total_customers"),
        F.sum("revenue").cast("decimal(28,5)").alias("total_revenue"),
        F.sum("sales").cast("decimal(28,5)").alias("total_sales_mwh"),
    )
    return (
        sums.withColumn("avg_price_per_mwh", safe_ratio("total_revenue", "total_sales_mwh"))
        .orderBy(F.desc_nulls_first("period"), F.asc_nulls_last("state_desc"),
                 F.asc_nulls_last("sector_name"))
    )


# How each mart is built from its stored table, its column that holds the month, and its total.
MARTS = {
    "total_generation_by_fuel": (total_generation_by_fuel, "month", "total_generation_mwh"),
    "monthly_sales_summary": (monthly_sales_summary, "period", "total_sales_mwh"),
}


def staging_views(generation: DataFrame, sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pass-through views over the stored tables, which the marts read."""
    generation.createOrReplaceTempView("stg_fuel_generation")
    sales.createOrReplaceTempView("stg_retail_sales")
    spark = generation.sparkSession
    return spark.table("stg_fuel_generation"), spark.table("stg_retail_sales")


def refresh_marts(generation: DataFrame, sales: DataFrame, root: str) -> DataFrame:
    """Rebuild both marts under ``root`` through staging views, replacing earlier content, and
    return ``(mart_name, rows_written)`` as read back."""
    spark = generation.sparkSession
    gen_view, sales_view = staging_views(generation, sales)
    built = {name: MARTS[name][0](view) for name, view in zip(MARTS, (gen_view, sales_view))}
    counts = None
    for name, df in built.items():
        path = f"{root.rstrip('/')}/{name}"
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
        back = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows_written"))
        back = back.select(F.lit(name).alias("mart_name"), "rows_written")
        counts = back if counts is None else counts.unionByName(back)
    return counts


def write_months(name: str, stored: DataFrame, path: str) -> DataFrame:
    """Build a mart from ``stored`` in one folder per month below ``path``, leaving the folders of
    other months alone. Returns the whole mart as it then is, with ``mart_month``."""
    build, dated_by, _ = MARTS[name]
    mart = build(stored).withColumn("mart_month", month_of(dated_by))
    (mart.hint("rebalance", "mart_month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("mart_month").parquet(path))
    return stored.sparkSession.read.schema(mart.schema).parquet(path)


def refresh_months(name: str, stored: DataFrame, months: list, path: str) -> DataFrame:
    """Rebuild only ``months`` of a mart and return ``(mart_name, month, rows_written, total)`` of each."""
    mart = write_months(name, stored.where(month_of("period").isin(months)), path)
    total = F.sum(MARTS[name][2]).cast("decimal(38,5)")
    return (mart.where(F.col("mart_month").isin(months)).groupBy(F.lit(name).alias("mart_name"), F.col("mart_month").alias("month"))
            .agg(F.count("*").alias("rows_written"), total.alias("total")))
