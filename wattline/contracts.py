"""Feed contracts and stored-table schemas.

A contract names the raw fields of one feed in check order, which are essential, which form the
batch key, how each typed field must parse, and how raw fields map to stored columns. The gate,
the report and the loaders take a contract, so both feeds share one implementation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

DECIMAL = T.DecimalType(18, 5)

GENERATION_SCHEMA = T.StructType([
    T.StructField("period", T.DateType()),
    T.StructField("respondent", T.StringType()),
    T.StructField("respondent_name", T.StringType()),
    T.StructField("fuel_type", T.StringType()),
    T.StructField("type_name", T.StringType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("value", DECIMAL),
    T.StructField("value_units", T.StringType()),
    T.StructField("period_month", T.DateType()),
])

SALES_SCHEMA = T.StructType([
    T.StructField("period", T.DateType()),
    T.StructField("state_id", T.StringType()),
    T.StructField("state_desc", T.StringType()),
    T.StructField("sector_id", T.StringType()),
    T.StructField("sector_name", T.StringType()),
    T.StructField("customers", T.LongType()),
    T.StructField("price", DECIMAL),
    T.StructField("revenue", DECIMAL),
    T.StructField("sales", DECIMAL),
    T.StructField("customers_units", T.StringType()),
    T.StructField("price_units", T.StringType()),
    T.StructField("revenue_units", T.StringType()),
    T.StructField("sales_units", T.StringType()),
    T.StructField("period_month", T.DateType()),
])

LANDINGS_SCHEMA = T.StructType([
    T.StructField("batch_key", T.StringType()),
    T.StructField("feed", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("shard", T.StringType()),
    T.StructField("req_start", T.StringType()),
    T.StructField("req_end", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
])

RECORDS_SCHEMA = T.StructType([
    T.StructField("batch_key", T.StringType()),
    T.StructField("pos", T.LongType()),
    T.StructField("record", T.StringType()),
])

RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("flow", T.StringType()),
    T.StructField("execution_date", T.StringType()),
    T.StructField("run_type", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("start_ts", T.TimestampType()),
    T.StructField("end_ts", T.TimestampType()),
])

# One row per loaded batch, written after the batch's rows.
LOAD_LEDGER_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("feed", T.StringType()),
    T.StructField("batch_key", T.StringType()),
    T.StructField("req_start", T.StringType()),
    T.StructField("attempted", T.LongType()),
    T.StructField("inserted", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

VERDICT_SCHEMA = "batch_key string, passed boolean, failed_check string, records bigint"


@dataclass(frozen=True)
class FeedContract:
    """What one feed's records must look like and where their fields land."""

    feed: str
    table_name: str
    fields: tuple[str, ...]
    essential: tuple[str, ...]
    key: tuple[str, ...]
    # raw field -> 'day' (yyyy-MM-dd), 'month' (yyyy-MM), 'decimal' or 'bigint'
    typed: dict
    # stored column -> raw field; period_month is derived from period
    mapping: tuple[tuple[str, str], ...]
    stored_key: tuple[str, ...]
    schema: T.StructType
    lo: int = 100
    hi: int = 10000


# Raw field names of the daily generation feed, in the order they are checked.
DAILY = FeedContract(
    feed="daily_fuel",
    table_name="fuel_generation",
    fields=("period", "respondent", "respondent-name", "fueltype", "type-name", "timezone",
            "value", "value-units"),
    essential=("period", "respondent", "fueltype", "timezone", "value"),
    key=("period", "respondent", "fueltype", "timezone"),
    typed={"period": "day", "value": "decimal"},
    mapping=(("period", "period"), ("respondent", "respondent"),
             ("respondent_name", "respondent-name"), ("fuel_type", "fueltype"),
             ("type_name", "type-name"), ("timezone", "timezone"), ("value", "value"),
             ("value_units", "value-units")),
    stored_key=("period", "respondent", "fuel_type", "timezone"),
    schema=GENERATION_SCHEMA,
)

# Raw field names of the monthly retail sales feed, in the order they are checked.
MONTHLY = FeedContract(
    feed="monthly_retail",
    table_name="retail_sales",
    fields=("period", "stateid", "stateDescription", "sectorid", "sectorName", "customers",
            "price", "revenue", "sales", "customers-units", "price-units", "revenue-units",
            "sales-units"),
    essential=("period", "stateid", "sectorid"),
    key=("period", "stateid", "sectorid"),
    typed={"period": "month", "customers": "bigint", "price": "decimal", "revenue": "decimal",
           "sales": "decimal"},
    mapping=(("period", "period"), ("state_id", "stateid"), ("state_desc", "stateDescription"),
             ("sector_id", "sectorid"), ("sector_name", "sectorName"),
             ("customers", "customers"), ("price", "price"), ("revenue", "revenue"),
             ("sales", "sales"), ("customers_units", "customers-units"),
             ("price_units", "price-units"), ("revenue_units", "revenue-units"),
             ("sales_units", "sales-units")),
    stored_key=("period", "state_id", "sector_id"),
    schema=SALES_SCHEMA,
)

FEEDS = {DAILY.feed: DAILY, MONTHLY.feed: MONTHLY}
