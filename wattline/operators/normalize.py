"""Mapping parsed records to stored rows: pick, rename and type the contract's fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.contracts import FeedContract
from wattline.functions import field, month_of, month_to_date, parse_bigint, parse_day, parse_decimal


def typed_value(kind: str | None, text: Column) -> Column:
    """A raw field text as its stored type: dates, numbers, or text unchanged."""
    if kind == "day":
        return parse_day(text)
    if kind == "month":
        return month_to_date(text)
    if kind == "decimal":
        return parse_decimal(F.nullif(text, F.lit("")))
    if kind == "bigint":
        return parse_bigint(F.nullif(text, F.lit("")))
    return text


def stored_columns(contract: FeedContract, fields: Column | None = None) -> list[Column]:
    """The stored columns of a contract, in table order, computed from a record's field map."""
    fields = F.col("fields") if fields is None else fields
    cols = []
    for column, raw in contract.mapping:
        cols.append(typed_value(contract.typed.get(raw), field(fields, raw)).alias(column))
    return cols


def normalize(contract: FeedContract, parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed records as stored rows, plus any ``keep`` columns carried through."""
    mapped = parsed.select(*keep, *stored_columns(contract))
    mapped = mapped.withColumn("period_month", month_of("period"))
    names = [f.name for f in contract.schema.fields]
    return mapped.select(*names, *keep)
