"""Text expressions: field lookup in a parsed record, check status and failure messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def field(fields: Column, name: str) -> Column:
    """The text of one raw field of a parsed record; NULL when absent or JSON null."""
    return F.try_element_at(fields, F.lit(name))


def check_status(actual: Column, expected: Column) -> Column:
    """'Passed' when the actual count equals the expected one, else 'Failed'."""
    return F.when(actual == expected, F.lit("Passed")).otherwise(F.lit("Failed"))


def failure_reason(template: str, *args: Column, limit: int = 1000) -> Column:
    """A formatted failure message cut to ``limit`` characters."""
    return F.substring(F.format_string(template, *args), 1, limit)
