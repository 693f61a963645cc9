"""Landed records: one JSON object per row, parsed into a map of field texts.

Spark's JSON reader renders a number it parses as a double or a plain decimal, so ``1281.200``
would come back as ``1281.2`` and ``1e3`` as ``1000.0``. Field texts must keep what the feed
wrote, so number literals of top-level fields are quoted first; ``from_json`` with an explicit
``map<string,string>`` schema then returns every value as written, and nested values as JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIELD_MAP = T.MapType(T.StringType(), T.StringType())
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def _nested(depth: int) -> str:
    """An object or array that holds others down to ``depth``."""
    inside = rf"[^\"\[\]{{}}]++|{_STRING}" + (f"|{_nested(depth - 1)}" if depth else "")
    return rf"[\[{{](?:{inside})*+[\]}}]"


# Each match starts where the last one ended, passes over whole strings and nested values, and ends
# with a number that is the whole value of a field.
_PASSED = rf"(?:[^\"\[\]{{}}0-9-]++|{_STRING}|{_nested(3)})*+"
_FIELD_NUMBER = rf"(?s)(^\s*\{{{_PASSED}|(?!^)\G{_PASSED})({_NUMBER})(?=\s*[,}}])"
# Numbers that the reader would not give back as written, or not take: the others need no quotes.
_ODD_NUMBER = r":\s*+(?:-0|-?(?:[0-9]++[.eE]|[0-9]{18}|0[0-9]))"
_END = "end of record"
#: About as many records as one task compares and checks. A task needs some 2 kB of memory for each.
RECORDS_PER_TASK = 200_000


def _field_map(record: Column) -> Column:
    quoted = F.when(record.rlike(_ODD_NUMBER), F.regexp_replace(record, F.lit(_FIELD_NUMBER), F.lit('$1"$2"'))).otherwise(record)
    # The reader stops after the first complete value. The text is one object only if an array of
    # it and an end mark has just these two elements.
    both = F.from_json(F.concat(F.lit("["), quoted, F.lit(',{"' + _END + '":""}]')), T.ArrayType(FIELD_MAP), STRICT)
    one = (F.size(both) == 2) & F.map_contains_key(F.get(both, F.lit(1)), F.lit(_END))
    return F.when(record.rlike(r"^\s*\{") & one, F.get(both, F.lit(0)))


def batch_tasks(records: DataFrame) -> int:
    """Tasks over which to deal the batches of landed records. Steps that compare or gather records keep those
    of a task in memory, so their number sets the number of tasks."""
    return max(records.sparkSession.sparkContext.defaultParallelism, -(-records.count() // RECORDS_PER_TASK))


def records_of(records: DataFrame) -> DataFrame:
    """Distinct landed records: rows equal in (batch_key, pos) are copies, so one is kept.

    All records of a batch are brought together once, which later steps per batch rely on too.
    """
    return records.select("batch_key", "pos", "record").repartition(batch_tasks(records), "batch_key").distinct()


def parse_records(records: DataFrame, distinct: bool = True) -> DataFrame:
    """``(batch_key, pos, record)`` rows as ``(batch_key, pos, record, parse_ok, fields)``.

    ``fields`` maps each top-level key to its value as text: string content exactly, numbers as
    written, JSON null as a NULL value, nested values as JSON text. Absent keys are absent from
    the map. ``parse_ok`` is false and ``fields`` NULL for text that is not one JSON object.
    """
    base = records_of(records) if distinct else records.select("batch_key", "pos", "record")
    parsed = base.withColumn("fields", _field_map(F.col("record")))
    return parsed.withColumn("parse_ok", F.col("fields").isNotNull())
