"""Data-quality operators: batch gates, the full check report, duplicate keys, audits and tests.

Every check of every batch comes out of one grouped aggregation over the parsed records, so a
gate costs one pass and one shuffle whatever the number of batches. Uniqueness is counted by
first grouping on (batch, key), which spreads a large batch over many tasks before the per-batch
sum.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.contracts import FeedContract
from wattline.functions import check_status, field, valid_bigint, valid_day, valid_decimal, valid_month

_VALID = {"day": valid_day, "month": valid_month, "decimal": valid_decimal, "bigint": valid_bigint}


def _is_valid(kind: str, text: Column) -> Column:
    if kind in ("day", "month"):
        return text.isNull() | (text == "") | _VALID[kind](text)
    return _VALID[kind](text)


def record_checks(contract: FeedContract, texts: dict[str, Column] | None = None,
                  typed: dict[str, Column] | None = None) -> list[Column]:
    """Per-record check flags over a parsed record's field map, named as the gate counts them:
    ``k_<j>`` key texts (NULL for an unparseable record), and per contract field ``has_<i>``
    (the key occurs), ``bad_<i>`` (a typed field holds an invalid value) and ``null_<i>`` (an
    essential field is absent, null or empty). Columns that already hold the fields' ``texts`` and
    their ``typed`` values, by field name, save taking them from the map again."""
    ok = F.col("parse_ok")
    fields = F.col("fields")
    texts = texts or {name: field(fields, name) for name in contract.fields}
    cols = [F.when(ok, texts[k]).alias(f"k_{j}") for j, k in enumerate(contract.key)]
    for i, name in enumerate(contract.fields):
        text = texts[name]
        cols.append((ok & (text.isNotNull() | F.map_contains_key(fields, F.lit(name)))).alias(f"has_{i}"))
        kind = contract.typed.get(name)
        if kind:
            invalid = typed[name].isNull() if typed else ~_is_valid(kind, text)
            cols.append((ok & text.isNotNull() & (text != "") & invalid).alias(f"bad_{i}"))
        if name in contract.essential:
            cols.append((ok & (text.isNull() | (text == ""))).alias(f"null_{i}"))
    return cols


def with_checks(contract: FeedContract, parsed: DataFrame) -> DataFrame:
    """Parsed records with their check flags; records that already carry them pass unchanged."""
    if "has_0" in parsed.columns:
        return parsed
    return parsed.select("batch_key", "parse_ok", *record_checks(contract))


def batch_metrics(contract: FeedContract, parsed: DataFrame) -> DataFrame:
    """Per batch: record counts and, per contract field, the counts each check needs.

    Records are counted in two steps: first per (batch, key text), which also yields the key
    repeats, then per batch. Both steps aggregate partially before their shuffle, so a large
    batch is spread over many tasks and only small partial counts move.
    """
    checked = with_checks(contract, parsed)
    ok = F.col("parse_ok")
    flags = [c for c in checked.columns if c.startswith(("has_", "bad_", "null_"))]
    aggs = [F.count(F.lit(1)).alias("records"), F.count_if(~ok).alias("unparseable"),
            F.count_if(ok).alias("parsed"), *[F.count_if(F.col(c)).alias(c) for c in flags]]
    # An unparseable record has NULL key texts and so shares the all-NULL key group, but only
    # parseable records count towards repeats; NULL texts compare equal, as in the gate's rule.
    keys = [f"k_{j}" for j in range(len(contract.key))]
    per_key = checked.groupBy("batch_key", *keys).agg(*aggs)
    counts = ["records", "unparseable", *flags]
    return per_key.groupBy("batch_key").agg(
        *[F.sum(c).alias(c) for c in counts],
        F.sum(F.greatest(F.col("parsed") - 1, F.lit(0))).alias("repeats"),
    )


def _landed_metrics(contract: FeedContract, landings: DataFrame, parsed: DataFrame) -> DataFrame:
    land = landings.where(F.col("feed") == contract.feed).select("batch_key", "feed", "http_status")
    metrics = batch_metrics(contract, parsed)
    joined = land.join(metrics, "batch_key", "left")
    counts = [c for c in metrics.columns if c != "batch_key"]
    return joined.fillna(0, subset=counts)


def _gate_checks(contract: FeedContract) -> list[tuple[str, str | None, Column, Column]]:
    """(check, field, actual, passed) in gate order."""
    records = F.col("records")
    out = [
        ("present", None, records, F.col("http_status").eqNullSafe(200) & (records > 0)),
        ("parse", None, F.col("unparseable"), F.col("unparseable") == 0),
    ]
    for i, name in enumerate(contract.fields):
        out.append(("columns", name, F.col(f"has_{i}"), F.col(f"has_{i}") > 0))
        if name in contract.typed:
            out.append(("types", name, F.col(f"bad_{i}"), F.col(f"bad_{i}") == 0))
    for i, name in enumerate(contract.fields):
        if name in contract.essential:
            out.append(("not_null", name, F.col(f"null_{i}"), F.col(f"null_{i}") == 0))
    out.append(("unique", None, F.col("repeats"), F.col("repeats") == 0))
    out.append(("volume", None, records, records.between(contract.lo, contract.hi)))
    return out


def gate(contract: FeedContract, landings: DataFrame, parsed: DataFrame,
         lo: int | None = None, hi: int | None = None) -> DataFrame:
    """One verdict per landing of the contract's feed: ``(batch_key, passed, failed_check,
    records)``, where ``failed_check`` is the first failing check in gate order."""
    contract = _bounded(contract, lo, hi)
    metrics = _landed_metrics(contract, landings, parsed)
    failed = F.coalesce(*[F.when(~passed, F.lit(name)) for name, _, _, passed in _gate_checks(contract)])
    return metrics.select(
        "batch_key",
        failed.isNull().alias("passed"),
        failed.alias("failed_check"),
        F.col("records").cast("bigint").alias("records"),
        "feed",
    )


def first_failures(contract: FeedContract, landings: DataFrame, parsed: DataFrame) -> DataFrame:
    """For each landing that fails its gate, the first failing check, its field and its count."""
    failures = [F.when(~passed, F.struct(F.lit(name).alias("failed_check"), F.lit(fname).cast("string").alias("field"),
                                         actual.cast("bigint").alias("actual")))
                for name, fname, actual, passed in _gate_checks(contract)]
    return (_landed_metrics(contract, landings, parsed)
            .select("feed", "batch_key", "http_status", F.coalesce(*failures).alias("failure"))
            .where("failure is not null").select("feed", "batch_key", "http_status", "failure.*"))


def check_report(contract: FeedContract, landings: DataFrame, parsed: DataFrame,
                 lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Every check result for every landing and checked field, not stopping at the first failure."""
    contract = _bounded(contract, lo, hi)
    metrics = _landed_metrics(contract, landings, parsed)
    rows = F.array(*[
        F.struct(F.lit(name).alias("check"), F.lit(fname).cast("string").alias("field"),
                 actual.cast("bigint").alias("actual"), passed.alias("passed"))
        for name, fname, actual, passed in _gate_checks(contract)
    ])
    return metrics.select("feed", "batch_key", F.inline(rows))


def _bounded(contract: FeedContract, lo: int | None, hi: int | None) -> FeedContract:
    return replace(contract, lo=contract.lo if lo is None else lo, hi=contract.hi if hi is None else hi)


def duplicate_keys(contract: FeedContract, parsed: DataFrame) -> DataFrame:
    """Keys held by two or more parseable records of one batch, with their number of copies."""
    fields = F.col("fields")
    key = [field(fields, k) for k in contract.key]
    timezone = key[3] if len(key) > 3 else F.lit(None).cast("string")
    return (
        parsed.where("parse_ok")
        .groupBy("batch_key", key[0].alias("period"), key[1].alias("unit_id"),
                 key[2].alias("type_id"), timezone.alias("timezone"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(F.lit(contract.feed).alias("feed"), "batch_key", "period", "unit_id", "type_id",
                "timezone", "copies")
    )


def quarantine(verdicts: DataFrame, parsed: DataFrame) -> DataFrame:
    """Records of batches that failed their gate, with the failed check and the text unchanged."""
    failed = verdicts.where(~F.col("passed")).select("batch_key", "feed", "failed_check")
    return parsed.join(failed, "batch_key").select("feed", "batch_key", "pos", "failed_check", "record")


def passing_records(verdicts: DataFrame, parsed: DataFrame) -> DataFrame:
    """Parsed records of passing batches, with the landing's fetch time for first-write-wins."""
    ok = verdicts.where("passed").select("batch_key")
    return parsed.join(ok, "batch_key", "left_semi")


# Advisory audits run after a load, as (table, check name, SQL predicate of a failing row).
AUDIT_CHECKS = (
    ("fuel_generation", "Value should be non-negative", "value < 0"),
    ("fuel_generation", "No NULLs in period", "period IS NULL"),
    ("retail_sales", "No NULLs in state_id", "state_id IS NULL"),
)


def audit_report(tables: dict[str, DataFrame], checks=AUDIT_CHECKS) -> DataFrame:
    """``(table_name, check_name, status, actual, expected)``: one aggregation per table counts
    every check's failing rows; a failed check is reported, never raised."""
    parts = []
    for name, df in tables.items():
        mine = [(check, F.expr(pred)) for table, check, pred in checks if table == name]
        if not mine:
            continue
        counts = df.agg(*[F.count_if(pred).alias(f"c{i}") for i, (_, pred) in enumerate(mine)])
        rows = F.array(*[
            F.struct(F.lit(check).alias("check_name"), F.col(f"c{i}").alias("actual"))
            for i, (check, _) in enumerate(mine)
        ])
        parts.append(counts.select(F.lit(name).alias("table_name"), F.inline(rows)))
    report = reduce(DataFrame.unionByName, parts)
    return report.select(
        "table_name", "check_name",
        check_status(F.col("actual"), F.lit(0)).alias("status"),
        F.col("actual").cast("bigint").alias("actual"),
        F.lit(0).cast("bigint").alias("expected"),
    )


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for each table, repeated rows included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def model_tests(model: str, df: DataFrame, not_null: tuple[str, ...], unique: tuple[str, ...]) -> DataFrame:
    """Not-null tests per column and one uniqueness test on a model, NULL equal to NULL."""
    counts = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(not_null)],
    )
    distinct = df.select(*unique).distinct().agg(F.count(F.lit(1))).scalar()
    joined = counts.withColumn("distinct_rows", distinct)
    tests = [F.struct(F.lit("not_null").alias("test"), F.lit(c).alias("columns"),
                      F.col(f"n{i}").alias("failures")) for i, c in enumerate(not_null)]
    tests.append(F.struct(F.lit("unique").alias("test"), F.lit(",".join(unique)).alias("columns"),
                          (F.col("rows") - F.col("distinct_rows")).alias("failures")))
    out = joined.select(F.lit(model).alias("model"), F.inline(F.array(*tests)))
    return out.select("model", "test", "columns", F.col("failures").cast("bigint").alias("failures"),
                      check_status(F.col("failures"), F.lit(0)).alias("status"))
