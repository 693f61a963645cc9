"""Plain-Python restatements of the parse, gate and load rules, for checking the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

from wattline.contracts import DAILY, MONTHLY


def rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


class _Raw(str):
    pass


def parse(text):
    """Field texts of one JSON object, numbers as written; None when it is not one object."""
    def reject(_):
        raise ValueError("constant")
    try:
        obj = json.loads(text, parse_float=_Raw, parse_int=_Raw, parse_constant=reject)
    except (ValueError, TypeError):
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for k, v in obj.items():
        if v is None or isinstance(v, str):
            out[k] = v
        elif isinstance(v, bool):
            out[k] = "true" if v else "false"
        else:
            out[k] = json.dumps(v, separators=(",", ":"))
    return out


def distinct_records(records):
    seen = {}
    for r in records:
        seen.setdefault((r["batch_key"], r["pos"]), r["record"])
    return seen


def to_decimal(text):
    t = text.strip()
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", t):
        return None
    try:
        d = Decimal(t).quantize(Decimal("0.00001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal(10) ** 13 else None


def valid(kind, v):
    if v is None or v == "":
        return True
    if kind == "day":
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", v):
            return False
        try:
            dt.date.fromisoformat(v)
            return True
        except ValueError:
            return False
    if kind == "month":
        if not re.fullmatch(r"\d{4}-\d{2}", v):
            return False
        return 1 <= int(v[5:]) <= 12
    if kind == "decimal":
        return to_decimal(v) is not None
    if kind == "bigint":
        t = v.strip()
        return bool(re.fullmatch(r"[+-]?\d+", t)) and -(2 ** 63) <= int(t) < 2 ** 63
    raise ValueError(kind)


def gate(contract, landings, records, lo=100, hi=10000):
    by_batch = {}
    for (b, p), text in distinct_records(records).items():
        by_batch.setdefault(b, []).append(parse(text))
    out = {}
    for land in landings:
        if land["feed"] != contract.feed:
            continue
        recs = by_batch.get(land["batch_key"], [])
        ok = [r for r in recs if r is not None]
        checks = [("present", land["http_status"] == 200 and len(recs) > 0),
                  ("parse", len(ok) == len(recs))]
        for f in contract.fields:
            checks.append(("columns", any(f in r for r in ok)))
            if f in contract.typed:
                checks.append(("types", all(valid(contract.typed[f], r.get(f)) for r in ok)))
        checks.append(("not_null", all(r.get(f) not in (None, "") for r in ok for f in contract.essential)))
        keys = [tuple(r.get(k) for k in contract.key) for r in ok]
        checks.append(("unique", len(keys) == len(set(keys))))
        checks.append(("volume", lo <= len(recs) <= hi))
        failed = next((name for name, passed in checks if not passed), None)
        out[land["batch_key"]] = (failed is None, failed, len(recs))
    return out


def mapped(contract, fields):
    row = {}
    for col, raw in contract.mapping:
        v = fields.get(raw)
        kind = contract.typed.get(raw)
        if kind == "day":
            v = dt.date.fromisoformat(v)
        elif kind == "month":
            v = dt.date(int(v[:4]), int(v[5:7]), 1) if v else None
        elif kind == "decimal":
            v = to_decimal(v) if v not in (None, "") else None
        elif kind == "bigint":
            v = int(v.strip()) if v not in (None, "") else None
        row[col] = v
    row["period_month"] = row["period"].replace(day=1) if row["period"] else None
    return row


def keyed_load(contract, landings, records, stored):
    verdicts = gate(contract, landings, records)
    fetched = {l["batch_key"]: l["fetched_at"] for l in landings}
    key = contract.stored_key
    have = {tuple(r[k] for k in key) for r in stored}
    best = {}
    for (b, p), text in distinct_records(records).items():
        if b not in verdicts or not verdicts[b][0]:
            continue
        row = mapped(contract, parse(text))
        k = tuple(row[c] for c in key)
        if k in have:
            continue
        order = (fetched[b], b, p)
        if k not in best or order < best[k][0]:
            best[k] = (order, row)
    return list(stored) + [r for _, r in best.values()]


FEEDS = {"daily": (DAILY, "fuel_records", "fuel_generation"),
         "monthly": (MONTHLY, "retail_records", "retail_sales")}
