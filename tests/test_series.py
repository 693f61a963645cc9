"""Forecasts, level shifts and related series against plain restatements of what they promise. Series
built here are made up for the tests."""

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from tests import brute
from tests.conftest import data_dir
from wattline.plans import analytics

DAY = dt.date(2024, 1, 1)
KINDS = "respondent string, fuel_type string, timezone string, period date, value double"


def _table(spark, named):
    return spark.createDataFrame([(name, "NG", "Eastern", DAY + dt.timedelta(k), v) for name, values in named.items()
                                  for k, v in enumerate(values)], KINDS)


def _stored(folder):
    values = defaultdict(dict)
    for r in brute.rows(data_dir(folder), "fuel_generation"):
        if r["value"] is not None:
            values[r["respondent"], r["fuel_type"], r["timezone"]][r["period"]] = float(r["value"])
    return values


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_of_the_last_known_week(spark, folder):
    stored = _stored(folder)
    last = max(r["period"] for r in brute.rows(data_dir(folder), "fuel_generation"))
    week = [last - dt.timedelta(k) for k in range(7)]
    found = {(r.period, r.respondent, r.fuel_type, r.timezone): r.forecast for r in analytics.generation_forecast(spark, data_dir(folder)).collect()}
    long = {key for key, values in stored.items() if sum(day < week[-1] for day in values) >= 28}
    assert found.keys() == {(day, *key) for day in week for key in long} and not any(v is None or math.isnan(v) for v in found.values())
    pairs = [(found[day, *key], stored[key][day], stored[key][day - dt.timedelta(7)]) for day in week for key in long
             if day in stored[key] and day - dt.timedelta(7) in stored[key]]
    assert sum(abs(f - v) for f, v, _ in pairs) <= 0.5 * sum(abs(old - v) for _, v, old in pairs)


def _correlations(values):
    for a in values:
        for b in values:
            days = [d for d in values[a] if d in values[b]]
            if a != b and len(days) >= 30:
                x, y = ([values[s][d] for d in days] for s in (a, b))
                if len({*x}) > 1 and len({*y}) > 1:
                    yield a, b, float(np.corrcoef(x, y)[0, 1])
