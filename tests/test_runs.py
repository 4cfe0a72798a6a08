"""Runs of equal values against a plain walk over each series."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from tagwatch.operators import readings as R
from tagwatch.operators.runs import equal_runs
from tagwatch.plans.analytics import stuck_series
from tagwatch.sources.tables import read_table

T0 = dt.datetime(2026, 3, 2)
SCHEMA = "name string, ts timestamp, arrival_ts timestamp, log_offset bigint, pos int, value decimal(38,4)"


def walk(rows, gap):
    """(series, first, last, value, count) of each run; rows hold a series, the order and a value."""
    series = defaultdict(list)
    for name, *order, value in rows:
        series[name].append((order, value))
    for name, found in series.items():
        run = None
        for (ts, *_), value in sorted(found, key=lambda r: r[0]):
            if run and run[3] == value and ts - run[2] <= gap:
                run = (name, run[1], ts, value, run[4] + 1)
            else:
                if run:
                    yield run
                run = (name, ts, ts, value, 1)
        yield run


def test_runs_across_stretches(spark):
    random.seed(5)
    rows = []
    for i in range(900):
        ts = T0 + dt.timedelta(seconds=random.randint(0, 2000) * (1 + i % 2 * 20))
        rows.append((f"s{i % 3}", ts, ts, i, 0, Decimal(random.choice([1, 1, 1, 2]))))
    rows += [("frozen", T0 + dt.timedelta(seconds=30 * i), T0, i, 0, Decimal(7)) for i in range(500)]
    got = equal_runs(spark.createDataFrame(rows, SCHEMA), ["name"], 60, stretch_s=100)
    got = [(r["name"], r.first_ts, r.last_ts, r.value, r.n_readings) for r in got.collect()]
    assert sorted(got) == sorted(walk(rows, dt.timedelta(seconds=60)))
    assert ("frozen", T0, T0 + dt.timedelta(seconds=30 * 499), 7, 500) in got


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stuck_series(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    span = dt.timedelta(seconds=600)
    rows = [((r.topic, r["name"]), r.ts, r.arrival_ts, r.log_offset, r.pos, r.value)
            for r in R.valid_readings(read_table(spark, base, "tag_readings")).collect() if r.str_value is None]
    expected = {(*name, first, last, value, n) for name, first, last, value, n in walk(rows, span)
                if last - first >= span}
    assert {tuple(r) for r in stuck_series(spark, base).collect()} == expected
