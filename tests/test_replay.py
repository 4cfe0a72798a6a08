"""The replay jobs against a plain walk over the readings in order of arrival."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tagwatch.operators import readings as R
from tagwatch.operators.changelog import rule_versions
from tagwatch.operators.lateness import arrivals, frames, mark_dropped
from tagwatch.operators.sequences import running_least
from tagwatch.plans import replay
from tagwatch.sources.tables import read_table

EPOCH = dt.datetime(1970, 1, 1)
FOLDERS = ["sf0.001", "odd"]


def micros(t):
    return (t - EPOCH) // dt.timedelta(microseconds=1)


def walk(readings):
    """Dropped readings with their cause, and when each window closed."""
    by_arrival = defaultdict(list)
    for r in readings:
        by_arrival[micros(r.arrival_ts)].append(r)
    leader, judged, closed, ends = None, [], {}, set()
    for at in sorted(by_arrival):
        for r in by_arrival[at]:
            end = micros(r.ts) // 10_000_000 * 10_000_000 + 10_000_000
            dropped = leader is not None and end <= micros(leader.ts) - 1_000_000
            judged.append((r, end, leader if dropped else None))
            ends.add(end)
        best = min(by_arrival[at], key=lambda r: (-micros(r.ts), r.topic, r.log_offset, r.pos))
        if leader is None or best.ts > leader.ts:
            leader = best
        for end in [e for e in ends if e <= micros(leader.ts) - 1_000_000]:
            closed.setdefault(end, at)
            ends.discard(end)
    return judged, closed


def landed(spark, base):
    return R.valid_readings(read_table(spark, base, "tag_readings")).collect()


def test_running_least(spark):
    random.seed(1)
    rows = [(random.randint(-50, 50), random.choice([None, *range(100)])) for _ in range(300)]
    table = spark.createDataFrame(rows, "at bigint, value int")
    for inclusive in (False, True):
        got = Counter(map(tuple, running_least(table, "at", "value", "least", 7, inclusive).collect()))
        assert got == Counter((a, v, min([w for b, w in rows if w is not None and (b < a or inclusive and b == a)],
                                         default=None)) for a, v in rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_late_drop_causes(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    counts, ahead = Counter(), {}
    for r, _, cause in walk(landed(spark, base))[0]:
        if cause:
            key = cause.topic, cause.name, r.topic
            counts[key] += 1
            ahead[key] = max(ahead.get(key, -1e18), (micros(cause.ts) - micros(cause.arrival_ts)) / 1e6)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in replay.late_drop_causes(spark, base).collect()}
    assert got == {key: (n, ahead[key]) for key, n in counts.items()} and got


@pytest.mark.parametrize("folder", FOLDERS)
def test_alert_replay(spark, data_root, out, folder):
    base = f"{data_root}/{folder}"
    judged, closed = walk(landed(spark, base))
    seen, late = defaultdict(set), defaultdict(set)
    for r, end, cause in judged:
        (late if cause else seen)[r.topic, end].add(r.name)
    versions = defaultdict(list)
    for v in rule_versions(read_table(spark, base, "rule_changes")).collect():
        versions[v.tag_topic].append(v)
    unit = {"s": 1, "m": 60, "h": 3600, "d": 86400}
    alerts = []
    for (topic, end), names in seen.items():
        if end not in closed:
            continue
        now = closed[end] // 1000
        fit = [v for v in versions[topic] if (v.valid_from is None or v.valid_from <= now)
               and (v.valid_to is None or now < v.valid_to)]
        if not fit:
            continue
        rule = max(fit, key=lambda v: v.seq)
        period = spark.range(1).select(replay.period_ms(F.lit(rule.send_period))).first()[0] \
            if rule.send_period not in unit else unit[rule.send_period]
        unit[rule.send_period] = period
        tags = rule.tag_name.split(",")
        while len(tags) > 1 and not tags[-1]:
            tags.pop()
        tags = tags if any(tags) or not rule.tag_name else []
        for pos, tag in enumerate(tags, 1):
            if tag not in names:
                at = EPOCH + dt.timedelta(milliseconds=now)
                alerts.append((f"{tag}-{at:%Y-%m-%d}", now, topic, end, pos, tag, period,
                               f"{at:%Y-%m-%d %H:%M:%S}", tag in late[topic, end]))
    quiet, expected = {}, set()
    for key, now, topic, end, pos, tag, period, text, false_alarm in sorted(alerts):
        if now >= quiet.get(key, now):
            quiet[key] = now + period
            start = EPOCH + dt.timedelta(microseconds=end - 10_000_000)
            expected.add((topic, start, pos, tag, now, text, key, false_alarm))

    def note(line):
        with open(f"{out}/printed", "a") as log:
            log.write(line + "\n")

    got = {tuple(r) for r in replay.alert_replay(spark, base, emit=note).collect()}
    assert got == expected and any(r[-1] for r in got)
    assert len(open(f"{out}/printed").readlines()) == len(got)


def test_readings_of_a_frame_are_judged_as_one_row(spark):
    start = dt.datetime(2026, 3, 2)
    rows = [("T", f"tag{pos}", start + dt.timedelta(seconds=60 * frame + pos % 2), frame, pos,
             start + dt.timedelta(seconds=60 * frame)) for frame in range(10) for pos in range(20)]
    valid = spark.createDataFrame(rows, "topic string, name string, ts timestamp, log_offset bigint, pos int, "
                                        "arrival_ts timestamp")
    framed = frames(valid)
    assert [len(r.readings) for r in framed.collect()] == [20] * 10
    leading = {r.leading.log_offset: (r.leading.pos, r.leading.name) for r in arrivals(framed).collect()}
    assert leading == {frame: (1, "tag1") for frame in range(10)}
    marked = mark_dropped(framed, arrivals(framed))
    assert marked.count() == 200 and marked.where("dropped").isEmpty()
