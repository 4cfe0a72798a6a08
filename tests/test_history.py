"""Merged histories, roll-ups, salvage and rule sources on small made-up rows."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from tagwatch.operators import changelog as C

T0 = dt.datetime(2024, 1, 1)
LIVE = ("topic string, name string, ts timestamp, value decimal(38,4), str_value string, "
        "arrival_ts timestamp, log_offset bigint, pos int")
RULES = "id bigint, tag_name string, tag_topic string, send_period string, send_times int"


def change(seq, op, topic, tags, ts, source=None):
    image = {"id": 1, "tag_name": tags, "tag_topic": topic, "send_period": "8h", "send_times": 1}
    return seq, json.dumps({"before": image if op == "d" else None, "after": None if op == "d" else image, "op": op,
                            "ts_ms": ts, "source": {"table": "alarm_rule", **(source or {})}})


def test_rule_source_keeps_every_row_in_order(spark):
    rules = spark.createDataFrame([(5, "a", "T", "8h", 1), (7, None, None, "x", None)], RULES)
    log = [change(5, "r", "T", "a", 1), change(5, "r", "T", "a", 1), (6, '{"a":1} x'),
           change(7, "u", "T", "b", 2, {"file": "bin.1", "pos": 44})]
    rows = C.rule_source(rules, spark.createDataFrame(log, "seq bigint, json string")).orderBy("position").collect()
    assert [(r.origin, r.origin_id) for r in rows] == [
        ("snapshot", 5), ("snapshot", 7), ("log", 5), ("log", 6), ("log", 7)]
    assert len({r.position for r in rows}) == 5
    assert [r.usable for r in rows] == [True, True, True, False, True]
    assert (rows[4].binlog_file, rows[4].binlog_pos, rows[3].binlog_file) == ("bin.1", 44, None)


def test_tag_watch_history(spark):
    log = [change(1, "r", "T", "a,b", 10), change(2, "u", "T", "b,b,c", 20), change(3, "u", "T", "a,b", 30),
           change(4, "d", "T", "a,b", 40), change(5, "c", "T", "b", 50)]
    got = C.tag_watch_history(spark.createDataFrame(log, "seq bigint, json string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("T", "a", 1, 2, None, 20), ("T", "a", 3, 4, 30, 40), ("T", "b", 1, 4, None, 40),
        ("T", "b", 5, None, 50, None), ("T", "c", 2, 3, 20, 30)], key=str)


def live(minute, value, arrival=0, offset=0, text=None):
    return "T", "a", T0 + dt.timedelta(minutes=minute), Decimal(value), text, T0 + dt.timedelta(days=arrival), offset, 0
