"""Detection, alerts and the throttle on small hand-built inputs."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tagwatch.operators.alerts import build_alerts, parse_alert_payloads, payload_json
from tagwatch.operators.detect import attach, explode_missing
from tagwatch.operators.presence import presence
from tagwatch.operators.readings import valid_readings
from tagwatch.operators.rules import rules_in_force
from tagwatch.operators.throttle import throttle

T0 = dt.datetime(2024, 1, 1)
RAW = "topic string, name string, time string, value string, log_offset bigint, pos int, arrival_ts timestamp"
RULES = "id bigint, tag_name string, tag_topic string, send_period string, send_times int"


def readings(spark, spec):
    rows = []
    for i, (topic, name, sec) in enumerate(spec):
        t = (T0 + dt.timedelta(seconds=sec)).strftime("%Y%m%d%H%M%S")
        rows.append((topic, name, t, "1", i, 0, T0))
    return spark.createDataFrame(rows, RAW)


def alert_rows(spark, spec, rules):
    p = presence(valid_readings(readings(spark, spec)))
    checked = attach(p, rules_in_force(spark.createDataFrame(rules, RULES)))
    missing = explode_missing(checked, [
        "topic", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "rule_id", "send_period", "send_times", "period_ms"])
    return build_alerts(missing)


SPEC = [("A", "t1", 1), ("A", "t2", 2), ("A", "t1", 9), ("A", "t1", 10), ("A", "t1", 25),
        ("B", "t3", 21), ("U", "t1", 26), ("A", "t1", 35), ("A", "x", 36), ("A", "t1", 45),
        ("A", "t2", 61)]
RULE_ROWS = [(1, "t1,t2", "A", "25s", 1), (2, "t2,t3", "B", "25s", 1), (3, "t9", "S", "25s", 1)]


def test_missing_rows_and_sent_alerts(spark):
    alerts = alert_rows(spark, SPEC, RULE_ROWS)
    missing = sorted((r["topic"], (r["window_start"] - T0).seconds, r["tag"]) for r in alerts.collect())
    assert missing == [("A", 10, "t2"), ("A", 20, "t2"), ("A", 30, "t2"), ("A", 40, "t2"),
                       ("A", 60, "t1"), ("B", 20, "t2")]
    sent = throttle(alerts, "key", "ts", "period_ms", ["topic", "tag_pos"]) \
        .filter("sent").collect()
    assert sorted((r["topic"], r["tag"], r["ts"]) for r in sent) == [
        ("A", "t1", 1704067270000), ("A", "t2", 1704067220000), ("A", "t2", 1704067250000)]
    first = [r for r in sent if r["ts"] == 1704067220000][0]
    assert first["key"] == "t2-2024-01-01" and first["time"] == "2024-01-01 00:00:20"
    assert first["msg"] == "t2最近一个小时值为空！" and first["send_times"] == 1


def test_payload_round_trip(spark):
    alerts = alert_rows(spark, SPEC, RULE_ROWS)
    row = alerts.filter("topic = 'A' AND ts = 1704067220000").select(payload_json().alias("p")).first()
    assert json.loads(row["p"]) == {
        "tag": "t2", "topic": "A", "send_period": "25s", "send_times": 1,
        "msg": "t2最近一个小时值为空！", "ts": 1704067220000, "time": "2024-01-01 00:00:20",
        "key": "t2-2024-01-01"}


def test_null_fields_are_omitted(spark):
    df = spark.createDataFrame([("t", None)], "tag string, topic string")
    assert json.loads(df.select(payload_json("tag", "topic")).first()[0]) == {"tag": "t"}


def candidates(spark, rows):
    recs = []
    for off, (key, ts, period, topic) in enumerate(rows):
        payload = json.dumps({"key": key, "ts": ts, "send_period": period, "topic": topic, "tag": "x"})
        recs.append((off, key, payload, T0))
    return parse_alert_payloads(spark.createDataFrame(
        recs, "log_offset bigint, key string, payload string, log_ts timestamp"))


def sent_ts(spark, rows):
    c = candidates(spark, rows).filter("status = 'ok'")
    out = throttle(c, "key", "ts", "period_ms", ["topic", "log_offset"])
    return sorted(r["ts"] for r in out.filter("sent").collect())


def test_boundary_is_inclusive(spark):
    assert sent_ts(spark, [("k", 10_000, "20s", "A"), ("k", 20_000, "20s", "A"),
                           ("k", 30_000, "20s", "A")]) == [10_000, 30_000]


def test_suppressed_do_not_extend_and_zero_period(spark):
    assert sent_ts(spark, [("k", 0, "10s", "A"), ("k", 5_000, "10s", "A"), ("k", 10_000, "10s", "A"),
                           ("z", 1, "0", "A"), ("z", 1, "0", "A"), ("z", 2, "-5s", "A")]) == \
        [0, 1, 1, 2, 10_000]


def test_each_sent_alert_period_counts(spark):
    assert sent_ts(spark, [("k", 0, "1s", "A"), ("k", 500, "8h", "B"), ("k", 1_000, "8h", "A"),
                           ("k", 2_000, "1s", "A")]) == [0, 1_000]


def test_status_of_candidates(spark):
    recs = [(0, "k", "{\"key\": \"k\", \"ts\": \"5\", \"send_period\": \"1s\"}", T0),
            (1, "k", "{\"key\": \"k\", \"ts\": 5", T0),  # made-up truncated payload
            (2, "k", "{\"ts\": 5, \"send_period\": \"1s\"}", T0),
            (3, "k", "{\"key\": \"k\", \"send_period\": \"1s\"}", T0),
            (4, "k", "{\"key\": \"k\", \"ts\": 5, \"send_period\": \"1d\"}", T0)]
    df = parse_alert_payloads(spark.createDataFrame(
        recs, "log_offset bigint, key string, payload string, log_ts timestamp"))
    got = {r["log_offset"]: (r["status"], r["ts"]) for r in df.collect()}
    assert got == {0: ("ok", 5), 1: ("bad_json", None), 2: ("no_key", 5), 3: ("no_ts", None),
                   4: ("bad_period", 5)}
