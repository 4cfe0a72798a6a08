"""Reading validation, tag lists, send periods and the rule change log."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tagwatch.functions.rules import period_ms, tag_items
from tagwatch.operators import changelog as C
from tagwatch.operators import readings as R
from tagwatch.operators.detect import version_first_use
from tagwatch.operators.presence import presence
from tagwatch.operators.rules import rule_periods

RAW = "topic string, name string, time string, value string, log_offset bigint, pos int, arrival_ts timestamp"


def classify_one(spark, name="A", time="20240101000001", value="1.5"):
    df = spark.createDataFrame([("t", name, time, value, 0, 0, None)], RAW)
    return R.classify(df).first()


@pytest.mark.parametrize("value,expected", [
    ("1.00005", "1.0001"), ("-1.00005", "-1.0001"), ("1.00004", "1.0000"),
    ("1e3", "1000.0000"), ("1.", "1.0000"), (".5", "0.5000"), ("+1", "1.0000"),
    ("True", "1.0000"), ("FALSE", "0.0000"),
])
def test_accepted_values(spark, value, expected):
    row = classify_one(spark, value=value)
    assert row["status"] == "valid"
    assert row["value_dec"] == Decimal(expected)
    assert row["str_value"] == (value if value.lower() in ("true", "false") else None)


@pytest.mark.parametrize("value", ["NaN", "1d", "1,5", " 1", "1e40", "１２", "1" * 45, "#VALUE!"])
def test_rejected_values(spark, value):
    assert classify_one(spark, value=value)["status"] == "bad_value"


@pytest.mark.parametrize("time", ["abc", "20240132000000", "20240101000060", "20240101240000",
                                  "20240101000001xyz", "2024-01-01T00:00:01", "1704067200000",
                                  "20240230000000"])
def test_rejected_times(spark, time):
    assert classify_one(spark, time=time, value="NaN")["status"] == "bad_time"


@pytest.mark.parametrize("field", ["name", "time", "value"])
def test_empty_fields_are_incomplete(spark, field):
    assert classify_one(spark, **{field: ""})["status"] == "incomplete"


def test_copies_count_once(spark):
    rows = [("t", "A", "20240101000001", "1", 0, 0, None)] * 3 + [("t", "A", "20240101000001", "1", 0, 1, None)]
    assert R.valid_readings(spark.createDataFrame(rows, RAW)).count() == 2


@pytest.mark.parametrize("tag_name,items", [
    ("a,b,", ["a", "b"]), ("a,,b", ["a", "", "b"]), ("a, b", ["a", " b"]), ("a,a", ["a", "a"]),
    (",", []), (",,,", []), ("", [""]), (",a", ["", "a"]), (None, None),
])
def test_tag_items(spark, tag_name, items):
    df = spark.createDataFrame([(tag_name,)], "t string")
    assert df.select(tag_items(F.col("t"))).first()[0] == items


@pytest.mark.parametrize("period,ms", [
    ("8h", 28800000), ("90m", 5400000), ("25s", 25000), ("45", 45000), ("0", 0), ("-5m", -300000),
    ("1d", None), ("500ms", None), ("1h30m", None), ("8H", None), ("1h2", None), (" 2h", None),
    ("", None), (None, None), ("99999999999999999h", None),
])
def test_period_ms(spark, period, ms):
    df = spark.createDataFrame([(period,)], "p string")
    assert df.select(period_ms(F.col("p"))).first()[0] == ms


def test_rule_status_order(spark):
    rows = [(1, "a", None, "8h", 1), (2, None, "T", "8h", 1), (3, "a", "T", "1d", 1),
            (4, "a", "T", "8h", 1), (5, "b", "T", "8h", 1), (6, "c", "U", "8h", 1)]
    df = spark.createDataFrame(rows, "id bigint, tag_name string, tag_topic string, send_period string, send_times int")
    got = {r["id"]: r["status"] for r in rule_periods(df).collect()}
    assert got == {1: "null_topic", 2: "null_tags", 3: "bad_period", 4: "shadowed", 5: "ok", 6: "ok"}


def image(i, tags, topic):
    return {"id": i, "tag_name": tags, "tag_topic": topic, "send_period": "25s", "send_times": 1}


def change(seq, t, op, before, after, table="alarm_rule"):
    env = {"before": before, "after": after, "op": op, "ts_ms": 1704067200000 + t * 1000,
           "source": {"table": table}}
    return (seq, json.dumps(env))


LOG = [
    change(1, 0, "r", None, image(1, "t1", "A")),
    change(2, 20, "u", image(1, "t1", "A"), image(1, "t2", "A")),
    change(3, 30, "c", None, image(2, "t3", "A")),
    change(4, 40, "u", image(2, "t3", "A"), image(2, "t3", "B")),
    change(5, 50, "d", image(2, "t3", "B"), None),
]


def log_df(spark, rows):
    return spark.createDataFrame(rows, "seq bigint, json string")


def test_latest_rules_follow_topic_keys(spark):
    got = {r["tag_topic"]: (r["tag_name"], r["seq"]) for r in C.latest_rules(log_df(spark, LOG)).collect()}
    assert got == {"A": ("t3", 3)}


def test_rule_versions(spark):
    got = sorted((r["tag_topic"], r["seq"], r["valid_from"], r["valid_to"])
                 for r in C.rule_versions(log_df(spark, LOG)).collect())
    base = 1704067200000
    assert got == [("A", 1, None, base + 20000), ("A", 2, base + 20000, base + 30000),
                   ("A", 3, base + 30000, None), ("B", 4, base + 40000, base + 50000)]


def test_rule_lag_from_capture_to_first_window(spark):
    rows = [
        ("A", "x", "20240101000005", "1", 0, 0, None),
        ("A", "x", "20240101000015", "1", 1, 0, None),
        ("A", "y", "20240101000045", "1", 2, 0, None),
        ("A", "y", "20240101000045", "1", 2, 0, None),  # redelivered copy
        ("A", "x", "20240101000055", "true", 3, 0, None),
        ("B", "x", "20240101000045", "oops", 4, 0, None),  # bad value: no presence
    ]
    p = presence(R.valid_readings(spark.createDataFrame(rows, RAW)))
    lag = version_first_use(p, C.rule_versions(log_df(spark, LOG)))
    got = {r["seq"]: (r["end_ms"], r["lag_ms"], r["windows_checked"]) for r in lag.select(
        "seq", F.unix_millis("first_window_end").alias("end_ms"), "lag_ms",
        "windows_checked").collect()}
    base = 1704067200000
    assert got == {
        1: (base + 10000, None, 1),       # snapshot version: no capture time
        2: (base + 20000, 0, 1),          # window ending at its capture already uses it
        3: (base + 50000, 20000, 2),
        4: (None, None, 0),               # topic B never reported validly
    }


def test_change_tap_types_and_old_values(spark):
    rows = {r["seq"]: r for r in C.rule_change_tap(log_df(spark, LOG)).collect()}
    assert [rows[i]["type"] for i in range(1, 6)] == ["insert", "update", "insert", "update", "delete"]
    assert rows[2]["old"] == {"tag_name": "t1"}
    assert rows[4]["old"] == {"tag_topic": "A"}
    assert rows[1]["old"] is None and rows[5]["data"] is None


def test_rejects_and_merge(spark):
    bad = [
        (6, '{"before": null, "after": {"id": 9'),  # made-up truncated record
        change(7, 60, "c", None, image(3, "x", "C"), table="alarm_contact"),
        change(8, 70, "t", None, None),
        change(9, 80, "c", None, None),
        change(10, 90, "c", None, image(4, "x", None)),
        change(11, 95, "c", None, image(5, None, "D")),
        change(12, 99, "c", None, dict(image(6, "x", "E"), send_period="1d")),
        change(12, 99, "c", None, dict(image(6, "x", "E"), send_period="1d")),
    ]
    df = log_df(spark, LOG + bad)
    got = {r["seq"]: r["reason"] for r in C.rule_change_rejects(df).collect()}
    assert got == {6: "bad_json", 7: "other_table", 8: "bad_op", 9: "no_image", 10: "null_topic",
                   11: "null_tags", 12: "bad_period"}
    replica = {r["id"]: r["last_seq"] for r in C.merge_into_replica(None, df).collect()}
    assert replica == {1: 2, 4: 10, 5: 11, 6: 12}


def test_merge_in_slices_equals_one_pass(spark):
    df = log_df(spark, LOG)
    whole = sorted(C.merge_into_replica(None, df).collect())
    first = C.merge_into_replica(None, df.filter("seq <= 2"))
    second = C.merge_into_replica(first, df.filter("seq > 2"))
    assert sorted(second.collect()) == whole
