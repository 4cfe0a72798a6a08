"""Streaming jobs over small file streams, one file per micro-batch."""

import datetime as dt
import json
import os
import time

from pyspark.sql import functions as F

from tagwatch.operators.alerts import parse_alert_payloads

T0 = dt.datetime(2024, 1, 1)
BASE_MS = 1_772_409_600_000  # 2026-03-02
RAW = "topic string, name string, time string, value string, log_offset bigint, pos int, arrival_ts timestamp"
CANDS = "log_offset bigint, key string, payload string, log_ts timestamp"


def append_file(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(0.05)


def reading(name, sec, off):
    return ("T", name, (T0 + dt.timedelta(seconds=sec)).strftime("%Y%m%d%H%M%S"), "1", off, 0, T0)


def candidate_rows(n_keys=3, n=40):
    rows = []
    for i in range(n):
        key = f"k{i % n_keys}"
        ts = 1_772_409_600_000 + 1_000 * (i // n_keys) * 7
        period = ["10s", "25s", "0"][i % n_keys]
        payload = json.dumps({"key": key, "ts": ts, "send_period": period, "topic": "A", "tag": key})
        rows.append((i, key, payload, T0 + dt.timedelta(seconds=i)))
    return rows


def candidate(offset, key, minute, logged=None, period="60m"):
    payload = json.dumps({"key": key, "ts": BASE_MS + 60_000 * minute, "send_period": period,
                          "topic": "A", "tag": key})
    at = dt.datetime(2026, 3, 2) + dt.timedelta(minutes=minute if logged is None else logged)
    return offset, key, payload, at


def spoil(folder):
    """Replace landed files, so that a job that reads them fails."""
    for name in os.listdir(folder):
        for file in os.listdir(f"{folder}/{name}") if name.startswith("batch_id=") else []:
            if file.endswith(".parquet"):
                with open(f"{folder}/{name}/{file}", "w") as out:
                    out.write("not readable")
    for name in os.listdir(folder):
        for file in os.listdir(f"{folder}/{name}"):
            if file.endswith(".crc"):
                os.remove(f"{folder}/{name}/{file}")


def test_snapshot_changes_feed_the_rule_state(spark):
    from tagwatch.operators.changelog import latest_rules, snapshot_as_changes
    rules = spark.createDataFrame([(1, "a,b", "T", "8h", 1), (2, "c", "U", "1d", 1)],
                                  "id bigint, tag_name string, tag_topic string, send_period string, send_times int")
    got = {r["tag_topic"]: r["tag_name"] for r in latest_rules(snapshot_as_changes(rules, 0)).collect()}
    assert got == {"T": "a,b"}
