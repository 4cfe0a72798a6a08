"""Bad records stay in their quarantine, and jobs can run again in their folder."""

import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from tagwatch.functions.json import is_json_object
from tagwatch.functions.rules import period_ms, tag_items
from tagwatch.functions.values import typed_value
from tagwatch.operators.throttle import throttle
from tagwatch.plans import  readings
from tagwatch.sinks.http import deliver

ALERTS = "log_offset bigint, idempotency_key string, body string"
CANDIDATES = "log_offset bigint, key string, payload string, log_ts timestamp"
T0 = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize("text, value", [
    ("1e-999999999", 0), ("1e-99999999999999999999999", 0), ("0e999999999", 0), ("1e999999999", None),
    ("-7e99999999999999999999999", None), ("0." + "0" * 60 + "5e61", 5), ("5" + "0" * 60 + "e-60", 5), ("1.5\n", None),
    ("12e-1", 1.2), ("0.00005", 0.0001)])
def test_extreme_exponents(spark, text, value):
    got = spark.createDataFrame([(text,)], "value string").select(typed_value(F.col("value"))).first()[0]
    assert got == value if value is None else float(got) == value


def test_texts_must_match_to_their_end(spark):
    row = spark.range(1).select(period_ms(F.lit("8h\n")), tag_items(F.lit("a,\n")), tag_items(F.lit("a,,")),
                                *[is_json_object(F.lit(t)) for t in ('{"a":1} x', '{"a":1}{"b":2}', ' {"a":1}\n')]).first()
    assert list(row) == [None, ["a", "\n"], ["a"], False, False, True]


def test_a_stop_between_slices_repeats_no_logged_post(spark, out):
    # Made-up alerts; the transport notes each post and breaks down once.
    alerts = spark.createDataFrame([(i, f"k{i // 2}", "{}") for i in range(40)], ALERTS)

    def post(url, body, headers):
        key = headers["Idempotency-Key"]
        if key == "k7" and not os.path.exists(f"{out}/broken"):
            open(f"{out}/broken", "w").close()
            raise RuntimeError("the machine stopped")
        open(f"{out}/{key}-{time.monotonic_ns()}", "w").close()
        return 200

    with pytest.raises(Exception, match="the machine stopped"):
        deliver(spark, alerts, "mem://", f"{out}/log", transport=post, slice_rows=5)
    logged = {r[0] for r in spark.read.parquet(f"{out}/log").select("idempotency_key").collect()} \
        if os.path.exists(f"{out}/log") else set()
    result = deliver(spark, alerts, "mem://", f"{out}/log", transport=post, slice_rows=5).collect()
    assert len(result) == 40 and all(r.delivered for r in result)
    posts = [name.split("-")[0] for name in os.listdir(out) if name.startswith("k")]
    assert all(posts.count(key) == 1 for key in logged)


def test_posts_overlap_within_their_bound(spark, out):
    # Made-up alerts; the slow transport notes when each post begins and ends.
    alerts = spark.createDataFrame([(i, f"k{i}", f"body {i}") for i in range(60)], ALERTS).coalesce(1)

    def post(url, body, headers):
        begun = time.monotonic_ns()
        time.sleep(0.05)
        open(f"{out}/post-{begun}-{time.monotonic_ns()}", "w").close()
        return 200 if body != b"body 7" else 500

    log = deliver(spark, alerts, "mem://", f"{out}/log", transport=post, backoff_s=0, in_flight=5).collect()
    assert {(r.log_offset, r.body, r.attempts, r.delivered) for r in log} == {
        (i, f"body {i}", 3 if i == 7 else 1, i != 7) for i in range(60)}
    posts = [name.split("-")[1:] for name in os.listdir(out) if name.startswith("post-")]
    edges = sorted([(int(begun), 1) for begun, _ in posts] + [(int(ended), -1) for _, ended in posts])
    tasks = spark.sparkContext.defaultParallelism
    open_posts = [sum(step for _, step in edges[:i + 1]) for i in range(len(edges))]
    assert len(posts) == 62 and 2 <= max(open_posts) <= 5 * tasks


def test_a_changed_body_is_not_posted_again(spark, out):
    # Made-up alerts.
    first = spark.createDataFrame([(1, "k1", "{}"), (2, "k2", "{}")], ALERTS)
    deliver(spark, first, f"{out}/drop", f"{out}/log")
    second = spark.createDataFrame([(1, "k1", "{ }"), (3, "k3", "{}"), (4, "k3", "{ }")], ALERTS)
    log = deliver(spark, second, f"{out}/drop", f"{out}/log").collect()
    assert {(r.log_offset, r.body, r.delivered) for r in log} == {(1, "{ }", True), (3, "{}", True), (4, "{ }", True)}
    dropped = spark.read.parquet(f"{out}/drop").collect()
    assert sorted((r.idempotency_key, r.body) for r in dropped) == [
        ("k1", "{}"), ("k2", "{}"), ("k3", "{ }"), ("k3", "{}")]


def test_both_throttle_paths_take_the_longest_period(spark):
    longest = (1 << 63) - 1
    rows = [("k", 1000 + i, longest, "T", i) for i in range(6)]
    table = spark.createDataFrame(rows, "key string, ts bigint, period_ms bigint, topic string, log_offset bigint")
    for large in (5_000_000, 2):
        sent = throttle(table, "key", "ts", "period_ms", ["topic", "log_offset"], large_key_rows=large)
        assert [r.log_offset for r in sent.where("sent").collect()] == [0]
