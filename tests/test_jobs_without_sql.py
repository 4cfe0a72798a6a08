"""Jobs whose results SQL cannot state exactly, checked by brute force,
round trips or their stated error bounds."""

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from tagwatch.operators import readings as R
from tagwatch.plans import analytics, candidates
from tagwatch.sinks.http import deliver
from tagwatch.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def valid(spark, base):
    return R.valid_readings(read_table(spark, base, "tag_readings"))


def test_approx_distinct_series(spark, base):
    exact = {(r["topic"], r["day"]): r["n"] for r in valid(spark, base).groupBy(
        "topic", F.to_date("ts").alias("day")).agg(F.count_distinct("name").alias("n")).collect()}
    est = {(r["topic"], r["day"]): r["n_series_est"]
           for r in analytics.approx_distinct_series_daily(spark, base).collect()}
    assert est.keys() == exact.keys()
    close = sum(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    assert close >= 0.95 * len(exact) and min(est.values()) >= 1


def test_approx_top_series(spark, base):
    counts = valid(spark, base).groupBy("topic", "name").count().collect()
    exact = {(r["topic"], r["name"]): r["count"] for r in counts}
    n = sum(exact.values())
    top = analytics.approx_top_series(spark, base, k=20).collect()
    assert [r["rank"] for r in top] == list(range(1, min(20, len(exact)) + 1))
    kth = sorted(exact.values(), reverse=True)[len(top) - 1]
    for r in top:
        assert abs(r["n_est"] - exact[(r["topic"], r["name"])]) <= 0.001 * n
        assert exact[(r["topic"], r["name"])] >= kth - 0.002 * n


def test_lag_quantiles_are_real_ranks(spark, base):
    lags = {}
    for r in valid(spark, base).select(
            "topic", ((F.unix_micros("arrival_ts") - F.unix_micros("ts")) / 1e6).alias("lag")).collect():
        lags.setdefault(r["topic"], []).append(r["lag"])
    for r in analytics.approx_arrival_lag_quantiles(spark, base).collect():
        values = sorted(lags[r["topic"]])
        n = len(values)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


def test_sample_is_reproducible_and_sized(spark, base):
    a = analytics.sampled_reading_audit(spark, base, fraction=0.05, seed=3)
    b = analytics.sampled_reading_audit(spark, base, fraction=0.05, seed=3)
    assert sorted(a.collect()) == sorted(b.collect())
    n = read_table(spark, base, "tag_readings").select("topic", "log_offset", "pos").distinct().count()
    size = a.count()
    assert abs(size - 0.05 * n) <= 4 * math.sqrt(n * 0.05 * 0.95)
    assert a.select("topic", "log_offset", "pos").distinct().count() == size


def test_last_values_upsert_in_slices(spark, base):
    v = valid(spark, base)
    one = analytics.upsert_last_values(None, v)
    first = analytics.upsert_last_values(None, v.filter("arrival_ts < '2026-03-03'"))
    both = analytics.upsert_last_values(first, v.filter("arrival_ts >= '2026-03-03'"))
    assert sorted(both.collect()) == sorted(one.collect())


def test_alert_records_are_routed(spark, base, out):
    sent = candidates.throttle_alerts(spark, base)
    topics = [r["topic"] for r in sent.select("topic").distinct().limit(1).collect()]
    routes = {topics[0]: "sink-a"} if topics else {}
    recs = candidates.write_alert_records(spark, base, out_dir=out, routes=routes)
    by_offset = {r["log_offset"]: r for r in sent.collect()}
    assert recs.count() == len(by_offset)
    for r in recs.collect():
        alert = by_offset[r["log_offset"]]
        assert r["record_topic"] == routes.get(alert["topic"], "tag-alerts")
        body = json.loads(r["value"])
        assert body["key"] == alert["key"] == r["record_key"] and body["ts"] == alert["ts"]


def test_delivery_retries_and_skips_delivered(spark, out):
    # Made-up alerts for the test; the transport fails every first attempt.
    alerts = spark.createDataFrame(
        [(i, f"k{i}|{i}", json.dumps({"key": f"k{i}"})) for i in range(6)],
        "log_offset bigint, idempotency_key string, body string")

    def flaky(url, body, headers):
        marker = os.path.join(out, "seen-" + headers["Idempotency-Key"].replace("|", "_"))
        if os.path.exists(marker):
            return 204
        open(marker, "w").close()
        return 503

    log = deliver(spark, alerts, "mem://", f"{out}/log", max_attempts=3, transport=flaky, backoff_s=0)
    assert {(r["attempts"], r["delivered"]) for r in log.collect()} == {(2, True)}

    def refuse(url, body, headers):
        raise AssertionError("a delivered key was posted again")

    again = deliver(spark, alerts, "mem://", f"{out}/log", transport=refuse, backoff_s=0)
    assert again.count() == 6 and all(r["delivered"] for r in again.collect())


def test_series_last_value_runs_as_upserts(spark, base, out):
    first = sorted(analytics.series_last_value(spark, base, out).collect())
    again = sorted(analytics.series_last_value(spark, base, out).collect())
    assert first == again and len(first) > 0


def test_alerts_that_share_a_key_are_each_delivered(spark, out):
    # Made-up alerts for the test.
    alerts = spark.createDataFrame([(1, "k|0", "a"), (2, "k|0", "b"), (3, "k|0", "b")],
                                   "log_offset bigint, idempotency_key string, body string")
    for _ in range(2):
        log = deliver(spark, alerts, f"{out}/drop", f"{out}/log")
        assert sorted(r.log_offset for r in log.collect() if r.delivered) == [1, 2, 3]
        assert sorted(r.body for r in spark.read.parquet(f"{out}/drop").collect()) == ["a", "b"]
