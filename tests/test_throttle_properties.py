"""The throttle against a brute-force walk on random candidates."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagwatch.operators.changelog import rule_versions
from tagwatch.operators.detect import rules_as_of
from tagwatch.operators.presence import presence
from tagwatch.operators.throttle import throttle
from tests.test_validation_and_rules import LOG, log_df

candidate = st.tuples(st.sampled_from(["k1", "k2", "k3"]), st.integers(0, 60),
                      st.sampled_from([None, "A", "B"]), st.sampled_from([-5, 0, 7, 10, 25]))


def order(r):
    """(ts, topic with nulls first, offset)."""
    return (r[2], r[3] is not None, r[3] or "", r[0])


def walk(rows):
    """Reference: per key, in throttle order."""
    sent = set()
    for key in {r[1] for r in rows}:
        mine = sorted((r for r in rows if r[1] == key), key=order)
        quiet = None
        for off, _, ts, _, period in mine:
            if quiet is None or ts >= quiet:
                sent.add(off)
                quiet = ts + period
    return sent


@settings(max_examples=15, deadline=None)
@given(st.lists(candidate, min_size=1, max_size=40), st.sampled_from([None, 0, 5]))
def test_throttle_matches_walk(spark, cands, large_key_rows):
    rows = [(i, k, ts, topic, p) for i, (k, ts, topic, p) in enumerate(cands)]
    df = spark.createDataFrame(rows, "log_offset bigint, key string, ts bigint, topic string, period_ms bigint")
    # None keeps every key on the sorted fold; 0 and 5 send all or the
    # larger keys through the parallel path, split over several partitions.
    limit = {} if large_key_rows is None else {"large_key_rows": large_key_rows, "num_partitions": 3}
    got = throttle(df, "key", "ts", "period_ms", ["topic", "log_offset"], **limit)
    flagged = {r["log_offset"]: r["sent"] for r in got.collect()}
    assert len(flagged) == len(rows)
    assert {o for o, s in flagged.items() if s} == walk(rows)
    by_key = {}
    for off, key, ts, topic, p in sorted(rows, key=order):
        if flagged[off]:
            by_key.setdefault(key, []).append((ts, p))
    for sends in by_key.values():
        for (t0, p0), (t1, _) in zip(sends, sends[1:]):
            assert t1 >= t0 + p0


def test_rules_as_of_fixture(spark):
    t0 = dt.datetime(2024, 1, 1)
    readings = spark.createDataFrame(
        [(topic, "x", t0 + dt.timedelta(seconds=s)) for topic in ("A", "B") for s in (5, 15, 25, 35, 45)],
        "topic string, name string, ts timestamp")
    got = rules_as_of(presence(readings), rule_versions(log_df(spark, LOG))).select(
        "topic", F.col("window.end").alias("end"), "tag_name").collect()
    ends = {(r["topic"], (r["end"] - t0).seconds): r["tag_name"] for r in got}
    assert ends == {("A", 10): "t1", ("A", 20): "t2", ("A", 30): "t3", ("A", 40): "t3",
                    ("A", 50): "t3", ("B", 40): "t3"}


def test_parallel_path_on_a_hot_key(spark):
    rows = []
    for i in range(600):
        topic = [None, "A", "B"][i % 3]
        rows.append((i, "hot", (i // 3) * 10, topic, [25, 10, 0, 40][i % 4]))
    df = spark.createDataFrame(rows, "log_offset bigint, key string, ts bigint, topic string, period_ms bigint")
    got = throttle(df, "key", "ts", "period_ms", ["topic", "log_offset"],
                   num_partitions=6, large_key_rows=100)
    assert {r["log_offset"] for r in got.filter("sent").collect()} == walk(rows)


def test_parallel_path_on_logged_candidates(spark, data_root):
    from tagwatch.operators.alerts import parse_alert_payloads
    from tagwatch.sources.tables import read_table
    ok = parse_alert_payloads(read_table(spark, f"{data_root}/sf0.01", "alert_candidates")) \
        .filter("status = 'ok'")
    fold = throttle(ok, "key", "ts", "period_ms", ["topic", "log_offset"])
    par = throttle(ok, "key", "ts", "period_ms", ["topic", "log_offset"], large_key_rows=0)
    pick = ["log_offset", "sent"]
    assert sorted(fold.select(*pick).collect()) == sorted(par.select(*pick).collect())
