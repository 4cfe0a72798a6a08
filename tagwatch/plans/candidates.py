"""Jobs over the logged alert candidates: parsing, throttling and sinks."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwatch.operators.alerts import parse_alert_payloads as _parse, payload_json
from tagwatch.operators.throttle import throttle
from tagwatch.plans.common import output_dir
from tagwatch.session import shared_dir, write_table
from tagwatch.sinks.http import deliver
from tagwatch.sinks.records import write_log
from tagwatch.sources.tables import read_table

SENT_COLUMNS = ["log_offset", "key", "tag", "topic", "send_period", "send_times", "msg",
                "ts", "time"]


def parsed(spark: SparkSession, base: str) -> DataFrame:
    return _parse(read_table(spark, base, "alert_candidates"))


def usable(spark: SparkSession, base: str) -> DataFrame:
    return parsed(spark, base).filter(F.col("status") == "ok")


def parse_alert_payloads(spark: SparkSession, base: str) -> DataFrame:
    return parsed(spark, base)


def flagged(spark: SparkSession, base: str) -> DataFrame:
    """Usable candidates flagged ``sent`` by the throttle, per payload key,
    ordered by ts, topic (nulls first), log_offset."""
    return throttle(usable(spark, base), "key", "ts", "period_ms",
                    ["topic", "log_offset"])


def throttle_alerts(spark: SparkSession, base: str) -> DataFrame:
    return flagged(spark, base).filter("sent").select(*SENT_COLUMNS)


def shared_alert_keys(spark: SparkSession, base: str) -> DataFrame:
    """Throttle keys fed by more than one topic."""
    return (usable(spark, base).groupBy("key")
            .agg(F.count_distinct("topic").cast("int").alias("n_topics"),
                 F.sort_array(F.collect_set("topic")).alias("topics"),
                 F.count(F.lit(1)).alias("n_candidates"))
            .filter(F.col("n_topics") > 1))


def alert_volume_daily(spark: SparkSession, base: str) -> DataFrame:
    """Candidates, sent alerts and distinct keys per topic and UTC day."""
    j = flagged(spark, base).withColumn("day", F.to_date(F.timestamp_millis("ts")))
    return j.groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("n_candidates"),
        F.count(F.when(F.col("sent"), 1)).alias("n_sent"),
        F.count_distinct("key").alias("n_keys"))


def sent_payloads(sent: DataFrame) -> DataFrame:
    return sent.withColumn("payload", payload_json())


def write_alert_records(spark: SparkSession, base: str, out_dir: str | None = None,
                        default_topic: str = "tag-alerts", routes: dict | None = None,
                        kafka_servers: str | None = None) -> DataFrame:
    """Route each sent alert to its sink topic and write it as a keyed JSON
    record; returns the records written."""
    sent = sent_payloads(throttle_alerts(spark, base))
    route = F.lit(None).cast("string")
    if routes:
        route = F.try_element_at(F.create_map(*[F.lit(x) for kv in routes.items() for x in kv]),
                                 F.col("topic"))
    records = sent.select("log_offset", F.coalesce(route, F.lit(default_topic)).alias("record_topic"),
                          F.col("key").alias("record_key"), F.col("payload").alias("value"))
    out = output_dir(spark, "alert_records", out_dir)
    staged = write_table(records, f"{out}/staged")
    write_log(staged.select(F.col("record_topic").alias("topic"),
                            F.col("record_key").alias("key"), "value", "log_offset"),
              f"{out}/log", kafka_servers=kafka_servers)
    return staged


def deliver_alerts(spark: SparkSession, base: str, endpoint: str | None = None,
                   out_dir: str | None = None, max_attempts: int = 3) -> DataFrame:
    """Post each sent alert with idempotency key ``key|ts``; returns the
    delivery log. Without an endpoint, alerts go to a drop folder.

    Without an ``out_dir`` the log has a fixed place for each ``base``, so that
    a rerun finds what was delivered before."""
    place = hashlib.sha256(base.encode()).hexdigest()[:16]
    out = output_dir(spark, "alert_delivery",
                     out_dir or f"{shared_dir(spark)}/tagwatch/alert_delivery/{place}")
    sent = sent_payloads(throttle_alerts(spark, base)).select(
        "log_offset", F.concat_ws("|", "key", F.col("ts").cast("string")).alias("idempotency_key"),
        F.col("payload").alias("body"))
    return deliver(spark, sent, endpoint or f"{out}/endpoint", f"{out}/delivery_log",
                   max_attempts=max_attempts)
