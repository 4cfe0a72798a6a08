"""At-least-once HTTP delivery of alerts with an idempotency key.

Posts run on executors inside an Arrow-batched function, several at a time in
each task; each result becomes a row of the delivery log. A rerun reads the
log first and skips every alert whose key is already delivered.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwatch.session import path_exists, run_dir, write_table

LOG_DDL = "log_offset bigint, idempotency_key string, body string, attempts int, delivered boolean"

Transport = Callable[[str, bytes, dict], int]


def http_post(url: str, body: bytes, headers: dict, timeout: float = 10.0) -> int:
    """POST ``body`` and return the status code (0 when no answer came)."""
    req = urllib.request.Request(url, data=body, headers=headers, method="POST")
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status
    except urllib.error.HTTPError as err:
        return err.code
    except (urllib.error.URLError, OSError):
        return 0


def _poster(endpoint: str, max_attempts: int, transport: Transport, backoff_s: float,
            in_flight: int):
    def post(key: str, body: str) -> tuple[int, bool]:
        headers = {"Content-Type": "application/json; charset=utf-8", "Idempotency-Key": key}
        for attempt in range(1, max_attempts + 1):
            if 200 <= transport(endpoint, body.encode("utf-8"), headers) < 300:
                return attempt, True
            if attempt < max_attempts and backoff_s:
                time.sleep(backoff_s * attempt)
        return max_attempts, False

    def post_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(in_flight) as pool:
            for batch in batches:
                keys, bodies = (batch.column(c).to_pylist() for c in ALERT)
                outcomes = list(pool.map(post, keys, bodies))  # in the order of the batch
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in ["log_offset", *ALERT]),
                     pa.array([n for n, _ in outcomes], pa.int32()),
                     pa.array([ok for _, ok in outcomes], pa.bool_())],
                    names=["log_offset", *ALERT, "attempts", "delivered"])
    return post_all


# Posts between two commits of the delivery log: as many may repeat after a stop.
SLICE_ROWS = 50_000
# Requests that a task has open at a time.
IN_FLIGHT = 16
# What tells alerts apart: two topics can share a key and a time, with different bodies.
ALERT = ["idempotency_key", "body"]


def deliver(spark: SparkSession, alerts: DataFrame, endpoint: str, log_dir: str,
            max_attempts: int = 3, transport: Transport | None = None,
            backoff_s: float = 0.5, slice_rows: int = SLICE_ROWS,
            in_flight: int = IN_FLIGHT) -> DataFrame:
    """Post each alert (``log_offset``, ``idempotency_key``, ``body``) and append the
    outcome to the delivery log at ``log_dir``, a slice of the alerts at a time.

    Each task has up to ``in_flight`` requests open. An alert whose key was delivered by an
    earlier run is skipped, whatever its body. Those of one run that share both key and body are
    posted once. An ``endpoint`` that isn't an ``http`` address is a drop folder, written by
    Spark. Returns one row per alert with what the log says of its key and body, or else of its
    key: the delivered entry if any, else the latest attempt.
    """
    alerts = write_table(alerts.select("log_offset", *ALERT), run_dir(spark, "to_deliver"))
    todo = alerts.dropDuplicates(ALERT)
    if (previous := _read_log(spark, log_dir)) is not None:
        delivered = previous.filter("delivered").select("idempotency_key").distinct()
        todo = todo.join(delivered, "idempotency_key", "left_anti")
    slices = 1 + alerts.count() // slice_rows
    # Alerts that share a key are in one slice, so they are logged together or not at all.
    part_of = F.pmod(F.xxhash64("idempotency_key"), F.lit(slices)).cast("int")
    todo = write_table(todo.withColumn("slice", part_of), run_dir(spark, "to_post"), "slice")
    for i in range(slices):
        part = todo.filter(F.col("slice") == i).select("log_offset", *ALERT)
        if transport or endpoint.startswith("http"):
            fn = _poster(endpoint, max_attempts, transport or http_post, backoff_s, in_flight)
            posted = part.mapInArrow(fn, LOG_DDL)
        else:
            posted = write_table(part, endpoint).select(
                "*", F.lit(1).alias("attempts"), F.lit(True).alias("delivered"))
        posted.withColumn("logged_at", F.current_timestamp()).write.mode("append").parquet(log_dir)
    log = _read_log(spark, log_dir)
    of_alert, of_key = (log.groupBy(*columns).agg(F.max_by(
        F.struct("attempts", "delivered"), F.struct(F.col("delivered").cast("int"), "logged_at")).alias(name))
        for columns, name in ((ALERT, "own"), (ALERT[:1], "shared")))
    outcome = F.coalesce("own", "shared")
    return (alerts.join(of_alert, ALERT, "left").join(of_key, ALERT[:1], "left")
            .select("log_offset", *ALERT, outcome["attempts"].alias("attempts"),
                    outcome["delivered"].alias("delivered")))


def _read_log(spark: SparkSession, log_dir: str) -> DataFrame | None:
    """The log, or None before anything was logged."""
    if not path_exists(spark, log_dir):
        return None
    return spark.read.schema(LOG_DDL + ", logged_at timestamp").parquet(log_dir)
