"""Alert records, their JSON payloads and the parsing of logged candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwatch.functions.json import is_json_object
from tagwatch.functions.rules import period_ms
from tagwatch.functions.timefmt import DATE_FORMAT, TEXT_FORMAT
from tagwatch.schemas import ALERT_PAYLOAD

# Default alert text appended to the tag name ("value empty for the last hour").
DEFAULT_MSG_SUFFIX = "最近一个小时值为空！"

PAYLOAD_FIELDS = ["tag", "topic", "send_period", "send_times", "msg", "ts", "time", "key"]


def build_alerts(missing: DataFrame, msg_suffix: str = DEFAULT_MSG_SUFFIX,
                 clock: str = "window_end") -> DataFrame:
    """Add alert fields to missing rows that carry their rule fields.

    The clock is the window end by default, so replays are deterministic;
    ``clock="processing"`` uses the current time instead.
    """
    at = F.col("window_end") if clock == "window_end" else F.current_timestamp()
    return missing.select(
        "*",
        F.concat(F.col("tag"), F.lit(msg_suffix)).alias("msg"),
        F.unix_millis(at).alias("ts"),
        F.date_format(at, TEXT_FORMAT).alias("time"),
        F.concat(F.col("tag"), F.lit("-"), F.date_format(at, DATE_FORMAT)).alias("key"),
    )


def payload_json(*cols):
    """The alert as a JSON object; null fields are omitted."""
    names = cols or PAYLOAD_FIELDS
    return F.to_json(F.struct(*[F.col(c) for c in names]))


def parse_alert_payloads(candidates: DataFrame) -> DataFrame:
    """Typed fields of logged candidates and whether the throttle can use them."""
    p = F.from_json("payload", ALERT_PAYLOAD)
    out = candidates.select(
        "log_offset", "log_ts", F.col("key").alias("record_key"),
        is_json_object(F.col("payload")).alias("_ok"), p.alias("p"))
    out = out.select(
        "log_offset", "log_ts", "record_key", "_ok",
        *[F.when(F.col("_ok"), F.col(f"p.{f}")).alias(f)
          for f in ["tag", "topic", "send_period", "msg", "time", "key"]],
        F.when(F.col("_ok"), F.col("p.send_times").try_cast("int")).alias("send_times"),
        F.when(F.col("_ok"), F.col("p.ts").try_cast("bigint")).alias("ts"),
    ).withColumn("period_ms", period_ms(F.col("send_period")))
    status = (F.when(~F.col("_ok"), F.lit("bad_json"))
              .when(F.col("key").isNull(), F.lit("no_key"))
              .when(F.col("ts").isNull(), F.lit("no_ts"))
              .when(F.col("period_ms").isNull(), F.lit("bad_period"))
              .otherwise(F.lit("ok")))
    return out.withColumn("status", status).select(
        "log_offset", "log_ts", "record_key", "tag", "topic", "send_period", "period_ms",
        "send_times", "msg", "ts", "time", "key", "status")
