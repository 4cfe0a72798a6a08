"""Time text parsing and rendering. All instants are UTC."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WIRE_FORMAT = "yyyyMMddHHmmss"
TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"

_WIRE_SHAPE = r"^[0-9]{14}\z"
_TEXT_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_wire_time(col: Column) -> Column:
    """``yyyyMMddHHmmss`` as a UTC timestamp; null unless it is exactly 14 ASCII
    digits forming a real calendar time (no day 32, minute 60 or hour 24)."""
    return F.when(col.rlike(_WIRE_SHAPE),
                  F.try_to_timestamp(col, F.lit(WIRE_FORMAT)))


def parse_text_time(col: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` read strictly as UTC; null for anything else."""
    return F.when(col.rlike(_TEXT_SHAPE),
                  F.try_to_timestamp(col, F.lit(TEXT_FORMAT)))


def wire_time(ts: Column) -> Column:
    """Render a timestamp as wire time text, dropping sub-second digits."""
    return F.date_format(ts, WIRE_FORMAT)


def floor_second_ms(ms: Column) -> Column:
    """Epoch milliseconds truncated toward the earlier second, as a timestamp."""
    return F.timestamp_seconds(F.floor(ms / F.lit(1000)))
