"""Rule field expressions: send periods and comma-separated tag lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted send period: signed integer and an optional unit, h, m or s.
PERIOD_PATTERN = r"^([+-]?[0-9]+)([hms]?)\z"

_UNIT_MS = {"h": 3_600_000, "m": 60_000, "s": 1_000, "": 1_000}


def period_ms(period: Column) -> Column:
    """Resolve ``8h`` / ``90m`` / ``25s`` / ``45`` to milliseconds.

    Null when the text does not match exactly or the milliseconds overflow a
    signed 64-bit integer. Zero and negative periods are valid.
    """
    number = F.regexp_extract(period, PERIOD_PATTERN, 1).try_cast("bigint")
    unit = F.regexp_extract(period, PERIOD_PATTERN, 2)
    factor = F.when(unit == "h", F.lit(_UNIT_MS["h"])) \
        .when(unit == "m", F.lit(_UNIT_MS["m"])) \
        .otherwise(F.lit(_UNIT_MS["s"])).cast("bigint")
    return F.when(period.rlike(PERIOD_PATTERN), F.try_multiply(number, factor))


def tag_items(tag_name: Column) -> Column:
    """Split a tag list at every comma after dropping trailing empty items.

    No trimming, deduplication or case folding. The empty string is one empty
    item; a list made only of commas has none; null stays null.
    """
    return (
        F.when(tag_name.isNull(), F.lit(None))
        .when(tag_name.rlike(r"^,+\z"), F.array().cast("array<string>"))
        .otherwise(F.split(F.regexp_replace(tag_name, r",+\z", ""), ",", -1))
    )
