"""Reading value coercion: booleans to 1/0, numbers to DECIMAL(38,4)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted number grammar: optional sign, digits with an optional point (or a
# leading point), optional exponent; ASCII digits only, no spaces.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

VALUE_TYPE = "decimal(38,4)"


def is_boolean_text(value: Column) -> Column:
    return F.lower(value).isin("true", "false")


def _number(value: Column) -> Column:
    """Text that matches ``NUMBER_PATTERN`` as a decimal. An exponent that no digits
    before it can balance is settled from the text: such a number rounds to zero
    or doesn't fit, and casting it would build a number of that many digits."""
    digits = F.regexp_extract(value, r"[eE]([+-]?[0-9]+)\z", 1)
    beyond = F.when(digits.startswith("-"), F.lit(-(1 << 62))).otherwise(F.lit(1 << 62))
    exponent = F.when(digits == "", F.lit(0)).otherwise(F.coalesce(digits.try_cast("bigint"), beyond))
    length = F.length(value)
    plain = ~(value.contains("e") | value.contains("E"))
    return (F.when(plain, value.try_cast(VALUE_TYPE))
            .when(~value.rlike("^[^eE]*[1-9]") | (exponent < -length - 5), F.lit(0).cast(VALUE_TYPE))
            .when(exponent <= length + 40, value.try_cast(VALUE_TYPE)))


def typed_value(value: Column) -> Column:
    """The decimal value: 1/0 for boolean text, else the number rounded half
    away from zero to 4 places; null when the text is not accepted or the
    rounded number does not fit below 10^34 (the cast overflows)."""
    lowered = F.lower(value)
    return (
        F.when(lowered == "true", F.lit(1).cast(VALUE_TYPE))
        .when(lowered == "false", F.lit(0).cast(VALUE_TYPE))
        .when(value.rlike(NUMBER_PATTERN), _number(value))
    )


def str_value(value: Column) -> Column:
    """The original spelling of a boolean reading, null for numbers."""
    return F.when(is_boolean_text(value), value)
