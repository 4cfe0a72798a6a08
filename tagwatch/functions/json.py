"""JSON helpers for change envelopes and alert payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_END = "~end~"


def is_json_object(text: Column) -> Column:
    """True when the whole text is one JSON object, false otherwise.

    Spark's JSON functions stop reading after the first value. So the text is
    also read as the first of two items, whose second is only found where
    nothing else follows the object.
    """
    pair = F.concat(F.lit("["), text, F.lit(f',"{_END}"]'))
    whole = F.get_json_object(pair, "$[1]") == _END
    return F.coalesce(F.json_object_keys(text).isNotNull() & whole, F.lit(False))
