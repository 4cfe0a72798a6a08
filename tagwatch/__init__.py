"""tagwatch: find sensors (tags) that stopped reporting, with Spark.

Readings arrive on topics, a rule table says which tags each topic must carry,
and alerts fire for expected tags that stay silent in an event-time window.
The same DataFrame functions serve historical tables and Structured Streaming.
"""

__all__ = ["session", "schemas"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's executor-side helpers (frame codec, throttle fold,
# delivery) inside the pickled functions, so executors need no install.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
