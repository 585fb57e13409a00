"""Market data ingestion, trend screening, order books and paper-trade tracking on Apache Spark."""

import sys

from pyspark import cloudpickle

from trendlake.settings import Strategy

__all__ = ["Strategy"]

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
