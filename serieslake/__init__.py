"""serieslake: monthly price and wage statistics as a Spark lake.

Landing exports (delimited text, one row per line) become raw, trusted and
refined Parquet tables; shop price quotes become clean, de-duplicated price
panels; everything is a DataFrame transform that chains with
``DataFrame.transform`` and runs as ordinary Spark jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "lake", "session"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python UDFs in this package travel to executors by value, so executors
# need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
