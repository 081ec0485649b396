"""barwise: a Spark-native engine for daily and intraday market signals.

Every operator is a function from DataFrames to a DataFrame that works on all
tickers and accounts at once.  The package is split into:

* ``functions``  - column expressions shared by the operators (parsing, time, tolerance);
* ``sources``    - readers and writers: tables, vendor JSON payloads, CSV files, wide panels;
* ``operators``  - bars, indicators, candle patterns, screens, watchlists, orders, outcomes;
* ``plans``      - jobs composed from operators (morning screen, rebalance, back-test, ...)
                   and the named table-level queries;
* ``streaming``  - Structured Streaming versions of the candle, entry, exit and last-trade jobs.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions that run inside tasks (the grouped pandas kernels and stream
# state functions) are shipped by value, so executors need no installed copy.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
