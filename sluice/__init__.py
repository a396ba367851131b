"""sluice: Spark jobs for web access logs, price bars and text segmentation.

The package turns raw access-log lines into typed rows and event-time latency
statistics, archives the raw lines, derives per-stock indicators and trading
signals from price-bar text files, and segments Chinese text into words, in
batch and as Structured Streaming jobs.
"""

__version__ = "0.1.0"

import sys as _sys

try:
    from pyspark import cloudpickle as _cloudpickle

    # Functions of this package that run in Python workers (pandas UDFs and
    # stateful stream functions) are shipped by value, so workers need no
    # installed copy of the package.
    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
