"""skein: keyed sensor-reading and word-stream analytics on Spark.

Every job is a plain function from DataFrames to a DataFrame.  Order-sensitive
operators take an explicit arrival-order column (``seq``) because Spark rows
carry no order of their own; time operators take their clock as a column.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "sinks"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions shipped to Python workers (mapInPandas bodies, row functions) are
# pickled with their code, so executors need not have this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
