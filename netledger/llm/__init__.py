"""Operators for preparing large text corpora: deduplication, filtering, mixing, packing.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies them to
a folder of tables. Functions that run inside Spark tasks are sent to the executors by
value, so a cluster needs no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
