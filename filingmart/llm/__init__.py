"""Operators that prepare text corpora for model training, and their queries.

Each module holds one operator on DataFrames plus a function taking
``(spark, data_root)`` that runs it on the stored tables.  Python that runs on
executors is shipped by value, so executors need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
