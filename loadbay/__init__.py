"""Declarative loads of delivered files and database extracts into catalog tables, on Spark."""

import sys

from pyspark import cloudpickle

# Ship this package's code inside the Python tasks that use it (Arrow UDFs), so
# executors need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
