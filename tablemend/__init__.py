"""Turn large, dirty, partly labelled tables into clean, fully labelled ones with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value the few functions that run inside tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
