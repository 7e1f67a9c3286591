"""Load, maintain and analyse a data lake of financial transactions with PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle helpers by value so they ship with the tasks and executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
