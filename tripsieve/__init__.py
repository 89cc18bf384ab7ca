"""Clean, reconcile and analyse taxi trip records with Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package by value so its functions are serialized with each Python task and it
# does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
