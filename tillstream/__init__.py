"""Transaction analytics on Spark: from a topic of JSON purchases to tables, totals and search."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few Python helpers that run on executors are serialized with their
# tasks and the package does not need to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
