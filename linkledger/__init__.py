"""Landing-link attribution on Apache Spark."""

import sys

from pyspark import cloudpickle

from linkledger.plans.run import Run
from linkledger.settings import Settings
from linkledger.sources.readers import Sources

__all__ = ["Run", "Settings", "Sources"]

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
