"""Weather-driven gas demand forecasting for many supply zones, on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value so that the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
