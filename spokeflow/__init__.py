"""Origin-destination analytics for bike-hire trips, built on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few NumPy helpers used in tasks run without the package being installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
